"""Turns raw documents into a tokenised training mix, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stewardry.llm import bpe, exact_dedup, mixing, ngram_join, toxicity
from stewardry.session import state_root
from stewardry.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones does not find toxic."""
    return toxicity.drop_toxic(spark, docs, read_table(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that differs in white space at most."""
    return exact_dedup.drop_copies(spark, docs)


def remove_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return ngram_join.drop_similar(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; those taken twice come as two rows."""
    return mixing.mix_documents(spark, docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix with token ids and the text decoded from them."""
    return bpe.encode_texts(docs, bpe.read_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("ngram_join", remove_similar),
    ("source_mix", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage is written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    # A folder of its own for each run, so reruns and parallel runs never mix.
    folder = f"{state_root(spark)}/corpus-{spark.sql('select uuid()').first()[0]}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
