"""Exact deduplication by a tree merge of sorted digest runs.

Every input partition is a run of ``(digest, best document, count)`` entries. In each round, groups of
``FAN_IN`` runs meet: entries are exchanged by (new run, digest), sorted, and equal digests merged, so a
run never holds a digest twice and copies collapse before they travel further. After the last round one
run is left, spread over the cluster by digest. An entry is identified by SHA-256 and verified by an
independent 64-bit hash of the same text; both must agree before two entries merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stewardry.llm.rows import SPACES, checkpoint, keep_rows
from stewardry.sources.tables import read_table

FAN_IN = 8


def without_spaces(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for char in SPACES:
        out = F.replace(out, F.lit(char), F.lit(""))
    return out


def digest(text: Column) -> Column:
    """What identifies a text: SHA-256 of the normalised text and the hash that verifies it."""
    plain = without_spaces(text)
    return F.struct(F.sha2(plain, 256).alias("sha"), F.xxhash64(plain).alias("check"))


def document_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One narrow row per document: ``doc_id``, ``key`` (digest) and ``chars`` (code points of the text)."""
    return checkpoint(spark, docs.select(
        "doc_id", digest(F.col("text")).alias("key"),
        F.length(F.coalesce("text", F.lit(""))).alias("chars")))


def merge_runs(digests: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """One row per digest: ``key``, ``keep_chars``, ``keep_id`` and ``group_size``.

    The document that stays has the longest original text, then the smallest id (null ids come last).
    """
    runs = digests.rdd.getNumPartitions()
    best = F.struct((-F.col("chars")).alias("order"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"))
    level = digests.select(F.spark_partition_id().alias("run"), "key", best.alias("best"), F.lit(1).cast("long").alias("size"))
    while True:
        runs = -(-runs // fan_in)
        level = (level.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                 .groupBy("run", "key").agg(F.min("best").alias("best"), F.sum("size").alias("size")))
        if runs <= 1:
            break
    return level.select("key", (-F.col("best.order")).alias("keep_chars"), F.col("best.id").alias("keep_id"),
                        F.col("size").alias("group_size"))


def label_copies(spark: SparkSession, docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they agree after removal of ASCII white space; null texts count as empty, and
    all empty texts are one group. Exactly one row of each group is kept, also where rows repeat an id.
    Other columns of ``docs`` are ignored. An empty table gives no rows.
    """
    digests = document_digests(spark, docs)
    repeats = Window.partitionBy("doc_id", "key", "chars").orderBy(F.lit(0))
    rows = digests.withColumn("repeat", F.row_number().over(repeats))
    best = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars")) & (F.col("repeat") == 1)
    return rows.join(merge_runs(digests, fan_in), "key").select(
        "doc_id", "keep_id", "group_size", best.alias("kept"), F.col("key.sha").alias("text_sha256"))


def drop_copies(spark: SparkSession, docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """The documents that stay, one of each group of equal texts, with their own columns."""
    winners = merge_runs(document_digests(spark, docs), fan_in)
    # The length tells a kept text from another row that has the same id and differs in white space.
    chosen = winners.select(F.col("keep_id").alias("doc_id"), F.struct("key", F.col("keep_chars").alias("chars")).alias("key"))
    text = F.col("text")
    return keep_rows(docs, chosen, F.struct(digest(text).alias("key"), F.length(F.coalesce(text, F.lit(""))).alias("chars")))


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every document with the copy that stays, the size of its group and its digest."""
    return label_copies(spark, read_table(spark, tables_dir, "documents"))
