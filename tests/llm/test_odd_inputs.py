"""Every corpus job on empty tables, on null and empty texts and on very long tokens. All rows are made up."""

import random

import pytest

import corpus_pipeline
from stewardry.llm import (
    bpe, circulant_minhash, exact_dedup, masked_lm, merkle, mixing, ngram_join, quality_votes, secret_scan, sharding,
    token_alignment, toxicity, url_filter,
)

JOBS = {
    "documents": [bpe.encode_documents, circulant_minhash.find_near_copies, exact_dedup.exact_dedup, masked_lm.score_fluency,
                  mixing.mix_sources, ngram_join.join_similar, quality_votes.vote_quality, secret_scan.scan_secrets,
                  sharding.shard_documents, token_alignment.align_documents, toxicity.score_toxicity],
    "pages": [url_filter.filter_urls],
}
LONG = ["a" * 1_000_000, "ab/" * 300_000, "9fK-x_" * 30_000, "x " * 300_000, " " * 500_000]


def save(spark, folder, rows):
    path = str(folder)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], 1, int(i % 7 == 0)) for i, r in enumerate(rows) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    pages = [(r[0], r[1] and f"http://{r[1]}", None) for r in rows]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return save(spark, tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    rng = random.Random(1)
    texts = [None, "", " \n", *LONG, *(" ".join(f"word{rng.randrange(40)}" for _ in range(80)) for _ in range(12))]
    rows = [(i, t, "en" if i % 3 else None, "web" if i % 4 else None, None) for i, t in enumerate(texts)]
    return save(spark, tmp_path_factory.mktemp("odd"), [*rows, rows[0], rows[1], rows[-1], (None, None, None, None, None)])


@pytest.mark.parametrize("table, job", [(t, j) for t, jobs in JOBS.items() for j in jobs], ids=lambda x: getattr(x, "__name__", x))
def test_every_row_gets_a_result(spark, empty, odd, table, job):
    assert job(spark, empty).count() == 0
    rows = spark.read.parquet(f"{odd}/{table}.parquet").count()
    found = job(spark, odd)
    assert found.count() == rows == len(found.collect())


def test_manifest_holds_every_row(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert merkle.build_manifest(spark, docs).count() == docs.count()


def test_pipeline(spark, empty, odd):
    assert corpus_pipeline.run(spark, empty).count() == 0
    mixed = corpus_pipeline.run(spark, odd)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids", "decoded"]
    assert mixed.where("text != decoded").count() == 0 and mixed.where("length(trim(text)) > 0").count() > 0
