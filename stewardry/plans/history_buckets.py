"""A consent history stored in buckets of phone numbers, so that a load reads and writes only the buckets it touches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.functions.typing import HISTORY_COLUMNS
from stewardry.plans.consent_prepare import prepared_rows
from stewardry.plans.history_jobs import KEY, HistoryLoad, apply_versions, typed_batch
from stewardry.session import state_root
from stewardry.sources.sinks import fresh_dir
from stewardry.sources.steps import read_current, replace_partitions
from stewardry.sources.tables import read_table

BUCKET = "phone_bucket"
# A bucket should hold some GB at most: more buckets suit a larger history. Every load of a table takes the same number.
BUCKETS = 64


def bucket_of(buckets: int) -> Column:
    """The bucket of a row's phone number."""
    return F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("int")


def _store(rows: DataFrame, folder: str, buckets: int, touched: list[int]) -> None:
    replace_partitions(rows.select(*HISTORY_COLUMNS, bucket_of(buckets).alias(BUCKET)), folder, [BUCKET], touched)


def create_buckets(history: DataFrame, folder: str, buckets: int = BUCKETS) -> None:
    """Store a whole history in the new folder ``folder``."""
    _store(history, folder, buckets, list(range(buckets)))


def read_buckets(spark: SparkSession, folder: str, wanted: list[int] | None = None) -> DataFrame:
    """The stored history, or the given buckets of it."""
    return read_current(spark, folder, wanted).select(*HISTORY_COLUMNS)


def load_into_buckets(batch: DataFrame, folder: str, buckets: int = BUCKETS, **load_options) -> DataFrame:
    """Load typed batch rows into the stored history; returns the new versions of the phones that it touches."""
    spark = batch.sparkSession
    state_root(spark)
    batch = batch.checkpoint()
    # At most one number for each bucket comes to the driver.
    touched = sorted(r.b for r in batch.where(F.col(KEY).isNotNull()).select(bucket_of(buckets).alias("b")).distinct().collect())
    stored = read_buckets(spark, folder, touched)
    versions = HistoryLoad(batch, stored, **load_options).versions.checkpoint()
    if touched:
        _store(apply_versions(stored, versions), folder, buckets, touched)
    return versions


def consent_history_bucketed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the history in buckets, load every prepared row into it and return the whole new history."""
    folder = fresh_dir(spark, "history-buckets")
    create_buckets(read_table(spark, tables_dir, "consent_history"), folder)
    load_into_buckets(typed_batch(prepared_rows(read_table(spark, tables_dir, "consent_lines"))), folder)
    return read_buckets(spark, folder)
