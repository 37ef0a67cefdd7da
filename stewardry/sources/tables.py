"""Reading the inbound tables of a folder that holds one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stewardry.session import configure


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; the session is configured first so every job sees the same settings."""
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work (JSON parsing, field splitting) every core of the cluster.

    A scan yields one task per file split; a few large unsplittable inputs would leave most cores idle
    while every line is parsed. When the scan has fewer partitions than the cluster's default
    parallelism, the raw rows are dealt round-robin to that many partitions first. Large inputs
    already have more splits than cores and are left as they are, so no shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
