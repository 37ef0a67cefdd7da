"""Writers for prepared rows, quarantines and small run records.

All writes are parallel (no single-file coalesce). Writes partitioned by batch use dynamic partition
overwrite, so writing a batch again replaces only that batch's folders.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stewardry.session import state_root


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared state root, for one run of a job."""
    return f"{state_root(spark)}/{job}-{spark.sql('select uuid()').first()[0]}"


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table to ``path`` and return the table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_json(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON lines to the new folder ``path`` and return the table as written."""
    df.write.json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet",
                      mode: str = "overwrite") -> None:
    """Write ``df`` partitioned by ``partition_cols``; with ``overwrite`` only written partitions change.

    A partition with no rows gets no folder. Rows are rebalanced on the partition columns first, so each
    output folder gets few files; adaptive execution still splits a folder whose rows are skewed. It must not
    join small partitions here: one task would then create all folders one after the other.
    """
    conf, joining = df.sparkSession.conf, "spark.sql.adaptive.coalescePartitions.enabled"
    before = conf.get(joining)
    conf.set(joining, "false")
    try:
        (df.hint("rebalance", *partition_cols).write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_cols).format(fmt).save(path))
    finally:
        conf.set(joining, before)


def write_quarantine(df: DataFrame, path: str, partition_cols: tuple[str, ...] = ("batch_id", "reject_reason")) -> None:
    """Rejected rows as JSON lines under ``<batch>/<reason>/`` folders."""
    write_partitioned(df, path, list(partition_cols), fmt="json")


def read_partitioned(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read back a partitioned folder with the partition columns typed by ``schema`` (not inferred)."""
    return spark.read.schema(schema).format(fmt).load(path)


def read_written(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """What a job wrote to ``path`` so far, in the columns of ``schema``; no rows if it has not written yet."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    try:
        return spark.read.schema(schema).format(fmt).load(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


MARKER = "number long, record string"


def write_marker(spark: SparkSession, path: str, record: dict) -> None:
    """Add a job's progress record to the folder ``path``, on the file system that Spark resolves it to.

    Earlier records stay, so a write that stops halfway leaves the last complete one in force. One job writes
    to a folder at a time.
    """
    number = len(read_markers(spark, path)) + 1
    spark.createDataFrame([(number, json.dumps(record))], MARKER).coalesce(1).write.mode("append").json(path)


def read_markers(spark: SparkSession, path: str) -> list[dict]:
    """All progress records of :func:`write_marker` in order; none where nothing was written. A folder that cannot be read raises."""
    records = read_written(spark, path, MARKER, "json")
    return [json.loads(r["record"]) for r in records.orderBy("number").collect()]


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """The latest progress record; None when there is none."""
    return next(reversed(read_markers(spark, path)), None)
