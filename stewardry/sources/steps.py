"""Tables whose partitions are replaced as a whole, while everything that earlier writes left stays in place.

The table is a folder of steps, one for each write, and a log that says which values of the partition column each step
replaced. The rows of a value are those of the latest step that replaced it, which may have none. A write that stops before
its log record changes nothing, and readers are not disturbed. Steps that no reader needs can be deleted at any time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stewardry.sources.sinks import read_markers, write_marker, write_partitioned


def replace_partitions(rows: DataFrame, folder: str, partition_cols: Sequence[str], replaced: Sequence[object], fmt: str = "parquet") -> None:
    """Make ``rows`` all that the table in ``folder`` holds for the values ``replaced`` of the first partition column.

    The values go into the log, so they name batches, buckets or days and not single records.
    """
    step = f"step-{uuid4()}"
    write_partitioned(rows, f"{folder}/{step}", list(partition_cols), fmt=fmt)
    write_marker(rows.sparkSession, f"{folder}/log", {
        "step": step, "column": partition_cols[0], "replaced": list(replaced), "format": fmt, "schema": rows.schema.jsonValue()})


def read_current(spark: SparkSession, folder: str, wanted: Sequence[object] | None = None) -> DataFrame:
    """The table as it stands, or its rows of the partition values ``wanted``; files of other values are not opened."""
    log = read_markers(spark, f"{folder}/log")
    newest = {value: record["step"] for record in log for value in record["replaced"]}
    held: dict[str, list] = {}
    for value in newest if wanted is None else newest.keys() & set(wanted):
        held.setdefault(newest[value], []).append(value)
    schema = StructType.fromJson(log[-1]["schema"])
    parts = []
    for record in log:
        values = held.get(record["step"], [])
        if values:
            column = F.col(record["column"])
            chosen = column.isin([v for v in values if v is not None])
            parts.append(spark.read.schema(schema).format(record["format"]).load(f"{folder}/{record['step']}")
                         .where(chosen | column.isNull() if None in values else chosen).select(*schema.names))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
