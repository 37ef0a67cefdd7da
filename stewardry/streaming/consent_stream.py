"""Consent jobs run incrementally with Structured Streaming.

Inbound files are read with a file stream; each micro-batch is handed to ``foreachBatch``, which runs
the same DataFrame functions as the batch jobs. Outputs are keyed by batch so that a micro-batch run
twice (after a failure between the write and the commit of its offsets) overwrites its own output
instead of adding to it; the stream checkpoint records which files were processed.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stewardry.functions.consent_json import PREPARED_COLUMNS, PREPARED_NAMES
from stewardry.plans.consent_prepare import LINE_KEYS, parsed_lines, prepare
from stewardry.plans.replay import HistoryLog
from stewardry.session import configure
from stewardry.sources.sinks import read_written, write_partitioned, write_quarantine


def file_stream(spark: SparkSession, source_dir: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of newly arrived files of one format and schema."""
    configure(spark)
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- prepare


def prepare_micro_batch(out_dir: str):
    """Prepare the lines of one micro-batch (whole consent batches) and write every output by batch."""
    def handle(lines: DataFrame, epoch_id: int) -> None:
        # Three outputs read the parsed lines; keep them for the duration of this micro-batch only.
        parsed = parsed_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            outputs = prepare(lines, parsed)
            write_partitioned(outputs["prepared"], f"{out_dir}/prepared", ["batch_id"])
            write_quarantine(outputs["rejects"], f"{out_dir}/rejects")
            dups = outputs["duplicates"].select(*LINE_KEYS, "duplicate_ts", "row_number",
                                                F.lit("duplicate").alias("reject_reason"))
            write_quarantine(dups, f"{out_dir}/duplicates")
        finally:
            parsed.unpersist()
    return handle


def stream_prepare(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Prepare consent line files as they arrive; each batch's files must arrive in one micro-batch."""
    stream = file_stream(spark, source_dir, schema, max_files_per_trigger=max_files_per_trigger)
    return _run(stream, prepare_micro_batch(out_dir), checkpoint)


def prepared_output(spark: SparkSession, out_dir: str, lines_schema: StructType) -> DataFrame:
    """The prepared rows written so far, in the column order of the batch job."""
    kinds = {name: kind for name, _, kind in PREPARED_COLUMNS}
    schema = ", ".join(["batch_id string, file_name string, line_no int", *(f"`{n}` {kinds[n]}" for n in PREPARED_NAMES)])
    return read_written(spark, f"{out_dir}/prepared", schema)


# ---------------------------------------------------------------- running reject counts


def reject_counts_micro_batch(out_dir: str):
    """Handler writing per-batch reject counts of one micro-batch."""
    def handle(lines: DataFrame, epoch_id: int) -> None:
        # Rejects and duplicates both read the parsed lines.
        parsed = parsed_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            outputs = prepare(lines, parsed)
            invalid = outputs["rejects"].select("batch_id", "reject_reason")
            dups = outputs["duplicates"].select("batch_id", F.lit("duplicate").alias("reject_reason"))
            counts = invalid.unionByName(dups).groupBy("batch_id", "reject_reason").agg(F.count(F.lit(1)).alias("rejects"))
            write_partitioned(counts.withColumn("_b", F.col("batch_id")), f"{out_dir}/counts", ["_b"])
        finally:
            parsed.unpersist()
    return handle


def stream_reject_counts(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-batch reject counts current as lines arrive."""
    stream = file_stream(spark, source_dir, schema, max_files_per_trigger=max_files_per_trigger)
    return _run(stream, reject_counts_micro_batch(out_dir), checkpoint)


def reject_counts_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The reject counts written so far."""
    return read_written(spark, f"{out_dir}/counts", "batch_id string, reject_reason string, rejects bigint")


# ---------------------------------------------------------------- history


def history_micro_batch(log: HistoryLog, run_id: str, run_ts: dt.datetime | None = None):
    """Load the batches of one micro-batch into the history log, and quarantine what they reject by batch and reason.

    The log knows its batches by id. So a repeated micro-batch changes nothing, a new stream checkpoint over an
    existing log skips nothing that is new, and batches that come late take their proper place.
    """
    def handle(lines: DataFrame, epoch_id: int) -> None:
        log.apply(lines, run_id, run_ts)
        # Text keeps the microseconds, which JSON timestamps would lose.
        rejects = log.rejects().withColumn("effective_ts", F.col("effective_ts").cast("string"))
        # A late batch may change what later ones reject.
        first = lines.agg(F.min("batch_id")).first()[0]
        write_quarantine(rejects.where(F.col("batch_id") >= first), f"{log.path}/rejects")
    return handle


def stream_history(spark: SparkSession, source_dir: str, schema: StructType, history: DataFrame,
                   state_dir: str, run_id: str = "consent_stream_history",
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the history current as consent lines arrive, one micro-batch at a time."""
    stream = file_stream(spark, source_dir, schema, max_files_per_trigger=max_files_per_trigger)
    return _run(stream, history_micro_batch(HistoryLog(history, state_dir), run_id), f"{state_dir}/checkpoint")


def current_history(spark: SparkSession, state_dir: str, base_history: DataFrame) -> DataFrame:
    """The history as of the last committed micro-batch."""
    return HistoryLog(base_history, state_dir).current()
