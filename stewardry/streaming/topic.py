"""Consent events on a message topic: consume, publish, decode framed values, prepare as a stream.

With the Kafka connector on the classpath the jobs read and write ``format("kafka")``; any other
source in the topic record schema (key, value, topic, partition, offset, timestamp, timestampType,
headers), such as files landed from the topic, works the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stewardry.functions import consent_json as cj
from stewardry.functions.avro_values import avro_to_json
from stewardry.plans.consent_prepare import latest_per_group, prepared_rows
from stewardry.session import configure
from stewardry.sources.sinks import fresh_dir, read_written, written
from stewardry.sources.tables import read_table

MESSAGE_KEYS = ["topic", "partition", "offset"]
DEFAULT_PUBLISH_TOPIC = "consent-prepared"


def topic_stream(spark: SparkSession, fmt: str, options: dict[str, str], path: str | None = None,
                 schema=None) -> DataFrame:
    """A stream of topic records, from the earliest offsets when the source is a topic."""
    configure(spark)
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        reader = reader.option("startingOffsets", "earliest").option("includeHeaders", "true")
    elif schema is not None:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path) if path else reader.load()


def project_messages(records: DataFrame) -> DataFrame:
    """Key as UTF-8 text (other bytes become replacement characters), value as lower-case hex, headers as
    given; NULL key or value stays NULL."""
    return records.select(
        "topic", "partition", "offset", "timestamp",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key_text"),
        F.lower(F.hex(F.col("value"))).alias("value_hex"),
        "headers")


def consume(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Write every record's projection once; the checkpoint holds the offsets."""
    q = (project_messages(stream).writeStream.format("parquet").option("path", out_dir)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def to_records(prepared: DataFrame, topic: str = DEFAULT_PUBLISH_TOPIC) -> DataFrame:
    """Prepared rows as topic records: key is the phone number, value the row as a JSON object."""
    value = F.to_json(F.struct(*[F.col(c) for c in cj.PREPARED_NAMES]))
    return prepared.select(
        F.encode(F.col("phoneNumber"), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.array().cast("array<struct<key:string,value:binary>>").alias("headers"))


def publish(records: DataFrame, fmt: str, options: dict[str, str], checkpoint: str,
            path: str | None = None) -> StreamingQuery:
    """Write a stream of records to a topic (or to files in the record schema)."""
    writer = records.writeStream.format(fmt).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    for k, v in options.items():
        writer = writer.option(k, v)
    if path:
        writer = writer.option("path", path)
    q = writer.start()
    q.awaitTermination()
    return q


# ---------------------------------------------------------------- framed values


def split_frames(records: DataFrame) -> DataFrame:
    """Split a framed value: a zero byte, a 4-byte big-endian schema id, then the encoded payload."""
    magic = F.substring(F.col("value"), 1, 1)
    framed = (F.length("value") >= 5) & (F.hex(magic) == "00")
    schema_id = F.conv(F.hex(F.substring(F.col("value"), 2, 4)), 16, 10).cast("long")
    return records.select(
        *MESSAGE_KEYS,
        framed.alias("framed"),
        F.when(framed, schema_id).alias("schema_id"),
        F.when(framed, F.expr("substring(value, 6)")).alias("payload"))


def decode_frames(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Every record with its frame's schema (registry: schema_id, schema) and, as JSON text, its decoded payload.

    ``status`` is ``decoded``, ``not_framed``, ``unknown_schema``, or ``unreadable`` for a payload that its schema did
    not write or that is cut short. A registry that is measured to be small is broadcast.
    """
    joined = split_frames(records).join(registry.select("schema_id", "schema"), on="schema_id", how="left")
    joined = joined.withColumn("decoded", avro_to_json("payload", "schema"))
    status = (F.when(~F.coalesce("framed", F.lit(False)), "not_framed").when(F.col("schema").isNull(), "unknown_schema")
              .when(F.col("decoded").isNull(), "unreadable").otherwise("decoded"))
    return joined.select(*MESSAGE_KEYS, F.coalesce("framed", F.lit(False)).alias("framed"), "schema_id", "schema",
                         "decoded", status.alias("status"))


# ---------------------------------------------------------------- prepare from the topic


def classify_records(records: DataFrame) -> DataFrame:
    """Records as lines: the value read as UTF-8 (NULL and other bytes are invalid JSON), dated by the UTC day
    of the record time."""
    lines = records.select(*MESSAGE_KEYS, F.date_format("timestamp", "yyyyMMdd").alias("batch_date"),
                           F.coalesce(F.try_validate_utf8(F.col("value").cast("string")), F.lit("")).alias("line"))
    return cj.classify(lines)


def latest_records(classified: DataFrame) -> DataFrame:
    """Of the valid records of a UTC day with equal business values, the latest one as a prepared row."""
    flat = cj.flatten(classified.where(F.col("reject_reason").isNull()), [*MESSAGE_KEYS, "batch_date"])
    return _latest(flat)


def _latest(flat: DataFrame) -> DataFrame:
    keyed = flat.withColumn("_k", F.struct(*MESSAGE_KEYS))
    return latest_per_group(keyed, ["batch_date"], tie=("_k", "offset")).select(*MESSAGE_KEYS, "batch_date", *cj.PREPARED_NAMES)


def stream_topic_prepare(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str) -> list[StreamingQuery]:
    """Prepare consent records from the topic as they arrive, and quarantine the rejected ones by date and reason.

    The latest record of each group is streaming state, so a micro-batch reads nothing that earlier ones wrote. It
    writes the groups that it changed; a record is only ever replaced by a later one, so the latest of all written
    rows is the result, and rows that a repeated micro-batch writes again do no harm. Late records join their own
    date: state is kept for every date.
    """
    classified = classify_records(stream)

    def add(changed: DataFrame, epoch_id: int) -> None:
        changed.write.mode("append").parquet(f"{out_dir}/prepared")

    rejects = classified.where(F.col("reject_reason").isNotNull()).select(*MESSAGE_KEYS, "batch_date", "reject_reason", "line")
    queries = [
        latest_records(classified).writeStream.outputMode("update").foreachBatch(add)
        .option("checkpointLocation", f"{checkpoint}/prepared").trigger(availableNow=True).start(),
        rejects.writeStream.format("json").partitionBy("batch_date", "reject_reason").option("path", f"{out_dir}/rejects")
        .option("checkpointLocation", f"{checkpoint}/rejects").trigger(availableNow=True).start()]
    for query in queries:
        query.awaitTermination()
    return queries


def topic_prepared_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The prepared topic records so far."""
    kinds = {name: kind for name, _, kind in cj.PREPARED_COLUMNS}
    schema = ", ".join(["topic string, partition int, offset bigint, batch_date string", *(f"`{n}` {kinds[n]}" for n in cj.PREPARED_NAMES)])
    return _latest(read_written(spark, f"{out_dir}/prepared", schema))


# ---------------------------------------------------------------- registered queries


def consent_topic_publish(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_PUBLISH_TOPIC) -> DataFrame:
    """Send every prepared consent row to a topic, here a folder of files in the record schema; returns its records."""
    state = fresh_dir(spark, "consent-publish")
    rows = written(prepared_rows(read_table(spark, tables_dir, "consent_lines")), f"{state}/prepared")
    records = to_records(spark.readStream.schema(rows.schema).parquet(f"{state}/prepared"), topic)
    publish(records, "parquet", {}, f"{state}/checkpoint", path=f"{state}/topic")
    return read_written(spark, f"{state}/topic", records.schema)


def consent_topic_decode(spark: SparkSession, tables_dir: str, registry: DataFrame | None = None) -> DataFrame:
    """Frame split, schema lookup and decode of every framed topic record (registry: schema_id, schema; the exported
    one unless another is given)."""
    if registry is None:
        registry = read_table(spark, tables_dir, "message_schemas")
    return decode_frames(read_table(spark, tables_dir, "framed_messages"), registry)
