"""Sharding by jump consistent hashing, written in column expressions.

A key visits shards in ever larger jumps; where it stands when the next jump leaves the range is its
shard. The jumps depend on the key alone, so one more shard only takes rows into itself, and no ring
table is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stewardry.sources.tables import read_table

# A key makes about ln(shards) jumps: more than this many has odds below 1e-20 for a million shards, and
# would still leave the key on a shard that depends on nothing else.
MAX_JUMPS = 64
# Slots of one shard are numbered in this many pieces, so no task holds a whole shard.
PIECES = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of a key of any type; null keys share one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(state: Column, _: Column) -> Column:
        at = state["next"]
        # A uniform number above 0 and up to 1, drawn anew at each shard that the key visits.
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(2.0 ** 53)
        ahead = F.least(F.floor((at + 1) / draw), F.lit(2 ** 40)).cast("long")
        return F.when(at < shards, F.struct(at.alias("shard"), ahead.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.aggregate(steps, start, jump, lambda state: state["shard"].cast("int"))


def assign_shards(docs: DataFrame, shards: int, pieces: int = PIECES) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the UTF-8 length of the text plus 8 (a null text has length 0), ``slot`` numbers the rows
    of a shard from 0 without gaps, ``grown_shard`` is the shard if there were one more. Rows that repeat
    an id share its shard and get slots of their own; an empty table gives no rows.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        jump_shard(F.col("doc_id"), shards).alias("shard"), jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    ).withColumn("piece", F.pmod(F.xxhash64("text_crc32", "doc_id"), F.lit(pieces)).cast("int"))
    earlier = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "piece").count()
              .select("shard", "piece", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")))
    inside = Window.partitionBy("shard", "piece").orderBy("doc_id", "text_crc32", "size")
    # starts has at most shards * pieces rows; beyond a few megabytes Spark joins it by a shuffle.
    return (rows.withColumn("place", F.row_number().over(inside)).join(starts, ["shard", "piece"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("start") + F.col("place") - 1).alias("slot"), "grown_shard"))


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write whole documents as Parquet, one folder ``shard=N`` for each shard that has rows."""
    placed = docs.withColumn("shard", jump_shard(F.col("doc_id"), shards))
    placed.hint("rebalance", "shard").write.mode("errorifexists").partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 24 shards by its id."""
    return assign_shards(read_table(spark, tables_dir, "documents"), 24)
