"""URL rules by a sort-merge range join on reversed-host keys.

With its labels reversed, a host's subdomains are the keys that begin with its own, so a rule covers an interval,
and intervals of rules nest or are apart. Addresses and interval ends are sorted together over the cluster; a
sweep along the order keeps the stack of open intervals. One sweep finds the rule hosts above each host, a second
one, over paths, the rules of those hosts that fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stewardry.llm.rows import checkpoint
from stewardry.sources.tables import read_table

# (host, start of the path, verdict)
RULES = (
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
)
LAST = "\U0010ffff"  # sorts after every character of a host or path
START, POINT, END = 0, 1, 2


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """Labels in reverse order, each followed by a dot: the key of a subdomain begins with its parent's."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def covering(spark: SparkSession, points: DataFrame, intervals: DataFrame) -> DataFrame:
    """``(point, rule)`` for every interval that covers a point.

    ``points(key, point)`` are covered by each of ``intervals(key, rule)`` whose key theirs begins with;
    interval keys are distinct. Rows are sorted over the whole cluster, so no key gathers in one task; an interval
    that stays open past its partition is opened again in the following ones.
    """
    nothing = F.lit(None)
    point, rule = points.schema["point"].dataType, intervals.schema["rule"].dataType
    events = (points.select("key", F.lit(POINT).alias("kind"), "point", nothing.cast(rule).alias("rule"))
              .unionByName(intervals.select("key", F.lit(START).alias("kind"), nothing.cast(point).alias("point"), "rule"))
              .unionByName(intervals.select(F.concat("key", F.lit(LAST)).alias("key"), F.lit(END).alias("kind"), nothing.cast(point).alias("point"), "rule")))
    # The hash spreads equal keys. The partition numbers hold only for this very sort, so it is written down.
    events = checkpoint(spark, events.withColumn("salt", F.xxhash64("point")).repartitionByRange("key", "kind", "salt")
                        .select("key", "kind", "point", "rule", F.spark_partition_id().alias("part"), F.lit(False).alias("again")))
    ends = events.where(F.col("kind") != POINT)
    again = (ends.groupBy("rule").agg(F.min("part").alias("a"), F.max("part").alias("b"), F.min("key").alias("key")).where("a < b")
             .select("key", F.lit(START).alias("kind"), nothing.cast(point).alias("point"), "rule",
                     F.explode(F.sequence(F.col("a") + 1, F.col("b"))).alias("part"), F.lit(True).alias("again")))
    order = [F.col("again").desc(), F.col("key"), F.col("kind")]
    moves = F.when(F.col("kind") == START, 1).when(F.col("kind") == END, -1).otherwise(0)
    swept = (events.unionByName(again)
             .withColumn("depth", F.sum(moves).over(Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
             .where((F.col("kind") != END) & (F.col("depth") > 0)))
    # A start lies on its own level of the stack; a point looks at every level up to its depth.
    levels = swept.withColumn("level", F.explode(F.when(F.col("kind") == START, F.array("depth")).otherwise(F.sequence(F.lit(1).cast("long"), "depth"))))
    top = F.last("rule", ignorenulls=True).over(Window.partitionBy("part", "level").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return levels.withColumn("rule", top).where(F.col("kind") == POINT).select("point", "rule")


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    ``rules(host, path, verdict)`` fit their host and its subdomains where the path begins with theirs. The longest
    rule wins, among equally long ones that of the longer host. Repeated rules count once, blocking before allowing.
    Pages that no rule fits get ``default``. Null URLs have an empty host and path. Other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    places = pages.select("host", "path").distinct()
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))

    hosts = places.select("host").distinct().select(host_key(F.col("host")).alias("key"), F.col("host").alias("point"))
    rule_hosts = rules.select("host").distinct().select(host_key(F.col("host")).alias("key"), F.col("host").alias("rule"))
    above = covering(spark, hosts, rule_hosts).select(F.col("point").alias("host"), F.col("rule").alias("rule_host"))

    path_key = lambda name: F.concat(name, F.lit("\x00"), "path").alias("key")
    paths = places.join(above, "host").select(path_key("rule_host"), F.struct("host", "path").alias("point"))
    fits = covering(spark, paths, rules.select(path_key("host"), F.struct("host", "path", "verdict").alias("rule")))
    longest = F.struct(F.char_length(F.concat("rule.host", "rule.path")), F.char_length("rule.host"))
    best = fits.groupBy("point").agg(F.max_by("rule", longest).alias("best")).select("point.host", "point.path", "best")
    return (pages.join(best, ["host", "path"], "left")
            .select("page_id", "host", "path", F.concat("best.host", "best.path").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def filter_urls(spark: SparkSession, tables_dir: str, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge the URL of every page by the standing rules."""
    return judge_urls(spark, read_table(spark, tables_dir, "pages"), spark.createDataFrame(rules, "host string, path string, verdict string"))
