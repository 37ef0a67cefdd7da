"""Secrets in texts: known forms by pattern, unknown ones by sliding-window entropy, in column expressions.

Every long run of key-like characters is a candidate. A window slides over it; the count of the character that
enters and of the one that leaves updates the window's entropy, and the highest entropy is held against the limit
of the candidate's character class. An allow list suppresses identifiers that only look random.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.sources.tables import read_table

# Known forms in the order in which they are listed: pattern, and the least length of the part that decides.
ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_KEY = r"[0-9a-f]{24,}"
LEAST_ASSIGNED = 6

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Character classes of candidates, tried in order, and the window entropy in bits from which one counts as random.
# Random windows of 20 reach about 3.2 bits in hexadecimal and 4.0 in letters and digits.
CLASSES = ((r"^[0-9A-Fa-f-]+$", 3.0), (r"^[A-Za-z0-9]+$", 3.6), (r".", 3.7))
# Allowed are UUIDs, and words, numbers, paths and hyphenated names, whose parts are all plain.
UUID = r"^[0-9A-Fa-f]{8}-(?:[0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}$"
SEPARATORS, PLAIN_PART = r"[/_=+-]+", r"^(?:[A-Z]?[a-z]*|[A-Z]+|[0-9]+)$"
# Private characters that mark matches; the first is replaced by the second where a text holds it.
MARK, STAND_IN = "\ue000", "\ue001"


def matches(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches as ``array<struct<start, end, found>>`` in code points."""
    parts = F.split(F.regexp_replace(text, pattern, f"{MARK}$0{MARK}"), MARK, -1)

    def add(state: Column, part: Column) -> Column:
        end = state["at"] + F.char_length(part)
        span = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("found"))
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"),
                        F.when(state["inside"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda s: s["spans"])).otherwise(none)


def window_entropy(found: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row."""
    chars = F.filter(F.split(found, ""), lambda c: c != "")
    # count * log2(count) for each possible count of one character.
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])
    index = F.sequence(F.lit(1), F.char_length(found))

    def slide(all_chars: Column):
        def step(state: Column, i: Column) -> Column:
            entering = F.get(all_chars, i - 1)
            held = F.slice(all_chars, F.greatest(i - window, F.lit(1)), F.least(i - 1, F.lit(window)))
            count = F.size(F.filter(held, lambda c: c == entering))
            grown = state["sum"] + F.get(weight, count + 1) - F.get(weight, count)
            leaving = F.get(all_chars, i - 1 - window)
            left = F.size(F.filter(held, lambda c: c == leaving)) + (leaving == entering).cast("int")
            total = F.when(i > window, grown - F.get(weight, left) + F.get(weight, left - 1)).otherwise(grown)
            return F.struct(total.alias("sum"), F.when(i >= window, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))
        return step

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(math.inf).alias("least"))
    # The characters are split once and reached through a one-element array.
    least = F.transform(F.array(chars), lambda c: F.aggregate(index, start, slide(c), lambda s: s["least"]))
    return math.log2(window) - F.get(least, F.lit(0)) / window


def is_random(found: Column) -> Column:
    """True for candidates that pass the entropy limit of their character class and are not allowed."""
    limit = F.lit(math.inf)
    for pattern, bits in reversed(CLASSES):
        limit = F.when(found.rlike(pattern), F.lit(bits)).otherwise(limit)
    allowed = found.rlike(UUID) | F.forall(F.split(found, SEPARATORS), lambda part: part.rlike(PLAIN_PART))
    return F.when(allowed, F.lit(False)).otherwise(window_entropy(found) >= limit)


def _named(spans: Column, rank: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its secrets as ``secrets array<struct<start, rank, end, kind>>``, and the
    known forms alone as ``assign``, ``access`` and ``hex`` with their matched texts.

    Ends are exclusive, all in code points. Null texts count as empty and have no secrets. Entropy finds
    are added where no known form overlaps them. Other columns are ignored.
    """
    text = F.replace(F.coalesce("text", F.lit("")), F.lit(MARK), F.lit(STAND_IN))
    known = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.filter(matches(F.col("text"), ASSIGNED), lambda s: F.char_length(F.regexp_extract(s["found"], ASSIGNED, 2)) >= LEAST_ASSIGNED).alias("assign"),
        matches(F.col("text"), ACCESS_KEY).alias("access"), matches(F.col("text"), HEX_KEY).alias("hex"),
        matches(F.col("text"), CANDIDATE).alias("candidates"))
    forms = F.concat(_named(F.col("assign"), 0, "assign"), _named(F.col("access"), 1, "access"), _named(F.col("hex"), 2, "hex"))
    known = known.withColumn("known", forms)
    fresh = F.filter("candidates", lambda c: ~F.exists("known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])) & is_random(c["found"]))
    return known.select("doc_id", "assign", "access", "hex", "known", F.concat("known", _named(fresh, 3, "entropy")).alias("secrets"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the secrets of every document by kind and list where they are."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(kind).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(_joined(F.col("known")), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))
