"""Mixing sources to target weights by fitting a word budget per source.

Documents are counted by exact length in words. Whole passes over a source and a seeded draw, even across
lengths, fill its target but for a few words; a knapsack over a few documents, drawn from all lengths, makes
the sum fit as exactly as they allow. The documents of each length are then drawn in a seeded order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stewardry.llm.rows import WORD, checkpoint, free_name
from stewardry.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_PASSES = 2
# Bits that the knapsack of one source may hold: one for each word of the budget and each of its steps. Where very long
# documents need more, all their sums are compared instead.
KNAPSACK_BITS = 400_000_000
# So many documents that the draw took, and as many that it left, are open to the knapsack.
SPARE = 12
# Documents of one source and length are ranked in this many pieces.
PIECES = 1024


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, max_passes: float) -> list[float]:
    """Words to take from each source: ``share`` of all words split by weight, none above ``max_passes`` times
    its source, the excess split again by weight among the others."""
    size, weight = np.asarray(sizes, float), np.asarray(weights, float)
    cap, target, left = size * max_passes, np.zeros(len(size)), share * size.sum()
    is_open = size > 0
    while is_open.any():
        part = left * weight / weight[is_open].sum()
        over = is_open & (part >= cap)
        if not over.any():
            target[is_open] = part[is_open]
            break
        target[over] = cap[over]
        left -= cap[over].sum()
        is_open &= ~over
    return target.tolist()


def knapsack(lengths: list[int], counts: list[int], budget: int) -> dict[int, int]:
    """How many documents of each length to take so that their sum is as near to ``budget`` as possible.

    Reachable sums are the bits of an integer. Counts are split into powers of two, so a length with n
    documents costs log(n) steps. Sums may pass the budget by less than the longest document.
    """
    top = budget + max(lengths, default=0)
    reach, before, items, mask = 1, [], [], (1 << (top + 1)) - 1
    for length, count in zip(lengths, counts):
        count, piece = min(count, top // length), 1
        while count > 0:
            take = min(piece, count)
            before.append(reach)
            items.append((length, take))
            reach |= (reach << (length * take)) & mask
            count -= take
            piece *= 2
    below = (reach & ((1 << (budget + 1)) - 1)).bit_length() - 1
    above = reach >> (budget + 1)
    total = below
    if above and (gap := (above & -above).bit_length()) < budget - below:
        total = budget + gap
    taken: dict[int, int] = {}
    for (length, take), reachable in zip(reversed(items), reversed(before)):
        if not reachable >> total & 1:
            taken[length] = taken.get(length, 0) + take
            total -= length * take
    return taken


def nearest_sum(lengths: list[int], counts: list[int], budget: int) -> dict[int, int]:
    """What :func:`knapsack` gives, for few documents of any length: each sum of one half meets the best of the other."""
    items = np.repeat(np.array(lengths, np.int64), counts)
    sums = []
    for half in np.array_split(items, 2):
        sums.append(np.zeros(1, np.int64))
        for length in half:
            sums[-1] = np.concatenate([sums[-1], sums[-1] + length])
    order = np.argsort(sums[1], kind="stable")
    ranked = sums[1][order]
    at = np.searchsorted(ranked, budget - sums[0])
    choices = np.stack([np.maximum(at - 1, 0), np.minimum(at, len(ranked) - 1)])
    side, left = np.unravel_index(np.argmin(np.abs(sums[0] + ranked[choices] - budget)), choices.shape)
    # Bit i of a sum's place tells whether it holds item i of its half.
    halves = np.array_split(items, 2)
    picked = [half[(place >> np.arange(len(half))) & 1 == 1] for half, place in zip(halves, (left, order[choices[side, left]]))]
    found, taken = np.unique(np.concatenate(picked), return_counts=True)
    return dict(zip(found.tolist(), taken.tolist()))


def _some(counts: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``n`` documents drawn from ``counts`` have each length."""
    total = int(counts.sum())
    picks = rng.choice(total, min(n, total), replace=False) if total else np.zeros(0, np.int64)
    return np.bincount(np.searchsorted(np.cumsum(counts), picks, "right"), minlength=len(counts))


def fit_budget(lengths: np.ndarray, counts: np.ndarray, target: float, seed: Sequence[int] = (0,)) -> tuple[int, np.ndarray]:
    """Whole passes over all documents, and how many documents of each length to take once more."""
    total = int((lengths * counts).sum())
    extra = np.zeros(len(lengths), np.int64)
    if not total:
        return 0, extra
    rng = np.random.default_rng(seed)
    passes = int(target // total)
    left, words = round(target - passes * total), total
    # From the longest on, each length gives its part of what is left to take, rounded up or down at random. That
    # keeps the chance of all lengths equal, and shorter documents make up for the rounding of longer ones.
    for i, chance in zip(np.argsort(-lengths), rng.random(len(lengths))):
        length, count = int(lengths[i]), int(counts[i])
        if not length:
            break
        part = int(count * left / words + chance)
        words -= length * count
        extra[i] = min(max(part, -((words - left) // length)), left // length, count)
        left -= length * int(extra[i])
    # A few documents of any length are chosen anew, so that the sum fits.
    some = np.where(lengths > 0, counts, 0)
    back = _some(extra, SPARE, rng)
    free = back + _some(some - extra, SPARE, rng)
    extra -= back
    left += int((lengths * back).sum())
    order = [i for i in rng.permutation(len(lengths)) if free[i]]
    fit = knapsack if left * int(free.sum()) <= KNAPSACK_BITS else nearest_sum
    taken = fit([int(lengths[i]) for i in order], [int(free[i]) for i in order], left)
    for i in order:
        extra[i] += taken.get(int(lengths[i]), 0)
    return passes, extra


def _fit_source(seed: int):
    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ignore_index=True)
        passes, extra = fit_budget(rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64), float(rows["target"].iloc[0]),
                                   (seed % 2**64, int(key[0])))
        return rows[["place", "size"]].assign(passes=passes, extra=extra)
    return fit


def plan_mix(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
             max_passes: int = MAX_PASSES, seed: int = 0) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, copies`` (how often the mix takes it).

    ``size`` counts words (null text: 0). Sources in code-point order, null last, get the ``weights`` in
    turn. Documents without words are not taken. Equal seeds give equal mixes; rows that repeat an id are
    drawn on their own. Other columns are ignored, and an empty table gives no rows. One row per source
    passes through the driver; one row per source and length is fitted in a task of that source.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    rows = checkpoint(spark, docs.select(
        "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        order.alias("draw"), F.shiftrightunsigned(order, 54).cast("int").alias("piece")))
    totals = sorted(((r["source"], r["words"]) for r in rows.groupBy("source").agg(F.sum("size").alias("words")).collect()),
                    key=lambda r: (r[0] is None, r[0] or ""))
    targets = source_targets([n for _, n in totals], [weights[i % len(weights)] for i in range(len(totals))], share, max_passes)
    sources = spark.createDataFrame(
        [(i, name, words, target) for i, ((name, words), target) in enumerate(zip(totals, targets))],
        "place int, name string, source_size long, target double")
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")

    group = ["place", "size"]
    pieces = rows.groupBy(*group, "piece").agg(F.count(F.lit(1)).alias("n"), F.first("target").alias("target"))
    fitted = (pieces.groupBy(*group).agg(F.sum("n").alias("n"), F.first("target").alias("target"))
              .groupBy("place").applyInPandas(_fit_source(seed), "place int, size long, passes int, extra long"))
    earlier = Window.partitionBy(*group).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    drawn = (pieces.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
             .join(fitted, group).select(*group, "piece", "start", "passes", "extra"))
    inside = Window.partitionBy(*group, "piece").orderBy("draw", "doc_id")
    once_more = F.col("start") + F.col("rank") <= F.col("extra")
    return (rows.withColumn("rank", F.row_number().over(inside)).join(drawn, [*group, "piece"])
            .select("doc_id", "source", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.col("passes") + once_more.cast("int")).otherwise(0).alias("copies")))


def mix_documents(spark: SparkSession, docs: DataFrame, **plan) -> DataFrame:
    """The mixed corpus: every document as often as the plan takes it, with its own columns.

    Rows that repeat an id are one document here: each of them comes as often as the most taken one.
    """
    copies, doc_id = free_name(docs, "copies"), free_name(docs, "mixed_id")
    taken = (plan_mix(spark, docs, **plan).groupBy(F.col("doc_id").alias(doc_id)).agg(F.max("copies").alias(copies))
             .where(F.col(copies) > 0))
    return (docs.join(taken, docs["doc_id"].eqNullSafe(taken[doc_id]))
            .withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of 150 % of the corpus takes from each document."""
    mix = plan_mix(spark, read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
