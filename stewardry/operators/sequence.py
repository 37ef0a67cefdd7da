"""Per-key ordered context (previous row, next row, earlier values, position) that stays parallel.

A plain ``Window.partitionBy(key)`` sorts each key's rows in one task, so a key holding a large share of
the data becomes one huge task. Here a key's rows may be cut into *splits* (for example by the hour of
their timestamp). Windows run per ``(key, split)``; one summary row per ``(key, split)`` carries what
crosses a split boundary (the last row, the first row, counts, whether a column was ever set), and a
small window over the summaries stitches the splits back together. The large side is shuffled once by
``(key, split)`` and keeps that partitioning through the stitching join; only summaries move again.

With ``split=None`` the helper uses plain per-key windows, which is right when no key is large;
:func:`by_heat` sends every key down the path that suits its size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.session import state_root

SPLIT_COL = "__split"


def _hot_keys(df: DataFrame, key: Sequence[str], min_rows: int) -> tuple[DataFrame, list[Column]]:
    """Keys with more than ``min_rows`` rows, and the condition that joins them to the rows of ``df``."""
    hot = df.groupBy(*key).count().where(F.col("count") > min_rows).select(*[F.col(k).alias(f"__h_{k}") for k in key])
    return hot, [F.col(k).eqNullSafe(F.col(f"__h_{k}")) for k in key]


def attach_hot_flag(df: DataFrame, key: Sequence[str], min_rows: int) -> DataFrame:
    """Add boolean ``__hot``: the row's key has more than ``min_rows`` rows."""
    hot, same_key = _hot_keys(df, key, min_rows)
    joined = df.join(hot.withColumn("__hot", F.lit(True)), on=same_key, how="left").drop(*[f"__h_{k}" for k in key])
    return joined.withColumn("__hot", F.coalesce("__hot", F.lit(False)))


def by_heat(df: DataFrame, key: Sequence[str], min_rows: int, steps: Callable[[DataFrame, bool], DataFrame]) -> DataFrame:
    """``steps(rows, hot)`` for the rows of all keys, where ``hot`` asks for split windows.

    Keys of up to ``min_rows`` rows go through plain windows, which need one shuffle; only rows of larger keys
    take the split path. Finding the large keys counts ``df`` once, so give it rows that are cheap to read again.
    """
    hot, same_key = _hot_keys(df, key, min_rows)
    state_root(df.sparkSession)
    hot = hot.checkpoint()
    if hot.isEmpty():
        return steps(df, False)
    return steps(df.join(hot, same_key, "left_anti"), False).unionByName(steps(df.join(hot, same_key, "left_semi"), True))


def with_sequence(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    split: Column | None = None,
    lag: Sequence[str] = (),
    lead: Sequence[str] = (),
    seen: Sequence[str] = (),
    position: bool = False,
    size: bool = False,
    last: Sequence[str] = (),
    prefix: str = "_",
) -> DataFrame:
    """Add per-key ordered context columns.

    ``order`` are column names sorted ascending, nulls first; together with ``key`` they should identify
    a row. Added columns: ``{prefix}has_prev``, ``{prefix}has_next``, ``{prefix}prev_<c>`` for ``lag``,
    ``{prefix}next_<c>`` for ``lead``, ``{prefix}seen_<c>`` (an earlier row has ``c`` not NULL) for
    ``seen``, ``{prefix}pos`` (1-based) and ``{prefix}size`` (rows of the key) when asked, and
    ``{prefix}last_<c>`` (``c`` on the key's last row) for ``last``.
    """
    key = list(key)
    order = list(order)
    if split is None:
        return _plain(df, key, order, lag, lead, seen, position, size, last, prefix)
    return _split(df, key, order, split, lag, lead, seen, position, size, last, prefix)


def _plain(df, key, order, lag, lead, seen, position, size, last, prefix):
    w = Window.partitionBy(*key).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    rn = F.row_number().over(w)
    cols: dict[str, Column] = {
        f"{prefix}has_prev": rn > 1,
        f"{prefix}has_next": F.lead(F.lit(1)).over(w).isNotNull(),
    }
    for c in lag:
        cols[f"{prefix}prev_{c}"] = F.lag(c).over(w)
    for c in lead:
        cols[f"{prefix}next_{c}"] = F.lead(c).over(w)
    for c in seen:
        cols[f"{prefix}seen_{c}"] = F.coalesce(F.bool_or(F.col(c).isNotNull()).over(before), F.lit(False))
    if position:
        cols[f"{prefix}pos"] = rn
    if size:
        cols[f"{prefix}size"] = F.count(F.lit(1)).over(Window.partitionBy(*key))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for c in last:
        cols[f"{prefix}last_{c}"] = F.last(c).over(whole)
    return df.withColumns(cols)


def _split(df, key, order, split, lag, lead, seen, position, size, last, prefix):
    s = SPLIT_COL
    d = df.withColumn(s, split)
    w = Window.partitionBy(*key, s).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    inner: dict[str, Column] = {
        "__rn": F.row_number().over(w),
        "__last_in_split": F.lead(F.lit(1)).over(w).isNull(),
    }
    for c in lag:
        inner[f"__lag_{c}"] = F.lag(c).over(w)
    for c in lead:
        inner[f"__lead_{c}"] = F.lead(c).over(w)
    for c in seen:
        inner[f"__seen_in_{c}"] = F.bool_or(F.col(c).isNotNull()).over(before)
    d = d.withColumns(inner)

    order_struct = F.struct(*[F.col(c) for c in order])
    aggs = [F.count(F.lit(1)).alias("__n")]
    if lag:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in lag]), order_struct).alias("__tail"))
    if lead:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in lead]), order_struct).alias("__head"))
    if last:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in last]), order_struct).alias("__final"))
    for c in seen:
        aggs.append(F.bool_or(F.col(c).isNotNull()).alias(f"__any_{c}"))
    summary = d.groupBy(*key, s).agg(*aggs)

    ws = Window.partitionBy(*key).orderBy(s)
    earlier = ws.rowsBetween(Window.unboundedPreceding, -1)
    later = ws.rowsBetween(1, Window.unboundedFollowing)
    stitched = [F.col(k).alias(f"__s_{k}") for k in key] + [F.col(s).alias("__s_split")]
    stitched += [
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__n_before"),
        F.coalesce(F.sum("__n").over(later), F.lit(0)).alias("__n_after"),
    ]
    if size:
        stitched.append(F.sum("__n").over(Window.partitionBy(*key)).alias("__n_total"))
    if lag:
        stitched.append(F.lag("__tail").over(ws).alias("__prev_tail"))
    if lead:
        stitched.append(F.lead("__head").over(ws).alias("__next_head"))
    if last:
        all_splits = ws.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        stitched.append(F.last("__final").over(all_splits).alias("__last_row"))
    for c in seen:
        stitched.append(F.coalesce(F.bool_or(f"__any_{c}").over(earlier), F.lit(False)).alias(f"__before_{c}"))
    summary = summary.select(*stitched)

    cond = [F.col(k).eqNullSafe(F.col(f"__s_{k}")) for k in key] + [F.col(s).eqNullSafe(F.col("__s_split"))]
    joined = d.join(summary, on=cond, how="left")

    first_in_split = F.col("__rn") == 1
    out: dict[str, Column] = {
        f"{prefix}has_prev": ~first_in_split | (F.col("__n_before") > 0),
        f"{prefix}has_next": ~F.col("__last_in_split") | (F.col("__n_after") > 0),
    }
    for c in lag:
        out[f"{prefix}prev_{c}"] = F.when(~first_in_split, F.col(f"__lag_{c}")).otherwise(F.col("__prev_tail")[c])
    for c in lead:
        out[f"{prefix}next_{c}"] = (F.when(~F.col("__last_in_split"), F.col(f"__lead_{c}"))
                                    .otherwise(F.col("__next_head")[c]))
    for c in seen:
        out[f"{prefix}seen_{c}"] = F.coalesce(F.col(f"__seen_in_{c}"), F.lit(False)) | F.col(f"__before_{c}")
    if position:
        out[f"{prefix}pos"] = F.col("__n_before") + F.col("__rn")
    if size:
        out[f"{prefix}size"] = F.col("__n_total")
    for c in last:
        out[f"{prefix}last_{c}"] = F.col("__last_row")[c]
    helper = [c for c in joined.columns if c.startswith("__") and c not in df.columns]
    return joined.withColumns(out).drop(*helper)
