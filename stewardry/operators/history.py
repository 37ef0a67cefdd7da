"""Type-2 history steps: collapse repeats, number versions, close intervals, flag regressions.

Every step is expressed with :func:`stewardry.operators.sequence.with_sequence`, so a key's rows are
processed in order without putting a large key in a single task when a split is given.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.operators.sequence import with_sequence


def all_equal_null_safe(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when every pair is equal, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [l.eqNullSafe(r) for l, r in zip(left, right)], F.lit(True))


def changed_from_previous(df: DataFrame, key: Sequence[str], order: Sequence[str], attrs: Sequence[str],
                          split: Column | None = None) -> DataFrame:
    """Add ``_changed``: false only when the row repeats all ``attrs`` of the row just before it."""
    d = with_sequence(df, key, order, split=split, lag=attrs, prefix="_c_")
    same = all_equal_null_safe([F.col(a) for a in attrs], [F.col(f"_c_prev_{a}") for a in attrs])
    d = d.withColumn("_changed", ~(F.col("_c_has_prev") & same))
    return d.drop(*[c for c in d.columns if c.startswith("_c_")])


def collapse_unchanged(df: DataFrame, key: Sequence[str], order: Sequence[str], attrs: Sequence[str],
                       split: Column | None = None) -> DataFrame:
    """Drop a row only when it repeats the attributes of the row just before it; a key's first row stays."""
    return changed_from_previous(df, key, order, attrs, split).where("_changed").drop("_changed")


def close_intervals(df: DataFrame, key: Sequence[str], order: Sequence[str], ts: str,
                    split: Column | None = None, position: bool = False) -> DataFrame:
    """Add ``_next_ts`` (start of the key's next row, NULL on the last), ``_is_last`` and optionally
    ``_version`` and ``_versions`` (1-based position and row count of the key)."""
    d = with_sequence(df, key, order, split=split, lead=[ts], position=position, size=position, prefix="_v_")
    d = d.withColumn("_next_ts", F.col(f"_v_next_{ts}")).withColumn("_is_last", ~F.col("_v_has_next"))
    if position:
        d = d.withColumn("_version", F.col("_v_pos").cast("int")).withColumn("_versions", F.col("_v_size").cast("int"))
    return d.drop(*[c for c in d.columns if c.startswith("_v_")])


def flag_null_regressions(df: DataFrame, key: Sequence[str], order: Sequence[str], flags: Sequence[str],
                          mode: str = "last_known", split: Column | None = None) -> DataFrame:
    """Add ``_regressed_flags``: names (in ``flags`` order) of flags that are NULL on this row although an
    earlier row had them set.

    ``previous`` looks at the immediately preceding row only; ``last_known`` at every earlier row (flags
    only hold Y, N or NULL, so "the last non-null value is Y or N" is "some earlier row is not NULL").
    """
    if mode == "previous":
        d = with_sequence(df, key, order, split=split, lag=flags, prefix="_r_")
        hits = [F.when(F.col(f).isNull() & F.col(f"_r_prev_{f}").isin("Y", "N"), F.lit(f)) for f in flags]
    elif mode == "last_known":
        d = with_sequence(df, key, order, split=split, seen=flags, prefix="_r_")
        hits = [F.when(F.col(f).isNull() & F.col(f"_r_seen_{f}"), F.lit(f)) for f in flags]
    else:
        raise ValueError("mode must be 'previous' or 'last_known'")
    d = d.withColumn("_regressed_flags", F.filter(F.array(*hits), lambda x: x.isNotNull()))
    return d.drop(*[c for c in d.columns if c.startswith("_r_")])


def state_history(df: DataFrame, key: Sequence[str], order: Sequence[str], ts: str, attrs: Sequence[str],
                  split: Column | None = None) -> DataFrame:
    """Keep the rows that change the state, then close each kept row at the next kept row.

    Adds ``_next_ts`` and ``_is_last`` to the kept rows.
    """
    kept = collapse_unchanged(df, key, order, attrs, split)
    return close_intervals(kept, key, order, ts, split)
