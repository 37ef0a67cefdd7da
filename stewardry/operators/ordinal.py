"""Running sums and gap-free positions over ordered rows, computed in all tasks at once.

Rows are dealt to range partitions in their order. Each partition is summed on its own; one row per partition and
group says how much comes before it. No window ever spans more than one range partition of the rows, however large a
group is.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stewardry.session import state_root


def running_sum(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str | None, out: str,
                total: str | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the row and all rows before it in its group; 1 for each row if ``value`` is None.

    ``order`` are columns sorted ascending, nulls first; rows that are equal in all of them may swap places. A null
    group is a group. ``total`` names a column for the sum of the whole group. The rows are written to the
    checkpoint folder once, so that a lost executor can't deal them anew.
    """
    spark, group = df.sparkSession, list(group)
    state_root(spark)
    keys = [F.col(c).asc_nulls_first() for c in [*group, *order]]
    amount = F.col(value) if value else F.lit(1)
    rows = df.repartitionByRange(*keys).withColumn("__part", F.spark_partition_id()).checkpoint()
    parts = rows.groupBy(*group, "__part").agg(F.sum(amount).cast("bigint").alias("__sum"))
    if group:
        own = Window.partitionBy(*group).orderBy("__part")
        before = F.coalesce(F.sum("__sum").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        whole = F.sum("__sum").over(Window.partitionBy(*group))
        parts = parts.select(*[F.col(g).alias(f"__g_{g}") for g in group], F.col("__part").alias("__p"),
                             before.alias("__before"), whole.alias("__all"))
    else:
        # One number for each range partition.
        sums = parts.orderBy("__part").collect()
        upto = [0, *accumulate(r["__sum"] for r in sums)]
        parts = spark.createDataFrame([(r["__part"], b, upto[-1]) for r, b in zip(sums, upto)], "__p int, __before bigint, __all bigint")
    same = [F.col(g).eqNullSafe(F.col(f"__g_{g}")) for g in group] + [F.col("__part") == F.col("__p")]
    inside = Window.partitionBy(*group, "__part").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    summed = rows.withColumn(out, F.sum(amount).over(inside.rowsBetween(Window.unboundedPreceding, 0))).join(parts, same)
    added = {out: (F.col(out) + F.col("__before")).cast("bigint")} | ({total: F.col("__all")} if total else {})
    return summed.withColumns(added).drop("__part", "__p", "__before", "__all", *[f"__g_{g}" for g in group])


def with_ordinal(df: DataFrame, group: Sequence[str], file_col: str = "file_name", line_col: str = "line_no",
                 out: str = "ordinal") -> DataFrame:
    """Add ``out``: 1-based position of the row within ``group`` ordered by (file, line).

    (file, line) must identify a row within the group. The position is the number of lines in earlier files of the
    group plus the position inside the file. Dense line numbers (1..n) are already the latter; only files with
    gaps are ranked by a window.
    """
    group = list(group)
    files = df.groupBy(*group, file_col).agg(
        F.count(F.lit(1)).alias("__n"), F.min(line_col).alias("__lo"), F.max(line_col).alias("__hi"))
    files = running_sum(files, group, [file_col], "__n", "__upto").select(
        *group, file_col, (F.col("__upto") - F.col("__n")).alias("__offset"),
        ((F.col("__lo") == 1) & (F.col("__hi") == F.col("__n"))).alias("__dense"))
    joined = df.join(files, on=[*group, file_col], how="left")
    dense = joined.where("__dense")
    sparse = joined.where(~F.col("__dense"))
    in_file = Window.partitionBy(*group, file_col).orderBy(line_col)
    dense = dense.withColumn(out, (F.col("__offset") + F.col(line_col)).cast("bigint"))
    sparse = sparse.withColumn(out, (F.col("__offset") + F.row_number().over(in_file)).cast("bigint"))
    return dense.unionByName(sparse).drop("__offset", "__dense")
