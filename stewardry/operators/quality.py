"""Row and file checks for any table: missing values and the share of rejected rows per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Missing-value tokens: empty, one blank and the text None (exact).
MISSING_TOKENS = ("", " ", "None")


def any_missing(columns: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """True when any column is NULL or, as text, equals a token. Values are compared as text so that
    numeric columns never meet a token in a numeric comparison."""
    flags = [F.col(c).isNull() | F.col(c).cast("string").isin(*tokens) for c in columns]
    return F.array_contains(F.array(*[F.coalesce(f, F.lit(False)) for f in flags]), True)


def reject_share_gate(df: DataFrame, file_col: str, rejected: Column, share: float = 0.20) -> DataFrame:
    """Per file: total and rejected rows; a file fails when rejected > share * total (exactly the share
    passes)."""
    per_file = df.groupBy(file_col).agg(F.count(F.lit(1)).alias("total_rows"),
                                        F.count_if(rejected).alias("rejected_rows"))
    return per_file.withColumn("passed", ~(F.col("rejected_rows") > F.lit(share) * F.col("total_rows")))
