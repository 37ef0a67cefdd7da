"""Read-side jobs over the stored consent history: versions, intervals, as-of state, changes, audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.functions.typing import ALL_FLAGS, CONSENT_FLAGS, HISTORY_COLUMNS, expiration_from_next, utc_timestamp
from stewardry.operators.history import close_intervals
from stewardry.operators.sequence import by_heat, with_sequence
from stewardry.session import state_root
from stewardry.sources.sinks import fresh_dir, written
from stewardry.sources.tables import read_table

KEY = "phone_no"
ORDER = ["effective_ts", "id"]
HOT_KEY_ROWS = 1_000_000


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "consent_history")


def _in_order(history: DataFrame, hot_key_rows: int = HOT_KEY_ROWS, **context) -> DataFrame:
    """Rows with a start, with the ordered ``context`` of :func:`with_sequence`; a hot phone is split by day."""
    rows = history.where(F.col("effective_ts").isNotNull())
    return by_heat(rows, [KEY], hot_key_rows, lambda r, hot: with_sequence(
        r, [KEY], ORDER, F.date_trunc("day", "effective_ts") if hot else None, **context))


def versions_of(history: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Per phone, rows in (effective_ts, id) order with 1-based version, row count and the current flag."""
    rows = history.where(F.col("effective_ts").isNotNull())
    return by_heat(rows, [KEY], hot_key_rows, lambda r, hot: close_intervals(
        r, [KEY], ORDER, "effective_ts", F.date_trunc("day", "effective_ts") if hot else None, position=True))


def version_and_current_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version number, version count and current flag of every stored version."""
    v = versions_of(_history(spark, tables_dir))
    return v.select(KEY, "id", "effective_ts", F.col("_version").alias("version"),
                    F.col("_versions").alias("max_version"),
                    F.when(F.col("_is_last"), F.lit("Y")).otherwise(F.lit("N")).alias("current_yn"))


def expiration_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputed end of every stored version."""
    v = versions_of(_history(spark, tables_dir))
    return v.select(KEY, "id", "effective_ts", expiration_from_next(F.col("_next_ts")).alias("expiration_ts"))


def last_of_second(history: DataFrame) -> DataFrame:
    """Of each phone's rows that start in one second, the last by (effective_ts, id)."""
    rows = history.groupBy(KEY, F.date_trunc("second", "effective_ts").alias("_second")).agg(
        F.max_by(F.struct(*HISTORY_COLUMNS), F.struct("effective_ts", "id")).alias("_r"))
    return rows.select("_r.*")


def repair(history: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> tuple[DataFrame, DataFrame]:
    """The repaired history, and the rows set aside for it.

    Each phone keeps one version per second; intervals do not overlap, and its last version is the current one.
    The stored intervals and flags are not used. Rows set aside are as stored, repeats included.
    """
    state_root(history.sparkSession)
    kept = last_of_second(history).checkpoint()
    closed = by_heat(kept, [KEY], hot_key_rows, lambda r, hot: close_intervals(
        r, [KEY], ["effective_ts"], "effective_ts", F.date_trunc("day", "effective_ts") if hot else None))
    repaired = closed.withColumns({
        "expiration_ts": expiration_from_next(F.col("_next_ts")),
        "current_yn": F.when(F.col("_is_last"), F.lit("Y")).otherwise(F.lit("N")),
    })
    return repaired.select(*HISTORY_COLUMNS), history.select(*HISTORY_COLUMNS).exceptAll(kept)


def consent_history_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the repaired history and, beside it, the versions set aside; the stored table is left as it is."""
    out_dir = out_dir or fresh_dir(spark, "history-repair")
    repaired, set_aside = repair(_history(spark, tables_dir))
    written(set_aside, f"{out_dir}/set_aside")
    return written(repaired, f"{out_dir}/history")


def duplicate_version_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones with more than one stored version starting in the same second."""
    h = _history(spark, tables_dir).where(F.col("effective_ts").isNotNull())
    sec = F.date_trunc("second", "effective_ts")
    return h.groupBy(KEY, sec.alias("effective_second")).agg(F.count(F.lit(1)).alias("row_count")).where(
        F.col("row_count") > 1)


def state_as_of(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per phone, the flags of the latest version starting at or before ``as_of`` (ties: greatest id)."""
    rows = history.where(F.col("effective_ts") <= utc_timestamp(as_of))
    order = F.struct("effective_ts", "id")
    latest = rows.groupBy(KEY).agg(F.max_by(F.struct("effective_ts", *ALL_FLAGS), order).alias("_r"))
    return latest.select(KEY, "_r.effective_ts", *[F.col(f"_r.{f}").alias(f) for f in ALL_FLAGS])


# The instant the as-of report uses unless told otherwise: the end of the events' first quarter.
DEFAULT_AS_OF = dt.datetime(2024, 3, 31, 23, 59, 59)


def consent_state_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each phone's consent flags at ``as_of``."""
    return state_as_of(_history(spark, tables_dir), as_of)


def daily_consent_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes per UTC day, flag and transition (null-safe), between consecutive versions of a phone."""
    d = _in_order(_history(spark, tables_dir), lag=ALL_FLAGS, prefix="_p_")
    changes = F.array(*[
        F.when(F.col("_p_has_prev") & ~F.col(f).eqNullSafe(F.col(f"_p_prev_{f}")),
               F.struct(F.lit(f).alias("flag"), F.col(f"_p_prev_{f}").alias("from_value"), F.col(f).alias("to_value")))
        for f in ALL_FLAGS])
    exploded = d.select(F.to_date("effective_ts").alias("change_date"),
                        F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c"))
    return exploded.groupBy("change_date", "c.flag", "c.from_value", "c.to_value").agg(
        F.count(F.lit(1)).alias("change_count")).select("change_date", "flag", "from_value", "to_value", "change_count")


def history_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per phone and failing check, the number of rows that break it."""
    d = _in_order(_history(spark, tables_dir), lead=["effective_ts"], prefix="_n_")
    is_y = F.col("current_yn") == "Y"
    per_row = d.select(
        KEY,
        is_y.alias("_y"),
        (is_y & F.col("_n_has_next")).alias("current_not_last"),
        (F.col("_n_has_next") & F.col("expiration_ts").isNull()).alias("open_not_last"),
        (F.col("_n_has_next") & (F.col("expiration_ts") >= F.col("_n_next_effective_ts"))).alias("overlap"),
        (F.col("expiration_ts") < F.col("effective_ts")).alias("inverted"),
    )
    per_phone = per_row.groupBy(KEY).agg(
        F.count_if("_y").alias("_current_rows"),
        F.count_if("current_not_last").alias("current_not_last"),
        F.count_if("open_not_last").alias("open_not_last"),
        F.count_if("overlap").alias("overlap"),
        F.count_if("inverted").alias("inverted"))
    checks = F.array(
        F.struct(F.lit("multiple_current").alias("check"),
                 F.when(F.col("_current_rows") > 1, F.col("_current_rows")).alias("rows")),
        F.struct(F.lit("no_current").alias("check"),
                 F.when(F.col("_current_rows") == 0, F.lit(1).cast("bigint")).alias("rows")),
        *[F.struct(F.lit(c).alias("check"), F.when(F.col(c) > 0, F.col(c)).alias("rows"))
          for c in ("current_not_last", "open_not_last", "overlap", "inverted")])
    return per_phone.select(KEY, F.explode(checks).alias("c")).where(F.col("c.rows").isNotNull()).select(
        KEY, "c.check", "c.rows")


def contact_suppression_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones whose latest version forbids promotional contact, with the reasons in a fixed order."""
    h = _history(spark, tables_dir).where(F.col("effective_ts").isNotNull())
    latest = h.groupBy(KEY).agg(F.max_by(F.struct("effective_ts", *ALL_FLAGS), F.struct("effective_ts", "id")).alias("_r"))
    r = F.col("_r")
    reasons = F.filter(F.array(
        F.when(r["national_dnc_yn"] == "Y", F.lit("national_dnc")),
        F.when(~F.coalesce(r["promo_consent_yn"] == "Y", F.lit(False)), F.lit("no_promo_consent")),
        F.when(r["promo_dialer_consent_yn"] == "N", F.lit("dialer_opt_out")),
        F.when(r["promo_sms_consent_yn"] == "N", F.lit("sms_opt_out"))), lambda x: x.isNotNull())
    return latest.select(KEY, r["effective_ts"].alias("effective_ts"), reasons.alias("reasons")).where(
        F.size("reasons") > 0)


# Reference SQL (DuckDB) for the read-side jobs, used by the tests.
CURRENT_CONSENT_ROWS_SQL = "SELECT * FROM consent_history WHERE current_yn = 'Y'"

DUPLICATE_VERSION_KEYS_SQL = """
SELECT phone_no, date_trunc('second', effective_ts) AS effective_second, count(*) AS row_count
FROM consent_history WHERE effective_ts IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
"""

VERSION_AND_CURRENT_FLAG_SQL = """
SELECT phone_no, id, effective_ts,
       CAST(row_number() OVER w AS INTEGER) AS version,
       CAST(count(*) OVER (PARTITION BY phone_no) AS INTEGER) AS max_version,
       CASE WHEN row_number() OVER w = count(*) OVER (PARTITION BY phone_no) THEN 'Y' ELSE 'N' END AS current_yn
FROM consent_history WHERE effective_ts IS NOT NULL
WINDOW w AS (PARTITION BY phone_no ORDER BY effective_ts, id)
"""

EXPIRATION_TS_SQL = """
SELECT phone_no, id, effective_ts,
       date_trunc('second', lead(effective_ts) OVER w) - INTERVAL 1 MILLISECOND AS expiration_ts
FROM consent_history WHERE effective_ts IS NOT NULL
WINDOW w AS (PARTITION BY phone_no ORDER BY effective_ts, id)
"""

CONTACT_SUPPRESSION_LIST_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY phone_no ORDER BY effective_ts DESC, id DESC) AS rn
  FROM consent_history WHERE effective_ts IS NOT NULL),
l AS (
  SELECT phone_no, effective_ts, list_filter([
      CASE WHEN national_dnc_yn = 'Y' THEN 'national_dnc' END,
      CASE WHEN promo_consent_yn IS DISTINCT FROM 'Y' THEN 'no_promo_consent' END,
      CASE WHEN promo_dialer_consent_yn = 'N' THEN 'dialer_opt_out' END,
      CASE WHEN promo_sms_consent_yn = 'N' THEN 'sms_opt_out' END], lambda x: x IS NOT NULL) AS reasons
  FROM r WHERE rn = 1)
SELECT * FROM l WHERE len(reasons) > 0
"""
