"""State history of the shared ``events`` table: which event type each user was in, from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.functions.typing import expiration_from_next
from stewardry.operators.history import state_history
from stewardry.operators.sequence import by_heat
from stewardry.sources.tables import read_table

# A key with more rows than this is cut by hour so that no single task sorts all of it.
HOT_KEY_ROWS = 5_000_000


def event_states(events: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Per user, keep an event when its type differs from the previous event's and give it a validity
    interval: start at its second, end 1 ms before the next kept event's second, current on the last."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", "ts", "event_id", "event_type")
    kept = by_heat(rows, ["user_id"], hot_key_rows, lambda r, hot: state_history(
        r, ["user_id"], ["ts", "event_id", "event_type"], "ts", ["event_type"], F.date_trunc("hour", "ts") if hot else None))
    return kept.select(
        "user_id",
        "event_type",
        F.date_trunc("second", "ts").cast("timestamp_ntz").alias("effective_ts"),
        expiration_from_next(F.col("_next_ts")).cast("timestamp_ntz").alias("expiration_ts"),
        F.when(F.col("_is_last"), F.lit("Y")).otherwise(F.lit("N")).alias("current_yn"),
    )


def event_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-type states of every user of the events table, with validity intervals."""
    return event_states(read_table(spark, tables_dir, "events"))


# Reference SQL (DuckDB) for event_state_history, used by the tests.
EVENT_STATE_HISTORY_SQL = """
WITH e AS (
  SELECT user_id, ts, event_id, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (
  SELECT *, lag(event_type) OVER o AS prev, row_number() OVER o AS rn FROM e
  WINDOW o AS (PARTITION BY user_id ORDER BY ts, event_id, event_type)),
k AS (SELECT * FROM c WHERE rn = 1 OR prev IS DISTINCT FROM event_type)
SELECT user_id, event_type, date_trunc('second', ts) AS effective_ts,
       date_trunc('second', lead(ts) OVER w) - INTERVAL 1 MILLISECOND AS expiration_ts,
       CASE WHEN lead(ts) OVER w IS NULL THEN 'Y' ELSE 'N' END AS current_yn
FROM k WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, event_type)
"""
