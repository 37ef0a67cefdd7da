"""Type-2 consent history: route a batch against stored versions, version it, and merge it back.

Steps of one load, in order:

1. Type the prepared rows (Y/N flags, bigint ids, parsed timestamps, effective time).
2. Route every row against the stored current version of its phone number: ``null_key``,
   ``null_effective_ts``, ``new``, ``update`` or ``backdated`` (same second or earlier).
3. Per phone, put the stored current row first and the surviving rows after it in time order.
4. Reject rows whose consent flag turns NULL after an earlier row had it (``null_regression``).
5. Of rows in one second keep the last (``same_second``).
6. Drop a row that repeats its predecessor's business values.
7. Close every version at the next one and mark the last one current.

Per-phone ordered steps use :mod:`stewardry.operators.sequence`, which cuts a hot phone number into
hourly splits, so one phone with a large share of the rows never lands in a single task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stewardry.functions.typing import (
    ALL_FLAGS, ATTRIBUTE_COLUMNS, CONSENT_FLAGS, HISTORY_COLUMNS, TYPED_COLUMNS, expiration_from_next,
    to_history_types, utc_timestamp,
)
from stewardry.operators.history import changed_from_previous, close_intervals, flag_null_regressions
from stewardry.operators.sequence import attach_hot_flag, by_heat
from stewardry.plans.consent_prepare import prepared_rows
from stewardry.session import state_root
from stewardry.sources.sinks import fresh_dir, read_written, write_partitioned, written, written_json
from stewardry.sources.tables import read_table

KEY = "phone_no"
ROW_KEYS = ["file_name", "line_no"]
# Phone numbers with more rows than this are cut into hourly splits for the ordered steps.
HOT_KEY_ROWS = 1_000_000
DEFAULT_RUN_ID = "consent_history_load"

ROUTE_REJECTS = ("null_key", "null_effective_ts", "backdated")
STAGES = ["input", "null_key", "null_effective_ts", "backdated", "stored_added", "null_regression",
          "same_second", "unchanged_dropped", "output"]


def source_split() -> Column:
    """Splits of a hot phone in the order of its rows: the stored row first, then the batch by hour."""
    return F.struct("_src", F.date_trunc("hour", "effective_ts").alias("hour"))


def chicago_wall_clock(now: dt.datetime | None = None) -> dt.datetime:
    """Run time stamp: US Central wall time in whole seconds, as the history's audit columns hold it."""
    from zoneinfo import ZoneInfo
    now = now or dt.datetime.now(dt.timezone.utc)
    local = now.astimezone(ZoneInfo("America/Chicago")).replace(microsecond=0, tzinfo=None)
    return local


def stored_current(history: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per phone, the current version (current_yn 'Y'); of several, the latest effective_ts, then the
    greatest id. Aggregated with ``max_by`` so a phone with many rows is combined map-side. Only
    ``columns`` (default: all history columns) are read."""
    cols = columns or HISTORY_COLUMNS
    current = history.where(F.col("current_yn") == "Y")
    order = F.struct(F.col("effective_ts"), F.col("id"))
    picked = current.groupBy(KEY).agg(F.max_by(F.struct(*[F.col(c) for c in cols if c != KEY]), order).alias("_r"))
    return picked.select(KEY, "_r.*").select(*cols)


def typed_batch(prepared: DataFrame) -> DataFrame:
    """Prepared rows typed into history form, keyed by file and line."""
    return to_history_types(prepared, keep=tuple(ROW_KEYS))


def route(batch: DataFrame, stored: DataFrame, key: str = KEY, ts: str = "effective_ts",
          reject_nulls: bool = True) -> DataFrame:
    """Add ``route``: null_key, null_effective_ts, new, update or backdated (first match wins).

    ``stored`` holds at most one row per key. Keys compare exactly. A row is an update when its
    effective second is after the stored one's, so the same second or a replay is back-dated. Without
    ``reject_nulls``, a row without a key is new, and one without a time is never an update.
    """
    s = stored.select(F.col(key).alias("_s_phone"), F.col(ts).alias("_s_ts"))
    joined = batch.join(s, batch[key] == s["_s_phone"], "left")
    sec = F.date_trunc("second", F.col(ts))
    routed = (F.when(F.lit(reject_nulls) & F.col(key).isNull(), "null_key")
              .when(F.lit(reject_nulls) & F.col(ts).isNull(), "null_effective_ts")
              .when(F.col("_s_phone").isNull(), "new")
              .when(sec > F.date_trunc("second", F.col("_s_ts")), "update")
              .otherwise("backdated"))
    return joined.withColumn("route", routed).drop("_s_phone")


@dataclass
class HistoryLoad:
    """One load of typed batch rows against a stored history. Every output is a lazy DataFrame."""

    batch: DataFrame
    history: DataFrame
    run_id: str = DEFAULT_RUN_ID
    run_ts: dt.datetime | None = None
    hot_key_rows: int = HOT_KEY_ROWS
    # Cut the lineage after routing and after building the ordered sequence. Every later step reads
    # these twice (rows and per-split summaries) and several outputs share them; a reliable checkpoint
    # in the shared checkpoint folder computes them once and survives the loss of an executor.
    checkpoint: bool = True

    def _cut(self, df: DataFrame) -> DataFrame:
        if not self.checkpoint:
            return df
        state_root(df.sparkSession)
        return df.checkpoint(eager=True)

    @cached_property
    def stored(self) -> DataFrame:
        return stored_current(self.history)

    @cached_property
    def routed(self) -> DataFrame:
        return self._cut(route(self.batch, self.stored))

    @cached_property
    def affected_stored(self) -> DataFrame:
        """Stored current rows whose phone appears in the batch."""
        phones = self.routed.where(F.col(KEY).isNotNull()).select(KEY)
        return self.stored.join(phones, on=KEY, how="left_semi")

    @cached_property
    def sequence(self) -> DataFrame:
        """Stored row first, then surviving batch rows, per phone; with the split column for hot phones."""
        survivors = self.routed.where(F.col("route").isin("new", "update")).select(*ROW_KEYS, *TYPED_COLUMNS)
        stored = self.affected_stored.select(
            F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no"),
            *[F.col(c) for c in HISTORY_COLUMNS])
        batch_rows = survivors.withColumns({
            "created_by": F.lit(None).cast("string"), "record_created_ts": F.lit(None).cast("timestamp"),
            "update_by": F.lit(None).cast("string"), "record_update_ts": F.lit(None).cast("timestamp"),
            "expiration_ts": F.lit(None).cast("timestamp"), "current_yn": F.lit(None).cast("string"),
        }).withColumn("_src", F.lit(1))
        rows = stored.withColumn("_src", F.lit(0)).unionByName(batch_rows)
        return self._cut(attach_hot_flag(rows, [KEY], self.hot_key_rows))

    @property
    def order(self) -> list[str]:
        return ["_src", "effective_ts", "file_name", "line_no"]

    @cached_property
    def split(self) -> Column | None:
        """Splits of the hot phones; without any, all windows are plain and share one shuffle."""
        return None if self.sequence.where("__hot").isEmpty() else F.when(F.col("__hot"), source_split())

    @cached_property
    def regression(self) -> DataFrame:
        flagged = flag_null_regressions(self.sequence, [KEY], self.order, CONSENT_FLAGS, "last_known", self.split)
        return flagged.withColumn("_regressed", (F.col("_src") == 1) & (F.size("_regressed_flags") > 0))

    @cached_property
    def same_second(self) -> DataFrame:
        """Rows left after null regressions, with ``_superseded`` for all but the last row of a second."""
        rows = self.regression.where(~F.col("_regressed"))
        sec = F.date_trunc("second", F.col("effective_ts"))
        w = Window.partitionBy(KEY, sec).orderBy(*[F.col(c).desc() for c in self.order])
        return rows.withColumn("_superseded", F.row_number().over(w) > 1)

    @cached_property
    def collapsed(self) -> DataFrame:
        rows = self.same_second.where(~F.col("_superseded"))
        return changed_from_previous(rows, [KEY], self.order, ATTRIBUTE_COLUMNS, self.split)

    @cached_property
    def versions(self) -> DataFrame:
        """The versions of the affected phones: 44 history columns."""
        kept = self.collapsed.where("_changed")
        closed = close_intervals(kept, [KEY], self.order, "effective_ts", self.split)
        run_ts = utc_timestamp(self.run_ts or chicago_wall_clock())
        from_batch = F.col("_src") == 1
        stamped = closed.withColumns({
            "expiration_ts": expiration_from_next(F.col("_next_ts")),
            "current_yn": F.when(F.col("_is_last"), F.lit("Y")).otherwise(F.lit("N")),
            "created_by": F.when(from_batch, F.lit(self.run_id)).otherwise(F.col("created_by")),
            "record_created_ts": F.when(from_batch, run_ts).otherwise(F.col("record_created_ts")),
            "update_by": F.when(from_batch, F.lit(self.run_id)).otherwise(F.col("update_by")),
            "record_update_ts": F.when(from_batch, run_ts).otherwise(F.col("record_update_ts")),
            "YEAR_EFFECTIVE_TIMESTAMP": F.year("effective_ts"),
            "MONTH_EFFECTIVE_TIMESTAMP": F.month("effective_ts"),
        })
        return stamped.select(*HISTORY_COLUMNS)

    @cached_property
    def rejects(self) -> DataFrame:
        """Rejected batch rows: file_name, line_no, phone_no, effective_ts, reject_reason."""
        cols = [*ROW_KEYS, KEY, "effective_ts"]
        by_route = self.routed.where(F.col("route").isin(*ROUTE_REJECTS)).select(
            *cols, F.col("route").alias("reject_reason"))
        regressed = self.regression.where("_regressed").select(*cols, F.lit("null_regression").alias("reject_reason"))
        superseded = self.same_second.where("_superseded").select(*cols, F.lit("same_second").alias("reject_reason"))
        return by_route.unionByName(regressed).unionByName(superseded)

    @cached_property
    def counts(self) -> DataFrame:
        """One row of route counts, plus distinct new phones and stored rows that received an update
        (a phone routed to update always has exactly one stored current row)."""
        r = F.col("route")
        return self.routed.agg(
            F.count_if(r == "new").alias("new_rows"),
            F.count_if(r == "update").alias("update_rows"),
            F.count_if(r == "backdated").alias("backdated_rows"),
            F.count_if(r == "null_key").alias("null_key_rows"),
            F.count_if(r == "null_effective_ts").alias("null_effective_rows"),
            F.count_distinct(F.when(r == "new", F.col(KEY))).alias("new_keys"),
            F.count_distinct(F.when(r == "update", F.col(KEY))).alias("updated_keys"),
        )

    @cached_property
    def reconciliation(self) -> DataFrame:
        """Rows at every stage: input + stored_added - rejects - drops = output."""
        r = F.col("route")

        def stages(df: DataFrame, counts: dict[str, Column]) -> DataFrame:
            wide = df.agg(*[c.alias(s) for s, c in counts.items()])
            pairs = ", ".join(f"'{s}', CAST(`{s}` AS BIGINT)" for s in counts)
            return wide.select(F.expr(f"stack({len(counts)}, {pairs}) AS (stage, row_count)"))

        parts = [
            stages(self.routed, {"input": F.count(F.lit(1)), "null_key": F.count_if(r == "null_key"),
                                 "null_effective_ts": F.count_if(r == "null_effective_ts"),
                                 "backdated": F.count_if(r == "backdated")}),
            stages(self.sequence, {"stored_added": F.count_if(F.col("_src") == 0)}),
            stages(self.regression, {"null_regression": F.count_if("_regressed")}),
            stages(self.same_second, {"same_second": F.count_if("_superseded")}),
            stages(self.collapsed, {"unchanged_dropped": F.count_if(~F.col("_changed")),
                                    "output": F.count_if("_changed")}),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def apply_versions(history: DataFrame, versions: DataFrame) -> DataFrame:
    """New full history: stored rows whose (phone_no, effective_ts) the load does not hold, plus the load."""
    keys = versions.select(KEY, "effective_ts").distinct()
    kept = history.join(keys, on=[KEY, "effective_ts"], how="left_anti")
    return kept.select(*HISTORY_COLUMNS).unionByName(versions.select(*HISTORY_COLUMNS))


# ---------------------------------------------------------------- registered queries


def _load(spark: SparkSession, tables_dir: str) -> HistoryLoad:
    lines = read_table(spark, tables_dir, "consent_lines")
    history = read_table(spark, tables_dir, "consent_history")
    return HistoryLoad(typed_batch(prepared_rows(lines)), history)


def consent_typing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared consent rows of every batch in history form."""
    return typed_batch(prepared_rows(read_table(spark, tables_dir, "consent_lines")))


def consent_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the load of all prepared rows against the stored history; returns the versions of the phones it touches."""
    load = _load(spark, tables_dir)
    folder = run_history_load(load, fresh_dir(spark, "history-load"))
    return read_written(spark, f"{folder}/versions", load.versions.schema)


def consent_history_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored history with the load's versions merged in as a new table; the old one stays."""
    load = _load(spark, tables_dir)
    return written(apply_versions(load.history, load.versions), fresh_dir(spark, "history"))


def route_batch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route of every prepared row against the stored current version."""
    return _load(spark, tables_dir).routed.select(*ROW_KEYS, KEY, "effective_ts", "route")


def affected_current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored current rows (current_yn 'Y', every such row) whose phone appears in the batch."""
    lines = read_table(spark, tables_dir, "consent_lines")
    history = read_table(spark, tables_dir, "consent_history")
    phones = prepared_rows(lines).where(F.col("phoneNumber").isNotNull()).select(F.col("phoneNumber").alias(KEY))
    current = history.where(F.col("current_yn") == "Y")
    return current.join(phones.distinct(), on=KEY, how="left_semi").select(*HISTORY_COLUMNS)


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the row and key counts of the load by route, as JSON lines."""
    return written_json(_load(spark, tables_dir).counts, fresh_dir(spark, "load-counts"))


def row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at every stage of the load."""
    return _load(spark, tables_dir).reconciliation


def current_consent_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row marked current."""
    history = read_table(spark, tables_dir, "consent_history")
    return history.where(F.col("current_yn") == "Y").select(*HISTORY_COLUMNS)


def _typed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = consent_typing(spark, tables_dir)
    return rows.where(F.col(KEY).isNotNull() & F.col("effective_ts").isNotNull())


def _flag_regressions(spark: SparkSession, tables_dir: str, mode: str, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    state_root(spark)
    # The parsed lines are read up to three times.
    rows = _typed_rows(spark, tables_dir).select("file_name", "line_no", KEY, "effective_ts", *CONSENT_FLAGS).checkpoint()
    rows = rows.withColumn("_src", F.lit(1))
    order = ["_src", "effective_ts", "file_name", "line_no"]
    if mode == "last_known":
        stored = stored_current(read_table(spark, tables_dir, "consent_history"),
                                [KEY, "effective_ts", *CONSENT_FLAGS])
        stored = stored.join(rows.select(KEY).distinct(), on=KEY, how="left_semi").select(
            F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no"),
            KEY, "effective_ts", *CONSENT_FLAGS).withColumn("_src", F.lit(0))
        rows = stored.unionByName(rows)
    flagged = by_heat(rows, [KEY], hot_key_rows, lambda r, hot: flag_null_regressions(
        r, [KEY], order, CONSENT_FLAGS, mode, source_split() if hot else None))
    return flagged.where((F.col("_src") == 1) & (F.size("_regressed_flags") > 0)).select(
        "file_name", "line_no", KEY, F.col("_regressed_flags").alias("flags"))


def null_regression_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose consent flag turns NULL right after a Y or N."""
    return _flag_regressions(spark, tables_dir, "previous")


def null_regression_last_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose consent flag is NULL after any earlier Y or N, the stored row first."""
    return _flag_regressions(spark, tables_dir, "last_known")


def dedup_keep_earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per phone and attribute values, only the earliest row (a state that returns later is lost)."""
    rows = _typed_rows(spark, tables_dir)
    order = F.struct("effective_ts", "file_name", "line_no")
    firsts = rows.groupBy(KEY, *ATTRIBUTE_COLUMNS).agg(F.min(order).alias("_first"))
    return firsts.select(KEY, F.col("_first.file_name").alias("file_name"), F.col("_first.line_no").alias("line_no"),
                         F.col("_first.effective_ts").alias("effective_ts")).select(
        "file_name", "line_no", KEY, "effective_ts")


def collapse_unchanged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows that do not repeat the attributes of the row before them."""
    state_root(spark)
    rows = _typed_rows(spark, tables_dir).select(*ROW_KEYS, KEY, "effective_ts", *ATTRIBUTE_COLUMNS).checkpoint()
    marked = by_heat(rows, [KEY], HOT_KEY_ROWS, lambda r, hot: changed_from_previous(
        r, [KEY], ["effective_ts", "file_name", "line_no"], ATTRIBUTE_COLUMNS, F.date_trunc("hour", "effective_ts") if hot else None))
    return marked.where("_changed").select("file_name", "line_no", KEY, "effective_ts")


def same_second_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All but the last typed row of each phone and second."""
    rows = _typed_rows(spark, tables_dir)
    sec = F.date_trunc("second", F.col("effective_ts"))
    w = Window.partitionBy(KEY, sec).orderBy(F.col("effective_ts").desc(), F.col("file_name").desc(),
                                             F.col("line_no").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") > 1).select(
        "file_name", "line_no", KEY, "effective_ts", sec.alias("effective_second"))


def run_history_load(load: HistoryLoad, out_dir: str) -> str:
    """Write one load to a folder of its own below ``out_dir``: versions partitioned by year and month of their start,
    rejects as JSON by reason, and the route counts for monitoring. Returns the folder.

    As each load has its own folder, none leaves months or reasons behind for another.
    """
    folder = f"{out_dir}/load-{uuid4()}"
    write_partitioned(load.versions, f"{folder}/versions", ["YEAR_EFFECTIVE_TIMESTAMP", "MONTH_EFFECTIVE_TIMESTAMP"])
    write_partitioned(load.rejects, f"{folder}/rejects", ["reject_reason"], fmt="json")
    written_json(load.counts.withColumn("run_id", F.lit(load.run_id)), f"{folder}/counts")
    return folder
