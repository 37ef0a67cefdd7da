"""Load consent batches in order, each against the history that the batches before it left.

Phones are independent, so a whole backlog is one distributed pass: the prepared rows of all batches are folded
per phone in batch order (:mod:`stewardry.operators.history_fold`). What each batch adds or changes is kept in a
log beside the stored history, which is never rewritten. The history after any batch is a view: for each
(phone_no, effective_ts) the latest logged version, else the stored one.

A batch may arrive after later ones were loaded. Then only the phones that it holds are taken back to where they stood
before it, and their rows of all batches from there on are folded again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from stewardry.functions.typing import HISTORY_COLUMNS, to_history_types
from stewardry.operators.history_fold import fold_batches
from stewardry.plans.consent_prepare import prepared_rows
from stewardry.plans.history_jobs import KEY, chicago_wall_clock, stored_current
from stewardry.session import state_root
from stewardry.sources.sinks import fresh_dir, read_markers, write_marker, written
from stewardry.sources.tables import read_table

# Bumped when the layout or meaning of a job's state folder changes, so old state is never resumed.
STATE_VERSION = "v5"
DEFAULT_RUN_ID = "consent_history_replay"
ROW_KEYS = ("batch_id", "file_name", "line_no")
OUTCOME_KEYS = {"step": IntegerType(), "batch_id": StringType(), "file_name": StringType(), "line_no": IntegerType(), "reject_reason": StringType()}
PHONE_COLUMNS = {"phone": StringType(), "by_step": IntegerType(), "back_to": StringType()}
AUDIT_COLUMNS = ("created_by", "record_created_ts", "update_by", "record_update_ts")


def job_state_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Folder of one job's state under the shared state root, keyed by its input folder."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{state_root(spark)}/{job}/{STATE_VERSION}-{digest}"


def typed_rows(lines: DataFrame) -> DataFrame:
    """Prepared and typed rows of every batch (deduplication is per batch, so one pass serves all)."""
    return to_history_types(prepared_rows(lines), keep=ROW_KEYS)


def latest_versions(history: DataFrame, log: DataFrame) -> DataFrame:
    """``history`` with each logged (phone_no, effective_ts) replaced by its version of the greatest batch."""
    rest = [c for c in HISTORY_COLUMNS if c not in (KEY, "effective_ts")]
    newest = (log.groupBy(KEY, "effective_ts").agg(F.max_by(F.struct(*rest), F.coalesce("batch_id", F.lit(""))).alias("_v"))
              .select(KEY, "effective_ts", "_v.*").select(*HISTORY_COLUMNS))
    kept = history.join(newest.select(KEY, "effective_ts"), [KEY, "effective_ts"], "left_anti")
    return kept.select(*HISTORY_COLUMNS).unionByName(newest)


@dataclass
class HistoryLog:
    """The stored ``history`` and, in the folder ``path``, what later batches changed.

    Every step writes a folder of its own: ``rows`` (prepared rows of its batches), ``outcomes`` (the versions that they
    write and the rows that they reject) and, if it took phones back, ``phones``. A record under ``progress`` makes the
    step count, so what a stopped run left behind is never read. Batches are known by their id: one that was loaded
    is never loaded again, so all its lines must come together.
    """

    history: DataFrame
    path: str

    @property
    def spark(self) -> SparkSession:
        return self.history.sparkSession

    def steps(self) -> list[dict]:
        """The completed steps in order: their folder, batches and, if phones were taken back, the batch they went back to."""
        return read_markers(self.spark, f"{self.path}/progress")

    def batches(self) -> list[str]:
        """Ids of all loaded batches in order."""
        return sorted(b for step in self.steps() for b in step["batches"])

    def _read(self, part: str, schema: StructType, steps: list[dict]) -> DataFrame:
        paths = [f"{self.path}/{step['folder']}/{part}" for step in steps]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _outcomes(self) -> DataFrame:
        """Versions and rejected rows of all steps, without those that a later step took back."""
        steps = self.steps()
        types = {f.name: f.dataType for f in self.history.schema.fields}
        schema = StructType([StructField(c, t) for c, t in OUTCOME_KEYS.items()] + [StructField(c, types[c]) for c in HISTORY_COLUMNS])
        outcomes = self._read("outcomes", schema, steps)
        back = [step for step in steps if "back_to" in step]
        if not back:
            return outcomes
        taken = self._read("phones", StructType([StructField(c, t) for c, t in PHONE_COLUMNS.items()]), back)
        undone = ((F.col("phone") == F.col(KEY)) & (F.col("by_step") > F.col("step")) & (_batch() >= F.col("back_to")))
        return outcomes.join(taken, undone, "left_anti")

    def versions(self) -> DataFrame:
        """``batch_id`` and the 44 history columns of every version that a batch wrote or wrote again."""
        return self._outcomes().where("reject_reason is null").select("batch_id", *HISTORY_COLUMNS)

    def rejects(self) -> DataFrame:
        """Every rejected row with its batch, place, phone, start and reason."""
        return self._outcomes().where("reject_reason is not null").select(*ROW_KEYS, KEY, "effective_ts", "reject_reason")

    def counts(self) -> DataFrame:
        """Per batch and outcome (``version`` or a reject reason), the number of rows."""
        return self._outcomes().groupBy("batch_id", F.coalesce("reject_reason", F.lit("version")).alias("outcome")).count()

    def current(self) -> DataFrame:
        """The history after all steps so far; later steps do not change the returned table."""
        return latest_versions(self.history, self.versions())

    def phones_since(self, step: int) -> DataFrame:
        """``phone``: the phones of all valid rows that steps from number ``step`` on loaded."""
        rows = self._read("rows", StructType([StructField(KEY, StringType())]), self.steps()[step:])
        return rows.where(F.col(KEY).isNotNull()).select(F.col(KEY).alias("phone")).distinct()

    def apply(self, lines: DataFrame, run_id: str = DEFAULT_RUN_ID, run_ts: dt.datetime | None = None,
              batches_at_once: int | None = None) -> HistoryLog:
        """Load the batches of ``lines`` that are not loaded yet, so that the history is that of loading all in order.

        New batches are loaded ``batches_at_once`` in a step (default: all), late ones together in a last step. A run
        that was stopped goes on after its last step.
        """
        run_ts = run_ts or chicago_wall_clock()
        done = self.batches()
        names = sorted({r[0] for r in lines.select(_batch()).distinct().collect()} - set(done))
        late = [b for b in names if done and b < done[-1]]
        new = names[len(late):]
        step = batches_at_once or max(len(new), 1)
        for part in [*(new[i:i + step] for i in range(0, len(new), step)), late]:
            if part:
                self._load(lines.where(_batch().isin(part)), part, run_id, run_ts)
        return self

    def _load(self, lines: DataFrame, batches: list[str], run_id: str, run_ts: dt.datetime) -> None:
        steps = self.steps()
        record = {"folder": f"step-{uuid4()}", "batches": batches}
        folder = f"{self.path}/{record['folder']}"
        rows, versions = written(typed_rows(lines), f"{folder}/rows"), self.versions()
        if any(b > batches[0] for step in steps for b in step["batches"]):
            record["back_to"] = batches[0]
            phones = written(rows.where(F.col(KEY).isNotNull()).select(F.col(KEY).alias("phone"), F.lit(len(steps)).alias("by_step"),
                                                                       F.lit(batches[0]).alias("back_to")).distinct(), f"{folder}/phones")
            # Back to the last batch before the late ones; from there on, all rows of these phones count again.
            versions = versions.where(_batch() < batches[0])
            again = self._read("rows", rows.schema, steps).where(_batch() > batches[0])
            rows = rows.unionByName(again.join(phones, F.col(KEY) == F.col("phone"), "left_semi"))
        outcomes = fold_batches(rows, stored_current(latest_versions(self.history, versions)), run_id, run_ts)
        outcomes.select(*[F.lit(len(steps)).alias(c) if c == "step" else F.col(c) for c in OUTCOME_KEYS], *HISTORY_COLUMNS).write.parquet(f"{folder}/outcomes")
        write_marker(self.spark, f"{self.path}/progress", record)


def _batch() -> Column:
    """Batches are ordered by their id as text; lines without one come first."""
    return F.coalesce(F.col("batch_id").cast("string"), F.lit(""))


def replay(lines: DataFrame, history: DataFrame, run_id: str = DEFAULT_RUN_ID,
           run_ts: dt.datetime | None = None) -> DataFrame:
    """History after loading every batch of ``lines`` in order on ``history``, without writing a log."""
    state_root(lines.sparkSession)
    rows = typed_rows(lines).checkpoint()  # the fold reads them twice
    log = fold_batches(rows, stored_current(history), run_id, run_ts or chicago_wall_clock())
    return latest_versions(history, log.where(F.col("reject_reason").isNull()))


def history_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Versions in only one of two histories: ``change`` ('withdrawn' or 'added') and the history columns.

    Versions are equal when all columns but the audit stamps are, nulls included. One that is held several times is
    listed as often as one history holds it more than the other.
    """
    same = [c for c in HISTORY_COLUMNS if c not in AUDIT_COLUMNS]
    both = before.select(F.lit("withdrawn").alias("change"), *HISTORY_COLUMNS).unionByName(after.select(F.lit("added").alias("change"), *HISTORY_COLUMNS))
    held = both.withColumn("_copy", F.row_number().over(Window.partitionBy(*same, "change").orderBy(*AUDIT_COLUMNS)))
    alone = F.count(F.lit(1)).over(Window.partitionBy(*same, "_copy")) == 1
    return held.withColumn("_alone", alone).where("_alone").select("change", *HISTORY_COLUMNS)


def insert_late_batches(log: HistoryLog, lines: DataFrame, out_dir: str) -> DataFrame:
    """Load ``lines`` of late batches into ``log`` and write what this changes in the history to ``out_dir``.

    Only phones with a valid line in a late batch are compared, as no other can change.
    """
    before = log.versions()
    known = len(log.steps())
    after = log.apply(lines).versions()
    phones = log.phones_since(known)

    def of_phones(rows: DataFrame) -> DataFrame:
        return rows.join(phones, F.col(KEY) == F.col("phone"), "left_semi")

    # Picked before the latest versions are sought, as most phones have no late line.
    history = of_phones(log.history)
    return written(history_changes(*[latest_versions(history, of_phones(versions)) for versions in (before, after)]), out_dir)


def _logged(spark: SparkSession, tables_dir: str, log_dir: str | None) -> HistoryLog:
    log = HistoryLog(read_table(spark, tables_dir, "consent_history"), log_dir or fresh_dir(spark, "consent-history"))
    return log.apply(read_table(spark, tables_dir, "consent_lines"))


def consent_history_replay(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Final history after loading every consent batch in order; an earlier run's ``log_dir`` is resumed."""
    return _logged(spark, tables_dir, log_dir).current()


def consent_history_delta_log(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """The versions that each consent batch adds or changes."""
    return _logged(spark, tables_dir, log_dir).versions()


def consent_history_rejects(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Every prepared row that its batch's history load turns away, with the reason."""
    return _logged(spark, tables_dir, log_dir).rejects()


def consent_late_batches(spark: SparkSession, tables_dir: str, late_from: str = "20240304T060000",
                         late_until: str = "20240310T060000", log_dir: str | None = None) -> DataFrame:
    """What changes in the history when the batches between two ids arrive after all others.

    The corrected history stays in the log, the changes are written beside it.
    """
    log = HistoryLog(read_table(spark, tables_dir, "consent_history"), log_dir or fresh_dir(spark, "consent-late"))
    lines = read_table(spark, tables_dir, "consent_lines")
    late = _batch().between(late_from, late_until)
    log.apply(lines.where(~late))
    return insert_late_batches(log, lines.where(late), f"{log.path}/changes-{uuid4()}")
