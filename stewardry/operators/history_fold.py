"""Batch-by-batch history loads as one distributed pass.

Applying batches in order makes a phone's versions depend on the state its earlier batches left, so the work
per phone is sequential; phones are independent of each other. Rows are therefore partitioned by phone, sorted
by (phone, batch, time), and read once in that order. The fold remembers three rows of one phone, however many
rows the phone has, and hands on every outcome as soon as it is certain. It looks at the few values that decide; the
rows themselves stay in Arrow tables, from which the outcomes are taken.

The rules are those of :class:`stewardry.plans.history_jobs.HistoryLoad`: route against the current version,
reject null regressions (its flags count as known), keep the last row of each second, drop rows that repeat
their predecessor, and close each version at the next one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stewardry.functions.typing import ATTRIBUTE_COLUMNS, CONSENT_FLAGS, HISTORY_COLUMNS

KEY = "phone_no"
ROW = ["batch_id", "file_name", "line_no"]
# Year and month follow from the start of a version and are added afterwards.
CARRIED = [c for c in HISTORY_COLUMNS if not c.endswith("EFFECTIVE_TIMESTAMP")]
SECOND = 1_000_000  # microseconds
# The columns that the fold looks at, in the order of the fields of _Row.
DECIDING = [KEY, "_src", "batch_id", "effective_ts", "_flags", "_attributes"]


class _Row(NamedTuple):
    """What decides about a row, and its place in the table that holds it."""

    phone: str | None
    src: int  # 0: the stored current version, 1: a row of a batch
    batch_id: str | None
    start: int | None  # microseconds, so that every year fits
    flags: int  # one bit for each consent flag that is not null
    attributes: str
    place: int


class _Outcome(NamedTuple):
    """A version (without ``reject_reason``) or a rejected row."""

    place: int
    batch_id: str | None
    reject_reason: str | None
    end: int | None


def _second(row: _Row) -> int:
    return row.start // SECOND


class _PhoneHistory:
    """The current version of one phone and the batch that is being applied to it."""

    def __init__(self):
        self.current: _Row | None = None
        self.waiting: _Row | None = None  # the last row so far of its second

    def open_batch(self, batch_id: str | None) -> None:
        self.batch_id = batch_id
        self.stored = self.before = self.current
        self.known = self.current.flags if self.current else 0
        self.waiting = None

    def reject_reason(self, row: _Row) -> str | None:
        if row.phone is None:
            return "null_key"
        if row.start is None:
            return "null_effective_ts"
        if self.stored and (self.stored.start is None or _second(row) <= _second(self.stored)):
            return "backdated"
        lost = self.known & ~row.flags
        self.known |= row.flags
        return "null_regression" if lost else None

    def add(self, row: _Row) -> Iterator[_Outcome]:
        reason = self.reject_reason(row)
        if reason:
            yield _Outcome(row.place, row.batch_id, reason, None)
            return
        if self.waiting and _second(self.waiting) == _second(row):
            yield _Outcome(self.waiting.place, self.waiting.batch_id, "same_second", None)
        elif self.waiting:
            yield from self.accept(self.waiting)
        self.waiting = row

    def accept(self, row: _Row) -> Iterator[_Outcome]:
        repeats = self.before is not None and row.attributes == self.before.attributes
        self.before = row
        if repeats:
            return
        if self.current:
            yield self.version(_second(row) * SECOND - 1000)
        self.current = row

    def close_batch(self) -> Iterator[_Outcome]:
        if self.waiting:
            yield from self.accept(self.waiting)
        if self.current:
            yield self.version(None)

    def version(self, end: int | None) -> _Outcome:
        return _Outcome(self.current.place, self.batch_id, None, end)


class _Fold:
    """Takes the sorted rows of many phones one by one."""

    def __init__(self):
        self.phone, self.at = _PhoneHistory(), None

    def add(self, row: _Row) -> Iterator[_Outcome]:
        here = row[:3]
        if here != self.at:
            yield from self.close()
            if not self.at or self.at[0] != row.phone:
                self.phone = _PhoneHistory()
            if row.src:
                self.phone.open_batch(row.batch_id)
            self.at = here
        if row.src:
            yield from self.phone.add(row)
        else:
            self.phone.current = row

    def close(self) -> Iterator[_Outcome]:
        if self.at and self.at[1]:
            yield from self.phone.close_batch()

    def keep(self) -> list[int]:
        """Places of the rows that may still come out; in this order they become the first rows of the next table."""
        places = []
        for name in ("current", "waiting"):
            row = getattr(self.phone, name)
            if row:
                setattr(self.phone, name, row._replace(place=len(places)))
                places.append(row.place)
        return places


def _taken(table: pa.Table, outcomes: list[_Outcome], columns: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of ``outcomes`` with their batch, reason and end."""
    if outcomes:
        places, batch_ids, reasons, ends = zip(*outcomes)
        own = {"batch_id": pa.array(batch_ids, table.schema.field("batch_id").type), "reject_reason": pa.array(reasons, pa.string()),
               "expiration_ts": pa.array(ends, pa.int64())}
        rows = table.select([c for c in columns if c not in own]).take(pa.array(places, pa.int64()))
        yield from pa.table({c: own[c] if c in own else rows[c] for c in columns}).to_batches()


def fold_batches(typed: DataFrame, stored: DataFrame, run_id: str, run_ts: dt.datetime) -> DataFrame:
    """What loading the ``typed`` batches in ascending ``batch_id`` order does to the ``stored`` current rows.

    One row for each version that a batch writes or writes again, with the 44 history columns and a null
    ``reject_reason``, and one for each row that a batch rejects. All carry ``batch_id``, ``file_name`` and
    ``line_no``. ``stored`` has at most one row per phone; ``run_ts`` without a zone is in UTC.
    """
    def plain(name: str) -> Column:
        return F.unix_micros(F.col(name).cast("timestamp")).alias(name) if name.endswith("_ts") else F.col(name)

    phones = typed.select(KEY).distinct()
    batch_rows = typed.select(*ROW, F.lit(1).alias("_src"), *[plain(c) for c in CARRIED if c in typed.columns])
    stored_rows = stored.join(phones, KEY, "left_semi").select(F.lit(0).alias("_src"), *[plain(c) for c in CARRIED])
    rows = stored_rows.unionByName(batch_rows, allowMissingColumns=True)
    # Rows without a phone need no order, so they are spread by their place instead of meeting in one task.
    rows = (rows.repartition(F.coalesce(KEY, F.concat_ws(":", *ROW)))
            .sortWithinPartitions(KEY, "_src", "batch_id", "effective_ts", "file_name", "line_no"))
    flags = sum((F.col(f).isNotNull().cast("int") * (1 << i) for i, f in enumerate(CONSENT_FLAGS)), F.lit(0))
    # Equal attributes, nulls included, have equal JSON texts.
    rows = rows.withColumns({"_flags": flags, "_attributes": F.to_json(F.struct(*ATTRIBUTE_COLUMNS))})

    columns = [*ROW, "_src", "reject_reason", *CARRIED]
    types = {f.name: f.dataType for f in rows.schema} | {"reject_reason": StringType(), "expiration_ts": LongType()}

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, kept = _Fold(), None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table, first = (pa.concat_tables([kept, table]), kept.num_rows) if kept else (table, 0)
            found = zip(*(batch.column(c).to_pylist() for c in DECIDING), range(first, table.num_rows))
            yield from _taken(table, [outcome for row in found for outcome in state.add(_Row._make(row))], columns)
            kept = table.take(pa.array(state.keep(), pa.int64()))
        if kept is not None:
            yield from _taken(kept, list(state.close()), columns)

    folded = rows.mapInArrow(fold, StructType([StructField(c, types[c]) for c in columns]))
    version = F.col("reject_reason").isNull()
    stamp = F.timestamp_seconds(F.lit(int((run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=dt.timezone.utc)).timestamp())))
    folded = folded.withColumns({c: F.timestamp_micros(c) for c in CARRIED if c.endswith("_ts")})
    folded = folded.withColumns({
        "current_yn": F.when(version, F.when(F.col("expiration_ts").isNull(), "Y").otherwise("N")),
        # A stored version keeps its stamps when it is closed.
        **{c: F.when(version & (F.col("_src") == 1), value).otherwise(F.col(c)) for c, value in (
            ("created_by", F.lit(run_id)), ("record_created_ts", stamp), ("update_by", F.lit(run_id)), ("record_update_ts", stamp))}})
    return folded.select(
        *[F.col(c).cast("int") if c == "line_no" else F.col(c) for c in ROW], "reject_reason", *CARRIED,
        F.year("effective_ts").alias("YEAR_EFFECTIVE_TIMESTAMP"), F.month("effective_ts").alias("MONTH_EFFECTIVE_TIMESTAMP"))
