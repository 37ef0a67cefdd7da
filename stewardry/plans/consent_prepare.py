"""Prepare consent events: classify raw JSON lines, flatten valid ones, deduplicate per batch.

The job reads every line once, parses it once into a VARIANT, and labels it with the first failing
check. Valid lines are lifted into 36 flat columns; within a batch, rows with equal business values keep
the latest one. Rejected lines and duplicate losers go to a quarantine laid out by batch and reason.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.functions import consent_json as cj
from stewardry.functions.typing import parse_utc_timestamp
from stewardry.operators.ordinal import with_ordinal
from stewardry.operators.sequence import with_sequence
from stewardry.sources.sinks import fresh_dir, read_written, write_partitioned, write_quarantine, written
from stewardry.sources.steps import read_current, replace_partitions
from stewardry.sources.tables import read_table, spread

LINE_KEYS = ["batch_id", "file_name", "line_no"]


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``reject_reason`` (NULL when valid) and the parsed event."""
    return cj.classify(spread(lines.select(*LINE_KEYS, "line")))


def flatten_valid(classified: DataFrame, keys: Iterable[str] = LINE_KEYS) -> DataFrame:
    """Valid lines as prepared rows: keys plus the 36 prepared columns."""
    return cj.flatten(classified.where(F.col("reject_reason").isNull()), list(keys))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``reject_reason`` and the 36 prepared columns; only rejected lines keep their text.

    It holds all that the outputs of the prepare step need, and little more than the lines themselves.
    """
    text = F.when(F.col("reject_reason").isNotNull(), F.col("line")).alias("line")
    return cj.flatten(classified_lines(lines).select(*LINE_KEYS, "reject_reason", text, cj.VARIANT_COL), [*LINE_KEYS, "reject_reason", "line"])


def event_time(prepared: DataFrame | None = None) -> Column:
    """Parsed updatedAt, else parsed createdAt; NULL when neither parses."""
    return F.coalesce(parse_utc_timestamp(F.col("updatedAt")), parse_utc_timestamp(F.col("createdAt")))


# A group of equal events with more rows than this is ranked in several tasks.
HOT_GROUP_ROWS = 1_000_000
# Line numbers per split of a hot group of copies from one file.
LINES_PER_SPLIT = 1_000_000


def latest_per_group(prepared: DataFrame, scope: Iterable[str], tie: tuple[str, str] = ("file_name", "line_no"),
                     business: Iterable[str] = tuple(cj.PREPARED_BUSINESS)) -> DataFrame:
    """The kept row of every group of equal business values within ``scope``: latest parsed time
    (unparsable first), ties to the greatest (file, line). A ``max_by`` aggregate, combined map-side,
    so a group of many copies never gathers in one task. The aggregate sorts by its keys; a hash of them
    comes first, as most comparisons then end at one number."""
    d, group = prepared.withColumn("_time", event_time()), [*scope, *business]
    order = F.struct(F.col("_time"), F.col(tie[0]), F.col(tie[1]))
    rest = F.struct(*[F.col(c) for c in d.columns if c not in group])
    kept = d.groupBy(F.xxhash64(*group).alias("__hash"), *group).agg(F.max_by(rest, order).alias("_r"))
    return kept.select(*group, "_r.*").select(*d.columns)


def rank_duplicates(prepared: DataFrame, scope: Iterable[str], tie: tuple[str, str] = ("file_name", "line_no"),
                    business: Iterable[str] = tuple(cj.PREPARED_BUSINESS),
                    hot_group_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Rows of groups with more than one row (equal business values within ``scope``), with ``_time``
    (parsed event time), ``_rank`` (1 = kept) and ``_winner_time``: latest time first (unparsable last),
    ties to the greatest (file, line). Rows alone in their group are kept and have no rank here.

    A map-side-combined count by a hash of the group finds the rows that may have copies; only these are
    ranked, by the group itself. Their ordered windows cut a large group into splits on a prefix of the sort key (time,
    file, block of lines), so even copies with one timestamp spread over several tasks.
    """
    group = [*scope, *business]
    d = prepared.withColumns({"_time": event_time(), "__hash": F.xxhash64(*group)})
    sizes = d.groupBy("__hash").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    copies = d.join(sizes, "__hash")
    hot = F.col("__n") > hot_group_rows
    split = F.when(hot, F.struct(F.col("_time"), F.col(tie[0]), F.floor(F.col(tie[1]) / LINES_PER_SPLIT).alias("_block")))
    ranked = with_sequence(copies, group, ["_time", tie[0], tie[1]], split=split, position=True, size=True,
                           last=["_time"], prefix="_d_")
    # Different groups may share a hash.
    return ranked.where(F.col("_d_size") > 1).withColumns({
        "_rank": (F.col("_d_size") - F.col("_d_pos") + 1).cast("int"),
        "_winner_time": F.col("_d_last__time"),
    }).drop("__n", "__hash", *[c for c in ranked.columns if c.startswith("_d_")])


def prepare(lines: DataFrame, parsed: DataFrame | None = None) -> dict[str, DataFrame]:
    """All outputs of the prepare step: ``prepared``, ``rejects`` and ``duplicates``.

    ``parsed`` may be passed in when the caller keeps the :func:`parsed_lines` (for example persisted
    while several outputs are written)."""
    parsed = parsed if parsed is not None else parsed_lines(lines)
    out_cols = LINE_KEYS + cj.PREPARED_NAMES
    flat = parsed.where(F.col("reject_reason").isNull()).select(*out_cols)
    ranked = rank_duplicates(flat, ["batch_id"])
    prepared = latest_per_group(flat, ["batch_id"]).select(*out_cols)
    duplicates = ranked.where(F.col("_rank") > 1).select(
        *out_cols, F.col("_winner_time").alias("duplicate_ts"), F.col("_rank").alias("row_number"))
    rejects = parsed.where(F.col("reject_reason").isNotNull()).select(
        "batch_id", "reject_reason", "file_name", "line_no", "line")
    return {"prepared": prepared, "rejects": rejects, "duplicates": duplicates, "flat": flat}


def prepared_rows(lines: DataFrame) -> DataFrame:
    """Prepared, deduplicated rows of every batch in ``lines``."""
    return prepare(lines)["prepared"]


def validation_counts(classified: DataFrame) -> DataFrame:
    """Per batch: files, records, valid and each reject reason; failed when nothing is valid."""
    reason = F.col("reject_reason")
    counts = classified.groupBy("batch_id").agg(
        F.countDistinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(reason.isNull()).alias("valid"),
        *[F.count_if(reason == r).alias(r) for r in cj.REJECT_REASONS],
    )
    return counts.withColumn("failed", (F.col("records") == 0) | (F.col("valid") == 0)).select(
        "batch_id", "files", "records", "valid", "invalid_json", F.col("required"), "sentinel", "mismatch", "failed")


# ---------------------------------------------------------------- registered queries


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "consent_lines")


def consent_prepare(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepare every batch, write all outputs and return the prepared rows."""
    lines, out_dir = _lines(spark, tables_dir), out_dir or fresh_dir(spark, "consent-prepare")
    write_prepared(lines, out_dir)
    kinds = {name: kind for name, _, kind in cj.PREPARED_COLUMNS}
    schema = ", ".join(["batch_id string, file_name string, line_no int", *(f"`{n}` {kinds[n]}" for n in cj.PREPARED_NAMES)])
    return read_written(spark, f"{out_dir}/prepared", schema)


def classify_consent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every consent line with its first failing check (NULL when valid)."""
    return classified_lines(_lines(spark, tables_dir)).select(*LINE_KEYS, "reject_reason")


def flatten_consent_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid consent lines as 36 flat prepared columns, before deduplication."""
    return flatten_valid(classified_lines(_lines(spark, tables_dir)))


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: files, records, valid lines and each reject reason; failed when nothing is valid."""
    return validation_counts(classified_lines(_lines(spark, tables_dir)))


def dedup_keep_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Across all batches, the kept row of each group of equal business values."""
    kept = latest_per_group(flatten_consent_paths(spark, tables_dir), [])
    return kept.select(
        "file_name", "line_no", "batch_id", "phoneNumber", F.col("_time").alias("effective_time"))


def duplicate_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows :func:`dedup_keep_latest` discards, with the winning time and their rank."""
    ranked = rank_duplicates(flatten_consent_paths(spark, tables_dir), [])
    return ranked.where(F.col("_rank") > 1).select(
        "file_name", "line_no", F.col("_winner_time").alias("duplicate_ts"),
        F.col("_rank").cast("int").alias("row_number"))


def dropped_rows_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct prepared tuples present before deduplication and absent after it."""
    lines = _lines(spark, tables_dir)
    outputs = prepare(lines)
    cols = ["batch_id"] + cj.PREPARED_NAMES
    before = outputs["flat"].select(*cols)
    after = outputs["prepared"].select(*cols)
    return before.subtract(after)


def drop_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that parse as one JSON object, unchanged."""
    lines = _lines(spark, tables_dir).select(*LINE_KEYS, "line")
    event = cj.parse(F.col("line"))
    return lines.where(cj.is_single_object(F.col("line"), event))


def row_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-based position of every line within its batch, by (file_name, line_no)."""
    lines = _lines(spark, tables_dir).select(*LINE_KEYS)
    return with_ordinal(lines, ["batch_id"]).select(*LINE_KEYS, "ordinal")


def scan_batches(lines: DataFrame, batch_ids: list[str] | DataFrame) -> DataFrame:
    """Lines of the listed batches as one input, with a global 1-based ordinal by (file_name, line_no).

    ``batch_ids`` is a non-empty list or a DataFrame with a ``batch_id`` column.
    """
    if isinstance(batch_ids, DataFrame):
        wanted = batch_ids.select("batch_id").distinct()
        if wanted.isEmpty():
            raise ValueError("the list of batches is empty")
        picked = lines.join(wanted, on="batch_id", how="left_semi")
    else:
        if not batch_ids:
            raise ValueError("the list of batches is empty")
        picked = lines.where(F.col("batch_id").isin(list(batch_ids)))
    picked = picked.select(*LINE_KEYS, "line")
    return with_ordinal(picked, []).select(*LINE_KEYS, "line", "ordinal")


def batch_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch of the table, scanned as one input."""
    lines = _lines(spark, tables_dir)
    return scan_batches(lines, lines.select("batch_id"))


# Everything up to the next number outside quotes, and that number.
NUMBER = r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Stands before a number that is written as a text; a character without a meaning of its own.
MARK = "\ue000"


def json_fields(line: Column) -> Column:
    """The members of an object line as a map: the text of a string, else the compact JSON text, numbers as written.

    The parser would give 1.10 as 1.1, so numbers pass it as marked texts (unless the line itself uses the mark).
    """
    def parsed(text: Column) -> Column:
        return F.from_json(text, "map<string,string>")

    marked = parsed(F.regexp_replace(line, NUMBER, f'$1"{MARK}$2"'))
    plain = F.transform_values(marked, lambda _, v: F.when(v.startswith(MARK), F.substring(v, F.lit(2), F.length(v)))
                               .otherwise(F.regexp_replace(v, f'"{MARK}([^"]*)"', "$1")))
    return F.when(F.lower(line).contains("\\ue000") | line.contains(MARK), parsed(line)).otherwise(plain)


def align_keys(lines: DataFrame) -> DataFrame:
    """Every object line with the union of all top-level keys: '' when absent, NULL for JSON null, the
    text of a string, else the compact JSON text in original member order."""
    objects = lines.where(cj.is_single_object(F.col("line"), cj.parse(F.col("line"))))
    raw = json_fields(F.col("line"))
    # Rebuilding the map applies the session's last-wins rule to keys repeated in one object.
    fields = F.map_from_arrays(F.map_keys(raw), F.map_values(raw))
    objects = objects.select("file_name", "line_no", fields.alias("_fields"))
    # Every aligned row holds the whole key set, so the set is no larger than one row; it enters as one constant.
    keys = [r.k for r in objects.select(F.explode(F.map_keys("_fields")).alias("k")).distinct().collect()]
    key_array = F.from_json(F.lit(json.dumps(sorted(keys))), "array<string>")
    aligned = F.map_from_arrays(
        key_array,
        F.transform(key_array, lambda k: F.when(F.map_contains_key("_fields", k), F.col("_fields")[k])
                    .otherwise(F.lit(""))))
    return objects.select("file_name", "line_no", aligned.alias("fields"))


def align_event_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every object line with the union of all top-level keys of the table."""
    return align_keys(_lines(spark, tables_dir))


def struct_type(variant_type: str) -> str:
    """The schema text of a variant as a type that columns can have; names, quoted or not, stay as they are."""
    names = {"OBJECT": "STRUCT", "VOID": "STRING"}
    return re.sub(r"`(?:[^`]|``)*`|\b(?:OBJECT(?=<)|VOID(?=[,>]|$))", lambda m: names.get(m[0], m[0]), variant_type)


def infer_json(lines: DataFrame, keys: Iterable[str] = LINE_KEYS) -> DataFrame:
    """Parse lines with a schema inferred from all of them, the way a JSON file reader does.

    The schema is merged from every line's variant schema by an aggregate; lines that do not parse keep
    their text in ``_corrupt_record``.
    """
    keys = list(keys)
    objects = lines.where(F.expr("try_parse_json(line)").isNotNull() & F.col("line").rlike(r"^[ \t\r\n]*\{"))
    merged = objects.select(F.expr("schema_of_variant_agg(try_parse_json(line))").alias("s")).first()["s"]
    if not merged or not merged.startswith("OBJECT"):
        return lines.select(*keys, F.col("line").alias("_corrupt_record"))
    ddl = struct_type(merged).replace("\\", "\\\\").replace("'", "\\'")
    parsed = lines.select(*keys, "line", F.expr(f"try_variant_get(try_parse_json(line), '$', '{ddl}')").alias("_r"))
    return parsed.select(
        *keys, "_r.*",
        F.when(F.col("_r").isNull(), F.col("line")).alias("_corrupt_record"))


def consent_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consent lines parsed with a schema inferred from all of them."""
    return infer_json(_lines(spark, tables_dir))


def update_quarantine(lines: DataFrame, folder: str) -> DataFrame:
    """Make the rejects of ``lines`` all that the quarantine holds of their batches; returns the whole quarantine.

    Rows lie by batch and reason. A reason that a batch no longer has, or a batch without rejects, leaves nothing.
    """
    batches = [r.batch_id for r in lines.select("batch_id").distinct().collect()]
    replace_partitions(prepare(lines)["rejects"], folder, ["batch_id", "reject_reason"], batches, fmt="json")
    return read_current(lines.sparkSession, folder)


def reject_quarantine_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the reject quarantine by batch and reason and read it back."""
    return update_quarantine(_lines(spark, tables_dir), fresh_dir(spark, "quarantine"))


def schema_findings(lines: DataFrame) -> DataFrame:
    """For every object line, the sorted schema paths it breaks (presence of required fields included)."""
    objects = cj.with_event(lines.select("file_name", "line_no", "line"))
    objects = objects.where(cj.is_single_object(F.col("line"), F.col(cj.VARIANT_COL)))
    return cj.evaluate_once(objects, "violations", cj.violations(include_presence=True)).select(
        "file_name", "line_no", "violations", (F.size("violations") == 0).alias("conforms"))


def consent_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every object line with the schema paths it breaks."""
    return schema_findings(_lines(spark, tables_dir))


class BatchFailed(RuntimeError):
    """Raised after writing when a batch has no lines or no valid line."""


def write_prepared(lines: DataFrame, out_dir: str) -> None:
    """Prepare every batch of ``lines`` and write: prepared rows by batch, rejected lines as JSON by batch
    and reason, duplicate losers with their winning time, and the per-batch validation summary."""
    parsed = parsed_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outputs = prepare(lines, parsed)
        write_partitioned(outputs["prepared"], f"{out_dir}/prepared", ["batch_id"])
        write_quarantine(outputs["rejects"], f"{out_dir}/rejects")
        write_quarantine(outputs["duplicates"].withColumn("reject_reason", F.lit("duplicate")), f"{out_dir}/duplicates")
        written(validation_counts(parsed), f"{out_dir}/summary")
    finally:
        parsed.unpersist()


def run_prepare(lines: DataFrame, out_dir: str) -> DataFrame:
    """:func:`write_prepared`, then raise if a batch has no valid line. Returns the summary as written."""
    write_prepared(lines, out_dir)
    summary = lines.sparkSession.read.parquet(f"{out_dir}/summary")
    failed = [r.batch_id for r in summary.where("failed").select("batch_id").collect()]
    if failed:
        raise BatchFailed(f"batches with no valid line: {sorted(failed)}")
    return summary
