"""Quality gate for loan tapes: header contracts, row checks, per-file verdicts and profiles.

Tapes arrive as lines; line 1 of each file is its header. Lines are split into fields by expression
(:mod:`stewardry.functions.csv_fields`) and each data row is aligned with its own file's header, so
files with different headers are checked in one pass. The header table has one row per file and is
joined to the rows by file name; Spark broadcasts it at run time when it is measured to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stewardry.functions.csv_fields import parse_fields, parse_header
from stewardry.functions.text import clean_string
from stewardry.operators import contracts as ct
from stewardry.operators.history import state_history
from stewardry.sources.sinks import fresh_dir, read_partitioned, read_written, write_partitioned, written
from stewardry.sources.tables import read_table, spread

# Missing-value tokens: empty, one blank and the text None (exact).
DEFAULT_TOKENS = ("", " ", "None")
# Tokens of the report-only check.
REPORT_TOKENS = ("", "None")
REJECT_SHARE = 0.20

# Catalog coordinates of the loan tape contract.
LOAN_TAPE = {
    "table_name": "LOAN_TAPE",
    "domain_id": "0d2e62e816df4ff82db9edd3cd20d633",
    "community_id": "e1cfe3b96d3e56f61d5bea39a8dfed10",
    "relation_type_id": "794682d2d7e93361ab48f4f8eb40ee52",
}


# ---------------------------------------------------------------- parsing


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``header``, the names of line 1 with quoting removed."""
    return lines.where(F.col("line_no") == 1).select("file_name", parse_header(F.col("line")).alias("header"))


def data_rows(lines: DataFrame) -> DataFrame:
    """Data rows (after line 1) with their file's header: ``fields`` as parsed (empty is NULL) and
    ``values``, the fields aligned to the header (NULL when the row is too short, extras ignored)."""
    body = spread(lines.where(F.col("line_no") > 1).select("file_name", "line_no", "line"))
    rows = body.select("file_name", "line_no", parse_fields(F.col("line")).alias("fields"))
    joined = rows.join(headers(lines), on="file_name", how="left")
    width = F.coalesce(F.size("header"), F.lit(0))
    aligned = F.transform(F.sequence(F.lit(1), F.greatest(width, F.lit(1))),
                          lambda i: F.try_element_at(F.col("fields"), i))
    return joined.withColumn("values", F.when(width > 0, F.slice(aligned, 1, width)).otherwise(F.array()))


def cells(lines: DataFrame) -> DataFrame:
    """One row per field of every data row: position (1-based), its header name, its value."""
    rows = data_rows(lines)
    exploded = rows.select("file_name", "line_no", "header", F.posexplode("fields").alias("_pos", "value"))
    return exploded.select(
        "file_name", "line_no", (F.col("_pos") + 1).cast("int").alias("position"),
        F.try_element_at(F.col("header"), F.col("_pos") + 1).alias("column_name"), "value")


def aligned_cells(rows: DataFrame) -> DataFrame:
    """One row per header column of every data row (short rows give NULL cells)."""
    return rows.select("file_name", "line_no", "header", F.posexplode("values").alias("_pos", "value")).select(
        "file_name", "line_no", F.col("_pos").cast("int").alias("_pos"),
        F.element_at(F.col("header"), F.col("_pos") + 1).alias("column_name"), "value")


def missing_flags(values: Column, tokens: Sequence[str]) -> Column:
    """Per aligned value: NULL or one of the tokens."""
    return F.transform(values, lambda v: v.isNull() | v.isin(*tokens))


def with_missing(rows: DataFrame, tokens: Sequence[str] = DEFAULT_TOKENS) -> DataFrame:
    """Add ``rejected`` and ``missing_columns`` for missing values and tokens."""
    flags = missing_flags(F.col("values"), tokens)
    names = F.filter(F.transform(F.arrays_zip(flags.alias("m"), F.col("header").alias("h")),
                                 lambda z: F.when(z["m"], z["h"])), lambda n: n.isNotNull())
    return rows.withColumn("rejected", F.exists(flags, lambda m: m)).withColumn("missing_columns", names)


def is_ragged(rows_fields: Column, header: Column) -> Column:
    """The row's field count differs from its header's."""
    return F.size(rows_fields) != F.coalesce(F.size(header), F.lit(0))


# ---------------------------------------------------------------- contract


def loan_contract(spark: SparkSession, tables_dir: str, drop_last: bool = False) -> DataFrame:
    """The LOAN_TAPE contract from the catalog; ``drop_last`` gives the 84-column report contract."""
    contract = ct.contract_from_catalog(
        read_table(spark, tables_dir, "catalog_assets"), read_table(spark, tables_dir, "catalog_relations"),
        read_table(spark, tables_dir, "catalog_attributes"), **LOAN_TAPE)
    if drop_last:
        # The contract is a few rows; one window over all of them finds the last position.
        last = F.max("position").over(Window.partitionBy())
        contract = contract.withColumn("_last", last).where(F.col("position") < F.col("_last")).drop("_last")
    return contract


def observed(lines: DataFrame) -> DataFrame:
    """Header fields of every file with position, name as written and normalised name."""
    h = headers(lines)
    return h.select("file_name", F.posexplode("header").alias("position", "column_name")).select(
        "file_name", F.col("position").cast("int").alias("position"), "column_name",
        F.upper(F.trim("column_name")).alias("normalized_name"), F.lit("string").alias("data_type"))


# ---------------------------------------------------------------- per-file checks


def empty_files(lines: DataFrame) -> DataFrame:
    """Per file: data rows and whether there are none."""
    counts = lines.groupBy("file_name").agg(F.count_if(F.col("line_no") > 1).alias("row_count"))
    return counts.withColumn("empty", F.col("row_count") == 0)


def reject_ratio(lines: DataFrame, tokens: Sequence[str] = DEFAULT_TOKENS, share: float = REJECT_SHARE) -> DataFrame:
    """Per file: rows, rows rejected for a missing value or a wrong field count, and the gate."""
    rows = with_missing(data_rows(lines), tokens)
    bad = F.col("rejected") | is_ragged(F.col("fields"), F.col("header"))
    per_file = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(bad).alias("rejected_rows"))
    files = lines.select("file_name").distinct()
    out = files.join(per_file, on="file_name", how="left").select(
        "file_name", F.coalesce("total_rows", F.lit(0)).alias("total_rows"),
        F.coalesce("rejected_rows", F.lit(0)).alias("rejected_rows"))
    return out.select(
        "file_name", "total_rows", "rejected_rows",
        F.when(F.col("total_rows") > 0, F.col("rejected_rows") / F.col("total_rows")).alias("reject_ratio"),
        (~(F.col("rejected_rows") > F.lit(share) * F.col("total_rows"))).alias("passed"))


def verdicts(lines: DataFrame, contract: DataFrame) -> DataFrame:
    """One verdict per file with every failure reason, sorted."""
    h = headers(lines)
    files = lines.select("file_name").distinct()
    empty = empty_files(lines).where("empty").select("file_name", F.lit("empty").alias("reason"))
    col_set = ct.column_set_findings(h, contract).where(~F.col("passed")).select(
        "file_name", F.lit("column_set").alias("reason"))
    col_order = ct.column_order_findings(h, contract).select("file_name").distinct().select(
        "file_name", F.lit("column_order").alias("reason"))
    ratio = reject_ratio(lines).where(~F.col("passed")).select("file_name", F.lit("reject_ratio").alias("reason"))
    reasons = empty.unionByName(col_set).unionByName(col_order).unionByName(ratio)
    grouped = reasons.groupBy("file_name").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    out = files.join(grouped, on="file_name", how="left").select(
        "file_name", F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons"))
    return out.withColumn("passed", F.size("reasons") == 0)


class LoanGateFailed(RuntimeError):
    """Raised after all verdicts are written when at least one file failed."""


def write_quality_gate(lines: DataFrame, contract: DataFrame, out_dir: str) -> DataFrame:
    """Write ``verdicts``, ``clean`` rows of passing files and ``rejects``; returns the verdicts as written."""
    verdict = written(verdicts(lines, contract), f"{out_dir}/verdicts")
    rows = with_missing(data_rows(lines))
    rejected = rows.where(F.col("rejected") | is_ragged(F.col("fields"), F.col("header")))
    write_partitioned(rejected.select("file_name", "line_no", "values", "missing_columns"),
                      f"{out_dir}/rejects", ["file_name"])
    clean = rows.where(~(F.col("rejected") | is_ragged(F.col("fields"), F.col("header"))))
    passing = verdict.where("passed").select("file_name")
    write_partitioned(clean.join(passing, on="file_name", how="left_semi").select("file_name", "line_no", "values"),
                      f"{out_dir}/clean", ["file_name"])
    return verdict


def run_quality_gate(lines: DataFrame, contract: DataFrame, out_dir: str) -> DataFrame:
    """:func:`write_quality_gate`, then raise if any file failed."""
    verdict = write_quality_gate(lines, contract, out_dir)
    failed = verdict.where(~F.col("passed")).count()
    if failed:
        raise LoanGateFailed(f"{failed} loan file(s) failed the quality gate; see {out_dir}/verdicts")
    return verdict


def report_rejects(lines: DataFrame) -> DataFrame:
    """Report-only check: every rejected data row of every file with its reason."""
    rows = data_rows(lines)
    missing = F.exists(F.col("fields"), lambda v: v.isNull() | v.isin(*REPORT_TOKENS))
    reason = F.when(is_ragged(F.col("fields"), F.col("header")), F.lit("ragged")).when(missing, F.lit("missing_value"))
    return rows.select("file_name", "line_no", reason.alias("reject_reason")).where(F.col("reject_reason").isNotNull())


def write_quality_report(lines: DataFrame, contract: DataFrame, out_dir: str, share: float = REJECT_SHARE) -> DataFrame:
    """Write ``rejects``, header ``order`` findings and ``verdicts`` of every file, and no clean rows.

    A file fails when more than ``share`` of its rows are rejected, or its header differs from the contract at any
    position, missing and further columns included. Returns the verdicts as written.
    """
    rejects = report_rejects(lines)
    write_partitioned(rejects.withColumn("_file", F.col("file_name")), f"{out_dir}/rejects", ["_file"])
    findings = written(ct.column_order_findings(headers(lines), contract, whole=True), f"{out_dir}/order")
    rows = lines.groupBy("file_name").agg(F.count_if(F.col("line_no") > 1).alias("total_rows"))
    bad = rejects.groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected_rows"))
    ordered = findings.groupBy("file_name").agg(F.count(F.lit(1)).alias("order_findings"))
    files = rows.join(bad, "file_name", "left").join(ordered, "file_name", "left").na.fill(0)
    passed = (F.col("rejected_rows") <= F.lit(share) * F.col("total_rows")) & (F.col("order_findings") == 0)
    return written(files.withColumn("passed", passed), f"{out_dir}/verdicts")


def run_quality_report(lines: DataFrame, contract: DataFrame, out_dir: str, share: float = REJECT_SHARE) -> DataFrame:
    """:func:`write_quality_report`, then raise if any file failed."""
    verdict = write_quality_report(lines, contract, out_dir, share)
    failed = verdict.where(~F.col("passed")).count()
    if failed:
        raise LoanGateFailed(f"{failed} loan file(s) failed the report-only check; see {out_dir}")
    return verdict


# ---------------------------------------------------------------- registered queries


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_lines")


def loan_csv_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of every loan row with its header name."""
    return cells(_lines(spark, tables_dir))


def observed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns every loan file has, from its header."""
    return observed(_lines(spark, tables_dir))


def contract_from_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loan tape column contract from the catalog export."""
    return loan_contract(spark, tables_dir)


def column_set_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: header column set against the contract."""
    return ct.column_set_findings(headers(_lines(spark, tables_dir)), loan_contract(spark, tables_dir))


def column_order_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: header positions whose name differs from the contract's."""
    return ct.column_order_findings(headers(_lines(spark, tables_dir)), loan_contract(spark, tables_dir))


def column_type_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: contract columns whose type differs from the type found."""
    lines = _lines(spark, tables_dir)
    return ct.column_type_findings(observed(lines), loan_contract(spark, tables_dir), lines)


def nullability_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract columns declared not nullable that hold NULLs in a file (names matched trimmed, any case)."""
    lines = _lines(spark, tables_dir)
    strict = loan_contract(spark, tables_dir).where(F.col("nullable") == F.lit(False)).select(
        F.col("column_name").alias("_contract_name"))
    c = aligned_cells(data_rows(lines)).withColumn("_norm", F.upper(F.trim("column_name")))
    hits = c.join(strict, F.col("_norm") == F.col("_contract_name"))
    counts = hits.groupBy("file_name", "_contract_name").agg(F.count_if(F.col("value").isNull()).alias("null_count"))
    return counts.where(F.col("null_count") > 0).select(
        "file_name", F.col("_contract_name").alias("column_name"), "null_count")


def loan_missing_value_rows(spark: SparkSession, tables_dir: str, tokens: Sequence[str] = DEFAULT_TOKENS) -> DataFrame:
    """Every loan row labelled clean or rejected for missing values."""
    rows = with_missing(data_rows(_lines(spark, tables_dir)), tokens)
    return rows.select("file_name", "line_no", "rejected", "missing_columns")


def loan_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan rows with fewer non-null fields than header columns."""
    rows = data_rows(_lines(spark, tables_dir))
    non_null = F.size(F.filter("values", lambda v: v.isNotNull())).cast("int")
    width = F.coalesce(F.size("header"), F.lit(0)).cast("int")
    return rows.select("file_name", "line_no", non_null.alias("non_null_count"), width.alias("column_count")).where(
        F.col("non_null_count") != F.col("column_count"))


def null_vs_empty_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problem loan rows classed as short ('null') or with an empty field ('empty')."""
    rows = data_rows(_lines(spark, tables_dir))
    short = F.size("fields") < F.coalesce(F.size("header"), F.lit(0))
    empty = F.exists("fields", lambda v: v.isNull() | v.rlike(r"^\s*$"))
    issue = F.when(short, F.lit("null")).when(empty, F.lit("empty"))
    return rows.select("file_name", "line_no", issue.alias("issue")).where(F.col("issue").isNotNull())


def fill_null_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan rows with a NULL field, NULLs written as empty strings."""
    rows = data_rows(_lines(spark, tables_dir))
    return rows.where(F.exists("values", lambda v: v.isNull())).select(
        "file_name", "line_no", F.transform("values", lambda v: F.coalesce(v, F.lit(""))).alias("values"))


def ragged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan rows whose field count differs from their header's."""
    rows = data_rows(_lines(spark, tables_dir))
    return rows.where(is_ragged(F.col("fields"), F.col("header"))).select(
        "file_name", "line_no", F.size("fields").cast("int").alias("field_count"),
        F.coalesce(F.size("header"), F.lit(0)).cast("int").alias("header_count"))


def empty_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan file: data rows and whether it is empty."""
    return empty_files(_lines(spark, tables_dir))


def all_null_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan file, every column without a value in any row."""
    c = aligned_cells(data_rows(_lines(spark, tables_dir)))
    stats = c.groupBy("file_name", "_pos").agg(
        F.first("column_name").alias("column_name"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.count_if(F.col("value").isNotNull() & F.col("value").rlike(r"^\s*$")).alias("empty_count"),
        F.count(F.lit(1)).alias("row_count"))
    return stats.where(F.col("null_count") + F.col("empty_count") == F.col("row_count")).select(
        "file_name", F.col("_pos").alias("position"), "column_name", "null_count", "empty_count", "row_count")


def reject_ratio_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan file: rejected share of rows and the 20% gate."""
    return reject_ratio(_lines(spark, tables_dir))


def file_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per loan file with all failure reasons."""
    return verdicts(_lines(spark, tables_dir), loan_contract(spark, tables_dir))


def loan_quality_gate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole gate, write its outputs and return the clean rows of the files that pass."""
    out_dir = out_dir or fresh_dir(spark, "loan-quality-gate")
    write_quality_gate(_lines(spark, tables_dir), loan_contract(spark, tables_dir), out_dir)
    return read_partitioned(spark, f"{out_dir}/clean", "file_name string, line_no int, values array<string>").select(
        "file_name", "line_no", "values")


def loan_quality_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the report-only check of every loan file and return its rejected rows with their reason."""
    out_dir = out_dir or fresh_dir(spark, "loan-quality-report")
    write_quality_report(_lines(spark, tables_dir), loan_contract(spark, tables_dir, drop_last=True), out_dir)
    return read_written(spark, f"{out_dir}/rejects", "file_name string, line_no int, reject_reason string")


def distinct_loan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First occurrence of each distinct field list per file, with the number of copies."""
    rows = data_rows(_lines(spark, tables_dir))
    groups = rows.groupBy("file_name", "fields").agg(F.min("line_no").alias("line_no"),
                                                     F.count(F.lit(1)).alias("copies"))
    return groups.select("file_name", "line_no", "copies")


def clean_loan_strings(spark: SparkSession, tables_dir: str, preset: str = "invisible") -> DataFrame:
    """Every loan cell trimmed and cleaned with a preset."""
    c = cells(_lines(spark, tables_dir))
    return c.select("file_name", "line_no", "position", clean_string(F.col("value"), preset).alias("value"))


def loan_column_profile_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Per loan file and column: rows, NULLs and approximate distinct values."""
    c = aligned_cells(data_rows(_lines(spark, tables_dir)))
    stats = c.groupBy("file_name", "_pos").agg(
        F.first("column_name").alias("column_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    return stats.select("file_name", (F.col("_pos") + 1).cast("int").alias("position"), "column_name",
                        "row_count", "null_count", "approx_distinct")


def _named(rows: DataFrame, name: str) -> Column:
    idx = F.array_position(F.transform("header", lambda h: F.upper(F.trim(h))), name)
    return F.when(idx > 0, F.try_element_at(F.col("values"), idx.cast("int")))


def _loan_statuses(lines: DataFrame) -> DataFrame:
    """``loan_num, report_date, primary_status`` and place of every data row that has all three."""
    rows = data_rows(lines)
    picked = rows.select("file_name", "line_no", _named(rows, "LOAN_NUM").alias("loan_num"), _named(rows, "REPORT_DATE").alias("_date"),
                         _named(rows, "PRIMARY_STATUS").alias("primary_status"))
    usable = F.col("loan_num").isNotNull() & ~F.col("loan_num").isin(*DEFAULT_TOKENS) \
        & F.col("primary_status").isNotNull() & ~F.col("primary_status").isin(*DEFAULT_TOKENS) \
        & F.col("_date").rlike(r"^\d{4}-\d{2}-\d{2}$")
    return picked.where(usable).withColumn("report_date", F.try_to_date(F.col("_date"), "yyyy-MM-dd")).where("report_date is not null").drop("_date")


def loan_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of each loan's primary status across the monthly tapes."""
    dated = _loan_statuses(_lines(spark, tables_dir)).withColumnRenamed("report_date", "effective_date")
    per_date = dated.groupBy("loan_num", "effective_date").agg(F.max("primary_status").alias("primary_status"))
    # One row per loan and day, so no loan has more rows than a task can sort.
    kept = state_history(per_date, ["loan_num"], ["effective_date"], "effective_date", ["primary_status"])
    return kept.select(
        "loan_num", "primary_status", "effective_date",
        F.date_sub(F.col("_next_ts"), 1).alias("expiration_date"),
        F.when(F.col("_is_last"), F.lit("Y")).otherwise(F.lit("N")).alias("current_yn"))


def roll_rates(lines: DataFrame) -> DataFrame:
    """How many loans moved from each status to each other between one report date and the next.

    The last row of a loan and date in the order of files and lines counts. A loan that only one of the dates has is
    listed with a null status for the other. ``rate`` is the share of all loans that had ``from_status``.
    """
    last = _loan_statuses(lines).groupBy("loan_num", "report_date").agg(
        F.max_by("primary_status", F.struct("file_name", "line_no")).alias("status"))
    # One row for each day on which a tape was reported.
    order = Window.orderBy("report_date")
    dates = last.select("report_date").distinct().select(
        "report_date", F.lag("report_date").over(order).alias("earlier"), F.lead("report_date").over(order).alias("later"))
    dated = last.join(F.broadcast(dates), "report_date")
    none = F.lit(None).cast("string")
    steps = (dated.where("later is not null").select("loan_num", "report_date", F.col("later").alias("next_date"), F.col("status").alias("_from"), none.alias("_to"))
             .unionByName(dated.where("earlier is not null").select("loan_num", F.col("earlier").alias("report_date"), F.col("report_date").alias("next_date"),
                                                                    none.alias("_from"), F.col("status").alias("_to"))))
    moves = (steps.groupBy("loan_num", "report_date", "next_date").agg(F.max("_from").alias("from_status"), F.max("_to").alias("to_status"))
             .groupBy("report_date", "next_date", "from_status", "to_status").agg(F.count(F.lit(1)).alias("loans")))
    of_status = F.sum("loans").over(Window.partitionBy("report_date", "from_status"))
    return moves.withColumn("rate", F.when(F.col("from_status").isNotNull(), F.col("loans") / of_status))


def loan_roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves of loans between statuses from one monthly tape to the next."""
    return roll_rates(_lines(spark, tables_dir))


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inbound consent and loan file with its batch, line count, byte count and header-only flag."""
    size = F.octet_length("line") + 1
    consent = read_table(spark, tables_dir, "consent_lines").groupBy("file_name").agg(
        F.lit("consent").alias("source"), F.max("batch_id").alias("batch_id"),
        F.count(F.lit(1)).alias("line_count"), F.sum(size).alias("byte_count"))
    loans = _lines(spark, tables_dir).groupBy("file_name").agg(
        F.lit("loan").alias("source"), F.lit(None).cast("string").alias("batch_id"),
        F.count(F.lit(1)).alias("line_count"), F.sum(size).alias("byte_count"))
    out = consent.withColumn("header_only", F.lit(False)).unionByName(
        loans.withColumn("header_only", F.col("line_count") == 1))
    return out.select("source", "file_name", "batch_id", "line_count", F.col("byte_count").cast("bigint"), "header_only")


# Reference SQL (DuckDB) for the line-level loan checks, used by the tests.
EMPTY_FILE_CHECK_SQL = """
SELECT file_name, count(*) FILTER (WHERE line_no > 1) AS row_count,
       count(*) FILTER (WHERE line_no > 1) = 0 AS empty
FROM loan_lines GROUP BY file_name
"""

FILE_INVENTORY_SQL = """
SELECT 'consent' AS source, file_name, max(batch_id) AS batch_id, count(*) AS line_count,
       CAST(sum(strlen(line) + 1) AS BIGINT) AS byte_count, false AS header_only
FROM consent_lines GROUP BY file_name
UNION ALL
SELECT 'loan' AS source, file_name, NULL AS batch_id, count(*) AS line_count,
       CAST(sum(strlen(line) + 1) AS BIGINT) AS byte_count, count(*) = 1 AS header_only
FROM loan_lines GROUP BY file_name
"""
