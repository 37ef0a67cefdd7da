"""Jobs on small tables written by the tests, with results worked out by hand. All rows are made up."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stewardry.functions.typing import HISTORY_COLUMNS
from stewardry.plans import consent_prepare as cp
from stewardry.plans import governance as gov
from stewardry.plans import history_audit as audit
from stewardry.plans import history_jobs as hj
from stewardry.plans import loans

LINES = "file_name string, line_no int, line string"


def tables(spark, **frames):
    folder = tempfile.mkdtemp(prefix="run-")
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


@pytest.fixture(scope="module")
def tapes(spark):
    files = {"a.csv": ["Id, amt ,note", "1,5,", "1,5,", "2, ,", "3", "4,x,y,z"], "b.csv": ["ID,AMT,NOTE"], "c.csv": ["ID,AMT,NOTE", "1,2,3"]}
    ids = loans.LOAN_TAPE
    columns = [("c1", "id", "1", "VARCHAR(50)", "false"), ("c2", "Amt ", "2", "number", "No"), ("c3", "note", "3", None, "yes")]
    attributes = [(i, kind, value) for i, _, *values in columns
                  for kind, value in zip(("Original Position", "Technical Data Type", "Is Nullable"), values) if value]
    return tables(
        spark,
        loan_lines=([(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)], LINES),
        catalog_assets=([("t", ids["table_name"], ids["domain_id"], ids["community_id"]), ("h", "CONSENT_HISTORY", "d", "k"),
                         *((i, name, None, None) for i, name, *_ in columns)], "id string, name string, domain_id string, community_id string"),
        catalog_relations=([(i, "t", ids["relation_type_id"]) for i in ("c1", "c2", "c3", "c3")] + [("c2", "h", "other")],
                           "source_id string, target_id string, relation_type_id string"),
        catalog_attributes=(attributes + [("c1", "Description", "loan id"), ("c2", "Description", "old")], "asset_id string, type_name string, value string"),
        lineage_manifests=([("m1", "b1", '[{"transformed_column_name": "amt", "description": "amount", "transformation_logic": "copy"}]'),
                            ("m2", "b0", '[{"transformed_column_name": "AMT", "description": "older"}]')], "manifest_path string, batch_id string, body string"),
        ddl_lines=([("x.sql", 1, "AMT number WITH MASKING POLICY P_SPII_1,")], "file string, line_no int, line string"))


def test_contract_and_observed_columns(spark, tapes):
    assert rows(loans.contract_from_catalog(spark, tapes)) == [
        ("LOAN_TAPE", 1, "ID", "VARCHAR(50)", False), ("LOAN_TAPE", 2, "AMT", "number", False),
        ("LOAN_TAPE", 3, "NOTE", "Data type missing in catalog", True)]
    assert rows(loans.observed_columns(spark, tapes).where("file_name = 'a.csv'"), "position", "column_name", "normalized_name") == [
        (0, "Id", "ID"), (1, " amt ", "AMT"), (2, "note", "NOTE")]
    types = rows(loans.column_type_check(spark, tapes).where("file_name = 'b.csv'"), "column_name", "found_type")
    assert types == [("AMT", "string"), ("NOTE", "string")]


def test_row_checks(spark, tapes):
    assert rows(loans.nullability_check(spark, tapes)) == [("a.csv", "AMT", 1)]
    assert rows(loans.loan_incomplete_rows(spark, tapes)) == [("a.csv", 2, 2, 3), ("a.csv", 3, 2, 3), ("a.csv", 4, 2, 3), ("a.csv", 5, 1, 3)]
    assert rows(loans.null_vs_empty_split(spark, tapes)) == [("a.csv", 2, "empty"), ("a.csv", 3, "empty"), ("a.csv", 4, "empty"), ("a.csv", 5, "null")]
    assert rows(loans.fill_null_rejects(spark, tapes)) == [
        ("a.csv", 2, ["1", "5", ""]), ("a.csv", 3, ["1", "5", ""]), ("a.csv", 4, ["2", " ", ""]), ("a.csv", 5, ["3", "", ""])]
    assert rows(loans.distinct_loan_rows(spark, tapes)) == [("a.csv", 2, 2), ("a.csv", 4, 1), ("a.csv", 5, 1), ("a.csv", 6, 1), ("c.csv", 2, 1)]
    profile = rows(loans.loan_column_profile_approx(spark, tapes).where("file_name = 'a.csv'"))
    assert profile == [("a.csv", 1, "Id", 5, 0, 4), ("a.csv", 2, " amt ", 5, 1, 3), ("a.csv", 3, "note", 5, 4, 1)]
    assert rows(loans.loan_quality_gate(spark, tapes)) == [("c.csv", 2, ["1", "2", "3"])]


def test_columns_without_values(spark):
    folder = tables(spark, loan_lines=([("a.csv", 1, "x,y"), ("a.csv", 2, "1,"), ("a.csv", 3, "2, ")], LINES))
    assert rows(loans.all_null_columns(spark, folder)) == [("a.csv", 1, "y", 1, 1, 2)]


def test_loan_status_history(spark):
    dates = [("2024-01-31", "OPEN"), ("2024-02-29", "OPEN"), ("2024-03-31", "PAID")]
    lines = [("a.csv", 1, "LOAN_NUM,REPORT_DATE,PRIMARY_STATUS"), *(("a.csv", i + 2, f"7,{d},{s}") for i, (d, s) in enumerate(dates))]
    assert rows(loans.loan_status_history(spark, tables(spark, loan_lines=(lines, LINES)))) == [
        ("7", "OPEN", dt.date(2024, 1, 31), dt.date(2024, 3, 30), "N"), ("7", "PAID", dt.date(2024, 3, 31), None, "Y")]


def test_data_dictionary(spark, tapes):
    found = rows(gov.data_dictionary(spark, tapes), "table_id", "column_id", "position", "description", "transformation_logic", "sensitivity")
    assert found == [("h", "c2", 2, "amount", "copy", "SENSITIVE"), ("t", "c1", 1, "loan id", None, None),
                     ("t", "c2", 2, "old", None, "SENSITIVE"), ("t", "c3", 3, None, None, None)]


def test_tags_from_tickets(spark):
    text = "Database: D\r\nTable: T\nTags: "
    tickets = [("1", "N1", "high", "ann", text + "a:1, b:2,none,a:3"), ("2", "N2", "low", "bob", text + "b:9"), ("3", "N3", "low", "eve", "Tags: a:5")]
    calls = [("r1", '{"ticket_id": "1"}'), ("r2", '{"body": "{\\"ticket_id\\": \\"2\\"}"}'), ("r3", '{"body": {}}'), ("r4", "oops"), ("r5", '{"ticket_id": "8"}'), ("r6", '{"ticket_id": "3"}')]
    at = [dt.datetime(2024, 1, i + 1) for i in range(len(calls))]
    folder = tables(spark, tickets=(tickets, "ticket_id string, number string, priority string, sys_created_by string, description string"),
                    webhook_events=([(r, t, p) for (r, p), t in zip(calls, at)], "request_id string, received_at timestamp, payload string"))
    assert rows(gov.ticket_tag_pairs(spark, folder), "ticket_id", "database", "table_name", "tags") == [
        ("1", "D", "T", {"a": "3", "b": "2"}), ("2", "D", "T", {"b": "9"}), ("3", None, None, {"a": "5"})]
    assert rows(gov.webhook_ticket_lookup(spark, folder), "request_id", "lookup", "number") == [
        ("r1", "found", "N1"), ("r2", "found", "N2"), ("r3", "missing", None), ("r4", "missing", None), ("r5", "unknown", None), ("r6", "found", "N3")]
    assert rows(gov.ticket_tag_requests(spark, folder), "request_id", "status_code", "database", "requested_by") == [
        ("r1", 200, "D", "ann"), ("r2", 200, "D", "bob"), ("r3", 400, None, None), ("r4", 500, None, None), ("r5", 500, None, None), ("r6", 200, None, "eve")]
    assert rows(gov.table_tag_state(spark, folder), "database", "table_name", "tag_key", "tag_value", "ticket_number") == [
        ("D", "T", "a", "3", "N1"), ("D", "T", "b", "9", "N2")]


def versions(spark, *starts):
    """History rows of (phone, id, start, flag); all other columns are null."""
    types = {"effective_ts": "timestamp", "expiration_ts": "timestamp"}
    base = spark.createDataFrame(starts, "phone_no string, id string, effective_ts timestamp, promo_consent_yn string, current_yn string")
    number = ("application_id", "uai_id", "customer_account_lookup_id")
    kind = lambda c: types.get(c) or ("timestamp" if c.endswith("_ts") else "bigint" if c in number else "int" if c.endswith("TIMESTAMP") else "string")
    return base.select(*[F.col(c) if c in base.columns else F.lit(None).cast(kind(c)).alias(c) for c in HISTORY_COLUMNS])


def test_history_repair(spark):
    at = lambda s, ms=0: dt.datetime(2024, 1, 1, 0, 0, s, ms * 1000)
    history = versions(spark, ("p", "1", at(1), "Y", "Y"), ("p", "2", at(1, 5), "N", "Y"), ("p", "3", at(9, 7), "N", "N"),
                       ("p", "3", at(9, 7), "N", "N"), ("q", "4", at(2), None, "N"))
    for hot in (0, 100):
        repaired, aside = audit.repair(history, hot)
        assert rows(repaired, "phone_no", "id", "expiration_ts", "current_yn") == [
            ("p", "2", at(8, 999), "N"), ("p", "3", None, "Y"), ("q", "4", None, "Y")]
        assert rows(aside, "id") == [("1",), ("3",)]
    again, aside = audit.repair(repaired)
    assert Counter(again.collect()) == Counter(repaired.collect()) and aside.isEmpty()


def test_state_changes_and_audit(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    folder = tempfile.mkdtemp(prefix="run-")
    versions(spark, ("p", "1", day(1), "Y", "N"), ("p", "2", day(3), "N", "Y"), ("q", "3", day(5), None, "Y")).write.parquet(f"{folder}/consent_history.parquet")
    assert rows(audit.consent_state_as_of(spark, folder, day(2)), "phone_no", "promo_consent_yn") == [("p", "Y")]
    changes = audit.daily_consent_changes(spark, folder)
    assert changes.count() == 1 and {"promo_consent_yn", "Y", "N"} <= set(map(str, changes.first()))
    spark.createDataFrame([("edw", "consent_history", dt.datetime(2024, 1, 2, 3))], "schema_name string, table_name string, load_end_time timestamp").write.parquet(f"{folder}/load_audit.parquet")
    root = tempfile.mkdtemp(prefix="run-")
    assert gov.dated_export(spark, folder, now=day(3), export_root=root).isEmpty()
    assert gov.dated_export(spark, folder, now=day(2), export_root=root).count() == 3
    assert spark.read.parquet(f"{root}/20240101").count() == 3


def test_batch_list(spark):
    lines = spark.createDataFrame([("b1", "f", 2, "x"), ("b1", "f", 1, None), ("b2", "g", 1, "y"), ("b3", "h", 1, "z")], "batch_id string, " + LINES)
    assert rows(cp.scan_batches(lines, ["b1", "b3", "b9"]), "file_name", "line_no", "ordinal") == [("f", 1, 1), ("f", 2, 2), ("h", 1, 3)]
    for empty in ([], lines.limit(0)):
        with pytest.raises(ValueError):
            cp.scan_batches(lines, empty)


def test_json_scan_keeps_odd_names(spark):
    lines = spark.createDataFrame([("b", "f", 1, '{"it\'s": 1, "VOIDED": null, "OBJECT": {"VOID": "x"}}'), ("b", "f", 2, "{oops")], "batch_id string, " + LINES)
    found = {r.line_no: r for r in cp.infer_json(lines).collect()}
    assert (found[1]["it's"], found[1]["VOIDED"], found[1]["OBJECT"]["VOID"]) == (1, None, "x")
    assert found[2]["_corrupt_record"] == "{oops"


def test_consent_rows_across_jobs(spark, sf0001):
    """Jobs that state one fact in two ways agree on the shared tables."""
    summary = cp.validation_summary(spark, sf0001)
    assert summary.where("records != valid + invalid_json + required + sentinel + mismatch or failed != (valid = 0)").isEmpty()
    before, after = cp.flatten_consent_paths(spark, sf0001), cp.consent_prepare(spark, sf0001)
    columns = [c for c in after.columns if c not in ("file_name", "line_no")]
    assert Counter(cp.dropped_rows_diff(spark, sf0001).collect()) == Counter(set(before.select(*columns).collect()) - set(after.select(*columns).collect()))
    phones = {r.phoneNumber for r in after.select("phoneNumber").collect()} - {None}
    stored = hj.current_consent_rows(spark, sf0001).collect()
    assert Counter(hj.affected_current_rows(spark, sf0001).collect()) == Counter(r for r in stored if r.phone_no in phones)
    quarantined = cp.reject_quarantine_write(spark, sf0001).select("file_name", "line_no", "reject_reason")
    assert Counter(quarantined.collect()) == Counter(
        cp.classify_consent_lines(spark, sf0001).where("reject_reason is not null").select("file_name", "line_no", "reject_reason").collect())
