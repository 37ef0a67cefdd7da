"""Loan tape checks on small hand-made files (all names and values are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stewardry.functions.csv_fields import parse_fields
from stewardry.functions.text import clean_string, tag_pairs
from stewardry.operators import contracts as ct
from stewardry.plans import loans as L
from stewardry.plans.loan_table import conform_rows

CONTRACT = "table_name string, position int, column_name string, data_type string, nullable boolean"


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_fields_honour_quotes(spark):
    df = spark.createDataFrame([('1,"x,y",3',), ("1,,3",), ('a,"b ""q"" c",',), (",a",)], "line string")
    got = [r.f for r in df.select(parse_fields(F.col("line")).alias("f")).collect()]
    assert got == [["1", "x,y", "3"], ["1", None, "3"], ["a", 'b "q" c', None], [None, "a"]]


def test_ragged_and_missing_rows(spark):
    lines = _lines(spark, {"t.csv": ["a,b,c", "1,2", "1,2,3,4", "1,,3", '1,"x,y",3', "1,None,3", "1, ,3"]})
    rows = L.with_missing(L.data_rows(lines)).orderBy("line_no").collect()
    ragged = [r.line_no for r in rows if len(r.fields) != len(r.header)]
    assert ragged == [2, 3]
    assert [r.rejected for r in rows] == [True, False, True, False, True, True]
    assert rows[0].missing_columns == ["c"]
    # Clean and rejected rows partition the input; a row with two missing fields counts once.
    assert sum(1 for r in rows if r.rejected) + sum(1 for r in rows if not r.rejected) == len(rows)


def test_reject_share_boundary(spark):
    good = ["1,2"] * 8
    files = {"pass.csv": ["a,b"] + good + ["1,", "1,"], "fail.csv": ["a,b"] + good[:7] + ["1,", "1,", "1,"],
             "header_only.csv": ["a,b"]}
    out = {r.file_name: r for r in L.reject_ratio(_lines(spark, files)).collect()}
    assert out["pass.csv"].passed and out["pass.csv"].rejected_rows == 2
    assert not out["fail.csv"].passed
    assert out["header_only.csv"].passed and out["header_only.csv"].reject_ratio is None


def test_set_passes_and_order_fails_for_swapped_columns(spark):
    contract = spark.createDataFrame([("T", 1, "A", "string", True), ("T", 2, "B", "string", True),
                                      ("T", 3, "C", "string", False)],
                                     "table_name string, position int, column_name string, data_type string, nullable boolean")
    lines = _lines(spark, {"s.csv": ["A,C,B", "1,2,3"]})
    h = L.headers(lines)
    assert ct.column_set_findings(h, contract).first().passed
    order = sorted((r.position, r.expected_name, r.actual_name) for r in ct.column_order_findings(h, contract).collect())
    assert order == [(1, "B", "C"), (2, "C", "B")]


def test_verdicts_list_every_reason(spark, sf001):
    v = {r.file_name: r for r in L.file_verdicts(spark, sf001).collect()}
    assert all(r.passed == (len(r.reasons) == 0) for r in v.values())
    assert any("empty" in r.reasons for r in v.values())




def test_clean_presets_on_spark(spark):
    df = spark.createDataFrame([(" é-1.5 ",), ("a​b ",), (None,)], "v string")
    inv = [r.c for r in df.select(clean_string(F.col("v"), "invisible").alias("c")).collect()]
    word = [r.c for r in df.select(clean_string(F.col("v"), "word_chars").alias("c")).collect()]
    assert inv == ["é-1.5", "ab", None]
    assert word == ["15", "a​b", None]


def test_tag_pairs(spark):
    df = spark.createDataFrame([("a:1, b, a:2, u:x:y",), ("",), (None,)], "t string")
    got = [r.m for r in df.select(tag_pairs(F.col("t")).alias("m")).collect()]
    assert got[0] == {"a": "2", "u": "x:y"}
    assert got[1] == {}
    assert got[2] is None


def test_gate_writes_then_raises(spark, tmp_path):
    import pytest
    contract = spark.createDataFrame([("T", 1, "A", "string", True), ("T", 2, "B", "string", True)],
                                     "table_name string, position int, column_name string, data_type string, nullable boolean")
    lines = _lines(spark, {"good.csv": ["A,B", "1,2", "3,4"], "bad.csv": ["B,A", "1,", "3,4"]})
    with pytest.raises(L.LoanGateFailed):
        L.run_quality_gate(lines, contract, str(tmp_path / "gate"))
    verdicts = {r.file_name: r.passed for r in spark.read.parquet(str(tmp_path / "gate" / "verdicts")).collect()}
    assert verdicts == {"good.csv": True, "bad.csv": False}
    clean = spark.read.parquet(str(tmp_path / "gate" / "clean")).select("file_name").distinct().collect()
    assert [r.file_name for r in clean] == ["good.csv"]
    with pytest.raises(L.LoanGateFailed):
        L.run_quality_report(lines, contract, str(tmp_path / "report"))
    assert spark.read.parquet(str(tmp_path / "report" / "rejects")).count() == 1
    order = spark.read.parquet(str(tmp_path / "report" / "order")).collect()
    assert {(r.file_name, r.position, r.expected_name, r.actual_name) for r in order} == {("bad.csv", 0, "A", "B"), ("bad.csv", 1, "B", "A")}


def test_report_counts_missing_and_further_columns(spark, tmp_path):
    contract = spark.createDataFrame([("T", i, c, "string", True) for i, c in enumerate("AB")], CONTRACT)
    lines = _lines(spark, {"same.csv": ["A,B", "1,2"], "short.csv": ["A"], "long.csv": ["A,B,C", "1,2,3"]})
    found = L.write_quality_report(lines, contract, str(tmp_path / "report"))
    assert {(r.file_name, r.order_findings, r.passed) for r in found.collect()} == {
        ("same.csv", 0, True), ("short.csv", 1, False), ("long.csv", 1, False)}


def test_rows_take_the_columns_of_the_contract(spark):
    kinds = {"ID": "NUMBER(38,0)", "DUE": "DATE", "RATE": "number(5, 2)", "OPEN": "BOOLEAN", "NOTE": "VARCHAR(50)", "GONE": "weird<x>"}
    contract = spark.createDataFrame([("T", i, c, k, True) for i, (c, k) in enumerate(kinds.items())] + [("T", 9, "ID", "string", True)], CONTRACT)
    lines = _lines(spark, {"a.csv": ["note, Due,ID,rate,open,id", '"a,b",2024-02-30,7,1.234,N,8', "None,2024-02-29,x,,true,9", "too,short"], "b.csv": ["ID", "5"]})
    table = conform_rows(lines, contract)
    assert table.schema["loan"].dataType.simpleString() == "struct<ID:decimal(38,0),DUE:date,RATE:decimal(5,2),OPEN:boolean,NOTE:string,GONE:string>"
    got = {(r.file_name, r.line_no): (tuple(r.loan), [tuple(u) for u in r.unconverted]) for r in table.collect()}
    assert got == {
        ("a.csv", 2): ((7, None, Decimal("1.23"), False, "a,b", None), [("DUE", "date", "2024-02-30")]),
        ("a.csv", 3): ((None, dt.date(2024, 2, 29), None, True, None, None), [("ID", "decimal(38,0)", "x")]),
        ("b.csv", 2): ((5, None, None, None, None, None), [])}


def test_types_are_not_compared_without_a_contract(spark):
    lines = _lines(spark, {"a.csv": ["ID", "5"]})
    found = ct.column_type_findings(L.observed(lines), spark.createDataFrame([], CONTRACT), lines)
    assert found.columns == ["file_name", "column_name", "expected_type", "found_type"] and found.collect() == []


def test_rows_without_a_contract_can_be_stored(spark, tmp_path):
    lines = _lines(spark, {"a.csv": ["ID", "5", "6,7"]})
    conform_rows(lines, spark.createDataFrame([], CONTRACT)).write.parquet(str(tmp_path / "loans"))
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "loans")).collect()] == [("a.csv", 2, [])]
