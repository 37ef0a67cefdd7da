"""Unusual but possible input: it must neither stop a job nor change another row's result. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stewardry.functions import consent_json as cj
from stewardry.functions.csv_fields import parse_fields
from stewardry.functions.text import clean_string
from stewardry.functions.typing import CONSENT_FLAGS, utc_timestamp
from stewardry.operators.history import flag_null_regressions
from stewardry.operators.sequence import attach_hot_flag
from stewardry.plans.consent_prepare import align_keys
from stewardry.plans.history_jobs import source_split
from stewardry.streaming.topic import classify_records, project_messages


def test_long_quoted_field(spark):
    line = 'a,"' + "x" * 1_000_000 + '""y",b'
    fields = spark.createDataFrame([(line,)], "line string").select(parse_fields(F.col("line")).alias("f")).first()["f"]
    assert [len(f) for f in fields] == [1, 1_000_002, 1]


@pytest.mark.parametrize("line, single", [
    ('{"a":1}', True), (' {"a":[{"b":"}]"}]}\t', True), ('{"a":"} {"}', True),
    ('{"a":1}{"b":2}', False), ('{"a":1}}', False), ('{"a":1} more }', False), ('{"a":1},{"b":2}', False),
    ('{"a":1}] [{"b":2}', False), ('{"a":1},"b":{"c":2}', False), ("", False), ("[]", False),
])
def test_one_object_per_line(spark, line, single):
    text = F.col("line")
    row = spark.createDataFrame([(line,)], "line string").select(cj.is_single_object(text, cj.parse(text)).alias("ok")).first()
    assert row["ok"] is single


@pytest.mark.parametrize("hot_rows", [0, 1000])
def test_stored_row_comes_first_whatever_its_time(spark, hot_rows):
    flag, others = CONSENT_FLAGS[0], CONSENT_FLAGS[1:]
    rows = spark.createDataFrame(
        [("p", 0, dt.datetime(2024, 5, 1), "Y"), ("p", 1, dt.datetime(2024, 1, 1), None)],
        f"phone_no string, _src int, effective_ts timestamp, {flag} string").withColumns({c: F.lit(None).cast("string") for c in others})
    found = flag_null_regressions(attach_hot_flag(rows, ["phone_no"], hot_rows), ["phone_no"], ["_src", "effective_ts"], CONSENT_FLAGS, "last_known", source_split())
    assert {r["_src"]: list(r["_regressed_flags"]) for r in found.collect()}[1] == [flag]


def test_topic_bytes_that_are_not_utf8(spark):
    records = spark.createDataFrame(
        [(bytearray(b"\xff1"), bytearray(b'{"a":"\xff"}'), "t", 0, 1, dt.datetime(2024, 1, 1), [])],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, headers array<struct<key:string,value:binary>>")
    assert project_messages(records).first()["key_text"] == "�1"
    assert classify_records(records).first()["reject_reason"] == "invalid_json"


def test_only_blanks_are_trimmed(spark):
    assert spark.range(1).select(clean_string(F.lit("  abc \r"))).first()[0] == "abc "


def test_instants_without_a_zone_are_utc(spark):
    text = spark.range(1).select(utc_timestamp(dt.datetime(2024, 3, 31, 23, 59, 59)).cast("string")).first()[0]
    assert text == "2024-03-31 23:59:59"


def test_many_keys_are_aligned(spark):
    lines = spark.createDataFrame([("f", 1, "{" + ",".join(f'"k{i}":{i}' for i in range(12_000)) + "}"), ("f", 2, '{"other":null}')], "file_name string, line_no int, line string")
    rows = {r["line_no"]: r["fields"] for r in align_keys(lines).collect()}
    assert len(rows[1]) == len(rows[2]) == 12_001 and rows[2]["k5"] == "" and rows[2]["other"] is None
