"""Topic record projection and frame splitting on made-up records."""

import datetime as dt
import json
import struct
import tempfile
from collections import Counter

from py4j.protocol import Py4JJavaError

from stewardry.functions.avro_values import to_json_text
from stewardry.streaming import topic


def _records(spark):
    ts = dt.datetime(2024, 1, 1)
    framed = bytes([0, 0, 0, 1, 44]) + b"payload"
    rows = [(b"2025550100", b"{}", "t", 0, 1, ts, 0, [("h", b"x"), ("h", b"y")]),
            (None, None, "t", 0, 2, ts, 0, []),
            (b"k", framed, "t", 1, 1, ts, 0, [])]
    schema = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
              "timestampType int, headers array<struct<key:string,value:binary>>")
    return spark.createDataFrame(rows, schema)


def test_projection_keeps_nulls_and_headers(spark):
    got = {(r.partition, r.offset): r for r in topic.project_messages(_records(spark)).collect()}
    first = got[(0, 1)]
    assert first.key_text == "2025550100" and first.value_hex == "7b7d"
    assert [h.value for h in first.headers] == [b"x", b"y"]
    tomb = got[(0, 2)]
    assert tomb.key_text is None and tomb.value_hex is None and tomb.headers == []


def test_frames_are_split_and_looked_up(spark):
    registry = spark.createDataFrame([(300, '{"type": "string"}')], "schema_id int, schema string")
    got = {(r.partition, r.offset): r for r in topic.decode_frames(_records(spark), registry).collect()}
    assert got[(1, 1)].framed and got[(1, 1)].schema_id == 300
    assert got[(0, 1)].status == "not_framed" and not got[(0, 1)].framed
    assert got[(1, 1)].status == "unreadable"  # the letter p is no length of a text


def test_exported_schemas_are_found_for_framed_messages(spark, sf0001):
    rows = topic.consent_topic_decode(spark, sf0001).collect()
    schemas = {r.schema_id: r.schema for r in spark.read.parquet(f"{sf0001}/message_schemas.parquet").collect()}
    messages = spark.read.parquet(f"{sf0001}/framed_messages.parquet").collect()
    ids = {(r.partition, r.offset): int.from_bytes(r.value[1:5], "big") for r in messages if r.value and len(r.value) >= 5 and r.value[0] == 0}
    assert len(rows) == len(messages) and any(r.schema for r in rows)
    for r in rows:
        own = ids.get((r.partition, r.offset))
        assert (r.framed, r.schema_id, r.schema) == (own is not None, own, schemas.get(own))
        assert (r.status == "not_framed") == (own is None) and (r.status == "unknown_schema") == (own is not None and own not in schemas)


def test_decoded_messages_equal_those_of_the_java_library(spark, sf0001):
    avro, jvm = spark._jvm.org.apache.avro, spark._jvm
    readers = {}
    for r in spark.read.parquet(f"{sf0001}/message_schemas.parquet").collect():
        readers[r.schema_id] = avro.generic.GenericDatumReader(jvm.org.apache.avro.Schema.Parser().parse(r.schema))
    values = {(r.partition, r.offset): r.value for r in spark.read.parquet(f"{sf0001}/framed_messages.parquet").collect()}
    statuses = Counter()
    for r in topic.consent_topic_decode(spark, sf0001).where("schema is not null").collect():
        decoder = avro.io.DecoderFactory.get().binaryDecoder(values[r.partition, r.offset][5:], None)
        try:
            expected = json.loads(readers[r.schema_id].read(None, decoder).toString())
        except Py4JJavaError:  # cut short
            expected = None
        assert (json.loads(r.decoded) if r.decoded else None) == expected
        statuses[r.status] += 1
    assert statuses["decoded"] > statuses["unreadable"] > 0


def test_avro_values_of_every_type():
    schema = {"type": "record", "name": "a.Node", "fields": [
        {"name": "n", "type": "long"}, {"name": "x", "type": "double"}, {"name": "raw", "type": "bytes"},
        {"name": "tags", "type": {"type": "map", "values": "int"}}, {"name": "code", "type": {"type": "fixed", "name": "Code", "size": 2}},
        {"name": "kind", "type": {"type": "enum", "name": "Kind", "symbols": ["A", "B"]}},
        {"name": "list", "type": {"type": "array", "items": "boolean"}}, {"name": "next", "type": ["null", "Node"]}]}
    inner = b"\x01" + struct.pack("<d", float("nan")) + b"\x00" + b"\x00" + b"zz" + b"\x00" + b"\x00" + b"\x00"
    outer = (b"\xac\x02" + struct.pack("<d", 0.5) + b"\x04\xff\x00" + b"\x01\x06\x02k\x03\x00" + b"ab" + b"\x02" + b"\x04\x01\x00\x00" + b"\x02")
    text = json.dumps(schema)
    assert json.loads(to_json_text(outer + inner, text)) == {
        "n": 150, "x": 0.5, "raw": "\xff\x00", "tags": {"k": -2}, "code": "ab", "kind": "B", "list": [True, False],
        "next": {"n": -1, "x": "nan", "raw": "", "tags": {}, "code": "zz", "kind": "A", "list": [], "next": None}}
    for broken in (outer, outer + inner[:-1], outer + inner + b"\x00", b"", b"\xff" * 40):
        assert to_json_text(broken, text) is None
    assert to_json_text(None, text) is None and to_json_text(b"", None) is None and to_json_text(b"", "{") is None
    assert to_json_text(b"", '"null"') == "null"


def test_stream_prepare_keeps_state_across_micro_batches(spark, sf0001):
    records = spark.read.parquet(f"{sf0001}/consent_messages.parquet")
    expected = topic.latest_records(topic.classify_records(records))
    root = tempfile.mkdtemp(prefix="run-")
    # The first micro-batch holds tombstones and made-up broken records only; the others arrive newest first.
    parts = [_records(spark).where("offset = 2"), records.where("offset % 3 = 2"), records.where("offset % 3 < 2"), records.limit(0)]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{root}/in")
        for _ in range(2):  # the second run finds nothing new
            stream = topic.topic_stream(spark, "parquet", {}, path=f"{root}/in", schema=records.schema)
            topic.stream_topic_prepare(spark, stream, f"{root}/out", f"{root}/checkpoint")
        if part is parts[0]:
            assert topic.topic_prepared_output(spark, f"{root}/out").count() == 0
    found = topic.topic_prepared_output(spark, f"{root}/out")
    assert found.columns == expected.columns and Counter(found.collect()) == Counter(expected.collect())
    rejects = spark.read.json(f"{root}/out/rejects")
    assert rejects.count() == 1 + topic.classify_records(records).where("reject_reason is not null").count()
    assert {"batch_date", "reject_reason"} <= set(rejects.columns)
