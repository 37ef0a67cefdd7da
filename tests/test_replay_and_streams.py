"""Replay equals batch-by-batch loads; streams equal their batch jobs, also across a restart."""

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from stewardry.plans import history_jobs as hj
from stewardry.plans.consent_prepare import prepared_rows
from stewardry.plans.replay import HistoryLog, history_changes, latest_versions, replay
from stewardry.sources.sinks import read_marker, write_marker
from stewardry.sources.tables import read_table
from stewardry.streaming import consent_stream as cs

RUN_TS = dt.datetime(2024, 7, 1)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _equal(a, b):
    """The same rows, each side computed once."""
    return Counter(a.collect()) == Counter(b.collect())


def test_replay_of_one_batch_equals_load_and_apply(spark, sf0001):
    lines = read_table(spark, sf0001, "consent_lines")
    history = read_table(spark, sf0001, "consent_history")
    first = sorted(r.batch_id for r in lines.select("batch_id").distinct().collect())[0]
    one = lines.where(F.col("batch_id") == first)
    load = hj.HistoryLoad(hj.typed_batch(prepared_rows(one)), history, run_id="r", run_ts=RUN_TS)
    assert _same(replay(one, history, run_id="r", run_ts=RUN_TS), hj.apply_versions(history, load.versions))


def test_replay_laws(spark, sf0001):
    lines = read_table(spark, sf0001, "consent_lines")
    history = read_table(spark, sf0001, "consent_history")
    final = replay(lines, history, run_id="r", run_ts=RUN_TS)
    loaded = final.where(F.col("created_by") == "r")
    # Every phone touched by a load has one current row among the rows the loads wrote.
    per_phone = loaded.groupBy("phone_no").agg(F.count_if(F.col("current_yn") == "Y").alias("y"))
    assert per_phone.where("y > 1").count() == 0
    # Running the batches again changes nothing.
    again = replay(lines, final, run_id="r", run_ts=RUN_TS)
    assert _same(final, again)


def test_log_of_a_stopped_run_equals_loads_in_turn(spark, sf0001):
    lines = read_table(spark, sf0001, "consent_lines")
    history = read_table(spark, sf0001, "consent_history")
    batches = sorted(r.batch_id for r in lines.select("batch_id").distinct().collect())[:3]
    some = lines.where(F.col("batch_id").isin(batches))
    log = HistoryLog(history, tempfile.mkdtemp(prefix="run-") + "/log")
    log.apply(some.where(F.col("batch_id") == batches[0]), "r", RUN_TS)
    log.apply(some, "r", RUN_TS, batches_at_once=1)
    assert log.batches() == batches and [s["batches"] for s in log.steps()] == [[b] for b in batches]
    expected, keys = history, ["file_name", "line_no"]
    for batch in batches:
        one = some.where(F.col("batch_id") == batch)
        load = hj.HistoryLoad(hj.typed_batch(prepared_rows(one)), expected, run_id="r", run_ts=RUN_TS)
        assert _equal(log.versions().where(F.col("batch_id") == batch).drop("batch_id"), load.versions)
        assert _equal(log.rejects().where(F.col("batch_id") == batch).drop("batch_id"), load.rejects)
        expected = hj.apply_versions(expected, load.versions).checkpoint()
        view = latest_versions(history, log.versions().where(F.col("batch_id") <= batch))
        assert _equal(view, expected)
    assert log.rejects().groupBy(*keys).count().where("count > 1").isEmpty()
    assert log.counts().agg(F.sum("count")).first()[0] == log.versions().count() + log.rejects().count()


def test_dates_of_any_year_are_replayed(spark, sf0001):
    lines = read_table(spark, sf0001, "consent_lines")
    history = read_table(spark, sf0001, "consent_history")
    row = prepared_rows(lines).where("phoneNumber is not null and updatedAt is not null and deletedAt is null").first()
    line = lines.where((F.col("file_name") == row.file_name) & (F.col("line_no") == row.line_no))
    # A made-up deletion date beyond what pandas can hold.
    text = F.regexp_replace("line", r"\}\s*$", ', "deletedAt": "9999-12-31T00:00:00Z"}')
    final = replay(line.withColumn("line", text), history.limit(0))
    assert [r.delete_ts.year for r in final.collect()] == [9999]


def test_stream_prepare_equals_batch_after_restart(spark, sf0001):
    lines = read_table(spark, sf0001, "consent_lines")
    root = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(root, "landing")
    batches = sorted(r.batch_id for r in lines.select("batch_id").distinct().collect())
    half = batches[: len(batches) // 2]
    lines.where(F.col("batch_id").isin(half)).repartition(4, "batch_id").write.parquet(f"{landing}/part1")
    cs.stream_prepare(spark, f"{landing}/*", lines.schema, f"{root}/out", f"{root}/ck")
    lines.where(~F.col("batch_id").isin(half)).repartition(4, "batch_id").write.parquet(f"{landing}/part2")
    cs.stream_prepare(spark, f"{landing}/*", lines.schema, f"{root}/out", f"{root}/ck")
    cs.stream_prepare(spark, f"{landing}/*", lines.schema, f"{root}/out", f"{root}/ck")
    streamed = cs.prepared_output(spark, f"{root}/out", lines.schema)
    assert _same(streamed, prepared_rows(lines))


def test_publish_round_trip_without_resending(spark, sf0001):
    from stewardry.functions.consent_json import PREPARED_NAMES
    from stewardry.streaming import topic

    prepared = prepared_rows(read_table(spark, sf0001, "consent_lines"))
    root = tempfile.mkdtemp(prefix="run-")
    prepared.write.parquet(f"{root}/prepared")
    stream = spark.readStream.schema(prepared.schema).parquet(f"{root}/prepared")
    for _ in range(2):
        topic.publish(topic.to_records(stream), "parquet", {}, f"{root}/ck", path=f"{root}/topic")
    sent = spark.read.parquet(f"{root}/topic")
    assert sent.count() == prepared.count()
    parsed = sent.select(F.from_json(F.decode("value", "UTF-8"), prepared.select(*PREPARED_NAMES).schema).alias("v"))
    assert _same(parsed.select("v.*"), prepared.select(*PREPARED_NAMES))
    keys = sent.select(F.decode("key", "UTF-8").alias("k")).where(F.col("k").isNotNull()).count()
    assert keys == prepared.where(F.col("phoneNumber").isNotNull()).count()


def test_stream_reject_counts_equal_batch_counts(spark, sf0001):
    from stewardry.plans.consent_prepare import prepare

    lines = read_table(spark, sf0001, "consent_lines")
    root = tempfile.mkdtemp(prefix="run-")
    lines.repartition(4, "batch_id").write.parquet(f"{root}/landing")
    for _ in range(2):
        cs.stream_reject_counts(spark, f"{root}/landing", lines.schema, f"{root}/out", f"{root}/ck")
    streamed = cs.reject_counts_output(spark, f"{root}/out")
    outputs = prepare(lines)
    batch = (outputs["rejects"].select("batch_id", "reject_reason")
             .unionByName(outputs["duplicates"].select("batch_id", F.lit("duplicate").alias("reject_reason")))
             .groupBy("batch_id", "reject_reason").agg(F.count(F.lit(1)).alias("rejects")))
    assert _same(streamed.withColumn("batch_id", F.col("batch_id").cast("string")), batch)


def test_any_order_of_arrival_gives_the_ordered_history(spark, sf0001):
    lines = read_table(spark, sf0001, "consent_lines")
    history = read_table(spark, sf0001, "consent_history")
    batches = sorted(r.batch_id for r in lines.select("batch_id").distinct().collect())[:8]
    some = lines.where(F.col("batch_id").isin(batches))
    ordered = replay(some, history, "r", RUN_TS)
    log = HistoryLog(history, tempfile.mkdtemp(prefix="run-") + "/log")
    before = None
    for part in ([batches[2], batches[6]], [batches[7], batches[1]], [batches[4]], [batches[0], batches[3], batches[5]]):
        before = log.current()
        log.apply(some.where(F.col("batch_id").isin(part)), "r", RUN_TS)
        log.apply(some.where(F.col("batch_id").isin(part)), "r", RUN_TS)  # a repeat changes nothing
    assert _equal(log.current(), ordered)
    once = HistoryLog(history, tempfile.mkdtemp(prefix="run-") + "/log").apply(some, "r", RUN_TS)
    assert _equal(log.rejects(), once.rejects()) and _equal(log.versions(), once.versions())
    changes = history_changes(before, ordered)
    added, withdrawn = (changes.where(F.col("change") == c).drop("change") for c in ("added", "withdrawn"))
    assert not added.isEmpty() and _same(before.exceptAll(withdrawn).unionAll(added), ordered)


def test_history_stream_takes_late_batches_and_a_new_checkpoint(spark, sf0001):
    lines = read_table(spark, sf0001, "consent_lines")
    history = read_table(spark, sf0001, "consent_history")
    old, new, newest = sorted(r.batch_id for r in lines.select("batch_id").distinct().collect())[:3]
    root = tempfile.mkdtemp(prefix="run-")
    for batch, source in ((new, "a"), (old, "a"), (newest, "b")):
        lines.where(F.col("batch_id") == batch).coalesce(1).write.mode("append").parquet(f"{root}/{source}")
        # The second source starts with a checkpoint of its own over the same log.
        log = HistoryLog(history, f"{root}/state")
        stream = cs.file_stream(spark, f"{root}/{source}", lines.schema)
        cs._run(stream, cs.history_micro_batch(log, "r", RUN_TS), f"{root}/checkpoint-{source}")
    some = lines.where(F.col("batch_id").isin(old, new, newest))
    assert _same(cs.current_history(spark, f"{root}/state", history), replay(some, history, "r", RUN_TS))
    quarantined = spark.read.schema("batch_id string, line_no int, reject_reason string").json(f"{root}/state/rejects")
    assert quarantined.count() == HistoryLog(history, f"{root}/state").rejects().count()


def test_progress_records(spark):
    folder = tempfile.mkdtemp(prefix="run-") + "/progress"
    assert read_marker(spark, folder) is None
    for epoch in (9, 10):
        write_marker(spark, folder, {"epoch": epoch})
        assert read_marker(spark, folder) == {"epoch": epoch}


def test_streams_without_rejects_or_valid_lines(spark):
    line = '{"id": "%s", "phoneNumber": "2025550100", "source": "made up", "createdAt": "2024-01-01T00:00:00Z"}'
    for text, prepared, rejected in ((line % "a1", 1, 0), ("{", 0, 1)):
        root = tempfile.mkdtemp(prefix="run-")
        lines = spark.createDataFrame([("0012", "f", 1, text)], "batch_id string, file_name string, line_no int, line string")
        lines.write.parquet(f"{root}/in")
        cs.stream_reject_counts(spark, f"{root}/in", lines.schema, f"{root}/counts", f"{root}/ck1")
        cs.stream_prepare(spark, f"{root}/in", lines.schema, f"{root}/out", f"{root}/ck2")
        assert cs.reject_counts_output(spark, f"{root}/counts").count() == rejected
        assert [r["batch_id"] for r in cs.prepared_output(spark, f"{root}/out", lines.schema).collect()] == ["0012"] * prepared


def test_fold_does_not_depend_on_the_size_of_record_batches(spark):
    from stewardry.operators.history_fold import DECIDING, fold_batches
    from stewardry.plans.replay import typed_rows

    # Made-up events of two phones: new values, a repeat, two rows in one second, a lost flag and a late start.
    flag = ', "busfunctionConsent": {"PROMOTIONAL": {"indicator": true, "timestamp": "2024-01-01T00:00:00Z"}}'
    events = [("b1", 0, "01:00", "ACTIVE", ""), ("b1", 0, "02:00", "ACTIVE", ""), ("b1", 0, "03:00", "OLD", ""), ("b1", 0, "03:00.5", "NEW", flag),
              ("b2", 0, "02:30", "ACTIVE", flag), ("b2", 0, "04:00", "LOST", ""), ("b2", 0, "05:00", "LAST", flag), ("b2", 1, "01:00", "ACTIVE", "")]
    line = '{"id": "a%d", "phoneNumber": "202555010%d", "source": "made up", "createdAt": "2024-01-01T00:%sZ", "contactStatus": "%s"%s}'
    lines = spark.createDataFrame([(b, "f", n, line % (n, p, t, s, f)) for n, (b, p, t, s, f) in enumerate(events)],
                                  "batch_id string, file_name string, line_no int, line string")
    rows = typed_rows(lines).checkpoint()
    stored = rows.limit(0).selectExpr("*", *[f"cast(null as {t}) {c}" for c, t in (
        ("created_by", "string"), ("record_created_ts", "timestamp"), ("update_by", "string"), ("record_update_ts", "timestamp"),
        ("expiration_ts", "timestamp"), ("current_yn", "string"))])
    assert len(DECIDING) < 10  # only these leave the Arrow table
    setting, found = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before = spark.conf.get(setting)
    try:
        for size in ("1", "3", before):
            spark.conf.set(setting, size)
            found.append(Counter(fold_batches(rows, stored, "r", RUN_TS).collect()))
    finally:
        spark.conf.set(setting, before)
    assert found[0] == found[1] == found[2]
    outcomes = sorted((r.batch_id, r.line_no, r.reject_reason or r.current_yn, r.created_by) for r in found[0].elements())
    # The preparation keeps only the second of the equal events.
    assert outcomes == [("b1", 1, "N", "r"), ("b1", 2, "same_second", None), ("b1", 3, "Y", "r"), ("b2", 3, "N", "r"),
                        ("b2", 4, "backdated", None), ("b2", 5, "null_regression", None), ("b2", 6, "Y", "r"), ("b2", 7, "Y", "r")]
