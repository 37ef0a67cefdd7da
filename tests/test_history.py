"""History steps on hand-made rows: regressions, collapse, same second, routing and versioning."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stewardry.functions.typing import HISTORY_COLUMNS, TYPED_COLUMNS
from stewardry.operators.history import changed_from_previous, flag_null_regressions
from stewardry.operators.sequence import by_heat, with_sequence
from stewardry.plans.events import event_states
from stewardry.plans.history_audit import versions_of
from stewardry.plans import history_buckets
from stewardry.plans.consent_prepare import prepared_rows
from stewardry.plans.history_jobs import HistoryLoad, _flag_regressions, apply_versions, typed_batch
from stewardry.sources.tables import read_table

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def _seq(spark, values):
    rows = [("p", T0 + dt.timedelta(minutes=i), i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, ts timestamp, n int, v string")


@pytest.mark.parametrize("mode,expected", [("previous", [1]), ("last_known", [1, 2])])
def test_null_regression_modes(spark, mode, expected):
    df = _seq(spark, ["Y", None, None])
    out = flag_null_regressions(df, ["k"], ["ts", "n"], ["v"], mode)
    assert sorted(r.n for r in out.where(F.size("_regressed_flags") > 0).collect()) == expected


def test_collapse_keeps_returning_state(spark):
    df = _seq(spark, ["A", "A", "B", "A"])
    kept = changed_from_previous(df, ["k"], ["ts", "n"], ["v"]).where("_changed")
    assert sorted(r.n for r in kept.collect()) == [0, 2, 3]


def test_split_windows_equal_plain_windows(spark):
    rows = [("p", T0 + dt.timedelta(minutes=7 * i), i, ["A", None, "B"][i % 3]) for i in range(40)]
    rows += [("q", T0, 0, "A")]
    df = spark.createDataFrame(rows, "k string, ts timestamp, n int, v string")
    kw = dict(lag=["v"], lead=["ts"], seen=["v"], position=True, size=True)
    plain = with_sequence(df, ["k"], ["ts", "n"], None, **kw)
    for min_rows in (0, 5, 100):  # all keys are hot, one of them, none
        found = by_heat(df, ["k"], min_rows, lambda r, hot: with_sequence(
            r, ["k"], ["ts", "n"], F.date_trunc("hour", "ts") if hot else None, **kw))
        assert sorted(plain.collect(), key=str) == sorted(found.collect(), key=str)


@pytest.mark.parametrize("query", ["previous", "last_known", "events", "versions"])
def test_queries_do_not_depend_on_what_counts_as_hot(spark, sf0001, query):
    def run(**limit):
        if query == "events":
            return event_states(read_table(spark, sf0001, "events"), **limit)
        if query == "versions":
            return versions_of(read_table(spark, sf0001, "consent_history"), **limit)
        return _flag_regressions(spark, sf0001, query, **limit)

    rows = sorted(run().collect(), key=str)
    assert rows and rows == sorted(run(hot_key_rows=0).collect(), key=str)


def _typed(spark, rows):
    base = {c: None for c in ["file_name", "line_no"] + TYPED_COLUMNS}
    data = []
    for r in rows:
        d = dict(base)
        d.update(r)
        data.append(d)
    schema = ("file_name string, line_no int, " + ", ".join(
        f"{c} {'bigint' if c in ('application_id', 'uai_id', 'customer_account_lookup_id') else 'int' if c.isupper() else 'timestamp' if c.endswith('_ts') else 'string'}"
        for c in TYPED_COLUMNS))
    return spark.createDataFrame([tuple(d[c] for c in ["file_name", "line_no"] + TYPED_COLUMNS) for d in data], schema)


def _stored(spark, phone, ts, promo="Y"):
    d = {c: None for c in HISTORY_COLUMNS}
    d.update(id="s1", phone_no=phone, effective_ts=ts, current_yn="Y", promo_consent_yn=promo, source="S",
             created_by="old", update_by="old", record_created_ts=ts, record_update_ts=ts,
             YEAR_EFFECTIVE_TIMESTAMP=ts.year, MONTH_EFFECTIVE_TIMESTAMP=ts.month)
    schema = ", ".join(f"{c} {'bigint' if c in ('application_id', 'uai_id', 'customer_account_lookup_id') else 'int' if c.isupper() else 'timestamp' if c.endswith('_ts') else 'string'}"
                       for c in HISTORY_COLUMNS)
    return spark.createDataFrame([tuple(d[c] for c in HISTORY_COLUMNS)], schema)


def test_load_routes_and_versions(spark):
    stored = _stored(spark, "p1", T0)
    batch = _typed(spark, [
        dict(file_name="f", line_no=1, phone_no="p1", effective_ts=T0 + dt.timedelta(milliseconds=900),
             promo_consent_yn="N", source="S"),                          # same second: back-dated
        dict(file_name="f", line_no=2, phone_no="p1", effective_ts=T0 + dt.timedelta(hours=1, milliseconds=100),
             promo_consent_yn="Y", source="S"),                          # update, superseded in its second
        dict(file_name="f", line_no=3, phone_no="p1", effective_ts=T0 + dt.timedelta(hours=1, milliseconds=900),
             promo_consent_yn="N", source="S"),                          # update, kept
        dict(file_name="f", line_no=4, phone_no=None, effective_ts=T0, source="S"),
        dict(file_name="f", line_no=5, phone_no="p2", effective_ts=None, source="S"),
        dict(file_name="f", line_no=6, phone_no="p3", effective_ts=T0, promo_consent_yn="Y", source="S"),
    ])
    load = HistoryLoad(batch, stored, run_id="run", run_ts=dt.datetime(2024, 7, 1))
    routes = {r.line_no: r.route for r in load.routed.collect()}
    assert routes == {1: "backdated", 2: "update", 3: "update", 4: "null_key", 5: "null_effective_ts", 6: "new"}
    rejects = {r.line_no: r.reject_reason for r in load.rejects.collect()}
    assert rejects == {1: "backdated", 2: "same_second", 4: "null_key", 5: "null_effective_ts"}
    versions = {(r.phone_no, r.id): r for r in load.versions.collect()}
    old = versions[("p1", "s1")]
    assert old.current_yn == "N" and old.created_by == "old"
    assert old.expiration_ts == T0 + dt.timedelta(hours=1) - dt.timedelta(milliseconds=1)
    assert sum(1 for v in versions.values() if v.phone_no == "p1" and v.current_yn == "Y") == 1
    counts = load.counts.first()
    assert (counts.new_rows, counts.update_rows, counts.backdated_rows, counts.updated_keys) == (1, 2, 1, 1)
    recon = {r.stage: r.row_count for r in load.reconciliation.collect()}
    assert recon["input"] + recon["stored_added"] - sum(
        recon[s] for s in ("null_key", "null_effective_ts", "backdated", "null_regression", "same_second",
                           "unchanged_dropped")) == recon["output"]
    # A row that repeats its predecessor is dropped: the same batch again changes no version.
    replay = HistoryLoad(batch, apply_versions(stored, load.versions), run_id="run", run_ts=dt.datetime(2024, 7, 1))
    assert replay.versions.where("current_yn = 'Y' AND phone_no = 'p1'").count() == 1
    merged = apply_versions(stored, load.versions)
    again = apply_versions(merged, load.versions)
    assert merged.exceptAll(again).count() == 0 and again.exceptAll(merged).count() == 0


def test_typing_rules(spark):
    from stewardry.functions.consent_json import PREPARED_COLUMNS
    from stewardry.functions.typing import to_history_types

    names = [n for n, _, _ in PREPARED_COLUMNS]
    kinds = {n: k for n, _, k in PREPARED_COLUMNS}
    base = {n: None for n in names}
    rows = [dict(base, id="a", phoneNumber="p", appId="0123", uaiId="abc", customerAccountLookupId="99999999999999999999",
                 createdAt="2024-01-01T10:00:00.123456789Z", updatedAt=None, busfunctionConsent_PROMOTIONAL_indicator=True),
            dict(base, id="b", phoneNumber="p", appId="-7", createdAt="soon", updatedAt="2024-02-01T00:00:00Z",
                 busfunctionConsent_PROMOTIONAL_indicator=False)]
    schema = ", ".join(f"{n} {kinds[n]}" for n in names)
    df = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)
    out = {r.id: r for r in to_history_types(df.withColumn("file_name", F.lit("f")).withColumn("line_no", F.lit(1))).collect()}
    a, b = out["a"], out["b"]
    assert (a.application_id, a.uai_id, a.customer_account_lookup_id) == (123, None, None)
    assert a.effective_ts == dt.datetime(2024, 1, 1, 10, 0, 0, 123456) and a.promo_consent_yn == "Y"
    assert (a.YEAR_EFFECTIVE_TIMESTAMP, a.MONTH_EFFECTIVE_TIMESTAMP) == (2024, 1)
    assert b.application_id == -7 and b.effective_ts == dt.datetime(2024, 2, 1) and b.promo_consent_yn == "N"
    assert a.promo_dialer_consent_yn is None


def test_load_with_every_phone_split_equals_plain_load(spark, sf0001):
    from stewardry.plans.consent_prepare import prepared_rows
    from stewardry.plans.history_jobs import typed_batch
    from stewardry.sources.tables import read_table

    batch = typed_batch(prepared_rows(read_table(spark, sf0001, "consent_lines")))
    history = read_table(spark, sf0001, "consent_history")
    run = dict(run_id="r", run_ts=dt.datetime(2024, 7, 1))
    plain = HistoryLoad(batch, history, **run).versions
    split = HistoryLoad(batch, history, hot_key_rows=0, **run).versions
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0


def test_bucketed_history_equals_the_plain_one_and_reads_touched_buckets_only(spark, sf0001, tmp_path):
    history = read_table(spark, sf0001, "consent_history")
    rows = typed_batch(prepared_rows(read_table(spark, sf0001, "consent_lines"))).checkpoint()
    run = dict(run_id="run", run_ts=dt.datetime(2024, 7, 1))
    folder = str(tmp_path / "history")
    history_buckets.create_buckets(history, folder, 16)
    bucket = history_buckets.bucket_of(16)
    expected = history
    for part in (rows.where(bucket == 3), rows.where(bucket != 3), rows.limit(0)):
        expected = apply_versions(expected, HistoryLoad(part, expected, **run).versions).checkpoint()
        # Where only one bucket is touched, whoever opens another one fails.
        other = [] if not part.where(bucket != 3).isEmpty() else [
            p for p in tmp_path.glob("history/step-*/phone_bucket=*/*.parquet") if "phone_bucket=3/" not in str(p)]
        kept = {p: p.read_bytes() for p in other}
        for p in other:
            p.write_bytes(b"broken")
            p.with_name(f".{p.name}.crc").unlink(missing_ok=True)
        history_buckets.load_into_buckets(part, folder, 16, **run)
        for p, data in kept.items():
            p.write_bytes(data)
        found = history_buckets.read_buckets(spark, folder)
        assert found.columns == expected.columns
        assert sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)
