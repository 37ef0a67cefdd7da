"""The outputs that the main jobs write, read back."""

import datetime as dt
import json
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stewardry.plans import consent_prepare as cp
from stewardry.plans import history_jobs as hj
from stewardry.plans.governance import ticket_tag_requests
from stewardry.sources.tables import read_table


def test_prepare_writes_every_output(spark, sf0001):
    lines = read_table(spark, sf0001, "consent_lines")
    out = tempfile.mkdtemp(prefix="run-") + "/out"
    prepared = cp.consent_prepare(spark, sf0001, out)
    assert Counter(prepared.collect()) == Counter(cp.prepared_rows(lines).collect())
    outputs = cp.prepare(lines)
    schema = "batch_id string, file_name string, line_no int, reject_reason string"
    for name in ("rejects", "duplicates"):
        assert spark.read.schema(schema).json(f"{out}/{name}").count() == outputs[name].count()
    summary = spark.read.parquet(f"{out}/summary")
    assert summary.count() == lines.select("batch_id").distinct().count()
    broken = lines.limit(1).withColumn("line", F.lit("{"))
    with pytest.raises(cp.BatchFailed):
        cp.run_prepare(broken, tempfile.mkdtemp(prefix="run-") + "/out")


def test_loads_leave_nothing_for_each_other(spark, sf0001):
    batch = hj.typed_batch(cp.prepared_rows(read_table(spark, sf0001, "consent_lines")))
    history = read_table(spark, sf0001, "consent_history")
    out = tempfile.mkdtemp(prefix="run-")
    for part in (batch, batch.where("month(effective_ts) = 3")):
        load = hj.HistoryLoad(part, history, run_id="same id", run_ts=dt.datetime(2024, 7, 1))
        folder = hj.run_history_load(load, out)
        assert spark.read.parquet(f"{folder}/versions").count() == load.versions.count()
        assert spark.read.json(f"{folder}/rejects").count() == load.rejects.count()
        assert spark.read.json(f"{folder}/counts").count() == load.counts.count()


def test_request_documents_are_written(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-") + "/out"
    requests = ticket_tag_requests(spark, sf0001, out)
    documents = [json.loads(r["value"]) for r in spark.read.text(out).collect()]
    wanted = Counter(r["ticket_id"] for r in requests.where("status_code = 200").collect())
    assert wanted and Counter(d["ticket_id"] for d in documents) == wanted
