"""Running sums over range partitions against plain Python."""

from collections import defaultdict

from pyspark.sql import functions as F

from stewardry.operators.ordinal import running_sum, with_ordinal


def test_running_sums_equal_a_plain_loop(spark):
    # One group holds most rows, so it spans several range partitions.
    rows = [("hot" if i % 10 else None if i % 20 else "rare", i * 37 % 4001, i % 5) for i in range(4001)]
    df = spark.createDataFrame(rows, "k string, at int, n int")
    expected, upto, size = {}, defaultdict(int), defaultdict(int)
    for k, at, n in sorted(rows, key=lambda r: r[1]):
        upto[k] += n
        size[k] += 1
        expected[at] = (upto[k], size[k])
    summed = running_sum(df, ["k"], ["at"], "n", "upto", total="whole").collect()
    assert {r["at"]: r["upto"] for r in summed} == {at: e[0] for at, e in expected.items()}
    assert {r["k"]: r["whole"] for r in summed} == dict(upto)
    ranked = running_sum(df, ["k"], ["at"], None, "place").collect()
    assert {r["at"]: r["place"] for r in ranked} == {at: e[1] for at, e in expected.items()}
    everything = running_sum(df, [], ["at"], None, "place", total="rows").collect()
    assert all(r["place"] == r["at"] + 1 and r["rows"] == 4001 for r in everything)
    assert running_sum(df.limit(0), [], ["at"], None, "place").count() == 0


def test_positions_across_files_use_no_global_window(spark):
    df = spark.range(3000).select(F.format_string("f%04d", F.col("id") % 900).alias("file_name"), (F.col("id") / 900 + 1).cast("int").alias("line_no"))
    numbered = with_ordinal(df, [])
    assert [r["ordinal"] for r in numbered.orderBy("file_name", "line_no").collect()] == list(range(1, 3001))
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert all("__part" in line or "file_name" in line for line in plan.splitlines() if "Window [" in line)
