"""Exact and near copies, shards, mixes and components, against brute force. All texts are made up."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import numpy as np

from stewardry.llm import exact_dedup, mixing, ngram_join, sharding
from stewardry.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, KEPT string"


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(500)}" for _ in range(n)]


def documents(spark):
    long = words(1, 200)
    near = [" ".join(long[:i] + ["new"] + long[i + 1:]) for i in (0, 60, 120)]
    texts = [" ".join(long), *near, " ".join(long).replace(" ", "\n"), None, "", " \t", "one two", "one  two", *(" ".join(words(s, 60)) for s in range(2, 12))]
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "one two", "b", "y")], SCHEMA)


def test_exact_copies(spark):
    docs = documents(spark)
    groups = defaultdict(list)
    for row in docs.collect():
        plain = re.sub(r"[\x20\x09-\x0D]", "", row["text"] or "")
        groups[hashlib.sha256(plain.encode()).hexdigest()].append((-len(row["text"] or ""), row["doc_id"] is None, row["doc_id"]))
    found = exact_dedup.label_copies(spark, docs, fan_in=2).collect()
    assert len(found) == docs.count()
    assert all(r["keep_id"] == min(groups[r["text_sha256"]])[2] and r["group_size"] == len(groups[r["text_sha256"]]) for r in found)
    assert Counter(r["text_sha256"] for r in found if r["kept"]) == Counter(groups.keys())
    kept = exact_dedup.drop_copies(spark, docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.label_copies(spark, docs.limit(0)).count() == 0


def test_similar_texts_equal_brute_force(spark):
    docs = documents(spark)
    runs = {}
    for row in docs.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        runs[row["text"] or ""] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = {t: sum(o != t and len(a & b) >= 0.8 * len(a | b) > 0 for o, b in runs.items()) for t, a in runs.items()}
    found = ngram_join.label_similar(spark, docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect()
    assert all(r["n_links"] == links[r["text"] or ""] for r in found)
    assert {r["class_id"] for r in found if r["doc_id"] in range(5)} == {0}
    kept = ngram_join.drop_similar(spark, docs)
    assert kept.columns == docs.columns and kept.where("doc_id < 5").count() == 1
    assert ngram_join.label_similar(spark, docs.limit(0)).count() == 0


def test_crowded_node_in_blocks(spark, monkeypatch):
    docs = documents(spark)
    whole = ngram_join.label_similar(spark, docs).collect()
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 2)
    assert Counter(ngram_join.label_similar(spark, docs).collect()) == Counter(whole)


def test_components_of_a_path(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, 101), (100, 100)]
    roots = connected_components(spark, spark.createDataFrame(path, "u long, v long"))
    assert {(r["node"], r["root"]) for r in roots.collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_components_of_a_hub(spark):
    links = spark.range(3000).selectExpr("5000L as u", "id as v").union(spark.createDataFrame([(2999, 9000), (7000, 7001)], "u long, v long"))
    roots = {r["node"]: r["root"] for r in connected_components(spark, links).collect()}
    assert roots == {i: 0 for i in [*range(1, 3000), 5000, 9000]} | {7001: 7000}


def test_shards(spark):
    rows = sharding.assign_shards(spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text")), 24, pieces=4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 24) and r["size"] == 10
    assert len(slots) == 24 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 300
    odd = documents(spark)
    assert sharding.assign_shards(odd, 3).count() == odd.count()


def test_targets_are_shared_again():
    assert mixing.source_targets([100, 100, 100], [3, 1, 2], 1.5, 2) == [200, 250 / 3, 500 / 3]
    assert mixing.source_targets([0, 0], [1, 1], 1.5, 2) == [0, 0]


def test_knapsack_is_as_near_as_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        lengths = rng.sample(range(1, 30), 4)
        counts, budget = [rng.randrange(4) for _ in lengths], rng.randrange(1, 80)
        sums = {0}
        for n, c in zip(lengths, counts):
            sums = {s + n * k for s in sums for k in range(c + 1)}
        for fit in (mixing.knapsack, mixing.nearest_sum):
            taken = fit(lengths, counts, budget)
            assert all(taken.get(n, 0) <= c for n, c in zip(lengths, counts))
            assert abs(sum(n * k for n, k in taken.items()) - budget) == min(abs(s - budget) for s in sums)


def test_very_long_documents_fit_as_exactly():
    lengths, counts = np.array([3, 50, 7_000_001, 9_000_000]), np.array([9, 3, 2, 2])
    _, extra = mixing.fit_budget(lengths, counts, 16_000_070)
    assert (extra <= counts).all() and abs((lengths * extra).sum() - 16_000_070) <= 2


def test_budget_is_drawn_evenly_across_lengths():
    rng = np.random.default_rng(4)
    for n in (300, 60_000):
        taken, longest = [], []
        for seed in range(12):
            lengths, counts = np.unique(rng.lognormal(6, 1, n).astype(int) + 1, return_counts=True)
            budget = int((lengths * counts).sum()) // 2
            passes, extra = mixing.fit_budget(lengths, counts, budget, (seed,))
            assert passes == 0 and (extra >= 0).all() and (extra <= counts).all() and (lengths * extra).sum() == budget
            top = np.cumsum(counts) > 0.95 * n
            taken.append(extra[~top].sum() / counts[~top].sum())
            longest.append(extra[top].sum() / counts[top].sum())
        assert 0.4 < np.mean(taken) < 0.6 and 0.4 < np.mean(longest) < 0.6


def test_mix_meets_its_targets(spark):
    docs = documents(spark)
    plan = mixing.plan_mix(spark, docs).collect()
    assert len(plan) == docs.count() and all(0 <= r["copies"] <= 2 for r in plan)
    for source in {r["source"] for r in plan}:
        own = [r for r in plan if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 30
    assert Counter(mixing.plan_mix(spark, docs).collect()) == Counter(plan)
    assert mixing.mix_documents(spark, docs).columns == docs.columns


def test_texts_just_above_the_threshold_are_found(spark):
    rng = random.Random(5)
    pairs, rows = 3000, []
    for i in range(pairs):
        text = [f"v{rng.randrange(10**9)}" for _ in range(60)]
        changed = text[:-6] + [f"v{rng.randrange(10**9)}" for _ in range(6)]
        if i == 0:
            runs = [{tuple(t[j:j + 5]) for j in range(56)} for t in (text, changed)]
            assert 0.80 < len(runs[0] & runs[1]) / len(runs[0] | runs[1]) < 0.81
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(changed))]
    found = ngram_join.label_similar(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.class_id in (r.doc_id, r.doc_id - r.doc_id % 2) for r in found)
    recall = sum(r.n_links for r in found) / (2 * pairs)
    assert 0.998 <= recall <= 1, recall
