"""Groups of near-duplicates against a comparison of all pairs. All texts are made up."""

import random
import re

import numpy as np
import pytest

from stewardry.llm import circulant_minhash
from stewardry.llm.circulant_minhash import circulant_signature, group_similar
from stewardry.llm.hashing import BASE, mix


def documents(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "Alone", "alone", "two words", "Two  WORDS", "x" * 50_000]
    for _ in range(6):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(20, 120))]
        for _ in range(12):
            changed = list(base)
            for _ in range(rng.randrange(0, 9)):
                changed[rng.randrange(len(changed))] = f"new{rng.randrange(50)}"
            texts.append(" ".join(changed))
    ids = rng.sample(range(1000), len(texts))
    rows = list(zip(ids, texts))
    return spark.createDataFrame([*rows, rows[20], (None, texts[30]), (None, "no id")], "doc_id long, text string").selectExpr("*", "'x' as BAND", "1 as size")


def brute_force(rows):
    sets = []
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or ""))
        sets.append({tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    least = {g: min((r["doc_id"] for r, o in zip(rows, group) if o == g and r["doc_id"] is not None), default=None) for g in group}
    return sorted(((r["doc_id"], len(s), least[g], r["doc_id"] == least[g]) for r, s, g in zip(rows, sets, group)), key=str)


@pytest.mark.parametrize("block", [1000, 3])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(circulant_minhash, "BLOCK_TEXTS", block)
    docs = documents(spark)
    found = sorted(((r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in group_similar(spark, docs).collect()), key=str)
    assert found == brute_force(docs.collect())


def test_empty_table(spark):
    assert group_similar(spark, documents(spark).limit(0)).count() == 0


def test_shifted_permutation_estimates_similarity():
    runs = mix(np.arange(1, 1501, dtype=np.uint64) * BASE)
    a, b = runs[:1000], runs[250:1500]
    signature = circulant_signature(np.concatenate([a, b]), np.array([0, 1000, 2250]), 2000)
    assert abs((signature[0] == signature[1]).mean() - 750 / 1500) < 0.05
