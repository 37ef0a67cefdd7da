"""The dataset manifest against a tree built row by row. All texts are made up."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stewardry.llm.merkle import build_manifest, fold_root, proof_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [row[f] for f in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves, fan_out):
    """Root, and the siblings of each leaf from bottom to top."""
    paths, nodes, members = [""] * len(leaves), leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fan_out, len(nodes))) for i in range(0, len(nodes), fan_out)]
        for run in runs:
            for i in run:
                for m in members[i]:
                    paths[m] += "".join(nodes[j] for j in run if j != i)
        members = [[m for i in run for m in members[i]] for run in runs]
        nodes = [sha(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], paths


def brute_force(rows, fan_out):
    by_lang = defaultdict(list)
    for r in rows:
        by_lang[r["lang"]].append(r)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    own = {lang: sorted(((r["doc_id"] is not None, r["doc_id"] or 0, leaf(r), r["doc_id"]) for r in by_lang[lang])) for lang in langs}
    built = {lang: tree([r[2] for r in own[lang]], fan_out) for lang in langs}
    root, above = tree([built[lang][0] for lang in langs], fan_out)
    return sorted((str(r[3]), r[2], built[lang][0], root, sha(path + over), root)
                  for lang, over in zip(langs, above) for r, path in zip(own[lang], built[lang][1]))


@pytest.mark.parametrize("fan_out, levels", [(2, 10), (2, 2), (3, 2)])
def test_manifest_equals_a_tree_built_row_by_row(spark, fan_out, levels):
    rows = [(i * 7 % 41, f"text {i} é", ["en", "en", "de", None, "", "zz"][min(i % 8, 5)], "web" if i % 3 else None, i, "extra") for i in range(41)]
    rows += [rows[0], rows[0], (None, None, None, None, None, None), (50, "", "one", "web", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, TREE string")
    found = build_manifest(spark, docs, fan_out=fan_out, levels=levels)
    found = found.withColumns({"proof": proof_digest(F.col("path")), "folded": fold_root(F.col("leaf"), F.col("path"))})
    got = sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["proof"], r["folded"]) for r in found.collect())
    assert got == brute_force(docs.collect(), fan_out)


def test_single_documents_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "en", "web", 1), (2, "b", "de", "web", 1)], "doc_id long, text string, lang string, source string, n_chars long")
    found = build_manifest(spark, docs, {"length": F.length("text")}).collect()
    assert {r["doc_id"]: r["subroot"] == r["leaf"] and r["length"] == 1 for r in found} == {1: True, 2: True}
    assert len({r["root"] for r in found}) == 1 and build_manifest(spark, docs.limit(0)).count() == 0
