"""Operators that read single texts: tokens, secrets, URLs, toxicity, fluency and quality.

All texts, credentials and addresses are made up for the tests.
"""

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stewardry.llm import bpe, masked_lm, quality_votes, secret_scan, toxicity, url_filter

ODD = [None, "", " ", "a\x1cb", "it's  two\n\n words ", "né 12³ ＡＢ 🙂🙂", "<|endoftext|> x<|endoftext|>", "ab1" * 3000, "  x \r\n y"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, IDS string")


def test_tokens_equal_the_tokenizers_library(spark):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER))
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice([*" \n'sd1aé!", "  ", "the", "ing"]) for _ in range(40)) for _ in range(300)]
    docs = frame(spark, texts)
    for row in bpe.encode_texts(docs, bpe.read_vocabulary()).collect():
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["decoded"] == reference.decode(ids, skip_special_tokens=False)


def test_window_entropy(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choice("abc123XY+/") for _ in range(n)) for n in (20, 21, 45)] + ["a" * 25]
    entropy = lambda w: -sum(c / 20 * math.log2(c / 20) for c in Counter(w).values())
    for row in frame(spark, texts).select("text", secret_scan.window_entropy(F.col("text")).alias("bits")).collect():
        assert row["bits"] == pytest.approx(max(entropy(row["text"][i:i + 20]) for i in range(len(row["text"]) - 19)), abs=1e-9)


def test_secrets(spark):
    texts = ["é password = 'abcdef' token:abc", "AKIA" + "Q7" * 8 + " " + "0f" * 12, "key Xy9kQ2zL0pRt7VwB4nM1 and plain-words-with-hyphens-only", None, "secret=123456"]
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in secret_scan.find_secrets(frame(spark, texts)).collect()}
    assert found == {0: [("assign", 2, 20)], 1: [("access", 0, 20), ("hex", 21, 45)], 2: [("entropy", 4, 24)], 3: [], 4: [("assign", 1, 14)]}


def test_url_rules_equal_brute_force(spark):
    rng = random.Random(7)
    hosts, paths = ["org", "a.org", "b.a.org", "ba.org", "com", "a.com"], ["", "/", "/a", "/a/b", "/b"]
    rules = [(h, p, rng.choice(["allow", "block"])) for h in hosts[:5] for p in paths[1:] if rng.random() < 0.6]
    urls = [f"http://{h.upper()}{p}{end}" for h in [*hosts, "x.b.a.org", ""] for p in paths for end in ("", "?q=/", "#f")] + [None, "no scheme", "http://a.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_filter.judge_urls(spark, pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(judged) == len(urls)
    for r in judged:
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (r["host"] == h or r["host"].endswith("." + h)) and r["path"].startswith(p)]
        assert (r["rule"], r["verdict"]) == (max(fits)[2:] if fits else (None, "allow"))


def test_toxicity_finds_unseen_misspellings():
    rng = random.Random(8)
    plain = lambda n: [rng.choice(["river", "stone", "window", "garden", "letter", "summer"]) for _ in range(n)]
    texts, toxic = [], []
    for i in range(300):
        words = plain(40)
        if i % 3 == 0:
            words[rng.randrange(40)] = rng.choice(["horrid", "horrible"])
        texts.append(" ".join(words))
        toxic.append(i % 3 == 0)
    model = toxicity.train(pa.array(texts), np.array(toxic))
    scores = toxicity.score_texts(pa.array([" ".join([*plain(40), "horribel"]), " ".join(plain(40)), "", None]), *model)
    assert scores[0] > 0.5 > 0.3 > scores[1] and (scores >= 0).all() and (scores <= 1).all()


def test_toxicity_learns_from_few_toxic_texts():
    rng = random.Random(12)
    plain = lambda: [rng.choice(["river", "stone", "window", "garden", "letter", "summer"]) for _ in range(30)]
    texts = [" ".join([*plain(), "horrid"] if i < 12 else plain()) for i in range(1200)]
    model = toxicity.train(pa.array(texts), np.arange(1200) < 12)
    scores = toxicity.score_texts(pa.array([" ".join([*plain(), "horrid"]), " ".join(plain())]), *model)
    assert scores[0] > toxicity.THRESHOLD > scores[1]


def traced_mb(work) -> tuple[float, float]:
    """Megabytes that ``work`` leaves allocated, and the most it had meanwhile."""
    tracemalloc.start()
    try:
        work()
        return tuple(size / 1e6 for size in tracemalloc.get_traced_memory())
    finally:
        tracemalloc.stop()


def test_toxicity_learns_in_little_memory():
    rng = np.random.default_rng(3)
    words = np.array(["".join(w) for w in rng.choice(list("abcdefgh"), (5000, 7))])
    texts = pa.array([" ".join(rng.choice(words, 500)) for _ in range(750)])  # 3 MB
    assert traced_mb(lambda: toxicity.train(texts, np.arange(750) % 3 == 0, epochs=2))[1] < 150


def test_tokens_are_remembered_in_little_memory():
    rng = np.random.default_rng(4)
    text = " ".join("".join(w) for w in rng.choice(list("bcdfghjklmnpqrstvwxz"), (50_000, 9)))
    pairs = bpe.BytePairs(bpe.read_vocabulary())
    left, _ = traced_mb(lambda: list(pairs.encode([text])))
    assert left * 1e6 / len(pairs.cache) < 220


def test_toxicity_without_labels(spark):
    docs, labels = frame(spark, ["a b", None]), spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(spark, docs, labels, threshold=0.6).count() == 2


def test_natural_order_is_likelier_than_shuffled(spark):
    rng = random.Random(9)
    sentence = "the old clock in the hall struck nine as the last guest left for home".split()
    texts = [" ".join(sentence * 30) for _ in range(40)]
    shuffled = " ".join(rng.sample(sentence * 30, len(sentence) * 30))
    weights = masked_lm.train(frame(spark, texts))
    rows = {r["doc_id"]: r for r in masked_lm.score(frame(spark, [texts[0], shuffled, None]), weights).collect()}
    assert rows[0]["per_word"] > rows[1]["per_word"] and (rows[2]["log_prob"], rows[2]["per_word"]) == (0, None)


def test_rare_words_are_less_likely_than_common_ones_of_their_class(spark):
    names = pa.array([f"w{i}" for i in range(5000)])
    _, _, _, classes, _ = next(masked_lm.masked_words(names))
    often, seldom, unseen = (f"w{i}" for i in np.flatnonzero(classes == classes[0])[:3])
    docs = frame(spark, [f"the {often} was here"] * 50 + [f"the {seldom} was here"])
    model = masked_lm.train(docs)
    asked = frame(spark, [f"the {w} was here" for w in (often, seldom, unseen)])
    for common in (1, 10, masked_lm.COMMON):
        logs = [r["log_prob"] for r in masked_lm.score(asked, model, common).orderBy("doc_id").collect()]
        assert np.diff(logs) == pytest.approx([math.log(2 / 51), math.log(1 / 2)], abs=1e-4)


def test_quality_counts_equal_brute_force(spark):
    rng = random.Random(10)
    texts = [*ODD, *("".join(rng.choice(["a ", "b ", "c\n", "# ", "é ", "\n", "Zz "]) for _ in range(80)) for _ in range(40))]
    for r in quality_votes.measure(frame(spark, texts)).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(word := r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(word, line)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))


def test_quality_keeps_prose_and_drops_junk(spark):
    rng = random.Random(11)
    prose = [" ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(80)) for _ in range(60)]
    junk = [" ".join(w + "%%%" for w in text.split()) for text in prose[:8]]
    kept = {r["doc_id"]: r["kept"] for r in quality_votes.judge_quality(spark, frame(spark, [*prose, *junk, "short"])).collect()}
    assert all(kept[i] for i in range(60)) and not any(kept[i] for i in range(60, 69))
