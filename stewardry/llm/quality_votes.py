"""Text quality by weak supervision: rules vote, and what they agree on tells how far to trust each.

Every rule votes good, bad or abstains. Documents are counted by their pattern of votes, of which there is a fixed
number, and expectation-maximisation over these counts estimates how often each rule casts each vote on good and on
bad documents. The posterior probability of being good then decides, instead of a demand to pass every rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.llm.hashing import IS_SPACE, shingle_hashes, slices, word_hashes
from stewardry.llm.rows import checkpoint
from stewardry.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of words in repeated three-word windows
KEPT_FROM = 0.5
GOOD, BAD, ABSTAIN = 1, 2, 0
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks")

# What a rule looks for, when it applies, and what it then votes; it abstains on all other texts.
RULES = (
    ("many symbols", "n_symbols > 0.1 * n_words", BAD),
    ("many repeated runs of words", "n_repeat_words > 0.35 * n_words", BAD),
    ("many repeated lines", "n_dup_lines > 0.4 * n_lines", BAD),
    ("mostly capitals", "n_upper > 0.3 * word_chars", BAD),
    ("more marks than prose has", "n_marks > 0.5 * n_words", BAD),
    ("very short or long words", "word_chars < 3 * n_words or word_chars > 10 * n_words", BAD),
    ("looks like prose", "n_words > 0 and n_symbols < 0.05 * n_words and n_upper < 0.15 * word_chars and n_marks < 0.5 * n_words", GOOD),
)


def _table(chars: str) -> np.ndarray:
    out = np.zeros(256, np.int64)
    out[[ord(c) for c in chars]] = 1
    return out


COUNTED = {
    "word_chars": ~IS_SPACE & ((np.arange(256) & 0xC0) != 0x80),  # first bytes of characters
    "n_symbols": _table(SYMBOLS), "n_upper": _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "n_marks": _table("!?.,;:-_=+~^@/\\()[]{}\"'"),
}


def repeated_words(words: np.ndarray, rows: np.ndarray, window: int = 3) -> np.ndarray:
    """For each row, its words that lie in a run of ``window`` words found at least twice in the row."""
    runs, at = shingle_hashes(words, rows, window)
    counts = np.diff(rows)
    owner = np.repeat(np.arange(len(counts)), np.diff(at))
    order = np.lexsort((runs, owner))
    same = (runs[order][1:] == runs[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    again = np.zeros(len(runs), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    first = rows[:-1][owner] + np.arange(len(runs)) - at[:-1][owner]
    covered = np.zeros(len(words) + window, bool)
    for i in range(window):
        covered[first[again] + i] = True
    return np.diff(np.concatenate([[0], np.cumsum(covered[:len(words)])])[rows])


def _lines(text: str) -> tuple[int, int]:
    """Lines with a word, and those equal to an earlier one."""
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    return len(lines), len(lines) - len(set(lines))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of ``STATS`` for every whole text; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for row, end, data, starts in slices(texts):
                words, rows = word_hashes(data, starts)
                out = {"n_words": np.diff(rows), "n_repeat_words": repeated_words(words, rows)}
                for name, table in COUNTED.items():
                    out[name] = np.diff(np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])[starts])
                out["n_lines"], out["n_dup_lines"] = np.array([_lines(t) for t in texts.slice(row, end - row).to_pylist()]).T
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), *(pa.array(out[s]) for s in STATS)], names=["doc_id", *STATS])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "doc_id long, " + ", ".join(f"{s} long" for s in STATS))


def vote_pattern() -> Column:
    """One digit for each rule: good, bad or abstain. Empty texts abstain everywhere."""
    votes = [F.when(F.expr(applies), str(vote)).otherwise(str(ABSTAIN)) for _, applies, vote in RULES]
    return F.concat(*votes)


def trust_rules(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Posterior probability of being good for each pattern of votes.

    Starts from doubt in every text that some rule calls bad, and alternates between the rules' vote rates on
    either kind of document and the documents' kinds. Rates are smoothed by one vote, so no rule alone decides for
    ever, and a vote never speaks for the opposite of what it says.
    """
    good = np.where((votes == BAD).any(1), 0.2, 0.95)
    for _ in range(rounds):
        weights = counts * good, counts * (1 - good)
        odds = np.full(len(votes), np.log((weights[0].sum() + 1) / (weights[1].sum() + 1)))
        for rule in votes.T:
            rates = [(np.bincount(rule, w, 3) + 1) / (w.sum() + 3) for w in weights]
            says = np.log(rates[0] / rates[1])
            says[GOOD], says[BAD] = max(says[GOOD], 0), min(says[BAD], 0)
            odds += says[rule]
        good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return good


def judge_quality(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the counts of ``STATS``, ``base_failed``, ``quality`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words or with more than half of their words in repeated runs; they
    are never kept. Others are kept from a posterior ``quality`` of one half. Rule accuracies come from all documents.
    Other columns are ignored; an empty table gives no rows.
    """
    stats = checkpoint(spark, measure(docs).withColumn("votes", vote_pattern()))
    # At most 2 ** len(RULES) patterns, as every rule votes one way or abstains.
    patterns = stats.groupBy("votes").count().orderBy("votes").collect()
    votes = np.array([[int(v) for v in p["votes"]] for p in patterns], np.int64).reshape(-1, len(RULES))
    quality = trust_rules(votes, np.array([p["count"] for p in patterns], float))
    trusted = spark.createDataFrame([(p["votes"], float(q)) for p, q in zip(patterns, quality)], "votes string, quality double")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (stats.join(F.broadcast(trusted), "votes").withColumn("base_failed", failed)
            .select("doc_id", *STATS, "base_failed", "quality", (~F.col("base_failed") & (F.col("quality") >= KEPT_FROM)).alias("kept")))


def vote_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by what the rules agree on."""
    judged = judge_quality(spark, read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
