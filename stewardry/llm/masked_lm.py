"""Language-model scores by masked pseudo-likelihood.

A small network predicts every word of a document from the words on both sides of it; the sum of the
log-probabilities scores the document. Words are hashed into ``CLASSES`` classes, which the output layer reaches in
two steps (a group, then a member), so a prediction costs two small softmaxes. Every partition trains a copy of the
network in numpy on all of its text, and the copies are averaged, weighted by their words.

The network gives the probability of a word's class; how often each word of the whole corpus is used gives its
probability within the class. That table has a row for every distinct word and stays distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.llm.hashing import slices, word_hashes
from stewardry.llm.rows import checkpoint
from stewardry.sources.tables import read_table

SIDE = 32
CLASSES = SIDE * SIDE
DIMENSIONS = 16
# Places of the words that are read, relative to the masked one.
WINDOW = (-2, -1, 1, 2)
BATCH = 16_384
# Words multiplied at once: few enough for numpy to stay on the thread of its task, whose neighbours use the other cores.
PIECE = 256
RATE = 0.5
# Rounds of training and averaging; each reads another part of the documents, all of them together everything.
ROUNDS = 2
# The class of a word lies in its hash above so many bits.
CLASS_SHIFT = 40
# Words that are at least one in so many of the corpus are looked up in memory (there are at most so many), others by a join.
COMMON = 1_000_000


class Model(NamedTuple):
    """Weights of the network, and ``word`` (its hash) with its uses ``n`` for every word of the corpus."""

    weights: np.ndarray
    words: DataFrame


class Network:
    """Embeddings for each place of the window, and the two-step output layer."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.words = draw(len(WINDOW), CLASSES + 1, DIMENSIONS)  # the last class stands beyond the ends of a text
        self.group, self.member = draw(DIMENSIONS, SIDE), draw(SIDE, DIMENSIONS, SIDE)
        self.group_base, self.member_base = np.zeros(SIDE, np.float32), np.zeros((SIDE, SIDE), np.float32)

    @property
    def parts(self) -> list[np.ndarray]:
        return [self.words, self.group, self.member, self.group_base, self.member_base]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.reshape(-1) for p in self.parts])

    def load(self, flat: np.ndarray) -> Network:
        at = 0
        for part in self.parts:
            part[...] = flat[at:at + part.size].reshape(part.shape)
            at += part.size
        return self

    def step(self, around: np.ndarray, target: np.ndarray, rate: float = 0.0) -> np.ndarray:
        """Log-probability of each target given the classes around it; learns from them if ``rate`` is set."""
        order = np.argsort((target // SIDE).astype(np.uint8), kind="stable")
        around, (group, member) = around[:, order], np.divmod(target[order], SIDE)
        hidden = np.tanh(sum(np.take(self.words[i], around[i], 0) for i in range(len(WINDOW)))).T
        logs, back = np.zeros(len(target), np.float32), np.zeros(hidden.shape, np.float32)
        ends = np.searchsorted(group, np.arange(SIDE + 1))
        group_slope = np.zeros((DIMENSIONS + 1, SIDE), np.float32)
        for g in np.flatnonzero(np.diff(ends)):
            # Both softmaxes of the words of one group, side by side.
            outputs = np.concatenate([self.group, self.member[g]], 1)
            base = np.concatenate([self.group_base, self.member_base[g]])[:, None]
            slope = np.zeros((DIMENSIONS + 1, 2 * SIDE), np.float32)
            for a in range(ends[g], ends[g + 1], PIECE):
                part = slice(a, min(a + PIECE, ends[g + 1]))
                wanted = member[part], np.arange(part.stop - a)
                logits = (outputs.T @ hidden[:, part] + base).reshape(2, SIDE, -1)
                logits -= logits.max(1, keepdims=True)
                odds = np.exp(logits)
                total = odds.sum(1, keepdims=True)
                logs[part] = logits[0, g] + logits[1][wanted] - np.log(total).sum((0, 1))
                if rate:
                    error = odds / -total
                    error[0, g] += 1
                    error[1][wanted] += 1
                    error = error.reshape(2 * SIDE, -1)
                    back[:, part] = outputs @ error
                    slope[:-1] += hidden[:, part] @ error.T
                    slope[-1] += error.sum(1)
            if rate:
                group_slope += slope[:, :SIDE]
                slope *= rate / (ends[g + 1] - ends[g])
                self.member[g] += slope[:-1, SIDE:]
                self.member_base[g] += slope[-1, SIDE:]
        if rate:
            group_slope *= rate / len(target)
            self.group += group_slope[:-1]
            self.group_base += group_slope[-1]
            back = (back * (1 - hidden * hidden)).astype(np.float64)
            for i in range(len(WINDOW)):
                often = np.sqrt(np.maximum(np.bincount(around[i], minlength=CLASSES + 1), 1))
                self.words[i] += (rate * np.stack([np.bincount(around[i], b, CLASSES + 1) for b in back]) / often).T
        out = np.empty_like(logs)
        out[order] = logs
        return out


def masked_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of a column: first row, word counts, classes around every word, its own class, and its hash."""
    for row, _, data, starts in slices(texts):
        hashes, rows = word_hashes(data, starts)
        target = (hashes >> np.uint64(CLASS_SHIFT)).astype(np.int64) % CLASSES
        counts = np.diff(rows)
        place, low, high = np.arange(len(target)), np.repeat(rows[:-1], counts), np.repeat(rows[1:], counts)
        around = np.full((len(WINDOW), len(target)), CLASSES)
        for i, shift in enumerate(WINDOW):
            inside = (place + shift >= low) & (place + shift < high)
            around[i, inside] = target[place[inside] + shift]
        yield row, counts, around, target, hashes.view(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: the hash of every distinct word of ``docs`` and how often it is used."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, starts in slices(batch.column("text")):
                words, uses = np.unique(word_hashes(data, starts)[0].view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(uses)], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, rounds: int = ROUNDS, rate: float = RATE, seed: int = 0) -> Model:
    """The model learned from every text of ``docs``; its network is the untrained one if there is no word."""
    context, weights = docs.sparkSession.sparkContext, Network(seed).flat()
    part = F.pmod(F.xxhash64("text"), F.lit(rounds))
    for turn in range(rounds):
        shared = context.broadcast(weights)  # a network of fixed size

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            network, words = Network(seed).load(shared.value), 0
            for batch in batches:
                for _, _, around, target, _ in masked_words(batch.column("text")):
                    for i in range(0, len(target), BATCH):
                        network.step(around[:, i:i + BATCH], target[i:i + BATCH], rate)
                    words += len(target)
            if words:
                yield pa.RecordBatch.from_arrays([pa.array([network.flat().tobytes()]), pa.array([words])], names=["weights", "words"])

        copies = docs.where(part == turn).select("text").mapInArrow(run, "weights binary, words long").rdd
        # Copies are summed in a tree over the cluster; about the cube root of their number meets on the driver.
        total, words = copies.map(lambda r: (np.frombuffer(r["weights"], np.float32) * np.float64(r["words"]), r["words"])).treeAggregate(
            (0.0, 0), _add, _add, depth=3)
        if words:
            weights = (total / words).astype(np.float32)
    return Model(weights, checkpoint(docs.sparkSession, count_words(docs)))


def _add(a: tuple, b: tuple) -> tuple:
    return a[0] + b[0], a[1] + b[1]


def score(docs: DataFrame, model: Model, common: int = COMMON) -> DataFrame:
    """One row per document: ``doc_id, n_words, log_prob`` (natural logarithm, summed) and ``per_word``.

    A word used n times has n + 1 parts of its class, and all words that the corpus lacks have one together. Texts
    without words (null ones too) have the sum 0 and no mean. Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    classes = (model.words.groupBy((F.shiftrightunsigned("word", CLASS_SHIFT) % CLASSES).alias("class"))
               .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas())
    parts = np.ones(CLASSES)
    parts[classes["class"]] += classes["n"] + classes["words"]
    often = model.words.where(F.col("n") * common >= int(classes["n"].sum())).toPandas().sort_values("word")
    # The last entry ends the search for any word beyond the others.
    known, uses = np.append(often["word"].to_numpy(np.int64), np.iinfo(np.int64).max), np.append(often["n"].to_numpy(np.int64), 0)
    shared = context.broadcast((model.weights, np.log(parts), known, np.log(uses + 1)))  # bounded by CLASSES and common

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, class_logs, known, word_logs = shared.value
        network = Network().load(weights)
        for batch in batches:
            for row, counts, around, target, words in masked_words(batch.column("text")):
                at = np.searchsorted(known, words)
                rare = known[at] != words
                logs = np.zeros(len(target) + 1)
                logs[1:] = np.where(rare, 0, word_logs[at]) - class_logs[target]
                for i in range(0, len(target), BATCH):
                    logs[i + 1:i + 1 + BATCH] += network.step(around[:, i:i + BATCH], target[i:i + BATCH])
                ends = np.concatenate([[0], np.cumsum(counts)])
                sums = np.diff(np.cumsum(logs)[ends])
                rare_ends = np.concatenate([[0], np.cumsum(rare)])[ends].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(counts)), pa.array(counts), pa.array(sums),
                     pa.ListArray.from_arrays(pa.array(rare_ends), pa.array(words[rare]))],
                    names=["doc_id", "n_words", "log_prob", "rare"])

    scored = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "doc_id long, n_words long, log_prob double, rare array<long>")
    scored = checkpoint(docs.sparkSession, scored.withColumn("row", F.monotonically_increasing_id()))
    # A word that the corpus lacks would add log(1).
    rare = (scored.select("row", F.explode("rare").alias("word")).join(model.words, "word")
            .groupBy("row").agg(F.sum(F.log(F.col("n") + 1)).alias("rare_logs")))
    return (scored.join(rare, "row", "left")
            .select("doc_id", "n_words", (F.col("log_prob") + F.coalesce("rare_logs", F.lit(0.0))).alias("log_prob"))
            .withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_prob") / F.col("n_words"))))


def score_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on all documents and score each of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score(docs, train(docs))
