"""Toxicity scores from bags of subword embeddings, averaged into a linear softmax.

A text is the mean of the embeddings of its character n-grams, hashed into a fixed table, and two softmax
outputs read that mean. Embeddings and outputs are trained jointly in numpy on a bounded sample of labelled
documents. Misspelt words share most n-grams with the words they come from. For scoring, each n-gram's embedding
is multiplied with the outputs once, so a text costs one table look-up per n-gram and its length is not limited.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.llm.hashing import BASE, BYTE_VALUES, slices
from stewardry.llm.rows import free_name
from stewardry.sources.tables import read_table

GRAMS = (4, 5, 6)
TABLE_BITS = 20
# Bytes of text whose n-grams are held at once; each byte takes some hundred bytes of arrays meanwhile.
GRAM_BYTES = 200_000
DIMENSIONS = 8
THRESHOLD = 0.3
# At most so many clean and toxic documents are learned from, drawn from those of at most so many bytes.
SAMPLE_ROWS = (4000, 2000)
SAMPLE_BYTES = 20_000
EPOCHS = 80
# Slots get an embedding if this share of the documents has them, or if at least so many toxic ones do and chance
# would hardly bring so many of them together: others would only memorise documents.
COMMON_SHARE = 0.02
LEAST_TOXIC = 3
CHANCE = 1e-5
# Means of many small embeddings are short; the outputs read them so many times enlarged.
GAIN = 100.0
SHRINK = 1.0
# Plain form of each byte: ASCII letters in lower case, digits, and a blank for any other ASCII character.
PLAIN = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)] + [*range(128, 256)], np.uint8)


def gram_slots(data: np.ndarray, starts: np.ndarray, grams: tuple[int, ...] = GRAMS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Table slots of the n-grams of all rows, length by length, and the row of each.

    An n-gram lies in one word; a blank stands before and after every word.
    """
    rows = len(starts) - 1
    plain = np.full(len(data) + rows + 1 + max(grams), 32, np.uint8)
    owner = np.repeat(np.arange(rows), np.diff(starts))
    plain[np.arange(len(data)) + owner + 1] = PLAIN[data]
    places = np.repeat(np.arange(rows), np.diff(starts) + 1)
    blanks = np.cumsum(plain == 32)
    n, values, total = len(places), BYTE_VALUES[plain], np.zeros(len(places), np.uint64)
    for i in range(max(grams)):
        total += values[i:i + n] * np.uint64(pow(int(BASE), i, 2**64))
        if i + 1 in grams:
            whole = (blanks[i - 1:i - 1 + n] == blanks[:n]) & (plain[1:1 + n] != 32)
            yield ((total[whole] * BASE) >> np.uint64(64 - TABLE_BITS)).astype(np.int64), places[whole]


def train(texts: pa.Array, toxic: np.ndarray, epochs: int = EPOCHS, rate: float = 0.03,
          least: int = LEAST_TOXIC, seed: int = 0) -> tuple[np.ndarray, float]:
    """Fit embeddings and outputs; returns each slot's weight in the log-odds of toxicity, and their offset.

    Few toxic texts weigh as much as the toxic part of a full sample.
    """
    kinds = toxic.astype(int)
    # For each slice of texts: its first and end row, the slots of each row in turn, their shares, and how many a row has.
    parts = []
    seen, seen_bad = np.zeros((2, 2**TABLE_BITS), np.int64)
    for row, end, data, starts in slices(texts, GRAM_BYTES):
        pairs = np.concatenate([r * 2**TABLE_BITS + s for s, r in gram_slots(data, starts)])
        pairs, count = np.unique(pairs, return_counts=True)
        slot, place, share = pairs % 2**TABLE_BITS, pairs // 2**TABLE_BITS, count.astype(np.float32)
        share *= GAIN / np.bincount(place, share, end - row).astype(np.float32)[place]
        np.add.at(seen, slot, 1)
        np.add.at(seen_bad, slot[kinds[row + place] == 1], 1)
        parts.append((row, end, slot.astype(np.int32), share, np.bincount(place, minlength=end - row)))
    clean, bad = np.bincount(kinds, minlength=2)
    # Chernoff's bound on the chance that so many of the documents with an n-gram are toxic.
    base, part = bad / len(texts), np.clip(seen_bad / np.maximum(seen, 1), 1e-9, 1 - 1e-9)
    surprise = seen * (part * np.log(part / base) + (1 - part) * np.log((1 - part) / (1 - base)))
    known = (seen >= max(2, COMMON_SHARE * len(texts))) | (seen_bad >= least) & (part > base) & (surprise > -np.log(CHANCE))
    numbers = np.cumsum(known, dtype=np.int32) - 1
    for i, (row, end, slot, share, lengths) in enumerate(parts):
        often = known[slot]
        lengths = np.bincount(np.repeat(np.arange(end - row), lengths)[often], minlength=end - row)
        parts[i] = row, end, numbers[slot[often]], share[often], lengths
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.01, (int(known.sum()), DIMENSIONS)).astype(np.float32)
    outputs = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    offset = np.zeros(2, np.float32)
    wanted = np.eye(2, dtype=np.float32)[kinds]
    weight = np.where(kinds == 1, max(1.0, clean * SAMPLE_ROWS[1] / SAMPLE_ROWS[0] / max(bad, 1)), 1.0)[:, None]
    weight /= weight.sum()
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (table, outputs, offset)]
    for step in range(1, epochs + 1):
        scores = table @ outputs
        error, pull = np.empty((len(texts), 2)), np.zeros((2, len(table)))
        for row, end, slot, share, lengths in parts:
            place, slot = np.repeat(np.arange(end - row), lengths), slot.astype(np.int64)
            logits = np.stack([np.bincount(place, share * scores[slot, c], end - row) for c in (0, 1)], 1) + offset
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error[row:end] = (odds / odds.sum(1, keepdims=True) - wanted[row:end]) * weight[row:end]
            for c in (0, 1):
                np.add.at(pull[c], slot, share * error[row:end, c][place])
        pull = np.stack(pull, 1)
        slopes = (pull @ outputs.T, table.T @ pull, error.sum(0))
        for value, slope, (mean, square) in zip((table, outputs, offset), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        # Embeddings that the error does not keep pulling the same way shrink to nothing.
        table *= np.maximum(0, 1 - rate * SHRINK / (np.linalg.norm(table, axis=1, keepdims=True) + 1e-8))
    weights = np.zeros(2**TABLE_BITS)
    weights[known] = GAIN * (table @ (outputs[:, 1] - outputs[:, 0]))
    return weights, float(offset[1] - offset[0])


def score_texts(texts: pa.Array, weights: np.ndarray, offset: float) -> np.ndarray:
    """Probability of toxicity for each text; texts without n-grams get that of the offset alone."""
    out = np.zeros(len(texts))
    for row, end, data, starts in slices(texts, GRAM_BYTES):
        total, count = np.zeros(end - row), np.zeros(end - row)
        for slot, place in gram_slots(data, starts):
            total += np.bincount(place, weights[slot], end - row)
            count += np.bincount(place, minlength=end - row)
        out[row:end] = 1 / (1 + np.exp(-(total / np.maximum(count, 1) + offset)))
    return out


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: tuple[int, int] = SAMPLE_ROWS,
                    most_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """A bounded sample of labelled documents, ``(text, toxic)``, the same one in each run.

    A document with several labels counts as toxic if one of them says so. Texts of more than ``most_bytes``
    are left out before the sample is drawn, so they never make it smaller; null texts are left out too.
    """
    docs = docs.where(F.octet_length("text") <= most_bytes)
    known = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .join(docs.select("doc_id"), "doc_id", "left_semi").withColumn("draw", F.xxhash64("doc_id")))
    chosen = [known.where(F.col("toxic") == kind).orderBy("draw", "doc_id").limit(n) for kind, n in enumerate(rows)]
    # The chosen ids are at most sum(rows), a few kilobytes.
    return (docs.select("doc_id", "text")
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("draw", "text", "toxic"))


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Train on a sample of ``labels(doc_id, toxic)`` in one task; returns n-gram weights and their offset.

    Without labelled documents of both kinds every text scores as the share of toxic ones, one in two if there
    are none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by([("draw", "ascending"), ("text", "ascending")])
        toxic = table["toxic"].to_numpy()
        if len(np.unique(toxic)) < 2:
            weights, offset = np.zeros(1), float(np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1)))
        else:
            weights, offset = train(table["text"].combine_chunks(), toxic)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *used.tolist()]), pa.array([offset, *weights[used].tolist()])], names=["slot", "weight"])

    sample = labelled_sample(docs, labels)
    rows = sample.repartition(1).mapInArrow(run, "slot long, weight double").toPandas()
    weights, known = np.zeros(2**TABLE_BITS), rows[rows["slot"] >= 0]
    weights[known["slot"]] = known["weight"]
    return weights, float(rows.loc[rows["slot"] < 0, "weight"].sum())


def with_score(docs: DataFrame, model: tuple[np.ndarray, float], name: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic; null and empty texts get a score too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a table of fixed size

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, *shared.value))

    return docs.withColumn(name, score(F.coalesce("text", F.lit(""))))


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of all ids that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose score is below ``threshold``, with their own columns; repeated rows stay."""
    score = free_name(docs, "score")
    return with_score(docs, fit(spark, docs, labels.where(~held_out())), score).where(F.col(score) < threshold).select(*docs.columns)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, having learned from three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit(spark, docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return with_score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
