"""Aligns two tokenizers' tokens over the same text and counts which token pairs go together in a corpus.

All tokens of both kinds are sorted by their first byte. The running maximum of their ends shows where everything so far
is closed: a token that starts there opens a new group, all others overlap the group they fall in. The texts of a batch
lie behind one another on one scale of bytes, so they are aligned together.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.llm.bpe import byte_letters, text_groups
from stewardry.llm.rows import checkpoint
from stewardry.session import state_root
from stewardry.sources.tables import read_table

BYTE_TOKENS, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# The split pattern of the byte-level vocabulary.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space that runs on longer than this overflows the fast encoder's pattern matcher.
LONG_BLANK = re.compile(r"\s{10000}")
# Groups with more links than this are counted by distinct ids.
LARGE_GROUP = 10_000
# Pairs of tokens whose counts every task holds are at most so many.
FREQUENT = 2**18


def coalesce_intervals(starts: np.ndarray, ends: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of tokens by start, then kind, and the group of each in that order.

    A group ends where a token starts at or behind the end of all tokens before it.
    """
    order = np.lexsort((kind, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), bool)
    opens[1:] = starts[order][1:] >= reach[:-1]
    return order, np.cumsum(opens) - 1


class Vocabulary:
    """What each token id of one tokenizer spells, and its number as text before each separator."""

    def __init__(self, spelt: list[bytes]) -> None:
        self.spelt, self.lengths = spelt, np.array([len(b) for b in spelt], np.int64)
        self.texts = {end: np.array([f"{i}{end}" for i in range(len(spelt))], object) for end in ",|;"}

    def spell(self, ids: list[int]) -> bytes:
        return b"".join(map(self.spelt.__getitem__, ids))


class Aligner:
    """Aligns a byte-level tokenizer (A) with one of sentence pieces (B)."""

    def __init__(self, byte_tokens: str, pieces: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        spec, letters = json.loads(byte_tokens), byte_letters()
        special = {t["content"] for t in spec["added_tokens"]}  # ordinary text where a text holds them
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        fast = Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        plain = Tokenizer.from_str(byte_tokens)
        plain.encode_special_tokens = True
        self.encode_a = lambda text: plain.encode(text, add_special_tokens=False).ids if LONG_BLANK.search(text) else fast.encode_ordinary(text)
        by_id = {i: token for token, i in ranks.items()}
        self.a = Vocabulary([by_id.get(i, b"") for i in range(max(by_id) + 1)])
        model = SentencePieceProcessor(model_proto=pieces)
        self.encode_b = lambda texts: model.encode(texts, num_threads=1)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.b = Vocabulary([bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)])

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """For each text: tokens of A and of B, groups, links, the groups as text, its distinct linked pairs and their links."""
        plain = [f" {t}" if t else "" for t in texts]
        tokens = [[self.encode_a(t) for t in plain], self.encode_b(texts)]
        for i, t in enumerate(plain):
            if not self.a.spell(tokens[0][i]) == self.b.spell(tokens[1][i]) == t.encode():
                tokens[0][i], tokens[1][i] = [], []
        # Tokens of both kinds in order; cuts say where each text's begin.
        ids = [np.fromiter(chain.from_iterable(t), np.int64) for t in tokens]
        cuts = [np.concatenate([[0], np.cumsum([len(i) for i in t])]).astype(np.int64) for t in tokens]
        lengths = np.concatenate([v.lengths[i] for v, i in zip((self.a, self.b), ids)])
        kind = np.repeat([0, 1], [len(i) for i in ids])
        ends = np.concatenate([np.cumsum(lengths[kind == k]) for k in (0, 1)])
        order, in_order = coalesce_intervals(ends - lengths, ends, kind)
        group = np.empty_like(order)
        group[order] = in_order
        n_groups = int(in_order[-1]) + 1 if len(order) else 0
        groups = np.split(group, [len(ids[0])])
        sizes = [np.bincount(g, minlength=n_groups) for g in groups]
        firsts = [np.cumsum(s) - s for s in sizes]
        bounds = np.searchsorted(groups[0], np.arange(n_groups + 1))  # first A token of each group
        group_cuts = np.searchsorted(bounds[:-1], cuts[0])

        # In the text of a group, its A tokens come before its B tokens.
        parts = np.empty(len(order), object)
        for k, (vocabulary, last) in enumerate(((self.a, "|"), (self.b, ";"))):
            place = np.arange(len(ids[k])) + (firsts[1][groups[k]] if k == 0 else (firsts[0] + sizes[0])[groups[k]])
            closing = np.append(groups[k][1:] != groups[k][:-1], True)[:len(ids[k])]
            parts[place] = np.where(closing, vocabulary.texts[last][ids[k]], vocabulary.texts[","][ids[k]])
        parts = parts.tolist()

        row, pairs, times = self._pairs(ids, groups, sizes, firsts, np.searchsorted(cuts[0], bounds[:-1], "right") - 1)
        pair_cuts = np.searchsorted(row, np.arange(len(texts) + 1))
        links = np.concatenate([[0], np.cumsum(sizes[0] * sizes[1])])[group_cuts]
        for i in range(len(texts)):
            (a, a_end), (b, b_end) = (c[i:i + 2].tolist() for c in cuts)
            own = slice(pair_cuts[i], pair_cuts[i + 1])
            yield (a_end - a, b_end - b, int(group_cuts[i + 1] - group_cuts[i]), int(links[i + 1] - links[i]),
                   "".join(parts[a + b:a_end + b_end])[:-1], pairs[own], times[own])

    def _pairs(self, ids: list[np.ndarray], groups: list[np.ndarray], sizes: list[np.ndarray], firsts: list[np.ndarray],
               row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Linked pairs of ids in each row, each once, with their links; ``row`` is that of each group."""
        width = len(self.b.spelt)
        area = len(self.a.spelt) * width
        small = sizes[0] * sizes[1] <= LARGE_GROUP
        repeats = np.where(small, sizes[1], 0)[groups[0]]
        partner = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats - firsts[1][groups[0]], repeats)
        codes = np.repeat(row[groups[0]] * area + ids[0] * width, repeats) + ids[1][partner]
        codes, times = np.unique(codes, return_counts=True)
        for g in np.flatnonzero(~small).tolist():
            a, b = (np.unique(i[f[g]:f[g] + s[g]], return_counts=True) for i, f, s in zip(ids, firsts, sizes))
            codes = np.append(codes, (row[g] * area + a[0][:, None] * width + b[0]).ravel())
            times = np.append(times, np.outer(a[1], b[1]).ravel())
        if not small.all():
            codes, place = np.unique(codes, return_inverse=True)
            times = np.bincount(place, times).astype(np.int64)
        pair = codes % area
        return codes // area, pair // width << 32 | pair % width, times


@cache
def load_aligner(byte_tokens: str, pieces: bytes) -> Aligner:
    return Aligner(byte_tokens, pieces)


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """Contents of the two vocabulary files; the folder defaults to the one named by TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENS), encoding="utf-8") as a, open(os.path.join(folder, PIECES), "rb") as b:
        return a.read(), b.read()


def align_texts(docs: DataFrame, tokenizers: tuple[str, bytes]) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times``.

    A reads a blank and the text, B the text, before which it sets a blank itself. ``groups`` lists the ids of each group,
    as ``a1,a2|b1;a3|b2,b3``. All A and B tokens of a group are linked; ``pairs`` has each pair of linked ids once, as
    ``a << 32 | b``, and ``times`` its number of links. Null and empty texts have no tokens, nor have texts that either
    tokenizer's tokens do not spell. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)  # two vocabulary files of fixed size
    counts = ("n_a", "n_b", "n_groups", "n_links")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(*shared.value)
        for batch in batches:
            row = 0
            for texts in text_groups(batch.column("text").fill_null("").to_pylist()):
                *numbers, groups, pairs, times = zip(*aligner.align(texts))
                ends = pa.array(np.concatenate([[0], np.cumsum([len(p) for p in pairs])]).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(side).astype(np.int64))) for side in (pairs, times)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), *(pa.array(n, pa.int64()) for n in numbers), pa.array(groups, pa.string()), *lists],
                    names=["doc_id", *counts, "groups", "pairs", "times"])
                row += len(texts)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"{c} long" for c in counts) + ", groups string, pairs array<long>, times array<long>")


def rate_links(spark: SparkSession, aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``aligned(pairs, times, ...)`` with ``n_best`` and ``count_sum`` in place of these two columns.

    A pair's count is the number of rows that hold it. ``count_sum`` adds up the counts of a row's links, ``n_best`` is the
    number of links whose count is the highest that their A token has with any B token. A text without links has
    zeros.
    """
    # Aligned once and written, so the counts and the sums read the same rows.
    folder = f"{state_root(spark)}/alignment-{spark.sql('select uuid()').first()[0]}"
    aligned.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    aligned = spark.read.parquet(folder)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")

    counts = checkpoint(spark, links.groupBy("pairs").agg(F.count(F.lit(1)).alias("count")))
    token = F.shiftright("pairs", 32)
    highest = counts.groupBy(token.alias("token")).agg(F.max("count").alias("highest"))  # no more rows than the vocabulary
    rated = checkpoint(spark, counts.join(F.broadcast(highest), token == F.col("token"))
                       .select("pairs", "count", (F.col("count") == F.col("highest")).alias("best")))
    # Pairs above this limit number at most ``frequent``, as their counts add up to no more than the total.
    limit = (counts.agg(F.sum("count")).first()[0] or 0) // frequent
    common = F.broadcast(rated.where(F.col("count") > limit))
    rare = rated.where(F.col("count") <= limit)
    joined = links.join(common, "pairs").unionByName(links.join(common.select("pairs"), "pairs", "left_anti").join(rare, "pairs"))
    sums = joined.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    zero = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_best", "count_sum")}
    return aligned.drop("pairs", "times").join(sums, "row", "left").drop("row").withColumns(zero)


def align_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the two tokenizers over every document and rate its links by their counts in the corpus."""
    aligned = align_texts(read_table(spark, tables_dir, "documents"), read_tokenizers())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rated = rate_links(spark, aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
