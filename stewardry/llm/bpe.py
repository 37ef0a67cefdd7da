"""Byte-pair encoding and decoding with a segment tree over the ranks of adjacent pairs.

Leaf i of a piece's tree holds the rank of the pair (i, next symbol); every node holds the least
``(rank, position)`` below it, so the root is the leftmost pair of lowest rank. A merge changes three
leaves and their ancestors. Pieces of similar length form one array of trees and advance together, one merge
each per step, until no root holds a mergeable pair.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from stewardry.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
# The split pattern of the byte-level vocabulary. White space is listed as Unicode defines it.
BLANK = r"\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{BLANK}\p{{L}}\p{{N}}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
# Encoded pieces kept by a task; beyond this the cache starts anew.
CACHED_PIECES = 400_000
# Symbols encoded at once, which bounds the memory of the trees.
SYMBOLS_AT_ONCE = 65_536
# Above every rank * width + place of a tree.
NO_PAIR = np.int64(2**62)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable Latin-1 characters for
    themselves, all other bytes in order from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.bytes = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes |= {i: text.encode() for text, i in self.special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.symbol = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.symbol[byte] = vocab[letter]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.texts = {i: str(i) for i in self.bytes}
        # Ids of each piece as 32-bit numbers in bytes, a fraction of what Python's integers take.
        self.cache: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.ranks[at], NO_PAIR)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Token ids, 32 bits each, of pieces of at most ``width`` bytes, a power of two."""
        n, lengths = len(pieces), np.array([len(p) for p in pieces])
        columns = np.arange(width)
        inside = columns < lengths[:, None]
        symbols = np.full((n, width), -1, np.int64)
        symbols[inside] = self.symbol[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.where(columns + 1 < lengths[:, None], columns + 1, -1)
        before = np.where(inside, columns - 1, -1)
        tree = np.full((n, 2 * width), NO_PAIR)
        if width > 1:
            ranks = self._rank(symbols[:, :-1], symbols[:, 1:])
            tree[:, width:-1] = np.where(ranks < NO_PAIR, ranks * width + columns[:-1], NO_PAIR)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        flat, root = tree.reshape(-1), np.arange(n) * (2 * width)
        symbol, following, previous = symbols.reshape(-1), after.reshape(-1), before.reshape(-1)
        live = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(live):
            top, row = root[live], live * width
            rank, at = np.divmod(flat[top + 1], width)
            here = self.merged[rank]
            gone = following[row + at]
            behind, ahead = following[row + gone], previous[row + at]
            symbol[row + at] = here
            symbol[row + gone] = -1
            following[row + at] = behind
            # Where nothing follows or precedes, the symbol that is gone stands in: it makes no pair.
            right, left = np.where(behind >= 0, behind, gone), np.where(ahead >= 0, ahead, gone)
            previous[row + right] = at
            # Three pairs change: the one before, the merged one, and the one of the symbol that is gone.
            spots = np.stack([left, at, gone])
            ranks = self._rank(np.stack([symbol[row + left], here]), np.stack([here, symbol[row + right]]))
            node = spots + width
            flat[top + node[2]] = NO_PAIR
            flat[top + node[:2]] = np.where(ranks < NO_PAIR, ranks * width + spots[:2], NO_PAIR)
            for _ in range(width.bit_length() - 1):
                below = top + (node & -2)
                node >>= 1
                flat[top + node] = np.minimum(flat[below], flat[below + 1])
            live = live[flat[top + 1] < NO_PAIR]
        left = symbols >= 0
        ids, ends = symbols[left].astype(np.int32).tobytes(), (4 * np.cumsum(left.sum(1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces into the cache, those of similar length together."""
        by_width: dict[int, list[str]] = {}
        for piece in pieces:
            by_width.setdefault(1 << (len(piece.encode()) - 1).bit_length(), []).append(piece)
        for width, group in by_width.items():
            step = max(1, SYMBOLS_AT_ONCE // width)
            for i in range(0, len(group), step):
                part = group[i:i + step]
                self.cache.update(zip(part, self._merge([p.encode() for p in part], width)))

    def _pieces(self, text: str) -> list[str]:
        """Pieces of a text in order; the texts of special tokens are pieces of their own."""
        if not self.split_special or not self.split_special.search(text):
            return PIECES.findall(text)
        parts = self.split_special.split(text)
        return list(chain.from_iterable([p] if i % 2 else PIECES.findall(p) for i, p in enumerate(parts)))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        if len(self.cache) > CACHED_PIECES:
            self.cache = {}
        self.cache |= {text: np.int32(i).tobytes() for text, i in self.special.items()}
        split = [self._pieces(t) for t in texts]
        self._learn(set(chain.from_iterable(split)) - self.cache.keys())
        for pieces in split:
            yield np.frombuffer(b"".join(map(self.cache.__getitem__, pieces)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@cache
def load_pairs(vocabulary: str) -> BytePairs:
    return BytePairs(vocabulary)


def read_vocabulary(folder: str | None = None, name: str = TOKENIZER) -> str:
    """Contents of a vocabulary file; the folder defaults to the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def text_groups(texts: list[str], chars: int = 1_000_000) -> Iterator[list[str]]:
    """Cut a list of texts into lists of about ``chars`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with the columns ``ids`` (array of int) and ``decoded`` (the text made from the ids) at the end.

    A null text counts as empty and has no ids. Existing columns of those names are replaced. Every row is
    encoded on its own, so repeated ids and empty tables need no care.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)  # one vocabulary file of fixed size
    docs = docs.drop("ids", "decoded")
    text_at = docs.columns.index("text")
    schema = StructType([*docs.schema.fields, StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load_pairs(shared.value)
        for batch in batches:
            row = 0
            for texts in text_groups(batch.column(text_at).fill_null("").to_pylist()):
                ids = list(pairs.encode(texts))
                part = batch.slice(row, len(texts))
                row += len(texts)
                columns = [*part.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(map(pairs.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "ids", "decoded"])

    return docs.mapInArrow(run, schema)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    coded = encode_texts(docs.select("doc_id", "text"), vocabulary)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document, giving digests of its token ids and of the decoded text."""
    return token_digests(read_table(spark, tables_dir, "documents"), read_vocabulary())
