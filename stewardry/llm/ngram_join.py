"""Self-join of documents on the Jaccard similarity of their word n-grams, by MinHash bands.

Each of ``TREES`` flat tries holds every distinct text under a prefix of min-hashes. Its length is set before any text
is read: the longest with which texts at the threshold meet in some trie with the target recall. Texts that
share such a prefix are compared exactly. A crowded trie node is cut into blocks, and each pair of blocks is
compared in one task, which counts links in place and returns one row per text, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.llm.components import connected_components
from stewardry.llm.hashing import BASE, mix, shingle_hashes, slices, word_hashes
from stewardry.llm.rows import checkpoint, keep_rows, text_key
from stewardry.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
TREES = 16
DEPTH = 8
RECALL = 0.999
# Most texts, and most n-grams, of a block.
BLOCK_TEXTS = 1000
BLOCK_RUNS = 2_000_000


def prefix_depth(similarity: float = SIMILARITY, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """The longest prefix with which texts of just this similarity meet in some trie with the target recall."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def trie_prefixes(runs: np.ndarray, starts: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """For each row with n-grams (in order), its prefix of ``depth`` min-hashes in each trie, as one number each."""
    filled = starts[:-1][np.diff(starts) > 0]
    out = np.zeros((len(filled), trees), np.uint64)
    if not len(filled):
        return out
    salts = mix(np.arange(1, 2 * trees * depth + 1, dtype=np.uint64) * BASE)
    for tree in range(trees):
        for level in range(depth):
            i = 2 * (tree * depth + level)
            least = np.minimum.reduceat((runs ^ salts[i]) * (salts[i + 1] | np.uint64(1)), filled)
            out[:, tree] = mix(out[:, tree] + least)
    return out


def _sketch(words: int, trees: int, depth: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, starts in slices(batch.column("text")):
                runs, at = shingle_hashes(*word_hashes(data, starts), words)
                counts = np.diff(at)
                prefixes = trie_prefixes(runs, at, trees, depth).view(np.int64).reshape(-1)
                ends = np.concatenate([[0], np.cumsum((counts > 0) * trees)]).astype(np.int32)
                part = batch.slice(row, end - row).drop_columns(["text"])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(counts), pa.ListArray.from_arrays(pa.array(ends), pa.array(prefixes))],
                    names=[*part.schema.names, "runs", "prefixes"])
    return run


def compare(runs: list[np.ndarray], prefixes: np.ndarray, side: np.ndarray, tree: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each text, and the first text of its component, among texts that share a node of ``tree``.

    ``runs`` are sets of n-gram hashes. Texts of the same non-zero ``side`` are not compared (their own block
    does that), nor are pairs that already met in an earlier trie.
    """
    n = len(runs)
    sizes = np.array([len(r) for r in runs])
    owner = np.repeat(np.arange(n), sizes)
    _, column, count = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    common = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    step = max(256, 4_000_000 // n)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [low, low + step])
        grid = np.zeros((n, min(step, int(column[-1]) + 1 - low)), np.float32)
        grid[owner[a:b], column[a:b] - low] = 1
        common += grid @ grid.T
    linked = common / np.maximum(sizes[:, None] + sizes - common, 1) >= similarity
    linked &= (side[:, None] != side) | (side[:, None] == 0)
    np.fill_diagonal(linked, False)
    for earlier in range(tree):
        linked &= prefixes[:, None, earlier] != prefixes[None, :, earlier]
    first = np.arange(n)
    while True:
        least = np.minimum(first, np.where(linked, first, n).min(1))
        least = least[least]
        if (least == first).all():
            return linked.sum(1), first
        first = least


def _compare_tiles(words: int, trees: int, depth: int, similarity: float):
    tile, node = ["tree", "prefix", "low", "high"], ["id", "a", "b"]

    def links(parts: list[pa.RecordBatch]) -> pa.RecordBatch | None:
        table = pa.Table.from_batches(parts).combine_chunks()
        nodes = list(zip(*(table[c].to_pylist() for c in node)))
        # A row that is wholly repeated in the corpus arrives more than once.
        once = list({x: i for i, x in enumerate(nodes)}.values())
        if len(once) < 2:
            return None
        table = table.take(once)
        runs, prefixes = [], []
        for _, _, data, starts in slices(table["text"].combine_chunks()):
            found, at = shingle_hashes(*word_hashes(data, starts), words)
            runs += [np.unique(found[a:b]) for a, b in zip(at, at[1:])]
            prefixes.append(trie_prefixes(found, at, trees, depth))
        low, high, tree = (table[c][0].as_py() for c in ("low", "high", "tree"))
        side = np.zeros(len(once), int) if low == high else 1 + table["block"].to_numpy()
        count, first = compare(runs, np.concatenate(prefixes), side, tree, similarity)
        keep = pa.array(np.flatnonzero(count))
        own, root = table.select(node).take(keep), table.select(node).take(pa.array(first[count > 0]))
        return pa.RecordBatch.from_arrays(
            [c.combine_chunks() for c in [*own.columns, *root.columns]] + [pa.array(count[count > 0])],
            names=[*node, *(f"root_{c}" for c in node), "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_parts: list[pa.RecordBatch] = []
        key = None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in tile], 1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if tuple(keys[a]) != key:
                    if open_parts and (out := links(open_parts)):
                        yield out
                    open_parts, key = [], tuple(keys[a])
                open_parts.append(batch.slice(a, b - a))
        if open_parts and (out := links(open_parts)):
            yield out
    return run


def similar_texts(spark: SparkSession, docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY,
                  trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> tuple[DataFrame, DataFrame]:
    """The sketches of all documents, and one row per distinct text with its links and group.

    The second table has ``node`` (least id of the text's documents, and the text's key), ``copies``,
    ``links`` (other texts that are similar) and ``root`` (the least node that it is connected with).
    """
    depth = prefix_depth(similarity, trees, depth, recall)
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.select("doc_id", "key.a", "key.b", "text")
    sketches = checkpoint(spark, keyed.mapInArrow(
        _sketch(words, trees, depth), "doc_id long, a long, b long, runs long, prefixes array<long>"))

    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id")))
    texts = checkpoint(spark, sketches.groupBy("a", "b").agg(
        least.alias("least"), F.count(F.lit(1)).alias("copies"), F.first("runs").alias("runs"), F.first("prefixes").alias("prefixes"))
        .select(F.struct("least.no_id", "least.id", "a", "b").alias("node"), "copies", "runs", "prefixes"))

    paths = texts.select("node", "runs", F.posexplode("prefixes").alias("tree", "prefix"))
    # Tries often gather the same texts again; such a set is compared in its first trie only.
    crowds = (paths.groupBy("tree", "prefix").agg(
        F.count(F.lit(1)).alias("n"), F.sum("runs").alias("size"),
        F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("y"))
        .where("n > 1").groupBy("n", "size", "x", "y").agg(F.min(F.struct("tree", "prefix")).alias("at"))
        .select("at.tree", "at.prefix", F.greatest(F.ceil(F.col("n") / BLOCK_TEXTS), F.ceil(F.col("size") / BLOCK_RUNS)).cast("int").alias("blocks")))
    tiles = (paths.join(crowds, ["tree", "prefix"])
             .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node.id", "node.a", "node.b", "tree", "prefix", "block",
                     F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    same = F.col("t.id").eqNullSafe(F.col("d.doc_id")) & (F.col("t.a") == F.col("d.a")) & (F.col("t.b") == F.col("d.b"))
    found = (keyed.alias("d").join(tiles.alias("t"), same).select("t.*", "d.text")
             .repartition("tree", "prefix", "low", "high").sortWithinPartitions("tree", "prefix", "low", "high")
             .mapInArrow(_compare_tiles(words, trees, depth, similarity),
                         "id long, a long, b long, root_id long, root_a long, root_b long, links long"))
    node = lambda p: F.struct(F.col(f"{p}id").isNull().alias("no_id"), F.col(f"{p}id").alias("id"), F.col(f"{p}a").alias("a"), F.col(f"{p}b").alias("b"))
    found = checkpoint(spark, found.select(node("").alias("node"), node("root_").alias("near"), "links"))

    groups = connected_components(spark, found.select(F.col("node").alias("u"), F.col("near").alias("v")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    return sketches, (texts.select("node", "copies").join(links, "node", "left").join(groups, "node", "left")
                      .select("node", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "node").alias("root")))


def label_similar(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """One row per document: ``doc_id, class_id, n_links, n_copies``.

    ``class_id`` is the least id among all documents that chains of similar texts connect with this one, its own
    if there are none. ``n_links`` counts the other distinct texts of at least the given similarity, ``n_copies`` the
    documents with exactly this text. Texts of fewer words than an n-gram count as one n-gram; texts without
    words (null ones too) are similar to exact copies only. Other columns of ``docs`` are ignored.
    """
    sketches, texts = similar_texts(spark, docs, **options)
    texts = texts.select("node.a", "node.b", F.col("root.id").alias("class_id"), F.col("links").alias("n_links"), F.col("copies").alias("n_copies"))
    return sketches.select("doc_id", "a", "b").join(texts, ["a", "b"]).select("doc_id", "class_id", "n_links", "n_copies")


def drop_similar(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """One document of each group of similar texts (the one of least id), with its own columns."""
    _, texts = similar_texts(spark, docs, **options)
    chosen = texts.where("node = root").select(F.col("node.id").alias("doc_id"), F.struct("node.a", "node.b").alias("key"))
    return keep_rows(docs, chosen, text_key(F.col("text")))


def join_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every document with its group of near-duplicates and its number of links."""
    return label_similar(spark, read_table(spark, tables_dir, "documents"))
