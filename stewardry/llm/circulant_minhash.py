"""Near-duplicate groups by circulant MinHash: two permutations yield the whole signature.

The first permutation scatters a document's word runs over all 64-bit numbers. The second, shifted by one place for
each further coordinate, orders them; the least value is the coordinate. Documents that agree in a whole band of
coordinates are compared exactly.

Only groups are asked for, not every pair. So a crowded band is cut into blocks that all hold the band's first
document; near copies of one text join it there at a cost in proportion to their number. Documents that still stand
outside then meet all other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.llm.components import connected_components
from stewardry.llm.hashing import BASE, mix, shingle_hashes, slices, word_hashes
from stewardry.llm.rows import checkpoint, text_key
from stewardry.sources.tables import read_table

WORDS = 2
PERCENT = 80
# Texts at the threshold agree in some band with a probability of 1 - (1 - 0.8 ** 5) ** 25 = 0.99995.
BANDS, BAND_ROWS = 25, 5
# Most texts, and most word runs, of a block.
BLOCK_TEXTS = 1000
BLOCK_RUNS = 2_000_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
TILE, NODE = ["band", "value", "block", "guests"], ["id", "a", "b"]


def word_sets(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct runs of ``words`` words of each text as hashes in ascending order, and where each text's begin; slice by slice.

    ASCII capitals count as small letters. A text with fewer words has one run of them all, one without words none.
    """
    for _, _, data, starts in slices(texts):
        runs, at = shingle_hashes(*word_hashes(LOWER[data], starts), words)
        owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
        order = np.lexsort((runs, owner))
        runs, owner = runs[order], owner[order]
        fresh = np.ones(len(runs), bool)
        fresh[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
        yield runs[fresh], np.searchsorted(owner[fresh], np.arange(len(at)))


def circulant_signature(runs: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash coordinates of each set that is not empty, all from one scattering and one shifted permutation."""
    filled = starts[:-1][np.diff(starts) > 0]
    out = np.empty((len(filled), coordinates), np.uint64)
    scattered = mix(runs + BASE)
    for shift in range(coordinates if len(filled) else 0):
        out[:, shift] = np.minimum.reduceat(mix(scattered + np.uint64(shift)), filled)
    return out


def band_values(signature: np.ndarray, rows: int) -> np.ndarray:
    """One number for each band of ``rows`` coordinates."""
    out = np.zeros((len(signature), signature.shape[1] // rows), np.uint64)
    for i in range(rows):
        out = mix(out + signature[:, i::rows])
    return out


def _sketch(words: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for runs, at in word_sets(batch.column("text"), words):
                sizes = np.diff(at)
                values = band_values(circulant_signature(runs, at, bands * rows), rows).view(np.int64).reshape(-1)
                ends = np.concatenate([[0], np.cumsum((sizes > 0) * bands)]).astype(np.int32)
                # Two sums of mixed hashes identify a set.
                sums = [np.diff(np.concatenate([[np.uint64(0)], np.cumsum(mix(runs ^ salt), dtype=np.uint64)])[at]).view(np.int64)
                        for salt in (np.uint64(1), np.uint64(2))]
                part = batch.slice(row, len(sizes)).drop_columns(["text"])
                row += len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(sizes), *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                    names=[*part.schema.names, "size", "set_a", "set_b", "bands"])
    return run


def joined_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that chains of similar sets connect with it.

    Sets are compared in turn with all later ones of other groups, until one group is left.
    """
    n = len(sets)
    first, sizes = np.arange(n), np.array([len(s) for s in sets])
    flat, ends = np.concatenate(sets), np.cumsum(sizes)
    owner = np.repeat(np.arange(n), sizes)
    for i in range(n - 1):
        apart = first != first[i]
        if not apart.any():
            break
        if not len(sets[i]) or not apart[i + 1:].any():
            continue
        later = flat[ends[i]:]
        found = sets[i][np.minimum(np.searchsorted(sets[i], later), len(sets[i]) - 1)] == later
        common = np.bincount(owner[ends[i]:][found], minlength=n)
        linked = apart & (100 * common >= percent * (sizes + sizes[i] - common)) & (common > 0)
        if linked.any():
            groups = np.unique(np.append(first[linked], first[i]))
            first[np.isin(first, groups)] = groups[0]
    return first


def _compare_tiles(words: int, percent: int):
    def links(nodes: list[tuple], sets: list[np.ndarray]) -> Iterator[tuple]:
        # A row that is wholly repeated in the corpus arrives more than once.
        once = sorted({node: i for i, node in enumerate(nodes)}.values())
        if len(once) > 1:
            first = joined_sets([sets[i] for i in once], percent)
            yield from (nodes[once[i]] + nodes[once[f]] for i, f in enumerate(first.tolist()) if f != i)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, sets, out = None, [], [], []
        for batch in batches:
            arrived = [runs[a:b] for runs, at in word_sets(batch.column("text"), words) for a, b in zip(at, at[1:])]
            keys, own = (list(zip(*(batch.column(c).to_pylist() for c in part))) for part in (TILE, NODE))
            for tile, node, runs in zip(keys, own, arrived):
                if tile != key:
                    out += links(nodes, sets)
                    key, nodes, sets = tile, [], []
                nodes.append(node)
                sets.append(runs.copy())
            if out:
                yield _links_batch(out)
                out = []
        out += links(nodes, sets)
        if out:
            yield _links_batch(out)
    return run


def _links_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [*NODE, *(f"root_{c}" for c in NODE)]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)


def _node(prefix: str = "") -> F.Column:
    return F.struct(F.col(f"{prefix}id").isNull().alias("no_id"), *[F.col(prefix + c).alias(c) for c in NODE])


def group_similar(spark: SparkSession, docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                  bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (distinct runs of ``words`` words), ``component_id`` and ``kept``.

    Two documents are linked if at least ``percent`` of the runs that either has are in both. ``component_id`` is the
    least id that chains of links reach, the document's own included (null only if no document there has an id); the
    document of that id is kept. A text with fewer words is one run; a text without words, null ones too, is linked
    with nothing, not even its copies. Rows that repeat an id are documents of their own. Other columns are ignored.
    """
    key = text_key(F.col("text"))
    keyed = docs.select("doc_id", key["a"].alias("a"), key["b"].alias("b"), F.coalesce("text", F.lit("")).alias("text"))
    sketches = checkpoint(spark, keyed.mapInArrow(
        _sketch(words, bands, rows), "doc_id long, a long, b long, size long, set_a long, set_b long, bands array<long>"))

    # Documents with the same set of runs count as one, named by the one of least id.
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), "a", "b"))
    texts = checkpoint(spark, sketches.where("size > 0").groupBy("set_a", "set_b").agg(
        least.alias("node"), F.first("size").alias("size"), F.first("bands").alias("bands")))
    paths = texts.select("node", "size", F.posexplode("bands").alias("band", "value"))
    # Bands often gather the same texts again; such a set is compared in its first band only.
    crowds = (paths.groupBy("band", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("runs"), F.min("node").alias("first"),
        F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("y"))
        .where("n > 1").groupBy("n", "runs", "first", "x", "y").agg(F.min(F.struct("band", "value")).alias("at"))
        .select("at.band", "at.value", "first",
                F.greatest(F.ceil(F.col("n") / BLOCK_TEXTS), F.ceil(F.col("runs") / BLOCK_RUNS)).cast("int").alias("blocks")))
    members = checkpoint(spark, paths.drop("size").join(crowds, ["band", "value"])
                         .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")))

    def compare(tiles: DataFrame) -> DataFrame:
        tiles = tiles.select("node.id", "node.a", "node.b", *TILE).distinct()
        same = F.col("t.id").eqNullSafe(F.col("d.doc_id")) & (F.col("t.a") == F.col("d.a")) & (F.col("t.b") == F.col("d.b"))
        found = (keyed.alias("d").join(tiles.alias("t"), same).select("t.*", "d.text")
                 .repartition(*TILE).sortWithinPartitions(*TILE, *NODE)
                 .mapInArrow(_compare_tiles(words, percent), ", ".join(f"{c} long" for c in [*NODE, *(f"root_{n}" for n in NODE)])))
        return checkpoint(spark, found.select(_node().alias("u"), _node("root_").alias("v")))

    # The first text of a crowded band goes to each of its blocks.
    everywhere = members.where("node = first").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = compare(members.unionByName(everywhere).withColumn("guests", F.lit(-1)))
    groups = connected_components(spark, links)

    crowded = members.where("blocks > 1")
    if not crowded.isEmpty():
        named = (crowded.join(groups.withColumnRenamed("root", "own"), "node", "left")
                 .join(groups.select(F.col("node").alias("first"), F.col("root").alias("main")), "first", "left")
                 .withColumns({"own": F.coalesce("own", "node"), "main": F.coalesce("main", "first")}))
        # Texts outside the group of the band's first text still have to meet the other blocks, as guests.
        outside = checkpoint(spark, named.where("own != main").select("node", "band", "value", "blocks"))
        parties = outside.groupBy("band", "value").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).cast("int").alias("parties"))
        hosts = crowded.join(parties, ["band", "value"]).withColumn("guests", F.explode(F.sequence(F.lit(0), F.col("parties") - 1)))
        guests = (outside.join(parties, ["band", "value"]).withColumn("guests", F.pmod(F.xxhash64(F.lit(2), "node"), "parties").cast("int"))
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
        columns = ["node", *TILE]
        more = compare(hosts.select(*columns).unionByName(guests.select(*columns)))
        groups = connected_components(spark, links.unionByName(more))

    named = texts.join(groups, "node", "left").select("set_a", "set_b", F.coalesce("root", "node")["id"].alias("component_id"))
    worded = sketches.where("size > 0").join(named, ["set_a", "set_b"]).select("doc_id", "size", "component_id")
    empty = sketches.where("size = 0").select("doc_id", "size", F.col("doc_id").alias("component_id"))
    return worded.unionByName(empty).select("doc_id", F.col("size").alias("n_shingles"), "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def find_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that share 80 % of their word pairs."""
    return group_similar(spark, read_table(spark, tables_dir, "documents"))
