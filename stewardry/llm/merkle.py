"""A Merkle tree over the rows of a dataset, with a proof for every row, from lag and lead windows.

The leaves of a tree are numbered. On each level, the row of a node's first leaf stands for the node: rows a fixed
distance before and after it hold its siblings, masked by the node's place in its run, and the row of a run's first
child hashes the parent. A chunk of ``2 ** LEVELS`` leaves goes through all its levels in one sorted partition; the heads
of all chunks are the leaves of the next tier. So no task ever holds a whole tree, and rows are shuffled once per tier,
each a thousandth of the one below.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stewardry.llm.rows import checkpoint
from stewardry.operators.ordinal import running_sum

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 10  # binary levels of a chunk


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row's values, each as its length in UTF-8 bytes, a colon and the value, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_root(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, digest, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf's up to the root's."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _climb(nodes: DataFrame, fan_out: int, levels: int) -> DataFrame:
    """Add each node's ``chunk``, the chunk's ``head`` (on its first row) and the ``path`` from the node to that head."""
    nodes = nodes.withColumn("chunk", F.floor(F.col("slot") / fan_out**levels)).withColumn("head", F.col("digest"))
    run = Window.partitionBy("tree", "chunk").orderBy("slot")
    sides = []
    for level in range(levels):
        step = fan_out**level
        place = F.floor(F.col("slot") / step) % fan_out
        back = {f"lag_{i}": F.lag("head", i * step).over(run) for i in range(1, fan_out)}
        ahead = {f"lead_{i}": F.lead("head", i * step).over(run) for i in range(1, fan_out)}
        before = F.concat_ws("", *[F.when(place >= i, F.col(f"lag_{i}")) for i in range(fan_out - 1, 0, -1)])
        after = F.concat_ws("", *[F.when(place + i < fan_out, F.col(f"lead_{i}")) for i in range(1, fan_out)])
        several = F.col("size") > step
        parent = F.when(several, F.sha2(F.concat("head", after), 256)).otherwise(F.col("head"))
        sides.append(f"side_{level}")
        nodes = nodes.withColumns(back | ahead).withColumns({
            sides[-1]: F.when(several & (F.col("slot") % step == 0), F.struct(before.alias("before"), after.alias("after"))),
            "head": F.when(F.col("slot") % (step * fan_out) == 0, parent)}).drop(*back, *ahead)
    # A node's siblings stand on the row of its first leaf; the node's other leaves take them from there.
    upto = run.rowsBetween(Window.unboundedPreceding, 0)
    nodes = nodes.withColumns({s: F.last(s, ignorenulls=True).over(upto) for s in sides})
    return nodes.withColumn("path", F.filter(F.array(*sides), lambda s: s.isNotNull())).drop(*sides)


def _prove(spark: SparkSession, nodes: DataFrame, fan_out: int, levels: int, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes(tree, slot, size, digest, ...)`` with ``path``, ``subroot`` and ``root``.

    ``crown`` adds these three to the last node of every tree.
    """
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        return crown(nodes)
    span = fan_out**levels
    climbed = _climb(nodes, fan_out, levels)
    heads = climbed.where(F.col("slot") % span == 0).select(
        "tree", F.col("chunk").alias("slot"), F.ceil(F.col("size") / span).alias("size"), F.col("head").alias("digest"))
    above = _prove(spark, checkpoint(spark, heads), fan_out, levels, crown)
    above = above.select("tree", F.col("slot").alias("chunk"), F.col("path").alias("upper"), "subroot", "root")
    joined = climbed.drop("head").join(above, ["tree", "chunk"])
    return joined.withColumn("path", F.concat("path", "upper")).drop("upper", "chunk")


def build_manifest(spark: SparkSession, docs: DataFrame, carried: dict[str, Column] | None = None,
                   fan_out: int = 2, levels: int = LEVELS) -> DataFrame:
    """One row per document: ``doc_id, leaf, subroot, root, path`` and the ``carried`` columns of the document.

    Every language, null included, has a tree of its own, whose leaves ascend by id (null first, repeated ids by
    digest). Each run of ``fan_out`` nodes becomes one node, the last run even if it is shorter, until one is left. The
    roots of all languages, in byte order with null first, are the leaves of the topmost tree. ``path`` lists a leaf's
    siblings level by level as ``before`` and ``after``, so :func:`fold_root` gives ``root``. Null and empty texts differ;
    wholly repeated rows are leaves of their own. An empty table gives no rows.
    """
    carried = carried or {}
    leaves = docs.select("doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
                         row_digest(*[F.col(f) for f in FIELDS]).alias("digest"),
                         F.struct(F.lit(0).alias("_"), *[c.alias(name) for name, c in carried.items()]).alias("carried"))
    leaves = checkpoint(spark, leaves)

    def alone(nodes: DataFrame) -> DataFrame:
        none = F.array().cast("array<struct<before:string,after:string>>")
        return nodes.withColumns({"path": none, "subroot": F.col("digest"), "root": F.col("digest")})

    def topmost(subroots: DataFrame) -> DataFrame:
        ranked = running_sum(subroots.select("tree", "digest"), [], ["tree"], None, "place", total="size")
        ranked = ranked.select(F.col("tree").alias("language"), F.lit("").alias("tree"), (F.col("place") - 1).alias("slot"), "size", "digest")
        above = _prove(spark, ranked, fan_out, levels, alone).select(F.col("language").alias("tree"), "path", "root")
        return subroots.withColumn("subroot", F.col("digest")).join(above, "tree")

    placed = running_sum(leaves, ["tree"], ["doc_id", "digest"], None, "place", total="size")
    placed = checkpoint(spark, placed.withColumn("slot", F.col("place") - 1).drop("place"))
    proven = _prove(spark, placed, fan_out, levels, topmost)
    return proven.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", *[F.col(f"carried.{c}").alias(c) for c in carried])
