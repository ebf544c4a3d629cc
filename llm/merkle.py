"""A manifest that proves which rows a dataset holds: hash trees over all of them.

The rows of a group are its tree's leaves, in the order of their keys. Every RUN nodes that
follow each other are hashed to one node of the next level, until one is left. The groups'
last nodes are the leaves of one more tree, whose last node stands for the whole dataset.

Leaves are numbered, and every BLOCK of them meet in a row that keeps each level of their
tree as one string of hex digests, all of the same width. So a parent is the hash of a
substring, and the siblings of a node are the substrings beside it. The blocks' last nodes
are numbered leaves again, and so on up to the root. No task sees more than a block.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pemonth.session import materialize

#: Nodes that one parent is made of, levels of a block above its leaves, and a block's leaves.
RUN, HEIGHT = 2, 8
BLOCK = RUN**HEIGHT
#: Characters of a digest.
WIDTH = 64


def row_hash(columns: Iterable[Column]) -> Column:
    """A row's digest: each value's length in UTF-8 bytes, a colon and the value; a null is `-`."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """The rows with `at`, their number within their tree from 0, and `size`, the tree's rows.

    Rows are dealt to ranges of (tree, order) and written; only the ranges' row counts are
    summed across tasks. Rows that are equal in `order` are numbered by chance."""
    ranged = materialize(rows.repartitionByRange(tree, *order).withColumn("range", F.spark_partition_id()), "merkle-ranges")
    counts = ranged.groupBy(tree, "range").agg(F.count("*").alias("rows"))
    whole = Window.partitionBy(tree)
    before = F.coalesce(F.sum("rows").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select(tree, "range", before.alias("before"), F.sum("rows").over(whole).alias("size"))
    place = F.row_number().over(Window.partitionBy(tree, "range").orderBy(*order)) - 1
    return ranged.withColumn("place", place).join(counts, [tree, "range"]).withColumn("at", F.col("before") + F.col("place")).drop("range", "before", "place")


def _levels(leaves: Column, last: Column) -> Column:
    """The levels of a block, from the string of its leaves up. The last block of a tree ends
    with its first level of one node, others with the level HEIGHT."""

    def parents(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (RUN * WIDTH)).cast("int"))
        return F.array_join(F.transform(runs, lambda k: F.sha2(F.substr(level, k * RUN * WIDTH + 1, F.lit(RUN * WIDTH)), 256)), "")

    def rise(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        return F.when(last & (F.length(top) == WIDTH), levels).otherwise(F.concat(levels, F.array(parents(top))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(HEIGHT)), F.array(leaves), rise)


def _path(levels: Column, place: Column) -> Column:
    """What a leaf meets on its way up: at each level the siblings to its left and right."""

    def siblings(level: Column, height: Column) -> Column:
        own = F.floor(place / F.pow(F.lit(RUN), height)).cast("int")
        left = own % RUN
        return F.struct(
            F.substr(level, (own - left) * WIDTH + 1, left * WIDTH).alias("left"),
            F.substr(level, (own + 1) * WIDTH + 1, (RUN - 1 - left) * WIDTH).alias("right"),
        )

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), siblings)


def _blocks(nodes: DataFrame) -> list[DataFrame]:
    """All blocks of all trees, level by level: the last frame has one block for each tree."""
    out = []
    carried = [c for c in nodes.columns if c not in ("tree", "at", "size")]
    while True:
        node = F.struct((F.col("at") % BLOCK).cast("int").alias("place"), *carried)
        blocks = nodes.groupBy("tree", "size", F.floor(F.col("at") / BLOCK).alias("block")).agg(F.sort_array(F.collect_list(node)).alias("nodes"))
        leaves = F.array_join(F.transform("nodes", lambda x: x["hash"]), "")
        out.append(materialize(blocks.withColumn("levels", _levels(leaves, F.col("size") <= BLOCK)), "merkle-blocks"))
        most = out[-1].agg(F.max("size").alias("most")).first().most
        if most is None or most <= BLOCK:
            return out
        nodes = out[-1].select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("at"), F.element_at("levels", -1).alias("hash"))
        carried = ["hash"]


def _down(blocks: list[DataFrame], above: DataFrame) -> DataFrame:
    """The trees' leaves with their `path`. `above` has the path of each tree's last node."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for level in reversed(blocks):
        rows = level.join(above, ["tree", "block"])
        node = F.explode(F.transform("nodes", lambda x: F.struct(x.alias("node"), F.concat(_path(F.col("levels"), x["place"]), F.col("path")).alias("path"))))
        rows = rows.select(*(c for c in above.columns if c not in ("block", "path")), F.col("block").alias("parent"), node.alias("n"))
        above = rows.select("*", (F.col("parent") * BLOCK + F.col("n.node.place")).alias("block"), F.col("n.path").alias("path"))
        above = above.drop("parent", "n") if level is not blocks[0] else above.select("*", "n.node.*").drop("parent", "n", "block", "place")
    return above


def manifest(leaves: DataFrame, key: str, group: str) -> DataFrame:
    """The leaves with `subroot`, the last node of their group's tree, `root`, that of the tree
    over all groups, and `path`, all siblings on the way from the leaf to the root.

    `leaves` has `hash`, a digest in hex, beside any other columns. Groups are ordered by their
    UTF-8 bytes, null first, and leaves by key, null first; leaves with equal keys by their
    hash. An empty table has no root and no rows."""
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group)), F.lit(""))
    trees = _blocks(numbered(leaves.withColumn("tree", tree), "tree", [key, "hash"]))
    tops = trees[-1].select(F.col("tree").alias("name"), F.element_at(F.col("levels"), -1).alias("hash"), F.lit("").alias("tree"))
    groups = _blocks(numbered(tops, "tree", ["name"]))
    root = groups[-1].select("tree", F.element_at("levels", -1).alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    above = materialize(_down(groups, root).select(F.col("name").alias("tree"), F.col("hash").alias("subroot"), "root", "path"), "merkle-groups")
    return _down(trees, above).drop("tree")


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Every document's proof of being in the manifest, tried on its row as it is or, for one
    in seven, with a changed length, which must not fit."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = row_hash(F.col(c) + 1 if c == "n_chars" else F.col(c) for c in columns)
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = docs.select("doc_id", "lang", row_hash(map(F.col, columns)).alias("hash"), F.when(tampered, changed).alias("changed"))
    proofs = manifest(leaves, "doc_id", "lang")
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    out = proofs.select(
        "doc_id", F.col("hash").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("changed", "hash"), "path").alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
