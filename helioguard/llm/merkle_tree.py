"""Merkle trees over the rows of a dataset, with a proof for every row.

A row's leaf is the SHA-256 of its columns. Every group of rows (such as a
language) has a tree of its own: while it has several nodes, every eight
consecutive ones become the SHA-256 of their joined hexadecimal digests. The
groups' roots are the leaves of one more tree, whose root stands for the whole
dataset. A proof holds the digests beside the path from a leaf to that root:
with it, anyone who has one row can tell whether it is unchanged.

Rows are numbered within their group, and the number's octal digits say where
a row stands on every level. Blocks of three digits are nested by grouping one
digit away at a time. The nested blocks then hand out the proofs by
themselves, from the outermost digit to the innermost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helioguard.operators.joins import small_side
from helioguard.session import reliable_checkpoint, work_dir

FAN_OUT_BITS = 3
# Digits that are nested in one block: 512 rows at most.
BLOCK_DIGITS = 3

_SIBLINGS = "struct<left:string,right:string>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the given values in order, each as ``-`` for NULL and else as
    its length in UTF-8 bytes, a colon and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def _ranked(nodes: DataFrame) -> DataFrame:
    """Number the ``nodes`` (tree, position, digest, row) within their tree in
    the order of ``position``, and add the tree's ``height``.

    Sorted ranges of all nodes are stored, and a node's number follows from the
    lengths of its tree's earlier ranges, so a large tree is never in one task.
    """
    spread = nodes.repartitionByRange("tree", "position", "digest").sortWithinPartitions("tree", "position", "digest")
    stored = reliable_checkpoint(spread.select("tree", "digest", "row", F.monotonically_increasing_id().alias("place")))
    # The upper bits of ``place`` hold the partition.
    ranges = stored.groupBy(F.col("tree").alias("of_tree"), F.shiftright("place", 33).alias("range")).agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    tree = Window.partitionBy("of_tree")
    before = F.sum("size").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("size").over(tree)
    # Number of octal digits of the last node's number.
    height = F.when(total == 1, 0).otherwise(F.ceil(F.length(F.bin(total - 1)) / FAN_OUT_BITS)).cast("int")
    ranges = reliable_checkpoint(
        ranges.select("of_tree", "range", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), height.alias("height"))
    )
    same = F.col("tree").eqNullSafe(F.col("of_tree")) & (F.shiftright("place", 33) == F.col("range"))
    return stored.join(small_side(ranges), same).select(
        "tree", (F.col("place") + F.col("shift")).alias("number"), "height", "digest", "row"
    )


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nest the ``nodes`` of every block into one row with the block's digest."""
    digits = [f"digit_{i}" for i in range(BLOCK_DIGITS)]
    mask = (1 << FAN_OUT_BITS) - 1
    placed = [F.shiftright("number", FAN_OUT_BITS * i).bitwiseAND(F.lit(mask)).alias(d) for i, d in enumerate(digits)]
    block = F.shiftright("number", FAN_OUT_BITS * BLOCK_DIGITS).alias("block")
    # All later groups lie within these partitions.
    level = nodes.select("tree", "height", block, *placed, "digest", F.struct("row").alias("inner")).repartition("tree", "block")
    for i, digit in enumerate(digits):
        members = F.sort_array(F.collect_list(F.struct(digit, "digest", "inner"))).alias("nodes")
        level = level.groupBy("tree", "height", "block", *digits[i + 1 :]).agg(members)
        # Above its root, a small tree has one node, which stays as it is.
        digest = F.when(F.col("height") > i, F.sha2(_joined(F.col("nodes")), 256)).otherwise(F.col("nodes")[0]["digest"])
        level = level.withColumn("digest", digest).withColumn("inner", F.struct("nodes")).drop("nodes")
    return level


def _proofs(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Every node in ``blocks`` as (tree, number, digest, row, above), where
    ``above`` leads from the node to the root. The argument ``above`` has that
    of every block, as (tree, number, above)."""
    empty = {f.name: f.dataType for f in blocks.schema if f.name in ("height", "inner")}
    own = blocks.select("tree", F.col("block").alias("number"), "height", "inner", F.lit(None).cast(above.schema["above"].dataType).alias("above"))
    paths = above.select("tree", "number", *(F.lit(None).cast(t).alias(name) for name, t in empty.items()), "above")
    nodes = (
        own.unionByName(paths)
        .groupBy("tree", "number")
        .agg(*(F.first(c, ignorenulls=True).alias(c) for c in ("height", "inner", "above")))
        .withColumn("digest", F.lit(None).cast("string"))
    )
    for i in reversed(range(BLOCK_DIGITS)):

        def beside(node: Column, at: Column) -> Column:
            members = F.col("inner.nodes")
            left, right = F.slice(members, 1, at), F.slice(members, at + 2, F.size(members))
            return F.struct(node.alias("node"), F.struct(_joined(left).alias("left"), _joined(right).alias("right")).alias("siblings"))

        nodes = nodes.select("tree", "number", "height", "above", F.explode(F.transform("inner.nodes", beside)).alias("member"))
        path = F.when(F.col("height") > i, F.concat(F.array("member.siblings"), F.col("above.path"))).otherwise(F.col("above.path"))
        nodes = nodes.select(
            "tree",
            (F.shiftleft("number", FAN_OUT_BITS) + F.col(f"member.node.digit_{i}")).alias("number"),
            "height",
            F.col("member.node.digest").alias("digest"),
            F.col("member.node.inner").alias("inner"),
            F.col("above").withField("path", path).alias("above"),
        )
    return nodes.select("tree", "number", "digest", F.col("inner.row").alias("row"), "above")


def _grow(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The stored blocks over ``nodes``, then over these blocks, and so on up
    to one block for each tree."""
    levels: list[DataFrame] = []
    nodes = _ranked(nodes)
    while True:
        path = f"{folder}/level_{len(levels)}"
        _blocks(nodes).write.parquet(path)
        levels.append(nodes.sparkSession.read.parquet(path))
        if not levels[-1].agg(F.max("block")).first()[0]:
            return levels
        height = F.greatest(F.col("height") - BLOCK_DIGITS, F.lit(0)).alias("height")
        nodes = levels[-1].select("tree", F.col("block").alias("number"), height, "digest", F.lit(0).alias("row"))


def with_proofs(rows: DataFrame, leaf: Column, tree_col: str = "lang", id_col: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """The trees over ``rows``, one for each value of ``tree_col``, whose
    leaves are the digests ``leaf`` in ascending order of ``id_col``.

    Returns for every row: ``row`` (a struct of ``id_col`` and the columns
    ``keep``), ``leaf``, ``subroot`` (root of the row's own tree), ``root`` (of
    the dataset) and ``proof``, the digests left and right of the path on
    every level from the leaf up. Trees are ordered by their value, bytewise.

    NULL is a value of ``tree_col`` and ``id_col`` and comes first. Rows with
    equal ids are ordered by their leaves, and repeated rows are leaves of
    their own. Texts of any length count in full. Other columns are not
    looked at, so their names don't matter. An empty table gives no rows.
    """
    spark = rows.sparkSession
    folder = work_dir(spark, "merkle_tree")
    chosen = F.struct(id_col, *(c for c in keep if c != id_col))
    # Stored, so that sorting the leaves doesn't read the rows again.
    leaves = reliable_checkpoint(rows.select(F.col(tree_col).alias("tree"), F.col(id_col).alias("position"), leaf.alias("digest"), chosen.alias("row")))
    trees = _grow(leaves, f"{folder}/rows")

    subroots = trees[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("position"), "digest", F.struct("tree").alias("row"))
    crown = _grow(subroots, f"{folder}/trees")
    start = F.struct(F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(f"array<{_SIBLINGS}>").alias("path"))
    above = crown[-1].select("tree", F.col("block").alias("number"), start.alias("above"))
    for blocks in reversed(crown):
        nodes = _proofs(blocks, above)
        above = nodes.select("tree", "number", "above")
    above = nodes.select(F.col("row.tree").alias("tree"), F.lit(0).cast("long").alias("number"), F.col("above").withField("subroot", F.col("digest")).alias("above"))
    for blocks in reversed(trees):
        nodes = _proofs(blocks, above)
        above = nodes.select("tree", "number", "above")
    return nodes.select("row", F.col("digest").alias("leaf"), "above.subroot", "above.root", F.col("above.path").alias("proof"))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to. It equals the dataset's root only if
    the leaf's row is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))
