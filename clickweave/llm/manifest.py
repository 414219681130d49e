"""A Merkle manifest of a table: one digest for all of it, and a proof for every row.

The rows of a group are the leaves of a binary tree, in order of their ids; the
roots of the groups are the leaves of a last tree. Whoever knows its root can
check a single row with the digests beside its path (:func:`folded`).

Leaves are not sorted to find their places. Each group has a bitmap of its ids,
kept as the 64-bit words that are not zero, with a running count of the rows
before each word. A row's place is that count plus the bits below its own one in
its word. The place alone then says to which array of ``2**LEVELS`` slots a leaf
belongs and where it stands in it. An array shrinks to one node of the next table
of nodes, until every tree has one node left; no task ever holds more than an
array, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.plans.lineage import cut
from clickweave.plans.scans import BUCKET, order_buckets

LEVELS = 12
NODE = "tree string, position long, size long, digest string"
LEFT, RIGHT, ALONE = "<", ">", "."


def leaf_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value with its byte count before it, so that no two rows read alike."""
    texts = [c.cast("string") for c in columns]
    coded = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*[F.coalesce(c, F.lit("-")) for c in coded]), 256)


def placed(leaves: DataFrame) -> DataFrame:
    """Add ``position`` in its tree, from 0 on, and the tree's ``size`` to ``tree, id, digest`` and more.

    Rows with one id, or none, follow each other by digest; rows without an id come first.
    """
    key = F.struct("tree", F.shiftright("id", 6).alias("word"))
    keyed = leaves.withColumn("key", key)
    shifted = lambda bits: F.call_function("shiftleft", F.lit(bits).cast("long"), F.col("id").bitwiseAND(63).cast("int"))
    words = cut(keyed.groupBy("key").agg(F.bit_or(shifted(1)).alias("bits"), F.count(F.lit(1)).alias("n")))

    ranges, _ = order_buckets(words.select("*", "key.*"), "word")
    earlier = Window.partitionBy("tree").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("tree", BUCKET).agg(F.sum("n").alias("in_range")).select(
        "tree",
        BUCKET,
        F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("before"),
        F.sum("in_range").over(Window.partitionBy("tree")).alias("size"),
    )
    inside = Window.partitionBy("tree", BUCKET).orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before") + F.coalesce(F.sum("n").over(inside), F.lit(0))
    directory = cut(ranges.join(totals, ["tree", BUCKET]).select("key", "bits", "n", "size", before.alias("before")))

    single = F.coalesce(F.bit_count("bits") == F.col("n"), F.lit(False))
    below = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(shifted(-1))))
    # An id that occurs more than once has one bit for all its rows, so those words are counted row by row.
    in_word = F.row_number().over(Window.partitionBy("key").orderBy("id", "digest")) - 1
    found = [
        keyed.join(directory.where(which), "key").select(*leaves.columns, (F.col("before") + rank).alias("position"), "size")
        for which, rank in ((single, below), (~single, in_word))
    ]
    return found[0].unionByName(found[1])


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _slots(nodes: pa.Table) -> tuple[list[list[str]], list[int]]:
    """The levels of one slot array, from its nodes to the one that stands for them; and each row's slot."""
    slots = [p % (1 << LEVELS) for p in nodes.column("position").to_pylist()]
    level = [""] * len(slots)
    for slot, digest in zip(slots, nodes.column("digest").to_pylist()):
        level[slot] = digest
    levels = [level]
    for _ in range(min(LEVELS, (nodes.column("size")[0].as_py() - 1).bit_length())):
        level = [_digest("".join(level[i : i + 2])) for i in range(0, len(level), 2)]
        levels.append(level)
    return levels, slots


def _reduced(nodes: DataFrame) -> DataFrame:
    """The next table of nodes: one for each slot array."""

    def reduce(group: pa.Table) -> pa.Table:
        levels, _ = _slots(group)
        first = group.slice(0, 1).select(["tree", "position", "size"]).to_pylist()[0]
        size = -(-first["size"] >> LEVELS)
        node = [first["tree"], first["position"] >> LEVELS, size, levels[-1][0]]
        return pa.table([pa.array([v]) for v in node], names=["tree", "position", "size", "digest"])

    array = F.shiftright("position", LEVELS)
    return nodes.groupBy("tree", array.alias("array")).applyInArrow(reduce, NODE)


def _tables_of_nodes(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and the ever smaller tables above them; the last has one node per tree."""
    tables = [leaves]
    while (tables[-1].agg(F.max("size")).first()[0] or 1) > 1:
        tables.append(cut(_reduced(tables[-1].select("tree", "position", "size", "digest"))))
    return tables


def _with_paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Add ``path`` and ``subroot`` to nodes, from those of the table above."""

    def extend(group: pa.Table, parent: pa.Table) -> pa.Table:
        levels, slots = _slots(group)
        steps = []
        for level in levels[:-1]:
            beside = [LEFT + level[i - 1] if i % 2 else RIGHT + level[i + 1] for i in range(len(level) // 2 * 2)]
            steps.append(beside + [ALONE] * (len(level) % 2))
        rest, subroot = parent.column("path")[0].as_py(), parent.column("subroot")[0].as_py()
        paths = [[step[slot >> k] for k, step in enumerate(steps)] + rest for slot in slots]
        found = group.append_column("path", pa.array(paths, pa.list_(pa.string())))
        return found.append_column("subroot", pa.array([subroot] * len(slots), pa.string()))

    added = [T.StructField("path", T.ArrayType(T.StringType())), T.StructField("subroot", T.StringType())]
    keyed = nodes.groupBy("tree", F.shiftright("position", LEVELS))
    parents = above.select("tree", "position", "path", "subroot").groupBy("tree", "position")
    return keyed.cogroup(parents).applyInArrow(extend, T.StructType([*nodes.schema.fields, *added]))


def proofs(leaves: DataFrame) -> DataFrame:
    """Add ``position``, ``size``, ``path``, ``subroot`` and ``root`` to the rows of a table.

    ``leaves`` has ``tree`` (the group, null for rows without one), ``id`` (BIGINT)
    and ``digest``; other columns stay. ``path`` lists the digests beside a leaf's
    way up to the root, each after the side on which it stands; a node without a
    neighbour has a step of its own. Trees are ordered by name, null first; there is
    one row per tree in that step. Repeated rows are leaves of their own. An
    empty table gives no rows.
    """
    # An empty name stands for null, so that all trees can be joined and come in order.
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")))
    tables = _tables_of_nodes(cut(placed(cut(named))))
    subroots = tables[-1].select(
        F.lit("").alias("tree"),
        (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("size"),
        "digest",
        F.col("tree").alias("name"),
    )
    top = _tables_of_nodes(cut(subroots))
    root = top[-1].select("digest").first()
    path = F.array().cast("array<string>")
    above = top[-1].select("tree", "position", path.alias("path"), F.lit(None).cast("string").alias("subroot"))
    for nodes in reversed(top[:-1]):
        above = _with_paths(nodes, above)
    if len(top) == 1:
        above = top[0].withColumn("path", path)
    above = above.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "path", F.col("digest").alias("subroot"))
    for nodes in reversed(tables[:-1]):
        above = _with_paths(nodes, cut(above))
    if len(tables) == 1:
        above = tables[0].join(above.drop("position"), "tree")
    name = F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30))
    return above.withColumn("tree", name).withColumn("root", F.lit(root and root[0]))


def siblings(path: Column) -> Column:
    """The digests of a path in one text, from the leaf up."""
    return F.array_join(F.transform(path, lambda s: F.substring(s, 2, 64)), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path: the manifest's own if neither was changed."""

    def up(node: Column, step: Column) -> Column:
        other = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith(LEFT), F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(path, leaf, up)
