"""Merkle manifest of a data set: one root digest that vouches for every row, and a proof for each.

Rows are the leaves of a tree for each source, in the order of their ids. Every FAN_OUT nodes of a
level are a run, whose digest is a node of the next level. The tops of the sources' trees are the
leaves of one more tree, which ends in the root. Each level is a window over its nodes: lag and
lead columns of fixed offsets, masked by the node's slot in its run and the length of the run, give
its siblings. On the way up the first of a run hashes it; on the way down each node takes over
the siblings of the nodes above it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FAN_OUT = 16
#: Nodes of one window partition; whole runs, and few enough for memory.
BLOCK = 64 * FAN_OUT


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: the UTF-8 length of each value, a colon and the value; `-` for a null."""
    values = [x.cast("string") for x in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in values)), 256)


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds to nodes of trees their place in the tree by `order`, from 0, and the number of nodes the tree has.

    Ranges of nodes are numbered apart and then moved by what lies before them, so a large tree is dealt over many tasks.
    """
    keys = [F.col(x).asc_nulls_first() for x in ("tree", *order)]
    dealt = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    dealt = dealt.withColumn("range", F.shiftright("at", 33)).checkpoint()
    tree = Window.partitionBy("tree")
    ranges = dealt.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first")
    ranges = ranges.select("tree", "range", before.alias("before"), F.sum("n").over(tree).alias("nodes"))
    placed = dealt.join(ranges, ["tree", "range"]).withColumn("place", F.col("at") + F.col("before"))
    return placed.withColumn("own", F.lit(True)).drop("at", "range", "before")


#: The nodes of a run, seen from one of them. As text, since each of these columns looks at 15 places.
_SLOT = f"(place % {FAN_OUT})"
_RUN_LENGTH = f"least({FAN_OUT}, nodes - place + {_SLOT})"
_IN_BLOCKS = f"over (partition by tree, place div {BLOCK} order by place, own)"
#: Digests of the run before and after the node, each as one text.
EARLIER = "concat_ws('', {})".format(", ".join(f"if({_SLOT} >= {k}, lag(digest, {k}) {_IN_BLOCKS}, null)" for k in range(FAN_OUT - 1, 0, -1)))
LATER = "concat_ws('', {})".format(", ".join(f"if({_SLOT} + {k} < {_RUN_LENGTH}, lead(digest, {k}) {_IN_BLOCKS}, null)" for k in range(1, FAN_OUT)))


def _grown(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees, and the top (tree, digest, height) of each."""
    levels = [leaves]
    while not levels[-1].where("nodes > 1").isEmpty():
        runs = levels[-1].where("nodes > 1").selectExpr("*", f"{LATER} as later").where(f"{_SLOT} = 0")
        up = runs.selectExpr("tree", "sha2(concat(digest, later), 256) as digest", f"place div {FAN_OUT} as place", f"(nodes - 1) div {FAN_OUT} + 1 as nodes", "own")
        levels.append(up.checkpoint())
    tops = [x.where("nodes = 1").select("tree", "digest", F.lit(height).alias("height")) for height, x in enumerate(levels)]
    return levels, reduce(DataFrame.union, tops)


def _proved(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Leaves with their path. `tops` has the path from each tree's top on, and `roots`, which all leaves of the tree take over."""
    above = None
    for height in reversed(range(len(levels))):
        given = tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("place"), "path", "roots")
        above = given if above is None else given.union(above.select("tree", F.col("place") * FAN_OUT, "path", "roots"))
        # Each node above comes before its run, so it is the last one seen by all nodes of the run.
        both = levels[height].unionByName(above.withColumn("own", F.lit(False)), allowMissingColumns=True)
        seen = f"{_IN_BLOCKS[:-1]} rows between unbounded preceding and current row)"
        taken = [f"last({x}, true) {seen} as {x}" for x in ("path", "roots")]
        proved = both.selectExpr(*levels[height].columns, f"array(named_struct('earlier', {EARLIER}, 'later', {LATER})) as step", *taken).where("own")
        above = proved.withColumn("path", F.expr("if(nodes > 1, concat(step, path), path)")).drop("step")
    return above


def merkle_manifest(rows: DataFrame, digest: Column, id_col: str = "doc_id", source_col: str = "source", **further: Column) -> DataFrame:
    """Every row's digest with the proof that the root vouches for it.

    `digest` is computed from each row, `further` columns are returned with it. Returns
    (id_col, leaf, subroot, root, path, ...): the top of the source's tree, the root of all, and the
    digests beside the way from the leaf to the root, as a list of (earlier, later) in each run.
    Rows without a source have a tree of their own, which comes first; the others follow by code
    points. Rows without an id come first in their source; those that share an id are ordered by
    digest, so the same rows give the same root in any order. No rows give no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
    carried = F.struct(F.col(id_col).alias("id"), *(x.alias(name) for name, x in further.items()))
    leaves = rows.select(tree.alias("tree"), F.col(id_col).alias("id"), digest.alias("digest"), carried.alias("carried")).checkpoint()
    levels, tops = _grown(_placed(leaves, "id", "digest"))
    upper, top = _grown(_placed(tops.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest", F.col("height").alias("of_height")), "source"))
    nothing = F.array().cast("array<struct<earlier:string,later:string>>")
    sources = _proved(upper, top.select("tree", "height", nothing.alias("path"), F.col("digest").alias("roots")))
    roots = F.struct(F.col("digest").alias("subroot"), F.col("roots").alias("root"))
    found = _proved(levels, sources.select(F.col("source").alias("tree"), F.col("of_height").alias("height"), "path", roots.alias("roots")).checkpoint())
    return found.select(F.col("carried.id").alias(id_col), F.col("digest").alias("leaf"), "roots.subroot", "roots.root", "path", *(F.col("carried")[x].alias(x) for x in further))


def siblings(path: Column) -> Column:
    """All digests of a path as one text, from the leaf's run to the root's."""
    return F.array_join(F.transform(path, lambda x: F.concat(x["earlier"], x["later"])), "")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the digests of a path beside it."""
    return F.aggregate(path, leaf, lambda own, x: F.sha2(F.concat(x["earlier"], own, x["later"]), 256))
