"""A Merkle manifest: one digest that vouches for every row of a dataset.

Rows are leaves.  Those of a group (a source, say) form a tree in the order of
their ids: every ``FANOUT`` neighbours are hashed to their parent until one
node, the group's subroot, is left.  The subroots form a last tree up to the
root.  A row is proved by the siblings on its way up: hashed together with
them, level by level, it must give the root.

Nodes are numbered within their tree, so a level is one window over blocks of
neighbours: lags and leads of fixed offsets, masked where they leave the run,
are a node's siblings, and the first row of a run hashes their parent.  Blocks
have a bounded length, so a group with a third of all rows is spread like any
other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..operators.keys import assign_ids
from ..workspace import materialize

FANOUT = 16
#: Neighbours in a window's partition; a multiple of ``FANOUT``.
BLOCK_NODES = 4096
#: Small tables are written in one file for so many rows.
FILE_ROWS = 200_000


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def record_digest(*values: Column | str) -> Column:
    """Digest of a record.  A value counts with its length in bytes, so values
    can't run into each other, and null differs from an empty text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return sha256(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)))


def _siblings() -> tuple[Column, Column]:
    """The nodes before and after this one in its run, each as one text."""
    near = Window.partitionBy("tree", F.floor(F.col("pos") / BLOCK_NODES)).orderBy("pos")
    slot = F.col("pos") % FANOUT
    run = F.least(F.lit(FANOUT), F.col("size") - F.col("pos") + slot)
    before = [F.when(slot >= k, F.lag("node", k).over(near)) for k in range(FANOUT - 1, 0, -1)]
    after = [F.when(slot + k < run, F.lead("node", k).over(near)) for k in range(1, FANOUT)]
    return F.concat_ws("", *before), F.concat_ws("", *after)


def _few_files(df: DataFrame, rows: int) -> DataFrame:
    return materialize(df.coalesce(-(-rows // FILE_ROWS)) if rows < 10 * FILE_ROWS else df)


def grow(leaves: DataFrame, rows: int, trees: int, largest: int) -> list[DataFrame]:
    """The levels of all trees, leaves first.  ``leaves`` has tree, pos, size
    (the nodes that the tree has on this level) and node (the digest).  A tree
    ends with the level on which its size is 1."""
    levels = [leaves]
    while largest > 1:
        _, after = _siblings()
        joined = levels[-1].where("size > 1").withColumn("after", after).where(F.col("pos") % FANOUT == 0)
        parents = joined.select("tree", F.floor(F.col("pos") / FANOUT).alias("pos"), F.ceil(F.col("size") / FANOUT).alias("size"), sha256(F.concat("node", "after")).alias("node"))
        largest, rows = -(-largest // FANOUT), rows // FANOUT + trees
        levels.append(_few_files(parents, rows))
    return levels


def add_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``path``: for each level up to the root the siblings
    before and after.  ``above`` has tree, the path on from its last node and
    further columns, which are added too."""
    known = None
    more = [c for c in above.columns if c != "tree"]
    for level in reversed(levels):
        done = level.where("size = 1").join(above, "tree")
        if known is None:
            known = done
            continue
        before, after = _siblings()
        step = level.where("size > 1").withColumn("step", F.struct(before.alias("before"), after.alias("after"))).withColumn("up", F.floor(F.col("pos") / FANOUT))
        upper = known.select(F.col("tree").alias("_tree"), F.col("pos").alias("_pos"), *more)
        rows = step.join(upper, (F.col("tree") == F.col("_tree")) & (F.col("up") == F.col("_pos")))
        known = rows.withColumn("path", F.concat(F.array("step"), "path")).select(*level.columns, *more).unionByName(done.select(*level.columns, *more))
    return known


def build_manifest(rows: DataFrame, group: Column, order: Column, leaf: Column) -> DataFrame:
    """Every row of ``rows`` with leaf, subroot, root and path.

    Groups are ordered by name and the leaves of a group by ``order``, nulls
    first; rows with equal keys are ordered by their digest, so equal rows are
    interchangeable.  Rows without a group form one.  An only leaf is its
    group's subroot, an only subroot is the root, and an empty table gives an
    empty one.  The other columns of ``rows`` are carried along, so keep them few; those named
    like a result give way to it."""
    keyed = materialize(rows.select(group.alias("group"), order.alias("order"), leaf.alias("node"), F.struct("*").alias("row")))
    by = [F.asc_nulls_first("group"), F.asc_nulls_first("order"), F.asc("node")]
    n_parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = keyed.repartitionByRange(n_parts, *by).sortWithinPartitions(*by)
    placed = materialize(spread.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()))

    runs = placed.groupBy("group", "part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = materialize(runs.select("group", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), "first", F.sum("n").over(whole).alias("size")).coalesce(1))
    sizes = runs.groupBy("group").agg(F.max("size").alias("size"))
    total = sizes.agg(F.count(F.lit(1)).alias("trees"), F.sum("size").alias("rows"), F.max("size").alias("largest")).first()
    trees = assign_ids(sizes.select("group"), [F.asc_nulls_first("group")], "tree", start=0, partitions=-(-total["trees"] // FILE_ROWS) or 1)
    named = runs.alias("r").join(broadcast_if_small(trees).alias("t"), F.col("r.group").eqNullSafe(F.col("t.group"))).select("r.*", "tree")
    named = named.select(F.col("group").alias("_group"), F.col("part").alias("_part"), "before", "first", "size", "tree")
    leaves = placed.join(broadcast_if_small(materialize(named.coalesce(1))), F.col("group").eqNullSafe(F.col("_group")) & (F.col("part") == F.col("_part")))
    leaves = leaves.select("tree", (F.col("before") + F.col("at") - F.col("first")).alias("pos"), "size", "node", "row")

    levels = grow(leaves, total["rows"] or 0, total["trees"], total["largest"] or 0)
    ends = [level.where("size = 1").select("tree", "node") for level in levels]
    subroots = ends[0]
    for end in ends[1:]:
        subroots = subroots.unionByName(end)
    tops = grow(_few_files(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("pos"), F.lit(total["trees"]).cast("long").alias("size"), "node"), total["trees"] + 1), total["trees"], 1, total["trees"])
    root = tops[-1].where("size = 1").select("tree", F.col("node").alias("root"), F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("path"))
    above = add_paths(tops, F.broadcast(root))  # a single row
    above = broadcast_if_small(_few_files(above.select(F.col("pos").alias("tree"), F.col("node").alias("subroot"), "root", "path"), total["trees"] + 1))
    added = [F.col("node").alias("leaf"), "subroot", "root", "path"]
    return add_paths(levels, above).select(*(F.col("row")[c].alias(c) for c in rows.columns if c not in ("leaf", "subroot", "root", "path")), *added)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda node, step: sha256(F.concat(step["before"], node, step["after"])))


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf up."""
    return sha256(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))
