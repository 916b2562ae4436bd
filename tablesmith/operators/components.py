"""Groups of things that are linked directly or through others.

Links are re-hung in turns: larger neighbours onto the smallest one, then
smaller ones onto the smallest of them, until every link leads straight to
the smallest member of its group.  The number of turns grows with the
logarithm of the longest chain, and no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import materialize


def _rehang(links: DataFrame) -> DataFrame:
    """One turn over links (node, lower) with lower < node."""
    both = links.unionByName(links.select(F.col("lower").alias("node"), F.col("node").alias("lower")))
    least = both.groupBy("node").agg(F.min("lower").alias("least")).select("node", F.least("node", "least").alias("least"))
    hung = links.select(F.col("lower").alias("node"), F.col("node").alias("child")).join(least, "node")
    large = materialize(hung.select(F.col("child").alias("node"), F.col("least").alias("lower")).distinct())
    least = large.groupBy("node").agg(F.min("lower").alias("least"))
    passed = large.join(least, "node").where("lower > least").select(F.col("lower").alias("node"), F.col("least").alias("lower"))
    return materialize(passed.unionByName(least.withColumnRenamed("least", "lower")).distinct())


def linked_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """node and lead of everything that occurs in ``links``: lead is the
    smallest member of the group, in the order of the columns' type.  Links
    with a null and links to oneself count for nothing."""
    ends = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("lower"), F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    ends = materialize(ends.toDF("node", "lower", "counts").where("counts").select("node", "lower").distinct())
    state = lambda df: df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "lower"))).first()
    before, now = None, state(ends)
    while now != before:
        ends = _rehang(ends)
        before, now = now, state(ends)
    return ends.withColumnRenamed("lower", "lead").unionByName(ends.select(F.col("lower").alias("node"), F.col("lower").alias("lead")).distinct())
