"""Dense, repeatable surrogate ids at scale.

A global ``row_number()`` window runs in one task, and
``monotonically_increasing_id`` alone is neither dense nor repeatable.
:func:`assign_ids` instead

1. range-partitions the rows on the sort key and sorts each partition,
   so partition order is key order;
2. tags every row with its partition and a per-partition position, and
   checkpoints the result in the shared folder, because sampled range
   bounds and row positions must not change between the jobs that follow
   (or when a lost executor's tasks are recomputed);
3. counts rows per partition (one small row per partition), turns the
   counts into running offsets on the driver and broadcasts them back.

The id of a row is ``start + rows in earlier partitions + its position``,
equal to ``row_number() OVER (ORDER BY key)`` however the input was split.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import materialize
from .joins import size_estimate, text_bytes


def _sort_cols(order_by: list[Column | str]) -> list[Column]:
    return [F.asc_nulls_last(c) if isinstance(c, str) else c for c in order_by]


def assign_ids(
    df: DataFrame, order_by: list[Column | str], name: str, start: int = 1, partitions: int | None = None, distinct: bool = False
) -> DataFrame:
    """Number the rows of ``df`` ``start, start+1, ...`` in the order of
    ``order_by`` (column names sort ascending, NULLs last).  The order must
    be total over the rows, e.g. the rows are distinct on the sort key;
    otherwise tied rows get adjacent ids in an unspecified order.  With
    ``distinct`` equal rows get one id; if ``order_by`` names all columns, this
    takes no shuffle of its own."""
    spark = df.sparkSession
    sort = _sort_cols(order_by)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *sort)
    tagged = (
        (ranged.distinct() if distinct else ranged)
        .sortWithinPartitions(*sort)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged)
    text, fixed = text_bytes(df)
    counts = (
        tagged.groupBy("__pid")
        .agg(F.count(F.lit(1)).alias("n"), F.min("__pos").alias("lo"), F.sum(text).alias("text"))
        .collect()
    )
    size = size_estimate(sum(r["n"] for r in counts), sum(r["text"] or 0 for r in counts), fixed + 8)
    counts = sorted((r["__pid"], r["n"], r["lo"]) for r in counts)
    before = [0, *accumulate(n for _, n, _ in counts)][:-1]
    offsets = spark.createDataFrame(
        [(pid, start + off - lo) for (pid, _, lo), off in zip(counts, before)], "__pid int, __base long"
    )
    # one row per partition: a bounded table, safe to broadcast
    numbered = (
        tagged.join(F.broadcast(offsets), "__pid")
        .withColumn(name, F.col("__base") + F.col("__pos"))
        .drop("__pid", "__pos", "__base")
    )
    # the size measured while counting, for later broadcast decisions
    numbered.size_bytes = size
    return numbered


def max_id(df: DataFrame, name: str) -> int:
    """The largest id, 0 for an empty table."""
    return df.agg(F.max(name).alias("m")).first()["m"] or 0


def null_safe_join_cond(left: DataFrame, right: DataFrame, cols: list[str], rcols: list[str] | None = None):
    rcols = rcols or cols
    cond = None
    for lc, rc in zip(cols, rcols):
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else cond & c
    return cond


def extend_ids(
    existing: DataFrame, incoming: DataFrame, natural_key: list[str], name: str, order_by: list[Column | str] | None = None
) -> DataFrame:
    """Keep every existing id and number incoming rows whose natural key is
    new after the highest existing id.  Natural keys match NULL to NULL.

    Returns the existing rows with ``is_new`` false plus the new rows with
    ``is_new`` true."""
    keys = incoming.select(*natural_key).distinct()
    known = existing.select(*[F.col(c).alias(f"__e_{c}") for c in natural_key])
    new = keys.join(known, null_safe_join_cond(keys, known, natural_key, [f"__e_{c}" for c in natural_key]), "left_anti")
    numbered = assign_ids(new, order_by or natural_key, name, start=max_id(existing, name) + 1)
    cols = [name, *natural_key]
    return existing.select(*cols).withColumn("is_new", F.lit(False)).unionByName(
        numbered.select(*cols).withColumn("is_new", F.lit(True))
    )
