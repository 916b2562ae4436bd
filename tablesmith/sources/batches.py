"""Appending many batches to a keyed table, each whole or not at all.

Batches are judged in order, but not one job after another.  What a batch
breaks by itself or against the table is found for all batches at once.  The
others are taken as good, numbered, and compared with each other; the first
that takes a key of an earlier one is turned away, and the rest are numbered
and compared again.  So the number of jobs grows with the batches that get in
each other's way, not with all batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.keys import assign_ids, max_id
from ..schemas import TableSpec
from ..workspace import materialize
from .sinks import conform, row_faults, table_folder


def _claims(rows: DataFrame, spec: TableSpec, *keep: str) -> DataFrame:
    """(reason, value) of every key and unique value of the rows, without trailing spaces."""
    texts = {c.name for c in spec.columns if isinstance(c.dtype, T.StringType)}
    value = lambda key: F.array(*[(F.rtrim(k) if k in texts else F.col(k)).cast("string") for k in key])
    complete = lambda key: reduce(Column.__and__, [F.col(k).isNotNull() for k in key])
    claims = [F.when(complete(key), F.struct(F.lit(reason).alias("reason"), value(key).alias("value"))) for reason, key in spec.keys]
    return rows.select(*keep, F.inline(F.array_compact(F.array(*claims))))


def _shifts(summary: list, accepted: set, highest: int) -> list[tuple[int, int]]:
    """For each batch, what to add to a row's position among all rows without
    an id, so that ids follow the highest one of the table and the batch."""
    shifts, before = [], 0
    for r in summary:
        top = max(highest, r["highest"] or 0)
        shifts.append((r["batch"], top - before))
        before += r["missing"]
        if r["batch"] in accepted:
            highest = top + r["missing"]
    return shifts


def append_batches(batches: DataFrame, spec: TableSpec, path: str, parents: dict[str, DataFrame], batch: str, order: str, rejections_path: str) -> DataFrame:
    """Append the batches that keep every declared constraint of ``spec`` to
    the table at ``path`` and return the table.

    ``batch`` holds whole numbers that give the order of the batches, and rows
    equal in ``batch`` and ``order`` are copies.  Rows without an id are
    numbered in ``order``, from one above the highest id of the table and the
    batch.  The rows of rejected batches with the constraints that they break
    go to ``rejections_path``, a folder for each batch."""
    spark, (id_col,) = batches.sparkSession, spec.primary_key
    path = table_folder(spark, path)
    read = lambda: spark.read.schema(spec.struct).parquet(path)
    rows = batches.withColumnRenamed(batch, "batch").dropDuplicates(["batch", order])
    rows = materialize(rows.withColumn("missing", F.col(id_col).isNull()))
    numbered = assign_ids(rows.where("missing"), ["batch", order], "position").withColumn(id_col, F.col("position"))
    rows = numbered.unionByName(rows.where("not missing").withColumn("position", F.lit(None).cast("long")))
    judged = materialize(row_faults(rows, spec, "batch", "missing"))
    summary = judged.groupBy("batch").agg(F.count_if("missing").alias("missing"), F.max(F.when(~F.col("missing"), F.col(id_col))).alias("highest"))
    summary = summary.orderBy("batch").collect()  # a row for each batch
    highest = max_id(read(), id_col)

    faults = [judged.select("batch", *spec.column_names, F.explode("faults").alias("reason"))]
    for fk in spec.foreign_keys:
        parent = parents[fk.parent].select(*[F.col(p).alias(c) for p, c in zip(fk.parent_columns, fk.columns)])
        lost = judged.dropna(how="any", subset=list(fk.columns)).join(parent, list(fk.columns), "left_anti")
        faults.append(lost.select("batch", *spec.column_names, F.lit(f"foreign_key:{','.join(fk.columns)}").alias("reason")))
    faults = materialize(reduce(DataFrame.unionByName, faults))

    def numbered_rows(accepted: set) -> DataFrame:
        shifts = F.broadcast(spark.createDataFrame(_shifts(summary, accepted, highest), "batch long, shift long"))
        ids = F.when(F.col("missing"), F.col(id_col) + F.col("shift")).otherwise(F.col(id_col))
        return judged.join(shifts, "batch").withColumn(id_col, ids).select("batch", "missing", *spec.column_names)

    # Numbers are new to the table and to their batch, so only given values can be taken there.
    given = _claims(judged.withColumn(id_col, F.when(~F.col("missing"), F.col(id_col))), spec, "batch")
    counted = materialize(given.groupBy("batch", "reason", "value").agg(F.count(F.lit(1)).alias("n")))
    taken = materialize(_claims(read(), spec).join(counted.select("reason", "value").distinct(), ["reason", "value"], "left_semi").distinct())
    barred = materialize(counted.where("n > 1").select("batch", "reason", "value").unionByName(counted.join(taken, ["reason", "value"]).select("batch", "reason", "value")).distinct())
    faulty = {r[0] for r in faults.select("batch").unionByName(barred.select("batch")).distinct().collect()}
    accepted = {r["batch"] for r in summary} - faulty

    def late_claims(of: DataFrame, accepted: set) -> DataFrame:
        """Claims that an accepted batch made earlier."""
        good = F.broadcast(spark.createDataFrame([(b,) for b in accepted], "batch long"))
        earliest = _claims(of, spec, "batch").join(good, "batch", "left_semi").groupBy("reason", "value").agg(F.min("batch").alias("earliest"))
        return _claims(of, spec, "batch").join(earliest, ["reason", "value"]).where("batch > earliest").select("batch", "reason", "value")

    while True:
        rows = materialize(numbered_rows(accepted))
        late = materialize(late_claims(rows, accepted))
        first = min((r[0] for r in late.select("batch").distinct().collect() if r[0] in accepted), default=None)
        if first is None:
            break
        accepted.discard(first)

    good = F.broadcast(spark.createDataFrame([(b,) for b in accepted], "batch long"))
    bad = rows.join(good, "batch", "left_anti")
    claimed = _claims(bad, spec, "batch", *spec.column_names)
    broken = claimed.join(barred.unionByName(late).distinct(), ["batch", "reason", "value"], "left_semi").drop("value")
    rejected = faults.join(good, "batch", "left_anti").unionByName(broken)
    rejected.withColumnRenamed("batch", batch).write.partitionBy(batch).mode("overwrite").parquet(rejections_path)
    conform(rows.join(good, "batch", "left_semi"), spec).write.mode("append").parquet(path)
    return read()
