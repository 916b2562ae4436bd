"""Table sinks: write a typed table, replace it, or append a checked batch.

Tables are Parquet folders.  What is written is read back from storage, so
callers see exactly what was stored.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import TableSpec
from ..workspace import complete_folders


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns of ``spec`` in declared order and types; omitted columns are
    NULL (no column here declares another default)."""
    cols = []
    for c in spec.columns:
        v = F.col(c.name) if c.name in df.columns else F.lit(None)
        cols.append(v.cast(c.dtype).alias(c.name))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def table_folder(spark: SparkSession, path: str) -> str:
    """Where the rows of the table at ``path`` lie: in its last complete
    version, or in ``path`` itself if it was never replaced."""
    versions = [name for name in complete_folders(spark, path) if name.startswith("version-")]
    return os.path.join(path, versions[-1]) if versions else path


def replace_table(df: DataFrame, spec: TableSpec, path: str) -> DataFrame:
    """Replace the table at ``path`` by the rows of ``df`` in the declared types.

    Each replacement is a folder of its own, which counts once it is complete,
    so a write that fails leaves the earlier rows readable.  Read the table from
    :func:`table_folder`.  Earlier versions stay until someone clears them.
    Running it again with the same rows gives the same table."""
    taken = [int(name.split("-")[1]) for name in complete_folders(df.sparkSession, path) if name.startswith("version-")]
    folder = f"version-{max(taken, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}"
    return write_table(conform(df, spec), os.path.join(path, folder))


class BatchRejected(ValueError):
    """A batch would break the table's constraints; nothing was appended."""

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


def row_faults(batch: DataFrame, spec: TableSpec, *keep: str) -> DataFrame:
    """The batch in the declared types, after the columns to ``keep``, with the
    array ``faults`` of what each row breaks by itself: nulls, values outside a
    type and texts too long."""
    missing_key = [F.lit(False)]
    values, faults = [], []
    for c in spec.columns:
        given = F.col(c.name) if c.name in batch.columns else F.lit(None)
        value = given.try_cast(c.dtype)
        values.append(value.alias(c.name))
        faults.append(F.when(given.isNotNull() & value.isNull(), F.lit(f"type:{c.name}")))
        if c.name in spec.primary_key:
            missing_key.append(given.isNull())
        elif not c.nullable:
            faults.append(F.when(given.isNull(), F.lit(f"not_null:{c.name}")))
        if c.width is not None:
            faults.append(F.when(F.char_length(F.rtrim(value)) > c.width, F.lit(f"width:{c.name}")))
    faults.append(F.when(reduce(Column.__or__, missing_key), F.lit("null_key")))
    return batch.select(*keep, *values, F.array_compact(F.array(*faults)).alias("faults"))


def batch_violations(
    existing: DataFrame, batch: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]
) -> DataFrame:
    """Batch rows that would break a declared constraint, one row per (row,
    reason).  Keys and unique columns are compared with the existing rows and
    within the batch, leaving out trailing spaces; of the existing rows only
    those with a key of the batch are looked at."""
    judged = row_faults(batch, spec)
    rows = judged.drop("faults")
    out = [judged.select(*rows.columns, F.explode("faults").alias("reason"))]
    types = {c.name: c.dtype for c in spec.columns}
    for reason, key in spec.keys:
        names = [f"__{k}" for k in key]
        compared = [(F.rtrim(k) if isinstance(types[k], T.StringType) else F.col(k)).alias(n) for k, n in zip(key, names)]
        keyed = rows.select("*", *compared)
        counted = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
        taken = existing.select(*compared).join(counted, names, "left_semi")
        repeated = counted.where(F.col("n") > 1).select(*names)
        out.append(keyed.join(taken.unionByName(repeated), names, "left_semi").select(*rows.columns, F.lit(reason).alias("reason")))
    for fk in spec.foreign_keys:
        parent = parents[fk.parent].select(*[F.col(p).alias(c) for p, c in zip(fk.parent_columns, fk.columns)])
        present = rows.dropna(how="any", subset=list(fk.columns))
        lost = present.join(parent, list(fk.columns), "left_anti").select(*rows.columns)
        out.append(lost.withColumn("reason", F.lit(f"foreign_key:{','.join(fk.columns)}")))
    return reduce(DataFrame.unionByName, out)


def append_rows(
    batch: DataFrame, spec: TableSpec, path: str, parents: dict[str, DataFrame], rejections_path: str | None = None
) -> DataFrame:
    """Append ``batch`` to the table at ``path`` only if it keeps every
    declared constraint; otherwise append nothing, write the violations to ``rejections_path`` (when given) and raise
    :class:`BatchRejected`.  Omitted columns take NULL.  Returns the table
    after the append."""
    spark = batch.sparkSession
    path = table_folder(spark, path)
    existing = spark.read.schema(spec.struct).parquet(path)
    violations = batch_violations(existing, batch, spec, parents)
    if not violations.isEmpty():
        if rejections_path:
            violations.write.mode("overwrite").parquet(rejections_path)
            violations = spark.read.parquet(rejections_path)
        raise BatchRejected(f"batch rejected: it breaks the constraints of {spec.name}", violations)
    conform(batch, spec).write.mode("append").parquet(path)
    return spark.read.schema(spec.struct).parquet(path)
