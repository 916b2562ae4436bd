"""Foreign keys found in the data.

Every value goes, once, to the place where all columns that hold it meet, so
all pairs of columns are compared in one pass.  A value that many rows share
is counted before it is sent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _kind(dtype: T.DataType) -> tuple[str, str] | None:
    """Values of one kind compare with each other: its name, and the type that
    writes equal values alike."""
    if isinstance(dtype, T.IntegralType):
        return "whole", "bigint"
    if isinstance(dtype, T.DecimalType):
        return "decimal", "decimal(38,18)"
    return {"date": ("date", "date"), "string": ("text", "string")}.get(dtype.simpleString())


def discover_references(tables: dict[str, DataFrame], percent: int = 95) -> DataFrame:
    """Every pair of columns of ``tables`` where at least ``percent`` of the
    child's non-null rows hold a value of the parent, a column without nulls or
    repeated values: n_rows and n_orphan_rows of the child, n_parents and how
    many of those it uses.  Whole numbers, decimals, dates and texts are
    compared among themselves; other columns are left out."""
    columns, parts = [], []
    for table, df in tables.items():
        values = []
        for f in df.schema.fields:
            if kind := _kind(f.dataType):
                value = F.col(f.name).cast(kind[1]).cast("string")
                values.append(F.struct(F.lit(len(columns)).alias("column"), F.lit(kind[0]).alias("kind"), value.alias("value")))
                columns.append((len(columns), table, f.name))
        if values:
            parts.append(df.select(F.inline(F.array(*values))).groupBy("column", "kind", "value").agg(F.count(F.lit(1)).alias("n")))
    counts = reduce(DataFrame.unionAll, parts)
    filled = F.col("value").isNotNull()
    of = counts.groupBy("column").agg(
        F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("n_rows"),
        F.count_if(filled).alias("n_values"),
        (F.max("n") == 1).alias("once") & (F.count_if(~filled) == 0).alias("full"),
    ).toDF("column", "n_rows", "n_values", "is_parent")
    names = F.broadcast(tables[next(iter(tables))].sparkSession.createDataFrame(columns, "column int, table string, name string"))
    described = F.broadcast(of.join(names, "column"))  # a row for each column of the schema
    holders = counts.where(filled).groupBy("kind", "value").agg(F.collect_list(F.struct("column", "n")).alias("held"))  # a column each at most
    children = holders.select("held", F.explode("held").alias("child"))
    pairs = children.select("child", F.explode("held").alias("parent")).where("child.column <> parent.column")
    found = pairs.groupBy(F.col("child.column").alias("c"), F.col("parent.column").alias("p")).agg(F.sum("child.n").alias("matched"), F.count(F.lit(1)).alias("n_parents_used"))
    child, parent = described.alias("child"), described.alias("parent")
    named = found.join(child, F.col("c") == F.col("child.column")).join(parent, (F.col("p") == F.col("parent.column")) & F.col("parent.is_parent"))
    return named.where(100 * F.col("matched") >= percent * F.col("child.n_rows")).select(
        F.col("child.table").alias("child_table"),
        F.col("child.name").alias("child_column"),
        F.col("parent.table").alias("parent_table"),
        F.col("parent.name").alias("parent_column"),
        F.col("child.n_rows").alias("n_rows"),
        (F.col("child.n_rows") - F.col("matched")).alias("n_orphan_rows"),
        F.col("parent.n_values").alias("n_parents"),
        "n_parents_used",
    )
