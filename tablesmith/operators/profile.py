"""Profiling operators: duplicates, candidate keys, functional dependencies,
multi-valued columns and column widths.

All grouping treats NULL as a value equal to NULL and compares text
exactly, as GROUP BY does.  Each operator is one or two aggregations; Spark
aggregates map-side before the shuffle, so a value that holds a large share
of the rows (a placeholder product name, say) is collapsed in every task
before it crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import split_list
from ..schemas import LIST_SEPARATOR
from ..workspace import materialize
from .dependencies import code_columns, shared_prefixes


def _order(cols: list[str]) -> list:
    return [F.asc_nulls_last(c) for c in cols]


def duplicates(
    df: DataFrame, cols: list[str], limit: int | None = None, count_name: str = "duplicates_count"
) -> DataFrame:
    """Values of ``cols`` held by more than one row, with their row count,
    most repeated first (ties in column order).  ``limit`` keeps the top."""
    out = (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
        .orderBy(F.desc(count_name), *_order(cols))
    )
    return out.limit(limit) if limit is not None else out


def deduplicate(df: DataFrame) -> DataFrame:
    """The distinct rows (NULL equals NULL, text exact)."""
    return deal_rows(df).distinct()


def deal_rows(df: DataFrame) -> DataFrame:
    """The rows dealt by all their values, so that equal ones are in one
    partition.  Whole rows seldom repeat; grouping them before they move would
    fill a task's memory with nearly all rows of its part of the input."""
    return df.repartition(*(df[f"`{c}`"] for c in df.columns))


def publish_distinct(df: DataFrame, view_name: str, count_name: str | None = None, known: DataFrame | None = None) -> DataFrame:
    """Compute the distinct rows once, checkpoint them in the shared folder
    and publish them under ``view_name``, replacing an earlier view of that
    name.  Later steps read the published rows instead of repeating the
    distinct shuffle.

    ``known`` are stored rows that are distinct already and equal none of
    ``df``; the view takes them as they are.  Returns the view or, with
    ``count_name``, the distinct rows of ``df`` with how often each occurs."""
    dealt = deal_rows(df)
    rows = materialize(dealt.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name)) if count_name else dealt.distinct())
    published = rows.select(*df.columns)
    (published if known is None else known.select(*df.columns).unionByName(published)).createOrReplaceTempView(view_name)
    return rows if count_name else df.sparkSession.table(view_name)


def candidate_key_check(
    distinct_rows: DataFrame, cols: list[str], limit: int | None = 5, count_name: str = "duplicates_count"
) -> DataFrame:
    """Groups of ``cols`` held by more than one distinct row.  No rows means
    ``cols`` identify the rows; minimality is not tested."""
    return duplicates(distinct_rows, cols, limit, count_name)


def grow_key(distinct_rows: DataFrame, ordered_cols: list[str]) -> DataFrame:
    """Add columns in order until they identify the distinct rows.

    One row per prefix (n_cols, columns, duplicate_groups, is_unique), up to
    and including the first unique prefix.  All prefixes are counted together
    on coded values; the given rows should be materialized."""
    out = []
    for k, dup in enumerate(shared_prefixes(code_columns(distinct_rows, ordered_cols)), 1):
        out.append((k, ordered_cols[:k], dup, dup == 0))
        if dup == 0:
            break
    schema = T.StructType(
        [
            T.StructField("n_cols", T.IntegerType()),
            T.StructField("columns", T.ArrayType(T.StringType())),
            T.StructField("duplicate_groups", T.LongType()),
            T.StructField("is_unique", T.BooleanType()),
        ]
    )
    return distinct_rows.sparkSession.createDataFrame(out, schema)


def dependency_fanout(df: DataFrame, lhs: list[str], rhs: list[str], limit: int | None = 5) -> DataFrame:
    """For each ``lhs`` value, the number of distinct ``rhs`` values (NULL
    counts as a value), largest first.  ``lhs -> rhs`` holds when the first
    count is 1.  Distinct pairs of the raw rows equal those of the distinct
    rows, so this reads only the two column groups."""
    out = (
        df.select(*lhs, *rhs)
        .distinct()
        .groupBy(*lhs)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), *_order(lhs))
    )
    return out.limit(limit) if limit is not None else out


def elements(df: DataFrame, col: str, sep: str = LIST_SEPARATOR, name: str = "element") -> DataFrame:
    """One row per element of a multi-valued column, split on the literal
    separator; null or empty lists give nothing, empty elements give ''."""
    return df.select(F.explode(split_list(col, sep)).alias(name))


def distinct_elements(
    df: DataFrame, col: str, sep: str = LIST_SEPARATOR, limit: int | None = None, name: str = "element"
) -> DataFrame:
    """Distinct elements of a multi-valued column, in binary order."""
    out = elements(df, col, sep, name).distinct().orderBy(name)
    return out.limit(limit) if limit is not None else out


def max_lengths(df: DataFrame, cols: list[str]) -> DataFrame:
    """Longest value in characters of each column, in one scan, as rows
    (column_name, max_length, suggested_type)."""
    agg = df.agg(*[F.max(F.char_length(c)).alias(c) for c in cols])
    long = agg.unpivot([], cols, "column_name", "max_length")
    return long.select(
        "column_name",
        F.col("max_length").cast("int").alias("max_length"),
        F.concat(F.lit("varchar("), F.col("max_length").cast("string"), F.lit(")")).alias("suggested_type"),
    )
