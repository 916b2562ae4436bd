"""Typed reads of the stored tables.

Every read names its schema, so nothing is inferred and a column that changed
type fails at the scan instead of deep inside a job.  Tables are Parquet, so
Catalyst pushes filters into the scan and reads only the columns a job uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schemas import ALL_SPECS, GEOGRAPHY, TableSpec


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, spec: TableSpec | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    spec = spec or ALL_SPECS.get(name)
    reader = spark.read
    if spec is not None:
        reader = reader.schema(spec.struct)
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def geography_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The seven geography tables, keyed by name."""
    return read_tables(spark, data_dir, GEOGRAPHY.names)


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adverse-event staging table (one row per product of a report)."""
    return read_table(spark, data_dir, "report_products")


def delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered CSV lines with their file lineage."""
    return read_table(spark, data_dir, "delivery_lines")
