"""Appending batches of new countries under every declared constraint."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schemas import GEOGRAPHY
from ..sources.batches import append_batches
from ..sources.sinks import conform, write_table
from ..sources.tables import read_table
from ..workspace import run_dir


def country_append(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The countries after appending every batch that keeps the constraints.

    Each batch is judged against the table as it then stands and is appended
    whole or not at all.  The table is written to ``out_dir/countries``; what
    rejected batches break goes to ``out_dir/rejected/batch_id=<id>``."""
    countries, batches, regions = (read_table(spark, data_dir, name) for name in ("countries", "country_batches", "regions"))
    out_dir, spec = out_dir or run_dir(spark, "country_append"), GEOGRAPHY["countries"]
    table = os.path.join(out_dir, "countries")
    write_table(conform(countries, spec), table)
    return append_batches(batches, spec, table, {"regions": regions}, "batch_id", "row_no", os.path.join(out_dir, "rejected"))
