"""Suggest category codes for delivered lines whose code is missing,
unknown or damaged, from a model learned on the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import classifier as clf
from ..sources.tables import delivery_lines, staging

LINE_KEY = ["file_name", "line_no", "loaded_at"]


def lines_needing_codes(lines: DataFrame, known_codes: DataFrame) -> DataFrame:
    """Delivered lines with a product name whose code is empty, missing or
    not a known code (each delivered line once)."""
    named = lines.where(F.col("product").isNotNull() & (F.col("product") != ""))
    known = known_codes.select(F.col("product_code").alias("k"))
    unknown = named.join(F.broadcast(known), F.col("product_code") == F.col("k"), "left_anti")
    return unknown.select(*LINE_KEY, "product", "product_code").dropDuplicates(LINE_KEY)


def product_code_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suggested code, method and confidence for every delivered line
    whose product code is missing, unknown or damaged."""
    model = clf.train(staging(spark, data_dir))
    todo = lines_needing_codes(delivery_lines(spark, data_dir), model.codes)
    return clf.suggest(model, todo, LINE_KEY)
