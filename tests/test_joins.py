"""Sizes measured before a broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablesmith.operators.joins import broadcast_if_small, measured_bytes


def test_lists_and_binary_values_count(spark):
    one = spark.range(1).select(F.array_repeat(F.lit(1), 10_000).alias("a"), F.struct(F.lit(b"x" * 5000).alias("b"), F.array(F.lit("y" * 3000), F.lit(None))).alias("s"), F.lit(None).cast("map<string, array<int>>").alias("m"))
    assert 80_000 + 8000 < measured_bytes(one) < 80_000 + 8000 + 200
    assert "broadcast" not in broadcast_if_small(one, 50_000)._jdf.queryExecution().analyzed().toString().lower()
    assert measured_bytes(one.limit(0)) == 0
