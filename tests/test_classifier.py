"""The code classifier on held-out staging rows and on delivered lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablesmith.operators import classifier as clf
from tablesmith.plans import classifier as pc


def test_held_out_accuracy(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/report_products.parquet")
    fold = F.pmod(F.xxhash64("report_id"), F.lit(5))
    train, test = rows.where(fold != 0), rows.where(fold == 0)
    model = clf.train(train)
    lines = test.select(
        F.monotonically_increasing_id().alias("k"), "product",
        F.lit(None).cast("string").alias("product_code"), F.col("product_code").alias("truth"),
    )
    got = clf.suggest(model, lines, ["k"]).join(lines.select("k", "truth"), "k").cache()
    hit = (F.col("suggested_code") == F.col("truth")).cast("double")
    overall = got.agg(F.avg(hit)).first()[0]
    majority = test.groupBy("product_code").count().agg(F.max("count")).first()[0] / test.count()
    # names seen in training with a clear majority code are the learnable part
    by_name = got.where(F.col("method") == "name").agg(F.avg(hit)).first()[0]
    assert overall > 3 * majority, (overall, majority)
    assert by_name > 0.9, by_name


def test_damaged_codes_are_repaired_and_every_line_gets_a_code(spark, sf01):
    out = pc.product_code_classifier(spark, sf01)
    rows = out.collect()
    assert rows and all(r["suggested_code"] for r in rows)
    repaired = [r for r in rows if r["method"] == "leading_zero"]
    assert repaired and all(r["suggested_code"] == "0" + r["product_code"].strip() for r in repaired)
    assert out.select(*pc.LINE_KEY).distinct().count() == len(rows)
