"""Incremental extension of the normalized model and the report pack."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tablesmith.operators.deliveries import accepted, parse_lines
from tablesmith.operators.normalize import unseen_rows
from tablesmith.plans import geography as g
from tablesmith.plans import normalized as nz
from tablesmith.schemas import STAGING_COLUMNS


def test_incremental_update_keeps_ids_and_numbers_new_rows_after_them(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="incr-"), "model")
    counts = {r["table_name"]: r for r in nz.normalized_incremental_update(spark, sf001, out).collect()}
    assert set(counts) == {"product_description", "product", "patient_info", "caers_case", "terms",
                           "case_terms", "outcomes", "case_outcomes"}
    base = nz.CaersModel(spark.read.parquet(f"{sf001}/report_products.parquet"))
    for table, key in (("product", "product_id"), ("caers_case", "id"), ("terms", "term_id"), ("patient_info", "patient_id")):
        stored = spark.read.parquet(os.path.join(out, table))
        before = getattr(base, table)
        # every existing row keeps its id
        assert before.exceptAll(stored.select(*before.columns)).count() == 0, table
        ids = [r[0] for r in stored.select(key).orderBy(key).collect()]
        assert ids == list(range(1, len(ids) + 1)), table
    staged = spark.read.parquet(f"{sf001}/report_products.parquet").select(*STAGING_COLUMNS)
    batch = accepted(parse_lines(spark.read.parquet(f"{sf001}/delivery_lines.parquet"))).select(*STAGING_COLUMNS)
    assert counts["caers_case"]["n_rows"] == staged.unionByName(batch).distinct().count()
    assert counts["caers_case"]["n_new"] > 0


def test_report_pack_writes_every_report(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="pack-"), "reports")
    rows = {r["report"]: r for r in g.geography_report_pack(spark, sf001, out).collect()}
    assert list(rows) == g.REPORT_PACK
    for name in g.REPORT_PACK:
        direct = getattr(g, name)(spark, sf001)
        assert rows[name]["n_rows"] == direct.count(), name
        stored = spark.read.parquet(rows[name]["path"])
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, direct.collect())), name


def test_known_rows_are_compared_by_digest(spark):
    schema = "a string, b string, n decimal(12,2)"
    known = spark.createDataFrame([("x", None, Decimal("1.0")), ("1:x", "", None)], schema)
    rows = [("x", None, Decimal("1.00")), (None, "x", Decimal("1.00")), (None, "x", Decimal("1.00")), ("1:x", None, None), ("1:x", "", None)]
    found = unseen_rows(spark.createDataFrame(rows, schema), known)
    assert sorted(found.collect(), key=str) == sorted([(None, "x", Decimal("1.00")), ("1:x", None, None)], key=str)
    join = found._jdf.queryExecution().optimizedPlan().children().head()
    assert join.children().last().output().size() == 1  # of the known rows nothing else is moved
