"""Delivery parsing, append-once loading, report merge and consistency
checks against their SQL statements, plus restart behaviour."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablesmith.operators import deliveries as dl
from tablesmith.plans import deliveries as dv

from .conftest import assert_same_rows, duck_rows, spark_rows

CASES = [
    (dv.delivery_load, dv.DELIVERY_LOAD_SQL),
    (dv.delivery_rejects, dv.DELIVERY_REJECTS_SQL),
    (dv.staging_append_batches, dv.STAGING_APPEND_BATCHES_SQL),
    (dv.staging_report_merge, dv.STAGING_REPORT_MERGE_SQL),
    (dv.report_consistency_check, dv.REPORT_CONSISTENCY_CHECK_SQL),
    (dv.surrogate_keys_continue, dv.SURROGATE_KEYS_CONTINUE_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_delivery_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(data_dir, sql))


def test_every_line_is_loaded_or_rejected(spark, odd):
    lines = spark.read.parquet(f"{odd}/delivery_lines.parquet")
    parsed = dl.parse_lines(lines)
    assert dl.accepted(parsed).count() + dl.rejected(parsed).count() == lines.count()


def test_parse_rules_on_made_up_lines(spark):
    # made-up delivered lines for the test
    cols = ["file_name", "line_no", "received_date", "report_id", "event_date", "product_type", "product",
            "product_code", "description", "patient_age", "age_units", "sex",
            "case_meddra_preferred_terms", "case_outcome"]
    base = ["f", 0, "2023-01-05", " 77 ", "", "SUSPECT", "TEA ", "09", "Tea", " 60 ", "year(s)", "", "A, B", ""]
    variants = {
        "ok": {},
        "short": {"case_outcome": None},
        "bad_received": {"received_date": "2023-02-30"},
        "us_date": {"received_date": "1/22/2004"},
        "bad_event": {"event_date": "N/A"},
        "bad_age": {"patient_age": "approx 60"},
        "three_decimals": {"patient_age": "60.123"},
        "empty_id": {"report_id": "  "},
        "empty_code": {"product_code": ""},
    }
    rows = []
    for i, (name, change) in enumerate(variants.items()):
        r = dict(zip(cols, base))
        r.update(change, file_name=name, line_no=i)
        rows.append(tuple(r[c] for c in cols))
    schema = ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}" for c in cols)
    lines = spark.createDataFrame(rows, schema).withColumn("loaded_at", F.current_timestamp())
    got = {r["file_name"]: r for r in dl.parse_lines(lines).collect()}
    assert got["ok"]["reason"] is None and got["ok"]["report_id"] == "77"
    assert got["ok"]["product"] == "TEA " and got["ok"]["sex"] is None and got["ok"]["event_date"] is None
    assert str(got["ok"]["patient_age"]) == "60.00"
    assert str(got["us_date"]["fda_first_received_report_date"]) == "2004-01-22"
    expected = {"short": "short_line", "bad_received": "received_date", "bad_event": "event_date",
                "bad_age": "patient_age", "three_decimals": "patient_age", "empty_id": "report_id",
                "empty_code": "product_code"}
    assert {k: got[k]["reason"] for k in expected} == expected


def test_append_is_exactly_once_across_reruns(spark, sf001):
    target = os.path.join(tempfile.mkdtemp(prefix="append-"), "staging")
    first = sorted(spark_rows(dv.staging_append_batches(spark, sf001, target)), key=repr)
    again = sorted(spark_rows(dv.staging_append_batches(spark, sf001, target)), key=repr)
    assert first == again


def test_append_resumes_after_a_stop_between_rows_and_manifest(spark, sf001):
    target = os.path.join(tempfile.mkdtemp(prefix="append-stop-"), "staging")
    base = spark.read.parquet(f"{sf001}/report_products.parquet")
    lines = spark.read.parquet(f"{sf001}/delivery_lines.parquet")
    # a stopped run: rows of a batch written, its manifest entry never written
    dv.append_delivered_files(spark, base, lines.limit(0), target)
    orphan = dl.accepted(dl.parse_lines(lines)).select(*base.columns)
    orphan.write.parquet(os.path.join(target, "rows", "batch=stopped"))
    resumed = sorted(spark_rows(dv.append_delivered_files(spark, base, lines, target)), key=repr)
    clean = sorted(spark_rows(dv.staging_append_batches(spark, sf001)), key=repr)
    assert resumed == clean


def test_merge_is_idempotent(spark, sf001):
    target = tempfile.mkdtemp(prefix="merge-")
    once = sorted(spark_rows(dv.staging_report_merge(spark, sf001, target)), key=repr)
    twice = sorted(spark_rows(dv.staging_report_merge(spark, sf001, target)), key=repr)
    assert once == twice
