"""Normalization jobs against their SQL statements, id properties, and the
round trip from the model back to the staging rows."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablesmith.operators import normalize
from tablesmith.operators.keys import assign_ids, extend_ids
from tablesmith.operators.normalize import CaersModel, DependencyError, attach_ids, extract_lookup, rejoin_cases
from tablesmith.plans import normalized as nz
from tablesmith.schemas import STAGING

from .conftest import assert_same_rows, duck_rows, spark_rows

CASES = [
    (nz.age_in_years, nz.AGE_IN_YEARS_SQL),
    (nz.surrogate_keys, nz.SURROGATE_KEYS_SQL),
    (nz.norm_product_description, nz.NORM_PRODUCT_DESCRIPTION_SQL),
    (nz.norm_product, nz.NORM_PRODUCT_SQL),
    (nz.norm_patient_info, nz.NORM_PATIENT_INFO_SQL),
    (nz.norm_case, nz.NORM_CASE_SQL),
    (nz.norm_terms, nz.NORM_TERMS_SQL),
    (nz.norm_outcomes, nz.NORM_OUTCOMES_SQL),
    (nz.norm_case_terms, nz.NORM_CASE_TERMS_SQL),
    (nz.norm_case_outcomes, nz.NORM_CASE_OUTCOMES_SQL),
    (nz.denormalized_case_view, nz.DENORMALIZED_CASE_VIEW_SQL),
    (nz.normalize_caers, nz.NORMALIZE_CAERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_normalized_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(data_dir, sql))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_roundtrip_is_empty_and_constraints_hold(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert nz.normalization_roundtrip_check(spark, data_dir).count() == 0
    report = nz.normalized_model_validation(spark, data_dir).collect()
    assert len(report) == 6 + 19 + 7  # primary keys, NOT NULL columns, foreign keys
    assert all(r["n_violating_rows"] == 0 for r in report)


def test_roundtrip_reports_a_lost_case(spark, sf001):
    model = CaersModel(spark.read.parquet(f"{sf001}/report_products.parquet"))
    model.__dict__["cases"] = model.cases.where(F.col("id") != 1)
    diff = nz.roundtrip_differences(model).collect()
    assert [r["side"] for r in diff] == ["missing"]


def test_ids_do_not_depend_on_partitioning(spark):
    rows = [(f"k{i % 97:03d}", i % 5 if i % 11 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "a string, b int").distinct()
    one = {(r["a"], r["b"]): r["id"] for r in assign_ids(df.coalesce(1), ["a", "b"], "id", partitions=1).collect()}
    seven = {(r["a"], r["b"]): r["id"] for r in assign_ids(df.repartition(7), ["a", "b"], "id", partitions=7).collect()}
    assert one == seven
    assert sorted(one.values()) == list(range(1, len(one) + 1))
    ordered = sorted(one, key=lambda k: (k[0], k[1] is None, k[1] or 0))
    assert [one[k] for k in ordered] == list(range(1, len(one) + 1))


def test_extend_ids_keeps_existing_and_numbers_new(spark):
    existing = spark.createDataFrame([(1, "a"), (2, "c"), (3, None)], "id long, k string")
    incoming = spark.createDataFrame([("c",), ("b",), (None,), ("d",), ("b",)], "k string")
    got = sorted(tuple(r) for r in extend_ids(existing, incoming, ["k"], "id").collect())
    assert got == [(1, "a", False), (2, "c", False), (3, None, False), (4, "b", True), (5, "d", True)]


def test_lookup_fails_when_dependency_breaks(spark):
    df = spark.createDataFrame([("09", "Milk"), ("09", None), ("10", "Eggs")], "code string, d string")
    with pytest.raises(DependencyError):
        extract_lookup(df, ["code"], ["d"])


def test_null_age_and_sex_case_is_kept(spark):
    rows = [("2004-01-01", "1", None, "SUSPECT", "X", "09", "Cat", None, None, None, None, None)]
    schema = (
        "fda_first_received_report_date string, report_id string, event_date date, product_type string, "
        "product string, product_code string, description string, patient_age decimal(12,2), age_units string, "
        "sex string, case_meddra_preferred_terms string, case_outcome string"
    )
    df = spark.createDataFrame(rows, schema).withColumn(
        "fda_first_received_report_date", F.to_date("fda_first_received_report_date")
    )
    model = CaersModel(df)
    case = model.caers_case.collect()
    assert len(case) == 1 and case[0]["patient_id"] == 1
    assert model.case_terms.count() == 0


def test_dimensions_read_only_their_own_columns(spark, sf001):
    model = CaersModel(spark.read.parquet(f"{sf001}/report_products.parquet"))
    assert model.product.count() and model.patient_info.count() and model.product_description.count()
    assert not {"distinct_rows", "numbered_rows"} & vars(model).keys()


def test_equal_rows_get_one_id(spark):
    rows = spark.createDataFrame([(2, None), (1, "a"), (2, None), (1, "a"), (1, None)], "a int, b string")
    numbered = assign_ids(rows, ["a", "b"], "id", distinct=True)
    assert sorted((r["id"], r["a"], r["b"]) for r in numbered.collect()) == [(1, 1, "a"), (2, 1, None), (3, 2, None)]


def two_row_staging(spark, **second):
    """Made-up rows of one report that differ in ``second``."""
    first = {"report_id": "1", "fda_first_received_report_date": datetime.date(2020, 1, 2), "product_type": "SUSPECT", "product": "TEA", "product_code": "31",
             "description": "Tea", "patient_age": Decimal("12.00"), "age_units": "month(s)", "sex": "Female", "case_meddra_preferred_terms": "RASH, PAIN", "case_outcome": "Death"}
    return spark.createDataFrame([[r.get(f.name) for f in STAGING.struct.fields] for r in (first, first | second)], STAGING.struct)


def test_case_table_leaves_lists_with_the_numbered_rows(spark):
    model = CaersModel(two_row_staging(spark, case_meddra_preferred_terms="PAIN"))
    assert not {"case_meddra_preferred_terms", "case_outcome"} & set(model.cases.columns)
    assert sorted(tuple(r) for r in model.case_terms.collect()) == [(1, 1), (2, 1), (2, 2)]
    assert sorted(tuple(r) for r in model.case_outcomes.collect()) == [(1, 1), (2, 1)]


def test_linked_values_meet_as_numbers(spark):
    flat = rejoin_cases(CaersModel(two_row_staging(spark, case_outcome=None)).tables())
    assert "partial_collect_set(term_id" in flat._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["id"], r["terms"], r["outcomes"]) for r in flat.collect()) == [(1, ["PAIN", "RASH"], ["Death"]), (2, ["PAIN", "RASH"], [])]


def test_roundtrip_compares_cases_by_id_first(spark):
    # twelve months and one year are the same age, so each case reproduces both rows
    model = CaersModel(two_row_staging(spark, patient_age=Decimal("1.00"), age_units="year(s)"))
    whole = nz.roundtrip_differences(model)
    assert whole.isEmpty() and "Join" not in whole._jdf.queryExecution().executedPlan().toString()
    model.__dict__["cases"] = model.cases.where("id <> 1")
    del model.__dict__["caers_case"]
    assert nz.roundtrip_differences(model).isEmpty()
    model.__dict__["caers_case"] = model.cases.withColumn("report_id", F.lit("2"))
    assert sorted(r["side"] for r in nz.roundtrip_differences(model).collect()) == ["extra", "missing", "missing"]


def test_ids_are_attached_without_moving_the_texts_of_keys(spark, monkeypatch):
    keys = [("a", None), (None, "a"), ("ab", "c"), ("a", "bc"), (None, None), ("", None)]
    dim = spark.createDataFrame([(i, *k) for i, k in enumerate(keys)], "dim_id int, x string, y string")
    facts = spark.createDataFrame([(10 * i + n, *k) for i, k in enumerate(keys) for n in range(2)], "id int, x string, y string")
    expected = [(10 * i + n, i) for i in range(len(keys)) for n in range(2)]
    found = attach_ids(facts, dim, ["x", "y"], "dim_id").select("id", "dim_id")
    assert sorted(map(tuple, found.collect())) == expected
    join = found._jdf.queryExecution().optimizedPlan().children().head()
    assert [side.output().size() for side in (join.children().head(), join.children().last())] == [2, 2]  # an id and a number
    # keys that get one number are told apart by another
    code = normalize._key_code
    monkeypatch.setattr(normalize, "_key_code", lambda cols, seed: code(cols, seed) if seed else F.lit(1).cast("long"))
    assert sorted(map(tuple, attach_ids(facts, dim, ["x", "y"], "dim_id").select("id", "dim_id").collect())) == expected
    # a key that the dimension holds twice matches twice
    assert attach_ids(facts, dim.unionAll(dim), ["x", "y"], "dim_id").count() == 2 * len(expected)
