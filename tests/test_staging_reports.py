"""Staging reports against their SQL statements; approximate profiling
against exact answers within the allowed error."""

from __future__ import annotations

import pandas as pd
import pytest

from tablesmith.plans import staging_reports as sr
from tablesmith.plans.normalized import AGE_IN_YEARS_SQL

from .conftest import assert_same_rows, duck_rows, spark_rows

CASES = [
    (sr.reports_per_quarter, sr.REPORTS_PER_QUARTER_SQL, False),
    (sr.event_date_anomalies, sr.EVENT_DATE_ANOMALIES_SQL, False),
    (sr.term_cooccurrence_top, sr.TERM_COOCCURRENCE_TOP_SQL, True),
    (sr.outcomes_by_category, sr.OUTCOMES_BY_CATEGORY_SQL, False),
    (sr.age_sex_profile, sr.AGE_SEX_PROFILE_SQL, False),
    (sr.top_reported_products, sr.TOP_REPORTED_PRODUCTS_SQL, True),
    (sr.product_name_variants, sr.PRODUCT_NAME_VARIANTS_SQL, False),
    (sr.term_variants, sr.TERM_VARIANTS_SQL, False),
    (sr.approx_top_terms, sr.APPROX_TOP_TERMS_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[j.__name__ for j, _, _ in CASES])
def test_report_matches_sql(spark, request, folder, job, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(data_dir, sql), ordered=ordered)


def test_cooccurrence_pruning_is_exact_with_a_tiny_seed(spark, sf01):
    from tablesmith.operators.staging_analysis import term_cooccurrence_top

    rows = spark.read.parquet(f"{sf01}/report_products.parquet")
    assert spark_rows(term_cooccurrence_top(rows, seed_terms=3)) == spark_rows(term_cooccurrence_top(rows, seed_terms=10_000))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_approx_cardinalities_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r["column_name"]: r for r in sr.approx_column_cardinalities(spark, data_dir).collect()}
    exact = duck_rows(
        data_dir,
        " UNION ALL ".join(
            f"SELECT '{c}', count(DISTINCT {c}), count(*) - count({c}) FROM report_products" for c in got
        ),
    )
    assert len(got) == 12
    for name, distinct, nulls in exact:
        assert abs(got[name]["distinct_est"] - distinct) <= 0.05 * distinct, name
        assert got[name]["n_nulls"] == nulls


def test_approx_reports_per_code_within_five_percent(spark, sf01):
    got = {r["product_code"]: r["reports_est"] for r in sr.approx_distinct_reports_per_code(spark, sf01).collect()}
    exact = dict(duck_rows(sf01, "SELECT product_code, count(DISTINCT report_id) FROM report_products GROUP BY 1"))
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def _within_rank(values: list[int], p: float, got: int) -> bool:
    s = sorted(values)
    n = len(s)
    lo = s[max(0, min(n - 1, int((p - 0.01) * n)))]
    hi = s[max(0, min(n - 1, int((p + 0.01) * n + 1)))]
    return lo <= got <= hi


def test_age_quantiles_within_rank_error(spark, sf01):
    ages = pd.DataFrame(
        duck_rows(sf01, f"""
        WITH a AS ({AGE_IN_YEARS_SQL})
        SELECT DISTINCT r.report_id, a.age, r.sex FROM report_products r
        JOIN a ON a.patient_age IS NOT DISTINCT FROM r.patient_age AND a.age_units IS NOT DISTINCT FROM r.age_units
        WHERE a.age IS NOT NULL"""),
        columns=["report_id", "age", "sex"],
    )
    for r in sr.approx_age_quantiles(spark, sf01).collect():
        vals = ages[ages.sex.isna()] if r["sex"] is None else ages[ages.sex == r["sex"]]
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _within_rank(list(vals.age), p, r[name]), (r["sex"], name)


def test_event_lag_quantiles_within_rank_error(spark, sf01):
    lags = pd.DataFrame(
        duck_rows(sf01, """
        SELECT year(fda_first_received_report_date), fda_first_received_report_date - event_date
        FROM (SELECT DISTINCT report_id, fda_first_received_report_date, event_date FROM report_products
              WHERE event_date IS NOT NULL)"""),
        columns=["year", "lag"],
    )
    for r in sr.approx_event_lag_quantiles(spark, sf01).collect():
        vals = list(lags[lags.year == r["year"]].lag)
        assert r["n_reports"] == len(vals)
        assert _within_rank(vals, 0.5, r["p50"]) and _within_rank(vals, 0.9, r["p90"])
