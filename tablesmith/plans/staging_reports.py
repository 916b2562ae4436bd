"""Reporting and approximate-profiling jobs over the staging table.

Exact jobs come with ``*_SQL`` statements over a table named
``report_products``; the approximate ones are checked in the tests against
exact answers within their allowed error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import report_groups, spelling
from ..operators import staging_analysis as sa
from ..sources.tables import staging


def reports_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and reports per quarter of receipt and product type."""
    return sa.reports_per_quarter(staging(spark, data_dir))


def event_date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose event date is after receipt or before 1901."""
    return sa.event_date_anomalies(staging(spark, data_dir))


def misspelling_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names and symptom terms that are one letter apart."""
    return spelling.misspelling_candidates(staging(spark, data_dir))


def duplicate_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that probably describe one event under several report numbers."""
    return report_groups.duplicate_report_groups(staging(spark, data_dir))


def term_cooccurrence_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 pairs of symptom terms reported together most often."""
    return sa.term_cooccurrence_top(staging(spark, data_dir))


def safety_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose reports name a symptom far more often than others do."""
    return sa.safety_signals(staging(spark, data_dir))


def outcomes_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per product category and outcome."""
    return sa.outcomes_by_category(staging(spark, data_dir))


def age_sex_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per ten-year age band and sex."""
    return sa.age_sex_profile(staging(spark, data_dir))


def top_reported_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products named in the most reports."""
    return sa.top_reported_products(staging(spark, data_dir))


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names that differ only in case or white space."""
    return sa.name_variants(staging(spark, data_dir).select("product"), "product", "folded_name")


def term_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symptom terms written in more than one case or spacing."""
    return sa.term_variants(staging(spark, data_dir))


def approx_column_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values and exact nulls of every staging column."""
    return sa.approx_cardinalities(staging(spark, data_dir))


def approx_distinct_reports_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reports per product code."""
    return sa.approx_distinct_per_group(staging(spark, data_dir), "product_code", "report_id", "reports_est")


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent symptom terms with their row counts."""
    return sa.top_terms(staging(spark, data_dir))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate age quartiles per sex."""
    return sa.age_quantiles(staging(spark, data_dir))


def approx_event_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of event-to-receipt days per year."""
    return sa.event_lag_quantiles(staging(spark, data_dir))


# --------------------------------------------------------------------------
# The same results in SQL over a table named report_products.
# --------------------------------------------------------------------------


def _elements(col: str) -> str:
    return f"unnest(string_split(NULLIF({col}, ''), ', '))"


def _fold(x: str) -> str:
    return f"lower(regexp_replace(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"


REPORTS_PER_QUARTER_SQL = """
SELECT CAST(year(fda_first_received_report_date) AS VARCHAR) || '-Q'
       || CAST(quarter(fda_first_received_report_date) AS VARCHAR) AS quarter,
       product_type, count(*) AS n_rows, count(DISTINCT report_id) AS n_reports
FROM report_products GROUP BY 1, 2
"""

EVENT_DATE_ANOMALIES_SQL = """
SELECT DISTINCT report_id, fda_first_received_report_date, event_date,
       CASE WHEN event_date > fda_first_received_report_date THEN 'after_received' ELSE 'before_1901' END AS reason
FROM report_products
WHERE event_date IS NOT NULL
  AND (event_date > fda_first_received_report_date OR event_date < DATE '1901-01-01')
"""

TERM_COOCCURRENCE_TOP_SQL = f"""
WITH rt AS (SELECT DISTINCT report_id, t AS term FROM
            (SELECT report_id, {_elements('case_meddra_preferred_terms')} AS t FROM report_products) WHERE t <> '')
SELECT a.term AS term_a, b.term AS term_b, count(*) AS n_reports
FROM rt AS a JOIN rt AS b ON a.report_id = b.report_id AND a.term < b.term
GROUP BY 1, 2 ORDER BY n_reports DESC, term_a, term_b LIMIT 100
"""

SAFETY_SIGNALS_SQL = f"""
WITH named AS (SELECT DISTINCT report_id, t AS term FROM
               (SELECT report_id, {_elements('case_meddra_preferred_terms')} AS t FROM report_products)
               WHERE t <> '' AND report_id IS NOT NULL),
exposed AS (SELECT DISTINCT report_id, product FROM report_products
            WHERE product_type = 'SUSPECT' AND product IS NOT NULL AND report_id IS NOT NULL),
p AS (SELECT product, count(*) AS n_product FROM exposed GROUP BY product),
t AS (SELECT term, count(*) AS n_term FROM named GROUP BY term),
a AS (SELECT count(DISTINCT report_id) AS n_all FROM report_products),
b AS (SELECT product, term, count(*) AS n_reports FROM exposed JOIN named USING (report_id) GROUP BY ALL)
SELECT product, term, n_reports, n_product, n_term,
       CASE WHEN n_term > n_reports THEN (n_reports / n_product) / ((n_term - n_reports) / (n_all - n_product)) END AS ratio
FROM b JOIN p USING (product) JOIN t USING (term) CROSS JOIN a
WHERE n_reports >= 3 AND n_reports * (n_all - n_product) >= 2 * (n_term - n_reports) * n_product
"""

OUTCOMES_BY_CATEGORY_SQL = f"""
SELECT description, outcome, count(DISTINCT report_id) AS n_reports
FROM (SELECT description, report_id, {_elements('case_outcome')} AS outcome FROM report_products)
WHERE outcome <> '' GROUP BY 1, 2
"""

AGE_SEX_PROFILE_SQL = """
WITH a AS (
  SELECT report_id, sex, CAST(CASE lower(age_units)
      WHEN 'year(s)' THEN floor(CAST(patient_age * 100 AS BIGINT) / 100)
      WHEN 'decade(s)' THEN floor(CAST(patient_age * 100 AS BIGINT) / 10)
      WHEN 'month(s)' THEN floor(CAST(patient_age * 100 AS BIGINT) / 1200)
      WHEN 'week(s)' THEN floor(7 * CAST(patient_age * 100 AS BIGINT) / 36525)
      WHEN 'day(s)' THEN floor(CAST(patient_age * 100 AS BIGINT) / 36525) END AS INTEGER) AS age
  FROM report_products
)
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, sex, count(DISTINCT report_id) AS n_reports
FROM a GROUP BY 1, 2
"""

TOP_REPORTED_PRODUCTS_SQL = """
SELECT product, count(DISTINCT report_id) AS n_reports, count(*) AS n_rows
FROM report_products GROUP BY product ORDER BY n_reports DESC, product LIMIT 20
"""

PRODUCT_NAME_VARIANTS_SQL = f"""
SELECT {_fold('product')} AS folded_name, count(DISTINCT product) AS n_spellings, count(*) AS n_rows,
       list_sort(list_distinct(list(product))) AS spellings
FROM report_products GROUP BY 1 HAVING count(DISTINCT product) >= 2
"""

TERM_VARIANTS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, case_meddra_preferred_terms AS t FROM report_products),
e AS (SELECT rid, x AS term FROM (SELECT rid, {_elements('t')} AS x FROM r) WHERE x <> ''),
f AS (SELECT rid, term, {_fold('term')} AS folded_term FROM e)
SELECT folded_term, count(DISTINCT term) AS n_spellings, count(DISTINCT rid) AS n_rows,
       list_sort(list_distinct(list(term))) AS spellings
FROM f GROUP BY folded_term HAVING count(DISTINCT term) >= 2
"""

APPROX_TOP_TERMS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, case_meddra_preferred_terms AS t FROM report_products),
e AS (SELECT DISTINCT rid, x AS term FROM (SELECT rid, {_elements('t')} AS x FROM r) WHERE x <> '')
SELECT term, CAST(count(*) AS DOUBLE) AS rows_est FROM e GROUP BY term
ORDER BY rows_est DESC, term LIMIT 20
"""
