"""Analytical operators over adverse-event staging rows.

Every count of reports is a count of distinct report ids, computed by
aggregating to distinct (group, report) pairs first, so a report or a
placeholder value that spans many rows is collapsed map-side before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ages import age_in_years
from ..functions.dates import quarter_label
from ..functions.text import fold_text, split_list
from ..schemas import OUTCOMES_COLUMN, TERMS_COLUMN
from ..workspace import materialize
from .joins import broadcast_if_small


def reports_per_quarter(rows: DataFrame) -> DataFrame:
    """Rows and distinct reports per quarter of receipt and product type."""
    q = rows.select(quarter_label("fda_first_received_report_date").alias("quarter"), "product_type", "report_id")
    return q.groupBy("quarter", "product_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("report_id").alias("n_reports")
    )


def event_date_anomalies(rows: DataFrame, oldest: str = "1901-01-01") -> DataFrame:
    """Distinct (report, received, event) whose event date is after receipt
    ('after_received') or before ``oldest`` ('before_1901')."""
    cols = ["report_id", "fda_first_received_report_date", "event_date"]
    reason = F.when(F.col("event_date") > F.col("fda_first_received_report_date"), F.lit("after_received")).when(
        F.col("event_date") < F.lit(oldest).cast("date"), F.lit("before_1901")
    )
    return (
        rows.select(*cols)
        .where(F.col("event_date").isNotNull())
        .distinct()
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
    )


def report_elements(rows: DataFrame, col: str, name: str) -> DataFrame:
    """Distinct (report_id, element) of the non-empty list elements."""
    return (
        rows.select("report_id", F.explode(split_list(col)).alias(name))
        .where(F.col(name) != "")
        .distinct()
    )


def _pair_counts(report_terms: DataFrame, terms: DataFrame | None) -> DataFrame:
    """Reports per unordered pair of terms, optionally restricted to ``terms``."""
    rt = report_terms if terms is None else report_terms.join(terms, "term", "left_semi")
    a = rt.select("report_id", F.col("term").alias("term_a"))
    b = rt.select("report_id", F.col("term").alias("term_b"))
    return (
        a.join(b, "report_id")
        .where(F.col("term_a") < F.col("term_b"))
        .groupBy("term_a", "term_b")
        .agg(F.count(F.lit(1)).alias("n_reports"))
    )


def term_cooccurrence_top(rows: DataFrame, k: int = 100, seed_terms: int = 200) -> DataFrame:
    """The ``k`` pairs of terms named together in the most reports, ties
    broken by term_a then term_b.

    Exact, with pruning: a pair is in at most as many reports as either of
    its terms.  Counting the pairs among the ``seed_terms`` most frequent
    terms gives a real ``k``-th count ``t``; every pair of the true top
    ``k`` then has both terms in at least ``t`` reports, so only those
    terms are paired within each report."""
    report_terms = report_elements(rows, TERMS_COLUMN, "term")
    freq = report_terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    seed = freq.orderBy(F.desc("n"), "term").limit(seed_terms).select("term")
    seed_counts = _pair_counts(report_terms, F.broadcast(seed))
    kth = seed_counts.orderBy(F.desc("n_reports")).limit(k).agg(F.min("n_reports"), F.count(F.lit(1))).first()
    threshold = kth[0] if kth[1] == k else 1
    frequent = freq.where(F.col("n") >= threshold).select("term")
    counts = _pair_counts(report_terms, broadcast_if_small(frequent))
    return counts.orderBy(F.desc("n_reports"), "term_a", "term_b").limit(k)


def safety_signals(rows: DataFrame, min_reports: int = 3, min_ratio: int = 2) -> DataFrame:
    """Suspect products whose reports name a term at least ``min_ratio`` times
    as often as other reports do, in ``min_reports`` reports or more.

    ratio is null where no other report has the term.  Products and terms with
    too few reports are dropped before they are paired; the limit on the ratio
    is tested in whole numbers, so the exact limit counts."""
    rows = rows.where(F.col("report_id").isNotNull())
    n_all = rows.agg(F.count_distinct("report_id")).first()[0]
    suspect = rows.where((F.col("product_type") == "SUSPECT") & F.col("product").isNotNull())
    exposed = materialize(suspect.select("report_id", "product").distinct())
    named = materialize(report_elements(rows, TERMS_COLUMN, "term"))

    def frequent(reports: DataFrame, col: str, n: str) -> DataFrame:
        counted = reports.groupBy(col).agg(F.count(F.lit(1)).alias(n)).where(F.col(n) >= min_reports)
        return broadcast_if_small(materialize(counted))

    products, terms = frequent(exposed, "product", "n_product"), frequent(named, "term", "n_term")
    pairs = exposed.join(products, "product", "left_semi").join(named.join(terms, "term", "left_semi"), "report_id")
    both = pairs.groupBy("product", "term").agg(F.count(F.lit(1)).alias("n_reports")).where(F.col("n_reports") >= min_reports)
    counts = both.join(products, "product").join(terms, "term")
    others, others_with = F.lit(n_all) - F.col("n_product"), F.col("n_term") - F.col("n_reports")
    whole = lambda c: c.cast("decimal(18,0)")
    is_signal = whole(F.col("n_reports")) * whole(others) >= min_ratio * whole(others_with) * whole(F.col("n_product"))
    ratio = F.when(others_with > 0, (F.col("n_reports") / F.col("n_product")) / (others_with / others))
    return counts.where(is_signal).select("product", "term", "n_reports", "n_product", "n_term", ratio.alias("ratio"))


def outcomes_by_category(rows: DataFrame) -> DataFrame:
    """Distinct reports per (description, outcome)."""
    return (
        rows.select("description", "report_id", F.explode(split_list(OUTCOMES_COLUMN)).alias("outcome"))
        .where(F.col("outcome") != "")
        .groupBy("description", "outcome")
        .agg(F.count_distinct("report_id").alias("n_reports"))
    )


def age_sex_profile(rows: DataFrame) -> DataFrame:
    """Distinct reports per ten-year age band (null for no age) and sex."""
    age = age_in_years()
    band = (F.floor(age / 10) * 10).cast("int")
    return (
        rows.select(band.alias("age_band"), "sex", "report_id")
        .groupBy("age_band", "sex")
        .agg(F.count_distinct("report_id").alias("n_reports"))
    )


def top_reported_products(rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products named in the most reports, with their row counts."""
    per_report = rows.groupBy("product", "report_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_report.groupBy("product")
        .agg(F.count(F.lit(1)).alias("n_reports"), F.sum("n").alias("n_rows"))
        .orderBy(F.desc("n_reports"), "product")
        .limit(k)
    )


def name_variants(values: DataFrame, col: str, folded_name: str) -> DataFrame:
    """Folded forms held by two or more distinct raw values: n_spellings,
    n_rows and the sorted spellings.  Raw values are counted first, so the
    spelling lists hold distinct values only."""
    per_value = values.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_value.groupBy(fold_text(col).alias(folded_name))
        .agg(
            F.count(F.lit(1)).alias("n_spellings"),
            F.sum("n").alias("n_rows"),
            F.array_sort(F.collect_list(col)).alias("spellings"),
        )
        .where(F.col("n_spellings") >= 2)
    )


def term_variants(rows: DataFrame) -> DataFrame:
    """Symptom terms written in more than one case or spacing.  n_rows
    counts the rows whose list holds any spelling of the folded term."""
    elements = F.filter(split_list(TERMS_COLUMN), lambda x: x != "")
    spellings = name_variants(
        rows.select(F.explode(elements).alias("term")).distinct(), "term", "folded_term"
    ).select("folded_term", "n_spellings", "spellings")
    folded_per_row = rows.select(F.explode(F.array_distinct(F.transform(elements, fold_text))).alias("folded_term"))
    row_counts = folded_per_row.groupBy("folded_term").agg(F.count(F.lit(1)).alias("n_rows"))
    return spellings.join(row_counts, "folded_term").select("folded_term", "n_spellings", "n_rows", "spellings")


# --------------------------------------------------------------------------
# Approximate profiling
# --------------------------------------------------------------------------


def approx_cardinalities(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values (HyperLogLog++) and exact null
    counts of every column, in one scan.  ``rsd`` 0.02 selects 4,096
    registers per column (standard error about 1.6 %), so a 5 % bound holds
    at about three standard errors while the sketches stay small."""
    cols = rows.columns
    aggs = []
    for c in cols:
        aggs += [F.approx_count_distinct(c, rsd).alias(f"d_{c}"), F.count_if(F.col(c).isNull()).alias(f"n_{c}")]
    wide = rows.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"d_{c}").cast("double").alias("distinct_est"), F.col(f"n_{c}").alias("n_nulls"))
            for c in cols
        ]
    )
    return wide.select(F.explode(pairs).alias("p")).select("p.*")


def approx_distinct_per_group(rows: DataFrame, group: str, col: str, name: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``col`` values per ``group`` value."""
    return rows.groupBy(group).agg(F.approx_count_distinct(col, rsd).cast("double").alias(name))


def top_terms(rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty terms by the number of rows whose
    list holds them.  Counts are exact (a plain aggregation is cheap), so
    they meet any allowed error."""
    elements = F.array_distinct(F.filter(split_list(TERMS_COLUMN), lambda x: x != ""))
    return (
        rows.select(F.explode(elements).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).cast("double").alias("rows_est"))
        .orderBy(F.desc("rows_est"), "term")
        .limit(k)
    )


def age_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of age in years per sex, over distinct
    (report, age, sex) with an age.  Rank error is at most 1/accuracy."""
    values = rows.select("report_id", age_in_years().alias("age"), "sex").where(F.col("age").isNotNull()).distinct()
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return values.groupBy("sex").agg(q.alias("q")).select(
        "sex", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def event_lag_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days from event to
    receipt per year received, with the exact number of values."""
    values = (
        rows.select("report_id", "fda_first_received_report_date", "event_date")
        .where(F.col("event_date").isNotNull())
        .distinct()
        .select(
            F.year("fda_first_received_report_date").alias("year"),
            F.datediff("fda_first_received_report_date", "event_date").alias("lag"),
        )
    )
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return values.groupBy("year").agg(q.alias("q"), F.count(F.lit(1)).alias("n_reports")).select(
        "year", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), "n_reports"
    )
