"""Normalization jobs: build the eight-table adverse-event model from the
staging rows, validate it, write it, and check it reproduces the input.

The model, in parent -> child order::

    product_description -< product -< caers_case >- patient_info
                                     caers_case -< case_terms    >- terms
                                     caers_case -< case_outcomes >- outcomes

Every table is built from the distinct staging rows.  Ids are dense and
repeatable: each table is numbered in the order of its natural columns.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ages import age_in_years as age_expr
from ..operators import constraints as cons
from ..operators.keys import assign_ids
from ..operators.deliveries import accepted, parse_lines
from ..operators.normalize import CaersModel, extend_model, rejoin_cases
from ..operators.profile import max_lengths
from ..schemas import MODEL_WIDTHS, OUTCOMES_COLUMN, TERMS_COLUMN, normalized_model
from ..functions.text import split_list
from ..sources.sinks import batch_violations, write_table
from ..sources.tables import delivery_lines, staging
from ..workspace import materialize, run_dir


def _model(spark: SparkSession, data_dir: str) -> CaersModel:
    return CaersModel(staging(spark, data_dir))


def age_in_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct staged age and unit with the age in whole years."""
    pairs = staging(spark, data_dir).select("patient_age", "age_units").distinct()
    return pairs.withColumn("age", age_expr())


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dense key from 1 for every distinct report id, in binary order."""
    ids = staging(spark, data_dir).select("report_id").distinct()
    return assign_ids(ids, ["report_id"], "report_key").select("report_id", "report_key")


def norm_product_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code -> description lookup; fails if a code has two descriptions."""
    return _model(spark, data_dir).product_description


def norm_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: distinct (code, type, name) with a dense id."""
    return _model(spark, data_dir).product


def norm_patient_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient dimension: distinct (age in years, sex) with a dense id."""
    return _model(spark, data_dir).patient_info


def norm_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Central case table: one row per distinct staging row."""
    return _model(spark, data_dir).caers_case


def norm_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary of symptom terms."""
    return _model(spark, data_dir).terms


def norm_case_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge from the cases of the case table to their terms."""
    model = _model(spark, data_dir)
    return model.case_terms.join(model.caers_case.select("id"), "id", "left_semi")


def norm_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary of outcomes."""
    return _model(spark, data_dir).outcomes


def norm_case_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge from the cases of the case table to their outcomes."""
    model = _model(spark, data_dir)
    return model.case_outcomes.join(model.caers_case.select("id"), "id", "left_semi")


def measured_widths(staging_rows: DataFrame) -> dict[str, int]:
    """Longest value of each sized staging column, to declare as its width."""
    rows = max_lengths(staging_rows, list(MODEL_WIDTHS)).collect()
    return {r["column_name"]: r["max_length"] or 1 for r in rows}


class ValidationError(ValueError):
    """The built model breaks a declared constraint; nothing was written."""


def validate(model: CaersModel, widths: dict[str, int]) -> DataFrame:
    """Violating-row counts of every key, NOT NULL, foreign key and width
    constraint of the built tables (one job)."""
    return cons.constraint_report(normalized_model(widths), model.tables(), widths=True, trim_trailing=True)


def normalize_caers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the eight tables, validate them, and write them parents first.

    Widths are declared as the measured maxima.  Every check runs before
    any write; if one fails nothing is written.  A rerun into the same
    folder replaces the tables with identical ids.  Returns one row per
    written table with its row count."""
    out_dir = out_dir or run_dir(spark, "normalize_caers")
    counts = normalize_caers_into(_model(spark, data_dir), out_dir)
    return spark.createDataFrame(list(counts.items()), "table_name string, n_rows bigint")


def normalized_model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violating rows of every primary key, NOT NULL column and foreign key
    of the model built from staging (all zero for a correct build)."""
    model = _model(spark, data_dir)
    widths = measured_widths(model.staging)
    return cons.constraint_report(normalized_model(widths), model.tables(), widths=False)


def denormalized_case_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per case with its product, category, patient, terms and outcomes."""
    return rejoin_cases(_model(spark, data_dir).tables())


def _term_set(col: str):
    return F.coalesce(
        F.array_sort(F.array_distinct(split_list(col))), F.array().cast("array<string>")
    )


COMPARED = [
    "report_id",
    "fda_first_received_report_date",
    "event_date",
    "product_type",
    "product",
    "product_code",
    "description",
    "sex",
    "age",
    "terms",
    "outcomes",
]


def roundtrip_differences(model: CaersModel) -> DataFrame:
    """Distinct staging rows the model does not reproduce ('missing') and
    rejoined cases that match no distinct staging row ('extra').

    A row is first compared with the case of its own id.  Only rows and cases
    that differ there are compared with all others."""
    values = {c: F.col(c) for c in COMPARED} | {"age": age_expr(), "terms": _term_set(TERMS_COLUMN), "outcomes": _term_set(OUTCOMES_COLUMN)}
    actual = rejoin_cases(model.tables()).select("id", *COMPARED)
    case = actual.select("id", F.struct(*COMPARED).alias("case"))
    pairs = model.numbered_rows.withColumn("is_row", F.lit(True)).join(case, "id", "full")
    row = F.when(F.col("is_row"), F.struct(*[values[c].alias(c) for c in COMPARED]))
    differing = materialize(pairs.select(row.alias("row"), "case").where(~F.col("row").eqNullSafe(F.col("case"))))
    out = ["side", "report_id", "product", "product_code"]

    def unmatched(side: str, column: str, others: DataFrame) -> DataFrame:
        rows = differing.where(F.col(column).isNotNull()).select(f"{column}.*")
        renamed = others.select(*[F.col(c).alias(f"__b_{c}") for c in COMPARED])
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__b_{c}")) for c in COMPARED])
        return rows.join(renamed, same, "left_anti").withColumn("side", F.lit(side)).select(*out)

    if differing.isEmpty():
        return differing.select(F.lit("missing").alias("side"), *[f"row.{c}" for c in out[1:]])
    expected = model.numbered_rows.select(*[values[c].alias(c) for c in COMPARED])
    return unmatched("missing", "row", actual).unionByName(unmatched("extra", "case", expected))


def normalization_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staging row the model fails to reproduce, and every extra one."""
    return roundtrip_differences(_model(spark, data_dir))


# --------------------------------------------------------------------------
# The same results in SQL over a table named report_products.
# --------------------------------------------------------------------------


def age_sql(age: str = "patient_age", unit: str = "age_units", stored_as: str = "INTEGER") -> str:
    h = f"CAST({age} * 100 AS BIGINT)"

    def fdiv(x: str, d: int) -> str:
        return f"(({x}) - ((({x}) % {d}) + {d}) % {d}) // {d}"

    return (
        f"CAST(CASE lower({unit}) WHEN 'year(s)' THEN {fdiv(h, 100)} WHEN 'decade(s)' THEN {fdiv(h, 10)} "
        f"WHEN 'month(s)' THEN {fdiv(h, 1200)} WHEN 'week(s)' THEN {fdiv('7 * ' + h, 36525)} "
        f"WHEN 'day(s)' THEN {fdiv(h, 36525)} END AS {stored_as})"
    )


def _split_sql(col: str) -> str:
    return f"string_split(NULLIF({col}, ''), ', ')"


_CASE_ORDER_SQL = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in ["report_id", "product_type", "product", "product_code", "fda_first_received_report_date", "event_date",
              "description", "patient_age", "age_units", "sex", TERMS_COLUMN, OUTCOMES_COLUMN]
)

AGE_IN_YEARS_SQL = f"""
SELECT patient_age, age_units, {age_sql()} AS age
FROM (SELECT DISTINCT patient_age, age_units FROM report_products)
"""

SURROGATE_KEYS_SQL = """
SELECT report_id, row_number() OVER (ORDER BY report_id) AS report_key
FROM (SELECT DISTINCT report_id FROM report_products)
"""

NORM_PRODUCT_DESCRIPTION_SQL = "SELECT DISTINCT product_code, description FROM report_products"

NORM_PRODUCT_SQL = """
SELECT row_number() OVER (ORDER BY product_code ASC NULLS LAST, product_type ASC NULLS LAST,
                          product ASC NULLS LAST) AS product_id, product_code, product_type, product
FROM (SELECT DISTINCT product_code, product_type, product FROM report_products)
"""

NORM_PATIENT_INFO_SQL = f"""
SELECT row_number() OVER (ORDER BY age ASC NULLS LAST, sex ASC NULLS LAST) AS patient_id, age, sex
FROM (SELECT DISTINCT {age_sql()} AS age, sex FROM report_products)
"""

_CASES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM report_products),
c AS (SELECT row_number() OVER (ORDER BY {_CASE_ORDER_SQL}) AS id, {age_sql()} AS age, d.* FROM d),
p AS ({NORM_PRODUCT_SQL}),
pi AS ({NORM_PATIENT_INFO_SQL})
"""

NORM_CASE_SQL = _CASES_SQL + """
SELECT c.id, c.report_id, pi.patient_id, p.product_id, c.fda_first_received_report_date, c.event_date
FROM c
JOIN p ON p.product_code IS NOT DISTINCT FROM c.product_code AND p.product_type IS NOT DISTINCT FROM c.product_type
      AND p.product IS NOT DISTINCT FROM c.product
JOIN pi ON pi.age IS NOT DISTINCT FROM c.age AND pi.sex IS NOT DISTINCT FROM c.sex
"""


def _dictionary_sql(col: str, value: str, value_id: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY {value}) AS {value_id}, {value}
FROM (SELECT DISTINCT unnest({_split_sql(col)}) AS {value} FROM report_products)
"""


NORM_TERMS_SQL = _dictionary_sql(TERMS_COLUMN, "term", "term_id")
NORM_OUTCOMES_SQL = _dictionary_sql(OUTCOMES_COLUMN, "outcome", "outcome_id")


def _bridge_sql(col: str, value: str, value_id: str) -> str:
    return _CASES_SQL + f""", v AS ({_dictionary_sql(col, value, value_id)})
SELECT DISTINCT c.id, v.{value_id}
FROM (SELECT id, unnest({_split_sql(col)}) AS {value} FROM c) AS c JOIN v ON v.{value} = c.{value}
"""


NORM_CASE_TERMS_SQL = _bridge_sql(TERMS_COLUMN, "term", "term_id")
NORM_CASE_OUTCOMES_SQL = _bridge_sql(OUTCOMES_COLUMN, "outcome", "outcome_id")

DENORMALIZED_CASE_VIEW_SQL = _CASES_SQL + f"""
SELECT id, report_id, fda_first_received_report_date, event_date, product_code, product_type, product,
       description, age, sex,
       coalesce(list_sort(list_distinct({_split_sql(TERMS_COLUMN)})), []::VARCHAR[]) AS terms,
       coalesce(list_sort(list_distinct({_split_sql(OUTCOMES_COLUMN)})), []::VARCHAR[]) AS outcomes
FROM c
"""

NORMALIZE_CAERS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM report_products)
SELECT 'product_description' AS table_name, count(*) AS n_rows
  FROM (SELECT DISTINCT product_code, description FROM d)
UNION ALL SELECT 'product', count(*) FROM (SELECT DISTINCT product_code, product_type, product FROM d)
UNION ALL SELECT 'patient_info', count(*) FROM (SELECT DISTINCT {age_sql()}, sex FROM d)
UNION ALL SELECT 'caers_case', count(*) FROM d
UNION ALL SELECT 'terms', count(*) FROM (SELECT DISTINCT unnest({_split_sql(TERMS_COLUMN)}) FROM d)
UNION ALL SELECT 'case_terms', count(*) FROM
  (SELECT DISTINCT d, unnest({_split_sql(TERMS_COLUMN)}) FROM d)
UNION ALL SELECT 'outcomes', count(*) FROM (SELECT DISTINCT unnest({_split_sql(OUTCOMES_COLUMN)}) FROM d)
UNION ALL SELECT 'case_outcomes', count(*) FROM
  (SELECT DISTINCT d, unnest({_split_sql(OUTCOMES_COLUMN)}) FROM d)
"""


def addition_faults(stored: dict[str, DataFrame], additions: dict[str, DataFrame]) -> DataFrame:
    """table_name and reason of every constraint that new rows break.  Of the
    stored tables only the key columns are read.  Widths were measured on
    earlier rows and don't bind new ones."""
    found = []
    for name, added in additions.items():
        spec = normalized_model()[name]
        parents = {fk.parent: stored[fk.parent].unionByName(additions[fk.parent]) for fk in spec.foreign_keys}
        broken = batch_violations(stored[name], added, spec.with_widths(dict.fromkeys(spec.widths)), parents)
        found.append(broken.select(F.lit(name).alias("table_name"), "reason"))
    return reduce(DataFrame.union, found).distinct()


def normalized_incremental_update(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extend the eight tables built from staging with the delivered lines
    that parse, keeping every existing id and numbering new rows after
    them.

    The existing model is written first (as ``normalize_caers`` does).  The
    new rows of every table are checked by themselves and against the keys of
    the existing ones, and then appended, parents first.  Delivered code/description pairs
    that contradict the lookup are written to ``out_dir/_conflicts`` rather
    than stored.  Returns, per table, the existing, new and total row
    counts."""
    out_dir = out_dir or run_dir(spark, "normalized_incremental_update")
    model = _model(spark, data_dir)
    existing = normalize_caers_into(model, out_dir)
    batch = accepted(parse_lines(delivery_lines(spark, data_dir)))
    additions, conflicts = extend_model(model, batch)
    write_table(conflicts, os.path.join(out_dir, "_conflicts"))
    additions = {name: materialize(added) for name, added in additions.items()}
    failures = addition_faults({name: spark.read.parquet(os.path.join(out_dir, name)) for name in additions}, additions).collect()
    if failures:
        shown = "; ".join(f"{r['table_name']} {r['reason']}" for r in failures)
        raise ValidationError(f"extended model breaks its constraints, nothing appended: {shown}")
    counts = []
    for name in normalized_model().parents_first():
        added = additions[name]
        added.write.mode("append").parquet(os.path.join(out_dir, name))
        total = spark.read.parquet(os.path.join(out_dir, name)).count()
        counts.append((name, existing[name], total - existing[name], total))
    return spark.createDataFrame(counts, "table_name string, n_existing bigint, n_new bigint, n_rows bigint")


def normalize_caers_into(model: CaersModel, out_dir: str) -> dict[str, int]:
    """Validate and write the model's tables under ``out_dir``; row counts per table."""
    widths = measured_widths(model.staging)
    failures = validate(model, widths).where(F.col("n_violating_rows") > 0).collect()
    if failures:
        shown = "; ".join(f"{r['table_name']}.{r['columns']} {r['constraint_type']}: {r['n_violating_rows']}" for r in failures)
        raise ValidationError(f"normalized model breaks its constraints, nothing written: {shown}")
    tables = model.tables()
    return {
        name: write_table(tables[name], os.path.join(out_dir, name)).count()
        for name in normalized_model(widths).parents_first()
    }
