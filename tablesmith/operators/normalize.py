"""Split a flat table into a normalized model.

A few generic operators do the work: :func:`extract_lookup` moves a
functional dependency into its own table, :func:`extract_dimension` makes
one row per distinct attribute combination with a dense id, and
:func:`extract_values` with :func:`link_values` turn a separated list column
into a value dictionary and a bridge table.  :class:`CaersModel` applies them to the
adverse-event staging table to build the eight-table model.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ages import age_in_years
from ..functions.text import split_list
from ..schemas import LIST_SEPARATOR, OUTCOMES_COLUMN, STAGING_COLUMNS, TERMS_COLUMN
from ..workspace import materialize, run_dir
from .joins import broadcast_if_small, size_estimate
from .keys import assign_ids, extend_ids


class DependencyError(ValueError):
    """A functional dependency the model relies on does not hold."""


def extract_lookup(df: DataFrame, key: list[str], attrs: list[str]) -> DataFrame:
    """One row per distinct ``key`` with its ``attrs``.  Fails, naming a table
    of all offending keys, if a key has two different ``attrs`` values
    (NULL counted as a value); it never picks one."""
    pairs = df.select(*key, *attrs).distinct()
    bad = pairs.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if not bad.isEmpty():
        path = run_dir(df.sparkSession, "contradictory-keys")
        bad.select(*key).write.parquet(path)
        first = ", ".join(str(tuple(r)) for r in bad.select(*key).orderBy(*key).limit(20).collect())
        raise DependencyError(f"{key} does not determine {attrs}; all offending keys are in {path}, the first are {first}")
    return pairs


def extract_dimension(df: DataFrame, cols: list[str], id_name: str, order_by: list[Column | str] | None = None) -> DataFrame:
    """One row per distinct combination of ``cols`` (NULL a value) with a
    dense id from 1 in the order of ``order_by`` (default ``cols``, NULLs last)."""
    numbered = assign_ids(df.select(*cols).distinct(), order_by or cols, id_name)
    dim = numbered.select(id_name, *cols)
    dim.size_bytes = numbered.size_bytes
    return dim


def _key_code(keys: list[str], seed: int) -> Column:
    """A whole number for the values of ``keys``, in which null is a value."""
    return F.xxhash64(*(c for k in keys for c in (F.col(k).isNull(), F.col(k))), F.lit(seed))


def attach_ids(facts: DataFrame, dim: DataFrame, keys: list[str], id_name: str) -> DataFrame:
    """Add the dimension id to each fact row by its natural key, matching
    NULL to NULL so no row is lost.  ``dim`` must hold the key of every fact
    and be materialized.  Keys meet as whole numbers that differ between all
    keys of ``dim``, so their texts aren't moved; the dimension is broadcast
    only if these numbers are measured small."""
    seed = 0
    while True:
        codes = dim.select(id_name, _key_code(keys, seed).alias("__code"))
        n_rows, n_codes = codes.agg(F.count(F.lit(1)), F.count_distinct("__code")).first()
        if n_rows == n_codes or n_codes == dim.select(*keys).distinct().count():
            break
        seed += 1
    lookup = broadcast_if_small(codes, known_bytes=size_estimate(n_rows, 0, 16))
    return facts.withColumn("__code", _key_code(keys, seed)).join(lookup, "__code").drop("__code")


def extract_values(df: DataFrame, list_col: str, value_name: str, value_id: str, sep: str = LIST_SEPARATOR) -> DataFrame:
    """The distinct elements of a list column, numbered in binary order.
    Equal lists are split once."""
    elements = df.select(list_col).distinct().select(F.explode(split_list(list_col, sep)).alias(value_name))
    numbered = assign_ids(elements.distinct(), [value_name], value_id)
    values = numbered.select(value_id, value_name)
    values.size_bytes = numbered.size_bytes
    return values


def link_values(df: DataFrame, id_col: str, list_col: str, values: DataFrame, value_name: str, value_id: str, sep: str = LIST_SEPARATOR) -> DataFrame:
    """The distinct pairs of ``id_col`` and the ids of its list's elements."""
    exploded = df.select(id_col, F.explode(F.array_distinct(split_list(list_col, sep))).alias(value_name))
    lookup = broadcast_if_small(values, known_bytes=getattr(values, "size_bytes", None))
    return exploded.join(lookup, value_name).select(id_col, value_id)


# Order of case ids: the candidate key, then the other staging columns.
CASE_ORDER = ["report_id", "product_type", "product", "product_code"] + [
    c for c in STAGING_COLUMNS if c not in ("report_id", "product_type", "product", "product_code")
]


class CaersModel:
    """The eight-table model built from adverse-event staging rows.

    Tables are computed on first use and shared, so a job that needs
    several of them reads the staging rows and computes the distinct rows
    only once."""

    def __init__(self, staging_rows: DataFrame):
        self.staging = staging_rows

    @cached_property
    def numbered_rows(self) -> DataFrame:
        """Every distinct staging row with its case id (materialized)."""
        return assign_ids(self.staging.select(*STAGING_COLUMNS), CASE_ORDER, "id", distinct=True)

    @cached_property
    def distinct_rows(self) -> DataFrame:
        return self.numbered_rows.select(*STAGING_COLUMNS)

    @cached_property
    def product_description(self) -> DataFrame:
        return extract_lookup(self.staging, ["product_code"], ["description"])

    @cached_property
    def product(self) -> DataFrame:
        return extract_dimension(self.staging, ["product_code", "product_type", "product"], "product_id")

    @cached_property
    def patient_info(self) -> DataFrame:
        aged = self.staging.select(age_in_years().alias("age"), "sex")
        return extract_dimension(aged, ["age", "sex"], "patient_id")

    @cached_property
    def cases(self) -> DataFrame:
        """One row per distinct staging row, with its product and patient id
        (materialized).  Only the columns that these need are joined; the long
        lists stay in the numbered rows, where the bridges read them."""
        kept = ["id", "report_id", "fda_first_received_report_date", "event_date", "product_code", "product_type", "product"]
        numbered = self.numbered_rows.select(*kept, age_in_years().alias("age"), "sex")
        with_patient = attach_ids(numbered, self.patient_info, ["age", "sex"], "patient_id").drop("age", "sex")
        with_product = attach_ids(with_patient, self.product, ["product_code", "product_type", "product"], "product_id")
        return materialize(
            with_product.select("id", "report_id", "patient_id", "product_id", "fda_first_received_report_date", "event_date")
        )

    @cached_property
    def caers_case(self) -> DataFrame:
        return self.cases

    @cached_property
    def terms(self) -> DataFrame:
        return extract_values(self.staging, TERMS_COLUMN, "term", "term_id")

    @cached_property
    def case_terms(self) -> DataFrame:
        return link_values(self.numbered_rows, "id", TERMS_COLUMN, self.terms, "term", "term_id")

    @cached_property
    def outcomes(self) -> DataFrame:
        return extract_values(self.staging, OUTCOMES_COLUMN, "outcome", "outcome_id")

    @cached_property
    def case_outcomes(self) -> DataFrame:
        return link_values(self.numbered_rows, "id", OUTCOMES_COLUMN, self.outcomes, "outcome", "outcome_id")

    def tables(self) -> dict[str, DataFrame]:
        return {
            "product_description": self.product_description,
            "product": self.product,
            "patient_info": self.patient_info,
            "caers_case": self.caers_case,
            "terms": self.terms,
            "case_terms": self.case_terms,
            "outcomes": self.outcomes,
            "case_outcomes": self.case_outcomes,
        }


def _value_lists(links: DataFrame, values: DataFrame, value_name: str, value_id: str, name: str) -> DataFrame:
    """The distinct values linked to each case as a sorted array.  The links of
    a case meet as numbers; their texts are looked up afterwards."""
    met = links.groupBy("id").agg(F.collect_set(value_id).alias("ids"))
    named = met.select("id", F.explode("ids").alias(value_id)).join(broadcast_if_small(values), value_id)
    return named.groupBy("id").agg(F.array_sort(F.collect_set(value_name)).alias(name))


def rejoin_cases(tables: dict[str, DataFrame]) -> DataFrame:
    """Join the eight tables back into one flat row per case, with the
    case's distinct terms and outcomes as sorted arrays (empty when none)."""
    case = tables["caers_case"]
    product = tables["product"]
    descr = tables["product_description"]
    patient = tables["patient_info"]
    term_lists = _value_lists(tables["case_terms"], tables["terms"], "term", "term_id", "terms")
    outcome_lists = _value_lists(tables["case_outcomes"], tables["outcomes"], "outcome", "outcome_id", "outcomes")
    empty = F.array().cast("array<string>")
    return (
        case.join(broadcast_if_small(product), "product_id", "left")
        .join(term_lists, "id", "left")
        .join(outcome_lists, "id", "left")
        .join(broadcast_if_small(descr), "product_code", "left")
        .join(broadcast_if_small(patient), "patient_id", "left")
        .select(
            "id",
            "report_id",
            "fda_first_received_report_date",
            "event_date",
            "product_code",
            "product_type",
            "product",
            "description",
            "age",
            "sex",
            F.coalesce("terms", empty).alias("terms"),
            F.coalesce("outcomes", empty).alias("outcomes"),
        )
    )


def extend_model(model: CaersModel, batch_rows: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Extend a built model with new staging rows, keeping every existing
    id and numbering new rows after the highest one.

    Returns the rows to add per table and the code/description pairs of the
    batch that contradict the lookup (or each other), which are reported
    instead of stored: known codes keep their description, new ones have none.
    Batch rows already in the model's distinct rows add nothing."""
    new_rows = materialize(unseen_rows(batch_rows.select(*STAGING_COLUMNS), model.distinct_rows))

    # lookup: codes first seen in the batch, without a description if the batch gives several
    pairs = new_rows.select("product_code", "description").distinct()
    known_codes = model.product_description.select("product_code")
    fresh = pairs.join(known_codes, "product_code", "left_anti")
    ambiguous = fresh.groupBy("product_code").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    undescribed = ambiguous.select("product_code", F.lit(None).cast("string").alias("description"))
    add_descriptions = fresh.join(ambiguous, "product_code", "left_anti").unionByName(undescribed)
    contradicting = _minus(pairs.join(known_codes, "product_code", "left_semi"), model.product_description,
                           ["product_code", "description"])
    conflicts = contradicting.withColumn("reason", F.lit("differs_from_lookup")).unionByName(
        fresh.join(ambiguous, "product_code", "left_semi").withColumn("reason", F.lit("ambiguous_new_code"))
    )

    product_key = ["product_code", "product_type", "product"]
    products = extend_ids(model.product, new_rows, product_key, "product_id")
    aged = new_rows.withColumn("age", age_in_years())
    patients = extend_ids(model.patient_info, aged, ["age", "sex"], "patient_id")

    start = (model.caers_case.agg(F.max("id")).first()[0] or 0) + 1
    numbered = assign_ids(new_rows, CASE_ORDER, "id", start=start).withColumn("age", age_in_years())
    with_product = attach_ids(numbered, materialize(products.drop("is_new")), product_key, "product_id")
    cases = materialize(attach_ids(with_product, materialize(patients.drop("is_new")), ["age", "sex"], "patient_id"))

    def dictionary(existing: DataFrame, col: str, value: str, value_id: str):
        values = cases.select(F.explode(F.array_distinct(split_list(col))).alias(value))
        extended = materialize(extend_ids(existing, values, [value], value_id))
        lookup = broadcast_if_small(extended.select(value_id, value))
        bridge = (
            cases.select("id", F.explode(F.array_distinct(split_list(col))).alias(value))
            .join(lookup, value)
            .select("id", value_id)
        )
        return extended.where("is_new").drop("is_new"), bridge

    new_terms, new_case_terms = dictionary(model.terms, TERMS_COLUMN, "term", "term_id")
    new_outcomes, new_case_outcomes = dictionary(model.outcomes, OUTCOMES_COLUMN, "outcome", "outcome_id")
    additions = {
        "product_description": add_descriptions,
        "product": products.where("is_new").drop("is_new"),
        "patient_info": patients.where("is_new").drop("is_new"),
        "caers_case": cases.select(
            "id", "report_id", "patient_id", "product_id", "fda_first_received_report_date", "event_date"
        ),
        "terms": new_terms,
        "case_terms": new_case_terms,
        "outcomes": new_outcomes,
        "case_outcomes": new_case_outcomes,
    }
    return additions, conflicts


def _digest(cols: list[str]) -> Column:
    """128 bits of the SHA-256 of a row's values.  Each is preceded by its
    length, and null differs from every text."""
    texts = [F.col(c).cast("string") for c in cols]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.substring(F.unhex(F.sha2(F.concat(*marked), 256)), 1, 16)


def unseen_rows(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The distinct ``rows`` that aren't among ``known``, which has the same
    columns and types (NULL equals NULL).  Of the known rows, which may be
    many, only digests are moved."""
    digest = _digest(known.columns)
    fresh = rows.withColumn("__digest", digest).dropDuplicates(["__digest"])
    return fresh.join(known.select(digest.alias("__digest")), "__digest", "left_anti").drop("__digest")


def _minus(a: DataFrame, b: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``a`` with no row of ``b`` equal on ``cols`` (NULL equals NULL)."""
    renamed = b.select(*[F.col(c).alias(f"__b_{c}") for c in cols])
    cond = None
    for c in cols:
        eq = a[c].eqNullSafe(renamed[f"__b_{c}"])
        cond = eq if cond is None else cond & eq
    return a.join(renamed, cond, "left_anti")
