"""Profiling jobs over the adverse-event staging table.

The study asks, in order: is ``report_id`` a key (no), are there repeated
rows (yes), which columns identify the distinct rows, which dependencies
hold between columns, what values the multi-valued columns hold, and how
wide each text column is.  Each job reads ``report_products`` from
``data_dir``; the ``*_SQL`` constants state the same results in SQL over a
table of that name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dependencies, profile
from ..schemas import OUTCOMES_COLUMN, STAGING_COLUMNS, TERMS_COLUMN
from ..sources.tables import staging
from ..workspace import run_dir

# The view that holds the distinct staging rows once published.
DISTINCT_VIEW = "staging_distinct"

# The candidate key of the staging rows, then the other columns in table order.
KEY4 = ["report_id", "product_type", "product", "product_code"]
KEY_SEARCH_ORDER = KEY4 + [c for c in STAGING_COLUMNS if c not in KEY4]

# The text columns whose widths size the normalized model.
SIZED_COLUMNS = ["report_id", "product_type", "product", "product_code", "description", "age_units", "sex"]


def key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most repeated report ids with their row counts."""
    return profile.duplicates(staging(spark, data_dir), ["report_id"], 5, "report_id_count")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows repeated in all twelve columns, with their counts."""
    return profile.duplicates(profile.deal_rows(staging(spark, data_dir)), STAGING_COLUMNS, 5)


def repeated_rows_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every group of rows repeated in all twelve columns, with its size."""
    return profile.duplicates(profile.deal_rows(staging(spark, data_dir)), STAGING_COLUMNS)


def dedup_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the distinct staging rows under a fixed view name."""
    return profile.publish_distinct(staging(spark, data_dir), DISTINCT_VIEW)


def candidate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of the four-column key held by several distinct rows (none if it is a key)."""
    return profile.candidate_key_check(profile.deduplicate(staging(spark, data_dir)), KEY4, 5)


def candidate_key_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow the key one column at a time until it identifies the distinct rows."""
    return profile.grow_key(dedup_view(spark, data_dir), KEY_SEARCH_ORDER)


def fd_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes with the most descriptions: product_code -> description holds if the top count is 1."""
    return profile.dependency_fanout(staging(spark, data_dir), ["product_code"], ["description"], 5)


def partial_dependency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with the most codes: product does not determine product_code."""
    return profile.dependency_fanout(staging(spark, data_dir), ["product"], ["product_code"], 5)


def distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five distinct symptom terms."""
    return profile.distinct_elements(staging(spark, data_dir), TERMS_COLUMN, limit=5, name="preferred_term")


def distinct_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct outcome value."""
    return profile.distinct_elements(staging(spark, data_dir), OUTCOMES_COLUMN, name="outcome")


def column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest value of the seven sized text columns."""
    return profile.max_lengths(staging(spark, data_dir), SIZED_COLUMNS)


def minimal_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minimal column set that identifies the distinct rows."""
    keys = dependencies.minimal_keys(dependencies.code_columns(staging(spark, data_dir), STAGING_COLUMNS))
    return spark.createDataFrame([(k, len(k)) for k in keys], "columns array<string>, n_cols int")


def fd_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every single-column dependency between staging columns, with its fan-out."""
    return dependencies.column_fanouts(dependencies.code_columns(staging(spark, data_dir), STAGING_COLUMNS))


def normal_form_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dependency that makes the staging table repeat a fact: its
    determinant is no key, so the dependent belongs in a table of its own.
    is_partial marks those on a part of the four-column key."""
    found = dependencies.minimal_dependencies(dependencies.code_columns(staging(spark, data_dir), STAGING_COLUMNS))
    rows = [(lhs, rhs, set(lhs) < set(KEY4) and rhs not in KEY4) for lhs, rhs in found]
    return spark.createDataFrame(rows, "determinant array<string>, dependent string, is_partial boolean")


def split_columns(cols: list[str], determines: set[tuple[str, str]]) -> list[list[str]]:
    """Part ``cols`` until no column determines some of the others but not all:
    it and what it determines go to a table of their own."""
    for c in cols:
        fixed = [o for o in cols if o == c or (c, o) in determines]
        if 1 < len(fixed) < len(cols):
            rest = [o for o in cols if o == c or o not in fixed]
            return split_columns(fixed, determines) + split_columns(rest, determines)
    return [cols]


def schema_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the staging table along the dependencies between its columns and
    write the tables, named after their first column and number.

    A pair of columns keeps its values in every table that holds both, so one
    pass settles all splits.  Fails if the tables, joined on the columns they
    share, don't give back the distinct staging rows."""
    out_dir = out_dir or run_dir(spark, "schema_split")
    rows = staging(spark, data_dir)
    coded = dependencies.code_columns(rows, STAGING_COLUMNS)
    determines = {(r["lhs"], r["rhs"]) for r in dependencies.column_fanouts(coded).where("holds").collect()}
    tables = split_columns(STAGING_COLUMNS, determines)
    report, joined = [], None
    for i, cols in enumerate(tables):
        path = f"{out_dir}/{i:02d}_{cols[0]}"
        rows.select(*cols).distinct().write.parquet(path)
        key = next((c for c in cols if all(o == c or (c, o) in determines for o in cols)), None)
        report.append((cols, key, spark.read.parquet(path).count()))
    for cols in reversed(tables):  # the last table holds what no other column determines
        part = coded.select(*cols).distinct()
        joined = part if joined is None else joined.join(part, [c for c in cols if c in joined.columns])
    # parts of a table always give back its rows when joined; more rows than that would be false ones
    if joined.count() != coded.distinct().count():
        raise ValueError("the split tables don't give back the staging rows")
    return spark.createDataFrame(report, "columns array<string>, key_column string, n_rows bigint")


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measured conclusions of the profiling study, one named figure per row.

    The distinct rows are counted and published once and the measures over
    them read the published rows; all measures run as one Spark job."""
    raw = staging(spark, data_dir)
    row_groups = profile.publish_distinct(raw, DISTINCT_VIEW, count_name="n")
    distinct_rows = spark.table(DISTINCT_VIEW)

    def one(name: str, df: DataFrame, value) -> DataFrame:
        return df.agg(value.cast("long").alias("value")).select(F.lit(name).alias("measure"), "value")

    ids = raw.groupBy("report_id").agg(F.count(F.lit(1)).alias("n"))
    key4 = distinct_rows.select(*KEY4).distinct()
    measures = [
        one("rows", raw, F.count(F.lit(1))),
        one("distinct_rows", distinct_rows, F.count(F.lit(1))),
        one("repeated_row_groups", row_groups, F.count_if(F.col("n") > 1)),
        one("report_ids", ids, F.count(F.lit(1))),
        one("repeated_report_ids", ids, F.count_if(F.col("n") > 1)),
        # distinct rows count +1 each and distinct key values -1 each
        one(
            "key4_surplus",
            distinct_rows.select(F.lit(1).alias("v")).unionByName(key4.select(F.lit(-1).alias("v"))),
            F.sum("v"),
        ),
        one(
            "code_description_max",
            profile.dependency_fanout(distinct_rows, ["product_code"], ["description"], None),
            F.max("count"),
        ),
        one(
            "product_code_max",
            profile.dependency_fanout(distinct_rows, ["product"], ["product_code"], None),
            F.max("count"),
        ),
        one("distinct_terms", profile.elements(distinct_rows, TERMS_COLUMN).distinct(), F.count(F.lit(1))),
        one("distinct_outcomes", profile.elements(distinct_rows, OUTCOMES_COLUMN).distinct(), F.count(F.lit(1))),
    ]
    return reduce(DataFrame.unionByName, measures)


# --------------------------------------------------------------------------
# The same results in SQL over a table named report_products.  Cuts at five
# rows are broken by the output columns, as in the jobs.
# --------------------------------------------------------------------------

_ALL = ", ".join(STAGING_COLUMNS)
_ALL_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in STAGING_COLUMNS)


def _split_sql(col: str) -> str:
    # literal ', ' split; NULL or '' gives no element, inner empties are kept
    return f"unnest(string_split(NULLIF({col}, ''), ', '))"


KEY_DUPLICATES_SQL = """
SELECT report_id, count(*) AS report_id_count
FROM report_products GROUP BY report_id HAVING count(*) > 1
ORDER BY report_id_count DESC, report_id LIMIT 5
"""

DUPLICATE_ROWS_SQL = f"""
SELECT {_ALL}, count(*) AS duplicates_count
FROM report_products GROUP BY ALL HAVING count(*) > 1
ORDER BY duplicates_count DESC, {_ALL_ORDER} LIMIT 5
"""

REPEATED_ROWS_ALL_SQL = f"""
SELECT {_ALL}, count(*) AS duplicates_count
FROM report_products GROUP BY ALL HAVING count(*) > 1
"""

DEDUP_VIEW_SQL = f"SELECT DISTINCT {_ALL} FROM report_products"

CANDIDATE_KEY_CHECK_SQL = """
SELECT report_id, product_type, product, product_code, count(*) AS duplicates_count
FROM (SELECT DISTINCT * FROM report_products)
GROUP BY report_id, product_type, product, product_code HAVING count(*) > 1
ORDER BY duplicates_count DESC, report_id, product_type, product, product_code LIMIT 5
"""


def _prefix_sql(k: int) -> str:
    cols = KEY_SEARCH_ORDER[:k]
    names = ", ".join(f"'{c}'" for c in cols)
    return (
        f"SELECT CAST({k} AS INTEGER) AS n_cols, [{names}] AS columns, "
        f"(SELECT count(*) FROM (SELECT {', '.join(cols)} FROM (SELECT DISTINCT * FROM report_products) "
        f"GROUP BY ALL HAVING count(*) > 1)) AS duplicate_groups"
    )


CANDIDATE_KEY_SEARCH_SQL = f"""
WITH p AS ({' UNION ALL '.join(_prefix_sql(k) for k in range(1, len(KEY_SEARCH_ORDER) + 1))})
SELECT n_cols, columns, duplicate_groups, duplicate_groups = 0 AS is_unique FROM p
WHERE n_cols <= coalesce((SELECT min(n_cols) FROM p WHERE duplicate_groups = 0), {len(KEY_SEARCH_ORDER)})
ORDER BY n_cols
"""

FD_CHECK_SQL = """
SELECT product_code, count(*) AS count
FROM (SELECT DISTINCT product_code, description FROM report_products)
GROUP BY product_code ORDER BY count DESC, product_code LIMIT 5
"""

PARTIAL_DEPENDENCY_CHECK_SQL = """
SELECT product, count(*) AS count
FROM (SELECT DISTINCT product, product_code FROM report_products)
GROUP BY product ORDER BY count DESC, product LIMIT 5
"""

DISTINCT_TERMS_SQL = f"""
SELECT DISTINCT {_split_sql(TERMS_COLUMN)} AS preferred_term FROM report_products
ORDER BY preferred_term LIMIT 5
"""

DISTINCT_OUTCOMES_SQL = f"""
SELECT DISTINCT {_split_sql(OUTCOMES_COLUMN)} AS outcome FROM report_products
"""

COLUMN_WIDTHS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(max(length({c})) AS INTEGER) AS max_length, "
    f"'varchar(' || CAST(max(length({c})) AS VARCHAR) || ')' AS suggested_type FROM report_products"
    for c in SIZED_COLUMNS
)

FD_DISCOVERY_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS lhs, '{b}' AS rhs, max(n) AS max_fanout, max(n) = 1 AS holds FROM "
    f"(SELECT count(*) AS n FROM (SELECT DISTINCT {a}, {b} FROM report_products) GROUP BY {a})"
    for a in STAGING_COLUMNS
    for b in STAGING_COLUMNS
    if a != b
)

STAGING_PROFILE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM report_products),
g AS (SELECT count(*) AS n FROM report_products GROUP BY {_ALL}),
i AS (SELECT count(*) AS n FROM report_products GROUP BY report_id)
SELECT 'rows' AS measure, CAST(count(*) AS BIGINT) AS value FROM report_products
UNION ALL SELECT 'distinct_rows', count(*) FROM d
UNION ALL SELECT 'repeated_row_groups', count(*) FILTER (WHERE n > 1) FROM g
UNION ALL SELECT 'report_ids', count(*) FROM i
UNION ALL SELECT 'repeated_report_ids', count(*) FILTER (WHERE n > 1) FROM i
UNION ALL SELECT 'key4_surplus', (SELECT count(*) FROM d)
  - (SELECT count(*) FROM (SELECT DISTINCT report_id, product_type, product, product_code FROM d))
UNION ALL SELECT 'code_description_max', max(n) FROM
  (SELECT count(*) AS n FROM (SELECT DISTINCT product_code, description FROM d) GROUP BY product_code)
UNION ALL SELECT 'product_code_max', max(n) FROM
  (SELECT count(*) AS n FROM (SELECT DISTINCT product, product_code FROM d) GROUP BY product)
UNION ALL SELECT 'distinct_terms', count(*) FROM (SELECT DISTINCT {_split_sql(TERMS_COLUMN)} FROM d)
UNION ALL SELECT 'distinct_outcomes', count(*) FROM (SELECT DISTINCT {_split_sql(OUTCOMES_COLUMN)} FROM d)
"""
