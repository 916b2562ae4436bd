"""Constraint jobs over a data folder: the declared checks of both models,
the geography constraint report and load, and a keyed clean statistics
table.

Each check returns its violations; a clean table returns no rows (or zero
counts).  The ``*_SQL`` constants state the same results in SQL over tables
of the same names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ages import whole_years
from ..functions.text import split_list
from ..operators import constraints as cons
from ..operators.references import discover_references
from ..schemas import ELEMENT_WIDTH, GEOGRAPHY, MODEL_WIDTHS, OUTCOMES_COLUMN, TERMS_COLUMN
from ..sources.sinks import write_table
from ..sources.tables import geography_tables, read_table, staging
from ..workspace import run_dir
from .normalized import age_sql

# Staging columns the normalized model requires or profiling checks for NULLs.
NOT_NULL_CHECKED = ["report_id", "event_date", "patient_age", "sex"]


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or null (country_id, year) keys of the yearly statistics."""
    return cons.check_primary_key(read_table(spark, data_dir, "country_stats"), ["country_id", "year"])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of the declared-unique two-letter country code."""
    return cons.check_unique(read_table(spark, data_dir, "countries"), ["country_code2"])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the staging columns that must be present or are profiled."""
    return cons.check_not_null(staging(spark, data_dir), NOT_NULL_CHECKED)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly statistics whose country does not exist."""
    return cons.check_foreign_key(
        read_table(spark, data_dir, "country_stats"), ["country_id"], read_table(spark, data_dir, "countries"), ["country_id"]
    )


def check_type_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged values that don't fit the types of the normalized model."""
    element = f"varchar({ELEMENT_WIDTH})"
    has_long_element = lambda col: F.exists(split_list(col), lambda e: cons.too_long(e, ELEMENT_WIDTH))
    others = {
        "term": (element, has_long_element(TERMS_COLUMN)),
        "outcome": (element, has_long_element(OUTCOMES_COLUMN)),
        "age": ("int", ~whole_years().between(-(2**31), 2**31 - 1)),
    }
    return cons.check_type_limits(staging(spark, data_dir), MODEL_WIDTHS, others=others)


def relationship_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each geography relationship measured on the data and classified."""
    t = geography_tables(spark, data_dir)
    direct = cons.relationship_cardinality(
        [
            ("continents", t["continents"], ["continent_id"], "regions", t["regions"], ["continent_id"]),
            ("regions", t["regions"], ["region_id"], "countries", t["countries"], ["region_id"]),
            ("countries", t["countries"], ["country_id"], "country_stats", t["country_stats"], ["country_id"]),
            ("countries", t["countries"], ["country_id"], "country_languages", t["country_languages"], ["country_id"]),
            ("languages", t["languages"], ["language_id"], "country_languages", t["country_languages"], ["language_id"]),
        ]
    )
    via = cons.many_to_many_cardinality(
        "countries", t["countries"], "country_id", "languages", t["languages"], "language_id",
        "country_languages", t["country_languages"],
    )
    return direct.unionByName(via)


def foreign_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the geography tables that refer to others, by their values alone."""
    return discover_references(geography_tables(spark, data_dir))


def geography_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violating rows of every declared geography constraint, one row per constraint."""
    return cons.constraint_report(GEOGRAPHY, geography_tables(spark, data_dir))


def geography_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the seven geography tables under their declared constraints.

    Every table is flagged row by row; a table is accepted only if no row
    breaks a constraint.  Accepted tables are written parents first under
    ``out_dir``; a rejected table is not written (an earlier copy stays as
    it was) and its violating rows are written, with the constraints they
    break, under ``out_dir/_rejected``.  Returns one row per table."""
    out_dir = out_dir or run_dir(spark, "geography_load")
    tables = geography_tables(spark, data_dir)
    summaries = []
    for name in GEOGRAPHY.parents_first():
        spec = GEOGRAPHY[name]
        flagged = cons.flag_violations(tables[name], spec, tables)
        counts = flagged.agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(F.size("violations") > 0).alias("n_violating_rows")
        ).first()
        accepted = counts["n_violating_rows"] == 0
        if accepted:
            write_table(tables[name], os.path.join(out_dir, name))
        else:
            write_table(flagged.where(F.size("violations") > 0), os.path.join(out_dir, "_rejected", name))
        summaries.append((name, counts["n_rows"], counts["n_violating_rows"], accepted))
    return spark.createDataFrame(
        summaries, "table_name string, n_rows bigint, n_violating_rows bigint, accepted boolean"
    )


def country_stats_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A keyed yearly statistics table: exact repeats collapsed, keys with
    conflicting values and rows of unknown countries set aside.

    One aggregation per (country_id, year) over the distinct rows decides
    both the surviving value and whether the key conflicts; the set-aside
    rows are written with their reason beside the clean table."""
    out_dir = out_dir or run_dir(spark, "country_stats_clean")
    stats = read_table(spark, data_dir, "country_stats")
    countries = read_table(spark, data_dir, "countries").select("country_id")
    rows = stats.distinct()
    known = rows.join(countries, "country_id", "left_semi").where(F.col("year").isNotNull())
    per_key = known.groupBy("country_id", "year").agg(
        F.count(F.lit(1)).alias("n"), F.max("population").alias("population"), F.max("gdp").alias("gdp")
    )
    clean = per_key.where(F.col("n") == 1).select("country_id", "year", "population", "gdp")
    orphans = rows.join(countries, "country_id", "left_anti").withColumn("reason", F.lit("orphan"))
    no_year = rows.join(countries, "country_id", "left_semi").where(F.col("year").isNull()).withColumn(
        "reason", F.lit("null_year")
    )
    conflicts = known.join(per_key.where(F.col("n") > 1).select("country_id", "year"), ["country_id", "year"], "left_semi")
    set_aside = orphans.unionByName(no_year).unionByName(conflicts.withColumn("reason", F.lit("conflict")))
    write_table(set_aside, os.path.join(out_dir, "set_aside"))
    return write_table(clean, os.path.join(out_dir, "country_stats"))


# --------------------------------------------------------------------------
# The same results in SQL.
# --------------------------------------------------------------------------

CHECK_PRIMARY_KEY_SQL = """
SELECT country_id, year, count(*) AS n_rows,
       CASE WHEN country_id IS NULL OR year IS NULL THEN 'null' ELSE 'duplicate' END AS reason
FROM country_stats GROUP BY country_id, year
HAVING count(*) > 1 OR country_id IS NULL OR year IS NULL
"""

CHECK_UNIQUE_SQL = """
SELECT country_code2, count(*) AS n_rows FROM countries
WHERE country_code2 IS NOT NULL GROUP BY country_code2 HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_rows FROM report_products"
    for c in NOT_NULL_CHECKED
)

CHECK_FOREIGN_KEY_SQL = """
SELECT cs.country_id, count(*) AS n_rows FROM country_stats AS cs
WHERE cs.country_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM countries AS c WHERE c.country_id = cs.country_id)
GROUP BY cs.country_id
"""

CHECK_TYPE_LIMITS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, 'varchar({w})' AS declared_type, "
    f"count(*) FILTER (WHERE length(rtrim({c}, ' ')) > {w}) AS n_rows FROM report_products"
    for c, w in MODEL_WIDTHS.items()
) + "".join(
    f" UNION ALL SELECT '{name}', 'varchar({ELEMENT_WIDTH})', count(*) FILTER (WHERE len(list_filter("
    f"string_split({col}, ', '), lambda e: length(rtrim(e, ' ')) > {ELEMENT_WIDTH})) > 0) FROM report_products"
    for name, col in (("term", TERMS_COLUMN), ("outcome", OUTCOMES_COLUMN))
) + f"""
UNION ALL SELECT 'age', 'int', count(*) FILTER (WHERE {age_sql(stored_as="BIGINT")} NOT BETWEEN -2147483648 AND 2147483647)
FROM report_products
"""


def _direct_sql(parent: str, pkey: str, child: str, ckey: str) -> str:
    return f"""
SELECT '{parent}' AS parent, '{child}' AS child, CAST(NULL AS VARCHAR) AS via,
       CASE WHEN max(n) <= 1 THEN 'one-to-one' ELSE 'one-to-many' END AS kind,
       CAST(min(n) AS BIGINT) AS min_children, CAST(max(n) AS BIGINT) AS max_children
FROM (SELECT p.{pkey}, count(c.{ckey}) AS n FROM {parent} AS p
      LEFT JOIN {child} AS c ON c.{ckey} = p.{pkey} GROUP BY p.{pkey})"""


RELATIONSHIP_CARDINALITY_SQL = " UNION ALL ".join(
    [
        _direct_sql("continents", "continent_id", "regions", "continent_id"),
        _direct_sql("regions", "region_id", "countries", "region_id"),
        _direct_sql("countries", "country_id", "country_stats", "country_id"),
        _direct_sql("countries", "country_id", "country_languages", "country_id"),
        _direct_sql("languages", "language_id", "country_languages", "language_id"),
        """
SELECT 'countries', 'languages', 'country_languages', 'many-to-many',
       CAST(min(n) AS BIGINT), CAST(max(n) AS BIGINT)
FROM (SELECT c.country_id, count(DISTINCT l.language_id) AS n FROM countries AS c
      LEFT JOIN country_languages AS cl ON cl.country_id = c.country_id
      LEFT JOIN languages AS l ON l.language_id = cl.language_id GROUP BY c.country_id)""",
    ]
)

COUNTRY_STATS_CLEAN_SQL = """
WITH d AS (SELECT DISTINCT * FROM country_stats
           WHERE year IS NOT NULL AND country_id IN (SELECT country_id FROM countries))
SELECT country_id, year, max(population) AS population, max(gdp) AS gdp
FROM d GROUP BY country_id, year HAVING count(*) = 1
"""


def _violation_predicates(spec) -> list[tuple[str, str, str]]:
    """(constraint_type, columns, SQL predicate on a row of the table) for
    every declared constraint; repeated keys use window counts."""
    out = []
    t = spec.name
    for ctype, label, cols in cons.constraint_list(spec):
        if ctype == "primary_key":
            part = ", ".join(cols)
            nulls = " OR ".join(f"{c} IS NULL" for c in cols)
            out.append((ctype, label, f"({nulls} OR count(*) OVER (PARTITION BY {part}) > 1)"))
        elif ctype == "not_null":
            out.append((ctype, label, f"{cols[0]} IS NULL"))
        elif ctype == "foreign_key":
            fk = next(f for f in spec.foreign_keys if list(f.columns) == cols)
            cond = " AND ".join(f"p.{pc} = {t}.{c}" for c, pc in zip(cols, fk.parent_columns))
            out.append(
                (ctype, label, f"({cols[0]} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {fk.parent} AS p WHERE {cond}))")
            )
        elif ctype == "unique":
            out.append((ctype, label, f"({cols[0]} IS NOT NULL AND count(*) OVER (PARTITION BY {cols[0]}) > 1)"))
        elif ctype == "width":
            out.append((ctype, label, f"coalesce(length({cols[0]}) > {spec.widths[cols[0]]}, false)"))
    return out


def _flags_sql(spec) -> str:
    preds = _violation_predicates(spec)
    cols = ", ".join(f"{p} AS f{i}" for i, (_, _, p) in enumerate(preds))
    return f"SELECT {cols} FROM {spec.name}"


GEOGRAPHY_CONSTRAINT_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_name, '{ctype}' AS constraint_type, '{label}' AS columns, "
    f"CAST(count(*) FILTER (WHERE f{i}) AS BIGINT) AS n_violating_rows FROM ({_flags_sql(spec)})"
    for spec in GEOGRAPHY.tables
    for i, (ctype, label, _) in enumerate(_violation_predicates(spec))
)

GEOGRAPHY_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) FILTER (WHERE {' OR '.join(f'f{i}' for i in range(len(_violation_predicates(spec))))}) AS BIGINT) "
    f"AS n_violating_rows, "
    f"count(*) FILTER (WHERE {' OR '.join(f'f{i}' for i in range(len(_violation_predicates(spec))))}) = 0 AS accepted "
    f"FROM ({_flags_sql(spec)})"
    for spec in GEOGRAPHY.tables
)
