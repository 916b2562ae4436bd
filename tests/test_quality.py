"""Constraint checks against their SQL statements, plus planted violations
on small hand-made tables so no check passes by finding nothing."""

from __future__ import annotations

import pytest

from tablesmith.operators import constraints as cons
from tablesmith.plans import quality as q

from .conftest import assert_same_rows, duck_rows, spark_rows

CASES = [
    (q.check_primary_key, q.CHECK_PRIMARY_KEY_SQL),
    (q.check_unique, q.CHECK_UNIQUE_SQL),
    (q.check_not_null, q.CHECK_NOT_NULL_SQL),
    (q.check_foreign_key, q.CHECK_FOREIGN_KEY_SQL),
    (q.check_type_limits, q.CHECK_TYPE_LIMITS_SQL),
    (q.relationship_cardinality, q.RELATIONSHIP_CARDINALITY_SQL),
    (q.geography_constraint_report, q.GEOGRAPHY_CONSTRAINT_REPORT_SQL),
    (q.geography_load, q.GEOGRAPHY_LOAD_SQL),
    (q.country_stats_clean, q.COUNTRY_STATS_CLEAN_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_check_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(data_dir, sql))


def test_odd_tables_have_violations(spark, odd):
    assert q.check_primary_key(spark, odd).count() > 0
    assert q.check_foreign_key(spark, odd).count() > 0
    report = q.geography_constraint_report(spark, odd)
    assert report.where("n_violating_rows > 0").count() > 0


def test_violation_counts_equal_the_flagged_rows(spark, odd):
    tables = q.geography_tables(spark, odd)
    spec = next(s for s in q.GEOGRAPHY.tables if s.name == "country_stats")
    flagged = cons.flag_violations(tables[spec.name], spec, tables).selectExpr("explode(violations) as v").groupBy("v").count()
    counted = cons.count_violations(tables[spec.name], spec, tables).where("n_violating_rows > 0")
    assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, flagged.collect()))


def test_planted_key_violations(spark):
    df = spark.createDataFrame(
        [(1, 2000), (1, 2000), (1, 2001), (None, 2000), (None, 2000), (2, None)], "country_id long, year int"
    )
    got = sorted((tuple(r) for r in cons.check_primary_key(df, ["country_id", "year"]).collect()), key=repr)
    assert got == sorted([(1, 2000, 2, "duplicate"), (None, 2000, 2, "null"), (2, None, 1, "null")], key=repr)
    # two NULL keys: unique and foreign key pass, primary key fails
    nulls = spark.createDataFrame([(None,), (None,)], "k long")
    parent = spark.createDataFrame([(1,)], "k long")
    assert cons.check_unique(nulls, ["k"]).count() == 0
    assert cons.check_foreign_key(nulls, ["k"], parent, ["k"]).count() == 0
    assert cons.check_primary_key(nulls, ["k"]).collect()[0]["reason"] == "null"


def test_width_counts_characters_not_bytes(spark):
    df = spark.createDataFrame([("ééé",), ("abc  ",), ("abcd",), (None,)], "s string")
    row = cons.check_type_limits(df, {"s": 3}).collect()[0]
    assert (row["declared_type"], row["n_rows"]) == ("varchar(3)", 1)


def test_not_null_lists_clean_columns(spark):
    df = spark.createDataFrame([("a", None), ("", None)], "x string, y string")
    got = {r["column_name"]: r["n_rows"] for r in cons.check_not_null(df, ["x", "y"]).collect()}
    assert got == {"x": 0, "y": 2}
