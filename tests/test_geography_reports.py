"""The geography reports against their SQL statements, in row order, on
the regular tables and on the copy with nulls, repeats and orphans."""

from __future__ import annotations

import datetime
from decimal import Decimal as D

import pytest

from tablesmith.plans import geography as g
from tablesmith.schemas import ALL_SPECS

from .conftest import assert_same_rows, duck_rows, spark_rows

ORDERED = [
    (g.continent_population_by_year, g.CONTINENT_POPULATION_BY_YEAR_SQL),
]
UNORDERED = [
    (g.population_yearly_change, g.POPULATION_YEARLY_CHANGE_SQL),
    (g.gdp_per_capita_top_by_continent, g.GDP_PER_CAPITA_TOP_BY_CONTINENT_SQL),
    (g.language_reach, g.LANGUAGE_REACH_SQL),
    (g.region_area_reconciliation, g.REGION_AREA_RECONCILIATION_SQL),
    (g.region_summary_2018, g.REGION_SUMMARY_2018_SQL),
    (g.continent_language_diversity, g.CONTINENT_LANGUAGE_DIVERSITY_SQL),
    (g.country_profile_view, g.COUNTRY_PROFILE_VIEW_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
def test_report_matches_sql_in_order(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(data_dir, sql), ordered=True)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", UNORDERED, ids=[j.__name__ for j, _ in UNORDERED])
def test_report_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(data_dir, sql))


def test_reports_are_not_empty(spark, sf01):
    for job, _ in ORDERED + UNORDERED:
        assert job(spark, sf01).count() > 0, job.__name__


def test_group_rank_filter_is_planned_with_a_partial_limit(spark, sf01):
    plan = g.gdp_per_capita_top_by_continent(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.fixture(scope="module")
def small_world(spark, tmp_path_factory):
    """A few invented countries with nulls, ties, a half to round and links
    that lead nowhere."""
    folder = str(tmp_path_factory.mktemp("world"))
    old, new = datetime.date(1900, 1, 1), datetime.date(2000, 1, 1)
    tables = {
        "continents": [(1, "A"), (2, "B")],
        "regions": [(1, "R1", 1), (2, "R2", 1), (3, "R3", 2)],
        "countries": [(1, "Xa", D("100.50"), old, "xa", "xaa", 1), (2, "Ya", D("200.50"), new, "ya", "yaa", 1), (3, "Za", D("3000"), None, "za", "zaa", 2), (4, None, D("10"), new, "na", "naa", 3)],
        "languages": [(1, "L1"), (2, "L2")],
        "country_languages": [(1, 1, 1), (1, 2, 0), (2, 1, 1), (3, 9, 0)],
        "country_stats": [(1, 2018, 1_000_000, D(50)), (2, 2018, 2_500_000, None), (3, 2017, 5, D(70)), (3, 2018, 4_000, D(70)), (4, 2018, None, D(10))],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, ALL_SPECS[name].struct).write.parquet(f"{folder}/{name}.parquet")
    return folder


WORKED = {
    g.stat_years: [(2018,), (2017,)],
    g.first_countries: [("Xa",), ("Ya",), ("Za",), (None,)],
    g.top_gdp: [("Ya", None), ("Za", 70), ("Xa", 50), (None, 10)],
    g.countries_per_region: [(1, 2), (2, 1), (3, 1)],
    g.avg_area_by_region: [(3, 10), (1, 151), (2, 3000)],
    g.small_area_regions: [(3, 10), (1, 151)],
    g.continent_population: [("B", None), ("A", D("3.50"))],
    g.countries_without_language: [("Za",), (None,)],
    g.top_language_counts: [("Xa", 2), ("Ya", 1), ("Za", 1)],
    g.top_language_lists: [("Xa", "L1,L2"), ("Ya", "L1")],
    g.avg_languages_by_region: [("R1", D("1.5")), ("R2", 1), ("R3", 1)],
    g.national_day_extremes: [("Ya", datetime.date(2000, 1, 1)), (None, datetime.date(2000, 1, 1)), ("Xa", datetime.date(1900, 1, 1))],
}


@pytest.mark.parametrize("job", WORKED, ids=[j.__name__ for j in WORKED])
def test_report_on_a_worked_case(spark, small_world, job):
    rows = spark_rows(job(spark, small_world))
    assert (sorted(rows, key=repr) if job is g.countries_without_language else rows) == (sorted(WORKED[job], key=repr) if job is g.countries_without_language else WORKED[job])
