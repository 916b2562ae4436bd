"""Geography report jobs over a data folder.

Each job reads the geography tables it needs from ``data_dir`` and returns
the report as a lazy DataFrame.  The ``*_SQL`` constants state what each
report returns in plain SQL over tables of the same names (DuckDB dialect);
the tests run both and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import geography_analysis as ga
from ..operators import reports
from ..sources.sinks import write_table
from ..sources.tables import read_table
from ..workspace import run_dir


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def stat_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct years of the yearly statistics, newest first."""
    (stats,) = _t(spark, data_dir, "country_stats")
    return reports.stat_years(stats)


def first_countries(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First five country names in binary order."""
    (countries,) = _t(spark, data_dir, "countries")
    return reports.first_countries(countries, n)


def country_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """All countries in the alphabetical order that readers expect."""
    (countries,) = _t(spark, data_dir, "countries")
    return reports.country_register(countries)


def country_stats_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly statistics with the gaps of each country filled."""
    (stats,) = _t(spark, data_dir, "country_stats")
    return ga.fill_yearly_gaps(stats)


def top_gdp(spark: SparkSession, data_dir: str, year: int = 2018, n: int = 5) -> DataFrame:
    """Five largest economies of 2018."""
    countries, stats = _t(spark, data_dir, "countries", "country_stats")
    return reports.top_gdp(countries, stats, year, n)


def countries_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries per region id, most first."""
    regions, countries = _t(spark, data_dir, "regions", "countries")
    return reports.countries_per_region(regions, countries)


def avg_area_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean country area per region id."""
    (countries,) = _t(spark, data_dir, "countries")
    return reports.avg_area_by_region(countries)


def small_area_regions(spark: SparkSession, data_dir: str, below: int = 1000) -> DataFrame:
    """Regions whose rounded mean country area is below 1000."""
    (countries,) = _t(spark, data_dir, "countries")
    return reports.small_area_regions(countries, below)


def continent_population(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """2018 population per continent in millions."""
    return reports.continent_population(
        *_t(spark, data_dir, "continents", "regions", "countries", "country_stats"), year=year
    )


def countries_without_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries with no (known) language."""
    return reports.countries_without_language(*_t(spark, data_dir, "countries", "country_languages", "languages"))


def top_language_counts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Ten country names with the most language links."""
    return reports.top_language_counts(*_t(spark, data_dir, "countries", "country_languages"), n=n)


def top_language_lists(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Ten country names with the most languages, as ',' lists."""
    return reports.top_language_lists(*_t(spark, data_dir, "countries", "country_languages", "languages"), n=n)


def avg_languages_by_region(spark: SparkSession, data_dir: str, count_missing_as_zero: bool = False) -> DataFrame:
    """Mean languages per country for each region name."""
    return reports.avg_languages_by_region(
        *_t(spark, data_dir, "countries", "country_languages", "regions"), count_missing_as_zero
    )


def national_day_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries with the oldest and the newest national day."""
    (countries,) = _t(spark, data_dir, "countries")
    return reports.national_day_extremes(countries)


def continent_population_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population per continent and year, in millions."""
    return reports.continent_population_by_year(
        *_t(spark, data_dir, "continents", "regions", "countries", "country_stats")
    )


def population_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population change of each country since its previous reported year."""
    (stats,) = _t(spark, data_dir, "country_stats")
    return ga.population_yearly_change(stats)


def gdp_per_capita_top_by_continent(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """The three countries of each continent with the highest 2018 GDP per person."""
    return ga.gdp_per_capita_top(
        *_t(spark, data_dir, "continents", "regions", "countries", "country_stats"), year=year
    )


def language_reach(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Countries, official countries and 2018 population reached by each language."""
    return ga.language_reach(*_t(spark, data_dir, "languages", "country_languages", "countries", "country_stats"), year=year)


def region_area_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed region areas against summed country areas, by region name."""
    return ga.region_area_reconciliation(*_t(spark, data_dir, "region_areas", "regions", "countries"))


def region_summary_2018(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Per region: countries, 2018 population and languages spoken."""
    return ga.region_summary(
        *_t(spark, data_dir, "regions", "continents", "countries", "country_languages", "languages", "country_stats"),
        year=year,
    )


def continent_language_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct languages spoken, and official somewhere, per continent."""
    return ga.continent_language_diversity(
        *_t(spark, data_dir, "continents", "regions", "countries", "country_languages", "languages")
    )


def country_profile_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """A flat per-country view with names, languages and latest statistics."""
    return ga.country_profile(
        *_t(spark, data_dir, "countries", "regions", "continents", "country_languages", "languages", "country_stats")
    )


# --------------------------------------------------------------------------
# What each report returns, in SQL over tables of the same names.  Ties at a
# cut are broken by the output columns, as in the jobs.  Exact decimal
# rounding is written with integers (halves away from zero).
# --------------------------------------------------------------------------

CONTINENT_POPULATION_BY_YEAR_SQL = """
WITH t AS (
  SELECT c.name, cs.year, sum(CAST(cs.population AS HUGEINT)) AS pop
  FROM continents AS c
  JOIN regions AS r ON c.continent_id = r.continent_id
  JOIN countries AS ct ON r.region_id = ct.region_id
  JOIN country_stats AS cs ON ct.country_id = cs.country_id
  GROUP BY c.name, cs.year
)
SELECT name, year,
       CAST(CAST(sign(pop) * ((abs(pop) + 5000) // 10000) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS tot_pop
FROM t
ORDER BY name, year
"""

POPULATION_YEARLY_CHANGE_SQL = """
WITH p AS (SELECT country_id, year, max(population) AS population FROM country_stats
           GROUP BY country_id, year HAVING max(population) IS NOT NULL)
SELECT country_id, year, population,
       lag(year) OVER (PARTITION BY country_id ORDER BY year) AS prev_year,
       CAST(population AS BIGINT) - lag(population) OVER (PARTITION BY country_id ORDER BY year) AS change
FROM p
"""

GDP_PER_CAPITA_TOP_BY_CONTINENT_SQL = """
WITH v AS (SELECT country_id, max(gdp) AS gdp, max(population) AS population FROM country_stats
           WHERE year = 2018 GROUP BY country_id),
c AS (SELECT ct.name AS continent, v.country_id, co.name,
             CAST(v.gdp AS DOUBLE) / CAST(v.population AS DOUBLE) AS gdp_per_capita
      FROM v JOIN countries AS co ON co.country_id = v.country_id
      JOIN regions AS r ON r.region_id = co.region_id
      JOIN continents AS ct ON ct.continent_id = r.continent_id
      WHERE v.gdp IS NOT NULL AND v.population IS NOT NULL AND v.population <> 0)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY continent ORDER BY gdp_per_capita DESC) AS INTEGER) AS rank
               FROM c) WHERE rank <= 3
"""

LANGUAGE_REACH_SQL = """
WITH l AS (SELECT country_id, language_id, max(CASE WHEN official = 1 THEN 1 ELSE 0 END) AS official_any
           FROM country_languages WHERE country_id IN (SELECT country_id FROM countries)
           GROUP BY country_id, language_id),
p AS (SELECT country_id, max(population) AS population FROM country_stats WHERE year = 2018 GROUP BY country_id)
SELECT g.language_id, g.language, count(l.country_id) AS n_countries,
       CAST(coalesce(sum(l.official_any), 0) AS BIGINT) AS n_official, CAST(sum(p.population) AS BIGINT) AS population_2018
FROM languages AS g LEFT JOIN l ON l.language_id = g.language_id
LEFT JOIN p ON p.country_id = l.country_id
GROUP BY g.language_id, g.language
"""

REGION_AREA_RECONCILIATION_SQL = """
WITH s AS (SELECT r.name AS region_name, CAST(sum(c.area) AS DECIMAL(20,2)) AS country_area
           FROM countries AS c JOIN regions AS r ON r.region_id = c.region_id GROUP BY r.name)
SELECT coalesce(a.region_name, s.region_name) AS region_name, a.region_area AS listed_area, s.country_area,
       CAST(a.region_area - s.country_area AS DECIMAL(21,2)) AS difference
FROM region_areas AS a FULL JOIN s ON s.region_name = a.region_name
"""

REGION_SUMMARY_2018_SQL = """
WITH p AS (SELECT country_id, max(population) AS population FROM country_stats WHERE year = 2018 GROUP BY country_id),
n AS (SELECT c.region_id, count(*) AS n_countries, CAST(sum(p.population) AS BIGINT) AS population_2018
      FROM countries AS c LEFT JOIN p ON p.country_id = c.country_id GROUP BY c.region_id),
g AS (SELECT c.region_id, count(DISTINCT cl.language_id) AS n_languages
      FROM country_languages AS cl JOIN countries AS c ON c.country_id = cl.country_id
      WHERE cl.language_id IN (SELECT language_id FROM languages) GROUP BY c.region_id)
SELECT r.region_id, r.name AS region, ct.name AS continent, coalesce(n.n_countries, 0) AS n_countries,
       n.population_2018, coalesce(g.n_languages, 0) AS n_languages
FROM regions AS r LEFT JOIN continents AS ct ON ct.continent_id = r.continent_id
LEFT JOIN n ON n.region_id = r.region_id LEFT JOIN g ON g.region_id = r.region_id
"""

CONTINENT_LANGUAGE_DIVERSITY_SQL = """
WITH x AS (SELECT r.continent_id, cl.language_id, max(CASE WHEN cl.official = 1 THEN 1 ELSE 0 END) AS official
           FROM country_languages AS cl JOIN countries AS c ON c.country_id = cl.country_id
           JOIN regions AS r ON r.region_id = c.region_id
           WHERE cl.language_id IN (SELECT language_id FROM languages)
           GROUP BY r.continent_id, cl.language_id)
SELECT ct.continent_id, ct.name, count(x.language_id) AS n_languages,
       CAST(coalesce(sum(x.official), 0) AS BIGINT) AS n_official
FROM continents AS ct LEFT JOIN x ON x.continent_id = ct.continent_id GROUP BY ct.continent_id, ct.name
"""

COUNTRY_PROFILE_VIEW_SQL = """
WITH names AS (SELECT cl.country_id, list_sort(list_distinct(list(l.language))) AS languages
               FROM country_languages AS cl JOIN languages AS l ON l.language_id = cl.language_id
               WHERE l.language IS NOT NULL GROUP BY cl.country_id),
py AS (SELECT country_id, year, max(population) AS population FROM country_stats
       WHERE population IS NOT NULL GROUP BY country_id, year),
latest AS (SELECT country_id, max(year) AS latest_year FROM py GROUP BY country_id)
SELECT c.country_id, c.name, r.name AS region, ct.name AS continent,
       coalesce(names.languages, []::VARCHAR[]) AS languages, latest.latest_year, py.population AS latest_population
FROM countries AS c LEFT JOIN regions AS r ON r.region_id = c.region_id
LEFT JOIN continents AS ct ON ct.continent_id = r.continent_id
LEFT JOIN names ON names.country_id = c.country_id
LEFT JOIN latest ON latest.country_id = c.country_id
LEFT JOIN py ON py.country_id = c.country_id AND py.year = latest.latest_year
"""


# The twelve geography reports, in the order of the report pack.
REPORT_PACK = [
    "stat_years",
    "first_countries",
    "top_gdp",
    "countries_per_region",
    "avg_area_by_region",
    "small_area_regions",
    "continent_population",
    "countries_without_language",
    "top_language_counts",
    "top_language_lists",
    "avg_languages_by_region",
    "national_day_extremes",
]


def geography_report_pack(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the twelve geography reports over one read of the tables and
    write each result set under ``out_dir/<report>``.  The tables are read
    once and shared; the fixed-size ones are cached for the run.  Returns
    one row per report with its row count and folder."""
    out_dir = out_dir or run_dir(spark, "geography_report_pack")
    t = {n: read_table(spark, data_dir, n) for n in ("continents", "regions", "languages")}
    for df in t.values():
        df.cache()
    t.update({n: read_table(spark, data_dir, n) for n in ("countries", "country_languages", "country_stats")})
    results = {
        "stat_years": reports.stat_years(t["country_stats"]),
        "first_countries": reports.first_countries(t["countries"]),
        "top_gdp": reports.top_gdp(t["countries"], t["country_stats"]),
        "countries_per_region": reports.countries_per_region(t["regions"], t["countries"]),
        "avg_area_by_region": reports.avg_area_by_region(t["countries"]),
        "small_area_regions": reports.small_area_regions(t["countries"]),
        "continent_population": reports.continent_population(
            t["continents"], t["regions"], t["countries"], t["country_stats"]
        ),
        "countries_without_language": reports.countries_without_language(
            t["countries"], t["country_languages"], t["languages"]
        ),
        "top_language_counts": reports.top_language_counts(t["countries"], t["country_languages"]),
        "top_language_lists": reports.top_language_lists(t["countries"], t["country_languages"], t["languages"]),
        "avg_languages_by_region": reports.avg_languages_by_region(
            t["countries"], t["country_languages"], t["regions"]
        ),
        "national_day_extremes": reports.national_day_extremes(t["countries"]),
    }
    summary = []
    for name in REPORT_PACK:
        path = os.path.join(out_dir, name)
        stored = write_table(results[name], path)
        summary.append((name, stored.count(), path))
    for n in ("continents", "regions", "languages"):
        t[n].unpersist()
    return spark.createDataFrame(summary, "report string, n_rows bigint, path string")
