"""The twelve geography reports, as DataFrame operators.

Each takes the geography tables it reads and returns a lazy DataFrame.
Orders follow PostgreSQL: NULLs last ascending, first descending.  Where a
report cuts a ranking at ``n`` the sort is finished with the output columns,
so the result is repeatable.

Scale notes: ``continents``, ``regions`` and ``languages`` have a fixed size
set by the domain and are broadcast.  ``countries``, ``country_languages`` and
``country_stats`` grow with the data; link and fact rows are aggregated to one
row per country before they are joined, so joins see countries, not facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import exact_ratio, scaled
from .keys import assign_ids


def stat_years(country_stats: DataFrame) -> DataFrame:
    """Distinct non-null years, newest first."""
    return country_stats.select("year").where(F.col("year").isNotNull()).distinct().orderBy(F.desc("year"))


def first_countries(countries: DataFrame, n: int = 5, collation: str | None = None) -> DataFrame:
    """Names of the first ``n`` countries by name, NULLs last: in binary order
    or in that of ``collation``, such as UNICODE."""
    name = F.collate("name", collation) if collation else F.col("name")
    return (
        countries.select("name", "country_id")
        .orderBy(F.asc_nulls_last(name), F.asc_nulls_last("country_id"))
        .limit(n)
        .select("name")
    )


def country_register(countries: DataFrame, collation: str = "UNICODE") -> DataFrame:
    """All countries with the position of their name in the alphabetical order
    of ``collation``.  Equal names share a position and the next one skips;
    NULLs come last.  Rows are sorted in ranges, so no task holds them all."""
    name = F.collate("name", collation)
    numbered = assign_ids(countries.select("country_id", "name"), [F.asc_nulls_last(name), F.asc("country_id")], "n")
    first = numbered.groupBy(name.alias("same")).agg(F.min("n").alias("position"))
    return numbered.join(first, name.eqNullSafe(F.col("same"))).select("position", "country_id", "name")


def top_gdp(countries: DataFrame, country_stats: DataFrame, year: int = 2018, n: int = 5) -> DataFrame:
    """The ``n`` largest GDPs of ``year`` with the country name; NULL GDP ranks first."""
    stats = country_stats.where(F.col("year") == year).select("country_id", "gdp")
    joined = stats.join(countries.select("country_id", "name"), "country_id")
    return (
        joined.orderBy(F.desc_nulls_first("gdp"), F.asc_nulls_last("name"), F.asc_nulls_last("country_id"))
        .limit(n)
        .select("name", "gdp")
    )


def countries_per_region(regions: DataFrame, countries: DataFrame) -> DataFrame:
    """Countries per existing region, most first; empty regions are omitted."""
    per_region = countries.groupBy("region_id").agg(F.count(F.lit(1)).alias("country_count"))
    known = F.broadcast(regions.select("region_id"))
    return per_region.join(known, "region_id", "left_semi").orderBy(
        F.desc("country_count"), F.asc_nulls_last("region_id")
    )


def avg_area_by_region(countries: DataFrame) -> DataFrame:
    """Exact mean area per region id, rounded to a whole number, smallest first."""
    return (
        countries.groupBy("region_id")
        .agg(exact_ratio(F.sum("area"), F.count("area"), 0, precision=10, num_scale=2).alias("avg_area"))
        .orderBy(F.asc_nulls_last("avg_area"), F.asc_nulls_last("region_id"))
    )


def small_area_regions(countries: DataFrame, below: int = 1000) -> DataFrame:
    """Regions whose *rounded* mean area is below ``below``."""
    return avg_area_by_region(countries).where(F.col("avg_area") < below)


def _population_by_region(countries: DataFrame, country_stats: DataFrame, year: int | None) -> DataFrame:
    stats = country_stats if year is None else country_stats.where(F.col("year") == year)
    keys = ["region_id"] if year is not None else ["region_id", "year"]
    per_country = stats.select("country_id", "year", "population").join(
        countries.select("country_id", "region_id"), "country_id"
    )
    return per_country.groupBy(*keys).agg(F.sum("population").alias("population"))


def continent_population(
    continents: DataFrame, regions: DataFrame, countries: DataFrame, country_stats: DataFrame, year: int = 2018
) -> DataFrame:
    """Population per continent in millions for one year, two decimals, largest first.

    Statistics are summed per region before the fixed-size region and
    continent tables are joined, so at most one row per region crosses the
    last joins."""
    by_region = _population_by_region(countries, country_stats, year)
    hierarchy = F.broadcast(
        regions.select("region_id", "continent_id").join(continents.select("continent_id", "name"), "continent_id")
    )
    return (
        by_region.join(hierarchy, "region_id")
        .groupBy("name")
        .agg(scaled(F.sum("population"), 1_000_000, 2).alias("tot_pop"))
        .orderBy(F.desc_nulls_first("tot_pop"), F.asc_nulls_last("name"))
    )


def continent_population_by_year(
    continents: DataFrame, regions: DataFrame, countries: DataFrame, country_stats: DataFrame
) -> DataFrame:
    """Population per continent and year in millions, two decimals."""
    by_region = _population_by_region(countries, country_stats, None)
    hierarchy = F.broadcast(
        regions.select("region_id", "continent_id").join(continents.select("continent_id", "name"), "continent_id")
    )
    return (
        by_region.join(hierarchy, "region_id")
        .groupBy("name", "year")
        .agg(scaled(F.sum("population"), 1_000_000, 2).alias("tot_pop"))
        .orderBy(F.asc_nulls_last("name"), "year")
    )


def countries_without_language(
    countries: DataFrame, country_languages: DataFrame, languages: DataFrame
) -> DataFrame:
    """Countries with no language, with the meaning of a left join to the
    links and the languages followed by ``language IS NULL``.

    That form yields one row per country without any link, plus one row per
    link whose language is unknown or unnamed.  Written as two anti-joins,
    which Spark plans without the intermediate outer-join rows."""
    no_link = countries.join(country_languages.select("country_id"), "country_id", "left_anti").select("name")
    named = F.broadcast(languages.where(F.col("language").isNotNull()).select("language_id"))
    dangling = country_languages.select("country_id", "language_id").join(named, "language_id", "left_anti")
    via_dangling = dangling.join(countries.select("country_id", "name"), "country_id").select("name")
    return no_link.unionByName(via_dangling)


def _links_per_country(country_languages: DataFrame, languages: DataFrame | None = None) -> DataFrame:
    links = country_languages.select("country_id", "language_id")
    if languages is not None:
        links = links.join(F.broadcast(languages.select("language_id")), "language_id")
    return links.groupBy("country_id").agg(F.count(F.lit(1)).alias("n_links"))


def top_language_counts(countries: DataFrame, country_languages: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` country names with the most language links (grouped by name)."""
    per_country = _links_per_country(country_languages)
    return (
        per_country.join(countries.select("country_id", "name"), "country_id")
        .groupBy("name")
        .agg(F.sum("n_links").alias("lang_count"))
        .orderBy(F.desc("lang_count"), F.asc_nulls_last("name"))
        .limit(n)
    )


def top_language_lists(
    countries: DataFrame, country_languages: DataFrame, languages: DataFrame, n: int = 10
) -> DataFrame:
    """The ``n`` country names with the most languages, languages as a sorted
    ',' list.  Ranks are computed on counts; lists are built only for the
    ``n`` winners."""
    per_country = _links_per_country(country_languages, languages)
    names = countries.select("country_id", "name")
    ranked = (
        per_country.join(names, "country_id")
        .groupBy("name")
        .agg(F.sum("n_links").alias("lang_count"))
        .orderBy(F.desc("lang_count"), F.asc_nulls_last("name"))
        .limit(n)
    )
    top = F.broadcast(ranked.select(F.col("name").alias("top_name"), "lang_count"))
    winners = names.join(top, names["name"].eqNullSafe(top["top_name"]), "left_semi")
    rows = (
        country_languages.select("country_id", "language_id")
        .join(winners, "country_id")
        .join(F.broadcast(languages.select("language_id", "language")), "language_id")
    )
    lists = rows.groupBy("name").agg(
        F.array_join(F.array_sort(F.collect_list("language")), ",").alias("string_agg")
    )
    return (
        top.join(lists, top["top_name"].eqNullSafe(lists["name"]))
        .orderBy(F.desc("lang_count"), F.asc_nulls_last("top_name"))
        .select(F.col("top_name").alias("name"), "string_agg")
    )


def avg_languages_by_region(
    countries: DataFrame, country_languages: DataFrame, regions: DataFrame, count_missing_as_zero: bool = False
) -> DataFrame:
    """Mean languages per country name for each region name, one decimal, highest first.

    As in the left-join form, a country without links counts as one
    language unless ``count_missing_as_zero``.  Countries are grouped by
    name and take the largest region id of the group."""
    per_country = _links_per_country(country_languages)
    missing = F.lit(0 if count_missing_as_zero else 1)
    by_name = (
        countries.select("country_id", "name", "region_id")
        .join(per_country, "country_id", "left")
        .groupBy("name")
        .agg(F.sum(F.coalesce("n_links", missing)).alias("l_count"), F.max("region_id").alias("region_id"))
    )
    return (
        by_name.join(F.broadcast(regions.select("region_id", F.col("name").alias("region_name"))), "region_id", "left")
        .groupBy(F.col("region_name").alias("name"))
        .agg(exact_ratio(F.sum("l_count"), F.count(F.lit(1)), 1).alias("avg_lang_count_per_country"))
        .orderBy(F.desc_nulls_first("avg_lang_count_per_country"), F.asc_nulls_last("name"))
    )


def national_day_extremes(countries: DataFrame) -> DataFrame:
    """Countries on the oldest and on the newest national day, newest first.
    If both days are equal each country appears twice."""
    days = countries.select("name", "national_day")
    bounds = countries.agg(F.min("national_day").alias("lo"), F.max("national_day").alias("hi"))
    oldest = days.where(F.col("national_day") == bounds.select("lo").scalar())
    newest = days.where(F.col("national_day") == bounds.select("hi").scalar())
    return oldest.unionByName(newest).orderBy(F.desc("national_day"), F.asc_nulls_last("name"))
