"""Analytical operators over the geography tables.

Fact rows (yearly statistics, language links) are first reduced to one row
per country (or per country and year) by aggregation, which runs map-side;
only then are they joined to countries and to the fixed-size region,
continent and language tables (broadcast).  Per-group rankings use a
``rank() <= k`` filter, which Spark plans with a partial per-partition
group limit before the shuffle, so no task sorts a whole large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _country_year_population(country_stats: DataFrame) -> DataFrame:
    """One row per (country_id, year) with its largest non-null population;
    pairs without any are dropped."""
    return (
        country_stats.groupBy("country_id", "year")
        .agg(F.max("population").alias("population"))
        .where(F.col("population").isNotNull())
    )


def _year_values(country_stats: DataFrame, year: int) -> DataFrame:
    """Per country, the largest non-null population and gdp of ``year``."""
    return (
        country_stats.where(F.col("year") == year)
        .groupBy("country_id")
        .agg(F.max("population").alias("population"), F.max("gdp").alias("gdp"))
    )


def population_yearly_change(country_stats: DataFrame) -> DataFrame:
    """Change in population since the country's previous reported year.

    The window runs over one row per (country, year), so a partition holds
    at most one row per calendar year, however many raw rows a country has."""
    per_year = _country_year_population(country_stats)
    w = Window.partitionBy("country_id").orderBy("year")
    return per_year.select(
        "country_id",
        "year",
        "population",
        F.lag("year").over(w).alias("prev_year"),
        (F.col("population").cast("long") - F.lag("population").over(w).cast("long")).alias("change"),
    )


def fill_yearly_gaps(country_stats: DataFrame, columns: tuple[str, ...] = ("population", "gdp")) -> DataFrame:
    """One row per country and year, from the country's first year to its last,
    over the years that any country has.  A missing value between two reported
    ones lies on the straight line between them, rounded to a whole number,
    halves away from zero; ``<column>_filled`` marks it.  Of several values of
    a year the largest counts.

    The windows run over one row per calendar year of a country."""
    reported = country_stats.groupBy("country_id", "year").agg(*(F.max(c).alias(c) for c in columns))
    spans = reported.groupBy("country_id").agg(F.min("year").alias("first"), F.max("year").alias("last"))
    years = country_stats.agg(F.array_sort(F.collect_set("year")).alias("years"))  # calendar years
    every = F.lit(years.first()["years"] or []).cast("array<int>")
    grid = spans.select("country_id", F.explode(F.filter(every, lambda y: y.between(F.col("first"), F.col("last")))).alias("year"))
    rows = grid.join(reported, ["country_id", "year"], "left")
    by_year = Window.partitionBy("country_id").orderBy("year")
    before, after = by_year.rowsBetween(Window.unboundedPreceding, -1), by_year.rowsBetween(1, Window.unboundedFollowing)
    values, marks = [], []
    for c in columns:
        known = F.when(F.col(c).isNotNull(), F.struct("year", F.col(c).cast("decimal(20,0)").alias("value")))
        low, high = F.last(known, ignorenulls=True).over(before), F.first(known, ignorenulls=True).over(after)
        span = high["year"] - low["year"]
        total = low["value"] * (high["year"] - F.col("year")) + high["value"] * (F.col("year") - low["year"])
        line = F.signum(total).cast("int") * F.floor((2 * F.abs(total) + span) / (2 * span))
        values.append(F.coalesce(F.col(c), line.cast(country_stats.schema[c].dataType)).alias(c))
        marks.append((F.col(c).isNull() & line.isNotNull()).alias(f"{c}_filled"))
    return rows.select("country_id", "year", *values, *marks)


def gdp_per_capita_top(
    continents: DataFrame, regions: DataFrame, countries: DataFrame, country_stats: DataFrame, year: int = 2018, k: int = 3
) -> DataFrame:
    """The ``k`` countries of each continent with the highest GDP per
    person in ``year``; ties share a rank and may give more rows."""
    values = _year_values(country_stats, year).where(
        F.col("gdp").isNotNull() & F.col("population").isNotNull() & (F.col("population") != 0)
    )
    hierarchy = F.broadcast(
        regions.select("region_id", "continent_id").join(
            continents.select("continent_id", F.col("name").alias("continent")), "continent_id"
        )
    )
    per_country = (
        values.join(countries.select("country_id", "name", "region_id"), "country_id")
        .join(hierarchy, "region_id")
        .select(
            "continent",
            "country_id",
            "name",
            (F.col("gdp").cast("double") / F.col("population").cast("double")).alias("gdp_per_capita"),
        )
    )
    w = Window.partitionBy("continent").orderBy(F.desc("gdp_per_capita"))
    return per_country.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def _known_links(country_languages: DataFrame, countries: DataFrame, languages: DataFrame | None) -> DataFrame:
    """Distinct (country, language) links to existing countries (and
    languages), with whether any of the link rows is official."""
    links = country_languages.groupBy("country_id", "language_id").agg(
        F.max((F.col("official") == 1).cast("int")).alias("official_any")
    )
    links = links.join(countries.select("country_id"), "country_id", "left_semi")
    if languages is not None:
        links = links.join(F.broadcast(languages.select("language_id")), "language_id", "left_semi")
    return links


def language_reach(
    languages: DataFrame, country_languages: DataFrame, countries: DataFrame, country_stats: DataFrame, year: int = 2018
) -> DataFrame:
    """Per language: countries speaking it, countries where it is official,
    and their summed population in ``year``."""
    links = _known_links(country_languages, countries, None)
    pop = _year_values(country_stats, year).select("country_id", "population")
    per_language = (
        links.join(pop, "country_id", "left")
        .groupBy("language_id")
        .agg(
            F.count(F.lit(1)).alias("n_countries"),
            F.sum("official_any").cast("long").alias("n_official"),
            F.sum("population").cast("long").alias("population_2018"),
        )
    )
    return languages.select("language_id", "language").join(per_language, "language_id", "left").select(
        "language_id",
        "language",
        F.coalesce("n_countries", F.lit(0)).cast("long").alias("n_countries"),
        F.coalesce("n_official", F.lit(0)).cast("long").alias("n_official"),
        "population_2018",
    )


def region_area_reconciliation(region_areas: DataFrame, regions: DataFrame, countries: DataFrame) -> DataFrame:
    """Listed region areas against the summed areas of each region's countries, by exact name."""
    per_region = countries.groupBy("region_id").agg(F.sum("area").alias("area"))
    summed = (
        per_region.join(F.broadcast(regions.select("region_id", "name")), "region_id")
        .groupBy(F.col("name").alias("region_name"))
        .agg(F.sum("area").cast("decimal(20,2)").alias("country_area"))
    )
    listed = region_areas.select("region_name", F.col("region_area").alias("listed_area"))
    return listed.join(summed, "region_name", "full").select(
        "region_name",
        "listed_area",
        "country_area",
        (F.col("listed_area") - F.col("country_area")).cast("decimal(21,2)").alias("difference"),
    )


def region_summary(
    regions: DataFrame,
    continents: DataFrame,
    countries: DataFrame,
    country_languages: DataFrame,
    languages: DataFrame,
    country_stats: DataFrame,
    year: int = 2018,
) -> DataFrame:
    """One row per region: countries, summed population in ``year`` and
    distinct existing languages spoken."""
    pop = _year_values(country_stats, year).select("country_id", "population")
    per_country = countries.select("country_id", "region_id").join(pop, "country_id", "left")
    by_region = per_country.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("n_countries"), F.sum("population").cast("long").alias("population_2018")
    )
    links = _known_links(country_languages, countries, languages).join(
        countries.select("country_id", "region_id"), "country_id"
    )
    langs = links.select("region_id", "language_id").distinct().groupBy("region_id").agg(
        F.count(F.lit(1)).alias("n_languages")
    )
    named = regions.select("region_id", F.col("name").alias("region"), "continent_id").join(
        F.broadcast(continents.select("continent_id", F.col("name").alias("continent"))), "continent_id", "left"
    )
    return (
        named.join(by_region, "region_id", "left")
        .join(langs, "region_id", "left")
        .select(
            "region_id",
            "region",
            "continent",
            F.coalesce("n_countries", F.lit(0)).cast("long").alias("n_countries"),
            "population_2018",
            F.coalesce("n_languages", F.lit(0)).cast("long").alias("n_languages"),
        )
    )


def continent_language_diversity(
    continents: DataFrame, regions: DataFrame, countries: DataFrame, country_languages: DataFrame, languages: DataFrame
) -> DataFrame:
    """Distinct existing languages spoken, and official somewhere, per continent."""
    links = _known_links(country_languages, countries, languages)
    placed = links.join(countries.select("country_id", "region_id"), "country_id").join(
        F.broadcast(regions.select("region_id", "continent_id")), "region_id"
    )
    per_language = placed.groupBy("continent_id", "language_id").agg(F.max("official_any").alias("official"))
    counts = per_language.groupBy("continent_id").agg(
        F.count(F.lit(1)).alias("n_languages"), F.sum("official").cast("long").alias("n_official")
    )
    return continents.select("continent_id", "name").join(counts, "continent_id", "left").select(
        "continent_id",
        "name",
        F.coalesce("n_languages", F.lit(0)).cast("long").alias("n_languages"),
        F.coalesce("n_official", F.lit(0)).cast("long").alias("n_official"),
    )


def country_profile(
    countries: DataFrame,
    regions: DataFrame,
    continents: DataFrame,
    country_languages: DataFrame,
    languages: DataFrame,
    country_stats: DataFrame,
) -> DataFrame:
    """One flat row per country: region and continent names, sorted
    distinct language names, latest year with a population and that
    population."""
    names = (
        country_languages.select("country_id", "language_id")
        .distinct()
        .join(F.broadcast(languages.select("language_id", "language")), "language_id")
        .where(F.col("language").isNotNull())
        .groupBy("country_id")
        .agg(F.array_sort(F.collect_set("language")).alias("languages"))
    )
    latest = (
        _country_year_population(country_stats)
        .groupBy("country_id")
        .agg(F.max(F.struct("year", "population")).alias("l"))
        .select("country_id", F.col("l.year").alias("latest_year"), F.col("l.population").alias("latest_population"))
    )
    places = F.broadcast(
        regions.select("region_id", F.col("name").alias("region"), "continent_id").join(
            continents.select("continent_id", F.col("name").alias("continent")), "continent_id", "left"
        )
    )
    return (
        countries.select("country_id", "name", "region_id")
        .join(places, "region_id", "left")
        .join(names, "country_id", "left")
        .join(latest, "country_id", "left")
        .select(
            "country_id",
            "name",
            "region",
            "continent",
            F.coalesce("languages", F.array().cast("array<string>")).alias("languages"),
            "latest_year",
            "latest_population",
        )
    )
