"""References, misspellings, filled gaps, the alphabetical register and the
refreshed view against plain versions."""

from __future__ import annotations

import datetime
import decimal
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tablesmith.operators import geography_analysis, profile, reports
from tablesmith.operators.deliveries import mark_delivered
from tablesmith.operators.references import discover_references
from tablesmith.operators.spelling import misspelling_candidates
from tablesmith.plans import deliveries, quality, staging_profile
from tablesmith.schemas import STAGING
from tablesmith.sources.tables import delivery_lines, geography_tables

from .conftest import assert_same_rows, duck_rows, spark_rows


def plain_references(tables) -> set[tuple]:
    kinds = {int: "whole", decimal.Decimal: "decimal", datetime.date: "date", str: "text"}
    columns = {(t, c): [r[c] for r in df.collect()] for t, df in tables.items() for c in df.columns}
    found = set()
    for child, values in columns.items():
        held = [v for v in values if v is not None]
        for parent, keys in columns.items():
            if child != parent and held and keys and None not in keys and len(set(keys)) == len(keys) and kinds[type(held[0])] == kinds[type(keys[0])]:
                known = set(keys)
                orphans = sum(v not in known for v in held)
                if 20 * orphans <= len(held):
                    found.add((*child, *parent, len(held), orphans, len(keys), len(known & set(held))))
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_references_match_a_plain_search(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = {tuple(r) for r in quality.foreign_key_discovery(spark, data_dir).collect()}
    assert found == plain_references(geography_tables(spark, data_dir))
    assert ("countries", "region_id", "regions", "region_id") in {r[:4] for r in found}


def test_references_of_empty_tables_and_nulls(spark):
    none = spark.createDataFrame([], "id int, name string")
    some = spark.createDataFrame([(1, None), (2, None)], "id long, other string")
    assert [tuple(r)[:4] for r in discover_references({"none": none, "some": some}).collect()] == []


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_misspellings_match_a_plain_search(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("aéB ") for _ in range(rng.randrange(0, 5)))
    rows = [(word(), rng.choice([None, "", ", ".join(word() for _ in range(rng.randrange(1, 4)))])) for _ in range(150)]
    fold = lambda s: " ".join(s.split()).lower()
    counts = Counter()
    for product, terms in rows:
        counts["product", fold(product)] += 1
        counts.update({("term", fold(t)) for t in (terms or "").split(", ")})
    values = sorted((k for k in counts if k[1]), key=lambda k: (k[0], k[1].encode()))
    expected = {(c, a, b, counts[c, a], counts[c, b]) for i, (c, a) in enumerate(values) for d, b in values[i + 1 :] if c == d and one_edit(a, b)}
    got = [tuple(r) for r in misspelling_candidates(spark.createDataFrame(rows, "product string, case_meddra_preferred_terms string")).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected


def test_yearly_gaps_are_filled(spark, odd):
    table = geography_tables(spark, odd)["country_stats"]
    best = defaultdict(lambda: [None, None])
    for r in table.collect():
        now = best[r["country_id"], r["year"]]
        for i, v in enumerate((r["population"], r["gdp"])):
            now[i] = v if now[i] is None or (v is not None and v > now[i]) else now[i]
    expected = []
    years = sorted({y for _, y in best})
    for country in {c for c, _ in best}:
        own = [y for c, y in best if c == country]
        for year in (y for y in years if min(own) <= y <= max(own)):
            row, marks = [country, year], []
            for i in (0, 1):
                value = best[country, year][i] if (country, year) in best else None
                known = [(y, best[country, y][i]) for y in own if best[country, y][i] is not None]
                low, high = max((k for k in known if k[0] < year), default=None), min((k for k in known if k[0] > year), default=None)
                marks.append(value is None and bool(low and high))
                if marks[-1]:
                    exact = Fraction(int(low[1])) + Fraction(int(high[1]) - int(low[1])) * (year - low[0]) / (high[0] - low[0])
                    value = int(abs(exact) + Fraction(1, 2)) * (1 if exact >= 0 else -1)
                row.append(value)
            expected.append((*row, *marks))
    got = [(r[0], r[1], r[2], None if r[3] is None else int(r[3]), r[4], r[5]) for r in geography_analysis.fill_yearly_gaps(table).collect()]
    assert_same_rows(got, [(a, b, c, None if d is None else int(d), e, f) for a, b, c, d, e, f in expected])


def test_register_follows_the_alphabet(spark):
    names = ["Rwanda", "Réunion", "Romania", "Réunion", None, "romania", "Cote Verde", "Coteau", None]
    table = spark.createDataFrame(list(enumerate(names)), "country_id long, name string")
    got = {r["country_id"]: r["position"] for r in reports.country_register(table).collect()}
    assert got == {6: 1, 7: 2, 1: 3, 3: 3, 5: 5, 2: 6, 0: 7, 4: 8, 8: 8}
    assert [r["name"] for r in reports.first_countries(table, 4, "UNICODE").collect()][2:] == ["Réunion", "Réunion"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refreshed_view_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    changes = deliveries.dedup_view_refresh(spark, data_dir)
    assert_same_rows(spark_rows(changes), duck_rows(data_dir, deliveries.DEDUP_VIEW_REFRESH_SQL))
    view = spark.table(staging_profile.DISTINCT_VIEW)
    assert_same_rows(spark_rows(view), list(set(duck_rows(data_dir, deliveries.STAGING_REPORT_MERGE_SQL))))
    assert deliveries.refresh_distinct_view(view, delivery_lines(spark, data_dir), "refreshed_again").isEmpty()


def test_refresh_leaves_rows_of_other_reports_where_they_are(spark):
    made_up = [[i if f.name == "report_id" else None for f in STAGING.struct.fields] for i in ("1", "2", None)]
    view = spark.createDataFrame(made_up, STAGING.struct.__class__([f.__class__(f.name, f.dataType) for f in STAGING.struct.fields]))
    marked = mark_delivered(view, view.where("report_id = '2'"))
    kept = marked.where("not is_delivered")
    new = view.where("report_id = '2'").withColumn("product", F.lit("TEA"))
    published = profile.publish_distinct(new.unionByName(new), "partly_refreshed", known=kept)
    assert set(kept.inputFiles()) <= set(published.inputFiles())
    assert sorted((r["report_id"] or "", r["product"]) for r in published.collect()) == [("", None), ("1", None), ("2", "TEA")]
