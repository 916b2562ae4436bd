"""Groups of linked things and of reports on one event, against plain Python."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import duckdb
import pytest

from tablesmith.operators.components import linked_groups
from tablesmith.operators.report_groups import duplicate_report_groups


def leads(links):
    """The smallest member of each linked thing's group."""
    up = {}

    def top(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        up[high] = low
    return {x: top(x) for x in up}


def expected_groups(rows):
    """(report, group, size) from rows (report, date, product, terms)."""
    fold = lambda s: " ".join(s.split()).lower()
    dates, products, terms = defaultdict(set), defaultdict(set), defaultdict(set)
    for report, date, product, listed in rows:
        dates[report] |= {date} - {None}
        products[report] |= {fold(product)} if product is not None else set()
        terms[report] |= {fold(t) for t in (listed or "").split(", ")} - {""}
    met = defaultdict(set)
    for report in dates:
        for date in dates[report]:
            for product in products[report]:
                met[date, product].add(report)
    links = []
    for reports in met.values():
        for a in reports:
            links += [(a, b) for b in reports if a < b and terms[a] and 2 * len(terms[a] & terms[b]) >= len(terms[a] | terms[b])]
    lead = leads(links)
    sizes = defaultdict(int)
    for x in lead.values():
        sizes[x] += 1
    return sorted((r, g, sizes[g]) for r, g in lead.items())


def test_linked_groups(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 160)]
    links = chain + [(500, i) for i in range(501, 540)] + [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    links = [(a, b) for a, b in links if a != b]
    rng.shuffle(links)
    odd = [(None, 7), (7, None), (8, 8)]
    got = linked_groups(spark.createDataFrame(links + odd + links[:5], "x long, y long"), "x", "y")
    assert {r["node"]: r["lead"] for r in got.collect()} == leads(links)
    assert got.count() == len(leads(links))
    assert linked_groups(spark.createDataFrame([], "x string, y string"), "x", "y").count() == 0


def made_up_rows():
    """Invented reports: few dates, products and terms, so that many nearly agree."""
    rng = random.Random(11)
    days = [None, datetime.date(2020, 1, 1), datetime.date(2020, 1, 2)]
    names = ["Bar", " bar ", "BAR  two", "bar two", "tea", "", None]
    terms = ["Rash", "rash", "NAUSEA", "Death", "cough ", "fever", "pain", "chills", "", " "]
    rows = []
    for _ in range(400):
        listed = rng.choice([None, "", ", ".join(rng.choices(terms, k=rng.randint(1, 7)))])
        rows.append((f"R{rng.randrange(170)}", rng.choice(days), rng.choice(names), listed))
    return rows + rows[:30]


def test_report_groups_equal_brute_force(spark):
    rows = made_up_rows()
    # With few reports linked, a lost or extra link changes the groups.
    for given in (rows, rows[:60], rows[60:150], []):
        df = spark.createDataFrame([*given, (None, rows[0][1], "tea", "Rash")], "report_id string, event_date date, product string, case_meddra_preferred_terms string")
        assert sorted(map(tuple, duplicate_report_groups(df).collect())) == expected_groups(given)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_report_groups_of_the_tables(spark, request, folder):
    path = f"{request.getfixturevalue(folder)}/report_products.parquet"
    rows = duckdb.sql(f"SELECT report_id, event_date, product, case_meddra_preferred_terms FROM '{path}' WHERE report_id IS NOT NULL").fetchall()
    expected = expected_groups(rows)
    assert expected
    assert sorted(map(tuple, duplicate_report_groups(spark.read.parquet(path)).collect())) == expected
