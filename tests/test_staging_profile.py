"""Profiling jobs against their SQL statements, plus brute-force checks of
the key search on small hand-made tables."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablesmith.operators import dependencies, profile
from tablesmith.plans import staging_profile as sp

from .conftest import assert_same_rows, duck_rows, spark_rows

ORDERED = [
    (sp.key_duplicates, sp.KEY_DUPLICATES_SQL),
    (sp.duplicate_rows, sp.DUPLICATE_ROWS_SQL),
    (sp.candidate_key_check, sp.CANDIDATE_KEY_CHECK_SQL),
    (sp.candidate_key_search, sp.CANDIDATE_KEY_SEARCH_SQL),
    (sp.fd_check, sp.FD_CHECK_SQL),
    (sp.partial_dependency_check, sp.PARTIAL_DEPENDENCY_CHECK_SQL),
    (sp.distinct_terms, sp.DISTINCT_TERMS_SQL),
]
UNORDERED = [
    (sp.repeated_rows_all, sp.REPEATED_ROWS_ALL_SQL),
    (sp.dedup_view, sp.DEDUP_VIEW_SQL),
    (sp.distinct_outcomes, sp.DISTINCT_OUTCOMES_SQL),
    (sp.column_widths, sp.COLUMN_WIDTHS_SQL),
    (sp.fd_discovery, sp.FD_DISCOVERY_SQL),
    (sp.staging_profile, sp.STAGING_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
def test_profile_matches_sql_in_order(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(data_dir, sql), ordered=True)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", UNORDERED, ids=[j.__name__ for j, _ in UNORDERED])
def test_profile_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(data_dir, sql))


def brute_force_minimal_keys(pdf: pd.DataFrame) -> set[tuple[str, ...]]:
    cols = list(pdf.columns)
    rows = pdf.drop_duplicates()
    unique = [
        s
        for k in range(0, len(cols) + 1)
        for s in combinations(cols, k)
        if (len(rows) <= 1 if not s else not rows.duplicated(subset=list(s)).any())
    ]
    return {s for s in unique if not any(set(t) < set(s) for t in unique)}


def brute_force_dependencies(pdf: pd.DataFrame) -> set[tuple[tuple[str, ...], str]]:
    cols, rows = list(pdf.columns), [tuple(r) for r in pdf.drop_duplicates().itertuples(index=False)]
    found = set()
    for size in range(len(cols)):
        for lhs in combinations(range(len(cols)), size):
            groups = {}
            for r in rows:
                groups.setdefault(tuple(r[i] for i in lhs), []).append(r)
            for rhs in set(range(len(cols))) - set(lhs):
                holds = all(len({r[rhs] for r in g}) == 1 for g in groups.values())
                if holds and not any(set(part) < set(lhs) and to == rhs for part, to, _ in found):
                    found.add((lhs, rhs, any(len(g) > 1 for g in groups.values())))
    return {(tuple(cols[i] for i in lhs), cols[rhs]) for lhs, rhs, shared in found if shared}


@pytest.mark.parametrize(
    "rows",
    [
        [(1, "a", None, "x"), (1, "b", None, "x"), (2, "a", "p", "x"), (2, "a", "q", "y"), (1, "a", None, "x")],
        [(1, 1, 1, 1), (1, 2, 2, 1), (2, 1, 2, 2), (2, 2, 1, 3), (3, 3, 3, 1)],
        [(1, None, 1, 1), (1, None, 2, 2), (1, 5, 1, 2), (None, None, None, None)],
        [(1, 1, 1, 1)],
    ],
)
def test_minimal_keys_equal_brute_force(spark, rows):
    cols = ["a", "b", "c", "d"]
    pdf = pd.DataFrame(rows, columns=cols, dtype=object)
    df = spark.createDataFrame(rows, "a int, b string, c string, d string")
    coded = dependencies.code_columns(df, cols)
    assert set(map(tuple, dependencies.minimal_keys(coded))) == brute_force_minimal_keys(pdf)
    assert {(tuple(lhs), rhs) for lhs, rhs in dependencies.minimal_dependencies(coded)} == brute_force_dependencies(pdf)


def test_dependencies_of_wider_tables_equal_brute_force(spark):
    rng = random.Random(4)
    rows = [(a, a % 3, rng.choice([None, 1, 2]), b, a * b % 5, 7) for a in range(12) for b in range(rng.randrange(5))]
    cols = list("abcdef")
    coded = dependencies.code_columns(spark.createDataFrame(rows, "a int, b int, c int, d int, e int, f int"), cols)
    pdf = pd.DataFrame(rows, columns=cols, dtype=object)
    assert {(tuple(lhs), rhs) for lhs, rhs in dependencies.minimal_dependencies(coded)} == brute_force_dependencies(pdf)
    assert dependencies.minimal_dependencies(coded.limit(0)) == []


def mixed_rows() -> list[tuple]:
    """Rare and common values side by side, nulls and repeated rows."""
    rng = random.Random(8)
    rows = []
    for a in range(1500):
        day, name = rng.randrange(400), rng.choice(["none", f"p{rng.randrange(900)}"])
        rows += [(a, day, name, rng.choice(["x", None]), day % 7) for _ in range(rng.choice([1, 1, 2, 3]))]
    return rows + rows[:50]


MIXED = "a int, day int, name string, kind string, week int"


def test_keys_of_rare_and_common_values_equal_brute_force(spark):
    pdf = pd.DataFrame(mixed_rows(), columns=["a", "day", "name", "kind", "week"], dtype=object)
    coded = dependencies.code_columns(spark.createDataFrame(mixed_rows(), MIXED), list(pdf.columns))
    assert set(map(tuple, dependencies.minimal_keys(coded))) == brute_force_minimal_keys(pdf)
    rows = dependencies.MeetingRows(coded)
    assert any(c is None for c in rows.common) and any(c is not None and len(c) for c in rows.common)


def test_rows_move_once_per_column_however_many_sets_are_tested(spark, monkeypatch):
    pdf = pd.DataFrame(mixed_rows(), columns=["a", "day", "name", "kind", "week"], dtype=object)
    coded = dependencies.code_columns(spark.createDataFrame(mixed_rows(), MIXED), list(pdf.columns))
    moved, meet = [], dependencies.MeetingRows.meet
    monkeypatch.setattr(dependencies.MeetingRows, "meet", lambda *a: moved.append(meet(*a)) or moved[-1])
    dependencies.AgreeSets(coded).test(set(range(32)))
    assert len(moved) == 1 and 0 < moved[0].count() <= 5 * len(pdf)
    # the trial on part of the values must not change what is found
    monkeypatch.setattr(dependencies, "TRIAL_ROWS", 300)
    assert {(tuple(lhs), rhs) for lhs, rhs in dependencies.minimal_dependencies(coded)} == brute_force_dependencies(pdf)


def test_claims_meet_few_rows_first_and_ten_times_more_each_time(spark, monkeypatch):
    pdf = pd.DataFrame(mixed_rows(), columns=["a", "day", "name", "kind", "week"], dtype=object)
    coded = dependencies.code_columns(spark.createDataFrame(mixed_rows(), MIXED), list(pdf.columns))
    shares, test = [], dependencies.AgreeSets.test
    monkeypatch.setattr(dependencies.AgreeSets, "test", lambda self, masks, share=1.0: shares.append(share) or test(self, masks, share))
    monkeypatch.setattr(dependencies, "TRIAL_ROWS", len(pdf) / 100)
    assert {(tuple(lhs), rhs) for lhs, rhs in dependencies.minimal_dependencies(coded)} == brute_force_dependencies(pdf)
    assert sorted(set(shares)) == pytest.approx([0.01, 0.1, 1]) and shares == sorted(shares)


def test_texts_that_spell_numbers_stand_for_themselves(spark):
    texts = ["1", "01", " 1", "1\n", "-1", "+1", "\u0661", "1.0", "0", "", None, "9" * 18, "9" * 19]
    codes = [r["t"] for r in dependencies.code_columns(spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1), ["t"]).collect()]
    assert len(set(codes)) == len(texts)
    assert sorted(c for c in codes if 0 <= c < 1 << 62) == [0, 1, int("9" * 18)]


def test_neighbours_are_told_apart_when_their_mixed_numbers_are_equal(monkeypatch):
    codes = [np.array([1, 2, 1, 3]), np.array([5, 5, 6, 5])]
    monkeypatch.setattr(dependencies, "MIXER", np.uint64(0))  # every row gets the number 0
    assert dependencies.neighbours_agree(codes, 1).tolist() == [1]
    assert dependencies.neighbours_agree(codes, 2).tolist() == [2]


def test_fanouts_of_rare_and_common_values_equal_brute_force(spark):
    pdf = pd.DataFrame(mixed_rows(), columns=["a", "day", "name", "kind", "week"], dtype=object).fillna("null")
    coded = dependencies.code_columns(spark.createDataFrame(mixed_rows(), MIXED), list(pdf.columns))
    found = {(r["lhs"], r["rhs"]): r["max_fanout"] for r in dependencies.column_fanouts(coded).collect()}
    assert found == {(a, b): pdf.groupby(a)[b].nunique().max() for a in pdf for b in pdf if a != b}
    assert dependencies.MeetingRows(coded).meet({i: F.lit(True) for i in range(5)}).count() <= 5 * len(pdf)


def test_shared_prefixes_equal_brute_force(spark):
    pdf = pd.DataFrame(mixed_rows(), columns=["a", "day", "name", "kind", "week"], dtype=object).drop_duplicates()
    for cols in (["kind", "name", "day", "week", "a"], ["name", "a", "kind", "day", "week"]):
        coded = dependencies.code_columns(spark.createDataFrame(mixed_rows(), MIXED).distinct(), cols)
        expected = [int((pdf.groupby(cols[:k], dropna=False).size() > 1).sum()) for k in range(1, 6)]
        assert dependencies.shared_prefixes(coded) == expected


def test_whole_rows_move_before_they_are_grouped(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/report_products.parquet")
    for grouped in (profile.deduplicate(rows), profile.deal_rows(rows).groupBy(*rows.columns).count()):
        plan = grouped._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange") :]


def test_split_tables_hold_each_fact_once(spark, sf001, tmp_path):
    tables = {tuple(r["columns"]): (r["key_column"], r["n_rows"]) for r in sp.schema_split(spark, sf001, str(tmp_path / "t")).collect()}
    assert tables["product_code", "description"] == ("product_code", 44)
    assert tables[tuple(sp.KEY4)][0] is None
    assert len(os.listdir(tmp_path / "t")) == len(tables)


def test_minimal_candidate_keys_on_staging(spark, sf001):
    got = {tuple(r["columns"]) for r in sp.minimal_candidate_keys(spark, sf001).collect()}
    pdf = pd.read_parquet(f"{sf001}/report_products.parquet").astype(object)
    pdf = pdf.where(pdf.notna(), None)
    # brute force only over the small lattice the spark search claims, plus its neighbours
    rows = pdf.drop_duplicates()
    for key in got:
        assert not rows.duplicated(subset=list(key)).any(), key
        for c in key:
            sub = [x for x in key if x != c]
            assert not sub or rows.duplicated(subset=sub).any(), (key, c)
    assert tuple(sp.KEY4) in got


def test_grow_key_stops_at_first_unique_prefix(spark, sf01):
    rows = sp.candidate_key_search(spark, sf01).collect()
    assert [r["n_cols"] for r in rows] == list(range(1, len(rows) + 1))
    assert rows[-1]["is_unique"] and not any(r["is_unique"] for r in rows[:-1])


def test_dedup_view_is_published_and_replaced(spark, sf001, sf01):
    sp.dedup_view(spark, sf001)
    small = spark.table(sp.DISTINCT_VIEW).count()
    sp.dedup_view(spark, sf01)
    assert spark.table(sp.DISTINCT_VIEW).count() > small


def test_split_keeps_inner_empty_elements(spark):
    df = spark.createDataFrame([("a, , b,c",), ("",), (None,)], "t string")
    got = [r["element"] for r in profile.elements(df, "t").collect()]
    assert got == ["a", "", "b,c"]


def test_publishing_counts_the_copies_of_each_row(spark):
    rows = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "k string, v int")
    counted = profile.publish_distinct(rows, "counted_rows", count_name="n")
    assert sorted((r["k"], r["n"]) for r in counted.collect()) == [("a", 2), ("b", 1)]
    assert spark.table("counted_rows").columns == ["k", "v"] and spark.table("counted_rows").count() == 2
