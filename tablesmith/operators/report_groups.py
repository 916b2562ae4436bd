"""Reports of one event under several report numbers.

Two reports probably describe the same event if they agree on its date, name
a product in common and share at least half of their symptom terms.  Reports
with the same date, product and terms are joined to the first of them.  The
different sets of terms that remain for a date and product meet by their
rarest terms: of the smaller set so many that a large enough overlap must hold
one of them, which keeps common terms from bringing everybody together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold_text, split_list
from ..schemas import TERMS_COLUMN
from ..workspace import materialize
from .components import linked_groups
from .joins import broadcast_if_small
from .keys import assign_ids

EVENT = ["event_date", "product"]


def _term_sets(rows: DataFrame) -> DataFrame:
    """report_id and terms: the numbers of a report's terms, rarest first."""
    lists = rows.select("report_id", TERMS_COLUMN).distinct()
    named = lists.select("report_id", F.explode(F.transform(split_list(TERMS_COLUMN), fold_text)).alias("term"))
    named = materialize(named.where("term <> ''").distinct())
    numbers = assign_ids(named.groupBy("term").agg(F.count(F.lit(1)).alias("n")), ["n", "term"], "number")
    small = broadcast_if_small(numbers.select("term", "number"), known_bytes=numbers.size_bytes)
    return named.join(small, "term").groupBy("report_id").agg(F.array_sort(F.collect_list("number")).alias("terms"))


def _rarest(terms: Column, part: int, whole: int) -> Column:
    """So many of the rarest terms that any ``part``/``whole`` of the set, rounded up, hold one."""
    n = F.size(terms)
    return F.slice(terms, F.lit(1), n - F.ceil(n * part / F.lit(whole)).cast("int") + 1)


def similar_term_sets(sets: DataFrame, percent: int) -> DataFrame:
    """a and b: reports of one date and product whose terms overlap by
    ``percent`` or more of all their terms.  ``sets`` has a row for each
    different set of a date and product."""
    side = lambda name, rarest: sets.select(*EVENT, F.col("report_id").alias(name), F.col("terms").alias(f"terms_{name}"), F.explode(rarest).alias("term"))
    # An overlap of p % of the union is at least 2p / (100 + p) of the smaller set and p % of the larger one.
    smaller, larger = side("a", _rarest(F.col("terms"), 2 * percent, 100 + percent)), side("b", _rarest(F.col("terms"), percent, 100))
    n_a, n_b = F.size("terms_a"), F.size("terms_b")
    ordered = (n_a < n_b) | ((n_a == n_b) & (F.col("a") < F.col("b")))
    met = smaller.join(larger, [*EVENT, "term"]).where(ordered & (100 * n_a >= percent * n_b))
    shared = F.size(F.array_intersect("terms_a", "terms_b"))
    return met.where(100 * shared >= percent * (n_a + n_b - shared)).select("a", "b").distinct()


def duplicate_report_groups(rows: DataFrame, percent: int = 50) -> DataFrame:
    """report_id, group_id and n_reports of every report that is linked to
    another, directly or through others.

    Reports are linked if they share an event date, a product and at least
    ``percent`` of the terms that either names.  Products and terms are
    compared without regard to case and spacing.  group_id is the group's
    first report id.  Reports without a date, product or terms have no links."""
    rows = rows.where("report_id is not null")
    dates = rows.where("event_date is not null").select("report_id", "event_date").distinct()
    products = rows.where("product is not null").select("report_id", fold_text("product").alias("product")).distinct()
    placed = materialize(dates.join(products, "report_id").join(_term_sets(rows), "report_id"))
    sets = materialize(placed.groupBy(*EVENT, "terms").agg(F.min("report_id").alias("first"), F.count(F.lit(1)).alias("n")))
    repeated = broadcast_if_small(materialize(sets.where("n > 1").select(*EVENT, "terms", "first")))
    same = placed.join(repeated, [*EVENT, "terms"]).where("report_id <> first").select(F.col("report_id").alias("a"), F.col("first").alias("b"))
    links = same.unionByName(similar_term_sets(sets.select(*EVENT, "terms", F.col("first").alias("report_id")), percent))
    groups = materialize(linked_groups(links, "a", "b"))
    sizes = broadcast_if_small(materialize(groups.groupBy("lead").agg(F.count(F.lit(1)).alias("n_reports"))))
    return groups.join(sizes, "lead").select(F.col("node").alias("report_id"), F.col("lead").alias("group_id"), "n_reports")
