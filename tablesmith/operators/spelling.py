"""Values one letter apart, as candidates for typing errors.

Two such values become equal when a letter is left out: of the longer one, or
of both at the same place.  Each value is filed under what is left of it, so
only values that may be neighbours meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold_text, split_list
from ..schemas import TERMS_COLUMN
from ..workspace import materialize


def one_edit_apart(values: DataFrame, group: str, value: str) -> DataFrame:
    """``group``, a and b for every unordered pair of different values of a
    group where inserting, deleting or replacing one character makes them
    equal; a comes first in binary order.  ``values`` are distinct."""
    v, n = F.col(value), F.char_length(value)
    without = lambda i: F.concat(F.substring(v, F.lit(1), i - 1), F.substring(v, i + 1, n))
    places = F.when(n > 0, F.sequence(F.lit(1), n))
    # 0 and the value itself; the place left out and the rest; -1 and the rest
    whole = F.array(F.xxhash64(F.lit(0), v))
    replaced = F.coalesce(F.transform(places, lambda i: F.xxhash64(i, without(i))), F.array().cast("array<bigint>"))
    shortened = F.array_distinct(F.coalesce(F.transform(places, lambda i: F.xxhash64(F.lit(0), without(i))), F.array().cast("array<bigint>")))
    keyed = materialize(values.select(F.col(group).alias("g"), v.alias("v"), whole.alias("whole"), replaced.alias("replaced"), shortened.alias("shortened")))

    def meet(left: str, right: str) -> DataFrame:
        side = lambda of, name: keyed.select("g", F.col("v").alias(name), F.explode(of).alias("key"))
        return side(left, "a").join(side(right, "b"), ["g", "key"]).select("g", "a", "b")

    pairs = meet("replaced", "replaced").where("a < b").union(meet("whole", "shortened"))
    # keys are hashes, so the letters have the last word
    near = pairs.where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b") == 1))
    return near.select(F.col("g").alias(group), F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def misspelling_candidates(rows: DataFrame) -> DataFrame:
    """Pairs of product names and of symptom terms that are one letter apart
    once folded, with the number of rows that hold each."""
    terms = F.array_distinct(F.transform(split_list(TERMS_COLUMN), fold_text))
    held = rows.select(F.lit("product").alias("column_name"), fold_text("product").alias("spelling")).unionAll(rows.select(F.lit("term"), F.explode(terms)))
    counts = materialize(held.where("spelling <> ''").groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("n_rows")))
    pairs = one_edit_apart(counts, "column_name", "spelling")
    for side in "ab":
        of = counts.select("column_name", F.col("spelling").alias(side), F.col("n_rows").alias(f"n_rows_{side}"))
        pairs = pairs.join(of, ["column_name", side])
    return pairs.select("column_name", F.col("a").alias("spelling_a"), F.col("b").alias("spelling_b"), "n_rows_a", "n_rows_b")
