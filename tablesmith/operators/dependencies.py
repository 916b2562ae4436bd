"""Keys and functional dependencies found in the data.

Each value is first replaced by a whole number, so every later step compares
and moves numbers instead of texts.  Rows that agree on a set of columns agree
on each of its columns, so it's enough that rows with one equal value *meet* in
a task: there every set with that column is tested without moving rows again.
Rows meet at the first column of a set whose value is rare.  Where all values
are common there are few combinations, which are aggregated before they move.

Questions about sets of columns have as many answers as there are subsets, and
are settled by *agree sets*, the columns on which two rows are equal:

1. Rows that share values are compared in a small sample.  Their agree sets
   rule out most column sets.
2. The smallest sets that are left are tested.  Rows that break a claim return
   the columns on which they agree, which rules out more.  This is repeated
   until every claim that is left holds, on part of the values first and then
   on all rows.  Only sets of columns travel to the Spark driver, never rows
   beyond the sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..workspace import materialize

#: Rows compared for each column before the search starts.
SAMPLE_ROWS = 1500
#: Rows read to tell common values from rare ones.
COUNTED_ROWS = 100_000
#: Share of the rows from which on a value is common.
COMMON_SHARE = 0.001
#: All values of a column with at most this many are common.
FEW_VALUES = 10_000
#: Rows that meet in one task, on average.
TASK_ROWS = 250_000
#: Rows on which claims are tested first.  What is left open is tested on ten
#: times as many, and so on to all rows.
TRIAL_ROWS = 30_000
#: An odd number that spreads the bits of a code.
MIXER = np.uint64(0x9E3779B97F4A7C15)


def _code(df: DataFrame, name: str, seed: int) -> tuple[Column, bool]:
    """(whole number that stands for a value, whether it is a hash)."""
    kind, null = df.schema[name].dataType, F.lit(1 << 62)
    if isinstance(kind, (T.ByteType, T.ShortType, T.IntegerType)):
        return F.coalesce(F.col(name).cast("long"), null), False
    if isinstance(kind, T.DateType):
        return F.coalesce(F.unix_date(name).cast("long"), null), False
    if isinstance(kind, T.DecimalType) and kind.precision + kind.scale <= 18:
        return F.coalesce((F.col(name) * 10**kind.scale).cast("long"), null), False
    hashed = F.xxhash64(name, F.lit(seed)).bitwiseOR(F.lit(-1 << 63))  # negative, and so no number that a text spells
    if isinstance(kind, T.StringType):
        hashed = F.when(F.col(name).rlike(r"\A(0|[1-9][0-9]{0,17})\z"), F.col(name).try_cast("long")).otherwise(hashed)
    return F.when(F.col(name).isNull(), null).otherwise(hashed), True


def code_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """The rows of ``cols``, each value as a whole number: equal numbers mean
    equal values, and null is a value.  Numbers are the values themselves
    where these are short or spell a number, else hashes (below 0) that a
    comparison of all distinct values has shown to be free of collisions."""
    seed = 0
    while True:
        codes = [_code(df, c, seed) for c in cols]
        hashed = [F.struct(F.lit(i).alias("i"), code.alias("code"), F.col(c).cast("string").alias("value")) for i, (c, (code, is_hash)) in enumerate(zip(cols, codes)) if is_hash]
        clashes = df.select(F.inline(F.array(*hashed))).where("code < 0").distinct().groupBy("i", "code").agg(F.count(F.lit(1)).alias("n")).where("n > 1") if hashed else None
        if clashes is None or clashes.isEmpty():
            return materialize(df.select(*(code.alias(c) for c, (code, _) in zip(cols, codes))))
        seed += 1


def _matrix(batches: list[pa.RecordBatch], n_cols: int) -> list[np.ndarray]:
    table = pa.Table.from_batches(batches)
    return [table.column(i).to_numpy() for i in range(n_cols)]


class MeetingRows:
    """Coded rows, and the columns at which those with equal values meet."""

    def __init__(self, coded: DataFrame):
        self.coded, self.cols = coded, coded.columns
        sizes = coded.agg(F.count(F.lit(1)), *(F.approx_count_distinct(c) for c in self.cols)).first()
        self.n_rows, distinct = sizes[0], sizes[1:]
        some = coded.sample(min(1.0, COUNTED_ROWS / max(self.n_rows, 1)), seed=1).limit(2 * COUNTED_ROWS).toPandas()
        #: The common values of each column, None if all are.
        self.common: list[np.ndarray | None] = []
        for c, n in zip(self.cols, distinct):
            values, counts = np.unique(some[c].to_numpy(dtype=np.int64), return_counts=True)
            few = n <= min(FEW_VALUES, self.n_rows / 1000)
            self.common.append(None if few else values[counts > max(10, COMMON_SHARE * len(some))])
        #: Columns by number of values, most first.
        self.order = sorted(range(len(self.cols)), key=lambda i: -distinct[i])

    def is_common(self, i: int) -> Column:
        values = self.common[i]
        if values is None:
            return F.lit(True)
        return F.col(self.cols[i]).isin(values.tolist()) if len(values) else F.lit(False)

    def all_common(self, columns: list[int]) -> Column:
        return reduce(Column.__and__, map(self.is_common, columns), F.lit(True))

    def meet(self, where: dict[int, Column], share: float = 1.0) -> DataFrame:
        """A copy of each row for every column in ``where`` whose condition
        holds and whose value is rare, dealt so that equal values of the column
        numbered ``_at`` are in one partition.  ``share`` keeps part of the values, each
        with all its rows."""
        copies = [F.when(~self.is_common(i) & needed, F.lit(i)) for i, needed in where.items()]
        rows = self.coded.select("*", F.explode(F.array_compact(F.array(*copies))).alias("_at"))
        value = F.coalesce(*(F.when(F.col("_at") == i, F.col(self.cols[i])) for i in where))
        if share < 1:
            rows = rows.where(F.pmod(F.xxhash64(value, F.lit(7)), F.lit(1 << 20)) < int(share * (1 << 20)))
        parts = max(ceil(self.n_rows * share * len(where) / TASK_ROWS), self.coded.sparkSession.sparkContext.defaultParallelism)
        return rows.repartition(parts, "_at", value)


def _distinct_pairs(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of two arrays of ranks."""
    width = int(y.max()) + 1
    return np.divmod(np.unique(x * width + y), width)


def _fanouts_of_rare(common: list[np.ndarray | None]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of the distinct values that go with each value, from rows that
    meet: the largest count of the rare values, which have all their rows here,
    and this partition's part of the count for each common one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        *codes, at = _matrix(held, len(common) + 1)
        for i in np.unique(at).tolist():
            here = at == i
            ranked = [np.unique(c[here], return_inverse=True) for c in codes]
            for j, (values, ranks) in enumerate(ranked):
                if j == i:
                    continue
                x, y = _distinct_pairs(ranked[i][1], ranks)
                often = np.ones(len(values), bool) if common[j] is None else np.isin(values, common[j])
                parts = np.bincount(y)[often]
                n = len(parts)
                yield pa.record_batch({
                    "lhs": pa.array([i] + [j] * n, pa.int32()), "rhs": pa.array([j] + [i] * n, pa.int32()), "whole": pa.array([True] + [False] * n),
                    "value": pa.array(np.concatenate([[0], values[often]]).astype(np.int64)), "n": pa.array(np.concatenate([[np.bincount(x).max()], parts]).astype(np.int64)),
                })

    return count


def _common_pairs(common: list[np.ndarray | None]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pairs of common values in each row, without most repeats."""

    def pairs(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked = []
        for i, c in enumerate(_matrix(held, len(common))):
            values, ranks = np.unique(c, return_inverse=True)
            ranked.append((values, ranks, None if common[i] is None else np.isin(values, common[i])[ranks]))
        for (i, (xs, x, x_often)), (j, (ys, y, y_often)) in combinations(enumerate(ranked), 2):
            often = [o for o in (x_often, y_often) if o is not None]
            if often:
                kept = np.logical_and.reduce(often)
                x, y = x[kept], y[kept]
            if len(x):
                a, b = _distinct_pairs(x, y)
                yield pa.record_batch({"a": pa.array(np.full(len(a), i, np.int32)), "b": pa.array(np.full(len(a), j, np.int32)), "x": pa.array(xs[a]), "y": pa.array(ys[b])})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= TASK_ROWS:
                yield from pairs(held)
                held, n = [], 0
        if n:
            yield from pairs(held)

    return read


def column_fanouts(coded: DataFrame) -> DataFrame:
    """For every ordered pair of different columns (lhs, rhs): the largest
    number of distinct rhs values with one lhs value, and whether lhs
    determines rhs.  Rows move once for each column with rare values."""
    rows = MeetingRows(coded)
    cols = coded.columns
    pairs = coded.mapInArrow(_common_pairs(rows.common), "a int, b int, x long, y long").distinct()
    sides = F.array(F.struct(F.col("a").alias("lhs"), F.col("b").alias("rhs"), F.col("x").alias("value")), F.struct(F.col("b").alias("lhs"), F.col("a").alias("rhs"), F.col("y").alias("value")))
    counts = pairs.select(F.inline(sides)).groupBy("lhs", "rhs", "value").agg(F.count(F.lit(1)).alias("n")).select("lhs", "rhs", F.lit(False).alias("whole"), "value", "n")
    rare = {i: F.lit(True) for i, values in enumerate(rows.common) if values is not None}
    if rare:
        counts = counts.unionByName(rows.meet(rare).mapInArrow(_fanouts_of_rare(rows.common), "lhs int, rhs int, whole boolean, value long, n long"))
    each = counts.groupBy("lhs", "rhs", "whole", "value").agg(F.max("n").alias("largest"), F.sum("n").alias("total"))
    names = F.array(*map(F.lit, cols))
    found = each.groupBy("lhs", "rhs").agg(F.max(F.when(F.col("whole"), F.col("largest")).otherwise(F.col("total"))).alias("max_fanout"))
    return found.select(F.get(names, "lhs").alias("lhs"), F.get(names, "rhs").alias("rhs"), "max_fanout", (F.col("max_fanout") == 1).alias("holds"))


def minimal_sets(ruled_out: set[int], within: int, n_cols: int) -> list[int]:
    """The smallest subsets of ``within`` (as bits) that lie in none of the
    column sets ``ruled_out``."""
    masks = np.arange(1 << n_cols)
    largest = [m for m in ruled_out if not any(m != o and m & o == m for o in ruled_out)]
    free = reduce(np.logical_and, [(masks & within & ~m) != 0 for m in largest], masks & ~within == 0)
    smaller = [free[masks & ~(1 << i)] & (masks >> i & 1 == 1) for i in range(n_cols)]
    return masks[free & ~reduce(np.logical_or, smaller)].tolist()


def _bits(cols: list[str], test) -> Column:
    return reduce(Column.bitwiseOR, [F.when(test(c), F.lit(1 << i)).otherwise(0) for i, c in enumerate(cols)])


def neighbours_agree(codes: list[np.ndarray], mask: int) -> np.ndarray:
    """Order the rows so that those equal on the columns ``mask`` are side by
    side; the columns on which such neighbours agree (as bits), each set once."""
    chosen = [c for i, c in enumerate(codes) if mask >> i & 1]
    mixed = np.zeros(len(codes[0]), np.uint64)
    for c in chosen:
        mixed = (mixed ^ c.view(np.uint64)) * MIXER
        mixed ^= mixed >> np.uint64(32)
    order = np.argsort(mixed)
    near = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]])
    agree = _agreement(codes, order[near], order[near + 1])
    if (agree & mask != mask).any():  # different values were mixed to one number
        order = np.lexsort(chosen)  # exact, but slower
        agree = _agreement(codes, order[:-1], order[1:])
        agree = agree[agree & mask == mask]
    return np.unique(agree)


def _agreement(codes: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    agree = np.zeros(len(left), np.int32)
    for i, c in enumerate(codes):
        agree |= (c[left] == c[right]).astype(np.int32) << i
    return agree


def _tests_of_rare(tests: dict[int, list[int]], n_cols: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        *codes, at = _matrix(held, n_cols + 1)
        for i in np.unique(at).tolist():
            here = [c[at == i] for c in codes]
            for mask in tests[i]:
                agree = neighbours_agree(here, mask)
                yield pa.record_batch({"mask": pa.array(np.full(len(agree), mask, np.int32)), "agree": pa.array(agree)})

    return compare


def trial_shares(n_rows: int) -> list[float]:
    """The growing shares of the rows on which claims are tested.  Most claims
    fall on the first, where few rows move."""
    shares = [TRIAL_ROWS / max(n_rows, 1)]
    while shares[-1] < 0.2:
        shares.append(10 * shares[-1])
    return [*shares[:-1], 1.0]


class AgreeSets:
    """Tests of column sets (as bits) on coded rows, and what they teach."""

    def __init__(self, coded: DataFrame):
        self.coded, self.cols = coded, coded.columns
        self.full = (1 << len(self.cols)) - 1
        self.rows = MeetingRows(coded)
        self.known = self._sampled()

    def names(self, mask: int) -> list[str]:
        return [c for i, c in enumerate(self.cols) if mask >> i & 1]

    def _sampled(self) -> set[int]:
        """Agree sets of rows that share a value, from a few values of each
        column.  They only shorten the search."""
        step = max(1, self.rows.n_rows // SAMPLE_ROWS)
        some = [self.coded.where(F.pmod(F.xxhash64(c), F.lit(step)) == 0).limit(SAMPLE_ROWS).withColumn("_part", F.lit(i)) for i, c in enumerate(self.cols)]
        rows = reduce(DataFrame.unionAll, some).toPandas()
        found: set[int] = set()
        for _, part in rows.groupby("_part"):
            values = part[self.cols].to_numpy()
            for i in range(1, len(values)):
                found.update(np.unique((values[i:] == values[i - 1]) @ (1 << np.arange(len(self.cols)))).tolist())
        return found - {self.full}

    def test(self, masks: set[int], share: float = 1.0) -> dict[int, set[int]]:
        """For each of ``masks`` the columns on which different rows agree that
        are equal on the mask; none if no two rows are equal on it.  ``share``
        tests part of the rows."""
        found: dict[int, set[int]] = {m: set() for m in masks}
        tests: dict[int, list[int]] = {}
        needed: dict[int, Column] = {}
        often = []
        for m in sorted(masks):
            before: list[int] = []
            for i in (i for i in self.rows.order if m >> i & 1):
                if self.rows.common[i] is not None:
                    tests.setdefault(i, []).append(m)
                    needed[i] = needed.get(i, F.lit(False)) | self.rows.all_common(before)
                    if not len(self.rows.common[i]):
                        break  # every row has met
                before.append(i)
            else:
                often.append(F.when(self.rows.all_common(before), F.lit(m)))
        results = []
        if tests:
            results.append(self.rows.meet(needed, share).mapInArrow(_tests_of_rare(tests, len(self.cols)), "mask int, agree int"))
        if often:
            part = self.coded if share == 1 else self.coded.sample(share, seed=2)
            sets = part.select("*", F.explode(F.array_compact(F.array(*often))).alias("mask"))
            keys = [F.when(F.col("mask").bitwiseAND(F.lit(1 << i)) != 0, F.col(c)).alias(f"_{c}") for i, c in enumerate(self.cols)]
            groups = sets.groupBy("mask", *keys).agg(*(f(c).alias(f"{k}_{c}") for c in self.cols for k, f in (("lo", F.min), ("hi", F.max))))
            results.append(groups.select("mask", _bits(self.cols, lambda c: F.col(f"lo_{c}") == F.col(f"hi_{c}")).alias("agree")))
        if results:
            for r in reduce(DataFrame.unionAll, results).where(F.col("agree") != self.full).distinct().collect():
                found[r["mask"]].add(r["agree"])
                self.known.add(r["agree"])
        return found

    def settle(self, claims: Callable[[set[int]], list[tuple[int, int]]]) -> list[tuple[int, int, bool]]:
        """The claims (determinant, dependents) that hold on all rows, and
        whether different rows share the determinant.  ``claims`` gives those
        that a set of agree sets leaves open."""
        for share in trial_shares(self.rows.n_rows):
            tested: dict[int, set[int]] = {}
            while True:
                left = claims(self.known)
                tested |= self.test({m for m, _ in left} - tested.keys(), share)
                if all(agree & rhs == rhs for m, rhs in left for agree in tested[m]):
                    break
        return [(m, rhs, bool(tested[m])) for m, rhs in left]


def minimal_keys(coded: DataFrame) -> list[list[str]]:
    """Every smallest set of columns that no two different coded rows agree
    on, fewest columns first."""
    search = AgreeSets(coded)
    keys = search.settle(lambda known: [(m, search.full) for m in minimal_sets(known, search.full, len(search.cols))])
    return [search.names(k) for k, _, _ in sorted(keys, key=lambda k: (k[0].bit_count(), search.names(k[0])))]


def minimal_dependencies(coded: DataFrame) -> list[tuple[list[str], str]]:
    """Every (determinant, dependent) such that the determinant determines the
    column, no smaller part of it does, and different rows share it, so that
    the fact is stored more than once."""
    search = AgreeSets(coded)
    n = len(search.cols)
    open_claims = lambda known: [(m, 1 << i) for i in range(n) for m in minimal_sets({k for k in known if not k >> i & 1}, search.full & ~(1 << i), n)]
    return [(search.names(m), search.cols[rhs.bit_length() - 1]) for m, rhs, shared in search.settle(open_claims) if shared]


def _shared_prefixes_of_rare(n_cols: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        *codes, at = _matrix(held, n_cols + 1)
        for i in np.unique(at).tolist():
            here = [c[at == i] for c in codes]
            by = np.lexsort(here[::-1])
            same, length = np.ones(len(by) - 1, bool), np.zeros(len(by) - 1, int)
            for c in here:
                same &= c[by[1:]] == c[by[:-1]]
                length += same
            before = np.concatenate([[0], length[:-1]])
            sizes = range(i + 1, n_cols + 1)
            yield pa.record_batch({"size": pa.array(sizes, pa.int32()), "n": pa.array([int(((length >= k) & (before[: len(length)] < k)).sum()) for k in sizes], pa.int64())})

    return count


def shared_prefixes(coded: DataFrame) -> list[int]:
    """For the first column, the first two, and so on: how many of their values
    several rows share.  The rows must be distinct.  Each row moves once, to
    the first column in which its value is rare."""
    rows = MeetingRows(coded)
    n = len(rows.cols)
    where = {i: rows.all_common(list(range(i))) for i in range(n) if rows.common[i] is not None}
    often = [F.when(rows.all_common(list(range(k))), F.lit(k)) for k in range(1, n + 1)]
    keys = [F.when(F.col("size") > i, F.col(c)).alias(f"_{c}") for i, c in enumerate(rows.cols)]
    groups = coded.select("*", F.explode(F.array_compact(F.array(*often))).alias("size")).groupBy("size", *keys).agg(F.count(F.lit(1)).alias("rows"))
    counts = groups.select("size", (F.col("rows") > 1).cast("long").alias("n"))
    if where:
        counts = counts.unionAll(rows.meet(where).mapInArrow(_shared_prefixes_of_rare(n), "size int, n long"))
    found = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    return [found.get(k, 0) for k in range(1, n + 1)]
