"""Groups of documents that share most of their word shingles.

An exact set-similarity join, built from these steps:

1. Documents with equal shingle sets form one class, and one of them stands
   for it.
2. Shingles get one global order: those that many documents have come last.
   Two sets can only be similar if the beginnings of their ordered sets share
   a few shingles, so documents whose beginnings share too few drop out.
3. Documents that share such a shingle meet in a group named after its
   shortest member.  Groups are dealt out in cells of bounded size.  A cell
   stores its sets in a prefix tree and joins each set with the tree: equal
   beginnings are compared once, and a subtree is left as soon as the words
   that remain cannot make up for those that differ.
4. Cells report a spanning forest of their links, not all pairs.  In groups of
   several cells, documents that are still apart from the group's main
   component meet all others in further cells, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..sources.tables import read_table
from ..workspace import materialize

#: A shingle in the beginnings of more documents than this comes late in the order.
COMMON_DOCUMENTS = 50
#: The most common shingles that are put last; the list is sent to all tasks.
COMMON_SHINGLES = 1_000_000
CELL_DOCUMENTS = 400
_MIX = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_MIX), -1, 1 << 64))
_BLOCK = 1 << 16
_UP, _DOWN = (np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(_BLOCK, f)])) for f in (_MIX, _INVERSE))
#: A number for each byte, the same for A-Z and a-z.
_BYTES = np.array([xxhash.xxh3_64_intdigest(bytes([i]).lower()) for i in range(256)], np.uint64)
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every word: the sum of its bytes' numbers, each times
    a power of an odd factor for its place in the word."""
    text = np.frombuffer(b" " + data + b" ", np.uint8)
    space = _SPACE[text]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if len(text) <= _BLOCK:
        sums = np.cumsum(_BYTES[text] * _UP[: len(text)])
        return (sums[ends - 1] - sums[starts - 1]) * _DOWN[starts]
    hashes, at = [], 0
    while at < len(starts):  # long texts go by blocks of whole words
        upto = max(int(np.searchsorted(ends, starts[at] + _BLOCK - 2)), at + 1)
        part = text[starts[at] : ends[upto - 1]].tobytes()
        hashes.append(word_hashes(part) if len(part) <= _BLOCK - 2 else np.array([xxhash.xxh3_64_intdigest(part.lower())], np.uint64))
        at = upto
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)


def shingle_set(data: bytes | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``width`` words; a
    shorter text is one shingle.  A-Z count as a-z."""
    h = word_hashes(data or b"")
    n = max(len(h) - width + 1, min(len(h), 1))
    s = np.zeros(n, np.uint64)
    for k in range(min(width, len(h))):
        s = (s ^ h[k : k + n]) * _MIX
        s ^= s >> np.uint64(31)
    s.sort()
    return s[np.concatenate([[True], s[1:] != s[:-1]])] if n else s


def rare_first(s: np.ndarray, common: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` elements of the sorted set ``s`` once those in the
    sorted list ``common`` have been put last."""
    if not len(common):
        return s[:n]
    for look in (2 * n, len(s)):
        part = s[:look]
        is_late = common[np.minimum(np.searchsorted(common, part), len(common) - 1)] == part
        early = part[~is_late]
        if len(early) >= n:
            return early[:n]
    return np.concatenate([early, part[is_late]])[:n]


def common_needed(n: int, percent: int) -> int:
    """The least overlap of a set of size n with any similar set."""
    return -(-percent * n // 100)


def beginning(n: int, percent: int) -> int:
    """How much of an ordered set of size n is looked at: similar sets share
    at least ``shared_needed`` shingles there."""
    return min(n, n - common_needed(n, percent) + max(1, n // 25))


def shared_needed(n: int, percent: int) -> int:
    return max(1, common_needed(n, percent) // 25)


class PrefixTree:
    """Ordered sets, stored by their beginnings in steps of ``step`` elements."""

    def __init__(self, sets: list[np.ndarray], n_codes: int, step: int = 16):
        self.sizes = np.array([len(s) for s in sets])
        depth = -(-int(self.sizes.max()) // step)
        padded = np.full((len(sets), depth * step), n_codes, np.int32)
        for i, s in enumerate(sets):
            padded[i, : len(s)] = s
        self.levels, self.paths, node = [], [], np.zeros(len(sets), np.int64)
        for k in range(depth):
            part = padded[:, k * step : (k + 1) * step]
            keys = np.ascontiguousarray(np.column_stack([node.astype(np.int32), part])).view(np.dtype((np.void, 4 * (step + 1)))).ravel()
            _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
            longest, shortest = np.zeros(len(first), np.int64), np.full(len(first), 1 << 40)
            np.maximum.at(longest, inverse, self.sizes)
            np.minimum.at(shortest, inverse, self.sizes)
            self.levels.append((node[first], part[first], np.maximum(longest - (k + 1) * step, 0), shortest))
            self.paths.append(inverse)
            node = inverse

    def similar(self, held: np.ndarray, size: int, percent: int, among: np.ndarray) -> np.ndarray:
        """Indexes of the stored sets similar to a set of ``size`` elements,
        given as flags over all codes.  Only the sets flagged in ``among`` are
        looked for."""
        overlap, alive = np.zeros(1, np.int64), np.ones(1, bool)
        for path, (parent, part, remaining, shortest) in zip(self.paths, self.levels):
            asked = np.zeros(len(parent), bool)
            asked[path[among]] = True
            live = np.flatnonzero(alive[parent] & asked)
            if not len(live):
                return live
            reached, still = np.zeros(len(parent), np.int64), np.zeros(len(parent), bool)
            reached[live] = overlap[parent[live]] + held[part[live]].sum(1)
            best = reached[live] + remaining[live]
            still[live] = (100 + percent) * best >= percent * (size + shortest[live])
            overlap, alive = reached, still
        shared = overlap[path]
        return np.flatnonzero(among & alive[path] & (100 * shared >= percent * (size + self.sizes - shared)))


def link_sets(ids: list, sets: list[np.ndarray], component: list, probe: list[bool], percent: int) -> list[tuple]:
    """Links between sets of different components, as a spanning forest.  Of
    each pair at least one must be a ``probe``."""
    codes, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    coded = np.split(inverse, np.cumsum([len(s) for s in sets])[:-1])
    tree, held = PrefixTree(coded, len(codes)), np.zeros(len(codes) + 1, bool)
    label = np.unique(np.array(component), return_inverse=True)[1]
    waiting = np.ones(len(sets), bool)
    links = []
    for i in np.flatnonzero(probe):
        waiting[i] = False
        among = waiting & (label != label[i])
        if not among.any():
            continue
        held[coded[i]] = True
        for j in tree.similar(held, len(coded[i]), percent, among):
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
                links.append((ids[i], ids[j]))
        held[coded[i]] = False
    return links


def _groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """Runs of rows with equal values in the first ``n_keys`` columns."""
    held: list[pa.RecordBatch] = []
    key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.column_stack([np.asarray(batch.column(i)) for i in range(n_keys)])
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if held and not np.array_equal(keys[a], key):
                yield pa.Table.from_batches(held)
                held = []
            key = keys[a]
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _link_cells(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links within cells.  ``members`` has cell (long), id, component and
    probe.  Sets are made from ``texts`` where they are needed, so they are
    sent once, to their cells, and never stored."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([shingle_set(t.as_py(), width).tobytes() for t in part.column(1)], pa.binary())], ["id", "shingles"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for group in _groups(batches, 1):
            _, ids, component, probe, shingles = (c.to_pylist() for c in group.columns)
            if len(ids) > 1:
                found += link_sets(ids, [np.frombuffer(s, np.uint64) for s in shingles], component, probe, percent)
        yield pa.RecordBatch.from_arrays([pa.array((x[i] for x in found), pa.int64()) for i in (0, 1)], ["a", "b"])

    members = materialize(members)
    sets = texts.join(broadcast_if_small(members.select("id")), "id", "left_semi").mapInArrow(spell, "id long, shingles binary")
    rows = sets.join(broadcast_if_small(members), "id").select("cell", "id", "component", "probe", "shingles")
    return materialize(rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long"))


def connected_components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id reachable) for every id in ``links``
    (a, b).  Each round joins every node to the neighbour that comes first in
    a random order and carries on with the links between those."""
    edges = links.where("a <> b")
    labels = None
    turn = 0
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
        turn += 1
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("rank"), F.col(c).alias("id"))
        to = materialize(both.groupBy("a").agg(F.min(rank("b")).alias("m")).select(F.col("a").alias("node"), F.least("m", rank("a"))["id"].alias("to")))
        small = broadcast_if_small(to)
        if labels is None:
            labels = to.select(F.col("node").alias("id"), F.col("to").alias("label"))
        else:
            labels = labels.join(small, F.col("label") == F.col("node"), "left").select("id", F.coalesce("to", "label").alias("label"))
        ends = edges.join(small, F.col("a") == F.col("node")).select(F.col("to").alias("a"), "b").join(small, F.col("b") == F.col("node")).select("a", F.col("to").alias("b"))
        edges = materialize(ends.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        if edges.isEmpty():
            break
    labels = materialize(labels)
    least = labels.groupBy("label").agg(F.min("id").alias("component"))
    return materialize(labels.join(broadcast_if_small(least), "label").select("id", "component"))


def _join_components(found: DataFrame, links: DataFrame) -> DataFrame:
    """``found`` (id, component) after further ``links`` between its components."""
    if links.isEmpty():
        return found
    of = broadcast_if_small(found)
    ends = links.join(of, F.col("a") == F.col("id"), "left").select(F.coalesce("component", "a").alias("a"), "b").join(of, F.col("b") == F.col("id"), "left").select("a", F.coalesce("component", "b").alias("b"))
    joined = connected_components(materialize(ends)).select(F.col("id").alias("component"), F.col("component").alias("joined"))
    alone = joined.select(F.col("component").alias("id"), "component").join(found.select("id"), "id", "left_anti")
    return materialize(found.unionByName(alone).join(broadcast_if_small(joined), "component", "left").select("id", F.coalesce("joined", "component").alias("component")))


def _common_shingles(firsts: DataFrame, common: int, most: int) -> np.ndarray:
    """Shingles of more than ``common`` documents, the ``most`` frequent at
    most, sorted.  They settle the order only, so the bound costs no links."""
    counted = firsts.select(F.explode("first").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > common)
    rows = counted.orderBy(F.desc("n"), "shingle").limit(most).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def _merge_groups(groups: DataFrame, times: int = 2) -> DataFrame:
    """``groups`` (lead, id, n, k) after each has joined the group that its
    leader has its first leader in; k counts the shingles that brought a
    document there.  Near copies, whose shingles name several leaders, so end
    up in one or two groups instead of many."""
    for _ in range(times):
        first = materialize(groups.groupBy(F.col("id").alias("leader")).agg(F.min("lead").alias("first")))
        joined = groups.join(broadcast_if_small(first), groups["lead.id"] == first["leader"])
        groups = materialize(joined.groupBy(F.col("first").alias("lead"), "id", "n").agg(F.sum("k").alias("k")))
    return groups


def _drop_chance_groups(groups: DataFrame, needed: Column) -> DataFrame:
    """leader and id without the groups that a document is in by chance.

    Similar documents share ``needed`` shingles or more.  If each gives up
    fewer than half as many, one shared shingle is still left to both, so a
    document leaves the groups that hold least of it up to that number."""
    smallest_first = Window.partitionBy("id").orderBy("k", "lead").rowsBetween(Window.unboundedPreceding, 0)
    return groups.withColumn("given_up", F.sum("k").over(smallest_first)).where(2 * F.col("given_up") > needed - 1).select(F.col("lead.id").alias("leader"), "id")


def group_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, percent: int = 85, common: int = COMMON_DOCUMENTS, cell_documents: int = CELL_DOCUMENTS) -> DataFrame:
    """``id_col``, n_shingles and component_id of every row of ``docs``.

    Two documents are linked if their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` or more; component_id is the smallest id
    that links lead to.  ``id_col`` holds whole numbers.  Null and empty texts
    have no shingles and stay alone.  Rows with the same id count as one
    document for their component; rows without an id stay alone, with a null
    component.  Other columns are not read."""
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [shingle_set(t.as_py(), width) for t in part.column(1)]
                first = [s[: beginning(len(s), percent) * 5 // 4].view(np.int64) for s in sets]
                digest = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digest, pa.binary()), pa.array(first, pa.list_(pa.int64()))], ["id", "n", "digest", "first"])

    described = materialize(source.mapInArrow(describe, "id long, n long, digest binary, first array<long>"))
    classes = materialize(described.where("digest is not null and id is not null").groupBy("digest").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("n_rows")))
    late = source.sparkSession.sparkContext.broadcast(_common_shingles(described, common, COMMON_SHINGLES))
    repeated = classes.where("n_rows > 1").select("digest", "head")
    copies = broadcast_if_small(materialize(described.join(repeated, "digest").where("id > head").select("id").distinct()))

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_ones = late.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sizes, firsts = [], []
                for t in part.column(1):
                    s = shingle_set(t.as_py(), width)
                    sizes.append(len(s))
                    firsts.append(rare_first(s, common_ones, beginning(len(s), percent)).view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(firsts, pa.list_(pa.int64()))], ["id", "n", "first"])

    heads = source.where("id is not null").join(copies, "id", "left_anti")
    if not described.where("id is not null").groupBy("id").count().where("count > 1").isEmpty():
        heads = materialize(heads.dropDuplicates(["id"]))
    beginnings = materialize(heads.mapInArrow(begin, "id long, n long, first array<long>").select("id", "n", F.explode("first").alias("shingle")))
    shared = beginnings.groupBy("shingle").agg(F.count(F.lit(1)).alias("k")).where("k > 1").select("shingle")
    meeting = materialize(beginnings.join(broadcast_if_small(materialize(shared)), "shingle"))
    needed = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * percent / 100) / 25))  # shared_needed as a column
    likely = materialize(meeting.groupBy("id", "n").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= needed).select("id"))
    left = meeting.join(broadcast_if_small(likely), "id", "left_semi")
    leaders = left.groupBy("shingle").agg(F.min(F.struct("n", "id")).alias("lead"), F.count(F.lit(1)).alias("k")).where("k > 1").select("shingle", "lead")
    counted = left.join(leaders, "shingle").groupBy("lead", "id", "n").agg(F.count(F.lit(1)).alias("k"))
    groups = materialize(_drop_chance_groups(_merge_groups(materialize(counted)), needed))

    sizes = groups.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / cell_documents).alias("cells"))
    dealt = materialize(groups.join(broadcast_if_small(materialize(sizes)), "leader"))
    deal = F.pmod(F.xxhash64("id", "leader"), F.col("cells"))
    first_cells = dealt.select(F.xxhash64("leader", deal).alias("cell"), "id", F.col("id").alias("component"), F.lit(True).alias("probe"))
    links = _link_cells(first_cells, heads, width, percent)
    found = connected_components(links)

    # Groups of several cells: whoever is apart from the main component meets everybody.
    wide = materialize(dealt.where("cells > 1").join(broadcast_if_small(found), "id", "left").select("leader", "id", "cells", F.coalesce("component", "id").alias("component")))
    if not wide.isEmpty():
        counted = wide.groupBy("leader", "component").agg(F.count(F.lit(1)).alias("k"))
        main = broadcast_if_small(materialize(counted.groupBy("leader").agg(F.max(F.struct("k", "component"))["component"].alias("main"), (F.ceil((F.sum("k") - F.max("k")) / cell_documents)).alias("apart"))))
        known = wide.join(main, "leader").where("apart > 0")
        row, column = F.pmod(F.xxhash64("id", F.lit(1)), F.col("apart")), F.pmod(F.xxhash64("id", F.lit(2)), F.col("cells"))
        spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n).cast("long") - 1))
        cell = lambda: F.xxhash64("leader", "i", "j").alias("cell")
        apart = known.where("component <> main").withColumn("i", row.cast("long")).withColumn("j", spread("cells")).select(cell(), "id", "component", F.lit(True).alias("probe"))
        others = known.withColumn("j", column.cast("long")).withColumn("i", spread("apart")).select(cell(), "id", "component", F.lit(False).alias("probe"))
        met = apart.union(others).groupBy("cell", "id").agg(F.first("component").alias("component"), F.max("probe").alias("probe"))
        found = _join_components(found, _link_cells(met, heads, width, percent))

    heads_of = classes.join(broadcast_if_small(found), classes["head"] == found["id"], "left").select("digest", F.coalesce("component", "head").alias("component"))
    rows = described.select("id", "n", "digest").join(heads_of, "digest", "left")
    own = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.select(F.col("id").cast(id_type).alias(id_col), F.col("n").alias("n_shingles"), own.cast(id_type).alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_documents(read_table(spark, data_dir, "documents"))
