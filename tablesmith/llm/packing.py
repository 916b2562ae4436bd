"""Packing tokenized documents into training sequences of a fixed length.

Which pieces share a sequence depends on their lengths alone, so the problem
is solved on the length histogram, which has as many entries as a sequence has
tokens however large the corpus is:

1. Configuration linear program.  A configuration is a multiset of lengths
   that fits one sequence, full or not; the program covers all pieces with as
   few configurations as it can.  Each length has a price, its share of a
   sequence times a multiplicative weight that rises while the length lags
   behind the others.  A knapsack dynamic program finds the configurations of
   the highest price, and their uses are added up over many rounds of prices.
2. Rounding.  Uses are rounded down and the program is solved again for the
   pieces left, until no configuration is used a whole time.  The few pieces
   that remain are packed best-fit, largest first.

Spark then numbers the pieces of each length and looks up, for each number,
the sequence and the offset that the solution gives it.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..workspace import materialize

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
#: How byte-level tokenizers part a text before they merge bytes.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_WORDS = 600_000
#: Their vocabularies write each byte as a character: printable ones as themselves, the rest from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARS = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class TokenBytes(dict):
    """Token ids of texts as little-endian unsigned 32-bit numbers.

    A byte-level tokenizer merges within the parts of ``SPLIT`` only, so ids
    are kept for each part seen and most parts of a text are looked up.
    ``tokenizer_json`` is a byte-level vocabulary without a normalizer."""

    def __init__(self, tokenizer_json: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        byte_of = {ord(c): b for b, c in BYTE_CHARS.items()} | {b: b for b in _PRINTABLE}
        added = self.tokenizer.get_added_tokens_decoder()
        ranks = {bytes(byte_of[ord(c)] for c in t): i for t, i in self.tokenizer.get_vocab(False).items() if i not in added}
        # Ids of these vocabularies are in the order of their merges, which is all that merging needs.
        self.merge = Encoding("parts", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self.special = [t.content for t in added.values()]

    def __missing__(self, part: str) -> bytes:
        merged = self.merge(part.encode())
        ids = self[part] = struct.pack(f"<{len(merged)}I", *merged)
        return ids

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, SPLIT.findall(text)))


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: full sequences, before
    them what is left over."""
    first = n_tokens % capacity
    bounds = ([0] if first else []) + list(range(first, n_tokens, capacity))
    return [(a, b - a) for a, b in zip(bounds, [*bounds[1:], n_tokens])]


def tokenize(docs: DataFrame, tokenizer_json: str, id_col: str, text_col: str, capacity: int, keep_ids: bool) -> DataFrame:
    """The pieces of all documents.  ``part`` is the task that made a piece and
    ``nth`` counts the task's earlier pieces of the same length."""
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # one vocabulary file
    id_type = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "piece", "start", "length", "ids_crc32", "part", "nth", *["ids"] * keep_ids]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens, part, seen = TokenBytes(sent.value), TaskContext.get().partitionId(), defaultdict(int)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                rows, owner, ids = [], [], []
                for i, text in enumerate(batch.column(1)):
                    data = tokens.encode(text.as_py() or "") + end
                    for k, (start, n) in enumerate(cut(len(data) // 4, capacity)):
                        piece = data[4 * start : 4 * (start + n)]
                        rows.append((k, start, n, zlib.crc32(piece), part, seen[n]))
                        owner.append(i)
                        seen[n] += 1
                        if keep_ids:
                            ids.append(np.frombuffer(piece, "<i4"))
                columns = [*zip(*rows), *[ids] * keep_ids]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), *(pa.array(c, t) for c, t in zip(columns, types))], names)

    schema = f"`{id_col}` {id_type}, piece int, start long, length long, ids_crc32 long, part int, nth long" + ", ids array<int>" * keep_ids
    return docs.select(id_col, F.col(text_col).alias("_text")).mapInArrow(run, schema)


def best_values(price: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack: for each size up to ``capacity`` the highest price of lengths
    that together fit it, and one of these lengths, 0 if none fits.
    ``price[l]`` is the price of length l, 0 if none is left."""
    lengths = np.flatnonzero(price)[::-1]
    first = np.searchsorted(-lengths, -np.arange(capacity + 1))
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for size in range(int(lengths[-1]), capacity + 1):
        fitting = lengths[first[size] :]
        value = best[size - fitting] + price[fitting]
        k = int(value.argmax())
        best[size], last[size] = value[k], fitting[k]
    return best, last


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """(times, lengths) of sequences packed best-fit, largest first.  Equal
    sequences are handled together, so the work follows the number of lengths."""
    room: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            free = next((r for r in range(length, capacity) if room.get(r)), None)
            if free is None:
                each = capacity // length
                n, rest = divmod(left, each)
                for times, k in ((n, each), (1 if rest else 0, rest)):
                    if times:
                        room[capacity - k * length].append((times, [length] * k))
                break
            times, held = room[free].pop()
            used = min(times, left)
            room[free - length].append((used, [*held, length]))
            if times > used:
                room[free].append((times - used, held))
            left -= used
    return [x for entries in room.values() for x in entries]


def cover(counts: np.ndarray, capacity: int, rounds: int = 32, slack: float = 0.01) -> dict[tuple[int, ...], float]:
    """How often the program uses each configuration, up to a common factor.

    In each round every length leads the best configuration that holds it, and
    those within ``slack`` of the highest price are used as far as the counts
    go.  Uses count from the middle on, when the prices have settled."""
    lengths, uses = np.flatnonzero(counts)[::-1], defaultdict(float)
    weight, tokens = np.zeros(capacity + 1), counts * np.arange(capacity + 1)
    for t in range(rounds):
        price = np.where(counts > 0, np.arange(capacity + 1) * np.exp(weight), 0)
        best, last = best_values(price, capacity)
        room = counts.astype(float)
        value = price[lengths] + best[capacity - lengths]
        for length in lengths[value >= (1 - slack) * best[capacity]].tolist():
            config, size = [length], capacity - length
            while last[size]:
                config.append(int(last[size]))
                size -= config[-1]
            need = {k: config.count(k) for k in config}
            times = min(room[k] / n for k, n in need.items())
            if times <= 0:
                continue
            for k, n in need.items():
                room[k] -= times * n
            if 2 * t >= rounds:
                uses[tuple(sorted(config, reverse=True))] += times
        done = 1 - room[lengths] / counts[lengths]
        weight[lengths] += (np.average(done, weights=tokens[lengths]) - done) / (1 + t) ** 0.75
    return uses


def round_down(counts: np.ndarray, capacity: int, by_mean: bool) -> list[tuple[int, list[int]]]:
    """A solution in whole numbers.  Uses are scaled so that no length is used
    up early or, ``by_mean``, so that lengths are used up on average."""
    left, solution = counts.astype(np.int64).copy(), []
    while left.any():
        uses, total = cover(left, capacity), np.zeros(capacity + 1)
        for config, times in uses.items():
            np.add.at(total, list(config), times)
        held = np.flatnonzero(left)
        covered = total[held] / left[held]
        scale = np.average(covered, weights=left[held] * held) if by_mean else covered.max()
        before = len(solution)
        for config, used in sorted(uses.items(), key=lambda u: -u[1]):
            times = min(int(used / scale + 1e-9), *(int(left[k]) // config.count(k) for k in {*config}), counts.sum())
            if times:
                solution.append((int(times), list(config)))
                np.subtract.at(left, list(config), times)
        if len(solution) == before:
            break
    return solution + best_fit(left, capacity)


def solve(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """(times, lengths) of sequences that hold ``counts[l]`` pieces of each
    length l, in as few sequences as found.  Few distinct lengths round best
    one way, many the other."""
    return min((round_down(counts, capacity, by_mean) for by_mean in (False, True)), key=lambda s: sum(times for times, _ in s))


def places(solution: list[tuple[int, list[int]]], capacity: int) -> tuple[np.ndarray, ...]:
    """The solution as runs, sorted by length and number: pieces of one length
    numbered from ``first`` on lie in consecutive sequences from ``sequence``
    on, all at ``offset``."""
    rows, used, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for times, lengths in solution:
        offset = 0
        for length in lengths:
            rows.append((length, int(used[length]), sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def pack_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    A document is its token ids and an end mark; only those longer than a
    sequence are cut.  Returns a row for each piece: ``id_col``, piece, start
    (its document's ids before it), length, ids_crc32, sequence_id, offset,
    and ids if ``keep_ids``.  Null and empty texts are an end mark alone.
    Repeated rows and null ids are packed like any other, an empty table
    gives an empty one, and other columns are not read.
    """
    pieces = materialize(tokenize(docs, tokenizer_json, id_col, text_col, capacity, keep_ids))
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row for each length up to capacity
        counts[r["length"]] = r["n"]
    length, first, sequence, offset = places(solve(counts, capacity), capacity)
    starts = (length << 44) + first

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        key, number = np.asarray(lengths), np.asarray(numbers)
        run = np.searchsorted(starts, (key << 44) + number, "right") - 1
        return pa.StructArray.from_arrays([pa.array(sequence[run] + number - first[run]), pa.array(offset[run])], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["length", "part"]).withColumn("_place", place("length", F.col("before") + F.col("nth")))
    return placed.select(id_col, "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset", *["ids"] * keep_ids)


def training_sequences(pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row for each sequence: sequence_id, ids, and the documents in it
    with their offsets, from pieces packed with ``keep_ids``."""
    held = F.sort_array(F.collect_list(F.struct("offset", F.col(id_col).alias("doc_id"), "piece", "ids")))
    rows = pieces.groupBy("sequence_id").agg(held.alias("held"))
    return rows.select("sequence_id", F.flatten("held.ids").alias("ids"), F.transform("held", lambda x: F.struct(x["doc_id"].alias("doc_id"), x["piece"].alias("piece"), x["offset"].alias("offset"))).alias("documents"))


def read_tokenizer(path: str | None = None) -> str:
    """The vocabulary file's text; by default that of TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their sequence and offset."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_tokenizer())
