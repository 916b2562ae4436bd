"""Byte-level BPE: texts to token ids and back.

A vocabulary ranks byte strings, and each comes from merging two that rank
before it.  A text is parted into words, the merges are made in the order of
their ranks in every word, and the ranks of what remains are the token ids.

Words repeat, so they are merged once for many documents:

1. Each task numbers the distinct words of a block of documents and writes the
   documents as lists of these numbers.
2. Spark's higher-order functions look up which tokens occur in a word and fold
   their merges over its bytes, lowest rank first.  The ranks are a literal in
   the plan, bucketed by checksum, so a lookup reads one small map.
3. Documents take the ids of their words by number.  Nothing is shuffled.

Decoding looks up the bytes of each id and concatenates them.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..workspace import materialize

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for texts of Latin letters, which the standard library parts faster.
_LATIN = re.compile(r"[\x00-\xb1\xb4-\xb8\xba\xbb\xbf-ͷ]*")
_SPLIT_LATIN = re.compile(r" ?[^\W\d_]+|'(?:[stmd]|re|ve|ll)| ?\d+| ?(?:[^\w\t-\r \x85\xa0]|_)+|[\t-\r \x85\xa0]+(?![^\t-\r \x85\xa0])|[\t-\r \x85\xa0]+")
#: A block ends with the document that takes it beyond either bound.
BLOCK_WORDS, BLOCK_DISTINCT = 3_000_000, 300_000
#: Longer words are merged with a heap, as folding over them takes time with the square of their length.
FOLDED_BYTES = 400
#: The longest words in the list that is sent to all tasks.
KNOWN_BYTES = 64
BUCKETS = 1 << 12
FIRST = 0x100


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The ranks in a file of ``base64 rank`` lines; by default that of TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def split_words(text: str) -> list[str]:
    return (_SPLIT_LATIN if _LATIN.fullmatch(text) else SPLIT).findall(text)


def merge_bytes(word: bytes, ranks: dict[bytes, int], below: int = 1 << 31) -> list[bytes]:
    """The parts of ``word`` once all merges of a rank under ``below`` are made.
    Neighbours wait in a heap, so long words take little more than linear time."""
    start, after, before = list(range(len(word))), list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
    end = [i + 1 for i in start]
    rank = lambda i: ranks.get(word[i : end[after[i]]], below) if after[i] < len(word) else below
    waiting = [(r, i) for i in start if (r := rank(i)) < below]
    heapq.heapify(waiting)
    while waiting:
        r, i = heapq.heappop(waiting)
        if end[i] == 0 or rank(i) != r:
            continue
        gone = after[i]
        end[i], after[i], end[gone] = end[gone], after[gone], 0
        if after[i] < len(word):
            before[after[i]] = i
        for j in (before[i], i):
            if j >= 0 and (r := rank(j)) < below:
                heapq.heappush(waiting, (r, j))
    return [word[i : end[i]] for i in start if end[i]]


class Vocabulary:
    """Ranks, merges and tokens as constants of a plan.

    ``word`` writes each byte as the character of the same number; ``merged``
    writes each token as one character, numbered from ``FIRST`` on by rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.rank_of, self.longest = ranks, max(map(len, ranks))
        mark = lambda rank: chr(FIRST + rank + (0x800 if FIRST + rank >= 0xD800 else 0))
        buckets: list[dict[str, int] | None] = [None] * (BUCKETS * (self.longest + 1))
        tokens, marks, merges = ([""] * (max(ranks.values()) + 1) for _ in range(3))
        for token, rank in ranks.items():
            tokens[rank], marks[rank] = token.decode("latin-1"), mark(rank)
            at = zlib.crc32(tokens[rank][:2].encode()) % BUCKETS * (self.longest + 1) + len(token)
            buckets[at] = {**(buckets[at] or {}), tokens[rank]: rank}
            parts = merge_bytes(token, ranks, rank)
            merges[rank] = "".join(mark(ranks[p]) for p in parts) if len(parts) == 2 else mark(rank)  # others never come from a merge
        constant = lambda value, kind: F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), kind)
        self.ranks = constant(buckets, "array<map<string, int>>")
        self.tokens, self.marks, self.merges = (constant(x, "array<string>") for x in (tokens, marks, merges))
        self.bytes = "".join(map(chr, range(256))), "".join(mark(ranks[bytes([i])]) for i in range(256))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def encode_words(words: Column, vocabulary: Vocabulary) -> Column:
    """For each of ``words`` (word and, where they are known, ids) the ids of
    its tokens as an array."""
    width = vocabulary.longest + 1

    def encode(word: Column, ranks: Column, merges: Column, marks: Column) -> Column:
        n = F.char_length(word)
        bucket = lambda at: F.crc32(F.substring(word, at, 2).cast("binary")).bitwiseAND(BUCKETS - 1).cast("int") * width
        inside = lambda at: let(bucket(at), lambda b: F.transform(F.sequence(F.lit(2), F.least(n - at + 1, F.lit(width - 1))), lambda size: F.get(ranks, b + size)[F.substring(word, at, size)]))
        found = F.array_sort(F.array_compact(F.flatten(F.transform(F.sequence(F.lit(1), n - 1), inside))))
        merged = F.aggregate(found, F.translate(word, *vocabulary.bytes), lambda text, r: F.replace(text, F.get(merges, r), F.get(marks, r)))
        code = lambda mark: let(F.ascii(mark), lambda c: c - F.when(c >= 0xE000, FIRST + 0x800).otherwise(FIRST))
        whole = F.get(ranks, bucket(F.lit(1)) + F.least(n, F.lit(width - 1)))[word]
        return let(whole, lambda r: F.when(r.isNotNull(), F.array(r)).when(n > 1, F.transform(F.split(merged, ""), code)))

    constants = F.struct(vocabulary.ranks.alias("ranks"), vocabulary.merges.alias("merges"), vocabulary.marks.alias("marks"))
    return let(constants, lambda c: F.transform(words, lambda w: F.coalesce(w["ids"], encode(w["word"], c["ranks"], c["merges"], c["marks"]))))


def decode_words(ids: Column, vocabulary: Vocabulary) -> Column:
    """For each list of token ids their bytes, written as characters."""
    return let(vocabulary.tokens, lambda tokens: F.transform(ids, lambda word: F.array_join(F.transform(word, lambda i: F.get(tokens, i)), "")))


def frequent_words(docs: DataFrame, text_col: str, vocabulary: Vocabulary, documents: int, most: int) -> tuple[dict[str, int], pa.ListArray]:
    """The ``most`` frequent words of about ``documents`` sampled rows, numbered,
    and their token ids.  They only save work: other words are merged where
    they occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(split_words(text.as_py() or ""))
        words = [w for w in counts if len(w.encode()) <= KNOWN_BYTES]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

    sample = docs.select(text_col).sample(min(1.0, documents / max(docs.count(), 1)), seed=1)
    top = materialize(sample.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most).select("word"))
    as_bytes = F.decode(F.col("word").cast("binary"), "ISO-8859-1")
    spread = top.repartition(top.sparkSession.sparkContext.defaultParallelism)
    table = spread.select("word", encode_words(F.array(F.struct(as_bytes.alias("word"), F.lit(None).cast("array<int>").alias("ids"))), vocabulary)[0].alias("ids")).toArrow()
    return {w: i for i, w in enumerate(table["word"].to_pylist())}, table["ids"].combine_chunks()


def number_words(docs: DataFrame, id_col: str, text_col: str, ranks: dict[bytes, int], known: tuple[dict[str, int], pa.ListArray], block_words: int, block_distinct: int) -> DataFrame:
    """Blocks of documents: words (each with its bytes as characters, or with
    its ids where they are known) and docs (id and the numbers of its words)."""
    sent = docs.sparkSession.sparkContext.broadcast((ranks, known))  # one vocabulary file and a bounded list of words
    id_type = docs.schema[id_col].dataType.simpleString()
    ids_type = pa.list_(pa.int32())

    def block(numbers: dict[str, int], ids: list[pa.Array], codes: array, ends: list[int]) -> pa.RecordBatch:
        ranks, (place, place_ids) = sent.value
        found = place_ids.take(pa.array(map(place.get, numbers), pa.int64())).cast(ids_type)
        data = [None if w in place else w.encode() for w in numbers]
        if any(d and len(d) > FOLDED_BYTES for d in data):
            found = pa.array(([ranks[p] for p in merge_bytes(d, ranks)] if d and len(d) > FOLDED_BYTES else f.as_py() for d, f in zip(data, found)), ids_type)
        text = pa.array((d and d.decode("latin-1") for d in data), pa.string())
        words = pa.StructArray.from_arrays([text, found], ["word", "ids"])
        at = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(codes, np.int32) if codes else [], pa.int32()))
        rows = pa.StructArray.from_arrays([pa.concat_arrays(ids), at], ["id", "at"])
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (words, rows)], ["words", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, ids, codes, ends = Numbers(), [], array("i"), [0]
        for batch in batches:
            first = 0
            for i, text in enumerate(batch.column(1)):
                codes.extend(map(numbers.__getitem__, split_words(text.as_py() or "")))
                ends.append(len(codes))
                if len(codes) >= block_words or len(numbers) >= block_distinct:
                    yield block(numbers, [*ids, batch.column(0).slice(first, i + 1 - first)], codes, ends)
                    numbers, ids, codes, ends, first = Numbers(), [], array("i"), [0], i + 1
            if first < batch.num_rows:
                ids.append(batch.column(0).slice(first))
        if ids:
            yield block(numbers, ids, codes, ends)

    return docs.select(id_col, F.col(text_col).alias("_text")).mapInArrow(run, f"words array<struct<word: string, ids: array<int>>>, docs array<struct<id: {id_type}, at: array<int>>>")


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        n = self[word] = len(self)
        return n


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", sample_documents: int = 20_000, known_words: int = 500_000, block_words: int = BLOCK_WORDS, block_distinct: int = BLOCK_DISTINCT) -> DataFrame:
    """``id_col``, ids (the token ids of the whole text, joined by commas) and
    decoded (the bytes that these ids stand for) of every row.

    Null and empty texts have no ids.  Repeated rows and null ids come back as
    given, an empty table gives an empty one, and other columns are not read.
    A text may be as long as Spark allows for a value; it is never cut."""
    known = frequent_words(docs, text_col, vocabulary, sample_documents, known_words)
    blocks = number_words(docs, id_col, text_col, vocabulary.rank_of, known, block_words, block_distinct)

    def texts(ids: Column) -> Column:
        words = F.struct(F.transform(ids, lambda i: F.array_join(i.cast("array<string>"), ",")).alias("ids"), decode_words(ids, vocabulary).alias("bytes"))
        pick = lambda d, of, between: F.array_join(F.transform(d["at"], lambda i: F.get(of, i)), between)
        return let(words, lambda w: F.transform("docs", lambda d: F.struct(d["id"].alias("id"), pick(d, w["ids"], ",").alias("ids"), F.encode(pick(d, w["bytes"], ""), "ISO-8859-1").alias("decoded"))))

    return blocks.select(F.inline(let(encode_words(F.col("words"), vocabulary), texts))).withColumnRenamed("id", id_col)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: the number of its tokens and
    checksums of their ids and of the decoded bytes."""
    rows = encode_documents(read_table(spark, data_dir, "documents"), Vocabulary(read_ranks()))
    commas = F.octet_length("ids") - F.octet_length(F.replace("ids", F.lit(","), F.lit("")))
    n_tokens = F.when(F.col("ids") == "", 0).otherwise(commas + 1)
    return rows.select("doc_id", n_tokens.cast("long").alias("n_tokens"), F.sha2(F.col("ids").cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
