"""Finding passages of benchmark items in documents.

An item is contained where ``width`` of its consecutive words occur in a
document (all of its words, if it has fewer).  Every such window must share
its rarest word with the document, so windows are filed under that word and
its position.  A document's words fetch candidate windows; position and length
rule out those that would not fit, and the rest are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

WINDOW_WORDS = 10
#: Item text that a task indexes at a time.
BLOCK_BYTES = 4_000_000

#: Letters, digits and all characters beyond ASCII make words; A-Z count as a-z.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def split_words(data: bytes | None) -> list[bytes]:
    return (data or b"").translate(_WORD_BYTES).split()


class WindowIndex:
    """Windows of items, by their rarest word."""

    def __init__(self, items: list[tuple[str | None, bytes]], document_counts: dict[bytes, int], width: int):
        self.windows: dict[tuple[bytes, ...], set[str | None]] = defaultdict(set)
        self.by_word: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
        for item, text in items:
            words = split_words(text)
            n = min(width, len(words))
            for at in range(len(words) - n + 1 if n else 0):
                window = tuple(words[at : at + n])
                if window not in self.windows:
                    rarest = min(range(n), key=lambda i: (document_counts.get(window[i], 0), window[i], i))
                    self.by_word[window[rarest]].add((rarest, n))
                self.windows[window].add(item)

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """(start, end) of every window that occurs, in order of start, and the items they are from."""
        spans, items = set(), set()
        for at, word in enumerate(words):
            if word in self.by_word:
                for before, n in self.by_word[word]:
                    start = at - before
                    if start >= 0 and start + n <= len(words) and (window := tuple(words[start : start + n])) in self.windows:
                        spans.add((start, start + n))
                        items |= self.windows[window]
        return sorted(spans), items - {None}


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def read_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark's items in blocks of bounded size."""
    block, size = [], 0
    for r in benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("binary").alias("text")).where("text is not null").toLocalIterator():
        if block and size + len(r["text"]) > block_bytes:
            yield block
            block, size = [], 0
        block.append((r["id"], bytes(r["text"])))
        size += len(r["text"])
    yield block


def count_documents(texts: Column, docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """In how many documents each word of ``vocabulary`` occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = defaultdict(int)
        for batch in batches:
            for text in batch.column(0):
                for w in vocabulary.intersection(split_words(text.as_py())):
                    counts[w] += 1
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    rows = docs.select(texts.cast("binary").alias("_text")).mapInArrow(run, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in rows.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text", width: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> Column:
    """A column for ``docs``: struct of n_words, spans (start and end, in
    words, of each passage taken from ``benchmark``) and items (their ids as
    sorted strings).

    The benchmark is sent to the executors in blocks of ``block_bytes``, and a
    task indexes one block at a time, so its memory does not grow with the
    benchmark.  Null texts have no words.  Items without words are never found,
    those without an id give spans but are not listed, and repeated items count
    once."""
    context = docs.sparkSession.sparkContext
    blocks = []
    for block in read_blocks(benchmark, item_id, item_text, block_bytes):
        vocabulary = frozenset(w for _, text in block for w in split_words(text))
        blocks.append(context.broadcast((block, count_documents(F.col(text_col), docs, vocabulary) if vocabulary else {})))
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))])

    @F.arrow_udf("struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>")
    def find(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = WindowIndex(*blocks[0].value, width) if len(blocks) == 1 else None
        for texts in parts:
            n_words, spans, items = [0] * len(texts), [[] for _ in texts], [set() for _ in texts]
            for block in blocks:
                current = index or WindowIndex(*block.value, width)
                for i, text in enumerate(texts):
                    words = split_words(text.as_py())
                    found, of = current.find(words)
                    n_words[i] = len(words)
                    spans[i] += found
                    items[i] |= of
            yield pa.array([{"n_words": n, "spans": [{"start": a, "end": b} for a, b in merge_spans(s)], "items": sorted(x)} for n, s, x in zip(n_words, spans, items)], kind)

    return find(F.col(text_col).cast("binary"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``: its words, those inside benchmark passages,
    and the items found, with a checksum of their ids.  Repeated rows and null
    ids come back as given, and other columns are not read."""
    found = docs.select(id_col, contamination(docs, benchmark, text_col).alias("found"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    checksum = F.sha2(F.array_join("found.items", ",").cast("binary"), 256)
    return found.select(id_col, "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"), checksum.alias("items_sha256"), (F.size("found.spans") > 0).alias("contaminated"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
