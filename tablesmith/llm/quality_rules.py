"""Rule-based text filtering as a short-circuit cascade.

Each rule rejects texts for one reason.  What a rule costs and how much it
rejects are measured on a sample of the corpus; rules then run in the order of
rejections per second, and a text that one rule rejects never reaches the
next.  The order changes the cost only: a text is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .profiles import TextProfile

SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextProfile], bool]


def _too_many_symbols(t: TextProfile) -> bool:
    return 10 * t.n_symbols > len(t.words)


def _shouting(t: TextProfile) -> bool:
    n = t.bytes_by_value
    capitals, small = int(n[65:91].sum()), int(n[97:123].sum())
    return 3 * capitals > capitals + small


def _exclaiming(t: TextProfile) -> bool:
    return 10 * int(t.bytes_by_value[33]) > len(t.words)


def _repeated_lines(t: TextProfile) -> bool:
    return 10 * t.n_dup_lines > 3 * len(t.lines)


def _word_length(t: TextProfile) -> bool:
    return not 2 * len(t.words) <= t.word_chars <= 20 * len(t.words)


def _few_letters(t: TextProfile) -> bool:
    """More than a fifth of the words hold no letter (any byte from 0x80 on
    counts as part of one)."""
    return 5 * sum(not any(c > 64 and c not in b"[\\]^_`{|}~\x7f" for c in w) for w in t.words) > len(t.words)


RULES = (
    Rule("too_many_symbols", _too_many_symbols),
    Rule("shouting", _shouting),
    Rule("exclaiming", _exclaiming),
    Rule("repeated_lines", _repeated_lines),
    Rule("word_length", _word_length),
    Rule("few_letters", _few_letters),
)


def measure_rules(texts: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> dict[str, tuple[float, float]]:
    """(share rejected, seconds a text) of each rule over about
    ``sample_rows`` texts drawn from all of the one-column table ``texts``."""
    total = texts.count()
    if not total:
        return {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch.column(0).to_pylist()
            for rule in rules:
                profiles = [TextProfile(x) for x in data]
                began = time.perf_counter()
                rejected = sum(rule.rejects(t) for t in profiles)
                took = time.perf_counter() - began
                yield pa.RecordBatch.from_pydict({"rule": [rule.name], "n": [len(data)], "rejected": [rejected], "seconds": [took]})

    sample = texts.sample(min(1.0, sample_rows / total), seed=11)
    rows = sample.mapInArrow(run, "rule string, n long, rejected long, seconds double").groupBy("rule").agg(F.sum("n").alias("n"), F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds"))
    return {r["rule"]: (r["rejected"] / max(r["n"], 1), r["seconds"] / max(r["n"], 1)) for r in rows.collect()}


def order_rules(measured: dict[str, tuple[float, float]], rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """Most rejections per second first; rules without figures keep their place at the end."""

    def gain(rule: Rule) -> float:
        share, seconds = measured.get(rule.name, (0.0, 1.0))
        return share / max(seconds, 1e-9)

    return tuple(sorted(rules, key=gain, reverse=True))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES, min_words: int = 10, max_repeat_percent: int = 20, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    Returns ``id_col``, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and rejected_by (of the rules that
    reject the text, the first in ``rules``; ``base`` for the two fixed limits; null
    for kept texts).  A null or empty text has no words and fails the base.
    Rows are judged one by one, so repeated rows and null ids come back as
    given, other columns are not read, and an empty table gives an empty one.
    """
    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    cascade = order_rules(measure_rules(texts, rules, sample_rows), rules)
    fields = [("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("rejected_by", pa.string())]

    def judge(data: bytes | None) -> tuple:
        t = TextProfile(data)
        n, repeated = len(t.words), t.repeated_words()
        base_failed = n < min_words or 100 * repeated > max_repeat_percent * n
        rejected = not base_failed and any(r.rejects(t) for r in cascade)
        # The cascade's order follows measured times; the reason given must not.
        by = "base" if base_failed else next(r.name for r in rules if r.rejects(t)) if rejected else None
        return n, t.word_chars, t.n_symbols, t.n_dup_lines, repeated, base_failed, by is None, by

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [judge(x.as_py()) for x in batch.column(1)]
            columns = list(zip(*judged)) or [()] * len(fields)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, (_, k) in zip(columns, fields))], [id_col, *(n for n, _ in fields)])

    id_type = docs.schema[id_col].dataType.simpleString()
    out = f"`{id_col}` {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, rejected_by string"
    return docs.select(id_col, F.col(text_col).cast("binary").alias("_text")).mapInArrow(run, out)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule verdict and counts of every document."""
    return judge_documents(read_table(spark, data_dir, "documents"))
