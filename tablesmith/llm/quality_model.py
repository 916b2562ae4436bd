"""Text quality as a generalised additive model with pairwise interactions.

A text is described by a dozen counts and shares.  The model adds up one
lookup table for each of them and one for each of a few pairs.  The tables are
learned by cyclic boosting: features take turns, and each turn fits a shallow
tree to what the model still gets wrong and adds a small part of it to that
feature's table.  Scoring is a table lookup and a sum.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .profiles import TextProfile

FEATURES = ("log_words", "log_chars", "word_length", "symbol_share", "capital_share", "digit_share", "mark_share", "exclamation_share", "letter_share", "distinct_share", "repeated_lines", "line_words", "repeated_words")
#: The most labelled rows that training reads.
TRAINING_ROWS = 50_000
THRESHOLD = 0.7


def describe(data: bytes | None) -> list[float]:
    """The features of one whole text; all zero for a null or empty one."""
    t = TextProfile(data)
    words, lines = len(t.words), len(t.lines)
    if not words:
        return [0.0] * len(FEATURES)
    n = t.bytes_by_value
    capitals, small = float(n[65:91].sum()), float(n[97:123].sum())
    letters, marks = capitals + small + float(n[0xC0:].sum()), float(n[33:48].sum() + n[58:65].sum() + n[91:97].sum() + n[123:127].sum())
    return [
        np.log1p(words),
        np.log1p(t.word_chars),
        t.word_chars / words,
        t.n_symbols / words,
        capitals / (capitals + small + 1),
        float(n[48:58].sum()) / t.word_chars,
        marks / words,
        float(n[33]) / words,
        letters / t.word_chars,
        len(set(t.words)) / words,
        t.n_dup_lines / lines,
        np.log1p(words / lines),
        t.repeated_words() / words,
    ]


def _split(gradient: np.ndarray, weight: np.ndarray, least: float) -> int:
    """Where to part bins in two so that the fit gains most; 0: nowhere."""
    g, w = gradient.cumsum(), weight.cumsum()
    ok = (w >= least) & (w[-1] - w >= least)
    gain = np.where(ok, g**2 / (w + 1) + (g[-1] - g) ** 2 / (w[-1] - w + 1) - g[-1] ** 2 / (w[-1] + 1), 0)
    k = int(gain.argmax())
    return k + 1 if gain[k] > 1e-9 else 0


def _tree(gradient: np.ndarray, weight: np.ndarray, least: float, depth: int = 2) -> np.ndarray:
    """A regression tree over ordered bins, as the value of each bin."""
    k = _split(gradient, weight, least) if depth else 0
    if k:
        return np.concatenate([_tree(gradient[:k], weight[:k], least, depth - 1), _tree(gradient[k:], weight[k:], least, depth - 1)])
    return np.full(len(gradient), gradient.sum() / (weight.sum() + 1))


@dataclass
class AdditiveModel:
    """``edges`` part each feature into bins; ``tables`` and ``pair_tables``
    hold what a bin, or a pair of coarse bins, adds to the log-odds."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_tables: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        z = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            z += table[np.searchsorted(self.edges[j], x[:, j], "right")]
        for (i, j), table in self.pair_tables.items():
            z += table[np.searchsorted(self.coarse[i], x[:, i], "right"), np.searchsorted(self.coarse[j], x[:, j], "right")]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 200, rate: float = 0.1, bins: int = 64, pair_bins: int = 8, n_pairs: int = 6) -> AdditiveModel:
    """Boost the feature tables in turn, then those of the ``n_pairs`` pairs
    that explain most of the rest.  Without rows the score is 0.5 throughout,
    with a single label it is close to that label."""
    positive = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(base=float(np.log(positive / (1 - positive))))
    if not 0 < y.sum() < len(y):
        return model
    quantiles = lambda v, k: np.unique(np.quantile(v, np.linspace(0, 1, k + 1)[1:-1]))
    model.edges = [quantiles(x[:, j], bins) for j in range(x.shape[1])]
    model.coarse = [quantiles(x[:, j], pair_bins) for j in range(x.shape[1])]
    at = [np.searchsorted(e, x[:, j], "right") for j, e in enumerate(model.edges)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    z, least = np.full(len(y), model.base), max(2.0, len(y) / 2000)

    def step(cells: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
        p = 1 / (1 + np.exp(-z))
        size = int(np.prod(shape))
        g = np.bincount(cells, y - p, size).reshape(shape)
        w = np.bincount(cells, p * (1 - p), size).reshape(shape)
        if len(shape) == 1:
            return rate * _tree(g, w, least * 0.05)
        k = _split(g.sum(1), w.sum(1), 0.1)  # a cut on the first feature, then one on the second in each half
        return rate * np.concatenate([np.broadcast_to(_tree(part_g.sum(0), part_w.sum(0), 0.1, 1), part_g.shape) for part_g, part_w in ((g[:k], w[:k]), (g[k:], w[k:])) if len(part_g)])

    for _ in range(rounds):
        for j, cells in enumerate(at):
            change = step(cells, model.tables[j].shape)
            model.tables[j] += change
            z += change[cells]

    wide = [np.searchsorted(e, x[:, j], "right") for j, e in enumerate(model.coarse)]
    residual, found = y - 1 / (1 + np.exp(-z)), []
    for i in range(x.shape[1]):
        for j in range(i):
            shape = (len(model.coarse[i]) + 1, len(model.coarse[j]) + 1)
            cells = wide[i] * shape[1] + wide[j]
            sums, sizes = np.bincount(cells, residual, shape[0] * shape[1]), np.bincount(cells, minlength=shape[0] * shape[1])
            found.append((float((sums**2 / (sizes + 1)).sum()), i, j, shape, cells))
    best = sorted(found, key=lambda f: -f[0])[:n_pairs]
    model.pair_tables = {(i, j): np.zeros(shape) for _, i, j, shape, _ in best}
    for _ in range(rounds // 4):
        for _, i, j, shape, cells in best:
            change = step(cells, shape)
            model.pair_tables[i, j] += change
            z += change.ravel()[cells]
    return model


def is_held_out(id_col: str) -> Column:
    """A quarter of the ids, by checksum, that training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit the model to labelled texts outside the held-out quarter.

    At most ``max_rows`` labels are used, drawn by a hash of the id, so the
    label table sent to the executors and the features sent back are bounded
    by that parameter.  Null labels and labels without a text are left out.
    """
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~is_held_out(id_col)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label")).orderBy(F.xxhash64("_id"), "_id").limit(max_rows)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([describe(t.as_py()) for t in texts], pa.list_(pa.float64()))

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("_text"))
    rows = texts.join(F.broadcast(chosen), "_id").select("_id", "_label", features("_text").alias("x")).toPandas().sort_values("_id")
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(x, rows["_label"].to_numpy(float))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """The model's score of a text column, between 0 and 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array([describe(t.as_py()) for t in texts], float).reshape(-1, len(FEATURES))))

    return score(text.cast("binary"))


def score_documents(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``id_col``, held_out, score and predicted (1 from ``threshold`` on) of
    every row.  Only the text counts for the score; null and empty texts score
    as texts without words.  Repeated rows and null ids come back as given,
    other columns are not read."""
    scored = docs.select(id_col, quality_score(F.col(text_col), model).alias("score"))
    return scored.select(id_col, is_held_out(id_col).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, train_quality_model(docs, read_table(spark, data_dir, "labels")))
