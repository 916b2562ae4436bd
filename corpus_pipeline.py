"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all documents that the
one before it kept; what it returns is written as a table and read again.  All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import decontamination, near_duplicates, packing, quality_model, secrets
from tablesmith.operators.joins import broadcast_if_small
from tablesmith.sources.tables import read_table
from tablesmith.workspace import materialize, run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects.  All stay if it had no
    good and bad texts to learn from."""
    model = quality_model.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    if not model.tables:
        return docs
    return docs.where(quality_model.quality_score(F.col("text"), model) >= quality_model.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 %
    or more of its five-word shingles.  Documents without an id stay."""
    groups = near_duplicates.group_documents(docs, width=5, percent=80)
    extra = materialize(groups.where("doc_id <> component_id").select("doc_id").distinct())
    return docs.join(broadcast_if_small(extra), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.contamination(docs, read_table(spark, data_dir, "benchmark"))
    return docs.where(F.size(found["spans"]) == 0)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark; the documents stay."""
    _, findings = secrets.scan_documents(docs, secrets.ScanLedger(spark, run_dir(spark, "secret-ledger")))
    masked = secrets.redact_documents(docs, findings)
    return masked.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.char_length("text")).cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences."""
    return packing.pack_documents(docs, packing.read_tokenizer(), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``: a row for each piece of a
    document, with its token ids and its place in a training sequence."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
