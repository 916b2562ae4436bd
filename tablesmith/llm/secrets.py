"""Scanning documents for secrets, each distinct text once.

Texts are addressed by their SHA-256 digest.  A ledger table records which
digest was scanned under which version of the rules and what was found, so a
run scans only pairs the ledger has not seen: new texts, or all texts once
the rules change.  Findings are joined back to every row that holds the text.
"""

from __future__ import annotations

import hashlib
import os
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..sources.tables import read_table
from ..workspace import materialize, run_dir


@dataclass(frozen=True)
class SecretRule:
    """``hint`` is a cheap test that any text with a match passes; group
    ``value`` of a match must have at least ``least`` characters."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 0
    hint: str = ""
    flags: int = re.ASCII


RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, flags=re.ASCII | re.IGNORECASE),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 18, "AKIA"),
    SecretRule("hex", r"[0-9a-f]{16,}", 0, 16),
    SecretRule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----", 0, 0, "PRIVATE KEY"),
    SecretRule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 0, "eyJ"),
    SecretRule("login", r"[a-z][a-z0-9+.-]{1,20}://[^\s:/@]{1,64}:[^\s:/@]{1,128}@", 0, 0, "://"),
)
#: Kinds whose spans are digested on their own.
BASE_KINDS = ("assign", "access", "hex")


def rules_version(rules: tuple[SecretRule, ...]) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(text: str, rules: tuple[SecretRule, ...] = RULES) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start, then in the rules' order."""
    found = []
    for k, r in enumerate(rules):
        if r.hint in text:
            found += [(m.start(), k, m.end()) for m in re.finditer(r.pattern, text, r.flags) if len(m[r.value]) >= r.least]
    return [(rules[k].kind, start, end) for start, k, end in sorted(found)]


def _scan(rules: tuple[SecretRule, ...]):
    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py() or "", rules)] for t in texts], kind)

    return scan


def _table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a completely written table lies at ``path``."""
    jvm = spark.sparkContext._jvm
    mark = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


class ScanLedger:
    """Findings by text digest and rule version, one folder for each run.

    A run's folder counts once it is complete, so a stopped run leaves nothing
    behind that a later one would trust."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _runs(self) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        runs = [s.getPath().toString() for s in fs.listStatus(root)] if fs.exists(root) else []
        return [r for r in runs if _table_exists(self.spark, r)]

    def read(self, version: str) -> DataFrame:
        """blob and spans of every text scanned under ``version``."""
        schema = "blob binary, version string, spans array<struct<kind: string, start: int, end: int>>"
        runs = self._runs()
        rows = self.spark.read.schema(schema).parquet(*runs) if runs else self.spark.createDataFrame([], schema)
        return rows.where(F.col("version") == version).select("blob", "spans")

    def append(self, rows: DataFrame, version: str) -> None:
        rows.select("blob", F.lit(version).alias("version"), "spans").write.parquet(os.path.join(self.path, f"run-{len(self._runs()):08d}-{os.urandom(4).hex()}"))


def text_digest(text) -> F.Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def scan_documents(docs: DataFrame, ledger: ScanLedger, id_col: str = "doc_id", text_col: str = "text", rules: tuple[SecretRule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Scan the texts that ``ledger`` lacks and add them to it.

    Returns two tables: (``id_col``, blob) of every row of ``docs``, and
    (blob, spans) of every scanned text that holds a secret.  Which rows are
    copies is settled on digests, so texts are not shuffled while the list of
    copies is small enough to send around.  Null counts as an empty text.
    Repeated rows are listed as often as they occur, rows without an id are
    scanned on their own, and other columns are not read."""
    version = rules_version(rules)
    digest = text_digest(F.col(text_col))
    paths = materialize(docs.select(id_col, digest.alias("blob")))
    first = paths.groupBy("blob").agg(F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").select("blob", "_first")
    copies = materialize(paths.join(first, "blob").where(F.col(id_col) > F.col("_first")).select(F.col(id_col).alias("_id"), "blob").distinct())
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), digest.alias("blob"))
    todo = texts.join(broadcast_if_small(copies), ["_id", "blob"], "left_anti").join(broadcast_if_small(ledger.read(version).select("blob")), "blob", "left_anti")
    ledger.append(todo.select("blob", _scan(rules)("_text").alias("spans")).dropDuplicates(["blob"]), version)
    return paths, ledger.read(version).where(F.size("spans") > 0)


def _digest_text(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summarize_secrets(paths: DataFrame, findings: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Findings of every row: counts of the base kinds, the checksum of their
    spans, and all spans as text."""
    none = F.expr("cast(array() as array<struct<kind: string, start: int, end: int>>)")
    rows = paths.join(broadcast_if_small(findings), "blob", "left").select(id_col, F.coalesce("spans", none).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return rows.select(id_col, *map(count, BASE_KINDS), F.sha2(_digest_text(base).cast("binary"), 256).alias("base_sha256"), _digest_text(F.col("spans")).alias("spans"))


def redact(text: F.Column, spans: F.Column, mark: str = "[secret]") -> F.Column:
    """``text`` with each span, or run of overlapping spans, replaced by ``mark``."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state, span):
        fresh = F.concat(state["done"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(F.when(span["start"] >= state["at"], fresh).otherwise(state["done"]).alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    return F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.lit(2**31 - 1))))


def redact_documents(docs: DataFrame, findings: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the spans of ``findings`` masked; columns stay as they are."""
    found = findings.select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans"))
    rows = docs.join(broadcast_if_small(found), text_digest(docs[text_col]) == F.col("_blob"), "left")
    masked = F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(redact(F.col(text_col), F.col("_spans")))
    return rows.withColumn(text_col, masked).select(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Secrets in every document.  With a ``ledger_dir`` that earlier runs
    used, only texts new to it are scanned."""
    ledger = ScanLedger(spark, ledger_dir or run_dir(spark, "secret-ledger"))
    return summarize_secrets(*scan_documents(read_table(spark, data_dir, "documents"), ledger))
