"""Jobs over delivered quarterly files: parse them into staging rows,
quarantine bad lines, append each file once, merge re-delivered reports,
and check reports for disagreeing fields.

Storage layout of a maintained staging table (``target``)::

    target/rows/batch=<id>/part-*.parquet   appended row batches
    target/loaded/part-*.parquet           manifest: file_name, batch

A batch counts only once its manifest entry exists, and the manifest entry
is written after the rows.  A run stopped in between leaves an unlisted
batch folder that readers skip, and the rerun loads those files again, so
no line is lost or added twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import deliveries as dl
from ..operators.keys import extend_ids
from ..operators.normalize import CaersModel
from ..operators.profile import publish_distinct
from ..schemas import DELIVERY_LINEAGE, DELIVERY_LINES, STAGING, STAGING_COLUMNS
from ..sources.raw_files import load_raw_files
from ..sources.sinks import write_table
from ..sources.tables import delivery_lines, read_table, staging
from ..workspace import materialize, run_dir
from .staging_profile import DISTINCT_VIEW, dedup_view

# Report-level fields that must agree across the rows of one report.
REPORT_FIELDS = [
    "fda_first_received_report_date",
    "event_date",
    "patient_age",
    "age_units",
    "sex",
    "case_meddra_preferred_terms",
    "case_outcome",
]


def load_deliveries(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse delivered lines, write the typed batch and the quarantine of
    failed lines with their reason under ``out_dir``; return both as
    stored."""
    parsed = dl.parse_lines(lines)
    batch = write_table(dl.accepted(parsed), os.path.join(out_dir, "staging_batch"))
    quarantine = write_table(dl.rejected(parsed), os.path.join(out_dir, "quarantine"))
    return batch, quarantine


def delivery_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed staging rows of every delivered line that parses, with lineage."""
    out_dir = out_dir or run_dir(spark, "delivery_load")
    return load_deliveries(delivery_lines(spark, data_dir), out_dir)[0]


def delivery_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delivered lines that fail parsing, each with its first reason."""
    out_dir = out_dir or run_dir(spark, "delivery_rejects")
    return load_deliveries(delivery_lines(spark, data_dir), out_dir)[1]


# --------------------------------------------------------------------------
# Append-once staging table
# --------------------------------------------------------------------------

# The file name under which the rows that a table starts with are listed.
BASE = "<base>"

_MANIFEST_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("batch", T.StringType())]
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _manifest(spark: SparkSession, target: str) -> DataFrame:
    path = os.path.join(target, "loaded")
    if _exists(spark, path):
        return spark.read.schema(_MANIFEST_SCHEMA).parquet(path)
    return spark.createDataFrame([], _MANIFEST_SCHEMA)


def _committed_rows(spark: SparkSession, target: str, fields: list[T.StructField]) -> DataFrame:
    schema = T.StructType([*fields, T.StructField("batch", T.StringType())])
    batches = [r["batch"] for r in _manifest(spark, target).select("batch").distinct().collect()]
    if not batches:
        return spark.createDataFrame([], schema).drop("batch")
    return spark.read.schema(schema).parquet(os.path.join(target, "rows")).where(F.col("batch").isin(batches)).drop("batch")


def read_staging_table(spark: SparkSession, target: str) -> DataFrame:
    """The rows of the committed batches of a maintained staging table."""
    return _committed_rows(spark, target, STAGING.struct.fields)


def _commit_batch(rows: DataFrame, files: DataFrame, target: str, rejected: DataFrame | None = None) -> None:
    """Store rows and failed lines in folders named after a new batch, then
    list the batch."""
    batch = uuid.uuid4().hex
    rows.write.parquet(os.path.join(target, "rows", f"batch={batch}"))
    if rejected is not None:
        rejected.write.parquet(os.path.join(target, "quarantine", f"batch={batch}"))
    files.select("file_name").distinct().withColumn("batch", F.lit(batch)).write.mode("append").parquet(
        os.path.join(target, "loaded")
    )


def append_delivered_files(spark: SparkSession, base: DataFrame, lines: DataFrame, target: str) -> DataFrame:
    """Append each delivered file's parsed lines to the staging table at
    ``target`` exactly once.

    The table starts as ``base`` (recorded under the file name '<base>').
    For every file not yet in the manifest, the lines of its earliest
    delivery are parsed; parsed rows are appended as one new batch and
    failed lines go to ``target/quarantine``.  Returns the table as
    stored."""
    manifest = _manifest(spark, target)
    if manifest.where(F.col("file_name") == BASE).isEmpty():
        _commit_batch(base.select(*STAGING_COLUMNS), spark.createDataFrame([(BASE,)], "file_name string"), target)
        manifest = _manifest(spark, target)
    earliest = lines.groupBy("file_name").agg(F.min("loaded_at").alias("first_load"))
    first = lines.join(earliest, "file_name").where(F.col("loaded_at") == F.col("first_load")).drop("first_load")
    pending = first.join(manifest.select("file_name"), "file_name", "left_anti")
    pending = pending.dropDuplicates(["file_name", "line_no"])
    files = pending.select("file_name").distinct()
    if not files.isEmpty():
        parsed = dl.parse_lines(pending)
        _commit_batch(dl.accepted(parsed).select(*STAGING_COLUMNS), files, target, dl.rejected(parsed))
    return read_staging_table(spark, target)


def staging_append_batches(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The staging table after appending every delivered file once."""
    target = target or run_dir(spark, "staging_append_batches")
    return append_delivered_files(spark, staging(spark, data_dir), delivery_lines(spark, data_dir), target)


# --------------------------------------------------------------------------
# Report upsert
# --------------------------------------------------------------------------

_MERGE_FIELDS = [*STAGING.struct.fields, *[f for f in DELIVERY_LINES.struct.fields if f.name in DELIVERY_LINEAGE]]


def merge_reports(spark: SparkSession, base: DataFrame, lines: DataFrame, target: str) -> DataFrame:
    """Upsert delivered reports into the staging table at ``target``: each
    delivered report id's rows are replaced by the rows of its latest
    delivery.

    A run appends the lines that are new to the table and rewrites nothing;
    which version of a report counts is settled when the table is read.  Lines
    of one delivery may so arrive in several runs, a repeated run adds nothing,
    and a stopped run leaves a batch that isn't listed and so doesn't count."""
    if _manifest(spark, target).where(F.col("file_name") == BASE).isEmpty():
        lineage = {"file_name": F.lit(BASE), "line_no": F.lit(None).cast("long"), "loaded_at": F.lit(None).cast("timestamp")}
        first = base.select(*STAGING_COLUMNS).withColumns(lineage)
        _commit_batch(first, first.sparkSession.createDataFrame([(BASE,)], "file_name string"), target)
    known = _committed_rows(spark, target, _MERGE_FIELDS).select(*DELIVERY_LINEAGE)
    new = dl.accepted(dl.parse_lines(lines)).join(known, DELIVERY_LINEAGE, "left_anti").select(*STAGING_COLUMNS, *DELIVERY_LINEAGE)
    if not new.isEmpty():
        _commit_batch(new, new.select("file_name"), target)
    return read_merged_reports(spark, target)


def read_merged_reports(spark: SparkSession, target: str) -> DataFrame:
    """The latest version of every report of a merged staging table."""
    rows = _committed_rows(spark, target, _MERGE_FIELDS)
    is_base = F.col("file_name").eqNullSafe(BASE)
    delivered = rows.where(~is_base)
    kept = rows.where(is_base).join(delivered.select("report_id").distinct(), "report_id", "left_anti")
    return kept.select(*STAGING_COLUMNS).unionByName(dl.latest_delivery_rows(delivered).select(*STAGING_COLUMNS))


def staging_report_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Staging rows after upserting every delivered report's latest version."""
    target = target or run_dir(spark, "staging_report_merge")
    return merge_reports(spark, staging(spark, data_dir), delivery_lines(spark, data_dir), target)


def refresh_distinct_view(view: DataFrame, lines: DataFrame, view_name: str) -> DataFrame:
    """Bring ``view``, the distinct staging rows, up to date after ``lines`` were
    delivered and publish it as ``view_name``.  Returns the rows that entered or
    left it; the same deliveries again change nothing.

    A delivered report replaces its earlier rows, so only reports that were
    delivered are compared and stored anew; all other rows stay where they are."""
    delivered = dl.accepted(dl.parse_lines(lines))
    marked = dl.mark_delivered(view, delivered)
    new = materialize(dl.latest_delivery_rows(delivered).select(*STAGING_COLUMNS).distinct())
    changes = materialize(dl.changed_rows(marked.where("is_delivered"), new))
    publish_distinct(new, view_name, known=marked.where("not is_delivered"))
    return changes


def dedup_view_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that all deliveries add to the published distinct staging rows or
    remove from them."""
    return refresh_distinct_view(dedup_view(spark, data_dir), delivery_lines(spark, data_dir), DISTINCT_VIEW)


def report_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each report with the time span in which it held."""
    out_dir = out_dir or run_dir(spark, "report_history")
    delivered = dl.accepted(dl.parse_lines(delivery_lines(spark, data_dir)))
    return write_table(dl.report_versions(staging(spark, data_dir), delivered), os.path.join(out_dir, "report_history"))


def raw_file_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of the raw files that are sound throughout."""
    return load_raw_files(read_table(spark, data_dir, "raw_files"), out_dir or run_dir(spark, "raw_file_load"))[0]


# --------------------------------------------------------------------------
# Consistency and incremental normalization
# --------------------------------------------------------------------------


def report_conflicts(rows: DataFrame) -> DataFrame:
    """Report ids whose rows disagree on a report-level field (NULL a
    value), with their row count and the conflicting fields in order.

    One aggregation per report: a field disagrees when its smallest and
    largest values differ, or when it is null on some rows only."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in REPORT_FIELDS:
        aggs += [F.min(f).alias(f"{f}__lo"), F.max(f).alias(f"{f}__hi"), F.count(f).alias(f"{f}__n")]
    per_report = rows.groupBy("report_id").agg(*aggs)
    flags = [
        F.when(
            (F.col(f"{f}__lo") != F.col(f"{f}__hi"))
            | ((F.col(f"{f}__n") > 0) & (F.col(f"{f}__n") < F.col("n_rows"))),
            F.lit(f),
        )
        for f in REPORT_FIELDS
    ]
    fields = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (
        per_report.select("report_id", "n_rows", fields.alias("conflicting_fields"))
        .where(F.size("conflicting_fields") > 0)
    )


def report_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose rows disagree, across staging and parsed deliveries."""
    delivered = dl.accepted(dl.parse_lines(delivery_lines(spark, data_dir))).select(*STAGING_COLUMNS)
    return report_conflicts(staging(spark, data_dir).unionByName(delivered))


def surrogate_keys_continue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing product ids kept; products first seen in deliveries numbered after them."""
    existing = CaersModel(staging(spark, data_dir)).product
    key = ["product_code", "product_type", "product"]
    raw = delivery_lines(spark, data_dir).select(*key)
    present = [F.col(c).isNotNull() & (F.col(c) != "") for c in key]
    incoming = raw.where(present[0] & present[1] & present[2])
    return extend_ids(existing, incoming, key, "product_id").select("product_id", *key, "is_new")


# --------------------------------------------------------------------------
# The same results in SQL.
# --------------------------------------------------------------------------


def _date_sql(col: str) -> str:
    return (
        f"coalesce(CAST(try_strptime(trim({col}), '%Y-%m-%d') AS DATE), "
        f"CAST(try_strptime(trim({col}), '%m/%d/%Y') AS DATE))"
    )


_AGE_SQL = (
    "CASE WHEN regexp_full_match(trim(patient_age), '-?[0-9]+(\\.[0-9]{1,2})?') "
    "THEN TRY_CAST(trim(patient_age) AS DECIMAL(12,2)) END"
)

_PARSED_SQL = f"""
WITH p AS (
  SELECT *, {_date_sql('received_date')} AS rd, {_date_sql('event_date')} AS ed, {_AGE_SQL} AS age,
    CASE
      WHEN received_date IS NULL OR report_id IS NULL OR event_date IS NULL OR product_type IS NULL
        OR product IS NULL OR product_code IS NULL OR description IS NULL OR patient_age IS NULL
        OR age_units IS NULL OR sex IS NULL OR case_meddra_preferred_terms IS NULL OR case_outcome IS NULL
        THEN 'short_line'
      WHEN trim(received_date) = '' OR {_date_sql('received_date')} IS NULL THEN 'received_date'
      WHEN trim(report_id) = '' THEN 'report_id'
      WHEN trim(event_date) <> '' AND {_date_sql('event_date')} IS NULL THEN 'event_date'
      WHEN product_type = '' THEN 'product_type'
      WHEN product = '' THEN 'product'
      WHEN product_code = '' THEN 'product_code'
      WHEN trim(patient_age) <> '' AND {_AGE_SQL} IS NULL THEN 'patient_age'
    END AS reason
  FROM delivery_lines
)
"""

DELIVERY_LOAD_SQL = _PARSED_SQL + """
SELECT rd AS fda_first_received_report_date, trim(report_id) AS report_id, ed AS event_date, product_type,
       product, product_code, NULLIF(description, '') AS description, age AS patient_age,
       NULLIF(age_units, '') AS age_units, NULLIF(sex, '') AS sex,
       NULLIF(case_meddra_preferred_terms, '') AS case_meddra_preferred_terms,
       NULLIF(case_outcome, '') AS case_outcome, file_name, line_no, loaded_at
FROM p WHERE reason IS NULL
"""

DELIVERY_REJECTS_SQL = _PARSED_SQL + "SELECT file_name, line_no, loaded_at, reason FROM p WHERE reason IS NOT NULL"

_ACCEPTED_SQL = f"SELECT {', '.join(STAGING_COLUMNS)}, file_name, line_no, loaded_at FROM ({DELIVERY_LOAD_SQL})"

STAGING_APPEND_BATCHES_SQL = f"""
WITH ok AS ({_ACCEPTED_SQL}),
first AS (SELECT file_name, min(loaded_at) AS first_load FROM delivery_lines GROUP BY file_name),
lines AS (SELECT DISTINCT ON (ok.file_name, ok.line_no) ok.* FROM ok
          JOIN first ON ok.file_name = first.file_name AND ok.loaded_at = first.first_load)
SELECT {', '.join(STAGING_COLUMNS)} FROM report_products
UNION ALL
SELECT {', '.join(STAGING_COLUMNS)} FROM lines
"""

STAGING_REPORT_MERGE_SQL = f"""
WITH ok AS (SELECT DISTINCT * FROM ({_ACCEPTED_SQL})),
latest AS (SELECT report_id, max(struct_pack(l := loaded_at, f := file_name)) AS d FROM ok GROUP BY report_id),
new_rows AS (SELECT ok.* FROM ok JOIN latest ON ok.report_id = latest.report_id
             AND ok.loaded_at = latest.d.l AND ok.file_name = latest.d.f)
SELECT {', '.join(STAGING_COLUMNS)} FROM report_products
WHERE report_id NOT IN (SELECT report_id FROM latest)
UNION ALL
SELECT {', '.join(STAGING_COLUMNS)} FROM new_rows
"""

REPORT_HISTORY_SQL = f"""
WITH r AS (
  SELECT {', '.join(STAGING_COLUMNS)}, loaded_at, file_name, true AS is_delivered FROM (SELECT DISTINCT * FROM ({_ACCEPTED_SQL}))
  UNION ALL SELECT {', '.join(STAGING_COLUMNS)}, NULL, NULL, false FROM report_products
), v AS (
  SELECT report_id, is_delivered, loaded_at, file_name, list_sort(list(CAST(struct_pack({', '.join(STAGING_COLUMNS)}) AS VARCHAR))) AS content
  FROM r GROUP BY ALL
), c AS (
  SELECT *, lag(content) OVER (PARTITION BY report_id ORDER BY is_delivered, loaded_at, file_name) AS before FROM v
), s AS (
  SELECT report_id, is_delivered, loaded_at, file_name, CAST(row_number() OVER w AS INTEGER) AS version,
         loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
  FROM c WHERE before IS NULL OR before <> content
  WINDOW w AS (PARTITION BY report_id ORDER BY is_delivered, loaded_at, file_name)
)
SELECT {', '.join('r.' + c for c in STAGING_COLUMNS)}, version, valid_from, valid_to
FROM r JOIN s ON r.report_id IS NOT DISTINCT FROM s.report_id AND r.is_delivered = s.is_delivered
  AND r.loaded_at IS NOT DISTINCT FROM s.loaded_at AND r.file_name IS NOT DISTINCT FROM s.file_name
"""

REPORT_CONSISTENCY_CHECK_SQL = f"""
WITH r AS (
  SELECT {', '.join(STAGING_COLUMNS)} FROM report_products
  UNION ALL SELECT {', '.join(STAGING_COLUMNS)} FROM ({DELIVERY_LOAD_SQL})
), g AS (
  SELECT report_id, count(*) AS n_rows,
    {', '.join(f"count(DISTINCT {f}) + max(CASE WHEN {f} IS NULL THEN 1 ELSE 0 END) > 1 AS c_{f}" for f in REPORT_FIELDS)}
  FROM r GROUP BY report_id
)
SELECT report_id, n_rows,
  list_filter([{', '.join(f"CASE WHEN c_{f} THEN '{f}' END" for f in REPORT_FIELDS)}], lambda x: x IS NOT NULL)
    AS conflicting_fields
FROM g WHERE {' OR '.join(f"c_{f}" for f in REPORT_FIELDS)}
"""

SURROGATE_KEYS_CONTINUE_SQL = """
WITH p AS (
  SELECT row_number() OVER (ORDER BY product_code ASC NULLS LAST, product_type ASC NULLS LAST,
                            product ASC NULLS LAST) AS product_id, product_code, product_type, product
  FROM (SELECT DISTINCT product_code, product_type, product FROM report_products)
), inc AS (
  SELECT DISTINCT product_code, product_type, product FROM delivery_lines
  WHERE product_code <> '' AND product_type <> '' AND product <> ''
), new AS (
  SELECT * FROM inc WHERE NOT EXISTS (
    SELECT 1 FROM p WHERE p.product_code = inc.product_code AND p.product_type = inc.product_type
      AND p.product = inc.product)
)
SELECT product_id, product_code, product_type, product, false AS is_new FROM p
UNION ALL
SELECT (SELECT max(product_id) FROM p) + row_number() OVER (ORDER BY product_code, product_type, product),
       product_code, product_type, product, true FROM new
"""

_COLUMNS = ", ".join(STAGING_COLUMNS)

DEDUP_VIEW_REFRESH_SQL = f"""
WITH before AS (SELECT DISTINCT {_COLUMNS} FROM report_products),
after AS (SELECT DISTINCT {_COLUMNS} FROM ({STAGING_REPORT_MERGE_SQL}))
SELECT *, 'added' AS change FROM (SELECT * FROM after EXCEPT SELECT * FROM before)
UNION ALL SELECT *, 'removed' FROM (SELECT * FROM before EXCEPT SELECT * FROM after)
"""
