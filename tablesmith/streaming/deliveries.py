"""Structured Streaming jobs over delivered lines.

Source: delivered CSV lines landing as Parquet files in a folder, read as a
file stream with a declared schema.  Lines arrive in load-time order.

Sinks are written from ``foreachBatch`` into one folder per micro-batch id
(``.../batch_id=N``) with overwrite: a batch replayed after a failure
rewrites its own folder, so with the query checkpoint every line lands
exactly once.  Aggregated sinks store per-batch partial results and are
summed when read, and upserted reports are chosen when read.

Re-delivered files are dropped by keep-first de-duplication per
(file_name, line_no): within a micro-batch the earliest load time wins (one
aggregation), and lines already taken by earlier batches are removed by an
anti-join against a store of seen line keys.  The store is partitioned by
a hash of the file name and a batch reads only the partitions of its own
files, however long ago they were first delivered.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import quarter_label, utc_date
from ..operators import deliveries as dl
from ..plans.deliveries import DELIVERY_LOAD_SQL
from ..schemas import DELIVERY_LINEAGE, DELIVERY_LINES, STAGING_COLUMNS
from ..workspace import is_folder, path_exists, run_dir

def line_stream(spark: SparkSession, folder: str, pattern: str = "*", files_per_batch: int | None = None) -> DataFrame:
    """Delivered lines landing as Parquet files in ``folder`` (files whose
    name matches ``pattern``), read as a stream with the declared schema."""
    reader = spark.readStream.schema(DELIVERY_LINES.struct).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def batch_folder_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that stores each micro-batch under
    ``path/batch_id=<id>``, replacing that folder if the batch is replayed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    return write


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, then stop.  Restarting with the same
    checkpoint resumes after the last committed micro-batch."""
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --------------------------------------------------------------------------
# Keep-first de-duplication of re-delivered lines
# --------------------------------------------------------------------------

# Partitions of the store of seen lines.
SEEN_BUCKETS = 256


def take_first_deliveries(batch: DataFrame, batch_id: int, store: str) -> tuple[DataFrame, DataFrame | None]:
    """Take the lines of one micro-batch that no earlier load has delivered.

    Files may land in any order.  The lines are stored under
    ``store/lines/batch_id=N``, and their keys and load times are recorded in
    ``store/seen`` (partitioned by a hash of the file name).  A line that was
    taken before counts again only if it was loaded earlier; the one it
    replaces is then no longer a first delivery.  Returns the lines taken, as
    stored, and the lines they replace, if any.

    Replaying a batch ignores the keys the batch itself recorded, so it
    yields the same lines again."""
    spark = batch.sparkSession
    key = ["file_name", "line_no"]
    seen_path = os.path.join(store, "seen")
    new = dl.first_deliveries(batch)
    bucket = F.pmod(F.xxhash64("file_name"), F.lit(SEEN_BUCKETS)).cast("int")
    seen = None
    if path_exists(spark, seen_path):
        buckets = [r[0] for r in batch.select(bucket).distinct().collect()]
        known = spark.read.schema("file_name string, line_no long, loaded_at timestamp, batch_id long, bucket int").parquet(seen_path)
        known = known.where(F.col("bucket").isin(buckets) & (F.col("batch_id") < batch_id))
        seen = known.groupBy(*key).agg(F.min(F.struct("loaded_at", "batch_id")).alias("held"))
        new = new.join(seen, key, "left").where(F.col("held").isNull() | (F.col("loaded_at") < F.col("held.loaded_at"))).drop("held")
    lines = os.path.join(store, "lines")
    staged = os.path.join(lines, f"batch_id={batch_id}")
    new.write.mode("overwrite").parquet(staged)
    taken = spark.read.parquet(staged)
    replaced = None
    if seen is not None:
        held = taken.select(*key).join(seen, key).select(*key, "held.*")
        batches = [r[0] for r in held.select("batch_id").distinct().collect()]
        if batches:
            earlier = spark.read.parquet(lines).where(F.col("batch_id").isin(batches))
            replaced = earlier.join(held, [*key, "loaded_at", "batch_id"], "left_semi").select(*taken.columns)
    (
        taken.select(*key, "loaded_at", F.lit(batch_id).cast("long").alias("batch_id"), bucket.alias("bucket"))
        .write.mode("append")
        .partitionBy("bucket")
        .parquet(seen_path)
    )
    return taken, replaced


def read_first_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Each line of a store from its earliest load, whenever that landed."""
    return dl.first_deliveries(spark.read.parquet(path).select(*DELIVERY_LINES.column_names)).select(*DELIVERY_LINES.column_names)


# --------------------------------------------------------------------------
# The streaming jobs
# --------------------------------------------------------------------------


def validate_deliveries(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Type every delivered line as it lands: parsed rows go to the staging
    sink, failed lines with their reason to the quarantine sink."""
    staging_path = os.path.join(out_dir, "staging")
    quarantine_path = os.path.join(out_dir, "quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = dl.parse_lines(batch).cache()
        batch_folder_sink(staging_path)(dl.accepted(parsed), batch_id)
        batch_folder_sink(quarantine_path)(dl.rejected(parsed), batch_id)
        parsed.unpersist()

    run_to_end(lines, write, os.path.join(out_dir, "checkpoint"))
    return staging_path, quarantine_path


def dedup_lines(lines: DataFrame, out_dir: str) -> str:
    """Store each delivered line once, from its first delivery."""

    def write(batch: DataFrame, batch_id: int) -> None:
        take_first_deliveries(batch, batch_id, out_dir)

    run_to_end(lines, write, os.path.join(out_dir, "checkpoint"))
    return os.path.join(out_dir, "lines")


def _on_first_parsed(out_dir: str, handle: Callable[[DataFrame, int], None]):
    """A foreachBatch writer that hands the batch's first-delivered lines
    that parse to ``handle``: with ``change`` 1, and those they replace with
    -1, so that sums over all batches count each line once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        taken, replaced = take_first_deliveries(batch, batch_id, out_dir)
        parsed = lambda lines, change: dl.accepted(dl.parse_lines(lines)).withColumn("change", F.lit(change))
        rows = parsed(taken, 1)
        handle(rows if replaced is None else rows.unionByName(parsed(replaced, -1)), batch_id)

    return write


def quarter_counts(lines: DataFrame, out_dir: str) -> str:
    """Running line and report counts per quarter of receipt and product
    type.  Each micro-batch stores its line counts per (quarter, type,
    report); reading sums the lines and counts the distinct reports, so
    late lines count in their own quarter."""
    path = os.path.join(out_dir, "partials")

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select(
            quarter_label("fda_first_received_report_date").alias("quarter"), "product_type", "report_id", "change"
        )
        partial = keyed.groupBy("quarter", "product_type", "report_id").agg(F.sum("change").alias("n_lines"))
        batch_folder_sink(path)(partial, batch_id)

    run_to_end(lines, _on_first_parsed(out_dir, handle), os.path.join(out_dir, "checkpoint"))
    return path


def read_quarter_counts(spark: SparkSession, path: str) -> DataFrame:
    per_report = spark.read.parquet(path).groupBy("quarter", "product_type", "report_id").agg(
        F.sum("n_lines").alias("n_lines")
    ).where("n_lines > 0")
    return per_report.groupBy("quarter", "product_type").agg(
        F.sum("n_lines").cast("long").alias("n_lines"), F.count(F.lit(1)).alias("n_reports")
    )


def late_lines(lines: DataFrame, out_dir: str, days: int = 90) -> str:
    """Flag first-delivered lines received more than ``days`` before their
    file was loaded."""
    path = os.path.join(out_dir, "late")

    def handle(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.select(
            "file_name",
            "line_no",
            "loaded_at",
            F.col("fda_first_received_report_date").alias("received_date"),
            F.datediff(utc_date("loaded_at"), "fda_first_received_report_date").alias("days_late"),
            "change",
        ).where(F.col("days_late") > days)
        batch_folder_sink(path)(flagged, batch_id)

    run_to_end(lines, _on_first_parsed(out_dir, handle), os.path.join(out_dir, "checkpoint"))
    return path


def read_late_lines(spark: SparkSession, path: str) -> DataFrame:
    """The flagged lines that no earlier delivery has replaced."""
    columns = ["file_name", "line_no", "loaded_at", "received_date", "days_late"]
    return spark.read.parquet(path).groupBy(*columns).agg(F.sum("change").alias("n")).where("n > 0").select(*columns)


def daily_code_counts(lines: DataFrame, out_dir: str) -> str:
    """Running count of lines per product code in one-day windows of load
    time.  Each micro-batch stores its window counts; reading sums them."""
    path = os.path.join(out_dir, "partials")

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.window("loaded_at", "1 day").alias("w"), "product_code").agg(
            F.sum("change").alias("n_lines")
        )
        out = counts.select(utc_date(F.col("w.start")).alias("load_date"), "product_code", "n_lines")
        batch_folder_sink(path)(out, batch_id)

    run_to_end(lines, _on_first_parsed(out_dir, handle), os.path.join(out_dir, "checkpoint"))
    return path


def read_daily_code_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).groupBy("load_date", "product_code").agg(
        F.sum("n_lines").cast("long").alias("n_lines")
    ).where("n_lines > 0")


def report_upsert(lines: DataFrame, out_dir: str) -> str:
    """Store the typed lines of every delivery, one folder for each
    micro-batch.  A batch writes its own lines only and rewrites its own folder
    when it is replayed; ``read_reports`` picks the version that counts."""
    table = os.path.join(out_dir, "reports")
    store = batch_folder_sink(table)

    def write(batch: DataFrame, batch_id: int) -> None:
        store(dl.accepted(dl.parse_lines(batch)), batch_id)

    run_to_end(lines, write, os.path.join(out_dir, "checkpoint"))
    return table


def read_reports(spark: SparkSession, table: str) -> DataFrame:
    """Each report as of its latest delivery, also where that delivery
    arrived in several micro-batches or after a later one."""
    return dl.latest_delivery_rows(spark.read.parquet(table)).select(*STAGING_COLUMNS, "file_name", "loaded_at")


# --------------------------------------------------------------------------
# Jobs over a data folder: the delivered lines table read as a stream
# --------------------------------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table as a stream, whether it is one file or a folder of part files."""
    path = os.path.join(data_dir, "delivery_lines.parquet")
    return line_stream(spark, path) if is_folder(spark, path) else line_stream(spark, data_dir, "delivery_lines.parquet")


def stream_delivery_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed staging rows of the delivered stream (failed lines quarantined)."""
    out_dir = out_dir or run_dir(spark, "stream_delivery_validation")
    staging_path, _ = validate_deliveries(_lines(spark, data_dir), out_dir)
    return spark.read.parquet(staging_path).select(*STAGING_COLUMNS, *DELIVERY_LINEAGE)


def stream_file_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each delivered line once, from its first delivery."""
    out_dir = out_dir or run_dir(spark, "stream_file_dedup")
    path = dedup_lines(_lines(spark, data_dir), out_dir)
    return read_first_deliveries(spark, path)


def stream_quarter_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines and reports per quarter of receipt and product type."""
    out_dir = out_dir or run_dir(spark, "stream_quarter_counts")
    return read_quarter_counts(spark, quarter_counts(_lines(spark, data_dir), out_dir))


def stream_late_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delivered lines received more than 90 days before their file was loaded."""
    out_dir = out_dir or run_dir(spark, "stream_late_lines")
    path = late_lines(_lines(spark, data_dir), out_dir)
    return read_late_lines(spark, path)


def stream_report_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest delivered version of every report."""
    out_dir = out_dir or run_dir(spark, "stream_report_upsert")
    table = report_upsert(_lines(spark, data_dir), out_dir)
    return read_reports(spark, table)


def stream_daily_code_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines per product code per landing day."""
    out_dir = out_dir or run_dir(spark, "stream_daily_code_counts")
    return read_daily_code_counts(spark, daily_code_counts(_lines(spark, data_dir), out_dir))


# --------------------------------------------------------------------------
# The final result of each stream, in SQL over a table named delivery_lines.
# --------------------------------------------------------------------------


STREAM_DELIVERY_VALIDATION_SQL = DELIVERY_LOAD_SQL

STREAM_FILE_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY loaded_at) AS rn FROM delivery_lines
) WHERE rn = 1
"""

_FIRST_PARSED = DELIVERY_LOAD_SQL.replace("FROM delivery_lines", f"FROM ({STREAM_FILE_DEDUP_SQL})")

STREAM_QUARTER_COUNTS_SQL = f"""
WITH ok AS ({_FIRST_PARSED})
SELECT CAST(year(fda_first_received_report_date) AS VARCHAR) || '-Q'
       || CAST(quarter(fda_first_received_report_date) AS VARCHAR) AS quarter, product_type,
       count(*) AS n_lines, count(DISTINCT report_id) AS n_reports
FROM ok GROUP BY 1, 2
"""

STREAM_LATE_LINES_SQL = f"""
WITH ok AS ({_FIRST_PARSED})
SELECT file_name, line_no, loaded_at, fda_first_received_report_date AS received_date,
       CAST(CAST(timezone('UTC', loaded_at) AS DATE) - fda_first_received_report_date AS INTEGER) AS days_late
FROM ok WHERE CAST(timezone('UTC', loaded_at) AS DATE) - fda_first_received_report_date > 90
"""

STREAM_DAILY_CODE_COUNTS_SQL = f"""
WITH ok AS ({_FIRST_PARSED})
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, product_code, count(*) AS n_lines
FROM ok GROUP BY 1, 2
"""

STREAM_REPORT_UPSERT_SQL = f"""
WITH ok AS (SELECT DISTINCT * FROM ({DELIVERY_LOAD_SQL})),
latest AS (SELECT report_id, max(struct_pack(l := loaded_at, f := file_name)) AS d FROM ok GROUP BY report_id)
SELECT {', '.join('ok.' + c for c in STAGING_COLUMNS)}, ok.file_name, ok.loaded_at
FROM ok JOIN latest ON ok.report_id = latest.report_id AND ok.loaded_at = latest.d.l AND ok.file_name = latest.d.f
"""
