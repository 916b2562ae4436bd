"""Parsing of delivered CSV lines into typed staging rows.

Each delivered line carries its file lineage (file name, line number, load
time) and the twelve staging fields as raw text.  Parsing is one projection
over the lines: every rule is a column expression, so it runs inside
whole-stage code generation and needs no shuffle.  A line either parses or
gets the first reason it fails, never both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import parse_date
from ..schemas import DELIVERY_LINEAGE, DELIVERY_TEXT_FIELDS, STAGING_COLUMNS
from ..workspace import materialize
from .joins import broadcast_if_small

# A plain decimal number with at most two fraction digits.
AGE_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"

# Failure reasons, in the order they are tested.
REASONS = [
    "short_line",
    "received_date",
    "report_id",
    "event_date",
    "product_type",
    "product",
    "product_code",
    "patient_age",
]


def _empty_is_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed staging columns plus lineage plus ``reason`` (null when the
    line parses).

    Rules: a null field means the line ended early; received and event
    dates are read as yyyy-MM-dd or M/d/yyyy after trimming, an empty
    received date fails; ages are trimmed plain decimals fitting
    decimal(12,2); report ids are trimmed; report id, product type,
    product and code must be non-empty; every other field is kept exactly,
    with empty text read as null."""
    received_txt = F.trim("received_date")
    event_txt = F.trim("event_date")
    age_txt = F.trim("patient_age")
    received = parse_date("received_date")
    event = parse_date("event_date")
    age = F.when(age_txt.rlike(AGE_PATTERN), age_txt.try_cast(T.DecimalType(12, 2)))
    report_id = F.trim("report_id")

    short = reduce(lambda a, b: a | b, [F.col(f).isNull() for f in DELIVERY_TEXT_FIELDS])
    checks = [
        ("short_line", short),
        ("received_date", (received_txt == "") | received.isNull()),
        ("report_id", report_id == ""),
        ("event_date", (event_txt != "") & event.isNull()),
        ("product_type", F.col("product_type") == ""),
        ("product", F.col("product") == ""),
        ("product_code", F.col("product_code") == ""),
        ("patient_age", (age_txt != "") & age.isNull()),
    ]
    reason = None
    for name, failed in checks:
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))

    typed = {
        "fda_first_received_report_date": received,
        "report_id": report_id,
        "event_date": event,
        "product_type": F.col("product_type"),
        "product": F.col("product"),
        "product_code": F.col("product_code"),
        "description": _empty_is_null(F.col("description")),
        "patient_age": age,
        "age_units": _empty_is_null(F.col("age_units")),
        "sex": _empty_is_null(F.col("sex")),
        "case_meddra_preferred_terms": _empty_is_null(F.col("case_meddra_preferred_terms")),
        "case_outcome": _empty_is_null(F.col("case_outcome")),
    }
    return lines.select(
        *[typed[c].alias(c) for c in STAGING_COLUMNS], *DELIVERY_LINEAGE, reason.alias("reason")
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Lines that parse: staging columns plus lineage."""
    return parsed.where(F.col("reason").isNull()).select(*STAGING_COLUMNS, *DELIVERY_LINEAGE)


def rejected(parsed: DataFrame) -> DataFrame:
    """Lines that fail, with lineage and the first reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*DELIVERY_LINEAGE, "reason")


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Keep each (file_name, line_no) from its earliest load only.

    Re-sent files repeat their lines with the same or a later load time;
    exact copies collapse to one.  Expressed as an aggregation per line key
    (earliest load time with its row) rather than a window, so a file with
    many re-sent lines still aggregates map-side."""
    payload = [c for c in lines.columns if c not in ("file_name", "line_no")]
    earliest = lines.groupBy("file_name", "line_no").agg(
        F.min(F.struct(*[F.col(c) for c in payload])).alias("r")
    )
    return earliest.select("file_name", "line_no", *[F.col(f"r.{c}").alias(c) for c in payload])


def latest_delivery_rows(parsed_ok: DataFrame) -> DataFrame:
    """For each report id, the rows of its latest delivery: the greatest
    (loaded_at, file_name) among the deliveries that hold the report.
    Distinct (file_name, line_no, loaded_at) copies count once."""
    rows = parsed_ok.dropDuplicates(["file_name", "line_no", "loaded_at"])
    latest = rows.groupBy("report_id").agg(F.max(F.struct("loaded_at", "file_name")).alias("d"))
    keyed = latest.select("report_id", F.col("d.loaded_at").alias("__l"), F.col("d.file_name").alias("__f"))
    return (
        rows.join(keyed, "report_id")
        .where((F.col("loaded_at") == F.col("__l")) & (F.col("file_name") == F.col("__f")))
        .drop("__l", "__f")
    )


def report_versions(base: DataFrame, delivered: DataFrame) -> DataFrame:
    """Every row of every version of each report, with the version's number
    and the time span in which it held.

    The rows of ``base`` are a report's first version, valid from an unknown
    time; each delivery that holds the report is a further one.  A version
    with the same rows as the one before it is left out.  Versions are compared
    by their row count and two 64-bit hash sums, which don't depend on row order
    and are added up before the shuffle."""
    lineage = {"is_delivered": F.lit(False), "loaded_at": F.lit(None).cast("timestamp"), "file_name": F.lit(None).cast("string")}
    sent = delivered.dropDuplicates(DELIVERY_LINEAGE).withColumn("is_delivered", F.lit(True))
    columns = [*STAGING_COLUMNS, *lineage]
    rows = base.select(*STAGING_COLUMNS).withColumns(lineage).unionByName(sent.select(*columns))
    values = [x for c in STAGING_COLUMNS for x in (F.col(c), F.col(c).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2)]
    version = ["report_id", *lineage]
    contents = rows.groupBy(*version).agg(F.struct(F.count(F.lit(1)), *sums).alias("content"))
    in_order = Window.partitionBy("report_id").orderBy(*lineage)
    changed = contents.withColumn("before", F.lag("content").over(in_order)).where("before is null or before <> content")
    spans = changed.select(
        *[F.col(c).alias(f"__{c}") for c in version],
        F.row_number().over(in_order).alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_order).alias("valid_to"),
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in version])
    return rows.join(spans, same).select(*STAGING_COLUMNS, "version", "valid_from", "valid_to")


def mark_delivered(view: DataFrame, delivered: DataFrame) -> DataFrame:
    """The rows of ``view`` with whether ``delivered`` holds their report
    (materialized, so that the view is moved only once)."""
    ids = broadcast_if_small(materialize(delivered.select("report_id").distinct().withColumn("is_delivered", F.lit(True))))
    marked = view.select(*STAGING_COLUMNS).join(ids, "report_id", "left")
    return materialize(marked.select(*STAGING_COLUMNS, F.col("is_delivered").isNotNull().alias("is_delivered")))


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that are only in ``new`` (change 'added') or only in ``old``
    ('removed'), the distinct rows of the delivered reports before and after."""
    both = old.select(*STAGING_COLUMNS).withColumn("side", F.lit(-1)).unionByName(new.withColumn("side", F.lit(1)))
    sides = both.groupBy(*STAGING_COLUMNS).agg(F.sum("side").alias("side")).where("side <> 0")
    return sides.select(*STAGING_COLUMNS, F.when(F.col("side") > 0, "added").otherwise("removed").alias("change"))
