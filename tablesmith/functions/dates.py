"""Date expressions: tolerant parsing, quarter labels, UTC calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import floor_div

# Accepted text forms of a delivered date, tried in this order.
DATE_FORMATS = ["yyyy-MM-dd", "M/d/yyyy"]

_MICROS_PER_DAY = 86_400_000_000


def parse_date(text: Column | str, formats: list[str] = DATE_FORMATS) -> Column:
    """The first format that reads the trimmed text, else null.  Impossible
    dates such as 2023-02-30 give null rather than rolling over."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.coalesce(*[F.try_to_date(t, f) for f in formats])


def quarter_label(date: Column | str) -> Column:
    """'YYYY-Qn' of a date; Q1 is January to March."""
    d = F.col(date) if isinstance(date, str) else date
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(floor_div(F.unix_micros(t), _MICROS_PER_DAY).cast("int"))
