"""Load of whole CSV files that are kept as bytes in a table.

Each file is taken whole or refused whole.  A file is one row and is judged
within that row, so nothing is shuffled and files load side by side.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import parse_date
from ..operators.deliveries import AGE_PATTERN
from ..schemas import STAGING
from ..workspace import materialize
from .sinks import write_table

# A quoted or a plain field, with the comma, line end or end of text after it.
_FIELD = re.compile(r'"((?:[^"]++|"")*+)"(,|\r?\n|\Z)|((?!")[^,\n]*+)(,|\n|\Z)')

_RECORDS = "file_name string, records array<struct<record_no: int, fields: array<string>, is_broken: boolean>>"


def split_records(text: str) -> Iterator[dict]:
    """The records of a CSV text, numbered from 1.  An empty plain field is
    None, an empty quoted one ''.  Where quotes don't pair up, the record is
    marked as broken and is the last one."""
    at, number, fields, more = 0, 1, [], False
    while at < len(text) or more:
        m = _FIELD.match(text, at)
        if m is None:
            yield {"record_no": number, "fields": fields, "is_broken": True}
            return
        end = m[2] if m[1] is not None else m[4]
        if m[1] is not None:
            fields.append(m[1].replace('""', '"'))
        else:
            fields.append((m[3].removesuffix("\r") if end == "\n" else m[3]) or None)
        at, more = m.end(), end == ","
        if not more:
            yield {"record_no": number, "fields": fields, "is_broken": False}
            number, fields = number + 1, []


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    record = pa.struct([("record_no", pa.int32()), ("fields", pa.list_(pa.string())), ("is_broken", pa.bool_())])
    for batch in batches:
        for name, content in zip(*batch.columns):
            records = list(split_records((content.as_py() or b"").decode("latin-1")))
            body = [r for r in records if r["record_no"] > 1 or r["is_broken"]]
            yield pa.RecordBatch.from_arrays([pa.array([name.as_py()], pa.string()), pa.array([body], pa.list_(record))], ["file_name", "records"])


def _read_value(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return parse_date(raw)
    if isinstance(dtype, T.DecimalType):
        return F.when(F.trim(raw).rlike(AGE_PATTERN), F.trim(raw).try_cast(dtype))
    return raw


def _typed(record: Column) -> Column:
    """The record's staging columns, and the reason why it can't be read."""
    reasons = [
        F.when(record["is_broken"], F.lit("quotes")),
        F.when(F.size(record["fields"]) != len(STAGING.columns), F.lit("number_of_fields")),
    ]
    values = []
    for i, c in enumerate(STAGING.columns):
        raw = F.get(record["fields"], F.lit(i))
        value = _read_value(raw, c.dtype)
        values.append(value.alias(c.name))
        reasons.append(F.when(raw.isNotNull() & value.isNull(), F.lit(c.name)))
    return F.struct(record["record_no"].alias("record_no"), *values, F.coalesce(*reasons).alias("reason"))


def load_raw_files(files: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed staging rows of the files (file_name, content in Latin-1) that
    are sound throughout, and the refused files with the number of their first
    bad record (the header is record 1) and its reason.  Both are written
    under ``out_dir`` and returned as stored."""
    split = files.select("file_name", "content").mapInArrow(_split_files, _RECORDS)
    typed = split.select("file_name", F.transform("records", _typed).alias("records"))
    judged = materialize(typed.withColumn("bad", F.get(F.filter("records", lambda r: r["reason"].isNotNull()), F.lit(0))))
    rows = judged.where("bad is null").select("file_name", F.inline("records")).drop("record_no", "reason")
    refused = judged.where("bad is not null").select("file_name", "bad.record_no", "bad.reason")
    return write_table(rows, os.path.join(out_dir, "staging")), write_table(refused, os.path.join(out_dir, "refused"))
