"""Strict, typed bulk load of a delimited text file into a staging table.

Columns bind by position to the declared schema (the header is skipped, its
names are ignored).  An unquoted empty field is NULL and a quoted empty
field ("") is the empty string.  Quoted fields may hold the delimiter,
doubled quotes and line breaks.  Any value that does not parse as its
column's type fails the whole load, and nothing is stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TableSpec
from .sinks import conform, write_table

# Encoding names as a database would spell them, mapped to Java charset names.
ENCODINGS = {"LATIN1": "ISO-8859-1", "LATIN-1": "ISO-8859-1", "UTF8": "UTF-8", "UTF-8": "UTF-8"}

# A value that never occurs in the data, used as the NULL marker so that a
# quoted empty field stays an empty string instead of becoming NULL.
_NULL_MARKER = "\u0001"


def read_csv(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    encoding: str = "LATIN1",
    date_format: str = "yyyy-MM-dd",
    multiline: bool = True,
) -> DataFrame:
    """A lazy, typed, fail-fast reader.  Spark parses only the columns a
    query uses, so use :func:`load_csv` to validate every column."""
    return (
        spark.read.schema(spec.struct)
        .option("header", True)
        .option("enforceSchema", True)
        .option("encoding", ENCODINGS.get(encoding.upper(), encoding))
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NULL_MARKER)
        .option("dateFormat", date_format)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def split_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of delimited files as binary ``record``, without the header.

    A file is read in as many tasks as it has blocks, also where quoted fields
    hold line breaks.  Quotes come in pairs, so a line starts a record if an even
    number of them stands before it.  One pass counts the lines with an odd
    number of quotes in each block; the running count over the blocks tells the
    next pass in which state each block begins.  Lines are sent only where a
    record has several."""
    text = F.col("value").cast("binary")
    lines = spark.read.option("lineSep", "\n").text(path).select(text.alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    quotes = F.octet_length("line") - F.octet_length(F.replace(F.col("line").cast("string"), F.lit('"'), F.lit("")))
    per_block = lines.groupBy("file", "block").agg(F.count_if(quotes % 2 == 1).alias("odd")).orderBy("file", "block").collect()  # a row for each block
    before: dict[tuple[str, int], int] = {}
    for file, blocks in groupby(per_block, key=lambda r: r["file"]):
        odd = 0
        for r in blocks:
            before[file, r["block"]] = odd
            odd += r["odd"]
    sent = spark.sparkContext.broadcast(before)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, odd, at = None, 0, 0
        for batch in batches:
            keys = list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()))
            flags = pc.equal(pc.bit_wise_and(pc.count_substring(batch.column(0), b'"'), 1), 1).to_pylist()
            rows = []
            for key, is_odd in zip(keys, flags):
                if key != now:
                    now, odd, at = key, sent.value[key], 0
                rows.append((None if odd % 2 == 0 and not is_odd else odd // 2, at, key[1] == 0 and at == 0))
                odd, at = odd + is_odd, at + 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 3, (pa.int64(), pa.int64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], ["line", "file", "block", "part_of", "at", "first"])

    marked = lines.mapInArrow(mark, "line binary, file string, block long, part_of long, at long, first boolean")
    whole = marked.where("part_of is null and not first").select("line")
    parts = marked.where("part_of is not null").groupBy("file", "part_of").agg(F.sort_array(F.collect_list(F.struct("block", "at", "line"))).alias("lines"), F.max("first").alias("first"))
    joined = F.aggregate(F.slice("lines.line", F.lit(2), F.size("lines")), F.get("lines.line", F.lit(0)), lambda record, line: F.concat(record, F.lit(b"\n"), line))
    records = whole.unionAll(parts.where("not first").select(joined)).toDF("record")
    ended = F.when(F.endswith("record", F.lit(b"\r")), F.substring(F.col("record"), F.lit(1), F.octet_length("record") - 1)).otherwise(F.col("record"))
    return records.select(ended.alias("record")).where(F.octet_length("record") > 0)


def load_csv(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    out_path: str,
    encoding: str = "LATIN1",
    date_format: str = "yyyy-MM-dd",
    multiline: bool = True,
) -> DataFrame:
    """Read ``path`` with the types of ``spec`` and store it as a typed
    table at ``out_path``.  Writing every column forces every value to be
    parsed, so one bad value anywhere fails the load; the write is then
    not committed and no rows are stored.  Returns the stored table.

    ``multiline`` allows quoted line breaks.  A large file is read in many
    tasks either way."""
    if not multiline:
        return write_table(conform(read_csv(spark, path, spec, encoding, date_format, False), spec), out_path)
    options = {"quote": '"', "escape": '"', "nullValue": _NULL_MARKER, "dateFormat": date_format, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "mode": "FAILFAST"}
    text = F.decode("record", ENCODINGS.get(encoding.upper(), encoding))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.struct.fields)
    rows = split_records(spark, path).select(F.from_csv(text, fields, options).alias("row")).select("row.*")
    return write_table(conform(rows, spec), out_path)
