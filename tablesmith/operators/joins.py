"""Joins against lookup tables whose size is measured, not assumed.

A dimension built from the data (products, terms, patients) grows with the
data, so it is broadcast only after its size has been measured below a
limit.  Above the limit the join is left to a shuffle join, where adaptive
execution splits any hot key of the fact side (a placeholder product name
holding a third of the rows, say) across several tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _value_bytes(value: Column, dtype: T.DataType) -> Column | int:
    """Bytes of a value beyond eight: of its text, or of all it holds."""
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long")
    if isinstance(dtype, T.ArrayType):
        inner = _value_bytes(F.lit(None).cast(dtype.elementType), dtype.elementType)
        if isinstance(inner, int):
            return F.greatest(F.size(value), F.lit(0)).cast("long") * (8 + inner)
        add = lambda total, x: total + 8 + _value_bytes(x, dtype.elementType)
        return F.coalesce(F.aggregate(value, F.lit(0).cast("long"), add), F.lit(0).cast("long"))
    if isinstance(dtype, T.MapType):
        both = (F.map_keys(value), dtype.keyType), (F.map_values(value), dtype.valueType)
        return reduce(add_sizes, (_value_bytes(v, T.ArrayType(t)) for v, t in both))
    if isinstance(dtype, T.StructType):
        return reduce(add_sizes, (_value_bytes(value[f.name], f.dataType) for f in dtype.fields), 8 * len(dtype.fields))
    return 0


def add_sizes(a: Column | int, b: Column | int) -> Column | int:
    return b + a if isinstance(a, int) else a + b


def text_bytes(df: DataFrame):
    """(column expression summing the bytes of a row's texts, arrays and other
    values of no fixed size, bytes of the rest)."""
    sizes = [_value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    return reduce(add_sizes, sizes, F.lit(0).cast("long")), 8 * len(sizes)


def size_estimate(rows: int, text: int, fixed: int) -> int:
    """Bytes of texts and lists plus eight per value, plus a per-row overhead."""
    return text + rows * (fixed + 24)


def measured_bytes(df: DataFrame) -> int:
    """An upper estimate of the in-memory size of ``df`` (one aggregation)."""
    text, fixed = text_bytes(df)
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(text).alias("text")).first()
    return size_estimate(row["rows"], row["text"] or 0, fixed)


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES, known_bytes: int | None = None) -> DataFrame:
    """``broadcast(df)`` when its size is at most ``max_bytes``, else ``df``
    unchanged.  The size is ``known_bytes`` when given (or recorded on the
    DataFrame by the job that built it), else measured with one aggregation,
    so pass a materialized table."""
    size = known_bytes if known_bytes is not None else getattr(df, "size_bytes", None)
    if size is None:
        size = measured_bytes(df)
    return F.broadcast(df) if size <= max_bytes else df
