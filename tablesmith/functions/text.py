"""Text expressions: literal list splitting and folding for variant search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import LIST_SEPARATOR


def _literal_pattern(sep: str) -> str:
    # Spark's split takes a Java regex; \Q..\E makes the separator literal.
    return "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_list(col: Column | str, sep: str = LIST_SEPARATOR) -> Column:
    """Split a multi-valued text column on a literal separator.

    A null or empty string gives null (so ``explode`` yields nothing).  Empty
    elements inside the list, including a trailing one, are kept as ''.
    Nothing is trimmed or case-folded."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(F.nullif(c, F.lit("")), _literal_pattern(sep), -1)


def fold_text(col: Column | str) -> Column:
    """Fold a name for variant search: trim white space at both ends,
    collapse inner runs of white space to one space, lower-case (Unicode).
    Accents are kept."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(c, r"^(?U)\s+|(?U)\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))
