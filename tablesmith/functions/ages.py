"""Conversion of a staged age and age unit into whole years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import floor_div

# Age units and their conversion to whole years, with h = age x 100 as an
# exact integer: (unit label, multiplier, divisor) gives (h * multiplier) div divisor.
AGE_UNITS = [
    ("year(s)", 1, 100),
    ("decade(s)", 1, 10),
    ("month(s)", 1, 1200),
    ("week(s)", 7, 36525),
    ("day(s)", 1, 36525),
]


def whole_years(age: Column | str = "patient_age", unit: Column | str = "age_units") -> Column:
    """Whole years as a long, rounded down.  The unit is matched ignoring case;
    a null age, a null unit or any other unit gives null."""
    a = F.col(age) if isinstance(age, str) else age
    u = F.lower(F.col(unit) if isinstance(unit, str) else unit)
    hundredths = (a * 100).cast("long")
    out = None
    for label, mult, div in AGE_UNITS:
        branch = floor_div(hundredths * F.lit(mult), div)
        out = F.when(u == label, branch) if out is None else out.when(u == label, branch)
    return out


def age_in_years(age: Column | str = "patient_age", unit: Column | str = "age_units") -> Column:
    """``whole_years`` as an int; null where it is out of range."""
    return whole_years(age, unit).try_cast("int")
