"""Declared table specs.

A :class:`TableSpec` holds what a relational DDL would: column types, which
columns are required, text widths, the primary key, unique columns and
foreign keys.  Spark's Parquet tables enforce none of these, so the checks in
:mod:`tablesmith.operators.constraints` turn each declaration into a job that
returns its violations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType
    nullable: bool = True
    width: int | None = None  # varchar(n) / char(n): at most n characters

    @property
    def declared_type(self) -> str:
        if self.width is not None:
            return f"varchar({self.width})"
        return self.dtype.simpleString()


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def required(self) -> list[str]:
        """Columns declared NOT NULL; primary key columns are implicitly required."""
        return [c.name for c in self.columns if not c.nullable or c.name in self.primary_key]

    @property
    def widths(self) -> dict[str, int]:
        return {c.name: c.width for c in self.columns if c.width is not None}

    @property
    def keys(self) -> list[tuple[str, tuple[str, ...]]]:
        """(what a repeated value breaks, columns) of the primary key and the unique columns."""
        primary = [("duplicate_key", self.primary_key)] if self.primary_key else []
        return [*primary, *((f"unique:{','.join(u)}", u) for u in self.unique)]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def with_widths(self, widths: dict[str, int]) -> "TableSpec":
        cols = tuple(
            ColumnSpec(c.name, c.dtype, c.nullable, widths.get(c.name, c.width)) for c in self.columns
        )
        return TableSpec(self.name, cols, self.primary_key, self.unique, self.foreign_keys)


@dataclass(frozen=True)
class Model:
    """A set of table specs linked by foreign keys."""

    tables: tuple[TableSpec, ...] = field(default_factory=tuple)

    def __getitem__(self, name: str) -> TableSpec:
        for t in self.tables:
            if t.name == name:
                return t
        raise KeyError(name)

    @property
    def names(self) -> list[str]:
        return [t.name for t in self.tables]

    def parents_first(self) -> list[str]:
        """Table names ordered so every parent precedes its children."""
        done: list[str] = []
        pending = list(self.tables)
        while pending:
            progressed = False
            for t in list(pending):
                parents = {fk.parent for fk in t.foreign_keys if fk.parent != t.name}
                if parents <= set(done):
                    done.append(t.name)
                    pending.remove(t)
                    progressed = True
            if not progressed:
                raise ValueError("foreign keys form a cycle: " + ", ".join(t.name for t in pending))
        return done


def _c(name, dtype, nullable=True, width=None) -> ColumnSpec:
    return ColumnSpec(name, dtype, nullable, width)


S, D, L, I = T.StringType(), T.DateType(), T.LongType(), T.IntegerType()

# --------------------------------------------------------------------------
# Adverse-event staging table: one row per product named in a report.
# --------------------------------------------------------------------------

STAGING = TableSpec(
    "report_products",
    (
        _c("fda_first_received_report_date", D),
        _c("report_id", S),
        _c("event_date", D),
        _c("product_type", S),
        _c("product", S),
        _c("product_code", S),
        _c("description", S),
        _c("patient_age", T.DecimalType(12, 2)),
        _c("age_units", S),
        _c("sex", S),
        _c("case_meddra_preferred_terms", S),
        _c("case_outcome", S),
    ),
)

STAGING_COLUMNS = STAGING.column_names

# The columns that are free text in staging, in table order.
STAGING_TEXT_COLUMNS = [c.name for c in STAGING.columns if isinstance(c.dtype, T.StringType)]

# Widths the normalized model declares for staging text columns.
MODEL_WIDTHS = {
    "report_id": 15,
    "product_type": 11,
    "product": 200,
    "product_code": 3,
    "description": 44,
    "sex": 12,
}

# Characters that an element of a list column (a term, an outcome) may have.
ELEMENT_WIDTH = 255

# The multi-valued list columns and their literal element separator.
LIST_SEPARATOR = ", "
TERMS_COLUMN = "case_meddra_preferred_terms"
OUTCOMES_COLUMN = "case_outcome"

# Raw delivered CSV lines: lineage plus the twelve staging fields as text.
DELIVERY_TEXT_FIELDS = [
    "received_date",
    "report_id",
    "event_date",
    "product_type",
    "product",
    "product_code",
    "description",
    "patient_age",
    "age_units",
    "sex",
    "case_meddra_preferred_terms",
    "case_outcome",
]

DELIVERY_LINES = TableSpec(
    "delivery_lines",
    (
        _c("file_name", S, False),
        _c("line_no", L, False),
        _c("loaded_at", T.TimestampType(), False),
        *(_c(f, S) for f in DELIVERY_TEXT_FIELDS),
    ),
)

DELIVERY_LINEAGE = ["file_name", "line_no", "loaded_at"]

# --------------------------------------------------------------------------
# Normalized adverse-event model (eight tables).
# --------------------------------------------------------------------------


def normalized_model(widths: dict[str, int] | None = None) -> Model:
    """The eight-table model.  ``widths`` overrides the declared text widths
    (for example with measured maxima), keyed by staging column name."""
    w = dict(MODEL_WIDTHS)
    w.update(widths or {})
    return Model(
        (
            TableSpec(
                "product_description",
                (_c("product_code", S, False, w["product_code"]), _c("description", S, True, w["description"])),
                primary_key=("product_code",),
            ),
            TableSpec(
                "product",
                (
                    _c("product_id", L, False),
                    _c("product_code", S, False, w["product_code"]),
                    _c("product_type", S, False, w["product_type"]),
                    _c("product", S, False, w["product"]),
                ),
                primary_key=("product_id",),
                foreign_keys=(ForeignKey(("product_code",), "product_description", ("product_code",)),),
            ),
            TableSpec(
                "patient_info",
                (_c("patient_id", L, False), _c("age", I), _c("sex", S, True, w["sex"])),
                primary_key=("patient_id",),
            ),
            TableSpec(
                "caers_case",
                (
                    _c("id", L, False),
                    _c("report_id", S, False, w["report_id"]),
                    _c("patient_id", L, False),
                    _c("product_id", L, False),
                    _c("fda_first_received_report_date", D, False),
                    _c("event_date", D),
                ),
                primary_key=("id",),
                foreign_keys=(
                    ForeignKey(("patient_id",), "patient_info", ("patient_id",)),
                    ForeignKey(("product_id",), "product", ("product_id",)),
                ),
            ),
            TableSpec("terms", (_c("term_id", L, False), _c("term", S, False, w.get("term", ELEMENT_WIDTH))), primary_key=("term_id",)),
            TableSpec(
                "case_terms",
                (_c("id", L, False), _c("term_id", L, False)),
                foreign_keys=(
                    ForeignKey(("id",), "caers_case", ("id",)),
                    ForeignKey(("term_id",), "terms", ("term_id",)),
                ),
            ),
            TableSpec("outcomes", (_c("outcome_id", L, False), _c("outcome", S, False, w.get("outcome", ELEMENT_WIDTH))), primary_key=("outcome_id",)),
            TableSpec(
                "case_outcomes",
                (_c("id", L, False), _c("outcome_id", L, False)),
                foreign_keys=(
                    ForeignKey(("id",), "caers_case", ("id",)),
                    ForeignKey(("outcome_id",), "outcomes", ("outcome_id",)),
                ),
            ),
        )
    )


# --------------------------------------------------------------------------
# Geography model (seven tables).
# --------------------------------------------------------------------------

GEOGRAPHY = Model(
    (
        TableSpec(
            "continents",
            (_c("continent_id", L, False), _c("name", S, False, 255)),
            primary_key=("continent_id",),
        ),
        TableSpec(
            "region_areas",
            (_c("region_name", S, False, 100), _c("region_area", T.DecimalType(15, 2), False)),
            primary_key=("region_name",),
        ),
        TableSpec(
            "regions",
            (_c("region_id", L, False), _c("name", S, False, 100), _c("continent_id", L, False)),
            primary_key=("region_id",),
            foreign_keys=(ForeignKey(("continent_id",), "continents", ("continent_id",)),),
        ),
        TableSpec(
            "countries",
            (
                _c("country_id", L, False),
                _c("name", S, True, 50),
                _c("area", T.DecimalType(10, 2), False),
                _c("national_day", D),
                _c("country_code2", S, False, 2),
                _c("country_code3", S, False, 3),
                _c("region_id", L, False),
            ),
            primary_key=("country_id",),
            unique=(("country_code2",), ("country_code3",)),
            foreign_keys=(ForeignKey(("region_id",), "regions", ("region_id",)),),
        ),
        TableSpec(
            "languages",
            (_c("language_id", L, False), _c("language", S, False, 50)),
            primary_key=("language_id",),
        ),
        TableSpec(
            "country_languages",
            (_c("country_id", L, False), _c("language_id", L, False), _c("official", T.ShortType(), False)),
            primary_key=("country_id", "language_id"),
            foreign_keys=(
                ForeignKey(("country_id",), "countries", ("country_id",)),
                ForeignKey(("language_id",), "languages", ("language_id",)),
            ),
        ),
        TableSpec(
            "country_stats",
            (
                _c("country_id", L, False),
                _c("year", I, False),
                _c("population", I),
                _c("gdp", T.DecimalType(15, 0)),
            ),
            primary_key=("country_id", "year"),
            foreign_keys=(ForeignKey(("country_id",), "countries", ("country_id",)),),
        ),
    )
)

# Tables whose size is fixed by the domain and never grows with the data:
# safe to broadcast without a size check.
FIXED_SIZE_TABLES = {"continents", "regions", "region_areas", "languages"}

RAW_FILES = TableSpec("raw_files", (_c("file_name", S, False), _c("content", T.BinaryType(), False)))

# New countries as delivered: wider areas, ids only where the sender gave one.
COUNTRY_BATCHES = TableSpec(
    "country_batches",
    (
        _c("batch_id", L, False),
        _c("row_no", L, False),
        _c("country_id", L),
        _c("name", S),
        _c("area", T.DecimalType(15, 2)),
        _c("national_day", D),
        _c("country_code2", S),
        _c("country_code3", S),
        _c("region_id", L),
    ),
)

ALL_SPECS = {t.name: t for t in (STAGING, DELIVERY_LINES, RAW_FILES, COUNTRY_BATCHES, *GEOGRAPHY.tables)}
