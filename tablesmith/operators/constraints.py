"""Integrity checks.  Spark's Parquet tables enforce no key, uniqueness,
NOT NULL or width declaration, so each declaration becomes a job that
returns its violations.

Key checks aggregate to one row per key value before anything is joined:
a key value held by a third of all rows becomes one row after map-side
aggregation.  Row-level flags (which rows break which constraint) are joins
of the rows against the *violating* key values only, which are usually few
and then broadcast by adaptive execution; when they are many, adaptive skew
handling splits any hot key of the row side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import Model, TableSpec


def _any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def check_primary_key(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values that repeat (reason 'duplicate') or have a null part
    (reason 'null'), with the number of rows holding each."""
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))
    reason = F.when(_any_null(cols), F.lit("null")).when(F.col("n_rows") > 1, F.lit("duplicate"))
    return counts.select(*cols, "n_rows", reason.alias("reason")).where(F.col("reason").isNotNull())


def check_unique(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-null values of ``cols`` on more than one row.  NULLs never conflict."""
    return (
        df.dropna(how="any", subset=cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Number of NULLs in each column, zero counts included, in one scan."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.unpivot([], cols, "column_name", "n_rows")


def check_foreign_key(child: DataFrame, cols: list[str], parent: DataFrame, parent_cols: list[str]) -> DataFrame:
    """Child key values without a parent row, with their child row counts.
    A child key with a null part passes.  Child rows are counted per key
    first, so the anti-join sees one row per key on both sides."""
    keys = child.dropna(how="any", subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))
    parents = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, cols)]).distinct()
    return keys.join(parents, cols, "left_anti")


def too_long(value: Column, width: int, trim_trailing: bool = True) -> Column:
    """Whether a text has more than ``width`` characters, not counting trailing
    spaces, as in a varchar column."""
    return F.char_length(F.rtrim(value) if trim_trailing else value) > width


def check_type_limits(
    df: DataFrame, widths: dict[str, int], trim_trailing: bool = True, others: dict[str, tuple[str, Column]] | None = None
) -> DataFrame:
    """Rows with a value that doesn't fit its declared type, one row per
    declared column, zero counts included.  ``widths`` are those of text
    columns; ``others`` gives further columns' types with the condition under
    which a row doesn't fit.  Nulls fit."""
    checks = {c: (f"varchar({w})", too_long(F.col(c), w, trim_trailing)) for c, w in widths.items()} | (others or {})
    agg = df.agg(*[F.count_if(unfit).alias(c) for c, (_, unfit) in checks.items()])
    types = F.create_map(*[F.lit(x) for c, (declared, _) in checks.items() for x in (c, declared)])
    return agg.unpivot([], list(checks), "column_name", "n_rows").select(
        "column_name", types[F.col("column_name")].alias("declared_type"), "n_rows"
    )


# --------------------------------------------------------------------------
# Row-level flags for a whole model
# --------------------------------------------------------------------------


def _flag_keys(df: DataFrame, cols: list[str], bad_keys: DataFrame, label: str) -> DataFrame:
    """Add column ``label`` = the row's key is among ``bad_keys`` (null-safe)."""
    marked = bad_keys.select(*[F.col(c).alias(f"__k_{c}") for c in cols]).withColumn(label, F.lit(True))
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(marked[f"__k_{c}"]) for c in cols])
    joined = df.join(marked, cond, "left")
    return joined.drop(*[f"__k_{c}" for c in cols]).withColumn(label, F.coalesce(F.col(label), F.lit(False)))


def constraint_list(spec: TableSpec, widths: bool = True) -> list[tuple[str, str, list[str]]]:
    """The declared constraints of a table as (type, label, columns)."""
    out: list[tuple[str, str, list[str]]] = []
    if spec.primary_key:
        out.append(("primary_key", ",".join(spec.primary_key), list(spec.primary_key)))
    for c in spec.required:
        out.append(("not_null", c, [c]))
    for fk in spec.foreign_keys:
        out.append(("foreign_key", ",".join(fk.columns), list(fk.columns)))
    for u in spec.unique:
        out.append(("unique", ",".join(u), list(u)))
    if widths:
        for c, w in spec.widths.items():
            out.append(("width", c, [c]))
    return out


def flag_violations(
    df: DataFrame, spec: TableSpec, tables: dict[str, DataFrame], widths: bool = True, trim_trailing: bool = False
) -> DataFrame:
    """The rows of ``df`` with an array column ``violations`` naming each
    declared constraint of ``spec`` the row breaks, as 'type:columns'.

    Parent tables for foreign keys are looked up in ``tables``."""
    flags: list[tuple[str, Column]] = []
    out = df
    n = 0
    for ctype, label, cols in constraint_list(spec, widths):
        name = f"{ctype}:{label}"
        if ctype == "primary_key":
            bad = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > 1) | _any_null(cols))
            flag = f"__f{n}"
            out = _flag_keys(out, cols, bad, flag)
            flags.append((name, F.col(flag)))
        elif ctype == "unique":
            bad = check_unique(df, cols)
            flag = f"__f{n}"
            out = _flag_keys(out, cols, bad, flag)
            flags.append((name, F.col(flag)))
        elif ctype == "foreign_key":
            fk = next(f for f in spec.foreign_keys if list(f.columns) == cols)
            parent = tables[fk.parent]
            orphans = check_foreign_key(df, cols, parent, list(fk.parent_columns)).select(*cols)
            flag = f"__f{n}"
            out = _flag_keys(out, cols, orphans, flag)
            flags.append((name, F.col(flag)))
        elif ctype == "not_null":
            flags.append((name, F.col(cols[0]).isNull()))
        elif ctype == "width":
            v = F.rtrim(F.col(cols[0])) if trim_trailing else F.col(cols[0])
            flags.append((name, F.coalesce(F.char_length(v) > spec.widths[cols[0]], F.lit(False))))
        n += 1
    labels = F.filter(
        F.array(*[F.when(c, F.lit(name)) for name, c in flags]) if flags else F.array().cast("array<string>"),
        lambda x: x.isNotNull(),
    )
    helper = [c for c in out.columns if c.startswith("__f")]
    return out.withColumn("violations", labels).drop(*helper)


def count_violations(
    df: DataFrame, spec: TableSpec, tables: dict[str, DataFrame], widths: bool = True, trim_trailing: bool = False
) -> DataFrame:
    """The number of rows that break each declared constraint, as (v,
    n_violating_rows) with v = 'type:columns'.  Keys are counted per value and
    summed, so no row is joined; the other constraints take one scan."""
    parts = []
    by_row = {}
    for ctype, label, cols in constraint_list(spec, widths):
        name = f"{ctype}:{label}"
        if ctype == "not_null":
            by_row[name] = F.col(cols[0]).isNull()
            continue
        if ctype == "width":
            v = F.rtrim(F.col(cols[0])) if trim_trailing else F.col(cols[0])
            by_row[name] = F.char_length(v) > spec.widths[cols[0]]
            continue
        if ctype == "primary_key":
            bad = check_primary_key(df, cols)
        elif ctype == "unique":
            bad = check_unique(df, cols)
        else:
            fk = next(f for f in spec.foreign_keys if list(f.columns) == cols)
            bad = check_foreign_key(df, cols, tables[fk.parent], list(fk.parent_columns))
        parts.append(bad.agg(F.sum("n_rows").alias("n_violating_rows")).select(F.lit(name).alias("v"), "n_violating_rows"))
    if by_row:
        agg = df.agg(*[F.count_if(broken).alias(name) for name, broken in by_row.items()])
        parts.append(agg.unpivot([], list(by_row), "v", "n_violating_rows"))
    return reduce(DataFrame.unionByName, parts)


def constraint_report(model: Model, tables: dict[str, DataFrame], widths: bool = True, trim_trailing: bool = False) -> DataFrame:
    """One row per declared constraint of every table in ``model``:
    (table_name, constraint_type, columns, n_violating_rows), zero counts
    included."""
    parts = []
    declared = []
    for spec in model.tables:
        if constraint_list(spec, widths):
            counted = count_violations(tables[spec.name], spec, tables, widths, trim_trailing)
            parts.append(counted.withColumn("table_name", F.lit(spec.name)))
        declared += [(spec.name, ctype, label, f"{ctype}:{label}") for ctype, label, _ in constraint_list(spec, widths)]
    spark = next(iter(tables.values())).sparkSession
    all_constraints = spark.createDataFrame(declared, "table_name string, constraint_type string, columns string, v string")
    counts = reduce(DataFrame.unionByName, parts)
    return (
        all_constraints.join(counts, ["table_name", "v"], "left")
        .select(
            "table_name",
            "constraint_type",
            "columns",
            F.coalesce(F.col("n_violating_rows"), F.lit(0)).cast("long").alias("n_violating_rows"),
        )
    )


def relationship_cardinality(
    relationships: list[tuple[str, DataFrame, list[str], str, DataFrame, list[str]]],
) -> DataFrame:
    """Measure direct parent-child relationships on the data.

    Each entry is (parent name, parent rows, parent key, child name, child
    rows, child foreign key).  A parent's children are the child rows whose
    key equals its key (repeats count, orphans ignored); childless parents
    count 0.  kind is 'one-to-one' when no parent has more than one child."""
    parts = []
    for pname, parent, pkey, cname, child, ckey in relationships:
        per_key = (
            child.dropna(how="any", subset=ckey)
            .groupBy(*[F.col(c).alias(p) for c, p in zip(ckey, pkey)])
            .agg(F.count(F.lit(1)).alias("n"))
        )
        counts = parent.select(*pkey).join(per_key, pkey, "left").select(F.coalesce("n", F.lit(0)).alias("n"))
        parts.append(
            counts.agg(F.min("n").alias("min_children"), F.max("n").alias("max_children")).select(
                F.lit(pname).alias("parent"),
                F.lit(cname).alias("child"),
                F.lit(None).cast("string").alias("via"),
                F.when(F.col("max_children") <= 1, "one-to-one").otherwise("one-to-many").alias("kind"),
                F.col("min_children").cast("long").alias("min_children"),
                F.col("max_children").cast("long").alias("max_children"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def many_to_many_cardinality(
    pname: str, parent: DataFrame, pkey: str, other_name: str, other: DataFrame, okey: str, via_name: str, via: DataFrame
) -> DataFrame:
    """A many-to-many relationship through a bridge: each parent's children
    are the distinct existing ``other`` keys linked to it."""
    links = via.select(pkey, okey).distinct().join(other.select(okey).distinct(), okey)
    per_parent = links.groupBy(pkey).agg(F.count(F.lit(1)).alias("n"))
    counts = parent.select(pkey).join(per_parent, pkey, "left").select(F.coalesce("n", F.lit(0)).alias("n"))
    return counts.agg(F.min("n").alias("min_children"), F.max("n").alias("max_children")).select(
        F.lit(pname).alias("parent"),
        F.lit(other_name).alias("child"),
        F.lit(via_name).alias("via"),
        F.lit("many-to-many").alias("kind"),
        F.col("min_children").cast("long").alias("min_children"),
        F.col("max_children").cast("long").alias("max_children"),
    )
