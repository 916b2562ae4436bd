"""Table sinks and the CSV load on small tables built by the tests."""

from __future__ import annotations

import os
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablesmith.schemas import GEOGRAPHY, STAGING, ColumnSpec, TableSpec
from tablesmith.sources.csv import load_csv
from tablesmith.sources.sinks import BatchRejected, append_rows, replace_table, table_folder, write_table
from pyspark.sql import types as T

STATS = GEOGRAPHY["country_stats"]


def _stats(spark, rows):
    return spark.createDataFrame(rows, "country_id long, year int, population int, gdp decimal(15,0)")


def test_replace_drops_earlier_rows_and_keeps_types(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="replace-"), "t")
    replace_table(_stats(spark, [(1, 1990, 5, None)]), STATS, path)
    new = spark.createDataFrame([(2, 2000)], "country_id int, year long")
    got = replace_table(new, STATS, path)
    assert [tuple(r) for r in got.collect()] == [(2, 2000, None, None)]
    assert got.schema == STATS.struct
    again = replace_table(new, STATS, path)
    assert [tuple(r) for r in again.collect()] == [(2, 2000, None, None)]


def test_a_failed_replacement_keeps_the_earlier_table(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_table(_stats(spark, [(1, 1990, 5, None)]), STATS, path)
    broken = _stats(spark, [(2, 2000, 6, None)]).withColumn("population", F.raise_error(F.lit("stopped half-way")).cast("int"))
    with pytest.raises(Exception, match="stopped half-way"):
        replace_table(broken, STATS, path)
    read = lambda: [tuple(r)[:2] for r in spark.read.parquet(table_folder(spark, path)).collect()]
    assert read() == [(1, 1990)]
    append_rows(_stats(spark, [(1, 1991, 5, None)]), STATS, path, {"countries": spark.createDataFrame([(1,)], "country_id long")})
    assert sorted(read()) == [(1, 1990), (1, 1991)]
    replace_table(_stats(spark, [(3, 2001, 5, None)]), STATS, path)
    assert read() == [(3, 2001)]


def test_append_accepts_a_clean_batch_and_rejects_a_bad_one(spark):
    work = tempfile.mkdtemp(prefix="append-")
    path = os.path.join(work, "t")
    parents = {"countries": spark.createDataFrame([(1,), (2,)], "country_id long")}
    write_table(_stats(spark, [(1, 1990, 5, Decimal(7))]), path)
    got = append_rows(_stats(spark, [(2, 1990, 6, None)]), STATS, path, parents)
    assert sorted(tuple(r)[:2] for r in got.collect()) == [(1, 1990), (2, 1990)]
    bad = _stats(spark, [(1, 1990, 9, None), (3, 1991, 1, None), (None, 1992, 1, None), (2, 1995, 1, None)])
    with pytest.raises(BatchRejected) as err:
        append_rows(bad, STATS, path, parents, os.path.join(work, "rejections"))
    reasons = sorted(r["reason"] for r in err.value.violations.collect())
    assert reasons == ["duplicate_key", "foreign_key:country_id", "null_key"]
    assert spark.read.parquet(path).count() == 2


def test_csv_load_distinguishes_null_from_empty_and_reads_latin1(spark):
    work = tempfile.mkdtemp(prefix="csv-")
    src = os.path.join(work, "in.csv")
    # made-up rows for the test; byte 0xE9 is Latin-1 for e-acute
    with open(src, "wb") as f:
        f.write(b'd,s,n\n2004-01-22,,1.50\n2004-01-23,"",2\n2004-01-24,"a ""q"", b",\n2004-01-25,\xe9,3\n'
                b'2004-01-26,"09\nx",4\n')
    spec = TableSpec("t", (ColumnSpec("d", T.DateType()), ColumnSpec("s", T.StringType()),
                           ColumnSpec("n", T.DecimalType(12, 2))))
    got = [tuple(r) for r in load_csv(spark, src, spec, os.path.join(work, "out")).orderBy("d").collect()]
    assert [r[1] for r in got] == [None, "", 'a "q", b', "é", "09\nx"]
    assert got[0][2] == Decimal("1.50") and got[2][2] is None


def test_csv_load_fails_whole_on_one_bad_value(spark):
    work = tempfile.mkdtemp(prefix="csv-bad-")
    src = os.path.join(work, "in.csv")
    with open(src, "wb") as f:
        f.write(b"d,s\n2004-01-22,a\njunk,b\n")
    spec = TableSpec("t", (ColumnSpec("d", T.DateType()), ColumnSpec("s", T.StringType())))
    out = os.path.join(work, "out")
    with pytest.raises(Exception):
        load_csv(spark, src, spec, out)
    assert not os.path.exists(os.path.join(out, "_SUCCESS"))


def test_one_csv_file_with_quoted_breaks_is_read_in_many_tasks(spark, tmp_path):
    rng = random.Random(8)
    # made-up fields for the test, with quotes, commas and breaks of both kinds
    field = lambda: "".join(rng.choice(["a", "b", "é", ",", '"', "\n", "\r\n", " ", "\\"]) for _ in range(rng.randrange(0, 30)))
    rows = [(i, field() or None, field()) for i in range(4000)]
    quote = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    text = '"n","a\nb",c\r\n' + "".join(f"{n},{quote(a)},{quote(b)}\r\n" for n, a, b in rows)
    (tmp_path / "in.csv").write_bytes(text.encode("latin-1"))
    spec = TableSpec("t", (ColumnSpec("n", T.LongType()), ColumnSpec("a", T.StringType()), ColumnSpec("b", T.StringType())))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k, v in zip(before, ("7000", "0")):
            spark.conf.set(k, v)
        assert spark.read.text(str(tmp_path / "in.csv")).rdd.getNumPartitions() > 10
        got = load_csv(spark, str(tmp_path / "in.csv"), spec, str(tmp_path / "out"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(map(tuple, got.collect())) == rows
