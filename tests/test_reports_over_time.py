"""Report versions, safety signals, raw file loads and country batches."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest

from tablesmith.operators.normalize import CaersModel, extend_model
from tablesmith.plans import country_batches as cb
from tablesmith.plans import deliveries as dv
from tablesmith.plans import staging_reports as sr
from tablesmith.schemas import GEOGRAPHY, STAGING
from tablesmith.sources.batches import append_batches
from tablesmith.sources.raw_files import load_raw_files, split_records
from tablesmith.sources.sinks import conform, write_table
from tablesmith.sources.tables import read_table

from .conftest import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(dv.report_history, dv.REPORT_HISTORY_SQL), (sr.safety_signals, sr.SAFETY_SIGNALS_SQL)])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(data_dir, sql))


def test_current_versions_are_the_merged_reports(spark, sf001):
    current = dv.report_history(spark, sf001).where("valid_to is null").drop("version", "valid_from", "valid_to")
    assert Counter(spark_rows(current)) == Counter(spark_rows(dv.staging_report_merge(spark, sf001)))


def test_merge_unites_a_delivery_that_arrives_in_two_runs(spark, sf001):
    target = tempfile.mkdtemp(prefix="merge-")
    lines = read_table(spark, sf001, "delivery_lines")
    base = read_table(spark, sf001, "report_products")
    dv.merge_reports(spark, base, lines.where("line_no % 2 = 0"), target)
    got = dv.merge_reports(spark, base, lines, target)
    assert Counter(spark_rows(got)) == Counter(spark_rows(dv.staging_report_merge(spark, sf001)))


def test_new_code_with_two_descriptions_keeps_its_cases(spark):
    # made-up staging rows for the test
    def rows(*given):
        values = [dict(report_id=r, product_type="SUSPECT", product="TEA", product_code=c, description=d) for r, c, d in given]
        return spark.createDataFrame([tuple(v.get(n) for n in STAGING.column_names) for v in values], STAGING.struct)

    added, conflicts = extend_model(CaersModel(rows(("1", "09", "Milk"))), rows(("2", "9", "Milk"), ("3", "9", "MILK")))
    assert [tuple(r) for r in added["product_description"].collect()] == [("9", None)]
    assert added["caers_case"].count() == 2
    assert sorted(r["description"] for r in conflicts.collect()) == ["MILK", "Milk"]


def test_split_records():
    got = [(r["fields"], r["is_broken"]) for r in split_records('a,b\r\n"x, ""y""\n",\n"",\\\n,"open')]
    assert got == [(["a", "b"], False), (['x, "y"\n', None], False), (["", "\\"], False), ([None], True)]
    assert list(split_records("")) == []


def test_raw_files_are_taken_or_refused_whole(spark):
    # made-up file contents for the test; byte 0xE9 is Latin-1 for e-acute
    good = b'2004-01-22,7,1/5/2004,SUSPECT,"CAF\xe9, ""A""\nB",09,Tea,60.5,year(s),,"",'
    header = b"h\r\n"
    files = {
        "good": header + good + b"\r\n" + good,
        "header_only": header,
        "empty": None,
        "short": header + good + b"\n1,2\n" + good,
        "long": header + good + b",\n",
        "bad_date": header + good.replace(b"2004-01-22", b"2004-02-30"),
        "empty_quoted_age": header + good.replace(b"60.5", b'""'),
        "open_quote": header + good + b'\n"x',
    }
    table, refused = load_raw_files(spark.createDataFrame(list(files.items()), "file_name string, content binary"), tempfile.mkdtemp(prefix="raw-"))
    rows = table.collect()
    assert [r["file_name"] for r in rows] == ["good", "good"] and table.columns == ["file_name", *STAGING.column_names]
    r = rows[0]
    assert (r["product"], r["product_code"], r["patient_age"]) == ('CAFé, "A"\nB', "09", Decimal("60.50"))
    assert (r["sex"], r["case_meddra_preferred_terms"], r["case_outcome"], str(r["event_date"])) == (None, "", None, "2004-01-05")
    assert {tuple(x) for x in refused.collect()} == {
        ("short", 3, "number_of_fields"),
        ("long", 2, "number_of_fields"),
        ("bad_date", 2, "fda_first_received_report_date"),
        ("empty_quoted_age", 2, "patient_age"),
        ("open_quote", 3, "quotes"),
    }


def _appended_one_by_one(countries, batches, regions):
    """The same rules in plain Python, a batch at a time."""
    table = [tuple(r) for r in countries]
    trim = lambda x: x.rstrip(" ") if isinstance(x, str) else x
    rows = {(r["batch_id"], r["row_no"]): r for r in batches}
    for b in sorted({k[0] for k in rows}):
        batch = [list(rows[k])[2:] for k in sorted(rows) if k[0] == b]
        top = max([r[0] for r in [*table, *batch] if r[0] is not None], default=0)
        for r in batch:
            if r[0] is None:
                top += 1
                r[0] = top
        after = [*table, *map(tuple, batch)]
        seen = [Counter(trim(r[i]) for r in after) for i in (0, 4, 5)]
        ok = all(
            None not in (r[2], r[4], r[5], r[6])
            and all(n[trim(r[i])] == 1 for n, i in zip(seen, (0, 4, 5)))
            and r[6] in regions and len(trim(r[1] or "")) <= 50 and len(trim(r[4])) <= 2 and len(trim(r[5])) <= 3
            and abs(r[2]) <= Decimal("99999999.99")
            for r in batch
        )
        table = after if ok else table
    return table


def test_country_batches_match_plain_python(spark, sf001):
    countries, batches, regions = (read_table(spark, sf001, n).collect() for n in ("countries", "country_batches", "regions"))
    out = tempfile.mkdtemp(prefix="countries-")
    got = spark_rows(cb.country_append(spark, sf001, out))
    assert_same_rows(got, _appended_one_by_one(countries, batches, {r["region_id"] for r in regions}))
    assert len(got) > len(countries) and os.path.exists(os.path.join(out, "rejected"))


def test_batches_in_each_others_way(spark):
    """Made-up batches that take codes and numbers of earlier ones, some of them rejected themselves."""
    row = lambda b, n, i, two, three, region=1: (b, n, i, "N", Decimal(1), None, two, three, region)
    given = [
        row(1, 1, None, "A1", "A11"), row(1, 2, None, "A2", "A12"),  # 11 and 12
        row(2, 1, None, "B1", "B11"), row(2, 2, 20, "A1 ", "B12"),  # a code of batch 1
        row(3, 1, 12, "C1", "C11"),  # the number that batch 1 got
        row(4, 1, 13, "B1", "B11"),  # free, as batch 2 was rejected
        row(5, 1, None, "E1", "E11"), row(5, 2, 30, "E2", "E12"),  # 31 after 30
        row(6, 1, 31, "F1", "F11"),  # taken by batch 5
        row(7, 1, None, "G1", "G11", 9), row(7, 2, None, "E1", "G12"),  # unknown region and a code of batch 5
        row(8, 1, None, "G1", "G11"), row(8, 1, None, "G1", "G11"),  # a copy; 32
    ]
    places = "name string, area decimal(15,2), national_day date, country_code2 string, country_code3 string, region_id long"
    spec, out = GEOGRAPHY["countries"], tempfile.mkdtemp(prefix="batches-")
    batches = spark.createDataFrame(given, f"batch_id long, row_no long, country_id long, {places}")
    old = [(10, "Old", Decimal(2), None, "OL", "OLD", 1)]
    write_table(conform(spark.createDataFrame(old, f"country_id long, {places}"), spec), f"{out}/countries")
    regions = spark.createDataFrame([(1,)], "region_id long")
    got = append_batches(batches, spec, f"{out}/countries", {"regions": regions}, "batch_id", "row_no", f"{out}/rejected")
    assert_same_rows(spark_rows(got), _appended_one_by_one(old, batches.collect(), {1}))
    assert sorted(r[0] for r in got.select("country_id").collect()) == [10, 11, 12, 13, 30, 31, 32]
    why = {(r["batch_id"], r["country_code3"], r["reason"]) for r in spark.read.parquet(f"{out}/rejected").collect()}
    assert why == {
        (2, "B12", "unique:country_code2"), (3, "C11", "duplicate_key"), (6, "F11", "duplicate_key"),
        (7, "G11", "foreign_key:region_id"), (7, "G12", "unique:country_code2"),
    }
