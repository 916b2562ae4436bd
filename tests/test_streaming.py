"""Streaming jobs: final results equal the batch definitions, and a stream
stopped between files and restarted on its checkpoint neither loses nor
repeats a line."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablesmith.schemas import DELIVERY_LINES
from tablesmith.streaming import deliveries as st

from .conftest import assert_same_rows, duck_rows, spark_rows

CASES = [
    (st.stream_delivery_validation, st.STREAM_DELIVERY_VALIDATION_SQL),
    (st.stream_file_dedup, st.STREAM_FILE_DEDUP_SQL),
    (st.stream_quarter_counts, st.STREAM_QUARTER_COUNTS_SQL),
    (st.stream_late_lines, st.STREAM_LATE_LINES_SQL),
    (st.stream_daily_code_counts, st.STREAM_DAILY_CODE_COUNTS_SQL),
    (st.stream_report_upsert, st.STREAM_REPORT_UPSERT_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_stream_final_result_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(data_dir, sql))


def _land_by_day(spark, sf_dir: str, folder: str) -> list[str]:
    """Split the delivered lines into one landing file per load day (test input)."""
    lines = spark.read.parquet(f"{sf_dir}/delivery_lines.parquet").withColumn("d", F.to_date("loaded_at"))
    days = sorted(r["d"] for r in lines.select("d").distinct().collect())
    paths = []
    for i, d in enumerate(days):
        p = os.path.join(folder, f"part-{i:05d}.parquet")
        lines.where(F.col("d") == d).drop("d").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_restart_neither_loses_nor_repeats(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-restart-")
    landing_all = os.path.join(work, "landing_all")
    _land_by_day(spark, sf001, landing_all)
    # one run over everything
    expected = spark_rows(spark.read.parquet(st.dedup_lines(st.line_stream(spark, landing_all + "/*", "*.parquet"), os.path.join(work, "once"))).drop("batch_id"))
    # the same files in three steps, restarting on one checkpoint each time
    stepwise = os.path.join(work, "steps")
    out = os.path.join(work, "restarted")
    names = sorted(os.listdir(landing_all))
    for chunk in (names[: len(names) // 3], names[len(names) // 3 : 2 * len(names) // 3], names[2 * len(names) // 3 :]):
        for n in chunk:
            os.makedirs(stepwise, exist_ok=True)
            os.rename(os.path.join(landing_all, n), os.path.join(stepwise, n))
        st.dedup_lines(st.line_stream(spark, stepwise + "/*", "*.parquet", files_per_batch=2), out)
    got = spark_rows(spark.read.parquet(os.path.join(out, "lines")).drop("batch_id"))
    assert_same_rows(got, expected)


def _lines_of(spark, rows):
    """Made-up delivered lines: (file, line, loaded, report id, product)."""
    fields = ["2023-01-05", None, "2023-01-01", "SUSPECT", None, "09", "Milk", "60", "year(s)", "Female", "RASH", "Other"]
    made = []
    for file_name, line_no, loaded, report, product in rows:
        values = list(fields)
        values[1], values[4] = report, product
        made.append((file_name, line_no, datetime.datetime.fromisoformat(loaded), *values))
    return spark.createDataFrame(made, DELIVERY_LINES.struct)


def test_late_resends_and_split_deliveries(spark, tmp_path):
    batches = [
        [("a.csv", 2, "2023-02-01", "R1", "A"), ("b.csv", 2, "2023-02-02", "R2", "old")],
        [("a.csv", 3, "2023-02-01", "R1", "B"), ("c.csv", 2, "2023-03-01", "R2", "new")],
        [("a.csv", 2, "2024-02-01", "R9", "A")],
    ]
    landing = tmp_path / "delivery_lines.parquet"
    for i, rows in enumerate(batches):
        _lines_of(spark, rows).coalesce(1).write.mode("append").parquet(str(landing))
        stream = lambda: st.line_stream(spark, str(landing))
        reports = st.report_upsert(stream(), str(tmp_path / "reports"))
        lines = st.dedup_lines(stream(), str(tmp_path / "dedup"))
        if i == 1:
            got = st.read_reports(spark, reports).select("report_id", "product").collect()
            assert sorted(map(tuple, got)) == [("R1", "A"), ("R1", "B"), ("R2", "new")]
    # A line sent again a year later adds nothing.
    assert spark.read.parquet(lines).count() == 4
    # The table may be a folder of part files.
    assert st.stream_file_dedup(spark, str(tmp_path)).count() == 4


def test_loads_may_land_in_any_order(spark, sf001, tmp_path):
    days = _land_by_day(spark, sf001, str(tmp_path / "days"))
    late = [("a.csv", 2, "2023-01-20", "R1", "A"), ("a.csv", 3, "2023-01-20", "R1", "A")]
    early = [("a.csv", 2, "2023-01-10", "R2", "B")]
    stores = {}
    for name, order in (("forward", [early, late]), ("backward", [late, early])):
        landing = tmp_path / name / "delivery_lines.parquet"
        for path in days if name == "forward" else reversed(days):
            spark.read.parquet(path).coalesce(1).write.mode("append").parquet(str(landing))
        stream = lambda: st.line_stream(spark, str(landing), files_per_batch=1)
        out = [str(tmp_path / name / job) for job in ("lines", "quarters", "late", "codes")]
        jobs = (st.dedup_lines, st.quarter_counts, st.late_lines, st.daily_code_counts)
        for rows in [None, *order]:
            if rows:
                _lines_of(spark, rows).coalesce(1).write.mode("append").parquet(str(landing))
            paths = [job(stream(), folder) for job, folder in zip(jobs, out)]
        readers = (st.read_first_deliveries, st.read_quarter_counts, st.read_late_lines, st.read_daily_code_counts)
        stores[name] = [spark_rows(read(spark, path)) for read, path in zip(readers, paths)]
    for forward, backward in zip(*stores.values()):
        assert_same_rows(forward, backward)
