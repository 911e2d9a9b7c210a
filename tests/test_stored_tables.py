"""Tables that jobs keep: reruns, partial runs and periods that lose their rows."""

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ecoledger import jobs
from ecoledger.plans import refresh
from ecoledger.sources import sinks
from tests.tables import write_tables

MAP = [("C1", "P", "S", "A", "factory", True, "Town")]
TS = dt.datetime(2024, 3, 5, 8, 0)


def month(y, m):
    return dt.date(y, m, 1)


def table(spark, path, schema):
    return sorted(tuple(r) for r in sinks.stored_rows(spark, path, schema).collect())


def test_replaced_periods_lose_old_rows_and_others_stay(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([("a", 1.0, month(2023, 1)), ("a", 2.0, month(2023, 2)), ("a", 3.0, month(2024, 1))],
                                 "plant string, amount double, period_start date")
    sinks.replace_periods(rows, path, "period_start")
    new = rows.where("amount = 1").withColumn("amount", F.lit(9.0))
    sinks.replace_periods(new, path, "period_start", F.year("period_start") == 2023)
    assert table(spark, path, rows.schema) == [("a", 3.0, month(2024, 1)), ("a", 9.0, month(2023, 1))]


def test_upsert_by_key_with_null_keys_and_vanished_keys(spark, tmp_path):
    path = str(tmp_path / "t")
    schema = "plant string, amount double, year int"
    first = spark.createDataFrame([("a", 1.0, 2023), (None, 2.0, 2023), ("b", 3.0, 2023), ("c", 4.0, None)], schema)
    for _ in range(2):
        sinks.upsert(first, path, ["plant", "year"], "year")
    assert sinks.stored_rows(spark, path, first.schema).count() == 4
    gone = spark.createDataFrame([("c", None), ("b", 2023)], "plant string, year int")
    sinks.upsert(first.limit(0), path, ["plant", "year"], "year", gone)
    left = sinks.stored_rows(spark, path, first.schema).collect()
    assert {(r.plant, r.amount) for r in left} == {("a", 1.0), (None, 2.0)}


def report(path, plant, year, value):
    cells = [(0, 2, "Jan"), (1, 0, str(year)), (1, 1, "用電量")] + ([(1, 2, value)] if value else [])
    return [(path, plant, r, c, v) for r, c, v in cells]


def test_report_uploads_replace_their_plant_years_only(spark, tmp_path):
    path = str(tmp_path / "report")
    first = write_tables(spark, {"report_cells": report("2024-02-01/monthly_report_1.xlsx", "P", 2024, "10")
                                 + report("2024-02-01/monthly_report_2.xlsx", "Q", 2024, "20")})
    for _ in range(2):
        got = jobs.ingest_monthly_report(spark, first, path)
        assert {(r.plant, r.amount) for r in got.collect()} == {("P", 10.0), ("Q", 20.0)}
    # a later upload of P names the year but holds no figure
    later = write_tables(spark, {"report_cells": report("2024-03-01/monthly_report_1.xlsx", "P", 2024, None)})
    assert [r.plant for r in jobs.ingest_monthly_report(spark, later, path).collect()] == ["Q"]


def test_config_and_snapshots_are_written_back(spark, tmp_path):
    root = write_tables(spark, {"yearly_config": [("S", 2024, "emission_factor", 0.5, "kg/kWh", None, None)]})
    path = str(tmp_path / "config")
    for _ in range(2):
        assert sorted(r.year for r in jobs.roll_forward_config(spark, root, 2024, path).collect()) == [2024, 2025]


def test_restated_year_leaves_other_years_and_clears_vanished_months(spark, tmp_path):
    def feed(*rows):
        return write_tables(spark, {"plant_mapping": MAP, "indicator_feed": [("P", 131, *r, TS) for r in rows]})
    out = str(tmp_path / "out")
    before = feed((2022, "1", "100"), (2023, "1", "200"), (2023, "2", "300"))
    refresh.monthly_refresh(spark, before, out, as_of=dt.date(2024, 7, 15))
    after = feed((2022, "1", "999"), (2023, "1", "250"))
    refresh.restate_period(spark, after, out, 2023, as_of=dt.date(2024, 7, 15))
    for name in ("raw/electricity", "staged/electricity", "app/mart_unit_electricity"):
        rows = spark.read.parquet(f"{out}/{name}").where("plant = 'P'")
        rows = rows.where("metric = 'electricity'") if "metric" in rows.columns else rows
        got = {r.period_start: r.amount for r in rows.collect()}
        assert got == {month(2022, 1): pytest.approx(100.0), month(2023, 1): pytest.approx(250.0)}, name


def test_jobs_show_a_feed_as_it_is_when_they_run(spark, tmp_path):
    def feed(value):
        return {"plant_mapping": MAP, "indicator_feed": [("P", 131, 2023, "1", value, TS)]}
    root, out = write_tables(spark, feed("100")), str(tmp_path / "out")
    assert [r.amount for r in jobs.reconcile_electricity(spark, root).collect()] == [100.0]
    # Another process replaces the feed's files; this session isn't told.
    shutil.copytree(f"{write_tables(spark, feed('999'))}/indicator_feed.parquet", f"{root}/indicator_feed.parquet",
                    dirs_exist_ok=True, ignore=shutil.ignore_patterns("_*", ".*"))
    for old in sorted(Path(f"{root}/indicator_feed.parquet").glob("part-*"), key=lambda p: p.stat().st_mtime)[:1]:
        old.unlink()
    assert [r.amount for r in jobs.reconcile_electricity(spark, root).collect()] == [999.0]
    refresh.restate_period(spark, root, out, 2023, as_of=dt.date(2024, 7, 15))
    assert [r.amount for r in spark.read.parquet(f"{out}/raw/electricity").collect()] == [999.0]
