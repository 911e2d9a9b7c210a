"""New monthly-report uploads applied to stored facts."""

import datetime as dt

import pytest

from ecoledger.plans import refresh
from ecoledger.sources import sinks, workbooks
from ecoledger.sources.tables import Lake
from tests.tables import write_tables

MONTHS = ("Jan", "Feb", "Mar")


def report(day, plant, year, *values):
    path = f"{day}/monthly_report_{year}.xlsx"
    cells = [(0, 2 + i, m) for i, m in enumerate(MONTHS)] + [(1, 0, str(year)), (1, 1, "用電量")]
    cells += [(1, 2 + i, v) for i, v in enumerate(values) if v]
    return [(path, plant, r, c, v) for r, c, v in cells]


OLDER = (report("2024-02-01", "P", 2024, "5", "6") + report("2024-02-01", "P", 2023, "1")
         + report("2024-02-01", "Q", 2024, "9") + report("2024-02-01", "R", 2024, "4"))
NEWEST = report("2024-03-01", "P", 2024, "5", None, "7") + report("2024-03-01", "Q", 2024)


def test_changes_are_listed_and_only_touched_plant_years_replaced(spark, tmp_path):
    path = str(tmp_path / "facts")
    cells = Lake(spark, write_tables(spark, {"report_cells": OLDER + NEWEST})).report_cells
    changes, years = refresh.apply_newest_uploads(spark, cells, path)
    got = {(r.plant, r.period_start.month): (r.old_amount, r.new_amount, r.change) for r in changes.collect()}
    assert got == {("P", 1): (5.0, 5.0, "same"), ("P", 2): (6.0, None, "removed"), ("P", 3): (None, 7.0, "added"),
                   ("Q", 1): (9.0, None, "removed")}
    assert years == [2024]

    def facts():
        rows = workbooks.ingest_monthly_report(cells)
        return [sorted((r.plant, r.metric, r.period_start, r.amount) for r in df.collect())
                for df in (sinks.stored_rows(spark, path, rows.schema), rows)]
    stored, whole = facts()
    assert stored == whole and len(stored) == 4
    again, _ = refresh.apply_newest_uploads(spark, cells, path)
    assert {r.change for r in again.collect()} == {"same"}
    assert facts()[0] == whole


def test_published_tables_follow_the_newest_upload(spark, tmp_path):
    out = str(tmp_path / "out")
    mapping = [(f"C{p}", p, "S", "A", "factory", True, "Town") for p in "PQR"]
    as_of = dt.date(2024, 7, 15)
    older = write_tables(spark, {"plant_mapping": mapping, "report_cells": OLDER})
    refresh.monthly_refresh(spark, older, out, as_of)
    root = write_tables(spark, {"plant_mapping": mapping, "report_cells": OLDER + NEWEST})
    refresh.upload_refresh(spark, root, out, as_of)
    rows = spark.read.parquet(f"{out}/app/mart_unit_electricity").where("metric = 'electricity' and plant = 'P'")
    assert {r.period_start: r.amount for r in rows.collect()} == {
        dt.date(2023, 1, 1): pytest.approx(1.0), dt.date(2024, 1, 1): pytest.approx(5.0),
        dt.date(2024, 3, 1): pytest.approx(7.0)}
