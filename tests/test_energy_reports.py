"""Energy-report workbooks with several yearly blocks per sheet; figures worked by hand."""

import datetime as dt

from ecoledger.plans.refresh import with_energy_reports
from ecoledger.sources.energy_reports import energy_blocks, ingest_energy_reports

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def block(path, plant, top, year, figures):
    """``figures`` maps (rows below the header, month) to a cell's text."""
    cells = [(path, plant, top, 0, f"{year}年")] + [(path, plant, top, 4 + i, name) for i, name in enumerate(MONTHS)]
    return cells + [(path, plant, top + 1 + row, 3 + month, text) for (row, month), text in figures.items()]


def test_each_workbook_brings_its_latest_month_for_all_plants(spark):
    first, second, again = (f"uploads/2024-0{m}-05/energy_report_{m}.xlsx" for m in (2, 3, 4))
    cells = [
        *block(first, "P", 0, 2023, {(4, 12): "900", (12, 12): "1"}),
        *block(first, "P", 20, 2024, {(0, 1): "1.5", (4, 1): "1,000 kWh", (5, 1): "0", (12, 1): "100", (13, 1): "7", (12, 2): "50"}),
        *block(first, "Q", 3, 2024, {(4, 1): "300", (1, 1): "n/a"}),
        # February: P reports 0 only, Q a figure; January of this book is not taken
        *block(second, "P", 0, 2024, {(4, 1): "1", (4, 2): "0", (12, 2): "30"}),
        *block(second, "Q", 0, 2024, {(6, 2): "12.5"}),
        # brings February again, for Q alone
        *block(again, "Q", 0, 2024, {(2, 2): "40"}),
        (again, "Notes", 0, 4, "Jan"), (again, "Notes", 1, 4, "5"),
    ]
    cells = spark.createDataFrame(cells, "path string, sheet string, row_idx int, col_idx int, value string")
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)

    def stored(chosen):
        return {(r.plant, r.metric, r.period_start): r.amount for r in ingest_energy_reports(chosen).collect()}
    january = {("P", "revenue", jan): 1.5, ("P", "electricity", jan): 900.0, ("P", "water", jan): 0.0, ("P", "solar", jan): 100.0,
               ("Q", "electricity", jan): 300.0}
    assert stored(cells) == {**january, ("Q", "shipments", feb): 40.0}
    assert stored(cells.where(f"path != '{again}'")) == {
        **january, ("P", "electricity", feb): -30.0, ("P", "solar", feb): 30.0, ("Q", "scope2", feb): 12.5}
    assert stored(cells.limit(0)) == {}

    report = spark.createDataFrame([("P", "electricity", jan, 5.0), ("P", "headcount", jan, 9.0)],
                                   "plant string, metric string, period_start date, amount double")
    merged = with_energy_reports(report, ingest_energy_reports(cells)).where("plant = 'P'").collect()
    assert {(r.metric, r.amount) for r in merged} == {("electricity", 900.0), ("headcount", 9.0), ("revenue", 1.5), ("water", 0.0)}


def test_workbooks_are_read_once(spark):
    cells = spark.createDataFrame(block("uploads/2024-02-05/energy_report.xlsx", "P", 0, 2024, {(4, 1): "9"}),
                                  "path string, sheet string, row_idx int, col_idx int, value string")
    files = ingest_energy_reports(cells).inputFiles()
    assert files and all("energy-report-figures" in name for name in files)


def test_cells_are_not_sorted_to_find_their_block(spark, capsys):
    cells = spark.createDataFrame(block("uploads/2024-02-05/energy_report.xlsx", "P", 0, 2024, {(4, 1): "9"}),
                                  "path string, sheet string, row_idx int, col_idx int, value string")
    figures = energy_blocks(cells)
    figures.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert [(r.plant, r.metric, r.amount) for r in figures.collect()] == [("P", "electricity", 9.0)]
