"""Short revenue and shipment workbooks of business units; figures worked by hand."""

import datetime as dt

from ecoledger import jobs

CELLS = "path string, sheet string, row_idx int, col_idx int, value string"


def flat(path, head, *rows):
    return [(path, "Sheet1", r, c, text) for r, row in enumerate([head, *rows]) for c, text in enumerate(row) if text is not None]


def test_latest_figures_of_both_layouts(spark, tmp_path):
    january, february = (f"uploads/2024-0{m}-05/unit_months.xlsx" for m in (1, 2))
    cells = [
        # January's upload reports December, in column 14; November's column is not taken
        (january, " P ", 1, 14, "1,500"), (january, " P ", 2, 14, "2.5"), (january, " P ", 1, 13, "9"), (january, " P ", 0, 14, "Dec"),
        (february, "P", 1, 3, "800"), (february, "P", 2, 3, "n/a"), (february, "P", 3, 3, "7"), (february, "Q", 2, 3, "0"),
        *flat("uploads/2024-02-06/unit_revenue.xlsx", ["plant", "Amount ", "note", "period_start"],
              ["R", "1.5", "x", "2024-01-01"], ["R", "0.25", None, "2024/01/01"], ["R", "3", None, "20231201"],
              ["S", None, None, "2024-01-01"], [None, "4", None, "2024-01-01"], ["S", "4", None, "soon"]),
        ("uploads/2024-02-06/monthly_report.xlsx", "P", 1, 3, "5"),
    ]
    dec, jan = dt.date(2023, 12, 1), dt.date(2024, 1, 1)
    table = str(tmp_path / "figures")

    def load(rows):
        return {(r.plant, r.metric, r.period_start): r.amount for r in
                jobs.load_unit_sheets(spark, spark.createDataFrame(rows, CELLS), table).collect()}
    first = {("P", "revenue", dec): 1.5, ("P", "shipments", dec): 2500.0, ("P", "revenue", jan): 0.8, ("Q", "shipments", jan): 0.0,
             ("R", "revenue", jan): 1.75, ("R", "revenue", dec): 3.0}
    assert load(cells) == first
    # A later file replaces the month it brings, and nothing else; loading it twice changes nothing.
    later = flat("uploads/2024-03-06/unit_revenue.xlsx", ["period_start", "plant", "amount"], ["2024-01-01", "R", "2"])
    assert load(later) == load(later) == {**first, ("R", "revenue", jan): 2.0}
    assert load([]) == {**first, ("R", "revenue", jan): 2.0}
