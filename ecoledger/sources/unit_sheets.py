"""Short workbooks in which business units report revenue and shipments.

Two layouts are read:

* month sheets (``unit_months``): one sheet per plant with a column per
  month of the year.  Row 1 holds revenue in millions, row 2 shipments in
  thousands.  An upload reports the month before it; other columns are drafts;
* flat sheets (``unit_revenue``): row 0 names the columns period_start,
  plant and amount in any order, and each row below is a figure in billions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import lenient_number
from ..functions.periods import day_from_text
from ..functions.text import trim_ws
from ..operators.latest import pick_max
from .workbooks import upload_date

JANUARY_COLUMN = 3
KEYS = ["plant", "metric", "period_start"]


def month_sheet_figures(cells: DataFrame) -> DataFrame:
    """Revenue in billions and shipments in pieces of the month before each upload."""
    month = F.trunc(F.add_months(upload_date(), -1), "month")
    sheets = cells.where(F.col("path").contains("unit_months") & F.col("row_idx").isin(1, 2))
    picked = sheets.where(F.col("col_idx") == F.month(month) + JANUARY_COLUMN - 1)
    revenue, number = F.col("row_idx") == 1, lenient_number(F.col("value"))
    return picked.select("path", upload_date().alias("upload_date"), trim_ws(F.col("sheet")).alias("plant"),
                         F.when(revenue, "revenue").otherwise("shipments").alias("metric"), month.alias("period_start"),
                         F.when(revenue, number / 1000).otherwise(number * 1000).alias("amount"))


def flat_sheet_figures(cells: DataFrame) -> DataFrame:
    """Revenue by plant and month; several rows of one file for the same month add up."""
    sheets = cells.where(F.col("path").contains("unit_revenue"))
    names = sheets.where("row_idx = 0").select("path", "sheet", "col_idx", F.lower(trim_ws(F.col("value"))).alias("name"))
    named = sheets.where("row_idx > 0").join(names, ["path", "sheet", "col_idx"])
    rows = named.groupBy("path", "sheet", "row_idx").agg(
        *[F.max(F.when(F.col("name") == name, trim_ws(F.col("value")))).alias(name) for name in ("period_start", "plant", "amount")])
    return (rows.groupBy("path", upload_date().alias("upload_date"), "plant", F.lit("revenue").alias("metric"),
                         F.trunc(day_from_text(F.col("period_start")), "month").alias("period_start"))
            .agg(F.sum(lenient_number(F.col("amount"))).alias("amount")))


def ingest_unit_sheets(cells: DataFrame) -> DataFrame:
    """(plant, metric, period_start, amount, path): the latest upload of each figure.

    Cells without a readable number, month or plant give no row, and an
    earlier upload's figure then stays.
    """
    figures = month_sheet_figures(cells).unionByName(flat_sheet_figures(cells)).dropna(subset=[*KEYS, "amount"])
    return pick_max(figures, KEYS, ["upload_date", "path", "amount"], []).select(*KEYS, "amount", "path")
