"""Energy-report workbooks: one sheet per plant, one block of rows per year.

A block starts with a header row that names the months from column 4 on and
the year in column 0. The figures stand at fixed distances below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import MONTH_NAMES
from ..functions.numbers import lenient_number
from ..functions.periods import month_start
from ..functions.text import trim_ws
from ..session import stored
from .workbooks import upload_date

FIRST_MONTH_COLUMN = 4
# Rows below a block's header row, counted from 0, and what they hold.
LAYOUT = {0: "revenue", 1: "production", 2: "shipments", 4: "electricity", 5: "water", 6: "scope2", 12: "solar",
          13: "certificates"}
# A month counts as reported once one of these is positive anywhere.
REPORTED = ("revenue", "production", "shipments", "electricity", "water", "scope2")


def energy_blocks(cells: DataFrame, layout: dict[int, str] = LAYOUT) -> DataFrame:
    """Every figure of the blocks: path, upload_date, plant, metric, period_start, amount.

    Header rows are found by their month names, so blocks may stand anywhere
    in a sheet. Blank and unreadable cells give no row.
    """
    month = F.col("col_idx") - FIRST_MONTH_COLUMN + 1
    names = F.array(*[F.lit(name) for name in MONTH_NAMES])
    named = month.between(1, 12) & (trim_ws(F.col("value")) == F.try_element_at(names, month))
    year = F.regexp_extract(F.max(F.when(F.col("col_idx") == 0, F.col("value"))), "([0-9]{4})", 1)
    headers = (cells.where(named | (F.col("col_idx") == 0)).groupBy("path", "sheet", "row_idx")
               .agg(F.count_if(named).alias("months"), year.alias("year"))
               .where("months = 12 AND year != ''"))
    offsets = F.explode(F.create_map(*[F.lit(x) for at in layout.items() for x in at])).alias("offset", "metric")
    rows = headers.select("path", "sheet", "row_idx", F.col("year").cast("int").alias("year"),
                          upload_date().alias("upload_date"), offsets).select(
        "path", "sheet", (F.col("row_idx") + 1 + F.col("offset")).alias("row_idx"), "year", "upload_date", "metric")
    # Hashing the few block rows spares sorting every cell by its long path.
    return (cells.where(month.between(1, 12)).join(rows.hint("shuffle_hash"), ["path", "sheet", "row_idx"])
            .select("path", "upload_date", trim_ws(F.col("sheet")).alias("plant"), "metric",
                    month_start(F.col("year"), month).alias("period_start"), lenient_number(F.col("value")).alias("amount"))
            .where("amount IS NOT NULL"))


def reported_month(figures: DataFrame) -> DataFrame:
    """(path, period_start): the latest month in which any plant of a workbook has a positive figure."""
    positive = figures.where((F.col("amount") > 0) & F.col("metric").isin(*REPORTED))
    return positive.groupBy("path", "upload_date").agg(F.max("period_start").alias("period_start"))


def ingest_energy_reports(cells: DataFrame) -> DataFrame:
    """(plant, metric, period_start, amount): the month that each workbook brings, for all plants.

    Where several workbooks bring one month, the last upload counts whole.
    Electricity is less the plant's solar power of the month; certificates are left out.
    """
    figures = stored(energy_blocks(cells), "energy-report-figures")
    latest = (reported_month(figures).groupBy("period_start")
              .agg(F.max(F.struct("upload_date", "path")).alias("last")).select("period_start", "last.path"))
    kept = figures.join(latest, ["path", "period_start"]).where("metric != 'certificates'").groupBy(
        "plant", "metric", "period_start").agg(F.sum("amount").alias("amount"))
    solar = F.max(F.when(F.col("metric") == "solar", F.col("amount"))).over(Window.partitionBy("plant", "period_start"))
    net = F.when(F.col("metric") == "electricity", F.col("amount") - F.coalesce("solar", F.lit(0.0))).otherwise(F.col("amount"))
    return kept.withColumn("solar", solar).select("plant", "metric", "period_start", net.alias("amount"))
