"""Uploaded workbooks, decoded to a cell table (path, sheet, row, col, value).

Two layouts are read:

* monthly reports: one sheet per plant, row 0 holds the month names,
  column 0 the year (only on the first item row, filled down), column 1
  the item;
* waste workbooks: cell (0,0) holds 'YYYY.MM', row 1 names plants across,
  rows below name waste classes down.

Everything is joins on (path, sheet) and cell coordinates, so many
workbooks are read in parallel with no per-file driver loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import MONTH_NAMES, REPORT_ITEMS, WASTE_LABELS
from ..functions.numbers import lenient_number
from ..functions.periods import month_start
from ..functions.text import strip_all_ws, trim_ws
from ..operators.latest import pick_max


def _lookup(mapping: dict, col):
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv]), col)


def _report_rows(cells: DataFrame) -> DataFrame:
    """Row-level view of report sheets: year (filled down) and item metric."""
    sheet_key = ["path", "sheet", "row_idx"]
    rows = (cells.where(F.col("row_idx") >= 1)
            .groupBy(*sheet_key)
            .agg(F.max(F.when(F.col("col_idx") == 0, F.col("value"))).alias("year_text"),
                 F.max(F.when(F.col("col_idx") == 1, F.col("value"))).alias("item_text")))
    year = F.regexp_extract(F.col("year_text"), r"([0-9]{4})", 1)
    rows = rows.withColumn("_year", F.when(year != "", year.cast("int")))
    fill = (Window.partitionBy("path", "sheet").orderBy("row_idx")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("year", F.last("_year", ignorenulls=True).over(fill))
            .withColumn("item", strip_all_ws(F.col("item_text")))
            .withColumn("metric", _lookup(REPORT_ITEMS, F.col("item")))
            .where(F.col("metric").isNotNull())
            .select(*sheet_key, "year", "item", "metric"))


def _report_values(cells: DataFrame) -> DataFrame:
    """Month cells of report sheets joined to their month header and row."""
    report = cells.where(F.col("path").contains("monthly_report"))
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), trim_ws(F.col("value")))
    header = (report.where(F.col("row_idx") == 0)
              .select("path", "sheet", "col_idx", month_no.cast("int").alias("month"))
              .where(F.col("month") > 0))
    rows = _report_rows(report)
    values = (report.where(F.col("row_idx") >= 1)
              .join(header, ["path", "sheet", "col_idx"])
              .join(rows, ["path", "sheet", "row_idx"]))
    return values.select(
        "path", "sheet", "row_idx", "col_idx", "value", "metric", "year",
        trim_ws(F.col("sheet")).alias("plant"),
        month_start(F.col("year"), F.col("month")).alias("period_start"),
        lenient_number(F.col("value")).alias("amount"),
        upload_date().alias("upload_date"))


def upload_date() -> Column:
    return F.try_to_date(F.regexp_extract(F.col("path"), r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)", 1), "yyyy-MM-dd")


def newest_upload_day(cells: DataFrame) -> dt.date | None:
    """Day of the latest monthly-report upload."""
    return cells.where(F.col("path").contains("monthly_report")).agg(F.max(upload_date())).first()[0]


def uploaded_on(day: dt.date) -> Column:
    """Whether a cell belongs to an upload of ``day``."""
    return F.coalesce(upload_date() == F.lit(day), F.lit(False))


def report_uploads(cells: DataFrame) -> DataFrame:
    """Latest upload of each plant and year (plant, year, upload_date, path).

    An upload covers a year by naming it beside an item, even where all of
    that year's month cells are empty.
    """
    rows = _report_rows(cells.where(F.col("path").contains("monthly_report"))).where(F.col("year").isNotNull())
    uploads = rows.select(trim_ws(F.col("sheet")).alias("plant"), "year", upload_date().alias("upload_date"), "path")
    return pick_max(uploads.distinct(), ["plant", "year"], ["upload_date", "path"], [])


def ingest_monthly_report(cells: DataFrame) -> DataFrame:
    """Plant-month facts (plant, metric, period_start, amount).

    For each (plant, year) only the latest upload counts; it replaces all
    months of earlier uploads.  Missing or unreadable cells give no row;
    the two production stages are summed.
    """
    values = _report_values(cells).where(F.col("amount").isNotNull() & F.col("period_start").isNotNull())
    kept = values.join(report_uploads(cells), ["plant", "year", "upload_date", "path"], "left_semi")
    return (kept.groupBy("plant", "metric", "period_start")
            .agg(F.sum("amount").alias("amount"))
            .select("plant", "metric", "period_start", "amount"))


def figures_by_file(cells: DataFrame) -> DataFrame:
    """Figures of every monthly-report file by itself: path, upload_date, plant, metric, period_start, amount."""
    values = _report_values(cells).where(F.col("amount").isNotNull() & F.col("period_start").isNotNull())
    return values.groupBy("path", "upload_date", "plant", "metric", "period_start").agg(F.sum("amount").alias("amount"))


def reported_spans(figures: DataFrame) -> DataFrame:
    """First and last month with a figure, per file, plant and metric."""
    return figures.groupBy("path", "upload_date", "plant", "metric").agg(
        F.min("period_start").alias("first"), F.max("period_start").alias("last"))


def latest_by_span(figures: DataFrame, spans: DataFrame) -> DataFrame:
    """What stays when files are loaded in order of upload date and path.

    A file replaces, per plant and metric, the whole span it reports: a
    figure goes if a later file's span covers its month, with a figure there or without.
    """
    old, new = figures.alias("old"), spans.alias("new")
    def order(side):
        return F.struct(F.col(f"{side}.upload_date"), F.col(f"{side}.path"))
    covered = ((F.col("old.plant") == F.col("new.plant")) & (F.col("old.metric") == F.col("new.metric"))
               & F.col("old.period_start").between(F.col("new.first"), F.col("new.last")) & (order("old") < order("new")))
    return old.join(new, covered, "left_anti").select("plant", "metric", "period_start", "amount", "path")


def report_rejects(cells: DataFrame) -> DataFrame:
    """Month cells of known items that hold text that is not a number."""
    values = _report_values(cells)
    return (values.where(F.col("amount").isNull() & (trim_ws(F.col("value")) != ""))
            .select("path", "sheet", "row_idx", "col_idx", "value",
                    F.lit("unreadable number").alias("reason")))


def _waste_headers(cells: DataFrame) -> DataFrame:
    head = (cells.where((F.col("row_idx") == 0) & (F.col("col_idx") == 0))
            .select("path", trim_ws(F.col("value")).alias("header")))
    y = F.regexp_extract(F.col("header"), r"^([0-9]{4})\.([0-9]{2})$", 1)
    m = F.regexp_extract(F.col("header"), r"^([0-9]{4})\.([0-9]{2})$", 2)
    period = F.when(y != "", month_start(y.cast("int"), m.cast("int")))
    files = cells.select("path").distinct()
    return files.join(head, "path", "left").withColumn("period_start", period)


def ingest_waste_workbook(cells: DataFrame) -> DataFrame:
    """Plant-month waste facts with (waste_class, waste_type) categories.

    Every plant column and known class row of an accepted file gives a
    row; blank, text or missing cells read as 0.  When two files give the
    same key, the later path (string order) wins.
    """
    waste = cells.where(F.col("path").contains("waste_"))
    files = _waste_headers(waste).where(F.col("period_start").isNotNull()).select("path", "period_start")
    plants = (waste.where((F.col("row_idx") == 1) & (F.col("col_idx") >= 1))
              .select("path", "col_idx", trim_ws(F.col("value")).alias("plant")))
    label = trim_ws(F.col("value"))
    classes = (waste.where((F.col("row_idx") >= 2) & (F.col("col_idx") == 0))
               .select("path", "row_idx",
                       _lookup({k: v[0] for k, v in WASTE_LABELS.items()}, label).alias("waste_class"),
                       _lookup({k: v[1] for k, v in WASTE_LABELS.items()}, label).alias("waste_type"))
               .where(F.col("waste_class").isNotNull()))
    amounts = waste.where(F.col("row_idx") >= 2).select(
        "path", "row_idx", "col_idx", lenient_number(F.col("value")).alias("cell"))
    grid = (files.join(plants, "path").join(classes, "path")
            .join(amounts, ["path", "row_idx", "col_idx"], "left")
            .withColumn("amount", F.coalesce(F.col("cell"), F.lit(0.0))))
    keys = ["plant", "period_start", "waste_class", "waste_type"]
    return pick_max(grid, keys, ["path", "amount"], []).select(*keys, "amount")


def waste_rejects(cells: DataFrame) -> DataFrame:
    """Waste files whose month header is missing or invalid."""
    waste = cells.where(F.col("path").contains("waste_"))
    heads = _waste_headers(waste).where(F.col("period_start").isNull())
    return heads.select("path", F.concat(F.lit("bad month header: "),
                                         F.coalesce(F.col("header"), F.lit("<missing>"))).alias("reason"))


def _values_sql(mapping: dict) -> str:
    return ", ".join(f"('{k}', '{v}')" for k, v in mapping.items())


_WS = "[\\s 　]"

# Plant-month facts of the monthly-report workbooks, as SQL over ``report_cells``.
MONTHLY_REPORT_SQL = f"""
WITH c AS (SELECT * FROM report_cells WHERE contains(path, 'monthly_report')),
header AS (
  SELECT c.path, c.sheet, c.col_idx, m.month
  FROM c JOIN (VALUES {", ".join(f"('{n}', {i + 1})" for i, n in enumerate(MONTH_NAMES))}) AS m(name, month)
    ON regexp_replace(c.value, '^{_WS}+|{_WS}+$', '', 'g') = m.name
  WHERE c.row_idx = 0
),
rowinfo AS (
  SELECT path, sheet, row_idx,
         max(CASE WHEN col_idx = 0 THEN TRY_CAST(nullif(regexp_extract(value, '([0-9]{{4}})', 1), '') AS INTEGER) END) AS y,
         max(CASE WHEN col_idx = 1 THEN regexp_replace(value, '{_WS}+', '', 'g') END) AS item
  FROM c WHERE row_idx >= 1 GROUP BY path, sheet, row_idx
),
filled AS (
  SELECT path, sheet, row_idx, item,
         last_value(y IGNORE NULLS) OVER (PARTITION BY path, sheet ORDER BY row_idx
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS year
  FROM rowinfo
),
items AS (SELECT * FROM (VALUES {_values_sql(REPORT_ITEMS)}) AS i(item, metric)),
v AS (
  SELECT regexp_replace(c.sheet, '^{_WS}+|{_WS}+$', '', 'g') AS plant, i.metric, f.year, h.month, c.path,
         regexp_replace(c.value, '^{_WS}+|{_WS}+$', '', 'g') AS t
  FROM c JOIN header h USING (path, sheet, col_idx)
         JOIN filled f USING (path, sheet, row_idx)
         JOIN items i ON f.item = i.item
  WHERE c.row_idx >= 1 AND f.year IS NOT NULL
),
uploads AS (
  SELECT DISTINCT regexp_replace(f.sheet, '^{_WS}+|{_WS}+$', '', 'g') AS plant, f.year, f.path,
         CAST(nullif(regexp_extract(f.path, '(?:^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?:/|$)', 1), '') AS DATE) AS upload
  FROM filled f JOIN items i ON f.item = i.item WHERE f.year IS NOT NULL
),
latest AS (SELECT plant, year, arg_max(path, (upload, path)) AS path FROM uploads GROUP BY plant, year),
n AS (
  SELECT v.plant, v.metric, make_date(v.year, v.month, 1) AS period_start,
         CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(t AS DOUBLE)
              WHEN regexp_full_match(regexp_replace(t, '[^0-9.]', '', 'g'), '[0-9]+(\\.[0-9]+)?')
                THEN TRY_CAST(regexp_replace(t, '[^0-9.]', '', 'g') AS DOUBLE) END AS amount
  FROM v JOIN latest USING (plant, year, path)
)
SELECT plant, metric, period_start, sum(amount) AS amount FROM n WHERE amount IS NOT NULL
GROUP BY plant, metric, period_start
"""
