"""Data-quality boards: which feed delivered what, and how completely.

Status codes: 0 exempt (not applicable), 1 missing, 2 complete or
present, 3 partial or suspect.  Every board is a grid of plants x items
generated by exploding a short literal list per plant (no table
product), left-joined to per-item aggregates.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..config import ALL
from ..functions.periods import add_months, closed_period, lit_date, month_floor, month_start
from ..operators.rollup import plant_level
from ..sources import sinks
from ..sources.indicators import INDICATOR_FACTS_SQL
from ..sources.meters import BILLING_CYCLE_SQL, DAILY_METERS_SQL
from ..sources.workbooks import MONTHLY_REPORT_SQL
from . import kpis
from .facts import ELECTRICITY_CANDIDATES_SQL, WATER_CANDIDATES_SQL, Facts


def _exempt_frame(spark, exempt, item_col: str) -> DataFrame:
    schema = f"plant string, {item_col} string"
    return spark.createDataFrame([tuple(x) for x in (exempt or [])], schema)


def _month_rows(grid: DataFrame, months) -> DataFrame:
    """The grid once for every month."""
    return grid.withColumn("period_start", F.explode(F.array(*[lit_date(m) for m in months])))


def meter_completeness(f: Facts, months, exempt=()) -> DataFrame:
    """Whether each plant's daily meters of each month are complete.

    For plants of shared sites, water and solar are read from the
    site-level meter.  2 if every day of the month is present (1 if a
    water or solar total is 0), 3 if some days are, 1 if none, 0 if exempt.
    """
    month = F.trunc("day", "month")
    rows = (f.meters.where(month.isin(list(months)) & F.col("consumetype").isin(*C.METER_KINDS))
            .withColumn("period_start", month))
    plant_meter = (rows.where(F.col("plant").isNotNull()).groupBy("plant", "consumetype", "period_start")
                   .agg(F.countDistinct("day").alias("p_days"), F.sum("power").alias("p_sum")))
    site_meter = (rows.where(F.col("plant").isNull()).groupBy("site", "consumetype", "period_start")
                  .agg(F.countDistinct("day").alias("s_days"), F.sum("power").alias("s_sum")))
    shared = f.shared_sites.withColumn("_shared", F.lit(True))
    grid = (f.plant_names.select("plant", "site")
            .withColumn("consumetype", F.explode(F.array(*[F.lit(k) for k in C.METER_KINDS])))
            .join(shared, "site", "left"))
    j = (_month_rows(grid, months).join(plant_meter, ["plant", "consumetype", "period_start"], "left")
         .join(site_meter, ["site", "consumetype", "period_start"], "left")
         .join(_exempt_frame(f.spark, exempt, "consumetype").withColumn("_ex", F.lit(True)),
               ["plant", "consumetype"], "left"))
    use_site = F.coalesce(F.col("_shared"), F.lit(False)) & F.col("consumetype").isin(C.METER_WATER, C.METER_SOLAR)
    days = F.coalesce(F.when(use_site, F.col("s_days")).otherwise(F.col("p_days")), F.lit(0))
    total = F.coalesce(F.when(use_site, F.col("s_sum")).otherwise(F.col("p_sum")), F.lit(0.0))
    in_month = F.dayofmonth(F.last_day("period_start"))
    zero_kind = F.col("consumetype").isin(C.METER_WATER, C.METER_SOLAR) & (total == 0)
    status = (F.when(F.coalesce(F.col("_ex"), F.lit(False)), 0)
              .when(days == in_month, F.when(zero_kind, 1).otherwise(2))
              .when(days > 0, 3).otherwise(1))
    return j.select("plant", "consumetype", "period_start", status.alias("status"), total.alias("amount"))


FEEDS = ("savings", "output", "revenue", "headcount", "shipments", "waste")


def feed_presence(f: Facts, months, exempt=()) -> DataFrame:
    """Per plant, month and monthly feed: 2 delivered, 1 missing, 0 exempt."""
    def hits(df, feed):
        return df.select("plant", "period_start", F.lit(feed).alias("feed"))

    def positive(df, feed):
        return hits(df.where(F.col("amount") > 0), feed)

    waste = (kpis.staged(f, "waste").where((F.col("bo") != ALL) & (F.col("plant") != ALL))
             .groupBy("bo", "site", "plant", "period_start").agg(F.sum("amount").alias("amount")))
    savings = f.lake.saving_projects.withColumn("period_start", month_start(F.col("year"), F.col("month")))
    present = (hits(savings, "savings")
               .unionByName(hits(plant_level(kpis.staged(f, "production")), "output"))
               .unionByName(hits(plant_level(kpis.staged(f, "revenue")), "revenue"))
               .unionByName(positive(plant_level(kpis.staged(f, "headcount")), "headcount"))
               .unionByName(positive(plant_level(kpis.staged(f, "shipments")), "shipments"))
               .unionByName(positive(waste, "waste"))
               .where(F.col("period_start").isin(list(months))).distinct().withColumn("_hit", F.lit(True)))
    grid = f.plant_names.select("plant", F.explode(F.array(*[F.lit(x) for x in FEEDS])).alias("feed"))
    j = (_month_rows(grid, months).join(present, ["plant", "feed", "period_start"], "left")
         .join(_exempt_frame(f.spark, exempt, "feed").withColumn("_ex", F.lit(True)), ["plant", "feed"], "left"))
    status = (F.when(F.coalesce(F.col("_ex"), F.lit(False)), 0)
              .when(F.coalesce(F.col("_hit"), F.lit(False)), 2).otherwise(1))
    return j.select("plant", "feed", "period_start", status.alias("status"))


def last_closed_months(as_of: dt.date, cutoff_day: int = C.DEFAULT_CUTOFF_DAY, count: int = 3) -> list[dt.date]:
    last = closed_period(as_of, cutoff_day)
    return [add_months(last, -i) for i in range(count)]


def bill_status(f: Facts, months, ids=(C.IND_ELECTRICITY, C.IND_WATER, C.IND_SOLAR)) -> DataFrame:
    """Billed indicator values of the given months: 2 > 0, 3 < 0, 0 zero, 1 absent."""
    grid = f.plant_names.select("plant", F.explode(F.array(*[F.lit(int(i)) for i in ids])).alias("indicatorid"))
    vals = f.indicators.where(F.col("indicatorid").isin(list(ids))).select(
        "plant", "indicatorid", "period_start", "amount")
    j = _month_rows(grid, months).join(vals, ["plant", "indicatorid", "period_start"], "left")
    a = F.col("amount")
    status = F.when(a.isNull(), 1).when(a > 0, 2).when(a < 0, 3).otherwise(0)
    return j.select("plant", "indicatorid", "period_start", status.alias("status"), "amount")


def metered_months(f: Facts) -> list[dt.date]:
    """All calendar months from the first to the last day with meter data."""
    first, last = f.meters.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return []
    count = (last.year - first.year) * 12 + last.month - first.month + 1
    return [add_months(month_floor(first), i) for i in range(count)]


OPEN_STATUS = (1, 3)  # missing; partial or suspect


def quality_board(f: Facts, out: str, exempt_meters=(), exempt_feeds=()) -> DataFrame:
    """What each plant still owes in every month with meter data, and for how long.

    Writes the meter, feed and bill boards with their good rows to
    ``out``/boards and the source of every figure to ``out``/lineage; a
    rerun replaces both.  Returns the open items: ``months_open`` counts
    the unbroken run of open months that ends with the row's month.
    """
    months = metered_months(f)
    path = f"{out}/boards"
    schema = f.spark.createDataFrame([], "plant string, board string, item string, period_start date, "
                                         "status int, amount double").schema
    if months:
        boards = (("meter", "consumetype", meter_completeness(f, months, exempt_meters)),
                  ("feed", "feed", feed_presence(f, months, exempt_feeds).withColumn("amount", F.lit(None).cast("double"))),
                  ("bill", "indicatorid", bill_status(f, months)))
        rows = reduce(DataFrame.unionByName, [
            df.select("plant", F.lit(board).alias("board"), F.col(item).cast("string").alias("item"),
                      "period_start", "status", "amount") for board, item, df in boards])
    else:
        rows = f.spark.createDataFrame([], schema)
    sinks.replace_periods(rows, path, "board")
    sinks.replace_periods(source_lineage(f), f"{out}/lineage", "period_start")
    stored = sinks.stored_rows(f.spark, path, schema)
    in_order = Window.partitionBy("plant", "board", "item").orderBy("period_start")
    is_open = F.col("status").isin(*OPEN_STATUS)
    return (stored.withColumn("_closed", F.count_if(~is_open).over(in_order)).where(is_open)
            .withColumn("months_open", F.row_number().over(
                Window.partitionBy("plant", "board", "item", "_closed").orderBy("period_start")))
            .select("plant", "board", "item", "period_start", "status", "months_open"))


def compare_sources(f: Facts) -> DataFrame:
    """One row per plant, month and metric for which at least two feeds have a figure; 0 is a figure."""
    both = f.electricity_candidates.withColumn("metric", F.lit("electricity")).unionByName(
        f.water_candidates.withColumn("metric", F.lit("water")))
    names = list(C.SOURCE_RANK)
    wide = both.groupBy("plant", "metric", "period_start").agg(
        *[F.sum(F.when(F.col("source") == name, F.col("amount"))).alias(name) for name in names],
        (F.max("amount") - F.min("amount")).alias("gap"), F.count("amount").alias("known"))
    return wide.where("known > 1").select("plant", "metric", "period_start", *names, "gap")


COMPARED_SOURCES_SQL = "\nUNION ALL\n".join(f"""
SELECT plant, '{metric}' AS metric, period_start, max(amount) FILTER (source = 'report') AS report,
       max(amount) FILTER (source = 'indicator') AS indicator, max(amount) FILTER (source = 'meter') AS meter,
       max(amount) - min(amount) AS gap
FROM ({candidates}) GROUP BY plant, period_start HAVING count(amount) > 1""".strip()
    for metric, candidates in (("electricity", ELECTRICITY_CANDIDATES_SQL), ("water", WATER_CANDIDATES_SQL)))


def source_lineage(f: Facts) -> DataFrame:
    """Which source delivered each item per plant-month, under its bo and under 'ALL'."""
    elec = f.electricity.select(F.lit("electricity").alias("item"), "plant", "period_start", "source")
    water = f.water_candidates.select(F.lit("water").alias("item"), "plant", "period_start", "source")
    bos = f.mapping.select(F.col("plant_name").alias("plant"), "bo").distinct()
    rows = elec.unionByName(water).join(bos, "plant")
    return (rows.select(F.explode(F.array(F.col("bo"), F.lit(ALL))).alias("bo"), "item", "plant",
                        "period_start", "source").distinct())


def infer_source(f: Facts) -> DataFrame:
    """Label each plant-month's electricity with the source it came from."""
    c = f.electricity_candidates
    g = c.groupBy("plant", "period_start").agg(
        F.max(F.col("source") == "report").alias("has_report"),
        F.sum(F.when(F.col("source") == "indicator", F.col("amount"))).alias("ind"),
        F.max(F.col("source") == "meter").alias("has_meter"))
    label = (F.when(F.col("has_report"), "report").when(F.col("ind") > 0, "indicator")
             .when(F.col("has_meter"), "meter").otherwise("none"))
    return g.select("plant", "period_start", label.alias("source"))


def _bill_status_sql(as_of, ids=(C.IND_ELECTRICITY, C.IND_WATER, C.IND_SOLAR), cutoff_day=C.DEFAULT_CUTOFF_DAY):
    last = closed_period(as_of, cutoff_day)
    months = ", ".join(f"(DATE '{add_months(last, -i).isoformat()}')" for i in range(3))
    id_rows = ", ".join(f"({int(i)})" for i in ids)
    return f"""
WITH f AS ({INDICATOR_FACTS_SQL}),
grid AS (
  SELECT p.plant, CAST(i.id AS INTEGER) AS indicatorid, m.month AS period_start
  FROM (SELECT DISTINCT plant_name AS plant FROM plant_mapping) p
  CROSS JOIN (VALUES {id_rows}) AS i(id) CROSS JOIN (VALUES {months}) AS m(month)
)
SELECT g.plant, g.indicatorid, g.period_start,
       CASE WHEN f.amount IS NULL THEN 1 WHEN f.amount > 0 THEN 2 WHEN f.amount < 0 THEN 3 ELSE 0 END AS status,
       f.amount
FROM grid g LEFT JOIN f ON f.plant = g.plant AND f.indicatorid = g.indicatorid AND f.period_start = g.period_start
"""


# Bill status of the three months closed at the default as-of day, as SQL.
BILL_STATUS_SQL = _bill_status_sql(C.DEFAULT_AS_OF)


def _meter_completeness_sql(month: dt.date) -> str:
    m = month.isoformat()
    days_in_month = (add_months(month, 1) - month).days
    kind_list = ", ".join(f"'{k}'" for k in C.METER_KINDS)
    kinds = ", ".join(f"({k})" for k in kind_list.split(", "))
    site_kinds = f"('{C.METER_WATER}', '{C.METER_SOLAR}')"
    return f"""
WITH meters AS ({DAILY_METERS_SQL}),
r AS (SELECT * FROM meters WHERE CAST(date_trunc('month', day) AS DATE) = DATE '{m}' AND consumetype IN ({kind_list})),
pm AS (SELECT plant, consumetype, count(DISTINCT day) AS d, sum(power) AS s FROM r WHERE plant IS NOT NULL
       GROUP BY plant, consumetype),
sm AS (SELECT site, consumetype, count(DISTINCT day) AS d, sum(power) AS s FROM r WHERE plant IS NULL
       GROUP BY site, consumetype),
plants AS (SELECT plant_name AS plant, arg_min(site, plant_code) AS site FROM plant_mapping GROUP BY plant_name),
shared AS (SELECT site FROM plant_mapping GROUP BY site HAVING count(DISTINCT plant_name) > 1),
g AS (SELECT p.plant, p.site, k.consumetype,
             coalesce(p.site IN (SELECT site FROM shared), false) AND k.consumetype IN {site_kinds} AS use_site
      FROM plants p CROSS JOIN (VALUES {kinds}) AS k(consumetype)),
j AS (SELECT g.plant, g.consumetype,
             coalesce(CASE WHEN use_site THEN sm.d ELSE pm.d END, 0) AS days,
             coalesce(CASE WHEN use_site THEN sm.s ELSE pm.s END, 0) AS total
      FROM g LEFT JOIN pm ON pm.plant = g.plant AND pm.consumetype = g.consumetype
             LEFT JOIN sm ON sm.site = g.site AND sm.consumetype = g.consumetype)
SELECT plant, consumetype, DATE '{m}' AS period_start,
       CASE WHEN days = {days_in_month} THEN CASE WHEN consumetype IN {site_kinds} AND total = 0 THEN 1 ELSE 2 END
            WHEN days > 0 THEN 3 ELSE 1 END AS status,
       CAST(total AS DOUBLE) AS amount
FROM j
"""


# Meter completeness of the month closed at the default as-of day, as SQL.
METER_COMPLETENESS_SQL = _meter_completeness_sql(closed_period(C.DEFAULT_AS_OF))


# Source label of each plant-month's electricity, as SQL.
INFER_SOURCE_SQL = f"""
WITH rep AS (SELECT DISTINCT plant, period_start FROM ({MONTHLY_REPORT_SQL}) WHERE metric = 'electricity'),
ind AS (SELECT plant, period_start, sum(amount) AS amount FROM ({INDICATOR_FACTS_SQL})
        WHERE indicatorid = {C.IND_ELECTRICITY} GROUP BY plant, period_start),
met AS (SELECT DISTINCT plant, period_start FROM ({BILLING_CYCLE_SQL})
        WHERE consumetype = '{C.METER_ELECTRICITY}' AND plant IS NOT NULL),
k AS (SELECT plant, period_start FROM rep UNION SELECT plant, period_start FROM ind
      UNION SELECT plant, period_start FROM met)
SELECT k.plant, k.period_start,
       CASE WHEN rep.plant IS NOT NULL THEN 'report' WHEN ind.amount > 0 THEN 'indicator'
            WHEN met.plant IS NOT NULL THEN 'meter' ELSE 'none' END AS source
FROM k LEFT JOIN rep USING (plant, period_start) LEFT JOIN ind USING (plant, period_start)
       LEFT JOIN met USING (plant, period_start)
"""
