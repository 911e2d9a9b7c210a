"""Staged facts: plant-month figures with ytm totals at six levels.

Each function takes the shared :class:`Facts` of a run and returns the
staged frame ``bo, site, plant, period_start, amount, ytm_amount`` (plus
category keys and a unit where the fact has them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..config import ALL
from ..operators.latest import table_max_rows
from ..functions.periods import period_from_compact
from ..operators.rollup import stage, year_to_month
from ..sources.indicators import INDICATOR_FACTS_SQL
from ..sources.meters import DAILY_METERS_SQL
from ..sources.workbooks import MONTHLY_REPORT_SQL
from . import headcount
from .facts import ELECTRICITY_SQL, WATER_SQL, Facts


def stage_electricity(f: Facts) -> DataFrame:
    return stage(f.electricity, f.mapping, unit="kWh")


def stage_water(f: Facts) -> DataFrame:
    return stage(f.water, f.mapping, unit="m3")


def renewables_plant(f: Facts) -> DataFrame:
    """plant, period_start, category, amount of the renewable indicators (zeros kept)."""
    table = F.create_map(*[F.lit(x) for kv in C.RENEWABLE_INDICATORS.items() for x in kv])
    return (f.indicators.where(F.col("indicatorid").isin(list(C.RENEWABLE_INDICATORS)))
            .select("plant", "period_start", F.try_element_at(table, F.col("indicatorid")).alias("category"),
                    "amount"))


def stage_renewables(f: Facts) -> DataFrame:
    return stage(renewables_plant(f), f.mapping, extra_keys=["category"])


def finance_newest(f: Facts) -> DataFrame:
    """Newest finance snapshot with plant codes mapped to plant names."""
    fin = table_max_rows(f.lake.finance_feed, "batch_id")
    codes = f.mapping.select(F.col("plant_code"), F.col("plant_name"))
    return (fin.withColumn("period_start", period_from_compact(F.col("period")))
            .join(codes, fin["plant"] == codes["plant_code"], "inner")
            .select(F.col("plant_name").alias("plant"), "period_start", "revenue", "output", "dlnum", "idlnum"))


def _override(base: DataFrame, report: DataFrame) -> DataFrame:
    """Report rows replace the base value of the same plant-month."""
    kept = base.join(report, ["plant", "period_start"], "left_anti")
    return kept.unionByName(report)


def revenue_plant(f: Facts) -> DataFrame:
    """Revenue in millions per plant-month: finance, overridden by reports."""
    fin = (finance_newest(f).where(F.col("revenue") > 0)
           .groupBy("plant", "period_start").agg((F.sum("revenue") / 1e6).alias("amount")))
    rep = (f.report_metric("revenue").groupBy("plant", "period_start")
           .agg((F.sum("amount") * 1000).alias("amount")))
    return _override(fin, rep)


def shipments_plant(f: Facts) -> DataFrame:
    fin = (finance_newest(f).where(F.col("output") > 0)
           .groupBy("plant", "period_start").agg(F.sum("output").alias("amount")))
    rep = f.report_metric("shipments").groupBy("plant", "period_start").agg(F.sum("amount").alias("amount"))
    return _override(fin, rep)


def stage_revenue(f: Facts) -> DataFrame:
    return stage(revenue_plant(f), f.mapping, unit="million")


def stage_shipments(f: Facts) -> DataFrame:
    return stage(shipments_plant(f), f.mapping, unit="units")


def stage_production(f: Facts) -> DataFrame:
    return stage(f.report_metric("production"), f.mapping, unit="units")


def waste_plant(f: Facts) -> DataFrame:
    """Waste per plant-month and class: indicator feed, replaced by workbooks.

    Indicator rows count only for plants of sites that hold a single plant.
    """
    classes = F.create_map(*[x for k, v in C.WASTE_INDICATORS.items() for x in (F.lit(k), F.lit(v[0]))])
    types = F.create_map(*[x for k, v in C.WASTE_INDICATORS.items() for x in (F.lit(k), F.lit(v[1]))])
    single = (f.mapping.join(f.shared_sites, "site", "left_anti")
              .select(F.col("plant_name").alias("plant")).distinct())
    ind = (f.indicators.where(F.col("indicatorid").isin(list(C.WASTE_INDICATORS)))
           .join(single, "plant", "left_semi")
           .groupBy("plant", "period_start",
                    F.try_element_at(classes, F.col("indicatorid")).alias("waste_class"),
                    F.try_element_at(types, F.col("indicatorid")).alias("waste_type"))
           .agg(F.sum("amount").alias("amount")))
    book = f.waste_book
    replaced = book.select("plant", "period_start").distinct()
    kept = ind.join(replaced, ["plant", "period_start"], "left_anti")
    return kept.unionByName(book.select("plant", "period_start", "waste_class", "waste_type", "amount"))


def stage_waste(f: Facts) -> DataFrame:
    return stage(waste_plant(f), f.mapping, extra_keys=["waste_class", "waste_type"])


def headcount_plant(f: Facts) -> DataFrame:
    monthly = f.lake.memo("monthly_headcount", lambda: headcount.monthly_mean_headcount(f.lake.employees))
    return headcount.pooled_headcount(monthly)


def stage_headcount(f: Facts) -> DataFrame:
    return stage(headcount_plant(f), f.mapping, unit="persons")


def stage_indicator(f: Facts, indicator_id: int, unit: str | None = None) -> DataFrame:
    """Any single indicator staged like electricity (e.g. factory/dorm water)."""
    return stage(f.indicator(indicator_id), f.mapping, unit=unit)


def stage_digital_savings(f: Facts) -> DataFrame:
    """Company-wide digital savings per month, top level only."""
    monthly = (f.indicator(C.IND_DIGITAL_SAVING).groupBy("period_start")
               .agg(F.sum("amount").alias("amount")))
    running = year_to_month(monthly, [])
    return running.select(F.lit(ALL).alias("bo"), F.lit(ALL).alias("site"), F.lit(ALL).alias("plant"),
                          "period_start", "amount", "ytm_amount", F.lit("kWh").alias("unit"))


def month_to_date(f: Facts) -> DataFrame:
    """Daily plant electricity in MWh with a running total that resets monthly; a missing reading counts as 0."""
    daily = (f.meters.where((F.col("consumetype") == C.METER_ELECTRICITY) & F.col("plant").isNotNull())
             .groupBy("plant", "day").agg((F.coalesce(F.sum("power"), F.lit(0.0)) / 1000).alias("amount")))
    w = (Window.partitionBy("plant", F.trunc("day", "month")).orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("plant", "day", "amount", F.sum("amount").over(w).alias("mtd"))


# Month-to-date electricity stated as SQL over the raw ``daily_meter`` table.
MONTH_TO_DATE_SQL = f"""
WITH meters AS ({DAILY_METERS_SQL}), daily AS (
  SELECT plant, day, coalesce(sum(power), 0) / 1000 AS amount
  FROM meters WHERE consumetype = '{C.METER_ELECTRICITY}' AND plant IS NOT NULL
  GROUP BY plant, day
)
SELECT plant, day, amount,
       sum(amount) OVER (PARTITION BY plant, date_trunc('month', day) ORDER BY day
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mtd
FROM daily
"""


def staged_sql(fact_sql: str, unit: str | None = None, extra: tuple = ()) -> str:
    """Plant-month facts placed in the organisation, with year-to-month
    totals, summed to six levels per month (and per ``extra`` key), as SQL."""
    ex = "".join(f", {c}" for c in extra)
    sets = ", ".join(f"(period_start{g}{ex})" for g in (", bo, site, plant", ", bo, site", ", bo", ", site, plant",
                                                           ", site", ""))
    unit_col = f", '{unit}' AS unit" if unit else ""
    return f"""
WITH e AS ({fact_sql}),
g AS (SELECT plant, period_start{ex}, sum(amount) AS amount FROM e GROUP BY plant, period_start{ex}),
dims AS (SELECT DISTINCT plant_name, site, bo FROM plant_mapping WHERE boundary),
placed AS (SELECT d.bo, d.site, g.* FROM g JOIN dims d ON g.plant = d.plant_name),
run AS (SELECT *, sum(amount) OVER (PARTITION BY bo, site, plant{ex}, year(period_start) ORDER BY period_start
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytm FROM placed),
r AS (
  SELECT bo, site, plant, period_start{ex}, sum(amount) AS amount, sum(ytm) AS ytm_amount,
         grouping(bo) AS gb, grouping(site) AS gs, grouping(plant) AS gp
  FROM run GROUP BY GROUPING SETS ({sets})
)
SELECT CASE WHEN gb = 1 THEN 'ALL' ELSE bo END AS bo, CASE WHEN gs = 1 THEN 'ALL' ELSE site END AS site,
       CASE WHEN gp = 1 THEN 'ALL' ELSE plant END AS plant, period_start, amount, ytm_amount{ex}{unit_col}
FROM r
"""


STAGED_ELECTRICITY_SQL = staged_sql(ELECTRICITY_SQL, "kWh")
STAGED_WATER_SQL = staged_sql(WATER_SQL, "m3")


def _finance_facts_sql(column: str, scale: float, report_metric: str, report_scale: float) -> str:
    """Plant-month figures of the newest finance snapshot (positive values
    only), replaced by the manual report where it has the plant-month."""
    return f"""
WITH fin0 AS (
  SELECT m.plant_name AS plant, f.{column} AS v,
         regexp_extract(trim(f.period), '^([0-9]{{4}})-?([0-9]{{2}})$', 1) AS y,
         regexp_extract(trim(f.period), '^([0-9]{{4}})-?([0-9]{{2}})$', 2) AS m
  FROM finance_feed f JOIN (SELECT DISTINCT plant_code, plant_name FROM plant_mapping) m ON f.plant = m.plant_code
  WHERE f.batch_id = (SELECT max(batch_id) FROM finance_feed) AND f.{column} > 0
),
fin AS (
  SELECT plant, make_date(CAST(y AS INTEGER), CAST(m AS INTEGER), 1) AS period_start, sum(v) / {scale} AS amount
  FROM fin0 WHERE y <> '' AND CAST(m AS INTEGER) BETWEEN 1 AND 12
  GROUP BY plant, make_date(CAST(y AS INTEGER), CAST(m AS INTEGER), 1)
),
rep AS (SELECT plant, period_start, amount * {report_scale} AS amount
        FROM ({MONTHLY_REPORT_SQL}) WHERE metric = '{report_metric}')
SELECT plant, period_start, amount FROM rep
UNION ALL
SELECT plant, period_start, amount FROM fin
WHERE NOT EXISTS (SELECT 1 FROM rep WHERE rep.plant = fin.plant AND rep.period_start = fin.period_start)
"""


STAGED_REVENUE_SQL = staged_sql(_finance_facts_sql("revenue", 1e6, "revenue", 1000), "million")
STAGED_SHIPMENTS_SQL = staged_sql(_finance_facts_sql("output", 1, "shipments", 1), "units")

STAGED_PRODUCTION_SQL = staged_sql(
    f"SELECT plant, period_start, amount FROM ({MONTHLY_REPORT_SQL}) WHERE metric = 'production'", "units")
_RENEWABLE_FACTS_SQL = f"""
SELECT plant, period_start, amount,
       CASE indicatorid {" ".join(f"WHEN {i} THEN '{c}'" for i, c in C.RENEWABLE_INDICATORS.items())} END AS category
FROM ({INDICATOR_FACTS_SQL}) WHERE indicatorid IN ({", ".join(str(i) for i in C.RENEWABLE_INDICATORS)})
"""
STAGED_RENEWABLES_SQL = staged_sql(_RENEWABLE_FACTS_SQL, extra=("category",))
