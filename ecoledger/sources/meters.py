"""Daily meter feed: parse dates, keep the newest extraction per meter-day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import day_from_text
from ..operators.latest import pick_max

KEYS = ["site", "plant", "consumetype", "day"]


def ingest_daily_meters(meter: DataFrame) -> DataFrame:
    """One row per (site, plant, consumetype, day).

    Rows of the highest ``batch_id`` win; among those the largest
    non-null power (null when all are null).  A null plant (site-level
    meter) is a group of its own.  Text is compared as given.
    """
    parsed = meter.withColumn("day", day_from_text(F.col("datadate"))).where(F.col("day").isNotNull())
    return pick_max(parsed, KEYS, ["batch_id", "power"], []).select(*KEYS, "power", "batch_id")


def meter_quarantine(meter: DataFrame) -> DataFrame:
    """Rows whose date text cannot be read."""
    return (meter.where(day_from_text(F.col("datadate")).isNull())
            .withColumn("reason", F.lit("unparseable date")))


def billing_cycle_sum(daily: DataFrame, cycle_start: dict | None = None) -> DataFrame:
    """Sum cleaned daily readings into billing months per site.

    ``cycle_start`` maps a site to the day its billing month starts (1, 15
    or 25; default 1).  A day belongs to month M when it falls from the
    start day of M-1 to the day before the start day of M, so with start
    25 the 24th of December is December and the 25th is January.
    """
    cycle_start = cycle_start or {}
    if cycle_start:
        table = F.create_map(*[F.lit(x) for kv in cycle_start.items() for x in kv])
        start = F.coalesce(F.try_element_at(table, F.col("site")), F.lit(1))
    else:
        start = F.lit(1)
    shift = F.when((start > 1) & (F.dayofmonth("day") >= start), 1).otherwise(0)
    period = F.add_months(F.trunc("day", "month"), shift)
    return (daily.withColumn("period_start", period)
            .groupBy("site", "plant", "consumetype", "period_start")
            .agg(F.coalesce(F.sum("power"), F.lit(0.0)).alias("amount"),
                 F.count("day").alias("days")))


# The same cleaning stated as SQL over the raw ``daily_meter`` table; the
# tests run it on an independent engine and compare.
DAILY_METERS_SQL = """
WITH parsed AS (
  SELECT site, plant, consumetype, batch_id, power,
         CAST(CASE WHEN regexp_full_match(datadate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(datadate, '%Y-%m-%d')
                   WHEN regexp_full_match(datadate, '[0-9]{8}') THEN try_strptime(datadate, '%Y%m%d')
                   WHEN regexp_full_match(datadate, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(datadate, '%Y/%m/%d')
              END AS DATE) AS day
  FROM daily_meter
), newest AS (
  SELECT *, max(batch_id) OVER (PARTITION BY site, plant, consumetype, day) AS top_batch
  FROM parsed WHERE day IS NOT NULL
)
SELECT site, plant, consumetype, day, max(power) AS power, max(batch_id) AS batch_id
FROM newest WHERE batch_id = top_batch
GROUP BY site, plant, consumetype, day
"""

# Billing months with every cycle starting on the 1st (the default), as SQL.
BILLING_CYCLE_SQL = f"""
WITH meters AS ({DAILY_METERS_SQL})
SELECT site, plant, consumetype, CAST(date_trunc('month', day) AS DATE) AS period_start,
       coalesce(sum(power), 0) AS amount, count(DISTINCT day) AS days
FROM meters GROUP BY site, plant, consumetype, CAST(date_trunc('month', day) AS DATE)
"""
