"""Shares of a site's total for its plants, and allocation of site meters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.periods import lit_date
from .facts import Facts
from .headcount import MONTHLY_MEAN_HEADCOUNT_SQL, monthly_mean_headcount


def meter_loads(f: Facts) -> DataFrame:
    """Metered electricity per plant and calendar month."""
    return (f.calendar_billing
            .where((F.col("consumetype") == C.METER_ELECTRICITY) & F.col("plant").isNotNull())
            .select("site", "plant", "period_start", F.col("amount").alias("value")))


def _drivers(f: Facts, driver: str) -> DataFrame:
    if driver == "headcount":
        monthly = f.lake.memo("monthly_headcount", lambda: monthly_mean_headcount(f.lake.employees))
        return monthly.select("site", "plant", "period_start", F.col("headcount").alias("value"))
    if driver == "meter":
        return meter_loads(f)
    raise ValueError(f"unknown allocation driver {driver!r}")


def allocation_ratios(f: Facts, driver: str = "headcount") -> DataFrame:
    """Each plant's share of its site per month: value / site total (null when 0)."""
    rows = (_drivers(f, driver).where(F.col("value").isNotNull())
            .groupBy("site", "plant", "period_start").agg(F.sum("value").alias("value")))
    site_month = Window.partitionBy("site", "period_start")
    ratio = F.try_divide(F.col("value"), F.sum("value").over(site_month))
    return rows.select("site", "plant", "period_start", ratio.alias("ratio"))


def allocate_site_total(f: Facts, ref_month: dt.date) -> DataFrame:
    """Split site-level water and solar meters to plants.

    Water is split by headcount shares and solar by electricity-meter
    shares, both of ``ref_month`` (one month's shares serve all months).
    A site with a single plant passes its total through; zeros drop.
    """
    site_rows = (f.calendar_billing.where(F.col("plant").isNull() &
                                          F.col("consumetype").isin(C.METER_WATER, C.METER_SOLAR))
                 .select("site", "consumetype", "period_start", F.col("amount").alias("site_amount")))
    ref = lit_date(ref_month)
    shares = (allocation_ratios(f, "headcount").where(F.col("period_start") == ref)
              .select("site", "plant", "ratio", F.lit(C.METER_WATER).alias("consumetype"))
              .unionByName(allocation_ratios(f, "meter").where(F.col("period_start") == ref)
                           .select("site", "plant", "ratio", F.lit(C.METER_SOLAR).alias("consumetype"))))
    members = f.mapping.select("site", F.col("plant_name").alias("plant")).distinct()
    counts = members.groupBy("site").agg(F.count("*").alias("n"), F.first("plant").alias("only"))
    single = (counts.where(F.col("n") == 1)
              .select("site", F.col("only").alias("plant")))
    single_rows = site_rows.join(single, "site").select(
        "site", "plant", "consumetype", "period_start", F.col("site_amount").alias("amount"))
    shared_rows = (site_rows.join(single, "site", "left_anti")
                   .join(shares, ["site", "consumetype"])
                   .select("site", "plant", "consumetype", "period_start",
                           (F.col("site_amount") * F.col("ratio")).alias("amount")))
    out = single_rows.unionByName(shared_rows)
    return out.where(F.col("amount").isNotNull() & (F.col("amount") != 0))


# Headcount shares of each site's plants per month, as SQL.
HEADCOUNT_RATIOS_SQL = f"""
WITH m AS ({MONTHLY_MEAN_HEADCOUNT_SQL}),
v AS (SELECT site, plant, period_start, sum(headcount) AS value FROM m WHERE headcount IS NOT NULL
      GROUP BY site, plant, period_start)
SELECT site, plant, period_start, value / NULLIF(sum(value) OVER (PARTITION BY site, period_start), 0) AS ratio
FROM v
"""
