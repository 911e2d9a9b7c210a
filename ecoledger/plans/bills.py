"""Electricity and water bills of whole sites, split among their plants.

A bill is known by the name of its evidence (the scanned document). What
the billed area is used for decides how the bill is shared: factory
electricity by metered load, factory water by staff, dormitories by
residents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources import sinks
from .allocation import meter_loads
from .facts import Facts
from .staging import finance_newest

# (item, area) -> what its bills are shared by.
DRIVERS = {
    ("electricity", "factory"): "meter",
    ("water", "factory"): "staff",
    ("electricity", "dormitory"): "residents",
    ("water", "dormitory"): "residents",
}
BILL = ["site", "item", "area", "period_start"]


def site_plants(mapping: DataFrame) -> DataFrame:
    """(site, plant, plants): the plant names of each site and their number."""
    members = mapping.select("site", F.col("plant_name").alias("plant")).distinct()
    return members.withColumn("plants", F.count("*").over(Window.partitionBy("site")))


def area_drivers(f: Facts) -> DataFrame:
    """(driver, plant, period_start, value): metered load, staff and residents.

    The finance feed names no residents; direct labour, who live on site, stand for them.
    """
    people = finance_newest(f)
    kinds = [meter_loads(f).select(F.lit("meter").alias("driver"), "plant", "period_start", "value"),
             people.select(F.lit("staff").alias("driver"), "plant", "period_start", (F.col("dlnum") + F.col("idlnum")).alias("value")),
             people.select(F.lit("residents").alias("driver"), "plant", "period_start", F.col("dlnum").alias("value"))]
    rows = kinds[0].unionByName(kinds[1]).unionByName(kinds[2])
    return rows.groupBy("driver", "plant", "period_start").agg(F.sum("value").alias("value"))


def named_bills(bills: DataFrame, evidence: DataFrame) -> DataFrame:
    """Bills (evidence, period_start, amount) with the site, item and area that ``evidence`` lists for their name.

    Bills of one site, item, area and month are added up. Names not listed give null keys.
    """
    return bills.join(evidence, "evidence", "left").groupBy(*BILL).agg(F.sum("amount").alias("amount"))


def split_bills(bills: DataFrame, drivers: DataFrame, members: DataFrame) -> DataFrame:
    """Each plant's part of its site's bills and, as ``item_total``, of both areas together.

    A plant alone on its site takes the bills whole. Elsewhere the parts are
    in proportion to that month's driver, where missing and negative values
    count 0; a bill without any driver above 0 gives no row. Amounts of 0 give no row.
    """
    rules = F.create_map(*[F.lit(x) for (item, area), driver in DRIVERS.items() for x in (f"{item}/{area}", driver)])
    parts = (bills.withColumn("driver", F.try_element_at(rules, F.concat_ws("/", "item", "area")))
             .join(members, "site").join(drivers, ["driver", "plant", "period_start"], "left"))
    value = F.when(F.col("plants") == 1, 1.0).otherwise(F.greatest(F.coalesce("value", F.lit(0.0)), F.lit(0.0)))
    share = F.try_divide(F.col("value"), F.sum("value").over(Window.partitionBy(*BILL)))
    split = parts.withColumn("value", value).withColumn("amount", F.col("amount") * share).where("amount != 0")
    total = F.sum("amount").over(Window.partitionBy("plant", "item", "period_start"))
    return split.select("site", "plant", "item", "area", "period_start", "amount", total.alias("item_total"))


def split_site_bills(f: Facts, bills: DataFrame, evidence: DataFrame, out: str) -> DataFrame:
    """Split the bills and store them in ``out``: ``detail`` by area, ``totals`` by plant and item, ``unnamed`` bills."""
    named = f.keep(named_bills(bills, evidence))
    detail = f.keep(split_bills(named.where("site IS NOT NULL"), area_drivers(f), site_plants(f.mapping)))
    totals = detail.select("plant", "item", "period_start", F.col("item_total").alias("amount")).distinct()
    unnamed = bills.join(evidence, "evidence", "left_anti")
    for name, rows in (("detail", detail), ("totals", totals), ("unnamed", unnamed)):
        sinks.replace_periods(rows, f"{out}/{name}", "period_start")
    return detail
