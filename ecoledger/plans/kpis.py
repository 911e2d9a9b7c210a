"""Level-keyed indicators derived from staged facts.

All frames here carry the level key ``bo, site, plant, period_start`` and
the two measures ``amount`` and ``ytm_amount``.  Ratios are computed
after the rollup, on amount and on ytm separately, never summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..config import ALL
from ..functions.periods import lit_date
from ..operators.rollup import stage
from . import carbon, staging
from .facts import Facts

KEY = ["bo", "site", "plant", "period_start"]


def staged(f: Facts, name: str) -> DataFrame:
    """Memoised staged facts of one run, by name."""
    builders = {
        "electricity": staging.stage_electricity,
        "water": staging.stage_water,
        "renewables": staging.stage_renewables,
        "revenue": staging.stage_revenue,
        "shipments": staging.stage_shipments,
        "production": staging.stage_production,
        "waste": staging.stage_waste,
        "headcount": staging.stage_headcount,
        "digital_savings": staging.stage_digital_savings,
        "total_electricity": total_electricity,
        "scope2": lambda ff: stage(scope2_plant(ff), ff.mapping),
        "scope1": lambda ff: stage(scope1_plant(ff), ff.mapping),
        "factory_water": lambda ff: staging.stage_indicator(ff, C.IND_FACTORY_WATER),
        "dorm_water": lambda ff: staging.stage_indicator(ff, C.IND_DORM_WATER),
    }
    return f.lake.memo(("staged", name), lambda: f.keep(builders[name](f)))


def scope2_plant(f: Facts) -> DataFrame:
    net = f.lake.memo("scope2_net", lambda: carbon.scope2_net(f))
    return net.select("plant", "period_start", F.col("tonnes").alias("amount"))


def scope1_plant(f: Facts) -> DataFrame:
    s1 = f.lake.memo("scope1", lambda: carbon.scope1_allocate(
        f, f.lake.memo("scope2_net", lambda: carbon.scope2_net(f))))
    return s1.select("plant", "period_start", F.col("tonnes").alias("amount"))


def renewable_by_type(f: Facts) -> DataFrame:
    """Level key with one amount and ytm column per renewable type."""
    ren = staged(f, "renewables")
    aggs = []
    for cat in C.RENEWABLE_INDICATORS.values():
        aggs.append(F.sum(F.when(F.col("category") == cat, F.col("amount"))).alias(f"{cat}_a"))
        aggs.append(F.sum(F.when(F.col("category") == cat, F.col("ytm_amount"))).alias(f"{cat}_y"))
    return ren.groupBy(*KEY).agg(*aggs)


def total_electricity(f: Facts) -> DataFrame:
    """Grid electricity plus on-site solar that meters do not already include.

    Solar is added for months up to 2021-12, and later whenever the
    plant's electricity figure does not come from its meters.
    """
    solar = f.indicator(C.IND_SOLAR).withColumnRenamed("amount", "solar")
    elec = f.electricity.join(solar, ["plant", "period_start"], "left")
    add = (F.col("period_start") <= lit_date(C.SOLAR_ALWAYS_ADDED_UNTIL)) | (F.col("source") != "meter")
    total = F.col("amount") + F.when(add, F.coalesce(F.col("solar"), F.lit(0.0))).otherwise(F.lit(0.0))
    plant_rows = elec.select("plant", "period_start", total.alias("amount"))
    return stage(plant_rows, f.mapping)


def _yearly_site(f: Facts, kind: str) -> DataFrame:
    return (carbon.config_rows(f.lake.yearly_config, kind)
            .select("site", "year", "amount", "target_desc"))


def renewable_gap(f: Facts) -> DataFrame:
    """max(0, total x renewable target - solar - purchased green), per level key."""
    total = staged(f, "total_electricity")
    ren = renewable_by_type(f)
    targets = _yearly_site(f, "renewable_target").select("site", "year", F.col("amount").alias("target"))
    joined = (total.join(ren, KEY, "left")
              .where(F.col("site") != ALL)
              .withColumn("year", F.year("period_start"))
              .join(targets, ["site", "year"], "inner"))

    def gap(m, s):
        v = (F.col(m) * F.col("target") - F.coalesce(F.col(f"solar_energy_{s}"), F.lit(0.0))
             - F.coalesce(F.col(f"green_electricity_{s}"), F.lit(0.0)))
        return F.when(v < 0, F.lit(0.0)).otherwise(v)
    return joined.select(*KEY, gap("amount", "a").alias("amount"), gap("ytm_amount", "y").alias("ytm_amount"))


def reduction_percent(desc):
    """'下降 21 %' (down 21 %) -> 21.0."""
    num = F.regexp_extract(desc, C.REDUCTION_WORD + r"\s*([0-9]+(?:\.[0-9]+)?)", 1)
    return F.when(num != "", num.cast("double"))


def carbon_offset_need(f: Facts) -> DataFrame:
    """kWh that would have to turn renewable to meet the reduction target.

    (ytm emissions - base x (1 - p/100)) x 1000 / factor, written to both
    measures; missing inputs or a zero factor give 0.
    """
    s2 = staged(f, "scope2")
    targets = _yearly_site(f, "reduction_target").select(
        "site", "year", F.col("amount").alias("base"), reduction_percent(F.col("target_desc")).alias("p"))
    factors = carbon.site_factors(f.lake.yearly_config)
    year = F.year("period_start")
    joined = (s2.withColumn("year", year)
              .join(targets, ["site", "year"], "left")
              .join(factors, ["site", "year"], "left"))
    need = F.try_divide((F.col("ytm_amount") - F.col("base") * (1 - F.col("p") / 100)) * 1000, F.col("factor"))
    value = F.coalesce(need, F.lit(0.0))
    return joined.select(*KEY, value.alias("amount"), value.alias("ytm_amount"))


def asp(f: Facts) -> DataFrame:
    """Average selling price per level key: revenue x 1e6 / shipments, null without shipments."""
    rev = staged(f, "revenue").select(*KEY, F.col("amount").alias("r_a"), F.col("ytm_amount").alias("r_y"))
    shp = staged(f, "shipments").select(*KEY, F.col("amount").alias("s_a"), F.col("ytm_amount").alias("s_y"))
    j = rev.join(shp, KEY, "left")
    return j.select(*KEY, F.try_divide(F.col("r_a") * 1e6, F.col("s_a")).alias("amount"),
                    F.try_divide(F.col("r_y") * 1e6, F.col("s_y")).alias("ytm_amount"))


def constant_price(usage: DataFrame, f: Facts, scale: float = 1.0) -> DataFrame:
    """usage x scale / (last year's ASP x this year's shipments / 1e6), per level key."""
    last = asp(f).select(*[c for c in KEY if c != "period_start"],
                         F.add_months("period_start", 12).alias("period_start"),
                         F.col("amount").alias("asp_a"), F.col("ytm_amount").alias("asp_y"))
    shp = staged(f, "shipments").select(*KEY, F.col("amount").alias("s_a"), F.col("ytm_amount").alias("s_y"))
    j = usage.join(shp, KEY, "left").join(last, KEY, "left")
    a = F.try_divide(F.col("amount") * scale, F.col("asp_a") * F.col("s_a") / 1e6)
    y = F.try_divide(F.col("ytm_amount") * scale, F.col("asp_y") * F.col("s_y") / 1e6)
    return j.select(*KEY, a.alias("amount"), y.alias("ytm_amount"))


def constant_price_intensity(f: Facts) -> DataFrame:
    """Electricity in MWh per revenue at last year's selling price."""
    return constant_price(staged(f, "electricity"), f, scale=1 / 1000)
