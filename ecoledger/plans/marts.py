"""KPI marts: long tables of (level key, metric, amount, ytm_amount).

Every mart is assembled the same way: the staged inputs it needs are
tagged and unioned, folded into one wide row per level key with a single
conditional aggregate (one shuffle), the ratios are computed on that
wide row, and the row is unfolded back into one row per metric.  A base
metric exists where its staged fact has a row; a ratio exists where its
numerator exists and is null when the denominator is missing or 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..config import ALL
from ..functions.periods import lit_date
from . import carbon, kpis
from .facts import Facts
from .kpis import KEY, staged


@dataclass
class Metric:
    name: str
    amount: Column
    ytm: Column
    present: Column


def a(n):
    return F.col(f"{n}__a")


def y(n):
    return F.col(f"{n}__y")


def has(n):
    return F.col(f"{n}__p").isNotNull()


def base(name, src=None, scale=1.0) -> Metric:
    src = src or name
    return Metric(name, a(src) * scale, y(src) * scale, has(src))


def ratio(name, num, den, num_scale=1.0, den_scale=1.0, present=None) -> Metric:
    return Metric(name, F.try_divide(a(num) * num_scale, a(den) * den_scale),
                  F.try_divide(y(num) * num_scale, y(den) * den_scale),
                  has(num) if present is None else present)


def assemble(inputs: dict[str, DataFrame], metrics: list[Metric],
             periods: DataFrame | None = None) -> DataFrame:
    """Fold tagged inputs to one wide row per level key, then unfold metrics."""
    tagged = None
    for name, df in inputs.items():
        t = df.select(*KEY, F.lit(name).alias("_m"), F.col("amount").cast("double").alias("amount"),
                      F.col("ytm_amount").cast("double").alias("ytm_amount"))
        tagged = t if tagged is None else tagged.unionByName(t)
    aggs = []
    for name in inputs:
        hit = F.col("_m") == name
        aggs += [F.sum(F.when(hit, F.col("amount"))).alias(f"{name}__a"),
                 F.sum(F.when(hit, F.col("ytm_amount"))).alias(f"{name}__y"),
                 F.max(F.when(hit, F.lit(1))).alias(f"{name}__p")]
    wide = tagged.groupBy(*KEY).agg(*aggs)
    if periods is not None:
        wide = wide.join(periods, "period_start", "left_semi")
    rows = F.array(*[F.struct(F.lit(m.name).alias("metric"), m.amount.cast("double").alias("amount"),
                              m.ytm.cast("double").alias("ytm_amount"), m.present.alias("_keep"))
                     for m in metrics])
    return (wide.select(*KEY, F.explode(rows).alias("_r"))
            .where(F.col("_r._keep"))
            .select(*KEY, "_r.metric", "_r.amount", "_r.ytm_amount"))


def _renewables(f: Facts) -> dict[str, DataFrame]:
    ren = staged(f, "renewables")
    return {cat: ren.where(F.col("category") == cat) for cat in C.RENEWABLE_INDICATORS.values()}


def _waste_total(f: Facts) -> DataFrame:
    return (staged(f, "waste").groupBy(*KEY)
            .agg(F.sum("amount").alias("amount"), F.sum("ytm_amount").alias("ytm_amount")))


def _asp_inputs(f: Facts) -> dict[str, DataFrame]:
    last = kpis.asp(f).select("bo", "site", "plant", F.add_months("period_start", 12).alias("period_start"),
                              "amount", "ytm_amount")
    return {"asp": kpis.asp(f), "asp_ly": last}


def _recovery(name, usage, usage_scale=1.0) -> Metric:
    """usage / (last year's ASP x shipments / 1e6), on amount and ytm."""
    def one(get):
        return F.try_divide(get(usage) * usage_scale, get("asp_ly") * get("shipments") / 1e6)
    return Metric(name, one(a), one(y), has(usage))


def _sum_of(names, get):
    total = None
    for n in names:
        term = F.coalesce(get(n), F.lit(0.0))
        total = term if total is None else total + term
    return total


def mart_summary(f: Facts) -> DataFrame:
    ren = _renewables(f)
    inputs = {"revenue": staged(f, "revenue"), "waste": _waste_total(f), "water": staged(f, "water"),
              "electricity": staged(f, "total_electricity"), "digital": staged(f, "digital_savings"),
              "production": staged(f, "production"), "carbon": staged(f, "scope2"), **ren}
    cats = list(C.RENEWABLE_INDICATORS.values())
    metrics = [
        base("revenue"), base("waste"), base("water", scale=1 / 1000),
        base("electricity", scale=1 / 1000),
        ratio("waste_intensity", "waste", "revenue"),
        ratio("water_intensity", "water", "revenue", num_scale=1 / 1000),
        ratio("electricity_intensity", "electricity", "revenue", num_scale=1 / 1000),
        base("electricity_saving_digital", "digital", scale=1 / 1000),
        ratio("solar_percent", "solar_energy", "electricity"),
        ratio("green_energy_percent", "green_energy", "electricity"),
        ratio("green_electricity_percent", "green_electricity", "electricity"),
        Metric("grid_percent", 1 - F.try_divide(_sum_of(cats, a), a("electricity")),
               1 - F.try_divide(_sum_of(cats, y), y("electricity")), has("electricity")),
        ratio("electricity_per_unit", "electricity", "production"),
        base("carbon_emission", "carbon"),
    ]
    return assemble(inputs, metrics)


def mart_energy(f: Facts) -> DataFrame:
    inputs = {"revenue": staged(f, "revenue"), "water": staged(f, "water"),
              "electricity": staged(f, "total_electricity"), "invoice_qty": staged(f, "shipments")}
    metrics = [base("revenue"), base("water"), base("electricity"), base("invoice_qty"),
               ratio("ASP", "revenue", "invoice_qty", num_scale=1e6)]
    out = assemble(inputs, metrics)
    cats = f.plant_names.select("plant", "site_category")
    return out.join(cats, "plant", "left").select(*KEY, "metric", "amount", "ytm_amount", "site_category")


def mart_renewable(f: Facts) -> DataFrame:
    ren = _renewables(f)
    cats = list(ren)
    inputs = {"electricity": staged(f, "total_electricity"), "gap": kpis.renewable_gap(f), **ren}
    any_ren = None
    for c in cats:
        any_ren = has(c) if any_ren is None else any_ren | has(c)
    metrics = [base("electricity"), *[base(c) for c in cats],
               Metric("renewable_energy_percent", F.try_divide(_sum_of(cats, a), a("electricity")),
                      F.try_divide(_sum_of(cats, y), y("electricity")), any_ren),
               base("green_energy_forecast", "gap")]
    return assemble(inputs, metrics)


def mart_electricity(f: Facts) -> DataFrame:
    inputs = {"electricity": staged(f, "total_electricity"), "revenue": staged(f, "revenue"),
              "shipments": staged(f, "shipments"), **_asp_inputs(f)}
    metrics = [base("electricity"), base("revenue"), base("ASP", "asp"),
               base("invoice_qty", "shipments", scale=1 / 1000),
               ratio("electricity_intensity", "electricity", "revenue", num_scale=1 / 1000),
               _recovery("electricity_recovery", "electricity", 1 / 1000)]
    return assemble(inputs, metrics)


def mart_water(f: Facts) -> DataFrame:
    inputs = {"water": staged(f, "water"), "factory": staged(f, "factory_water"),
              "dorm": staged(f, "dorm_water"), "revenue": staged(f, "revenue"),
              "shipments": staged(f, "shipments"), "manpower": staged(f, "headcount"), **_asp_inputs(f)}
    metrics = [base("water"), base("factory"), base("dorm"), base("revenue"), base("ASP", "asp"),
               base("invoice_qty", "shipments", scale=1 / 1000), base("manpower"),
               ratio("water_intensity", "water", "revenue", num_scale=1 / 1000),
               _recovery("water_recovery", "water", 1 / 1000),
               ratio("water_manpower", "water", "manpower")]
    return assemble(inputs, metrics)


def mart_unit_electricity(f: Facts) -> DataFrame:
    inputs = {"electricity": staged(f, "total_electricity"), "production_qty": staged(f, "production")}
    metrics = [base("electricity"), base("production_qty"),
               ratio("electricity_per_unit", "electricity", "production_qty")]
    return assemble(inputs, metrics)


def mart_waste(f: Facts) -> DataFrame:
    waste = staged(f, "waste")
    classes = sorted({v for v in C.WASTE_LABELS.values()})
    per_class = {f"{c}_{t}": waste.where((F.col("waste_class") == c) & (F.col("waste_type") == t))
                 for c, t in classes}
    inputs = {**per_class, "waste": _waste_total(f), "revenue": staged(f, "revenue"),
              "shipments": staged(f, "shipments"), "manpower": staged(f, "headcount"),
              "production": staged(f, "production"), **_asp_inputs(f)}
    recyclable = [n for n in per_class if n.startswith("recyclable_")]
    metrics = [*[base(n) for n in per_class], base("waste"),
               ratio("waste_intensity", "waste", "revenue"),
               Metric("recycling_rate", F.try_divide(_sum_of(recyclable, a), a("waste")),
                      F.try_divide(_sum_of(recyclable, y), y("waste")), has("waste")),
               _recovery("waste_recovery", "waste"),
               ratio("recycl_prd", "recyclable_hazardous", "production", num_scale=1000),
               ratio("kitchen_manpower", "recyclable_general", "manpower"),
               base("revenue"), base("ASP", "asp"), base("invoice_qty", "shipments", scale=1 / 1000),
               base("manpower"), base("prod_qty", "production")]
    months = waste.select("period_start").distinct()
    return assemble(inputs, metrics, periods=months)


def _factor_levels(f: Facts) -> DataFrame:
    """Grid factor at plant rows (the plant's) and site rows (the site's), never summed."""
    plant_f = carbon.expand_emission_factors(f.lake.yearly_config, f.mapping)
    site_f = carbon.site_factors(f.lake.yearly_config)
    keys = staged(f, "total_electricity").select(*KEY)
    year = F.year("period_start")
    plants = (keys.where(F.col("plant") != ALL).withColumn("year", year)
              .join(plant_f, ["plant", "year"]).select(*KEY, "factor"))
    sites = (keys.where((F.col("plant") == ALL) & (F.col("site") != ALL)).withColumn("year", year)
             .join(site_f, ["site", "year"]).select(*KEY, "factor"))
    both = plants.unionByName(sites)
    return both.select(*KEY, F.col("factor").alias("amount"), F.col("factor").alias("ytm_amount"))


def _base_levels(f: Facts) -> DataFrame:
    """Reduction-target base tonnes at every level row of a site."""
    keys = staged(f, "total_electricity").select(*KEY).where(F.col("site") != ALL)
    targets = (carbon.config_rows(f.lake.yearly_config, "reduction_target")
               .select("site", "year", F.col("amount").alias("base")))
    j = keys.withColumn("year", F.year("period_start")).join(targets, ["site", "year"])
    return j.select(*KEY, F.col("base").alias("amount"), F.col("base").alias("ytm_amount"))


def mart_carbon(f: Facts) -> DataFrame:
    ren = _renewables(f)
    inputs = {"total": staged(f, "total_electricity"), "offset": kpis.carbon_offset_need(f),
              "scope1": staged(f, "scope1"), "scope2": staged(f, "scope2"),
              "base": _base_levels(f), "coef": _factor_levels(f), **ren}
    after = F.col("period_start") >= lit_date(C.EMITTING_DEDUCTION_FROM)

    def emitting(get):
        deduct = F.coalesce(get("green_energy"), F.lit(0.0)) + F.coalesce(get("green_electricity"), F.lit(0.0))
        return F.when(after, get("total") - deduct).otherwise(get("total"))
    metrics = [
        base("electricity.total", "total"),
        Metric("electricity.carbon_emission", emitting(a), emitting(y), has("total")),
        *[base(f"electricity.{c}", c) for c in ren],
        base("electricity.green_energy_forecast", "offset"),
        base("carbon_emission.scope1", "scope1"),
        base("carbon_emission.scope2", "scope2"),
        Metric("carbon_emission.total", _sum_of(["scope1", "scope2"], a), _sum_of(["scope1", "scope2"], y),
               has("scope1") | has("scope2")),
        base("carbon_emission.base", "base"),
        base("carbon_emission.carbon_emission_coef", "coef"),
    ]
    return assemble(inputs, metrics)


def mart_decarbonisation(f: Facts) -> DataFrame:
    ren = _renewables(f)
    cats = list(ren)
    inputs = {"electricity": staged(f, "total_electricity"), "scope1": staged(f, "scope1"),
              "scope2": staged(f, "scope2"), **ren}
    names = {"solar_energy": "solar_percent", "green_energy": "green_energy_percent",
             "green_electricity": "green_electricity_percent"}
    metrics = [base("electricity", scale=1e-8), base("scope1"), base("scope2"),
               *[ratio(names[c], c, "electricity", num_scale=100) for c in cats],
               Metric("total_percent", F.try_divide(_sum_of(cats, a), a("electricity")) * 100,
                      F.try_divide(_sum_of(cats, y), y("electricity")) * 100, has("electricity"))]
    out = assemble(inputs, metrics)
    return out.select(*KEY, "amount", "ytm_amount", "metric", F.lit("actual").alias("status"))


def annual_crosstab(f: Facts, year: int) -> DataFrame:
    """Revenue by plant and month of one year: finance, report and their sum.

    Columns m01..m12 (0 when absent) and a row total, each rounded half
    even to 3 places after summing.
    """
    from ..operators.rollup import plant_level
    in_year = F.year("period_start") == year
    fin = plant_level(staged(f, "revenue")).where(in_year).select(
        "plant", "period_start", F.lit("finance").alias("source"), "amount")
    rep = (f.report_metric("revenue").where(in_year).groupBy("plant", "period_start")
           .agg((F.sum("amount") * 1000).alias("amount")).withColumn("source", F.lit("report")))
    both = fin.unionByName(rep)
    tot = both.groupBy("plant", "period_start").agg(F.sum("amount").alias("amount")).withColumn("source", F.lit("total"))
    rows = both.unionByName(tot)
    months = [F.bround(F.coalesce(F.sum(F.when(F.month("period_start") == i, F.col("amount"))), F.lit(0.0)), 3)
              .alias(f"m{i:02d}") for i in range(1, 13)]
    wide = rows.groupBy("plant", "source").agg(*months, F.bround(F.sum("amount"), 3).alias("total"))
    grid = rows.select("plant").distinct().withColumn("source", F.explode(F.array(*[F.lit(s) for s in
                                                                                   ("finance", "report", "total")])))
    zero = {f"m{i:02d}": 0.0 for i in range(1, 13)}
    zero["total"] = 0.0
    return grid.join(wide, ["plant", "source"], "left").fillna(zero).select(
        "plant", "source", *[f"m{i:02d}" for i in range(1, 13)], "total")
