"""Emission factors and scope 1 / scope 2 carbon per plant and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..operators.latest import pick_max
from ..sources.indicators import INDICATOR_FACTS_SQL
from .facts import ELECTRICITY_SQL, Facts


def config_rows(yearly_config: DataFrame, kind: str) -> DataFrame:
    """Configuration rows of one kind, exact copies removed."""
    return yearly_config.where(F.col("kind") == kind).dropDuplicates(["site", "year", "kind"])


def expand_emission_factors(yearly_config: DataFrame, mapping: DataFrame) -> DataFrame:
    """plant, year, factor: the plant's own factor, else its site's; zeros dropped."""
    factors = config_rows(yearly_config, "emission_factor").select("site", "year", "amount")
    plants = mapping.select(F.col("plant_name").alias("plant"), "site").distinct()
    own = (plants.select("plant").distinct()
           .join(factors.withColumnRenamed("site", "plant"), "plant")
           .select("plant", "year", "amount", F.lit(2).alias("_rank")))
    inherited = (plants.join(factors, "site")
                 .select("plant", "year", "amount", F.lit(1).alias("_rank")))
    best = pick_max(own.unionByName(inherited), ["plant", "year"], ["_rank", "amount"], [])
    return (best.where(F.col("amount").isNotNull() & (F.col("amount") != 0))
            .select("plant", "year", F.col("amount").alias("factor")))


def site_factors(yearly_config: DataFrame) -> DataFrame:
    """site, year, factor as configured for the site (or plant name) itself."""
    return config_rows(yearly_config, "emission_factor").select("site", "year", F.col("amount").alias("factor"))


def _factors(f: Facts) -> DataFrame:
    return f.lake.memo("factors", lambda: expand_emission_factors(f.lake.yearly_config, f.mapping))


def scope2_net(f: Facts) -> DataFrame:
    """Net scope 2 tonnes per plant-month.

    (E - S - G - P) x factor / 1000 + H, where solar S is deducted only
    when electricity E comes from meters (meter readings are net of
    on-site generation otherwise counted twice); G certificates,
    P purchased green power, H purchased heat tonnes; missing inputs are
    0.  Without a factor only H counts.  Not floored at 0.
    """
    parts = {C.IND_SOLAR: "s", C.IND_CERTIFICATES: "g", C.IND_GREEN_PURCHASE: "p", C.IND_HEAT: "h"}
    ind = (f.indicators.where(F.col("indicatorid").isin(list(parts)))
           .select("plant", "period_start", "indicatorid", "amount", F.lit(None).cast("string").alias("source")))
    elec = f.electricity.select("plant", "period_start", F.lit(0).alias("indicatorid"), "amount", "source")
    rows = elec.unionByName(ind)

    def part(i):
        return F.sum(F.when(F.col("indicatorid") == i, F.col("amount")))

    wide = rows.groupBy("plant", "period_start").agg(
        part(0).alias("e"), F.max("source").alias("source"),
        *[F.coalesce(part(i), F.lit(0.0)).alias(n) for i, n in parts.items()])
    factors = _factors(f)
    joined = wide.join(factors, (wide["plant"] == factors["plant"]) &
                       (F.year(wide["period_start"]) == factors["year"]), "left").drop(factors["plant"])
    solar = F.when(F.col("source") == "meter", F.col("s")).otherwise(F.lit(0.0))
    net = F.coalesce(F.col("e"), F.lit(0.0)) - solar - F.col("g") - F.col("p")
    tonnes = F.coalesce(net * F.col("factor") / 1000, F.lit(0.0)) + F.col("h")
    return joined.select("plant", "period_start", tonnes.alias("tonnes"))


def scope2_gross(f: Facts) -> DataFrame:
    """Gross location-based scope 2: electricity x factor / 1000, 0 without a factor."""
    elec = f.electricity
    factors = _factors(f)
    joined = elec.join(factors, (elec["plant"] == factors["plant"]) &
                       (F.year(elec["period_start"]) == factors["year"]), "left").drop(factors["plant"])
    tonnes = F.coalesce(F.col("amount") * F.col("factor") / 1000, F.lit(0.0))
    return joined.select("plant", "period_start", tonnes.alias("tonnes"))


def scope1_allocate(f: Facts, scope2: DataFrame | None = None) -> DataFrame:
    """Scope 1 tonnes per plant: plant rows pass, site rows split by scope 2 share."""
    scope2 = scope2 if scope2 is not None else scope2_net(f)
    s1 = f.indicator(C.IND_SCOPE1)
    names = f.mapping.select(F.col("plant_name").alias("plant")).distinct()
    direct = s1.join(names, "plant", "left_semi")
    site_rows = (s1.join(names, "plant", "left_anti")
                 .join(f.mapping.select(F.col("site").alias("plant")).distinct(), "plant", "left_semi")
                 .select(F.col("plant").alias("site"), "period_start", F.col("amount").alias("site_tonnes")))
    members = f.mapping.select("site", F.col("plant_name").alias("plant")).distinct()
    s2 = scope2.join(members, "plant").select("site", "plant", "period_start", F.col("tonnes").alias("s2"))
    totals = s2.groupBy("site", "period_start").agg(F.sum("s2").alias("site_s2"))
    split = (site_rows.join(totals, ["site", "period_start"])
             .where(F.col("site_s2") != 0)
             .join(s2, ["site", "period_start"])
             .select("plant", "period_start",
                     (F.col("site_tonnes") * F.col("s2") / F.col("site_s2")).alias("amount")))
    return (direct.select("plant", "period_start", "amount").unionByName(split)
            .groupBy("plant", "period_start").agg(F.sum("amount").alias("tonnes")))


# Plant emission factors stated as SQL over ``yearly_config`` and ``plant_mapping``.
EMISSION_FACTORS_SQL = """
WITH f AS (SELECT DISTINCT site, year, amount FROM yearly_config WHERE kind = 'emission_factor'),
plants AS (SELECT DISTINCT plant_name AS plant, site FROM plant_mapping),
own AS (SELECT p.plant, f.year, max(f.amount) AS amount
        FROM (SELECT DISTINCT plant FROM plants) p JOIN f ON f.site = p.plant GROUP BY p.plant, f.year),
inherited AS (SELECT p.plant, f.year, max(f.amount) AS amount FROM plants p JOIN f ON f.site = p.site
              GROUP BY p.plant, f.year)
SELECT plant, year, coalesce(own.amount, inherited.amount) AS factor
FROM own FULL OUTER JOIN inherited USING (plant, year)
WHERE coalesce(own.amount, inherited.amount) <> 0
"""


# Gross and net scope 2 tonnes per plant-month, as SQL.
SCOPE2_GROSS_SQL = f"""
WITH e AS ({ELECTRICITY_SQL}), f AS ({EMISSION_FACTORS_SQL})
SELECT e.plant, e.period_start, CASE WHEN f.factor IS NULL THEN 0.0 ELSE e.amount * f.factor / 1000 END AS tonnes
FROM e LEFT JOIN f ON f.plant = e.plant AND f.year = year(e.period_start)
"""

SCOPE2_NET_SQL = f"""
WITH e AS ({ELECTRICITY_SQL}), f AS ({EMISSION_FACTORS_SQL}),
ind AS (SELECT plant, period_start, indicatorid, sum(amount) AS amount FROM ({INDICATOR_FACTS_SQL})
        WHERE indicatorid IN ({C.IND_SOLAR}, {C.IND_CERTIFICATES}, {C.IND_GREEN_PURCHASE}, {C.IND_HEAT})
        GROUP BY plant, period_start, indicatorid),
k AS (SELECT plant, period_start FROM e UNION SELECT plant, period_start FROM ind),
w AS (
  SELECT k.plant, k.period_start, e.amount AS elec, e.source,
         coalesce(max(ind.amount) FILTER (WHERE ind.indicatorid = {C.IND_SOLAR}), 0) AS s,
         coalesce(max(ind.amount) FILTER (WHERE ind.indicatorid = {C.IND_CERTIFICATES}), 0) AS g,
         coalesce(max(ind.amount) FILTER (WHERE ind.indicatorid = {C.IND_GREEN_PURCHASE}), 0) AS p,
         coalesce(max(ind.amount) FILTER (WHERE ind.indicatorid = {C.IND_HEAT}), 0) AS h
  FROM k LEFT JOIN e ON e.plant = k.plant AND e.period_start = k.period_start
         LEFT JOIN ind ON ind.plant = k.plant AND ind.period_start = k.period_start
  GROUP BY k.plant, k.period_start, e.amount, e.source
)
SELECT w.plant, w.period_start,
       CASE WHEN f.factor IS NULL THEN h
            ELSE (coalesce(elec, 0) - CASE WHEN source = 'meter' THEN s ELSE 0 END - g - p) * f.factor / 1000 + h
       END AS tonnes
FROM w LEFT JOIN f ON f.plant = w.plant AND f.year = year(w.period_start)
"""
