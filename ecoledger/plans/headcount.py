"""Headcount from staff snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import day_from_batch
from ..functions.text import trim_ws
from ..operators.latest import table_max_rows


def _active(employees: DataFrame) -> DataFrame:
    direct = F.substring(F.col("labor_type"), 2, 1) == "1"
    return (employees.where(F.col("termination_dt").isNull())
            .withColumn("direct", F.coalesce(direct, F.lit(False)))
            .withColumn("day", day_from_batch(F.col("batch_id"))))


def daily_headcount(employees: DataFrame) -> DataFrame:
    """Distinct active direct (dl) and indirect (idl) staff per site, plant and batch day.

    Direct labour has '1' as the second character of ``labor_type``; a
    person listed under two plants counts in both.
    """
    rows = _active(employees)
    return (rows.groupBy("site", "plant", "day")
            .agg(F.countDistinct(F.when(F.col("direct"), F.col("emplid"))).alias("dl"),
                 F.countDistinct(F.when(~F.col("direct"), F.col("emplid"))).alias("idl")))


def headcount_snapshot(employees: DataFrame) -> DataFrame:
    """Daily headcount of the newest snapshot only."""
    newest = table_max_rows(employees, "batch_id")
    return daily_headcount(newest).select("site", "plant", "day", "dl", "idl")


def monthly_mean_headcount(employees: DataFrame) -> DataFrame:
    """Mean daily headcount per plant-month over the observed snapshot days."""
    daily = daily_headcount(employees)
    return (daily.groupBy("site", "plant", F.trunc("day", "month").alias("period_start"))
            .agg((F.sum("dl") / F.count("*")).alias("dl"), (F.sum("idl") / F.count("*")).alias("idl"))
            .withColumn("headcount", F.col("dl") + F.col("idl"))
            .select("site", "plant", "period_start", "dl", "idl", "headcount"))


def approx_daily_headcount(employees: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct active staff per site and batch day (HyperLogLog++)."""
    rows = _active(employees)
    return (rows.groupBy("site", "day")
            .agg(F.approx_count_distinct("emplid", rsd).alias("heads")))


def pooled_headcount(monthly: DataFrame) -> DataFrame:
    """Plant headcount with the shared site pool allocated by plant share.

    Rows whose plant equals their site name are the site's shared pool;
    each plant gets pool x (plant / site plant total), nothing when the
    site total is 0.  Returns plant, period_start, amount.
    """
    is_pool = F.col("plant") == F.col("site")
    plants = monthly.where(~is_pool).select("site", "plant", "period_start", "headcount")
    pool = (monthly.where(is_pool).groupBy("site", "period_start")
            .agg(F.sum("headcount").alias("pool")))
    totals = plants.groupBy("site", "period_start").agg(F.sum("headcount").alias("site_total"))
    share = F.try_divide(F.col("headcount"), F.col("site_total"))
    allocated = (plants.join(totals, ["site", "period_start"], "left")
                 .join(pool, ["site", "period_start"], "left")
                 .withColumn("amount", F.col("headcount") + F.coalesce(F.col("pool") * share, F.lit(0.0))))
    return allocated.select("plant", "period_start", "amount")


def assign_reporting_plant(employees: DataFrame, mapping: DataFrame, rules=()) -> DataFrame:
    """The plant each active employee of the newest snapshot is reported under.

    ``rules`` is an ordered list of (site, plant, location, target), where
    an empty field fits anything; the first fitting rule gives the target.
    Everyone else goes to the plant they are listed under, found by its
    name, then by its code, then as the only plant of their site, and to
    the site itself where all of these fail.  White space around texts is
    ignored.  One row per employee row; ``rule`` says what decided.
    """
    active = table_max_rows(employees, "batch_id").where(F.col("termination_dt").isNull())
    rows = active.select("emplid", "site", "plant", "location",
                         *[trim_ws(F.col(c)).alias(f"_{c}") for c in ("site", "plant", "location")])
    m = mapping.select(trim_ws(F.col("plant_code")).alias("_code"), trim_ws(F.col("plant_name")).alias("_name"),
                       trim_ws(F.col("site")).alias("_site"), "plant_name")
    names = m.groupBy(F.col("_name").alias("_plant")).agg(F.min("plant_name").alias("by_name"))
    codes = m.groupBy(F.col("_code").alias("_plant")).agg(F.min("plant_name").alias("by_code"))
    single = (m.groupBy("_site").agg(F.countDistinct("_name").alias("_names"), F.min("plant_name").alias("by_site"))
              .where(F.col("_names") == 1).drop("_names"))
    rows = rows.join(names, "_plant", "left").join(codes, "_plant", "left").join(single, "_site", "left")

    def choice(plant, rule):
        return F.struct(plant.alias("plant"), F.lit(rule).alias("rule"))
    chosen = []
    for position, (*fields, target) in enumerate(rules, start=1):
        fits = F.lit(True)
        for column, wanted in zip(("_site", "_plant", "_location"), fields):
            if wanted and wanted.strip():
                fits = fits & F.coalesce(F.col(column) == wanted.strip(), F.lit(False))
        chosen.append(F.when(fits, choice(F.lit(target), str(position))))
    chosen += [F.when(F.col(c).isNotNull(), choice(F.col(c), rule))
               for c, rule in (("by_name", "name"), ("by_code", "code"), ("by_site", "single"))]
    return (rows.withColumn("_choice", F.coalesce(*chosen, choice(F.col("site"), "site")))
            .select("emplid", "site", "plant", "location", F.col("_choice.plant").alias("reporting_plant"),
                    F.col("_choice.rule").alias("rule")))


# Reporting plants of the newest snapshot without extra rules, as SQL.
REPORTING_PLANT_SQL = """
WITH e AS (
  SELECT emplid, site, plant, location, trim(site) AS s, trim(plant) AS p
  FROM employees WHERE batch_id = (SELECT max(batch_id) FROM employees) AND termination_dt IS NULL
)
SELECT emplid, site, plant, location, coalesce(n.name, c.name, o.name, site) AS reporting_plant,
       CASE WHEN n.name IS NOT NULL THEN 'name' WHEN c.name IS NOT NULL THEN 'code'
            WHEN o.name IS NOT NULL THEN 'single' ELSE 'site' END AS rule
FROM e LEFT JOIN (SELECT DISTINCT plant_name AS name FROM plant_mapping) n ON n.name = e.p
       LEFT JOIN (SELECT plant_code AS code, plant_name AS name FROM plant_mapping) c ON c.code = e.p
       LEFT JOIN (SELECT site AS only_site, min(plant_name) AS name FROM plant_mapping
                  GROUP BY site HAVING count(DISTINCT plant_name) = 1) o ON o.only_site = e.s
"""


# The newest snapshot's headcount stated as SQL over the raw ``employees``.
HEADCOUNT_SNAPSHOT_SQL = """
WITH e AS (SELECT * FROM employees
           WHERE batch_id = (SELECT max(batch_id) FROM employees) AND termination_dt IS NULL)
SELECT site, plant, CAST(strptime(CAST(batch_id AS VARCHAR), '%Y%m%d') AS DATE) AS day,
       count(DISTINCT emplid) FILTER (WHERE substr(labor_type, 2, 1) = '1') AS dl,
       count(DISTINCT emplid) FILTER (WHERE labor_type IS NULL OR substr(labor_type, 2, 1) <> '1') AS idl
FROM e GROUP BY site, plant, batch_id
"""

# Mean daily headcount per plant-month over every snapshot, as SQL.
MONTHLY_MEAN_HEADCOUNT_SQL = """
WITH daily AS (
  SELECT site, plant, CAST(strptime(CAST(batch_id AS VARCHAR), '%Y%m%d') AS DATE) AS day,
         count(DISTINCT emplid) FILTER (WHERE substr(labor_type, 2, 1) = '1') AS dl,
         count(DISTINCT emplid) FILTER (WHERE labor_type IS NULL OR substr(labor_type, 2, 1) <> '1') AS idl
  FROM employees WHERE termination_dt IS NULL
  GROUP BY site, plant, batch_id
)
SELECT site, plant, CAST(date_trunc('month', day) AS DATE) AS period_start,
       CAST(sum(dl) AS DOUBLE) / count(*) AS dl, CAST(sum(idl) AS DOUBLE) / count(*) AS idl,
       CAST(sum(dl) + sum(idl) AS DOUBLE) / count(*) AS headcount
FROM daily GROUP BY site, plant, CAST(date_trunc('month', day) AS DATE)
"""
