"""Adjustments to reconciled facts and to the yearly configuration."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..config import SOURCE_RANK
from ..functions.periods import add_months, lit_date, month_floor

RANKS = {**SOURCE_RANK, "zero_fill": 0}


def merge_entities(facts: DataFrame, aliases: dict, effective: dt.date) -> DataFrame:
    """From ``effective`` on, rename plants by ``aliases`` and sum collisions.

    Colliding rows keep the highest-precedence source among them.
    """
    if aliases:
        table = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
        new = F.try_element_at(table, F.col("plant"))
        plant = F.when((F.col("period_start") >= lit_date(effective)) & new.isNotNull(), new).otherwise(F.col("plant"))
    else:
        plant = F.col("plant")
    ranks = F.create_map(*[F.lit(x) for kv in RANKS.items() for x in kv])
    renamed = facts.withColumn("plant", plant).withColumn(
        "_rank", F.coalesce(F.try_element_at(ranks, F.col("source")), F.lit(-1)))
    return (renamed.groupBy("plant", "period_start")
            .agg(F.sum("amount").alias("amount"), F.max_by("source", "_rank").alias("source"))
            .select("plant", "period_start", "amount", "source"))


def zero_fill_gaps(facts: DataFrame, as_of: dt.date) -> DataFrame:
    """Add zero rows for plants seen six months back but missing recently.

    With C the first day of ``as_of``'s month, a plant with a row in C-6
    that lacks C-1 or C-2 gets an amount-0 'zero_fill' row for each of
    those months it lacks.  Existing rows are never changed.
    """
    c = month_floor(as_of)
    back6, back1, back2 = add_months(c, -6), add_months(c, -1), add_months(c, -2)
    seen = facts.where(F.col("period_start") == lit_date(back6)).select("plant").distinct()
    wanted = seen.select("plant", F.explode(F.array(lit_date(back1), lit_date(back2))).alias("period_start"))
    missing = wanted.join(facts.select("plant", "period_start"), ["plant", "period_start"], "left_anti")
    added = missing.select("plant", "period_start", F.lit(0.0).alias("amount"), F.lit("zero_fill").alias("source"))
    return facts.select("plant", "period_start", "amount", "source").unionByName(added)


FACT_COLUMNS = ["plant", "period_start", "amount", "source"]


def protected_merge(existing: DataFrame, feed: DataFrame, protected=("report",)) -> DataFrame:
    """Load an automatic feed over existing plant-month facts.

    Every month the feed delivers is replaced as a whole, except the rows
    of plants whose existing figure comes from a protected source (the
    manual report): those stay, and the feed's row for them is ignored.
    Unprotected plants missing from the feed in such a month are removed.
    Months the feed does not deliver stay as they are.
    """
    months = feed.select("period_start").distinct()
    old = existing.select(*FACT_COLUMNS)
    untouched = old.join(months, "period_start", "left_anti")
    kept = old.join(months, "period_start", "left_semi").where(F.col("source").isin(list(protected)))
    incoming = feed.select(*FACT_COLUMNS).join(kept.select("plant", "period_start"), ["plant", "period_start"],
                                               "left_anti")
    return untouched.select(*FACT_COLUMNS).unionByName(kept).unionByName(incoming)


def override_if_positive(existing: DataFrame, billed: DataFrame, label: str = "bill") -> DataFrame:
    """Replace an existing amount by the billed one where the bill is > 0.

    ``billed`` has plant, period_start and amount, one row per key; rows
    without a positive bill keep their amount and source.
    """
    bills = billed.select("plant", "period_start", F.col("amount").alias("_bill"))
    j = existing.select(*FACT_COLUMNS).join(bills, ["plant", "period_start"], "left")
    use = F.col("_bill") > 0
    return j.select("plant", "period_start",
                    F.when(use, F.col("_bill")).otherwise(F.col("amount")).alias("amount"),
                    F.when(use, F.lit(label)).otherwise(F.col("source")).alias("source"))


def insert_missing(existing: DataFrame, billed: DataFrame, exclude=(), label: str = "bill") -> DataFrame:
    """Add billed plant-months that have no existing row, except for the
    plants in ``exclude``."""
    new = (billed.join(existing.select("plant", "period_start"), ["plant", "period_start"], "left_anti")
           .where(~F.col("plant").isin(list(exclude)) if exclude else F.lit(True))
           .select("plant", "period_start", "amount", F.lit(label).alias("source")))
    return existing.select(*FACT_COLUMNS).unionByName(new)


def roll_forward_config(yearly_config: DataFrame, year: int) -> DataFrame:
    """All rows, plus a copy in year+1 of every (site, kind) of ``year`` missing there."""
    cols = ["site", "year", "kind", "amount", "unit", "target_desc", "base_year"]
    rows = yearly_config.select(*cols).dropDuplicates(["site", "year", "kind"])
    nxt = rows.where(F.col("year") == year + 1).select("site", "kind")
    copies = (rows.where(F.col("year") == year).join(nxt, ["site", "kind"], "left_anti")
              .withColumn("year", F.lit(year + 1)))
    return rows.unionByName(copies.select(*cols))


def expire_projects(projects: DataFrame, as_of: dt.date) -> DataFrame:
    """Saving projects whose start month + 13 months is before as_of's month."""
    start = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    expired = F.add_months(start, 13) < lit_date(month_floor(as_of))
    return projects.select("project_id", "plant", expired.alias("expired"))


# Project expiry at the default as-of day stated as SQL over ``saving_projects``.
EXPIRED_PROJECTS_SQL = f"""
SELECT project_id, plant,
       make_date(year, month, 1) + INTERVAL 13 MONTH < DATE '{month_floor(C.DEFAULT_AS_OF).isoformat()}' AS expired
FROM saving_projects
"""

# The configuration rolled forward from the default as-of year, as SQL.
ROLL_FORWARD_CONFIG_SQL = f"""
WITH r AS (SELECT DISTINCT site, year, kind, amount, unit, target_desc, base_year FROM yearly_config)
SELECT site, year, kind, amount, unit, target_desc, base_year FROM r
UNION ALL
SELECT site, {C.DEFAULT_AS_OF.year + 1} AS year, kind, amount, unit, target_desc, base_year FROM r
WHERE year = {C.DEFAULT_AS_OF.year}
  AND NOT EXISTS (SELECT 1 FROM r AS n WHERE n.year = {C.DEFAULT_AS_OF.year + 1} AND n.site = r.site AND n.kind = r.kind)
"""
