"""Year-to-month totals and the six-level organisation rollup.

The running total is taken per plant *before* the rollup, so a plant
without a row in a month adds nothing to its parents that month.  The
rollup is one ``GROUPING SETS`` aggregate (an Expand followed by a
partial and a final hash aggregate), so each staged fact costs exactly
one shuffle, keyed by the level and month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ALL

LEVEL_KEYS = ("bo", "site", "plant")


def year_to_month(df: DataFrame, keys: Sequence[str], measure: str = "amount",
                  period: str = "period_start", out: str = "ytm_amount") -> DataFrame:
    """Running sum of ``measure`` per ``keys`` within each calendar year."""
    w = (Window.partitionBy(*keys, F.year(period)).orderBy(period)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.sum(measure).over(w))


def attach_hierarchy(df: DataFrame, mapping: DataFrame, plant_col: str = "plant") -> DataFrame:
    """Inner-join plants to the organisation (boundary plants only).

    A plant with several codes counts once; a plant outside the reporting
    boundary or missing from the mapping drops out.
    """
    dims = (mapping.where(F.col("boundary"))
            .select(F.col("plant_name").alias("_plant"), "site", "bo").distinct())
    joined = df.join(dims, F.col(plant_col) == F.col("_plant"), "inner").drop("_plant")
    return joined


def six_levels(df: DataFrame, extra_keys: Sequence[str] = (),
               measures: Sequence[str] = ("amount", "ytm_amount"),
               period: str = "period_start") -> DataFrame:
    """Sum measures into (bo, site, plant), (bo, site), (bo) and the same
    three with bo = 'ALL'; absent levels are labelled 'ALL'."""
    bo, site, plant = (F.col(c) for c in LEVEL_KEYS)
    extra = [F.col(c) for c in extra_keys]
    p = F.col(period)
    sets = [
        [p, bo, site, plant, *extra],
        [p, bo, site, *extra],
        [p, bo, *extra],
        [p, site, plant, *extra],
        [p, site, *extra],
        [p, *extra],
    ]
    aggs = [F.sum(m).alias(m) for m in measures]
    aggs += [F.grouping(c).alias(f"_g_{c}") for c in LEVEL_KEYS]
    rolled = df.groupingSets(sets, p, bo, site, plant, *extra).agg(*aggs)
    labelled = [
        F.when(F.col(f"_g_{c}") == 1, F.lit(ALL)).otherwise(F.col(c)).alias(c) for c in LEVEL_KEYS
    ]
    return rolled.select(*labelled, period, *extra_keys, *measures)


def stage(plant_rows: DataFrame, mapping: DataFrame, extra_keys: Sequence[str] = (),
          unit: str | None = None) -> DataFrame:
    """Plant-month amounts -> staged fact at six levels with ytm totals.

    ``plant_rows`` has ``plant, period_start, amount`` and the extra keys;
    duplicate plant-months are summed to the grain first.
    """
    grain = (plant_rows.groupBy("plant", "period_start", *extra_keys)
             .agg(F.sum("amount").alias("amount")))
    placed = attach_hierarchy(grain, mapping)
    running = year_to_month(placed, ["bo", "site", "plant", *extra_keys])
    out = six_levels(running, extra_keys)
    cols = ["bo", "site", "plant", "period_start", "amount", "ytm_amount", *extra_keys]
    out = out.select(*cols)
    if unit is not None:
        out = out.withColumn("unit", F.lit(unit))
    return out


def plant_level(staged: DataFrame) -> DataFrame:
    """Plant rows of a staged fact, one per plant and month."""
    return (staged.where((F.col("bo") != ALL) & (F.col("plant") != ALL))
            .groupBy("plant", "period_start").agg(F.max("amount").alias("amount")))
