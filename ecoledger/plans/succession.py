"""Histories of plants that were renamed or merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .forecast import FEATURE_COLUMNS, training_window

SUCCESSION = "old string, new string, month date"


def last_names(successions: DataFrame) -> DataFrame:
    """(old, last): the name that each old name has in the end.

    A name's successions are followed in time, each later than the one
    before; of several that could follow, the earliest counts (then the
    first in the alphabet). Each round follows twice as many at once, so
    the rounds grow with the logarithm of the longest chain.
    """
    steps = materialize(successions.where("old IS NOT NULL AND new IS NOT NULL AND month IS NOT NULL").distinct()
                        .select("old", "month", "new", F.col("new").alias("last"), F.col("month").alias("at")))
    while True:
        further = steps.select(F.col("old").alias("_old"), F.struct("month", "new", "last", "at").alias("_next"))
        longer = ((F.col("last") == F.col("_old")) & (F.col("at") < F.col("_next.month")))
        found = materialize(steps.join(further, longer, "left").groupBy(*steps.columns).agg(F.min("_next").alias("_next")))
        if found.where("_next IS NOT NULL").isEmpty():
            first = F.min(F.struct("month", "new", "last"))
            return steps.groupBy("old").agg(first.alias("first")).select("old", F.col("first.last").alias("last"))
        steps = found.select("old", "month", "new", F.coalesce("_next.last", "last").alias("last"),
                             F.coalesce("_next.at", "at").alias("at"))


def with_predecessors(features: DataFrame, successions: DataFrame) -> DataFrame:
    """The feature table by the plants' last names, with ``sources``: the old names whose rows went into a month.

    Rows without load are left out. Rows that come to share plant and month
    are added up (temperature: the mean); nulls are ignored.
    """
    rows = features.where("factory != 0").join(last_names(successions).withColumnRenamed("old", "plant"), "plant", "left")
    renamed = F.when(F.col("last") != F.col("plant"), F.col("plant"))
    figures = [(F.avg if c == "average_temperature" else F.sum)(c).alias(c) for c in FEATURE_COLUMNS]
    return (rows.groupBy(F.coalesce("last", "plant").alias("_plant"), "period_start")
            .agg(*figures, F.sort_array(F.collect_set(renamed)).alias("sources")).withColumnRenamed("_plant", "plant"))


def successor_training_history(features: DataFrame, successions: DataFrame) -> DataFrame:
    """What each plant's baselines may learn from, its predecessors' past included, up to the last complete month."""
    merged = with_predecessors(features, successions)
    usable = training_window(merged).select("plant", "period_start")
    return merged.join(usable, ["plant", "period_start"], "left_semi").select(
        "plant", "period_start", "factory", "average_temperature", "member_counts", "revenue", "production_qty", "sources")
