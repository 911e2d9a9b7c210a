"""Shared, memoised intermediate results of one run over a table folder.

Jobs ask this object for cleaned feeds and reconciled facts; each is
built once per run, so a job that publishes several marts plans every
shared input a single time.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..operators.precedence import by_precedence
from ..sources import indicators, meters, workbooks
from ..session import stored
from ..sources.tables import Lake


class Facts:
    def __init__(self, lake: Lake, cycle_start: dict | None = None):
        self.lake = lake
        self.cycle_start = cycle_start or {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Store a layer (cleaned feed, reconciled or staged fact) once per run.

        Later plans then start from the stored layer instead of re-deriving
        it from the raw feeds, which keeps every mart plan shallow. The next
        run stores its own, so it always shows the feeds as they are then.
        """
        return stored(df, "layer")

    @property
    def spark(self):
        return self.lake.spark

    # -- cleaned feeds -------------------------------------------------
    @cached_property
    def mapping(self) -> DataFrame:
        return self.lake.plant_mapping

    @cached_property
    def indicators(self) -> DataFrame:
        return self.keep(indicators.ingest_indicator_feed(self.lake.indicator_feed))

    @cached_property
    def meters(self) -> DataFrame:
        return self.keep(meters.ingest_daily_meters(self.lake.daily_meter))

    @cached_property
    def report(self) -> DataFrame:
        return self.keep(workbooks.ingest_monthly_report(self.lake.report_cells))

    @cached_property
    def waste_book(self) -> DataFrame:
        return self.keep(workbooks.ingest_waste_workbook(self.lake.report_cells))

    @cached_property
    def billing(self) -> DataFrame:
        """Billing months with the configured cycle start days."""
        return meters.billing_cycle_sum(self.meters, self.cycle_start)

    @cached_property
    def calendar_billing(self) -> DataFrame:
        """Billing months with every cycle starting on the 1st."""
        return self.keep(meters.billing_cycle_sum(self.meters, {}))

    # -- helpers ---------------------------------------------------------
    def indicator(self, ids) -> DataFrame:
        """plant, period_start, amount of the given indicator ids, summed."""
        return (indicators.indicator_amounts(self.indicators, ids)
                .groupBy("plant", "period_start").agg(F.sum("amount").alias("amount")))

    def report_metric(self, metric: str) -> DataFrame:
        return self.report.where(F.col("metric") == metric).select("plant", "period_start", "amount")

    def meter_months(self, kind: str) -> DataFrame:
        """Calendar-month sums of one meter kind for plant (not site) meters."""
        return (self.calendar_billing
                .where((F.col("consumetype") == kind) & F.col("plant").isNotNull())
                .groupBy("plant", "period_start").agg(F.sum("amount").alias("amount")))

    def candidates(self, report_metric: str, indicator_id: int, meter_kind: str) -> DataFrame:
        """Competing figures of one metric: plant, period_start, amount, source."""
        def tag(df, source):
            return df.select("plant", "period_start", "amount", F.lit(source).alias("source"))
        return (tag(self.report_metric(report_metric), "report")
                .unionByName(tag(self.indicator(indicator_id), "indicator"))
                .unionByName(tag(self.meter_months(meter_kind), "meter")))

    # -- reconciled facts ----------------------------------------------
    @cached_property
    def electricity_candidates(self) -> DataFrame:
        return self.candidates("electricity", C.IND_ELECTRICITY, C.METER_ELECTRICITY)

    @cached_property
    def water_candidates(self) -> DataFrame:
        return self.candidates("water", C.IND_WATER, C.METER_WATER)

    @cached_property
    def electricity(self) -> DataFrame:
        """Reconciled electricity: plant, period_start, amount, source."""
        return self.keep(by_precedence(self.electricity_candidates).select("plant", "period_start", "amount", "source"))

    @cached_property
    def water(self) -> DataFrame:
        return self.keep(by_precedence(self.water_candidates).select("plant", "period_start", "amount", "source"))

    @cached_property
    def plant_names(self) -> DataFrame:
        """Each plant name once, with the site of its first code."""
        return (self.mapping.groupBy("plant_name")
                .agg(F.min_by(F.struct("site", "bo", "city", "site_category"), F.col("plant_code")).alias("m"))
                .select(F.col("plant_name").alias("plant"), "m.site", "m.bo", "m.city", "m.site_category"))

    @cached_property
    def shared_sites(self) -> DataFrame:
        """Sites holding more than one plant name."""
        return (self.mapping.groupBy("site").agg(F.countDistinct("plant_name").alias("plants"))
                .where(F.col("plants") > 1).select("site"))


def candidates_sql(report_metric: str, indicator_id: int, meter_kind: str) -> str:
    """Competing figures of one metric, as SQL over the raw tables."""
    return f"""
SELECT plant, period_start, amount, 'report' AS source, 3 AS rank
FROM ({workbooks.MONTHLY_REPORT_SQL}) WHERE metric = '{report_metric}'
UNION ALL
SELECT plant, period_start, sum(amount) AS amount, 'indicator' AS source, 2 AS rank
FROM ({indicators.INDICATOR_FACTS_SQL}) WHERE indicatorid = {indicator_id} GROUP BY plant, period_start
UNION ALL
SELECT plant, period_start, sum(amount) AS amount, 'meter' AS source, 1 AS rank
FROM ({meters.BILLING_CYCLE_SQL}) WHERE consumetype = '{meter_kind}' AND plant IS NOT NULL GROUP BY plant, period_start
"""


def reconciled_sql(candidates: str) -> str:
    """One metric reconciled by source precedence (report over indicator feed over meters)."""
    return f"""
SELECT plant, period_start, amount, source FROM (
  SELECT *, row_number() OVER (PARTITION BY plant, period_start ORDER BY rank DESC) AS pick FROM ({candidates})
) WHERE pick = 1
"""


ELECTRICITY_CANDIDATES_SQL = candidates_sql("electricity", C.IND_ELECTRICITY, C.METER_ELECTRICITY)
WATER_CANDIDATES_SQL = candidates_sql("water", C.IND_WATER, C.METER_WATER)
ELECTRICITY_SQL = reconciled_sql(ELECTRICITY_CANDIDATES_SQL)
WATER_SQL = reconciled_sql(WATER_CANDIDATES_SQL)
