"""Restate published years as late monthly figures arrive.

Late or corrected rows of the indicator feed land as Parquet files in a
folder.  A stream over that folder lands each micro-batch under the
output folder (one sub-folder per batch id, overwritten on a replay, so
a retried batch is not counted twice) and then restates every year the
batch touches: carbon, staged facts and marts of that year, and the
next year's constant-price metrics, are recomputed from the base tables
plus all late rows landed so far.  No watermark is used: a figure for
any past month is accepted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions.periods import period_from_year_month_text
from ..plans import refresh
from ..sources.sinks import path_exists
from ..sources.tables import SCHEMAS

FEED = "indicator_feed"


def report_year() -> Column:
    """Year of a feed row's period; a month given as YYYY-MM names its own."""
    return F.year(period_from_year_month_text(F.col("indicatoryear"), F.col("indicatormonth")))


def restate_batch(batch: DataFrame, batch_id: int, root: str, out: str, as_of: dt.date) -> list[int]:
    """Land one micro-batch of late feed rows and restate the years it touches."""
    spark = batch.sparkSession
    landed = f"{out}/late/{FEED}"
    batch.select(*SCHEMAS[FEED].fieldNames()).write.mode("overwrite").parquet(f"{landed}/batch={batch_id}")
    # Distinct report years of one batch: a handful of values.
    years = sorted(r[0] for r in batch.select(report_year().alias("y")).where("y IS NOT NULL").distinct().collect())
    if not years:
        return years
    published = f"{out}/published"
    # A replay of a batch whose restatement stopped half-way resumes it.
    open_runs = refresh.RunLog(spark, f"{published}/_runs").unfinished()
    refresh.restate_years(spark, root, published, years, as_of, extra={FEED: [landed]},
                          resume=open_runs[0] if open_runs else None)
    return years


def stream_late_restate(spark: SparkSession, root: str, incoming: str, out: str, checkpoint: str,
                        as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Process every late-feed file pending in ``incoming`` and stop.

    Returns the summary mart rows of every year restated so far.
    Published tables are under ``<out>/published`` (laid out as by the
    monthly job).
    """
    stream = spark.readStream.schema(SCHEMAS[FEED]).parquet(incoming)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: restate_batch(df, batch_id, root, out, as_of))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    landed = f"{out}/late/{FEED}"
    summary = f"{out}/published/app/mart_summary"
    if not path_exists(spark, landed) or not path_exists(spark, summary):
        return spark.createDataFrame([], "bo string, site string, plant string, period_start date, metric string, "
                                         "amount double, ytm_amount double")
    years = spark.read.schema(SCHEMAS[FEED]).parquet(landed).select(report_year().alias("_y")).distinct()
    rows = spark.read.parquet(summary)
    return (rows.join(years, F.year("period_start") == F.col("_y"), "left_semi")
            .select("bo", "site", "plant", "period_start", "metric", "amount", "ytm_amount"))
