"""The monthly job: feeds -> raw -> staged -> marts, with a run log.

Layout under ``out``:

* ``raw/<name>``: cleaned feeds, reconciled and carbon facts by month;
* ``quarantine/<name>``: rejected rows and files;
* ``staged/<name>``: staged facts partitioned by ``period_start``;
* ``app/<mart>``: marts partitioned by ``period_start``;
* ``_runs``: one row per (run, step, status).

Each step replaces whole months, also those left without rows, so a
rerun gives the same tables,
and a stopped run resumes by skipping the steps it logged as done.  A
new run refuses to start while another is unfinished.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions.periods import closed_period, lit_date
from ..session import materialize
from ..sources import indicators as ind_src
from ..sources import meters as meter_src
from ..sources import sinks
from ..sources import workbooks
from ..sources.energy_reports import ingest_energy_reports
from ..sources.tables import Lake
from . import carbon, kpis, marts
from .facts import Facts

STAGED = ["electricity", "water", "renewables", "revenue", "shipments", "production", "waste",
          "headcount", "digital_savings", "total_electricity", "scope2", "scope1", "factory_water", "dorm_water"]
MARTS = {
    "mart_summary": marts.mart_summary, "mart_energy": marts.mart_energy, "mart_carbon": marts.mart_carbon,
    "mart_renewable": marts.mart_renewable, "mart_electricity": marts.mart_electricity,
    "mart_water": marts.mart_water, "mart_unit_electricity": marts.mart_unit_electricity,
    "mart_waste": marts.mart_waste, "mart_decarbonisation": marts.mart_decarbonisation,
}
RUN_SCHEMA = "run_id string, step string, status string, at timestamp"


class RunLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def rows(self) -> DataFrame:
        if sinks.path_exists(self.spark, self.path):
            return self.spark.read.parquet(self.path)
        return self.spark.createDataFrame([], RUN_SCHEMA)

    def write(self, run_id: str, step: str, status: str) -> None:
        row = self.spark.createDataFrame([(run_id, step, status, dt.datetime.now(dt.timezone.utc))], RUN_SCHEMA)
        sinks.append(row.coalesce(1), self.path)

    def unfinished(self) -> list[str]:
        runs = self.rows().where(F.col("step") == "run")
        state = runs.groupBy("run_id").agg(F.max(F.when(F.col("status") != "started", 1)).alias("ended"))
        return [r.run_id for r in state.where(F.col("ended").isNull()).collect()]

    def done_steps(self, run_id: str) -> set[str]:
        rows = self.rows().where((F.col("run_id") == run_id) & (F.col("status") == "done"))
        return {r.step for r in rows.select("step").collect()}


class RunRefused(RuntimeError):
    pass


def _months(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return df.where(F.col("period_start").between(lit_date(start), lit_date(end)))


def monthly_refresh(spark: SparkSession, root: str, out: str, as_of: dt.date = C.DEFAULT_AS_OF,
                    start: dt.date = C.DEFAULT_START_MONTH, resume: str | None = None,
                    years: tuple[int, ...] | None = None, f: Facts | None = None) -> DataFrame:
    """Run the whole monthly job; returns the summary mart rows of the months published.

    ``resume`` continues a stopped run by id.  ``years`` restricts every
    write to the months of those years (used by restatement).  ``f`` holds
    the facts to publish where the caller shares them with other work.
    """
    log = RunLog(spark, f"{out}/_runs")
    open_runs = log.unfinished()
    if resume is None and open_runs:
        raise RunRefused(f"previous run still unfinished: {open_runs}")
    run_id = resume or uuid.uuid4().hex
    done = log.done_steps(run_id) if resume else set()
    if not resume:
        log.write(run_id, "run", "started")
    end = closed_period(as_of)
    f = f or Facts(Lake(spark, root))
    lake = f.lake

    def step(name, action):
        if name in done:
            return
        action()
        log.write(run_id, name, "done")

    def rewrite(rows, path, month="period_start", keep_old=None):
        chosen = F.year(month).isin(list(years)) if years else F.lit(True)
        sinks.replace_periods(rows.where(chosen), path, month, chosen, keep_old)

    raw = {
        "indicators": lambda: f.indicators,
        "monthly_report": lambda: f.report,
        "waste_workbook": lambda: f.waste_book,
        "electricity": lambda: f.electricity,
        "water": lambda: f.water,
        "carbon_scope2": lambda: carbon.scope2_net(f),
    }
    for name, build in raw.items():
        step(f"raw/{name}", lambda b=build, n=name: rewrite(b(), f"{out}/raw/{n}"))
    step("raw/daily_meters", lambda: rewrite(f.meters.withColumn("month", F.trunc("day", "month")),
                                             f"{out}/raw/daily_meters", "month"))
    quarantine = {
        "indicators": lambda: ind_src.indicator_quarantine(lake.indicator_feed),
        "daily_meters": lambda: meter_src.meter_quarantine(lake.daily_meter),
        "report_cells": lambda: workbooks.report_rejects(lake.report_cells),
        "waste_files": lambda: workbooks.waste_rejects(lake.report_cells),
    }
    for name, build in quarantine.items():
        step(f"quarantine/{name}", lambda b=build, n=name:
             b().write.mode("overwrite").parquet(f"{out}/quarantine/{n}"))
    for name in STAGED:
        path = f"{out}/staged/{name}"
        step(f"staged/{name}", lambda n=name, p=path: rewrite(kpis.staged(f, n), p))
        if not years:
            # The marts start from the written facts; a restatement's folder may hold its own years only.
            lake.replace_memo(("staged", name), sinks.stored_rows(spark, path, kpis.staged(f, name).schema))
    for name, build in MARTS.items():
        path = f"{out}/app/{name}"

        def publish(b=build, p=path, n=name):
            keep = (F.col("status") != "actual") if n == "mart_decarbonisation" else None
            rewrite(_months(b(f), start, end), p, keep_old=keep)
        step(f"app/{name}", publish)
    log.write(run_id, "run", "finished")
    result = _months(spark.read.parquet(f"{out}/app/mart_summary"), start, end)
    if years:
        result = result.where(F.year("period_start").isin(list(years)))
    return result.select("bo", "site", "plant", "period_start", "metric", "amount", "ytm_amount")


RECOVERY_METRICS = ("electricity_recovery", "water_recovery", "waste_recovery")


def restate_period(spark: SparkSession, root: str, out: str, year: int,
                   as_of: dt.date = C.DEFAULT_AS_OF, extra: dict | None = None) -> DataFrame:
    """Recompute one past year; also the next year's constant-price metrics.

    Rows outside those periods in the written tables stay unchanged.
    """
    return restate_years(spark, root, out, (year,), as_of, extra)


def restate_years(spark: SparkSession, root: str, out: str, years, as_of: dt.date = C.DEFAULT_AS_OF,
                  extra: dict | None = None, resume: str | None = None) -> DataFrame:
    """Recompute the given past years in one run of the monthly job, then
    each following year's constant-price metrics (they use the year
    before as their base).  ``extra`` names further folders of rows per
    input table (late deliveries).  ``resume`` continues a stopped
    restatement."""
    years = tuple(sorted(set(years)))
    f = Facts(Lake(spark, root, extra))
    summary = monthly_refresh(spark, root, out, as_of=as_of, start=dt.date(years[0], 1, 1), years=years,
                              resume=resume, f=f)
    following = [y + 1 for y in years]
    schemas = {}
    for name in ("mart_electricity", "mart_water", "mart_waste"):
        rows = (MARTS[name](f).where(F.year("period_start").isin(following) &
                                     F.col("metric").isin(*RECOVERY_METRICS)))
        rows = _months(rows, dt.date(following[0], 1, 1), closed_period(as_of))
        schemas[name] = rows.schema
        sinks.replace_periods(rows, f"{out}/app/{name}", "period_start", F.year("period_start").isin(following),
                              keep_old=~F.col("metric").isin(*RECOVERY_METRICS))
    written = None
    for name in ("mart_electricity", "mart_water", "mart_waste"):
        if not sinks.path_exists(spark, f"{out}/app/{name}"):
            continue
        t = (spark.read.schema(schemas[name]).parquet(f"{out}/app/{name}")
             .where(F.year("period_start").isin(following) & F.col("metric").isin(*RECOVERY_METRICS))
             .select("bo", "site", "plant", "period_start", "metric", "amount", "ytm_amount"))
        written = t if written is None else written.unionByName(t)
    return summary if written is None else summary.unionByName(written)


UPLOAD_CHANGES = ("plant string, metric string, period_start date, old_amount double, new_amount double, "
                  "change string")


def apply_newest_uploads(spark: SparkSession, cells: DataFrame, path: str) -> tuple[DataFrame, list[int]]:
    """Replace the plant-years that the newest day's report uploads contain in the facts stored at ``path``.

    Where nothing is stored yet, the older uploads are stored first.
    Returns every figure of those plant-years before and after, and their
    years.
    """
    day = workbooks.newest_upload_day(cells)
    if day is None:
        return spark.createDataFrame([], UPLOAD_CHANGES), []
    newest = cells.where(workbooks.uploaded_on(day))
    if not sinks.path_exists(spark, path):
        sinks.replace_periods(workbooks.ingest_monthly_report(cells.where(~workbooks.uploaded_on(day))), path,
                              "period_start")
    fresh = materialize(workbooks.ingest_monthly_report(newest))
    touched = materialize(workbooks.report_uploads(newest).select("plant", "year").distinct())
    year = F.year("period_start").alias("year")
    old = (sinks.stored_rows(spark, path, fresh.schema).select("*", year).join(touched, ["plant", "year"], "left_semi")
           .select("plant", "metric", "period_start", F.col("amount").alias("old_amount")))
    both = old.join(fresh.withColumnRenamed("amount", "new_amount"), ["plant", "metric", "period_start"], "full")
    change = (F.when(F.col("old_amount").isNull(), "added").when(F.col("new_amount").isNull(), "removed")
              .when(F.col("old_amount") == F.col("new_amount"), "same").otherwise("changed"))
    changes = materialize(both.withColumn("change", change))
    months = touched.select("plant", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"), "year").select(
        "plant", F.make_date("year", "month", F.lit(1)).alias("period_start"))
    sinks.upsert(fresh, path, ["plant", "period_start"], "period_start", months)
    return changes, sorted(r.year for r in touched.select("year").distinct().collect())


def upload_refresh(spark: SparkSession, root: str, out: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Apply the newest day's report uploads to the tables in ``out``; returns what they changed.

    The touched years are staged and published again, with the following
    years' constant-price metrics.  A folder without published marts gets
    all years.
    """
    changes, years = apply_newest_uploads(spark, Lake(spark, root).report_cells, f"{out}/raw/monthly_report")
    if not sinks.path_exists(spark, f"{out}/app/mart_summary"):
        monthly_refresh(spark, root, out, as_of)
    elif years:
        restate_years(spark, root, out, years, as_of)
    return changes


def with_energy_reports(report: DataFrame, energy: DataFrame) -> DataFrame:
    """Monthly-report facts in which the energy reports' figures of the same plant, metric and month take their place."""
    known = energy.where(F.col("metric").isin(*set(C.REPORT_ITEMS.values())))
    keys = ["plant", "metric", "period_start"]
    return report.join(known, keys, "left_anti").unionByName(known.select(*report.columns))


def energy_report_upload(spark: SparkSession, root: str, cells: DataFrame, out: str,
                         as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Take in energy-report workbooks and restage and republish the years of the months they bring.

    Each month brought replaces everything stored for it. Whole years are
    published again, as a month's figures enter the year-to-month totals of
    the months after it. Returns all stored facts.
    """
    path = f"{out}/raw/energy_report"
    rows = materialize(ingest_energy_reports(cells))
    months = sorted(r.period_start for r in rows.select("period_start").distinct().collect())
    if months:
        sinks.replace_periods(rows, path, "period_start", F.col("period_start").isin(months))
    energy = sinks.stored_rows(spark, path, rows.schema).select(*rows.columns)
    if months:
        f = Facts(Lake(spark, root))
        f.report = f.keep(with_energy_reports(f.report, energy))
        years = tuple(sorted({m.year for m in months}))
        monthly_refresh(spark, root, out, as_of, start=dt.date(years[0], 1, 1), years=years, f=f)
    return energy
