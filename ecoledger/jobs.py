"""One function per published job, each taking (spark, root).

``root`` is a folder holding the input tables as ``<name>.parquet``.
Each function reads what it needs, runs the job with its documented
default parameters and returns the result as a lazy DataFrame; keyword
arguments override the parameters.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import config as C
from .functions.periods import closed_period
from .session import materialize, scratch_path, stored
from .streaming import telemetry as telemetry_stream
from .plans import (advice, allocation, bills, carbon, deliveries, equipment, fleet, forecast, headcount, kpis, marts, quality,
                    places, reconcile, refresh, retraining, staging, succession)
from .plans.facts import Facts
from .sources import indicators, meters, payloads, search_index, sinks, unit_sheets, workbooks, xlsx
from .sources.tables import Lake


def facts(spark: SparkSession, root: str, cycle_start: dict | None = None) -> Facts:
    return Facts(Lake(spark, root), cycle_start)


def _stored(spark: SparkSession, rows: DataFrame, table: str | None, name: str, keys: list[str], partition: str,
            replaced: DataFrame | None = None) -> DataFrame:
    """Upsert ``rows`` into the Parquet table ``table`` and return the whole table.

    Without ``table`` a fresh one is made under the shared folder.
    """
    path = table or scratch_path(spark, name)
    sinks.upsert(rows, path, keys, partition, replaced)
    return sinks.stored_rows(spark, path, rows.schema)


def _published(spark: SparkSession, rows: DataFrame, table: str | None, name: str, partition: str,
               keep_old=None) -> DataFrame:
    """Make ``rows`` the content of the Parquet table ``table``, partitioned, and return the table.

    ``keep_old`` selects rows of the old table that stay.
    """
    path = table or scratch_path(spark, name)
    sinks.replace_periods(rows, path, partition, keep_old=keep_old)
    return sinks.stored_rows(spark, path, rows.schema).select(*rows.columns)


# -- feeds ---------------------------------------------------------------
def parse_period(spark: SparkSession, root: str) -> DataFrame:
    """Feed year/month text -> first-of-month date, per distinct pair."""
    return indicators.parse_period(Lake(spark, root).indicator_feed)


def lenient_number(spark: SparkSession, root: str) -> DataFrame:
    """How each distinct indicator value text reads as a number."""
    return indicators.lenient_values(Lake(spark, root).indicator_feed)


def ingest_indicator_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean indicator facts, latest report per plant, indicator and month.

    ``out`` gets the tables ``facts``, by indicator, and ``quarantine``, the rejected rows with a reason.
    """
    feed, out = Lake(spark, root).indicator_feed, out or scratch_path(spark, "indicators")
    indicators.indicator_quarantine(feed).write.mode("overwrite").parquet(f"{out}/quarantine")
    return _published(spark, indicators.ingest_indicator_feed(feed), f"{out}/facts", "indicators", "indicatorid")


def ingest_daily_meters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean daily meters, newest extraction per meter-day.

    ``out`` gets the tables ``facts``, by month, and ``quarantine``, the rejected rows with a reason.
    """
    feed, out = Lake(spark, root).daily_meter, out or scratch_path(spark, "meters")
    meters.meter_quarantine(feed).write.mode("overwrite").parquet(f"{out}/quarantine")
    rows = meters.ingest_daily_meters(feed).withColumn("month", F.trunc("day", "month"))
    return _published(spark, rows, f"{out}/facts", "meters", "month").drop("month")


def billing_cycle_sum(spark: SparkSession, root: str, cycle_start: dict | None = None) -> DataFrame:
    """Daily meters summed into billing months (cycle start per site, default the 1st)."""
    return facts(spark, root, cycle_start).billing


def ingest_monthly_report(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Monthly-report workbooks -> plant-month facts, latest upload per plant-year.

    Every plant-year uploaded is replaced in ``table``; other rows stay.
    """
    cells = Lake(spark, root).report_cells
    rows = workbooks.ingest_monthly_report(cells).withColumn("year", F.year("period_start"))
    return _stored(spark, rows, table, "monthly-report", ["plant", "year"], "year",
                   workbooks.report_uploads(cells)).drop("year")


def ingest_waste_workbook(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Waste workbooks -> plant-month waste facts; bad-header files rejected.

    Every plant-month uploaded is replaced in ``table``; other rows stay.
    """
    rows = workbooks.ingest_waste_workbook(Lake(spark, root).report_cells)
    rows = rows.withColumn("year", F.year("period_start"))
    return _stored(spark, rows, table, "waste-workbook", ["plant", "period_start"], "year").drop("year")


def load_workbook_folder(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load the monthly-report workbook files under ``folder`` into ``table``, in order of upload.

    A file replaces each plant's whole reported span of a metric; months
    outside it stay. Every figure keeps the path of the file it came from.
    """
    cells, _ = xlsx.workbook_cells(spark, folder, "*monthly_report*.xlsx")
    figures = stored(workbooks.figures_by_file(stored(cells, "workbook-cells")), "workbook-figures")
    spans = workbooks.reported_spans(figures)
    year = F.year("period_start").alias("year")
    months = spans.select("plant", "metric", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("period_start"))
    rows = workbooks.latest_by_span(figures, spans).select("*", year)
    return _stored(spark, rows, table, "workbook-history", ["plant", "metric", "period_start"], "year",
                   months.select("*", year)).select("plant", "metric", "period_start", "amount", "path")


def load_unit_sheets(spark: SparkSession, cells: DataFrame, table: str | None = None) -> DataFrame:
    """Load the short revenue and shipment workbooks of business units into ``table``.

    ``cells`` are those of new uploads.  They replace the months they bring; other rows stay.
    """
    rows = unit_sheets.ingest_unit_sheets(cells).withColumn("year", F.year("period_start"))
    return _stored(spark, rows, table, "unit-sheets", unit_sheets.KEYS, "year").drop("year")


# -- headcount -----------------------------------------------------------
def headcount_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Active direct and indirect staff per site, plant and day of the newest snapshot."""
    return headcount.headcount_snapshot(Lake(spark, root).employees)


def monthly_mean_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily headcount per plant-month over observed snapshot days."""
    return headcount.monthly_mean_headcount(Lake(spark, root).employees)


def approx_daily_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active staff per site and snapshot day."""
    return headcount.approx_daily_headcount(Lake(spark, root).employees)


def assign_reporting_plant(spark: SparkSession, root: str, rules=()) -> DataFrame:
    """The plant each active employee is reported under, by ordered rules and then by name, code and site."""
    lake = Lake(spark, root)
    return headcount.assign_reporting_plant(lake.employees, lake.plant_mapping, rules)


# -- reconciliation and staging -----------------------------------------
def reconcile_electricity(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """One electricity figure per plant-month, report over indicator over meters, written to ``table``."""
    return _published(spark, facts(spark, root).electricity, table, "electricity", "period_start")


def stage_electricity(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Reconciled electricity at six levels with year-to-month totals, written to ``table``."""
    return _published(spark, staging.stage_electricity(facts(spark, root)), table, "staged-electricity", "period_start")


def stage_water(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_water(facts(spark, root))


def stage_renewables(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_renewables(facts(spark, root))


def stage_revenue(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_revenue(facts(spark, root))


def stage_shipments(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_shipments(facts(spark, root))


def stage_production(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_production(facts(spark, root))


def stage_waste(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_waste(facts(spark, root))


def stage_headcount(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_headcount(facts(spark, root))


def stage_digital_savings(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_digital_savings(facts(spark, root))


# -- carbon --------------------------------------------------------------
def expand_emission_factors(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return carbon.expand_emission_factors(lake.yearly_config, lake.plant_mapping)


def scope2_net(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Net scope 2 tonnes per plant-month, written to ``table``."""
    return _published(spark, carbon.scope2_net(facts(spark, root)), table, "scope2", "period_start")


def scope2_gross(spark: SparkSession, root: str) -> DataFrame:
    return carbon.scope2_gross(facts(spark, root))


def scope1_allocate(spark: SparkSession, root: str) -> DataFrame:
    return carbon.scope1_allocate(facts(spark, root))


# -- indicators and marts -------------------------------------------------
def total_electricity(spark: SparkSession, root: str) -> DataFrame:
    """Grid electricity plus solar not already inside meter readings, six levels."""
    return kpis.total_electricity(facts(spark, root))


def renewable_gap(spark: SparkSession, root: str) -> DataFrame:
    """Renewable kWh still needed to reach the yearly renewable target."""
    return kpis.renewable_gap(facts(spark, root))


def carbon_offset_need(spark: SparkSession, root: str) -> DataFrame:
    """kWh that would have to turn renewable to meet the carbon reduction target."""
    return kpis.carbon_offset_need(facts(spark, root))


def constant_price_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Electricity (MWh) per revenue at last year's selling price."""
    return kpis.constant_price_intensity(facts(spark, root))


def mart_summary(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The summary mart, written to ``table``."""
    return _published(spark, marts.mart_summary(facts(spark, root)), table, "mart-summary", "period_start")


def mart_energy(spark: SparkSession, root: str) -> DataFrame:
    return marts.mart_energy(facts(spark, root))


def mart_carbon(spark: SparkSession, root: str) -> DataFrame:
    return marts.mart_carbon(facts(spark, root))


def mart_renewable(spark: SparkSession, root: str) -> DataFrame:
    return marts.mart_renewable(facts(spark, root))


def mart_electricity(spark: SparkSession, root: str) -> DataFrame:
    return marts.mart_electricity(facts(spark, root))


def mart_water(spark: SparkSession, root: str) -> DataFrame:
    return marts.mart_water(facts(spark, root))


def mart_unit_electricity(spark: SparkSession, root: str) -> DataFrame:
    return marts.mart_unit_electricity(facts(spark, root))


def mart_waste(spark: SparkSession, root: str) -> DataFrame:
    return marts.mart_waste(facts(spark, root))


def mart_decarbonisation(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The actual decarbonisation indicators; rows of another status in ``table`` stay."""
    rows = marts.mart_decarbonisation(facts(spark, root))
    return _published(spark, rows, table, "mart-decarbonisation", "period_start", F.col("status") != "actual").where("status = 'actual'")


# -- equipment -------------------------------------------------------------
def _equipment(spark: SparkSession, root: str):
    lake = Lake(spark, root)
    clean = lake.memo("clean_telemetry", lambda: equipment.clean_telemetry_rows(lake.telemetry))
    stats = lake.memo("hour_stats", lambda: equipment.machine_hour_stats(clean, lake.machines))
    eff = lake.memo("efficiency", lambda: equipment.machine_efficiency(stats, lake.machines))
    hours = lake.memo("clean_hours", lambda: equipment.clean_machine_hours(eff))
    return lake, clean, stats, eff, hours


def clean_telemetry_rows(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry with one reading per device, channel and event time."""
    return _equipment(spark, root)[1]


def hourly_machine_state(spark: SparkSession, root: str) -> DataFrame:
    """Mean pressure and temperature and runtime gained per machine and local hour."""
    return equipment.hourly_machine_state(_equipment(spark, root)[2])


def hourly_meter_delta(spark: SparkSession, root: str) -> DataFrame:
    """Energy and air delivered per machine and local hour (max - min of counters)."""
    return equipment.hourly_meter_delta(_equipment(spark, root)[2])


def machine_efficiency(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Machine-hour efficiency; hours computed again are replaced in ``table``."""
    rows = _equipment(spark, root)[3].withColumn("month", F.to_date(F.date_trunc("month", "hour_start")))
    return _stored(spark, rows, table, "machine-hours", ["machine_uid", "hour_start"], "month").drop("month")


def clean_machine_hours(spark: SparkSession, root: str, strict_buildings=()) -> DataFrame:
    """Plausible machine-hours (no building is strict by default)."""
    eff = _equipment(spark, root)[3]
    return equipment.clean_machine_hours(eff, strict_buildings)


def machine_utilisation(spark: SparkSession, root: str) -> DataFrame:
    lake, _, _, _, hours = _equipment(spark, root)
    return equipment.machine_utilisation(hours, lake.machines)


def backup_machine(spark: SparkSession, root: str) -> DataFrame:
    lake, _, _, _, hours = _equipment(spark, root)
    return equipment.backup_machine(hours, lake.machines)


def service_windows(spark: SparkSession, root: str) -> DataFrame:
    lake, _, _, _, hours = _equipment(spark, root)
    return equipment.service_windows(hours, lake.machines, lake.services)


def peak_load_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours with both the highest energy use and the highest pressure of a machine's day."""
    return equipment.peak_load_hours(_equipment(spark, root)[3])


def nearest_service_readings(spark: SparkSession, root: str) -> DataFrame:
    """Up to 60 efficiency readings on each side of a service, nearest first."""
    lake, _, _, _, hours = _equipment(spark, root)
    return equipment.nearest_service_readings(hours, lake.machines, lake.services)


def service_uplift(spark: SparkSession, root: str, price: float = C.ENERGY_PRICE) -> DataFrame:
    lake, _, _, _, hours = _equipment(spark, root)
    return equipment.service_uplift(hours, lake.machines, lake.services, price)


def _curve(spark: SparkSession, root: str):
    lake, _, _, _, hours = _equipment(spark, root)
    uplift = lake.memo("uplift", lambda: equipment.service_uplift(hours, lake.machines, lake.services))
    curve = lake.memo("curve", lambda: equipment.service_curve_static(uplift, lake.services))
    util = lake.memo("utilisation", lambda: equipment.machine_utilisation(hours, lake.machines))
    return lake, uplift, curve, util


def service_curve_static(spark: SparkSession, root: str) -> DataFrame:
    return _curve(spark, root)[2]


def break_even(spark: SparkSession, root: str) -> DataFrame:
    """Crossing of each service's repaired-ROI curve with the diagonal."""
    lake, uplift, _, _ = _curve(spark, root)
    return equipment.break_even(equipment.repaired_roi_curve(uplift, lake.services))


def next_service_date(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    lake, _, curve, util = _curve(spark, root)
    return equipment.next_service_date(lake.services, curve, util, as_of)


def annual_service_benefit(spark: SparkSession, root: str) -> DataFrame:
    lake, _, curve, util = _curve(spark, root)
    return equipment.annual_service_benefit(lake.services, curve, util)


def poll_sensor_index(spark: SparkSession, answers: DataFrame, out: str | None = None) -> DataFrame:
    """Machine-hours of overlapping polls (until, payload) of a sensor search index, each stored once in ``out``."""
    return search_index.take_answers(answers, out or scratch_path(spark, "sensor-index"))


def approx_eer_quantiles(spark: SparkSession, root: str) -> DataFrame:
    lake, _, _, _, hours = _equipment(spark, root)
    return equipment.approx_eer_quantiles(hours, lake.machines)


def history_retention(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF,
                      table: str | None = None) -> DataFrame:
    """Snapshots of the machine-hours kept in ``table``, rotated and purged as of a day.

    The retained rows replace the old table.  The first run stores one snapshot.
    """
    path = table or scratch_path(spark, "machine-hour-snapshots")
    old = spark.read.schema(equipment.SNAPSHOT_SCHEMA).parquet(path) if sinks.path_exists(spark, path) else None
    rows = equipment.history_retention(_equipment(spark, root)[3], old, as_of)
    sinks.replace_periods(rows, path, "snapshot")
    return sinks.stored_rows(spark, path, rows.schema).select(*rows.columns)


def _advice(spark: SparkSession, root: str):
    lake, _, _, _, hours = _equipment(spark, root)
    model = lake.memo("eer_model", lambda: advice.eer_model(hours))
    return lake, hours, model


def machine_model_score(spark: SparkSession, root: str) -> DataFrame:
    """Per-machine efficiency model with its R-squared and MAPE."""
    _, hours, model = _advice(spark, root)
    return advice.machine_model_score(hours, model)


def replacement_advice(spark: SparkSession, root: str) -> DataFrame:
    """Replace, service or keep per installed machine and catalogue candidate."""
    lake, hours, model = _advice(spark, root)
    return advice.replacement_advice(hours, lake.machines, model, lake.catalogue_prices)


def efficiency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Capped hourly predicted eer and payback with machine and peer medians."""
    lake, hours, model = _advice(spark, root)
    adv = advice.replacement_advice(hours, lake.machines, model, lake.catalogue_prices)
    return advice.efficiency_summary(hours, model, adv, equipment.backup_machine(hours, lake.machines))


def service_curve_dynamic(spark: SparkSession, root: str) -> DataFrame:
    """Service-timing curve from observed loss against predicted efficiency."""
    lake, hours, model = _advice(spark, root)
    return advice.service_curve_dynamic(hours, lake.machines, lake.services, model)


def daily_efficiency_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily actual and predicted eer from 30 days before each service."""
    lake, hours, model = _advice(spark, root)
    return advice.daily_efficiency_trend(hours, lake.services, model)


def equipment_refresh(spark: SparkSession, root: str, out: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Whole air-compressor job into ``out``, with one overview row per installed machine."""
    return fleet.equipment_refresh(Lake(spark, root), out or scratch_path(spark, "equipment-refresh"), as_of)


# -- adjustments and configuration -------------------------------------------
def roll_forward_config(spark: SparkSession, root: str, year: int = C.DEFAULT_AS_OF.year,
                        table: str | None = None) -> DataFrame:
    """Yearly configuration with ``year``'s settings copied into the next year where missing, written to ``table``."""
    rows = reconcile.roll_forward_config(Lake(spark, root).yearly_config, year)
    return _stored(spark, rows, table, "yearly-config", ["site", "year", "kind"], "year").select(*rows.columns)


def expire_projects(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Flag saving projects older than 13 months."""
    return reconcile.expire_projects(Lake(spark, root).saving_projects, as_of)


def project_places(spark: SparkSession, root: str) -> DataFrame:
    """Plants and sites that saving projects name in their titles."""
    lake = Lake(spark, root)
    return places.project_places(lake.saving_projects, lake.plant_mapping)


def apply_bills(spark: SparkSession, root: str, exclude=()) -> DataFrame:
    """Meter-based monthly electricity corrected by billed values.

    A positive billed figure (indicator feed) overrides the meter sum of
    its plant-month; billed plant-months without a meter figure are added.
    """
    f = facts(spark, root)
    metered = f.meter_months(C.METER_ELECTRICITY).withColumn("source", F.lit("meter"))
    billed = f.indicator(C.IND_ELECTRICITY)
    return reconcile.insert_missing(reconcile.override_if_positive(metered, billed), billed, exclude)


def merge_meter_feed(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled electricity after loading the meter feed's months over it:
    manual-report figures are protected, other rows of those months are
    replaced by the meter sums."""
    f = facts(spark, root)
    feed = f.meter_months(C.METER_ELECTRICITY).withColumn("source", F.lit("meter"))
    return reconcile.protected_merge(f.electricity, feed)


def merge_entities(spark: SparkSession, root: str, aliases: dict | None = None,
                   effective: dt.date = C.DEFAULT_START_MONTH) -> DataFrame:
    """Reconciled electricity with plants renamed or merged from a month on."""
    return reconcile.merge_entities(facts(spark, root).electricity, aliases or {}, effective)


def zero_fill_gaps(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Reconciled electricity plus zero rows for recently silent plants."""
    return reconcile.zero_fill_gaps(facts(spark, root).electricity, as_of)


def month_to_date(spark: SparkSession, root: str) -> DataFrame:
    return staging.month_to_date(facts(spark, root))


def annual_crosstab(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    return marts.annual_crosstab(facts(spark, root), year)


def html_price_extract(spark: SparkSession, root: str, marker: str = "<!-- ad ") -> DataFrame:
    """Number following a marker in each stored web page."""
    return payloads.html_price_extract(Lake(spark, root).pages, marker)


def allocation_ratios(spark: SparkSession, root: str, driver: str = "headcount") -> DataFrame:
    return allocation.allocation_ratios(facts(spark, root), driver)


def allocate_site_total(spark: SparkSession, root: str,
                        ref_month: dt.date = closed_period(C.DEFAULT_AS_OF)) -> DataFrame:
    return allocation.allocate_site_total(facts(spark, root), ref_month)


def split_site_bills(spark: SparkSession, root: str, billed: DataFrame, evidence: DataFrame,
                     out: str | None = None) -> DataFrame:
    """Bills of whole sites (evidence, period_start, amount) split among plants by what the billed area is used for.

    ``evidence`` lists site, item and area by evidence name. The detail and the plants' totals are written into ``out``.
    """
    return bills.split_site_bills(facts(spark, root), billed, evidence, out or scratch_path(spark, "site-bills"))


# -- baselines -----------------------------------------------------------------
def ingest_weather(spark: SparkSession, root: str) -> DataFrame:
    return forecast.plant_temperature(facts(spark, root))


def load_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return forecast.load_breakdown(facts(spark, root).meters)


def _features(spark: SparkSession, root: str, f: Facts | None = None):
    """Model inputs of the baselines; those that ``f`` already holds are not built again."""
    f = f or facts(spark, root)
    lake = f.lake
    ft = lake.memo("feature_table", lambda: materialize(forecast.feature_table(f)))
    bp = lake.memo("breakpoint", lambda: forecast.temperature_breakpoint(ft))
    lif = lake.memo("lif", lambda: materialize(forecast.lag_interaction_features(ft, bp)))
    split = lake.memo("split", lambda: forecast.chronological_split(lif))
    return f, ft, bp, lif, split


def feature_table(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Plant-month inputs of the baselines; months computed again are replaced in ``table``."""
    rows = forecast.feature_table(facts(spark, root)).withColumn("year", F.year("period_start"))
    return _stored(spark, rows, table, "feature-table", ["period_start"], "year").drop("year")


def training_window(spark: SparkSession, root: str) -> DataFrame:
    """Plant-months with a usable load, up to each plant's last complete month."""
    return forecast.training_window(forecast.feature_table(facts(spark, root)))


def successor_training_history(spark: SparkSession, root: str, successions: DataFrame) -> DataFrame:
    """Training months of every plant with the past of its predecessors; ``successions`` holds old, new and month."""
    return succession.successor_training_history(forecast.feature_table(facts(spark, root)), successions)


def temperature_breakpoint(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root)[2]


def lag_interaction_features(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root)[3]


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root)[4]


def fit_stepwise_ols(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Stepwise linear model of each series; series fitted again are replaced in the model table ``table``."""
    _, _, _, lif, split = _features(spark, root)
    rows = forecast.fit_stepwise_ols(lif, split)
    return _stored(spark, rows, table, "stepwise-models", ["plant", "target"], "target").select(*rows.columns)


def fit_lasso(spark: SparkSession, root: str) -> DataFrame:
    _, _, _, lif, split = _features(spark, root)
    return forecast.fit_lasso(lif, split)


def _metrics(spark: SparkSession, root: str):
    """Facts, predictions and errors of the linear models; the models are stored, as each later step would fit them again."""
    f, _, _, lif, split = _features(spark, root)
    models = {"stepwise": f.lake.memo("m_step", lambda: stored(forecast.fit_stepwise_ols(lif, split), "stepwise-terms")),
              "lasso": f.lake.memo("m_lasso", lambda: stored(forecast.fit_lasso(lif, split), "lasso-terms"))}
    preds = f.lake.memo("preds", lambda: stored(forecast.predictions(lif, split, models), "predictions"))
    metrics = f.lake.memo("metrics", lambda: stored(forecast.forecast_metrics(preds), "forecast-errors"))
    return f, preds, metrics


def forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root)[2]


def select_best_model(spark: SparkSession, root: str) -> DataFrame:
    return forecast.select_best_model(_metrics(spark, root)[2])


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return forecast.profile_columns(_features(spark, root)[1])


def schema_anomalies(spark: SparkSession, root: str, split_month: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Profile of months from ``split_month`` checked against the profile before it."""
    ft = _features(spark, root)[1]
    before = forecast.profile_columns(ft.where(F.col("period_start") < split_month))
    after = forecast.profile_columns(ft.where(F.col("period_start") >= split_month))
    return forecast.schema_anomalies(before, after)


def feature_drift(spark: SparkSession, root: str, split_month: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    return forecast.feature_drift(_features(spark, root)[1], split_month)


# -- quality boards ------------------------------------------------------------
def meter_completeness(spark: SparkSession, root: str, month: dt.date = closed_period(C.DEFAULT_AS_OF),
                       exempt=()) -> DataFrame:
    return quality.meter_completeness(facts(spark, root), [month], exempt)


def feed_presence(spark: SparkSession, root: str, month: dt.date = closed_period(C.DEFAULT_AS_OF),
                  exempt=()) -> DataFrame:
    return quality.feed_presence(facts(spark, root), [month], exempt)


def bill_status(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    return quality.bill_status(facts(spark, root), quality.last_closed_months(as_of))


def source_lineage(spark: SparkSession, root: str) -> DataFrame:
    return quality.source_lineage(facts(spark, root))


def infer_source(spark: SparkSession, root: str) -> DataFrame:
    return quality.infer_source(facts(spark, root))


def quality_board(spark: SparkSession, root: str, out: str | None = None, exempt_meters=(),
                  exempt_feeds=()) -> DataFrame:
    """Open items of every month with meter data; the full boards and the lineage are written into ``out``."""
    return quality.quality_board(facts(spark, root), out or scratch_path(spark, "quality-board"), exempt_meters,
                                 exempt_feeds)


def check_deliveries(spark: SparkSession, root: str, out: str | None = None,
                     feeds=("daily_meter", "finance_feed", "employees")) -> DataFrame:
    """Unexpected nulls, kinds of value and categories in every delivery not checked before.

    What the feeds have taught is kept in ``out`` for the next call.
    """
    lake, path = Lake(spark, root), (out or scratch_path(spark, "deliveries")) + "/learnt"
    learnt = sinks.stored_rows(spark, path, spark.createDataFrame([], deliveries.LEARNT).schema)
    checked = [deliveries.check_feed(feed, lake.table(feed), learnt) for feed in feeds]
    found, known = (stored(reduce(DataFrame.unionByName, parts), name)
                    for parts, name in zip(zip(*checked), ("findings", "learnt")))
    sinks.upsert(known, path, ["feed", "field"], "feed")
    return found


def compare_sources(spark: SparkSession, root: str) -> DataFrame:
    """Electricity and water of the competing feeds side by side, with the gap between the largest and the smallest."""
    return quality.compare_sources(facts(spark, root))


# -- streaming -----------------------------------------------------------------
def stream_dedup_ingest(spark: SparkSession, root: str, target: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Land the telemetry stream once per reading (state under the shared folder)."""
    base = scratch_path(spark, "telemetry-landing")
    source, pattern = telemetry_stream.table_source(spark, root, "telemetry")
    return telemetry_stream.stream_dedup_ingest(
        spark, source, target or f"{base}/table", checkpoint or f"{base}/checkpoint", pattern=pattern)


def stream_hourly_delta(spark: SparkSession, root: str, target: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Streaming machine-hour energy and flow deltas, tolerant of 72-hour lateness."""
    base = scratch_path(spark, "hourly-delta")
    source, pattern = telemetry_stream.table_source(spark, root, "telemetry")
    return telemetry_stream.stream_hourly_delta(
        spark, source, Lake(spark, root).machines,
        target or f"{base}/table", checkpoint or f"{base}/checkpoint", pattern=pattern)


# -- the monthly job -------------------------------------------------------------
def monthly_refresh(spark: SparkSession, root: str, out: str | None = None,
                    as_of: dt.date = C.DEFAULT_AS_OF, start: dt.date = C.DEFAULT_START_MONTH) -> DataFrame:
    """Whole monthly job into ``out`` (a fresh folder under the shared folder by default)."""
    return refresh.monthly_refresh(spark, root, out or scratch_path(spark, "monthly-refresh"), as_of, start)


def restate_period(spark: SparkSession, root: str, out: str | None = None, year: int = 2023,
                   as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Restate one past year (and next year's constant-price metrics) into ``out``."""
    return refresh.restate_period(spark, root, out or scratch_path(spark, "restatement"), year, as_of)


def upload_refresh(spark: SparkSession, root: str, out: str | None = None,
                   as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Apply the newest monthly-report uploads to the tables in ``out`` and list every figure they changed."""
    return refresh.upload_refresh(spark, root, out or scratch_path(spark, "upload-refresh"), as_of)


def energy_report_upload(spark: SparkSession, root: str, cells: DataFrame, out: str | None = None,
                         as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Take energy-report workbooks (as a cell table) into ``out`` and refresh what depends on the months they bring."""
    return refresh.energy_report_upload(spark, root, cells, out or scratch_path(spark, "energy-reports"), as_of)


def _chosen(spark: SparkSession, root: str):
    f, preds, metrics = _metrics(spark, root)
    best = f.lake.memo("best", lambda: forecast.select_best_model(metrics))
    models = {"stepwise": f.lake.memo("m_step", None), "lasso": f.lake.memo("m_lasso", None)}
    return f, preds, metrics, best, models


def score_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Monthly baseline per plant and load from each series' chosen model."""
    f, _, _, best, models = _chosen(spark, root)
    _, ft, bp, lif, _ = _features(spark, root, f)
    return forecast.score_baseline(ft, bp, lif, best, models)


def recursive_forecast(spark: SparkSession, root: str) -> DataFrame:
    f, _, metrics, best, models = _chosen(spark, root)
    _, ft, bp, _, _ = _features(spark, root, f)
    return forecast.recursive_forecast(ft, bp, best, models, metrics)


def annual_outlook(spark: SparkSession, root: str) -> DataFrame:
    f, _, metrics, best, models = _chosen(spark, root)
    _, ft, bp, _, _ = _features(spark, root, f)
    fc = forecast.recursive_forecast(ft, bp, best, models, metrics)
    return forecast.annual_outlook(ft, f.indicator(C.IND_DORM_ELECTRICITY), fc)


def retrain_decision(spark: SparkSession, root: str) -> DataFrame:
    """Retrain unless the chosen model's recent error is below its validated error."""
    f, preds, metrics, best, _ = _chosen(spark, root)
    stored = metrics.join(best, ["plant", "target", "model"], "left_semi").select("plant", "target", "mape")
    return forecast.retrain_decision(forecast.recent_error(preds, best), stored)


def fit_forest(spark: SparkSession, root: str) -> DataFrame:
    _, _, _, lif, split = _features(spark, root)
    return forecast.fit_pooled_trees(lif, split, "forest")


def fit_boosted(spark: SparkSession, root: str) -> DataFrame:
    _, _, _, lif, split = _features(spark, root)
    return forecast.fit_pooled_trees(lif, split, "boosted")


def fit_kernel(spark: SparkSession, root: str) -> DataFrame:
    _, _, _, lif, split = _features(spark, root)
    return forecast.fit_kernel(lif, split)


def fit_stack(spark: SparkSession, root: str) -> DataFrame:
    return forecast.fit_stack(_metrics(spark, root)[1])


def retrain_baselines(spark: SparkSession, root: str, out: str | None = None, trees: int = 1000,
                      rounds: int = 200) -> DataFrame:
    """Whole retraining job for electricity baselines into ``out``, with one row per plant and load."""
    f, ft, bp, lif, _ = _features(spark, root)
    return retraining.retrain_baselines(ft, bp, lif, f.indicator(C.IND_DORM_ELECTRICITY),
                                        out or scratch_path(spark, "retraining"), trees, rounds)
