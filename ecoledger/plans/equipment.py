"""Air-compressor analytics from raw device telemetry.

Telemetry rows are (device, channel, event ms, value).  Meters carry
cumulative ``energy`` (kWh) and ``flow`` (m3) counters; machine
controllers carry ``pressure``, ``temperature`` and cumulative
``runtime``.  Everything is reduced to machine-hours in local time
(UTC+8) with one aggregate keyed by (machine, hour): the device->machine
map is a small dimension, so the hot meter that carries a large share
of the rows is joined without a shuffle and its hours spread over all
reducers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..operators.latest import attach_scalar, pick_max, pick_min

STATE_CHANNELS = ("pressure", "temperature", "runtime")
HOUR_COLUMNS = ["machine_uid", "hour_start", "energy", "flow", "eer", "pressure", "temperature", "runtime"]


def local_hour(evt_ms) -> F.Column:
    """Event ms -> start of its local hour, as a timestamp holding wall time."""
    return F.date_trunc("hour", F.timestamp_millis(evt_ms + F.lit(C.LOCAL_OFFSET_HOURS * 3600 * 1000)))


def clean_telemetry_rows(telemetry: DataFrame, spans: Sequence[str] = ()) -> DataFrame:
    """One reading per (device, channel, event ms); null and negative values dropped.

    The copy that arrived first wins (on equal arrival the larger value);
    late rows are kept.  ``spans`` names columns that follow from the event
    ms, such as its hour: rows partitioned by them are not shuffled again.
    """
    good = (telemetry.where(F.col("value").isNotNull() & (F.col("value") >= 0))
            .withColumn("_neg", -F.col("value")))
    first = pick_min(good, ["device_id", "channel", *spans, "evt_ms"], ["received_at", "_neg"], ["value", "building"])
    return first.select("device_id", "channel", "evt_ms",
                        F.timestamp_millis("evt_ms").alias("event_time"),
                        "value", "received_at", "building")


def device_roles(machines: DataFrame) -> DataFrame:
    """device_id, channel, machine_uid for every telemetry channel a machine uses."""
    roles = F.array(
        F.struct(F.col("energy_meter").alias("device_id"), F.lit("energy").alias("channel")),
        F.struct(F.col("flow_meter").alias("device_id"), F.lit("flow").alias("channel")),
        *[F.struct(F.col("state_device").alias("device_id"), F.lit(c).alias("channel"))
          for c in STATE_CHANNELS])
    return (machines.select("machine_uid", F.explode(roles).alias("r"))
            .select("r.device_id", "r.channel", "machine_uid")
            .where(F.col("device_id").isNotNull()).distinct())


def machine_hour_stats(clean: DataFrame, machines: DataFrame) -> DataFrame:
    """All per-machine-hour statistics in one aggregate, with reading counts."""
    rows = (clean.join(device_roles(machines), ["device_id", "channel"])
            .withColumn("hour_start", local_hour(F.col("evt_ms"))))
    ch = F.col("channel")
    v = F.col("value")

    def of(c):
        return F.when(ch == c, v)
    return rows.groupBy("machine_uid", "hour_start").agg(
        (F.max(of("energy")) - F.min(of("energy"))).alias("energy"),
        (F.max(of("flow")) - F.min(of("flow"))).alias("flow"),
        F.avg(of("pressure")).alias("pressure"),
        F.avg(of("temperature")).alias("temperature"),
        (F.max(of("runtime")) - F.min(of("runtime"))).alias("runtime"),
        F.count(F.when(ch.isin(*STATE_CHANNELS), v)).alias("_n_state"))


def hourly_machine_state(stats: DataFrame) -> DataFrame:
    return (stats.where(F.col("_n_state") > 0)
            .select("machine_uid", "hour_start", "pressure", "temperature", "runtime"))


def hourly_meter_delta(stats: DataFrame) -> DataFrame:
    return (stats.where(F.col("energy").isNotNull() | F.col("flow").isNotNull())
            .select("machine_uid", "hour_start", "energy", "flow"))


def machine_efficiency(stats: DataFrame, machines: DataFrame) -> DataFrame:
    """Machine-hours with energy, flow and controller state all present.

    eer = flow / energy (an energy of 0 counts as 0.01); per = eer over the
    rated eer (rated flow x 60 / rated power).
    """
    both = stats.where(F.col("energy").isNotNull() & F.col("flow").isNotNull() & (F.col("_n_state") > 0))
    rated = machines.select("machine_uid", "building", "power_r", "flow_r")
    j = both.join(rated, "machine_uid")
    eer = F.col("flow") / F.when(F.col("energy") == 0, F.lit(0.01)).otherwise(F.col("energy"))
    eer_r = F.try_divide(F.col("flow_r") * 60, F.col("power_r"))
    return (j.withColumn("eer", eer)
            .withColumn("per", F.try_divide(F.col("eer"), eer_r))
            .select("machine_uid", "hour_start", "building", "energy", "flow", "pressure", "temperature",
                    "runtime", "eer", "per", "power_r"))


def clean_machine_hours(efficiency: DataFrame, strict_buildings=()) -> DataFrame:
    """Plausible machine-hours: strict buildings need 2 <= eer <= 15, positive
    pressure and temperature and runtime <= 1; others need a non-zero flow."""
    strict = F.col("building").isin(list(strict_buildings)) if strict_buildings else F.lit(False)
    ok_strict = (F.col("eer").between(2, 15) & (F.col("pressure") > 0) & (F.col("temperature") > 0)
                 & (F.col("runtime") <= 1))
    ok_other = F.col("flow") != 0
    keep = F.when(strict, ok_strict).otherwise(ok_other)
    return efficiency.where(keep).select(*HOUR_COLUMNS)


def peak_load_hours(efficiency: DataFrame) -> DataFrame:
    """Hours that hold both the highest energy and the highest pressure of their machine's day.

    Only hours with energy count.  Ties in both all stay; a day whose two
    peaks fall into different hours gives no row.
    """
    day = Window.partitionBy("machine_uid", F.to_date("hour_start"))
    rows = (efficiency.where(F.col("energy") > 0)
            .withColumn("_energy", F.max("energy").over(day)).withColumn("_pressure", F.max("pressure").over(day)))
    return (rows.where((F.col("energy") == F.col("_energy")) & (F.col("pressure") == F.col("_pressure")))
            .select("machine_uid", "hour_start", "energy", "pressure"))


def _with_building(hours: DataFrame, machines: DataFrame) -> DataFrame:
    return hours.join(machines.select("machine_uid", "building", "power_r", "flow_r", "status"), "machine_uid")


def machine_utilisation(hours: DataFrame, machines: DataFrame) -> DataFrame:
    """Share of running hours, predicted hours per 300 days, activity and yearly runtime."""
    h = _with_building(hours, machines).withColumn("day", F.to_date("hour_start"))
    span = (h.groupBy("building")
            .agg((F.datediff(F.max("day"), F.min("day")) + 1).alias("span_days")))
    per = (h.groupBy("machine_uid", "building")
           .agg(F.count("*").alias("rows"), F.count_if(F.col("energy") != 0).alias("running")))
    j = per.join(span, "building")
    run_rate = F.col("running") / F.col("rows")
    return j.select(
        "machine_uid", run_rate.alias("run_rate"),
        F.bround(F.lit(7200) * run_rate).cast("bigint").alias("predicted_hours"),
        (F.col("running") > 15).alias("active"),
        (F.col("running") / F.col("span_days") * 365).alias("year_runtime"))


def backup_machine(hours: DataFrame, machines: DataFrame) -> DataFrame:
    """For each installed machine, its busiest equal-power peer(s) in the building.

    Only the machines holding the top two running-hour values of each
    (building, power) group can be anyone's busiest peer, so each machine
    is joined to those candidates instead of to every other machine.
    """
    h = _with_building(hours, machines).where(F.col("status") == "installed")
    per = (h.groupBy("machine_uid", "building", "power_r")
           .agg(F.count("*").alias("rows"), F.count_if(F.col("energy") != 0).alias("running"))
           .where(F.col("rows") > 20))
    group = Window.partitionBy("building", "power_r").orderBy(F.col("running").desc())
    candidates = (per.withColumn("_rank", F.dense_rank().over(group)).where(F.col("_rank") <= 2)
                  .select("building", "power_r", F.col("machine_uid").alias("peer_uid"),
                          F.col("running").alias("peer_running")))
    pairs = (per.join(candidates, ["building", "power_r"])
             .where(F.col("machine_uid") != F.col("peer_uid")))
    best = Window.partitionBy("machine_uid")
    top = pairs.withColumn("_best", F.max("peer_running").over(best)).where(F.col("peer_running") == F.col("_best"))
    rate = F.try_divide(F.col("running"), F.col("running") + F.col("peer_running"))
    return top.select("machine_uid", "peer_uid", rate.cast("double").alias("runtime_rate"))


def dedup_services(services: DataFrame) -> DataFrame:
    """Service records with entries typed twice removed."""
    return services.dropDuplicates(["service_id"])


def _service_hours(hours: DataFrame, machines: DataFrame, services: DataFrame,
                   days_before: int, days_after: int) -> DataFrame:
    """Machine-hours around each service, joined on machine and a date window."""
    s = dedup_services(services).select(
        "service_id", "machine_uid", F.col("last_maintain_time").alias("svc"),
        "maintain_hour", "maintain_cost")
    h = _with_building(hours, machines)
    start = F.date_sub(F.col("svc"), days_before).cast("timestamp")
    end = F.date_add(F.col("svc"), days_after).cast("timestamp")
    return (s.join(h, "machine_uid")
            .where((F.col("hour_start") >= start) & (F.col("hour_start") < end))
            .withColumn("ratio_b", F.try_divide(F.col("flow"), F.col("power_r")))
            .withColumn("before", F.col("hour_start") < F.col("svc").cast("timestamp")))


def service_windows(hours: DataFrame, machines: DataFrame, services: DataFrame, days: int = 180) -> DataFrame:
    """Daily efficiency from ``days`` before to ``days`` after each service."""
    rows = _service_hours(hours, machines, services, days, days + 1)
    rows = rows.withColumn("day", F.to_date("hour_start"))
    ratio = F.when(F.col("before"), F.col("ratio_b")).otherwise(F.col("eer"))
    rows = rows.withColumn("ratio", ratio).where((F.col("ratio") > 0) & (F.col("ratio") < 15))
    return (rows.groupBy("service_id", "day", F.when(F.col("before"), "before").otherwise("after").alias("side"))
            .agg(F.median("ratio").alias("ratio"), F.avg("pressure").alias("pressure"),
                 F.avg("temperature").alias("temperature"), F.max("runtime").alias("runtime"))
            .select("service_id", "day", "side", "ratio", "pressure", "temperature", "runtime"))


def nearest_service_readings(hours: DataFrame, machines: DataFrame, services: DataFrame, days: int = 180,
                             most: int = 60, enough_days: int = 5) -> DataFrame:
    """The ``most`` efficiency readings nearest to each service, before and after it.

    A side with more than ``enough_days`` days of plausible hours gives
    daily readings (median ratio, mean pressure and temperature), any
    other side its single hours.  A side spans at most ``days`` + 1 days,
    so its windows stay small.
    """
    rows = _service_hours(hours, machines, services, days, days + 1)
    rows = (rows.withColumn("side", F.when(F.col("before"), "before").otherwise("after"))
            .withColumn("ratio", F.when(F.col("before"), F.col("ratio_b")).otherwise(F.col("eer")))
            .where((F.col("ratio") > 0) & (F.col("ratio") < 15)))
    side = Window.partitionBy("service_id", "side")
    midnight = F.date_trunc("day", "hour_start")
    rows = (rows.withColumn("grain", F.when(F.size(F.collect_set(midnight).over(side)) > enough_days, "day")
                            .otherwise("hour"))
            .withColumn("at", F.when(F.col("grain") == "day", midnight).otherwise(F.col("hour_start"))))
    readings = (rows.groupBy("service_id", "side", "grain", "at")
                .agg(F.median("ratio").alias("ratio"), F.avg("pressure").alias("pressure"),
                     F.avg("temperature").alias("temperature")))
    seconds = F.unix_timestamp("at")
    nearest = side.orderBy(F.when(F.col("side") == "before", -seconds).otherwise(seconds))
    return (readings.withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") <= most)
            .select("service_id", "side", "grain", "at", "ratio", "pressure", "temperature"))


def service_uplift(hours: DataFrame, machines: DataFrame, services: DataFrame,
                   price: float = C.ENERGY_PRICE, days_before: int = 35, days_after: int = 20) -> DataFrame:
    """Efficiency gain of each service and its money benefit over one interval.

    before = mean flow/power over the days before; after = 0.9 quantile
    of eer over the days after; only gains are kept.
    """
    s = dedup_services(services).where(F.col("maintain_cost") >= 0)
    rows = _service_hours(hours, machines, s, days_before, days_after)
    before_ok = F.col("before") & (F.col("ratio_b") > 0) & (F.col("ratio_b") < 15)
    after_ok = ~F.col("before") & (F.col("eer") > 0) & (F.col("eer") < 15)
    agg = (rows.groupBy("service_id", "maintain_hour", "power_r")
           .agg(F.avg(F.when(before_ok, F.col("ratio_b"))).alias("before"),
                F.percentile(F.when(after_ok, F.col("eer")), 0.9).alias("after")))
    gain = F.col("after") - F.col("before")
    benefit = F.try_divide(F.col("power_r") * F.lit(price) * F.col("gain") * F.col("maintain_hour"),
                           F.col("before"))
    return (agg.withColumn("gain", gain).where(F.col("gain") > 0)
            .withColumn("benefit", benefit)
            .select("service_id", "before", "after", "gain", "benefit"))


def _curve_points(uplift: DataFrame, services: DataFrame, step: int = 500) -> DataFrame:
    s = dedup_services(services).select("service_id", F.col("maintain_hour").alias("interval"),
                                        F.col("maintain_cost").alias("cost"))
    j = uplift.select("service_id", F.col("benefit").alias("R")).join(s, "service_id")
    steps = F.sequence(F.lit(0), F.floor(F.col("interval") / step).cast("int"))
    return (j.withColumn("_i", F.explode(steps))
            .withColumn("h", (F.col("_i") * step).cast("double")).drop("_i"))


def extra_cost(h, H, C_) -> F.Column:
    """Cost of servicing early at h hours of an interval H: C h / (H - h)."""
    return F.when(h == 0, F.lit(0.0)).when(h < H, F.try_divide(C_ * h, H - h))


def service_curve_static(uplift: DataFrame, services: DataFrame, step: int = 500) -> DataFrame:
    """Net gain of servicing at h = 0, step, ..., H and the best h (first maximum)."""
    pts = _curve_points(uplift, services, step)
    gain = F.try_divide(F.col("R") * F.col("h"), 2 * F.col("interval")) - extra_cost(F.col("h"), F.col("interval"), F.col("cost"))
    pts = pts.withColumn("gain", gain)
    w = Window.partitionBy("service_id")
    top = F.max("gain").over(w)
    first_top = F.min(F.when(F.col("gain") == F.col("_top"), F.col("h"))).over(w)
    return (pts.withColumn("_top", top).withColumn("_first", first_top)
            .select("service_id", "h", "gain", F.coalesce(F.col("h") == F.col("_first"), F.lit(False)).alias("best")))


def repaired_roi_curve(uplift: DataFrame, services: DataFrame, step: int = 500) -> DataFrame:
    """Repaired-ROI curve per service: row h holds the value for H - h,
    extra(H - h) / (R (1 - (H - h)/H)) x step; null at h = 0."""
    pts = _curve_points(uplift, services, step).where(F.col("h") < F.col("interval"))
    back = F.col("interval") - F.col("h")
    roi = F.try_divide(extra_cost(back, F.col("interval"), F.col("cost")), F.col("R") * (1 - F.try_divide(back, F.col("interval")))) * step
    return pts.select(F.col("service_id").cast("string").alias("key"), "h", roi.alias("roi"))


def break_even(curve: DataFrame) -> DataFrame:
    """Hours at which a (key, h, roi) curve crosses roi = h.

    Interpolates between P, the point with the least positive roi - h, and
    N, the point with the greatest negative one (smallest h on ties).
    No positive point gives 0; no negative point gives P's h.
    """
    d = F.col("roi") - F.col("h")
    pos = F.min(F.when(d > 0, F.struct(d.alias("d"), F.col("h").alias("h"), F.col("roi").alias("r"))))
    neg = F.max(F.when(d < 0, F.struct(d.alias("d"), (-F.col("h")).alias("nh"), F.col("h").alias("h"),
                                       F.col("roi").alias("r"))))
    g = curve.groupBy("key").agg(pos.alias("P"), neg.alias("N"))
    dh = F.col("N.h") - F.col("P.h")
    dr = F.col("N.r") - F.col("P.r")
    cross = F.try_divide(dh * F.col("P.r") - F.col("P.h") * dr, dh - dr)
    value = (F.when(F.col("P").isNull(), F.lit(0.0)).when(F.col("N").isNull(), F.col("P.h"))
             .otherwise(cross))
    return g.select("key", value.cast("double").alias("crossing"))


def latest_services(services: DataFrame) -> DataFrame:
    """Each machine's latest service record."""
    s = dedup_services(services)
    return pick_max(s, ["machine_uid"], ["last_maintain_time", "service_id"],
                    ["maintain_hour", "maintain_cost"])


def _best_points(curve: DataFrame) -> DataFrame:
    return curve.where(F.col("best")).select("service_id", F.col("h").alias("best_h"), F.col("gain").alias("best_gain"))


def next_service_date(services: DataFrame, curve: DataFrame, utilisation: DataFrame, as_of: dt.date) -> DataFrame:
    """Date the next service falls due for each machine's latest service."""
    last = latest_services(services)
    j = (last.join(_best_points(curve), "service_id", "left")
         .join(utilisation.select("machine_uid", "run_rate"), "machine_uid", "left"))
    asof = F.lit(as_of).cast("date")
    ran = F.datediff(asof, F.col("last_maintain_time")) * 24 * F.least(F.col("run_rate"), F.lit(1.0))
    left = F.col("maintain_hour") - F.col("best_h") - ran
    due = (F.when((F.col("left_hours") <= 0) | (F.col("run_rate") == 0), asof)
           .otherwise(F.date_add(asof, F.floor(F.col("left_hours") / F.col("run_rate") / 24).cast("int"))))
    return j.withColumn("left_hours", left.cast("double")).select("machine_uid", "left_hours", due.alias("due"))


def annual_service_benefit(services: DataFrame, curve: DataFrame, utilisation: DataFrame,
                           price: float = C.ENERGY_PRICE) -> DataFrame:
    """Yearly money, kWh and tonnes saved by servicing at the best hour."""
    last = latest_services(services)
    j = (last.join(_best_points(curve), "service_id")
         .join(utilisation.select("machine_uid", "year_runtime"), "machine_uid"))
    n = F.try_divide(F.col("year_runtime"), F.col("maintain_hour"))
    extra = extra_cost(F.col("best_h"), F.col("maintain_hour"), F.col("maintain_cost"))
    kwh = (F.col("best_gain") + extra) * n / price
    return j.select("machine_uid", (F.col("best_gain") * n).alias("money"), kwh.alias("kwh"),
                    (kwh * 0.8 / 1000).alias("tonnes"))


def approx_eer_quantiles(hours: DataFrame, machines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 0.9 quantile of hourly eer per building."""
    h = _with_building(hours, machines).where((F.col("eer") > 0) & (F.col("eer") < 15))
    q = F.percentile_approx("eer", [0.5, 0.9], accuracy)
    return h.groupBy("building").agg(q.alias("q")).select(
        "building", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


SNAPSHOT_SCHEMA = "snapshot date, machine_uid string, hour_start timestamp"


def history_retention(detail: DataFrame, snapshots: DataFrame | None, as_of: dt.date,
                      keep_days: int = 90, rotate_days: int = 28) -> DataFrame:
    """Rotate and purge stored machine-hour snapshots.

    ``detail`` is the current machine-hour table (machine_uid, hour_start);
    ``snapshots`` the stored (snapshot, machine_uid, hour_start) rows or
    None.  A new snapshot dated ``as_of`` is taken when ``as_of`` is at
    least ``rotate_days`` after the newest; the two newest are kept and
    rows older than the newest snapshot minus ``keep_days`` are purged.
    """
    day = F.lit(as_of).cast("date")
    current = detail.select(day.alias("snapshot"), "machine_uid", "hour_start")
    if snapshots is None:
        combined = current
    else:
        stored = snapshots.select("snapshot", "machine_uid", "hour_start")
        newest = stored.agg(F.max("snapshot").alias("_newest"))
        take = F.col("_newest").isNull() | (F.datediff(day, F.col("_newest")) >= rotate_days)
        fresh = attach_scalar(current, newest).where(take).drop("_newest")
        combined = stored.unionByName(fresh)
    snaps = combined.select("snapshot").distinct()
    newest = snaps.agg(F.max("snapshot").alias("_newest"))
    second = (attach_scalar(snaps, newest).where(F.col("snapshot") < F.col("_newest"))
              .agg(F.max("snapshot").alias("_second")))
    bounds = attach_scalar(newest, second)
    j = attach_scalar(combined, bounds)
    keep = ((F.col("snapshot") >= F.coalesce(F.col("_second"), F.col("_newest")))
            & (F.col("hour_start") >= F.date_sub(F.col("_newest"), keep_days).cast("timestamp")))
    return j.where(keep).select("snapshot", "machine_uid", "hour_start")


# The telemetry reductions stated as SQL over the raw ``telemetry`` and
# ``machines`` tables; the tests run them on an independent engine and
# compare.  Local hours are UTC+8 (28,800,000 ms).
CLEAN_TELEMETRY_SQL = """
SELECT device_id, channel, evt_ms, make_timestamp(evt_ms * 1000) AS event_time, value, received_at, building
FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id, channel, evt_ms ORDER BY received_at, value DESC) AS pick
  FROM telemetry WHERE value IS NOT NULL AND value >= 0
) WHERE pick = 1
"""

_ROLE_HOURS = f"""
WITH clean AS ({CLEAN_TELEMETRY_SQL}), roles AS (
  SELECT DISTINCT machine_uid, energy_meter AS device_id, 'energy' AS channel FROM machines WHERE energy_meter IS NOT NULL
  UNION SELECT DISTINCT machine_uid, flow_meter, 'flow' FROM machines WHERE flow_meter IS NOT NULL
  UNION SELECT DISTINCT machine_uid, state_device, 'pressure' FROM machines WHERE state_device IS NOT NULL
  UNION SELECT DISTINCT machine_uid, state_device, 'temperature' FROM machines WHERE state_device IS NOT NULL
  UNION SELECT DISTINCT machine_uid, state_device, 'runtime' FROM machines WHERE state_device IS NOT NULL
), readings AS (
  SELECT r.machine_uid, date_trunc('hour', make_timestamp((c.evt_ms + 28800000) * 1000)) AS hour_start,
         c.channel, c.value
  FROM clean c JOIN roles r ON c.device_id = r.device_id AND c.channel = r.channel
)"""

HOURLY_MACHINE_STATE_SQL = _ROLE_HOURS + """
SELECT machine_uid, hour_start,
       avg(value) FILTER (WHERE channel = 'pressure') AS pressure,
       avg(value) FILTER (WHERE channel = 'temperature') AS temperature,
       max(value) FILTER (WHERE channel = 'runtime') - min(value) FILTER (WHERE channel = 'runtime') AS runtime
FROM readings WHERE channel IN ('pressure', 'temperature', 'runtime')
GROUP BY machine_uid, hour_start
"""

HOURLY_METER_DELTA_SQL = _ROLE_HOURS + """
SELECT machine_uid, hour_start,
       max(value) FILTER (WHERE channel = 'energy') - min(value) FILTER (WHERE channel = 'energy') AS energy,
       max(value) FILTER (WHERE channel = 'flow') - min(value) FILTER (WHERE channel = 'flow') AS flow
FROM readings WHERE channel IN ('energy', 'flow')
GROUP BY machine_uid, hour_start
"""

MACHINE_EFFICIENCY_SQL = f"""
WITH state AS ({HOURLY_MACHINE_STATE_SQL}), delta AS ({HOURLY_METER_DELTA_SQL})
SELECT d.machine_uid, d.hour_start, m.building, d.energy, d.flow, s.pressure, s.temperature, s.runtime,
       d.flow / CASE WHEN d.energy = 0 THEN 0.01 ELSE d.energy END AS eer,
       (d.flow / CASE WHEN d.energy = 0 THEN 0.01 ELSE d.energy END) / NULLIF(m.flow_r * 60 / NULLIF(m.power_r, 0), 0) AS per,
       m.power_r
FROM delta d JOIN state s USING (machine_uid, hour_start) JOIN machines m USING (machine_uid)
WHERE d.energy IS NOT NULL AND d.flow IS NOT NULL
"""

PEAK_LOAD_HOURS_SQL = f"""
WITH e AS (SELECT *, CAST(hour_start AS DATE) AS day FROM ({MACHINE_EFFICIENCY_SQL}) WHERE energy > 0),
top AS (SELECT machine_uid, day, max(energy) AS energy, max(pressure) AS pressure FROM e GROUP BY machine_uid, day)
SELECT machine_uid, hour_start, energy, pressure FROM e JOIN top USING (machine_uid, day, energy, pressure)
"""

CLEAN_MACHINE_HOURS_SQL = f"""
SELECT machine_uid, hour_start, energy, flow, eer, pressure, temperature, runtime
FROM ({MACHINE_EFFICIENCY_SQL}) WHERE flow <> 0
"""

MACHINE_UTILISATION_SQL = f"""
WITH hours AS ({CLEAN_MACHINE_HOURS_SQL}),
h AS (SELECT hours.*, m.building FROM hours JOIN machines m USING (machine_uid)),
span AS (SELECT building, date_diff('day', min(CAST(hour_start AS DATE)), max(CAST(hour_start AS DATE))) + 1 AS span_days
         FROM h GROUP BY building),
per AS (SELECT machine_uid, building, count(*) AS n, count(*) FILTER (WHERE energy <> 0) AS running
        FROM h GROUP BY machine_uid, building)
SELECT machine_uid, CAST(running AS DOUBLE) / n AS run_rate,
       CAST(round_even(7200 * CAST(running AS DOUBLE) / n, 0) AS BIGINT) AS predicted_hours,
       running > 15 AS active, CAST(running AS DOUBLE) / span_days * 365 AS year_runtime
FROM per JOIN span USING (building)
"""

_SERVICE_HOURS = f"""
WITH hours AS ({CLEAN_MACHINE_HOURS_SQL}),
s AS (SELECT DISTINCT service_id, machine_uid, last_maintain_time AS svc, maintain_hour, maintain_cost FROM services),
rows AS (
  SELECT s.service_id, s.svc, s.maintain_hour, s.maintain_cost, m.power_r, h.hour_start,
         h.hour_start < CAST(s.svc AS TIMESTAMP) AS before, h.flow / NULLIF(m.power_r, 0) AS ratio_b,
         h.eer, h.pressure, h.temperature, h.runtime
  FROM s JOIN hours h USING (machine_uid) JOIN machines m USING (machine_uid)
)"""

SERVICE_WINDOWS_SQL = _SERVICE_HOURS + """,
r AS (SELECT *, CASE WHEN before THEN ratio_b ELSE eer END AS ratio FROM rows
      WHERE hour_start >= CAST(svc - INTERVAL 180 DAY AS TIMESTAMP)
        AND hour_start < CAST(svc + INTERVAL 181 DAY AS TIMESTAMP))
SELECT service_id, CAST(hour_start AS DATE) AS day, CASE WHEN before THEN 'before' ELSE 'after' END AS side,
       median(ratio) AS ratio, avg(pressure) AS pressure, avg(temperature) AS temperature, max(runtime) AS runtime
FROM r WHERE ratio > 0 AND ratio < 15
GROUP BY service_id, CAST(hour_start AS DATE), before
"""

NEAREST_SERVICE_READINGS_SQL = _SERVICE_HOURS + """,
r AS (SELECT *, CASE WHEN before THEN 'before' ELSE 'after' END AS side,
             CASE WHEN before THEN ratio_b ELSE eer END AS ratio FROM rows
      WHERE hour_start >= CAST(svc - INTERVAL 180 DAY AS TIMESTAMP)
        AND hour_start < CAST(svc + INTERVAL 181 DAY AS TIMESTAMP)),
ok AS (SELECT * FROM r WHERE ratio > 0 AND ratio < 15),
daily AS (SELECT service_id, side, 'day' AS grain, date_trunc('day', hour_start) AS "at", median(ratio) AS ratio,
                 avg(pressure) AS pressure, avg(temperature) AS temperature
          FROM ok GROUP BY service_id, side, date_trunc('day', hour_start)),
long_sides AS (SELECT service_id, side FROM daily GROUP BY service_id, side HAVING count(*) > 5),
readings AS (
  SELECT daily.* FROM daily SEMI JOIN long_sides USING (service_id, side)
  UNION ALL
  SELECT service_id, side, 'hour', hour_start, ratio, pressure, temperature
  FROM ok ANTI JOIN long_sides USING (service_id, side)
)
SELECT service_id, side, grain, CAST("at" AS TIMESTAMP) AS "at", ratio, pressure, temperature FROM readings
QUALIFY row_number() OVER (PARTITION BY service_id, side
                           ORDER BY CASE WHEN side = 'before' THEN -epoch("at") ELSE epoch("at") END) <= 60
"""

SERVICE_UPLIFT_SQL = _SERVICE_HOURS + f""",
agg AS (
  SELECT service_id, maintain_hour, power_r,
         avg(ratio_b) FILTER (WHERE before AND ratio_b > 0 AND ratio_b < 15) AS before,
         quantile_cont(eer, 0.9) FILTER (WHERE NOT before AND eer > 0 AND eer < 15) AS after
  FROM rows
  WHERE maintain_cost >= 0
    AND hour_start >= CAST(svc - INTERVAL 35 DAY AS TIMESTAMP) AND hour_start < CAST(svc + INTERVAL 20 DAY AS TIMESTAMP)
  GROUP BY service_id, maintain_hour, power_r
)
SELECT service_id, before, after, after - before AS gain,
       power_r * {C.ENERGY_PRICE} * (after - before) * maintain_hour / NULLIF(before, 0) AS benefit
FROM agg WHERE after - before > 0
"""

# Busiest equal-power peer, stated with a plain self join of the machines.
BACKUP_MACHINE_SQL = f"""
WITH hours AS ({CLEAN_MACHINE_HOURS_SQL}),
per AS (
  SELECT h.machine_uid, m.building, m.power_r, count(*) FILTER (WHERE h.energy <> 0) AS running
  FROM hours h JOIN machines m USING (machine_uid)
  WHERE m.status = 'installed'
  GROUP BY h.machine_uid, m.building, m.power_r
  HAVING count(*) > 20
),
pairs AS (
  SELECT a.machine_uid, b.machine_uid AS peer_uid, a.running, b.running AS peer_running,
         max(b.running) OVER (PARTITION BY a.machine_uid) AS busiest
  FROM per a JOIN per b ON a.building = b.building AND a.power_r = b.power_r AND a.machine_uid <> b.machine_uid
)
SELECT machine_uid, peer_uid, CAST(running AS DOUBLE) / NULLIF(running + peer_running, 0) AS runtime_rate
FROM pairs WHERE peer_running = busiest
"""
