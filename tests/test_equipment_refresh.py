"""The whole air-compressor job: overview, reruns and runs on new telemetry alone."""

import datetime as dt

from ecoledger import jobs
from tests.tables import write_tables

T0 = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def readings(first_hour, hours, per_energy):
    """Counters and gauges at the start and end of each hour; ``per_energy`` m3 of air per kWh."""
    out = []
    for h in range(first_hour, first_hour + hours):
        for minute, part in ((5, 0.0), (55, 1.0)):
            at = T0 + dt.timedelta(hours=h, minutes=minute)
            ms = int(at.timestamp() * 1000)
            values = (("E", "energy", 100.0 * (h + part)), ("F", "flow", 100.0 * per_energy * (h + part)),
                      ("S", "pressure", 7.0 + h % 3), ("S", "temperature", 30.0 + h % 5), ("S", "runtime", h + part))
            out += [(device, "B", ms, channel, value, at) for device, channel, value in values]
    return out


def machine(uid, status, devices=(None, None, None), power=75.0, flow=10.0):
    return (uid, "P", "B", uid, "oil", "screw", power, flow, *devices, status, "Brand", None)


MACHINES = [machine("A", "installed", ("E", "F", "S")), machine("Z", "installed"), machine("R", "retired"),
            machine("N1", "catalogue", power=70.0, flow=12.0), machine("N2", "catalogue", power=72.0, flow=12.0)]
QUOTES = [(1, "N1", dt.date(2024, 1, 1), 9000.0), (2, "N2", dt.date(2024, 1, 1), 900000.0)]
SERVICES = [(1, "A", "P", "B", "A", "full", dt.date(2024, 4, 3), 0.0, 3000.0, 100.0)]


def stored(spark, out):
    return {name: sorted(map(str, spark.read.parquet(f"{out}/{name}").collect()))
            for name in ("machine_hours", "replacement_advice", "advice_history", "service_plan")}


def test_overview_rerun_and_new_telemetry_alone(spark, tmp_path):
    out = str(tmp_path / "fleet")
    fixed = {"machines": MACHINES, "catalogue_prices": QUOTES, "services": SERVICES}
    root = write_tables(spark, fixed | {"telemetry": readings(0, 48, 6.0) + readings(48, 48, 7.0)})
    rows = {r.machine_uid: r for r in jobs.equipment_refresh(spark, root, out).collect()}
    assert set(rows) == {"A", "Z"}
    assert rows["A"].run_rate == 1.0 and rows["A"].active and rows["A"].advice == "replace"
    assert 6.0 < rows["A"].predicted_eer < 7.0 and 0 < rows["A"].roi < 3
    assert rows["Z"][2:] == (None,) * 7
    first = stored(spark, out)
    assert len(first["machine_hours"]) == 96 and len(first["advice_history"]) == 2
    jobs.equipment_refresh(spark, root, out)
    assert stored(spark, out) == first

    later = write_tables(spark, fixed | {"telemetry": readings(95, 2, 7.0)})
    jobs.equipment_refresh(spark, later, out)
    assert len(stored(spark, out)["machine_hours"]) == 97
    jobs.equipment_refresh(spark, later, out, as_of=dt.date(2024, 9, 1))
    history = spark.read.parquet(f"{out}/advice_history")
    assert {r.snapshot for r in history.select("snapshot").distinct().collect()} == {dt.date(2024, 9, 1)}


def test_no_telemetry_still_lists_the_machines(spark, tmp_path):
    root = write_tables(spark, {"machines": MACHINES, "services": SERVICES})
    rows = jobs.equipment_refresh(spark, root, str(tmp_path / "fleet")).collect()
    assert {r.machine_uid for r in rows} == {"A", "Z"} and all(r.due is None for r in rows)
