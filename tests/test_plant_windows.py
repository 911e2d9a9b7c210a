"""Reporting plants, training months, peak hours and readings around services on small tables."""

import datetime as dt

from ecoledger import jobs
from ecoledger.plans import equipment, forecast
from ecoledger.sources.tables import Lake
from tests.tables import write_tables

T0 = dt.datetime(2024, 4, 1)


def test_rules_then_name_code_single_plant_and_site(spark):
    def person(emplid, site, plant, location, batch=20240615, left=None):
        return (batch, site, plant, emplid, location, "A1", left, None)
    root = write_tables(spark, {
        "plant_mapping": [("C1", "P", "S", "A", None, True, None), ("C2", "Q", "S", "A", None, True, None),
                          ("C3", "R", "T", "A", None, True, None), ("C4", "R", "T", "A", None, True, None)],
        "employees": [person("a", "S", "x", " L1 "), person("b", "S", "P", "L2"), person("c", "T", "P ", "L1"),
                      person("d", "T", "C2", "L1"), person("e", "T", "x", "L1"), person("f", "U", "x", "L1"),
                      person("f", "U", "x", "L1"), person("g", "T", "P", "L1", left=dt.date(2024, 1, 1)),
                      person("h", "T", "P", "L1", batch=20240601)]})
    plain = sorted((r.emplid, r.reporting_plant, r.rule) for r in jobs.assign_reporting_plant(spark, root).collect())
    assert plain == [("a", "S", "site"), ("b", "P", "name"), ("c", "P", "name"), ("d", "Q", "code"),
                     ("e", "R", "single"), ("f", "U", "site"), ("f", "U", "site")]
    rules = [("S", "", "L1", "A"), ("S", None, "", "B")]
    ruled = {r.emplid: (r.reporting_plant, r.rule) for r in jobs.assign_reporting_plant(spark, root, rules).collect()}
    assert ruled["a"] == ("A", "1") and ruled["b"] == ("B", "2") and ruled["c"] == ("P", "name")


def test_training_months_end_with_the_last_complete_one(spark):
    def month(plant, m, factory, revenue, production=None, heads=None):
        return (plant, dt.date(2024, m, 1), factory, factory, revenue, production, None, heads)
    rows = [month("P", 1, 5.0, 1.0), month("P", 2, 0.0, 1.0), month("P", 3, 7.0, 1.0), month("P", 4, 8.0, None, heads=3.0),
            month("Q", 1, 5.0, None, 2.0), month("Q", 2, 6.0, 1.0, None),  # never complete
            month("R", 1, 5.0, None, 2.0), month("R", 2, None, 1.0, 2.0), month("R", 3, 6.0, 1.0, 2.0)]
    features = spark.createDataFrame(rows, "plant string, period_start date, ac double, factory double, revenue double, "
                                           "production_qty double, average_temperature double, member_counts double")
    got = sorted((r.plant, r.period_start.month, r.last_complete.month, tuple(r.drivers))
                 for r in forecast.training_window(features).collect())
    both = ("production_qty", "revenue")
    assert got == [("P", 1, 3, ("revenue",)), ("P", 3, 3, ("revenue",)), ("R", 1, 3, both), ("R", 3, 3, both)]


def test_peak_hours_need_both_maxima_in_one_hour(spark):
    def hour(uid, h, energy, pressure):
        return (uid, T0 + dt.timedelta(hours=h), energy, pressure)
    rows = [hour("A", 1, 5.0, 7.0), hour("A", 2, 5.0, 7.0), hour("A", 3, 5.0, None), hour("A", 4, 0.0, 9.0),
            hour("A", 25, 5.0, 6.0), hour("A", 26, 4.0, 7.0), hour("B", 1, 5.0, None)]
    eff = spark.createDataFrame(rows, "machine_uid string, hour_start timestamp, energy double, pressure double")
    assert sorted(r.hour_start.hour for r in equipment.peak_load_hours(eff).collect()) == [1, 2]


def test_readings_nearest_to_a_service_by_day_or_by_hour(spark):
    svc = dt.datetime(2024, 7, 1)
    machine = ("M", "P", "B", "M", None, None, 10.0, 1.0, None, None, None, "installed", None, None)
    service = (1, "M", "P", "B", "M", None, svc.date(), 0.0, 3000.0, 1.0)
    before = [(svc - dt.timedelta(days=d, hours=h), 10.0 * h) for d in range(70) for h in (1, 2, 3)]
    after = [(svc + dt.timedelta(hours=h), 50.0) for h in range(100)]
    hours = spark.createDataFrame([("M", at, 10.0, flow, 5.0, 7.0, None, 1.0) for at, flow in before + after],
                                  "machine_uid string, hour_start timestamp, energy double, flow double, eer double, "
                                  "pressure double, temperature double, runtime double")
    root = write_tables(spark, {"machines": [machine], "services": [service, service]})
    lake = Lake(spark, root)
    got = equipment.nearest_service_readings(hours, lake.machines, lake.services).collect()
    days = sorted(r["at"] for r in got if r.side == "before")
    assert len(days) == 60 and days[-1] == svc - dt.timedelta(days=1) and days[0] == svc - dt.timedelta(days=60)
    assert {(r.grain, r.ratio) for r in got if r.side == "before"} == {("day", 2.0)}
    rest = sorted(r["at"] for r in got if r.side == "after")
    assert rest == [svc + dt.timedelta(hours=h) for h in range(60)]
    assert {(r.grain, r.ratio, r.temperature) for r in got if r.side == "after"} == {("hour", 5.0, None)}
