"""Worked examples on tiny tables built by each test."""

import datetime as dt
import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ecoledger import jobs
from ecoledger.plans import equipment, forecast, reconcile
from tests.tables import write_tables

TS = dt.datetime(2024, 3, 5, 8, 0)
MAP = [("C1", "P", "S", "A", "factory", True, "Town")]


def ind(site, iid, year, month, value, ts=TS):
    return (site, iid, year, month, value, ts)


def factor(site, year, amount):
    return (site, year, "emission_factor", amount, "kg/kWh", None, None)


def test_scope2_net_and_gross(spark):
    root = write_tables(spark, {
        "plant_mapping": MAP,
        "daily_meter": [(20240301, "S", "P", "用電量", "2024-02-01", 10000.0)],
        "indicator_feed": [ind("P", 130, 2024, "2", "1,000"), ind("P", 132, 2024, "M2", "2000"),
                           ind("P", 133, 2024, "02", " 500 "), ind("P", 140, 2024, "2024-02", "0.1")],
        "yearly_config": [factor("S", 2024, 0.6)],
    })
    net = jobs.scope2_net(spark, root).collect()
    assert len(net) == 1 and net[0].tonnes == pytest.approx(4.0)
    gross = jobs.scope2_gross(spark, root).collect()
    assert gross[0].tonnes == pytest.approx(6.0)


def test_plant_factor_beats_site_factor_and_zero_drops(spark):
    root = write_tables(spark, {
        "plant_mapping": MAP + [("C2", "Q", "S", "A", "factory", True, "Town")],
        "yearly_config": [factor("S", 2024, 0.5), factor("P", 2024, 0.7), factor("Q", 2023, 0.0),
                          factor("S", 2023, 0.4)],
    })
    got = {(r.plant, r.year): r.factor for r in jobs.expand_emission_factors(spark, root).collect()}
    assert got == {("P", 2024): 0.7, ("Q", 2024): 0.5, ("P", 2023): 0.4}


def test_renewable_gap(spark):
    root = write_tables(spark, {
        "plant_mapping": MAP,
        "daily_meter": [(20240301, "S", "P", "用電量", "2024-02-01", 1000.0)],
        "indicator_feed": [ind("P", 130, 2024, "2", "100"), ind("P", 133, 2024, "2", "200")],
        "yearly_config": [("S", 2024, "renewable_target", 0.6, "ratio", None, None)],
    })
    rows = {(r.bo, r.site, r.plant): r.amount for r in jobs.renewable_gap(spark, root).collect()}
    assert rows[("A", "S", "P")] == pytest.approx(300.0)
    assert all(k[1] != "ALL" for k in rows)


def test_carbon_offset_need(spark):
    root = write_tables(spark, {
        "plant_mapping": MAP,
        "indicator_feed": [ind("P", 131, 2024, "1", "200000")],
        "yearly_config": [factor("S", 2024, 0.5),
                          ("S", 2024, "reduction_target", 100.0, "t", "下降 21 %", 2016)],
    })
    rows = {(r.bo, r.site, r.plant): (r.amount, r.ytm_amount) for r in jobs.carbon_offset_need(spark, root).collect()}
    assert rows[("A", "S", "P")] == pytest.approx((42000.0, 42000.0))
    assert rows[("ALL", "ALL", "ALL")] == (0.0, 0.0)


def test_constant_price_intensity(spark):
    root = write_tables(spark, {
        "plant_mapping": MAP,
        "finance_feed": [(20240601, "S", "C1", "202301", 2e6, 1e6, 1.0, 1.0),
                         (20240601, "S", "C1", "2024-01", 5e6, 1.5e6, 1.0, 1.0),
                         (20240501, "S", "C1", "202301", 9e9, 9e9, 1.0, 1.0)],  # an older snapshot is ignored
        "indicator_feed": [ind("P", 131, 2024, "1", "600000")],
    })
    rows = {(r.bo, r.site, r.plant, r.period_start): r.amount
            for r in jobs.constant_price_intensity(spark, root).collect()}
    assert rows[("A", "S", "P", dt.date(2024, 1, 1))] == pytest.approx(200.0)


def test_pooled_headcount(spark):
    day = dt.datetime(2024, 6, 15)
    emp = ([(20240615, "S", "PA", f"a{i}", "x", "A1", None, day) for i in range(300)]
           + [(20240615, "S", "PB", f"b{i}", "x", "B2", None, day) for i in range(100)]
           + [(20240615, "S", "S", f"s{i}", "x", None, None, day) for i in range(40)]
           + [(20240615, "S", "PB", "gone", "x", "A1", dt.date(2024, 6, 1), day)])
    root = write_tables(spark, {
        "plant_mapping": [("C1", "PA", "S", "A", None, True, None), ("C2", "PB", "S", "A", None, True, None)],
        "employees": emp,
    })
    snap = {r.plant: (r.dl, r.idl) for r in jobs.headcount_snapshot(spark, root).collect()}
    assert snap["PA"] == (300, 0) and snap["PB"] == (0, 100) and snap["S"] == (0, 40)
    staged = {(r.bo, r.site, r.plant): r.amount for r in jobs.stage_headcount(spark, root).collect()}
    assert staged[("A", "S", "PA")] == pytest.approx(330.0)
    assert staged[("A", "S", "PB")] == pytest.approx(110.0)
    assert staged[("ALL", "ALL", "ALL")] == pytest.approx(440.0)


def test_billing_cycle_start_25(spark):
    root = write_tables(spark, {
        "daily_meter": [(20240101, "S", "P", "用電量", "2023-12-24", 1.0),
                        (20240101, "S", "P", "用電量", "2023-12-25", 2.0),
                        (20240102, "S", "P", "用電量", "20231225", 5.0),   # a newer extraction wins
                        (20240101, "S", "P", "用電量", "2023/12/26", None),
                        (20240101, "S", "P", "用電量", "bad", 9.0)],
    })
    got = {r.period_start: (r.amount, r.days) for r in jobs.billing_cycle_sum(spark, root, {"S": 25}).collect()}
    assert got == {dt.date(2023, 12, 1): (1.0, 1), dt.date(2024, 1, 1): (5.0, 2)}


def test_indicator_latest_resend_and_quarantine(spark):
    from ecoledger.sources.indicators import indicator_quarantine
    later = dt.datetime(2024, 4, 1)
    root = write_tables(spark, {"indicator_feed": [
        ind("P ", 131, 2024, "3", "100"), ind("P", 131, 2024, "03", "120", later),
        ind("P", 131, 2024, "03", "120", later), ind("P", 2, 2024, "3", "NA"),
        ind("P", 2, 2024, "4", "n/a"), ind("P", 2, 2024, "13", "5"), ind("P", 2, 2024, "5", None)]})
    facts = {(r.plant, r.indicatorid, r.period_start): r.amount
             for r in jobs.ingest_indicator_feed(spark, root).collect()}
    assert facts == {("P", 131, dt.date(2024, 3, 1)): 120.0, ("P", 2, dt.date(2024, 3, 1)): 0.0}
    from ecoledger.sources.tables import read_table
    assert indicator_quarantine(read_table(spark, root, "indicator_feed")).count() == 3


def test_expire_projects_example(spark):
    df = spark.createDataFrame([(1, "P", 2022, 12)], "project_id long, plant string, year int, month int")
    assert not reconcile.expire_projects(df, dt.date(2024, 1, 1)).first().expired
    assert reconcile.expire_projects(df, dt.date(2024, 2, 1)).first().expired


def test_zero_fill_and_merge(spark):
    rows = [("P", dt.date(2024, 1, 1), 5.0, "meter"), ("P", dt.date(2024, 6, 1), 7.0, "indicator"),
            ("Q", dt.date(2024, 1, 1), 1.0, "meter"), ("Q", dt.date(2024, 5, 1), 1.0, "meter"),
            ("Q", dt.date(2024, 6, 1), 1.0, "meter")]
    facts = spark.createDataFrame(rows, "plant string, period_start date, amount double, source string")
    out = reconcile.zero_fill_gaps(facts, dt.date(2024, 7, 15))
    added = {(r.plant, r.period_start) for r in out.where(F.col("source") == "zero_fill").collect()}
    assert added == {("P", dt.date(2024, 5, 1))}
    merged = reconcile.merge_entities(facts, {"Q": "P"}, dt.date(2024, 6, 1))
    got = {(r.plant, r.period_start): (r.amount, r.source) for r in merged.collect()}
    assert got[("P", dt.date(2024, 6, 1))] == (8.0, "indicator")
    assert got[("Q", dt.date(2024, 5, 1))] == (1.0, "meter")


def test_service_curve_and_break_even(spark):
    uplift = spark.createDataFrame([(7, 8000.0)], "service_id long, benefit double")
    services = spark.createDataFrame(
        [(7, "M", dt.date(2024, 1, 1), 2000.0, 1200.0)] * 2,  # typed twice
        "service_id long, machine_uid string, last_maintain_time date, maintain_hour double, maintain_cost double")
    curve = {r.h: (r.gain, r.best) for r in equipment.service_curve_static(uplift, services).collect()}
    assert curve[0.0] == (0.0, False)
    assert curve[500.0][0] == pytest.approx(600.0)
    assert curve[1000.0] == (pytest.approx(800.0), True)
    assert curve[1500.0][0] == pytest.approx(-600.0)
    assert curve[2000.0][0] is None
    pts = spark.createDataFrame([("k", 500.0, 900.0), ("k", 1000.0, 600.0), ("z", 100.0, 50.0)],
                                "key string, h double, roi double")
    got = {r.key: r.crossing for r in equipment.break_even(pts).collect()}
    assert got["k"] == pytest.approx(750.0)
    assert got["z"] == 0.0


def test_temperature_breakpoint_example(spark):
    rows = [("P", dt.date(2024, m, 1), ac, t)
            for m, ac, t in zip(range(1, 6), (10.0, 11.0, 12.0, 30.0, 48.0), (5.0, 8.0, 12.0, 20.0, 26.0))]
    ft = spark.createDataFrame(rows, "plant string, period_start date, ac double, average_temperature double")
    got = sorted((r.period_start, r.cutoff, r.flag) for r in forecast.temperature_breakpoint(ft).collect())
    assert [g[1] for g in got] == [20.0] * 5
    assert [g[2] for g in got] == [1, 1, 1, 1, 0]


def _telemetry_rows():
    base = int(dt.datetime(2024, 4, 1, 2, 5, tzinfo=dt.timezone.utc).timestamp() * 1000)
    arrive = dt.datetime(2024, 4, 1, 3, 0)
    late = dt.datetime(2024, 4, 2, 3, 0)
    rows = [
        ("EM", "B1", base, "energy", 100.0, arrive), ("EM", "B1", base + 2_400_000, "energy", 130.0, arrive),
        ("EM", "B1", base + 2_400_000, "energy", 130.0, arrive),  # exact copy
        ("EM", "B1", base + 600_000, "energy", 110.0, late),       # late arrival, kept
        ("FM", "B1", base, "flow", 500.0, arrive), ("FM", "B1", base + 1_200_000, "flow", 800.0, arrive),
        ("FM", "B1", base + 1_200_000, "flow", 800.0, late),       # re-sent later
        ("FM", "B1", base + 60_000, "flow", -1.0, arrive),         # sentinel
        ("ST", "B1", base, "pressure", 7.0, arrive), ("ST", "B1", base + 60_000, "pressure", 8.0, arrive),
        ("ST", "B1", base, "runtime", 10.0, arrive), ("ST", "B1", base + 3_000_000, "runtime", 10.5, arrive),
        ("ST", "B1", base, "temperature", None, arrive),
    ]
    machines = [("M1", "P", "B1", "AC-01", "oil", "low", 100.0, 20.0, "EM", "FM", "ST", "installed", "X",
                 dt.date(2020, 1, 1))]
    return rows, machines


def test_machine_hour_efficiency(spark):
    tele, machines = _telemetry_rows()
    root = write_tables(spark, {"telemetry": tele, "machines": machines})
    eff = jobs.machine_efficiency(spark, root).collect()
    assert len(eff) == 1
    r = eff[0]
    assert r.hour_start == dt.datetime(2024, 4, 1, 10, 0)   # UTC+8 local wall time
    assert (r.energy, r.flow, r.pressure, r.runtime) == (30.0, 300.0, 7.5, 0.5)
    assert r.temperature is None
    assert r.eer == pytest.approx(10.0)
    assert r.per == pytest.approx(10.0 / (20.0 * 60 / 100.0))


def test_streams_equal_batch_and_restart(spark, tmp_path):
    tele, machines = _telemetry_rows()
    root = write_tables(spark, {"telemetry": tele, "machines": machines})
    target, ckpt = str(tmp_path / "landed"), str(tmp_path / "ckpt")
    first = jobs.stream_dedup_ingest(spark, root, target, ckpt)
    again = jobs.stream_dedup_ingest(spark, root, target, ckpt)
    assert first.count() == again.count() == 11
    batch = {(r.machine_uid, r.hour_start, r.energy, r.flow) for r in jobs.hourly_meter_delta(spark, root).collect()}
    streamed = jobs.stream_hourly_delta(spark, root, str(tmp_path / "hours"), str(tmp_path / "ckpt2"))
    assert {(r.machine_uid, r.hour_start, r.energy, r.flow) for r in streamed.collect()} == batch


def test_lag_features_and_split(spark):
    rows = [("P", dt.date(2023, m, 1), float(m), float(10 + m), 1.0, 2.0, 3.0, 20.0, 50.0, 9.0, 4.0)
            for m in range(1, 13) if m != 6]
    ft = spark.createDataFrame(rows, "plant string, period_start date, ac double, ap double, production double, "
                                     "base double, factory double, average_temperature double, member_counts double, "
                                     "revenue double, production_qty double")
    bp = forecast.temperature_breakpoint(ft)
    lif = forecast.lag_interaction_features(ft, bp)
    ac = {r.period_start: r for r in lif.where(F.col("target") == "ac").collect()}
    assert dt.date(2023, 1, 1) not in ac and dt.date(2023, 7, 1) not in ac   # no previous calendar month
    feats = ac[dt.date(2023, 3, 1)].features
    assert feats["lag1"] == 2.0 and feats["lag1*revenue"] == 18.0 and "lag1*lag1" not in feats
    ap = lif.where(F.col("target") == "ap").first().features
    assert "ac_lag1" in ap
    split = forecast.chronological_split(lif).where(F.col("target") == "ac")
    n = split.count()
    assert split.where(F.col("split") == "train").count() == round(n * 0.8)
