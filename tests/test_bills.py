"""Site bills split among plants; the figures are worked by hand."""

import datetime as dt

import pytest

from ecoledger import jobs
from tests.tables import write_tables

JAN = dt.date(2024, 1, 1)
METER = "用電量"


def plants(site, *names):
    return [(f"{site}-{n}", n, site, "A", None, True, None) for n in names]


def test_bills_follow_what_the_area_is_used_for(spark, tmp_path):
    root = write_tables(spark, {
        "plant_mapping": plants("S", "P", "Q", "R") + plants("T", "U") + plants("V", "W", "X"),
        "daily_meter": [(20240201, "S", "P", METER, "2024-01-05", 30.0), (20240201, "S", "Q", METER, "2024-01-05", 10.0)],
        "finance_feed": [(20240201, "S", code, "202401", None, None, dl, idl) for code, dl, idl in
                         [("S-P", 10.0, 20.0), ("S-Q", 30.0, 30.0), ("S-R", -5.0, 15.0)]]
        + [(20240101, "S", "S-R", "202401", 1.0, 1.0, 500.0, 500.0)]})
    billed = spark.createDataFrame(
        [("power bill 1", JAN, 60.0), ("power bill 2", JAN, 20.0), ("water bill", JAN, 100.0), ("dorm power", JAN, 40.0),
         ("dorm water", JAN, 0.0), ("T power", JAN, 7.0), ("V power", JAN, 9.0), ("lost page", JAN, 1.0)],
        "evidence string, period_start date, amount double")
    evidence = spark.createDataFrame(
        [("power bill 1", "S", "electricity", "factory"), ("power bill 2", "S", "electricity", "factory"),
         ("water bill", "S", "water", "factory"), ("dorm power", "S", "electricity", "dormitory"),
         ("dorm water", "S", "water", "dormitory"), ("T power", "T", "electricity", "factory"),
         ("V power", "V", "electricity", "factory")], "evidence string, site string, item string, area string")
    out = str(tmp_path / "bills")
    for _ in range(2):
        rows = jobs.split_site_bills(spark, root, billed, evidence, out).collect()
    got = {(r.plant, r.item, r.area): (r.amount, r.item_total) for r in rows}
    assert got == {
        # 80 kWh by metered load 30 and 10
        ("P", "electricity", "factory"): (pytest.approx(60), pytest.approx(70)),
        ("Q", "electricity", "factory"): (pytest.approx(20), pytest.approx(50)),
        # 40 kWh by residents 10, 30 and none (negative)
        ("P", "electricity", "dormitory"): (pytest.approx(10), pytest.approx(70)),
        ("Q", "electricity", "dormitory"): (pytest.approx(30), pytest.approx(50)),
        # 100 m3 by staff 30, 60 and 10
        ("P", "water", "factory"): (pytest.approx(30), pytest.approx(30)),
        ("Q", "water", "factory"): (pytest.approx(60), pytest.approx(60)),
        ("R", "water", "factory"): (pytest.approx(10), pytest.approx(10)),
        # alone on its site, without any driver; V has two plants and no driver
        ("U", "electricity", "factory"): (7.0, 7.0),
    }
    assert spark.read.parquet(f"{out}/totals").count() == 6
    assert [r.evidence for r in spark.read.parquet(f"{out}/unnamed").collect()] == ["lost page"]
