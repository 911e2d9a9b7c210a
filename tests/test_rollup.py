import datetime as dt

from pyspark.sql import functions as F

from ecoledger.operators.rollup import stage

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def _mapping(spark):
    return spark.createDataFrame(
        [("C1", "P1", "S", "A", True), ("C2", "P2", "S", "B", True), ("C3", "P3", "S", "A", False),
         ("C4", "P1", "S", "A", True)],  # P1 has two codes and must count once
        "plant_code string, plant_name string, site string, bo string, boundary boolean")


def test_running_total_before_rollup(spark):
    facts = spark.createDataFrame(
        [("P1", JAN, 10.0), ("P1", FEB, 20.0), ("P2", JAN, 5.0), ("P3", JAN, 99.0), ("PX", JAN, 7.0)],
        "plant string, period_start date, amount double")
    out = stage(facts, _mapping(spark), unit="kWh")
    rows = {(r.bo, r.site, r.plant, r.period_start): (r.amount, r.ytm_amount) for r in out.collect()}
    assert sum(1 for k in rows if k[3] == JAN) == 10
    assert sum(1 for k in rows if k[3] == FEB) == 6
    assert rows[("ALL", "ALL", "ALL", JAN)] == (15.0, 15.0)
    assert rows[("ALL", "ALL", "ALL", FEB)] == (20.0, 30.0)
    assert rows[("A", "S", "ALL", JAN)] == (10.0, 10.0)
    assert rows[("ALL", "S", "P2", JAN)] == (5.0, 5.0)
    assert set(out.select("unit").distinct().toPandas()["unit"]) == {"kWh"}


def test_levels_conserve_totals_and_december_ytm(spark):
    rows = [(f"P{p}", dt.date(2023, m, 1), float(p * 100 + m)) for p in (1, 2) for m in range(1, 13)]
    facts = spark.createDataFrame(rows, "plant string, period_start date, amount double")
    out = stage(facts, _mapping(spark))
    total = sum(r[2] for r in rows)
    top = out.where((F.col("bo") == "ALL") & (F.col("site") == "ALL") & (F.col("plant") == "ALL"))
    assert abs(top.agg(F.sum("amount")).first()[0] - total) < 1e-6
    dec = top.where(F.col("period_start") == dt.date(2023, 12, 1)).first()
    assert abs(dec.ytm_amount - total) < 1e-6
    plant_rows = out.where((F.col("bo") != "ALL") & (F.col("plant") != "ALL"))
    bo_rows = out.where((F.col("bo") != "ALL") & (F.col("site") == "ALL"))
    assert abs(plant_rows.agg(F.sum("amount")).first()[0] - bo_rows.agg(F.sum("amount")).first()[0]) < 1e-6
