import datetime as dt

from pyspark.sql import functions as F

from ecoledger.functions.numbers import lenient_number
from ecoledger.functions.periods import (closed_period, day_from_text, period_from_compact,
                                         period_from_year_month_text)
from ecoledger.functions.text import trim_ws


def test_lenient_number_examples(spark):
    rows = [("1,234.5 kWh",), ("-3",), ("-1,000",), (" 12.0 ",), ("n/a",), (None,), ("",), ("NA",), ("1.2.3",)]
    df = spark.createDataFrame(rows, "v string").select("v", lenient_number(F.col("v")).alias("x"))
    got = {r.v: r.x for r in df.collect()}
    assert got["1,234.5 kWh"] == 1234.5
    assert got["-3"] == -3
    assert got["-1,000"] == 1000
    assert got[" 12.0 "] == 12
    assert got["n/a"] is None and got[None] is None and got[""] is None and got["NA"] is None
    assert got["1.2.3"] is None


def test_month_text_forms(spark):
    rows = [(2024, "7"), (2024, "07"), (2024, "M7"), (2024, "m12"), (2023, "2024-03"), (2024, "13"), (2024, "Jul"),
            (2024, " 5 ")]
    df = spark.createDataFrame(rows, "y int, m string").select(
        "y", "m", period_from_year_month_text(F.col("y"), F.col("m")).alias("p"))
    got = {(r.y, r.m): r.p for r in df.collect()}
    assert got[(2024, "7")] == dt.date(2024, 7, 1)
    assert got[(2024, "07")] == dt.date(2024, 7, 1)
    assert got[(2024, "M7")] == dt.date(2024, 7, 1)
    assert got[(2024, "m12")] == dt.date(2024, 12, 1)
    assert got[(2023, "2024-03")] == dt.date(2024, 3, 1)
    assert got[(2024, "13")] is None
    assert got[(2024, "Jul")] is None
    assert got[(2024, " 5 ")] == dt.date(2024, 5, 1)


def test_day_and_compact_periods(spark):
    df = spark.createDataFrame([("2023-12-24",), ("20231225",), ("2023/02/01",), ("2023-02-30",), ("24.12.2023",)],
                               "t string")
    got = [r.d for r in df.select(day_from_text(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2023, 12, 24), dt.date(2023, 12, 25), dt.date(2023, 2, 1), None, None]
    df = spark.createDataFrame([("202401",), ("2024-02",), ("2024-13",), ("x",)], "t string")
    got = [r.d for r in df.select(period_from_compact(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 2, 1), None, None]


def test_closed_period_cutoff():
    assert closed_period(dt.date(2024, 1, 11), 12) == dt.date(2023, 11, 1)
    assert closed_period(dt.date(2024, 1, 12), 12) == dt.date(2023, 12, 1)
    assert closed_period(dt.date(2024, 3, 1), 12) == dt.date(2024, 1, 1)


def test_machine_code(spark):
    from ecoledger.functions.text import machine_code
    df = spark.createDataFrame([("AC-07(B)",), ("ac 07",), (" AC07 ",), (None,), ("9#",)], "name string")
    got = [r[0] for r in df.select(machine_code(F.col("name"))).collect()]
    assert got == ["AC07", "AC07", "AC07", None, "9#"]


def test_white_space_is_trimmed_without_a_pattern_search(spark, capsys):
    texts = ["\t a b \r\n", " x　", " \x0b\f ", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(trim_ws(F.col("t")).alias("t"))
    assert [r.t for r in df.collect()] == ["a b", "x", "", "", None]
    df.explain()
    assert "regexp" not in capsys.readouterr().out
