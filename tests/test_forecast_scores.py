"""Predictions and model rows on small series made up for the tests."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from ecoledger.functions.periods import period_from_year_month_text
from ecoledger.plans import forecast


def test_a_month_without_a_needed_driver_has_no_prediction(spark):
    month = dt.date(2024, 1, 1)
    features = spark.createDataFrame(
        [("p", "t", month, 1.0, {"lag1": 2.0, "revenue": 3.0}), ("p", "t", dt.date(2024, 2, 1), 1.0, {"lag1": 2.0, "revenue": None}),
         ("p", "t", dt.date(2024, 3, 1), 1.0, {"lag1": 2.0})],
        "plant string, target string, period_start date, y double, features map<string,double>")
    model = spark.createDataFrame([("p", "t", "lag1", 1.0), ("p", "t", "revenue", 10.0)],
                                  "plant string, target string, feature string, coefficient double")
    got = {r["period_start"].month: r["yhat"] for r in forecast.score(features, model, "m").collect()}
    assert got == {1: 32.0, 2: None, 3: None}


def test_month_text_with_a_year_needs_two_digits(spark):
    df = spark.createDataFrame([("2024-7",), ("2024-07",), ("7",)], "m string")
    got = [r[0] for r in df.select(period_from_year_month_text(F.lit(2023), F.col("m"))).collect()]
    assert got == [None, dt.date(2024, 7, 1), dt.date(2023, 7, 1)]


def _year(plant="p"):
    """Loads of 100 a month until October 2023 and 2022; drivers for every month."""
    return [(plant, dt.date(y, m, 1), *([100.0] * 4 if m <= 10 else [None] * 4), 20.0, 5.0, 1.0, 1.0)
            for y in (2022, 2023) for m in range(1, 13)]


FEATURES = ("plant string, period_start date, ac double, ap double, production double, factory double, "
            "average_temperature double, member_counts double, revenue double, production_qty double")


def _chosen(spark, growth=1.1):
    best = spark.createDataFrame([("p", "factory", "m")], "plant string, target string, model string")
    coefs = spark.createDataFrame([("p", "factory", "lag1", growth)],
                                  "plant string, target string, feature string, coefficient double")
    metrics = spark.createDataFrame([("p", "factory", "m", 0.0)], "plant string, target string, model string, bias double")
    return best, {"m": coefs}, metrics


def test_forecasts_chain_december_in_every_year(spark):
    ft = spark.createDataFrame(_year(), FEATURES)
    bp = forecast.temperature_breakpoint(ft)
    best, models, metrics = _chosen(spark)
    fc = forecast.recursive_forecast(ft, bp, best, models, metrics)
    got = {(r.period_start.year, r.period_start.month): round(r.forecast, 6) for r in fc.where("target = 'factory'").collect()}
    assert got == {(y, m): v for y in (2022, 2023) for m, v in ((11, 110.0), (12, 121.0))}
    scored = forecast.score_baseline(ft, bp, forecast.lag_interaction_features(ft, bp), best, models)
    by_month = {r.period_start.month: r.factory for r in scored.where("year(period_start) = 2023").collect()}
    assert round(by_month[10], 6) == 110.0 and round(by_month[12], 6) == 121.0


def test_annual_outlook_adds_dormitory_and_both_forecasts(spark):
    ft = spark.createDataFrame(_year() + _year("q"), FEATURES)
    dorm = spark.createDataFrame([("p", dt.date(2023, m, 1), 10.0) for m in range(1, 11)],
                                 "plant string, period_start date, amount double")
    fc = spark.createDataFrame([("p", "factory", dt.date(2023, 11, 1), 110.0), ("p", "factory", dt.date(2023, 12, 1), 120.0),
                                ("q", "factory", dt.date(2023, 11, 1), 110.0)],
                               "plant string, target string, period_start date, forecast double")
    got = {(r.plant, r.year): r.outlook for r in forecast.annual_outlook(ft, dorm, fc).collect()}
    assert got == {("p", 2023): 1350.0, ("p", 2022): None, ("q", 2022): None, ("q", 2023): None}


def test_series_too_short_for_a_kernel_repeat_their_last_month(spark):
    rows = [("two", dt.date(2024, 2, 1), 100.0, {"lag1": 80.0, "revenue": 3.0}),
            ("two", dt.date(2024, 3, 1), 200.0, {"lag1": 100.0, "revenue": 4.0}),
            ("new", dt.date(2024, 3, 1), 50.0, {"lag1": None, "revenue": 4.0}),
            ("blank", dt.date(2024, 3, 1), 50.0, {"lag1": None, "revenue": None})]
    features = spark.createDataFrame(rows, "plant string, period_start date, y double, features map<string,double>").withColumn(
        "target", F.lit("factory"))
    split = features.select("plant", "target", "period_start", F.lit("train").alias("split"))
    got = {r["plant"]: (r["n_features"], r["train_mape"]) for r in forecast.fit_kernel(features, split).collect()}
    assert got == {"two": (1, 0.35), "new": (1, None), "blank": (1, None)}


def test_series_too_short_to_stack_take_the_mean_of_the_base_models(spark):
    month = dt.date(2024, 1, 1)
    rows = [("both", "lasso", 1.0), ("both", "stepwise", 2.0), ("one", "lasso", 1.0), ("one", "stepwise", None),
            ("none", "lasso", None), ("none", "stepwise", None)]
    preds = spark.createDataFrame([(plant, "factory", model, month, "train", 1.5, yhat) for plant, model, yhat in rows],
                                  "plant string, target string, model string, period_start date, split string, y double, yhat double")
    got = {}
    for r in forecast.fit_stack(preds).collect():
        got.setdefault(r["plant"], {})[r["term"]] = r["weight"]
    half = {"intercept": 0.0, "lasso": 0.5, "stepwise": 0.5}
    assert got == {"both": half, "one": {"intercept": 0.0, "lasso": 1.0}, "none": half}


def test_missing_drivers_neither_read_as_zero_nor_cost_months(spark):
    months = [dt.date(2022 + i // 12, i % 12 + 1, 1) for i in range(24)]
    rows = [("p", "factory", m, 50.0 + i, {"lag1": 49.0 + i, "revenue": 3.0 if i == 5 else None, "member_counts": float(i % 7)})
            for i, m in enumerate(months)]
    features = spark.createDataFrame(rows, "plant string, target string, period_start date, y double, features map<string,double>")
    split = forecast.chronological_split(features)
    assert {r.feature for r in forecast.fit_lasso(features, split).collect()} <= {"lag1", "member_counts"}
    kernel = forecast.fit_kernel(features, split).first()
    assert kernel.train_mape < 0.05 and kernel.valid_mape < 0.2
    forest = forecast.fit_pooled_trees(features, split, "forest", trees=5).collect()
    assert forest and {r.feature for r in forest} <= {"lag1", "member_counts"}
