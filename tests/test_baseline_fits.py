"""Baseline fits do their work once and on many tasks; all series are made up for the tests."""

import cProfile
import datetime as dt
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from ecoledger import jobs
from ecoledger.plans import forecast
from ecoledger.sources.tables import Lake

FEATURES = ("plant string, period_start date, ac double, ap double, production double, factory double, "
            "average_temperature double, member_counts double, revenue double, production_qty double")


@pytest.fixture(scope="module")
def inputs(spark):
    rows = [(f"p{p}", dt.date(y, m, 1), *[100.0 * (i + 1) + 7 * m + p for i in range(4)], 20.0 + m % 5, 5.0 + m % 3, 1.0 + m, 2.0)
            for p in range(6) for y in (2022, 2023) for m in range(1, 11)]
    ft = spark.createDataFrame(rows, FEATURES).localCheckpoint()
    bp = forecast.temperature_breakpoint(ft).localCheckpoint()
    lif = forecast.lag_interaction_features(ft, bp).localCheckpoint()
    dorm = spark.createDataFrame([("p1", dt.date(2023, 1, 1), 1.0)], "plant string, period_start date, amount double")
    facts = SimpleNamespace(lake=Lake(spark, "unused"), indicator=lambda _: dorm)
    return facts, ft, bp, lif, forecast.chronological_split(lif).localCheckpoint()


@pytest.mark.parametrize("name, own_fits", [
    ("forecast_metrics", 0), ("retrain_decision", 0), ("annual_outlook", 0),
    ("recursive_forecast", 0), ("score_baseline", 0), ("select_best_model", 0), ("fit_stack", 1),
])
def test_linear_models_are_not_fitted_again_by_later_steps(spark, inputs, monkeypatch, name, own_fits):
    monkeypatch.setattr(jobs, "_features", lambda *_: inputs)
    rows = getattr(jobs, name)(spark, "unused")
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("FlatMapGroupsInPandas") == own_fits


def test_small_series_are_fitted_by_many_tasks(spark, inputs):
    _, _, _, lif, split = inputs
    for fit in (forecast.fit_stepwise_ols, forecast.fit_lasso, forecast.fit_kernel):
        assert fit(lif, split).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_trees_grow_on_no_more_partitions_than_cores(spark, inputs):
    many = inputs[3].repartition(64)
    assert forecast._pooled_vectors(many, "ac")[0].rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("name", ["recursive_forecast", "score_baseline"])
def test_model_inputs_are_built_once(spark, inputs, monkeypatch, name):
    _, ft, *_ = inputs
    built = []
    monkeypatch.setattr(jobs, "facts", lambda *_: SimpleNamespace(lake=Lake(spark, "unused")))
    monkeypatch.setattr(forecast, "feature_table", lambda f: built.append(f) or ft)
    getattr(jobs, name)(spark, "unused").collect()
    assert len(built) == 1


def test_a_series_is_laid_out_in_few_calls():
    rows = [(dt.date(2023, m, 1), 10.0 * m, f, v) for m in range(12, 0, -1)
            for f, v in (("b", m + 0.5), ("lag1", float(m)), ("lag1", -1.0), ("rare", 1.0 if m < 3 else None))]
    long = pd.DataFrame([*rows, (dt.date(2024, 1, 1), 1.0, "b", None)], columns=["period_start", "y", "feature", "value"])
    profile = cProfile.Profile()
    X, y, names = profile.runcall(forecast._series_matrix, long)
    assert names == ["lag1", "b"]
    assert X.tolist() == [[m, m + 0.5] for m in range(1, 13)] and y.tolist() == [10.0 * m for m in range(1, 13)]
    assert sum(entry.callcount for entry in profile.getstats()) < 6000
