"""The whole retraining job for electricity baselines.

Layout under ``out`` (tables by target unless noted):

* ``profile``, ``anomalies``, ``drift``: checks of the feature table;
* ``errors``: validation error and bias of every candidate per series;
* ``winners``: the model each series is scored with, its error and run;
* ``terms``: coefficients of the linear and stacked models;
* ``trees/<run>/<target>``: the forests, pooled over plants;
* ``predictions``: the winners' monthly figures; ``outlook``: by year.

A model uses only features that at least half of its training months
know, and a month lacking one of them gets no prediction.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import add_months
from ..session import materialize
from ..sources import sinks
from . import forecast

SERIES = ["plant", "target"]
FALLBACK = "last_month"  # repeats the month before
STACKED = ("stepwise", "lasso", "forest")  # models the stacked one combines
TERMS = "plant string, model string, feature string, coefficient double, target string"
WINNERS = "plant string, model string, mape double, run string, target string"
ERRORS = "plant string, model string, mape double, bias double, adjusted_mape double, target string"
SCORES = ["plant", "target", "model", "period_start", "y", "yhat"]


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def series_rows(features: DataFrame, inputs: DataFrame) -> DataFrame:
    """Model inputs of the months a series may learn from."""
    window = forecast.training_window(features).select("plant", "period_start")
    return inputs.where(F.col("y").isNotNull()).join(window, ["plant", "period_start"], "left_semi")


def known_features(rows: DataFrame, split: DataFrame) -> DataFrame:
    """``rows`` with the features that at least half of the series' training months know."""
    train = rows.join(split.where(F.col("split") == "train"), [*SERIES, "period_start"], "left_semi")
    known = (train.select(*SERIES, F.explode("features").alias("feature", "value")).groupBy(*SERIES, "feature")
             .agg((2 * F.count("value") >= F.count("*")).alias("ok")).where("ok")
             .groupBy(*SERIES).agg(F.collect_list("feature").alias("_known")))
    return (rows.join(known, SERIES)
            .withColumn("features", F.map_filter("features", lambda k, _: F.array_contains("_known", k))).drop("_known"))


def _columns(inputs: DataFrame, target: str) -> tuple[DataFrame, list[str]]:
    """Inputs of one target with a column per single feature; trees find products by themselves."""
    names = [n for n in forecast.feature_names(target) if "*" not in n]
    return inputs.where(F.col("target") == target).select(
        *SERIES, "period_start", "y", *[F.col("features")[n].alias(n) for n in names]), names


def _fit_tree(train: DataFrame, target: str, kind: str, trees: int, rounds: int) -> PipelineModel | None:
    rows, names = _columns(forecast.for_trees(train), target)
    known = rows.agg(F.count("*").alias("_n"), *[F.count(n).alias(n) for n in names]).first()
    names = [n for n in names if known["_n"] and 2 * known[n] >= known["_n"]]
    if not names or rows.dropna(subset=names).isEmpty():
        return None
    regressor = (RandomForestRegressor(featuresCol="x", labelCol="y", numTrees=trees, seed=100) if kind == "forest" else
                 GBTRegressor(featuresCol="x", labelCol="y", maxDepth=6, stepSize=0.2, maxIter=rounds, seed=100))

    def fit(columns):
        assembler = VectorAssembler(inputCols=columns, outputCol="x", handleInvalid="skip")
        return PipelineModel([assembler, regressor.fit(assembler.transform(rows))])
    model = fit(names)
    if kind == "forest":
        weight = model.stages[1].featureImportances.toArray()
        model = fit([n for n, w in zip(names, weight) if w >= weight.mean()])
    return model


def fit_trees(train: DataFrame, trees: int, rounds: int) -> dict:
    """Forests and boosted trees of all targets, fitted side by side: {(kind, target): model}."""
    jobs = [(kind, target) for kind in ("boosted", "forest") for target in forecast.TARGETS]
    with ThreadPoolExecutor(len(jobs)) as pool:
        models = list(pool.map(lambda job: _fit_tree(train, job[1], job[0], trees, rounds), jobs))
    return {job: model for job, model in zip(jobs, models) if model is not None}


def tree_scores(inputs: DataFrame, models: dict) -> list[DataFrame]:
    return [model.transform(_columns(inputs, target)[0])
            .select(*SERIES, F.lit(kind).alias("model"), "period_start", "y", F.col("prediction").alias("yhat"))
            for (kind, target), model in models.items()]


def linear_scores(inputs: DataFrame, terms: DataFrame, names) -> list[DataFrame]:
    return [forecast.score(inputs, terms.where(F.col("model") == n).select(*SERIES, "feature", "coefficient"), n)
            .select(*SCORES) for n in names]


def stacked_scores(scores: DataFrame, terms: DataFrame) -> DataFrame:
    """Weighted sums of the base models' predictions; null where one of them is missing."""
    weights = terms.where(F.col("model") == "stacked").select(*SERIES, "feature", "coefficient")
    intercept = F.max(F.when(F.col("feature") == "intercept", F.col("coefficient")))
    base = weights.groupBy(*SERIES).agg(intercept.alias("_start"), (F.count("*") - 1).alias("_terms"))
    parts = (scores.where(F.col("yhat").isNotNull()).join(weights.withColumnRenamed("feature", "model"), [*SERIES, "model"])
             .groupBy(*SERIES, "period_start", "y")
             .agg(F.sum(F.col("yhat") * F.col("coefficient")).alias("_sum"), F.count("*").alias("_found")))
    yhat = F.when(F.col("_found") == F.col("_terms"), F.col("_start") + F.col("_sum"))
    return parts.join(base, SERIES).withColumn("yhat", yhat).withColumn("model", F.lit("stacked")).select(*SCORES)


def _kernel_scores(key, pdf: pd.DataFrame) -> pd.DataFrame:
    wide = pdf.pivot_table(index=["period_start", "split", "y"], columns="feature", values="value",
                           aggfunc="first").dropna().reset_index()
    names = [c for c in wide.columns if c not in ("period_start", "split", "y")]
    train = (wide["split"] == "train").to_numpy()
    if train.sum() < 3 or not names:
        return pd.DataFrame(columns=SCORES)
    X, y = wide[names].to_numpy(dtype=float), wide["y"].to_numpy(dtype=float)
    predict, _ = forecast.kernel_model(X[train], y[train])
    return pd.DataFrame({"plant": key[0], "target": key[1], "model": "kernel", "period_start": wide["period_start"],
                         "y": y, "yhat": predict(X)})


def fit_candidates(rows: DataFrame, split: DataFrame, pool: DataFrame, trees: int,
                   rounds: int) -> tuple[DataFrame, DataFrame, dict]:
    """Fit all six models of the series in ``rows``; the trees also learn from the training rows in ``pool``.

    Returns the terms of the linear and stacked models, the predictions of
    every model with their split, and the tree models.
    """
    usable = materialize(known_features(rows, split))
    fitted = {"stepwise": forecast.fit_stepwise_ols(usable, split), "lasso": forecast.fit_lasso(usable, split)}
    last_month = rows.select(*SERIES).distinct().select(
        *SERIES, F.lit(FALLBACK).alias("model"), F.lit("lag1").alias("feature"), F.lit(1.0).alias("coefficient"))
    terms = materialize(_union([df.withColumn("model", F.lit(n)) for n, df in fitted.items()] + [last_month]))
    tree_models = fit_trees(materialize(pool), trees, rounds)
    long = (forecast.dealt_by_series(usable.join(split, [*SERIES, "period_start"]))
            .select(*SERIES, "period_start", "split", "y", F.explode("features").alias("feature", "value")))
    kernel = long.groupBy(*SERIES).applyInPandas(
        _kernel_scores, "plant string, target string, model string, period_start date, y double, yhat double")
    scores = _union(linear_scores(rows, terms, fitted) + tree_scores(rows, tree_models) + [kernel])
    scores = materialize(scores.where(F.col("yhat").isNotNull()).join(split, [*SERIES, "period_start"]))
    weights = forecast.fit_stack(scores.where(F.col("model").isin(*STACKED)))
    terms = materialize(terms.unionByName(weights.select(
        *SERIES, F.lit("stacked").alias("model"), F.col("term").alias("feature"), F.col("weight").alias("coefficient"))))
    stacked = stacked_scores(scores, terms).join(split, [*SERIES, "period_start"])
    return terms, materialize(scores.unionByName(stacked)), tree_models


def winner_scores(spark: SparkSession, inputs: DataFrame, out: str) -> DataFrame:
    """Score model inputs with each series' stored winner.

    Inputs and base predictions are stored first: every model reads the
    one, and the stacked model reads the other again.
    """
    inputs = materialize(inputs)
    winners = sinks.stored_rows(spark, f"{out}/winners", _schema(spark, WINNERS))
    terms = sinks.stored_rows(spark, f"{out}/terms", _schema(spark, TERMS))
    scores = linear_scores(inputs, terms, ("stepwise", "lasso", FALLBACK))
    needed = winners.where(F.col("model").isin("forest", "stacked")).select("run", "target").distinct().collect()
    for run, target in needed:
        path = f"{out}/trees/{run}/{target}"
        if sinks.path_exists(spark, path):
            own = winners.where((F.col("run") == run) & (F.col("target") == target))
            scores += tree_scores(inputs.join(own, SERIES, "left_semi"), {("forest", target): PipelineModel.load(path)})
    base = materialize(_union(scores))
    return base.unionByName(stacked_scores(base, terms)).join(winners, [*SERIES, "model"], "left_semi")


def _schema(spark: SparkSession, text: str):
    return spark.createDataFrame([], text).schema


def check_features(features: DataFrame, out: str, recent_months: int = 6) -> None:
    """Profile the feature table, compare it with the last run's profile and measure the drift of recent months."""
    spark = features.sparkSession
    profile = materialize(forecast.profile_columns(features))
    expected = sinks.stored_rows(spark, f"{out}/profile", profile.schema) if sinks.path_exists(
        spark, f"{out}/profile") else profile
    anomalies = materialize(forecast.schema_anomalies(expected, profile))
    anomalies.write.mode("overwrite").parquet(f"{out}/anomalies")
    profile.write.mode("overwrite").parquet(f"{out}/profile")
    newest = features.agg(F.max("period_start")).first()[0]
    if newest is not None:
        drift = forecast.feature_drift(features, add_months(newest, 1 - recent_months))
        drift.write.mode("overwrite").parquet(f"{out}/drift")


def retrain_baselines(features: DataFrame, breakpoint: DataFrame, inputs: DataFrame, dorm: DataFrame,
                      out: str, trees: int = 1000, rounds: int = 200) -> DataFrame:
    """Check the data, refit the series that need it, keep the best models and publish their figures into ``out``.

    A series is refitted unless its stored winner's error over the latest
    months is below the winner's validation error.  Where no candidate has
    a validation error, the series repeats the month before.  ``trees`` and
    ``rounds`` size the forest and the boosted trees.
    """
    spark = features.sparkSession
    check_features(features, out)
    rows = materialize(series_rows(features, inputs))
    split = materialize(forecast.chronological_split(rows))
    winners = materialize(sinks.stored_rows(spark, f"{out}/winners", _schema(spark, WINNERS)))
    current = forecast.recent_error(winner_scores(spark, rows, out), winners.select(*SERIES, "model"))
    counts = split.groupBy(*SERIES).agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                                        F.count_if(F.col("split") == "valid").alias("valid_rows"))
    decided = materialize(counts.join(forecast.retrain_decision(current, winners), SERIES, "left")
                          .withColumn("retrain", F.coalesce("retrain", F.lit(True))))
    due = decided.where("retrain").select(*SERIES)
    if not due.isEmpty():
        run = uuid.uuid4().hex
        train = rows.join(split.where(F.col("split") == "train"), [*SERIES, "period_start"], "left_semi")
        terms, scores, models = fit_candidates(rows.join(due, SERIES, "left_semi"), split, train, trees, rounds)
        for (kind, target), model in models.items():
            if kind == "forest":
                model.write().save(f"{out}/trees/{run}/{target}")
        errors = materialize(forecast.forecast_metrics(scores))
        best = forecast.select_best_model(errors).join(errors, [*SERIES, "model"])
        mape = F.when(F.col("target") == "factory", F.col("adjusted_mape")).otherwise(F.col("mape"))
        chosen = due.join(best.select(*SERIES, "model", mape.alias("mape")), SERIES, "left").select(
            "plant", F.coalesce("model", F.lit(FALLBACK)).alias("model"), "mape", F.lit(run).alias("run"), "target")
        for name, table in (("terms", terms), ("errors", errors), ("winners", chosen)):
            sinks.upsert(table, f"{out}/{name}", SERIES, "target", due)
    scored = winner_scores(spark, inputs, out).select("plant", "model", "period_start", "y", "yhat", "target")
    sinks.upsert(scored, f"{out}/predictions", [*SERIES, "period_start"], "target")
    winners = sinks.stored_rows(spark, f"{out}/winners", _schema(spark, WINNERS))
    bias = (sinks.stored_rows(spark, f"{out}/errors", _schema(spark, ERRORS))
            .join(winners, [*SERIES, "model"], "left_semi").select(*SERIES, "bias"))
    year_end = forecast.forecast_year_end(features, breakpoint, lambda new: winner_scores(spark, new, out), bias)
    sinks.upsert(forecast.annual_outlook(features, dorm, year_end), f"{out}/outlook", ["plant", "year"], "year")
    return decided.join(winners, SERIES).select(*SERIES, "retrain", "train_rows", "valid_rows", "model", "mape")
