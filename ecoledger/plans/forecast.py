"""Per-plant electricity baselines: features, splits, fits, metrics, scoring.

Many small series are fitted at once: every (plant, target) series is a
group of ``applyInPandas`` (a few dozen monthly rows each), so Spark
spreads the series over executors while NumPy fits one series in a task.
Models are stored as rows (plant, target, feature, coefficient) and
scored with a join and a grouped sum, never collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config as C
from ..functions import stats
from ..functions.periods import lit_date
from ..operators.rollup import plant_level
from ..session import materialize
from ..sources.payloads import ingest_weather
from . import kpis
from .facts import Facts
from .headcount import monthly_mean_headcount

TARGETS = ("ac", "ap", "production", "factory")
CROSS_LAG = {"ap": "ac", "production": "ap"}
DRIVERS = ("average_temperature", "member_counts", "revenue", "production_qty")
FEATURE_COLUMNS = ("ac", "ap", "production", "base", "factory", "average_temperature",
                   "member_counts", "revenue", "production_qty")


def load_breakdown(meters: DataFrame) -> DataFrame:
    """Monthly load per plant from days on which all four sub-meters were read."""
    table = F.create_map(*[F.lit(x) for kv in C.LOAD_LABELS.items() for x in kv])
    rows = (meters.where(F.col("consumetype").isin(list(C.LOAD_LABELS)) & F.col("plant").isNotNull())
            .withColumn("load", F.try_element_at(table, F.col("consumetype"))))
    daily = rows.groupBy("plant", "day").agg(
        *[F.sum(F.when(F.col("load") == l, F.col("power"))).alias(l) for l in C.LOADS])
    complete = daily
    for l in C.LOADS:
        complete = complete.where(F.col(l).isNotNull())
    monthly = complete.groupBy("plant", F.trunc("day", "month").alias("period_start")).agg(
        *[F.sum(l).alias(l) for l in C.LOADS])
    factory = sum((F.col(l) for l in C.LOADS[1:]), F.col(C.LOADS[0]))
    return monthly.withColumn("factory", factory).select("plant", "period_start", *C.LOADS, "factory")


def plant_temperature(f: Facts) -> DataFrame:
    return f.lake.memo("weather", lambda: ingest_weather(f.lake.weather_monthly, f.plant_names))


def feature_table(f: Facts) -> DataFrame:
    """Plant-month feature table: loads, temperature, headcount, revenue, output.

    Sources are full-outer combined on (plant, period_start) with a single
    union and aggregate rather than a chain of outer joins.
    """
    loads = load_breakdown(f.meters)
    temp = plant_temperature(f).select("plant", "period_start", F.col("temperature").alias("average_temperature"))
    monthly = f.lake.memo("monthly_headcount", lambda: monthly_mean_headcount(f.lake.employees))
    heads = monthly.groupBy("plant", "period_start").agg(F.sum("headcount").alias("member_counts"))
    rev = plant_level(kpis.staged(f, "revenue")).withColumnRenamed("amount", "revenue")
    prod = plant_level(kpis.staged(f, "production")).withColumnRenamed("amount", "production_qty")

    def long(df, cols):
        return df.select("plant", "period_start",
                         F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v"))
                                             for c in cols])).alias("kv"))
    parts = [long(loads, [*C.LOADS, "factory"]), long(temp, ["average_temperature"]),
             long(heads, ["member_counts"]), long(rev, ["revenue"]), long(prod, ["production_qty"])]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    wide = union.groupBy("plant", "period_start").agg(
        *[F.max(F.when(F.col("kv.k") == c, F.col("kv.v"))).alias(c) for c in FEATURE_COLUMNS])
    bo = f.plant_names.select("plant", "bo")
    return (wide.join(bo, "plant", "left")
            .select("plant", "period_start", "bo", *FEATURE_COLUMNS))


def training_window(features: DataFrame) -> DataFrame:
    """Plant-months that baselines may learn from.

    Months up to the plant's last complete one (cooling load, revenue and
    production all known, leaving out what the plant never reports) whose
    total load is neither missing nor zero.  ``drivers`` names the drivers
    known in at least one of those months.
    """
    plant = Window.partitionBy("plant")
    complete = F.lit(True)
    for c in ("ac", "revenue", "production_qty"):
        complete = complete & (F.col(c).isNotNull() | (F.count(c).over(plant) == 0))
    rows = (features.withColumn("_complete", complete)
            .withColumn("last_complete", F.max(F.when(F.col("_complete"), F.col("period_start"))).over(plant))
            .where((F.col("period_start") <= F.col("last_complete")) & (F.col("factory") != 0)))
    known = F.array(*[F.when(F.count(d).over(plant) > 0, F.lit(d)) for d in sorted(DRIVERS)])
    return rows.select("plant", "period_start", "factory", "last_complete", F.array_compact(known).alias("drivers"))


def temperature_breakpoint(features: DataFrame) -> DataFrame:
    """Temperature where cooling load bends, per plant, and each month's flag.

    d2 = ac(t) - 2 ac(t-1) + ac(t-2) by row position; the cut-off is the
    temperature of the row with the largest |d2| (earliest on ties).
    """
    rows = features.where(F.col("ac").isNotNull() & F.col("average_temperature").isNotNull())
    w = Window.partitionBy("plant").orderBy("period_start")
    d2 = F.col("ac") - 2 * F.lag("ac", 1).over(w) + F.lag("ac", 2).over(w)
    rows = rows.withColumn("_d2", F.abs(d2))
    key = F.struct(F.col("_d2"), (-F.unix_date("period_start")).alias("_early"), F.col("average_temperature").alias("t"))
    cut = (rows.where(F.col("_d2").isNotNull()).groupBy("plant")
           .agg(F.max(key).alias("_k")).select("plant", F.col("_k.t").alias("cutoff")))
    return (rows.join(cut, "plant", "left")
            .select("plant", "period_start", "cutoff",
                    (F.col("average_temperature") <= F.col("cutoff")).cast("int").alias("flag")))


def lag_interaction_features(features: DataFrame, breakpoint: DataFrame) -> DataFrame:
    """Model inputs per (plant, target, month) as a map of feature -> value.

    lag1 is the target of the previous calendar month (rows without a
    positive lag1 drop); 'ap' also gets last month's 'ac' and 'production'
    last month's 'ap'; every unordered pair of distinct drivers adds a
    product feature named 'a*b'.
    """
    base = features.join(breakpoint.select("plant", "period_start", "flag"), ["plant", "period_start"], "left")
    w = Window.partitionBy("plant").orderBy("period_start")
    prev_month = F.lag("period_start", 1).over(w)
    base = base.withColumn("_prev_ok", prev_month == F.add_months("period_start", -1))
    for t in TARGETS:
        base = base.withColumn(f"_lag_{t}", F.when(F.col("_prev_ok"), F.lag(t, 1).over(w)))
    out = None
    for t in TARGETS:
        cross = F.col(f"_lag_{CROSS_LAG[t]}") if t in CROSS_LAG else None
        part = (base.where(F.col(f"_lag_{t}") > 0)
                .select("plant", F.lit(t).alias("target"), "period_start",
                        F.col(t).cast("double").alias("y"),
                        feature_map(t, F.col(f"_lag_{t}"), cross).alias("features")))
        out = part if out is None else out.unionByName(part)
    return out


def feature_names(target: str) -> list[str]:
    """Names of a target's features, in a fixed order."""
    names = ["lag1"] + ([f"{CROSS_LAG[target]}_lag1"] if target in CROSS_LAG else []) + [*DRIVERS, "flag"]
    return names + [f"{a_}*{b_}" for a_, b_ in combinations(names, 2)]


def feature_map(target: str, lag1, cross_lag=None):
    """Map of feature name -> value from the lag columns and the driver columns."""
    names = ["lag1"] + ([f"{CROSS_LAG[target]}_lag1"] if target in CROSS_LAG else []) + [*DRIVERS, "flag"]
    values = {"lag1": lag1}
    if target in CROSS_LAG:
        values[f"{CROSS_LAG[target]}_lag1"] = cross_lag
    for d in DRIVERS:
        values[d] = F.col(d)
    values["flag"] = F.col("flag")
    for a_, b_ in combinations(names, 2):
        values[f"{a_}*{b_}"] = values[a_] * values[b_]
    return F.create_map(*[x for k, v in values.items() for x in (F.lit(k), v.cast("double"))])


def chronological_split(features: DataFrame, p: float = 0.8, p_plants=(), p_other: float = 0.85) -> DataFrame:
    """First round-half-even(n x p) rows of each series train, the rest validate."""
    w = Window.partitionBy("plant", "target").orderBy("period_start")
    n = F.count("*").over(Window.partitionBy("plant", "target"))
    share = F.when(F.col("plant").isin(list(p_plants)), F.lit(p_other)).otherwise(F.lit(p)) if p_plants else F.lit(p)
    train = F.row_number().over(w) <= F.bround(n * share)
    return features.select("plant", "target", "period_start",
                           F.when(train, "train").otherwise("valid").alias("split"))


def dealt_by_series(rows: DataFrame) -> DataFrame:
    """``rows`` with each series in one of ``spark.sql.shuffle.partitions`` tasks.

    A series is few bytes but much work to fit.  Without a number of its own
    the shuffle is merged by size, and a few tasks fit all series.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "plant", "target")


def _long_train(features: DataFrame, split: DataFrame) -> DataFrame:
    rows = features.join(split, ["plant", "target", "period_start"]).where(F.col("split") == "train")
    return dealt_by_series(rows).select("plant", "target", "period_start", "y",
                       F.explode("features").alias("feature", "value"))


COEF_SCHEMA = "plant string, target string, feature string, coefficient double"


def _series_matrix(pdf: pd.DataFrame, names: list[str] | None = None):
    """Features and target of the months that know every feature used, and the features' names.

    Without ``names``, features are used that at least half of the months know:
    a rarely reported driver costs its own column, not the other months.
    """
    pdf = pdf[pdf[["period_start", "y", "value"]].notna().all(axis=1)].drop_duplicates(["period_start", "y", "feature"])
    found, column = np.unique(pdf["feature"].to_numpy(dtype=str), return_inverse=True)
    month = pd.factorize(pdf["period_start"], sort=True)[0]
    months, row = np.unique(np.column_stack([month, pdf["y"].to_numpy(dtype=float)]), axis=0, return_inverse=True)
    table = np.full((len(months), len(found)), np.nan)
    table[row, column] = pdf["value"].to_numpy(dtype=float)
    if names is None:
        known = found[2 * (~np.isnan(table)).sum(axis=0) >= len(months)].tolist()
        names = sorted(known, key=lambda c: (c != "lag1", c))
    at = {name: i for i, name in enumerate(found.tolist())}
    X = np.column_stack([np.empty((len(months), 0)), *[table[:, at[n]] if n in at else np.full(len(months), np.nan) for n in names]])
    ok = ~np.isnan(X).any(axis=1)
    return X[ok], months[ok, 1], names


def _stepwise_group(key, pdf: pd.DataFrame) -> pd.DataFrame:
    plant, target = key
    X, y, names = _series_matrix(pdf)
    if len(y) == 0 or not names:
        return pd.DataFrame(columns=["plant", "target", "feature", "coefficient"])
    protect = names.index("lag1") if "lag1" in names else 0
    cols, beta = stats.backward_stepwise(X, y, p_max=0.01, protect=protect)
    return pd.DataFrame({"plant": plant, "target": target, "feature": [names[c] for c in cols],
                         "coefficient": np.asarray(beta, dtype=float)})


def fit_stepwise_ols(features: DataFrame, split: DataFrame) -> DataFrame:
    """Per-series no-intercept OLS with backward elimination (p > 0.01), as model rows."""
    return _long_train(features, split).groupBy("plant", "target").applyInPandas(_stepwise_group, COEF_SCHEMA)


ALPHAS = [round(0.01 * i, 2) for i in range(100)]


def _lasso_group(key, pdf: pd.DataFrame) -> pd.DataFrame:
    plant, target = key
    X, y, names = _series_matrix(pdf)
    if len(y) < 2 or not names:
        # Too short to fit: next month repeats the last one.
        return pd.DataFrame({"plant": [plant], "target": [target], "feature": ["lag1"], "coefficient": [1.0]})
    alpha = stats.kfold_lasso_alpha(X, y, ALPHAS, folds=10)
    w = stats.lasso_cd(X, y, alpha)
    keep = w != 0
    return pd.DataFrame({"plant": plant, "target": target, "feature": [n for n, k in zip(names, keep) if k],
                         "coefficient": w[keep]})


def fit_lasso(features: DataFrame, split: DataFrame) -> DataFrame:
    """Per-series no-intercept lasso with a 10-fold cross-validated penalty."""
    return _long_train(features, split).groupBy("plant", "target").applyInPandas(_lasso_group, COEF_SCHEMA)


def score(features: DataFrame, coefficients: DataFrame, model: str) -> DataFrame:
    """Linear predictions: join model rows to feature values and sum per month.

    A month that lacks a value for any term of its model has no prediction.
    """
    coefficients = coefficients.join(coefficients.groupBy("plant", "target").agg(F.count("*").alias("_terms")),
                                     ["plant", "target"])
    vals = features.select("plant", "target", "period_start", "y", F.explode("features").alias("feature", "value"))
    j = vals.join(coefficients, ["plant", "target", "feature"])
    return (j.groupBy("plant", "target", "period_start", "y")
            .agg(F.when(F.count("value") == F.first("_terms"), F.sum(F.col("value") * F.col("coefficient"))).alias("yhat"))
            .withColumn("model", F.lit(model)))


def predictions(features: DataFrame, split: DataFrame, models: dict) -> DataFrame:
    """(plant, target, model, period_start, split, y, yhat) for every model."""
    out = None
    for name, coefs in models.items():
        p = score(features, coefs, name)
        out = p if out is None else out.unionByName(p)
    return out.join(split, ["plant", "target", "period_start"]).select(
        "plant", "target", "model", "period_start", "split", "y", "yhat")


def forecast_metrics(preds: DataFrame, recent: int = 6) -> DataFrame:
    """Validation MAPE, training bias (except the last ``recent`` months) and adjusted MAPE."""
    series = Window.partitionBy("plant", "target", "model", "split").orderBy(F.col("period_start").desc())
    p = preds.withColumn("_back", F.row_number().over(series))
    bias_rows = p.where((F.col("split") == "train") & (F.col("_back") > recent) & (F.col("yhat") != 0))
    bias = bias_rows.groupBy("plant", "target", "model").agg(
        F.avg((F.col("y") - F.col("yhat")) / F.col("yhat")).alias("bias"))
    valid = p.where((F.col("split") == "valid") & (F.col("y") != 0)).join(bias, ["plant", "target", "model"], "left")
    adj = F.col("yhat") * (1 + F.coalesce(F.col("bias"), F.lit(0.0)))
    m = valid.groupBy("plant", "target", "model").agg(
        F.avg(F.abs(F.col("y") - F.col("yhat")) / F.col("y")).alias("mape"),
        F.avg(F.abs(F.col("y") - adj) / F.col("y")).alias("adjusted_mape"))
    keys = preds.select("plant", "target", "model").distinct()
    return (keys.join(m, ["plant", "target", "model"], "left").join(bias, ["plant", "target", "model"], "left")
            .select("plant", "target", "model", "mape", "bias", "adjusted_mape"))


def select_best_model(metrics: DataFrame, excluded=("kernel", "boosted")) -> DataFrame:
    """Lowest validation error per series (adjusted for the factory total)."""
    err = F.when(F.col("target") == "factory", F.col("adjusted_mape")).otherwise(F.col("mape"))
    eligible = metrics.where(~F.col("model").isin(list(excluded)) & err.isNotNull()).withColumn("_err", err)
    w = Window.partitionBy("plant", "target").orderBy("_err", "model")
    return (eligible.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("plant", "target", "model"))


def retrain_decision(current: DataFrame, best: DataFrame) -> DataFrame:
    """Retrain unless the current error is strictly below the stored best."""
    j = current.select("plant", "target", F.col("mape").alias("cur")).join(
        best.select("plant", "target", F.col("mape").alias("best")), ["plant", "target"], "full")
    keep = (F.col("cur") < F.col("best"))
    return j.select("plant", "target", (~F.coalesce(keep, F.lit(False))).alias("retrain"))


def profile_columns(features: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """Per plant and numeric feature column: rows, nulls, mean, min, max."""
    long = features.select("plant", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in columns])).alias("kv"))
    v = F.col("kv.v")
    return (long.groupBy("plant", F.col("kv.feature").alias("feature"))
            .agg(F.count("*").alias("rows"), F.count_if(v.isNull()).alias("nulls"),
                 F.avg(v).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max")))


def schema_anomalies(expected: DataFrame, new: DataFrame) -> DataFrame:
    """Column anomalies of a new profile against stored expectations."""
    e = expected.select("plant", "feature", (F.col("nulls") / F.col("rows")).alias("e_share"), F.lit(1).alias("_e"))
    n = new.select("plant", "feature", (F.col("nulls") / F.col("rows")).alias("n_share"), F.lit(1).alias("_n"))
    j = e.join(n, ["plant", "feature"], "full")
    reason = (F.when(F.col("_n").isNull(), "missing").when(F.col("_e").isNull(), "unexpected")
              .when(F.col("n_share") > F.col("e_share"), "nulls"))
    return j.select("plant", "feature", reason.alias("reason")).where(F.col("reason").isNotNull())


def feature_drift(features: DataFrame, split_month: dt.date, columns=DRIVERS, bins: int = 10,
                  threshold: float = 0.01) -> DataFrame:
    """Jensen-Shannon divergence (log2) of each driver before and from a month.

    Ten equal-width bins over the pooled min..max of the plant's values.
    """
    long = (features.select("plant", "period_start", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in columns])).alias("kv"))
        .select("plant", "period_start", "kv.feature", "kv.v").where(F.col("v").isNotNull()))
    long = long.withColumn("side", F.when(F.col("period_start") < lit_date(split_month), "p").otherwise("q"))
    rng = long.groupBy("plant", "feature").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / width), F.lit(bins - 1))).cast("int")
    binned = long.join(rng, ["plant", "feature"]).withColumn("bin", b)
    counts = binned.groupBy("plant", "feature", "bin").agg(
        F.count_if(F.col("side") == "p").alias("cp"), F.count_if(F.col("side") == "q").alias("cq"))
    tot = Window.partitionBy("plant", "feature")
    shares = (counts.withColumn("p", F.try_divide(F.col("cp"), F.sum("cp").over(tot)))
              .withColumn("q", F.try_divide(F.col("cq"), F.sum("cq").over(tot)))
              .withColumn("m", (F.col("p") + F.col("q")) / 2))

    def term(x):
        return F.when(F.col(x) > 0, F.col(x) * F.log2(F.col(x) / F.col("m"))).otherwise(F.lit(0.0))
    js = shares.groupBy("plant", "feature").agg((0.5 * F.sum(term("p")) + 0.5 * F.sum(term("q"))).alias("js"))
    return js.select("plant", "feature", "js", (F.col("js") > threshold).alias("drift"))


def chosen_coefficients(best: DataFrame, models: dict) -> DataFrame:
    """Model rows of each series' chosen model."""
    out = None
    for name, coefs in models.items():
        part = coefs.withColumn("model", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out.join(best, ["plant", "target", "model"], "left_semi")


def _by_target(scores: DataFrame, value: str) -> DataFrame:
    """One row per plant and month with a column per target."""
    return scores.groupBy("plant", "period_start").agg(
        *[F.max(F.when(F.col("target") == t, F.col(value))).alias(t) for t in TARGETS])


def _score_next_month(loads: DataFrame, drivers: DataFrame, scorer: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Predictions of the month after each row of ``loads`` (plant, period_start, one column per target)."""
    last = loads.select("plant", F.add_months("period_start", 1).alias("period_start"),
                        *[F.col(t).alias(f"_last_{t}") for t in TARGETS])
    rows = drivers.join(last, ["plant", "period_start"])
    inputs = [rows.select("plant", F.lit(t).alias("target"), "period_start", F.lit(None).cast("double").alias("y"),
                          feature_map(t, F.col(f"_last_{t}"), F.col(f"_last_{CROSS_LAG[t]}") if t in CROSS_LAG else None)
                          .alias("features")) for t in TARGETS]
    return scorer(reduce(DataFrame.unionByName, inputs))


def _drivers(ft: DataFrame, breakpoint: DataFrame) -> DataFrame:
    return (ft.join(breakpoint.select("plant", "period_start", "flag"), ["plant", "period_start"], "left")
            .select("plant", "period_start", *DRIVERS, "flag"))


def score_baseline(ft: DataFrame, breakpoint: DataFrame, features: DataFrame, best: DataFrame,
                   models: dict) -> DataFrame:
    """Every month scored with each series' chosen model, one column per target.

    A month starts from the actual loads of the month before, and December
    from November's scores.  A December without them has no score.
    """
    coefs = chosen_coefficients(best, models).drop("model")
    direct = _by_target(score(features.where(F.month("period_start") != 12), coefs, "chosen"), "yhat")
    november = direct.where(F.month("period_start") == 11)
    december = _by_target(_score_next_month(november, _drivers(ft, breakpoint),
                                            lambda rows: score(rows, coefs, "chosen")), "yhat")
    return direct.unionByName(december)


def recursive_forecast(ft: DataFrame, breakpoint: DataFrame, best: DataFrame, models: dict,
                       metrics: DataFrame) -> DataFrame:
    """November from October actuals, then December from November's forecast.

    Covers every year in which a plant has October loads; the factory
    total is adjusted by the chosen model's training bias.
    """
    coefs = chosen_coefficients(best, models).drop("model")
    bias = metrics.join(best, ["plant", "target", "model"], "left_semi").select("plant", "target", "bias")
    return forecast_year_end(ft, breakpoint, lambda rows: score(rows, coefs, "chosen"), bias)


def forecast_year_end(ft: DataFrame, breakpoint: DataFrame, scorer: Callable[[DataFrame], DataFrame],
                      bias: DataFrame) -> DataFrame:
    """November and December forecasts from any ``scorer`` of model inputs (plant, target, period_start -> yhat)."""
    drivers = _drivers(ft, breakpoint)

    def next_month(loads: DataFrame) -> DataFrame:
        scored = _score_next_month(loads, drivers, scorer).join(bias, ["plant", "target"], "left")
        factor = F.when(F.col("target") == "factory", 1 + F.coalesce(F.col("bias"), F.lit(0.0))).otherwise(1.0)
        return scored.select("plant", "target", "period_start", (F.col("yhat") * factor).alias("forecast"))

    october = ft.where((F.month("period_start") == 10) & F.col("factory").isNotNull())
    november = next_month(october.select("plant", "period_start", *TARGETS))
    return november.unionByName(next_month(_by_target(november, "forecast")))


def annual_outlook(ft: DataFrame, dorm: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Ten actual months + 12 x mean dormitory month + the Nov and Dec forecasts.

    Only plant-years with exactly ten January-October factory rows; the
    outlook is null where one of the two forecasts is missing.
    """
    jan_oct = ft.where((F.month("period_start") <= 10) & F.col("factory").isNotNull()).withColumn(
        "year", F.year("period_start"))
    years = jan_oct.groupBy("plant", "year").agg(F.count("*").alias("n"), F.sum("factory").alias("actual"))
    d = (dorm.where(F.month("period_start") <= 10).groupBy("plant", F.year("period_start").alias("year"))
         .agg(F.sum("amount").alias("dorm")))
    fc = (forecasts.where(F.col("target") == "factory")
          .groupBy("plant", F.year("period_start").alias("year"))
          .agg(F.when(F.count("forecast") == 2, F.sum("forecast")).alias("fc")))
    j = years.where(F.col("n") == 10).join(d, ["plant", "year"], "left").join(fc, ["plant", "year"], "left")
    outlook = F.col("actual") + 12 * F.coalesce(F.col("dorm"), F.lit(0.0)) / 10 + F.col("fc")
    return j.select("plant", F.col("year").cast("int").alias("year"), outlook.alias("outlook"))


def recent_error(preds: DataFrame, best: DataFrame, months: int = 3) -> DataFrame:
    """MAPE of each series' chosen model over its latest ``months`` rows."""
    p = preds.join(best, ["plant", "target", "model"], "left_semi").where(F.col("y") != 0)
    w = Window.partitionBy("plant", "target").orderBy(F.col("period_start").desc())
    recent = p.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= months)
    return recent.groupBy("plant", "target").agg(F.avg(F.abs(F.col("y") - F.col("yhat")) / F.col("y")).alias("mape"))


def for_trees(rows: DataFrame) -> DataFrame:
    """``rows`` in no more partitions than the cluster has cores.

    Growing trees takes thousands of short jobs, and every partition of each
    one reports to the driver.
    """
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def _pooled_vectors(train: DataFrame, target: str):
    """Vectors of the features that at least half of a target's months know, from the months that know them all."""
    rows = train.where(F.col("target") == target)
    names = feature_names(target)
    known = rows.agg(F.count("*").alias("_n"), *[F.count(F.col("features")[n]).alias(n) for n in names]).first()
    names = [n for n in names if known["_n"] and 2 * known[n] >= known["_n"]]
    values = F.array(*[F.col("features")[n] for n in names]).cast("array<double>")
    complete = rows.withColumn("x", values).where(F.forall("x", lambda v: v.isNotNull()) & (F.size("x") > 0))
    return for_trees(complete).select("plant", "period_start", "y", array_to_vector("x").alias("x")), names


def fit_pooled_trees(features: DataFrame, split: DataFrame, kind: str, seed: int = 100,
                     trees: int = 1000, depth: int = 6, rate: float = 0.2, rounds: int = 200) -> DataFrame:
    """Tree ensemble per target pooled over plants, refitted on its important features.

    ``kind`` 'forest' (MLlib random forest) or 'boosted' (MLlib gradient-
    boosted trees).  Returns target, feature, importance of the refit.
    The training rows are checkpointed once, and the four targets are
    fitted as concurrent Spark jobs, so the many small boosting stages
    of one target overlap with those of the others.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
    spark = features.sparkSession
    train = materialize(features.join(split.where(F.col("split") == "train"), ["plant", "target", "period_start"])
                        .where(F.col("y").isNotNull()).select("plant", "target", "period_start", "y", "features"))

    def model():
        if kind == "forest":
            return RandomForestRegressor(featuresCol="x", labelCol="y", numTrees=trees, seed=seed)
        return GBTRegressor(featuresCol="x", labelCol="y", maxDepth=depth, stepSize=rate, maxIter=rounds, seed=seed)

    def fit_target(t: str) -> list:
        data, names = _pooled_vectors(train, t)
        if data.isEmpty():
            return []
        imp = model().fit(data).featureImportances.toArray()
        keep = [i for i, v in enumerate(imp) if v >= imp.mean() and v > 0] or list(range(len(names)))
        sub = data.select("y", array_to_vector(F.array(*[vector_to_array("x")[i] for i in keep])).alias("x"))
        imp2 = model().fit(sub).featureImportances.toArray()
        return [(t, names[i], float(imp2[j])) for j, i in enumerate(keep)]

    with ThreadPoolExecutor(len(TARGETS)) as pool:
        out = [row for rows in pool.map(fit_target, TARGETS) for row in rows]
    return spark.createDataFrame(out, "target string, feature string, importance double")


def kernel_model(X: np.ndarray, y: np.ndarray, gamma: float = 0.001, epsilon: float = 1e-5, C: float = 100.0):
    """RBF support-vector regression on the features most correlated with ``y``: (prediction function, number of features).

    Features and ``y`` are standardised, so ``epsilon`` and ``C`` mean the same for every series.
    """
    mu, sd = X.mean(axis=0), X.std(axis=0)
    sd[sd == 0] = 1.0
    middle, width = y.mean(), y.std() or 1.0
    Z, target = (X - mu) / sd, (y - middle) / width
    corr = np.abs(Z.T @ target)
    top = np.argsort(-corr, kind="stable")[: max(1, Z.shape[1] // 2)]
    weights, offset = stats.support_vector_regression(stats.rbf_kernel(Z[:, top], Z[:, top], gamma), target, C, epsilon)

    def predict(new: np.ndarray) -> np.ndarray:
        kernel = stats.rbf_kernel(((new - mu) / sd)[:, top], Z[:, top], gamma)
        return middle + width * (kernel @ weights + offset)
    return predict, len(top)


def _mape(y: np.ndarray, fit: np.ndarray) -> float:
    ok = (y != 0) & ~np.isnan(fit)
    return float(np.mean(np.abs(y[ok] - fit[ok]) / np.abs(y[ok]))) if ok.any() else float("nan")


def _kernel_group(key, pdf: pd.DataFrame) -> pd.DataFrame:
    plant, target = key
    train = pdf["split"] == "train"
    X, y, names = _series_matrix(pdf[train])
    later, later_y, _ = _series_matrix(pdf[~train], names)
    if len(y) < 3 or not names:
        # Too short to fit: each month repeats the last one.
        n_features = 1

        def predict(new: np.ndarray) -> np.ndarray:
            return new[:, names.index("lag1")] if "lag1" in names else np.full(len(new), np.nan)
    else:
        predict, n_features = kernel_model(X, y)
    return pd.DataFrame({"plant": [plant], "target": [target], "n_features": [n_features],
                         "train_mape": [_mape(y, predict(X))], "valid_mape": [_mape(later_y, predict(later))]})


def fit_kernel(features: DataFrame, split: DataFrame) -> DataFrame:
    """Per-series RBF support-vector regression, fitted on the features most
    correlated with the target; reports the error on training and later months.

    A series with fewer than three complete months repeats its last month
    instead. That counts as one feature, and an error is null where no month
    can be compared.
    """
    rows = dealt_by_series(features.join(split, ["plant", "target", "period_start"])).select(
        "plant", "target", "period_start", "y", "split", F.explode("features").alias("feature", "value"))
    schema = "plant string, target string, n_features int, train_mape double, valid_mape double"
    return rows.groupBy("plant", "target").applyInPandas(_kernel_group, schema)


def _stack_group(key, pdf: pd.DataFrame) -> pd.DataFrame:
    plant, target = key
    wide = pdf.pivot_table(index=["period_start", "y"], columns="model", values="yhat").reset_index().dropna()
    models = [c for c in wide.columns if c not in ("period_start", "y")]
    if len(wide) <= len(models):
        # Too short to fit: the mean of the base models.
        models = models or sorted(pdf["model"].unique())
        return pd.DataFrame({"plant": plant, "target": target, "term": ["intercept", *models],
                             "weight": [0.0] + [1 / len(models)] * len(models)})
    X = np.column_stack([np.ones(len(wide)), wide[models].to_numpy(dtype=float)])
    w, *_ = np.linalg.lstsq(X, wide["y"].to_numpy(dtype=float), rcond=None)
    return pd.DataFrame({"plant": plant, "target": target, "term": ["intercept", *models], "weight": w})


def fit_stack(preds: DataFrame) -> DataFrame:
    """Linear model with intercept over the base models' training predictions, per series.

    A series with no more common months than base models gets their mean.
    """
    train = preds.where(F.col("split") == "train").select("plant", "target", "model", "period_start", "y", "yhat")
    return dealt_by_series(train).groupBy("plant", "target").applyInPandas(
        _stack_group, "plant string, target string, term string, weight double")
