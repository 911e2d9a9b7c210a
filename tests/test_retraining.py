"""The whole retraining job, with small tree ensembles."""

from pyspark.sql import functions as F

from ecoledger import jobs
from ecoledger.plans.forecast import TARGETS


def test_every_series_keeps_its_best_candidate(spark, small_root, tmp_path):
    out = str(tmp_path / "models")
    rows = {(r.plant, r.target): r for r in jobs.retrain_baselines(spark, small_root, out, trees=10, rounds=3).collect()}
    assert rows and all(r.retrain for r in rows.values())
    for r in rows.values():
        n = r.train_rows + r.valid_rows
        assert r.target in TARGETS and r.train_rows == round(0.8 * n)
    errors = spark.read.parquet(f"{out}/errors").where(~F.col("model").isin("kernel", "boosted")).collect()
    for e in errors:
        err = e.adjusted_mape if e.target == "factory" else e.mape
        assert err is None or rows[e.plant, e.target].mape <= err
    assert {e.model for e in errors} >= {"stepwise", "lasso", "forest", "stacked"}
    scored = spark.read.parquet(f"{out}/predictions").where("yhat is not null").select("plant", "target").distinct()
    assert {(r.plant, r.target) for r in scored.collect()} == set(rows)
