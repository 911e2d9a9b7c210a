import os

import numpy as np
from pyspark.sql import functions as F

from ecoledger.llm import quality


def test_held_out_documents_are_told_apart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = [r for r in quality.classify_documents(spark, root).collect() if r["held_out"] and r["doc_id"] in labels]
    good = [r["score"] for r in rows if labels[r["doc_id"]] == 1]
    bad = [r["score"] for r in rows if labels[r["doc_id"]] == 0]
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert np.mean([g >= quality.ACCEPTED_FROM for g in good]) > 0.95


def test_risk_separates_hidden_negatives():
    rng = np.random.default_rng(1)
    good, bad = rng.normal(1, 1, (3000, 2)), rng.normal(-2, 1, (600, 2))
    weights, intercept = quality.fit_positive_unlabelled(good[:1000], np.vstack([good[1000:], bad]), prior=2000 / 2600)
    chance = 1 / (1 + np.exp(-(np.vstack([good[1000:], bad]) @ weights + intercept)))
    assert (chance[:2000] > 0.5).mean() > 0.95 and (chance[2000:] < 0.5).mean() > 0.9


def test_share_of_good_texts_is_found_from_positives_alone():
    rng = np.random.default_rng(2)
    good, bad = rng.normal(1, 1, (6000, 3)), rng.normal(-2, 1, (6000, 3))
    for share in (0.2, 0.5, 0.9):
        mixed = np.vstack([good[3000:3000 + int(3000 * share)], bad[:3000 - int(3000 * share)]])
        assert abs(quality.estimate_prior(good[:3000], rng.permutation(mixed)) - share) < 0.05


def test_bad_documents_go_without_any_negative_label(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    documents, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    model = quality.train_quality_model(documents, labels.where("quality = 1"))
    unseen = documents.join(labels, "doc_id").where(quality.held_out(F.col("doc_id"))).select("text", "quality")
    rows = quality.score_quality(unseen, model).collect()
    kept = {label: np.mean([r["score"] >= quality.ACCEPTED_FROM for r in rows if r["quality"] == label]) for label in (0, 1)}
    assert kept[0] < 0.1 and kept[1] > 0.95


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (None, "word " * 3, 0.5), (3, "x" * 3_000_000, 0.5),
                                  (3, "again", None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (2, 1), (2, 0), (3, 1), (None, 1), (9, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        scored = quality.score_quality(docs, quality.train_quality_model(docs, known)).collect()
        assert len(scored) == 5 and all(0 <= r["score"] <= 1 for r in scored)
    assert quality.score_quality(docs.limit(0), quality.train_quality_model(docs.limit(0), labels)).count() == 0
