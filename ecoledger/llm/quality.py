"""A document quality classifier learned from positives and unlabelled texts.

Trusted good documents and an unlabelled sample of the corpus are enough: the
risk on bad documents is the risk on unlabelled ones less the share that good
documents cause. That difference is kept from going below zero, so a
flexible model cannot profit from it by overfitting.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 20
CLASSES = 16
FEATURES = CLASSES * CLASSES + 3
ACCEPTED_FROM = 0.3


def _byte_classes() -> np.ndarray:
    """Upper case, lower case, digits, non-ASCII, blank, line end, common marks one by one, and the rest."""
    table = np.full(256, 15, np.int64)
    groups = [range(65, 91), range(97, 123), range(48, 58), range(128, 256), b" \t", b"\n\r", b".", b",", b"!", b"?",
              b"|", b"-_/=", b"'\"`", b"*#$%&@^~+", b"()[]{}<>"]
    for number, group in enumerate(groups):
        table[list(group)] = number
    return table


BYTE_CLASS = _byte_classes()


def text_features(text: str) -> np.ndarray:
    """Frequencies of neighbouring character classes, repeated words and lines, and the length."""
    data = text.encode()
    counts = np.zeros(CLASSES * CLASSES)
    for at in range(0, len(data), CHUNK):
        kinds = BYTE_CLASS[np.frombuffer(data, np.uint8, min(CHUNK + 1, len(data) - at), at)]
        counts += np.bincount(kinds[:-1] * CLASSES + kinds[1:], minlength=CLASSES * CLASSES)
    words, lines = data.split(), data.split(b"\n")
    repeats = sum(map(eq, words, words[1:])) / max(len(words), 1)
    same_lines = 1 - len(set(lines)) / len(lines)
    rest = [np.sqrt(repeats), np.sqrt(same_lines), np.log1p(len(words)) / 10]
    return np.concatenate([np.sqrt(counts / max(counts.sum(), 1)), rest]).astype(np.float32)


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = 600,
                            rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic model that minimises the non-negative risk."""
    centre, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.01
    p, u = ((np.hstack([(x - centre) / scale, np.ones((len(x), 1))])) for x in (positive, unlabelled))
    weights, first, second = (np.zeros(p.shape[1]) for _ in range(3))
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, epochs + 1):
        good_p, good_u = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (p, u))
        # Logistic losses: of calling a positive good, and of calling positives and unlabelled texts bad.
        bad_risk = -np.log1p(-good_u + 1e-12).mean() + prior * np.log1p(-good_p + 1e-12).mean()
        bad_slope = u.T @ good_u / len(u) - prior * (p.T @ good_p) / len(p)
        slope = prior * (p.T @ (good_p - 1)) / len(p) + bad_slope if bad_risk >= 0 else -bad_slope
        slope = slope + decay * np.append(weights[:-1], 0)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        weights = weights - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    slopes = weights[:-1] / scale
    return slopes, float(weights[-1] - centre @ slopes)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among unlabelled ones, from trusted positives alone.

    A model ranks the texts. Above any cutoff, the unlabelled texts hold the
    good ones in proportion, and perhaps bad ones besides. So the share is at
    most the unlabelled part above the cutoff divided by the positives' part.
    The cutoff with the lowest such bound is used, with an allowance for the
    size of the samples. Each half of the texts is ranked by a model of the
    other half. As the bound errs upwards, one standard error is taken off.
    """
    if min(len(positive), len(unlabelled)) < 4:
        return 0.5
    shares = []
    for half in (0, 1):
        weights, _ = fit_positive_unlabelled(positive[half::2], unlabelled[half::2], 0.5)
        good, mixed = positive[1 - half::2] @ weights, unlabelled[1 - half::2] @ weights
        cutoffs = np.quantile(good, np.linspace(0, 0.9, 91))
        above_good, above_mixed = ((scores >= cutoffs[:, None]).mean(axis=1) for scores in (good, mixed))
        doubt = np.sqrt(np.log(40) / 2 / len(good)) + np.sqrt(np.log(40) / 2 / len(mixed))
        best = int(np.argmin((above_mixed + doubt) / above_good))
        shares.append(above_mixed[best] / above_good[best])
    share = min(float(np.mean(shares)), 1.0)
    return float(np.clip(share - np.sqrt(share * (1 - share) / len(unlabelled)), 0.02, 0.98))


def held_out(key: Column) -> Column:
    """One document in five is kept from training."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train_quality_model(documents: DataFrame, labels: DataFrame, sample: int = 8000) -> tuple[np.ndarray, float] | None:
    """Fit on up to ``sample`` trusted positives and as many unlabelled documents, chosen by hashed key.

    A document is a trusted positive if all its labels are 1; other labels
    aren't used. The class prior is estimated from the same texts. Returns None where no trusted positive has a text.
    """
    open_labels = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
    judged = open_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))

    def some(rows: DataFrame, positive: bool) -> DataFrame:
        chosen = rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        return chosen.withColumn("trusted", F.lit(positive))

    unlabelled = documents.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = some(judged.where("quality = 1"), True).unionByName(some(unlabelled, False))
    chosen = chosen.groupBy("doc_id").agg(F.max("trusted").alias("trusted"), F.min("trusted").alias("both"))
    # At most twice ``sample`` short rows, so the broadcast has a fixed bound.
    texts = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]))

    @F.pandas_udf("array<float>")
    def features(column: pd.Series) -> pd.Series:
        return column.map(lambda text: text_features(text or ""))

    found = texts.select("trusted", "both", features("text").alias("features")).toPandas()
    if not found["trusted"].any() or not len(found):
        return None
    matrix = np.array(found["features"].tolist(), np.float64)
    positive = matrix[found["trusted"].to_numpy(bool)]
    in_corpus = ~found["both"].to_numpy(bool) | ~found["trusted"].to_numpy(bool)
    unlabelled = matrix[in_corpus] if in_corpus.any() else matrix
    return fit_positive_unlabelled(positive, unlabelled, estimate_prior(positive, unlabelled))


def score_quality(documents: DataFrame, model: tuple[np.ndarray, float] | None) -> DataFrame:
    """Add ``score``: the estimated chance that a document is good. Without a model every score is 1."""

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        weights, intercept = model
        return column.map(lambda text: float(1 / (1 + np.exp(-np.clip(text_features(text or "") @ weights + intercept,
                                                                      -30, 30))))).astype("float64")

    return documents.withColumn("score", score("text") if model else F.lit(1.0))


def classify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = train_quality_model(documents, spark.read.parquet(f"{root}/labels.parquet"))
    scored = score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED_FROM).cast("int").alias("predicted"))
