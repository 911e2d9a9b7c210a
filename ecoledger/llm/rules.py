"""Quality rules combined by weak supervision.

No rule decides alone. Each votes good or bad on a document, or abstains, and
expectation-maximisation estimates from the votes of the whole corpus how
often every rule is right. The probability that
follows from a document's votes replaces a test that all rules must pass.
"""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import stored, with_text_columns

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
STATS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
         "n_lines long, n_upper long, n_exclaimed long, n_same_neighbours long, "
         "n_plain long")


def text_stats(text: str) -> tuple:
    """Counts over one whole text, in the order of ``STATS``."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        starts = np.fromiter((seen[w] > 1 for w in windows), bool, len(windows))
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift:len(windows) + shift] |= starts
        repeated = int(covered.sum())
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines), sum(1 for w in words if len(w) > 1 and w.isupper()),
            sum(1 for w in words if w.endswith(b"!")), sum(map(eq, words, words[1:])),
            sum(1 for w in text.split() if w.isalnum() or w[:-1].isalnum()))


def rule_votes() -> dict[str, Column]:
    """Every rule's vote (1 good, -1 bad, 0 none) over the columns of ``STATS``.

    Most rules know one fault and abstain on texts without it, as these may have others.
    """
    words = F.nullif(F.col("n_words"), F.lit(0))
    lines = F.nullif(F.col("n_lines"), F.lit(0))
    plain, same = F.col("n_plain") / words, F.col("n_same_neighbours") / words

    def fault(found: Column) -> Column:
        return F.when(found, -1).otherwise(0)

    return {
        "symbols": fault(F.col("n_symbols") / words >= 0.2),
        "repeated_windows": fault(F.col("n_repeat_words") / words >= 0.5),
        "repeated_lines": fault(F.col("n_dup_lines") / lines >= 0.6),
        "capitals": fault(F.col("n_upper") / words >= 0.3),
        "exclamations": fault(F.col("n_exclaimed") / words >= 0.2),
        "word_length": fault(~(F.col("word_chars") / words).between(2, 20)),
        "repeated_neighbours": fault(same >= 0.2),
        "plain_words": F.when((plain >= 0.8) & (same < 0.2), 1).when(plain <= 0.3, -1).otherwise(0),
    }


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Chance of good quality for every pattern of votes, given how often each pattern occurs.

    A rule's accuracy is how often it votes for, votes against and abstains on
    good and on bad documents. These rates and the share of good documents
    follow from the current chances, and the chances from them; they are
    estimated in turn, starting from the majority of votes. Half a document is added
    to every count, so a rare vote never decides alone. A document on which all
    rules abstain has the chance of any document.
    """
    votes = np.array([p for p, _ in patterns], np.int64).reshape(len(patterns), -1)
    count = np.array([n for _, n in patterns], np.float64)
    silent, chances = ~votes.any(axis=1), np.where(votes.sum(axis=1) >= 0, 0.9, 0.1)
    for _ in range(rounds):
        good, bad = count * chances, count * (1 - chances)
        share = np.log((good.sum() + 0.5) / (bad.sum() + 0.5))
        evidence = np.full(len(votes), share)
        for vote in (-1, 0, 1):
            cast = votes == vote
            often_good, often_bad = ((weight @ cast + 0.5) / (weight.sum() + 1.5) for weight in (good, bad))
            evidence += cast @ np.log(often_good / often_bad)
        chances = 1 / (1 + np.exp(-np.clip(np.where(silent, share, evidence), -500, 500)))
    return {pattern: float(p) for (pattern, _), p in zip(patterns, chances)}


def with_quality_probability(stats: DataFrame) -> DataFrame:
    """Add ``good_probability`` to rows that have the columns of ``STATS``.

    Only the counts of vote patterns reach the driver: three to the number of
    rules at most, whatever the size of the corpus.
    """
    rules = rule_votes()
    voted = stats.withColumn("_votes", F.array(*rules.values()))
    patterns = [(tuple(row["_votes"]), row["count"]) for row in voted.groupBy("_votes").count().collect()]
    if not patterns:
        return stats.withColumn("good_probability", F.lit(None).cast("double"))
    chances = fit_votes(sorted(patterns))
    known = stats.sparkSession.createDataFrame([(list(k), v) for k, v in chances.items()],
                                               "_votes array<int>, good_probability double")
    return voted.drop("good_probability").join(F.broadcast(known), "_votes", "left").drop("_votes")


def base_failed() -> Column:
    """Too short to judge, or mostly repeated text."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def kept() -> Column:
    return ~base_failed() & (F.col("good_probability") >= 0.5)


def with_text_stats(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of ``STATS``; a null text has none of anything."""
    return with_text_columns(documents, text, text_stats, STATS)


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and the rules' joint verdict for every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    stats = stored(with_text_stats(documents).drop("text"), "text-stats")
    return with_quality_probability(stats).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), kept().alias("kept"), "good_probability")
