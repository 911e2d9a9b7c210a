"""From raw documents to packed training sequences, in stages that each read what the one before kept.

``run(spark, folder)`` applies all stages to ``<folder>/documents.parquet``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoledger.llm import mixing, packing, quality, rules, simhash
from ecoledger.llm.common import stored


def send_small_batches(spark: SparkSession) -> None:
    """Documents are long, so Python workers get fewer of them at once than the 10,000 rows that are usual."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def kept_by(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, unchanged.

    The judge sees the table's own columns under other names, so none of them clashes with a column that it adds.
    """
    needed = ("doc_id", "text")
    plain = docs.toDF(*[c if c in needed else f"_column{i}" for i, c in enumerate(docs.columns)])
    return judge(plain).select(*plain.columns).toDF(*docs.columns)


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null and empty texts are scored like any other; without labels all stay."""
    send_small_batches(spark)
    model = quality.train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return kept_by(docs, lambda rows: quality.score_quality(rows, model).where(F.col("score") >= quality.ACCEPTED_FROM))


def accept_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject together, null and empty texts among them."""
    send_small_batches(spark)
    return kept_by(docs, lambda rows: rules.with_quality_probability(rules.with_text_stats(rows)).where(rules.kept()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest doc_id."""
    send_small_batches(spark)
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents until each source has its share of the words."""
    return mixing.mixed_documents(docs, mixing.cycled_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into training sequences."""
    send_small_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), cached_words=80_000)


STAGES = [
    ("quality classifier", accept_quality),
    ("quality rules", accept_rules),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
