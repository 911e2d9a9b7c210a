"""Answers of a search index whose figures are nested in buckets, taken in poll by poll."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..operators.latest import pick_max
from ..session import materialize
from . import sinks

HOUR_LEVELS = ("building", "device_id", "channel", "hour")
HOUR = ["building", "device_id", "channel", "hour_start"]
FIGURES = ("min_value", "max_value", "mean_value")
TAKEN = "until timestamp"


def bucket_schema(levels: Sequence[str], figures: Sequence[str]) -> str:
    """Schema of an answer: each level holds buckets with a key, the innermost ones a count and figures."""
    inner = ", ".join(["doc_count: bigint", *[f"{name}: struct<value: double>" for name in figures]])
    for level in reversed(levels):
        inner = f"{level}: struct<buckets: array<struct<key: string, {inner}>>>"
    return f"struct<{inner}>"


def flatten_buckets(answers: DataFrame, payload: str = "payload", levels: Sequence[str] = HOUR_LEVELS,
                    figures: Sequence[str] = FIGURES) -> DataFrame:
    """One row per innermost bucket that counts at least one document.

    The columns of ``answers`` besides the payload stay, followed by the key
    of each level, ``readings`` and the figures. All buckets of a level are read.
    Unreadable answers, missing levels and empty buckets give no row
    and take no others with them.
    """
    kept: list[str | Column] = [c for c in answers.columns if c != payload]
    rows = answers.select(*kept, F.from_json(payload, bucket_schema(levels, figures)).alias("_at"))
    for level in levels:
        rows = rows.select(*kept, F.explode(F.col(f"_at.{level}.buckets")).alias("_at"))
        rows = rows.select(*kept, F.col("_at.key").alias(level), "_at")
        kept.append(level)
    return rows.where("_at.doc_count > 0").select(*kept, F.col("_at.doc_count").alias("readings"),
                                                  *[F.col(f"_at.{name}.value").alias(name) for name in figures])


def take_answers(answers: DataFrame, out: str) -> DataFrame:
    """Take polls (until, payload) into the machine-hours stored in ``out`` and return them all.

    Polls overlap, so of several answers that hold an hour the latest counts.
    ``out`` remembers up to which time answers were taken; only later ones are
    read. Hours are stored by key before that time moves on, so a run that
    stopped between the two is repeated without harm. The answers are
    read once: their latest time is noted on the way.
    """
    spark = answers.sparkSession
    hours, taken = f"{out}/hours", f"{out}/taken"
    mark = spark.read.schema(TAKEN).parquet(taken).agg(F.max("until")).first()[0] if sinks.path_exists(spark, taken) else None
    fresh = answers if mark is None else answers.where(F.col("until") > F.lit(mark))
    polls = Observation()
    fresh = fresh.observe(polls, F.max(F.unix_micros("until")).alias("until"))
    figures = flatten_buckets(fresh).withColumn("hour_start", F.timestamp_millis(F.col("hour").cast("long")))
    latest = pick_max(figures, HOUR, ["until"], ["readings", *FIGURES]).select(
        *HOUR, "readings", *FIGURES, F.to_date("hour_start").alias("day"))
    latest = materialize(latest)
    until = polls.get["until"]
    if until is not None:
        sinks.upsert(latest, hours, HOUR, "day")
        sinks.append(spark.range(1, numPartitions=1).select(F.timestamp_micros(F.lit(until)).alias("until")), taken)
    return sinks.stored_rows(spark, hours, latest.schema).select(*HOUR, "readings", *FIGURES)
