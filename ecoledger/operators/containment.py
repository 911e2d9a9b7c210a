"""Substring join: find every name that occurs inside a text.

Each name is looked up by one short piece of it, the one that occurs in the
fewest texts, so texts and names meet in an equality join, and only pairs
that share this piece are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

PIECE = 4


def _pieces(text: Column, size: Column) -> Column:
    """All different runs of ``size`` characters."""
    starts = F.sequence(F.lit(1), F.length(text) - size + 1)
    return F.when(F.length(text) >= size, F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, size))))


def join_contained(texts: DataFrame, names: DataFrame, text: str = "text", name: str = "name") -> DataFrame:
    """Every row of ``texts`` with each different ``name`` that occurs anywhere in ``text``, once.

    Characters are compared one by one: case and white space count, and no
    character has a special meaning. Null and empty texts and names match nothing.
    Rows of ``texts`` that are alike in all columns count as one.
    """
    names = names.select(name).where(F.length(name) > 0).distinct()
    names = names.withColumn("_size", F.least(F.length(name), F.lit(PIECE)))
    sizes = names.select("_size").distinct()
    texts = texts.where(F.length(text) > 0).distinct().withColumn("_row", F.struct(*texts.columns))
    found = stored(texts.join(F.broadcast(sizes), F.length(text) >= F.col("_size"))  # up to PIECE sizes
                   .select("_row", F.explode(_pieces(F.col(text), F.col("_size"))).alias("_piece")), "text-pieces")
    known = found.groupBy("_piece").agg(F.count("*").alias("_texts"))
    rarest = (names.select(name, F.explode(_pieces(F.col(name), F.col("_size"))).alias("_piece"))
              .join(known, "_piece", "left").groupBy(name)
              .agg(F.min(F.struct(F.coalesce("_texts", F.lit(0)).alias("texts"), "_piece")).alias("_rarest"))
              .select(name, F.col("_rarest._piece").alias("_piece")))
    pairs = found.join(rarest, "_piece").where(F.contains(F.col(f"_row.{text}"), F.col(name)))
    return pairs.select("_row.*", name)
