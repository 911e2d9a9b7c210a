"""Source precedence: one figure per key from competing feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import SOURCE_RANK
from .latest import pick_max


def by_precedence(candidates: DataFrame, keys: Sequence[str] = ("plant", "period_start"),
                  ranks: dict | None = None) -> DataFrame:
    """Keep, per key, the candidate of the highest-ranked source present.

    ``candidates`` has the keys, ``amount`` and ``source``.  The winner's
    amount is used even when it is 0.
    """
    ranks = ranks or SOURCE_RANK
    table = F.create_map(*[F.lit(x) for kv in ranks.items() for x in kv])
    rank = F.coalesce(F.try_element_at(table, F.col("source")), F.lit(0))
    ranked = candidates.withColumn("_rank", rank)
    return pick_max(ranked, list(keys), ["_rank"], ["amount", "source"]).drop("_rank")
