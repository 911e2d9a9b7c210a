"""Mixing sources to target weights with Pareto order sampling.

A source's target may exceed its size, so a document is expected to appear a
fractional number of times. Its whole copies are certain. The fraction left
is the chance of one more copy: documents are ranked by random odds divided
by these inclusion odds, and taken in that order until the source's target is
met to the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import WORD, document_id, stored

BUCKETS = 1024
# How far the expected copies of long and short documents lie apart, as a share of the room between 0 and 2 copies.
SPREAD = 0.5


def source_targets(sizes: DataFrame, weights: DataFrame, total_share: float = 1.5, most_copies: float = 2) -> DataFrame:
    """Add ``target``: words each source gives to the mix.

    ``sizes`` has source and source_size, ``weights`` source and weight. The
    sources share ``total_share`` of all words by weight. None gives more than
    ``most_copies`` of itself; what exceeds that goes to the others by weight.
    """
    known = stored(sizes.join(weights, sizes["source"].eqNullSafe(weights["source"])).drop(weights["source"]),
                   "source-weights")
    cap = most_copies * F.col("source_size")
    wanted = total_share * (known.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, -1.0
    while level != before:
        before, capped = level, F.col("weight") * level >= cap
        fixed, open_weight = known.agg(F.sum(F.when(capped, cap).otherwise(0.0)),
                                       F.sum(F.when(capped, 0.0).otherwise(F.col("weight").cast("double")))).first()
        if open_weight:
            level = max(level, (wanted - fixed) / open_weight)
    return known.select("source", "source_size", F.least(cap, F.col("weight") * level).cast("double").alias("target"))


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _crossing(sums: DataFrame, bucket: str) -> DataFrame:
    """Per source, the bucket in which the running sum of words passes the quota, and the words before it."""
    w = Window.partitionBy("source").orderBy(bucket)
    running = sums.withColumn("upto", F.sum("words").over(w))
    passing = running.where("upto > quota and upto - words <= quota")
    return passing.select("source", bucket, (F.col("upto") - F.col("words")).alias("before"))


def mix_sources(documents: DataFrame, weights: DataFrame, seed: int = 7, key: str = "doc_id",
                also: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: key, the columns ``also``, size, source_size, target and ``taken``.

    ``taken`` counts the words of the document that the mix takes, repeats
    included: whole copies, and for one document of each source a part of one.
    The same input gives the same mix. Longer documents are preferred. Texts
    that are null or hold no word have size 0 and give nothing; a null source
    is a source of its own.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    # Documents without a key are drawn by their text, each by itself.
    drawn = F.when(F.col(key).isNull(), F.xxhash64(F.lit(seed), "text")).otherwise(F.xxhash64(F.lit(seed), key))
    draw = (F.pmod(drawn, F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = stored(documents.select(key, *also, "source", size.alias("size"), draw.alias("draw")), "document-sizes")
    value = F.col("size") / (F.col("size") + 512)
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.sum(F.col("size") * value).alias("source_value"))
    totals = stored(totals, "source-sizes")
    targets = source_targets(totals.select("source", "source_size"), weights)
    plan = totals.join(targets.drop("source_size"), totals["source"].eqNullSafe(targets["source"])).drop(
        targets["source"])
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = stored(plan.select(F.col("source").alias("_source"), "source_size", "target", ratio.alias("ratio"),
                              F.coalesce(F.try_divide("source_value", "source_size"), F.lit(0.0)).alias("mean_value")),
                  "source-plan")

    # Expected copies average to the source's ratio when weighted by size, and stay between 0 and 2.
    room = F.least(F.col("ratio"), 2 - F.col("ratio"))
    expected = F.col("ratio") + SPREAD * room * (value - F.col("mean_value"))
    joined = sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    chance = F.col("expected") - F.col("copies")
    odds_in = chance * (1 - F.col("draw"))
    odds_out = F.col("draw") * (1 - chance)
    ranked = (joined.withColumn("expected", expected).withColumn("copies", F.floor("expected"))
              # The ratio of odds q as q / (1 + q), which lies between 0 and 1 and keeps the order.
              # Documents without a chance of one more copy have no rank.
              .withColumn("rank", F.when(chance > 0, odds_out / (odds_out + odds_in)))
              .withColumn("coarse", F.least(F.floor(F.col("rank") * BUCKETS), F.lit(BUCKETS - 1)))
              .withColumn("fine", F.floor(F.col("rank") * BUCKETS * BUCKETS)))
    ranked = stored(ranked.drop("expected", "draw", "ratio", "mean_value"), "ranked-documents")
    return _taken(ranked, _cuts(ranked), [key, *also])


def _cuts(ranked: DataFrame) -> DataFrame:
    """Find the bucket of each source's last document in rank order by sums over ever finer buckets of ranks.

    Sources that take nothing beyond whole copies have no such document.
    """
    certain = ranked.groupBy("source").agg(F.first("target").alias("target"),
                                           F.sum(F.col("copies") * F.col("size")).alias("certain"))
    quota = stored(certain.select(F.col("source").alias("_s"),
                                  F.greatest(F.lit(0), F.floor(F.col("target") - F.col("certain") + 1e-6))
                                  .alias("quota")), "quotas")

    ranked, open_quota = ranked.where("rank IS NOT NULL"), quota.where("quota > 0")
    sums = stored(ranked.groupBy("source", "coarse").agg(F.sum("size").alias("words")), "coarse-sums")
    first = stored(_crossing(sums.join(open_quota, _same(F.col("source"), F.col("_s"))).drop("_s"), "coarse")
                   .select(F.col("source").alias("_s"), F.col("coarse").alias("last_coarse"), "before"), "coarse-cut")
    inside = ranked.join(first, _same(F.col("source"), F.col("_s")) & (F.col("coarse") == F.col("last_coarse")))
    fine = stored(inside.groupBy("source", "fine").agg(F.sum("size").alias("words"), F.first("before").alias("before")),
                  "fine-sums")
    left = fine.join(quota, _same(F.col("source"), F.col("_s"))).drop("_s").withColumn(
        "quota", F.col("quota") - F.col("before"))
    second = stored(_crossing(left, "fine").select(F.col("source").alias("_f"), F.col("fine").alias("last_fine"),
                                                   F.col("before").alias("before_fine")), "fine-cut")
    return stored(quota.join(first.withColumnRenamed("_s", "_c"), _same(F.col("_s"), F.col("_c")), "left").drop("_c")
                  .join(second, _same(F.col("_s"), F.col("_f")), "left").drop("_f"), "cuts")


def _taken(ranked: DataFrame, cuts: DataFrame, keys: list[str]) -> DataFrame:
    """Add the words that documents up to the cut give beyond their whole copies."""
    placed = ranked.join(cuts, _same(F.col("source"), F.col("_s"))).drop("_s")

    # Without a bucket that passes the quota, every document fits.
    earlier = (F.col("last_coarse").isNull() | (F.col("coarse") < F.col("last_coarse"))
               | ((F.col("coarse") == F.col("last_coarse"))
                  & (F.col("last_fine").isNull() | (F.col("fine") < F.col("last_fine")))))
    at_cut = F.col("rank").isNotNull() & (F.col("coarse") == F.col("last_coarse")) & (F.col("fine") == F.col("last_fine"))
    order = Window.partitionBy("source").orderBy("rank", *keys, "size").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("before") + F.col("before_fine") + F.coalesce(F.sum("size").over(order), F.lit(0))
    last = (placed.where(at_cut)
            .withColumn("extra", F.greatest(F.lit(0), F.least(F.col("size"), F.col("quota") - ahead))))
    others = (placed.where(~F.coalesce(at_cut, F.lit(False)))
              .withColumn("extra", F.when(F.col("rank").isNotNull() & (F.col("quota") > 0) & earlier, F.col("size")).otherwise(0)))
    both = others.unionByName(last)
    taken = F.least(F.col("copies") * F.col("size") + F.col("extra"), 2 * F.col("size"))
    return both.select(*keys, "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def cycled_weights(documents: DataFrame, cycle: tuple = (3, 1, 2)) -> DataFrame:
    """Weights for the sources in code-point order, null last, taken from ``cycle`` again and again."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return documents.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")).alias("weight"))


def mixed_documents(documents: DataFrame, weights: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mix itself: each document as often as the mix takes it, always whole.

    Where the mix takes a part of a document's words, the document is taken
    once more if the part is at least half of it. That concerns one document of each
    source at most, so a source ends within half a document of its target.
    Rows that agree in key, source and text are taken alike. All columns of ``documents`` stay, whatever their names.
    """
    needed = (key, "text", "source")
    plain = documents.toDF(*[c if c in needed else f"_column{i}" for i, c in enumerate(documents.columns)])
    marked = plain.withColumn("_id", document_id(key, "text"))
    copies = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    mix = (mix_sources(marked.select(*needed, "_id"), weights, key=key, also=("_id",)).where("taken > 0")
           .select("_id", F.col("source").alias("_source"), copies.alias("_copies")).where("_copies > 0")
           .dropDuplicates(["_id", "_source"]))
    same = (marked["_id"] == mix["_id"]) & F.col("source").eqNullSafe(F.col("_source"))
    repeated = marked.join(mix, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*plain.columns).toDF(*documents.columns)


def mix_corpus(spark: SparkSession, root: str) -> DataFrame:
    """What the training mix takes of each document."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return mix_sources(documents, cycled_weights(documents)).drop("source")
