import math

import numpy as np
from pyspark.sql import functions as F

from ecoledger.llm import topk


def test_same_as_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(topk, "REGIONS", 8)
    monkeypatch.setattr(topk, "BLOCK_ROWS", 15)
    monkeypatch.setattr(topk, "QUERY_ROWS", 7)
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=6).round(1).tolist()) for i in range(200)] + [(200 + i, [0.5] * 6) for i in range(40)]
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (302, [math.nan] * 6), (303, [math.inf] * 6), (None, [1.0] * 6),
           (340, [1.0, 2.0]), (7, [0.1] * 6)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("extra"))
    quantised = df.select("vec_id", topk.quantised(F.col("embedding")).alias("vector"), "score")
    got = topk.search(quantised.where("vec_id % 20 = 0"), quantised, k=5).collect()

    usable = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors + odd[5:]]
    want = set()
    for query, q in usable:
        if query % 20 == 0:
            scored = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in usable if i != query and len(v) == len(q))
            want |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scored[:5], 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_large_components_and_no_rows(spark):
    big = 2 ** 26 + 1
    df = spark.createDataFrame([(0, [big, 1]), (1, [big, 3]), (2, [big, 2])], "vec_id long, vector array<long>")
    got = [tuple(r) for r in topk.search(df.where("vec_id = 0"), df).orderBy("rank").collect()]
    assert got == [(0, 1, 1, big * big + 3), (0, 2, 2, big * big + 2)]
    assert topk.search(df.limit(0), df.limit(0)).count() == 0


def test_regions_below_the_cutoff_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(topk, "REGIONS", 40)
    rng = np.random.default_rng(5)
    rows = [(i, [int(x) for x in 1000 * np.eye(8)[i % 8] + rng.integers(-20, 20, 8)]) for i in range(400)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    placed, centres = topk.in_regions(df.withColumn("dimensions", F.size("vector")))
    regions = placed.groupBy(*topk.REGION).agg(F.count("*").alias("rows"), F.max("distance").alias("radius"))
    query = placed.where("vec_id = 0").select("vec_id", "vector", "dimensions").withColumn("cutoff", F.lit(900_000).cast("long"))
    asked = topk.promising_regions(query, regions, centres, 20)
    near = {r["region"] for r in placed.where("vec_id % 8 = 0").collect()}
    assert {r["region"] for r in asked.collect()} == near and len(near) < regions.count() / 2
