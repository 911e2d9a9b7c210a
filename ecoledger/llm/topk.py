"""Exact top-k search by inner product in three phases.

Vectors are grouped into regions around a few of them, and regions into
blocks. First, each query goes to its nearest regions, a sixteenth of all vectors. Their lists of best
entries give a score that the query's k-th best result reaches at least.
With this cutoff it then goes to those regions alone whose best possible
score reaches it. A score is the sum of partial scores over a few groups of
dimensions, so an entry that reaches the cutoff has the mean share of it in one group.
Blocks collect the entries that do, and only these are scored in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import stored

GROUPS = 2
REGIONS = 128
FIRST_SHARE = 1 / 16  # about k / FIRST_SHARE entries then reach the cutoff, however many vectors there are
BLOCK_ROWS = 8192
QUERY_ROWS = 2048
NO_CUTOFF = -(1 << 63)
REGION = ["dimensions", "region"]
FOUND = "query_id long, vec_id long, score long"
FOUND_SCHEMA = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def quantised(vector: Column, levels: int = 64) -> Column:
    """floor(levels * x) of every component; null for a vector that is null or holds a null or non-finite one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * levels).cast("long")))


def _matrix(table: pa.Table) -> np.ndarray:
    values = table.column("vector").combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def _exact_type(a: np.ndarray, b: np.ndarray):
    """The fastest number type in which all inner products of the two matrices are exact."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    return np.float32 if bound < 2 ** 24 else np.float64 if bound < 2 ** 53 else np.int64


def _partial_scores(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    kind = _exact_type(queries, vectors)
    parts = zip(np.array_split(queries.astype(kind), GROUPS, axis=1), np.array_split(vectors.astype(kind), GROUPS, axis=1))
    return [q @ v.T for q, v in parts]


def _best(query: int, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple:
    order = np.lexsort((ids, -scores))[:k]
    return np.full(len(order), query), ids[order], scores[order]


def _table(found: list[tuple]) -> pa.Table:
    if not found:
        return FOUND_SCHEMA.empty_table()
    return pa.table([np.concatenate(c).astype(np.int64) for c in zip(*found)], schema=FOUND_SCHEMA)


def _first_lists(k: int):
    def lists(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return FOUND_SCHEMA.empty_table()
        ids, asked = vectors.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
        parts = _partial_scores(_matrix(queries), _matrix(vectors))
        width = min(k + 1, len(ids))  # one more, as the query's own row may be among them
        tops = [np.argpartition(part, len(ids) - width, axis=1)[:, len(ids) - width:] for part in parts]
        found = []
        for row, query in enumerate(asked):
            at = np.unique(np.concatenate([top[row] for top in tops]))
            at = at[ids[at] != query]
            found.append(_best(query, ids[at], sum(part[row, at] for part in parts), k))
        return _table(found)
    return lists


def _sufficient_entries(k: int):
    def entries(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return FOUND_SCHEMA.empty_table()
        ids, asked = vectors.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
        cutoff = queries.column("cutoff").to_numpy()
        parts = _partial_scores(_matrix(queries), _matrix(vectors))
        found = []
        for row, query in enumerate(asked):
            share = cutoff[row] // GROUPS
            at = np.flatnonzero(np.logical_or.reduce([part[row] >= share for part in parts]))
            scores = sum(part[row, at] for part in parts)
            keep = (scores >= cutoff[row]) & (ids[at] != query)
            found.append(_best(query, ids[at][keep], scores[keep], k))
        return _table(found)
    return entries


def _by_dimensions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table, np.ndarray]]:
    """Up to 1,024 rows at a time whose vectors have the same number of dimensions, and their matrix."""
    for batch in batches:
        for size in batch.column("dimensions").unique().to_pylist():
            same = pa.Table.from_batches([batch]).filter(pc.equal(batch.column("dimensions"), size))
            for start in range(0, len(same), 1024):
                rows = same.slice(start, 1024)
                yield size, rows, _matrix(rows).astype(np.float64)


def in_regions(vectors: DataFrame) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """Give each vector the region of its nearest centre and its distance from there; also return the centres.

    Centres are vectors taken at random, by number of dimensions. Which ones they are changes the speed only.
    """
    chosen = {tuple(r["vector"]) for r in vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(REGIONS).collect()}
    centres = {size: np.array(sorted(c for c in chosen if len(c) == size), np.float64).reshape(-1, size)
               for size in {len(c) for c in chosen}}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, rows, matrix in _by_dimensions(batches):
            points = centres.get(size, np.zeros((1, size)))
            region = (np.square(points).sum(axis=1) - 2 * matrix @ points.T).argmin(axis=1)
            distance = np.linalg.norm(matrix - points[region], axis=1)
            yield from rows.append_column("region", pa.array(region)).append_column("distance", pa.array(distance)).to_batches()

    placed = vectors.mapInArrow(place, "vec_id long, vector array<long>, dimensions int, region long, distance double")
    return stored(placed.withColumn("part", F.rand(1)), "vectors"), centres


def promising_regions(queries: DataFrame, regions: DataFrame, centres: dict[int, np.ndarray], k: int) -> DataFrame:
    """(vec_id, dimensions, region): the regions that may hold an entry with the query's cutoff or more.

    Without a column ``cutoff`` these are the nearest regions that hold more than ``k`` rows and ``FIRST_SHARE`` of all.
    ``regions`` has a row per centre, and one for each number of dimensions that no centre has.
    """
    known: dict[int, list] = {}
    for r in regions.collect():
        known.setdefault(r["dimensions"], []).append((r["region"], r["radius"], r["rows"]))
    first = "cutoff" not in queries.columns

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, rows, matrix in _by_dimensions(batches):
            if size not in known:
                continue
            numbers, radius, held = map(np.array, zip(*known[size]))
            points = centres.get(size, np.zeros((1, size)))[numbers]
            scores, length = matrix @ points.T, np.linalg.norm(matrix, axis=1)[:, None]
            if first:
                order = np.argsort(-scores, axis=1)
                nearer = np.cumsum(held[order], axis=1) - held[order]
                query, place = np.nonzero(nearer <= max(k, FIRST_SHARE * held.sum()))
                region = order[query, place]
            else:
                rounding = 1 + 1e-9 * length * (radius + np.linalg.norm(points, axis=1))
                best = scores + length * radius + rounding
                query, region = np.nonzero(best >= rows.column("cutoff").to_numpy()[:, None])
            yield pa.RecordBatch.from_arrays([rows.column("vec_id").combine_chunks().take(pa.array(query)),
                                              pa.array(np.full(len(query), size, np.int32)), pa.array(numbers[region])],
                                             names=["vec_id", *REGION])

    return stored(queries.mapInArrow(choose, "vec_id long, dimensions int, region long"), "promising-regions")


def _blocks(asked: DataFrame, queries: DataFrame, vectors: DataFrame, regions: DataFrame):
    """The queries and vectors of each block, side by side.

    A region has a part for every ``BLOCK_ROWS`` vectors. Where many queries meet, they are dealt to several copies of the block.
    """
    asks = asked.join(regions, REGION).withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
    copies = asks.groupBy(*REGION, "part").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("copies"))
    copies = stored(copies, "blocks")
    block = [*REGION, "part", "copy"]
    left = (asks.join(copies, [*REGION, "part"]).join(queries.drop("dimensions"), "vec_id")
            .withColumn("copy", F.pmod(F.xxhash64("vec_id"), "copies")).select(*queries.drop("dimensions").columns, *block))
    right = (vectors.join(regions, REGION).withColumn("part", F.floor(F.col("part") * F.col("parts")))
             .join(copies, [*REGION, "part"])
             .select("vec_id", "vector", *REGION, "part", F.explode(F.expr("sequence(0L, copies - 1)")).alias("copy")))
    return left.groupBy(*block).cogroup(right.groupBy(*block))


def search(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best vectors for each query, or all if there are fewer.

    Both tables have vec_id and vector (array of long; null ones take no part,
    nor do rows without an id). A vector with the query's own id or another number of dimensions
    is no candidate. Ties go to the smaller vec_id. Of queries with the same
    id, the smallest vector counts; repeated rows of ``vectors`` all do.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    vectors, centres = in_regions(vectors.where(usable).select("vec_id", "vector", F.size("vector").alias("dimensions")))
    queries = stored(queries.where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector"))
                     .withColumn("dimensions", F.size("vector")), "queries")
    regions = stored(vectors.groupBy(*REGION).agg(F.count("*").alias("rows"), F.max("distance").alias("radius"))
                     .withColumn("parts", F.ceil(F.col("rows") / BLOCK_ROWS)), "regions")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    nearest = promising_regions(queries, regions, centres, k)
    lists = _blocks(nearest, queries, vectors, regions).applyInArrow(_first_lists(k), FOUND)
    cutoffs = (lists.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") == k)
               .select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff")))
    queries = stored(queries.join(cutoffs, "vec_id", "left").fillna(NO_CUTOFF, "cutoff"), "cutoffs")
    promising = promising_regions(queries, regions, centres, k)
    entries = _blocks(promising, queries, vectors, regions).applyInArrow(_sufficient_entries(k), FOUND)
    ranked = entries.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth embedding."""
    vectors = (spark.read.parquet(f"{root}/embeddings.parquet")
               .select("vec_id", quantised(F.col("embedding")).alias("vector")))
    return search(vectors.where("vec_id % 20 = 0"), vectors)
