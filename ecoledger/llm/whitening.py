"""Whitening of embeddings: uncorrelated components of unit variance.

Identical vectors are grouped first, so each distinct vector is multiplied
once, weighted by one or by its number of copies, and projected once. What
reaches the driver is one square matrix over the dimensions, whatever the
number of vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import stored
from .topk import quantised

LEVELS = 256
# A component below this share of the whole variance is rounding error, not variance.
NO_VARIANCE = 1e-12
LARGEST_LONG = 2 ** 63 - 1
PROJECTED = "x array<long>, deviation long, whitened array<double>, weight long"


def _matrix(batch: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    values = batch.column(column)
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _rows(matrix: np.ndarray) -> pa.Array:
    return pa.array(list(matrix))


def weighted_sums(vectors: DataFrame, column: str) -> tuple[int, list]:
    """Total weight and the weighted sum of each dimension (exact for whole numbers)."""
    number = vectors.schema[column].dataType.elementType.simpleString()

    def sums(batches):
        total = None
        for batch in batches:
            weight = batch.column("weight").to_numpy()
            matrix = np.column_stack((_matrix(batch, column), np.ones_like(weight)))
            part = weight @ matrix
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([_rows(total[None])], ["sums"])

    parts = vectors.select("weight", column).mapInArrow(sums, f"sums array<{number}>")
    found = sorted(parts.select(F.posexplode("sums").alias("at", "part")).groupBy("at").agg(F.sum("part")).collect())
    *values, total = [row[1] for row in found] or [0]
    return int(total), values


def weighted_covariance(vectors: DataFrame, column: str, total: int, sums: list) -> np.ndarray:
    """Covariance with divisor ``total``: each task multiplies its centred vectors, and the products are added up."""
    mean = np.array(sums, float) / total

    def products(batches):
        found = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _matrix(batch, column) - mean
            found += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(len(mean)), pa.int32()), _rows(found)], ["dimension", "products"])

    def added(parts: pa.Table) -> pa.Table:
        return pa.table({"dimension": parts.column("dimension")[:1],
                         "products": _rows(_matrix(parts, "products").sum(axis=0)[None])})

    schema = "dimension int, products array<double>"
    parts = vectors.select("weight", column).mapInArrow(products, schema)
    rows = parts.groupBy("dimension").applyInArrow(added, schema).collect()
    return np.array([row.products for row in sorted(rows)]) / total


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues and their unit eigenvectors (as rows), each with its largest entry positive."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:count], vectors.T[::-1][:count]
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=1)[:, None], axis=1)
    return values, vectors * np.where(largest < 0, -1.0, 1.0)


def _projected(vectors: DataFrame, total: int, sums: list, directions: np.ndarray) -> DataFrame:
    """Deviation from the mean and whitened components of each distinct vector."""
    mean, exact_sums, squared_sums = np.array(sums, float) / total, np.array(sums, np.int64), sum(s * s for s in sums)

    def project(batches):
        for batch in batches:
            x = _matrix(batch, "x")
            # The sum of (total * x - sums)^2 in whole numbers of any size.
            squares, along = (x * x).sum(axis=1).tolist(), (x @ exact_sums).tolist()
            deviation = [total * total * s - 2 * total * a + squared_sums for s, a in zip(squares, along)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), pa.array([d if d <= LARGEST_LONG else None for d in deviation], pa.int64()),
                 _rows((x - mean) @ directions.T), batch.column("weight")], ["x", "deviation", "whitened", "weight"])

    return vectors.select("x", "weight").mapInArrow(project, PROJECTED)


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4,
           weigh_copies: bool = False) -> DataFrame:
    """(key, n, deviation, whitened, explained, identity_error) of every usable vector.

    Components are quantised to floor(256 c). ``n`` is the total weight of
    the fit, in which a distinct vector counts once or, with
    ``weigh_copies``, as often as it occurs. ``deviation`` is the sum over
    dimensions of (n x - sum)^2, null if it exceeds a long. ``whitened``
    holds the first components, ``explained`` their shares of the variance,
    and ``identity_error`` how far the covariance of the result is from the
    identity. Components without variance are left out, so both arrays are
    empty where all vectors are equal.

    Vectors that are null or hold a null or non-finite component take no
    part, nor do those of another length than most. Rows without a key and
    repeated rows are kept.
    """
    rows = vectors.select(F.col(key), quantised(F.col(vector), LEVELS).alias("x")).where("size(x) > 0")
    distinct = stored(rows.groupBy("x").agg(F.count("*").alias("copies"))
                      .select("x", "copies", (F.col("copies") if weigh_copies else F.lit(1).cast("long")).alias("weight")),
                      "distinct-vectors")
    usual = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows")).orderBy(
        F.desc("rows"), F.desc("length")).first()
    distinct = distinct.where(F.size("x") == (usual.length if usual else 0))
    total, sums = weighted_sums(distinct, "x")
    if not total:
        return rows.select(key, F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("deviation"),
                           *[F.array().cast("array<double>").alias(name) for name in ("whitened", "explained")],
                           F.lit(0.0).alias("identity_error")).limit(0)
    covariance = weighted_covariance(distinct, "x", total, sums)
    variance = float(np.trace(covariance))
    values, directions = principal_components(covariance, components)
    kept = values > NO_VARIANCE * variance
    values, directions = values[kept], directions[kept]
    projected = stored(_projected(distinct, total, sums, directions / np.sqrt(values)[:, None]), "whitened-vectors")
    error = 0.0
    if len(values):
        found = weighted_covariance(projected, "whitened", *weighted_sums(projected, "whitened"))
        error = float(np.abs(found - np.eye(len(values))).max())
    shares = F.array(*[F.lit(float(value / variance)) for value in values]).cast("array<double>")
    return rows.join(projected, "x").select(key, F.lit(total).cast("long").alias("n"), "deviation", "whitened",
                                            shares.alias("explained"), F.lit(error).alias("identity_error"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """One row per embedding and component."""
    found = whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return found.select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")
