"""Table sinks over Parquet folders.

Replacement is done per partition with dynamic partition overwrite: the
new content of every touched partition (kept old rows plus new rows) is
materialised first, so a write never reads the files it replaces.  A
partition that has lost all its rows is overwritten with an empty one.
Plain Parquet offers no multi-partition transaction; each partition is
replaced whole, and rerunning a write with the same input gives the
same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the table at ``path``; none where nothing was written yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _overwrite(rows: DataFrame, path: str, partition: str, emptied: set) -> None:
    """Replace the partitions ``rows`` touches and empty others; partition values are dates, numbers or plain words."""
    (rows.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))
    for value in emptied:
        folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        rows.drop(partition).limit(0).write.mode("overwrite").parquet(f"{path}/{partition}={folder}")


def _values(df: DataFrame, partition: str) -> set:
    """Partition values of a table: a few per year of data."""
    return {r[0] for r in df.select(partition).distinct().collect()}


def replace_periods(df: DataFrame, path: str, partition: str, within: Column | None = None,
                    keep_old: Column | None = None) -> None:
    """Make ``df`` the table's only rows of the periods ``within`` selects (all by default).

    Periods outside stay untouched, and a period without new rows ends up
    empty.  ``keep_old`` selects old rows that survive inside the replaced
    periods, e.g. rows of another status.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        _overwrite(df, path, partition, set())
        return
    old = stored_rows(spark, path, df.schema)
    if within is not None:
        old = old.where(within)
    before = _values(old, partition)
    rows = df if keep_old is None else old.where(keep_old).select(*df.columns).unionByName(df)
    rows = materialize(rows)
    _overwrite(rows, path, partition, before - _values(rows, partition))


def upsert(df: DataFrame, path: str, keys: Sequence[str], partition: str, replaced: DataFrame | None = None) -> None:
    """Replace rows by key.

    ``replaced`` lists the keys, with their partition, whose old rows go;
    by default those of ``df``.  A key listed without a row in ``df``
    disappears from the table.  Only the partitions listed are rewritten.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        _overwrite(df, path, partition, set())
        return
    df = materialize(df)
    gone = (df if replaced is None else replaced).select(*dict.fromkeys([*keys, partition])).distinct()
    touched = _values(gone, partition)
    inside = F.col(partition).isin([v for v in touched if v is not None])
    if None in touched:
        inside = inside | F.col(partition).isNull()
    old = stored_rows(spark, path, df.schema).where(inside).alias("old")
    same = reduce(and_, [F.col(f"old.{k}").eqNullSafe(F.col(f"gone.{k}")) for k in keys])
    rows = materialize(old.join(gone.alias("gone"), same, "left_anti").select(*df.columns).unionByName(df))
    _overwrite(rows, path, partition, touched - _values(rows, partition))
