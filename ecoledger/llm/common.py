"""What the operators of this package share: stored intermediate tables and columns computed from texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_path

# Words are runs of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the cluster's shared folder and read it back.

    Cuts the lineage where several later steps read the same rows, and
    survives lost executors. Spark knows the size of the table it reads
    back, so it broadcasts small ones by itself and splits skewed joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_id(key: str, text: str) -> Column:
    """Tells documents apart by key and text, so that a missing or repeated key is enough."""
    return F.concat_ws(" ", F.md5(text), F.col(key).cast("string"))


def with_text_columns(df: DataFrame, column: str, function: Callable[[str], tuple], fields: str) -> DataFrame:
    """Add the columns ``fields`` that ``function`` computes from each whole text.

    A null text counts as empty. Columns of ``df`` with the same names are replaced.
    """
    schema = T._parse_datatype_string(fields)
    names = schema.fieldNames()

    @F.pandas_udf(schema)
    def compute(texts: pd.Series) -> pd.DataFrame:
        rows: Iterable[tuple] = (function(text or "") for text in texts)
        return pd.DataFrame(rows, columns=names, dtype=object)

    own = "_computed"
    kept = [F.col(f"`{c}`") for c in df.columns if c not in names]
    return (df.withColumn(own, compute(F.col(column)))
            .select(*kept, *[F.col(f"{own}.{name}").alias(name) for name in names]))
