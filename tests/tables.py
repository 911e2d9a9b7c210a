"""Write tiny input tables for a test into a fresh folder."""

from __future__ import annotations

import tempfile

from ecoledger.sources.tables import SCHEMAS


def write_tables(spark, tables: dict) -> str:
    """Write each {name: rows} with its declared schema; other tables empty."""
    root = tempfile.mkdtemp(prefix="ecoledger-tables-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
