"""Declared schemas of the input tables and a reader for a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
B, DT, TS = T.BooleanType(), T.DateType(), T.TimestampType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS = {
    "plant_mapping": _schema(("plant_code", S), ("plant_name", S), ("site", S), ("bo", S),
                             ("site_category", S), ("boundary", B), ("city", S)),
    "indicator_feed": _schema(("sitename", S), ("indicatorid", I), ("indicatoryear", I),
                              ("indicatormonth", S), ("indicatorvalue", S), ("updatedate", TS)),
    "report_cells": _schema(("path", S), ("sheet", S), ("row_idx", I), ("col_idx", I), ("value", S)),
    "daily_meter": _schema(("batch_id", L), ("site", S), ("plant", S), ("consumetype", S),
                           ("datadate", S), ("power", D)),
    "finance_feed": _schema(("batch_id", L), ("site", S), ("plant", S), ("period", S),
                            ("revenue", D), ("output", D), ("dlnum", D), ("idlnum", D)),
    "employees": _schema(("batch_id", L), ("site", S), ("plant", S), ("emplid", S), ("location", S),
                         ("labor_type", S), ("termination_dt", DT), ("last_updt_dt", TS)),
    "yearly_config": _schema(("site", S), ("year", I), ("kind", S), ("amount", D), ("unit", S),
                             ("target_desc", S), ("base_year", I)),
    "machines": _schema(("machine_uid", S), ("plant", S), ("building", S), ("machine_id", S),
                        ("oil_type", S), ("press_type", S), ("power_r", D), ("flow_r", D),
                        ("energy_meter", S), ("flow_meter", S), ("state_device", S),
                        ("status", S), ("brand", S), ("installed_on", DT)),
    "telemetry": _schema(("device_id", S), ("building", S), ("evt_ms", L), ("channel", S),
                         ("value", D), ("received_at", TS)),
    "services": _schema(("service_id", L), ("machine_uid", S), ("plant", S), ("building", S),
                        ("machine_id", S), ("maintain_type", S), ("last_maintain_time", DT),
                        ("last_maintain_hour", D), ("maintain_hour", D), ("maintain_cost", D)),
    "saving_projects": _schema(("project_id", L), ("plant", S), ("year", I), ("month", I),
                               ("saving_amount", D), ("is_edited", B), ("title", S)),
    "weather_monthly": _schema(("city", S), ("year", I), ("fetched_at", TS),
                               ("climate", T.ArrayType(_schema(("month", I), ("max_temp", D),
                                                               ("min_temp", D), ("mean_temp", D))))),
    "catalogue_prices": _schema(("quote_id", L), ("machine_uid", S), ("quoted_on", DT), ("price", D)),
    "pages": _schema(("page_id", L), ("url", S), ("html", S)),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


class Lake:
    """The input tables of one folder, read lazily.

    Derived frames can be memoised with :meth:`memo` so that one job that
    needs the same intermediate result several times builds one logical
    plan for it (Spark then reuses the shuffle of identical sub-plans).
    """

    def __init__(self, spark: SparkSession, root: str, extra: dict | None = None):
        self.spark = spark
        self.root = root
        # Further folders of rows per table (late or corrected deliveries),
        # read with the table's schema and appended to it.
        self.extra = extra or {}
        self._memo: dict = {}

    def _read(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.root, name)
        for path in self.extra.get(name, ()):
            more = self.spark.read.schema(SCHEMAS[name]).parquet(path).select(*SCHEMAS[name].fieldNames())
            df = df.unionByName(more)
        return df

    def table(self, name: str) -> DataFrame:
        return self.memo(("table", name), lambda: self._read(name))

    def memo(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def replace_memo(self, key, df: DataFrame) -> None:
        self._memo[key] = df

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
