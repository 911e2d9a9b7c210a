"""Landed JSON-like payloads, web pages and weather fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import month_start
from ..operators.latest import pick_max


def html_price_extract(pages: DataFrame, marker: str) -> DataFrame:
    """Price figure in the 7 characters after the first ``marker`` of each page.

    Letters, '+', '-', ',', '<', '>', '/' and white space are removed; the
    rest must read as a number, else null (also when the marker is absent).
    """
    pos = F.instr(F.col("html"), marker)
    window = F.when(pos > 0, F.substring(F.col("html"), pos + len(marker), 7))
    cleaned = F.regexp_replace(window, r"[\p{L}+\-,<>/\s]", "")
    price = F.when(cleaned != "", cleaned.try_cast("double"))
    return pages.select(F.col("page_id").cast("string").alias("page_id"), price.alias("price"))


def ingest_weather(weather: DataFrame, plant_names: DataFrame) -> DataFrame:
    """Plant-month temperature from monthly climate fetches.

    The latest fetch of each (city, year) wins; the temperature is the
    monthly mean, else 0.7 x max + 0.3 x min; every plant of the city gets it.
    """
    latest = pick_max(weather, ["city", "year"], ["fetched_at"], ["climate"])
    months = latest.select("city", "year", F.explode("climate").alias("m"))
    temp = F.coalesce(F.col("m.mean_temp"), 0.7 * F.col("m.max_temp") + 0.3 * F.col("m.min_temp"))
    by_city = months.select("city", month_start(F.col("year"), F.col("m.month")).alias("period_start"),
                            temp.alias("temperature"))
    plants = plant_names.where(F.col("city").isNotNull()).select("plant", "city")
    return (by_city.join(plants, "city")
            .groupBy("plant", "period_start").agg(F.avg("temperature").alias("temperature"))
            .where(F.col("period_start").isNotNull()))


def zip_payload_arrays(payloads: DataFrame, key_cols, time_col: str, value_col: str) -> DataFrame:
    """Zip parallel arrays of times and values into one row per element."""
    zipped = F.inline(F.arrays_zip(F.col(time_col).alias("t"), F.col(value_col).alias("v")))
    return payloads.select(*key_cols, zipped)


def zip_json_arrays(payloads: DataFrame, key_cols, json_col: str = "payload", time_field: str = "datetime",
                    value_field: str = "actual", until=None) -> DataFrame:
    """Landed JSON payloads holding parallel arrays -> one row per element.

    Each payload is a JSON object with a ``time_field`` array of ISO date
    or timestamp texts and a ``value_field`` array of numbers of the same
    length (solar inverter exports and weather-station logs land this
    way).  Rows keep ``key_cols`` and get ``time`` (timestamp) and
    ``value`` (double); unreadable payloads give no rows, a missing value
    gives a null ``value``.  With ``until`` (a date), only elements before
    the first day of the month after ``until`` are kept.
    """
    schema = f"struct<`{time_field}`: array<string>, `{value_field}`: array<double>>"
    parsed = payloads.select(*key_cols, F.from_json(F.col(json_col), schema).alias("_p"))
    rows = zip_payload_arrays(parsed.select(*key_cols, F.col(f"_p.`{time_field}`").alias("_t"),
                                            F.col(f"_p.`{value_field}`").alias("_v")), key_cols, "_t", "_v")
    out = rows.select(*key_cols, F.try_to_timestamp(F.col("t")).alias("time"), F.col("v").cast("double").alias("value"))
    out = out.where(F.col("time").isNotNull())
    if until is not None:
        out = out.where(F.col("time") < F.add_months(F.trunc(F.lit(until).cast("date"), "month"), 1).cast("timestamp"))
    return out
