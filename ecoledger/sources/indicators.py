"""Monthly indicator feed: parse, clean, keep the latest report per key.

The feed is long (one row per site name, indicator, year and month) and
dirty: months as '7', '07', 'M7' or '2024-07', values as free text,
corrected resends with a later ``updatedate``, and exact duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import is_blank_or_na, lenient_number
from ..functions.periods import period_from_year_month_text
from ..functions.text import trim_ws
from ..operators.latest import pick_max

FACT_COLUMNS = ["plant", "indicatorid", "period_start", "amount", "updatedate"]


def parse_period(feed: DataFrame) -> DataFrame:
    """Distinct (indicatoryear, indicatormonth) with their first-of-month date."""
    pairs = feed.select("indicatoryear", "indicatormonth").distinct()
    return pairs.withColumn(
        "period_start", period_from_year_month_text(F.col("indicatoryear"), F.col("indicatormonth")))


def lenient_values(feed: DataFrame) -> DataFrame:
    """Distinct indicator values (null included) and how they read as numbers."""
    return (feed.select(F.col("indicatorvalue").alias("value_text")).distinct()
            .withColumn("amount", lenient_number(F.col("value_text"))))


def _classified(feed: DataFrame) -> DataFrame:
    value = F.col("indicatorvalue")
    number = lenient_number(value)
    amount = F.when(is_blank_or_na(value), F.lit(0.0)).otherwise(number)
    period = period_from_year_month_text(F.col("indicatoryear"), F.col("indicatormonth"))
    reason = (F.when(period.isNull(), F.lit("unparseable month"))
              .when(value.isNull(), F.lit("null value"))
              .when(amount.isNull(), F.lit("unreadable value")))
    return feed.select("*", trim_ws(F.col("sitename")).alias("plant"),
                       period.alias("period_start"), amount.alias("amount"),
                       reason.alias("reason"))


def ingest_indicator_feed(feed: DataFrame) -> DataFrame:
    """Clean facts: one row per (plant, indicatorid, period_start).

    The latest ``updatedate`` wins; on equal ``updatedate`` the larger
    amount.  Empty, all-space and 'NA' values read as 0; rows with an
    unparseable month or unreadable value are left to the quarantine.
    """
    good = _classified(feed).where(F.col("reason").isNull())
    return pick_max(good, ["plant", "indicatorid", "period_start"],
                    ["updatedate", "amount"], []).select(*FACT_COLUMNS)


def indicator_quarantine(feed: DataFrame) -> DataFrame:
    """Rejected feed rows with their original columns and a reason."""
    rows = _classified(feed).where(F.col("reason").isNotNull())
    return rows.select(*feed.columns, "reason")


def indicator_amounts(facts: DataFrame, ids) -> DataFrame:
    """(plant, period_start, indicatorid, amount) of the given ids."""
    ids = [ids] if isinstance(ids, int) else list(ids)
    return facts.where(F.col("indicatorid").isin(ids)).select(
        "plant", "period_start", "indicatorid", "amount")


# Month and value parsing stated as SQL over the raw ``indicator_feed``.
_TRIMMED = r"regexp_replace({0}, '^[\s 　]+|[\s 　]+$', '', 'g')"

PARSE_PERIOD_SQL = f"""
WITH d AS (SELECT DISTINCT indicatoryear, indicatormonth, {_TRIMMED.format('indicatormonth')} AS t FROM indicator_feed),
p AS (
  SELECT indicatoryear, indicatormonth,
         CASE WHEN regexp_full_match(t, '[Mm]?[0-9]{{1,2}}') THEN indicatoryear
              WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}') THEN CAST(substr(t, 1, 4) AS INTEGER) END AS y,
         CASE WHEN regexp_full_match(t, '[0-9]{{1,2}}') THEN CAST(t AS INTEGER)
              WHEN regexp_full_match(t, '[Mm][0-9]{{1,2}}') THEN CAST(substr(t, 2) AS INTEGER)
              WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}') THEN CAST(substr(t, 6, 2) AS INTEGER) END AS m
  FROM d
)
SELECT indicatoryear, indicatormonth, CASE WHEN m BETWEEN 1 AND 12 THEN make_date(y, m, 1) END AS period_start
FROM p
"""

LENIENT_NUMBER_SQL = f"""
WITH d AS (SELECT DISTINCT indicatorvalue AS value_text FROM indicator_feed),
t AS (SELECT value_text, {_TRIMMED.format('value_text')} AS t FROM d),
u AS (SELECT value_text, t, regexp_replace(t, '[^0-9.]', '', 'g') AS digits FROM t)
SELECT value_text,
       CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(t AS DOUBLE)
            WHEN regexp_full_match(digits, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(digits AS DOUBLE) END AS amount
FROM u
"""

# The cleaned indicator facts (latest report per plant, indicator and month), as SQL.
INDICATOR_FACTS_SQL = f"""
WITH t AS (
  SELECT {_TRIMMED.format('sitename')} AS plant, indicatorid, indicatoryear, indicatorvalue, updatedate,
         {_TRIMMED.format('indicatormonth')} AS mt, {_TRIMMED.format('indicatorvalue')} AS vt
  FROM indicator_feed
), p AS (
  SELECT plant, indicatorid, indicatorvalue, updatedate,
         CASE WHEN regexp_full_match(mt, '[Mm]?[0-9]{{1,2}}') THEN indicatoryear
              WHEN regexp_full_match(mt, '[0-9]{{4}}-[0-9]{{2}}') THEN CAST(substr(mt, 1, 4) AS INTEGER) END AS y,
         CASE WHEN regexp_full_match(mt, '[0-9]{{1,2}}') THEN CAST(mt AS INTEGER)
              WHEN regexp_full_match(mt, '[Mm][0-9]{{1,2}}') THEN CAST(substr(mt, 2) AS INTEGER)
              WHEN regexp_full_match(mt, '[0-9]{{4}}-[0-9]{{2}}') THEN CAST(substr(mt, 6, 2) AS INTEGER) END AS m,
         CASE WHEN vt = '' OR upper(vt) = 'NA' THEN 0.0
              WHEN regexp_full_match(vt, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(vt AS DOUBLE)
              WHEN regexp_full_match(regexp_replace(vt, '[^0-9.]', '', 'g'), '[0-9]+(\\.[0-9]+)?')
                THEN TRY_CAST(regexp_replace(vt, '[^0-9.]', '', 'g') AS DOUBLE) END AS amount
  FROM t
), good AS (
  SELECT plant, indicatorid, make_date(y, m, 1) AS period_start, amount, updatedate FROM p
  WHERE m BETWEEN 1 AND 12 AND y IS NOT NULL AND indicatorvalue IS NOT NULL AND amount IS NOT NULL
)
SELECT plant, indicatorid, period_start, amount, updatedate FROM (
  SELECT *, row_number() OVER (PARTITION BY plant, indicatorid, period_start ORDER BY updatedate DESC, amount DESC) AS pick
  FROM good
) WHERE pick = 1
"""
