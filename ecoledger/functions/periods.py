"""Month and date expressions.

Every period is a first-of-month ``date``.  Dates that depend on "today"
take an explicit ``as_of`` so that results are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import trim_ws


def month_start(year: Column, month: Column) -> Column:
    """First day of (year, month); null when the month is not 1-12."""
    return F.when(month.between(1, 12) & year.isNotNull(),
                  F.make_date(year, month, F.lit(1)))


def period_from_year_month_text(year: Column, month_text: Column) -> Column:
    """Feed month text -> first-of-month date.

    Accepts '7', '07', 'M7'/'m07' (year taken from ``year``) and 'YYYY-MM'
    (year taken from the text).  Anything else, or a month outside 1-12,
    gives null.
    """
    t = trim_ws(month_text)
    return (F.when(t.rlike(r"^[Mm]?(0?[1-9]|1[0-2])$"), F.make_date(year, F.ltrim(t, F.lit("Mm")).cast("int"), F.lit(1)))
            .when(t.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"),
                  F.make_date(F.substring(t, 1, 4).cast("int"), F.substring(t, 6, 2).cast("int"), F.lit(1))))


def period_from_compact(text: Column) -> Column:
    """'YYYYMM' or 'YYYY-MM' -> first-of-month date, else null."""
    t = trim_ws(text)
    y = F.regexp_extract(t, r"^([0-9]{4})-?([0-9]{2})$", 1)
    m = F.regexp_extract(t, r"^([0-9]{4})-?([0-9]{2})$", 2)
    return F.when(y != "", month_start(y.cast("int"), m.cast("int")))


def day_from_text(text: Column) -> Column:
    """'YYYY-MM-DD', 'YYYYMMDD' or 'YYYY/MM/DD' -> date; other text -> null."""
    return (F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
            .when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))
            .when(text.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"), F.try_to_date(text, "yyyy/MM/dd")))


def day_from_batch(batch_id: Column) -> Column:
    """A yyyymmdd batch id -> date."""
    return F.try_to_date(batch_id.cast("string"), "yyyyMMdd")


def closed_period(as_of: dt.date, cutoff_day: int = 12) -> dt.date:
    """Last reportable month on ``as_of``.

    Before the cut-off day the previous month is not closed yet, so the
    month before it is the last one; from the cut-off day on, the
    previous month is.
    """
    back = 2 if as_of.day < cutoff_day else 1
    return add_months(dt.date(as_of.year, as_of.month, 1), -back)


def add_months(day: dt.date, n: int) -> dt.date:
    """Calendar month arithmetic on first-of-month dates."""
    idx = day.year * 12 + (day.month - 1) + n
    return dt.date(idx // 12, idx % 12 + 1, 1)


def month_floor(day: dt.date) -> dt.date:
    return dt.date(day.year, day.month, 1)


def lit_date(day: dt.date) -> Column:
    return F.lit(day).cast("date")
