"""Lenient reading of numbers typed by people into feeds and workbooks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import trim_ws

DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
UNSIGNED = r"^[0-9]+(\.[0-9]+)?$"


def lenient_number(col: Column) -> Column:
    """Plain cast first; failing that keep only digits and dots and cast
    again (so a sign is lost); otherwise null.

    ``'1,234.5 kWh'`` -> 1234.5, ``'-3'`` -> -3, ``'-1,000'`` -> 1000,
    ``'n/a'`` -> null.
    """
    text = trim_ws(col)
    digits = F.regexp_replace(text, r"[^0-9.]", "")
    return (F.when(text.rlike(DECIMAL), text.try_cast("double"))
            .when(digits.rlike(UNSIGNED), digits.try_cast("double")))


def is_blank_or_na(col: Column) -> Column:
    """Empty, all-space or 'NA' in any case: a deliberate 'nothing'."""
    text = trim_ws(col)
    return col.isNotNull() & ((text == "") | (F.upper(text) == "NA"))
