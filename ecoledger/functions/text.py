"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space including no-break and ideographic spaces.
_WS = r"[\s\u00a0\u3000]"
_WS_CHARS = " \t\n\x0b\f\r\u00a0\u3000"


def trim_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.btrim(col, F.lit(_WS_CHARS))


def strip_all_ws(col: Column) -> Column:
    """Remove every white-space character, also inside the text."""
    return F.regexp_replace(col, rf"{_WS}+", "")


def machine_code(col: Column) -> Column:
    """Comparable code of a typed machine name: upper case, without a
    parenthesised note, hyphens or white space ('AC-07(B)' and 'ac 07'
    both give 'AC07')."""
    no_note = F.regexp_replace(col, r"\([^)]*\)", "")
    return F.upper(F.regexp_replace(no_note, rf"[-{_WS[1:-1]}]+", ""))
