"""Text-to-number and text-to-date coercion.

Reference lists carry ids as quoted text (" 305", "n/a", ""), and the calendar
workbook carries every cell as text. These helpers turn such text into typed
values without ever raising under ANSI mode: text that is not a base-10
integer, or that overflows, becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer: optional sign, then digits only.
_INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A calendar date written as yyyy-MM-dd, four-two-two digits.
_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove surrounding spaces and tabs, nothing else."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+$", "")


def is_integer_text(c: Column | str) -> Column:
    """True when the text, stripped of surrounding blanks, is a base-10 integer."""
    return F.coalesce(strip_blanks(c).rlike(_INTEGER_PATTERN), F.lit(False))


def parse_long_text(c: Column | str) -> Column:
    """Text id to bigint; NULL unless it is a base-10 integer that fits."""
    stripped = strip_blanks(c)
    return F.when(stripped.rlike(_INTEGER_PATTERN), stripped.try_cast("bigint"))


def parse_int_text(c: Column | str) -> Column:
    """Text to int; NULL unless it is a base-10 integer that fits."""
    stripped = strip_blanks(c)
    return F.when(stripped.rlike(_INTEGER_PATTERN), stripped.try_cast("int"))


def is_iso_date_text(c: Column | str) -> Column:
    """True when the text is a real calendar date written as yyyy-MM-dd."""
    col = _col(c)
    return F.coalesce(
        col.rlike(_ISO_DATE_PATTERN) & F.try_to_date(col, "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )


def to_int_truncating(c: Column | str) -> Column:
    """Any value to int the way the staging loader did: doubles truncate
    toward zero (12.7 -> 12, -12.7 -> -12); empty text, NaN and overflow give NULL."""
    return _col(c).try_cast("int")
