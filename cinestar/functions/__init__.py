"""Column expressions shared by the readers and the warehouse builds."""

from cinestar.functions.coerce import (
    is_integer_text,
    is_iso_date_text,
    parse_int_text,
    parse_long_text,
    strip_blanks,
    to_int_truncating,
)
from cinestar.functions.text import char_length, first_over_length

__all__ = [
    "char_length",
    "first_over_length",
    "is_integer_text",
    "is_iso_date_text",
    "parse_int_text",
    "parse_long_text",
    "strip_blanks",
    "to_int_truncating",
]
