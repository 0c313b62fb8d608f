"""Text length rules of the warehouse columns, and names made comparable."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A run of characters with Unicode's White_Space property.
WHITE_SPACE = "[\\u0009-\\u000d\\u0020\\u0085\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+"


@F.pandas_udf(T.StringType())
def _composed(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFC")


def comparable_name(c: Column | str) -> Column:
    """Text with accents composed, in lower case, and single blanks between words only."""
    return F.btrim(F.regexp_replace(F.lower(_composed(c)), WHITE_SPACE, " "))


def char_length(c: Column | str) -> Column:
    """Length in Unicode code points, blanks counted, no normalization."""
    return F.length(F.col(c) if isinstance(c, str) else c)


def first_over_length(limits: Sequence[tuple[str, int]]) -> Column:
    """Name of the first column, in the given order, whose text exceeds its
    limit; NULL when none does. NULL text never exceeds."""
    expr = F.lit(None).cast("string")
    for name, limit in reversed(list(limits)):
        expr = F.when(char_length(name) > limit, F.lit(name)).otherwise(expr)
    return expr
