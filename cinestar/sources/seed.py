"""Seed scripts: bulk INSERT statements with one tuple per line.

A seed script looks like::

    INSERT INTO movie_cast (movie_id, ...) VALUES
    (1,10,'Narrator (voice)',NULL,0,'2024-01-01 00:00:00.000000'),
    (2,11,'O''Brien',2,1,'2024-01-02 00:00:00.000000');

Each tuple line is one row. Text is single-quoted with inner quotes doubled;
NULL is unquoted. The loader reads the script as text lines (split across
tasks like any text file), strips the parentheses and parses the inside with
Spark's CSV parser using ``'`` as quote and escape, then casts to the table's
types. Commas and parentheses inside quoted text stay in the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_tuples(lines: DataFrame, schema: T.StructType, value_col: str = "value") -> DataFrame:
    """Tuple lines to typed rows; other lines (INSERT headers, blanks) are skipped."""
    tuples = lines.where(F.ltrim(F.col(value_col)).startswith("("))
    body = F.regexp_replace(F.col(value_col), r"^\s*\(|\)\s*[,;]?\s*$", "")
    # Quoted text is matched first and kept, so only an unquoted NULL becomes an empty field.
    body = F.regexp_replace(body, r"('[^']*+(?:''[^']*+)*+')|\bNULL\b", "$1")
    as_text = ", ".join(f"`{f.name}` string" for f in schema.fields)
    parsed = F.from_csv(
        body, as_text,
        {"quote": "'", "escape": "'", "nullValue": "\u0000", "emptyValue": "", "ignoreLeadingWhiteSpace": "true",
         "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"},
    )
    rec = tuples.select(parsed.alias("_t"))
    return rec.select(
        *[(F.col(f"_t.{f.name}") if isinstance(f.dataType, T.StringType)
           else F.col(f"_t.{f.name}").try_cast(f.dataType)).alias(f.name) for f in schema.fields]
    )


def load_insert_script(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load the rows of an INSERT ... VALUES script at ``path``."""
    return parse_tuples(spark.read.text(path), schema)
