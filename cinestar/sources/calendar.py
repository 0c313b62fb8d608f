"""Calendar workbook rows.

The calendar arrives as spreadsheet rows, one sheet per decade, every cell as
text bound by position: date, key, year, quarter, month number, month name.
Rows whose cells are all empty are skipped; a row with a cell that fails to
parse is rejected with the name of the first failing cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.functions.coerce import is_integer_text, is_iso_date_text, parse_int_text
from cinestar.sinks.tables import file_names

CELLS = ("date_cell", "key_cell", "year_cell", "quarter_cell", "month_cell", "month_name_cell")
# Cells that must parse when present, in the order a rejection names them.
_INTEGER_CELLS = ("key_cell", "year_cell", "quarter_cell", "month_cell")


def read_sheet_files(spark: SparkSession, folder: str, columns: tuple[str, ...] = CELLS) -> DataFrame:
    """The rows of a workbook that was saved as one CSV file per sheet.

    Cells are bound to ``columns`` by position. Only the first file, by name, has a
    header line, whatever it says. Cells that a short row lacks and empty cells
    are NULL, rows without any filled cell are skipped, and other text is kept
    exactly. A sheet is read by one task, as a cell can hold line breaks.
    """
    schema = ", ".join(f"{c} string" for c in columns)
    # A leading _ or . marks files that aren't data.
    sheets = [f"{folder}/{name}" for name in file_names(spark, folder) if name[0] not in "_."]
    if not sheets:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).options(multiLine=True, escape='"', mode="PERMISSIVE")
    rows = reader.csv(sheets[0], header=True)
    if sheets[1:]:
        rows = rows.unionByName(reader.csv(sheets[1:], header=False))
    return _blank_to_null(rows, columns).where(F.coalesce(*columns).isNotNull())


def _blank_to_null(df: DataFrame, cells: tuple[str, ...] = CELLS) -> DataFrame:
    return df.select(
        *[c for c in df.columns if c not in cells],
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in cells],
    )


def parse_calendar(rows: DataFrame) -> DataFrame:
    """Non-blank sheet rows with typed cells and ``reason`` (NULL when accepted).

    Output: sheet, row_no, the six raw cells, reason, date_pk, date_date,
    date_year, date_quarter, date_month_num, date_month_name.
    """
    cells = _blank_to_null(rows)
    non_blank = cells.where(F.coalesce(*[F.col(c) for c in CELLS]).isNotNull())
    checks = [("date_cell", F.col("date_cell").isNotNull() & ~is_iso_date_text("date_cell"))]
    checks += [(c, F.col(c).isNotNull() & (~is_integer_text(c) | parse_int_text(c).isNull())) for c in _INTEGER_CELLS]
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return non_blank.select(
        "*",
        reason.alias("reason"),
        parse_int_text("key_cell").alias("date_pk"),
        F.try_to_date("date_cell", "yyyy-MM-dd").alias("date_date"),
        parse_int_text("year_cell").alias("date_year"),
        parse_int_text("quarter_cell").alias("date_quarter"),
        parse_int_text("month_cell").alias("date_month_num"),
        F.col("month_name_cell").alias("date_month_name"),
    )


def calendar_rejects(rows: DataFrame) -> DataFrame:
    """Rejected sheet rows: sheet, row_no, date_cell as given, reason."""
    return (
        parse_calendar(rows)
        .where(F.col("reason").isNotNull())
        .select("sheet", "row_no", "date_cell", "reason")
    )


def accepted_calendar(rows: DataFrame) -> DataFrame:
    """Accepted sheet rows with typed cells (before keeping one row per key)."""
    return parse_calendar(rows).where(F.col("reason").isNull()).drop("reason")
