"""Landed source tables.

The nine change-row tables, the reference-feed lines, the calendar workbook
rows and the extraction marks are stored as Parquet under one folder, one
table per ``<name>.parquet``. Scans are declared lazily, so Catalyst prunes
columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestar.schemas import LANDED_SCHEMAS, OTHER_SCHEMAS


class SourceTables:
    """Lazy access to the landed tables under ``source_dir``.

    ``tables["movie"]`` returns a DataFrame scan of ``<source_dir>/movie.parquet``.
    Individual tables can be replaced (``with_tables``), which is how a staged
    batch stands in for the whole landed tables.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None, overrides: dict | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/") if source_dir else None
        self._overrides: dict[str, DataFrame] = dict(overrides or {})

    def path(self, name: str) -> str:
        if self.source_dir is None:
            raise KeyError(f"table {name} has no source folder")
        return f"{self.source_dir}/{name}.parquet"

    def is_stored(self, name: str) -> bool:
        """Whether the table is read from its files."""
        return name not in self._overrides and self.source_dir is not None

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return self.spark.read.parquet(self.path(name))

    def with_tables(self, **tables: DataFrame) -> "SourceTables":
        merged = dict(self._overrides)
        merged.update(tables)
        return SourceTables(self.spark, self.source_dir, merged)

    def pinned(self) -> "SourceTables":
        """The same tables, with the files that exist now: rows that land later aren't seen."""
        return self.with_tables(**{t: self[t] for t in (*LANDED_SCHEMAS, "ref_feed", "calendar_sheet") if self.is_stored(t)})

    @staticmethod
    def schema_ddl(name: str) -> str:
        return LANDED_SCHEMAS.get(name) or OTHER_SCHEMAS[name]


def load_sources(spark: SparkSession, source_dir: str) -> SourceTables:
    """The landed tables under ``source_dir``."""
    return SourceTables(spark, source_dir)
