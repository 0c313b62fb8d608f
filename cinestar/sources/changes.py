"""An index of the landed files by their earliest and latest change.

Landed tables only ever gain files. Each file's change times are read once, when
it is first seen; after that a run knows from the index which files can hold
changes of interest, and a run without any opens none. A file that was written
anew under its old name has another size or time and is read again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.operators.incremental import delta, table_stats
from cinestar.schemas import LANDED_SCHEMAS, LANDED_TABLES
from cinestar.sinks.tables import CommittedVersions
from cinestar.sources.landed import SourceTables

INDEX_DDL = (
    "table_name string, file string, size bigint, modified timestamp, "
    "earliest timestamp_ntz, latest timestamp_ntz, rows bigint"
)
_FILE = ["table_name", "file", "size", "modified"]


class LandedFiles:
    """The index under ``path`` of the landed files of ``src``.

    Tables that are given as DataFrames instead of files are read as they are.
    """

    def __init__(self, spark: SparkSession, path: str, src: SourceTables):
        self.spark = spark
        self.src = src
        self.index = CommittedVersions(spark, path, INDEX_DDL)
        self.stored = [t for t in LANDED_TABLES if src.is_stored(t)]

    def _listed(self) -> DataFrame:
        """The files of all tables, from the file system alone."""
        listed = self.spark.createDataFrame([], ", ".join(INDEX_DDL.split(", ")[:4]))
        for table in self.stored:
            files = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(self.src.path(table))
            listed = listed.unionByName(
                files.select(
                    F.lit(table).alias("table_name"),
                    F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_size").alias("size"),
                    F.col("_metadata.file_modification_time").alias("modified"),
                )
            )
        return listed

    def update(self) -> None:
        """Bring the index up to date; opens only files it doesn't know yet."""
        version = self.index.version()
        known = self.index.at(version)
        listed = self._listed()
        fresh = listed if known is None else listed.join(known, _FILE, "left_anti")
        new = fresh.collect()
        if not new:
            return
        changes = []
        for table in {r["table_name"] for r in new}:
            files = [r["file"] for r in new if r["table_name"] == table]
            rows = self.spark.read.schema(LANDED_SCHEMAS[table]).parquet(*files)
            changes.append(rows.select(F.col("_metadata.file_path").alias("file"), "indate"))
        spans = reduce(DataFrame.unionByName, changes).groupBy("file").agg(
            F.min("indate").alias("earliest"), F.max("indate").alias("latest"), F.count("*").alias("rows")
        )
        entries = self.spark.createDataFrame(new, fresh.schema).join(spans, "file", "left").fillna(0, "rows")
        if known is not None:
            entries = entries.unionByName(known.join(listed, _FILE, "left_semi"))
        self.index.commit(entries, version)

    def totals(self) -> dict[str, tuple[int, dt.datetime | None]]:
        """Rows and latest change time of every landed table."""
        found = dict.fromkeys(LANDED_TABLES, (0, None))
        given = {t: self.src[t] for t in LANDED_TABLES if t not in self.stored}
        index = self.index.latest() if self.stored else None
        if index is not None:
            totals = index.groupBy("table_name").agg(F.sum("rows"), F.max("latest"))
            found |= {table: (rows, latest) for table, rows, latest in totals.collect() if table in self.stored}
        if given:
            found |= {r["table_name"]: (r["rows"], r["max_indate"]) for r in table_stats(given).collect()}
        return found

    def changed(self, table: str, low: dt.datetime | None, high: dt.datetime | None) -> DataFrame:
        """Rows of ``table`` with ``low < indate <= high``, read from files that can hold any."""
        if high is None:
            return self.spark.createDataFrame([], LANDED_SCHEMAS[table])
        if table not in self.stored:
            return delta(self.src[table], low, high)
        spans = self.index.latest().where(F.col("table_name") == table)
        if low is not None:
            spans = spans.where(F.col("latest") > F.lit(low.isoformat(sep=" ")).cast("timestamp_ntz"))
        spans = spans.where(F.col("earliest") <= F.lit(high.isoformat(sep=" ")).cast("timestamp_ntz"))
        files = [r["file"] for r in spans.select("file").collect()]
        if not files:
            return self.spark.createDataFrame([], LANDED_SCHEMAS[table])
        return delta(self.spark.read.schema(LANDED_SCHEMAS[table]).parquet(*files), low, high)
