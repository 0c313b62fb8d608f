"""Table writes that can be repeated safely.

* ``replace_table`` overwrites a staging table with the current batch; an
  empty batch still leaves an empty, readable table.
* ``append_batch`` writes the ``batch_id`` partition of its batch, so rerunning
  a batch replaces its rows, also by none. It suits batches that nobody reads
  before they are complete, such as those of a stream.
* ``CommittedVersions`` keeps a small control table as numbered versions. Of two
  writers that start from one version, the later one fails.
* ``StoredTables`` holds tables whose committed version names every folder with
  their rows. A ``Load`` writes new folders only and makes them visible together,
  so readers see all of a load or nothing of it, and a rerun that stops half-way
  leaves the rows it was to replace.
* ``observed_write`` counts rows as a write runs, with no second pass.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files directly in ``folder``."""
    fs, hpath = _fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile()) if fs.exists(hpath) else []


def move_files(spark: SparkSession, names: list[str], source: str, target: str) -> None:
    """Move the named files of ``source`` into ``target``."""
    fs, hpath = _fs(spark, target)
    fs.mkdirs(hpath)
    for name in names:
        if not fs.rename(_fs(spark, f"{source}/{name}")[1], _fs(spark, f"{target}/{name}")[1]):
            raise OSError(f"could not move {source}/{name} to {target}")


def observed_write(df: DataFrame, write, **metrics: Column) -> dict:
    """Run ``write(observed_df)``; returns the ``rows`` it wrote and the asked
    aggregates over them, taken as the write runs."""
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows"), *[c.alias(name) for name, c in metrics.items()]))
    return dict.fromkeys(metrics) | {"rows": 0} | {k: v for k, v in obs.get.items() if v is not None}


def replace_table(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with ``df``; returns the rows written."""
    return observed_write(df, lambda d: d.write.mode("overwrite").parquet(path))["rows"]


def append_batch(df: DataFrame, path: str, batch_id: str) -> int:
    """Append ``df`` under ``batch_id``, replacing that batch if it exists.

    The batch's own folder is written, so a rerun without rows leaves an empty batch.
    """
    return replace_table(df, f"{path}/batch_id={batch_id}")


def read_table(spark: SparkSession, path: str, ddl: str, batches: list[str] | None = None) -> DataFrame:
    """Read a stored table with its declared schema (empty if never written).

    ``batches`` restricts a batch-partitioned table to committed batches; the
    filter prunes partitions at planning time.
    """
    schema = T.StructType.fromDDL(ddl)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    if batches is None:
        return spark.read.schema(schema).parquet(path)
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.StringType())])
    if not batches:
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(full).parquet(path)
        .where(F.col("batch_id").isin(batches))
        .drop("batch_id")
    )


class CommitConflict(RuntimeError):
    """Another writer committed first; start again from what it left."""


class CommittedVersions:
    """Numbered versions of a small control table under ``path``.

    A version is written aside and then renamed to its number, so a failed write
    leaves the version before it in force, and a number is taken once. The file
    system must rename folders in one step.
    """

    def __init__(self, spark: SparkSession, path: str, ddl: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ddl = ddl

    def version(self) -> int:
        """Number of the latest committed version (0 before the first commit)."""
        if not path_exists(self.spark, self.path):
            return 0
        fs, hpath = _fs(self.spark, self.path)
        names = (status.getPath().getName() for status in fs.listStatus(hpath))
        return max((int(name[2:]) for name in names if name.startswith("v=")), default=0)

    def latest(self) -> DataFrame | None:
        """The rows of the latest committed version; None before the first commit."""
        return self.at(self.version())

    def at(self, version: int) -> DataFrame | None:
        """The rows of one committed version; None for version 0."""
        return self.spark.read.schema(self.ddl).parquet(f"{self.path}/v={version:06d}") if version else None

    def commit(self, rows: DataFrame, after: int | None = None) -> int:
        """Write the version that follows ``after``, the latest one by default.

        Raises CommitConflict if that version exists.
        """
        version = (self.version() if after is None else after) + 1
        columns = T.StructType.fromDDL(self.ddl).fieldNames()
        aside = f"_pending-{uuid.uuid4().hex}"
        rows.select(*columns).coalesce(1).write.parquet(f"{self.path}/{aside}")
        fs, source = _fs(self.spark, f"{self.path}/{aside}")
        target = f"{self.path}/v={version:06d}"
        taken = path_exists(self.spark, target) or not fs.rename(source, _fs(self.spark, target)[1])
        # A folder renamed to one that exists ends up inside it.
        inside = f"{target}/{aside}"
        if taken or path_exists(self.spark, inside):
            remove_folder(self.spark, f"{self.path}/{aside}")
            remove_folder(self.spark, inside)
            raise CommitConflict(f"version {version} of {self.path} was committed by another writer")
        return version


@dataclass(frozen=True)
class Part:
    """A folder with the rows of one batch of a table."""

    table: str
    batch: str
    folder: str
    rows: int
    #: The part is those rows of the folder whose ``met`` is this; None for all.
    met: bool | None = None


STATE_DDL = "kind string, name string, ts timestamp_ntz, batch string, folder string, rows bigint, met boolean"


class StoredTables:
    """Tables under ``root``, with the declared ``schemas``.

    The committed state holds a ``part`` row for every folder in force; other
    kinds of rows are the caller's, such as marks.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self.state = CommittedVersions(spark, f"{self.root}/state", STATE_DDL)

    def rows(self, kind: str) -> DataFrame | None:
        """The committed control rows of one kind; None before the first commit."""
        latest = self.state.latest()
        return None if latest is None else latest.where(F.col("kind") == kind)

    def load(self) -> Load:
        """A change that starts from the latest committed version."""
        return Load(self)

    def read(self, table: str, batches: Sequence[str] | None = None) -> DataFrame:
        """The committed rows of ``table``."""
        return self.load().read(table, batches)


class Load:
    """One writer's change to stored tables, invisible until it is committed."""

    def __init__(self, tables: StoredTables):
        self.tables = tables
        self.after = tables.state.version()
        state = tables.state.at(self.after)
        held = [] if state is None else state.where("kind = 'part'").collect()
        #: Parts in force, this change included, by table and batch.
        self.parts = {(r["name"], r["batch"]): Part(r["name"], r["batch"], r["folder"], r["rows"], r["met"]) for r in held}

    def batches(self, *names: str) -> list[str]:
        """Batches that any of the named tables has."""
        return sorted({batch for table, batch in self.parts if table in names})

    def row_count(self, table: str) -> int:
        """Rows of ``table``, as counted when they were written."""
        return sum(p.rows for p in self.parts.values() if p.table == table)

    def read(self, table: str, batches: Sequence[str] | None = None, ddl: str | None = None) -> DataFrame:
        """Rows of ``table`` with this change, of all or the named batches; ``ddl``
        asks for other stored columns than the declared ones."""
        parts = [p for p in self.parts.values() if p.table == table and p.rows and (batches is None or p.batch in batches)]
        schema = T.StructType.fromDDL(ddl or self.tables.schemas[table])
        spark = self.tables.spark
        if not parts:
            return spark.createDataFrame([], schema)
        frames = []
        for met in {p.met for p in parts}:
            stored = schema if met is None else T.StructType([*schema.fields, T.StructField("met", T.BooleanType())])
            folders = [p.folder for p in parts if p.met is met]
            rows = spark.read.schema(stored).option("basePath", self._base).parquet(*folders)
            frames.append((rows if met is None else rows.where(F.col("met") == met)).select(*schema.fieldNames()))
        return reduce(DataFrame.unionByName, frames)

    @property
    def _base(self) -> str:
        return f"{self.tables.root}/tables"

    def _new_folder(self, name: str, batch: str) -> str:
        # Named like a partition, so that folders which hold partitions can be read together.
        return f"{self._base}/load={name}-{batch}-{uuid.uuid4().hex[:12]}"

    def write(self, table: str, rows: DataFrame, batch: str, by: Sequence[str] = (), **metrics: Column) -> dict:
        """Make ``rows`` the content of a batch of ``table``, in folders ``by``
        some columns; returns what ``observed_write`` does."""
        folder = self._new_folder(table, batch)
        found = observed_write(rows, lambda df: df.write.partitionBy(*by).parquet(folder), **metrics)
        self.parts[table, batch] = Part(table, batch, folder, found["rows"])
        return found

    def write_split(self, rows: DataFrame, met: Column, tables: tuple[str, str], batch: str) -> tuple[int, int]:
        """Write rows once, those that meet a condition as a batch of the first
        table and the others as one of the second; returns the rows of each.

        Both share their files, marked by a column: a folder for each would make
        every task sort its rows first.
        """
        folder = self._new_folder("-".join(tables), batch)
        found = observed_write(
            rows.withColumn("met", F.coalesce(met, F.lit(False))),
            lambda df: df.write.parquet(folder),
            met=F.count_if("met"),
        )
        met_rows = found["met"] or 0
        counts = (met_rows, found["rows"] - met_rows)
        for table, value, count in zip(tables, (True, False), counts):
            self.parts[table, batch] = Part(table, batch, folder, count, value)
        return counts

    def drop(self, table: str) -> None:
        """Take all rows of ``table`` out of force; the next write starts it anew."""
        self.parts = {key: part for key, part in self.parts.items() if part.table != table}

    def commit(self, control: DataFrame | None = None) -> None:
        """Put this change in force together with the caller's control rows,
        by default those in force. Raises CommitConflict if another writer was first."""
        spark = self.tables.spark
        parts = spark.createDataFrame(
            [("part", p.table, None, p.batch, p.folder, p.rows, p.met) for p in self.parts.values()], STATE_DDL
        )
        if control is None:
            state = self.tables.state.at(self.after)
            control = parts.limit(0) if state is None else state.where("kind <> 'part'")
        self.after = self.tables.state.commit(parts.unionByName(control, allowMissingColumns=True), self.after)
