"""Warehouse load jobs: full load, nightly staging and refresh.

A warehouse lives under one root folder:

    staging/<source>     the current batch of each source (replaced)
    tables/load=<...>/   rows of one attempt to write a batch of a table
    state/v=<n>/         committed marks, consumed files, and the folders in force
    open_run/v=<n>/      upper bound and feed files of the run under way
    landed_files/v=<n>/  earliest and latest change of every landed file

Beside the five star tables there are the conformed lookups, the feed lines that
each load read, what it rejected and why, how many rows it read from each source,
and an index of the business keys in the dimensions.

A nightly run first stores its upper bound and its feed files, so that a
restart after a failure repeats the same batch. It stages every landed table's rows
changed since its mark and every unread reference file, then writes the
dimensions built from that batch and the fact resolved against the whole
stored dimensions. All of it comes into force in one commit with the new marks.
Readers never see a part of a load, a load that stops half-way changes nothing,
and of two loads at the same time the later one fails.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.operators.constraints import duplicate_keys, key_block, orphan_values, suspect_blocks
from cinestar.operators.incremental import marks_by_name, ntz_literal
from cinestar.operators.key_index import index_rows, repeated_keys, row_digest
from cinestar.plans.warehouse import StarBuild
from cinestar.schemas import (
    LANDED_SCHEMAS,
    LANDED_TABLES,
    MARK_NAMES,
    OTHER_SCHEMAS,
    SOURCES_OF,
    WAREHOUSE_SCHEMAS,
    WAREHOUSE_TABLES,
)
from cinestar.session import new_work_dir, stored_once
from cinestar.sinks.tables import CommittedVersions, Load, StoredTables, observed_write, replace_table
from cinestar.sources.calendar import CELLS, accepted_calendar, parse_calendar
from cinestar.sources.calendar import calendar_rejects as calendar_reject_rows
from cinestar.sources.changes import LandedFiles
from cinestar.sources.feeds import FEED_NAMES, conformed_records, latest_records
from cinestar.sources.landed import SourceTables, load_sources

LOOKUP_DDL = "feed string, id bigint, code string, name string, landed_at timestamp_ntz, line_no int"
#: What a warehouse stores beside the star tables.
RECORD_SCHEMAS = {
    "lookups": LOOKUP_DDL,
    "feed_lines": OTHER_SCHEMAS["ref_feed"],
    "dimension_rejects": "table_name string, bk bigint, reason string, rows bigint",
    "unresolved_facts": "movie_id bigint, person_id bigint, company_id bigint, release_date date, reason string",
    "calendar_rejects": "sheet string, row_no int, date_cell string, reason string",
    "repeated_dates": "key_value int, rows bigint, distinct_rows bigint",
    "key_violations": "table_name string, column_name string, value bigint, rows bigint",
    "source_counts": "target string, source string, rows bigint",
    "stored_keys": "target string, business_key bigint, digest bigint, rows bigint, bucket int",
    "fact_changes": "movie_bk bigint, added bigint, corrected bigint, removed bigint",
    "repeated_entities": "target string, business_key bigint, stored_rows bigint, new_rows bigint, changed boolean",
}
PK_COLUMNS = {"datedim": "date_pk", "moviedim": "movie_pk", "persondim": "person_pk",
              "productiondim": "production_pk"}
BK_COLUMNS = {"moviedim": "movie_bk", "persondim": "person_bk", "productiondim": "production_bk"}
FIRST_LOAD = "full"
#: Control rows that name the batches reconciled so far, and those that extended the calendar.
RECONCILED, EXTENDED = "reconciled", "extended"


@dataclass
class StagedBatch:
    """What a nightly run extracted, and the change to the warehouse that it belongs to."""

    batch_id: str
    run_time: dt.datetime | None
    audit: list[tuple[str, int, dt.datetime | None]]
    new_marks: dict[str, dt.datetime | None]
    new_files: DataFrame
    load: Load


class Warehouse:
    """A stored warehouse under ``root`` fed from the landed tables ``src``."""

    def __init__(self, spark: SparkSession, root: str, src: SourceTables):
        self.spark = spark
        self.root = root.rstrip("/")
        self.src = src
        self.tables = StoredTables(spark, self.root, WAREHOUSE_SCHEMAS | RECORD_SCHEMAS)
        self.open_run = CommittedVersions(spark, f"{self.root}/open_run", "kind string, name string, ts timestamp_ntz")
        self.landed = LandedFiles(spark, f"{self.root}/landed_files", src)

    def staging_path(self, source: str) -> str:
        return f"{self.root}/staging/{source}"

    def marks(self) -> DataFrame:
        rows = self.tables.rows("mark")
        if rows is None:
            return self.src["meta_data"].select("tablename", "lastdate")
        return rows.select(F.col("name").alias("tablename"), F.col("ts").alias("lastdate"))

    def committed_batches(self) -> list[str]:
        return self.tables.load().batches(*WAREHOUSE_TABLES)

    def read(self, table: str) -> DataFrame:
        """The committed rows of a warehouse table."""
        return self.tables.read(table)

    def create_tables(self) -> None:
        """Create the declared tables that don't exist yet, without rows."""
        load = self.tables.load()
        missing = [table for table in WAREHOUSE_TABLES if not load.batches(table)]
        for table in missing:
            load.write(table, self.spark.createDataFrame([], WAREHOUSE_SCHEMAS[table]), "declared")
        if missing:
            load.commit()

    def calendar(self) -> DataFrame:
        """The workbook rows, stored in files for many tasks: parsing them is slow, and
        a workbook can land as a single block that one task has to read."""
        return stored_once(self.src["calendar_sheet"].repartition("sheet", "row_no"), "calendar_sheet")

    # -- staging

    def _start_run(self, version: int, run_time: dt.datetime | None) -> tuple[dt.datetime | None, DataFrame]:
        """Upper bound and feed lines of the run that follows a committed ``version``.

        Both are stored when the run first starts and taken from there when it
        is started again, unless another ``run_time`` is asked for.
        """
        run = f"after-{version:06d}"
        stored = self.open_run.latest()
        known = [] if stored is None else stored.where((F.col("kind") == "run") & (F.col("name") == run)).collect()
        if not known or run_time not in (None, known[0]["ts"]):
            run_time = run_time or max((t for _, t in self.landed.totals().values() if t is not None), default=None)
            files = self.src["ref_feed"].select(F.lit("file").alias("kind"), F.col("file_name").alias("name")).distinct()
            consumed = self.tables.rows("file")
            if consumed is not None:
                files = files.join(consumed.select("name"), "name", "left_anti")
            bound = self.spark.createDataFrame([("run", run, run_time)], self.open_run.ddl)
            self.open_run.commit(bound.unionByName(files, allowMissingColumns=True))
            stored = self.open_run.latest()
        else:
            run_time = known[0]["ts"]
        unread = stored.where(F.col("kind") == "file").select(F.col("name").alias("file_name"))
        return run_time, self.src["ref_feed"].join(unread, "file_name", "left_semi")

    def stage(self, run_time: dt.datetime | None = None) -> StagedBatch:
        """Extract every delta into staging; marks are not committed here."""
        load = self.tables.load()
        marks = marks_by_name(self.marks())
        self.landed.update()
        run_time, lines = self._start_run(load.after, run_time)
        # The batch id depends only on the committed state and the upper bound:
        # a rerun before the commit repeats the same batch, a run after it starts
        # a new one.
        batch_id = f"b{load.after:06d}-" + (run_time.strftime("%Y%m%dT%H%M%S%f") if run_time else "empty")
        audit, new_marks = [], dict(marks)
        for table in LANDED_TABLES:
            name = MARK_NAMES[table]
            found = observed_write(
                self.landed.changed(table, marks.get(name), run_time),
                lambda df, path=self.staging_path(table): df.write.mode("overwrite").parquet(path),
                latest=F.max("indate"),
            )
            new_marks[name] = max([m for m in (marks.get(name), found["latest"]) if m is not None], default=None)
            audit.append((table, found["rows"], new_marks[name]))
        load.write("feed_lines", lines, batch_id)
        records = conformed_records(load.read("feed_lines", [batch_id]))
        for feed in FEED_NAMES:
            rows = replace_table(records.where(F.col("feed") == feed), self.staging_path(feed))
            audit.append((feed, rows, None))
        new_files = lines.select(F.col("file_name").alias("name")).distinct()
        return StagedBatch(batch_id, run_time, audit, new_marks, new_files, load)

    def staged_sources(self) -> SourceTables:
        tables = {
            t: self.spark.read.schema(LANDED_SCHEMAS[t]).parquet(self.staging_path(t)) for t in LANDED_TABLES
        }
        tables["calendar_sheet"] = self.calendar()
        return SourceTables(self.spark, self.src.source_dir, tables)

    def staged_lookups(self) -> DataFrame:
        parts = [self.spark.read.schema(LOOKUP_DDL).parquet(self.staging_path(f)) for f in FEED_NAMES]
        return reduce(DataFrame.unionByName, parts)

    def commit(self, staged: StagedBatch) -> None:
        """Put a load in force, with its marks and the feed files it consumed."""
        marks = self.spark.createDataFrame(
            [("mark", name, ts) for name, ts in staged.new_marks.items()], "kind string, name string, ts timestamp_ntz"
        )
        files = staged.new_files.select(F.lit("file").alias("kind"), "name")
        before = self.tables.state.at(staged.load.after)
        if before is not None:
            files = files.unionByName(before.where(F.col("kind") == "file").select("kind", "name")).distinct()
        control = marks.unionByName(files, allowMissingColumns=True)
        if before is not None:
            others = before.where(~F.col("kind").isin("part", "mark", "file"))
            control = control.unionByName(others, allowMissingColumns=True)
        staged.load.commit(control)

    def commit_control(self, load: Load, kind: str, names: list[str]) -> None:
        """Put a load in force that consumed nothing: marks and files stay, and
        control rows of ``kind`` become ``names``, with the latest change there is."""
        latest = max((t for _, t in self.landed.totals().values() if t is not None), default=None)
        rows = self.spark.createDataFrame([(kind, name, latest) for name in names], "kind string, name string, ts timestamp_ntz")
        before = self.tables.state.at(load.after)
        if before is not None:
            rows = before.where(~F.col("kind").isin("part", kind)).unionByName(rows, allowMissingColumns=True)
        load.commit(rows)

    # -- writing the star

    def write_dimensions(self, load: Load, build: StarBuild, batch: str) -> dict[str, int]:
        """Write the three entity dimensions and what they reject; returns rows written.

        Fails if another batch holds any of the new surrogate keys.
        """
        written = {}
        for table, bk in BK_COLUMNS.items():
            pk = PK_COLUMNS[table]
            rows = getattr(build, table)
            found = load.write(
                table, rows.withColumn("row_digest", row_digest([c for c in rows.columns if c != pk])), batch,
                first=F.min(pk), last=F.max(pk),
            )
            written[table] = found["rows"]
            others = [b for b in load.batches(table) if b != batch]
            if others and found["rows"]:
                taken = load.read(table, others).where(F.col(pk).between(found["first"], found["last"]))
                if not taken.isEmpty():
                    raise ValueError(f"{table}: keys {found['first']} to {found['last']} belong to other batches in part")
        load.write("dimension_rejects", build.dimension_rejects(), batch)
        keys = [
            index_rows(load.read(table, [batch], f"{bk} bigint, row_digest bigint"), table, bk) for table, bk in BK_COLUMNS.items()
        ]
        load.write("stored_keys", reduce(DataFrame.unionByName, keys).repartition("bucket"), batch, by=["bucket"])
        return written

    def write_facts(self, load: Load, build: StarBuild, batch: str, batches: list[str] | None = None) -> tuple[int, int]:
        """Write the fact, resolved against the dimension rows of some or all
        batches, and the combinations that don't resolve; returns rows of each.

        Both keep all columns of the combinations, so a fact's business keys are
        at hand without a join.
        """
        dims = {table: load.read(table, batches) for table in PK_COLUMNS}
        return load.write_split(
            build.fact_combinations(dims), F.col("reason").isNull(), ("moviesfact", "unresolved_facts"), batch
        )

    def write_source_counts(self, load: Load, build: StarBuild, landed: dict[str, int], batch: str) -> None:
        """Record how many rows each star table had from each of its sources."""
        calendar = self.src["calendar_sheet"].where(F.coalesce(*CELLS).isNotNull()).select(F.lit("calendar_sheet").alias("source"))
        small = build.lookups.select(F.col("feed").alias("source")).unionByName(calendar).groupBy("source").count()
        counts = landed | {r["source"]: r["count"] for r in small.collect()} | {t: load.row_count(t) for t in PK_COLUMNS}
        rows = [(target, source, counts.get(source, 0)) for target, sources in SOURCES_OF.items() for source in sources]
        load.write("source_counts", self.spark.createDataFrame(rows, RECORD_SCHEMAS["source_counts"]).coalesce(1), batch)

    def refresh(self, staged: StagedBatch) -> list[tuple[str, int]]:
        """Write the dimensions built from staging, then the resolved fact."""
        load, batch = staged.load, staged.batch_id
        load.write("lookups", self.staged_lookups(), batch)
        lookups = latest_records(load.read("lookups")).select("feed", "id", "code", "name")
        highest = [load.read(t).select(F.lit(t).alias("table"), F.max(PK_COLUMNS[t]).alias("key")) for t in BK_COLUMNS]
        starts = {r["table"]: r["key"] or 0 for r in reduce(DataFrame.unionByName, highest).collect()}
        build = StarBuild(self.staged_sources(), key_starts=starts, lookups=lookups)
        new_dates = build.datedim.join(load.read("datedim").select("date_pk"), "date_pk", "left_anti")
        counts = {"datedim": load.write("datedim", new_dates, batch)["rows"]}
        counts |= self.write_dimensions(load, build, batch)
        before = [b for b in load.batches("stored_keys") if b != batch]
        load.write(
            "repeated_entities", repeated_keys(load.read("stored_keys", [batch]), load.read("stored_keys", before)), batch
        )
        counts["moviesfact"], _ = self.write_facts(load, build, batch)
        self.write_source_counts(load, build, {source: rows for source, rows, _ in staged.audit if source in LANDED_TABLES}, batch)
        return list(counts.items())


# ---------------------------------------------------------------- full load


def run_full_load(spark: SparkSession, source_dir: str, root: str) -> dict[str, dict[str, int]]:
    """``load_whole_tables`` over the landed tables under ``source_dir``."""
    return load_whole_tables(load_sources(spark, source_dir), root)


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Surrogate keys that repeat or are NULL, and fact keys without a dimension row.

    Whole blocks of keys are compared first, and only keys of the blocks with a
    fault one by one.
    """
    references = [
        tables["moviesfact"].select(F.lit("moviesfact").alias("table_name"), F.lit(fk).alias("column_name"),
                                    F.lit(parent).alias("parent"), F.col(fk).cast("bigint").alias("value"))
        for fk, parent in (("movie_sk", "moviedim"), ("person_sk", "persondim"),
                           ("production_sk", "productiondim"), ("date_sk", "datedim"))
    ]
    parents = [tables[t].select(F.lit(t).alias("parent"), F.col(pk).cast("bigint").alias("value")) for t, pk in PK_COLUMNS.items()]
    union = lambda frames: reduce(DataFrame.unionByName, frames)
    references, parents = union(references), union(parents)
    suspects = stored_once(suspect_blocks(references, parents), "suspect_keys")
    if suspects.isEmpty():
        return suspects.sparkSession.createDataFrame([], RECORD_SCHEMAS["key_violations"])
    suspect = lambda rows: rows.withColumn("block", key_block("value")).join(suspects, ["parent", "block"], "left_semi").drop("block")
    references, parents = suspect(references), suspect(parents)
    repeated = [
        duplicate_keys(parents.where(F.col("parent") == t).select("value"), "value").select(
            F.lit(t).alias("table_name"), F.lit(pk).alias("column_name"), F.col("key_value").alias("value"), "rows")
        for t, pk in PK_COLUMNS.items()
    ]
    return union([*repeated, orphan_values(references, parents)])


def load_whole_tables(src: SourceTables, root: str) -> dict[str, dict[str, int]]:
    """Build all five tables from the whole landed tables into ``root``.

    A rerun replaces the rows of the load before it, also after nightly loads:
    marks never move back, and the rerun fails if the sources have grown so much
    that it would need surrogate keys of later loads. Rejected dimension rows,
    unresolved fact combinations and calendar rejects are written with their
    reason; primary and foreign keys are checked on the written tables. Returns
    read / written / rejected counts.
    """
    spark = src.spark
    wh = Warehouse(spark, root, src)
    load = wh.tables.load()
    if load.after and not wh.tables.state.at(load.after).where(F.col("kind").isin(RECONCILED, EXTENDED)).isEmpty():
        raise ValueError("the facts were reconciled or extended since; a full load needs a new folder now")
    wh.landed.update()
    landed = wh.landed.totals()
    src = src.pinned().with_tables(calendar_sheet=wh.calendar())
    build = StarBuild(src)
    batch = FIRST_LOAD
    audit: dict[str, dict[str, int]] = {}

    rejected = load.write("calendar_rejects", calendar_reject_rows(src["calendar_sheet"]), batch)["rows"]
    written = load.write("datedim", build.datedim, batch)["rows"]
    audit["datedim"] = {"rows_read": parse_calendar(src["calendar_sheet"]).count(), "rows_written": written, "rows_rejected": rejected}

    dimensions = wh.write_dimensions(load, build, batch)
    rejects = load.read("dimension_rejects", [batch]).groupBy("table_name").agg(F.sum("rows").alias("n")).collect()
    rejected_by_table = {r["table_name"]: r["n"] for r in rejects}
    for table, written in dimensions.items():
        rejected = rejected_by_table.get(table, 0)
        audit[table] = {"rows_read": written + rejected, "rows_written": written, "rows_rejected": rejected}

    written, unresolved = wh.write_facts(load, build, batch, [batch])
    audit["moviesfact"] = {"rows_read": written + unresolved, "rows_written": written, "rows_rejected": unresolved}
    found = load.write("key_violations", key_violations({t: load.read(t, [batch]) for t in WAREHOUSE_TABLES}), batch)
    audit["_key_violations"] = {"rows": found["rows"]}

    wh.write_source_counts(load, build, {table: rows for table, (rows, _) in landed.items()}, batch)
    load.write("feed_lines", src["ref_feed"], batch)
    load.write("lookups", conformed_records(src["ref_feed"]), batch)
    marks = marks_by_name(wh.marks()) if load.after else {}
    for table, (_, latest) in landed.items():
        marks[MARK_NAMES[table]] = max((m for m in (marks.get(MARK_NAMES[table]), latest) if m is not None), default=None)
    files = src["ref_feed"].select(F.col("file_name").alias("name")).distinct()
    wh.commit(StagedBatch(batch, None, [], marks, files, load))
    return audit


def full_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the five tables from the whole sources; (target, rows) written."""
    audit = run_full_load(spark, source_dir, new_work_dir(spark, "warehouse"))
    return spark.createDataFrame(
        [(t, audit[t]["rows_written"]) for t in WAREHOUSE_TABLES], "target string, rows bigint"
    )


def load_audit_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, written and rejected per warehouse table in a full load."""
    audit = run_full_load(spark, source_dir, new_work_dir(spark, "warehouse"))
    return spark.createDataFrame(
        [(t, audit[t]["rows_read"], audit[t]["rows_written"], audit[t]["rows_rejected"]) for t in WAREHOUSE_TABLES],
        "table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint",
    )


# ---------------------------------------------------------------- nightly


def run_daily(spark: SparkSession, source_dir: str, root: str, run_time: dt.datetime | None = None):
    """Stage, refresh, then commit it all at once. Returns (staged batch, warehouse audit)."""
    wh = Warehouse(spark, root, load_sources(spark, source_dir))
    staged = wh.stage(run_time)
    counts = wh.refresh(staged)
    wh.commit(staged)
    return staged, counts


def stage_daily_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage every delta since the marks and unread feed file; commit the marks."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"), load_sources(spark, source_dir))
    staged = wh.stage()
    wh.commit(staged)
    return spark.createDataFrame(staged.audit, "source string, rows bigint, new_mark timestamp_ntz")


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the batch since the marks, then append it to an empty warehouse."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"), load_sources(spark, source_dir))
    return spark.createDataFrame(wh.refresh(wh.stage()), "target string, rows bigint")


def daily_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nightly entry point: both audits, one row per staging or warehouse target."""
    staged, counts = run_daily(spark, source_dir, new_work_dir(spark, "warehouse"))
    rows = [(s, n) for s, n, _ in staged.audit] + list(counts)
    return spark.createDataFrame(rows, "target string, rows bigint")


#: Changes up to here belong to the first load of the jobs that start a warehouse
#: and then let it grow by a night.
FIRST_CUTOFF = dt.datetime(2024, 1, 15, 2)


def grown_warehouse(spark: SparkSession, source_dir: str, cutoff: dt.datetime = FIRST_CUTOFF) -> Warehouse:
    """A new warehouse after a first load of the rows changed up to ``cutoff``
    and one nightly run for the later ones."""
    root = new_work_dir(spark, "warehouse")
    src = load_sources(spark, source_dir)
    early = {t: src[t].where(F.col("indate").isNull() | (F.col("indate") <= ntz_literal(cutoff))) for t in LANDED_TABLES}
    load_whole_tables(src.with_tables(**early), root)
    run_daily(spark, source_dir, root)
    return Warehouse(spark, root, src)


def first_load_then_nightly(spark: SparkSession, source_dir: str, cutoff: dt.datetime = FIRST_CUTOFF) -> DataFrame:
    """Rows that a first load and the nightly run after it wrote, and keys stored."""
    load = grown_warehouse(spark, source_dir, cutoff).tables.load()
    keys = {t: load.read(t).agg(F.count_distinct(pk)).first()[0] for t, pk in PK_COLUMNS.items()}
    rows = {t: {b: load.parts[t, b].rows for b in load.batches(t)} for t in WAREHOUSE_TABLES}
    return spark.createDataFrame(
        [(t, n[FIRST_LOAD], sum(n.values()) - n[FIRST_LOAD], keys.get(t)) for t, n in rows.items()],
        "target string, first_rows bigint, nightly_rows bigint, distinct_keys bigint",
    )


def check_stored_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entities of a nightly batch that the first load had stored already."""
    return grown_warehouse(spark, source_dir).read("repeated_entities")


def load_source_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that a first load and the nightly run after it read from each source of each table."""
    load = grown_warehouse(spark, source_dir).tables.load()
    nightly = [b for b in load.batches("source_counts") if b != FIRST_LOAD]
    return load.read("source_counts", [FIRST_LOAD]).withColumnRenamed("rows", "first_rows").join(
        load.read("source_counts", nightly).withColumnRenamed("rows", "nightly_rows"), ["target", "source"]
    )


# ---------------------------------------------------------------- single tables


def _write_dimension(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"), load_sources(spark, source_dir))
    build, load = StarBuild(wh.src), wh.tables.load()
    load.write("dimension_rejects", build.dimension_rejects(table), FIRST_LOAD)
    load.write(table, getattr(build, table), FIRST_LOAD)
    load.commit()
    return wh.read(table)


def build_movie_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_dimension(spark, source_dir, "moviedim")


def build_person_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_dimension(spark, source_dir, "persondim")


def build_production_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_dimension(spark, source_dir, "productiondim")


def build_date_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension; rejected rows and repeated keys are written beside it."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"), load_sources(spark, source_dir))
    load, cells = wh.tables.load(), wh.src["calendar_sheet"]
    load.write("calendar_rejects", calendar_reject_rows(cells), FIRST_LOAD)
    load.write("repeated_dates", duplicate_keys(accepted_calendar(cells), "date_pk"), FIRST_LOAD)
    load.write("datedim", StarBuild(wh.src).datedim, FIRST_LOAD)
    load.commit()
    return wh.read("datedim")


def loaded_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """A new warehouse after a full load."""
    root = new_work_dir(spark, "warehouse")
    src = load_sources(spark, source_dir)
    load_whole_tables(src, root)
    return Warehouse(spark, root, src)


def build_movies_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaded_warehouse(spark, source_dir).read("moviesfact")


def append_batch_idempotent(spark: SparkSession, source_dir: str) -> DataFrame:
    """moviedim appended under b1, again under b1 (a rerun), then under b2:
    rows and distinct keys of each batch in force."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"), load_sources(spark, source_dir))
    rows = StarBuild(wh.src).moviedim
    for batch in ("b1", "b1", "b2"):
        load = wh.tables.load()
        load.write("moviedim", rows, batch)
        load.commit()
    stored = wh.tables.load()
    batches = [stored.read("moviedim", [b]).withColumn("batch_id", F.lit(b)) for b in stored.batches("moviedim")]
    return reduce(DataFrame.unionByName, batches).groupBy("batch_id").agg(
        F.count("*").alias("rows"), F.count_distinct("movie_pk").alias("distinct_pk")
    )


def create_warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete a warehouse that holds only the calendar: each table's columns and rows."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"), load_sources(spark, source_dir))
    load = wh.tables.load()
    load.write("datedim", StarBuild(wh.src).datedim, FIRST_LOAD)
    load.commit()
    wh.create_tables()
    wh.create_tables()
    found = []
    load = wh.tables.load()
    for table in WAREHOUSE_TABLES:
        stored = spark.read.parquet(*[p.folder for p in load.parts.values() if p.table == table])
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stored.schema.fields)
        found.append((table, columns, stored.count()))
    return spark.createDataFrame(found, "target string, table_columns string, rows bigint")


def unresolved_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact combinations that fail key resolution, with the first missing dimension."""
    return loaded_warehouse(spark, source_dir).read("unresolved_facts")


def dimension_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Over-length dimension candidates per (table_name, bk, reason) with a row count."""
    return StarBuild(load_sources(spark, source_dir)).dimension_rejects()
