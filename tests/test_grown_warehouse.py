"""A warehouse that grows by nightly loads: reruns, lost races, late rows and records of each load."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cinestar.operators.key_index import index_rows, repeated_keys, row_digest
from cinestar.plans import loads
from cinestar.plans.reconcile import MEASURES, reconcile_facts
from cinestar.schemas import LANDED_TABLES, SOURCES_OF, WAREHOUSE_TABLES
from cinestar.session import new_work_dir
from cinestar.sinks.tables import CommitConflict, StoredTables
from cinestar.sources.changes import LandedFiles
from cinestar.sources.landed import SourceTables, load_sources


@pytest.fixture
def tables(spark):
    return StoredTables(spark, new_work_dir(spark, "test"), {"t": "id bigint"})


def stored_ids(tables, *batches):
    return sorted(r["id"] for r in tables.read("t", batches or None).collect())


def test_calendar_in_one_block_is_parsed_by_several_tasks(spark):
    rows = spark.range(100).selectExpr("'1' AS sheet", "cast(id AS int) AS row_no", "'2000-01-01' AS date_cell").coalesce(1)
    wh = loads.Warehouse(spark, new_work_dir(spark, "test"), SourceTables(spark, None, {"calendar_sheet": rows}))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = wh.calendar()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert Counter(stored.collect()) == Counter(rows.collect())
    assert len(stored.inputFiles()) > 1


def test_committed_batch_is_readable_while_it_is_rewritten(spark, tables):
    load = tables.load()
    load.write("t", spark.range(5), "b1")
    assert stored_ids(tables) == []
    load.commit()
    open_read = tables.read("t")
    load = tables.load()
    load.write("t", spark.range(5, 8), "b1")
    load.write("t", spark.range(9, 10), "b2")
    assert stored_ids(tables) == [0, 1, 2, 3, 4]
    load.commit()
    assert stored_ids(tables) == [5, 6, 7, 9] and stored_ids(tables, "b1") == [5, 6, 7]
    assert open_read.count() == 5


def test_rewrite_that_stops_half_way_loses_no_row(spark, tables):
    load = tables.load()
    load.write("t", spark.range(5), "b1")
    load.commit()

    failing = spark.range(100).select(F.when(F.col("id") == 77, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        tables.load().write("t", failing, "b1")
    assert stored_ids(tables) == [0, 1, 2, 3, 4]


def test_later_of_two_writers_fails(spark, tables):
    first, second = tables.load(), tables.load()
    first.write("t", spark.range(1), "b1")
    second.write("t", spark.range(2), "b2")
    second.commit()
    with pytest.raises(CommitConflict):
        first.commit()
    assert stored_ids(tables) == [0, 1]
    again = tables.load()
    again.write("t", spark.range(1), "b1")
    again.commit()
    assert stored_ids(tables) == [0, 0, 1]


def test_split_write_keeps_every_row_once(spark, tables):
    tables.schemas = {"t": "id bigint", "rest": "id bigint"}
    load = tables.load()
    assert load.write_split(spark.range(10), F.col("id") > 6, ("t", "rest"), "b1") == (3, 7)
    assert load.write_split(spark.range(4), F.col("id") > 6, ("t", "rest"), "b2") == (0, 4)
    load.commit()
    assert stored_ids(tables) == [7, 8, 9] and tables.read("rest").count() == 11


def test_split_write_needs_no_sort(spark, tables):
    tables.schemas = {"t": "id bigint", "rest": "id bigint"}
    load = tables.load()
    load.write_split(spark.range(10), F.col("id") > 6, ("t", "rest"), "b1")
    # A folder for each side would make Spark sort the rows of a task before it writes them.
    assert load.parts["t", "b1"].folder == load.parts["rest", "b1"].folder


def test_faulty_keys_are_reported_with_their_rows(spark):
    keys = {t: spark.createDataFrame([(k,) for k in ks], f"{loads.PK_COLUMNS[t]} long") for t, ks in
            {"moviedim": [1, 2, 2], "persondim": [1, None], "productiondim": [1], "datedim": [20000101]}.items()}
    facts = [(1, 1, 1, 20000101), (2, 5, 1, 20000101), (2, 5, None, 20000102)]
    keys["moviesfact"] = spark.createDataFrame(facts, "movie_sk long, person_sk long, production_sk long, date_sk int")
    assert sorted(map(tuple, loads.key_violations(keys).collect()), key=str) == [
        ("moviedim", "movie_pk", 2, 2), ("moviesfact", "date_sk", 20000102, 1),
        ("moviesfact", "person_sk", 5, 2), ("persondim", "person_pk", None, 1)]


@pytest.fixture(scope="module")
def grown(spark, data_dir):
    return loads.grown_warehouse(spark, f"{data_dir}/sf0.001")


def test_source_counts_are_those_of_the_loads(spark, data_dir, grown):
    source = load_sources(spark, f"{data_dir}/sf0.001")
    load = grown.tables.load()
    counts = {b: {(r["target"], r["source"]): r["rows"] for r in load.read("source_counts", [b]).collect()}
              for b in load.batches("source_counts")}
    first = counts.pop("full")
    (nightly,) = counts.values()
    assert set(first) == set(nightly) == {(t, s) for t, names in SOURCES_OF.items() for s in names} and len(first) == 27
    for (target, name), rows in first.items():
        if name in LANDED_TABLES:
            late = source[name].where(F.col("indate") > F.lit(str(loads.FIRST_CUTOFF)).cast("timestamp_ntz")).count()
            assert (rows, nightly[target, name]) == (source[name].count() - late, late)
        elif name in WAREHOUSE_TABLES:
            assert nightly[target, name] == grown.read(name).count() >= rows


def test_entities_stored_before_are_reported(grown):
    found = {tuple(r) for r in grown.read("repeated_entities").collect()}
    assert found and found == _repeated(grown.tables.load())


def _repeated(load):
    found = set()
    for table, bk in loads.BK_COLUMNS.items():
        rows = defaultdict(lambda: (Counter(), Counter()))
        for batch in load.batches(table):
            for r in load.read(table, [batch]).drop(loads.PK_COLUMNS[table]).collect():
                rows[r[bk]][batch != "full"][tuple(r)] += 1
        found |= {(table, key, old.total(), new.total(), set(old) != set(new)) for key, (old, new) in rows.items() if old and new}
    return found


def test_key_index_reads_only_the_buckets_of_new_keys(spark, tables):
    tables.schemas = {"t": "target string, business_key bigint, digest bigint, rows bigint, bucket int"}
    rows = spark.createDataFrame([(k, None, "x") for k in range(200)] + [(3, "x", None)], "id long, a string, b string")
    entries = lambda frame: index_rows(frame.withColumn("row_digest", row_digest(["id", "a", "b"])), "things", "id")
    load = tables.load()
    load.write("t", entries(rows), "b1", by=["bucket"])
    found = repeated_keys(entries(rows.where("id = 3 and a is null or id = 5")), load.read("t"))
    assert sorted(map(tuple, found.collect())) == [("things", 3, 2, 1, True), ("things", 5, 1, 1, False)]
    # Files of other buckets may be lost without any effect.
    touched = {r["bucket"] for r in entries(rows.where("id in (3, 5)")).collect()}
    folder = load.parts["t", "b1"].folder.removeprefix("file:")
    for path in Path(folder).glob("bucket=*/*.parquet"):
        if int(path.parent.name.removeprefix("bucket=")) not in touched:
            path.write_bytes(b"spoilt")
    assert found.count() == 2


def test_reconciled_fact_holds_each_combination_once(spark, data_dir):
    source = load_sources(spark, f"{data_dir}/sf0.001")
    warehouse = loads.grown_warehouse(spark, f"{data_dir}/sf0.001")
    load = warehouse.tables.load()
    keys = {}
    for table, bk in loads.BK_COLUMNS.items():
        keys[table] = {r[0]: r[1] for r in load.read(table).groupBy(bk).agg(F.max(loads.PK_COLUMNS[table])).collect()}
    names = {table: {r[0]: r[1] for r in load.read(table).select(loads.PK_COLUMNS[table], bk).collect()} for table, bk in loads.BK_COLUMNS.items()}
    dates = {r["date_date"]: r["date_pk"] for r in load.read("datedim").where("date_date is not null").collect()}
    movies = {}
    for r in source["movie"].collect():
        if r["movie_id"] not in movies or (r["indate"] or dt.datetime.min) > (movies[r["movie_id"]]["indate"] or dt.datetime.min):
            movies[r["movie_id"]] = r
    companies = defaultdict(set)
    for r in source["movie_company"].collect():
        companies[r["movie_id"]].add(r["company_id"])
    wanted, pairs = Counter(), defaultdict(set)
    for credit in {tuple(r) for r in source["movie_cast"].drop("indate").collect()}:
        movie = movies.get(credit[0])
        for company in companies[credit[0]] if movie else ():
            row = (keys["moviedim"].get(credit[0]), keys["persondim"].get(credit[1]), keys["productiondim"].get(company), dates.get(movie["release_date"]))
            if None not in row:
                wanted[*row, *(movie[m] for m in MEASURES)] += 1
                pairs[credit[0]].add((credit[1], company))
    before, outdated = defaultdict(set), defaultdict(set)
    for r in load.read("moviesfact").collect():
        movie = names["moviedim"][r["movie_sk"]]
        pair = names["persondim"][r["person_sk"]], names["productiondim"][r["production_sk"]]
        before[movie].add(pair)
        if any(r[m] != movies[movie][m] for m in MEASURES):
            outdated[movie].add(pair)
    changes = {(m, len(pairs[m] - before[m]), len(pairs[m] & outdated[m]), len(before[m] - pairs[m])) for m in {*pairs, *before}}
    found = reconcile_facts(warehouse)
    assert {tuple(r) for r in found.collect()} == {c for c in changes if any(c[1:])}
    assert Counter(tuple(r) for r in warehouse.read("moviesfact").collect()) == wanted
    for table in loads.PK_COLUMNS:
        assert warehouse.read(table).count() == load.read(table).count()

    # Nothing new: no change. Then a credit of one film lands late, and only that film changes.
    assert reconcile_facts(warehouse).count() == 0
    film = next(m for m in sorted(pairs) if pairs[m] and m != 42)
    person = next(p for p in sorted(keys["persondim"]) if p not in {p for p, _ in pairs[film]})
    late = spark.createDataFrame([(film, person, "made up", 1, 1, dt.datetime(2031, 1, 1))], source["movie_cast"].schema)
    src = source.with_tables(movie_cast=source["movie_cast"].unionByName(late))
    again = reconcile_facts(loads.Warehouse(spark, warehouse.root, src))
    assert [tuple(r) for r in again.collect()] == [(film, len({c for _, c in pairs[film]}), 0, 0)]
    assert warehouse.read("moviesfact").count() == wanted.total() + len({c for _, c in pairs[film]})


def test_first_load_again_after_a_night(spark, data_dir, grown):
    source = load_sources(spark, f"{data_dir}/sf0.001")
    marks = lambda: sorted(tuple(r) for r in grown.marks().collect())
    rows = lambda: {t: Counter(tuple(r) for r in grown.read(t).collect()) for t in WAREHOUSE_TABLES}
    marks_before, rows_before = marks(), rows()
    early = {t: source[t].where(F.col("indate").isNull() | (F.col("indate") <= F.lit(str(loads.FIRST_CUTOFF)).cast("timestamp_ntz"))) for t in LANDED_TABLES}
    loads.load_whole_tables(source.with_tables(**early), grown.root)
    assert marks() == marks_before and rows() == rows_before
    _, appended = loads.run_daily(spark, f"{data_dir}/sf0.001", grown.root)
    assert {n for _, n in appended} == {0}
    with pytest.raises(ValueError, match="belong to other batches"):
        loads.load_whole_tables(source, grown.root)
    assert rows() == rows_before


def test_run_without_changes_opens_no_landed_file(spark, data_dir):
    source = load_sources(spark, f"{data_dir}/sf0.001")
    folder = new_work_dir(spark, "landed")
    for table in LANDED_TABLES:
        source[table].repartition(2).write.parquet(f"{folder}/{table}.parquet")
    landed = load_sources(spark, folder)
    index = LandedFiles(spark, f"{folder}/index", landed)
    index.update()
    totals = index.totals()
    assert {t: rows for t, (rows, _) in totals.items()} == {t: source[t].count() for t in LANDED_TABLES}
    latest = max(t for _, t in totals.values())
    assert index.changed("person", None, latest).count() == source["person"].where("indate is not null").count()
    # Spoil every file, but leave name, size and time: opening one would fail now.
    for path in {f.removeprefix("file:") for t in LANDED_TABLES for f in landed[t].inputFiles()}:
        path = "/" + path.lstrip("/")
        state = os.stat(path)
        with open(path, "wb") as file:
            file.write(b"\0" * state.st_size)
        os.utime(path, ns=(state.st_atime_ns, state.st_mtime_ns))
    index = LandedFiles(spark, f"{folder}/index", load_sources(spark, folder))
    index.update()
    assert index.totals() == totals
    assert all(index.changed(t, latest, latest).count() == 0 for t in LANDED_TABLES)
    source["person"].limit(3).withColumn("indate", F.lit("2032-01-01").cast("timestamp_ntz")) \
        .write.mode("append").parquet(f"{folder}/person.parquet")
    index.update()
    assert index.totals()["person"] == (totals["person"][0] + 3, dt.datetime(2032, 1, 1))
    assert index.changed("person", latest, dt.datetime(2033, 1, 1)).count() == 3
