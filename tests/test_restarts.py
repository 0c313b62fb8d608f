"""Stored tables after failures, restarts and repeated runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinestar.operators.merge import KeyedSnapshot
from cinestar.plans import loads
from cinestar.plans.marks import advance_watermarks
from cinestar.plans.snapshots import LINK_SET_DDL, combine_link_sets, summarize_links
from cinestar.session import new_work_dir
from cinestar.sources.landed import load_sources

ROW = "id long, v string, indate timestamp_ntz"


def versions(spark, day: int, ids: range):
    return spark.createDataFrame([(i, f"day {day}", dt.datetime(2024, 1, day)) for i in ids], ROW)


def test_snapshot_survives_a_merge_that_fails_before_its_commit(spark, monkeypatch):
    path = new_work_dir(spark, "test")
    snapshot = KeyedSnapshot(spark, path, ["id"], ROW, buckets=4)
    snapshot.merge(versions(spark, 1, range(20)))

    def fail(rows, after):
        raise OSError("stopped before the commit")

    monkeypatch.setattr(snapshot.manifest, "commit", fail)
    with pytest.raises(OSError):
        snapshot.merge(versions(spark, 2, range(10, 30)))
    restarted = KeyedSnapshot(spark, path, ["id"], ROW)
    assert {r["v"] for r in restarted.read().collect()} == {"day 1"}
    assert restarted.read().count() == 20
    restarted.merge(versions(spark, 2, range(10, 30)))
    assert {r["v"]: r["count"] for r in restarted.read().groupBy("v").count().collect()} == {"day 1": 10, "day 2": 20}


def test_snapshot_stays_whole_over_many_merges(spark):
    snapshot = KeyedSnapshot(spark, new_work_dir(spark, "test"), ["id"], ROW, buckets=4)
    for day in range(1, 6):
        snapshot.merge(versions(spark, day, range(day, day + 3)))
    assert sorted((r["id"], r["v"]) for r in snapshot.read().collect()) == [
        (1, "day 1"), (2, "day 2"), (3, "day 3"), (4, "day 4"), (5, "day 5"), (6, "day 5"), (7, "day 5")]


def test_batch_merged_again_counts_once(spark):
    links = KeyedSnapshot(spark, new_work_dir(spark, "test"), ["movie_id", "company_id"], LINK_SET_DDL,
                          combine=combine_link_sets)
    rows = spark.createDataFrame([(1, 2, None), (1, 2, None)], "movie_id long, company_id long, indate timestamp_ntz")
    links.merge(summarize_links(rows), "a")
    links.merge(summarize_links(rows), "a")
    links.merge(summarize_links(rows), "b")
    assert [r["deliveries"] for r in links.read().collect()] == [4]


def test_restarted_nightly_run_repeats_its_batch(spark, data_dir):
    root = new_work_dir(spark, "test")
    source = load_sources(spark, f"{data_dir}/sf0.001")
    first = loads.Warehouse(spark, root, source).stage()
    later = source["movie"].limit(1).withColumn("indate", F.lit("2030-01-01").cast("timestamp_ntz"))
    grown = source.with_tables(movie=source["movie"].unionByName(later))
    again = loads.Warehouse(spark, root, grown).stage()
    assert (again.batch_id, again.audit) == (first.batch_id, first.audit)
    warehouse = loads.Warehouse(spark, root, grown)
    warehouse.commit(again)
    assert {name: rows for name, rows, _ in warehouse.stage().audit if rows} == {"movie": 1}
    archived = warehouse.tables.read("feed_lines", [first.batch_id])
    assert archived.count() == source["ref_feed"].count()


def test_first_load_then_nightly(spark, data_dir):
    rows = loads.first_load_then_nightly(spark, f"{data_dir}/sf0.001").collect()
    assert [r["target"] for r in rows] == ["datedim", "moviedim", "persondim", "productiondim", "moviesfact"]
    assert rows[0]["nightly_rows"] == 0 and rows[1]["nightly_rows"] > 0
    assert all(r["distinct_keys"] == r["first_rows"] + r["nightly_rows"] for r in rows[:4])
    assert rows[4]["distinct_keys"] is None and rows[4]["first_rows"] > 0


def test_declared_tables_are_created_once(spark, data_dir):
    rows = {r["target"]: r for r in loads.create_warehouse_tables(spark, f"{data_dir}/sf0.001").collect()}
    assert rows["datedim"]["rows"] > 30000
    assert {r["rows"] for t, r in rows.items() if t != "datedim"} == {0}
    assert rows["persondim"]["table_columns"] == (
        "person_pk bigint, person_bk bigint, person_name string, person_gender string, "
        "person_department string, person_job string")


def test_each_appended_batch_is_whole(spark, data_dir):
    rows = sorted(tuple(r) for r in loads.append_batch_idempotent(spark, f"{data_dir}/sf0.001").collect())
    assert [r[0] for r in rows] == ["b1", "b2"]
    assert len({n for r in rows for n in r[1:]}) == 1


def test_marks_are_written(spark, data_dir):
    marks = advance_watermarks(spark, f"{data_dir}/sf0.001")
    assert marks.inputFiles() and all("/v=000001/" in f for f in marks.inputFiles())
