"""Properties of the general operators on small made-up inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cinestar.functions.coerce import is_iso_date_text, parse_long_text, to_int_truncating
from cinestar.operators.incremental import delta
from cinestar.operators.keys import assign_dense_keys
from cinestar.operators.constraints import suspect_blocks
from cinestar.operators.lookups import distinct_rows, join_in_slices, join_null_safe, pick_one
from cinestar.operators.merge import KeyedSnapshot
from cinestar.operators.versions import latest_per_key, version_history
from cinestar.plans.warehouse import movie_country_pick, movie_language_pick
from cinestar.session import new_work_dir
from cinestar.sources.calendar import calendar_rejects
from cinestar.sources.feeds import conform_lookups, feed_rejects
from cinestar.sources.seed import parse_tuples
from pyspark.sql import types as T


def test_text_ids_parse_strictly(spark):
    df = spark.createDataFrame([(" 305",), ("n/a",), ("",), (None,), ("+7",), ("12.7",), ("99999999999999999999",)], "t string")
    got = [r[0] for r in df.select(parse_long_text("t")).collect()]
    assert got == [305, None, None, None, 7, None, None]


def test_numbers_truncate_toward_zero(spark):
    df = spark.createDataFrame([(12.7,), (-12.7,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(to_int_truncating("x")).collect()] == [12, -12, None]


def test_iso_dates_only(spark):
    df = spark.createDataFrame([("2000-02-29",), ("2001-02-29",), ("12/03/1943",), ("TBD",), ("2000-1-5",)], "d string")
    assert [r[0] for r in df.select(is_iso_date_text("d")).collect()] == [True, False, False, False, False]


def test_dense_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("a"), F.col("id").alias("b"))
    for parts in (1, 3, 16):
        keyed = assign_dense_keys(df.repartition(parts), "k", [F.col("a"), F.col("b")], start=10, num_partitions=parts)
        got = sorted((r["a"], r["b"], r["k"]) for r in keyed.collect())
        expected = [(a, b, 11 + i) for i, (a, b) in enumerate(sorted((b % 37, b) for b in range(500)))]
        assert sorted(got, key=lambda r: r[2]) == expected


def test_pick_one_keeps_the_probe_row_count(spark):
    lookup = spark.createDataFrame([(1, 5), (1, 7), (1, 7), (2, None), (None, 3)], "k long, v long")
    picked = pick_one(lookup, "k", [F.col("v").desc_nulls_last()])
    assert sorted(tuple(r) for r in picked.collect()) == [(1, 7), (2, None)]
    probe = spark.createDataFrame([(1,), (1,), (2,), (3,)], "k long")
    assert probe.join(picked, "k", "left").count() == 4


def test_key_with_many_rows_is_joined_in_slices(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 900, 1).otherwise(F.col("id") % 50).alias("k"), "id")
    rows = rows.unionByName(spark.createDataFrame([(None, 7), (1, 5)], "k long, id long"))
    lookup = spark.createDataFrame([(1, "a"), (1, "b"), (7, "c"), (99, "d"), (None, "e")], "k long, v string")
    joined = join_in_slices(rows, lookup, "k", rows, most=100)
    plain = rows.join(lookup, "k")
    assert joined.columns == plain.columns
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, plain.collect()))
    assert "_slice" in joined._jdf.queryExecution().optimizedPlan().toString()


def test_blocks_with_faulty_keys_are_found(spark):
    keys = [("d", v) for v in range(1000)] + [("d", 130), ("e", 5), ("f", None)]
    refs = [("d", 1), ("d", 999), ("d", 1024), ("d", None), ("e", 6), ("e", 5), ("g", -3)]
    found = suspect_blocks(*(spark.createDataFrame(rows, "parent string, value long") for rows in (refs, keys)))
    assert sorted(map(tuple, found.collect())) == [("d", 2), ("d", 16), ("e", 0), ("f", -1), ("g", -1)]


def test_null_safe_join_matches_null_keys(spark):
    a = spark.createDataFrame([(1, None), (2, 5)], "id long, g long")
    b = spark.createDataFrame([(None, "misc"), (5, "five")], "gid long, name string")
    got = sorted((r["id"], r["name"]) for r in join_null_safe(a, b, "g", "gid").collect())
    assert got == [(1, "misc"), (2, "five")]


def test_latest_version_treats_null_time_as_oldest(spark):
    rows = [(1, "old", dt.datetime(2024, 1, 1)), (1, "none", None), (1, "new", dt.datetime(2024, 2, 1)),
            (2, "only", None)]
    df = spark.createDataFrame(rows, "id long, v string, indate timestamp_ntz")
    assert sorted((r["id"], r["v"]) for r in latest_per_key(df, "id").collect()) == [(1, "new"), (2, "only")]
    hist = version_history(df, "id").orderBy("valid_from").collect()
    assert [(r["v"], r["is_current"]) for r in hist] == [("old", False), ("new", True)]


def test_task_that_reads_a_file_does_not_hold_its_rows(spark):
    path = new_work_dir(spark, "one_block")
    spark.range(9).selectExpr("id % 4 AS id", "id % 2 AS v", "cast(null AS timestamp_ntz) AS indate").coalesce(1).write.parquet(path)
    rows = spark.read.parquet(path)
    for frame, count in ((latest_per_key(rows, "id"), 4), (distinct_rows(rows), 4)):
        assert frame.count() == count
        reading = frame._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]
        assert "FileScan" in reading
        assert not any(step in reading for step in ("Sort", "WindowGroupLimit", "HashAggregate"))


def test_task_that_reads_a_file_does_not_count_its_keys(spark, monkeypatch):
    path, stored = new_work_dir(spark, "one_block"), []
    spark.range(40).selectExpr("id % 4 AS k", "id").where("k > 0 or id < 4").coalesce(1).write.parquet(path)
    monkeypatch.setattr("cinestar.operators.lookups.stored_once", lambda frame, name: stored.append(frame) or frame)
    rows = spark.read.parquet(path)
    joined = join_in_slices(rows, spark.range(4).withColumnRenamed("id", "k"), "k", rows, most=5)
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, rows.collect()))
    (counted,) = stored
    assert sorted(map(tuple, counted.collect())) == [(1, 2), (2, 2), (3, 2)]
    reading = counted._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]
    assert "FileScan" in reading and "HashAggregate" not in reading


def test_task_that_reads_links_of_films_does_not_sort_them(spark):
    path = new_work_dir(spark, "one_block")
    links = "id % 4 AS movie_id", "id AS language_id", "id % 3 AS language_role_id", "id AS country_id"
    spark.range(9).selectExpr(*links).coalesce(1).write.parquet(path)
    rows = spark.read.parquet(path)
    lookups = spark.createDataFrame([], "feed string, id long, code string, name string")
    for pick, column, expected in (
        (movie_language_pick, "language_id", {0: 0, 1: 1, 2: 6, 3: 3}),
        (movie_country_pick, "country_id", {0: 8, 1: 5, 2: 6, 3: 7}),
    ):
        frame = pick(rows, lookups)
        assert {r["movie_id"]: r[column] for r in frame.collect()} == expected
        reading = frame._jdf.queryExecution().executedPlan().toString().split("FileScan")[0].rsplit("Exchange", 1)[1]
        assert not any(step in reading for step in ("Sort", "WindowGroupLimit"))


def test_deltas_split_without_overlap(spark):
    times = [dt.datetime(2024, 1, d) for d in range(1, 11)] + [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id long, indate timestamp_ntz")
    mid, hi = dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 9)
    first = {r["id"] for r in delta(df, None, mid).collect()}
    second = {r["id"] for r in delta(df, mid, hi).collect()}
    whole = {r["id"] for r in delta(df, None, hi).collect()}
    assert not first & second and first | second == whole and 10 not in whole


def test_snapshot_merge_is_order_free_and_idempotent(spark):
    ddl = "id long, v string, indate timestamp_ntz"
    rows = [(i % 5, f"v{i}", dt.datetime(2024, 1, 1 + i % 7)) for i in range(30)]
    df = spark.createDataFrame(rows, ddl)
    a, b = df.where("id < 3 or v < 'v2'"), df.where("not (id < 3 or v < 'v2')")
    results = []
    for batches in ((a, b), (b, a, b)):
        snap = KeyedSnapshot(spark, new_work_dir(spark, "snapshot_test"), ["id"], ddl, buckets=4)
        for batch in batches:
            snap.merge(batch)
        results.append(sorted(tuple(r) for r in snap.read().collect()))
    assert results[0] == results[1] == sorted(tuple(r) for r in latest_per_key(df, "id").collect())


def test_feed_records_and_rejects(spark):
    # Made-up reference lines with the usual defects.
    at = dt.datetime(2024, 1, 1)
    lines = [
        ("country", "c1.json", at, 1, '{"country_id":" 7","country_iso_code":"XX","country_name":"Sa\\u00efnt"}'),
        ("country", "c1.json", at, 2, '{"country_id":"n/a","country_name":"Nowhere"}'),
        ("department", "d1.json", at, 1, '{"department_id":"3","department_name":"Sound"'),
        ("genre", "g1.xml", at, 1, "<root>"),
        ("genre", "g1.xml", at, 2, "  <row><genre_id>0</genre_id><genre_name>A &amp; B</genre_name></row>"),
        ("language", "l1.csv", at, 1, "language_id,language_code,language_name"),
        ("language", "l1.csv", at, 2, '5,"","Old, Middle"'),
        ("language", "l1.csv", at, 3, "6,zz,Thou00e9 "),
    ]
    df = spark.createDataFrame(lines, "feed string, file_name string, landed_at timestamp_ntz, line_no int, line string")
    got = sorted(tuple(r) for r in conform_lookups(df).collect())
    assert got == [("country", 7, "XX", "Saïnt"), ("genre", 0, None, "A & B"),
                   ("language", 5, None, "Old, Middle"), ("language", 6, "zz", "Thou00e9 ")]
    assert sorted((r["file_name"], r["reason"]) for r in feed_rejects(df).collect()) == [
        ("c1.json", "bad_id"), ("d1.json", "unparsable")]


def test_calendar_rejects_name_the_first_bad_cell(spark):
    rows = [("s", 1, "2000-01-01", "20000101", "2000", "1", "1", "January"),
            ("s", 2, "TBD", "20000102", "x", "1", "1", "January"),
            ("s", 3, "2000-01-03", "2000O103", "2000", "1", None, None),
            ("s", 4, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "sheet string, row_no int, date_cell string, key_cell string, year_cell string, "
                                     "quarter_cell string, month_cell string, month_name_cell string")
    assert sorted((r["row_no"], r["reason"]) for r in calendar_rejects(df).collect()) == [(2, "date_cell"), (3, "key_cell")]


def test_seed_tuples_keep_quoted_text(spark):
    lines = spark.createDataFrame([("INSERT INTO t (a, b, c) VALUES",), ("(1,'Narrator (voice), ''X''',NULL),",),
                                   ("(2,'',3);",)], "value string")
    schema = T.StructType.fromDDL("a long, b string, c long")
    assert sorted(tuple(r) for r in parse_tuples(lines, schema).collect()) == [
        (1, "Narrator (voice), 'X'", None), (2, "", 3)]
