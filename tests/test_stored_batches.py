"""Stored tables across loads: reruns, a first full load followed by a nightly run, and seed text."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinestar.plans.loads import Warehouse, run_full_load
from cinestar.session import new_work_dir
from cinestar.sinks.tables import append_batch, read_table
from cinestar.sources.landed import load_sources
from cinestar.sources.seed import parse_tuples


def test_rerun_without_rows_leaves_an_empty_batch(spark):
    path = f"{new_work_dir(spark, 'test')}/t"
    rows = spark.range(5)
    append_batch(rows, path, "b1")
    append_batch(rows, path, "b2")
    append_batch(rows.limit(0), path, "b1")
    assert read_table(spark, path, "id long", ["b1"]).count() == 0
    assert read_table(spark, path, "id long", ["b2"]).count() == 5


def test_nightly_run_continues_a_full_load(spark, data_dir):
    root = new_work_dir(spark, "test")
    source = f"{data_dir}/sf0.001"
    run_full_load(spark, source, root)
    warehouse = Warehouse(spark, root, load_sources(spark, source))
    assert warehouse.committed_batches() == ["full"]
    staged = warehouse.stage()
    warehouse.refresh(staged)
    warehouse.commit(staged)
    assert len(warehouse.committed_batches()) == 2
    for table, key in (("datedim", "date_pk"), ("moviedim", "movie_pk")):
        assert warehouse.read(table).groupBy(key).count().where(F.col("count") > 1).count() == 0


def test_quoted_null_is_text(spark):
    lines = spark.createDataFrame([("(1,'NULL'),",), ("(2,NULL),",), ("(3,''),",), ("(4,'it''s, NULL, so'),",), ("(NULL,'x');",)], "value string")
    schema = T.StructType.fromDDL("id int, name string")
    rows = {(r["id"], r["name"]) for r in parse_tuples(lines, schema).collect()}
    assert rows == {(1, "NULL"), (2, None), (3, ""), (4, "it's, NULL, so"), (None, "x")}
