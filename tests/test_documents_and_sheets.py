"""Staged documents by path, whole movie documents, and workbooks saved as sheet files."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import types as T

from cinestar.plans.documents import movie_documents
from cinestar.plans.loads import FIRST_LOAD, loaded_warehouse
from cinestar.plans.views import create_star_views
from cinestar.session import new_work_dir
from cinestar.sources.calendar import read_sheet_files
from cinestar.sources.documents import extract_paths
from cinestar.sources.feeds import conform_lookups
from cinestar.sources.landed import load_sources


def test_paths_into_documents(spark):
    text = '{"id": "7", "a": {"b": {"c": 1.5}, "dotted.name": 1}, "list": [{"x": "é\\n"}, 2, "t", null, [1, 2]], "gone": null}'
    docs = spark.createDataFrame([(text,), (None,), ("not a document",), ("{}",)], "doc string")
    rows = extract_paths(docs, "doc", {
        "id": ("id", T.LongType()),
        "c": ("a.b.c", T.DoubleType()),
        "b": ("a.b", None),
        "missing": ("a.x.c", T.DoubleType()),
        "into_list": ("list.x", None),
        "into_value": ("id.x", None),
        "gone": ("gone", None),
        "whole": ("*", None),
        "entries": ("list", T.ArrayType(T.StringType())),
        "numbers": ("list", T.ArrayType(T.IntegerType())),
    }).collect()
    first = rows[0]
    assert (first["id"], first["c"], first["b"]) == (7, 1.5, '{"c":1.5}')
    assert first["missing"] is first["into_list"] is first["into_value"] is first["gone"] is None
    assert first["whole"] == json.dumps(json.loads(text), separators=(",", ":"), ensure_ascii=False)
    assert first["entries"] == ['{"x":"é\\n"}', "2", "t", None, "[1,2]"]
    assert first["numbers"] == [None, 2, None, None, None]
    assert all(value is None for row in rows[1:3] for value in row)
    assert rows[3]["whole"] == "{}" and rows[3]["entries"] is None


def test_movie_documents_hold_all_links(spark, data_dir):
    source = load_sources(spark, f"{data_dir}/odd")
    names = {(r["feed"], r["id"]): r["name"] for r in conform_lookups(source["ref_feed"]).collect()}
    oldest = lambda r: (r["indate"] is not None, r["indate"])
    current = lambda table, key: {r[key]: r for r in sorted(source[table].collect(), key=oldest)}
    companies = {k: r["company_name"] for k, r in current("production_company", "company_id").items()}
    lists = {}
    for name, table, key, feed in (("genres", "movie_genres", "genre_id", "genre"), ("companies", "movie_company", "company_id", None),
                                   ("languages", "movie_languages", "language_id", "language"),
                                   ("countries", "production_country", "country_id", "country")):
        lists[name] = defaultdict(set)
        for r in source[table].collect():
            if r[key] is not None:
                lists[name][r["movie_id"]].add((r[key], companies.get(r[key]) if feed is None else names.get((feed, r[key]))))
    found = {r["movie_id"]: r for r in movie_documents(spark, f"{data_dir}/odd").collect()}
    movies = current("movie", "movie_id")
    assert found.keys() == movies.keys()
    compact = lambda value: json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    for key, row in found.items():
        document = json.loads(row["document"])
        assert compact(document) == row["document"]
        for name, links in lists.items():
            entries = [{"id": i} | ({} if n is None else {"name": n}) for i, n in sorted(links[key], key=lambda link: link[0])]
            assert document.get(name, []) == entries
        assert row["companies"] == ([compact(c) for c in document["companies"]] if "companies" in document else None)


def test_sheet_files_are_bound_by_position(spark):
    folder = new_work_dir(spark, "sheets")
    # Made-up sheets: one header, short and blank rows, quoted cells, and blanks that count.
    sheets = ["other,names\n1,a\n\n2\n", '" x ","b, ""c"""\n,\n,d\n', "1,a\n"]
    for number, text in enumerate(sheets):
        spark.createDataFrame([(text.removesuffix("\n"),)], "value string").coalesce(1).write.text(f"{folder}/s{number}")
    for number in range(len(sheets)):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        (part,) = fs.globStatus(path(f"{folder}/s{number}/part-*"))
        fs.mkdirs(path(f"{folder}/book"))
        fs.rename(part.getPath(), path(f"{folder}/book/s{number}.csv"))
    rows = [tuple(r) for r in read_sheet_files(spark, f"{folder}/book", ("one", "two")).collect()]
    assert sorted(rows, key=str) == sorted([("1", "a"), ("2", None), (" x ", 'b, "c"'), (None, "d"), ("1", "a")], key=str)
    assert read_sheet_files(spark, f"{folder}/nothing").count() == 0


def test_views_answer_plain_sql_over_committed_loads(spark, data_dir):
    warehouse = loaded_warehouse(spark, f"{data_dir}/sf0.001")
    create_star_views(warehouse)
    question = """
        SELECT count(*) AS facts, count(DISTINCT movie_title) AS titles, max(date_year) AS year, count(person_name) AS people
        FROM moviesfact JOIN moviedim ON movie_sk = movie_pk JOIN persondim ON person_sk = person_pk
        JOIN productiondim ON production_sk = production_pk JOIN datedim ON date_sk = date_pk
    """
    before = spark.sql(question).first()
    assert before["facts"] == warehouse.read("moviesfact").count() > 0
    load = warehouse.tables.load()
    load.write("moviesfact", warehouse.read("moviesfact"), "unfinished")
    load.write("moviedim", warehouse.read("moviedim").limit(0), FIRST_LOAD)
    create_star_views(warehouse)
    assert spark.sql(question).first() == before
