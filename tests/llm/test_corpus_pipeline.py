"""All stages of the corpus pipeline, on documents made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from cinestar.session import new_work_dir

_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, words: int = 80) -> str:
    choose = random.Random(seed).choice
    return " ".join(choose("river stone lantern market window garden winter letter travel quiet silver morning".split())
                    + choose("aeiou") + str(seed % 89) for _ in range(words))


@pytest.fixture(scope="module")
def source(spark):
    """Clean texts, toxic ones with a made-up slur, copies, near copies, a made-up secret, nulls and empty texts."""
    rows = [(k, _prose(k)) for k in range(300)]
    rows += [(k, _prose(k, 30) + " you grubnak filth zorvex" * 6) for k in range(300, 420)]
    rows += [(500, _prose(7) + "\n"), (501, _prose(8) + " tail"), (502, None), (503, ""), (504, None)]
    rows += [(505, _prose(505) + "\npassword = Zx81kQpLm29TtRw4"), (506, _prose(506, 6000))]
    folder = new_work_dir(spark, "corpus")
    table = [(i, t, "en", "made up", len(t or "")) for i, t in rows]
    spark.createDataFrame(table, _SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(k >= 300)) for k in range(420)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, dict(rows)


def test_every_stage_does_its_work_on_what_the_last_one_kept(spark, source):
    folder, texts = source
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        path = new_work_dir(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if name != "packing":
            assert [f.name for f in docs.schema] == ["doc_id", "text", "lang", "source", "n_chars"]
            kept[name] = {r["doc_id"]: r for r in docs.collect()}
            assert docs.count() == len(kept[name])
    clean = {k for k in texts if not 300 <= k < 420}
    assert kept["toxicity"].keys() == clean
    # Of equal texts the longest stays, then the smallest id; null and empty are equal.
    assert kept["exact_copies"].keys() == clean - {7, 503, 504}
    assert kept["near_copies"].keys() == clean - {7, 503, 504, 501}
    assert kept["secrets"].keys() == kept["near_copies"].keys()
    assert "Zx81kQpLm29TtRw4" not in kept["secrets"][505]["text"]
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in kept["secrets"].values())
    assert {k for k, r in kept["secrets"].items() if r["text"] != kept["near_copies"][k]["text"]} == {505}
    pieces = docs.collect()
    assert {r["doc_id"] for r in pieces} == kept["secrets"].keys()
    assert sum(r["length"] for r in pieces if r["doc_id"] == 506) > 6000


def test_run_returns_the_last_stage(spark, source):
    found = corpus_pipeline.run(spark, source[0])
    assert {"doc_id", "piece", "sequence_id", "offset"} <= set(found.columns) and found.count() > 280


def test_no_documents(spark, source):
    folder = new_work_dir(spark, "corpus")
    spark.createDataFrame([], _SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{source[0]}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
