"""Repeated lines, vector codes and whitening against plain versions, on rows made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cinestar.llm.repeated_lines import LINES_SQL, document_lines, drop_repeated_lines
from cinestar.llm.vector_codes import assign, embedding_codes, encode_vectors
from cinestar.llm.whitening import fit_whitening, grid_points, leading_eigenpairs, whiten, whitened_embeddings

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SHARED = "A notice that several documents share"
#: Nulls, empty texts, repeated rows, shared ids and a long text.
TEXTS = [
    (1, f"{_SHARED}\nOwn line of the first document\n"),
    (2, f"\t {_SHARED.upper()} \r\nshort"),
    (3, f"{_SHARED}\n{_SHARED}\n\n"),
    (3, f"{_SHARED}\n{_SHARED}\n\n"),
    (3, "Another text under the same id\n" + _SHARED),
    (4, None),
    (5, ""),
    (None, f"x\n{_SHARED}"),
    (6, "\n".join(f"line {k} of a long made-up text" for k in range(20_000))),
    (7, f"ÀÉ {_SHARED}\nà line found in two documents only"),
    (8, f"àé {_SHARED}\nà line found in two documents only"),
    (9, f"ÀÉ {_SHARED.lower()}"),
    (10, f"ÀÉ {_SHARED}\n" * 3),
]


def _key(line: str) -> str:
    return line.strip(_WHITE_SPACE).translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def test_repeated_lines_match_a_plain_scan(spark):
    docs = spark.createDataFrame([(i, t, "x", 1, None) for i, t in TEXTS], "doc_id long, text string, line string, key int, id string")
    holders = defaultdict(set)
    for i, text in TEXTS:
        for line in (text or "").split("\n"):
            holders[_key(line)].add(-1 if i is None else i)
    expected = []
    for i, text in TEXTS:
        lines = (text or "").split("\n")
        stays = [line for line in lines
                 if len(_key(line)) < 20 or len(holders[_key(line)]) < 3 or max(holders[_key(line)]) == (-1 if i is None else i)]
        expected.append((i or 0, text or "", len(lines), len(lines) - len(stays), "\n".join(stays)))
    found = drop_repeated_lines(docs.repartition(3)).collect()
    assert sorted((r["row"]["doc_id"] or 0, r["row"]["text"] or "", r["n_lines"], r["n_dropped"], r["kept"]) for r in found) == sorted(expected)
    assert found[0]["row"].asDict().keys() == set(docs.columns)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_document_lines_match_sql(spark, data_dir, sample):
    tables = duckdb.connect()
    tables.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/{sample}/documents.parquet')")
    expected = sorted(tuple(r) for r in tables.execute(LINES_SQL).fetchall())
    assert sorted(tuple(r) for r in document_lines(spark, f"{data_dir}/{sample}").collect()) == expected


# Vectors that take no part: null, empty, too short, and with entries that aren't finite.
ODD = [(901, None), (902, []), (903, [1.0]), (904, [None] * 8), (905, [float("nan")] * 8), (906, [float("inf")] * 8)]


def _points(spark, count: int, seed: int = 5):
    points = np.random.default_rng(seed).normal(size=(count, 8)).round(2)
    points[10:40] = points[3]
    rows = [(k, p.tolist(), k % 3 or None) for k, p in enumerate(points)]
    odd = [(k, v, 1) for k, v in ODD]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(3)
    return points, frame


def _measured(x: np.ndarray, books: np.ndarray):
    squares = np.stack([((x[:, p, None] - books[p]) ** 2).sum(-1) for p in range(x.shape[1])], 1)
    return squares.argmin(2), squares.min(2)


@pytest.mark.parametrize("count", [5, 700])
def test_vector_codes_match_full_searches(spark, count):
    points, frame = _points(spark, max(count, 41))
    frame, points = (frame.where(f"vec_id < {count} or vec_id > 900"), points[:count])
    x = np.floor(points * 256).astype(np.int64).reshape(count, 4, 2)
    books = x[:16].transpose(1, 0, 2).copy()
    for _ in range(5):
        codes, _ = _measured(x, books)
        for part in range(4):
            for entry in set(codes[:, part].tolist()):
                books[part, entry] = x[codes[:, part] == entry, part].sum(0) // (codes[:, part] == entry).sum()
    codes, errors = _measured(x, books)
    coded, found = encode_vectors(frame, parts=4, entries=16, rounds=5, keep=["label"])
    assert coded.columns == ["vec_id", "label", "code", "errors"]
    rows = coded.orderBy("vec_id").collect()
    assert [list(r["code"]) for r in rows] == codes.tolist()
    assert [r["errors"] for r in rows] == errors.tolist()
    assert (found == books).all()


def test_bounds_spare_most_searches_without_changing_codes():
    rng = np.random.default_rng(3)
    x = rng.integers(-500, 500, (3000, 1, 2)).astype(float)
    history = [x[:20].transpose(1, 0, 2)]
    codes, stamps, bounds = np.zeros((3000, 1), np.uint8), np.zeros((3000, 1), np.uint8), np.zeros((3000, 1))
    for _ in range(8):
        assign(x, np.array(history), codes, stamps, bounds)
        assert (codes == _measured(x, history[-1])[0]).all()
        history.append(history[-1] + rng.integers(-4, 5, history[-1].shape))
    assert (stamps < 7).mean() > 0.5


def test_codes_of_no_vectors(spark):
    none = spark.createDataFrame(ODD[:2], "vec_id long, embedding array<double>")
    assert encode_vectors(none)[0].count() == 0
    assert fit_whitening(grid_points(none)) is None


def test_whitened_vectors_match_a_full_eigendecomposition(spark):
    points, frame = _points(spark, 300)
    x = np.floor(points * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    count, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / count
    values, vectors = np.linalg.eigh(centred.T @ centred / count)
    values, vectors = values[::-1][:3], vectors[:, ::-1][:, :3]
    grid = grid_points(frame)
    model = fit_whitening(grid, components=3)
    assert model.count == count and model.identity_error < 1e-9
    assert np.allclose(model.eigenvalues, values, rtol=1e-12)
    rows = whiten(grid, model).orderBy("vec_id").collect()
    assert [int(r["deviation"]) for r in rows] == ((count * x - sums) ** 2).sum(1).tolist()
    expected, found = (x - sums / count) @ vectors / np.sqrt(values), np.array([r["whitened"] for r in rows])
    assert np.allclose(np.abs(expected), np.abs(found), atol=1e-8)


def test_a_flat_spectrum_is_certified_too():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(60, 60)))[0]
    for spectrum in (np.linspace(1, 0.99, 60), np.append(np.ones(5), np.zeros(55)), 0.5 ** np.arange(60)):
        whole = (turn * spectrum) @ turn.T
        values, vectors = leading_eigenpairs(lambda block: whole @ block, 60, 4)
        assert np.allclose(values, spectrum[:4], atol=1e-12)
        assert np.abs(whole @ vectors - vectors * values).max() < 1e-12


def test_vectors_without_variance_have_no_components(spark):
    equal = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(5)], "vec_id long, embedding array<double>")
    assert fit_whitening(grid_points(equal)) is None


def test_whole_table_of_embeddings(spark, data_dir):
    source = f"{data_dir}/odd"
    usable = spark.read.parquet(f"{source}/embeddings.parquet").where("embedding is not null").count()
    white = whitened_embeddings(spark, source)
    assert white.count() == 16 * usable
    assert white.agg(F.max("identity_error")).first()[0] < 1e-4
    codes = embedding_codes(spark, source)
    assert codes.count() == usable and codes.select("codebooks_sha256").distinct().count() == 1
