"""Short codes for vectors: each part of a vector is named by the nearest entry
of that part's codebook.

Codebooks are learned in rounds that assign every part to its nearest entry and
then move each entry to the mean of its parts. Most parts keep their entry, and
a bound shows it without measuring the others: a part remembers the distance to
the second nearest entry and the round in which it was measured. Codebooks of
all rounds are kept, so the bound only gives way by the net way an entry has
gone since that round, which is less than the sum of its steps. Only parts whose
bound has become too weak are measured against all entries again.

Vectors are whole numbers throughout, so distances, sums and ties are exact.
Vectors that are null or empty, hold null or non-finite entries, or have another
length than most take no part. Rows without an id come last when the first
codebooks are taken; repeated rows count each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.llm.store import stored
from cinestar.llm.vectors import matrix, summed, whole_vectors

#: Greatest size of a number, so that squared distances are exact as doubles.
_GREATEST = 1 << 22
_STATE = "points binary, codes binary, stamps binary, bounds binary, errors binary"
#: Vectors measured at a time.
_TOGETHER = 4096


def _nearest(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(nearest entry, its squared distance, distance of the second nearest)."""
    squares = (points**2).sum(1)[:, None] - 2 * (points @ book.T) + (book**2).sum(1)
    codes = squares.argmin(1)
    rows = np.arange(len(points))
    own = squares[rows, codes]
    squares[rows, codes] = np.inf
    return codes, own, np.sqrt(squares.min(1))


def _still_nearest(own: np.ndarray, codes: np.ndarray, stamps: np.ndarray, bounds: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Whether the entry at squared distance ``own`` is surely the nearest still.

    ``bounds`` are distances to the nearest other entry in the rounds ``stamps``;
    ``history`` holds one part's codebook of every round.
    """
    if history.shape[1] < 2:
        return np.ones(len(own), bool)
    gone = np.sqrt(((history[-1] - history) ** 2).sum(-1))
    order = np.argsort(gone, axis=1)
    furthest, second = order[:, -1], order[:, -2]
    others = np.where(codes == furthest[stamps], second[stamps], furthest[stamps])
    # The margin covers rounding; a tie is never sure.
    return np.sqrt(own) < (bounds - gone[stamps, others]) * (1 - 1e-12) - 1e-9


def assign(points: np.ndarray, history: np.ndarray, codes: np.ndarray, stamps: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Squared distance of each part to its nearest entry in the latest codebooks.

    ``points`` is (vectors, parts, width), ``history`` (rounds, parts, entries,
    width). ``codes``, ``stamps`` and ``bounds`` (vectors, parts) are brought up
    to date; equally near entries go to the lower index.
    """
    now = len(history) - 1
    errors = np.empty(codes.shape)
    for part in range(points.shape[1]):
        x, book = points[:, part], history[now, part]
        own = ((x - book[codes[:, part]]) ** 2).sum(1)
        if now:
            weak = ~_still_nearest(own, codes[:, part], stamps[:, part], bounds[:, part], history[:, part])
        else:
            weak = np.ones(len(x), bool)
        codes[weak, part], own[weak], bounds[weak, part] = _nearest(x[weak], book)
        stamps[weak, part] = now
        errors[:, part] = own
    return errors


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of an array."""
    data = np.ascontiguousarray(rows.reshape(len(rows), -1))
    bounds = np.arange(len(data) + 1, dtype=np.int32) * (data.shape[1] * data.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(bounds), pa.py_buffer(data)])


def _array(column: pa.Array, dtype: type, shape: tuple[int, ...]) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), *shape)


def _assigned(state: DataFrame, history: np.ndarray) -> DataFrame:
    """``state`` (row, points and what is known of their parts) after one more assignment."""
    _, parts, _, width = history.shape

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _TOGETHER):
                batch = whole.slice(at, _TOGETHER)
                points = _array(batch.column("points"), np.int32, (parts, width))
                if len(history) > 1:
                    codes, stamps, bounds = (
                        _array(batch.column(name), dtype, (parts,)).copy()
                        for name, dtype in (("codes", np.uint8), ("stamps", np.uint8), ("bounds", np.float64))
                    )
                else:
                    codes, stamps, bounds = (np.zeros((len(points), parts), t) for t in (np.uint8, np.uint8, np.float64))
                errors = assign(points.astype(float), history, codes, stamps, bounds).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("points"), *map(_binary, (codes, stamps, bounds, errors))],
                    ["row", "points", "codes", "stamps", "bounds", "errors"],
                )

    kept = state.schema["row"].dataType.simpleString()
    return stored(state.mapInArrow(step, f"row {kept}, {_STATE}"), "vector-codes")


def _moved(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after each entry went to the floor of its parts' mean; unused entries stay."""
    parts, entries, width = books.shape

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        points = _array(batch.column("points"), np.int32, (parts, width))
        codes = _array(batch.column("codes"), np.uint8, (parts,))
        total = np.zeros((parts, entries, width + 1), np.int64)
        for part in range(parts):
            np.add.at(total[part, :, :width], codes[:, part], points[:, part])
            total[part, :, width] = np.bincount(codes[:, part], minlength=entries)
        return total

    total = summed(state.select("points", "codes"), sums, np.zeros((parts, entries, width + 1), np.int64))
    counts = total[:, :, width:]
    return np.where(counts > 0, total[:, :, :width] // np.maximum(counts, 1), books)


def encode_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    steps: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    keep: Sequence[str] = (),
) -> tuple[DataFrame, np.ndarray]:
    """(id, ``keep`` columns, code, error per part) of each vector, and the codebooks.

    Vectors are counted in steps of 1/``steps``, rounded down, and cut into
    ``parts``. The first codebooks are the parts of the vectors with the smallest
    ids. ``code`` holds a byte for each part; codebooks are (parts, entries, width).
    A part holds 256 ``entries`` at most, and numbers may not exceed 2**22 steps.
    """
    whole = whole_vectors(vectors, vector_column)
    columns = list(dict.fromkeys([id_column, *keep]))
    rows = whole.select(F.struct(*columns).alias("row"), F.col(vector_column).cast("array<double>").alias("vector"))

    def floored(values: np.ndarray) -> np.ndarray:
        points = np.floor(values * steps)
        if np.abs(points).max(initial=0) > _GREATEST:
            raise ValueError(f"vector entries may not exceed {_GREATEST / steps} in size")
        return points.astype(np.int32)

    first = rows.orderBy(F.col("row")[id_column].asc_nulls_last(), "vector").limit(entries).collect()
    result = f"row {rows.schema['row'].dataType.simpleString()}, code binary, errors array<long>"
    if not first:
        return vectors.sparkSession.createDataFrame([], result).select("row.*", "code", "errors"), np.zeros((parts, 0, 0), np.int64)
    books = floored(np.array([r["vector"] for r in first]))
    if books.shape[1] % parts:
        raise ValueError(f"vectors of {books.shape[1]} entries can't be cut into {parts} equal parts")
    books = books.reshape(len(first), parts, -1).transpose(1, 0, 2).astype(np.int64)

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), _binary(floored(matrix(batch.column(1))))], ["row", "points"])

    state = rows.mapInArrow(points, f"row {rows.schema['row'].dataType.simpleString()}, points binary")
    history = [books]
    for _ in range(rounds):
        state = _assigned(state, np.array(history, float))
        history.append(_moved(state, history[-1]))
    state = _assigned(state, np.array(history, float))

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = pa.array(_array(batch.column("errors"), np.int64, (parts,)).ravel())
            bounds = pa.array(np.arange(batch.num_rows + 1) * parts, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("codes"), pa.ListArray.from_arrays(bounds, errors)], ["row", "code", "errors"]
            )

    return state.select("row", "codes", "errors").mapInArrow(results, result).select("row.*", "code", "errors"), history[-1]


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of the embeddings table: vec_id, code, error, label_error (the
    errors of all rows with the same label together) and codebooks_sha256."""
    vectors = spark.read.parquet(f"{source_dir.rstrip('/')}/embeddings.parquet")
    coded, books = encode_vectors(vectors, keep=["label"])
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    rows = stored(
        coded.select(
            "vec_id", "label", F.lower(F.hex("code")).alias("code"), F.aggregate("errors", F.lit(0).cast("long"), lambda a, e: a + e).alias("error")
        ),
        "embedding-codes",
    )
    # Stored, so that adaptive execution can split the rows of a frequent label.
    labels = stored(rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
