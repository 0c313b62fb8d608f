"""Exact duplicates by two-pass Bloom filtering.

Texts are equal when they are identical without white space (space and tab to
carriage return). The first pass marks, for every text's hash, a few positions
of a Bloom filter and keeps the positions that were marked more than once. The
second pass tests every text against those: a text with a position marked only
once is certainly alone and passes straight through. Only the rest are grouped
by their SHA-256, so false positives cost a little shuffling and never change
a result.

Of equal texts the one with the most code points stays, then the smallest
document id (null last). A null text counts as empty. Rows repeated in full
are copies of each other: one of them stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.llm.store import read_documents, stored

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Filter positions for each text.
PROBES = 2
#: Bits of the filter for each text, and the most bits it may have (32 MB).
#: Beyond that bound more texts are grouped needlessly; results stay exact.
BITS_PER_TEXT = 16
MOST_BITS = 1 << 28
_SLICES = 64


def _digests(texts: pa.Array) -> list[bytes]:
    raw = pc.fill_null(texts, "").cast(pa.large_binary())
    return [hashlib.sha256(x.as_py().translate(None, _WHITE_SPACE)).digest() for x in raw]


def _positions(digests: pa.Array, bits: int) -> np.ndarray:
    """PROBES filter positions of each digest, one row per probe."""
    words = np.frombuffer(b"".join(digests.to_pylist()), dtype="<u8").reshape(-1, 4)
    return (words[:, :PROBES].T % np.uint64(bits)).astype(np.int64)


def text_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(row_no, doc_id, n_points, digest) of each row; row_no tells rows apart."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pc.fill_null(pc.utf8_length(texts), 0).cast(pa.int64()),
                    pa.array(_digests(texts), pa.binary()),
                ],
                ["doc_id", "n_points", "digest"],
            )

    return (
        docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
        .mapInArrow(digest, "doc_id long, n_points long, digest binary")
        .select(F.monotonically_increasing_id().alias("row_no"), "*")
    )


def repeated_positions(digests: DataFrame, count: int) -> tuple[int, np.ndarray]:
    """First pass: (bits, packed filter of the positions marked more than once)."""
    bits = min(MOST_BITS, max(1 << 12, 1 << (count * BITS_PER_TEXT).bit_length()))
    size = bits // _SLICES

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            at, times = np.unique(_positions(batch.column(0), bits), return_counts=True)
            cuts = np.searchsorted(at, np.arange(_SLICES + 1) * size)
            parts = [(k, at[a:b] - k * size, times[a:b] > 1) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([k for k, _, _ in parts], pa.int32()),
                    pa.array([p.astype("<i4").tobytes() for _, p, _ in parts], pa.binary()),
                    pa.array([t.tobytes() for _, _, t in parts], pa.binary()),
                ],
                ["slice", "marks", "again"],
            )

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(size, bool), np.zeros(size, bool)
        for batch in batches:
            for marks, repeated in zip(batch.column("marks"), batch.column("again")):
                at = np.frombuffer(marks.as_py(), "<i4")
                again[at] |= once[at] | np.frombuffer(repeated.as_py(), bool)
                once[at] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(again).tobytes()], pa.binary())],
            ["slice", "bits"],
        )

    slices = (
        digests.select("digest")
        .mapInArrow(mark, "slice int, marks binary, again binary")
        .groupBy("slice")
        .applyInArrow(merge, "slice int, bits binary")
    )
    packed = np.zeros(bits // 8, np.uint8)
    for row in slices.toLocalIterator():
        packed[row["slice"] * size // 8 :][: size // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits, packed


def _all_marked(digests: pa.Array, bits: int, packed: np.ndarray) -> pa.Array:
    """Whether all positions of each digest are marked in the packed filter."""
    at = _positions(digests, bits)
    return pa.array(((packed[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=0))


def _maybe_repeated(spark: SparkSession, bits: int, packed: np.ndarray):
    """Second pass: a column function telling whether a digest may occur more than once."""
    shared = spark.sparkContext.broadcast(packed)

    @F.arrow_udf("boolean")
    def maybe_repeated(digests: pa.Array) -> pa.Array:
        return _all_marked(digests, bits, shared.value)

    return maybe_repeated


def exact_copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    digests = stored(text_digests(docs, id_column, text_column), "text-digests")
    bits, packed = repeated_positions(digests, digests.count())
    tested = digests.withColumn("maybe", _maybe_repeated(docs.sparkSession, bits, packed)("digest"))
    alone = tested.where("not maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    groups = (
        tested.where("maybe")
        .groupBy(F.col("digest").alias("group_digest"))
        .agg(
            F.min(F.struct(-F.col("n_points"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_no")).alias("best"),
            F.count(F.lit(1)).alias("group_size"),
        )
    )
    grouped = (
        tested.where("maybe")
        .join(groups, F.col("digest") == F.col("group_digest"))
        .select(
            "doc_id",
            F.col("best.doc_id").alias("keep_id"),
            "group_size",
            (F.col("row_no") == F.col("best.row_no")).alias("kept"),
            "digest",
        )
    )
    return alone.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, all columns unchanged.

    Each map task passes on at most one row of a group, so a group that holds a
    large share of all rows is no heavier than any other.
    """
    from pyspark.sql import Window

    digests = stored(text_digests(docs, id_column, text_column), "text-digests")
    bits, packed = repeated_positions(digests, digests.count())
    shared = docs.sparkSession.sparkContext.broadcast(packed)

    # One function for both, since each function of a task has a Python process of its own.
    @F.arrow_udf("digest binary, maybe boolean")
    def tested_digests(texts: pa.Array) -> pa.Array:
        digests = pa.array(_digests(texts), pa.binary())
        return pa.StructArray.from_arrays([digests, _all_marked(digests, bits, shared.value)], ["digest", "maybe"])

    tested = docs.select(F.struct("*").alias("row"), tested_digests(F.col(text_column)).alias("test")).select("row", "test.*")
    order = Window.partitionBy("digest").orderBy(
        F.char_length(F.coalesce(F.col("row")[text_column], F.lit(""))).desc(), F.col("row")[id_column].asc_nulls_last()
    )
    firsts = tested.where("maybe").withColumn("place", F.row_number().over(order)).where("place = 1")
    return tested.where("not maybe").select("row.*").unionByName(firsts.select("row.*"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact-copy groups of the whole documents table."""
    return exact_copy_groups(read_documents(spark, source_dir))
