"""Vectors that numeric operators can work with, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Partial sums that reach the driver at most.
_SUMS = 64


def whole_vectors(rows: DataFrame, vector_column: str) -> DataFrame:
    """Rows whose vector has the usual length and finite entries only.

    The usual length is the one that most such vectors have, then the greater;
    null and empty vectors and those of other lengths take no part.
    """
    vector = F.col(vector_column)
    finite = rows.where(
        (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    sizes = finite.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    return finite.where(F.size(vector) == (sizes[0]["size"] if sizes else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column of lists of one length, a row each."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def summed(frame: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], like: np.ndarray) -> np.ndarray:
    """The sum of ``part(batch)``, shaped and typed as ``like``, over all batches.

    Every task adds up its own batches and groups of tasks their sums, so the
    driver gets a few arrays however many tasks there are.
    """

    def binary(total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(like)
        for batch in batches:
            if batch.num_rows:
                total += part(batch)
        yield binary(total)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(like)
        for batch in batches:
            for row in batch.column("total"):
                total += np.frombuffer(row.as_py(), like.dtype).reshape(like.shape)
        yield binary(total)

    totals = frame.mapInArrow(within, "total binary")
    if frame.rdd.getNumPartitions() > _SUMS:
        totals = totals.withColumn("group", F.spark_partition_id() % _SUMS).groupBy("group").applyInArrow(across, "total binary")
    return sum((np.frombuffer(r["total"], like.dtype).reshape(like.shape) for r in totals.collect()), np.zeros_like(like))
