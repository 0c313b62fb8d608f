"""Documents stored in chunks, for operators that go over whole texts several times.

A chunk holds some megabytes of documents, ordered by id, as one compressed
block of bytes. Chunks are numbered once and written to the shared checkpoint
folder, so later passes can send what they found back to the chunk it concerns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.llm.hashing import CHUNK_BYTES
from cinestar.llm.store import stored

SCHEMA = "chunk long, doc_ids binary, bounds binary, data binary"
#: Stands for a null id; such rows come after all others.
NO_ID = np.iinfo(np.int64).max


class Chunk:
    """The documents of one chunk: ids, text bytes, and the bounds of each text within them."""

    def __init__(self, number: int, doc_ids: np.ndarray, bounds: np.ndarray, data: np.ndarray):
        self.number, self.doc_ids, self.bounds, self.data = number, doc_ids, bounds, data

    @staticmethod
    def of(row: dict) -> "Chunk":
        return Chunk(
            row["chunk"],
            np.frombuffer(row["doc_ids"], np.int64),
            np.frombuffer(row["bounds"], np.int64),
            np.frombuffer(zstandard.decompress(row["data"]) if row["data"] else b"", np.uint8),
        )

    def ids(self) -> pa.Array:
        return pa.array(self.doc_ids, mask=self.doc_ids == NO_ID)

    def parts(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first document, first byte, bytes, bounds) of groups of whole texts."""
        first, bounds = 0, self.bounds
        while first < len(self.doc_ids):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, side="right")) - 1)
            yield first, int(bounds[first]), self.data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
            first = last


def chunked(docs: DataFrame, size: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The stored chunks of ``docs``, of about ``size`` bytes each; a null text is empty."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 20
        compressor = zstandard.ZstdCompressor(level=1)
        held, total = [], 0

        def chunk() -> pa.RecordBatch:
            nonlocal number
            table = pa.Table.from_batches(held).sort_by("doc_id")
            lengths = pc.binary_length(table["text"]).to_numpy()
            data = b"".join(table["text"].cast(pa.large_binary()).to_pylist())
            row = {
                "chunk": [number],
                "doc_ids": [table["doc_id"].to_numpy().astype(np.int64).tobytes()],
                "bounds": [np.append(0, np.cumsum(lengths)).astype(np.int64).tobytes()],
                "data": [compressor.compress(data) if data else b""],
            }
            number += 1
            return pa.RecordBatch.from_pydict(
                row, pa.schema([("chunk", pa.int64()), ("doc_ids", pa.binary()), ("bounds", pa.binary()), ("data", pa.binary())])
            )

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                columns = [pc.fill_null(part.column(0), NO_ID), pc.fill_null(part.column(1), "").cast(pa.large_string())]
                held.append(pa.RecordBatch.from_arrays(columns, ["doc_id", "text"]))
                total += int(pc.sum(pc.binary_length(columns[1])).as_py() or 0)
                if total >= size:
                    yield chunk()
                    held, total = [], 0
        if held:
            yield chunk()

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return stored(rows.mapInArrow(pack, SCHEMA), "text-chunks")
