"""Best-fit packing of tokenized documents into sequences of a fixed length.

Documents are tokenized, closed with an end token, and only those longer than a
sequence are cut. How many pieces there are of each length is a small
histogram, whatever the number of documents. The plan is made over these
counts: from the longest length down, pieces go where they leave the least
room. The plan's slots are ranges of ranks within a length, so each piece finds
its place from its own rank. Nothing but the histogram reaches the driver.

A null text is empty and takes one end token; rows that repeat are packed each.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestar.llm.store import read_documents, stored
from cinestar.llm.word_ids import WordTokenizer

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
#: Pieces of one length that are numbered in one group.
_RANK_GROUP = 50_000


def default_tokenizer() -> str:
    """The word BPE of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    size: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): whole documents, or pieces of longer ones."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.of(tokenizer_file)
        for batch in batches:
            for first, ids, bounds in tokenizer.encode(batch.column(1), END_TOKEN):
                lengths = np.diff(bounds)
                pieces = -(-lengths // size)
                row = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * size
                length = np.minimum(lengths[row] - start, size)
                at = bounds[:-1][row] + start
                crcs = [zlib.crc32(ids[a : a + n]) for a, n in zip(at.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(first + row)),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(crcs, pa.int64()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def plan_best_fit(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Slots for ``counts`` pieces of each length, as rows (length, first rank, first sequence, pieces a sequence, offset).

    Sequences with the same room are kept as ranges of sequence numbers. The
    pieces of one length go to the range with the least sufficient room, as
    many to each sequence as fit, which is where best fit puts them one by one.
    """
    slots, rooms, ranges, sequences = [], [], {}, 0

    def keep(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in ranges:
                insort(rooms, room)
            ranges.setdefault(room, []).append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect_left(rooms, length)
            if k == len(rooms):
                room, first, count = size, sequences, -(-left // (size // length))
                sequences += count
            else:
                room = rooms[k]
                first, count = ranges[room].pop()
                if not ranges[room]:
                    del ranges[room], rooms[k]
            fit = room // length
            full = min(count, left // fit)
            rest = left - full * fit if full < count else 0
            slots.append((length, rank, first, fit, size - room))
            keep(room - fit * length, first, full)
            if rest:
                keep(room - rest * length, first + full, 1)
            keep(room, first + full + (rest > 0), count - full - (rest > 0))
            rank += full * fit + rest
            left -= full * fit + rest
    return np.array(slots, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each."""
    pieces = stored(pieces.select(F.monotonically_increasing_id().alias("row_no"), "*"), "token-pieces")
    groups = max(1, pieces.count() // _RANK_GROUP)
    grouped = pieces.withColumn("rank_group", F.pmod(F.xxhash64("row_no"), F.lit(groups)))
    sizes = stored(grouped.groupBy("length", "rank_group").count(), "length-counts")
    plan = plan_best_fit({r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}, size)
    order = np.lexsort((plan[:, 1], plan[:, 0]))
    shared = pieces.sparkSession.sparkContext.broadcast(plan[order])

    by_length = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(
        F.col("length").alias("of_length"),
        F.col("rank_group").alias("of_group"),
        F.coalesce(F.sum("count").over(by_length), F.lit(0)).alias("before"),
    )
    within = Window.partitionBy("length", "rank_group").orderBy("row_no")
    ranked = (
        grouped.withColumn("place", F.row_number().over(within))
        .join(before, (F.col("length") == F.col("of_length")) & (F.col("rank_group") == F.col("of_group")))
        .withColumn("rank", F.col("before") + F.col("place") - 1)
    )

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def slot(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        plan, length, rank = shared.value, np.asarray(lengths), np.asarray(ranks)
        keys = plan[:, 0] << 48 | plan[:, 1]
        _, first_rank, first, fit, offset = plan[np.searchsorted(keys, length << 48 | rank, side="right") - 1].T
        ahead = rank - first_rank
        return pa.StructArray.from_arrays(
            [pa.array(first + ahead // fit), pa.array(offset + ahead % fit * length)], ["sequence_id", "offset"]
        )

    return ranked.withColumn("slot", slot("length", "rank")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "slot.sequence_id", "slot.offset"
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole documents table packed into sequences of 4,096 tokens."""
    return pack(token_pieces(read_documents(spark, source_dir), default_tokenizer()))
