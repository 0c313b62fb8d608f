"""Repeated passages of a whole corpus by prefix-free parsing.

Every byte that is covered by a WINDOW-byte string which also starts earlier
(in a document with a smaller id, or before in the same one) is removed.

Rolling hashes of SEED bytes trigger the parse: a window belongs to its
smallest hash, so the windows that share a trigger form a phrase, and equal
text is cut into equal phrases wherever it stands. A repetitive corpus has far
fewer different phrases than phrases. The dictionary of different phrases is
ordered by trigger, then content, then place in the corpus:

* a phrase that stands earlier too is repeated as a whole;
* first occurrences of phrases with the same trigger but different content
  may share windows. Only of these the suffixes, each cut to one window, are
  ordered in the same way, and all but the first of equal ones are repeated.

Only equality of strings counts, so phrases and suffixes are ordered by 64-bit
fingerprints. Each chunk of documents settles its own repetitions first and
sends one row of each phrase, so no phrase gathers more rows than there are
chunks. A null text is empty. Rows with the same id, or none, keep a fixed order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.llm.chunks import Chunk, chunked
from cinestar.llm.hashing import BASE, CODES, mix, powers
from cinestar.llm.store import read_documents, stored

WINDOW = 100
SEED = 32
_CHUNK = 8 << 20
_ROWS = "bucket long, chunk long, keys binary, contents binary, doc_ids binary, starts binary, counts binary"
_FOUND = "chunk long, whole boolean, starts binary, counts binary"


class Phrases:
    """The phrases of some texts: first window, number of windows, and fingerprints of trigger and content."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.starts = self.counts = np.zeros(0, np.int64)
        self.triggers = self.contents = np.zeros(0, np.uint64)
        windows = len(data) - WINDOW + 1
        if windows < 1:
            return
        codes = CODES[data]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers(len(data)))])
        self._inverse = powers(len(data), inverse=True)
        seeds, size = codes, 1
        while size < SEED:
            seeds = seeds[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + seeds[size:]
            size *= 2
        seeds = mix(seeds)
        # The place in the low half makes the first of equal hashes the smallest.
        smallest = (seeds & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(seeds), dtype=np.uint64)
        span, size = WINDOW - SEED + 1, 1
        while size * 2 <= span:
            smallest = np.minimum(smallest[:-size], smallest[size:])
            size *= 2
        smallest = np.minimum(smallest[: windows], smallest[span - size :][:windows])
        at = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
        text = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
        inside = text[:windows] == text[WINDOW - 1 :]
        border = np.ones(windows, bool)
        border[1:] = (at[1:] != at[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(border)
        count = np.diff(np.append(first, windows))
        keep = inside[first]
        self.starts, self.counts = first[keep], count[keep]
        self.triggers = seeds[at[self.starts]]
        self.contents = self.fingerprints(self.starts, self.starts + self.counts + WINDOW - 1)

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def _expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All windows of phrases."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _firsts(keys: np.ndarray) -> np.ndarray:
    """Whether each key is the first of its value."""
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


def _both(triggers: np.ndarray, contents: np.ndarray) -> np.ndarray:
    return mix(triggers) + contents


def _parse(chunk: Chunk) -> tuple[np.ndarray, ...]:
    """(starts in the chunk, counts, triggers, contents, document) of all phrases of a chunk."""
    found = []
    for first, at, data, bounds in chunk.parts():
        phrases = Phrases(data, bounds)
        text = np.searchsorted(bounds, phrases.starts, side="right") - 1 + first
        found.append((phrases.starts + at, phrases.counts, phrases.triggers, phrases.contents, text))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 5


def _dealt(chunk: Chunk, buckets: int, keys, contents, text, starts, counts) -> pa.RecordBatch:
    """Rows for the buckets that ``keys`` belong to."""
    # Triggers are the smallest of many hashes, so they are spread anew.
    bucket = (mix(keys) >> np.uint64(32)).astype(np.int64) * buckets >> 32
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    used = [k for k in range(buckets) if cuts[k + 1] > cuts[k]]
    columns = [keys, contents, chunk.doc_ids[text], starts, counts.astype(np.uint8)]
    blobs = [[c[order[cuts[k] : cuts[k + 1]]].tobytes() for k in used] for c in columns]
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int64()), pa.array([chunk.number] * len(used), pa.int64()), *(pa.array(b, pa.binary()) for b in blobs)],
        ["bucket", "chunk", "keys", "contents", "doc_ids", "starts", "counts"],
    )


def _found(numbers: np.ndarray, places: np.ndarray, counts: np.ndarray, whole: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What a bucket has found, sorted by the chunk it concerns; a place's upper half is the chunk's place in ``numbers``."""
    for kind in (True, False):
        at, number = np.sort(places[whole == kind]), counts[whole == kind][np.argsort(places[whole == kind])]
        chunks, cuts = np.unique(at >> 32, return_index=True)
        parts = list(zip(cuts, [*cuts[1:], len(at)]))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(numbers[chunks], pa.int64()),
                pa.array([kind] * len(chunks), pa.bool_()),
                pa.array([(at[a:b] & 0xFFFFFFFF).tobytes() for a, b in parts], pa.binary()),
                pa.array([number[a:b].tobytes() for a, b in parts], pa.binary()),
            ],
            ["chunk", "whole", "starts", "counts"],
        )


def _order(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Order the phrases or windows of a bucket and tell which are repeated, and which may be in part."""
    kinds = {"keys": np.uint64, "contents": np.uint64, "doc_ids": np.int64, "starts": np.int64, "counts": np.uint8}
    held: dict[str, list[bytes]] = {name: [] for name in kinds}
    chunks: list[int] = []
    for batch in batches:
        chunks += batch.column("chunk").to_pylist()
        for name in kinds:
            held[name] += batch.column(name).to_pylist()
    # Chunk numbers have gaps and may take all bits, so places count only the chunks met here.
    numbers, chunk = np.unique(np.array(chunks, np.int64), return_inverse=True)
    places = np.repeat(chunk << 32, [len(c) for c in held["counts"]])
    keys, contents, doc_ids, starts, counts = (np.frombuffer(b"".join(held[n]), k) for n, k in kinds.items())
    places += starts
    del starts
    order = np.lexsort((places, doc_ids, contents, keys))
    keys, contents, places, counts = keys[order], contents[order], places[order], counts[order]
    new_key, new = np.ones(len(keys), bool), np.ones(len(keys), bool)
    new_key[1:] = keys[1:] != keys[:-1]
    new[1:] = new_key[1:] | (contents[1:] != contents[:-1])
    group = np.cumsum(new_key) - 1
    unsure = new & (np.bincount(group, weights=new)[group] > 1) if len(keys) else new
    told = ~new | unsure
    yield from _found(numbers, places[told], counts[told], ~new[told])


def _spans(table: pa.Table, whole: bool) -> tuple[np.ndarray, np.ndarray]:
    rows = [r for r in table.select(["whole", "starts", "counts"]).to_pylist() if r["whole"] == whole]
    starts = np.frombuffer(b"".join(r["starts"] for r in rows), np.int64)
    counts = np.frombuffer(b"".join(r["counts"] for r in rows), np.uint8).astype(np.int64)
    order = np.argsort(starts)
    return starts[order], counts[order]


def _suffixes(chunk: Chunk, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, fingerprint, document) of every window of the given phrases of a chunk."""
    found = []
    for first, at, data, bounds in chunk.parts():
        own = slice(*np.searchsorted(starts, [at, at + len(data)]))
        if own.start == own.stop:
            continue
        windows = _expand(starts[own] - at, counts[own])
        codes = np.concatenate([np.zeros(1, np.uint64), np.cumsum(CODES[data] * powers(len(data)))])
        prints = mix((codes[windows + WINDOW] - codes[windows]) * powers(len(data), inverse=True)[windows])
        found.append((windows + at, prints, np.searchsorted(bounds, windows, side="right") - 1 + first))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def removed_bytes(chunks: DataFrame) -> DataFrame:
    """(chunk, whole, starts, counts): the repeated windows of each chunk that other chunks or phrases tell of."""
    buckets = max(16, chunks.count() // 2)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk.of(row)
                starts, counts, triggers, contents, text = _parse(chunk)
                first = _firsts(_both(triggers, contents))
                yield _dealt(chunk, buckets, triggers[first], contents[first], text[first], starts[first], counts[first])

    phrases = stored(chunks.mapInArrow(parse, _ROWS).groupBy("bucket").applyInArrow(_order, _FOUND), "phrases")

    def suffixes(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        for row in left.to_pylist() if right.num_rows else []:
            chunk = Chunk.of(row)
            places, prints, text = _suffixes(chunk, *_spans(right, whole=False))
            rows.append(_dealt(chunk, buckets, prints, np.zeros_like(prints), text, places, np.ones_like(places)))
        return pa.Table.from_batches(rows, _dealt(Chunk(0, *[np.zeros(0, np.int64)] * 3), 1, *[np.zeros(0, np.uint64)] * 2, *[np.zeros(0, np.int64)] * 3).schema)

    unsure = phrases.where("not whole")
    windows = (
        chunks.groupBy("chunk")
        .cogroup(unsure.groupBy("chunk"))
        .applyInArrow(suffixes, _ROWS)
        .groupBy("bucket")
        .applyInArrow(_order, _FOUND)
    )
    return phrases.where("whole").unionByName(windows.where("whole"))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of each document; ``kept`` holds the remaining bytes."""
    return _remaining(docs, id_column, text_column, lambda kept: kept, "kept binary")


def _remaining(docs: DataFrame, id_column: str, text_column: str, last, last_column: str) -> DataFrame:
    chunks = chunked(docs, _CHUNK, id_column, text_column)
    name, kind = last_column.split()

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        tables = []
        for row in left.to_pylist():
            chunk = Chunk.of(row)
            starts, counts, triggers, contents, _ = _parse(chunk)
            again = ~_firsts(_both(triggers, contents))
            told, windows = _spans(right, whole=True)
            depth = np.zeros(len(chunk.data) + 1, np.int32)
            for at, count in ((starts[again], counts[again]), (told, windows)):
                np.add.at(depth, at, 1)
                np.add.at(depth, at + count + WINDOW - 1, -1)
            gone = np.cumsum(depth[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            edges = chunk.bounds[:-1][chunk.bounds[:-1] < len(gone)]
            begins[edges] = gone[edges]
            removed, spans = (np.append(0, np.cumsum(x))[chunk.bounds] for x in (gone, begins))
            left_over = chunk.data[~gone].tobytes()
            kept = chunk.bounds - removed
            tables.append(
                pa.Table.from_arrays(
                    [
                        chunk.ids(),
                        *(pa.array(np.diff(x).astype(np.int64)) for x in (chunk.bounds, removed, spans)),
                        pa.array([last(left_over[a:b]) for a, b in zip(kept, kept[1:])], kind if kind == "string" else pa.binary()),
                    ],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", name],
                )
            )
        return pa.concat_tables(tables)

    return (
        chunks.groupBy("chunk")
        .cogroup(removed_bytes(chunks).groupBy("chunk"))
        .applyInArrow(cut, f"doc_id long, n_bytes long, n_removed long, n_spans long, {last_column}")
    )


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is removed from every document, and the SHA-256 of what is left."""
    return _remaining(
        read_documents(spark, source_dir), "doc_id", "text", lambda kept: hashlib.sha256(kept).hexdigest(), "kept_sha256 string"
    )
