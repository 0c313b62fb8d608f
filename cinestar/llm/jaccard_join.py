"""Texts that share most of their word n-grams, by a size-banded tile join.

A text's set holds fingerprints of its distinct shingles of some words in a
row, A-Z in lower case. Two texts link when the Jaccard similarity of their
sets reaches a threshold. Equal sets are one from the start.

1. Two sets that link share some shingles among the rarest of each; how many
   follows from the threshold. Sets that share one, and whose sizes can link at
   all, form a tile, and a set that is in too few tiles links with none. How rare a shingle is need only be ordered, so
   counts are kept in a sketch of fixed size.
2. Each set names the largest of its tiles, where it is compared with all
   others. Pairs that no such comparison covers are compared by themselves.
   Tiles of more than TILE_SETS sets are dealt to several tasks as pairs of parts.
3. In a comparison, each set has a hashed bitmap. The bits that one has and
   the other lacks bound the overlap from above; only pairs that pass are
   intersected exactly, as sorted arrays, and pairs already connected are skipped.

The links join into components. A text without words has an empty set and
links with nothing; one with fewer words than a shingle has them all as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.llm.components import components
from cinestar.llm.hashing import byte_chunks, mix, word_hashes
from cinestar.llm.store import read_documents, stored

#: Sets of a tile that one task compares with as many others.
TILE_SETS = 1_000
#: One more shingle in this many must be shared, which sifts chance hits out of long texts.
SHARE_ONE_IN = 50
#: Counters of the sketch, and bits of the filter of sets to compare (16 MB).
_COUNTERS, _FILTER_BITS, _SLICES = 1 << 20, 1 << 27, 64
_ROWS = "row_key long, doc_id long, size long, set_key long"


class ShingleSets:
    """The distinct shingles of some texts, text by text, rarest first if ``rarity`` is given."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, words: int, rarity: np.ndarray | None = None):
        hashes, counts = word_hashes(data, bounds)
        shingles = hashes.copy()
        ends = np.cumsum(counts)
        left = np.repeat(ends, counts) - np.arange(len(hashes))
        for k in range(1, words):
            more = np.flatnonzero(left > k)
            shingles[more] = mix(shingles[more]) + hashes[more + k]
        text = np.repeat(np.arange(len(counts)), counts)
        whole = (left >= words) | (left == np.repeat(counts, counts))
        shingles, text = mix(shingles[whole]), text[whole]
        order = shingles
        if rarity is not None:
            seen = rarity[(shingles >> np.uint64(44)).astype(np.int64)]
            order = (seen.astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8))
        at = np.lexsort((order, text))
        shingles, text = shingles[at], text[at]
        new = np.ones(len(shingles), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
        self.shingles, self.text = shingles[new], text[new]
        self.sizes = np.bincount(self.text, minlength=len(counts))
        self.starts = np.cumsum(self.sizes) - self.sizes
        sums = np.append(np.zeros(1, np.uint64), np.cumsum(mix(self.shingles)))
        self.keys = mix(sums[self.starts + self.sizes] - sums[self.starts] + self.sizes.astype(np.uint64)).view(np.int64)


def _pairs_link(common: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (a + b - common)


def connect_tile(sets: list[np.ndarray], own: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a tile that link, but for pairs of which neither is ``own``.

    ``sets`` are sorted arrays, in order of their size.
    """
    sizes = np.array([len(s) for s in sets])
    width = max(256, min(8192, 1 << int(sizes[-1] - 1).bit_length()))
    bitmaps = np.zeros((len(sets), width), bool)
    flat, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
    bitmaps[np.repeat(np.arange(len(sets)), sizes), (flat & np.uint64(width - 1)).astype(np.int64)] = True
    bitmaps = np.packbits(bitmaps, axis=1).view(np.uint64)
    label, links = np.arange(len(sets)), []
    reach = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    for k in range(len(sets) - 1):
        near = np.arange(k + 1, reach[k])
        near = near[(label[near] != label[k]) & (own[near] | own[k])]
        if not len(near):
            continue
        mine, theirs = bitmaps[k], bitmaps[near]
        most = np.minimum(
            sizes[k] - np.bitwise_count(mine & ~theirs).sum(1, dtype=np.int64),
            sizes[near] - np.bitwise_count(theirs & ~mine).sum(1, dtype=np.int64),
        )
        near = near[_pairs_link(most, sizes[k], sizes[near], percent)]
        for part in np.array_split(near, max(1, len(near) // 64)):
            part = part[label[part] != label[k]]
            if not len(part):
                continue
            counts = sizes[part]
            ends = np.cumsum(counts)
            values = flat[np.repeat(starts[part] - ends + counts, counts) + np.arange(ends[-1])]
            place = np.minimum(np.searchsorted(sets[k], values), sizes[k] - 1)
            common = np.add.reduceat((sets[k][place] == values).astype(np.int64), ends - counts)
            for other in part[_pairs_link(common, sizes[k], counts, percent)].tolist():
                if label[other] != label[k]:
                    links.append((k, other))
                    label[label == label[other]] = label[k]
    return links


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    doc_id, text = F.col(id_column).cast("long"), F.col(text_column)
    return docs.select(F.xxhash64(doc_id, text).alias("row_key"), doc_id.alias("doc_id"), text.alias("text"))


def _shingle_counts(texts: DataFrame, words: int) -> tuple[DataFrame, np.ndarray]:
    """(the stored set key and size of each row, how often shingles of each counter occur, on a log scale)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            found = []
            for _, data, bounds in byte_chunks(batch.column(2)):
                sets = ShingleSets(data, bounds, words)
                counters += np.bincount((sets.shingles >> np.uint64(44)).astype(np.int64), minlength=_COUNTERS)
                found.append((sets.sizes, sets.keys))
            sizes, keys = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
            nothing = pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes), pa.array(keys, mask=sizes == 0), *nothing], names
            )
        if counters.any():
            slices = [part.astype(np.uint32).tobytes() for part in np.split(counters, _SLICES)]
            none = [pa.nulls(_SLICES, pa.int64())] * 4
            yield pa.RecordBatch.from_arrays(
                [*none, pa.array(range(_SLICES), pa.int32()), pa.array(slices, pa.binary())], names
            )

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTERS // _SLICES, np.int64)
        for batch in batches:
            for counts in batch.column("counts").to_pylist():
                total += np.frombuffer(counts, np.uint32)
        scale = np.minimum(255, 8 * np.log2(1 + total)).astype(np.uint8)
        yield pa.RecordBatch.from_pydict({"slice": pa.array([key[0].as_py()], pa.int32()), "counts": [scale.tobytes()]})

    names = ["row_key", "doc_id", "size", "set_key", "slice", "counts"]
    table = stored(texts.mapInArrow(count, f"{_ROWS}, slice int, counts binary"), "shingle-counts")
    rarity = np.zeros(_COUNTERS, np.uint8)
    slices = table.where("slice is not null").select("slice", "counts")
    for row in slices.groupBy("slice").applyInArrow(add, "slice int, counts binary").collect():
        rarity[row["slice"] * (_COUNTERS // _SLICES) :][: _COUNTERS // _SLICES] = np.frombuffer(row["counts"], np.uint8)
    return table.where("slice is null").select("row_key", "doc_id", "size", "set_key"), rarity


def _tiles(texts: DataFrame, words: int, percent: int, rarity: np.ndarray, buckets: int) -> DataFrame:
    """(tile, tile_size, set_key, size): sets that share a rare shingle and are of similar size."""
    shared = texts.sparkSession.sparkContext.broadcast(rarity)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, bounds in byte_chunks(batch.column(2)):
                sets = ShingleSets(data, bounds, words, shared.value)
                # A linked set shares at least percent of this one's shingles, so so many of the first of these.
                first = sets.sizes - -(-sets.sizes * percent // 100) + 1 + sets.sizes // SHARE_ONE_IN
                rare = np.arange(len(sets.text)) - sets.starts[sets.text] < first[sets.text]
                text = sets.text[rare]
                found.append((sets.shingles[rare], sets.keys[text], sets.sizes[text]))
            if not found:
                continue
            shingles, keys, sizes = (np.concatenate(x) for x in zip(*found))
            bucket = (shingles >> np.uint64(32)).astype(np.int64) * buckets >> 32
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            used = np.flatnonzero(np.diff(cuts))
            blobs = [
                pa.array([x[order[cuts[k] : cuts[k + 1]]].tobytes() for k in used.tolist()], pa.binary())
                for x in (shingles, keys, sizes.astype(np.uint32))
            ]
            yield pa.RecordBatch.from_arrays([pa.array(used), *blobs], ["bucket", "shingles", "keys", "sizes"])

    def gather(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list] = [], [], []
        for batch in batches:
            for k in range(3):
                held[k].extend(batch.column(k + 1).to_pylist())
        shingles, keys, sizes = (np.frombuffer(b"".join(h), t) for h, t in zip(held, (np.uint64, np.int64, np.uint32)))
        order = np.lexsort((keys, sizes, shingles))
        shingles, keys, sizes = shingles[order], keys[order], sizes[order].astype(np.int64)
        new = np.ones(len(keys), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (keys[1:] != keys[:-1])
        shingles, keys, sizes = shingles[new], keys[new], sizes[new]
        begins = np.ones(len(keys), bool)
        begins[1:] = (shingles[1:] != shingles[:-1]) | (100 * sizes[:-1] < percent * sizes[1:])
        tile = np.cumsum(begins) - 1
        count = np.bincount(tile)[tile] if len(tile) else tile
        names = mix(shingles[begins] + sizes[begins].astype(np.uint64)).view(np.int64)
        full = count > 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[full]) for x in (names[tile], count, keys, sizes)], ["tile", "tile_size", "set_key", "size"]
        )

    return (
        texts.mapInArrow(prefixes, "bucket long, shingles binary, keys binary, sizes binary")
        .groupBy("bucket")
        .applyInArrow(gather, "tile long, tile_size long, set_key long, size long")
    )


def _filter(keys: DataFrame) -> np.ndarray:
    """A packed bitmap of fixed size in which every value of the one column of ``keys`` is marked."""
    size = _FILTER_BITS // _SLICES

    def mark(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(size, bool)
        for batch in batches:
            bits[batch.column("place").to_numpy()] = True
        yield pa.RecordBatch.from_pydict({"slice": pa.array([key[0].as_py()]), "bits": [np.packbits(bits).tobytes()]})

    place = F.pmod(F.col(keys.columns[0]), F.lit(_FILTER_BITS))
    places = keys.select(F.floor(place / size).cast("long").alias("slice"), (place % size).alias("place")).distinct()
    packed = np.zeros(_FILTER_BITS // 8, np.uint8)
    for row in places.groupBy("slice").applyInArrow(mark, "slice long, bits binary").toLocalIterator():
        packed[row["slice"] * size // 8 :][: size // 8] = np.frombuffer(row["bits"], np.uint8)
    return packed


def _candidates(texts: DataFrame, rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_key, text): one text for each set key of ``wanted``.

    A filter of fixed size holds back all other texts before anything is
    shuffled; the join then drops the few that it let through by chance.
    """
    chosen = rows.groupBy("set_key").agg(F.min("row_key").alias("row_key")).join(wanted, "set_key", "left_semi")
    chosen = stored(chosen, "candidates")
    shared = texts.sparkSession.sparkContext.broadcast(_filter(chosen.select("row_key")))

    @F.arrow_udf("boolean")
    def marked(keys: pa.Array) -> pa.Array:
        at = keys.to_numpy() % _FILTER_BITS
        return pa.array((shared.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1)

    found = texts.select("row_key", "text").where(marked("row_key")).join(chosen, "row_key")
    return found.select("set_key", "text")


def _uncovered_pairs(table: pa.Table, percent: int) -> pa.RecordBatch:
    """Pairs of a bucket's tiles of which neither is in the other's largest tile."""
    table = table.sort_by([("tile", "ascending"), ("size", "ascending")])
    tile, size, keys, main = (table[n].to_numpy() for n in ("tile", "size", "set_key", "main"))
    tiles = table["tiles"].combine_chunks()
    begins, members = tiles.offsets.to_numpy(), tiles.values.to_numpy()
    cuts = np.append(np.flatnonzero(np.append(True, tile[1:] != tile[:-1])), len(tile))
    found = [np.zeros((2, 0), np.int64)]
    for first, last in zip(cuts, cuts[1:]):
        mains, number = np.unique(main[first:last], return_inverse=True)
        if len(mains) == 1:
            continue
        own = members[begins[first] : begins[last]]
        place = np.minimum(np.searchsorted(mains, own), len(mains) - 1)
        row = np.repeat(np.arange(last - first), np.diff(begins[first : last + 1]))
        inside = np.zeros((last - first, len(mains)), bool)
        hit = mains[place] == own
        inside[row[hit], place[hit]] = True
        for k in range(last - first - 1):
            reach = np.searchsorted(size[first:last], size[first + k] * 100 // percent, side="right")
            later = np.arange(k + 1, reach)
            later = later[~inside[later, number[k]] & ~inside[k, number[later]]]
            pair = np.stack([np.full(len(later), keys[first + k]), keys[first + later]])
            found.append(np.sort(pair, axis=0))
    a, b = np.unique(np.concatenate(found, axis=1), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def linked_sets(texts: DataFrame, rows: DataFrame, rarity: np.ndarray, words: int, percent: int) -> DataFrame:
    """(a, b): links between set keys that connect all sets that link."""
    buckets = max(16, rows.count() // 4_000)
    found = stored(_tiles(texts, words, percent, rarity, buckets), "tiles")
    # A set is in a tile for every rare shingle that it shares with a linked one, which may be the smaller.
    least = 1 + F.floor(F.floor(F.first("size") * percent / 100) / SHARE_ONE_IN)
    backed = found.groupBy("set_key").agg(F.count(F.lit(1)).alias("n"), least.alias("least")).where("n >= least")
    left = found.join(backed.select("set_key"), "set_key", "left_semi").select("tile", "set_key", "size")
    full = left.groupBy("tile").agg(F.count(F.lit(1)).alias("tile_size")).where("tile_size > 1")
    tiles = stored(left.join(full, "tile"), "backed-tiles")
    sets = stored(
        tiles.groupBy("set_key").agg(F.max_by("tile", F.struct("tile_size", "tile")).alias("main")), "largest-tiles"
    )

    # Every set that is in the largest tile of some set goes there once, or once for each pair of parts.
    mains = sets.select(F.col("main").alias("tile")).distinct()
    members = stored(tiles.join(mains, "tile", "left_semi").join(sets, "set_key"), "tile-members")
    parts = F.ceil(F.col("tile_size") / TILE_SETS).cast("int")
    part = F.pmod(F.xxhash64("set_key"), parts).cast("int")
    others = F.transform(F.sequence(F.lit(0), parts - 1), lambda k: F.struct(F.least(k, part), F.greatest(k, part)))
    dealt = members.select("set_key", "tile", (F.col("main") == F.col("tile")).alias("own"), F.explode(others).alias("pair"))
    in_tiles = dealt.select("set_key", "own", F.xxhash64("tile", "pair").alias("group"))

    def uncovered(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _uncovered_pairs(pa.Table.from_batches(list(batches)), percent)

    met = members.groupBy("set_key").agg(F.first("main").alias("main"), F.collect_list("tile").alias("tiles"))
    mixed = tiles.join(sets, "set_key").groupBy("tile").agg(F.min("main").alias("a"), F.max("main").alias("b")).where("a <> b")
    pairs = (
        tiles.join(mixed.select("tile"), "tile", "left_semi")
        .join(met, "set_key")
        .groupBy(F.pmod("tile", F.lit(buckets)).alias("bucket"))
        .applyInArrow(uncovered, "a long, b long")
        .distinct()
    )
    alone = pairs.select(F.explode(F.array("a", "b")).alias("set_key"), F.lit(True).alias("own"), F.xxhash64("a", "b").alias("group"))
    groups = stored(in_tiles.unionByName(alone), "comparisons")

    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).sort_by([("group", "ascending"), ("set_key", "ascending")])
        group, keys, own = (table[n].to_numpy() for n in ("group", "set_key", "own"))
        texts, links = table["text"].combine_chunks(), []
        cuts = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group))
        for first, last in zip(cuts, cuts[1:]):
            at = first + np.unique(keys[first:last], return_index=True)[1]
            sets = [
                np.sort(found.shingles[a : a + n])
                for _, data, bounds in byte_chunks(texts.take(pa.array(at)))
                for found in [ShingleSets(data, bounds, words)]
                for a, n in zip(found.starts, found.sizes)
            ]
            order = sorted(range(len(at)), key=lambda k: len(sets[k]))
            found = connect_tile([sets[k] for k in order], own[at[order]], percent)
            links += [(keys[at[order[a]]], keys[at[order[b]]]) for a, b in found]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return (
        groups.join(_candidates(texts, rows, sets.select("set_key")), "set_key")
        .groupBy(F.pmod("group", F.lit(buckets)).alias("bucket"))
        .applyInArrow(compare, "a long, b long")
    )


def similar_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(row_key, doc_id, n_shingles, component): component is null for a text without words."""
    texts = _texts(docs, id_column, text_column)
    rows, rarity = _shingle_counts(texts, words)
    roots = components(linked_sets(texts, rows, rarity, words, percent))
    return rows.join(roots, rows["set_key"] == roots["node"], "left").select(
        "row_key", "doc_id", F.col("size").alias("n_shingles"), F.coalesce("root", "set_key").alias("component")
    )


def drop_similar(
    docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of similar texts: that with the smallest id (null last).

    Texts without words all stay. Rows that repeat in full stay or go together;
    remove exact copies first.
    """
    groups = stored(similar_groups(docs, words, percent, id_column, text_column).where("component is not null"), "similar")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    firsts = groups.groupBy("component").agg(F.min_by("row_key", order).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    gone = groups.join(firsts, "component").where("row_key <> first").select(F.col("row_key").alias("gone")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(id_column).cast("long"), F.col(text_column)).alias("key"))
    return rows.join(gone, rows["key"] == gone["gone"], "left_anti").select("row.*")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that link at 90 percent of their three-word shingles, named by their smallest id."""
    groups = stored(similar_groups(read_documents(spark, source_dir), 3, 90), "document-groups")
    names = groups.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("name"))
    return groups.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("name")).alias("component_id")
    )
