"""Language-model scores of a hierarchical Pitman-Yor model.

Every token has a context: the word before it in its text, or the start of the
text. Each context is a Chinese restaurant whose customers are the tokens seen in
it. All restaurants share one parent, whose customers are their tables, and the
parent falls back on a uniform choice among the training words and one unknown word.

The seating is sampled by Gibbs. All customers of a restaurant meet in one task,
which draws its tables anew in each sweep. Only the contexts that make up
SPREAD_SHARE of the tokens are too large for that: their dishes are dealt over all
tasks, and each task estimates such a restaurant's tables from its random share.
The parent's probabilities are estimated in the same way within a sweep. Predictive
probabilities take averages over the later sweeps, with exact totals of every
restaurant and of the parent, so they add up to one.

Nothing in the driver grows with the corpus but the two numbers of each context
that is dealt over all tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.llm.chunks import NO_ID, Chunk, chunked
from cinestar.llm.hashing import mix, word_hashes
from cinestar.llm.store import read_documents, stored

#: Contexts with this share of the tokens are dealt over all tasks.
SPREAD_SHARE = 1 / 400
#: Sweeps before the first sample, samples, and the restaurants' strength.
BURN_IN, SAMPLES, STRENGTH = 2, 3, 5.0
_CHUNK = 12 << 20
#: Stand for the start and the end of a text among the fingerprints of words.
_START, _END = np.uint64(0), np.uint64(1)
_PAIRS = "bucket long, chunk long, names binary, contexts binary, words binary, counts binary"
_SEATED = (
    "bucket long, chunk long, weights binary, customers binary, discounts binary, "
    "words binary, tables binary, counts binary, totals array<double>"
)
_PARENTS = "bucket long, chunk long, known binary, parents binary, totals array<double>"


def _packed(values: np.ndarray) -> bytes:
    """Numbers compressed with their first bytes together, then their second ones, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return zstandard.ZstdCompressor(level=1).compress(planes) if planes else b""


def _unpacked(packs: list[bytes], kind: type) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    planes = [np.frombuffer(zstandard.decompress(pack) if pack else b"", np.uint8).reshape(size, -1) for pack in packs]
    return [np.ascontiguousarray(p.T).view(kind).ravel() for p in planes]


def _joined(packs: list[bytes], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *_unpacked(packs, kind)])


def _batch(ddl: str, **columns: list) -> pa.RecordBatch:
    """Columns of a declared table; those not given are null."""
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<double>": pa.list_(pa.float64())}
    fields = [field.split(" ") for field in ddl.split(", ")]
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns.get(name, [None] * rows), kinds[kind]) for name, kind in fields], [name for name, _ in fields]
    )


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each fingerprint; buckets follow the order of the fingerprints."""
    return (hashes >> np.uint64(32)).astype(np.int64) * buckets >> 32


class Tokens:
    """The tokens of a chunk: words in lower case and one end for each text."""

    def __init__(self, chunk: Chunk, fold: tuple[int, int]):
        parts = [word_hashes(data, bounds) for _, _, data, bounds in chunk.parts()]
        counts = np.concatenate([np.zeros(0, np.int64), *(c for _, c in parts)])
        hashes = np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in parts)])
        self.hashes = np.insert(hashes, np.cumsum(counts), _END)
        self.sizes = counts + 1
        self.starts = np.cumsum(self.sizes) - self.sizes
        modulus, remainder = fold
        self.held_out = np.array(
            [i != NO_ID and zlib.crc32(str(i).encode()) % modulus == remainder for i in chunk.doc_ids.tolist()], bool
        )
        self.training = np.repeat(~self.held_out, self.sizes)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(names, each token's name, different (context, name) pairs as one number, each token's pair).

        Names are the sorted fingerprints of the start and the different words; a
        pair is the context's place among them times their number, plus the word's.
        """
        names, name = np.unique(np.append(_START, self.hashes), return_inverse=True)
        both = name[:-1] * len(names)
        both[self.starts] = 0
        both += name[1:]
        pairs, pair = np.unique(both, return_inverse=True)
        return names, name[1:], pairs, pair


class Tables:
    """How the pairs of a chunk are dealt over the buckets.

    ``order`` sorts the pairs by bucket, and ``cuts`` bounds each bucket in it. A
    bucket holds whole contexts, but for the ``spread`` ones, whose pairs are dealt singly.
    """

    def __init__(self, names: np.ndarray, pairs: np.ndarray, spread: np.ndarray, buckets: int):
        self.context, self.word = np.divmod(pairs, len(names))
        dealt = np.isin(names, spread)[self.context]
        keys = names[self.context]
        keys[dealt] = mix(keys[dealt] + names[self.word[dealt]])
        bucket = _bucket(mix(keys), buckets)
        self.order = np.argsort(bucket, kind="stable")
        self.cuts = np.searchsorted(bucket[self.order], np.arange(buckets + 1))
        self.bucket = bucket


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a run of rows that are equal in all columns begins."""
    begins = np.ones(len(columns[0]), bool)
    begins[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return begins


def common_words(chunks: DataFrame, fold: tuple[int, int], share: float) -> tuple[np.ndarray, int]:
    """(sorted fingerprints of the words that make up ``share`` of the training tokens, training tokens)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = Tokens(Chunk.of(row), fold)
                words, counts = np.unique(tokens.hashes[tokens.training], return_counts=True)
                # Words below a tenth of the share here are left out of the sum; the total goes under the end's number.
                often = (counts >= share / 10 * counts.sum()) & (words != _END)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.append(words[often], _END).view(np.int64)),
                        pa.array(np.append(counts[often], counts.sum()).astype(np.int64)),
                    ],
                    ["word", "n"],
                )

    counts = chunks.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "common-words")
    total = (counts.where(F.col("word") == int(_END)).agg(F.sum("n")).first()[0]) or 0
    rows = counts.where((F.col("word") != int(_END)) & (F.col("n") >= share * total)).select("word").collect()
    return np.sort(np.array([r[0] for r in rows], np.int64).view(np.uint64)), int(total)


def _seat(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that ``customers`` of each dish take when seated one after another.

    ``opening`` is the weight of a new table. Once many customers sit, those
    that come are seated in groups of an eighth of the crowd, within which the
    odds hardly move.
    """
    tables = (customers > 0).astype(np.float64)
    open_ = np.flatnonzero(customers > 1)
    seated = 1
    while len(open_):
        group = max(1, seated // 8)
        weight = opening[open_]
        chance = weight / (weight + seated - discount * tables[open_])
        coming = np.minimum(group, customers[open_] - seated)
        tables[open_] += rng.binomial(coming.astype(np.int64), chance)
        seated += group
        open_ = open_[customers[open_] > seated]
    return tables


def _discount(counts: np.ndarray) -> float:
    once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    return float(np.clip(once / (once + 2 * twice), 0.1, 0.95)) if once else 0.5


def sample_restaurants(
    word: np.ndarray, context: np.ndarray, customers: np.ndarray, spread: np.ndarray, shares: int, seed: int
) -> tuple[np.ndarray, float]:
    """Average tables of the (word, context) pairs of one of ``shares`` random shares, and their discount.

    Restaurants are whole but for those that ``spread`` marks, of which the share holds some dishes.
    """
    rng = np.random.default_rng(seed)
    discount = _discount(customers)
    tables = (customers > 0).astype(np.float64)
    average = np.zeros(len(word))
    scale = np.where(spread, shares, 1)
    for sweep in range(BURN_IN + SAMPLES):
        held = np.bincount(context, weights=tables, minlength=len(spread)) * scale
        guests = np.bincount(word, weights=tables)
        # A pair's own tables are there for sure; those of its word elsewhere are estimated from this share.
        parent = (guests[word] - tables + tables / shares) / max(1.0, guests.sum())
        tables = _seat(customers, (STRENGTH + discount * held)[context] * parent, discount, rng)
        if sweep >= BURN_IN:
            average += tables / SAMPLES
    return average, discount


def score_texts(
    docs: DataFrame,
    fold: tuple[int, int] = (7, 2),
    share: float = SPREAD_SHARE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scores of all ``docs`` under a model of those outside the held-out fold.

    A document is held out when the CRC-32 of its id as text leaves
    ``fold[1]`` when divided by ``fold[0]``; a null id is never held out, and a
    null text has its end token alone. ``score`` and ``base_score`` are log10
    probabilities, of this model and of single words with one added to each count.
    Contexts with a ``share`` of the tokens are dealt over all tasks.
    """
    chunks = chunked(docs, _CHUNK, id_column, text_column)
    buckets = max(8, chunks.count())
    common, train_tokens = common_words(chunks, fold, share)
    spread = np.append(_START, common)

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = Tokens(Chunk.of(row), fold)
                names, name, pairs, pair = tokens.pairs()
                counts = np.bincount(pair[tokens.training], minlength=len(pairs)).astype(np.uint32)
                del tokens, name, pair
                dealt = Tables(names, pairs, spread, buckets)
                for bucket, (a, b) in enumerate(zip(dealt.cuts, dealt.cuts[1:])):
                    mine = dealt.order[a:b]
                    used, place = np.unique(np.append(dealt.context[mine], dealt.word[mine]), return_inverse=True)
                    place = place.astype(np.uint32)
                    packs = {"names": names[used], "contexts": place[: b - a], "words": place[b - a :], "counts": counts[mine]}
                    yield _batch(_PAIRS, bucket=[bucket], chunk=[row["chunk"]], **{k: [_packed(v)] for k, v in packs.items()})

    def seat(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        number = rows[0]["bucket"]
        own = _unpacked([row["names"] for row in rows], np.uint64)
        names, name = np.unique(np.concatenate([*own, spread]), return_inverse=True)
        sizes = [len(x) for x in own]
        firsts = np.cumsum(sizes) - sizes
        named = lambda column: [name[at + x] for at, x in zip(firsts, _unpacked([row[column] for row in rows], np.uint32))]
        contexts = named("contexts")
        ends = np.cumsum([len(x) for x in contexts])
        context = np.concatenate(contexts)
        pairs, pair = np.unique(context * len(names) + np.concatenate(named("words")), return_inverse=True)
        customers = np.bincount(pair, weights=_joined([row["counts"] for row in rows], np.uint32), minlength=len(pairs)).astype(np.int64)
        host, word = np.divmod(pairs, len(names))
        tables, discount = sample_restaurants(word, host, customers, np.isin(names, spread), buckets, number)
        total = lambda by, values: np.bincount(by, weights=values, minlength=len(names))

        guests, seen = total(word, tables), total(word, customers)
        used = np.flatnonzero(seen)
        cuts = np.searchsorted(_bucket(names[used], buckets), np.arange(buckets + 1))
        for target, (a, b) in enumerate(zip(cuts, cuts[1:])):
            mine = used[a:b]
            packs = {"words": names[mine], "tables": guests[mine].astype(np.float32), "counts": seen[mine].astype(np.int64)}
            yield _batch(_SEATED, bucket=[target], **{k: [_packed(v)] for k, v in packs.items()})

        crowd, discounts = total(host, customers), discount * total(host, tables)
        place = np.searchsorted(names, spread)
        yield _batch(_SEATED, bucket=[None], totals=[np.append(crowd[place], discounts[place]).tolist()])
        weights = (customers - discount * tables).astype(np.float32)
        for row, hosts, end in zip(rows, contexts, ends):
            asked = hosts[_runs(hosts)]
            packs = {
                "weights": weights[pair[end - len(hosts) : end]],
                "customers": crowd[asked].astype(np.int64),
                "discounts": discounts[asked].astype(np.float32),
            }
            yield _batch(_SEATED, bucket=[number], chunk=[row["chunk"]], **{k: [_packed(v)] for k, v in packs.items()})

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = np.unique(Tokens(Chunk.of(row), fold).hashes)
                cuts = np.searchsorted(_bucket(words, buckets), np.arange(buckets + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(buckets)),
                        pa.array(np.full(buckets, row["chunk"], np.int64)),
                        pa.array([_packed(words[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    ],
                    ["bucket", "chunk", "words"],
                )

    def seat_parent(asked: pa.Table, served: pa.Table) -> pa.Table:
        rows, tables = asked.to_pylist(), served.to_pylist()
        words, word = np.unique(_joined([row["words"] for row in tables], np.uint64), return_inverse=True)
        total = lambda column, kind: np.bincount(word, weights=_joined([row[column] for row in tables], kind), minlength=len(words))
        guests, known = total("tables", np.float32), total("counts", np.int64).astype(np.int64)
        customers = np.floor(guests + 1e-3).astype(np.int64)
        discount = _discount(customers)
        opening = np.full(len(words), STRENGTH / (buckets * len(words) + 1))
        upper = discount * _seat(customers, opening, discount, np.random.default_rng(rows[0]["bucket"] if rows else 0))
        found = {"bucket": [None], "chunk": [None], "known": [None], "parents": [None], "totals": [[guests.sum(), upper.sum(), len(words)]]}
        parents = np.append(guests - upper, 0).astype(np.float32)
        known = np.append(known, 0)
        for row in rows:
            (own,) = _unpacked([row["words"]], np.uint64)
            place = np.searchsorted(words, own)
            place[np.append(words, _START)[place] != own] = len(words)
            answer = {"bucket": row["bucket"], "chunk": row["chunk"], "known": _packed(known[place]), "parents": _packed(parents[place])}
            for column, values in found.items():
                values.append(answer.get(column))
        return pa.Table.from_batches([_batch(_PARENTS, **found)])

    def summed(answers: DataFrame, count: int) -> np.ndarray:
        sums = answers.select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
        totals = np.zeros(count)
        for row in sums:
            totals[row["pos"]] = row["n"]
        return totals

    seated = stored(chunks.mapInArrow(ask_pairs, _PAIRS).groupBy("bucket").applyInArrow(seat, _SEATED), "restaurants")
    parents = stored(
        chunks.mapInArrow(ask_words, "bucket long, chunk long, words binary").groupBy("bucket")
        .cogroup(seated.where("words is not null").select("bucket", "words", "tables", "counts").groupBy("bucket"))
        .applyInArrow(seat_parent, _PARENTS),
        "parents",
    )
    spread_customers, spread_discounts = summed(seated, 2 * len(spread)).reshape(2, -1)
    guests, discount, types = summed(parents, 3)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        answers = right.sort_by("bucket").to_pylist()
        told = lambda column, kind: _joined([row[column] for row in answers if row[column] is not None], kind)
        tokens = Tokens(chunk := Chunk.of(left.to_pylist()[0]), fold)
        names, name, pairs, pair = tokens.pairs()
        # The start is the first name; it is never asked for as a word.
        known = np.append(0, told("known", np.int64))
        parent = (np.append(0, told("parents", np.float32)) + (STRENGTH + discount) / (types + 1)) / (STRENGTH + guests)
        dealt = Tables(names, pairs, spread, buckets)
        context, word = dealt.context[dealt.order], dealt.word[dealt.order]
        run = np.cumsum(_runs(context, dealt.bucket[dealt.order])) - 1
        customers, discounts = told("customers", np.int64)[run].astype(np.float64), told("discounts", np.float32)[run].astype(np.float64)
        place = np.minimum(np.searchsorted(spread, names), len(spread) - 1)
        everywhere = (spread[place] == names)[context]
        customers[everywhere] = spread_customers[place[context[everywhere]]]
        discounts[everywhere] = spread_discounts[place[context[everywhere]]]
        chance = np.empty(len(pairs))
        chance[dealt.order] = (told("weights", np.float32) + (STRENGTH + discounts) * parent[word]) / (STRENGTH + customers)
        base = np.log10((known + 1) / (train_tokens + types + 1))
        per_text = lambda values: np.add.reduceat(values, tokens.starts)
        return pa.table(
            {
                "doc_id": chunk.ids(),
                "held_out": tokens.held_out,
                "n_tokens": tokens.sizes,
                "n_known": per_text((known > 0).astype(np.int64)[name]),
                "train_tokens": np.full(len(tokens.sizes), train_tokens),
                "base_score": per_text(base[name]),
                "score": per_text(np.log10(chance)[pair]),
            }
        )

    answers = seated.select("bucket", "chunk", "weights", "customers", "discounts").unionByName(
        parents.select("bucket", "chunk", "known", "parents"), allowMissingColumns=True
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(answers.where("chunk is not null").groupBy("chunk"))
        .applyInArrow(
            score,
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )


def perplexity(scores: DataFrame) -> DataFrame:
    """Perplexity per token of the training and the held-out documents, under the model and the base."""
    per_token = lambda column: F.pow(F.lit(10.0), -F.sum(column) / F.sum("n_tokens"))
    return scores.groupBy("held_out").agg(per_token("score").alias("perplexity"), per_token("base_score").alias("base_perplexity"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return score_texts(read_documents(spark, source_dir))
