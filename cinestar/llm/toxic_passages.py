"""Toxic passages by maximum-scoring segment search.

Every word carries a score: the log-odds of appearing in a toxic rather than a
clean document, under Dirichlet priors, when that is surely high, and a
small fixed loss otherwise. Words that share a beginning share its evidence, so
unseen inflections count too. One linear scan finds all maximal passages of a
document. For clean documents the best passage's score follows an
extreme-value law whose scale grows with the number of words; its tail
probability makes documents of any length comparable, and a logistic curve
turns it into the document's score.

The lexicon and the curve are fitted on at most SAMPLE_ROWS labelled documents,
those with the smallest hashes; near copies among them with the same label
count once. Near copies agree in all of PRINTS_OF_BAND min-hashes of their
three-word shingles, in one of BANDS bands at least: nearly all pairs do that
share nine tenths of their shingles, and hardly any that share a third. Scores
look at the text only. A null or empty text has no passage and gets the lowest
score. Rows without a label, with a null one or with several take the largest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.llm.hashing import byte_chunks, mix
from cinestar.llm.jaccard_join import ShingleSets
from cinestar.llm.store import read_documents, stored

#: Most labelled documents that the lexicon and the curve are fitted on.
SAMPLE_ROWS = 20_000
#: Documents whose score is at least this are called toxic.
THRESHOLD = 0.7
#: Loss of a word that isn't in the lexicon.
LOSS = 0.05
#: Prior documents that a word is added to in each class.
PRIOR = 0.5
#: A word's log-odds must lie at least so many standard errors above LEAST_ODDS.
#: The gap to zero leaves out words that are merely common in a language or a
#: subject with more toxic documents.
SURE = 2.3
LEAST_ODDS = 1.0
#: Lengths of the beginnings that share evidence.
BEGINNINGS = (4, 5, 6)
#: Tail probability below which a passage is reported.
SIGNIFICANT = 0.01
BANDS, PRINTS_OF_BAND = 5, 6
_WORD, _GAP = re.compile(r"[^\W\d_]+"), re.compile(r"[\W\d_]")
_KNOWN_WORDS = 500_000
#: Characters after which a long text's words are scored before the next are split off.
_STRETCH = 1 << 20


def _features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


class WordScores(dict):
    """Scores of words, worked out when first met."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        score = self[word] = max((self.lexicon.get(f, 0.0) for f in _features(word)), default=0.0)
        return score


def maximal_segments(scores: list[tuple[int, float]], loss: float = LOSS) -> list[tuple[int, int, float]]:
    """(first word, last word, score) of all maximal-scoring passages.

    ``scores`` lists the places and scores of the positive words; every other
    word loses ``loss``. Each positive word starts a passage, which joins the
    nearest earlier one that began lower and ended lower for as long as there is
    one. Every passage remembers the nearest earlier one that began lower, so
    each is passed over once and the scan takes linear time.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    lower: list[int] = []  # nearest earlier passage that began lower; -1 for none
    total, last = 0.0, -1
    for place, score in scores:
        total -= loss * (place - last - 1)
        first, before = place, total
        total, last = total + score, place
        k = len(found) - 1
        while k >= 0:
            if found[k][2] >= before:
                k = lower[k]
            elif found[k][3] >= total:
                break
            else:
                first, before = found[k][0], found[k][2]
                below = lower[k]
                del found[k:], lower[k:]
                k = below
        found.append((first, place, before, total))
        lower.append(k)
    return [(first, place, after - before) for first, place, before, after in found]


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, the scale of clean documents' best scores, and the logistic curve."""

    lexicon: dict[str, float]
    scale: float
    intercept: float
    slope: float

    def tail(self, score: float, words: int) -> float:
        """Probability that a clean text of ``words`` words holds a passage scoring so much."""
        return -np.expm1(-self.scale * words * np.exp(-score)) if words and score > 0 else 1.0

    def score(self, tail: float) -> float:
        return float(1 / (1 + np.exp(-self.intercept - self.slope * _surprise(tail))))


def _surprise(tail: float) -> float:
    return min(12.0, -np.log10(max(tail, 1e-300)))


def _words(text: str) -> Iterator[list[str]]:
    """The words of a text in lower case, a stretch at a time."""
    text, at = text.lower(), 0
    while at < len(text):
        gap = _GAP.search(text, at + _STRETCH)
        end = gap.start() if gap else len(text)
        yield _WORD.findall(text, at, end)
        at = end


def _passages(text: str, scores: WordScores) -> tuple[int, list[tuple[int, int, float]]]:
    count, hits = 0, []
    for words in _words(text):
        hits += [(k, s) for k, s in enumerate([scores[w] for w in words], count) if s > 0]
        count += len(words)
    return count, maximal_segments(hits)


def _bands(texts: pa.Array) -> np.ndarray:
    """A fingerprint of each text's min-hashes in every band, one row a text."""
    found = []
    for _, data, bounds in byte_chunks(texts):
        sets = ShingleSets(data, bounds, 3)
        bands = np.zeros((len(sets.sizes), BANDS), np.uint64)
        some = np.flatnonzero(sets.sizes)
        for k in range(BANDS * PRINTS_OF_BAND if len(some) else 0):
            least = np.minimum.reduceat(mix(sets.shingles + mix(np.array([k + 1], np.uint64))), sets.starts[some])
            bands[some, k // PRINTS_OF_BAND] = mix(bands[some, k // PRINTS_OF_BAND] + least)
        found.append(bands)
    return np.concatenate(found) if found else np.zeros((0, BANDS), np.uint64)


def _labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """(text, toxic) of the labelled documents to learn from, without near copies of the same label."""
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = _bands(batch.column("text")).view(np.int64)
            yield batch.append_column("bands", pa.array(list(bands), pa.list_(pa.int64())))

    # Only the ids of the bounded sample are sent to every task.
    sample = docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    sample = stored(
        sample.mapInArrow(fingerprint, f"text string, toxic {dict(labels.dtypes)['toxic']}, bands array<long>").select(
            "*", F.xxhash64("text").alias("print"), F.monotonically_increasing_id().alias("row")
        ),
        "labelled-texts",
    )
    kept = sample.select("toxic", F.struct("print", "row", "bands").alias("one"))
    for band in range(BANDS):
        kept = kept.groupBy("toxic", F.col("one.bands")[band].alias("band")).agg(F.max("one").alias("one")).drop("band")
    return sample.join(F.broadcast(kept.select("one.row")), "row").select("text", "toxic")


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) and the texts of ``docs`` (doc_id, text)."""
    sample = stored(_labelled_sample(docs, labels, rows), "toxicity-sample")
    sizes = {bool(r["toxic"]): r["count"] for r in sample.groupBy("toxic").count().collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = set().union(*_words(text or ""))
                counts[bool(toxic)].update({f for w in words for f in _features(w)})
        if counts[True]:
            both = list(counts[True].keys() | counts[False].keys())
            for at in range(0, len(both), 50_000):
                part = both[at : at + 50_000]
                yield pa.RecordBatch.from_pydict(
                    {"feature": part, "toxic": [counts[True][f] for f in part], "clean": [counts[False][f] for f in part]}
                )
        elif counts[False]:
            part = list(counts[False])
            yield pa.RecordBatch.from_pydict(
                {"feature": part, "toxic": [0] * len(part), "clean": [counts[False][f] for f in part]}
            )

    toxic, clean = F.col("toxic") + PRIOR, F.col("clean") + PRIOR
    odds = F.log(toxic / (sizes.get(True, 0) + 2 * PRIOR)) - F.log(clean / (sizes.get(False, 0) + 2 * PRIOR))
    lexicon = (
        sample.select("text", F.col("toxic").cast("int").alias("toxic"))
        .mapInArrow(count, "feature string, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .select("feature", odds.alias("odds"), (odds - SURE * F.sqrt(1 / toxic + 1 / clean)).alias("least"))
        .where(F.col("least") >= LEAST_ODDS)
    )
    scores = WordScores({r["feature"]: r["odds"] for r in lexicon.collect()})

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_passages(t or "", scores) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([n for n, _ in found], pa.int64()),
                    pa.array([max((s for *_, s in p), default=0.0) for _, p in found], pa.float64()),
                    batch.column("toxic").cast(pa.int32()),
                ],
                ["words", "best", "toxic"],
            )

    fits = sample.mapInArrow(best, "words long, best double, toxic int").toPandas()
    quiet = fits[fits["toxic"] == 0]
    spread = float((quiet["words"] * np.exp(-quiet["best"])).sum())
    scale = max(1, len(quiet)) / max(1.0, spread)
    model = ToxicityModel(scores.lexicon, scale, 0.0, 0.0)
    surprise = np.array([_surprise(model.tail(s, n)) for s, n in zip(fits["best"], fits["words"])])
    intercept, slope = _logistic(surprise, fits["toxic"].to_numpy(float))
    return ToxicityModel(scores.lexicon, scale, intercept, slope)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, with a light ridge so that separable classes have one too."""
    design, weights = np.column_stack([np.ones(len(x)), x]), np.array([-3.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + ridge * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (y - p) - ridge * weights)
        weights = weights + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(max(weights[1], 0.0))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(doc_id, score, passages) of each document; a passage is (first word, last word, score)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(model.lexicon)
        for batch in batches:
            totals, passages = [], []
            for text in batch.column(1):
                words, found = _passages(text.as_py() or "", scores)
                tails = [model.tail(s, words) for *_, s in found]
                totals.append(model.score(min(tails, default=1.0)))
                passages.append(
                    [{"first": a, "last": b, "score": s} for (a, b, s), t in zip(found, tails) if t <= SIGNIFICANT]
                )
            kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.float64()), pa.array(passages, kind)], ["doc_id", "score", "passages"]
            )

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        score, "doc_id long, score double, passages array<struct<first: long, last: long, score: double>>"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that aren't toxic, all columns unchanged."""
    scores = WordScores(model.lexicon)

    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        kept = []
        for text in texts:
            words, found = _passages(text.as_py() or "", scores)
            kept.append(model.score(min((model.tail(s, words) for *_, s in found), default=1.0)) < threshold)
        return pa.array(kept, pa.bool_())

    return docs.where(clean(text_column))


def held_out(id_column: str = "doc_id"):
    """Whether a document's label is kept for testing."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    docs = read_documents(spark, source_dir)
    labels = spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet")
    model = fit_toxicity(docs.select("doc_id", "text"), labels.select("doc_id", "toxic").where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "passages"
    )
