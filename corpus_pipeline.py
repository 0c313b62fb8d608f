"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and is written as
Parquet, so a failed run loses one stage at most. All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.llm.exact_dedup import drop_exact_copies
from cinestar.llm.jaccard_join import drop_similar
from cinestar.llm.packing import default_tokenizer, pack, token_pieces
from cinestar.llm.secret_scan import redact_secrets
from cinestar.llm.store import read_documents, stored
from cinestar.llm.toxic_passages import drop_toxic, fit_toxicity, held_out


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Most bytes of texts that go to Python at once. Executors keep the memory of
#: their largest batches, so with long texts Spark's own bound costs them hundreds
#: of MB more from stage to stage.
BATCH_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(stage: Stage) -> Stage:
    """Let a stage's session send texts to Python in small batches, unless it has a bound of its own."""

    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
        if spark.conf.get(_BATCH_SETTING, None) is None:
            spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
        return stage(spark, docs, source_dir)

    return bounded


@small_batches
def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from ``labels``, doesn't reject."""
    labels = spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    return drop_toxic(docs, fit_toxicity(docs.select("doc_id", "text"), labels.where(~held_out())))


@small_batches
def remove_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group with the same text but for white space."""
    return drop_exact_copies(docs)


@small_batches
def remove_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_similar(docs)


@small_batches
def remove_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


@small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where the tokens of each document go in the training sequences."""
    return pack(token_pieces(docs, default_tokenizer()))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_copies", remove_exact_copies),
    ("near_copies", remove_near_copies),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table under ``source_dir``."""
    docs = read_documents(spark, source_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"corpus-{name.replace('_', '-')}")
    return docs
