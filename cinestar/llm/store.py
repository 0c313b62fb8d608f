"""Intermediate tables of a run, written once under the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestar.session import new_work_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet in a fresh folder of this run and read it back.

    What follows starts from the files, so a lost executor costs no more than
    the tasks it was running.
    """
    path = f"{new_work_dir(frame.sparkSession, name)}/table"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table of documents (doc_id, text, lang, source, n_chars) under ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
