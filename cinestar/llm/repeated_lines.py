"""Lines that many documents share, such as menus, notices and signatures, kept once.

Every document is split into lines, and each line is brought to a key: white
space at both ends goes and A-Z become lower case. Keys are hashed, the
documents that hold each hash are counted, and lines of keys found in too many
documents are dropped, but for the one document with the largest id. What is
left of each document is put together again by position.

A document is known by its id. A null text is empty and has one empty line. Rows
that share an id count as one document, rows without id likewise, as one with the
smallest id of all; each row is still cleaned by itself. Only DataFrame functions
are used, so texts never leave Spark's own memory.
"""

from __future__ import annotations

from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.llm.store import read_documents, stored

_WHITE_SPACE = " \t\n\x0b\x0c\r"
#: The id that rows without one get.
_NO_ID = -(1 << 63)
#: Keys with more than one in this many of all lines are joined by broadcast, so
#: there are no more of them than this number.
_FREQUENT = 2_000

#: What ``document_lines`` returns, as SQL over the table of documents.
LINES_SQL = Path(__file__).with_name("repeated_lines.sql").read_text()


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(_WHITE_SPACE))
    # lower() is many times faster, and the same for ASCII text.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, ascii_uppercase, ascii_lowercase)
    )


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def repeated_line_places(docs: DataFrame, documents: int = 3, points: int = 20) -> DataFrame:
    """(id, text_hash, dropped): the places of the lines to drop, from 0, for each
    text of ``docs`` (id, text) that has any.

    Keys of at least ``points`` code points that occur in at least ``documents``
    documents go, except from the largest id that holds them.
    """
    keys = (
        docs.select("id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("place", "line"))
        .select("id", "text_hash", "place", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= points)
    )
    lines = stored(keys.select("id", "text_hash", "place", F.unhex(F.md5("key")).alias("key")), "line-keys")
    counted = (
        lines.groupBy("key", "id").agg(F.count(F.lit(1)).alias("lines"))
        .groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("last"), F.sum("lines").alias("lines"))
    )
    repeated = stored(counted.where(F.col("documents") >= documents), "repeated-lines")
    least = lines.count() // _FREQUENT
    dropped = []
    for keys, hint in ((repeated.where(F.col("lines") > least), F.broadcast), (repeated.where(F.col("lines") <= least), lambda x: x)):
        dropped.append(lines.join(hint(keys.select("key", "last")), "key").where("id <> last").select("id", "text_hash", "place"))
    return dropped[0].unionByName(dropped[1]).groupBy("id", "text_hash").agg(F.collect_set("place").alias("dropped"))


def drop_repeated_lines(
    docs: DataFrame, documents: int = 3, points: int = 20, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(row, n_lines, n_dropped, kept): each row of ``docs`` as a struct, its
    lines before dropping, how many were dropped, and the text that is left."""
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    # Stored, so that adaptive execution can split rows that share an id.
    places = stored(repeated_line_places(rows.select("id", "text"), documents, points), "dropped-lines")
    lines = _lines(F.col("text"))
    left = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped")), lambda place: F.get(F.col("lines"), place)
    )
    return (
        rows.withColumn("text_hash", F.xxhash64("text"))
        .join(places, ["id", "text_hash"], "left")
        .withColumn("lines", lines)
        .select(
            "row",
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
            F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("kept"),
        )
    )


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """What dropping repeated lines leaves of the whole documents table: doc_id,
    n_lines, n_dropped and kept_sha256."""
    return drop_repeated_lines(read_documents(spark, source_dir)).select(
        F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )
