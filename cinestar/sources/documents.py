"""Staged documents: a document store stand-in on JSON lines.

Staging keeps each batch as documents. Readers declare the schema they
expect: fields pick by name, absent fields give NULL, undeclared fields are
ignored, and text is coerced to the declared type (ids written as text become
integers). Nested documents are read by dotted paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_documents(df: DataFrame, path: str) -> None:
    """Replace the collection at ``path`` with ``df`` as JSON documents
    (NULL fields are omitted, as a document store does)."""
    df.write.mode("overwrite").option("ignoreNullFields", "true").json(path)


def _coerce(c: Column, target: T.DataType) -> Column:
    if isinstance(target, T.StringType):
        return c
    if isinstance(target, T.ArrayType):
        # Documents inside the list come out as JSON text.
        texts = F.from_json(c, "array<string>")
        return texts if isinstance(target.elementType, T.StringType) else F.transform(texts, lambda x: _coerce(x, target.elementType))
    return c.try_cast(target)


def read_declared(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read documents by a declared schema, coercing text to declared types."""
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in declared.fields])
    raw = spark.read.schema(as_text).json(path)
    return raw.select(*[_coerce(F.col(f.name), f.dataType).alias(f.name) for f in declared.fields])


def extract_paths(docs: DataFrame, doc_col: str, paths: dict[str, tuple[str, T.DataType | None]]) -> DataFrame:
    """Pick values from JSON documents by dotted path.

    ``paths`` maps an output name to (dotted path, type); the path ``*`` is the
    whole document. Type None keeps the value as JSON text, which is how nested
    documents and lists come out; an array type gives the list's entries, with
    documents among them as JSON text. A missing step gives NULL, and so does a
    step into a list or a plain value.
    """
    cols = []
    for name, (path, dtype) in paths.items():
        steps = "" if path == "*" else "".join(f"['{step}']" for step in path.split("."))
        value = F.get_json_object(F.col(doc_col), "$" + steps)
        cols.append((value if dtype is None else _coerce(value, dtype)).alias(name))
    return docs.select(*cols)
