"""Reference-list feeds: country, department, gender, genre, language, language_role.

Each feed is delivered as text files of one format: JSON lines (country,
department), XML with one ``<row>`` element per record (gender, genre), or CSV
with a header line (language, language_role). Later files of a feed repeat ids
with new names and add ids.

Two entry points share one parsing rule set:

* ``parse_feed_lines`` works on delivered lines kept as rows
  (feed, file_name, landed_at, line_no, line) and parses them with
  ``from_json`` / ``from_xml`` / ``from_csv``; ``conform_lookups`` and
  ``feed_rejects`` build on it.
* ``read_feed_files`` reads a folder of delivered files with Spark's JSON, XML
  or CSV data source and a declared schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinestar.functions.coerce import parse_long_text


@dataclass(frozen=True)
class FeedSpec:
    """Format and field names of one reference feed."""

    name: str
    fmt: str  # json | xml | csv
    id_field: str
    code_field: str | None
    name_field: str

    @property
    def fields(self) -> list[str]:
        return [f for f in (self.id_field, self.code_field, self.name_field) if f]


# The six reference feeds with their file format and field names.
FEEDS: dict[str, FeedSpec] = {
    "country": FeedSpec("country", "json", "country_id", "country_iso_code", "country_name"),
    "department": FeedSpec("department", "json", "department_id", None, "department_name"),
    "gender": FeedSpec("gender", "xml", "gender_id", None, "gender"),
    "genre": FeedSpec("genre", "xml", "genre_id", None, "genre_name"),
    "language": FeedSpec("language", "csv", "language_id", "language_code", "language_name"),
    "language_role": FeedSpec("language_role", "csv", "role_id", None, "language_role"),
}
FEED_NAMES: tuple[str, ...] = tuple(FEEDS)

_CORRUPT = "_corrupt_record"


def _record_schema(spec: FeedSpec, with_corrupt: bool = True) -> T.StructType:
    fields = [T.StructField(f, T.StringType()) for f in spec.fields]
    if with_corrupt:
        fields.append(T.StructField(_CORRUPT, T.StringType()))
    return T.StructType(fields)


def _typed(spec: FeedSpec, rec: str) -> dict:
    """id (raw text and parsed), code and name from a parsed record struct."""
    code = F.col(f"{rec}.{spec.code_field}") if spec.code_field else F.lit(None).cast("string")
    return {
        "id_text": F.col(f"{rec}.{spec.id_field}"),
        "id": parse_long_text(F.col(f"{rec}.{spec.id_field}")),
        "code": code,
        "name": F.col(f"{rec}.{spec.name_field}"),
    }


def _parse_format(lines: DataFrame, specs: list[FeedSpec]) -> DataFrame:
    """Parse the lines of feeds that share one format."""
    fmt = specs[0].fmt
    parts = []
    for spec in specs:
        rows = lines.where(F.col("feed") == spec.name)
        schema = _record_schema(spec)
        opts = {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE"}
        if fmt == "json":
            is_record = F.trim(F.col("line")) != ""
            parsed = F.from_json("line", schema, opts)
        elif fmt == "xml":
            is_record = F.ltrim(F.col("line")).startswith("<row>") | F.ltrim(F.col("line")).startswith("<row ")
            parsed = F.from_xml("line", schema, {**opts, "ignoreSurroundingSpaces": "false"})
        else:
            # The first line of every CSV file is its header.
            is_record = (F.col("line_no") > 1) & (F.col("line") != "")
            ddl = ", ".join(f"{f} string" for f in [*spec.fields, _CORRUPT])
            parsed = F.from_csv("line", ddl, opts)
        rec = (
            rows.where(is_record)
            .withColumn("_rec", parsed)
            .withColumn(
                "parsed",
                F.col("_rec").isNotNull() & F.col(f"_rec.{_CORRUPT}").isNull(),
            )
        )
        parts.append(
            rec.select(
                "feed", "file_name", "landed_at", "line_no", "line", "parsed",
                *[F.when(F.col("parsed"), c).alias(name) for name, c in _typed(spec, "_rec").items()],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse delivered reference lines into records.

    Input: feed, file_name, landed_at, line_no, line. Output: one row per
    record (JSON line, XML ``<row>`` line, CSV line after the header) with
    ``parsed`` (a valid record of its format), ``id_text``, ``id`` (the id text
    stripped of surrounding blanks as a base-10 bigint, else NULL), ``code``
    and ``name``. JSON escapes and XML entities are decoded; all other text is
    kept exactly.
    """
    by_fmt: dict[str, list[FeedSpec]] = {}
    for spec in FEEDS.values():
        by_fmt.setdefault(spec.fmt, []).append(spec)
    parts = [_parse_format(lines, specs) for specs in by_fmt.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_records(records: DataFrame) -> DataFrame:
    """One record per (feed, id): latest ``landed_at``, then highest ``line_no``."""
    w = Window.partitionBy("feed", "id").orderBy(F.col("landed_at").desc(), F.col("line_no").desc())
    return records.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def conformed_records(lines: DataFrame) -> DataFrame:
    """Accepted records, latest per (feed, id), keeping their delivery order
    columns (landed_at, line_no) so later deliveries can be merged in."""
    rec = parse_feed_lines(lines).where(F.col("parsed") & F.col("id").isNotNull())
    return latest_records(rec.select("feed", "id", "code", "name", "landed_at", "line_no"))


def conform_lookups(lines: DataFrame) -> DataFrame:
    """One typed lookup row per (feed, id): the latest delivery wins.

    Records with an unparsable line or an id that is not a base-10 integer are
    dropped; among the rest, the record of the latest ``landed_at`` wins, then
    the highest ``line_no``.
    """
    return conformed_records(lines).select("feed", "id", "code", "name")


def feed_rejects(lines: DataFrame) -> DataFrame:
    """Records that cannot be loaded, with the reason: 'unparsable' when the
    line is not a valid record of its format, else 'bad_id'."""
    rec = parse_feed_lines(lines)
    return rec.where(~F.col("parsed") | F.col("id").isNull()).select(
        "feed",
        "file_name",
        "line_no",
        "line",
        F.when(~F.col("parsed"), F.lit("unparsable")).otherwise(F.lit("bad_id")).alias("reason"),
    )


def lookup(lookups: DataFrame, feed: str, id_name: str, name_name: str, code_name: str | None = None) -> DataFrame:
    """The conformed rows of one feed, renamed for a join: (id_name, name_name[, code_name])."""
    cols = [F.col("id").alias(id_name), F.col("name").alias(name_name)]
    if code_name:
        cols.append(F.col("code").alias(code_name))
    return lookups.where(F.col("feed") == feed).select(*cols)


# ---------------------------------------------------------------- file readers


def feed_reader(reader, spec: FeedSpec):
    """Configure a DataFrameReader or DataStreamReader for one feed's files.

    The schema is declared (all text, plus the corrupt-record column for JSON
    and XML), so no inference pass runs over the files.
    """
    if spec.fmt == "json":
        return (
            reader.format("json")
            .schema(_record_schema(spec))
            .option("columnNameOfCorruptRecord", _CORRUPT)
            .option("mode", "PERMISSIVE")
        )
    if spec.fmt == "xml":
        return (
            reader.format("xml")
            .schema(_record_schema(spec))
            .option("rowTag", "row")
            .option("ignoreSurroundingSpaces", "false")
            .option("columnNameOfCorruptRecord", _CORRUPT)
            .option("mode", "PERMISSIVE")
        )
    return reader.format("csv").schema(_record_schema(spec, with_corrupt=False)).option("header", "true")


def typed_feed_records(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Scanned feed rows to (feed, file_name, parsed, id, code, name)."""
    parsed = F.col(_CORRUPT).isNull() if _CORRUPT in raw.columns else F.lit(True)
    code = F.col(spec.code_field) if spec.code_field else F.lit(None).cast("string")
    return raw.select(
        F.lit(spec.name).alias("feed"),
        F.col("_metadata.file_name").alias("file_name"),
        parsed.alias("parsed"),
        parse_long_text(spec.id_field).alias("id"),
        code.alias("code"),
        F.col(spec.name_field).alias("name"),
    )


def read_feed_files(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read one feed's folder of delivered files into typed rows.

    One row per valid record (a JSON object line, an XML ``<row>`` element, a
    CSV line after the header): feed, file_name, id, code, name.
    """
    spec = FEEDS[feed]
    raw = feed_reader(spark.read, spec).load(path)
    return (
        typed_feed_records(raw, spec)
        .where(F.col("parsed"))
        .select("feed", "file_name", "id", "code", "name")
    )


def source_file_names(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Distinct input files behind a scan of each feed folder: (feed, file_name)."""
    parts = []
    for feed, path in paths.items():
        raw = feed_reader(spark.read, FEEDS[feed]).load(path)
        parts.append(
            raw.select(F.lit(feed).alias("feed"), F.col("_metadata.file_name").alias("file_name")).distinct()
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
