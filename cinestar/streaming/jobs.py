"""Streaming versions of the warehouse jobs.

All queries run with ``trigger(availableNow=True)``: they process what has
arrived, in as many micro-batches as the source limits allow, commit their
progress to the checkpoint and stop. Started again, they resume from the
checkpoint, so no input is read twice or missed.

* ``stream_cast_to_staging``: acting credits after the cast mark appended to
  staging through the exactly-once file sink.
* ``stream_movie_upserts``: movie change rows merged per micro-batch into a
  keyed snapshot; the merge is idempotent, so a replayed batch is harmless.
* ``stream_fact_append``: new acting credits (deduplicated in streaming state)
  joined to the fixed, already-resolved movie x company and person keys and
  appended to the fact.
* ``stream_change_counts_by_day``: per micro-batch partial counts by table,
  day and movie appended under the batch id; the report sums them, so late
  rows still count in their own day and no state has to be kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.operators.incremental import marks_by_name, ntz_literal
from cinestar.operators.lookups import highest_key
from cinestar.operators.merge import KeyedSnapshot
from cinestar.plans.warehouse import StarBuild, table_columns
from cinestar.schemas import LANDED_SCHEMAS, LANDED_TABLES, MARK_NAMES, WAREHOUSE_SCHEMAS
from cinestar.session import new_work_dir
from cinestar.sinks.tables import append_batch
from cinestar.sources.landed import load_sources
from cinestar.streaming.sources import read_table_stream, run_to_end

SALTS = 8


def cast_to_staging(spark: SparkSession, cast_path: str, mark, staging_path: str, checkpoint: str) -> None:
    """Append acting credits changed after ``mark`` to the staging table."""
    rows = read_table_stream(spark, cast_path, LANDED_SCHEMAS["movie_cast"])
    cond = F.col("indate").isNotNull()
    if mark is not None:
        cond = cond & (F.col("indate") > ntz_literal(mark))
    query = (
        rows.where(cond).writeStream.format("parquet")
        .option("path", staging_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def movie_upserts(spark: SparkSession, movie_path: str, snapshot: KeyedSnapshot, checkpoint: str) -> None:
    """Merge each micro-batch of movie change rows into ``snapshot``."""
    rows = read_table_stream(spark, movie_path, LANDED_SCHEMAS["movie"])
    query = (
        rows.writeStream.foreachBatch(lambda batch, _epoch: snapshot.merge(batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def fact_append(spark: SparkSession, cast_path: str, build: StarBuild, fact_path: str, checkpoint: str,
                keys_path: str) -> None:
    """Append fact rows for each acting credit not seen before.

    The dimensions, the current movies and their company links are resolved
    once, written, and read back as static inputs: one row per
    (movie, company) with the movie's keys and measures, and one row per
    person with its key. The stream only deduplicates credits and joins.
    """
    movie_keys = highest_key(build.moviedim, "movie_bk", "movie_pk")
    company_keys = highest_key(build.productiondim, "production_bk", "production_pk")
    date_keys = (build.datedim.where(F.col("date_date").isNotNull())
                 .groupBy("date_date").agg(F.max("date_pk").alias("date_sk")))
    movies = (
        build.current_movies.select("movie_id", "release_date", "popularity", "revenue", "vote_count", "vote_average")
        .join(movie_keys.withColumnRenamed("movie_bk", "movie_id"), "movie_id")
        .join(date_keys, F.col("release_date") == F.col("date_date"))
        .withColumnRenamed("movie_pk", "movie_sk")
    )
    companies = (
        build.sources["movie_company"].select("movie_id", "company_id").distinct()
        .join(company_keys.withColumnRenamed("production_bk", "company_id"), "company_id")
        .select("movie_id", F.col("production_pk").alias("production_sk"))
    )
    movie_side = movies.join(companies, "movie_id").drop("release_date", "date_date")
    movie_side.write.mode("overwrite").parquet(f"{keys_path}/movie_side")
    person_keys = highest_key(build.persondim, "person_bk", "person_pk").select(
        F.col("person_bk").alias("person_id"), F.col("person_pk").alias("person_sk"))
    person_keys.write.mode("overwrite").parquet(f"{keys_path}/person_keys")
    # Streams aren't re-planned as they run, so every movie's credits are dealt
    # over SALTS tasks, and a film with a huge cast can't fill one of them.
    movie_side = spark.read.parquet(f"{keys_path}/movie_side").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    person_keys = spark.read.parquet(f"{keys_path}/person_keys")

    credit_cols = ["movie_id", "person_id", "character_name", "gender_id", "cast_order"]
    credits = read_table_stream(spark, cast_path, LANDED_SCHEMAS["movie_cast"]).dropDuplicates(credit_cols) \
        .withColumn("salt", F.pmod(F.xxhash64(*credit_cols), F.lit(SALTS)).cast("int"))
    facts = (
        credits.join(person_keys, "person_id")
        .join(movie_side, ["movie_id", "salt"])
        .select(*table_columns("moviesfact"))
    )
    query = (
        facts.writeStream.format("parquet")
        .option("path", fact_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def change_counts(spark: SparkSession, paths: dict[str, str], counts_path: str, checkpoint: str) -> None:
    """Per micro-batch, count change rows by (table, day, movie) and append
    the partial counts under the batch id (a replayed batch replaces its own)."""
    streams = []
    for table, path in paths.items():
        df = read_table_stream(spark, path, LANDED_SCHEMAS[table])
        movie = F.col("movie_id") if "movie_id" in df.columns else F.lit(None).cast("bigint")
        streams.append(df.where(F.col("indate").isNotNull()).select(
            F.lit(table).alias("table_name"), F.to_date("indate").alias("day"), movie.alias("movie_id")))
    rows = streams[0]
    for s in streams[1:]:
        rows = rows.unionByName(s)

    def write_partials(batch: DataFrame, epoch: int) -> None:
        partial = batch.groupBy("table_name", "day", "movie_id").agg(F.count("*").alias("rows"))
        append_batch(partial, counts_path, f"{epoch:012d}")

    query = (
        rows.writeStream.foreachBatch(write_partials)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def daily_counts(partials: DataFrame) -> DataFrame:
    """Sum partial counts to one row per (table, day)."""
    return partials.groupBy("table_name", "day").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.when(F.col("table_name").isin("person", "production_company"), F.lit(None))
        .otherwise(F.count_distinct("movie_id")).cast("bigint").alias("movies"),
    )


# ---------------------------------------------------------------- jobs


def stream_cast_to_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    mark = marks_by_name(src["meta_data"]).get(MARK_NAMES["movie_cast"])
    work = new_work_dir(spark, "cast_stream")
    cast_to_staging(spark, src.path("movie_cast"), mark, f"{work}/staging/movie_cast", f"{work}/checkpoint")
    return spark.read.schema(LANDED_SCHEMAS["movie_cast"]).parquet(f"{work}/staging/movie_cast")


def stream_movie_upserts(spark: SparkSession, source_dir: str) -> DataFrame:
    work = new_work_dir(spark, "movie_stream")
    snapshot = KeyedSnapshot(spark, f"{work}/snapshot", ["movie_id"], LANDED_SCHEMAS["movie"])
    movie_upserts(spark, load_sources(spark, source_dir).path("movie"), snapshot, f"{work}/checkpoint")
    return snapshot.read()


def stream_fact_append(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    work = new_work_dir(spark, "fact_stream")
    fact_append(spark, src.path("movie_cast"), StarBuild(src), f"{work}/moviesfact", f"{work}/checkpoint",
                f"{work}/keys")
    return spark.read.schema(WAREHOUSE_SCHEMAS["moviesfact"]).parquet(f"{work}/moviesfact")


def stream_change_counts_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    work = new_work_dir(spark, "change_stream")
    change_counts(spark, {t: src.path(t) for t in LANDED_TABLES}, f"{work}/partials", f"{work}/checkpoint")
    partials = spark.read.schema("table_name string, day date, movie_id bigint, rows bigint, batch_id string") \
        .parquet(f"{work}/partials")
    return daily_counts(partials)
