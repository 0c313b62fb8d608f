"""Facts whose rows arrived on different nights.

A nightly run joins the rows of its own night only. A credit that lands days
after its film, a company link without its company yet, or a corrected revenue
leave the stored fact incomplete or outdated. Reconciling resolves the films
concerned against all landed rows and all stored dimensions, and puts the result
in force in place of their old facts.

Only the first time are that all films. Later, a film is concerned if a row of
it, of its cast or of its companies has landed since, or if a dimension has got
new rows for the film, one of its people or companies, or its release date. Rows
without a change time that land after the first time are not noticed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.plans.loads import PK_COLUMNS, RECONCILED, Warehouse, grown_warehouse, key_violations
from cinestar.plans.warehouse import StarBuild
from cinestar.schemas import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from cinestar.session import stored_once
from cinestar.sinks.tables import Load

MEASURES = ["popularity", "revenue", "vote_count", "vote_average"]
_PAIR = ["movie_id", "person_id", "company_id"]
#: Facts and unresolved combinations as they are stored, with their business keys.
COMBINATION_DDL = (
    f"movie_id bigint, person_id bigint, company_id bigint, release_date date, reason string, {WAREHOUSE_SCHEMAS['moviesfact']}"
)


def pair_changes(stored: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per movie_bk, the pairs of person and company that were added, corrected or removed.

    A pair is corrected if it stays and had a fact with measures it has no more.
    Rows are counted on both sides by their values, so no film is joined with itself.
    """
    sides = stored.withColumn("old", F.lit(1)).unionByName(wanted.withColumn("old", F.lit(0)))
    by_value = sides.groupBy(*_PAIR, *MEASURES).agg(F.max("old").alias("was"), F.min("old").alias("outdated"))
    pairs = by_value.groupBy(*_PAIR).agg(
        (F.max("was") == 1).alias("was"), (F.min("outdated") == 0).alias("stays"), (F.max("outdated") == 1).alias("outdated")
    )
    return (
        pairs.groupBy(F.col("movie_id").alias("movie_bk")).agg(
            F.count_if(~F.col("was")).alias("added"),
            F.count_if(F.col("was") & F.col("stays") & F.col("outdated")).alias("corrected"),
            F.count_if(~F.col("stays")).alias("removed"),
        )
        .where("added + corrected + removed > 0")
    )


def _concerned_movies(wh: Warehouse, load: Load) -> DataFrame | None:
    """(movie_id) of the films whose facts may have changed since they were last
    reconciled; None for all."""
    done = wh.tables.rows(RECONCILED)
    batches = {} if done is None else {r["name"]: r["ts"] for r in done.collect()}
    if not batches:
        return None
    since, latest = max(batches.values()), max(t for _, t in wh.landed.totals().values() if t is not None)
    ids = [wh.landed.changed(t, since, latest).select("movie_id") for t in ("movie", "movie_cast", "movie_company")]
    fresh = [b for b in load.batches(*PK_COLUMNS) if b not in batches]
    if fresh:
        new = lambda table, key, name: load.read(table, fresh).select(F.col(key).alias(name)).distinct()
        ids += [
            new("moviedim", "movie_bk", "movie_id"),
            wh.src["movie_cast"].join(new("persondim", "person_bk", "person_id"), "person_id", "left_semi").select("movie_id"),
            wh.src["movie_company"].join(new("productiondim", "production_bk", "company_id"), "company_id", "left_semi").select("movie_id"),
            wh.src["movie"].join(new("datedim", "date_date", "release_date"), "release_date", "left_semi").select("movie_id"),
        ]
    return stored_once(reduce(DataFrame.unionByName, ids).where("movie_id is not null").distinct(), "concerned_movies")


def reconcile_facts(wh: Warehouse) -> DataFrame:
    """Make the stored fact hold exactly one row for each combination that
    resolves; returns movie_bk, added, corrected and removed of changed films.

    Dimensions stay as they are. Readers see the old fact or the new one. The
    keys of the new fact are checked against the dimensions before it comes into
    force.
    """
    wh.landed.update()
    load = wh.tables.load()
    movies = _concerned_movies(wh, load)
    batch = f"r{load.after:06d}"
    stored = load.read("moviesfact", ddl=COMBINATION_DDL).unionByName(load.read("unresolved_facts", ddl=COMBINATION_DDL))
    src, kept = wh.src.pinned(), None
    if movies is not None:
        src = src.with_tables(**{t: src[t].join(movies, "movie_id", "left_semi") for t in ("movie", "movie_cast", "movie_company")})
        kept = stored.join(movies, "movie_id", "left_anti")
        stored = stored.join(movies, "movie_id", "left_semi")
    combinations = StarBuild(src).fact_combinations({t: load.read(t) for t in PK_COLUMNS})
    wanted = stored_once(combinations.select(*stored.columns), "reconciled_facts")
    resolved = lambda rows: rows.where("reason is null")
    changes = pair_changes(resolved(stored).select(*_PAIR, *MEASURES), resolved(wanted).select(*_PAIR, *MEASURES))

    load.write("fact_changes", changes, batch)
    if not _same_rows(stored, wanted):
        load.drop("moviesfact")
        load.drop("unresolved_facts")
        rows = wanted if kept is None else wanted.unionByName(kept)
        load.write_split(rows, F.col("reason").isNull(), ("moviesfact", "unresolved_facts"), batch)
        _check_references(load)
    wh.commit_control(load, RECONCILED, load.batches(*PK_COLUMNS))
    return wh.tables.read("fact_changes", [batch])


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two frames hold the same rows equally often, told by count and sum of fingerprints."""
    columns = a.columns
    digest = F.xxhash64(*columns, *[F.isnull(c) for c in columns]).cast("decimal(38,0)")
    totals = [frame.agg(F.count("*"), F.sum(digest)).first() for frame in (a, b)]
    return totals[0] == totals[1]


def _check_references(load: Load) -> None:
    """Fail if a fact points to a dimension row that doesn't exist."""
    violations = key_violations({table: load.read(table) for table in WAREHOUSE_TABLES})
    lost = violations.where("table_name = 'moviesfact'").first()
    if lost is not None:
        raise ValueError(f"facts point to missing dimension rows, such as {lost['column_name']} {lost['value']}")


def reconcile_stored_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the fact of a warehouse that grew by a night; its changes per film."""
    return reconcile_facts(grown_warehouse(spark, source_dir))
