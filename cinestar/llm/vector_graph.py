"""Nearest neighbours in robust-pruned directed graphs, one for each shard of the vectors.

A shard's graph grows in batches: greedy searches from the entry point propose
neighbours of the new vectors, and relaxed distance pruning keeps those that no
kept neighbour is much closer to, so edges point in diverse directions. A beam
search then finds each query's candidates in every shard, and their exact
distances in double precision decide.

Every vector is indexed. Equal vectors share one place in a graph, because
pruning would part them; of their ids only the smallest can ever be among the
nearest, so each place keeps as many as are asked for. Vectors that are null,
all zero, or hold null or non-finite numbers, and rows without an id take no
part; rows that repeat an id and its vector count once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors of a shard. A search costs nearly the same in a small shard as in a large one, and every query visits all.
SHARD_VECTORS = 25_000
#: Edges that pruning keeps, edges from which a vertex is pruned again, beams of building and searching, and pruning slack.
EDGES, MOST_EDGES, BUILD_BEAM, SEARCH_BEAM, SLACK = 32, 48, 64, 200, 1.2
#: Vertices that a search expands at a time, and queries searched together.
_STEP, _TOGETHER = 4, 512


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of a[k] to each row of b[k]."""
    return np.maximum(0, (a * a).sum(-1)[:, None] - 2 * np.einsum("kd,knd->kn", a, b) + (b * b).sum(-1))


class VectorGraph:
    """A directed graph over the rows of ``vectors``, searched from row 0."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        size = len(vectors)
        #: Neighbours of each vertex; -1 fills up.
        self.edges = np.full((size, MOST_EDGES), -1, np.int32)
        done = min(size, 1)
        while done < size:
            batch = np.arange(done, min(size, done + max(1, min(done, 256))))
            near, _ = self.search(self.vectors[batch], BUILD_BEAM, done)
            self.edges[batch] = self._prune(batch, near)
            self._answer(batch)
            done = batch[-1] + 1

    def search(self, queries: np.ndarray, beam: int, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(vertices, squared distances) that a beam search ends with, nearest first; -1 fills up."""
        size = len(self.vectors) if size is None else size
        count, rows = len(queries), np.arange(len(queries))[:, None]
        ids = np.full((count, beam), -1, np.int32)
        far = np.full((count, beam), np.inf, np.float32)
        open_ = np.zeros((count, beam), bool)
        seen = np.zeros((count, size + 1), bool)
        ids[:, 0], open_[:, 0], seen[:, 0], seen[:, -1] = 0, True, True, True
        far[:, 0] = _squares(queries, np.broadcast_to(self.vectors[:1], (count, 1, self.vectors.shape[1])))[:, 0]
        while open_.any():
            # The beam is sorted, so the first open places are the nearest.
            places = np.argsort(~open_, axis=1, kind="stable")[:, :_STEP]
            chosen = np.where(np.take_along_axis(open_, places, 1), np.take_along_axis(ids, places, 1), -1)
            np.put_along_axis(open_, places, False, 1)
            near = np.where(chosen[:, :, None] >= 0, self.edges[chosen], -1).reshape(count, -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[rows, near]] = -1
            seen[rows, near] = True
            distance = np.where(near >= 0, _squares(queries, self.vectors[near]), np.inf)
            ids, far = np.concatenate([ids, near], 1), np.concatenate([far, distance], 1)
            open_ = np.concatenate([open_, near >= 0], 1)
            best = np.argsort(far, axis=1, kind="stable")[:, :beam]
            ids, far, open_ = (np.take_along_axis(x, best, 1) for x in (ids, far, open_))
        return ids, far

    def _prune(self, vertices: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Diverse neighbours of ``vertices`` out of the candidates ``near`` (-1 fills up)."""
        near = np.where(near == vertices[:, None], -1, near)
        points = self.vectors[near]
        own = np.where(near >= 0, _squares(self.vectors[vertices], points), np.inf)
        order = np.argsort(own, axis=1, kind="stable")
        near, own = np.take_along_axis(near, order, 1), np.take_along_axis(own, order, 1)
        points = self.vectors[near]
        norms = (points * points).sum(-1)
        between = norms[:, :, None] + norms[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
        alive, kept = near >= 0, np.zeros(near.shape, bool)
        for k in range(near.shape[1]):
            take = alive[:, k] & (kept.sum(1) < EDGES)
            kept[:, k] = take
            alive &= ~(take[:, None] & (SLACK * SLACK * between[:, k] <= own))
        chosen = np.argsort(~kept, axis=1, kind="stable")[:, :EDGES]
        edges = np.full((len(vertices), MOST_EDGES), -1, np.int32)
        edges[:, : chosen.shape[1]] = np.where(np.take_along_axis(kept, chosen, 1), np.take_along_axis(near, chosen, 1), -1)
        return edges

    def _answer(self, batch: np.ndarray) -> None:
        """Add the edges back to ``batch`` and prune the vertices that get too many."""
        there = self.edges[batch]
        back, new = there[there >= 0], np.repeat(batch, (there >= 0).sum(1))
        order = np.argsort(back, kind="stable")
        vertices, first, counts = np.unique(back[order], return_index=True, return_counts=True)
        place = np.arange(len(back)) - np.repeat(first, counts)
        added = np.full((len(vertices), int(counts.max(initial=0))), -1, np.int32)
        added[np.repeat(np.arange(len(vertices)), counts), place] = new[order]
        near = np.concatenate([self.edges[vertices], added], 1)
        full = (near >= 0).sum(1) > MOST_EDGES
        packed = np.take_along_axis(near, np.argsort(near < 0, axis=1, kind="stable"), 1)[:, :MOST_EDGES]
        self.edges[vertices[~full]] = packed[~full]
        for at in range(0, int(full.sum()), 128):
            part = np.flatnonzero(full)[at : at + 128]
            self.edges[vertices[part]] = self._prune(vertices[part], near[part])


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=np.float64)


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` nearest other ``vectors`` found for each of ``queries``."""

    def usable(frame: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = frame.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(
            F.col(id_column).isNotNull() & finite & F.exists(vector, lambda x: x != 0)
        )
        return rows.distinct()

    by_vector = Window.partitionBy("vector").orderBy("id")
    places = (
        usable(vectors)
        .withColumn("place", F.row_number().over(by_vector))
        .where(F.col("place") <= count + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    shards = max(1, -(-vectors.count() // shard_vectors))
    shared = places.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
    # Each shard gets the stated queries, in blocks.
    asked = usable(queries).select("id", "vector", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        left = left.take(pa.array(np.random.default_rng(0).permutation(left.num_rows)))
        points, ids = _vectors(left["vector"]), left["ids"].to_pylist()
        graph, found = VectorGraph(points), []
        for at in range(0, right.num_rows, _TOGETHER):
            block = right.slice(at, _TOGETHER)
            wanted = _vectors(block["vector"])
            near, _ = graph.search(wanted.astype(np.float32), min(SEARCH_BEAM, len(points)))
            for query, vector, row in zip(block["id"].to_pylist(), wanted, near):
                row = row[row >= 0][: 2 * count + 2]
                exact = np.sqrt(((points[row] - vector) ** 2).sum(1))
                hits = sorted((d, i) for d, k in zip(exact.tolist(), row.tolist()) for i in ids[k] if i != query)[:count]
                found += [(query, i, d) for d, i in hits]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else ((),) * 3, schema.types)], schema=schema)

    by_query = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        shared.groupBy("shard")
        .cogroup(asked.groupBy("shard"))
        .applyInArrow(search, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(by_query))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 nearest vectors of every embedding whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{source_dir.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), 10)
