"""Keyed merges into stored snapshot tables (upserts) on plain Parquet.

A snapshot holds one row per key, stored in buckets by a hash of the key:

    merge=<n>/_bucket=<b>/     the buckets that merge n wrote
    manifest/v=<n>/            which merge holds each bucket, and the merged batches

A merge reads the buckets its batch touches, keeps the winner per key, writes
those buckets beside the stored ones and then commits a new manifest. Stored
files are never overwritten, so a merge interrupted anywhere leaves the
snapshot as it was, and readers see it before or after a merge, never between.

The winner is chosen by a total order (change time first, NULL oldest, then
the whole row), so the snapshot does not depend on how rows were split into
batches or in which order the batches came. A batch merged under an id counts
once, however often it is merged again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinestar.operators.versions import latest_per_key
from cinestar.sinks.tables import CommittedVersions, remove_folder

BUCKET = "_bucket"
MANIFEST_DDL = "buckets int, bucket int, merge int, batch string"


class KeyedSnapshot:
    """A Parquet snapshot table at ``path`` keyed by ``keys``.

    ``combine`` turns the union of stored rows and a batch into one row per
    key; the default keeps the latest version by ``ts_col``. ``buckets`` is
    fixed by the first merge; it defaults to the session's shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        ddl: str,
        ts_col: str = "indate",
        buckets: int | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = T.StructType.fromDDL(ddl)
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.combine = combine or (lambda df: latest_per_key(df, self.keys, ts_col))
        self.manifest = CommittedVersions(spark, f"{self.path}/manifest", MANIFEST_DDL)
        self._own_merges: set[int] = set()

    def _stored(self) -> tuple[int, dict[int, int], set[str]]:
        """Bucket count, the merge that holds each bucket, and the merged batch ids."""
        latest = self.manifest.latest()
        rows = [] if latest is None else latest.collect()
        held = {r["bucket"]: r["merge"] for r in rows if r["bucket"] is not None}
        return (
            rows[0]["buckets"] if rows else self.buckets,
            held,
            {r["batch"] for r in rows if r["batch"] is not None},
        )

    def read(self) -> DataFrame:
        """The whole snapshot, one row per key."""
        return self._read(self._stored()[1])

    def merge(self, batch: DataFrame, batch_id: str | None = None) -> None:
        """Upsert ``batch``, rewriting only the buckets it touches.

        With a ``batch_id``, a batch that was merged before changes nothing.
        """
        after = self.manifest.version()
        buckets, held, merged_batches = self._stored()
        if batch_id is not None and batch_id in merged_batches:
            return
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")
        rows = batch.select(*self.schema.fieldNames())
        touched = [r[0] for r in rows.select(bucket.alias(BUCKET)).distinct().collect()]
        # Another writer may be at work, so the number isn't the next in line.
        number = uuid.uuid4().int >> 97
        if touched:
            stored = self._read({b: m for b, m in held.items() if b in set(touched)})
            (
                self.combine(stored.unionByName(rows))
                .withColumn(BUCKET, bucket)
                .repartition(BUCKET)
                .write.mode("overwrite")
                .partitionBy(BUCKET)
                .parquet(self._merge_path(number))
            )
            self._own_merges.add(number)
        now_held = held | dict.fromkeys(touched, number)
        batches = merged_batches | ({batch_id} if batch_id is not None else set())
        entries = [(buckets, b, m, None) for b, m in now_held.items()]
        entries += [(buckets, None, None, name) for name in batches]
        self.manifest.commit(self.spark.createDataFrame(entries, MANIFEST_DDL), after)
        self._drop_superseded(set(held.values()) | set(now_held.values()))

    def _merge_path(self, number: int) -> str:
        return f"{self.path}/merge={number}"

    def _read(self, held: dict[int, int]) -> DataFrame:
        if not held:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self._merge_path(m)}/{BUCKET}={b}" for b, m in sorted(held.items())]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _drop_superseded(self, needed: set[int]) -> None:
        """Remove merges written by this object that neither the latest
        manifest nor the one before it (which readers may still use) names."""
        for number in self._own_merges - needed:
            remove_folder(self.spark, self._merge_path(number))
        self._own_merges &= needed
