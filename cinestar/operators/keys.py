"""Dense surrogate keys.

Warehouse keys number rows 1..n in a stated order and continue after the
highest stored key. A global ``row_number()`` window would pull every row
into one task, so the numbering is done in three distributed steps:

1. range-partition the rows on the order columns, sort within partitions and
   materialize with a reliable ``checkpoint()`` (range bounds are sampled, so
   the partitioning must be fixed before it is counted; the checkpoint also
   cuts lineage so a lost executor does not redo the sort). Sampling reads the
   input once more, so it should be a stored table;
2. count rows per partition: one small row per partition reaches the driver;
3. number each row as ``start + offset(partition) + position in partition``,
   the position coming from ``monotonically_increasing_id`` of the sorted
   checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestar.session import ensure_checkpointing


def assign_dense_keys(
    df: DataFrame,
    key_col: str,
    order: Sequence[Column],
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` numbering rows ``start + 1 .. start + n`` by ``order``.

    ``order`` must be a total order over the rows that matter; rows equal in
    every order column get consecutive keys in an arbitrary order.
    """
    spark = df.sparkSession
    ensure_checkpointing(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    counts = sorted(
        (r["_part"], r["n"]) for r in tagged.groupBy("_part").agg(F.count("*").alias("n")).collect()
    )
    if not counts:
        return ordered.withColumn(key_col, F.lit(None).cast("bigint"))
    offsets = [0] * (counts[-1][0] + 1)
    running = start
    for part, count in counts:
        offsets[part] = running
        running += count
    offset = F.get(F.lit(offsets).cast("array<bigint>"), F.col("_part"))
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return tagged.withColumn(
        key_col, (offset + position + 1).cast("bigint")
    ).drop("_part", "_mono")
