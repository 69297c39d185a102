"""Gap-free global positions in a sort order, without a single-task window.

``Window.orderBy`` with no partition sends every row to one task. Instead:

1. Range-partition the rows on the full sort key plus a row salt and sort
   within each partition. Spark samples the key to choose balanced ranges;
   because the salt differs between rows, even a key (or a group of exact
   copies) holding a third of the table is spread over many partitions.
2. In the same tasks, tag each row with its partition index and
   ``monotonically_increasing_id`` (the partition index shifted left by 33
   bits plus the row's index in the partition), and write the rows as a
   Parquet table under the cluster's checkpoint folder. This cuts the
   lineage: the tags are fixed from here on, also if executors are lost
   later, and later passes read only the columns they need.
3. Count the rows of each partition (one small aggregate over the tag
   column; one number per partition reaches the driver) and prefix-sum the
   counts into offsets.
4. position = offset of the partition + index of the row inside it, with
   the offsets as a broadcast table of one row per partition; no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.workspace import new_run_dir

_ROW_BITS = 33


def _sort_key(c: str | Column, descending: bool = False) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.desc_nulls_last() if descending else col.asc_nulls_last()


def with_positions(df: DataFrame, order_cols: Sequence[str], position_col: str = "position",
                   partitions: int | None = None, keep: Sequence[str] | None = None
                   ) -> tuple[DataFrame, int]:
    """Add a 0-based gap-free ``position`` in ``order_cols`` order (NULLs last).

    Only the columns in ``keep`` (default: all) are stored and returned.

    Rows equal in every order column are placed in an arbitrary but fixed
    order. Returns the positioned rows (read from the stored table) and the
    row count. Apply it to a deterministic input, such as a table scan: the
    row salt is derived from the scan order.
    """
    spark = df.sparkSession
    salted = df.withColumn("_salt", F.monotonically_increasing_id())
    keys = [_sort_key(c) for c in order_cols] + [F.col("_salt").asc()]
    # Without a partition count, adaptive execution sizes the ranges to the data.
    ranged = (salted.repartitionByRange(partitions, *keys) if partitions
              else salted.repartitionByRange(*keys))
    columns = list(df.columns if keep is None else keep)
    tagged = ranged.sortWithinPartitions(*keys).select(
        *[F.col(f"`{c}`") for c in columns], F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"))
    path = new_run_dir(spark, "positions")
    tagged.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    counts = sorted((r["_part"], r["count"]) for r in
                    stored.groupBy("_part").count().collect())
    offsets, total = [], 0
    for part, cnt in counts:
        offsets.append((part, total))
        total += cnt
    if not offsets:
        return (stored.select(*columns).withColumn(position_col, F.lit(None).cast("long")).where(F.lit(False)), 0)
    # One row per partition: the size of this table is bounded by the partition count.
    offset_df = spark.createDataFrame(offsets, "_part int, _offset long")
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    out = (stored.join(F.broadcast(offset_df), "_part")
           .withColumn(position_col, F.col("_offset") + local)
           .drop("_part", "_row", "_offset"))
    return out, total
