"""Repeated account snapshots: finding repeated ids and merging to current rows."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.workspace import append_at, last_entry, log_length


def duplicate_ids(df: DataFrame, key: str = "id", loaded_at: str = "loaded_at") -> DataFrame:
    """Ids seen at least twice: rows, distinct full rows, first and last load time.

    Two aggregates, both combined on the executors before the shuffle: exact
    copies collapse in the first (grouping treats NULL as equal to NULL and
    NaN to NaN), so a hot id or a large group of copies never lands whole in
    one task.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(key)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.min(loaded_at).alias("first_loaded"), F.max(loaded_at).alias("last_loaded"))
            .where(F.col("rows") >= 2))


def current_rows(df: DataFrame, key: str = "id", loaded_at: str = "loaded_at",
                 columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``loaded_at``.

    Ties are broken by comparing the remaining columns, so the winner does not
    depend on input order or batching, and merging a result again changes
    nothing. ``max`` over a struct is a partial aggregate: a hot key is
    reduced on every executor before the shuffle.
    """
    cols = list(columns) if columns is not None else df.columns
    rest = [c for c in cols if c not in (key, loaded_at)]
    packed = F.struct(F.col(loaded_at).alias("_t"),
                      *[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(rest)])
    best = df.groupBy(key).agg(F.max(packed).alias("_best"))
    out = {key: F.col(key), loaded_at: F.col("_best._t")}
    out.update({c: F.col(f"_best._{i}") for i, c in enumerate(rest)})
    return best.select(*[out[c].alias(c) for c in cols])


def merge_current(current: DataFrame | None, updates: DataFrame, key: str = "id",
                  loaded_at: str = "loaded_at") -> DataFrame:
    """Upsert ``updates`` into a current table: the later load wins per key."""
    rows = updates if current is None else current.unionByName(updates)
    return current_rows(rows, key, loaded_at, updates.columns)


def upsert_current(updates: DataFrame, folder: str, key: str = "id", loaded_at: str = "loaded_at"
                   ) -> DataFrame:
    """Merge ``updates`` into the current table kept in ``folder`` and return the new state.

    Every merge writes the whole table to a part of its own and then adds it to the folder's
    log, so readers always see a finished state. A merge that finds that another one was
    faster starts again from that one's result.
    """
    spark = updates.sparkSession
    log = f"{folder}/log"
    while True:
        number, last = log_length(spark, log), last_entry(spark, log)
        current = None if last is None else spark.read.parquet(last)
        path = f"{folder}/data/{uuid.uuid4().hex}"
        merge_current(current, updates, key, loaded_at).write.mode("errorifexists").parquet(path)
        if append_at(spark, log, number, path):
            return spark.read.parquet(path)
