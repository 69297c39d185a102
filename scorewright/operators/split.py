"""Time-ordered train, validation and test splits.

Rows are ordered by a time column (for account tables the account ``id``,
which grows with time) and a tie-breaker, positioned from 0, and cut into
contiguous ranges: the first ``floor(n * train)`` rows are train, the next
``floor(n * validation)`` validation and the remainder test. The cut points
are computed in double precision, so 90 rows give 62 train rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.layout import SPLIT_FRACTIONS, SPLITS
from scorewright.operators.ordering import with_positions


def check_fractions(fractions: Sequence[float]) -> tuple[float, float, float]:
    if len(fractions) != 3 or any(f < 0 for f in fractions):
        raise ValueError(f"need three non-negative split fractions, got {fractions!r}")
    if abs(sum(fractions) - 1.0) > 1e-6:
        raise ValueError(f"split fractions must sum to 1, got {sum(fractions)!r}")
    a, b, c = (float(f) for f in fractions)
    return a, b, c


def split_bounds(n: int, fractions: Sequence[float] = SPLIT_FRACTIONS) -> tuple[int, int]:
    """First position of validation and of test: a = floor(n*f0), b = a + floor(n*f1)."""
    f = check_fractions(fractions)
    a = int(float(n) * f[0])
    return a, a + int(float(n) * f[1])


def require(df: DataFrame, columns: Sequence[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))


def temporal_order(df: DataFrame, order_cols: Sequence[str] = ("id", "loaded_at"),
                   partitions: int | None = None) -> tuple[DataFrame, int]:
    """Every row once with a gap-free ``position`` in ``order_cols`` order."""
    require(df, order_cols)
    return with_positions(df, list(order_cols), "position", partitions)


def temporal_split(df: DataFrame, time_col: str = "id", target: str = "y",
                   tie_cols: Sequence[str] | None = None,
                   fractions: Sequence[float] = SPLIT_FRACTIONS,
                   partitions: int | None = None, keep: Sequence[str] | None = None
                   ) -> tuple[DataFrame, int]:
    """Add ``position`` and ``split`` (train, validation, test) in time order.

    Rows are ordered by ``time_col`` and then ``tie_cols`` (by default
    ``loaded_at`` followed by every other column in table order, NULLs last),
    so rows that share a time but differ in content always fall in the same
    order. Only the columns in ``keep`` (default: all) are stored and returned.
    Fails if the time or target column is absent. Returns the rows
    and n.
    """
    require(df, [time_col, target])
    if tie_cols is None:
        first = ["loaded_at"] if "loaded_at" in df.columns else []
        tie_cols = first + [c for c in df.columns if c not in (time_col, *first)]
    order = [time_col] + [c for c in tie_cols if c in df.columns]
    positioned, n = with_positions(df, order, "position", partitions, keep)
    a, b = split_bounds(n, fractions)
    pos = F.col("position")
    split = (F.when(pos < a, F.lit(SPLITS[0])).when(pos < b, F.lit(SPLITS[1]))
             .otherwise(F.lit(SPLITS[2])))
    cols = list(df.columns if keep is None else keep)
    return positioned.select("position", split.alias("split"), *cols), n


def split_label_counts(split_rows: DataFrame, target: str = "y") -> DataFrame:
    """Rows, positives, negatives and missing labels per split; empty splits show zeros."""
    y = F.trim(F.col(target).cast("string"))
    counts = split_rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y == "1").alias("positives"),
        F.count_if(y == "0").alias("negatives"),
        F.count_if(F.col(target).isNull()).alias("missing_labels"))
    names = split_rows.sparkSession.createDataFrame(
        [(s, i) for i, s in enumerate(SPLITS)], "split string, _order int")
    return (names.join(counts, "split", "left")
            .select("split",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("rows", "positives", "negatives", "missing_labels")]))


def training_window(df: DataFrame, source: str,
                    fractions: Sequence[float] = SPLIT_FRACTIONS) -> DataFrame:
    """Training lineage of a time split: source, n_rows, end_index, validation_end."""
    f = check_fractions(fractions)
    n = F.count(F.lit(1))
    end = F.floor(n.cast("double") * F.lit(f[0])).cast("long")
    val = end + F.floor(n.cast("double") * F.lit(f[1])).cast("long")
    return df.agg(F.lit(source).alias("source"), n.cast("long").alias("n_rows"),
                  end.alias("end_index"), val.alias("validation_end"))
