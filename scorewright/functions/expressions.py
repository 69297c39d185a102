"""Column expressions shared by the operators. All are JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def is_float_type(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def clean_double(c: Column | str) -> Column:
    """NaN becomes NULL, so that NaN fails every comparison like a missing value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN in a floating-point column."""
    c = F.col(name)
    if is_float_type(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def count_true(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def calibration_edges(n_bins: int) -> list[float]:
    """Inner edges ``i * (1 / n_bins)`` for i = 1..n_bins-1, in double precision."""
    width = 1.0 / n_bins
    return [i * width for i in range(1, n_bins)]


def calibration_bin(p: Column | str, n_bins: int = 10) -> Column:
    """Zero-based bin: the number of inner edges strictly below ``p``.

    Bins are right-closed and 0 falls in the first bin, so 0.5 with ten bins
    lands in bin 4 and 1.0 in bin 9.
    """
    p = F.col(p) if isinstance(p, str) else p
    total = F.lit(0)
    for edge in calibration_edges(n_bins):
        total = total + F.when(p > F.lit(edge), 1).otherwise(0)
    return total.cast("int")


def python_float_text(c: Column) -> Column:
    """Print a double the way Python prints a float for ordinary codes (1.0, -1.0)."""
    return F.when(
        (F.abs(c) < 1e16) & (c == F.floor(c)),
        F.concat(F.format_string("%d", c.cast("long")), F.lit(".0")),
    ).otherwise(c.cast("string"))
