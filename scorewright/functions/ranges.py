"""Data-driven ranges: cut a sortable value at approximate quantiles.

Used wherever running totals or as-of lookups need a global order but a
single ordered window would put everything in one task. The edges only
balance the work; any increasing edges give the same results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantile_edges(df: DataFrame, value: Column, ranges: int,
                   accuracy: int | None = None) -> list[float]:
    """Up to ``ranges - 1`` strictly increasing edges at approximate quantiles of ``value``.

    One sketch aggregate; only the edges reach the driver.
    """
    if ranges < 2:
        return []
    probs = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    found = df.agg(F.percentile_approx(value.cast("double"), probs,
                                       accuracy or 10 * ranges)).first()[0] or []
    return sorted({float(e) for e in found if e is not None and math.isfinite(e)})


def with_range_index(df: DataFrame, value: Column, edges: Sequence[float], out: str
                     ) -> DataFrame:
    """Add the 0-based index of the range holding ``value`` (binary search in the JVM)."""
    splits = [float("-inf"), *edges, float("inf")]
    if len(splits) < 3:
        return df.withColumn(out, F.lit(0))
    tmp = f"{out}_value"
    ranged = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep"
                        ).transform(df.withColumn(tmp, value.cast("double")))
    return ranged.withColumn(out, F.col(out).cast("int")).drop(tmp)
