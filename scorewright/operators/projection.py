"""Column gates and projections: required columns, renaming, contract columns, labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.layout import KEY, RAW_FEATURES, RAW_TO_SEMANTIC, TARGET


def required_columns(target: str = TARGET, key: str = KEY,
                     features: Sequence[str] = RAW_FEATURES) -> list[tuple[str, str]]:
    """(role, column) pairs in report order: the target first, then key, then features."""
    return [("target", target), ("key", key)] + [("feature", c) for c in features]


def missing_columns(columns: Sequence[str], required: Sequence[tuple[str, str]] | None = None
                    ) -> list[tuple[int, str, str]]:
    """(seq, role, column) for each required name absent from ``columns``.

    Names compare exactly: case and spaces matter.
    """
    present = set(columns)
    req = required if required is not None else required_columns()
    missing = [(role, c) for role, c in req if c not in present]
    return [(i + 1, role, c) for i, (role, c) in enumerate(missing)]


def require_columns_report(spark: SparkSession, columns: Sequence[str],
                           required: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """The missing required columns as a table: (seq, role, column)."""
    return spark.createDataFrame(missing_columns(columns, required),
                                 "seq int, role string, column string")


def semantic_rename(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename raw columns to semantic names; exact, case-sensitive matches only.

    Other columns keep their names and places.
    """
    mapping = RAW_TO_SEMANTIC if mapping is None else mapping
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def label_as_int(target: str = TARGET):
    """Label as an integer: text 0 or 1 after trimming; NULL stays NULL; else an error."""
    y = F.trim(F.col(target).cast("string"))
    return (F.when(F.col(target).isNull(), F.lit(None).cast("int"))
            .when(y == "0", F.lit(0)).when(y == "1", F.lit(1))
            .otherwise(F.raise_error(F.concat(F.lit("label is neither 0 nor 1: "), y))
                       .cast("int")))


def label_extract(df: DataFrame, keys: Sequence[str] = ("id", "loaded_at"),
                  target: str = TARGET) -> tuple[DataFrame, DataFrame]:
    """Split a table into (labels, features): labels keep ``keys`` and an int label."""
    labels = df.select(*[c for c in keys if c in df.columns], label_as_int(target).alias("label"))
    return labels, df.drop(target)
