"""Feature contracts: which columns are continuous, categorical, ordinal or forbidden.

A contract is configuration, read from a small contracts table
(``contract_name, group_name, position, column_name``). A contract is
rejected if a column sits in two groups or the label is used as a feature.
Its version is the first 12 hex digits of SHA-256 over the JSON text of the
three feature lists, keys sorted, with Python's default separators and
non-ASCII characters escaped.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scorewright import layout

FEATURE_GROUPS = ("continuous", "categorical", "ordinal")
ALL_GROUPS = (*FEATURE_GROUPS, "forbidden")


def version_of(continuous: Sequence[str], categorical: Sequence[str],
               ordinal: Sequence[str]) -> str:
    """Contract version: 12 hex digits of SHA-256 over the sorted-key JSON lists."""
    text = json.dumps({"continuous": list(continuous), "categorical": list(categorical),
                       "ordinal": list(ordinal)}, sort_keys=True)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:12]


@dataclass(frozen=True)
class FeatureContract:
    """Ordered feature groups and the names that may never be features."""

    name: str
    continuous: tuple[str, ...]
    categorical: tuple[str, ...]
    ordinal: tuple[str, ...]
    forbidden: tuple[str, ...] = ()
    target: str = layout.TARGET

    @property
    def features(self) -> list[str]:
        return [*self.continuous, *self.categorical, *self.ordinal]

    @property
    def version(self) -> str:
        return version_of(self.continuous, self.categorical, self.ordinal)

    def problems(self) -> list[tuple[str, str]]:
        """(column, problem) pairs: ``overlap`` or ``label_feature``."""
        groups: dict[str, set[str]] = {}
        for g in ALL_GROUPS:
            for c in getattr(self, g):
                groups.setdefault(c, set()).add(g)
        out = [(c, "overlap") for c, gs in groups.items() if len(gs) > 1]
        if self.target in self.features:
            out.append((self.target, "label_feature"))
        return out

    def validate(self) -> FeatureContract:
        probs = self.problems()
        if probs:
            detail = ", ".join(f"{c} ({p})" for c, p in probs)
            raise ValueError(f"contract {self.name!r} rejected: {detail}")
        return self

    @classmethod
    def from_table(cls, contracts: DataFrame, name: str,
                   target: str = layout.TARGET) -> FeatureContract:
        """Read one contract from a contracts table (a small configuration table)."""
        rows = (contracts.where(F.col("contract_name") == name)
                .select("group_name", "position", "column_name")
                .dropDuplicates(["group_name", "position"]).collect())
        if not rows:
            raise ValueError(f"no contract named {name!r}")
        groups: dict[str, list[tuple[int, str]]] = {g: [] for g in ALL_GROUPS}
        for r in rows:
            if r.group_name not in groups:
                raise ValueError(f"contract {name!r}: unknown group {r.group_name!r}")
            groups[r.group_name].append((r.position, r.column_name))
        lists = {g: tuple(c for _, c in sorted(v)) for g, v in groups.items()}
        return cls(name, lists["continuous"], lists["categorical"], lists["ordinal"],
                   lists["forbidden"], target)


CREDIT_DEFAULT = FeatureContract("credit_default", tuple(layout.CONTINUOUS),
                                 tuple(layout.CATEGORICAL), tuple(layout.ORDINAL),
                                 tuple(layout.FORBIDDEN))


def contract_problems(contracts: DataFrame, target: str = layout.TARGET) -> DataFrame:
    """Every contract's problems: (contract_name, column_name, problem)."""
    rows = contracts.select("contract_name", "group_name", "column_name").distinct()
    per_col = rows.groupBy("contract_name", "column_name").agg(
        F.count_distinct("group_name").alias("_groups"),
        F.bool_or(F.col("group_name").isin(*FEATURE_GROUPS)).alias("_is_feature"))
    overlap = per_col.where(F.col("_groups") > 1).select(
        "contract_name", "column_name", F.lit("overlap").alias("problem"))
    leak = per_col.where(F.col("_is_feature") & (F.col("column_name") == target)).select(
        "contract_name", "column_name", F.lit("label_feature").alias("problem"))
    return overlap.unionByName(leak)


@F.pandas_udf(StringType())
def _version_udf(cont: pd.Series, cat: pd.Series, ordn: pd.Series) -> pd.Series:
    return pd.Series([version_of(list(a), list(b), list(c))
                      for a, b, c in zip(cont, cat, ordn)])


def contract_versions(contracts: DataFrame) -> DataFrame:
    """Version hash and feature count of every contract: (contract_name, version, n_columns)."""
    rows = contracts.dropDuplicates(["contract_name", "group_name", "position"])

    def group_list(g: str):
        items = F.collect_list(F.when(F.col("group_name") == g,
                                      F.struct("position", "column_name")))
        return F.transform(F.array_sort(items), lambda s: s["column_name"]).alias(g)

    lists = rows.groupBy("contract_name").agg(*[group_list(g) for g in FEATURE_GROUPS])
    n = sum((F.size(g) for g in FEATURE_GROUPS), F.lit(0))
    return lists.select("contract_name",
                        _version_udf("continuous", "categorical", "ordinal").alias("version"),
                        n.cast("int").alias("n_columns"))


def project(df: DataFrame, contract: FeatureContract, keep: Sequence[str] = ("id", "y")
            ) -> DataFrame:
    """Keep ``keep`` columns, then the contract's features in group order."""
    contract.validate()
    missing = [c for c in contract.features if c not in df.columns]
    if missing:
        raise ValueError("table lacks contract columns: " + ", ".join(missing))
    return df.select(*[c for c in keep if c in df.columns],
                     *[F.col(f"`{c}`") for c in contract.features])
