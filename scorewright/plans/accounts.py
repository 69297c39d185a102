"""Reports over the ``credit_raw`` account table: checks, validation, ordering, splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import layout
from scorewright.operators import accounts as acc
from scorewright.operators import contracts as ct
from scorewright.operators import projection as pj
from scorewright.operators import split as sp
from scorewright.operators import validation as va
from scorewright.tables import read_table
from scorewright.workspace import new_run_dir

SPLIT_COLUMNS = ["position", "split", "id", "loaded_at", *layout.SEMANTIC_FEATURES, "y"]
#: What decides the order of rows with one id, all in table order.
TIES = ("loaded_at", *layout.SEMANTIC_FEATURES, "y")


def raw_accounts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "credit_raw")


def semantic_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """The account table with raw feature names replaced by semantic ones."""
    return pj.semantic_rename(raw_accounts(spark, tables))


def split_accounts(spark: SparkSession, tables: str, columns: Sequence[str] = SPLIT_COLUMNS[2:]
                   ) -> tuple[DataFrame, int]:
    """Semantic rows with ``position`` and ``split`` in (id, loaded_at) order, and n.

    Only ``columns`` are stored on the way, so a job that needs few should name them.
    """
    return sp.temporal_split(semantic_accounts(spark, tables), tie_cols=TIES, keep=columns)


def require_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Required raw columns the account table lacks, target first (empty when complete)."""
    return pj.require_columns_report(spark, raw_accounts(spark, tables).columns)


def semantic_rename(spark: SparkSession, tables: str) -> DataFrame:
    """Every account row with x1..x23 renamed to semantic names, other columns kept."""
    return semantic_accounts(spark, tables)


def label_extract(spark: SparkSession, tables: str) -> DataFrame:
    """The label of every account row as an integer, keyed by id and load time."""
    labels, _ = pj.label_extract(raw_accounts(spark, tables))
    return labels


def null_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Missing values per column, for the columns that have any."""
    return va.null_counts(semantic_accounts(spark, tables))


def range_check(spark: SparkSession, tables: str) -> DataFrame:
    """Values below or above the inclusive bounds of LIMIT_BAL and AGE."""
    return va.range_report(semantic_accounts(spark, tables))


def code_set_check(spark: SparkSession, tables: str) -> DataFrame:
    """Rows with codes outside the allowed sets of SEX, EDUCATION and MARRIAGE."""
    return va.code_report(semantic_accounts(spark, tables))


def invalid_code_values(spark: SparkSession, tables: str) -> DataFrame:
    """Each invalid category code with how often it occurs."""
    return va.invalid_code_values(semantic_accounts(spark, tables))


def ordinal_check(spark: SparkSession, tables: str) -> DataFrame:
    """Repayment-status values outside -2..9 per column."""
    return va.ordinal_report(semantic_accounts(spark, tables))


def validation_gate(spark: SparkSession, tables: str) -> DataFrame:
    """All findings of the standard rules in one pass, numbered in rule order."""
    return va.validation_report(semantic_accounts(spark, tables))


def rule_set_report(spark: SparkSession, tables: str, rule_set: str = "credit_default"
                    ) -> DataFrame:
    """Findings of a named rule set from the rules table."""
    rules = va.rules_from_table(read_table(spark, tables, "validation_rules"), rule_set)
    return va.rule_set_report(semantic_accounts(spark, tables), rules, rule_set)


def row_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Every account row and standard rule it breaks, traceable by id and load time."""
    df = semantic_accounts(spark, tables)
    return va.row_violations(df, va.gate_checks(df))


def duplicate_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Account ids loaded more than once, telling exact copies from corrections."""
    return acc.duplicate_ids(raw_accounts(spark, tables))


def current_accounts(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """One current row per account id: the latest loaded snapshot wins.

    The rows are merged into the current table in folder ``table`` (by default a new one), so
    merging the same rows again changes nothing.
    """
    target = table or new_run_dir(spark, "current-accounts")
    return acc.upsert_current(raw_accounts(spark, tables), target)


def temporal_order(spark: SparkSession, tables: str) -> DataFrame:
    """Account rows by id then load time, each with a gap-free position from 0."""
    rows, _ = sp.temporal_order(raw_accounts(spark, tables).select("id", "loaded_at"))
    return rows.select("position", "id", "loaded_at")


def temporal_split(spark: SparkSession, tables: str) -> DataFrame:
    """Account rows in time order cut 70/15/15 into train, validation and test."""
    rows, _ = split_accounts(spark, tables)
    return rows


def split_label_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and default labels per split."""
    rows, _ = split_accounts(spark, tables, ["y"])
    return sp.split_label_counts(rows)


def training_window(spark: SparkSession, tables: str, source: str = "credit_raw") -> DataFrame:
    """Training lineage of the time split: source, row count and train end index."""
    return sp.training_window(raw_accounts(spark, tables), source)


def contract_projection(spark: SparkSession, tables: str, contract: str = "credit_default"
                        ) -> DataFrame:
    """Key, label and the contract's features in group order."""
    fc = ct.FeatureContract.from_table(read_table(spark, tables, "feature_contracts"), contract)
    df = semantic_accounts(spark, tables)
    if fc.problems():
        cols = ["id", "y", *[c for c in fc.features if c in df.columns]]
        return df.select(*[F.col(f"`{c}`") for c in dict.fromkeys(cols)]).where(F.lit(False))
    return ct.project(df, fc)


def contract_check(spark: SparkSession, tables: str) -> DataFrame:
    """Contracts that list a column in two groups or use the label as a feature."""
    return ct.contract_problems(read_table(spark, tables, "feature_contracts"))


def contract_version(spark: SparkSession, tables: str) -> DataFrame:
    """Version hash and feature count of every contract."""
    return ct.contract_versions(read_table(spark, tables, "feature_contracts"))
