"""The credit-default table layout: column names, roles and value rules.

Everything here is configuration. Operators take these values as arguments,
so other labelled tables can be processed by passing other lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Raw ARFF attribute names and the semantic names they are renamed to.
RAW_TO_SEMANTIC: dict[str, str] = {
    "x1": "LIMIT_BAL",
    "x2": "SEX",
    "x3": "EDUCATION",
    "x4": "MARRIAGE",
    "x5": "AGE",
    "x6": "PAY_0",
    "x7": "PAY_2",
    "x8": "PAY_3",
    "x9": "PAY_4",
    "x10": "PAY_5",
    "x11": "PAY_6",
    "x12": "BILL_AMT1",
    "x13": "BILL_AMT2",
    "x14": "BILL_AMT3",
    "x15": "BILL_AMT4",
    "x16": "BILL_AMT5",
    "x17": "BILL_AMT6",
    "x18": "PAY_AMT1",
    "x19": "PAY_AMT2",
    "x20": "PAY_AMT3",
    "x21": "PAY_AMT4",
    "x22": "PAY_AMT5",
    "x23": "PAY_AMT6",
}

KEY = "id"
TARGET = "y"
LOADED_AT = "loaded_at"
RAW_FEATURES: list[str] = list(RAW_TO_SEMANTIC)
SEMANTIC_FEATURES: list[str] = list(RAW_TO_SEMANTIC.values())

# Feature groups of the standard credit-default contract, in encoding order.
CONTINUOUS: list[str] = [
    "LIMIT_BAL", "AGE",
    "BILL_AMT1", "BILL_AMT2", "BILL_AMT3", "BILL_AMT4", "BILL_AMT5", "BILL_AMT6",
    "PAY_AMT1", "PAY_AMT2", "PAY_AMT3", "PAY_AMT4", "PAY_AMT5", "PAY_AMT6",
]
CATEGORICAL: list[str] = ["SEX", "EDUCATION", "MARRIAGE"]
ORDINAL: list[str] = ["PAY_0", "PAY_2", "PAY_3", "PAY_4", "PAY_5", "PAY_6"]
FORBIDDEN: list[str] = [KEY, TARGET]

# Declared repayment-status levels; an ordinal column is encoded as the index
# of its value in this list.
ORDINAL_LEVELS: list[float] = [float(v) for v in range(-2, 10)]

# Value rules of the standard layout: inclusive bounds (None is open),
# allowed category codes and the allowed repayment-status interval.
RANGE_RULES: dict[str, tuple[float | None, float | None]] = {
    "LIMIT_BAL": (0.0, None),
    "AGE": (18.0, 150.0),
}
CODE_RULES: dict[str, list[float]] = {
    "SEX": [1.0, 2.0],
    "EDUCATION": [0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0],
    "MARRIAGE": [0.0, 1.0, 2.0, 3.0],
}
ORDINAL_RULES: dict[str, tuple[float, float]] = {c: (-2.0, 9.0) for c in ORDINAL}

# Time-ordered split fractions: train, validation, and the rest is test.
SPLIT_FRACTIONS: tuple[float, float, float] = (0.70, 0.15, 0.15)
SPLITS: list[str] = ["train", "validation", "test"]


@dataclass(frozen=True)
class Rules:
    """Value rules checked by the validation operators."""

    ranges: dict[str, tuple[float | None, float | None]] = field(
        default_factory=lambda: dict(RANGE_RULES))
    codes: dict[str, list[float]] = field(default_factory=lambda: dict(CODE_RULES))
    ordinals: dict[str, tuple[float, float]] = field(
        default_factory=lambda: dict(ORDINAL_RULES))


CREDIT_RULES = Rules()
