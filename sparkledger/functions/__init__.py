"""Column expressions shared by all operators (codes, money, text)."""

from sparkledger.functions.codes import (
    account_class,
    canonical_code,
    classify_code,
    group_code,
    is_contra,
    main_code,
)
from sparkledger.functions.money import MONEY, QTY, RATE, SUM_MONEY, money, zero_if_null

__all__ = [
    "MONEY", "QTY", "RATE", "SUM_MONEY", "account_class", "canonical_code", "classify_code",
    "group_code", "is_contra", "main_code", "money", "zero_if_null",
]
