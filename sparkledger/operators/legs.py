"""Journal legs: the primitive every posting rule shares.

A rule builds an array of ``struct(step, account_code, amount)`` per
document with plain column expressions, where a positive amount is a debit
and a negative one a credit. ``expand_legs`` drops zero lines, numbers each
voucher's lines in the order listed, expands the array into rows and splits
the signed amount into debit and credit. Everything happens inside one row,
so posting needs no shuffle and runs unchanged on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.functions.money import MONEY, SUM_MONEY

LEG_TYPE = "array<struct<step:int,account_code:string,amount:decimal(18,2)>>"


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.lit(c)


def leg(step: int, account, side: str, amount) -> Column:
    """One journal line. side is 'D' or 'C'; a negative amount moves to the other side."""
    a = _col(amount)
    signed = a if side == "D" else -a
    return F.struct(
        F.lit(step).alias("step"),
        _col(account).cast("string").alias("account_code"),
        signed.cast(SUM_MONEY).alias("amount"),
    )


def signed_leg(step: int, account, signed_amount) -> Column:
    """One journal line from an amount that is already signed (debit positive)."""
    return F.struct(F.lit(step).alias("step"), _col(account).cast("string").alias("account_code"),
                    _col(signed_amount).cast(SUM_MONEY).alias("amount"))


def legs(*items: Column) -> Column:
    return F.array(*items)


def number_legs(arr: Column) -> Column:
    """Drop zero lines, then add line_no counting from 1 within each step, in array order."""
    kept = F.filter(arr, lambda x: F.coalesce(x["amount"] != 0, F.lit(False)))
    return F.transform(
        kept,
        lambda x, i: F.struct(
            x["step"].alias("step"),
            (F.size(F.filter(F.slice(kept, 1, i), lambda y: y["step"] == x["step"])) + 1).alias("line_no"),
            x["account_code"].alias("account_code"),
            x["amount"].alias("amount"),
        ),
    )


def expand_legs(df: DataFrame, legs_col: str, keep=(), dtype: str = MONEY) -> DataFrame:
    """One row per non-zero leg, with step, line_no, account_code, debit and credit."""
    zero = F.lit(0).cast(dtype)
    rows = df.select(*keep, F.inline(number_legs(F.col(legs_col))))
    return rows.select(
        *keep, "step", "line_no", "account_code",
        F.greatest(F.col("amount"), zero).cast(dtype).alias("debit"),
        F.greatest(-F.col("amount"), zero).cast(dtype).alias("credit"),
    )
