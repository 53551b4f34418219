"""Exact decimal money helpers.

Money is decimal(18,2); sums widen to decimal(28,2). Spark's round() on
decimals is half-up, which is the rounding the ledger rules use.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
SUM_MONEY = "decimal(28,2)"
QTY = "decimal(18,4)"
RATE = "decimal(18,6)"



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c, dtype: str = MONEY) -> Column:
    """Round half-up to cents and cast to a money type."""
    return F.round(_col(c), 2).cast(dtype)


def zero_if_null(c, dtype: str = MONEY) -> Column:
    return F.coalesce(_col(c), F.lit(0)).cast(dtype)


def total(c) -> Column:
    """Sum of a money column as decimal(28,2), 0 over no rows."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(SUM_MONEY)


def clean_amounts(df, cols=("debit", "credit"), scale: int = 2):
    """Parse and round amount columns; null, empty or unparsable becomes 0.

    Works for decimal, numeric or text input columns.
    """
    out = df
    for c in cols:
        parsed = F.col(c).try_cast(f"decimal(38,{scale + 4})")
        out = out.withColumn(c, F.coalesce(F.round(parsed, scale), F.lit(0)).cast(f"decimal(18,{scale})"))
    return out


def percentage(part, whole) -> Column:
    """100 * part / whole, rounded half-up to 2 places once; whole isn't 0.

    Decimal division rounds its own result, so the cents are counted by whole
    numbers instead.
    """
    part, whole = _col(part), _col(whole)
    up, down = F.abs(part) * F.lit(20000) + F.abs(whole), F.abs(whole) * F.lit(2)
    steps = ((up - up % down) / down).cast("decimal(32,0)")
    return (F.when((part < 0) != (whole < 0), -steps).otherwise(steps) * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(30,2)")


def in_proportion(amount, part, whole) -> Column:
    """amount * part / whole, rounded half-up to cents once; part is a difference of rates and whole a rate above 0.

    Whole cents and millionths are divided with their remainder, since the
    product itself could be too long for a decimal. Null if the result is.
    """
    cents = (F.abs(_col(amount)) * 100).cast("decimal(30,0)")
    per = (_col(whole) * 1_000_000).cast("decimal(18,0)")
    times = (F.abs(_col(part)) * 1_000_000).cast("decimal(18,0)")
    rest = cents % per
    whole_parts = ((cents - rest) / per).cast("decimal(30,0)")
    product = (rest.cast("decimal(18,0)") * times).cast("decimal(37,0)")
    left = product % per
    small = ((product - left) / per).cast("decimal(19,0)") + F.when(left * 2 >= per, 1).otherwise(0)
    size = F.try_add(F.try_multiply(whole_parts, times).try_cast("decimal(37,0)"), small)
    return (F.when((_col(amount) < 0) != (_col(part) < 0), -size).otherwise(size).try_cast("decimal(36,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(38,2)")
