"""Account code expressions.

Codes arrive as text such as "100.0" or " 102 ". The canonical form is
trimmed with a trailing ".0" removed; the main account is the part before
the first dot, its first two digits the group and its first digit the class.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkledger.constants import CONTRA_ACCOUNTS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_code(c) -> Column:
    """Trimmed code with a trailing '.0' removed; other text is kept as is."""
    return F.regexp_replace(F.trim(_col(c)), r"\.0$", "")


def blank_to_null(c) -> Column:
    """Canonical code, with an empty result meaning 'absent'."""
    code = canonical_code(c)
    return F.when(code != "", code)


def main_code(code) -> Column:
    """Integer part before the first dot, null unless it is all digits."""
    head = F.substring_index(_col(code), ".", 1)
    return F.when(head.rlike("^[0-9]+$"), head.try_cast("int"))


def group_code(main) -> Column:
    return F.substring(_col(main).cast("string"), 1, 2).cast("int")


def account_class(main) -> Column:
    return F.substring(_col(main).cast("string"), 1, 1).cast("int")


def is_contra(main, accounts=CONTRA_ACCOUNTS) -> Column:
    return F.coalesce(_col(main).isin(*accounts), F.lit(False))


def classify_code(df, code_col: str = "account_code"):
    """Add main_code, group_code, account_class and is_contra for a canonical code column."""
    return (
        df.withColumn("main_code", main_code(code_col))
        .withColumn("group_code", group_code("main_code"))
        .withColumn("account_class", account_class("main_code"))
        .withColumn("is_contra", is_contra("main_code"))
    )


def code_offset(code, delta: int) -> Column:
    """The integer value of a code plus delta, as text (memo pairs, reclassification)."""
    value = _col(code).try_cast("decimal(20,4)").cast("long")
    return (value + F.lit(delta)).cast("string")
