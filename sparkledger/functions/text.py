"""Text folding for Turkish names and plain-ASCII documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkledger.constants import ASCII_LETTERS, TURKISH_LETTERS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_turkish(c) -> Column:
    """Map Turkish letters to ASCII equivalents; null becomes the empty string."""
    return F.coalesce(F.translate(_col(c), TURKISH_LETTERS, ASCII_LETTERS), F.lit(""))


def plain_ascii(c) -> Column:
    """Fold Turkish letters, then drop every remaining non-ASCII character."""
    return F.regexp_replace(F.translate(_col(c), TURKISH_LETTERS, ASCII_LETTERS), r"[^\x00-\x7F]", "")


def fold_turkish_text(df, cols):
    """Apply fold_turkish to each column in place."""
    for c in cols:
        df = df.withColumn(c, fold_turkish(c))
    return df
