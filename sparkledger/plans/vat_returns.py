"""Monthly VAT returns, and the vouchers that settle them in the books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.operators import vat
from sparkledger.plans.year_end import as_vouchers
from sparkledger.session import output_dir
from sparkledger.sources import sinks
from sparkledger.sources.journal import read_journal


def monthly_vat_returns(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Each entity's VAT return at every month end.

    Also writes ``vouchers``, in the journal's columns: one for each month with
    VAT to settle, so that 191 and 391 are zero at its end. They are worked out
    from the tables and take the place of earlier versions, so a rerun adds nothing.
    """
    root = output_dir(spark, "monthly_vat_returns", out_dir, base)
    returns = sinks.write_version(vat.monthly_vat_returns(read_journal(spark, base, ("voucher_id", "entity_id", "posted_at"), assets=False)),
                                  sinks.sub(root, "returns"))
    lines = vat.monthly_settlement_lines(returns).withColumn("recorded_at", F.col("posted_at"))
    reference = F.format_string("vat:%d:%s", "entity_id", F.date_format("posted_at", "yyyy-MM"))
    sinks.write_version(as_vouchers(lines, reference, "vat"), sinks.sub(root, "vouchers"))
    return returns
