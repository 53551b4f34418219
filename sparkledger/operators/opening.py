"""Opening-balance checks before posting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.constants import CONTRA_ASSETS, OPENING_DEBIT_FUNDING
from sparkledger.functions.codes import main_code
from sparkledger.functions.money import SUM_MONEY
from sparkledger.operators.posting import prepare_documents


def opening_check(docs: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Asset and funding totals (contra accounts negative), the capital gap and openings already posted."""
    d = prepare_documents(docs.filter(F.col("kind") == "opening"))
    zero = F.lit(0).cast(SUM_MONEY)

    def signed(x, side, negative):
        m = main_code(x["account_code"])
        amt = F.when(F.coalesce(m.isin(*negative), F.lit(False)), -x["amount"]).otherwise(x["amount"])
        return F.when(x["side"] == side, amt).otherwise(F.lit(0))

    asset = F.aggregate("kept", zero, lambda acc, x: (acc + signed(x, "asset", CONTRA_ASSETS)).cast(SUM_MONEY))
    funding = F.aggregate("kept", zero, lambda acc, x: (acc + signed(x, "funding", OPENING_DEBIT_FUNDING)).cast(SUM_MONEY))
    posted = vouchers.filter(F.col("source") == "opening").groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("posted_openings"))
    out = d.select("doc_id", "entity_id", asset.alias("asset_total"), funding.alias("funding_total"))
    return out.join(posted, "entity_id", "left").select(
        "doc_id", "entity_id", "asset_total", "funding_total",
        (F.col("asset_total") - F.col("funding_total")).cast(SUM_MONEY).alias("gap"),
        F.coalesce("posted_openings", F.lit(0)).cast("long").alias("posted_openings"))
