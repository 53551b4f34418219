"""Fixed assets: register, depreciation rules, full schedules and postings.

Depreciation of year y (1 + earlier charges), first matching case:
1. pro rata (method 'pro_rata' or main account 254) and y = 1:
   cost / life / 12 × (13 − purchase month), 12 months without a date;
2. y ≥ life: the whole net book value;
3. declining balance: NBV × 2 / life;
4. otherwise straight line: cost / life.
The charge is capped at NBV, rounded half-up to cents, and skipped if zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.functions.codes import canonical_code, main_code
from sparkledger.functions.money import MONEY, SUM_MONEY
from sparkledger.operators.legs import expand_legs, leg, legs
from sparkledger.operators.posting import accumulated_account, asset_accumulation

METHODS = ("straight_line", "declining", "pro_rata")
WIDE = "decimal(38,10)"


def normalise_assets(assets: DataFrame) -> DataFrame:
    method = F.lower(F.trim("method"))
    return assets.select(
        "asset_id", "entity_id", "name", canonical_code("account_code").alias("account_code"), "purchase_date",
        F.col("cost").cast(MONEY).alias("cost"), "life_years",
        F.when(method.isin(*METHODS), method).otherwise("straight_line").alias("method"),
        F.lower(F.trim("status")).alias("status"),
    ).withColumn("pro_rata", (F.col("method") == "pro_rata") | (main_code("account_code") == 254)).withColumn(
        "months_first_year", 13 - F.coalesce(F.month("purchase_date"), F.lit(1)))


def asset_register(assets: DataFrame, journal: DataFrame | None, accumulation: DataFrame | None = None) -> DataFrame:
    """Every asset with accumulated depreciation from the journal, NBV and status.

    ``accumulation`` (asset_id, accumulated) may be given instead of the
    journal when the caller has already aggregated it.
    """
    a = normalise_assets(assets)
    acc = (asset_accumulation(journal) if accumulation is None else accumulation).select("asset_id", "accumulated")
    out = a.join(acc, "asset_id", "left").withColumn("accumulated", F.coalesce("accumulated", F.lit(0)).cast(SUM_MONEY))
    return out.select("asset_id", "entity_id", "name", "account_code", "cost", "accumulated",
                      (F.col("cost") - F.col("accumulated")).cast(SUM_MONEY).alias("nbv"), "status")


def charge_rule(year: Column, nbv: Column, cost: Column, life: Column, method: Column, pro_rata: Column,
                months: Column) -> Column:
    """Unrounded charge of a year before the NBV cap (cases 1 to 4).

    A life below one year gives null rather than a division error, since
    Spark may evaluate the rule before the filter that drops such assets.
    """
    life = F.when(life >= 1, life)
    raw = (F.when(pro_rata & (year == 1), cost * months / (life * 12))
           .when(year >= life, nbv)
           .when(method == "declining", nbv * 2 / life)
           .otherwise(cost / life))
    return F.round(F.least(raw.cast(WIDE), nbv.cast(WIDE)), 2).cast(MONEY)


def depreciation_next_charge(assets: DataFrame, journal: DataFrame) -> DataFrame:
    """Next year's charge for every active asset, from the charges already in the journal."""
    a = normalise_assets(assets)
    acc = asset_accumulation(journal)
    d = a.join(acc, "asset_id", "left").select(
        "*", (F.col("cost") - F.coalesce("accumulated", F.lit(0))).cast(SUM_MONEY).alias("nbv"),
        (F.coalesce("charge_vouchers", F.lit(0)) + 1).cast("int").alias("year_no"))
    d = d.filter((F.col("status") == "active") & (F.col("life_years") >= 1) & (F.col("cost") > 0)
                 & (F.col("nbv") > F.lit(0.01)))
    charge = charge_rule(F.col("year_no"), F.col("nbv"), F.col("cost"), F.col("life_years"), F.col("method"),
                         F.col("pro_rata"), F.col("months_first_year"))
    return d.select("asset_id", "entity_id", "year_no", charge.alias("charge"), "account_code").filter(
        F.col("charge") != 0).select("asset_id", "entity_id", "year_no", "charge", "account_code")


def depreciation_schedule(assets: DataFrame) -> DataFrame:
    """Every year's charge, accumulated amount and NBV, folded year by year inside each row."""
    a = normalise_assets(assets).filter((F.col("cost") > 0) & (F.col("life_years") >= 1))
    row_t = "struct<year_no:int,charge:decimal(18,2),accumulated:decimal(18,2),nbv:decimal(18,2)>"
    init = F.struct(F.col("cost").alias("nbv"), F.lit(False).alias("stop"),
                    F.array().cast(f"array<{row_t}>").alias("rows"))

    def step(acc, y):
        nbv = acc["nbv"]
        charge = charge_rule(y, nbv, F.col("cost"), F.col("life_years"), F.col("method"), F.col("pro_rata"),
                             F.col("months_first_year"))
        stop = acc["stop"] | (nbv <= F.lit(0.01)) | (charge == 0)
        new_nbv = (nbv - charge).cast(MONEY)
        row = F.struct(y.cast("int").alias("year_no"), charge.alias("charge"),
                       (F.col("cost") - new_nbv).cast(MONEY).alias("accumulated"), new_nbv.alias("nbv"))
        return F.struct(
            F.when(stop, nbv).otherwise(new_nbv).cast(MONEY).alias("nbv"),
            stop.alias("stop"),
            F.when(stop, acc["rows"]).otherwise(F.concat(acc["rows"], F.array(row))).alias("rows"))

    years = F.sequence(F.lit(1), F.col("life_years") + 1)
    folded = a.select("asset_id", F.aggregate(years, init, step).alias("s"))
    return folded.select("asset_id", F.inline("s.rows"))


def depreciation_lines(next_charges: DataFrame) -> DataFrame:
    """Dr 770 / Cr the accumulated depreciation account, both lines carrying the asset."""
    arr = legs(leg(1, "770", "D", F.col("charge")), leg(1, accumulated_account(F.col("account_code")), "C", F.col("charge")))
    out = expand_legs(next_charges.withColumn("legs", arr), "legs", ["entity_id", "asset_id", "year_no"])
    return out.select("entity_id", "asset_id", "year_no", "account_code", "debit", "credit")
