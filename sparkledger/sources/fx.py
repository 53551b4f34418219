"""Central-bank FX bulletins: parse the XML text and keep the current rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkledger.functions.money import RATE

BULLETIN_SCHEMA = "Currency array<struct<_CurrencyCode: string, ForexBuying: string>>, _corrupt string"
CURRENCIES = ("USD", "EUR")


def bulletin_files(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """A stream of bulletins kept as XML files, one each, under ``bulletin_id=<id>/fetched_at=<time>`` in a folder."""
    reader = spark.readStream.schema("xml string, bulletin_id long, fetched_at timestamp")
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).text(folder, wholetext=True)


def _parsed(bulletins: DataFrame) -> DataFrame:
    """Bulletins with their parsed document ``p``, and whether it is ``broken``."""
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
    parsed = bulletins.select("bulletin_id", "fetched_at", F.from_xml("xml", BULLETIN_SCHEMA, options).alias("p"))
    return parsed.withColumn("broken", F.col("p").isNull() | F.col("p._corrupt").isNotNull())


def broken_bulletins(bulletins: DataFrame) -> DataFrame:
    """Bulletins that aren't well-formed XML."""
    return _parsed(bulletins).filter("broken").select("bulletin_id", "fetched_at")


def fx_rates_refresh(bulletins: DataFrame, currencies=CURRENCIES) -> DataFrame:
    """USD and EUR buying rates, one row per bulletin and currency.

    Malformed documents (truncated or otherwise not well formed) land in the
    corrupt-record column and contribute nothing; empty or comma-decimal
    values give no row.
    """
    ok = _parsed(bulletins.dropDuplicates(["bulletin_id"])).filter("not broken")
    cur = ok.select("bulletin_id", "fetched_at", F.explode("p.Currency").alias("c"))
    text = F.trim(F.col("c.ForexBuying"))
    rate = F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), text.try_cast(RATE))
    return cur.filter(F.col("c._CurrencyCode").isin(*currencies)).select(
        "bulletin_id", F.col("c._CurrencyCode").alias("currency"), rate.alias("rate"),
        F.col("fetched_at").alias("updated_at")).filter(F.col("rate").isNotNull())


def fx_rates_latest(rates: DataFrame) -> DataFrame:
    """One rate per currency: the latest updated_at, ties to the larger bulletin_id."""
    return rates.groupBy("currency").agg(
        F.max_by(F.struct("rate", "updated_at"), F.struct("updated_at", "bulletin_id")).alias("r")).select(
        "currency", F.col("r.rate").alias("rate"), F.col("r.updated_at").alias("updated_at"))


def rates_in_force(rates: DataFrame) -> DataFrame:
    """Each rate above 0 with the days on which it was in force, one row a day, from ``since`` until before ``until``.

    The last rate of a currency has no end: its last row is that of the latest day of all rates,
    and stands for all later ones.
    """
    usable = rates.filter("rate > 0").groupBy("currency", F.col("updated_at").alias("since")).agg(F.max_by("rate", "bulletin_id").alias("rate"))
    last = F.max("day").over(Window.partitionBy())
    ends = usable.groupBy("currency").agg(F.to_date(F.max("since")).alias("day")).select("currency", last.alias("last_day"))
    spans = usable.withColumn("until", F.lead("since").over(Window.partitionBy("currency").orderBy("since"))).join(ends, "currency")
    days = F.sequence(F.to_date("since"), F.coalesce(F.to_date("until"), F.col("last_day")))
    return spans.select("currency", "rate", "since", "until", F.explode(days).alias("day"))
