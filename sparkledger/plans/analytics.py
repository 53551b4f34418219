"""Indicators, forecasts and activity: ratios, sales trend, cash inflow, audit views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.constants import (
    CASH_ACCOUNTS,
    COUNTERPARTY_ACCOUNTS,
    SECURE_CURRENT_RATIO,
    SECURE_QUICK_RATIO,
)
from sparkledger.functions.codes import account_class, main_code
from sparkledger.functions.money import SUM_MONEY, percentage, total
from sparkledger.plans.balances import entities

RATIO = "decimal(20,2)"


def _class_nets(journal: DataFrame) -> DataFrame:
    """Per entity: Dr − Cr of classes 1, 3, 5, 6, 7 and of main code 153."""
    j = journal.withColumn("main_code", main_code("account_code")).withColumn(
        "account_class", account_class("main_code"))
    net = F.col("debit") - F.col("credit")

    def by_class(k):
        return total(F.when(F.col("account_class") == k, net))

    return j.groupBy("entity_id").agg(
        by_class(1).alias("c1"), by_class(3).alias("c3"), by_class(5).alias("c5"),
        by_class(6).alias("c6"), by_class(7).alias("c7"),
        total(F.when(F.col("main_code") == 153, net)).alias("stock"),
    )


def _ratio(num, den):
    return F.coalesce(F.round(F.try_divide(num, den), 2), F.lit(0)).cast(RATIO)


def _indicator_columns() -> dict:
    """Ratios, liquidity status and income figures as expressions over one row of class totals."""
    stl = F.abs(F.col("c3"))
    cur = _ratio(F.col("c1"), stl)
    quick = _ratio(F.col("c1") - F.col("stock"), stl)
    income = (-F.col("c6")).cast(SUM_MONEY)
    expense = F.col("c7").cast(SUM_MONEY)
    net = (income - expense).cast(SUM_MONEY)
    div = F.when(income == 0, F.lit(1)).otherwise(income)
    secure = (cur >= F.lit(SECURE_CURRENT_RATIO).cast(RATIO)) & (quick >= F.lit(SECURE_QUICK_RATIO).cast(RATIO))
    return {
        "current_ratio": cur,
        "quick_ratio": quick,
        "debt_to_equity": _ratio(stl, F.abs(F.col("c5"))),
        "status": F.when(secure, "secure").otherwise("review"),
        "working_capital": (F.col("c1") + F.col("c3")).cast(SUM_MONEY),
        "income": income,
        "expense": expense,
        "net": net,
        "margin": percentage(net, div),
    }


def _indicators(journal: DataFrame, names) -> DataFrame:
    cols = _indicator_columns()
    return _class_nets(journal).select("entity_id", *[cols[n].alias(n) for n in names])


def financial_ratios(journal: DataFrame) -> DataFrame:
    """Current, quick and debt-to-equity ratios; 0 when the divisor is 0."""
    return _indicators(journal, ("current_ratio", "quick_ratio", "debt_to_equity"))


def liquidity_status(journal: DataFrame) -> DataFrame:
    """'secure' when the rounded current ratio ≥ 1.5 and quick ratio ≥ 1.0; working capital."""
    return _indicators(journal, ("current_ratio", "quick_ratio", "status", "working_capital"))


def income_vs_expense(journal: DataFrame) -> DataFrame:
    """Class 6 income, class 7 expense, net and margin (divisor 1 when income is 0)."""
    return _indicators(journal, ("income", "expense", "net", "margin"))


def monthly_sales(journal: DataFrame, sales_account: str = "600") -> DataFrame:
    """Credits to the sales account per entity and calendar month; debits are ignored."""
    return journal.filter(F.col("account_code") == sales_account).groupBy(
        "entity_id", F.year("posted_at").alias("year"), F.month("posted_at").alias("month")
    ).agg(total("credit").alias("sales"))


def sales_forecast(journal: DataFrame, months: int = 3) -> DataFrame:
    """latest + (latest − oldest) / n over the latest n ≤ 3 sales months; 0 without sales."""
    ms = monthly_sales(journal)
    w = Window.partitionBy("entity_id").orderBy(F.col("year").desc(), F.col("month").desc())
    recent = ms.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= months)
    agg = recent.groupBy("entity_id").agg(
        F.count(F.lit(1)).cast("int").alias("months_used"),
        F.min_by("sales", "rn").alias("latest"),
        F.max_by("sales", "rn").alias("oldest"),
    )
    fc = F.round(F.col("latest") + (F.col("latest") - F.col("oldest")) / F.col("months_used"), 2)
    out = entities(journal).join(agg, "entity_id", "left")
    return out.select(
        "entity_id", F.coalesce("months_used", F.lit(0)).cast("int").alias("months_used"),
        F.coalesce(fc, F.lit(0)).cast(SUM_MONEY).alias("forecast"))


def sales_trend_model(journal: DataFrame) -> DataFrame:
    """Least-squares line sales = a + b·t over each entity's months (t = 12·year + month)."""
    ms = monthly_sales(journal).withColumn("t", (F.col("year") * 12 + F.col("month")).cast("double")) \
        .withColumn("y", F.col("sales").cast("double"))
    s = ms.groupBy("entity_id").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.avg("t").alias("mt"), F.avg("y").alias("my"),
        F.covar_pop("t", "y").alias("cty"), F.var_pop("t").alias("vt"),
        F.max("t").alias("last_t"),
    ).filter(F.col("months") >= 2)
    slope = F.col("cty") / F.col("vt")
    intercept = F.col("my") - slope * F.col("mt")
    return s.select(
        "entity_id", "months", slope.alias("slope"), intercept.alias("intercept"),
        (intercept + slope * (F.col("last_t") + 1)).alias("prediction"))


def weekly_cash_inflow(journal: DataFrame, as_of: str, days: int = 8) -> DataFrame:
    """Debits to cash and bank over the eight days ending at as_of, by weekday, zero-filled."""
    end = F.lit(as_of).cast("date")
    d = F.to_date("posted_at")
    lines = journal.filter(F.col("account_code").isin(*CASH_ACCOUNTS) & (d >= F.date_sub(end, days - 1)) & (d <= end))
    inflow = lines.groupBy("entity_id", F.weekday("posted_at").alias("weekday")).agg(total("debit").alias("inflow"))
    grid = entities(journal).select("entity_id", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"))
    return grid.join(inflow, ["entity_id", "weekday"], "left").select(
        "entity_id", F.col("weekday").cast("int").alias("weekday"),
        F.coalesce("inflow", F.lit(0)).cast(SUM_MONEY).alias("inflow"))


def entity_counts(journal: DataFrame, vouchers: DataFrame, master: DataFrame, changes: DataFrame,
                  audit_log: DataFrame) -> DataFrame:
    """Vouchers with lines, live counterparties and logged actions per entity."""
    v = journal.groupBy("entity_id").agg(F.countDistinct("voucher_id").alias("voucher_count"))
    c = master.groupBy("entity_id").agg(F.count(F.lit(1)).alias("counterparty_count"))
    a = audit_log.filter(F.col("entity_id").isNotNull()).groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("log_count"))
    ids = (vouchers.select("entity_id").unionByName(changes.select("entity_id"))
           .unionByName(audit_log.select("entity_id")).filter(F.col("entity_id").isNotNull()).distinct())
    out = ids.join(v, "entity_id", "left").join(c, "entity_id", "left").join(a, "entity_id", "left")
    return out.select(
        "entity_id",
        *[F.coalesce(x, F.lit(0)).cast("long").alias(x) for x in ("voucher_count", "counterparty_count", "log_count")])


def audit_trail(audit_log: DataFrame) -> DataFrame:
    """Full audit history, newest first, with date, time and a reference padded to 6 digits."""
    return audit_log.orderBy(F.col("logged_at").desc(), F.col("log_id").desc()).select(
        "log_id", "entity_id", "action", "details",
        F.to_date("logged_at").alias("log_date"),
        F.date_format("logged_at", "HH:mm:ss").alias("log_time"),
        F.format_string("LOG-%06d", "log_id").alias("ref"),
    )


def recent_activity(audit_log: DataFrame, n: int = 5) -> DataFrame:
    """The n latest events per entity (a per-entity top-k, planned as a window group limit)."""
    w = Window.partitionBy("entity_id").orderBy(F.col("logged_at").desc(), F.col("log_id").desc())
    return audit_log.filter(F.col("entity_id").isNotNull()).withColumn("rank", F.row_number().over(w)).filter(
        F.col("rank") <= n).select("entity_id", F.col("rank").cast("int"), "log_id", "action", "logged_at")


def text_search(df: DataFrame, needle: str, cols=("action", "details")) -> DataFrame:
    """Rows whose columns, joined with one space (null as empty), contain needle, ignoring case."""
    hay = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in cols])
    return df.filter(F.lower(hay).contains(needle.lower()))


def counterparty_balances(journal: DataFrame, master: DataFrame) -> DataFrame:
    """Dr − Cr of receivable and payable lines tagged with each live counterparty."""
    tagged = journal.filter(F.col("account_code").isin(*COUNTERPARTY_ACCOUNTS) & F.col("counterparty_id").isNotNull())
    b = tagged.groupBy("counterparty_id", "entity_id").agg(total(F.col("debit") - F.col("credit")).alias("balance"))
    return master.join(b, ["counterparty_id", "entity_id"], "left").select(
        "counterparty_id", "entity_id", "name", "kind", F.coalesce("balance", F.lit(0)).cast(SUM_MONEY).alias("balance"))


def aged_receivables(journal: DataFrame, master: DataFrame, report_date: str) -> DataFrame:
    """Open receivable balance of each counterparty by days since posting.

    Settlements pay the oldest charges first. What stays open in an age group
    follows from the groups' sums alone: a group is paid once all older ones
    are, so no line has to be put in order.
    """
    age = F.datediff(F.lit(report_date).cast("date"), F.to_date("posted_at"))
    amount = F.col("debit") - F.col("credit")
    lines = journal.filter(F.col("account_code").isin("120", "121") & F.col("counterparty_id").isNotNull() & (age >= 0))
    groups = {"over_90": age > 90, "days_61_90": age.between(61, 90), "days_31_60": age.between(31, 60), "days_0_30": age <= 30}
    sums = lines.groupBy("entity_id", "counterparty_id").agg(
        total(amount).alias("balance"), total(F.when(amount < 0, -amount)).alias("paid"),
        *[total(F.when(which & (amount > 0), amount)).alias(name) for name, which in groups.items()]).filter("balance > 0")
    charged, still_open = F.lit(0), {}
    for name in groups:
        charged = charged + F.col(name)
        still_open[name] = F.greatest(F.lit(0), F.least(F.col(name), charged - F.col("paid"))).cast(SUM_MONEY).alias(name)
    return sums.join(master.select("entity_id", "counterparty_id", "name"), ["entity_id", "counterparty_id"], "left").select(
        "entity_id", "counterparty_id", "name", *[still_open[n] for n in reversed(groups)], "balance")


def entity_dashboard(journal: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per entity with lines: ratios, status, income and expense, forecast and counts.

    Ratios, status and income come from one aggregate of class totals; the
    forecast and the counts are joined to it by entity.
    """
    ind = _indicators(journal, ("current_ratio", "quick_ratio", "debt_to_equity", "status", "income", "expense",
                                "margin"))
    fc = sales_forecast(journal).select("entity_id", "forecast")
    out = ind.join(fc, "entity_id").join(counts, "entity_id", "left")
    return out.select(
        "entity_id", "current_ratio", "quick_ratio", "debt_to_equity", "status", "income", "expense", "margin",
        "forecast",
        *[F.coalesce(x, F.lit(0)).cast("long").alias(x) for x in ("voucher_count", "counterparty_count", "log_count")])


def approx_counterparty_reach(vouchers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct counterparties per entity and year."""
    return vouchers.groupBy("entity_id", F.year("posted_at").alias("year")).agg(
        F.approx_count_distinct("counterparty_id", rsd).cast("double").alias("counterparties"))


def approx_amount_quantiles(journal: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of positive line amounts per entity (rank error ≤ 1/accuracy)."""
    amt = F.greatest("debit", "credit")
    pos = journal.select("entity_id", amt.cast("double").alias("amount")).filter(F.col("amount") > 0)
    q = pos.groupBy("entity_id").agg(
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("entity_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
