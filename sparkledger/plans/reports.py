"""Books and statements: trial balance, ledgers, balance sheet, income statement.

All reports read the cleaned journal (``sources.journal.build_journal``) and
aggregate per entity first; chart names are attached to the aggregate with a
size-checked broadcast of the chart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.constants import (
    ACCRUAL_CATEGORIES,
    ACCUMULATED_DEPRECIATION,
    ADVANCE_ACCOUNTS,
    ADVANCE_ASSET_ACCOUNTS,
    CONTRA_ASSETS,
    CONTRA_FUNDING,
    COUNTERPARTY_ACCOUNTS,
    TAX_RATE,
    VAT_ACCOUNTS,
)
from sparkledger.functions.codes import group_code, main_code
from sparkledger.functions.money import MONEY, SUM_MONEY, percentage, total
from sparkledger.functions.text import plain_ascii
from sparkledger.plans.balances import account_balances, classified_balances
from sparkledger.session import bounded_broadcast, checkpointed
from sparkledger.sources.chart import chart_names


#: Lines of an account that one task may put in order.
ACCOUNT_LINES = 1_000_000


def _side(balance, zero_word: str):
    return (F.when(balance > 0, "debit").when(balance < 0, "credit").otherwise(zero_word))


def trial_balance(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Debit and credit totals, balance and side per entity and used code; unknown codes kept."""
    tb = account_balances(journal)
    names = bounded_broadcast(chart_names(accounts))
    return tb.join(names, "account_code", "left").select(
        "entity_id", "account_code", "name", "debit_total", "credit_total", "balance",
        _side(F.col("balance"), "zero").alias("side"))


def trial_balance_totals(journal: DataFrame) -> DataFrame:
    """Per-entity totals over the trial balance, the gap and a balanced flag."""
    tb = account_balances(journal)
    return tb.groupBy("entity_id").agg(
        total("debit_total").alias("debit_total"),
        total("credit_total").alias("credit_total"),
        total(F.abs("balance")).alias("abs_balance_total"),
    ).select(
        "entity_id", "debit_total", "credit_total",
        (F.col("debit_total") - F.col("credit_total")).cast(SUM_MONEY).alias("gap"),
        "abs_balance_total",
        (F.abs(F.col("debit_total") - F.col("credit_total")) < F.lit(0.01)).alias("balanced"),
    ).select("entity_id", "debit_total", "credit_total", "gap", "abs_balance_total", "balanced")


def journal_listing(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every line with header fields and account name, newest first."""
    names = bounded_broadcast(chart_names(accounts)).withColumnRenamed("name", "account_name")
    return journal.join(names, "account_code", "left").select(
        "entity_id", "voucher_id", "line_id", "posted_at", "description", "account_code",
        "account_name", "debit", "credit",
    ).orderBy(F.col("posted_at").desc(), F.col("voucher_id").desc(), F.col("line_id").asc())


def account_ledger(journal: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """T-account ledger: ordered movements with sequence, running balance and account totals.

    ``codes`` limits it to these canonical account codes. An account with more
    than ``ACCOUNT_LINES`` lines isn't left to one task: the running balance then comes
    in two levels, from lines windowed within (entity, account, hour) and a
    small per-hour aggregate with the running totals of all earlier hours.
    """
    if codes is not None:
        journal = journal.filter(F.col("account_code").isin(*codes))
    keys = ["entity_id", "account_code"]
    j = checkpointed(journal.select(*keys, "line_id", "voucher_id", "posted_at", "debit", "credit"))
    busiest = j.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    j = j.withColumn("hour", F.date_trunc("hour", "posted_at") if busiest > ACCOUNT_LINES else F.lit(0))
    hourly = j.groupBy(*keys, "hour").agg(
        total(F.col("debit") - F.col("credit")).alias("hour_net"),
        F.count(F.lit(1)).alias("hour_count"),
        total("debit").alias("hour_debit"),
        total("credit").alias("hour_credit"),
    )
    before = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    prefix = hourly.select(
        *keys, "hour",
        F.coalesce(F.sum("hour_net").over(before), F.lit(0)).cast(SUM_MONEY).alias("net_before"),
        F.coalesce(F.sum("hour_count").over(before), F.lit(0)).alias("count_before"),
        F.sum("hour_count").over(whole).cast("long").alias("movement_count"),
        F.sum("hour_debit").over(whole).cast(SUM_MONEY).alias("debit_total"),
        F.sum("hour_credit").over(whole).cast(SUM_MONEY).alias("credit_total"),
    )
    in_hour = Window.partitionBy(*keys, "hour").orderBy("posted_at", "voucher_id", "line_id")
    lines = j.select(
        "*",
        F.row_number().over(in_hour).alias("rn"),
        F.sum(F.col("debit") - F.col("credit")).over(
            in_hour.rowsBetween(Window.unboundedPreceding, 0)).alias("run_in_hour"),
    )
    out = lines.join(prefix, [*keys, "hour"], "inner")
    final = F.col("debit_total") - F.col("credit_total")
    return out.select(
        "entity_id", "account_code", "line_id", "posted_at",
        (F.col("count_before") + F.col("rn")).cast("int").alias("seq"),
        "debit", "credit",
        (F.col("net_before") + F.col("run_in_hour")).cast(SUM_MONEY).alias("running_balance"),
        "movement_count", "debit_total", "credit_total",
        _side(final, "closed").alias("balance_side"),
    )


def _sheet_accounts(journal: DataFrame) -> DataFrame:
    """Every account of classes 1 to 5 with its amounts, those of 0 included."""
    b = classified_balances(journal).filter(F.col("account_class").between(1, 5))
    cls = F.col("account_class")
    m = F.col("main_code")
    contra_asset = m.isin(*CONTRA_ASSETS)
    contra_funding = m.isin(*CONTRA_FUNDING)
    natural = F.when(cls <= 2, F.col("balance")).otherwise(-F.col("balance"))
    shown = (F.when(contra_asset, -F.col("balance"))
             .when(contra_funding, F.abs(F.col("balance")))
             .otherwise(natural))
    out = b.select(
        "entity_id", "account_code", F.col("account_class").cast("int").alias("account_class"),
        F.when(cls <= 2, "assets").when(cls <= 4, "liabilities").otherwise("equity").alias("section"),
        (contra_asset | contra_funding).alias("is_contra"),
        shown.cast(SUM_MONEY).alias("shown"),
    ).withColumn("signed", F.when(F.col("is_contra"), -F.col("shown")).otherwise(F.col("shown")).cast(SUM_MONEY))
    return out


def balance_sheet(journal: DataFrame) -> DataFrame:
    """Classes 1 to 5 with section, shown and signed amounts; contra accounts subtracted."""
    return _sheet_accounts(journal).filter((F.col("shown") != 0) | F.col("is_contra"))


def balance_sheet_levels(journal: DataFrame) -> DataFrame:
    """The balance sheet by account, group, class and side, all from one pass over its accounts.

    Codes below a row's level are null, so the rows under it are those with the same codes and one more.
    """
    sheet = balance_sheet(journal).select(
        "entity_id", F.when(F.col("account_class") <= 2, "assets").otherwise("funding").alias("side"), "account_class",
        group_code(main_code("account_code")).alias("account_group"), "account_code", "signed")
    codes = ["side", "account_class", "account_group", "account_code"]
    sets = [["entity_id", *codes[:depth]] for depth in range(1, 5)]
    above = [F.when(F.grouping(code) == 0, name) for code, name in (("account_code", "account"), ("account_group", "group"), ("account_class", "class"))]
    level = F.coalesce(*above, F.lit("side"))
    return sheet.groupingSets(sets, "entity_id", *codes).agg(
        level.alias("level"), total("signed").alias("amount"), F.count("*").alias("accounts")).select("entity_id", "level", *codes, "amount", "accounts")


def balance_sheet_totals(journal: DataFrame) -> DataFrame:
    """Class subtotals, both sides, their gap, balanced flag and working capital."""
    bs = _sheet_accounts(journal)
    cls = {k: total(F.when(F.col("account_class") == k, F.col("signed"))).alias(f"class{k}") for k in range(1, 6)}
    t = bs.groupBy("entity_id").agg(*cls.values())
    asset = F.col("class1") + F.col("class2")
    funding = F.col("class3") + F.col("class4") + F.col("class5")
    return t.select(
        "entity_id", "class1", "class2", "class3", "class4", "class5",
        asset.cast(SUM_MONEY).alias("asset_total"),
        funding.cast(SUM_MONEY).alias("funding_total"),
        (asset - funding).cast(SUM_MONEY).alias("gap"),
        (F.abs(asset - funding) < F.lit(0.01)).alias("balanced"),
        (F.col("class1") - F.col("class3")).cast(SUM_MONEY).alias("working_capital"),
    )


def _b(mains):
    """Σ(credit − debit) over the given main codes, from per-main-code rows."""
    return total(F.when(F.col("main_code").isin(*mains), F.col("b")))


def _abs_b(mains):
    return total(F.when(F.col("main_code").isin(*mains), F.abs(F.col("b"))))


def income_statement(journal: DataFrame, tax_rate: str = TAX_RATE) -> DataFrame:
    """The seventeen income statement measures per entity.

    b(x) is Σ(credit − debit) of main code x including its sub-accounts;
    deductions and expenses take the absolute value of each main code.
    """
    per_main = journal.withColumn("main_code", main_code("account_code")).groupBy("entity_id", "main_code").agg(
        total(F.col("credit") - F.col("debit")).alias("b"))
    m = per_main.groupBy("entity_id").agg(
        _b([600]).alias("gross_sales"),
        _abs_b([610, 611, 612]).alias("sales_deductions"),
        _abs_b([621]).alias("cogs"),
        _abs_b([631]).alias("marketing"),
        _abs_b([632]).alias("administration"),
        _b(range(642, 650)).alias("other_income"),
        _abs_b(range(653, 660)).alias("other_expense"),
        _abs_b([660, 661]).alias("finance_expense"),
        _b([671, 672, 679]).alias("extraordinary_income"),
        _abs_b([680, 681, 689]).alias("extraordinary_expense"),
    )
    c = F.col
    out = (
        m.withColumn("net_sales", c("gross_sales") - c("sales_deductions"))
        .withColumn("gross_profit", c("net_sales") - c("cogs"))
        .withColumn("operating_profit", c("gross_profit") - c("marketing") - c("administration"))
        .withColumn("ordinary_profit",
                    c("operating_profit") + c("other_income") - c("other_expense") - c("finance_expense"))
        .withColumn("pretax_profit",
                    c("ordinary_profit") + c("extraordinary_income") - c("extraordinary_expense"))
        .withColumn("tax", F.when(c("pretax_profit") > 0,
                                  F.round(c("pretax_profit") * F.lit(tax_rate).cast("decimal(5,4)"), 2))
                    .otherwise(F.lit(0)))
        .withColumn("net_profit", c("pretax_profit") - c("tax"))
    )
    cols = ["gross_sales", "sales_deductions", "net_sales", "cogs", "gross_profit", "marketing",
            "administration", "operating_profit", "other_income", "other_expense", "finance_expense",
            "ordinary_profit", "extraordinary_income", "extraordinary_expense", "pretax_profit", "tax",
            "net_profit"]
    return out.select("entity_id", *[c(x).cast(SUM_MONEY).alias(x) for x in cols])


def annual_comparison(journal: DataFrame) -> DataFrame:
    """Sales, profits, sales growth and year-end position of each entity and calendar year with lines.

    The journal is aggregated once by account and year. The statements then take
    an entity's year as if it were an entity: for results with that year's
    amounts, for the position with those of all years up to it.
    """
    yearly = journal.groupBy("entity_id", "account_code", F.year("posted_at").alias("year")).agg(
        total("debit").alias("debit"), total("credit").alias("credit"))
    yearly = checkpointed(yearly)
    period = F.struct("entity_id", "year").alias("entity_id")
    amounts = ("account_code", "debit", "credit")
    results = income_statement(yearly.select(period, *amounts))
    ends = yearly.select("entity_id", F.col("year").alias("end")).distinct()
    so_far = yearly.join(ends, "entity_id").filter("year <= end")
    position = balance_sheet_totals(so_far.select(F.struct("entity_id", F.col("end").alias("year")).alias("entity_id"), *amounts))
    both = results.join(position, "entity_id", "left").select("entity_id.*", *results.columns[1:], *position.columns[1:])
    earlier = F.lag(F.struct("year", "net_sales")).over(Window.partitionBy("entity_id").orderBy("year"))
    both = both.withColumn("earlier", earlier)
    p = F.col("earlier.net_sales")
    growth = F.when((F.col("earlier.year") == F.col("year") - 1) & (p > 0), percentage(F.col("net_sales") - p, p))

    def amount(value, name):
        return F.coalesce(value, F.lit(0)).cast(SUM_MONEY).alias(name)

    return both.select(
        "entity_id", "year", "net_sales", "gross_profit", "operating_profit", "net_profit", growth.alias("sales_growth"),
        amount(F.col("asset_total"), "asset_total"), amount(F.col("class3") + F.col("class4"), "liabilities"),
        amount(F.col("class5"), "equity"), amount(F.col("working_capital"), "working_capital"))


def income_statement_lines(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Non-zero class 6 amounts (Cr − Dr) with the entity's positive, negative and net totals."""
    b = classified_balances(journal).filter(F.col("account_class") == 6)
    b = b.select("entity_id", "account_code", (-F.col("balance")).cast(SUM_MONEY).alias("amount")).filter(
        F.col("amount") != 0)
    w = Window.partitionBy("entity_id")
    names = bounded_broadcast(chart_names(accounts))
    return b.join(names, "account_code", "left").select(
        "entity_id", "account_code", "name", "amount",
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))).over(w), F.lit(0)).cast(SUM_MONEY)
        .alias("positive_total"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))).over(w), F.lit(0)).cast(SUM_MONEY)
        .alias("negative_total"),
        F.sum("amount").over(w).cast(SUM_MONEY).alias("net_total"),
    )


def _code_summary(journal: DataFrame, predicate) -> DataFrame:
    b = account_balances(journal.filter(predicate))
    return b.select("entity_id", "account_code", F.col("debit_total").alias("debit"),
                    F.col("credit_total").alias("credit"), F.col("balance").alias("net"))


def vat_account_summary(journal: DataFrame) -> DataFrame:
    """Debit, credit and net of the VAT accounts per entity."""
    return _code_summary(journal, F.col("account_code").isin(*VAT_ACCOUNTS))


def memo_balances(journal: DataFrame) -> DataFrame:
    """Debit, credit and net per memorandum (class 9) account."""
    return _code_summary(journal, F.col("account_code").startswith("9"))


def advance_balances(journal: DataFrame) -> DataFrame:
    """Balances of advances and deposits given and received, with the entity's absolute total."""
    b = account_balances(journal.filter(F.col("account_code").isin(*ADVANCE_ACCOUNTS)))
    w = Window.partitionBy("entity_id")
    return b.select(
        "entity_id", "account_code", "balance",
        F.when(F.col("account_code").isin(*ADVANCE_ASSET_ACCOUNTS), "asset").otherwise("liability").alias("kind"),
        (F.col("balance") != 0).alias("is_open"),
        F.sum(F.abs("balance")).over(w).cast(SUM_MONEY).alias("abs_total"),
    )


def accrual_balances(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Non-zero prepaid, accrued and deferred balances with a category and label."""
    mains = [m for m, _ in ACCRUAL_CATEGORIES]
    b = classified_balances(journal.filter(main_code("account_code").isin(*mains)))
    b = b.filter(F.col("balance") != 0)
    category = F.lit(None).cast("string")
    for m, name in reversed(ACCRUAL_CATEGORIES):
        category = F.when(F.col("main_code") == m, name).otherwise(category)
    names = bounded_broadcast(chart_names(accounts))
    return b.join(names, "account_code", "left").select(
        "entity_id", "account_code", F.coalesce("name", "account_code").alias("label"),
        category.alias("category"), "balance")


def long_term_liabilities(journal: DataFrame) -> DataFrame:
    """Non-zero class 4 amounts (Cr − Dr) with status and the entity's total."""
    b = classified_balances(journal).filter(F.col("account_class") == 4)
    b = b.select("entity_id", "account_code", (-F.col("balance")).cast(SUM_MONEY).alias("amount")).filter(
        F.col("amount") != 0)
    w = Window.partitionBy("entity_id")
    return b.select(
        "entity_id", "account_code", "amount",
        F.when(F.col("amount") > 0, "active").otherwise("reversed").alias("status"),
        F.sum("amount").over(w).cast(SUM_MONEY).alias("total"))


def asset_distribution(journal: DataFrame) -> DataFrame:
    """Class 1 and 2 accounts with a positive Dr − Cr balance."""
    b = classified_balances(journal).filter(F.col("account_class").isin(1, 2) & (F.col("balance") > 0))
    return b.select("entity_id", "account_code", F.col("balance").alias("amount"))


def inventory_balances(journal: DataFrame) -> DataFrame:
    """Value per merchandise (153) sub-account with the entity's in-stock total and count."""
    b = account_balances(journal.filter(main_code("account_code") == 153))
    w = Window.partitionBy("entity_id")
    in_stock = F.col("balance") > 0
    return b.select(
        "entity_id", "account_code", F.col("balance").alias("value"), in_stock.alias("in_stock"),
        F.coalesce(F.sum(F.when(in_stock, F.col("balance"))).over(w), F.lit(0)).cast(SUM_MONEY)
        .alias("total_value"),
        F.count(F.when(in_stock, 1)).over(w).cast("long").alias("item_count"),
    )


def voucher_balance_check(journal: DataFrame, tolerance: str = "0.00") -> DataFrame:
    """Debit and credit totals per voucher, their difference and a balanced flag."""
    v = journal.groupBy("voucher_id", "entity_id").agg(
        total("debit").alias("debit_total"), total("credit").alias("credit_total"))
    diff = (F.col("debit_total") - F.col("credit_total")).cast(SUM_MONEY)
    return v.select("voucher_id", "entity_id", "debit_total", "credit_total", diff.alias("difference"),
                    (F.abs(diff) <= F.lit(tolerance).cast("decimal(18,2)")).alias("balanced"))


def journal_filter(journal: DataFrame, entities=None, codes=None, prefixes=None, exclude_prefixes=None,
                   sources=None, start=None, end=None) -> DataFrame:
    """The shared report predicates: owner, codes, prefix, excluded prefix, source, [start, end)."""
    cond = F.lit(True)
    if entities is not None:
        cond = cond & F.col("entity_id").isin(*entities)
    if codes is not None:
        cond = cond & F.col("account_code").isin(*codes)
    if prefixes:
        any_prefix = F.lit(False)
        for p in prefixes:
            any_prefix = any_prefix | F.col("account_code").startswith(p)
        cond = cond & any_prefix
    for p in exclude_prefixes or ():
        cond = cond & ~F.col("account_code").startswith(p)
    if sources is not None:
        cond = cond & F.col("source").isin(*sources)
    if start is not None:
        cond = cond & (F.col("posted_at") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("posted_at") < F.lit(end).cast("timestamp"))
    return journal.filter(cond)


def invoice_documents(journal: DataFrame, max_chars: int = 40, default_text: str = "Accounting entry") -> DataFrame:
    """Invoice records: number, date and one plain-ASCII item per journal line."""
    text = F.substring(plain_ascii("description"), 1, max_chars)
    return journal.select(
        "entity_id", "voucher_id", "line_id",
        F.concat(F.lit("INV-"), F.col("voucher_id").cast("string")).alias("invoice_no"),
        F.to_date("posted_at").alias("invoice_date"),
        F.when(F.coalesce(text, F.lit("")) == "", F.lit(default_text)).otherwise(text).alias("item_text"),
        "account_code",
        F.greatest("debit", "credit").cast(MONEY).alias("amount"),
    )


def period_trial_balance(journal: DataFrame) -> DataFrame:
    """Monthly movements per entity and code with the cumulative closing balance."""
    monthly = journal.withColumn("month", F.trunc("posted_at", "month")).groupBy(
        "entity_id", "account_code", "month").agg(total("debit").alias("debit"), total("credit").alias("credit"))
    run = Window.partitionBy("entity_id", "account_code").orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0)
    return monthly.select(
        "entity_id", "account_code", "month", "debit", "credit",
        F.sum(F.col("debit") - F.col("credit")).over(run).cast(SUM_MONEY).alias("closing_balance"))



def subledger_tie_out(journal: DataFrame, stock: DataFrame, register: DataFrame, balances: DataFrame, entities: DataFrame) -> DataFrame:
    """Whether stock, asset and counterparty records agree with the accounts they explain.

    ``stock`` is a FIFO valuation, ``register`` the asset register and
    ``balances`` the counterparties' balances. Every row of ``entities`` gets
    four rows, one for each area, and an amount without records is 0.
    """
    accounts = account_balances(journal).select("entity_id", "account_code", "balance", main_code("account_code").alias("main_code"))
    main, amount = F.col("main_code"), F.col("balance")
    worn = main.isin(*ACCUMULATED_DEPRECIATION)
    ledger = {
        "inventory": F.when(main == 153, amount),
        "asset_cost": F.when(main.between(250, 279) & ~worn, amount),
        "asset_depreciation": F.when(worn, -amount),
        "counterparties": F.when(F.col("account_code").isin(*COUNTERPARTY_ACCOUNTS), amount),
    }
    active = register.filter("status = 'active'")
    records = {
        "inventory": stock.select("entity_id", F.col("remaining_value").alias("amount")),
        "asset_cost": active.select("entity_id", F.col("cost").alias("amount")),
        "asset_depreciation": active.select("entity_id", F.col("accumulated").alias("amount")),
        "counterparties": balances.select("entity_id", F.col("balance").alias("amount")),
    }
    none = F.lit(0).cast(SUM_MONEY)
    by_area = F.explode(F.array(*[F.struct(F.lit(area).alias("area"), F.coalesce(value, none).alias("ledger")) for area, value in ledger.items()]))
    rows = accounts.select("entity_id", by_area.alias("a")).select("entity_id", "a.area", "a.ledger", none.alias("register"))
    for area, found in records.items():
        rows = rows.unionByName(found.groupBy("entity_id").agg(total("amount").alias("register")).select(
            "entity_id", F.lit(area).alias("area"), none.alias("ledger"), "register"))
    every = entities.select("entity_id").distinct().select(
        "entity_id", F.explode(F.array(*map(F.lit, ledger))).alias("area"), none.alias("ledger"), none.alias("register"))
    sums = rows.unionByName(every).groupBy("entity_id", "area").agg(total("ledger").alias("ledger"), total("register").alias("register"))
    gap = (F.col("ledger") - F.col("register")).cast(SUM_MONEY)
    return sums.select("*", gap.alias("difference"), (F.abs(gap) < F.lit("0.01").cast("decimal(3,2)")).alias("agrees"))
