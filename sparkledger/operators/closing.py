"""The period close: cost reflection, income closing, tax and result, plus previews.

All stages derive from one balance aggregate of the journal as of the
closing date, so the journal is scanned once however many stages run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.constants import CHECKLIST_STEPS, REFLECTION_ACCOUNTS, REFLECTION_TRIPLES, TAX_RATE
from sparkledger.functions.codes import account_class, main_code
from sparkledger.functions.money import SUM_MONEY, total
from sparkledger.operators.legs import expand_legs, leg, legs
from sparkledger.session import checkpointed
from sparkledger.sources.journal import as_of_filter

LINE_COLUMNS = ("entity_id", "account_code", "debit", "credit")


def _wide_amounts(lines: DataFrame) -> DataFrame:
    """Closing lines carry amounts as wide as the balances they come from."""
    return lines.withColumns({"debit": F.col("debit").cast(SUM_MONEY), "credit": F.col("credit").cast(SUM_MONEY)})


def closing_balances(journal: DataFrame, as_of: str | None) -> DataFrame:
    """Dr − Cr per entity and canonical code as of the date, with main code and class."""
    b = as_of_filter(journal, as_of).groupBy("entity_id", "account_code").agg(
        total(F.col("debit") - F.col("credit")).alias("balance"))
    return b.withColumn("main_code", main_code("account_code")).withColumn("account_class", account_class("main_code"))


def _tax(amount, rate):
    return F.round(amount * F.lit(rate).cast("decimal(5,4)"), 2)


def closing_preview(journal: DataFrame, as_of: str | None = None, tax_rate: str = TAX_RATE) -> DataFrame:
    """Non-zero class 6 (Cr − Dr) and class 7 (Dr − Cr, reflection accounts excluded) amounts with totals."""
    b = closing_balances(journal, as_of)
    cls = F.col("account_class")
    amount = F.when(cls == 6, -F.col("balance")).otherwise(F.col("balance")).cast(SUM_MONEY)
    rows = b.filter((cls == 6) | ((cls == 7) & ~F.col("account_code").isin(*REFLECTION_ACCOUNTS))).select(
        "entity_id", "account_code", F.col("account_class").cast("int").alias("class"), amount.alias("amount")
    ).filter(F.col("amount") != 0)
    w = Window.partitionBy("entity_id")
    inc = F.coalesce(F.sum(F.when(F.col("class") == 6, F.col("amount"))).over(w), F.lit(0)).cast(SUM_MONEY)
    cost = F.coalesce(F.sum(F.when(F.col("class") == 7, F.col("amount"))).over(w), F.lit(0)).cast(SUM_MONEY)
    out = rows.withColumn("income_total", inc).withColumn("cost_total", cost)
    tax = F.when(F.col("income_total") > 0, _tax(F.col("income_total"), tax_rate)).otherwise(F.lit(0)).cast(SUM_MONEY)
    return out.withColumn("tax", tax).withColumn("net", (F.col("income_total") - F.col("tax")).cast(SUM_MONEY))


def cost_reflection_lines(balances: DataFrame) -> DataFrame:
    """Dr reflection / Cr cost, then Dr target / Cr reflection, for each non-zero cost balance."""
    triples = balances.sparkSession.createDataFrame(
        [(int(c), c, r, t) for c, r, t in REFLECTION_TRIPLES], "main_code int, cost_account string, refl string, target string")
    costs = balances.join(F.broadcast(triples), "main_code").groupBy(
        "entity_id", "cost_account", "refl", "target").agg(total("balance").alias("b"))
    b = F.col("b")
    arr = legs(
        leg(1, F.col("refl"), "D", b), leg(1, F.col("cost_account"), "C", b),
        leg(2, F.col("target"), "D", b), leg(2, F.col("refl"), "C", b),
    )
    return expand_legs(costs.withColumn("legs", arr), "legs", ["entity_id", "cost_account"], SUM_MONEY).select(
        "entity_id", "cost_account", "step", "account_code", "debit", "credit")


def close_cost_reflection(journal: DataFrame, as_of: str | None = None) -> DataFrame:
    return _wide_amounts(cost_reflection_lines(closing_balances(journal, as_of)))


def _income_after_reflection(balances: DataFrame, reflection: DataFrame) -> DataFrame:
    """Σ(credit − debit) per class 6 code, including the reflection lines; non-zero only."""
    c6 = balances.filter(F.col("account_class") == 6).select("entity_id", "account_code", (-F.col("balance")).alias("b"))
    r6 = reflection.filter(account_class(main_code("account_code")) == 6).select(
        "entity_id", "account_code", (F.col("credit") - F.col("debit")).alias("b"))
    return c6.unionByName(r6).groupBy("entity_id", "account_code").agg(total("b").alias("b")).filter(F.col("b") != 0)


def income_closing_lines(income: DataFrame) -> DataFrame:
    """Reverse each class 6 balance; the net goes to 690 (credit for a profit)."""
    per_code = income.select(
        "entity_id", "account_code",
        F.greatest(F.col("b"), F.lit(0)).cast(SUM_MONEY).alias("debit"),
        F.greatest(-F.col("b"), F.lit(0)).cast(SUM_MONEY).alias("credit"))
    net = income.groupBy("entity_id").agg(total("b").alias("n")).filter(F.col("n") != 0).select(
        "entity_id", F.lit("690").alias("account_code"),
        F.greatest(-F.col("n"), F.lit(0)).cast(SUM_MONEY).alias("debit"),
        F.greatest(F.col("n"), F.lit(0)).cast(SUM_MONEY).alias("credit"))
    return per_code.unionByName(net)


def close_income_accounts(journal: DataFrame, as_of: str | None = None) -> DataFrame:
    bal = closing_balances(journal, as_of)
    return _wide_amounts(income_closing_lines(_income_after_reflection(bal, cost_reflection_lines(bal))))


def tax_and_result_lines(income: DataFrame, tax_rate: str = TAX_RATE) -> DataFrame:
    """Profit: tax to 360 via 691, result via 692 to 590. Loss: via 692 to 591."""
    n = income.groupBy("entity_id").agg(total("b").alias("n")).filter(F.col("n") != 0)
    tax = _tax(F.col("n"), tax_rate).cast(SUM_MONEY)
    after = (F.col("n") - F.col("tax")).cast(SUM_MONEY)
    loss = F.abs(F.col("n"))
    profit_legs = legs(
        leg(1, "691", "D", F.col("tax")), leg(1, "360", "C", F.col("tax")),
        leg(2, "690", "D", F.col("n")), leg(2, "691", "C", F.col("tax")), leg(2, "692", "C", after),
        leg(3, "692", "D", after), leg(3, "590", "C", after),
    )
    loss_legs = legs(
        leg(1, "692", "D", loss), leg(1, "690", "C", loss),
        leg(2, "591", "D", loss), leg(2, "692", "C", loss),
    )
    t = n.withColumn("tax", tax).withColumn("legs", F.when(F.col("n") > 0, profit_legs).otherwise(loss_legs))
    return expand_legs(t, "legs", ["entity_id"], SUM_MONEY).select("entity_id", "step", "account_code", "debit", "credit")


def close_tax_and_result(journal: DataFrame, as_of: str | None = None, tax_rate: str = TAX_RATE) -> DataFrame:
    bal = closing_balances(journal, as_of)
    return _wide_amounts(tax_and_result_lines(_income_after_reflection(bal, cost_reflection_lines(bal)), tax_rate))


def period_close(journal: DataFrame, as_of: str, tax_rate: str = TAX_RATE) -> DataFrame:
    """All closing lines with their stage ('reflect', 'income', 'result').

    An entity whose class 6 balances are all zero after reflection gets no
    lines at all, so closing an already closed journal posts nothing. The
    balance aggregate (entities × codes) is checkpointed once and every
    stage is derived from it.
    """
    bal = checkpointed(closing_balances(journal, as_of))
    refl = cost_reflection_lines(bal)
    income = _income_after_reflection(bal, refl)
    closing = income.select("entity_id").distinct()
    stages = (
        refl.join(closing, "entity_id", "left_semi").select(*LINE_COLUMNS).withColumn("stage", F.lit("reflect"))
        .unionByName(income_closing_lines(income).withColumn("stage", F.lit("income")))
        .unionByName(tax_and_result_lines(income, tax_rate).select(*LINE_COLUMNS).withColumn("stage", F.lit("result")))
    )
    return _wide_amounts(stages.select("entity_id", "stage", "account_code", "debit", "credit"))


def closing_checklist(events: DataFrame, steps: int = CHECKLIST_STEPS) -> DataFrame:
    """Latest state of each checklist step per entity, progress percentage and stage."""
    latest = events.filter(F.col("step_index").between(0, steps - 1)).groupBy("entity_id", "step_index").agg(
        F.max_by("done", "seq").alias("done"))
    done = latest.groupBy("entity_id").agg(F.count_if("done").alias("done_steps"))
    ents = events.select("entity_id").distinct()
    return checklist_state(ents.join(done, "entity_id", "left"), steps)


def checklist_state(done: DataFrame, steps: int = CHECKLIST_STEPS) -> DataFrame:
    """Progress and stage from a done-step count per entity."""
    d = F.coalesce(F.col("done_steps"), F.lit(0))
    progress = F.round(d.cast("decimal(10,0)") * 100 / steps, 0).cast("int")
    out = done.select("entity_id", d.cast("int").alias("done_steps"), progress.alias("progress"))
    p = F.col("progress")
    stage = (F.when(p == 0, "not_started").when(p < 40, "recording").when(p < 80, "valuation")
             .when(p < 100, "final_checks").otherwise("complete"))
    return out.withColumn("stage", stage)
