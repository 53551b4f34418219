"""Posting: business documents to balanced journal lines.

``prepare_documents`` removes repeated documents and normalises account
fields; ``validate_documents`` gives each invalid document one reason (the
first failing check); ``document_legs`` builds each accepted document's
lines as an array of legs. Apart from the de-duplication by doc_id, asset
sales (which need the asset register) and stock counts (which need the
journal), posting is row-local: no shuffle, and the same code runs on a
stream.

Voucher ids are ``<kind>:<doc_id>:<step>``, so reposting the same document
always produces the same keys.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.constants import (
    ACCUMULATED_DEPRECIATION,
    CONTRA_ASSETS,
    DEFAULT_VAT_RATE,
    DOCUMENT_KINDS,
    OPENING_DEBIT_FUNDING,
    VAT_RATES,
)
from sparkledger.functions.codes import blank_to_null, canonical_code, code_offset, main_code
from sparkledger.functions.money import MONEY, SUM_MONEY, total
from sparkledger.operators.legs import LEG_TYPE, expand_legs, leg, legs, signed_leg
from sparkledger.operators.windows import running_sums

ACCOUNT_FIELDS = (
    "debit_account", "credit_account", "account", "payment_account", "sales_account",
    "stock_account", "purchase_account", "security_account",
)

LINES_TYPE = "array<struct<account_code:string,side:string,amount:decimal(18,2)>>"

LINE_COLUMNS = ("entity_id", "doc_id", "voucher_id", "line_no", "posted_at", "account_code", "debit", "credit")


NOTE_RENEWALS = ("note_receivable_renewal", "note_payable_renewal")
SECURITIES = ("security_buy", "security_sell")

C = F.col


def prepare_documents(docs: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per doc_id with canonical account fields (blank means absent) and derived amounts."""
    d = docs.dropDuplicates(["doc_id"]) if dedupe else docs
    accounts, derived = _prepared_columns()
    return d.withColumns(accounts).withColumns(derived)


@lru_cache(maxsize=None)
def _prepared_columns() -> tuple[dict, dict]:
    """Column expressions of prepare_documents, built once per process.

    The expressions are plain unresolved columns, so one copy serves every
    DataFrame they are applied to.
    """
    accounts = {f: blank_to_null(f) for f in ACCOUNT_FIELDS}
    rate = F.coalesce(C("vat_rate"), F.lit(DEFAULT_VAT_RATE))
    fx = F.coalesce(C("fx_rate"), F.lit(1))
    derived = {
        "action_norm": F.lower(F.trim("action")),
        "rate": rate,
        "vat": _money(C("net") * rate / 100),
        "cost0": F.coalesce(C("cost"), F.lit(0)).cast(MONEY),
        "fx_d": _money(C("debit") * fx),
        "fx_c": _money(C("credit") * fx),
        "new": F.coalesce(C("new_amount"), C("amount")).cast(MONEY),
        "gross": _money(F.try_multiply("quantity", "price")),
        "sec_cost": _money(F.try_multiply(C("quantity"), F.coalesce(C("unit_cost"), C("price")))),
        "commission0": F.coalesce(C("commission"), F.lit(0)).cast(MONEY),
        "kept": _kept_elements(C("lines")),
    }
    return accounts, derived


def _money(amount: Column) -> Column:
    """Rounded to cents; null if it has too many digits for an amount of money."""
    return F.round(amount, 2).try_cast(MONEY)


def _too_large(k: Column, uses_vat: Column) -> Column:
    """An amount that the document's lines need has too many digits, so it can't be posted."""
    absent = lambda *amounts: F.expr(" or ".join(f"{a} is null" for a in amounts))
    over = lambda amount: amount.try_cast(MONEY).isNull()
    return ((uses_vat & (absent("vat") | over(C("net") + C("vat"))))
            | ((k == "simple") & absent("fx_d", "fx_c"))
            | (k.isin(*SECURITIES) & (absent("gross", "sec_cost") | over(C("gross") + C("sec_cost") + C("commission0")))))


def _kept_elements(lines: Column) -> Column:
    """Array elements with an account and a positive amount, canonical code, side and rounded amount.

    A missing array counts as empty, so a compound entry without lines is one-sided.
    """
    lines = F.coalesce(lines, F.array().cast(LINES_TYPE))
    kept = F.filter(lines, lambda x: blank_to_null(x["account_code"]).isNotNull() & (x["amount"] > 0))
    return F.transform(kept, lambda x: F.struct(
        canonical_code(x["account_code"]).alias("account_code"),
        F.coalesce(F.lower(F.trim(x["side"])), F.lit("")).alias("side"),
        F.round(x["amount"], 2).cast(MONEY).alias("amount"),
    ))


def _opening_is_debit(x) -> Column:
    m = main_code(x["account_code"])
    contra_asset = F.coalesce(m.isin(*CONTRA_ASSETS), F.lit(False))
    debit_funding = F.coalesce(m.isin(*OPENING_DEBIT_FUNDING), F.lit(False))
    return ((x["side"] == "asset") & ~contra_asset) | ((x["side"] == "funding") & debit_funding)


def _sum_where(arr: Column, pred) -> Column:
    return F.aggregate(arr, F.lit(0).cast(SUM_MONEY),
                       lambda acc, x: (acc + F.when(pred(x), x["amount"]).otherwise(F.lit(0))).cast(SUM_MONEY))


def _not_positive(c: Column) -> Column:
    return c.isNull() | (c <= 0)


@lru_cache(maxsize=None)
def rejection_reason(kind_col: str = "kind") -> Column:
    """The first failing check for a prepared document, null when it is valid (asset checks aside).

    Built once per process and shared by every DataFrame it is applied to.
    """
    k = C(kind_col)
    act = C("action_norm")
    kept = C("kept")
    is_deliver = (k == "advance") & (F.coalesce(act, F.lit("")) == "deliver")
    amount_kinds = [x for x in DOCUMENT_KINDS
                    if x not in ("sale", "purchase", "simple", "compound", "opening", *SECURITIES)]
    non_positive = (
        (k.isin("sale", "purchase") & _not_positive(C("net")))
        | (is_deliver & (_not_positive(C("net")) | _not_positive(C("amount"))))
        | ((k == "simple") & (_not_positive(C("debit")) | _not_positive(C("credit"))))
        | (k.isin(*amount_kinds) & ~is_deliver & _not_positive(C("amount")))
        | (k.isin(*SECURITIES) & (_not_positive(C("quantity")) | _not_positive(C("price"))))
    )
    uses_vat = k.isin("sale", "purchase") | is_deliver
    compound_sides = F.exists(kept, lambda x: ~x["side"].isin("debit", "credit"))
    opening_sides = F.exists(kept, lambda x: ~x["side"].isin("asset", "funding"))
    has_debit = F.exists(kept, lambda x: x["side"] == "debit")
    has_credit = F.exists(kept, lambda x: x["side"] == "credit")
    compound_gap = _sum_where(kept, lambda x: x["side"] == "debit") != _sum_where(kept, lambda x: x["side"] == "credit")
    opening_gap = _sum_where(kept, _opening_is_debit) != _sum_where(kept, lambda x: ~_opening_is_debit(x))
    return (
        F.when(~k.isin(*DOCUMENT_KINDS), "unknown_kind")
        .when(((k == "simple") & (C("debit_account").isNull() | C("credit_account").isNull()))
              | (k.isin("deferred_income", "accrued_income") & C("account").isNull()), "missing_account")
        .when(non_positive, "non_positive_amount")
        .when((k == "sale") & (C("cost") < 0), "negative_cost")
        .when(uses_vat & ~C("rate").isin(*VAT_RATES), "bad_vat_rate")
        .when(((k == "advance") & ~F.coalesce(act, F.lit("")).isin("pay", "deliver"))
              | ((k == "deposit") & ~F.coalesce(act, F.lit("")).isin("take", "refund", "forfeit")), "unknown_action")
        .when(((k == "compound") & compound_sides) | ((k == "opening") & opening_sides), "bad_side")
        .when(k.isin(*NOTE_RENEWALS) & (C("new") < C("amount")), "renewal_below_amount")
        .when((k == "compound") & ~(has_debit & has_credit), "one_sided")
        .when(((k == "simple") & (C("fx_d") != C("fx_c")))
              | ((k == "compound") & compound_gap) | ((k == "opening") & opening_gap), "imbalance")
        .when(is_deliver & (C("net") + C("vat") - C("amount") < 0), "delivery_below_advance")
        .when(_too_large(k, uses_vat), "amount_too_large")
    )


def asset_sale_availability(docs: DataFrame, assets: DataFrame) -> DataFrame:
    """doc_id of each asset sale that may post: the asset exists for the same entity, is
    active, and this is its earliest sale by (posted_at, doc_id). A sale that is rejected for its
    amount still counts as the earliest: later ones wait until it is corrected."""
    a = assets.select("asset_id", F.col("entity_id").alias("asset_entity"),
                      F.lower(F.trim("status")).alias("asset_status"))
    sales = docs.filter(C("kind") == "asset_sale").join(a, "asset_id", "inner").filter(
        (C("asset_entity") == C("entity_id")) & (C("asset_status") == "active"))
    # The earliest sale as an aggregate (partial per task) rather than a window over each asset.
    first = sales.groupBy("asset_id").agg(F.min(F.struct("posted_at", "doc_id")).alias("first"))
    return first.select(C("first.doc_id").alias("doc_id"), F.lit(True).alias("asset_ok"))


def validate_documents(docs: DataFrame, assets: DataFrame | None) -> DataFrame:
    """Prepared documents with a ``reason`` column; null means accepted."""
    d = prepare_documents(docs).withColumn("reason", rejection_reason())
    if assets is None:
        return d.withColumn("reason", F.when(C("reason").isNull() & C("kind").isin("asset_sale", "stock_count"),
                                             F.lit("needs_batch")).otherwise(C("reason")))
    ok = asset_sale_availability(d, assets)
    d = d.join(ok, "doc_id", "left")
    bad_asset = (C("kind") == "asset_sale") & C("reason").isNull() & C("asset_ok").isNull()
    return d.withColumn("reason", F.when(bad_asset, F.lit("asset_not_available")).otherwise(C("reason"))).drop("asset_ok")


def _acct(name: str, default: str) -> Column:
    return F.coalesce(C(name), F.lit(default))


@lru_cache(maxsize=None)
def _row_local_legs() -> Column:
    """The legs of every kind that needs nothing beyond the document itself (built once per process)."""
    k = C("kind")
    amt = C("amount")
    act = C("action_norm")
    net, vat = C("net"), C("vat")
    new = C("new")
    acc = C("account")
    gain = C("gross") - C("sec_cost")
    rules = {
        "sale": legs(
            leg(1, _acct("payment_account", "100"), "D", net + vat),
            leg(1, _acct("sales_account", "600"), "C", net),
            leg(1, "391", "C", vat),
            leg(2, "621", "D", C("cost0")),
            leg(2, _acct("stock_account", "153"), "C", C("cost0"))),
        "purchase": legs(
            leg(1, _acct("purchase_account", "153"), "D", net),
            leg(1, "191", "D", vat),
            leg(1, _acct("payment_account", "100"), "C", net + vat)),
        "simple": legs(leg(1, C("debit_account"), "D", C("fx_d")), leg(1, C("credit_account"), "C", C("fx_c"))),
        "doubtful_provision": legs(
            leg(1, "128", "D", amt), leg(1, _acct("account", "120"), "C", amt),
            leg(2, "654", "D", amt), leg(2, "129", "C", amt)),
        "doubtful_collection": legs(
            leg(1, _acct("account", "100"), "D", amt), leg(1, "128", "C", amt),
            leg(2, "129", "D", amt), leg(2, "654", "C", amt)),
        "doubtful_writeoff": legs(leg(1, "129", "D", amt), leg(1, "128", "C", amt)),
        "note_receivable_renewal": legs(leg(1, "121", "D", new), leg(1, "121", "C", amt), leg(1, "642", "C", new - amt)),
        "note_to_bank": legs(leg(1, "121", "D", amt), leg(1, "121", "C", amt)),
        "note_bank_collection": legs(leg(1, "102", "D", amt), leg(1, "121", "C", amt)),
        "note_cash_collection": legs(leg(1, "100", "D", amt), leg(1, "121", "C", amt)),
        "note_payable_renewal": legs(leg(1, "321", "D", amt), leg(1, "780", "D", new - amt), leg(1, "321", "C", new)),
        "note_endorsement": legs(leg(1, _acct("account", "100"), "D", amt), leg(1, "121", "C", amt)),
        "security_buy": legs(
            leg(1, _acct("security_account", "110"), "D", C("gross")),
            leg(1, "653", "D", C("commission0")),
            leg(1, _acct("payment_account", "102"), "C", C("gross") + C("commission0"))),
        "security_sell": legs(
            leg(1, _acct("payment_account", "102"), "D", C("gross") - C("commission0")),
            leg(1, "653", "D", C("commission0")),
            leg(1, _acct("security_account", "110"), "C", C("sec_cost")),
            leg(1, "645", "C", F.greatest(gain, F.lit(0))),
            leg(1, "655", "D", F.greatest(-gain, F.lit(0)))),
        "memo_open": legs(leg(1, _acct("account", "900"), "D", amt),
                          leg(1, code_offset(_acct("account", "900"), 1), "C", amt)),
        "memo_close": legs(leg(1, code_offset(_acct("account", "900"), 1), "D", amt),
                           leg(1, _acct("account", "900"), "C", amt)),
        "prepaid_expense": legs(leg(1, "180", "D", amt), leg(1, _acct("account", "770"), "C", amt)),
        "accrued_expense": legs(leg(1, _acct("account", "770"), "D", amt), leg(1, "381", "C", amt)),
        "deferred_income": legs(leg(1, acc, "D", amt), leg(1, "380", "C", amt)),
        "accrued_income": legs(leg(1, "181", "D", amt), leg(1, acc, "C", amt)),
        "long_term_loan": legs(leg(1, "102", "D", amt), leg(1, _acct("account", "400"), "C", amt)),
        "debt_reclassification": legs(leg(1, _acct("account", "400"), "D", amt),
                                      leg(1, code_offset(_acct("account", "400"), -100), "C", amt)),
        "severance_provision": legs(leg(1, "770", "D", amt), leg(1, "472", "C", amt)),
        "long_term_repayment": legs(leg(1, _acct("account", "400"), "D", amt), leg(1, "102", "C", amt)),
    }
    expr = F.lit(None).cast(LEG_TYPE)
    for kind, arr in rules.items():
        expr = F.when(k == kind, arr).otherwise(expr)
    adv = _acct("account", "100")
    advance = (
        F.when(act == "pay", legs(leg(1, "159", "D", amt), leg(1, adv, "C", amt)))
        .when(act == "deliver", legs(leg(1, "153", "D", net), leg(1, "191", "D", vat), leg(1, "159", "C", amt),
                                     leg(1, adv, "C", net + vat - amt)))
    )
    deposit = (
        F.when(act == "take", legs(leg(1, adv, "D", amt), leg(1, "326", "C", amt)))
        .when(act == "refund", legs(leg(1, "326", "D", amt), leg(1, adv, "C", amt)))
        .when(act == "forfeit", legs(leg(1, "326", "D", amt), leg(1, "679", "C", amt)))
    )
    kept = C("kept")
    compound = F.transform(kept, lambda x: signed_leg(
        1, x["account_code"], F.when(x["side"] == "debit", x["amount"]).otherwise(-x["amount"])))
    opening = F.transform(kept, lambda x: signed_leg(
        1, x["account_code"], F.when(_opening_is_debit(x), x["amount"]).otherwise(-x["amount"])))
    return (F.when(k == "advance", advance).when(k == "deposit", deposit)
            .when(k == "compound", compound).when(k == "opening", opening).otherwise(expr))


def _lines(df: DataFrame) -> DataFrame:
    out = expand_legs(df, "legs", ["entity_id", "doc_id", "kind", "posted_at"])
    return out.select(
        "entity_id", "doc_id",
        F.concat_ws(":", C("kind"), C("doc_id"), C("step").cast("string")).alias("voucher_id"),
        C("line_no").cast("int").alias("line_no"), "posted_at", "account_code", "debit", "credit")


def post_row_local(valid: DataFrame) -> DataFrame:
    """Lines of accepted documents whose rule needs only the document."""
    d = valid.filter(~C("kind").isin("asset_sale", "stock_count"))
    return _lines(d.withColumn("legs", _row_local_legs()))


def posting_journal(journal: DataFrame) -> DataFrame:
    """The journal lines posting reads: merchandise (153) lines for stock counts and accumulated
    depreciation lines carrying an asset for disposals. Small next to the journal, so a job
    that posts several document kinds can stage it once."""
    m = main_code("account_code")
    keep = (m == 153) | (C("asset_id").isNotNull() & m.isin(*ACCUMULATED_DEPRECIATION))
    return journal.filter(keep).select("voucher_id", "entity_id", "posted_at", "account_code", "debit", "credit",
                                       "asset_id")


def asset_accumulation(journal: DataFrame) -> DataFrame:
    """Accumulated depreciation per asset: Σ(credit − debit) of its lines on 257, 268, 278."""
    j = journal.filter(C("asset_id").isNotNull() & main_code("account_code").isin(*ACCUMULATED_DEPRECIATION))
    return j.groupBy("asset_id").agg(
        total(C("credit") - C("debit")).alias("accumulated"),
        F.countDistinct(F.when(C("credit") > 0, C("voucher_id"))).alias("charge_vouchers"))


def accumulated_account(asset_code: Column) -> Column:
    """Accumulated depreciation account: 268 for 26x, 278 for 27x, otherwise 257."""
    return F.when(asset_code.startswith("26"), "268").when(asset_code.startswith("27"), "278").otherwise("257")


def post_asset_sales(valid: DataFrame, assets: DataFrame, journal: DataFrame) -> DataFrame:
    """Dr 100 price, Dr accumulated depreciation / Cr asset at cost; gain Cr 679, loss Dr 689."""
    sales = valid.filter(C("kind") == "asset_sale").select("doc_id", "entity_id", "kind", "posted_at", "asset_id", "amount")
    a = assets.select("asset_id", canonical_code("account_code").alias("asset_code"), C("cost").cast(MONEY).alias("asset_cost"))
    acc = asset_accumulation(journal).select("asset_id", "accumulated")
    s = sales.join(a, "asset_id", "inner").join(acc, "asset_id", "left").withColumn(
        "accumulated", F.coalesce("accumulated", F.lit(0)).cast(SUM_MONEY))
    price = C("amount")
    result = price - (C("asset_cost") - C("accumulated"))
    arr = legs(
        leg(1, "100", "D", price),
        leg(1, accumulated_account(C("asset_code")), "D", C("accumulated")),
        leg(1, C("asset_code"), "C", C("asset_cost")),
        leg(1, "679", "C", F.greatest(result, F.lit(0))),
        leg(1, "689", "D", F.greatest(-result, F.lit(0))),
    )
    return _lines(s.withColumn("legs", arr))


def periodic_cogs(counts: DataFrame, journal: DataFrame) -> DataFrame:
    """COGS from a stock count: opening 153 stock + purchases − closing value.

    opening = Σ(Dr − Cr) on main code 153 before period_start; purchases =
    Σ debit from period_start up to the count's posted_at. Each count puts two
    marks without amounts among its entity's stock lines, and the running sums
    at the marks answer it. The sums run within an hour and entity, so no count
    is paired with lines and no entity's history sits in one task.
    """
    docs = counts.filter(C("period_start").isNotNull() & C("amount").isNotNull()).select(
        "doc_id", "entity_id", "posted_at", "period_start", C("amount").alias("closing"))
    moved = journal.filter(main_code("account_code") == 153).groupBy("entity_id", C("posted_at").alias("at")).agg(
        total(C("debit") - C("credit")).alias("net"), total("debit").alias("bought")).withColumn("order", F.lit(0))
    # The opening mark stands before the lines of its moment, the count's own mark behind them.
    marks = docs.select("entity_id", "doc_id", F.explode(F.array(
        F.struct(C("period_start").cast("timestamp").alias("at"), F.lit(-1).alias("order")),
        F.struct(C("posted_at").alias("at"), F.lit(1).alias("order")))).alias("mark")).select("entity_id", "doc_id", "mark.*")
    zero = F.lit(0).cast(SUM_MONEY)
    seq = moved.withColumn("doc_id", F.lit(None).cast("string")).unionByName(marks.withColumns({"net": zero, "bought": zero}))
    sums = running_sums(seq, ["entity_id"], F.date_trunc("hour", "at"), ["at", "order"], ["net", "bought"]).filter(C("doc_id").isNotNull())
    at_start = C("order") == -1
    found = sums.groupBy("doc_id").agg(
        F.max(F.when(at_start, C("net_run"))).alias("opening"),
        F.max(F.when(at_start, C("bought_run"))).alias("bought_before"),
        F.max(F.when(~at_start, C("bought_run"))).alias("bought_after"))
    opening = F.coalesce("opening", F.lit(0)).cast(SUM_MONEY)
    bought = F.coalesce(C("bought_after") - C("bought_before"), F.lit(0))
    purchases = F.when(C("posted_at") < C("period_start").cast("timestamp"), F.lit(0)).otherwise(bought)
    return docs.join(found, "doc_id", "left").select(
        "doc_id", "entity_id", opening.alias("opening"), purchases.cast(SUM_MONEY).alias("purchases"),
        C("closing").cast(MONEY).alias("closing"),
        (opening + purchases - C("closing")).cast(SUM_MONEY).alias("cogs"))


def post_stock_counts(valid: DataFrame, journal: DataFrame) -> DataFrame:
    """Dr 621 / Cr the count's account (default 153) for a positive periodic COGS."""
    counts = valid.filter(C("kind") == "stock_count")
    cogs = periodic_cogs(counts, journal)
    d = counts.select("doc_id", "kind", "posted_at", C("account")).join(cogs, "doc_id", "inner")
    arr = legs(leg(1, "621", "D", F.greatest(C("cogs"), F.lit(0))),
               leg(1, _acct("account", "153"), "C", F.greatest(C("cogs"), F.lit(0))))
    return _lines(d.withColumn("legs", arr))


def post_documents(docs: DataFrame, assets: DataFrame, journal: DataFrame,
                   validated: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate and post a document batch; returns (lines, rejects).

    ``validated`` may carry the output of ``validate_documents`` computed
    (and materialised) by the caller, so a job that writes several outputs
    validates each document once.
    """
    v = validate_documents(docs, assets) if validated is None else validated
    valid = v.filter(C("reason").isNull())
    lines = (post_row_local(valid)
             .unionByName(post_asset_sales(valid, assets, journal))
             .unionByName(post_stock_counts(valid, journal)))
    rejects = v.filter(C("reason").isNotNull()).select("doc_id", "entity_id", "kind", "reason")
    return lines, rejects


def document_rejects(docs: DataFrame, assets: DataFrame) -> DataFrame:
    v = validate_documents(docs, assets)
    return v.filter(C("reason").isNotNull()).select("doc_id", "entity_id", "kind", "reason")


def post_kinds(docs: DataFrame, kinds) -> DataFrame:
    """Lines of the accepted documents of the given row-local kinds."""
    d = prepare_documents(docs.filter(C("kind").isin(*kinds)))
    valid = d.withColumn("reason", rejection_reason()).filter(C("reason").isNull())
    return post_row_local(valid)


def high_cost_sales(validated: DataFrame, ratio: str = "1.5") -> DataFrame:
    """Accepted sales whose cost exceeds ratio × net; they post, with a warning."""
    d = validated.filter((C("kind") == "sale") & C("reason").isNull())
    return d.filter(C("cost0") > C("net") * F.lit(ratio).cast("decimal(4,2)")).select(
        "doc_id", "entity_id", "net", "cost", F.lit("cost_above_net").alias("warning"))


def audit_events(docs: DataFrame, rejects: DataFrame) -> DataFrame:
    """One POST or REJECT event per distinct document, logged at its received_at."""
    d = docs.dropDuplicates(["doc_id"]).select("doc_id", "entity_id", "kind", "received_at")
    return audit_events_of(d.join(rejects.select("doc_id", "reason"), "doc_id", "left"))


def audit_events_of(validated: DataFrame) -> DataFrame:
    """Audit events from documents that carry their ``reason`` (null when posted)."""
    action = F.when(C("reason").isNull(), "POST").otherwise("REJECT")
    details = F.when(C("reason").isNull(), F.format_string("posted %s document %s", C("kind"), C("doc_id"))) \
        .otherwise(F.format_string("rejected %s document %s: %s", C("kind"), C("doc_id"), C("reason")))
    return validated.select("entity_id", "doc_id", action.alias("action"), details.alias("details"),
                            C("received_at").alias("logged_at"))
