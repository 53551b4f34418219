"""Posting rules: golden entries, rejects, and batch invariants."""

from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from sparkledger.operators import posting
from sparkledger.plans import jobs
from tests.helpers import D, make_docs


def _entries(lines):
    out = {}
    for r in lines.collect():
        out.setdefault(r.voucher_id, []).append((r.line_no, r.account_code, r.debit, r.credit))
    return {k: sorted(v) for k, v in out.items()}


def _post(spark, docs):
    df = make_docs(spark, docs)
    v = posting.validate_documents(df, spark.createDataFrame([], "asset_id long, entity_id long, status string"))
    return posting.post_row_local(v.filter(F.col("reason").isNull())), v


def test_compound_entry_golden(spark):
    lines = [("153", "debit", D(13000)), ("191", "Debit ", D(1300)), ("100", "credit", D(7150)),
             (" 320.0", "CREDIT", D(7150)), ("", "debit", D(5)), ("600", "credit", D(0))]
    out, _ = _post(spark, [{"doc_id": "c1", "kind": "compound", "lines": lines}])
    assert _entries(out) == {"compound:c1:1": [
        (1, "153", D("13000.00"), D("0.00")), (2, "191", D("1300.00"), D("0.00")),
        (3, "100", D("0.00"), D("7150.00")), (4, "320", D("0.00"), D("7150.00"))]}


def test_sale_with_cost_posts_two_vouchers(spark):
    out, _ = _post(spark, [{"doc_id": "s1", "kind": "sale", "net": D(2000), "cost": D(1000), "vat_rate": 18,
                            "payment_account": " 102 "}])
    e = _entries(out)
    assert e["sale:s1:1"] == [(1, "102", D("2360.00"), D("0.00")), (2, "600", D("0.00"), D("2000.00")),
                              (3, "391", D("0.00"), D("360.00"))]
    assert e["sale:s1:2"] == [(1, "621", D("1000.00"), D("0.00")), (2, "153", D("0.00"), D("1000.00"))]


def test_zero_vat_line_is_dropped(spark):
    out, _ = _post(spark, [{"doc_id": "p1", "kind": "purchase", "net": D(100), "vat_rate": 0}])
    assert _entries(out) == {"purchase:p1:1": [(1, "153", D("100.00"), D("0.00")), (2, "100", D("0.00"), D("100.00"))]}


def test_security_trades_golden(spark):
    out, _ = _post(spark, [
        {"doc_id": "b1", "kind": "security_buy", "quantity": 2000, "price": D(12), "commission": D(480)},
        {"doc_id": "s1", "kind": "security_sell", "quantity": 100, "price": D(15), "unit_cost": D(12),
         "commission": D(20)},
    ])
    e = _entries(out)
    assert e["security_buy:b1:1"] == [(1, "110", D("24000.00"), D("0.00")), (2, "653", D("480.00"), D("0.00")),
                                      (3, "102", D("0.00"), D("24480.00"))]
    assert e["security_sell:s1:1"] == [(1, "102", D("1480.00"), D("0.00")), (2, "653", D("20.00"), D("0.00")),
                                       (3, "110", D("0.00"), D("1200.00")), (4, "645", D("0.00"), D("300.00"))]


def test_note_renewals_golden(spark):
    out, _ = _post(spark, [
        {"doc_id": "r", "kind": "note_receivable_renewal", "amount": D(2000), "new_amount": D(2500)},
        {"doc_id": "p", "kind": "note_payable_renewal", "amount": D(4000), "new_amount": D(4300)},
    ])
    e = _entries(out)
    assert (3, "642", D("0.00"), D("500.00")) in e["note_receivable_renewal:r:1"]
    assert (2, "780", D("300.00"), D("0.00")) in e["note_payable_renewal:p:1"]


def test_memo_and_reclassification_pairs(spark):
    out, _ = _post(spark, [{"doc_id": "m", "kind": "memo_open", "amount": D(10)},
                           {"doc_id": "d", "kind": "debt_reclassification", "amount": D(10), "account": "472.0"}])
    e = _entries(out)
    assert [x[1] for x in e["memo_open:m:1"]] == ["900", "901"]
    assert [x[1] for x in e["debt_reclassification:d:1"]] == ["472", "372"]


def test_opening_assigns_sides_by_contra(spark):
    lines = [("100", "asset", D(1000)), ("257", "asset", D(200)), ("500", "funding", D(900)),
             ("591", "funding", D(100))]
    out, v = _post(spark, [{"doc_id": "o", "kind": "opening", "lines": lines}])
    assert _entries(out)["opening:o:1"] == [
        (1, "100", D("1000.00"), D("0.00")), (2, "257", D("0.00"), D("200.00")),
        (3, "500", D("0.00"), D("900.00")), (4, "591", D("100.00"), D("0.00"))]


def test_rejects_one_reason_each(spark):
    _, v = _post(spark, [
        {"doc_id": "a", "kind": "sale", "net": D(100), "vat_rate": 8},
        {"doc_id": "b", "kind": "sale", "net": D(0)},
        {"doc_id": "c", "kind": "sale", "net": D(100), "cost": D(-1)},
        {"doc_id": "d", "kind": "note_receivable_renewal", "amount": D(100), "new_amount": D(90)},
        {"doc_id": "e", "kind": "barter", "amount": D(1)},
        {"doc_id": "f", "kind": "simple", "debit_account": "100", "credit_account": " ", "debit": D(1), "credit": D(1)},
        {"doc_id": "g", "kind": "deposit", "amount": D(1), "action": "cancel"},
        {"doc_id": "h", "kind": "compound", "lines": [("100", "debit", D(1)), ("600", "debit", D(1))]},
        {"doc_id": "i", "kind": "simple", "debit_account": "100", "credit_account": "600", "debit": D(1),
         "credit": D(2)},
        {"doc_id": "j", "kind": "advance", "action": "deliver", "amount": D(500), "net": D(100), "vat_rate": 20},
        {"doc_id": "k", "kind": "compound", "lines": [("100", "dr", D(1)), ("600", "credit", D(1))]},
        {"doc_id": "l", "kind": "compound", "lines": None},
    ])
    got = {r.doc_id: r.reason for r in v.select("doc_id", "reason").collect()}
    assert got == {"a": "bad_vat_rate", "b": "non_positive_amount", "c": "negative_cost",
                   "d": "renewal_below_amount", "e": "unknown_kind", "f": "missing_account",
                   "g": "unknown_action", "h": "one_sided", "i": "imbalance", "j": "delivery_below_advance",
                   "k": "bad_side", "l": "one_sided"}


def test_document_posting_invariants(spark, sf001, tmp_path):
    lines = jobs.document_posting(spark, sf001, out_dir=str(tmp_path / "post"))
    sums = lines.groupBy("voucher_id").agg(F.sum("debit").alias("d"), F.sum("credit").alias("c"))
    assert sums.filter(F.col("d") != F.col("c")).count() == 0
    assert lines.filter(~(((F.col("debit") > 0) & (F.col("credit") == 0))
                          | ((F.col("credit") > 0) & (F.col("debit") == 0)))).count() == 0
    rejects = jobs.document_rejects(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/source_docs.parquet").select("doc_id").distinct()
    posted = lines.select("doc_id").distinct()
    accepted = docs.join(rejects, "doc_id", "left_anti")
    assert posted.join(rejects, "doc_id", "left_semi").count() == 0
    assert accepted.count() + rejects.count() == docs.count()
    # Rerunning appends nothing new to the written lines.
    written = spark.read.parquet(str(tmp_path / "post" / "lines")).count()
    jobs.document_posting(spark, sf001, out_dir=str(tmp_path / "post"))
    assert spark.read.parquet(str(tmp_path / "post" / "lines")).count() == written


def test_every_rule_family_is_a_slice_of_document_posting(spark, sf001, tmp_path):
    all_lines = jobs.document_posting(spark, sf001, out_dir=str(tmp_path / "p"))
    parts = [jobs.post_sale, jobs.post_purchase, jobs.post_simple, jobs.post_compound, jobs.post_opening,
             jobs.post_doubtful, jobs.post_notes, jobs.post_securities, jobs.post_memo, jobs.post_accruals,
             jobs.post_long_term_debt, jobs.post_advance, jobs.post_deposit, jobs.post_asset_disposal]
    got = Counter()
    for p in parts:
        got.update(tuple(r) for r in p(spark, sf001).collect())
    whole = Counter(tuple(r) for r in all_lines.collect())
    stock = Counter({k: n for k, n in whole.items() if k[2].startswith("stock_count:")})
    assert got + stock == whole


def test_balance_sheet_ratios_golden(spark):
    from sparkledger.plans import analytics
    from sparkledger.sources.journal import build_journal
    from tests.helpers import make_journal_tables
    legs = [("100", 105000, 0), ("102", 220000, 0), ("121", 15000, 0), ("153", 125000, 0), ("254", 500000, 0),
            ("255", 270000, 0), ("300", 0, 250000), ("321", 0, 20000), ("500", 0, 965000)]
    v, ln = make_journal_tables(spark, [(1, 1, "2024-01-01T00:00:00", "opening", legs)])
    j = build_journal(v, ln)
    r = analytics.liquidity_status(j).collect()[0]
    assert (r.current_ratio, r.quick_ratio, r.status, r.working_capital) == (
        Decimal("1.72"), Decimal("1.26"), "secure", Decimal("195000.00"))
    assert analytics.financial_ratios(j).collect()[0].debt_to_equity == Decimal("0.28")
