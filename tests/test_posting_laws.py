"""Posting laws over random documents: vouchers balance, one side per line, every document accounted for."""

from datetime import datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkledger.constants import DOCUMENT_KINDS
from sparkledger.operators import posting
from tests.helpers import make_docs

AMOUNTS = st.one_of(st.none(), st.decimals(min_value=Decimal("-50"), max_value=Decimal("100000"), places=2,
                                           allow_nan=False, allow_infinity=False))
ACCOUNTS = st.sampled_from([None, "", " ", "100", "102.0", " 153 ", "153.01", "320", "600", "770", "900", "400", "472"])
SIDES = st.sampled_from(["debit", "credit", " Debit", "CREDIT", "asset", "funding", "dr", None])
LINES = st.one_of(st.none(), st.lists(st.tuples(ACCOUNTS, SIDES, AMOUNTS), max_size=5))


@st.composite
def documents(draw):
    kind = draw(st.sampled_from([k for k in DOCUMENT_KINDS if k not in ("asset_sale", "stock_count")] + ["barter"]))
    return {
        "kind": kind, "amount": draw(AMOUNTS), "new_amount": draw(AMOUNTS), "net": draw(AMOUNTS),
        "cost": draw(AMOUNTS), "debit": draw(AMOUNTS), "credit": draw(AMOUNTS), "commission": draw(AMOUNTS),
        "vat_rate": draw(st.sampled_from([None, 0, 1, 8, 10, 18, 20])),
        "price": draw(AMOUNTS), "unit_cost": draw(AMOUNTS), "quantity": draw(st.sampled_from([None, 0, 1, 7, 250])),
        "fx_rate": draw(st.sampled_from([None, Decimal("1"), Decimal("32.512345")])),
        "action": draw(st.sampled_from([None, "pay", " Deliver", "take", "refund", "forfeit", "cancel"])),
        "account": draw(ACCOUNTS), "debit_account": draw(ACCOUNTS), "credit_account": draw(ACCOUNTS),
        "payment_account": draw(ACCOUNTS), "lines": draw(LINES),
    }


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(documents(), min_size=1, max_size=40))
def test_random_documents_post_balanced_vouchers(spark, docs):
    rows = [dict(d, doc_id=f"d{i}") for i, d in enumerate(docs)]
    rows += rows[:3]  # repeated documents count once
    df = make_docs(spark, rows)
    v = posting.validate_documents(df, spark.createDataFrame([], "asset_id long, entity_id long, status string"))
    lines = posting.post_row_local(v.filter(F.col("reason").isNull())).cache()
    sums = lines.groupBy("voucher_id").agg(F.sum("debit").alias("d"), F.sum("credit").alias("c"))
    assert sums.filter(F.col("d") != F.col("c")).count() == 0
    one_side = ((F.col("debit") > 0) & (F.col("credit") == 0)) | ((F.col("credit") > 0) & (F.col("debit") == 0))
    assert lines.filter(~one_side).count() == 0
    reasons = {r.doc_id: r.reason for r in v.select("doc_id", "reason").collect()}
    assert len(reasons) == len(docs)
    posted = {r.doc_id for r in lines.select("doc_id").distinct().collect()}
    assert all(reasons[d] is None for d in posted)
    assert {d for d, r in reasons.items() if r == "unknown_kind"} == {f"d{i}" for i, d in enumerate(docs)
                                                                       if d["kind"] == "barter"}
    lines.unpersist()


def test_posted_at_and_keys_come_from_the_document(spark):
    at = datetime(2025, 3, 4, 5, 6, 7)
    df = make_docs(spark, [{"doc_id": "x", "kind": "sale", "net": Decimal("10.00"), "posted_at": at}])
    v = posting.validate_documents(df, None)
    out = posting.post_row_local(v.filter(F.col("reason").isNull())).collect()
    assert {(r.voucher_id, r.posted_at) for r in out} == {("sale:x:1", at)}
