"""Worked examples of the accounting rules on small tables built by the tests."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from sparkledger.operators import assets, closing, fifo, reconcile, vat
from sparkledger.plans import analytics
from sparkledger.sources.counterparties import counterparty_master
from sparkledger.sources.journal import build_journal
from sparkledger.sources.tables import SCHEMAS
from tests.helpers import D, make_journal_tables


def _assets(spark, rows):
    """fixed_assets rows: (asset_id, account_code, purchase_date, cost, life, method)."""
    data = [(aid, 1, f"asset {aid}", code, when, D(cost), life, method, "active")
            for aid, code, when, cost, life, method in rows]
    return spark.createDataFrame(data, SCHEMAS["fixed_assets"])


def _schedule(spark, rows):
    out = {}
    for r in assets.depreciation_schedule(_assets(spark, rows)).collect():
        out.setdefault(r.asset_id, []).append((r.year_no, r.charge))
    return {k: [c for _, c in sorted(v)] for k, v in out.items()}


def test_depreciation_schedules(spark):
    got = _schedule(spark, [
        (1, "255", date(2020, 3, 1), 30000, 5, "declining"),
        (2, "255", date(2020, 3, 1), 10000, 3, "straight_line"),
        (3, "254", date(2020, 11, 5), 120000, 5, None),
        (4, "254 ", date(2020, 11, 5), 120000, 5, " Declining"),
        (5, "255.0", None, 1200, 1, "pro_rata"),
        (6, "255", date(2020, 1, 1), 500, 0, "straight_line"),
        (7, "255", date(2020, 1, 1), 0, 4, "straight_line"),
        (8, "255", date(2020, 7, 15), 1200, 1, "pro_rata"),
    ])
    assert got[1] == [D("12000.00"), D("7200.00"), D("4320.00"), D("2592.00"), D("3888.00")]
    assert got[2] == [D("3333.33"), D("3333.33"), D("3333.34")]
    assert got[3] == [D("4000.00"), D("24000.00"), D("24000.00"), D("24000.00"), D("44000.00")]
    assert got[4] == [D("4000.00"), D("46400.00"), D("27840.00"), D("16704.00"), D("25056.00")]
    # Pro rata without a purchase date counts twelve months; bought in July, a one-year life takes two years.
    assert got[5] == [D("1200.00")]
    assert got[8] == [D("600.00"), D("600.00")]
    assert 6 not in got and 7 not in got


def test_next_charge_follows_posted_charges(spark):
    fa = _assets(spark, [(1, "255", date(2020, 3, 1), 30000, 5, "declining")])
    legs = [("770", 12000, 0), ("257", 0, 12000)]
    v, ln = make_journal_tables(spark, [(10, 1, "2021-01-01T00:00:00", "depreciation", legs)])
    ln = ln.withColumn("asset_id", F.lit(1).cast("long"))
    nxt = assets.depreciation_next_charge(fa, build_journal(v, ln)).collect()
    assert [(r.year_no, r.charge) for r in nxt] == [(2, D("7200.00"))]


def test_fifo_costs_and_values(spark):
    t = datetime(2024, 1, 1)
    rows = [(1, 1, "stk-1 ", "in", D(10), D(5), t), (2, 1, "STK-1", "in", D(10), D(7), datetime(2024, 1, 2)),
            (3, 1, "STK-1", "out", D(15), None, datetime(2024, 1, 3)), (4, 1, "STK-1", "out", D(0), None, t)]
    moves = spark.createDataFrame(rows, SCHEMAS["stock_moves"])
    cost = fifo.fifo_costing(moves).collect()
    assert [(r.move_id, r.matched_qty, r.cost, r.backordered) for r in cost] == [
        (3, D("15.0000"), D("85.00"), False)]
    val = fifo.fifo_stock_valuation(moves).collect()[0]
    assert (val.remaining_qty, val.remaining_value) == (D("5.0000"), D("35.00"))


def test_fifo_shortfall_and_backorder(spark):
    rows = [(1, 1, "A", "out", D(4), None, datetime(2024, 1, 1)),
            (2, 1, "A", "in", D(3), D(2), datetime(2024, 1, 2))]
    r = fifo.fifo_costing(spark.createDataFrame(rows, SCHEMAS["stock_moves"])).collect()[0]
    assert (r.matched_qty, r.shortfall, r.cost, r.backordered) == (D("3.0000"), D("1.0000"), D("6.00"), True)


def _journal(spark, vouchers):
    v, ln = make_journal_tables(spark, vouchers)
    return build_journal(v, ln)


def test_vat_carried_forward_settlement(spark):
    j = _journal(spark, [(1, 1, "2024-01-01T00:00:00", "purchase", [("153", 13000, 0), ("191", 2340, 0), ("100", 0, 15340)]),
                         (2, 1, "2024-01-02T00:00:00", "sale", [("100", 2360, 0), ("600", 0, 2000), ("391", 0, 360)])])
    lines = {(r.account_code, r.debit, r.credit) for r in vat.vat_settlement(j).collect()}
    assert lines == {("391", D("360.00"), D("0.00")), ("191", D("0.00"), D("2340.00")), ("190", D("1980.00"), D("0.00"))}
    pos = vat.vat_position(j).collect()[0]
    assert (pos.status, pos.gap) == ("carried_forward", D("1980.00"))


def _close(spark, legs):
    j = _journal(spark, [(1, 1, "2025-06-01T00:00:00", "simple", legs)])
    return {(r.stage, r.account_code): (r.debit, r.credit) for r in closing.period_close(j, "2025-12-31").collect()}


def test_close_with_a_profit(spark):
    got = _close(spark, [("600", 0, 10000), ("621", 4000, 0), ("770", 1000, 0), ("100", 5000, 0)])
    assert got[("reflect", "632")] == (D("1000.00"), D("0.00"))
    assert got[("reflect", "770")] == (D("0.00"), D("1000.00"))
    assert got[("result", "360")] == (D("0.00"), D("1100.00"))
    assert got[("result", "590")] == (D("0.00"), D("3900.00"))
    assert got[("income", "690")] == (D("0.00"), D("5000.00"))


def test_close_with_a_loss(spark):
    got = _close(spark, [("600", 0, 1000), ("621", 1500, 0), ("100", 500, 0)])
    assert got[("result", "591")] == (D("500.00"), D("0.00"))
    assert ("result", "360") not in got


def test_closed_journal_closes_to_nothing(spark):
    j = _journal(spark, [(1, 1, "2025-06-01T00:00:00", "simple", [("600", 0, 10000), ("621", 4000, 0), ("100", 6000, 0)])])
    lines = closing.period_close(j, "2025-12-31")
    legs = [(r.account_code, r.debit, r.credit) for r in lines.collect()]
    j2 = _journal(spark, [(1, 1, "2025-06-01T00:00:00", "simple", [("600", 0, 10000), ("621", 4000, 0), ("100", 6000, 0)]),
                          (2, 1, "2025-12-31T00:00:00", "close", legs)])
    assert closing.period_close(j2, "2025-12-31").count() == 0


def test_forecast_from_three_months(spark):
    j = _journal(spark, [(i, 1, f"2024-0{i}-10T00:00:00", "sale", [("100", amt, 0), ("600", 0, amt)])
                         for i, amt in ((1, 100), (2, 130), (3, 160))])
    r = analytics.sales_forecast(j).collect()[0]
    assert (r.months_used, r.forecast) == (3, D("180.00"))


def test_score_of_a_partly_right_answer(spark):
    keys = spark.createDataFrame([("S8_3", "debit", "110", D(250), D("0.50")), ("S8_3", "debit", "653", D(100), D("0.50")),
                                  ("S8_3", "credit", "102", D(350), D("0.50"))], SCHEMAS["answer_keys"])
    t = datetime(2024, 1, 1)
    subs = spark.createDataFrame([("a", 1, "S8_3", 1, " Debit", "110.0", D(350), t), ("a", 1, "S8_3", 2, "credit", "102", D(350), t),
                                  ("a", 1, "S8_3", 2, "credit", "102", D(350), t), ("b", 1, "K040", 1, "debit", "100", D(1), t)],
                                 SCHEMAS["submissions"])
    status = {(r.side, r.account_code): r.status for r in reconcile.reconcile_entries(subs, keys).collect()}
    assert status == {("debit", "110"): "wrong_amount", ("debit", "653"): "missing", ("credit", "102"): "ok"}
    s = reconcile.score_entries(subs, keys).collect()
    assert [(r.submission_id, r.points, r.max_points, r.percent, r.band) for r in s] == [
        ("a", 40, 80, Decimal("50.0"), "fair")]


def _replay(changes):
    """The master by applying every change in seq order, one at a time."""
    live = {}
    for seq, ent, cid, op, name in sorted(changes):
        op = op.strip().lower()
        if op == "insert":
            live[cid] = (ent, name, seq)
        elif op == "update" and cid in live and live[cid][0] == ent:
            live[cid] = (ent, name, seq)
        elif op == "delete" and cid in live and live[cid][0] == ent:
            del live[cid]
    return {cid: v for cid, v in live.items()}


def test_counterparty_master_equals_a_sequential_replay(spark):
    import random
    rng = random.Random(7)
    changes = []
    for seq in range(1, 400):
        op = rng.choice(["insert", "update", "update", "delete", " Update "])
        changes.append((seq, rng.choice([1, 2]), rng.randint(1, 25), op, None if op == "delete" else f"n{seq}"))
    cols = "seq long, entity_id long, counterparty_id long, op string, name string"
    df = spark.createDataFrame(changes, cols)
    for c in ("kind", "tax_no", "phone", "email", "address"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("changed_at", F.lit(datetime(2024, 1, 1)))
    got = {r.counterparty_id: (r.entity_id, r.name, r.last_seq) for r in counterparty_master(df).collect()}
    assert got == _replay(changes)


def test_text_search_lowers_by_unicode_rules(spark):
    from sparkledger.plans.analytics import text_search
    t = datetime(2024, 1, 1)
    # Made-up audit rows: plain capitals match, the dotted capital I does not.
    rows = [(1, 1, "POST", "KIRA odemesi", t), (2, 1, "POST", "KİRA odemesi", t), (3, None, "kira", None, t),
            (4, 1, "POST", None, t)]
    log = spark.createDataFrame(rows, SCHEMAS["audit_log"])
    assert sorted(r.log_id for r in text_search(log, "kira").collect()) == [1, 3]


def test_second_vat_settlement_posts_nothing(spark):
    base = [(1, 1, "2024-01-01T00:00:00", "purchase", [("153", 1000, 0), ("191", 200, 0), ("100", 0, 1200)]),
            (2, 1, "2024-01-02T00:00:00", "sale", [("100", 600, 0), ("600", 0, 500), ("391", 0, 100)]),
            (3, 2, "2024-01-02T00:00:00", "sale", [("100", 360, 0), ("600", 0, 300), ("391", 0, 60)])]
    first = vat.vat_settlement(_journal(spark, base)).collect()
    settled = base + [(10 + r.entity_id, r.entity_id, "2024-12-31T00:00:00", "vat", [])
                      for r in {x.entity_id: x for x in first}.values()]
    legs = {}
    for r in first:
        legs.setdefault(r.entity_id, []).append((r.account_code, r.debit, r.credit))
    settled = [(v, e, at, src, legs.get(e, []) if src == "vat" else lg) for v, e, at, src, lg in settled]
    assert vat.vat_settlement(_journal(spark, settled)).count() == 0
    cleared = {r.entity_id: r.cleared for r in vat.vat_cleared_check(_journal(spark, settled)).collect()}
    assert cleared == {1: True, 2: True}


def test_ledger_load_quarantines_orphans_once(spark, tmp_path):
    from sparkledger.sources.journal import ledger_load, read_quarantine
    base = tmp_path / "tables"
    v, ln = make_journal_tables(spark, [(1, 1, "2024-03-01T00:00:00", "simple", [("100.0", 5, None), (" 600 ", None, 5)])])
    orphan = spark.createDataFrame([(90, 99, "100", D(1), None, None)], SCHEMAS["ledger_lines"])
    v.write.parquet(str(base / "ledger_vouchers.parquet"))
    ln.unionByName(ln).unionByName(orphan).unionByName(orphan).write.parquet(str(base / "ledger_lines.parquet"))
    j = ledger_load(spark, str(base), str(tmp_path / "out"))
    assert sorted((r.line_id, r.account_code, r.debit, r.credit, r.fiscal_year) for r in j.collect()) == [
        (1, "100", D("5.00"), D("0.00"), 2024), (2, "600", D("0.00"), D("5.00"), 2024)]
    q = read_quarantine(spark, str(tmp_path / "out")).collect()
    assert [(r.line_id, r.voucher_id, r.reason) for r in q] == [(90, 99, "orphan")]
