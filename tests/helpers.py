"""Small inputs built by the tests."""

from datetime import datetime
from decimal import Decimal

from sparkledger.sources.tables import SCHEMAS


def D(x):
    return Decimal(str(x))


def make_journal_tables(spark, vouchers):
    """Header and line tables from [(voucher_id, entity_id, posted_at, source, [(code, debit, credit), ...])]."""
    heads, lines = [], []
    line_id = 1
    for vid, ent, at, source, legs in vouchers:
        at = at if isinstance(at, datetime) else datetime.fromisoformat(at)
        heads.append((vid, ent, None, at, at, f"voucher {vid}", None, None, source))
        for code, dr, cr in legs:
            lines.append((line_id, vid, code, None if dr is None else D(dr), None if cr is None else D(cr), None))
            line_id += 1
    return (spark.createDataFrame(heads, SCHEMAS["ledger_vouchers"]),
            spark.createDataFrame(lines, SCHEMAS["ledger_lines"]))


def make_docs(spark, docs):
    """source_docs rows from dicts; unspecified fields are null."""
    cols = spark.createDataFrame([], SCHEMAS["source_docs"]).columns
    base = {"entity_id": 1, "posted_at": datetime(2024, 1, 15, 10, 0), "received_at": datetime(2024, 1, 15, 11, 0)}
    rows = []
    for d in docs:
        row = dict(base, **d)
        rows.append(tuple(row.get(c) for c in cols))
    return spark.createDataFrame(rows, SCHEMAS["source_docs"])
