"""A long journal is put together in more tasks, not in larger ones."""

import math
import os
import re

import pytest

from sparkledger import session
from sparkledger.plans import jobs
from sparkledger.sources import journal
from sparkledger.sources.journal import read_journal
from sparkledger.sources.tables import read_table

REPORTS = (
    "dated_trial_balance",
    "voucher_balance_check",
    "balance_sheet",
    "balance_sheet_levels",
    "balance_sheet_totals",
    "period_trial_balance",
    "approx_amount_quantiles",
    "close_cost_reflection",
    "close_income_accounts",
    "close_tax_and_result",
    "complete_audit_log",
    "period_close",
    "trial_balance",
    "trial_balance_totals",
    "income_statement",
    "annual_comparison",
)


def test_partitions_follow_the_number_of_lines(spark, data_dir, monkeypatch):
    base = os.path.join(data_dir, "sf0.001")
    lines, plain = read_table(spark, base, "ledger_lines").count(), read_journal(spark, base).count()
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    rows = read_journal(spark, base)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\(voucher_id#\d+L?, (\d+)", plan)) == {str(math.ceil(lines / 100))}
    assert rows.count() == plain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_leave_no_task_with_a_long_journal(spark, data_dir, monkeypatch, name):
    base = os.path.join(data_dir, "sf0.001")
    lines, partitions = read_table(spark, base, "ledger_lines").count(), []

    def counted(*args):
        rows = session.spread(*args)
        partitions.append(rows.rdd.getNumPartitions())
        return rows

    monkeypatch.setattr(session, "TASK_ROWS", 100)
    monkeypatch.setattr(journal, "spread", counted)
    getattr(jobs, name)(spark, base)
    assert set(partitions) == {math.ceil(lines / 100)}
