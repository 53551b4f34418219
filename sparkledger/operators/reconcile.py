"""Reconciliation of submitted entries against expected entries, and scoring.

Submitted lines are summed per (submission, side, account) and compared
with the expected lines of the submission's scenario through a full outer
join on those keys, so every expected line is found once per submission.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.functions.codes import canonical_code
from sparkledger.functions.money import SUM_MONEY, total
from sparkledger.session import bounded_broadcast

KEYS = ["submission_id", "side", "account_code"]


def expected_entries(answer_keys: DataFrame) -> DataFrame:
    return answer_keys.select(
        "scenario_id", F.lower(F.trim("side")).alias("side"), canonical_code("account_code").alias("account_code"),
        "amount", "tolerance").dropDuplicates(["scenario_id", "side", "account_code"])


def _known_submissions(submissions: DataFrame, expected: DataFrame):
    scen = expected.select("scenario_id").distinct()
    subs = submissions.dropDuplicates(["submission_id", "line_no"])
    known = subs.join(bounded_broadcast(scen), "scenario_id", "left_semi")
    return known


def submitted_totals(known: DataFrame) -> DataFrame:
    """Positive amounts summed per submission, side and canonical account."""
    s = known.select("submission_id", "scenario_id", F.lower(F.trim("side")).alias("side"),
                     canonical_code("account_code").alias("account_code"), "amount").filter(F.col("amount") > 0)
    return s.groupBy("submission_id", "scenario_id", "side", "account_code").agg(total("amount").alias("submitted"))


def reconcile_entries(submissions: DataFrame, answer_keys: DataFrame) -> DataFrame:
    """ok / wrong_amount / missing / extra per submission, side and account."""
    exp = expected_entries(answer_keys)
    known = _known_submissions(submissions, exp)
    heads = known.select("submission_id", "scenario_id").distinct()
    # The answer keys are a fixed-size table: broadcasting them keeps a popular scenario off one task.
    want = heads.join(bounded_broadcast(exp), "scenario_id", "inner").select(
        "submission_id", F.col("scenario_id").alias("exp_scenario"), "side", "account_code",
        F.col("amount").alias("expected"), "tolerance")
    got = submitted_totals(known)
    j = got.join(want, KEYS, "full_outer")
    both = F.col("submitted").isNotNull() & F.col("expected").isNotNull()
    status = (F.when(both & (F.abs(F.col("submitted") - F.col("expected")) <= F.col("tolerance")), "ok")
              .when(both, "wrong_amount").when(F.col("expected").isNotNull(), "missing").otherwise("extra"))
    return j.select("submission_id", F.coalesce("scenario_id", "exp_scenario").alias("scenario_id"), "side",
                    "account_code", F.col("submitted").cast(SUM_MONEY).alias("submitted"),
                    F.col("expected").cast("decimal(18,2)").alias("expected"), status.alias("status"))


def score_entries(submissions: DataFrame, answer_keys: DataFrame, outcomes: DataFrame | None = None) -> DataFrame:
    """20 points for a balanced answer and 20 per ok line; percentage and band."""
    exp = expected_entries(answer_keys)
    known = _known_submissions(submissions, exp)
    rec = outcomes if outcomes is not None else reconcile_entries(submissions, answer_keys)
    heads = known.select("submission_id", "scenario_id").distinct()
    sums = submitted_totals(known).groupBy("submission_id").agg(
        total(F.when(F.col("side") == "debit", F.col("submitted"))).alias("dr"),
        total(F.when(F.col("side") == "credit", F.col("submitted"))).alias("cr"))
    oks = rec.groupBy("submission_id").agg(F.count_if(F.col("status") == "ok").alias("ok_lines"))
    n_exp = exp.groupBy("scenario_id").agg(F.count(F.lit(1)).alias("n_expected"))
    s = heads.join(sums, "submission_id", "left").join(oks, "submission_id", "left").join(
        bounded_broadcast(n_exp), "scenario_id", "left")
    balanced = F.abs(F.coalesce("dr", F.lit(0)) - F.coalesce("cr", F.lit(0))) < F.lit(0.01)
    points = (F.when(balanced, 20).otherwise(0) + 20 * F.coalesce("ok_lines", F.lit(0))).cast("int")
    max_points = (20 * (1 + F.coalesce("n_expected", F.lit(0)))).cast("int")
    out = s.select("submission_id", "scenario_id", points.alias("points"), max_points.alias("max_points"))
    pct = F.round(F.col("points").cast("decimal(10,0)") * 100 / F.col("max_points"), 1).cast("decimal(5,1)")
    out = out.withColumn("percent", pct)
    return out.withColumn("band", F.when(F.col("percent") >= 80, "good").when(F.col("percent") >= 50, "fair")
                          .otherwise("poor"))


def unknown_scenario_submissions(submissions: DataFrame, answer_keys: DataFrame) -> DataFrame:
    """Submission lines whose scenario has no answer key."""
    scen = expected_entries(answer_keys).select("scenario_id").distinct()
    return submissions.join(bounded_broadcast(scen), "scenario_id", "left_anti").withColumn(
        "reason", F.lit("unknown_scenario"))
