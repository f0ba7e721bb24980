"""Batch plans stay on the JVM, push filters into the scan and never build a Cartesian product."""

from datetime import date

import pytest

from plaudit.plans.inputs import Recognition
from plaudit.plans import facts, point_in_time, reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [facts.message_counts, facts.all_time_counts, facts.threshold_crossings,
                                 facts.streaks, facts.dm_gate, reports.leaderboard, reports.weekly_digest,
                                 point_in_time.user_summary_at_request])
def test_no_python_and_no_cartesian(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_tracked_reactions_push_filters_and_prune_columns(spark, data_dir):
    plan = _plan(facts.tracked_reactions(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [" in plan and "In(reaction" in plan
    assert "event_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_counters_shuffle_the_log_once(spark, data_dir):
    plan = _plan(facts.message_counts(spark, f"{data_dir}/sf0.001"))
    assert "hashpartitioning(seq" not in plan
    assert "hashpartitioning(message_id" in plan


def eligible_users(spark, folder):
    """What digest_audience writes in order, up to there."""
    return reports.eligible_of(Recognition.from_folder(spark, folder), date(2024, 2, 19))


@pytest.mark.parametrize("job", [eligible_users, reports.user_monthly_count])
def test_one_period_is_read_by_its_range(spark, data_dir, job):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "In(reaction" in line]  # those that count
    assert scans and all("GreaterThanOrEqual(ts," in line for line in scans)
