"""The batch jobs agree with a plain sequential replay on made-up logs, with time slices much
smaller than a key's history so that the sliced scans really combine many slices."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from model import replay, title
from plaudit.config import RecognitionConfig
from plaudit.plans.inputs import Recognition
from plaudit.plans.point_in_time import answers_at_request_of
from synthetic import frames, make_logs


@pytest.fixture(scope="module", params=[7, 11])
def case(spark, request):
    reactions, commands = make_logs(request.param)
    r_df, c_df = frames(spark, reactions, commands)
    config = RecognitionConfig(slice_seconds=1800)
    return Recognition(r_df, c_df, config=config), replay(reactions, commands)


def test_message_counts(case):
    r, m = case
    got = {row.message_id: row.reaction_count for row in r.message_counts.collect()}
    assert got == m.msg_count


def test_user_counters(case):
    r, m = case
    assert {x.user_id: x.all_time_count for x in r.all_time_counts.collect()} == m.user
    assert {(x.user_id, x.activity_date): x.reaction_count for x in r.user_counts("day").collect()} == m.period["day"]
    assert {(x.user_id, x.week_start): x.weekly_count for x in r.weekly_counts.collect()} == m.period["week"]
    assert {(x.user_id, x.year, x.month): x.helpful_count for x in r.monthly_counts.collect()} == m.period["month"]


def test_histories(case):
    r, m = case
    got = {x.seq: x.running_count for x in r.user_history.collect()}
    assert got == {seq: count for seq, _, _, count in m.history}


def test_crossings_and_gate(case):
    r, m = case
    got = {(x.message_id, x.level): (x.seq, x["count"], x.owner_id) for x in r.threshold_crossings.collect()}
    assert got == {k: (v[0], v[2], v[3]) for k, v in m.crossings.items()}
    gate = {(x.message_id, x.level): x.dm_enabled for x in r.dm_gate.collect()}
    assert gate == m.gate


def test_milestones(case):
    r, m = case
    got = {(x.user_id, x.level): (x.seq, x["count"], x.title) for x in r.milestone_crossings.collect()}
    assert got == {k: (v[0], v[2], title(v[2])) for k, v in m.milestones.items()}


def test_streaks_and_settings(case):
    r, m = case
    got = {x.user_id: (x.current_streak, x.longest_streak, x.last_reaction_date) for x in r.streaks.collect()}
    assert got == m.streak
    assert {x.user_id: x.dm_enabled for x in r.current_settings.collect()} == m.settings


def test_input_order_and_partitions_do_not_matter(spark, case):
    r, _ = case
    shuffled = Recognition(r.reactions.repartition(7), r.commands.repartition(3).orderBy(F.rand(1)), config=r.config)
    assert sorted(shuffled.message_counts.collect()) == sorted(r.message_counts.collect())
    assert sorted(shuffled.all_time_counts.collect()) == sorted(r.all_time_counts.collect())


@pytest.mark.parametrize("size", [1, 3])
def test_boards_at_requests(spark, size):
    """Each request sees its month's counts as the events before it left them."""
    reactions, commands = make_logs(5, 250, 250)
    r = Recognition(*frames(spark, reactions, commands), config=RecognitionConfig(slice_seconds=1800, leaderboard_size=size))
    got = {(x.seq, x.position): (x.ranked_user_id, x.helpful_count, x.title)
           for x in answers_at_request_of(r).collect() if x.answer == "rows"}
    want = {}
    for request in r.leaderboard_requests.filter("status = 'ok'").collect():
        at = next(c["ts"] for c in commands if c["seq"] == request.seq)
        earlier = lambda rows: [x for x in rows if (x["ts"], x["seq"]) < (at, request.seq)]
        m = replay(earlier(reactions), earlier(commands))
        board = sorted((-n, user) for (user, *month), n in m.period["month"].items() if n and month == [request.year, request.month])
        want |= {(request.seq, i): (user, -n, title(m.user[user])) for i, (n, user) in enumerate(board[:size])}
    assert want and got == want
