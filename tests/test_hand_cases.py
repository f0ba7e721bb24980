"""Hand-worked cases of the recognition rules, each on a tiny made-up log."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from plaudit.config import utc
from plaudit.plans import reports
from plaudit.plans.inputs import Recognition
from plaudit.sources import schemas

T0 = datetime(2024, 1, 10, 12, 0, tzinfo=timezone.utc)


def reaction(seq, kind, author="A", actor="B", emoji="helpful", ts=None, msg="1.0"):
    return {"seq": seq, "event_id": f"E{seq}", "ts": ts or T0 + timedelta(minutes=seq),
            "type": "reaction_added" if kind == "+" else "reaction_removed", "reaction": emoji,
            "user_id": actor, "item_user": author, "item": {"type": "message", "channel": "C1", "ts": msg, "file": None}}


def command(seq, name, text, user="B", ts=None):
    return {"seq": seq, "ts": ts or T0 + timedelta(minutes=seq), "command": name, "user_id": user,
            "channel_id": "C1", "text": text}


def logs(spark, reactions=(), commands=()):
    return Recognition(spark.createDataFrame(list(reactions), schemas.REACTION_EVENTS),
                       spark.createDataFrame(list(commands), schemas.SLASH_COMMANDS))


def test_floor_after_every_event(spark):
    r = logs(spark, [reaction(1, "+"), reaction(2, "-"), reaction(3, "-"), reaction(4, "+")])
    assert [x.running_count for x in r.message_history.orderBy("seq").collect()] == [1, 0, 0, 1]


def test_lone_removal_creates_nothing(spark):
    r = logs(spark, [reaction(1, "-")])
    assert r.message_counts.count() == 0 and r.all_time_counts.count() == 0


def test_removing_a_self_reaction_debits(spark):
    r = logs(spark, [reaction(1, "+", author="A", actor="B"), reaction(2, "+", author="A", actor="A"),
                     reaction(3, "-", author="A", actor="A")])
    assert r.message_counts.first().reaction_count == 0
    assert r.all_time_counts.first().all_time_count == 0


def test_removal_without_author_only_lowers_message(spark):
    r = logs(spark, [reaction(1, "+"), reaction(2, "-", author=None)])
    assert r.message_counts.first().reaction_count == 0
    assert r.all_time_counts.first().all_time_count == 1


def test_debits_land_in_their_own_period(spark):
    r = logs(spark, [reaction(1, "+", ts=utc(2024, 1, 31, 12)), reaction(2, "-", ts=utc(2024, 2, 1, 12))])
    assert [(x.month, x.helpful_count) for x in r.monthly_counts.collect()] == [(1, 1)]
    assert [x.weekly_count for x in r.weekly_counts.collect()] == [0]
    assert r.all_time_counts.first().all_time_count == 0


def test_every_tracked_emoji_counts_exactly(spark):
    r = logs(spark, [reaction(1, "+", emoji="helpful"), reaction(2, "+", emoji="clutch"),
                     reaction(3, "+", emoji="Helpful"), reaction(4, "+", emoji="eyes")])
    assert r.message_counts.first().reaction_count == 2


def test_kudos_credit_users_not_messages(spark):
    r = logs(spark, commands=[command(1, "/appreciate", "<@A> thanks")])
    assert r.message_counts.count() == 0
    assert r.all_time_counts.first().all_time_count == 1
    assert r.streaks.first().current_streak == 1


def test_first_add_fixes_the_owner(spark):
    adds = [reaction(1, "+", author="A", actor="C")] + [reaction(i, "+", author="B", actor="C") for i in range(2, 6)]
    r = logs(spark, adds)
    assert {x.level: x.owner_id for x in r.threshold_crossings.collect()} == {1: "A", 5: "A"}
    assert {x.user_id: x.all_time_count for x in r.all_time_counts.collect()} == {"A": 1, "B": 4}


def test_thresholds_fire_once(spark):
    rows = [reaction(i, "+") for i in range(1, 6)] + [reaction(6, "-"), reaction(7, "+")]
    r = logs(spark, rows)
    assert {x.level: x.seq for x in r.threshold_crossings.collect()} == {1: 1, 5: 5}


def test_crossing_while_off_is_consumed(spark):
    r = logs(spark, [reaction(2, "+"), *[reaction(i, "+") for i in range(4, 8)]],
             [command(1, "/appreciate-settings", "off", user="A"), command(3, "/appreciate-settings", "on", user="A")])
    assert {x.level: x.dm_enabled for x in r.dm_gate.collect()} == {1: False, 5: True}


def test_settings_toggle_on_anything_else(spark):
    args = ["", "status", "OFF", "off", "x", "on"]
    r = logs(spark, commands=[command(i + 1, "/appreciate-settings", a, user="A") for i, a in enumerate(args)])
    assert [x.dm_enabled for x in r.settings_history.orderBy("seq").collect()] == [False, True, False, False, True, True]


def test_streak_rules(spark):
    days = [1, 1, 2, 3, 5, 6]
    rows = [command(i + 1, "/appreciate", "<@A>", ts=utc(2024, 1, d, 10 + i)) for i, d in enumerate(days)]
    r = logs(spark, [reaction(50, "-", ts=utc(2024, 1, 6, 20))], rows)
    s = r.streaks.first()
    assert (s.current_streak, s.longest_streak, str(s.last_reaction_date)) == (2, 3, "2024-01-06")


def test_ranks_have_ties_and_gaps(spark):
    counts = spark.createDataFrame(
        [(u, 2024, 1, c) for u, c in zip("abcdefg", [9, 7, 7, 3, 2, 2, 0])],
        "user_id string, year int, month int, helpful_count bigint",
    )
    from plaudit.operators.rankings import rank_positive, top_k
    assert sorted(x["rank"] for x in rank_positive(counts, ["year", "month"], "helpful_count").collect()) == [1, 2, 2, 4, 5, 5]
    assert top_k(counts, ["year", "month"], "helpful_count", 5).count() == 5


def test_kudos_parsing(spark):
    texts = ["<@U2>", "<@U2|sam> hi <@U3>", "@sam hi", "<@B> me"]
    r = logs(spark, commands=[command(i + 1, "/appreciate", t) for i, t in enumerate(texts)])
    assert sorted((x.recipient_id, x.note) for x in r.kudos.collect()) == [("U2", ""), ("U2", "hi <@U3>")]


def test_leaderboard_arguments(spark):
    args = ["2024-1", "2024-13", "2024-0", "24-01", "LAST", "２０２４-01"]
    r = logs(spark, commands=[command(i + 1, "/leaderboard", a) for i, a in enumerate(args)])
    got = [(x.year, x.month, x.status) for x in r.leaderboard_requests.orderBy("seq").collect()]
    assert got == [(2024, 1, "ok"), (None, None, "invalid_month"), (None, None, "invalid_month"),
                   (None, None, "usage"), (2023, 12, "ok"), (None, None, "usage")]


@pytest.mark.parametrize("count,title", [(0, "Newcomer"), (1, "Contributor"), (9, "Contributor"),
                                         (10, "Helper"), (499, "Legend"), (500, "Hall of Fame")])
def test_titles(spark, count, title):
    from plaudit.functions.labels import title_of
    assert spark.range(1).select(title_of(F.lit(count)).alias("t")).first().t == title


def test_report_periods():
    from plaudit.functions.calendar import previous_monday, previous_month
    assert str(previous_monday(utc(2024, 1, 7, 9))) == "2023-12-25"
    assert str(previous_monday(utc(2024, 1, 8, 9))) == "2024-01-01"
    assert previous_month(utc(2024, 1, 8, 9)) == (2023, 12)


def test_report_sees_counts_at_its_moment(spark, tmp_path):
    rows = [command(i + 1, "/appreciate", "<@A>", ts=utc(2024, 1, 5, 10) + timedelta(minutes=i)) for i in range(9)]
    rows.append(command(20, "/appreciate", "<@A>", ts=utc(2024, 2, 1, 8)))
    r = logs(spark, [], rows).at(utc(2024, 2, 1, 9))
    board = reports.leaderboard_of(r, (2024, 1)).first()
    assert (board.helpful_count, board.all_time_count, board.title) == (9, 10, "Helper")
