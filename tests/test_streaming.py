"""However the logs are cut into files and runs, the streaming service ends with the tables of a
sequential replay in arrival (seq) order; no outbox row is written twice."""

import os
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from model import replay
from plaudit.streaming import arrivals, service, state
from synthetic import make_logs

_TS = pa.timestamp("us", tz="UTC")
REACTIONS = pa.schema([
    ("seq", pa.int64()), ("event_id", pa.string()), ("ts", _TS), ("type", pa.string()),
    ("reaction", pa.string()), ("user_id", pa.string()), ("item_user", pa.string()),
    ("item", pa.struct([("type", pa.string()), ("channel", pa.string()), ("ts", pa.string()), ("file", pa.string())])),
])
COMMANDS = pa.schema([
    ("seq", pa.int64()), ("ts", _TS), ("command", pa.string()), ("user_id", pa.string()),
    ("channel_id", pa.string()), ("text", pa.string()),
])


def _land(folder, name, schema, rows, part):
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/{name}.parquet/part-{part:03d}.parquet")


def _check(spark, root, outbox, reactions, commands):
    """Compare the service's tables with a sequential replay in arrival order."""
    model = replay(reactions, commands, by_seq=True)
    paths = service.StreamPaths(root)
    messages = {x.message_id: x.reaction_count for x in service.message_table(spark, paths).collect()}
    assert messages == model.msg_count
    users = {x.user_id: x.all_time_count for x in service.user_table(spark, paths).collect()}
    assert users == model.user
    periods = {(x.grain, x.user_id, x.period_start): x["count"] for x in service.period_table(spark, paths).collect()}
    months = {("month", u, date(y, m, 1)): n for (u, y, m), n in model.period["month"].items()}
    assert periods == months | {(grain, *key): n for grain in ("day", "week") for key, n in model.period[grain].items()}
    streaks = {x.user_id: (x.current_streak, x.longest_streak, x.last_reaction_date) for x in service.user_table(spark, paths).collect()}
    assert streaks == model.streak
    settings = {x.user_id: x.dm_enabled for x in service.settings_table(spark, paths).collect()}
    assert settings == model.settings

    rows = outbox.collect()
    keys = [(x.kind, x.ref) for x in rows]
    assert len(keys) == len(set(keys))
    dms = {x.ref for x in rows if x.kind == "threshold_dm"}
    assert dms == {f"{m}:{lv}" for (m, lv), on in model.gate.items() if on}
    shouts = {x.ref for x in rows if x.kind == "milestone_shoutout"}
    assert shouts == {f"{u}:{lv}" for u, lv in model.milestones}


def test_logs_cut_apart_in_mixed_order_with_restart_match_replay(spark, scratch, monkeypatch):
    monkeypatch.setattr(arrivals, "RELEASE_ROWS", 200)
    reactions, commands = make_logs(5, n_reactions=300, n_commands=60)
    reactions.sort(key=lambda r: r["seq"])
    commands.sort(key=lambda c: c["seq"])
    logs, root = f"{scratch}/logs", f"{scratch}/service"
    # One log is far ahead of the other at the first stop, and its later rows are read first.
    _land(logs, "reaction_events", REACTIONS, reactions[120:240], 0)
    _land(logs, "reaction_events", REACTIONS, reactions[:120], 1)
    _land(logs, "slash_commands", COMMANDS, commands[:15], 0)
    service.streaming_recognition(spark, logs, root=root, max_files=1)
    # Copies of rows applied before arrive with the rest.
    _land(logs, "reaction_events", REACTIONS, reactions[:3] + reactions[240:], 2)
    _land(logs, "slash_commands", COMMANDS, commands[14:], 1)
    outbox = service.streaming_recognition(spark, logs, root=root, max_files=1, complete=True)
    _check(spark, root, outbox, reactions, commands)

    # A further call finds nothing new.
    assert service.streaming_recognition(spark, logs, root=root, complete=True).count() == outbox.count()


def test_row_behind_a_complete_run_still_counts(spark, scratch):
    reactions, commands = make_logs(7, n_reactions=2, n_commands=2)
    at = reactions[0]["ts"]
    # Kudos made up for this test; the second has a smaller seq than the reaction applied before.
    reaction = {"seq": 30, "event_id": "e", "ts": at, "type": "reaction_added", "reaction": "helpful", "user_id": "U1", "item_user": "U2",
                "item": {"type": "message", "channel": "C1", "ts": "1.0", "file": None}}
    kudos = [{"seq": seq, "ts": at, "command": "/appreciate", "user_id": "U1", "channel_id": "C1", "text": "<@U2> thanks"} for seq in (10, 20)]
    logs, root = f"{scratch}/logs", f"{scratch}/service"
    _land(logs, "reaction_events", REACTIONS, [reaction], 0)
    _land(logs, "slash_commands", COMMANDS, kudos[:1], 0)
    assert service.stream_users(spark, logs, root=root, complete=True).first().all_time_count == 2
    _land(logs, "slash_commands", COMMANDS, kudos, 1)
    assert service.stream_users(spark, logs, root=root, complete=True).first().all_time_count == 3


def test_crossing_waits_for_settings(spark, scratch):
    at = make_logs(7, n_reactions=2, n_commands=2)[0][0]["ts"]
    # A person made up for this test switches messages off before their message gets a reaction.
    reaction = {"seq": 30, "event_id": "e", "ts": at, "type": "reaction_added", "reaction": "helpful", "user_id": "U1", "item_user": "U2",
                "item": {"type": "message", "channel": "C1", "ts": "1.0", "file": None}}
    command = {"ts": at, "command": "/appreciate-settings", "channel_id": "C1"}
    logs, root = f"{scratch}/logs", f"{scratch}/service"
    _land(logs, "reaction_events", REACTIONS, [reaction], 0)
    _land(logs, "slash_commands", COMMANDS, [{**command, "seq": 10, "user_id": "U3", "text": "on"}], 0)
    assert service.stream_alerts(spark, logs, root=root).count() == 0
    _land(logs, "slash_commands", COMMANDS, [{**command, "seq": 20, "user_id": "U2", "text": "off"}], 1)
    assert service.stream_alerts(spark, logs, root=root, complete=True).count() == 0


def test_state_of_all_keys_is_kept_in_few_buckets(spark, scratch, monkeypatch):
    monkeypatch.setattr(state, "BUCKETS", 3)
    reactions, commands = make_logs(11, n_reactions=200, n_commands=40)
    logs, root = f"{scratch}/logs", f"{scratch}/service"
    _land(logs, "reaction_events", REACTIONS, reactions, 0)
    _land(logs, "slash_commands", COMMANDS, commands, 0)
    outbox = service.stream_alerts(spark, logs, root=root, complete=True)
    _check(spark, root, outbox, reactions, commands)
    for name in ("messages", "users", "settings"):
        assert spark.read.format("statestore").load(f"{root}/checkpoints/{name}").count() <= 3


def test_streams_keep_state_in_few_partitions(spark, scratch):
    reactions, commands = make_logs(13, n_reactions=20, n_commands=20)
    logs, root = f"{scratch}/logs", f"{scratch}/service"
    _land(logs, "reaction_events", REACTIONS, reactions, 0)
    _land(logs, "slash_commands", COMMANDS, commands, 0)
    most = service.PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(most + 5))
    try:
        service.stream_users(spark, logs, root=root, complete=True)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(most + 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert spark.read.format("state-metadata").load(f"{root}/checkpoints/users").first().numPartitions == most
