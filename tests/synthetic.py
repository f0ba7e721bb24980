"""Small made-up logs for tests: invented ids, times and texts, with the awkward rows the real
collector produces (copies, late rows, removals before adds, self-reactions, odd spacing)."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from plaudit.sources import schemas

START = datetime(2024, 1, 29, 22, 0, tzinfo=timezone.utc)
USERS = [f"U{i}" for i in range(6)]
EMOJI = ["helpful", "thank-you", "brilliant", "clutch", "Helpful", "eyes"]


def make_logs(seed: int = 7, n_reactions: int = 600, n_commands: int = 120):
    rng = random.Random(seed)
    reactions, commands = [], []
    seq = 1000
    for _ in range(n_reactions):
        seq += rng.randint(1, 3)
        ts = START + timedelta(minutes=rng.randint(0, 60 * 24 * 9))
        if rng.random() < 0.1:  # a late row: happened well before it arrived
            ts -= timedelta(hours=rng.randint(1, 30))
        author = rng.choice(USERS + [None, ""]) if rng.random() < 0.1 else rng.choice(USERS[:3])
        row = {
            "seq": seq, "event_id": f"Ev{seq}", "ts": ts,
            "type": "reaction_added" if rng.random() < 0.8 else "reaction_removed",
            "reaction": rng.choice(EMOJI), "user_id": rng.choice(USERS), "item_user": author,
            "item": {"type": "message" if rng.random() < 0.95 else "file",
                     "channel": f"C{rng.randint(0, 1)}", "ts": f"17000000{rng.randint(0, 4)}.000000", "file": None},
        }
        reactions.append(row)
        if rng.random() < 0.03:
            reactions.append(dict(row))  # a copy with the same seq
    texts = ["<@U1>", "<@U2|sam> thanks!\n more", "  <@U0>\t", "thanks all", "<@u3> hi <@U4>", ""]
    for _ in range(n_commands):
        seq += rng.randint(1, 3)
        ts = START + timedelta(minutes=rng.randint(0, 60 * 24 * 9))
        kind = rng.random()
        if kind < 0.6:
            command, text = "/appreciate", rng.choice(texts)
        elif kind < 0.85:
            command, text = "/appreciate-settings", rng.choice(["on", " OFF ", "", "status", "of"])
        else:
            command, text = "/leaderboard", rng.choice(["", "last", "current", "2024-1", "2024-13", "24-01"])
        commands.append({"seq": seq, "ts": ts, "command": command, "user_id": rng.choice(USERS),
                         "channel_id": "C9", "text": text})
    return reactions, commands


def frames(spark: SparkSession, reactions, commands) -> tuple[DataFrame, DataFrame]:
    return (
        spark.createDataFrame(reactions, schemas.REACTION_EVENTS),
        spark.createDataFrame(commands, schemas.SLASH_COMMANDS),
    )
