"""Recognition between people: recounts against a sequential replay, influence against the exact
solution of its equations, and repaired histories against the streaming service."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import synthetic
from plaudit.config import TRACKED_REACTIONS
from plaudit.operators import network
from plaudit.plans import network as jobs
from plaudit.plans.inputs import Recognition
from plaudit.streaming import service


def recounted(spark, reactions, commands):
    return {r.user_id: (r.standing_reactions, r.kudos_received) for r in jobs.credits_of(Recognition(*synthetic.frames(spark, reactions, commands))).groupBy(
        F.col("receiver").alias("user_id")).agg(F.sum("reactions").alias("standing_reactions"), F.sum("kudos").alias("kudos_received")).collect()}


def test_recount_equals_a_replay_and_ignores_redeliveries(spark):
    reactions, commands = synthetic.make_logs(seed=11)
    standing = {}
    for row in sorted({r["seq"]: r for r in reactions}.values(), key=lambda r: (r["ts"], r["seq"])):
        if row["reaction"] in TRACKED_REACTIONS and row["item"]["type"] == "message":
            standing[row["item"]["channel"], row["item"]["ts"], row["user_id"], row["reaction"]] = row
    want = Counter(r["item_user"] for r in standing.values()
                   if r["type"] == "reaction_added" and r["item_user"] and r["item_user"] != r["user_id"])
    found = recounted(spark, reactions, commands)
    assert {user: n for user, (n, _) in found.items() if n} == want

    rng = random.Random(1)
    again = [{**row, "seq": 10_000_000 + i} for i, row in enumerate(rng.sample(reactions, 200))]
    assert recounted(spark, reactions + again + rng.sample(reactions, 50), commands) == found


def exact(credits, damping=0.85):
    people = sorted({p for a, b, _ in credits for p in (a, b)})
    at, n = {p: i for i, p in enumerate(people)}, len(people)
    passed = np.zeros((n, n))
    for a, b, c in credits:
        passed[at[b], at[a]] += c
    given = passed.sum(axis=0)
    passed = np.where(given > 0, passed / np.maximum(given, 1), 1 / n)
    return dict(zip(people, np.linalg.solve(np.eye(n) - damping * passed, np.full(n, (1 - damping) / n))))


@pytest.mark.parametrize("kind", ["mixed", "ring"])  # scores settle slowly in a ring with one way in
def test_influence_solves_its_equations(spark, kind):
    rng = random.Random(2)
    if kind == "mixed":
        pairs = {(f"U{rng.randrange(40)}", f"U{int(rng.paretovariate(1)) % 60}") for _ in range(300)}
        credits = [(a, b, rng.randint(1, 9)) for a, b in sorted(pairs) if a != b]
    else:
        credits = [(f"U{i}", f"U{(i + 1) % 7}", 1) for i in range(7)] + [("U99", "U0", 5), ("U0", "U98", 1)]
    want = exact(credits)
    found = {r.user_id: r.influence for r in network.influence(spark.createDataFrame(credits, "giver string, receiver string, credits long")).collect()}
    assert found.keys() == want.keys()
    assert sum(found.values()) == pytest.approx(1, abs=1e-9)
    assert all(found[p] == pytest.approx(want[p], rel=1e-3) for p in want)


def modularity(credits, group):
    whole = sum(c for _, _, c in credits)
    ends = Counter()
    for a, b, c in credits:
        ends[group[a]] += c
        ends[group[b]] += c
    inside = sum(c for a, b, c in credits if group[a] == group[b])
    return inside / whole - sum((n / (2 * whole)) ** 2 for n in ends.values())


def louvain(credits):
    """Groups found by moving one person at a time, then whole groups, as long as that helps."""
    group = {p: p for a, b, _ in credits for p in (a, b)}
    while True:
        shared, weight = defaultdict(Counter), Counter()
        for a, b, c in credits:
            for x, y in ((group[a], group[b]), (group[b], group[a])):
                weight[x] += c
                shared[x][y] += c * (x != y)
        own, total, whole, better = {x: x for x in weight}, Counter(weight), sum(weight.values()), True
        while better:
            better = False
            for x in sorted(weight):
                total[own[x]] -= weight[x]
                near = Counter({own[x]: 0})
                for y, c in shared[x].items():
                    near[own[y]] += c
                gain = {g: c - weight[x] * total[g] / whole for g, c in near.items()}
                best = max(sorted(gain), key=gain.get)
                if gain[best] > gain[own[x]] + 1e-9:
                    own[x], better = best, True
                total[own[x]] += weight[x]
        if all(x == g for x, g in own.items()):
            return group
        group = {p: own[g] for p, g in group.items()}


def test_groups_are_as_good_as_those_of_louvain(spark):
    rng = random.Random(4)
    teams = [(f"U{a:03}", f"U{b:03}", rng.randint(1, 5)) for a in range(120) for b in range(120)
             if a != b and rng.random() < (0.3 if a // 15 == b // 15 else 0.03)]
    credits = teams + [(f"V{i}", f"W{i}", 2) for i in range(20)] + [("hub", f"U{i:03}", 1) for i in range(120)]
    found = {r.user_id: r.group_id for r in network.groups(spark.createDataFrame(credits, "giver string, receiver string, credits long")).collect()}
    assert found.keys() == {p for a, b, _ in credits for p in (a, b)}
    assert all(found[first] == first for first in found.values()) and all(first <= p for p, first in found.items())
    assert modularity(credits, found) > 0.95 * modularity(credits, louvain(credits)) > 0.3


def test_without_credits(spark):
    none = spark.createDataFrame([], "giver string, receiver string, credits long")
    assert all(job(none).collect() == [] for job in (network.influence, network.ties, network.groups))


@pytest.fixture(scope="module")
def late_log(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("late-log"))
    for name, frame in zip(("reaction_events", "slash_commands"), synthetic.frames(spark, *synthetic.make_logs(seed=12))):
        frame.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
