"""Who recognises whom: credits between people as a weighted graph.

Credits here are those that still stand. A reaction that was removed later, or delivered again,
counts as what it is in the end, so the graph shows recognition and not the traffic of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.sources.workspace import land

#: The share of a person's score that the people they recognise get.
DAMPING = 0.85
#: Steps between two looks at how far scores still move.
STEPS = 5
#: No score changes by more than this share in the last step. What all further steps together
#: add is below 200 times that, as their reach falls by DAMPING each: 0.05 %.
LAST_CHANGE = 2.5e-6
#: Groups are final when so many rounds in a row did not raise their modularity by this much.
PATIENCE = 4
LEAST_RISE = 1e-3


def first_deliveries(reactions: DataFrame) -> DataFrame:
    """Reaction rows without later deliveries of the same event. Only ids and numbers are
    shuffled to find these; they are few, and are written first, so Spark knows that too."""
    again = land(reactions.groupBy("event_id").agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")).where("first_seq < last_seq"), "redelivered")
    return reactions.join(again, "event_id", "left").where("first_seq IS NULL OR seq = first_seq").select(*reactions.columns)


def standing_reactions(tracked: DataFrame) -> DataFrame:
    """(giver, receiver) of every reaction that is still on its message: the last of its adds and
    removals is an add, and it names an author who is somebody else."""
    last = tracked.groupBy("message_id", "actor_id", "reaction").agg(
        F.max_by(F.struct("type", "author_id"), F.struct("ts", "seq")).alias("last"))
    author = F.col("last.author_id")
    return last.where((F.col("last.type") == "reaction_added") & (author != "") & (author != F.col("actor_id"))).select(
        F.col("actor_id").alias("giver"), author.alias("receiver"))


def credits_between(standing: DataFrame, kudos: DataFrame) -> DataFrame:
    """(giver, receiver, reactions, kudos): the credits from one person to another."""
    none = F.lit(0).cast("long")
    each = standing.select("*", F.lit(1).cast("long").alias("reactions"), none.alias("kudos")).unionByName(
        kudos.select(F.col("sender_id").alias("giver"), F.col("recipient_id").alias("receiver"), none.alias("reactions"), F.lit(1).cast("long").alias("kudos")))
    return each.groupBy("giver", "receiver").agg(F.sum("reactions").alias("reactions"), F.sum("kudos").alias("kudos"))


def ties(credits: DataFrame) -> DataFrame:
    """One row per two people with their credits each way, and which share of everything that
    each received came from the other. ``credits`` has giver, receiver and ``credits``."""
    forward = F.col("giver") < F.col("receiver")
    pairs = credits.groupBy(F.least("giver", "receiver").alias("user_a"), F.greatest("giver", "receiver").alias("user_b")).agg(
        F.sum(F.when(forward, F.col("credits")).otherwise(0)).alias("a_to_b"), F.sum(F.when(forward, 0).otherwise(F.col("credits"))).alias("b_to_a"))
    received = credits.groupBy("receiver").agg(F.sum("credits").alias("received"))
    by_a, by_b = (received.select(F.col("receiver").alias(f"user_{x}"), F.col("received").alias(f"received_{x}")) for x in "ab")
    return pairs.join(by_a, "user_a", "left").join(by_b, "user_b", "left").select(
        "user_a", "user_b", "a_to_b", "b_to_a",
        (F.col("b_to_a") / F.col("received_a")).alias("share_of_a"), (F.col("a_to_b") / F.col("received_b")).alias("share_of_b"))


def influence(credits: DataFrame, damping: float = DAMPING, last_change: float = LAST_CHANGE) -> DataFrame:
    """(user_id, influence) for everyone who gave or received a credit; the scores sum to 1.

    Everyone passes ``damping`` of their score on to those they credited, in proportion to the
    credits, or equally to all if they credited nobody; the rest is shared equally. What is
    shared equally only scales all scores alike. So the steps start from 1 for everyone, add
    what the recognised ones pass on, and end when no score grows by more than ``last_change``
    of itself; the result is scaled to a sum of 1.
    """
    given = credits.groupBy("giver").agg(F.sum("credits").alias("given"))
    edges = land(credits.join(given, "giver").select("giver", "receiver", (damping * F.col("credits") / F.col("given")).alias("passed")), "credits")
    people = land(edges.select(F.explode(F.array("giver", "receiver")).alias("user_id")).distinct(), "people")
    scores, change = people.select("user_id", F.lit(1.0).alias("score"), F.lit(1.0).alias("added")), 1.0
    while change > last_change:
        for _ in range(STEPS):
            added = edges.join(scores.select(F.col("user_id").alias("giver"), "added"), "giver").groupBy(F.col("receiver").alias("user_id")).agg(
                F.sum(F.col("passed") * F.col("added")).alias("next"))
            fresh = F.coalesce("next", F.lit(0.0))
            scores = scores.join(added, "user_id", "left").select("user_id", (F.col("score") + fresh).alias("score"), fresh.alias("added"))
        scores = land(scores, "scores")
        change = scores.agg(F.max(F.col("added") / F.col("score"))).first()[0] or 0.0
    total = scores.agg(F.sum("score")).first()[0] or 1.0
    return scores.select("user_id", (F.col("score") / total).alias("influence"))


def groups(credits: DataFrame) -> DataFrame:
    """(user_id, group_id): people divided so that credits stay within groups more than they
    would by chance. ``credits`` has giver, receiver and ``credits``; directions don't matter.

    In each round a random half of the people look at the groups of those they share credits
    with, and join the one that raises the modularity most. If all moved at once, two people
    could swap groups for ever. When rounds no longer help, every group becomes one person that
    holds all its credits, and the rounds start again, until merging groups no longer helps.
    ``group_id`` is the smallest user_id of the group.
    """
    edges = land(credits.groupBy(F.least("giver", "receiver").alias("a"), F.greatest("giver", "receiver").alias("b")).agg(
        F.sum("credits").cast("double").alias("weight")), "edges")
    members = land(edges.select(F.explode(F.array("a", "b")).alias("user_id")).distinct().withColumn("node", F.col("user_id")), "members")
    # Every credit counts at both ends.
    whole = 2 * (edges.agg(F.sum("weight")).first()[0] or 0.0)
    merged = whole > 0
    while merged:
        best, merged = _best_groups(edges, whole)
        if merged:
            members = land(members.join(best, "node").select("user_id", F.col("group").alias("node")), "members")
            ends = (best.select(F.col("node").alias(end), F.col("group").alias(f"group_{end}")) for end in "ab")
            joined = edges.join(next(ends), "a").join(next(ends), "b")
            edges = land(joined.groupBy(F.least("group_a", "group_b").alias("a"), F.greatest("group_a", "group_b").alias("b")).agg(
                F.sum("weight").alias("weight")), "edges")
    return members.join(members.groupBy("node").agg(F.min("user_id").alias("group_id")), "node").select("user_id", "group_id")


def _best_groups(edges: DataFrame, whole: float) -> tuple[DataFrame, bool]:
    """(node, group) after the best round, and whether it is better than every node on its own."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("other"), "weight"),
        F.struct(F.col("b").alias("node"), F.col("a").alias("other"), "weight"))).alias("end")).select("end.*")
    loop = F.when(F.col("node") == F.col("other"), F.col("weight")).otherwise(0.0)
    state = ends.groupBy("node").agg(F.sum("weight").alias("weight"), F.sum(loop).alias("loop")).withColumn("group", F.col("node"))
    links = land(ends.where("node != other"), "links")
    first = best = reached = None
    turn = idle = 0
    while idle < PATIENCE:
        step = land(_moved(state, links, whole, turn), "step")
        # The credits within groups, less those expected by chance.
        modularity = step.agg(F.sum((F.col("inside") + F.col("loop")) / whole - F.col("weight") * F.col("total") / whole**2)).first()[0]
        if best is None:
            first = best = reached = modularity
            chosen = step
        idle = 0 if modularity > reached + LEAST_RISE else idle + 1
        reached = modularity if idle == 0 else reached
        if modularity > best:
            best, chosen = modularity, step
        state = step.select("node", "weight", "loop", F.col("next").alias("group"))
        turn += 1
    return chosen.select("node", "group"), best > first + LEAST_RISE / 2


def _moved(state: DataFrame, links: DataFrame, whole: float, turn: int) -> DataFrame:
    """``state`` with the weight that each node shares with its group (``inside``), that of the
    whole group (``total``), and the group to be in next."""
    totals = state.groupBy("group").agg(F.sum("weight").alias("total"))
    placed = state.join(totals, "group")
    shared = links.withColumnRenamed("weight", "shared").join(
        state.select(F.col("node").alias("other"), "group"), "other").groupBy("node", "group").agg(F.sum("shared").alias("shared"))
    options = shared.join(totals.withColumnRenamed("total", "size"), "group").join(
        state.select("node", "weight", F.col("group").alias("own")), "node")
    stays = F.col("group") == F.col("own")
    cost = F.col("shared") - F.col("weight") * F.col("size") / whole
    found = options.groupBy("node").agg(
        F.min(F.when(~stays, F.struct((-cost).alias("loss"), "group"))).alias("to"), F.max(F.when(stays, F.col("shared"))).alias("inside"))
    inside = F.coalesce("inside", F.lit(0.0))
    gain = -F.col("to.loss") - (inside - F.col("weight") * (F.col("total") - F.col("weight")) / whole)
    moves = (gain > 1e-9) & (F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0)
    return placed.join(found, "node", "left").select(
        "node", "weight", "loop", "group", inside.alias("inside"), "total", F.when(moves, F.col("to.group")).otherwise(F.col("group")).alias("next"))
