"""Reports on who recognises whom, over everything in the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.config import DEFAULT, RecognitionConfig
from plaudit.operators import filters, network
from plaudit.plans.inputs import Recognition
from plaudit.sources.workspace import land


def credits_of(r: Recognition) -> DataFrame:
    """(giver, receiver, reactions, kudos, credits) of the reactions that stand and all kudos."""
    # Copies may stay: the last of several rows is the same with them.
    tracked = filters.tracked_reactions(network.first_deliveries(r.reactions), r.config, distinct=False)
    credits = network.credits_between(network.standing_reactions(tracked), r.kudos)
    return credits.withColumn("credits", F.col("reactions") + F.col("kudos"))


def recognition_recount(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Everyone's total recounted from the reactions that stand and the kudos, beside the running
    counter. The two drift apart: counters stop at zero, and count an event as often as it comes."""
    r = Recognition.from_folder(spark, folder, config)
    received = credits_of(r).groupBy(F.col("receiver").alias("user_id")).agg(
        F.sum("reactions").alias("standing_reactions"), F.sum("kudos").alias("kudos_received"), F.sum("credits").alias("recount"))
    both = received.join(r.all_time_counts.where("all_time_count > 0"), "user_id", "full")
    filled = both.select("user_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("standing_reactions", "kudos_received", "recount")),
                         F.coalesce("all_time_count", F.lit(0).cast("long")).alias("counted"))
    return filled.withColumn("drift", F.col("counted") - F.col("recount"))


def recognition_ties(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Credits each way between every two colleagues, to find traded and one-sided recognition."""
    return network.ties(land(credits_of(Recognition.from_folder(spark, folder, config)), "credits"))


def recognition_influence(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """A score for everyone by who recognises them: credit from well-recognised colleagues weighs
    more than credit traded in a small circle."""
    credits = land(credits_of(Recognition.from_folder(spark, folder, config)), "credits")
    sides = credits.select(F.explode(F.array(
        F.struct(F.col("receiver").alias("user_id"), F.col("credits").alias("received"), F.lit(0).cast("long").alias("given")),
        F.struct(F.col("giver").alias("user_id"), F.lit(0).cast("long").alias("received"), F.col("credits").alias("given")))).alias("side"))
    totals = sides.groupBy("side.user_id").agg(F.sum("side.received").alias("credits_received"), F.sum("side.given").alias("credits_given"))
    return network.influence(credits).join(totals, "user_id").select("user_id", "influence", "credits_received", "credits_given")


def recognition_groups(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """The informal teams: groups of people who recognise each other more than others. Those with
    many credits outside their group connect it to the rest."""
    credits = land(credits_of(Recognition.from_folder(spark, folder, config)), "credits")
    found = land(network.groups(credits), "groups")
    of = lambda end: found.select(F.col("user_id").alias(end), F.col("group_id").alias(f"{end}_group"))
    both = credits.join(of("giver"), "giver").join(of("receiver"), "receiver")
    inside = F.when(F.col("giver_group") == F.col("receiver_group"), F.col("credits")).otherwise(0)
    sides = both.select(F.explode(F.array("giver", "receiver")).alias("user_id"), "credits", inside.alias("inside"))
    totals = sides.groupBy("user_id").agg(F.sum("credits").alias("credits"), F.sum("inside").alias("credits_inside"))
    sizes = found.groupBy("group_id").agg(F.count("user_id").alias("group_size"))
    return found.join(sizes, "group_id").join(totals, "user_id").select("user_id", "group_id", "group_size", "credits", "credits_inside")
