"""Reports on how many people take part in recognition, and who is left out."""

from __future__ import annotations

from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plaudit.config import DEFAULT, RecognitionConfig
from plaudit.functions import calendar
from plaudit.plans.inputs import Recognition
from plaudit.plans.seeded import Seeded
from plaudit.sources.logs import read_log
from plaudit.sources.workspace import land


def credits_given(r: Recognition) -> DataFrame:
    """(seq, ts, giver, receiver) of every accepted add and kudos; removals change nothing."""
    return r.adds.select("seq", "ts", F.col("actor_id").alias("giver"), F.col("author_id").alias("receiver")).unionByName(
        r.kudos.select("seq", "ts", F.col("sender_id").alias("giver"), F.col("recipient_id").alias("receiver")))


def _month(config: RecognitionConfig) -> Column:
    """Months since year 0, so that the next month is one more."""
    day = calendar.day_of(F.col("ts"), config.zone)
    return F.year(day) * 12 + F.month(day) - 1


def top_share(counts: DataFrame, period: str, count_col: str, one_in: int = 10) -> DataFrame:
    """(period, top_share): the part of a period's sum that the highest ``1 / one_in`` of its rows
    hold, rounded up to whole rows. Rows with equal counts are added up first, so no task orders
    all rows of a period."""
    equal = counts.groupBy(period, F.col(count_col).alias("count")).agg(F.count("*").alias("rows"))
    every = Window.partitionBy(period)
    above = every.orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1)
    top = F.ceil(F.sum("rows").over(every) / one_in)
    taken = F.greatest(F.lit(0), F.least(F.col("rows"), top - F.coalesce(F.sum("rows").over(above), F.lit(0))))
    return equal.withColumn("taken", taken).groupBy(period).agg(
        (F.sum(F.col("taken") * F.col("count")) / F.sum(F.col("rows") * F.col("count"))).alias("top_share"))


def participation_report(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Month by month, how many people give and receive recognition, who starts or stops giving,
    and how much of it goes to the most recognised tenth."""
    r = Recognition.from_folder(spark, folder, config)
    sides = credits_given(r).select(_month(config).alias("period"), F.explode(F.array(
        F.struct(F.col("giver").alias("user_id"), F.lit(1).alias("given"), F.lit(0).alias("received")),
        F.struct(F.col("receiver").alias("user_id"), F.lit(0).alias("given"), F.lit(1).alias("received")))).alias("side"))
    people = land(sides.groupBy("period", "side.user_id").agg(F.sum("side.given").alias("given"), F.sum("side.received").alias("received")), "people")

    months = people.groupBy("period").agg(F.sum("received").alias("credits"), F.count_if(F.col("given") > 0).alias("givers"),
                                          F.count_if(F.col("received") > 0).alias("receivers"))
    gave = people.where("given > 0").select("period", "user_id")
    new = gave.groupBy("user_id").agg(F.min("period").alias("period")).groupBy("period").agg(F.count("*").alias("new_givers"))
    # A person has few months, so their order needs no more than the person's own rows.
    following = F.lead("period").over(Window.partitionBy("user_id").orderBy("period"))
    lapsed = gave.withColumn("following", following).where("following IS NULL OR following > period + 1").groupBy(
        (F.col("period") + 1).alias("period")).agg(F.count("*").alias("lapsed_givers"))

    month = _month(config).alias("period")
    someone = F.col("user_id").isNotNull() & (F.col("user_id") != "")
    authors = r.reactions.select(month, F.col("item_user").alias("user_id")).where(someone)
    seen = r.reactions.select(month, "user_id").union(authors).union(r.commands.select(month, "user_id")).union(r.kudos.select(month, "recipient_id"))
    seen = seen.where("user_id IS NOT NULL").distinct().groupBy("period").agg(F.count("*").alias("seen_people"))

    none = F.lit(0).cast("long")
    report = months.join(new, "period", "left").join(lapsed, "period", "left").join(seen, "period", "left")
    report = report.join(top_share(people.where("received > 0"), "period", "received"), "period")
    return report.select(
        F.floor(F.col("period") / 12).cast("int").alias("year"), (F.col("period") % 12 + 1).cast("int").alias("month"),
        "credits", "givers", "receivers", F.coalesce("new_givers", none).alias("new_givers"),
        F.coalesce("lapsed_givers", none).alias("lapsed_givers"), F.coalesce("seen_people", none).alias("seen_people"), F.col("top_share").alias("top_tenth_share"))


def unrecognised_people(spark: SparkSession, folder: str, as_of: datetime | None = None, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """People who took part in the month before ``as_of`` but got no credit in it: they gave one,
    or others reacted to a message of theirs with emoji that don't count. With the day of their
    last credit before."""
    year, month = calendar.previous_month(as_of or config.default_as_of, config.zone)
    start, end = (calendar.ts_literal(datetime.combine(day, time(), ZoneInfo(config.zone)))
                  for day in (date(year, month, 1), date(year + month // 12, month % 12 + 1, 1)))
    inside = (F.col("ts") >= start) & (F.col("ts") < end)
    r = Recognition.from_folder(spark, folder, config)
    credits = land(credits_given(r).where(F.col("ts") < end), "credits")

    item = F.col("item")
    noticed = r.reactions.where(inside & (F.col("type") == "reaction_added") & (F.col("item_user") != "") & (F.col("item_user") != F.col("user_id"))
                                & (item["type"] == "message") & item["channel"].isNotNull() & item["ts"].isNotNull())
    # Copies and further reactions to a message collapse here.
    noticed = noticed.select(F.col("item_user").alias("user_id"), F.concat(item["channel"], F.lit("-"), item["ts"])).distinct().groupBy("user_id").agg(
        F.count("*").alias("messages_noticed"))
    gave = credits.where(inside).groupBy(F.col("giver").alias("user_id")).agg(F.count("*").alias("credits_given"))
    received = credits.groupBy(F.col("receiver").alias("user_id")).agg(
        F.max(inside).alias("recognised"), calendar.day_of(F.max(F.when(F.col("ts") < start, F.col("ts"))), config.zone).alias("last_credit"))
    stored = read_log(spark, folder, "stored_user_stats").select("user_id", "last_reaction_date")
    rows = gave.join(noticed, "user_id", "full").join(received, "user_id", "left").where("recognised IS NULL OR NOT recognised")
    none = F.lit(0).cast("long")
    return rows.join(stored, "user_id", "left").select(
        "user_id", F.coalesce("credits_given", none).alias("credits_given"), F.coalesce("messages_noticed", none).alias("messages_noticed"),
        F.coalesce("last_credit", "last_reaction_date").alias("last_recognised"))


def kudos_graph_summary(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """How many kudos each person sent per month, and to how many people, from the first stored
    kudos on."""
    sent = Seeded(spark, folder, config).appreciations().where("sender_id <> recipient_id AND ts IS NOT NULL")
    day = calendar.day_of(F.col("ts"), config.zone)
    pairs = sent.groupBy("sender_id", F.year(day).alias("year"), F.month(day).alias("month"), "recipient_id").agg(F.count("*").alias("kudos"))
    return pairs.groupBy("sender_id", "year", "month").agg(F.sum("kudos").alias("kudos_sent"), F.count("*").alias("recipients"))
