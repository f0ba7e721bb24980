"""Reports for those who run the programme: are the logs healthy, are the right emoji tracked, and
what are people thanked for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plaudit.config import DEFAULT, RecognitionConfig
from plaudit.functions import calendar
from plaudit.operators import filters
from plaudit.plans.seeded import Seeded
from plaudit.sources.logs import read_log
from plaudit.sources.workspace import land


def log_health(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Repeats, redeliveries, silent days and late rows of each log by day, to see outages and how
    long reports should wait.

    A row is late by how far its time lies behind the latest one that came before it. Every
    stretch of the log finds its own latest time, and takes that of the stretches before it.
    Stretches are ranges of ``seq`` with about as many rows each, however far its numbers lie apart.
    """
    logs = [read_log(spark, folder, name).select(
        F.lit(name).alias("log_name"), "seq", "ts", (F.col("event_id") if name != "slash_commands" else F.lit(None).cast("string")).alias("event_id"))
        for name in ("reaction_events", "slash_commands", "home_opens")]
    rows = logs[0].unionByName(logs[1]).unionByName(logs[2])
    deliveries = land(rows.repartitionByRange("log_name", "seq").groupBy("log_name", "seq", "ts", "event_id").agg(
        F.count("*").alias("rows")).withColumn("stretch", F.spark_partition_id()), "deliveries")

    latest = deliveries.groupBy("log_name", "stretch").agg(F.max("ts").alias("latest"))
    earlier = latest.select("log_name", "stretch", F.max("latest").over(
        Window.partitionBy("log_name").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    in_stretch = Window.partitionBy("log_name", "stretch").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    first = deliveries.where("event_id IS NOT NULL").groupBy("log_name", "event_id").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")).where("first_seq < last_seq")

    before = F.greatest(F.max("ts").over(in_stretch), F.col("earlier"))
    timed = deliveries.join(earlier, ["log_name", "stretch"]).withColumn("before", before)
    micros = F.greatest(F.lit(0), F.coalesce(F.unix_micros("before") - F.unix_micros("ts"), F.lit(0)))
    day = calendar.day_of(F.col("ts"), config.zone)
    # Rows without an event have a key of their own here, as all nulls would meet in one task.
    timed = timed.withColumn("event_id", F.coalesce("event_id", F.concat(F.lit(" "), "seq"))).join(first, ["log_name", "event_id"], "left").select(
        "log_name", day.alias("day"), "rows", micros.alias("delay"), (F.col("seq") > F.col("first_seq")).alias("again"),
        (calendar.day_of(F.col("before"), config.zone) > day).alias("missed"))
    # Most rows are not late at all, so equal delays are added up before they are put in order.
    delays = land(timed.groupBy("log_name", "day", "delay").agg(
        F.count("*").alias("deliveries"), F.sum("rows").alias("rows"), F.count_if("again").alias("again"), F.count_if("missed").alias("missed")), "delays")

    days = delays.groupBy("log_name", "day").agg(
        F.sum("deliveries").alias("deliveries"), (F.sum("rows") - F.sum("deliveries")).alias("repeated_rows"),
        F.when(F.col("log_name") != "slash_commands", F.sum("again")).alias("redelivered"), F.sum("missed").alias("missed_at_midnight"),
        (F.max("delay") / 1e6).alias("longest_delay_s"))
    whole = Window.partitionBy("log_name", "day")
    up_to = F.sum("deliveries").over(whole.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    enough = delays.select("log_name", "day", "delay", (up_to * 100 >= F.sum("deliveries").over(whole) * 99).alias("enough"))
    delay_99 = enough.where("enough").groupBy("log_name", "day").agg((F.min("delay") / 1e6).alias("delay_99_s"))
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("log_name").orderBy("day"))) - 1
    return days.join(delay_99, ["log_name", "day"]).select(
        "log_name", "day", "deliveries", "repeated_rows", "redelivered", "missed_at_midnight", "longest_delay_s", "delay_99_s",
        F.coalesce(gap, F.lit(0)).cast("int").alias("silent_days"))


def emoji_report(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """What each emoji in use brings in, or would bring in if it were tracked, that the other
    tracked ones don't: for deciding which emoji should count."""
    reactions = read_log(spark, folder, "reaction_events")
    item = F.col("item")
    rows = reactions.where((F.col("type") == "reaction_added") & (item["type"] == "message") & item["channel"].isNotNull() & item["ts"].isNotNull()).select(
        "seq", "ts", "type", "reaction", F.col("user_id").alias("actor_id"), F.col("item_user").alias("author_id"), item["channel"].alias("channel_id"),
        F.concat(item["channel"], F.lit("-"), item["ts"]).alias("message_id")).distinct()
    adds = land(filters.accepted_adds(rows).groupBy("reaction", "actor_id", "author_id", "message_id").agg(F.count("*").alias("adds")), "adds")
    tracked = F.col("reaction").isin(*config.tracked_reactions)

    def distinct(column: str, name: str, new: str | None = None) -> DataFrame:
        """How many different values each emoji has, and how many that no other tracked one has."""
        values = adds.select("reaction", column).distinct()
        if new is None:
            return values.groupBy("reaction").agg(F.count("*").alias(name))
        # There are few tracked emoji, so what a value has of them is a short list.
        covered = values.where(tracked).groupBy(column).agg(F.collect_set("reaction").alias("covered"))
        alone = F.coalesce(F.size(F.array_except("covered", F.array("reaction"))), F.lit(0)) <= 0
        return values.join(covered, column, "left").groupBy("reaction").agg(F.count("*").alias(name), F.count_if(F.col("covered").isNull() | alone).alias(new))

    report = adds.groupBy("reaction").agg(F.sum("adds").alias("adds")).withColumn("tracked", tracked)
    for part in (distinct("actor_id", "givers"), distinct("author_id", "receivers", "new_receivers"), distinct("message_id", "messages", "new_messages")):
        report = report.join(part, "reaction")
    return report.select("reaction", "tracked", "adds", "givers", "receivers", "messages", "new_messages", "new_receivers")


def kudos_themes(spark: SparkSession, folder: str, words: int = 5, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """The words that set the kudos notes to a person apart from the notes to everyone else: those
    in many of their notes and in those of few others."""
    kudos = Seeded(spark, folder, config).appreciations().where("sender_id <> recipient_id")
    plain = F.lower(F.regexp_replace("note", "<[^>]*>", " "))
    found = F.array_distinct(F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    counts = land(kudos.select("recipient_id", F.explode(found).alias("word")).groupBy("recipient_id", "word").agg(F.count("*").alias("notes")), "words")
    everyone = counts.select("recipient_id").distinct().count()
    people = counts.groupBy("word").agg(F.count("*").alias("people"))
    scored = counts.join(people, "word").withColumn("score", F.round(F.col("notes") * F.log(F.lit(float(everyone)) / F.col("people")), 6)).where("score > 0")
    place = F.row_number().over(Window.partitionBy("recipient_id").orderBy(F.desc("score"), "word"))
    return scored.withColumn("place", place).where(F.col("place") <= words).select(
        "recipient_id", (F.col("place") - 1).cast("int").alias("position"), "word", "notes", "people", "score")
