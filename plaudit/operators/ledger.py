"""The ledger: every user credit and debit in one append-only log.

Three paths credit a user: an accepted reaction add (credits the message author), a kudos
(credits the recipient) and an accepted removal with an author (debits that author). Nothing
is de-duplicated beyond identical copies, so one person using several tracked emoji gives
several credits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.config import DEFAULT, RecognitionConfig
from plaudit.functions import calendar

LEDGER_COLUMNS = ("seq", "ts", "user_id", "delta", "source")


def ledger(adds: DataFrame, removals: DataFrame, kudos: DataFrame) -> DataFrame:
    credits = adds.select(
        "seq", "ts", F.col("author_id").alias("user_id"),
        F.lit(1).alias("delta"), F.lit("reaction").alias("source"),
    )
    debits = removals.filter(F.col("author_id").isNotNull()).select(
        "seq", "ts", F.col("author_id").alias("user_id"),
        F.lit(-1).alias("delta"), F.lit("removal").alias("source"),
    )
    given = kudos.select(
        "seq", "ts", F.col("recipient_id").alias("user_id"),
        F.lit(1).alias("delta"), F.lit("kudos").alias("source"),
    )
    return credits.unionByName(debits).unionByName(given)


def calendar_periods(ledger_rows: DataFrame, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Day, Monday week start, year and month of each ledger row."""
    cols = calendar.calendar_columns(F.col("ts"), config.zone)
    return ledger_rows.select(
        "seq", "user_id", "delta",
        cols["day"].alias("day"), cols["week_start"].alias("week_start"),
        cols["year"].alias("year"), cols["month"].alias("month"),
    )


def seen_users(reactions: DataFrame, commands: DataFrame, kudos: DataFrame) -> DataFrame:
    """Every id seen as reactor, item author, command user or kudos recipient, with the first
    time it appeared. Partial aggregation keeps the shuffle at one row per id and task."""
    ids = (
        reactions.select("user_id", "ts")
        .unionByName(
            reactions.filter(F.col("item_user").isNotNull() & (F.col("item_user") != ""))
            .select(F.col("item_user").alias("user_id"), "ts")
        )
        .unionByName(commands.select("user_id", "ts"))
        .unionByName(kudos.select(F.col("recipient_id").alias("user_id"), "ts"))
    )
    return ids.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("ts").alias("first_ts"))
