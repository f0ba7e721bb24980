"""Streaks: runs of consecutive UTC days with at least one credit.

A credit on the same day keeps the streak, one on the next day extends it, any other day
restarts it at 1. Debits never undo a streak and ``current_streak`` does not expire during
inactivity. The work is gaps-and-islands on distinct credit days: after the (user, day)
aggregation a user has at most one row per calendar day, so the per-user window is bounded
by the length of the log, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.config import DEFAULT, RecognitionConfig
from plaudit.functions import calendar


def credit_days(ledger_rows: DataFrame, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Distinct (user_id, day) with a credit, with the (ts, seq) of the day's first credit."""
    return (
        ledger_rows.filter(F.col("delta") == 1)
        .withColumn("day", calendar.day_of(F.col("ts"), config.zone))
        .groupBy("user_id", "day")
        .agg(F.min(F.struct("ts", "seq")).alias("_first"))
        .select("user_id", "day", F.col("_first.ts").alias("ts"), F.col("_first.seq").alias("seq"))
    )


def _islands(days: DataFrame) -> DataFrame:
    """Adds ``_grp``: equal for days of one run of consecutive days of a user."""
    order = Window.partitionBy("user_id").orderBy("day")
    return days.withColumn("_grp", F.date_sub(F.col("day"), F.row_number().over(order).cast("int")))


def streaks(ledger_rows: DataFrame, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Current streak, longest streak and last credit date per user with a credit."""
    return seeded_streaks(ledger_rows, None, config)


def seeded_streaks(ledger_rows: DataFrame, stored: DataFrame | None, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Streaks continued from stored state (user_id, current_streak, longest_streak,
    last_reaction_date). The stored last date joins the day set as a day carrying the stored
    streak, so a first new credit on that day or the next continues it."""
    days = credit_days(ledger_rows, config).select("user_id", "day", F.lit(0).alias("_bonus"), F.lit(True).alias("_new"))
    if stored is None:
        combined = days
    else:
        st = stored.select(
            "user_id",
            F.coalesce(F.col("current_streak"), F.lit(0)).cast("long").alias("_c"),
            F.coalesce(F.col("longest_streak"), F.lit(0)).cast("long").alias("_lg"),
            F.col("last_reaction_date").alias("_last"),
        )
        first_day = days.groupBy("user_id").agg(F.min("day").alias("_d1"))
        # A first new credit before the stored date restarts the count; the stored run is cut.
        virtual = (
            st.join(first_day, "user_id", "left")
            .filter(F.col("_last").isNotNull() & (F.col("_d1").isNull() | (F.col("_d1") >= F.col("_last"))))
            .select("user_id", F.col("_last").alias("day"), (F.col("_c") - 1).alias("_bonus"), F.lit(False).alias("_new"))
        )
        combined = days.unionByName(virtual).groupBy("user_id", "day").agg(
            F.sum("_bonus").alias("_bonus"), F.max("_new").alias("_new")
        )
    runs = (
        _islands(combined)
        .groupBy("user_id", "_grp")
        .agg(
            (F.count(F.lit(1)) + F.sum("_bonus")).cast("long").alias("_len"),
            F.max("day").alias("_end"),
            F.max("_new").alias("_new"),
        )
    )
    per_user = runs.groupBy("user_id").agg(
        F.max_by("_len", "_end").alias("current_streak"),
        F.max(F.when(F.col("_new"), F.col("_len"))).alias("_longest_new"),
        F.max("_end").alias("last_reaction_date"),
        F.max("_new").alias("_any_new"),
    )
    if stored is None:
        return per_user.select(
            "user_id", "current_streak", F.col("_longest_new").alias("longest_streak"), "last_reaction_date"
        )
    merged = per_user.join(st, "user_id", "full")
    has_new = F.coalesce(F.col("_any_new"), F.lit(False))
    return merged.select(
        "user_id",
        F.when(has_new, F.col("current_streak")).otherwise(F.col("_c")).alias("current_streak"),
        F.when(has_new, F.greatest(F.col("_lg"), F.col("_longest_new"))).otherwise(F.col("_lg")).alias("longest_streak"),
        F.when(has_new, F.col("last_reaction_date")).otherwise(F.col("_last")).alias("last_reaction_date"),
    )


def streak_history(ledger_rows: DataFrame, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Streak state after the credits of each credit day: one row per (user_id, day) with the
    (ts, seq) of the day's first credit, ``current_streak`` and ``longest_streak`` so far."""
    days = _islands(credit_days(ledger_rows, config))
    in_run = Window.partitionBy("user_id", "_grp").orderBy("day")
    so_far = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.withColumn("current_streak", F.row_number().over(in_run).cast("long"))
        .withColumn("longest_streak", F.max("current_streak").over(so_far))
        .select("user_id", "day", "ts", "seq", "current_streak", "longest_streak")
    )
