"""Jobs over the logs that return facts, counters and ordered state.

Each job takes a SparkSession and the folder holding the workspace tables
(``reaction_events.parquet``, ``slash_commands.parquet``, ...) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.config import DEFAULT, RecognitionConfig
from plaudit.functions.labels import title_of
from plaudit.operators import ledger as ledger_ops
from plaudit.operators import rankings
from plaudit.plans.inputs import Recognition
from plaudit.sources import logs
from plaudit.sources.workspace import work_folder


def _r(spark: SparkSession, folder: str, config: RecognitionConfig) -> Recognition:
    return Recognition.from_folder(spark, folder, config)


def reaction_log(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Flatten the reaction log and add it to the tables in ``out_dir``, invalid rows apart."""
    return logs.land_reaction_log(logs.read_log(spark, folder, "reaction_events"), out_dir or work_folder(spark, "logs"))


def command_log(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Label each slash command with its kind and add it to the table of that kind in ``out_dir``."""
    return logs.land_command_log(logs.read_log(spark, folder, "slash_commands"), out_dir or work_folder(spark, "logs"))


def tracked_reactions(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return _r(spark, folder, config).tracked


def accepted_adds(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return _r(spark, folder, config).adds


def accepted_removals(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return _r(spark, folder, config).removals


def kudos(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return _r(spark, folder, config).kudos


def appreciations_table(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """The append-only kudos facts table."""
    return _r(spark, folder, config).kudos.select(
        "seq", "sender_id", "recipient_id", F.col("note").alias("message"), "channel_id",
        F.col("ts").alias("created_at"),
    )


def settings_actions(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return _r(spark, folder, config).settings_actions


def leaderboard_requests(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return _r(spark, folder, config).leaderboard_requests


def ledger(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return _r(spark, folder, config).ledger


def calendar_periods(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return ledger_ops.calendar_periods(_r(spark, folder, config).ledger, config)


def seen_users(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    r = _r(spark, folder, config)
    return ledger_ops.seen_users(r.reactions, r.commands, r.kudos)


def message_counts(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return _r(spark, folder, config).message_counts


def message_owners(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return _r(spark, folder, config).message_owners


def message_count_history(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return _r(spark, folder, config).message_history


def monthly_counts(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return _r(spark, folder, config).monthly_counts


def weekly_counts(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return _r(spark, folder, config).weekly_counts


def daily_counts(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return _r(spark, folder, config).user_counts("day")


def all_time_counts(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return _r(spark, folder, config).all_time_counts


def user_count_history(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return _r(spark, folder, config).user_history


def user_titles(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    counts = _r(spark, folder, config).all_time_counts
    return counts.select("user_id", "all_time_count", title_of(F.col("all_time_count"), config).alias("title"))


def streaks(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return _r(spark, folder, config).streaks


def settings_history(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return _r(spark, folder, config).settings_history


def current_settings(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return _r(spark, folder, config).current_settings


def threshold_crossings(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return _r(spark, folder, config).threshold_crossings


def milestone_crossings(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return _r(spark, folder, config).milestone_crossings


def dm_gate(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return _r(spark, folder, config).dm_gate


def monthly_rank(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    counts = _r(spark, folder, config).monthly_counts
    return rankings.rank_positive(counts, ["year", "month"], "helpful_count").select(
        "user_id", "year", "month", "helpful_count", "rank"
    )


def weekly_rank(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    counts = _r(spark, folder, config).weekly_counts
    return rankings.rank_positive(counts, ["week_start"], "weekly_count").select(
        "user_id", "week_start", "weekly_count", "rank"
    )


def top_users(spark: SparkSession, folder: str, k: int | None = None, config: RecognitionConfig = DEFAULT) -> DataFrame:
    counts = _r(spark, folder, config).monthly_counts
    return rankings.top_k(counts, ["year", "month"], "helpful_count", k or config.leaderboard_size).select(
        "year", "month", "position", "user_id", "helpful_count"
    )


def recent_kudos(spark: SparkSession, folder: str, k: int | None = None, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return rankings.recent_kudos(_r(spark, folder, config).kudos, k or config.recent_kudos_size)


def message_stats(
    spark: SparkSession,
    folder: str,
    message_ids: DataFrame | None = None,
    config: RecognitionConfig = DEFAULT,
) -> DataFrame:
    """Count, owner, channel and sent thresholds of the asked messages (default: every
    message with a tracked reaction). Unknown ids give no row."""
    r = _r(spark, folder, config)
    asked = (message_ids if message_ids is not None else r.tracked.select("message_id")).distinct()
    sent = r.threshold_crossings.groupBy("message_id").agg(
        F.array_sort(F.collect_list("level")).alias("thresholds_sent")
    )
    known = r.message_counts.join(r.message_owners, "message_id").join(sent, "message_id", "left")
    return known.join(asked, "message_id", "left_semi").select(
        "message_id", "channel_id", "user_id", "reaction_count",
        F.coalesce(F.col("thresholds_sent"), F.array().cast("array<int>")).alias("thresholds_sent"),
        "created_at",
    )


def user_stats_table(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """The per-user state table: all-time count, streaks, last credit date, milestones sent."""
    r = _r(spark, folder, config)
    sent = r.milestone_crossings.groupBy("user_id").agg(F.array_sort(F.collect_list("level")).alias("_sent"))
    return r.all_time_counts.join(r.streaks, "user_id", "left").join(sent, "user_id", "left").select(
        "user_id", "all_time_count", "current_streak", "longest_streak", "last_reaction_date",
        F.coalesce(F.col("_sent"), F.array().cast("array<int>")).alias("milestones_sent"),
    )
