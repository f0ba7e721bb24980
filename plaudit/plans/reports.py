"""Reports at a moment ``as_of``: leaderboards, personal summaries, home views and digests.

Every report sees only log rows with ``ts <= as_of``; counts, settings and titles are as of
that moment, not as of the end of the period reported on. Reports are tables — one row per
listed user — that another system renders and delivers.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.config import DEFAULT, RecognitionConfig
from plaudit.functions import calendar, labels
from plaudit.operators import ledger as ledger_ops
from plaudit.operators import rankings
from plaudit.plans import outbox
from plaudit.plans.inputs import Recognition
from plaudit.sources.workspace import land_numbered


def _at(spark: SparkSession, folder: str, as_of: datetime | None, config: RecognitionConfig, home: bool = False) -> Recognition:
    return Recognition.from_folder(spark, folder, config, as_of or config.default_as_of, with_home_opens=home)


# -- building blocks over a Recognition ------------------------------------------------------

def top_users_with_stats_of(r: Recognition, only: tuple[int, int] | None = None) -> DataFrame:
    """Each month's top users with their all-time count (0 if none); ``only`` keeps one
    (year, month) and reads only that month for its counts."""
    monthly = r.counts_of_month(*only) if only else r.monthly_counts
    top = rankings.top_k(monthly, ["year", "month"], "helpful_count", r.config.leaderboard_size)
    return top.join(r.all_time_counts, "user_id", "left").select(
        "year", "month", "position", "user_id", "helpful_count",
        F.coalesce(F.col("all_time_count"), F.lit(0).cast("long")).alias("all_time_count"),
    )


def with_leaderboard_labels(rows: DataFrame, config: RecognitionConfig) -> DataFrame:
    medal = labels.medal_of(F.col("position"), config)
    title = labels.title_of(F.col("all_time_count"), config)
    return rows.withColumn("medal", medal).withColumn("title", title).withColumn(
        "month_name", labels.month_name(F.make_date(F.col("year"), F.col("month"), F.lit(1)))
    ).withColumn(
        "line", labels.leaderboard_line(F.col("medal"), F.col("user_id"), F.col("title"), F.col("helpful_count"))
    )


def leaderboard_of(r: Recognition, only: tuple[int, int] | None = None) -> DataFrame:
    rows = with_leaderboard_labels(top_users_with_stats_of(r, only), r.config)
    return rows.select(
        "year", "month", "month_name", "position", "medal", "user_id", "helpful_count",
        "all_time_count", "title", "line",
    )


def stats_lookup_of(r: Recognition, users: DataFrame) -> DataFrame:
    """All-time count and streaks of the given users; zeros and a null date when unknown."""
    ids = users.select("user_id").distinct()
    return ids.join(r.all_time_counts, "user_id", "left").join(r.streaks, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("all_time_count"), F.lit(0).cast("long")).alias("all_time_count"),
        F.coalesce(F.col("current_streak"), F.lit(0).cast("long")).alias("current_streak"),
        F.coalesce(F.col("longest_streak"), F.lit(0).cast("long")).alias("longest_streak"),
        "last_reaction_date",
    )


def monthly_count_of(r: Recognition, users: DataFrame, year: int, month: int) -> DataFrame:
    ids = users.select("user_id").distinct()
    counts = r.counts_of_month(year, month)
    return ids.join(counts.select("user_id", "helpful_count"), "user_id", "left").select(
        "user_id", F.lit(year).alias("year"), F.lit(month).alias("month"),
        F.coalesce(F.col("helpful_count"), F.lit(0).cast("long")).alias("helpful_count"),
    )


def summary_of(r: Recognition, users: DataFrame, year: int, month: int) -> DataFrame:
    ranks = rankings.rank_positive(r.counts_of_month(year, month), ["year", "month"], "helpful_count").select(
        "user_id", F.col("rank").alias("monthly_rank")
    )
    stats = stats_lookup_of(r, users)
    counts = monthly_count_of(r, users, year, month)
    return stats.join(counts, "user_id").join(ranks, "user_id", "left").select(
        "user_id",
        labels.title_of(F.col("all_time_count"), r.config).alias("title"),
        "all_time_count",
        F.col("helpful_count").alias("monthly_count"),
        "monthly_rank",
        "current_streak",
        "longest_streak",
    )


def eligible_of(r: Recognition, week: date) -> DataFrame:
    """Users with a positive count in ``week`` whose DMs are on or unset."""
    weekly = r.counts_of_week(week).filter("weekly_count > 0")
    return weekly.join(r.current_settings, "user_id", "left").filter(
        F.coalesce(F.col("dm_enabled"), F.lit(True))
    ).select("user_id", "week_start", "weekly_count")


def audience_of(r: Recognition, week: date) -> DataFrame:
    """The eligible users of ``week`` with a 0-based ``order_pos`` by count descending then
    user_id."""
    return ordered_positions(eligible_of(r, week), ["week_start"], "weekly_count").withColumnRenamed("position", "order_pos")


def ordered_positions(rows: DataFrame, period: list[str], count_col: str) -> DataFrame:
    """0-based position by count descending then user_id, per period. Rows are sorted in ranges
    and numbered from how many each task wrote, so none orders a whole period, even if most of
    its users share one count."""
    numbered = land_numbered(rows.orderBy(*period, F.desc(count_col), "user_id"), "_number")
    first = numbered.groupBy(*period).agg(F.min("_number").alias("_first"))
    return numbered.join(first, period).withColumn("position", (F.col("_number") - F.col("_first")).cast("int")).drop("_number", "_first")


def digest_of(r: Recognition, week: date) -> DataFrame:
    audience = eligible_of(r, week)
    ranks = rankings.rank_positive(r.counts_of_week(week), ["week_start"], "weekly_count").select("user_id", F.col("rank").alias("weekly_rank"))
    stats = stats_lookup_of(r, audience)
    return audience.join(ranks, "user_id").join(stats, "user_id").select(
        "user_id", "week_start", "weekly_count", "weekly_rank", "current_streak", "all_time_count",
        labels.title_of(F.col("all_time_count"), r.config).alias("title"),
    )


# -- jobs ------------------------------------------------------------------------------------

def top_users_with_stats(spark: SparkSession, folder: str, as_of: datetime | None = None,
                         config: RecognitionConfig = DEFAULT) -> DataFrame:
    return top_users_with_stats_of(_at(spark, folder, as_of, config))


def leaderboard(spark: SparkSession, folder: str, as_of: datetime | None = None,
                config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Top five of every month with position, medal, title, count and a text line."""
    return leaderboard_of(_at(spark, folder, as_of, config))


def monthly_report(spark: SparkSession, folder: str, as_of: datetime | None = None,
                   channel: str | None = None, config: RecognitionConfig = DEFAULT, outbox_dir: str | None = None) -> DataFrame:
    """Leaderboard of the month before ``as_of``, addressed to the leaderboard channel. Its post
    is added to the outbox once, if it has rows."""
    as_of = as_of or config.default_as_of
    r = _at(spark, folder, as_of, config)
    year, month = calendar.previous_month(as_of, config.zone)
    channel = channel or config.leaderboard_channel
    rows = outbox.post(leaderboard_of(r, (year, month)), lambda board: outbox.board_messages(board, as_of, channel), outbox_dir)
    return rows.select(
        "year", "month", "position", "user_id", "helpful_count", "title", "medal",
        F.lit(channel).alias("target_channel"),
    )


def leaderboard_answers(spark: SparkSession, folder: str, as_of: datetime | None = None,
                        config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Every /leaderboard request answered from one snapshot at ``as_of``."""
    r = _at(spark, folder, as_of, config)
    return answer_requests(r.leaderboard_requests, leaderboard_of(r))


def answer_requests(requests: DataFrame, board: DataFrame) -> DataFrame:
    """Requests joined to leaderboard rows of their month: 'rows', 'no_data' or the status."""
    ok = requests.filter(F.col("status") == "ok")
    rows = ok.join(
        board.select("year", "month", "position", F.col("user_id").alias("ranked_user_id"), "helpful_count", "title"),
        ["year", "month"], "left",
    ).select(
        "seq", "user_id", "channel_id", "year", "month",
        F.when(F.col("position").isNull(), F.lit("no_data")).otherwise(F.lit("rows")).alias("answer"),
        "position", "ranked_user_id", "helpful_count", "title",
    )
    other = requests.filter(F.col("status") != "ok").select(
        "seq", "user_id", "channel_id", "year", "month", F.col("status").alias("answer"),
        F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("ranked_user_id"),
        F.lit(None).cast("long").alias("helpful_count"), F.lit(None).cast("string").alias("title"),
    )
    return rows.unionByName(other)


def user_stats_lookup(spark: SparkSession, folder: str, as_of: datetime | None = None,
                      users: DataFrame | None = None, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """All-time stats for the given users (default: everyone seen in either log)."""
    r = _at(spark, folder, as_of, config)
    if users is None:
        users = ledger_ops.seen_users(r._cut(r.reactions), r._cut(r.commands), r.kudos)
    return stats_lookup_of(r, users)


def user_monthly_count(spark: SparkSession, folder: str, as_of: datetime | None = None,
                       year: int | None = None, month: int | None = None,
                       users: DataFrame | None = None, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Each given user's count in a month (default: the month of ``as_of``), 0 if none."""
    as_of = as_of or config.default_as_of
    r = _at(spark, folder, as_of, config)
    if users is None:
        users = ledger_ops.seen_users(r._cut(r.reactions), r._cut(r.commands), r.kudos)
    today = calendar.local_date(as_of, config.zone)
    return monthly_count_of(r, users, year or today.year, month or today.month)


def user_summary(spark: SparkSession, folder: str, as_of: datetime | None = None,
                 users: DataFrame | None = None, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Title, all-time count, this month's count and rank, and streaks at ``as_of``."""
    as_of = as_of or config.default_as_of
    r = _at(spark, folder, as_of, config)
    if users is None:
        users = r._cut(r.commands).filter(F.col("command") == "/mystats").select("user_id")
    today = calendar.local_date(as_of, config.zone)
    return summary_of(r, users, today.year, today.month)


def user_home(spark: SparkSession, folder: str, as_of: datetime | None = None,
              config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Home view per user who opened the home tab: summary plus the newest kudos received."""
    as_of = as_of or config.default_as_of
    r = _at(spark, folder, as_of, config, home=True)
    users = r._cut(r.home_opens).filter(F.col("tab") == "home").select("user_id")
    today = calendar.local_date(as_of, config.zone)
    summary = summary_of(r, users, today.year, today.month)
    recent = rankings.recent_kudos(r.kudos, config.recent_kudos_size).groupBy(
        F.col("recipient_id").alias("user_id")
    ).agg(F.array_sort(F.collect_list(F.struct("position", "sender_id", "note", "ts"))).alias("_r"))
    return summary.join(recent, "user_id", "left").select(
        *summary.columns,
        F.coalesce(
            F.transform("_r", lambda x: F.struct(
                x["sender_id"].alias("sender_id"), x["note"].alias("note"), x["ts"].alias("created_at")
            )),
            F.array().cast("array<struct<sender_id:string,note:string,created_at:timestamp>>"),
        ).alias("recent"),
    )


def digest_audience(spark: SparkSession, folder: str, as_of: datetime | None = None,
                    week_start: date = date(2024, 2, 19), config: RecognitionConfig = DEFAULT) -> DataFrame:
    return audience_of(_at(spark, folder, as_of, config), week_start).select(
        "user_id", "week_start", "weekly_count", "order_pos"
    )


def weekly_digest(spark: SparkSession, folder: str, as_of: datetime | None = None,
                  config: RecognitionConfig = DEFAULT, outbox_dir: str | None = None) -> DataFrame:
    """Last week's count and rank, current streak, title and total for each eligible user. Their
    messages are added to the outbox once."""
    as_of = as_of or config.default_as_of
    digest = digest_of(_at(spark, folder, as_of, config), calendar.previous_monday(as_of, config.zone))
    return outbox.post(digest, lambda rows: outbox.digest_messages(rows, as_of), outbox_dir)


def report_periods(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Previous month and previous week start for every distinct command time."""
    from plaudit.sources.logs import read_log

    times = read_log(spark, folder, "slash_commands").select(F.col("ts").alias("as_of")).distinct()
    day = calendar.day_of(F.col("as_of"), config.zone)
    prev = calendar.previous_month_start(day)
    return times.select(
        "as_of", F.year(prev).alias("prev_year"), F.month(prev).alias("prev_month"),
        calendar.previous_week_start(day).alias("prev_week_start"),
    )


def report_labels(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Short date, medal, month name and noun for every recent-kudos row."""
    r = Recognition.from_folder(spark, folder, config)
    recent = rankings.recent_kudos(r.kudos, config.recent_kudos_size)
    day = calendar.day_of(F.col("ts"), config.zone)
    return recent.join(
        r.all_time_counts.withColumnRenamed("user_id", "recipient_id"), "recipient_id", "left"
    ).select(
        "recipient_id", "position",
        labels.short_date(day).alias("short_date"),
        labels.medal_of(F.col("position"), config).alias("medal"),
        labels.month_name(day).alias("month_name"),
        labels.plural("appreciation", F.coalesce(F.col("all_time_count"), F.lit(0))).alias("noun"),
    )
