"""Incremental runs: continue the stored state tables with new log rows.

Stored tables describe the state at ``config.state_as_of``; log rows from that moment on are
applied in (ts, seq) order with the same rules as a full replay. Every counter starts from
its stored value through the ``start`` input of the floored counter, so a seeded run equals
replaying the stored state and then the log, event by event.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.config import DEFAULT, RecognitionConfig
from plaudit.functions.calendar import ts_literal
from plaudit.operators import counters, crossings, rankings, settings, streaks
from plaudit.plans.inputs import Recognition
from plaudit.sources.logs import read_log


def _flags(levels: tuple[int, ...], array_col: str, prefix: str) -> list:
    return [
        F.array_contains(F.coalesce(F.col(array_col), F.array().cast("array<int>")), F.lit(lv)).cast("int")
        .alias(f"{prefix}_{lv}_sent")
        for lv in levels
    ]


def written_as_stored(spark: SparkSession, state_dir: str, name: str, config: RecognitionConfig) -> DataFrame:
    """A state table written by an earlier run, in the shape of the stored table it replaces."""
    return as_stored(spark.read.parquet(f"{state_dir.rstrip('/')}/{name.removeprefix('stored_')}"), name, config)


def as_stored(df: DataFrame, name: str, config: RecognitionConfig) -> DataFrame:
    """An updated state table in the shape of the stored table it replaces."""
    if name == "stored_messages":
        return df.select(F.col("message_id").alias("id"), "channel_id", "user_id", "reaction_count",
                         *_flags(config.thresholds, "thresholds_sent", "threshold"), "created_at")
    if name == "stored_user_stats":
        return df.select("user_id", "all_time_count", "current_streak", "longest_streak", "last_reaction_date",
                         *_flags(config.milestones, "milestones_sent", "milestone"))
    if name == "stored_user_settings":
        return df.select("user_id", F.col("dm_enabled").cast("int").alias("dm_notifications_enabled"))
    if name == "stored_appreciations":
        return df.select(F.col("seq").alias("id"), "sender_id", "recipient_id", "message", "channel_id", "created_at")
    if name == "stored_monthly_stats":
        return df.select(F.lit(None).cast("long").alias("id"), "user_id", "year", "month", "helpful_count")
    return df


class Seeded:
    """Stored state plus the log rows that continue it.

    By default the state is the provided ``stored_*`` tables in ``folder``. With ``state_dir``
    it is the output of an earlier ``state_tables`` or refresh run, so runs chain. Cut by
    arrival, a run with ``until_seq=N`` applies rows up to this seq, late ones included, and the
    next continues with ``after_seq=N``. Over finished logs, a run with ``until=T`` applies rows
    with ``ts < T``, and the next seeds from its output with ``since=T``, by default
    ``config.state_as_of``. The provided tables are continued with the whole log.
    """

    def __init__(self, spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT,
                 state_dir: str | None = None, until: datetime | None = None, since: datetime | None = None,
                 after_seq: int | None = None, until_seq: int | None = None):
        self.spark = spark
        self.folder = folder
        self.config = config
        self.state_dir = state_dir
        if since is None and after_seq is None and state_dir is not None:
            since = config.state_as_of
        bounds = F.lit(True)
        if since is not None:
            bounds &= F.col("ts") >= ts_literal(since)
        if until is not None:
            bounds &= F.col("ts") < ts_literal(until)
        if after_seq is not None:
            bounds &= F.col("seq") > after_seq
        if until_seq is not None:
            bounds &= F.col("seq") <= until_seq
        reactions, commands = (read_log(spark, folder, name).filter(bounds) for name in ("reaction_events", "slash_commands"))
        self.r = Recognition(reactions, commands, config=config)

    def stored(self, name: str) -> DataFrame:
        if self.state_dir is not None:
            return written_as_stored(self.spark, self.state_dir, name, self.config)
        return read_log(self.spark, self.folder, name)

    # -- messages --------------------------------------------------------------------------

    def message_start(self) -> DataFrame:
        m = self.stored("stored_messages")
        return m.select(
            F.col("id").alias("message_id"), "channel_id", "user_id", "created_at",
            F.col("reaction_count").alias("start_count"),
            crossings.sent_levels(m, "threshold", self.config.thresholds).alias("sent"),
        )

    def message_counts(self) -> DataFrame:
        start = self.message_start()
        counts = counters.floored_totals(
            counters.message_events(self.r.counted_adds, self.r.counted_removals), ["message_id"],
            start=start.select("message_id", "start_count"), config=self.config, count_col="reaction_count",
        )
        return counts.join(self.owners(start), "message_id", "left").select(
            "message_id", "channel_id", "user_id", "reaction_count", "created_at"
        )

    def owners(self, start: DataFrame) -> DataFrame:
        """Owner from the stored row when present, else from the first accepted add."""
        stored = start.select("message_id", "channel_id", "user_id", "created_at")
        fresh = self.r.message_owners.join(stored.select("message_id"), "message_id", "left_anti")
        return stored.unionByName(fresh)

    def threshold_crossings(self) -> DataFrame:
        start = self.message_start()
        history = counters.floored_history(
            counters.message_events(self.r.counted_adds, self.r.counted_removals), ["message_id"],
            start=start.select("message_id", "start_count"), config=self.config,
        )
        return crossings.seeded_threshold_crossings(history, start, self.owners(start), self.config)

    def messages_table(self) -> DataFrame:
        """The updated messages table: counts, owners and every level sent so far."""
        start = self.message_start()
        new = self.threshold_crossings().groupBy("message_id").agg(F.collect_list("level").alias("_new"))
        return self.message_counts().join(start.select("message_id", "sent"), "message_id", "left").join(
            new, "message_id", "left"
        ).select(
            "message_id", "channel_id", "user_id", "reaction_count",
            F.array_sort(F.array_distinct(F.concat(
                F.coalesce(F.col("sent"), F.array().cast("array<int>")),
                F.coalesce(F.col("_new"), F.array().cast("array<int>")),
            ))).alias("thresholds_sent"),
            "created_at",
        )

    # -- users -----------------------------------------------------------------------------

    def user_start(self) -> DataFrame:
        s = self.stored("stored_user_stats")
        return s.select(
            "user_id", F.col("all_time_count").alias("start_count"), "current_streak", "longest_streak",
            "last_reaction_date", crossings.sent_levels(s, "milestone", self.config.milestones).alias("sent"),
        )

    def all_time_counts(self) -> DataFrame:
        return counters.user_counts(self.r.counted_ledger, "all", start=self.user_start(), config=self.config)

    def monthly_counts(self) -> DataFrame:
        start = self.stored("stored_monthly_stats").select(
            "user_id", "year", "month", F.col("helpful_count").alias("start_count")
        )
        return counters.user_counts(self.r.counted_ledger, "month", start=start, config=self.config)

    def weekly_counts(self) -> DataFrame:
        start = self.stored("stored_weekly_stats").select(
            "user_id", "week_start", F.col("weekly_count").alias("start_count")
        ).dropDuplicates(["user_id", "week_start"])
        return counters.user_counts(self.r.counted_ledger, "week", start=start, config=self.config)

    def daily_counts(self) -> DataFrame:
        start = self.stored("stored_daily_activity").select(
            "user_id", "activity_date", F.col("reaction_count").alias("start_count")
        ).dropDuplicates(["user_id", "activity_date"])
        return counters.user_counts(self.r.counted_ledger, "day", start=start, config=self.config)

    def streaks(self) -> DataFrame:
        return streaks.seeded_streaks(self.r.counted_ledger, self.user_start(), self.config)

    def user_history(self) -> DataFrame:
        start = self.user_start().select("user_id", "start_count")
        return counters.floored_history(self.r.counted_ledger, ["user_id"], start=start, config=self.config)

    def milestone_catch_up(self) -> DataFrame:
        return crossings.milestone_catch_up(self.user_history(), self.user_start(), self.config)

    def milestones_due(self) -> DataFrame:
        """Stored users whose count is ahead of their milestone flags, before any new credit."""
        start = self.user_start()
        levels = F.array(*[F.lit(v) for v in self.config.milestones])
        count = F.coalesce(F.col("start_count"), F.lit(0)).cast("long")
        return start.select(
            "user_id", count.alias("all_time_count"),
            F.explode(F.filter(levels, lambda lv: (lv <= count) & ~F.array_contains(F.col("sent"), lv))).alias("level"),
        ).select("user_id", "level", "all_time_count")

    def user_stats_table(self) -> DataFrame:
        """The updated user_stats table."""
        new = self.milestone_catch_up().groupBy("user_id").agg(F.collect_list("level").alias("_new"))
        return self.all_time_counts().join(self.streaks(), "user_id", "full").join(
            self.user_start().select("user_id", "sent"), "user_id", "left"
        ).join(new, "user_id", "left").select(
            "user_id",
            F.coalesce(F.col("all_time_count"), F.lit(0).cast("long")).alias("all_time_count"),
            F.coalesce(F.col("current_streak"), F.lit(0).cast("long")).alias("current_streak"),
            F.coalesce(F.col("longest_streak"), F.lit(0).cast("long")).alias("longest_streak"),
            "last_reaction_date",
            F.array_sort(F.array_distinct(F.concat(
                F.coalesce(F.col("sent"), F.array().cast("array<int>")),
                F.coalesce(F.col("_new"), F.array().cast("array<int>")),
            ))).alias("milestones_sent"),
        )

    # -- settings and kudos ----------------------------------------------------------------

    def settings(self) -> DataFrame:
        stored = self.stored("stored_user_settings").select(
            "user_id",
            F.coalesce(F.col("dm_notifications_enabled") != 0, F.lit(True)).alias("dm_enabled"),
        )
        return settings.seeded_settings(self.r.settings_actions, stored, self.config)

    def appreciations(self) -> DataFrame:
        """Stored and new kudos as one table; stored ids and log seqs are kept apart by ``stored``."""
        old = self.stored("stored_appreciations").select(
            "recipient_id", F.col("created_at").alias("ts"), "sender_id",
            F.coalesce(F.col("message"), F.lit("")).alias("note"),
            F.col("id").alias("ref"), F.lit(True).alias("stored"),
        )
        new = self.r.kudos.select(
            "recipient_id", "ts", "sender_id", "note", F.col("seq").alias("ref"), F.lit(False).alias("stored")
        )
        return old.unionByName(new)

    def recent_kudos(self) -> DataFrame:
        order = [F.col("ts").desc(), F.col("stored").asc(), F.col("ref").desc()]
        return rankings.newest_k(self.appreciations(), "recipient_id", self.config.recent_kudos_size, order).select(
            "recipient_id", "position", "ts", "sender_id", "note", "ref", "stored"
        )

    # -- whole state ------------------------------------------------------------------------

    def state_tables(self) -> dict[str, DataFrame]:
        """The seven updated state tables."""
        appreciations = self.stored("stored_appreciations").select(
            F.col("id").alias("seq"), "sender_id", "recipient_id",
            F.coalesce(F.col("message"), F.lit("")).alias("message"), "channel_id", "created_at",
        ).unionByName(self.r.kudos.select(
            "seq", "sender_id", "recipient_id", F.col("note").alias("message"), "channel_id",
            F.col("ts").alias("created_at"),
        ))
        return {
            "messages": self.messages_table(),
            "monthly_stats": self.monthly_counts(),
            "user_stats": self.user_stats_table(),
            "user_settings": self.settings(),
            "appreciations": appreciations,
            "daily_activity": self.daily_counts(),
            "weekly_stats": self.weekly_counts(),
        }


# Partition columns of each state table when written.
STATE_PARTITIONS = {
    "messages": [],
    "monthly_stats": ["year", "month"],
    "user_stats": [],
    "user_settings": [],
    "appreciations": [],
    "daily_activity": ["activity_date"],
    "weekly_stats": ["week_start"],
}


def write_state_tables(tables: dict[str, DataFrame], out_dir: str, mode: str = "overwrite") -> None:
    """Write each state table under ``out_dir``, partitioned by period where it has one. Rows are
    dealt by period and user first, so a task writes few periods and a large one has several tasks.

    Never point ``out_dir`` at the folder the tables were read from."""
    for name, df in tables.items():
        periods = STATE_PARTITIONS[name]
        if periods:
            df = df.repartitionByRange(*periods, "user_id")
        writer = df.write.mode(mode)
        if periods:
            writer = writer.partitionBy(*periods)
        writer.parquet(f"{out_dir.rstrip('/')}/{name}")


# -- jobs ------------------------------------------------------------------------------------

def seeded_message_counts(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return Seeded(spark, folder, config).message_counts()


def seeded_threshold_crossings(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return Seeded(spark, folder, config).threshold_crossings()


def seeded_all_time_counts(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return Seeded(spark, folder, config).all_time_counts()


def seeded_monthly_counts(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return Seeded(spark, folder, config).monthly_counts()


def seeded_weekly_counts(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return Seeded(spark, folder, config).weekly_counts()


def seeded_daily_counts(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return Seeded(spark, folder, config).daily_counts()


def seeded_streaks(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return Seeded(spark, folder, config).streaks()


def seeded_settings(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return Seeded(spark, folder, config).settings()


def seeded_recent_kudos(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return Seeded(spark, folder, config).recent_kudos()


def seeded_milestones_due(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return Seeded(spark, folder, config).milestones_due()


def milestone_catch_up(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return Seeded(spark, folder, config, since=config.state_as_of).milestone_catch_up()
