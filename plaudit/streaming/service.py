"""The continuous recognition service on Structured Streaming.

Each call takes in what has arrived in both logs (see ``arrivals``) and passes it on in ``seq``
order to the ordered state of messages and users (see ``state``), checkpointed, without
timeout. Stateless rules (tracked emoji, accepted adds, kudos parsing, settings classification)
are the same column expressions as in batch. Every sink is written from ``foreachBatch`` into a
folder of its micro-batch, so a batch replayed after a failure replaces what it wrote and no sink
is read back.

Settings, messages and users are kept by streams that run at the same time, as none reads what
another writes. The alerts follow, which gate crossings by the settings in force at each crossing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from plaudit.config import DEFAULT, RecognitionConfig
from plaudit.functions import labels
from plaudit.sources.workspace import read_if_written, work_folder
from plaudit.streaming import arrivals
from plaudit.streaming import state as st
from plaudit.streaming.arrivals import COMMANDS, REACTIONS

#: Partitions of a stream's state for each core that the application has at first.
PARTITIONS_PER_CORE = 3

OUTBOX = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("ref", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("target_type", T.StringType()),
    T.StructField("target_id", T.StringType()),
    T.StructField("text", T.StringType()),
])


@dataclass
class StreamPaths:
    """Where one service instance keeps checkpoints and tables."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


def _write(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own part of the table; a replay overwrites it."""
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_if_written(spark, path, T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))


def _start(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Start to pass what is new in ``rows`` to ``write``, in few partitions: each one of a stateful
    stream has files of its own to commit, which takes longer than applying a few thousand rows. The
    number stays as it is for the life of a checkpoint."""
    spark, setting = rows.sparkSession, "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)))
    try:  # a stream copies the settings when it starts
        return rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(setting, before)


# -- stateful runs -----------------------------------------------------------------------------

def run_settings(spark: SparkSession, paths: StreamPaths) -> list[StreamingQuery]:
    history = st.settings_updates(arrivals.ready_facts(spark, paths.root).where("kind = 'settings'"))
    sink = paths.table("settings_history")
    return [_start(history, lambda b, i: _write(b, sink, i), paths.checkpoint("settings"))]


def run_messages(spark: SparkSession, paths: StreamPaths, config: RecognitionConfig = DEFAULT) -> list[StreamingQuery]:
    updates = st.message_updates(arrivals.ready_facts(spark, paths.root).where("kind IN ('add', 'removal')"), config)
    snapshots, crossings = paths.table("message_snapshots"), paths.table("threshold_crossings")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write(batch.filter("kind = 'crossing'"), crossings, batch_id)
        _write(batch.filter("kind = 'state'"), snapshots, batch_id)
        batch.unpersist()

    return [_start(updates, write, paths.checkpoint("messages"))]


def run_users(spark: SparkSession, paths: StreamPaths, config: RecognitionConfig = DEFAULT) -> list[StreamingQuery]:
    """Credits and debits of both logs, in one order for each user."""
    facts = arrivals.ready_facts(spark, paths.root).where("kind IN ('add', 'removal', 'kudos') AND user_id IS NOT NULL")
    ledger = facts.select("seq", "ts", "day", "user_id", "delta", F.when(F.col("kind") == "add", "reaction").otherwise(F.col("kind")).alias("source"))
    updates = st.user_updates(ledger, config)
    snapshots, milestones, periods = (
        paths.table("user_snapshots"), paths.table("milestone_crossings"), paths.table("period_updates")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write(batch.filter("kind = 'milestone'"), milestones, batch_id)
        _write(batch.filter("kind = 'state'"), snapshots, batch_id)
        _write(batch.filter("kind = 'period'"), periods, batch_id)
        batch.unpersist()

    return [_start(updates, write, paths.checkpoint("users"))]


def gate_crossings(crossings: DataFrame, history: DataFrame) -> DataFrame:
    """Crossings whose owner has DMs on after all settings with a smaller ``seq``; the default
    is on."""
    owners = crossings.select("user_id").distinct()
    settings = history.join(owners, "user_id", "left_semi").select("user_id", "seq", "dm_enabled")
    both = crossings.withColumn("is_crossing", F.lit(True)).unionByName(settings, allowMissingColumns=True)
    before = Window.partitionBy("user_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    gated = both.withColumn("in_force", F.coalesce(F.last("dm_enabled", ignorenulls=True).over(before), F.lit(True)))
    return gated.where("is_crossing AND in_force").drop("is_crossing", "in_force", "dm_enabled")


def run_alerts(spark: SparkSession, paths: StreamPaths, config: RecognitionConfig = DEFAULT) -> list[StreamingQuery]:
    """Threshold DMs gated by the owner's setting, and milestone shoutouts, to the outbox.

    Crossings are released together with all settings of smaller ``seq``, and those are applied
    before, so none is judged by settings that are still to be read."""

    def gate(batch: DataFrame, batch_id: int) -> None:
        history = _table(batch.sparkSession, paths.table("settings_history"), st.SETTINGS_OUTPUT)
        rows = gate_crossings(batch.select("message_id", "level", "seq", "ts", "user_id"), history).select(
            F.lit("threshold_dm").alias("kind"),
            F.concat_ws(":", "message_id", F.col("level").cast("string")).alias("ref"),
            "ts", F.lit("user").alias("target_type"), F.col("user_id").alias("target_id"),
            labels.threshold_text(F.col("level"), config).alias("text"),
        )
        _write(rows, paths.table("outbox/part=thresholds"), batch_id)

    def shout(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.lit("milestone_shoutout").alias("kind"),
            F.concat_ws(":", "user_id", F.col("level").cast("string")).alias("ref"),
            "ts", F.lit("channel").alias("target_type"), F.lit(config.shoutout_target).alias("target_id"),
            labels.shoutout_text(F.col("user_id"), F.col("level")).alias("text"),
        )
        _write(rows, paths.table("outbox/part=milestones"), batch_id)

    def found(name: str, schema: T.StructType) -> DataFrame:
        return spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(paths.table(name))

    return [_start(found("threshold_crossings", st.MESSAGE_OUTPUT), gate, paths.checkpoint("alerts")),
            _start(found("milestone_crossings", st.USER_OUTPUT), shout, paths.checkpoint("shoutouts"))]


def run_kudos_posts(spark: SparkSession, paths: StreamPaths) -> list[StreamingQuery]:
    kudos = arrivals.ready_facts(spark, paths.root).where("kind = 'kudos'").select(
        F.lit("kudos_post").alias("kind"), F.col("seq").cast("string").alias("ref"), "ts",
        F.lit("channel").alias("target_type"), F.col("channel_id").alias("target_id"),
        labels.kudos_text(F.col("sender_id"), F.col("user_id"), F.col("note")).alias("text"),
    )
    return [_start(kudos, lambda b, i: _write(b, paths.table("outbox/part=kudos"), i), paths.checkpoint("kudos_posts"))]


# -- final tables --------------------------------------------------------------------------------

def latest(snapshots: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The newest snapshot per key; a micro-batch writes at most one."""
    newest = snapshots.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("newest"))
    return newest.select(*keys, "newest.*")


def message_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest(_table(spark, paths.table("message_snapshots"), st.MESSAGE_OUTPUT), ["message_id"],
                  ["channel_id", "user_id", "reaction_count", "thresholds_sent", "created_at"])


def user_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest(_table(spark, paths.table("user_snapshots"), st.USER_OUTPUT), ["user_id"],
                  ["all_time_count", "current_streak", "longest_streak", "last_reaction_date", "milestones_sent"])


def period_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest(_table(spark, paths.table("period_updates"), st.USER_OUTPUT), ["user_id", "grain", "period_start"],
                  ["all_time_count"]).withColumnRenamed("all_time_count", "count")


def settings_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    history = _table(spark, paths.table("settings_history"), st.SETTINGS_OUTPUT)
    return history.groupBy("user_id").agg(F.max_by("dm_enabled", F.struct("batch_id", "seq")).alias("dm_enabled"))


def outbox_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _table(spark, paths.table("outbox"), OUTBOX).select(*OUTBOX.names)


# -- jobs ------------------------------------------------------------------------------------------
#
# Every job takes ``root``, the folder of its checkpoints and tables. A later call with the same
# root continues where the last one stopped. ``max_files`` bounds the log files of a micro-batch.
# Facts above the seq that both logs have reached wait for a later call, unless ``complete`` says
# that the logs have all they will get. That is the default only where no root is given.

def _finish(streams: list[StreamingQuery]) -> None:
    """Wait for streams to end. If one fails, the others stop too; a later call goes on with them."""
    try:
        for stream in streams:
            stream.awaitTermination()
    finally:
        for stream in streams:
            stream.stop()


def _advance(spark: SparkSession, folder: str, name: str, logs: tuple[str, ...], steps, config: RecognitionConfig,
             root: str | None, max_files: int | None, complete: bool | None) -> StreamPaths:
    """Take in what has arrived and run the steps on it, release by release. Each step starts
    streams that may run at the same time."""
    paths = StreamPaths(root or work_folder(spark, name))
    _finish([arrivals.land_log(spark, folder, log, paths.root, config, max_files) for log in logs])
    whole = root is None if complete is None else complete
    due = True
    while due:
        due = arrivals.release(spark, paths.root, logs, whole)
        # The last turn finishes what an interrupted call may have left.
        for step in steps:
            _finish(step(paths))
    return paths


def stream_settings(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT, root: str | None = None,
                    max_files: int | None = None, complete: bool | None = None) -> DataFrame:
    """Each user's DM setting, kept continuously; the history is the settings_history table."""
    steps = [lambda p: run_settings(spark, p)]
    return settings_table(spark, _advance(spark, folder, "stream-settings", (COMMANDS,), steps, config, root, max_files, complete))


def stream_messages(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT, root: str | None = None,
                    max_files: int | None = None, complete: bool | None = None) -> DataFrame:
    """Count, owner and sent thresholds per message, kept continuously."""
    steps = [lambda p: run_messages(spark, p, config)]
    return message_table(spark, _advance(spark, folder, "stream-messages", (REACTIONS,), steps, config, root, max_files, complete))


def stream_users(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT, root: str | None = None,
                 max_files: int | None = None, complete: bool | None = None) -> DataFrame:
    """All-time count, streaks and sent milestones per user, kept continuously."""
    steps = [lambda p: run_users(spark, p, config)]
    return user_table(spark, _advance(spark, folder, "stream-users", (REACTIONS, COMMANDS), steps, config, root, max_files, complete))


def stream_period_counts(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT, root: str | None = None,
                         max_files: int | None = None, complete: bool | None = None) -> DataFrame:
    """Floored day, week and month counts per user, kept continuously."""
    steps = [lambda p: run_users(spark, p, config)]
    return period_table(spark, _advance(spark, folder, "stream-periods", (REACTIONS, COMMANDS), steps, config, root, max_files, complete))


def stream_alerts(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT, root: str | None = None,
                  max_files: int | None = None, complete: bool | None = None) -> DataFrame:
    """Threshold DMs and milestone shoutouts, each in the outbox once."""
    steps = [lambda p: run_settings(spark, p) + run_messages(spark, p, config) + run_users(spark, p, config),
             lambda p: run_alerts(spark, p, config)]
    paths = _advance(spark, folder, "stream-alerts", (REACTIONS, COMMANDS), steps, config, root, max_files, complete)
    return outbox_table(spark, paths).select("kind", "ref", "ts", "target_type", "target_id")


def stream_kudos_announcements(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT, root: str | None = None,
                               max_files: int | None = None, complete: bool | None = None) -> DataFrame:
    """One kudos post per accepted kudos command, in the outbox as commands stream in."""
    steps = [lambda p: run_kudos_posts(spark, p)]
    return outbox_table(spark, _advance(spark, folder, "stream-kudos", (COMMANDS,), steps, config, root, max_files, complete))


def streaming_recognition(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT, root: str | None = None,
                          max_files: int | None = None, complete: bool | None = None) -> DataFrame:
    """The whole service: both logs through settings, counters and crossings to the outbox."""
    steps = [lambda p: run_settings(spark, p) + run_messages(spark, p, config) + run_users(spark, p, config) + run_kudos_posts(spark, p),
             lambda p: run_alerts(spark, p, config)]
    return outbox_table(spark, _advance(spark, folder, "recognition", (REACTIONS, COMMANDS), steps, config, root, max_files, complete))
