"""From raw logs to facts that the stateful streams can apply in one order.

The collector numbers rows across all logs (``seq``), but the logs reach the service at
different speeds, in files of any order, with late rows and repeated ones. So facts are

- **landed** first: one stateless stream for each log keeps the rows that matter, each
  micro-batch in a folder of its own that a replay overwrites;
- **released** then: facts up to the ``seq`` that every log has reached go on together, once
  each. The rest waits for the slower log, until the logs are said to be complete.

A state function thus sees each fact once and all facts in ``seq`` order, however the logs were
cut. A fact that arrives after its place was released is still applied, as the latest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from plaudit.config import RecognitionConfig
from plaudit.functions import calendar
from plaudit.operators import filters
from plaudit.sources import schemas
from plaudit.sources.logs import table_path
from plaudit.sources.workspace import read_if_written

REACTIONS, COMMANDS = "reaction_events", "slash_commands"

#: Facts released at once, about. A state function holds those of one key among them.
RELEASE_ROWS = 20_000_000

FACTS = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("day", T.DateType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("delta", T.IntegerType()),
    T.StructField("action", T.StringType()),
    T.StructField("sender_id", T.StringType()),
    T.StructField("note", T.StringType()),
])
_LANDED = T.StructType([*FACTS, T.StructField("log", T.StringType()), T.StructField("batch", T.LongType())])
_RELEASES = "release long, until long, reactions long, commands long"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def read_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A log as a file stream: ``<folder>/<name>.parquet`` as a folder of files the collector
    keeps adding to, or as a single file in ``folder``."""
    reader = spark.readStream.schema(schemas.LOGS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(folder, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _facts(rows: DataFrame, kind: Column, config: RecognitionConfig) -> DataFrame:
    known = {**{c: F.col(c) for c in rows.columns}, "kind": kind, "day": calendar.day_of(F.col("ts"), config.zone)}
    return rows.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in FACTS])


def reaction_facts(reactions: DataFrame, config: RecognitionConfig) -> DataFrame:
    changes = filters.accepted_changes(filters.tracked_reactions(reactions, config, distinct=False))
    kind = F.when(F.col("delta") > 0, "add").otherwise("removal")
    return _facts(changes.withColumnRenamed("author_id", "user_id"), kind, config)


def command_facts(commands: DataFrame, config: RecognitionConfig) -> DataFrame:
    kudos = filters.kudos(commands, distinct=False).withColumnRenamed("recipient_id", "user_id").withColumn("delta", F.lit(1))
    settings = filters.settings_actions(commands, distinct=False)
    return _facts(kudos, F.lit("kudos"), config).union(_facts(settings, F.lit("settings"), config))


def land_log(spark: SparkSession, folder: str, name: str, root: str, config: RecognitionConfig, max_files: int | None = None) -> StreamingQuery:
    """Start to keep the facts of what a log has received since the last call."""
    facts = reaction_facts if name == REACTIONS else command_facts

    def write(batch: DataFrame, batch_id: int) -> None:
        facts(batch, config).write.mode("overwrite").parquet(f"{root}/landed/log={name}/batch={batch_id}")

    stream = read_stream(spark, folder, name, max_files).writeStream.foreachBatch(write)
    return stream.option("checkpointLocation", f"{root}/checkpoints/land-{name}").trigger(availableNow=True).start()


def release(spark: SparkSession, root: str, logs: tuple[str, ...], complete: bool) -> bool:
    """Pass on the next facts, about RELEASE_ROWS at most. False if none are due.

    Only facts that were not released before are read, but for landed rows whose number lies
    below the last release: these are looked up among the earlier ones, to tell late facts
    from repeated ones.
    """
    done = read_if_written(spark, f"{root}/releases", _RELEASES).orderBy(F.desc("release")).first()
    number, until, seen = (done.release + 1, done.until, {REACTIONS: done.reactions, COMMANDS: done.commands}) if done else (0, -1, {})
    landed = read_if_written(spark, f"{root}/landed", _LANDED)
    new = F.lit(False)
    for log in logs:
        new = new | ((F.col("log") == log) & (F.col("batch") > seen.get(log, -1)))

    waiting = {row.log: row for row in landed.where((F.col("seq") > until) | new).groupBy("log").agg(
        F.max("seq").alias("last"), F.count_if(F.col("seq") > until).alias("ahead"),
        F.max("batch").alias("batch"), F.count_if(new & (F.col("seq") <= until)).alias("behind")).collect()}
    reached = [waiting[log].last if log in waiting else until for log in logs]
    ahead = sum(row.ahead for row in waiting.values())
    goal = max(until, max(reached) if complete else min(reached))
    if ahead > RELEASE_ROWS:
        cut = F.percentile_approx("seq", RELEASE_ROWS / ahead)
        goal = min(goal, landed.where(F.col("seq") > until).agg(cut).first()[0])
    behind = sum(row.behind for row in waiting.values())
    if done and goal == until and not behind:
        return False

    ready = landed.where((F.col("seq") > until) & (F.col("seq") <= goal)).select(*FACTS.names)
    if behind:
        late = landed.where(new & (F.col("seq") <= until)).select(*FACTS.names)
        earlier = landed.where(~new & (F.col("seq") <= until)).select("seq")
        ready = ready.union(late.join(earlier, "seq", "left_anti").select(*FACTS.names))
    # Rows that share a number are copies.
    ready.distinct().write.mode("overwrite").parquet(f"{root}/ready/release={number}")
    batches = [max(seen.get(log, -1), waiting[log].batch if log in waiting else -1) for log in (REACTIONS, COMMANDS)]
    spark.createDataFrame([(number, goal, *batches)], _RELEASES).coalesce(1).write.mode("overwrite").parquet(f"{root}/releases/part={number}")
    return True


def ready_facts(spark: SparkSession, root: str) -> DataFrame:
    """The released facts as a stream."""
    return spark.readStream.schema(FACTS).option("recursiveFileLookup", True).parquet(f"{root}/ready")
