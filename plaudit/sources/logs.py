"""Readers for the three event logs and the landed, flattened log tables.

A collector may deliver the same row twice with the same ``seq``; such copies are one event
and collapse here. A redelivery (same ``event_id``, new ``seq``) is a separate event and stays.
Filters are applied before the de-duplication so that only the needed rows and columns are
shuffled, and they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.calendar import day_of
from plaudit.sources import schemas
from plaudit.sources.workspace import land, read_if_written


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw log or stored table, read with its declared schema."""
    schema = schemas.LOGS.get(name) or schemas.STORED[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def distinct_events(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """Rows passing ``condition``, one per ``seq``.

    Rows sharing a ``seq`` are verbatim copies, so a distinct over the projected columns keeps
    one of each. It plans as a hash aggregate on the row itself with partial aggregation before
    the shuffle, where keeping the first row per ``seq`` needs a sort-based aggregate.
    """
    if condition is not None:
        df = df.filter(condition)
    return df.distinct()


def _valid_reaction() -> Column:
    message_ok = F.when(
        F.col("item_type") == "message",
        F.col("channel_id").isNotNull() & F.col("item_ts").isNotNull(),
    ).otherwise(F.lit(True))
    return (
        F.col("seq").isNotNull() & F.col("ts").isNotNull() & F.col("type").isNotNull()
        & F.col("reaction").isNotNull() & F.col("actor_id").isNotNull()
        & F.col("type").isin("reaction_added", "reaction_removed")
        & message_ok
    )


def reaction_log(reactions: DataFrame) -> DataFrame:
    """Flattened reaction log, one row per seq, with a ``valid`` flag for quarantine."""
    flat = distinct_events(reactions).select(
        "seq", "event_id", "ts", "type", "reaction",
        F.col("user_id").alias("actor_id"),
        F.col("item_user").alias("author_id"),
        F.col("item.type").alias("item_type"),
        F.col("item.channel").alias("channel_id"),
        F.col("item.ts").alias("item_ts"),
        F.col("item.file").alias("file_id"),
    )
    return flat.withColumn("valid", _valid_reaction())


COMMAND_KINDS = (
    ("/appreciate", "kudos"),
    ("/appreciate-settings", "settings"),
    ("/leaderboard", "leaderboard"),
    ("/mystats", "stats"),
)


def command_kind(command: Column) -> Column:
    expr = F.lit("unknown")
    for name, kind in reversed(COMMAND_KINDS):
        expr = F.when(command == F.lit(name), F.lit(kind)).otherwise(expr)
    return expr


def command_log(commands: DataFrame) -> DataFrame:
    """Slash commands, one row per seq, labelled with their kind; text is kept as typed."""
    return distinct_events(commands).select(
        "seq", "ts", "command", "user_id", "channel_id", "text",
        command_kind(F.col("command")).alias("kind"),
    )


def _add_new(rows: DataFrame, path: str, partition: str) -> None:
    """Add the rows whose ``seq`` the table at ``path`` does not hold yet in their partition.
    ``rows`` are in order of ``partition`` already, so that a task writes few files."""
    known = read_if_written(rows.sparkSession, path, rows.select("seq", partition).schema)
    if not known.isEmpty():
        rows = rows.join(known, ["seq", partition], "left_anti").select(*rows.columns).repartitionByRange(partition, "seq")
    rows.write.mode("append").partitionBy(partition).parquet(path)


def land_reaction_log(reactions: DataFrame, out_dir: str) -> DataFrame:
    """Add the flattened log to ``out_dir``: valid rows to ``reaction_log`` by day, others to
    ``reaction_quarantine``. Repeating it adds nothing. Returns the flattened log."""
    # Copies share time and number, so this one shuffle both brings them together and orders the log by day.
    flat = land(reaction_log(reactions.repartitionByRange("ts", "seq")), "reaction-log")
    _add_new(flat.filter("valid").withColumn("day", day_of(F.col("ts"))), f"{out_dir}/reaction_log", "day")
    invalid = flat.filter("NOT valid")
    held = f"{out_dir}/reaction_quarantine"  # rows without seq are told apart by all they hold
    invalid.subtract(read_if_written(flat.sparkSession, held, invalid.schema)).write.mode("append").parquet(held)
    return flat


def land_command_log(commands: DataFrame, out_dir: str) -> DataFrame:
    """Add the commands to ``command_log`` in ``out_dir``, one partition per kind. Repeating it
    adds nothing. Returns the labelled commands."""
    labelled = land(command_log(commands.repartitionByRange("command", "seq")), "command-log")
    _add_new(labelled, f"{out_dir}/command_log", "kind")
    return labelled
