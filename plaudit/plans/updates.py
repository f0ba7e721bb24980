"""Keeping the operational database up to date: only the values that new log rows change.

A store folder keeps this job's own state between calls. Each call applies the log rows that
arrived since the last one, writes the changes, and adds new versions of the tables to the store:
of the days, weeks and months that changed, and of the tables without periods. Nothing is
overwritten. A call counts once its last step lists it under ``runs``, so one that breaks off
leaves the state before it, and the next call starts from there. Calls must not overlap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.config import DEFAULT, RecognitionConfig
from plaudit.functions import calendar
from plaudit.operators import counters
from plaudit.plans.inputs import Recognition, land_facts
from plaudit.plans.seeded import Seeded, as_stored
from plaudit.sources import schemas
from plaudit.sources.logs import read_log
from plaudit.sources.workspace import land, read_if_written, work_folder

#: What names a row of each stored table.
KEYS = {
    "stored_messages": ["id"],
    "stored_monthly_stats": ["user_id", "year", "month"],
    "stored_weekly_stats": ["user_id", "week_start"],
    "stored_daily_activity": ["user_id", "activity_date"],
    "stored_user_stats": ["user_id"],
    "stored_user_settings": ["user_id"],
}
PERIODS = {name: [c for c in key if c not in ("id", "user_id")] for name, key in KEYS.items()}
RUNS = "run string, reactions_seq long, commands_seq long"


class Continued(Seeded):
    """The stored tables, or the state in ``store`` once it has runs, and the log rows since."""

    def __init__(self, spark: SparkSession, folder: str, store: str, config: RecognitionConfig = DEFAULT):
        super().__init__(spark, folder, config)
        self.store = store
        self.runs = read_if_written(spark, f"{store}/runs", RUNS)
        done = self.runs.agg(F.count("run").alias("runs"), F.max("reactions_seq").alias("reactions"), F.max("commands_seq").alias("commands")).first()
        self.first = done["runs"] == 0
        self.run = f"run-{done['runs']:08d}-{uuid.uuid4().hex[:8]}"
        # Each log has its own end, as one may lag behind the other.
        reactions, commands = read_log(spark, folder, "reaction_events"), read_log(spark, folder, "slash_commands")
        self.ends = [log.agg(F.max("seq")).first()[0] for log in (reactions, commands)]
        since = lambda log, seq: log if seq is None else log.where(F.col("seq") > seq)
        self.r = land_facts(Recognition(since(reactions, done["reactions"]), since(commands, done["commands"]), config=config), work_folder(spark, "facts"))

    def stored(self, name: str) -> DataFrame:
        """The table as the last run left it; of days, weeks and months only those that new rows touch."""
        if self.first:
            return super().stored(name)
        versions, periods = self.spark.read.parquet(f"{self.store}/{name}"), PERIODS[name]
        # Both sides of these joins are short lists: of runs, and of days, weeks or months.
        newest = versions.join(F.broadcast(self.runs), "run", "left_semi").groupBy(*periods).agg(F.max("run").alias("run"))
        if periods:
            days = self.r.counted_ledger.select(calendar.day_of(F.col("ts"), self.config.zone).alias("day")).distinct()
            starts = {"activity_date": F.col("day"), "week_start": calendar.week_start(F.col("day")), "year": F.year("day"), "month": F.month("day")}
            newest = newest.join(F.broadcast(days.select(*(starts[p].alias(p) for p in periods))), periods, "left_semi")
        return versions.join(F.broadcast(newest), [*periods, "run"], "left_semi").select(*schemas.STORED[name].fieldNames())

    def user_history(self) -> DataFrame:
        """Milestones count from the moment that the stored tables describe."""
        later = self.r.counted_ledger.where(F.col("ts") >= calendar.ts_literal(self.config.state_as_of))
        return counters.floored_history(later, ["user_id"], start=self.user_start().select("user_id", "start_count"), config=self.config)

    def updated(self) -> dict[str, DataFrame]:
        """The new state in the shape of the stored tables."""
        tables = {
            "stored_messages": self.messages_table(), "stored_monthly_stats": self.monthly_counts(), "stored_weekly_stats": self.weekly_counts(),
            "stored_daily_activity": self.daily_counts(), "stored_user_stats": self.user_stats_table(), "stored_user_settings": self.settings(),
        }
        return {name: as_stored(table, name, self.config).select(*schemas.STORED[name].fieldNames()) for name, table in tables.items()}


def row_key(name: str) -> Column:
    return F.concat_ws("|", *(F.col(c).cast("string") for c in KEYS[name]))


def _text(value: Column, name: str, kind: str) -> Column:
    """A stored value as text. Missing numbers count as 0, missing settings as on."""
    if kind == "timestamp":
        time = calendar.wall_clock(value).cast("string")
        return F.rpad(F.concat(F.substring(time, 1, 19), F.lit("."), F.substring(time, 21, 6)), 26, "0")
    if kind in ("string", "date"):
        return value.cast("string")
    return F.coalesce(value.cast("string"), F.lit("1" if name == "stored_user_settings" else "0"))


def changes(new: DataFrame, old: DataFrame, name: str) -> DataFrame:
    """(table_name, row_key, column_name, old_value, new_value) of every value in which the table
    ``name`` differs. A row that is new gives all its values, with ``old_value`` null."""
    kinds = {f.name: f.dataType.simpleString() for f in schemas.STORED[name] if f.name not in ("id", *KEYS[name])}
    values = lambda: F.array(*(F.struct(F.lit(c).alias("column_name"), _text(F.col(c), name, kind).alias("value")) for c, kind in kinds.items()))
    before = old.dropDuplicates(KEYS[name]).select(row_key(name).alias("row_key"), values().alias("old"))
    both = new.select(row_key(name).alias("row_key"), values().alias("new")).join(before, "row_key", "left")
    pairs = both.select("row_key", F.col("old").isNull().alias("fresh"), F.posexplode("new").alias("place", "now"), "old")
    was = F.when(~F.col("fresh"), F.col("old")[F.col("place")]["value"])
    return pairs.select(F.lit(name).alias("table_name"), "row_key", "now.column_name", was.alias("old_value"), F.col("now.value").alias("new_value"), "fresh").where(
        F.col("fresh") | ~F.col("old_value").eqNullSafe(F.col("new_value"))).drop("fresh")


def store_updates(spark: SparkSession, folder: str, store: str | None = None, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Every stored value that the new log rows change, old beside new, and nothing else.

    The first call with a ``store`` starts from the stored tables in ``folder`` and the whole log,
    each later one from where the last ended. Without ``store``, a fresh folder is taken."""
    store = (store or work_folder(spark, "store")).rstrip("/")
    state = Continued(spark, folder, store, config)
    place = lambda name: f"{store}/{name}/run={state.run}"
    updated = {}
    for name, table in state.updated().items():
        if state.first or not PERIODS[name]:
            _write(table, name, place(name))
            updated[name] = spark.read.schema(table.schema).parquet(place(name))
        else:
            updated[name] = land(table, name)
    for name, table in updated.items():
        changes(table, state.stored(name), name).write.mode("append").parquet(f"{store}/changes/run={state.run}")
    changed = spark.read.parquet(f"{store}/changes/run={state.run}")
    for name, periods in PERIODS.items():
        if periods and not state.first:
            rows = changed.where(F.col("table_name") == name).select("row_key")
            table = updated[name]
            touched = table.withColumn("row_key", row_key(name)).join(rows, "row_key", "left_semi").select(*periods).distinct()
            _write(table.join(F.broadcast(touched), periods, "left_semi"), name, place(name))
    spark.createDataFrame([(state.run, *state.ends)], RUNS).write.mode("append").parquet(f"{store}/runs")
    return changed


def _write(table: DataFrame, name: str, path: str) -> None:
    """Rows are dealt by period and user first, so a task writes few periods and a large one has several tasks."""
    if PERIODS[name]:
        table.repartitionByRange(*PERIODS[name], "user_id").write.partitionBy(*PERIODS[name]).parquet(path)
    else:
        table.write.parquet(path)
