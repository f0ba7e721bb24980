"""Whole runs that write tables: the full refresh from the logs and the incremental run from
stored state.

Both first land the facts every table shares (accepted adds and removals, kudos, settings
actions) as Parquet in the run's folder and build all tables from those files. That cuts the
lineage at the expensive de-duplicating scans, so seven tables and the outbox do not each
re-read and re-shuffle the raw logs, and a lost executor only recomputes from the landed
facts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.config import DEFAULT, RecognitionConfig
from plaudit.plans import alerts, outbox
from plaudit.plans.inputs import Recognition, land_facts
from plaudit.plans.seeded import STATE_PARTITIONS, Seeded, write_state_tables
from plaudit.sources.workspace import land, work_folder

def manifest(spark: SparkSession, out_dir: str, names: list[str]) -> DataFrame:
    """One row per written table with its row count, read back from the files."""
    parts = [
        spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(f"{out_dir}/{name}").alias("path")
        )
        for name in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def full_tables(r: Recognition) -> dict[str, DataFrame]:
    """The seven state tables computed from the logs alone."""
    sent = r.threshold_crossings.groupBy("message_id").agg(F.array_sort(F.collect_list("level")).alias("_sent"))
    milestones = r.milestone_crossings.groupBy("user_id").agg(F.array_sort(F.collect_list("level")).alias("_ms"))
    empty = F.array().cast("array<int>")
    return {
        "messages": r.message_counts.join(r.message_owners, "message_id").join(sent, "message_id", "left").select(
            "message_id", "channel_id", "user_id", "reaction_count",
            F.coalesce("_sent", empty).alias("thresholds_sent"), "created_at",
        ),
        "monthly_stats": r.monthly_counts,
        "user_stats": r.all_time_counts.join(r.streaks, "user_id", "left").join(milestones, "user_id", "left").select(
            "user_id", "all_time_count", "current_streak", "longest_streak", "last_reaction_date",
            F.coalesce("_ms", empty).alias("milestones_sent"),
        ),
        "user_settings": r.current_settings,
        "appreciations": r.kudos.select(
            "seq", "sender_id", "recipient_id", F.col("note").alias("message"), "channel_id",
            F.col("ts").alias("created_at"),
        ),
        "daily_activity": r.user_counts("day"),
        "weekly_stats": r.weekly_counts,
    }


def recognition_refresh(spark: SparkSession, folder: str, as_of: datetime | None = None,
                        out_dir: str | None = None, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Full batch run from both logs to the seven state tables and the outbox at ``as_of``.

    Returns the manifest of written tables."""
    as_of = as_of or config.default_as_of
    out_dir = out_dir or work_folder(spark, "refresh")
    r = land_facts(Recognition.from_folder(spark, folder, config, as_of), out_dir)
    # The tables and the outbox both need these, so they are computed once.
    for name in ("message_owners", "threshold_crossings", "milestone_crossings", "all_time_counts", "streaks", "settings_history"):
        r.__dict__[name] = land(getattr(r, name), name)
    write_state_tables(full_tables(r), out_dir)
    outbox.append(alerts.outbox_of(r, as_of), f"{out_dir}/outbox")
    return manifest(spark, out_dir, [*STATE_PARTITIONS, "outbox"])


def state_tables(spark: SparkSession, folder: str, out_dir: str | None = None,
                 config: RecognitionConfig = DEFAULT, state_dir: str | None = None,
                 until: datetime | None = None, after_seq: int | None = None, until_seq: int | None = None) -> DataFrame:
    """Incremental run: reload the seven stored tables (or an earlier run's output in
    ``state_dir``), apply the log rows that follow, write the updated tables.

    Runs that are chained while rows still arrive late are cut by arrival: each applies the
    rows with ``after_seq < seq <= until_seq``. Over finished logs they can be cut by time.

    Returns the manifest of written tables."""
    out_dir = out_dir or work_folder(spark, "state")
    seeded = Seeded(spark, folder, config, state_dir=state_dir, until=until, after_seq=after_seq, until_seq=until_seq)
    seeded.r = land_facts(seeded.r, out_dir)
    write_state_tables(seeded.state_tables(), out_dir)
    return manifest(spark, out_dir, list(STATE_PARTITIONS))
