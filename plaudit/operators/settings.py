"""DM notification settings: history, current value and the setting in force at a moment.

'on' and 'off' set the value; anything else toggles it. After an explicit value the setting is
that value XOR the parity of toggles since; before the first explicit value it starts from
the default (on, or a stored value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.config import DEFAULT, RecognitionConfig
from plaudit.functions import calendar
from plaudit.operators.asof import asof_lookup


def settings_history(actions: DataFrame, stored: DataFrame | None = None,
                     config: RecognitionConfig = DEFAULT) -> DataFrame:
    """The setting after each action. ``stored`` (user_id, dm_enabled) gives starting values;
    users without one start on.

    Like the counters, the ordered pass is split into time slices per user: each slice knows
    its own explicit values and toggles, and the value in force when a slice starts comes from
    the last earlier slice with an explicit value plus the parity of toggles since then.
    """
    explicit = F.when(F.col("action") == "on", F.lit(True)).when(F.col("action") == "off", F.lit(False))
    toggle = (F.col("action") == "toggle").cast("int")
    local = Window.partitionBy("user_id", "_slice").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    rows = (
        actions.withColumn("_slice", calendar.time_slice(F.col("ts"), config.slice_seconds))
        .withColumn("_x", explicit)
        .withColumn("_lx", F.count("_x").over(local))
        .withColumn("_lv", F.last("_x", ignorenulls=True).over(local))
    )
    segment = Window.partitionBy("user_id", "_slice", "_lx").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_lt", F.sum(toggle).over(segment))
    odd = (F.col("_lt") % 2) == 1
    # Value at the end of a slice that holds an explicit value.
    slices = rows.groupBy("user_id", "_slice").agg(
        F.count("_x").alias("_sx"),
        F.max_by(F.when(F.col("_lx") > 0, F.col("_lv") != odd), F.struct("ts", "seq")).alias("_sv"),
        F.sum(toggle).alias("_st"),
    )
    earlier = Window.partitionBy("user_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("user_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, 0)
    slices = slices.withColumn("_cum", F.sum("_st").over(upto)).select(
        "user_id", "_slice",
        F.last(F.when(F.col("_sx") > 0, F.col("_sv")), ignorenulls=True).over(earlier).alias("_jv"),
        F.last(F.when(F.col("_sx") > 0, F.col("_cum")), ignorenulls=True).over(earlier).alias("_jcum"),
        (F.col("_cum") - F.col("_st")).alias("_prev"),
    )
    if stored is not None:
        slices = slices.join(stored.select("user_id", F.col("dm_enabled").alias("_stored")), "user_id", "left")
        default = F.coalesce(F.col("_stored"), F.lit(True))
    else:
        default = F.lit(True)
    between = ((F.col("_prev") - F.coalesce(F.col("_jcum"), F.lit(0))) % 2) == 1
    start = slices.select("user_id", "_slice", (F.coalesce(F.col("_jv"), default) != between).alias("_start"))
    joined = rows.join(start, ["user_id", "_slice"])
    value = F.when(F.col("_lx") > 0, F.col("_lv") != odd).otherwise(F.col("_start") != odd)
    return joined.select("seq", "ts", "user_id", "action", value.alias("dm_enabled"))


def current_settings(history: DataFrame) -> DataFrame:
    """Setting after each user's last action."""
    return history.groupBy("user_id").agg(F.max_by("dm_enabled", F.struct("ts", "seq")).alias("dm_enabled"))


def seeded_settings(actions: DataFrame, stored: DataFrame, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Current settings continued from stored ones; every stored user keeps a row."""
    latest = current_settings(settings_history(actions, stored, config))
    return latest.join(stored.select("user_id", F.col("dm_enabled").alias("_stored")), "user_id", "full").select(
        "user_id", F.coalesce(F.col("dm_enabled"), F.col("_stored"), F.lit(True)).alias("dm_enabled")
    )


def dm_gate(crossings: DataFrame, history: DataFrame, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """The owner's setting in force at each crossing: the value after the owner's last settings
    row ordered before it, on if there is none."""
    probes = crossings.select(F.col("owner_id").alias("user_id"), "ts", "seq", "message_id", "level")
    gated = asof_lookup(history, probes, ["user_id"], ["dm_enabled"], config)
    return gated.select(
        "message_id", "level", F.col("user_id").alias("owner_id"), "ts",
        F.coalesce(F.col("dm_enabled"), F.lit(True)).alias("dm_enabled"),
    )
