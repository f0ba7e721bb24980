"""Floored counters: ``count = max(0, count + delta)`` after every event, per key.

The floor is applied after each event, so the result is neither ``sum(delta)`` nor
``greatest(0, sum(delta))``. With ``S`` the running sum of deltas in (ts, seq) order and ``c0``
the starting count, the count after an event is ``S - least(-c0, min(S so far))``.

A plain window over each key would put all events of a key into one task, and one message or
user can hold a large share of the log. The scan is therefore split into fixed time slices:

1. events shuffle by (key, slice); each slice computes its local running sum and running
   minimum with an ordered window — bounded by the events of one key in one slice;
2. each slice is summarised as (sum, lowest prefix); these few rows per key are combined in
   slice order, which gives the offset and lowest prefix before every slice;
3. offsets join back to the events (for histories) or fold into one row per key (for totals).

Summaries of ordered slices combine as ``(s1 + s2, min(m1, s1 + m2))``, so the result equals a
single sequential pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.config import DEFAULT, RecognitionConfig
from plaudit.functions import calendar

_UNBOUNDED = Window.unboundedPreceding


def _with_slices(events: DataFrame, keys: list[str], config: RecognitionConfig) -> DataFrame:
    """Events with their slice and the slice-local running sum ``_ls`` and minimum ``_lm``.

    Copies of one event (same ``seq``) share key, slice and position, so they are dropped here,
    inside the partition the window needs anyway, instead of in a separate shuffle of the log.
    """
    ordered = Window.partitionBy(*keys, "_slice").orderBy("ts", "seq")
    local = ordered.rowsBetween(_UNBOUNDED, Window.currentRow)
    before = ordered.rowsBetween(_UNBOUNDED, -1)
    # A slice is never null: joins would keep nulls out on one side only, and the two sides of a
    # history could not share the shuffle of the events.
    slices = F.coalesce(calendar.time_slice(F.col("ts"), config.slice_seconds), F.lit(-(1 << 62)))
    return (
        events.withColumn("_slice", slices)
        .withColumn("_copy", F.coalesce(F.lag("seq").over(ordered) == F.col("seq"), F.lit(False)))
        .filter(~F.col("_copy"))
        .drop("_copy")
        .withColumn("_ls", F.sum("delta").over(local))
        .withColumn("_lm", F.min("_ls").over(local))
        .withColumn("_lmp", F.min("_ls").over(before))
    )


def _slice_offsets(sliced: DataFrame, keys: list[str]) -> DataFrame:
    """Per (key, slice): slice sum ``_s``, slice lowest prefix ``_m``, offset ``_pb`` and lowest
    global prefix ``_mb`` of all earlier slices (null for the first slice)."""
    summary = sliced.groupBy(*keys, "_slice").agg(
        F.sum("delta").alias("_s"),
        F.min("_ls").alias("_m"),
        F.max("delta").alias("_up"),
    )
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(_UNBOUNDED, -1)
    return (
        summary.withColumn("_pb", F.coalesce(F.sum("_s").over(earlier), F.lit(0).cast("long")))
        .withColumn("_mb", F.min(F.col("_pb") + F.col("_m")).over(earlier))
    )


def _floored(total: Column, low: Column, start: Column) -> Column:
    return (total - F.least(-start, low)).cast("long")


def floored_history(
    events: DataFrame,
    keys: list[str],
    start: DataFrame | None = None,
    config: RecognitionConfig = DEFAULT,
) -> DataFrame:
    """Every event with ``running_count``, the floored count of its key right after it, and
    ``prev_count``, the count right before it.

    ``events`` needs the key columns, ``ts``, ``seq`` and ``delta``. ``start`` optionally holds
    the key columns and ``start_count`` (null is 0) to continue a stored count.
    """
    sliced = _with_slices(events, keys, config)
    offsets = _slice_offsets(sliced, keys).select(*keys, "_slice", "_pb", "_mb")
    if start is not None:
        offsets = offsets.join(start.select(*keys, "start_count"), keys, "left")
    else:
        offsets = offsets.withColumn("start_count", F.lit(0))
    joined = sliced.join(offsets, [*keys, "_slice"])
    total = F.col("_pb") + F.col("_ls")
    low = F.least(F.col("_mb"), F.col("_pb") + F.col("_lm"))
    start_count = F.coalesce(F.col("start_count"), F.lit(0))
    low_before = F.least(F.col("_mb"), F.col("_pb") + F.col("_lmp"))
    return (
        joined.withColumn("running_count", _floored(total, low, start_count))
        .withColumn("prev_count", _floored(total - F.col("delta"), low_before, start_count))
        .drop("_slice", "_ls", "_lm", "_lmp", "_pb", "_mb", "start_count")
    )


def floored_totals(
    events: DataFrame,
    keys: list[str],
    start: DataFrame | None = None,
    config: RecognitionConfig = DEFAULT,
    count_col: str = "count",
) -> DataFrame:
    """One row per key with the final floored count.

    Without ``start``, a key has a row only if it has at least one credit. With ``start``,
    every started key has a row too, holding its start count if no event moved it.
    """
    offsets = _slice_offsets(_with_slices(events, keys, config), keys)
    per_key = offsets.groupBy(*keys).agg(
        F.sum("_s").alias("_total"),
        F.min(F.col("_pb") + F.col("_m")).alias("_low"),
        F.max("_up").alias("_up"),
    )
    if start is None:
        return per_key.filter(F.col("_up") > 0).select(
            *keys, _floored(F.col("_total"), F.col("_low"), F.lit(0)).alias(count_col)
        )
    started = start.select(*keys, F.coalesce(F.col("start_count"), F.lit(0)).alias("_c0"))
    merged = per_key.join(started, keys, "full")
    c0 = F.coalesce(F.col("_c0"), F.lit(0))
    count = F.when(F.col("_total").isNull(), c0.cast("long")).otherwise(
        _floored(F.col("_total"), F.col("_low"), c0)
    )
    keep = F.col("_c0").isNotNull() | (F.col("_up") > 0)
    return merged.filter(keep).select(*keys, count.alias(count_col))


# ---------------------------------------------------------------------------
# Message counters
# ---------------------------------------------------------------------------

def message_events(adds: DataFrame, removals: DataFrame) -> DataFrame:
    """Accepted adds (+1) and removals (-1) of every message."""
    cols = ["seq", "ts", "message_id", "delta"]
    return adds.select(*cols).unionByName(removals.select(*cols))


def message_counts(adds: DataFrame, removals: DataFrame, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return floored_totals(
        message_events(adds, removals), ["message_id"], config=config, count_col="reaction_count"
    )


def message_count_history(adds: DataFrame, removals: DataFrame, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return floored_history(message_events(adds, removals), ["message_id"], config=config).select(
        "seq", "ts", "message_id", "delta", "running_count"
    )


# ---------------------------------------------------------------------------
# User counters over the ledger
# ---------------------------------------------------------------------------

def _with_period(ledger_rows: DataFrame, grain: str, config: RecognitionConfig) -> tuple[DataFrame, list[str]]:
    day = calendar.day_of(F.col("ts"), config.zone)
    if grain == "all":
        return ledger_rows, ["user_id"]
    if grain == "day":
        return ledger_rows.withColumn("activity_date", day), ["user_id", "activity_date"]
    if grain == "week":
        return ledger_rows.withColumn("week_start", calendar.week_start(day)), ["user_id", "week_start"]
    if grain == "month":
        return (
            ledger_rows.withColumn("year", F.year(day)).withColumn("month", F.month(day)),
            ["user_id", "year", "month"],
        )
    raise ValueError(f"unknown grain {grain!r}")


_COUNT_NAMES = {
    "all": "all_time_count",
    "day": "reaction_count",
    "week": "weekly_count",
    "month": "helpful_count",
}


def user_counts(
    ledger_rows: DataFrame,
    grain: str,
    start: DataFrame | None = None,
    config: RecognitionConfig = DEFAULT,
) -> DataFrame:
    """Floored count per user and period: ``grain`` is 'all', 'day', 'week' or 'month'.

    Each period is floored on its own, so a debit lands in the period in which it happens.
    """
    rows, keys = _with_period(ledger_rows.select("seq", "ts", "user_id", "delta"), grain, config)
    return floored_totals(rows, keys, start=start, config=config, count_col=_COUNT_NAMES[grain])


def user_count_history(ledger_rows: DataFrame, config: RecognitionConfig = DEFAULT) -> DataFrame:
    return floored_history(ledger_rows, ["user_id"], config=config).select(
        "seq", "ts", "user_id", "delta", "source", "running_count"
    )


def user_period_history(ledger_rows: DataFrame, grain: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Every ledger row with the floored count of its (user, period) before and after it."""
    rows, keys = _with_period(ledger_rows.select("seq", "ts", "user_id", "delta"), grain, config)
    return floored_history(rows, keys, config=config)
