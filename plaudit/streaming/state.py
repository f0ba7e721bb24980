"""Per-key state machines for the continuous service.

Keys are dealt into a fixed number of buckets, and ``applyInPandasWithState`` runs once for each
bucket with new rows: a call of its own for every message or user would cost far more than
applying their rows. The state of a bucket has one list per field, with a place for each key.

Each ``*_updates`` function applies the new rows of a key in ``seq`` (arrival) order on top of its
stored state and emits what changed. A row's effective time is the later of its ``ts`` and the
key's previous effective time, so a late row counts at the latest applied time. Every row given
is applied: copies are removed before, when facts are released.

Inside, times are microseconds and days are numbers, both since 1970. Sent thresholds and
milestones are kept as bit masks over the configured levels; they never expire, so the state has
no timeout.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from plaudit.config import DEFAULT, RecognitionConfig

# Ship these functions by value so Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Checkpoints depend on this number. A small batch loads the buckets of its keys, so more buckets
#: suit small batches and fewer suit large ones.
BUCKETS = 1 << 10


def _fields(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def _rows_by_key(pdfs: Iterator[pd.DataFrame], columns: list[str]) -> dict[str, list[tuple]]:
    """The rows of each key in ``seq`` order, without the key, which is the first column."""
    pdfs = list(pdfs)
    keys = [key for pdf in pdfs for key in pdf[columns[0]].tolist()]
    rows = [row for pdf in pdfs for row in zip(*(pdf[c].tolist() for c in columns[1:]))]
    found: dict[str, list[tuple]] = {key: [] for key in keys}
    for i in np.argsort(np.concatenate([pdf[columns[1]].to_numpy() for pdf in pdfs]), kind="stable").tolist():
        found[keys[i]].append(rows[i])
    return found


def keep_by_key(rows: DataFrame, advance: Callable, state: str, output: str) -> DataFrame:
    """Run ``advance(key, new rows, stored state or None, out) -> state`` for every key with new rows.

    ``rows`` has the key first and ``seq`` second. ``advance`` appends what changed to ``out``.
    """
    columns = rows.columns
    names = _fields(output).fieldNames()

    def step(bucket, pdfs, held):
        kept = {key: rest for key, *rest in zip(*held.get)} if held.exists else {}
        out = []
        for key, new in _rows_by_key(pdfs, columns).items():
            kept[key] = advance(key, new, kept.get(key), out)
        if kept:
            held.update(tuple(map(list, zip(*((key, *rest) for key, rest in kept.items())))))
        if out:
            # Whole numbers beside nulls must not become floats.
            yield pd.DataFrame(out, columns=names, dtype=object)

    lists = T.StructType([T.StructField(f.name, T.ArrayType(f.dataType)) for f in _fields(state)])
    bucket = F.pmod(F.hash(columns[0]), F.lit(BUCKETS))
    return rows.withColumn("bucket", bucket).groupBy("bucket").applyInPandasWithState(
        step, _fields(output), lists, "append", GroupStateTimeout.NoTimeout)


def _levels(mask: str, levels: tuple[int, ...]) -> Column:
    """The levels whose bits are set, null where the mask is."""
    sent = F.filter(F.array(*(F.when(F.col(mask).bitwiseAND(1 << i) != 0, F.lit(lv)) for i, lv in enumerate(levels))), lambda lv: lv.isNotNull())
    return F.when(F.col(mask).isNotNull(), sent)


def _shaped(updates: DataFrame, schema: T.StructType, **known: Column) -> DataFrame:
    return updates.select(*(known.get(f.name, F.col(f.name) if f.name in updates.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema))


# -- messages ----------------------------------------------------------------------------------

MESSAGE_STATE = "message_id string, count long, owner string, channel_id string, created long, sent long, last long"
_MESSAGE_UPDATES = ("kind string, message_id string, channel_id string, user_id string, reaction_count long, sent long, "
                    "created long, level int, seq long, at long")

MESSAGE_OUTPUT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("reaction_count", T.LongType()),
    T.StructField("thresholds_sent", T.ArrayType(T.IntegerType())),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
])


def message_updates(facts: DataFrame, config: RecognitionConfig = DEFAULT) -> DataFrame:
    levels = config.thresholds

    def advance(message, rows, held, out):
        count, owner, channel, created, sent, last = held or (0, None, None, None, 0, None)
        for seq, at, channel_id, user_id, delta in rows:
            last = at if last is None or at > last else last
            if delta > 0:
                if owner is None:
                    owner, channel, created = user_id, channel_id, last
                count += 1
                for i, lv in enumerate(levels):
                    if count >= lv and not sent >> i & 1:
                        sent |= 1 << i
                        out.append(("crossing", message, channel, owner, count, None, created, lv, seq, last))
            elif count > 0:
                count -= 1
        # Removals before the first accepted add create no message.
        if owner is not None:
            out.append(("state", message, channel, owner, count, sent, created, None, seq, last))
        return count, owner, channel, created, sent, last

    rows = facts.select("message_id", "seq", F.unix_micros("ts").alias("at"), "channel_id", "user_id", "delta")
    return _shaped(keep_by_key(rows, advance, MESSAGE_STATE, _MESSAGE_UPDATES), MESSAGE_OUTPUT, ts=F.timestamp_micros("at"),
                   created_at=F.timestamp_micros("created"), thresholds_sent=_levels("sent", levels))


# -- users -------------------------------------------------------------------------------------

USER_STATE = ("user_id string, count long, current long, longest long, last_day long, sent long, credited boolean, last long, day long, "
              "day_count long, day_credited boolean, week_count long, week_credited boolean, month_count long, month_credited boolean")
_USER_UPDATES = ("kind string, user_id string, all_time_count long, current_streak long, longest_streak long, last_day int, sent long, "
                 "grain string, start int, level int, seq long, at long, source string")

USER_OUTPUT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("all_time_count", T.LongType()),
    T.StructField("current_streak", T.LongType()),
    T.StructField("longest_streak", T.LongType()),
    T.StructField("last_reaction_date", T.DateType()),
    T.StructField("milestones_sent", T.ArrayType(T.IntegerType())),
    T.StructField("grain", T.StringType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

_EPOCH = date(1970, 1, 1).toordinal()


def _week(day: int) -> int:
    """The Monday of a day; day 0 was a Thursday."""
    return day - (day + 3) % 7


def _month(day: int) -> int:
    return day + 1 - date.fromordinal(_EPOCH + day).day


def user_updates(ledger: DataFrame, config: RecognitionConfig = DEFAULT) -> DataFrame:
    levels = config.milestones

    def advance(user, rows, held, out):
        (count, current, longest, last_day, sent, credited, last, day,
         day_c, day_cr, week_c, week_cr, month_c, month_cr) = held or (0, 0, 0, None, 0, False, None, None, 0, False, 0, False, 0, False)
        week, month = (None, None) if day is None else (_week(day), _month(day))
        periods = {}
        for seq, at, on, delta, source in rows:
            last = at if last is None or at > last else last
            if day is None or on > day:
                day, day_c, day_cr = on, 0, False
                if _week(day) != week:
                    week, week_c, week_cr = _week(day), 0, False
                if _month(day) != month:
                    month, month_c, month_cr = _month(day), 0, False
            if delta > 0:
                credited = day_cr = week_cr = month_cr = True
                count, day_c, week_c, month_c = count + 1, day_c + 1, week_c + 1, month_c + 1
                if last_day != day:
                    current = current + 1 if last_day == day - 1 else 1
                    longest, last_day = max(longest, current), day
                for i, lv in enumerate(levels):
                    if count >= lv and not sent >> i & 1:
                        sent |= 1 << i
                        out.append(("milestone", user, count, None, None, None, None, None, None, lv, seq, last, source))
                        break
            else:
                count, day_c, week_c, month_c = max(0, count - 1), max(0, day_c - 1), max(0, week_c - 1), max(0, month_c - 1)
            if day_cr:
                periods["day", day] = day_c
            if week_cr:
                periods["week", week] = week_c
            if month_cr:
                periods["month", month] = month_c
        for (grain, start), c in periods.items():
            out.append(("period", user, c, None, None, None, None, grain, start, None, seq, last, None))
        if credited:
            out.append(("state", user, count, current, longest, last_day, sent, None, None, None, seq, last, None))
        return count, current, longest, last_day, sent, credited, last, day, day_c, day_cr, week_c, week_cr, month_c, month_cr

    rows = ledger.select("user_id", "seq", F.unix_micros("ts").alias("at"), F.unix_date("day").alias("on"), "delta", "source")
    return _shaped(keep_by_key(rows, advance, USER_STATE, _USER_UPDATES), USER_OUTPUT, ts=F.timestamp_micros("at"), milestones_sent=_levels("sent", levels),
                   last_reaction_date=F.date_from_unix_date("last_day"), period_start=F.date_from_unix_date("start"))


# -- settings ----------------------------------------------------------------------------------

SETTINGS_STATE = "user_id string, enabled boolean, last long"
_SETTINGS_UPDATES = "seq long, at long, user_id string, action string, dm_enabled boolean"

SETTINGS_OUTPUT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("dm_enabled", T.BooleanType()),
])


def settings_updates(actions: DataFrame) -> DataFrame:
    def advance(user, rows, held, out):
        enabled, last = held or (True, None)
        for seq, at, action in rows:
            last = at if last is None or at > last else last
            enabled = True if action == "on" else False if action == "off" else not enabled
            out.append((seq, last, user, action, enabled))
        return enabled, last

    rows = actions.select("user_id", "seq", F.unix_micros("ts").alias("at"), "action")
    return _shaped(keep_by_key(rows, advance, SETTINGS_STATE, _SETTINGS_UPDATES), SETTINGS_OUTPUT, ts=F.timestamp_micros("at"))
