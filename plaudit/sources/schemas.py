"""Declared schemas of the event logs and the stored state tables.

Logs are always read with these schemas, never inferred, so a malformed file fails loudly
instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

ITEM = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("file", T.StringType()),
])

REACTION_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("reaction", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("item_user", T.StringType()),
    T.StructField("item", ITEM),
])

SLASH_COMMANDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("command", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("text", T.StringType()),
])

HOME_OPENS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("tab", T.StringType()),
])

_INT = T.IntegerType()

STORED_MESSAGES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("reaction_count", _INT),
    T.StructField("threshold_1_sent", _INT),
    T.StructField("threshold_5_sent", _INT),
    T.StructField("threshold_10_sent", _INT),
    T.StructField("threshold_20_sent", _INT),
    T.StructField("created_at", T.TimestampType()),
])

STORED_MONTHLY_STATS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("year", _INT),
    T.StructField("month", _INT),
    T.StructField("helpful_count", _INT),
])

STORED_WEEKLY_STATS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("week_start", T.DateType()),
    T.StructField("weekly_count", _INT),
])

STORED_DAILY_ACTIVITY = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("activity_date", T.DateType()),
    T.StructField("reaction_count", _INT),
])

STORED_USER_STATS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("all_time_count", _INT),
    T.StructField("current_streak", _INT),
    T.StructField("longest_streak", _INT),
    T.StructField("last_reaction_date", T.DateType()),
    T.StructField("milestone_10_sent", _INT),
    T.StructField("milestone_25_sent", _INT),
    T.StructField("milestone_50_sent", _INT),
    T.StructField("milestone_100_sent", _INT),
    T.StructField("milestone_250_sent", _INT),
    T.StructField("milestone_500_sent", _INT),
])

STORED_USER_SETTINGS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("dm_notifications_enabled", _INT),
])

STORED_APPRECIATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sender_id", T.StringType()),
    T.StructField("recipient_id", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

LOGS = {
    "reaction_events": REACTION_EVENTS,
    "slash_commands": SLASH_COMMANDS,
    "home_opens": HOME_OPENS,
}

STORED = {
    "stored_messages": STORED_MESSAGES,
    "stored_monthly_stats": STORED_MONTHLY_STATS,
    "stored_weekly_stats": STORED_WEEKLY_STATS,
    "stored_daily_activity": STORED_DAILY_ACTIVITY,
    "stored_user_stats": STORED_USER_STATS,
    "stored_user_settings": STORED_USER_SETTINGS,
    "stored_appreciations": STORED_APPRECIATIONS,
}
