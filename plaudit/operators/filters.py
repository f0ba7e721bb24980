"""Row-level rules that turn raw log rows into facts: tracked reactions, accepted adds and
removals, kudos, settings actions and leaderboard requests.

Each function is a narrow projection plus filter over one log, so Catalyst pushes the emoji,
item-type and command predicates into the Parquet scan and prunes every other column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.config import DEFAULT, RecognitionConfig
from plaudit.functions import calendar, text
from plaudit.sources.logs import distinct_events


def _rows(df: DataFrame, condition, distinct: bool) -> DataFrame:
    """Rows passing ``condition``; in batch one per seq. Streams skip the global de-duplication:
    copies are dropped when landed facts are released, instead of keeping every seq ever seen."""
    return distinct_events(df, condition) if distinct else df.filter(condition)


def tracked_reactions(reactions: DataFrame, config: RecognitionConfig = DEFAULT, distinct: bool = True) -> DataFrame:
    """Reactions with a tracked emoji on a message, one row per seq, keyed by message id."""
    item = F.col("item")
    rows = _rows(
        reactions.select("seq", "ts", "type", "reaction", "user_id", "item_user", "item"),
        F.col("reaction").isin(*config.tracked_reactions)
        & (item["type"] == "message")
        & item["channel"].isNotNull()
        & item["ts"].isNotNull(),
        distinct,
    )
    return rows.select(
        "seq", "ts", "type", "reaction",
        F.col("user_id").alias("actor_id"),
        F.col("item_user").alias("author_id"),
        item["channel"].alias("channel_id"),
        F.concat(item["channel"], F.lit("-"), item["ts"]).alias("message_id"),
    )


def _earns_credit() -> Column:
    author = F.col("author_id")
    return (F.col("type") == "reaction_added") & author.isNotNull() & (author != "") & (F.col("actor_id") != author)


def accepted_adds(tracked: DataFrame) -> DataFrame:
    """Adds that earn a credit: an author is named and is not the person reacting."""
    return tracked.filter(_earns_credit()).select(
        "seq", "ts", "message_id", "channel_id", "actor_id", "author_id", "reaction",
        F.lit(1).alias("delta"),
    )


def accepted_removals(tracked: DataFrame) -> DataFrame:
    """Every tracked removal debits its message; only those with an author debit a user."""
    return tracked.filter(F.col("type") == "reaction_removed").select(
        "seq", "ts", "message_id", "channel_id", "actor_id",
        F.nullif(F.col("author_id"), F.lit("")).alias("author_id"),
        F.lit(-1).alias("delta"),
    )


def accepted_changes(tracked: DataFrame) -> DataFrame:
    """Accepted adds and removals together, from one pass over the log; ``delta`` tells them apart."""
    return tracked.filter(_earns_credit() | (F.col("type") == "reaction_removed")).select(
        "seq", "ts", "message_id", "channel_id", "actor_id",
        F.nullif(F.col("author_id"), F.lit("")).alias("author_id"),
        F.when(F.col("type") == "reaction_added", 1).otherwise(-1).alias("delta"),
    )


def kudos(commands: DataFrame, distinct: bool = True) -> DataFrame:
    """Accepted '/appreciate' commands as kudos facts from sender to recipient.

    Malformed text and kudos to oneself are rejected; a missing note is ''.
    """
    rows = _rows(
        commands.select("seq", "ts", "command", "user_id", "channel_id", "text"),
        F.col("command") == "/appreciate",
        distinct,
    )
    parts = text.kudos_parts(F.col("text"))
    return rows.select(
        "seq", "ts",
        F.col("user_id").alias("sender_id"),
        parts["recipient_id"].alias("recipient_id"),
        parts["note"].alias("note"),
        "channel_id",
    ).filter(F.col("recipient_id").isNotNull() & (F.col("recipient_id") != F.col("sender_id")))


def settings_actions(commands: DataFrame, distinct: bool = True) -> DataFrame:
    """Each '/appreciate-settings' command as 'on', 'off' or 'toggle' (anything else)."""
    rows = _rows(
        commands.select("seq", "ts", "command", "user_id", "text"),
        F.col("command") == "/appreciate-settings",
        distinct,
    )
    arg = text.command_arg(F.col("text"))
    action = F.when(arg == "on", "on").when(arg == "off", "off").otherwise("toggle")
    return rows.select("seq", "ts", "user_id", action.alias("action"))


def leaderboard_requests(commands: DataFrame, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Each '/leaderboard' command resolved to a year and month relative to its own time.

    '' or 'last' is the previous month, 'current' the month of the command, 'YYYY-M[M]' a
    given month. Status is 'ok', 'invalid_month' (month outside 1-12) or 'usage'.
    """
    rows = distinct_events(
        commands.select("seq", "ts", "command", "user_id", "channel_id", "text"),
        F.col("command") == "/leaderboard",
    )
    arg = text.command_arg(F.col("text"))
    day = calendar.day_of(F.col("ts"), config.zone)
    prev = calendar.previous_month_start(day)
    ym = text.year_month_arg(arg)
    relative = arg.isin("", "last")
    current = arg == "current"
    month_ok = ym["month"].between(1, 12)
    status = (
        F.when(relative | current, "ok")
        .when(ym["matched"] & month_ok, "ok")
        .when(ym["matched"], "invalid_month")
        .otherwise("usage")
    )
    year = (
        F.when(relative, F.year(prev)).when(current, F.year(day))
        .when(ym["matched"] & month_ok, ym["year"])
    )
    month = (
        F.when(relative, F.month(prev)).when(current, F.month(day))
        .when(ym["matched"] & month_ok, ym["month"])
    )
    return rows.select(
        "seq", "ts", "user_id", "channel_id",
        year.cast("int").alias("year"), month.cast("int").alias("month"), status.alias("status"),
    )
