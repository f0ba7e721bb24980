"""Report labels as column expressions: titles, medals, month names, dates and message texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plaudit.config import DEFAULT, RecognitionConfig


def title_of(count: Column, config: RecognitionConfig = DEFAULT) -> Column:
    """Title band of an all-time count; null or negative counts are newcomers."""
    expr = None
    for low, title in config.titles:
        cond = count >= F.lit(low)
        expr = F.when(cond, F.lit(title)) if expr is None else expr.when(cond, F.lit(title))
    return expr.otherwise(F.lit(config.default_title))


def medal_of(position: Column, config: RecognitionConfig = DEFAULT) -> Column:
    """Medal of a 0-based leaderboard position."""
    medals = F.array(*[F.lit(m) for m in config.medals])
    return F.coalesce(F.get(medals, position), F.lit(config.other_medal))


def month_name(day: Column) -> Column:
    """English full month name, e.g. 'January'."""
    return F.date_format(day, "MMMM")


def short_date(day: Column) -> Column:
    """English month abbreviation and unpadded day, e.g. 'Jan 5'."""
    return F.date_format(day, "MMM d")


def plural(word: str, count: Column) -> Column:
    return F.when(count == 1, F.lit(word)).otherwise(F.lit(word + "s"))


def threshold_text(level: Column, config: RecognitionConfig = DEFAULT) -> Column:
    """Congratulation text for a message that reached ``level`` reactions."""
    before, _, after = config.threshold_fallback.partition("{level}")
    expr = F.concat(F.lit(before), level.cast("string"), F.lit(after))
    for lvl, text in reversed(config.threshold_texts):
        expr = F.when(level == F.lit(lvl), F.lit(text)).otherwise(expr)
    return expr


def shoutout_text(user_id: Column, level: Column) -> Column:
    return F.concat(
        F.lit("\U0001F389 <@"), user_id, F.lit("> just hit "), level.cast("string"),
        F.lit(" all-time appreciations!"),
    )


def kudos_text(sender_id: Column, recipient_id: Column, note: Column) -> Column:
    """Public kudos post: who appreciates whom, then the note quoted when there is one."""
    base = F.concat(F.lit("\U0001F64F <@"), sender_id, F.lit("> appreciates <@"), recipient_id, F.lit(">!"))
    return F.when(F.coalesce(note, F.lit("")) == "", base).otherwise(
        F.concat(base, F.lit("\n\n> "), note)
    )


def leaderboard_line(medal: Column, user_id: Column, title: Column, count: Column) -> Column:
    return F.concat(
        medal, F.lit(" <@"), user_id, F.lit("> _("), title, F.lit(")_ — "),
        count.cast("string"), F.lit(" helpful reaction"),
        F.when(count == 1, F.lit("")).otherwise(F.lit("s")),
    )
