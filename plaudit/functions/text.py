"""Text handling for slash-command arguments.

The chat client trims arguments the way JavaScript's ``String.prototype.trim`` does: ASCII
white space, every Unicode space separator, line and paragraph separators and U+FEFF.
Spark's ``trim`` only removes spaces, so the same set is stripped with a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"[\s\p{Z}\x{FEFF}]"
_TRIM_PATTERN = rf"^{_SPACE}+|{_SPACE}+\z"

# '<@' + recipient id of ASCII word characters + optional '|' and display name + '>'.
_MENTION = rf"^{_SPACE}*<@([A-Za-z0-9_]+)\|?[^>]*>"

# Four ASCII digits, '-', one or two ASCII digits, nothing else.
_YEAR_MONTH = r"^([0-9]{4})-([0-9]{1,2})\z"


def js_trim(text: Column) -> Column:
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def command_arg(text: Column) -> Column:
    """Trimmed, lower-cased command argument."""
    return F.lower(js_trim(text))


def kudos_parts(text: Column) -> dict[str, Column]:
    """Recipient and note of a kudos command, or a null recipient when the text is malformed.

    Only the first mention counts; later mentions stay in the note. The note is what is left
    without the mention, as a pattern that captures it takes long on long texts.
    """
    return {
        "recipient_id": F.nullif(F.regexp_extract(text, _MENTION, 1), F.lit("")),
        "note": F.when(text.rlike(_MENTION), js_trim(F.regexp_replace(text, _MENTION, ""))),
    }


def year_month_arg(arg: Column) -> dict[str, Column]:
    """Year and month of a 'YYYY-M[M]' argument; nulls when it has another shape."""
    ok = arg.rlike(_YEAR_MONTH)
    return {
        "matched": ok,
        "year": F.when(ok, F.regexp_extract(arg, _YEAR_MONTH, 1).cast("int")),
        "month": F.when(ok, F.regexp_extract(arg, _YEAR_MONTH, 2).cast("int")),
    }
