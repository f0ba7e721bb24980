"""Ranks and top-k lists.

Ranks use ``RANK`` semantics among positive counts: 1 + the number of larger counts in the
period. Instead of a window over every user of a period (one task per period), the distinct
counts of a period are ranked by the cumulative number of users above them and joined back;
a period has far fewer distinct counts than users.

Top-k lists use ``row_number() <= k``, which Spark plans as a per-group limit applied before
the shuffle as well as after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_positive(counts: DataFrame, period: list[str], count_col: str) -> DataFrame:
    """Rows with a positive count plus ``rank`` within their period."""
    positive = counts.filter(F.col(count_col) > 0)
    freq = positive.groupBy(*period, count_col).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(*period).orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = freq.withColumn("rank", (F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("long")).drop("_n")
    return positive.join(ranks, [*period, count_col])


def top_k(counts: DataFrame, period: list[str], count_col: str, k: int) -> DataFrame:
    """The k highest positive counts per period, by count descending then user_id; 0-based
    ``position``."""
    order = Window.partitionBy(*period).orderBy(F.col(count_col).desc(), F.col("user_id").asc())
    return (
        counts.filter(F.col(count_col) > 0)
        .withColumn("_rn", F.row_number().over(order))
        .filter(F.col("_rn") <= k)
        .withColumn("position", (F.col("_rn") - 1).cast("int"))
        .drop("_rn")
    )


def newest_k(rows: DataFrame, key: str, k: int, order: list) -> DataFrame:
    """The first k rows per ``key`` in ``order``, with 0-based ``position``."""
    w = Window.partitionBy(key).orderBy(*order)
    return (
        rows.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= k)
        .withColumn("position", (F.col("_rn") - 1).cast("int"))
        .drop("_rn")
    )


def recent_kudos(kudos: DataFrame, k: int = 5) -> DataFrame:
    """The k newest kudos per recipient, newest first (ts, then seq descending)."""
    return newest_k(kudos, "recipient_id", k, [F.col("ts").desc(), F.col("seq").desc()]).select(
        "recipient_id", "position", "seq", "ts", "sender_id", "note", "channel_id"
    )
