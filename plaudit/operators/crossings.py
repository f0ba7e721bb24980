"""Fire-once crossings: message thresholds and user milestones.

Counts move by one per event, so from an empty start a level is first reached by a credit
whose count right after it equals the level; the earliest such credit per (key, level) is a
``min_by`` aggregation, which Spark pre-aggregates before the shuffle, so a hot key costs no
more than a cold one.

Continuing from stored state is different: a stored count can already be above unsent levels.
For thresholds every such level fires at the next add. For milestones only one level fires per
credit, lowest first (the catch-up). The catch-up is exact with a bounded amount of data per
user: the n-th unsent level fires among the first n credits whose count reaches it, so at most
``len(levels)`` candidates per (user, level) are kept, with a per-group limit that Spark also
applies before the shuffle, and the chain is resolved per user over those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from plaudit.config import DEFAULT, RecognitionConfig
from plaudit.functions.labels import title_of


def _order_key() -> F.Column:
    return F.struct("ts", "seq")


def first_reaching(history: DataFrame, keys: list[str], levels: tuple[int, ...], extra: list[str]) -> DataFrame:
    """(key, level) with the earliest credit whose running count equals the level."""
    hits = history.filter(
        (F.col("delta") == 1) & F.col("running_count").isin(*levels)
    ).withColumn("level", F.col("running_count").cast("int"))
    payload = F.struct("seq", "ts", F.col("running_count").alias("count"), *extra)
    return (
        hits.groupBy(*keys, "level")
        .agg(F.min_by(payload, _order_key()).alias("_p"))
        .select(*keys, "level", "_p.*")
    )


def message_owners(adds: DataFrame) -> DataFrame:
    """Author, channel and time of each message's first accepted add."""
    first = F.min_by(F.struct("author_id", "channel_id", "ts"), _order_key())
    return adds.groupBy("message_id").agg(first.alias("_f")).select(
        "message_id",
        F.col("_f.channel_id").alias("channel_id"),
        F.col("_f.author_id").alias("user_id"),
        F.col("_f.ts").alias("created_at"),
    )


def threshold_crossings(history: DataFrame, owners: DataFrame, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """First accepted add at which each message reaches each threshold, with the owner."""
    hits = first_reaching(history, ["message_id"], config.thresholds, [])
    return hits.join(owners.select("message_id", F.col("user_id").alias("owner_id")), "message_id").select(
        "message_id", "level", "seq", "ts", F.col("count").cast("long").alias("count"), "owner_id"
    )


def seeded_threshold_crossings(
    history: DataFrame,
    start: DataFrame,
    owners: DataFrame,
    config: RecognitionConfig = DEFAULT,
) -> DataFrame:
    """Newly fired thresholds when messages continue from stored counts and sent levels.

    ``start`` holds message_id and ``sent`` (array of fired levels). A level fires at the first
    add whose count reaches it; that add either lands exactly on the level or is the first add
    of a message whose stored count was already above it.
    """
    levels = config.thresholds
    adds = history.filter(F.col("delta") == 1)
    exact = first_reaching(history, ["message_id"], levels, [])
    first_add = adds.groupBy("message_id").agg(
        F.min_by(F.struct("seq", "ts", F.col("running_count").alias("count")), _order_key()).alias("_p")
    ).select("message_id", "_p.*")
    level_array = F.array(*[F.lit(v) for v in levels])
    above = first_add.select(
        "message_id", F.explode(F.filter(level_array, lambda lv: lv <= F.col("count"))).alias("level"),
        "seq", "ts", "count",
    )
    candidates = exact.select("message_id", "level", "seq", "ts", "count").unionByName(above)
    fired = candidates.groupBy("message_id", "level").agg(
        F.min_by(F.struct("seq", "ts", "count"), _order_key()).alias("_p")
    ).select("message_id", "level", "_p.*")
    sent = start.select("message_id", F.explode("sent").alias("level"))
    new = fired.join(sent, ["message_id", "level"], "left_anti")
    return new.join(owners.select("message_id", F.col("user_id").alias("owner_id")), "message_id", "left").select(
        "message_id", "level", "seq", "ts", F.col("count").cast("long").alias("count"), "owner_id"
    )


def milestone_crossings(history: DataFrame, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Credit at which each user's all-time count first reaches each milestone."""
    hits = first_reaching(history, ["user_id"], config.milestones, ["source"])
    return hits.select(
        "user_id", "level", "seq", "ts", "source", F.col("count").cast("long").alias("count"),
        title_of(F.col("count"), config).alias("title"),
    )


def milestone_catch_up(
    history: DataFrame,
    start: DataFrame,
    config: RecognitionConfig = DEFAULT,
) -> DataFrame:
    """Milestones from stored counts and flags onward: each credit fires the lowest unsent
    level at or below the count after it, at most one per credit.

    ``history`` is the seeded user count history; ``start`` holds user_id, ``start_count`` and
    ``sent`` (array of fired levels). Users whose stored count is below every unsent level
    follow the plain first-reaching rule; the others go through the bounded chain.
    """
    levels = config.milestones
    level_array = F.array(*[F.lit(v) for v in levels])
    st = start.select(
        "user_id",
        F.coalesce(F.col("start_count"), F.lit(0)).alias("_c0"),
        F.coalesce(F.col("sent"), F.array().cast("array<int>")).alias("_sent"),
    ).withColumn(
        "_unsent", F.filter(level_array, lambda lv: ~F.array_contains(F.col("_sent"), lv))
    ).withColumn("_behind", F.exists("_unsent", lambda lv: lv <= F.col("_c0")))

    credits = history.filter(F.col("delta") == 1)
    behind = st.filter("_behind").select("user_id", "_unsent")
    behind_ids = behind.select("user_id")

    plain_credits = credits.join(behind_ids, "user_id", "left_anti")
    plain = first_reaching(plain_credits, ["user_id"], levels, []).join(
        st.select("user_id", "_sent"), "user_id", "left"
    ).filter(
        F.col("_sent").isNull() | ~F.array_contains(F.col("_sent"), F.col("level"))
    ).select("user_id", "level", "seq", "ts", F.col("count").cast("long").alias("count"))

    n = len(levels)
    behind_credits = credits.join(behind, "user_id")
    exploded = behind_credits.select(
        "user_id", "seq", "ts", "running_count",
        F.explode(F.filter("_unsent", lambda lv: lv <= F.col("running_count"))).alias("level"),
    )
    rank = F.row_number().over(Window.partitionBy("user_id", "level").orderBy("ts", "seq"))
    candidates = exploded.withColumn("_r", rank).filter(F.col("_r") <= n)
    per_level = candidates.groupBy("user_id", "level").agg(
        F.array_sort(F.collect_list(F.struct("ts", "seq", F.col("running_count").alias("count")))).alias("cands")
    )
    per_user = per_level.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("level", "cands"))).alias("lv")
    ).join(behind, "user_id")
    after_prev = "filter(x.cands, c -> acc.pseq IS NULL OR struct(c.ts, c.seq) > struct(acc.pts, acc.pseq))"
    chain = F.expr(
        f"""
        aggregate(
          transform(_unsent, u -> coalesce(
            get(filter(lv, x -> x.level = u), 0),
            named_struct('level', u, 'cands', cast(array() as array<struct<ts:timestamp,seq:bigint,count:bigint>>)))),
          named_struct('pts', cast(null as timestamp), 'pseq', cast(null as bigint), 'done', false,
                       'out', cast(array() as array<struct<level:int,ts:timestamp,seq:bigint,count:bigint>>)),
          (acc, x) -> IF(acc.done, acc,
            IF(size({after_prev}) = 0,
               named_struct('pts', acc.pts, 'pseq', acc.pseq, 'done', true, 'out', acc.out),
               named_struct(
                 'pts', get({after_prev}, 0).ts,
                 'pseq', get({after_prev}, 0).seq,
                 'done', false,
                 'out', concat(acc.out, array(named_struct(
                    'level', x.level,
                    'ts', get({after_prev}, 0).ts,
                    'seq', get({after_prev}, 0).seq,
                    'count', get({after_prev}, 0).count)))))),
          acc -> acc.out)
        """
    )
    chained = per_user.select("user_id", F.explode(chain).alias("_f")).select(
        "user_id", F.col("_f.level").alias("level"), F.col("_f.seq").alias("seq"),
        F.col("_f.ts").alias("ts"), F.col("_f.count").cast("long").alias("count"),
    )
    fired = plain.unionByName(chained)
    return fired.select(
        "user_id", "level", "seq", "ts", "count", title_of(F.col("count"), config).alias("title")
    )


def sent_levels(df: DataFrame, prefix: str, levels: tuple[int, ...]) -> F.Column:
    """Array of levels whose stored ``{prefix}_{level}_sent`` flag is 1."""
    flags = [F.when(F.col(f"{prefix}_{lv}_sent") == 1, F.lit(lv)) for lv in levels]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())
