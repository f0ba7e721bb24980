"""Answers as they stood at each request, and reports replayed at every scheduled moment.

A request sees exactly the ledger, settings and kudos rows ordered before it in (ts, seq).
Instead of recomputing a snapshot per request, every per-key state is kept as a history of
facts (the state after each event) and each request looks up the last fact before it with the
sliced as-of lookup. Ranks at a moment use level events: a count moving from c to c + 1 adds
one user above level c, and a move back removes one, so the number of users above a count at
any moment is a running sum per (month, level).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plaudit.config import DEFAULT, RecognitionConfig
from plaudit.functions import calendar, labels
from plaudit.operators import counters, rankings, streaks
from plaudit.operators.asof import asof_lookup, asof_lookup_many
from plaudit.plans.inputs import Recognition
from plaudit.sources.logs import distinct_events, read_log
from plaudit.sources.workspace import land

_LAST = 9_223_372_036_854_775_807  # seq that sorts after every row with the same ts


def _monthly_history(r: Recognition) -> DataFrame:
    return counters.user_period_history(r.counted_ledger, "month", r.config)


def _level_moves(month_history: DataFrame, config: RecognitionConfig) -> DataFrame:
    """Per (year, month, level): the number of users whose count in that month is greater than
    ``level``, before (``prev_count``) and after (``running_count``) each move across it."""
    up = month_history.filter(F.col("running_count") > F.col("prev_count")).select(
        "year", "month", F.col("prev_count").alias("level"), "ts", "seq", F.lit(1).alias("delta")
    )
    down = month_history.filter(F.col("running_count") < F.col("prev_count")).select(
        "year", "month", F.col("running_count").alias("level"), "ts", "seq", F.lit(-1).alias("delta")
    )
    moves = up.unionByName(down)
    # The number of users above a level never goes below zero, so the floored counter is the
    # plain running sum here, computed with the same hot-key-safe slicing.
    return counters.floored_history(moves, ["year", "month", "level"], config=config)


def level_counts(month_history: DataFrame, config: RecognitionConfig) -> DataFrame:
    """Per (year, month, level): ``above``, the users above the level after each move."""
    return _level_moves(month_history, config).select(
        "year", "month", "level", "ts", "seq", F.col("running_count").alias("above")
    )


def board_cutoffs(month_history: DataFrame, k: int, config: RecognitionConfig) -> DataFrame:
    """Per (year, month): ``cutoff``, the k-th highest count of the month, after each change.

    It equals the number of levels that at least k users are above, so it moves by one
    whenever the users above some level become k or cease to be."""
    moves = _level_moves(month_history, config)
    before, after = F.col("prev_count") >= k, F.col("running_count") >= k
    changes = moves.filter(before != after).select("year", "month", "ts", "seq", F.when(after, 1).otherwise(-1).alias("delta"))
    return counters.floored_history(changes, ["year", "month"], config=config).select(
        "year", "month", "ts", "seq", F.col("running_count").alias("cutoff")
    )


def stats_at(r: Recognition, probes: DataFrame, extra: list | None = None) -> DataFrame:
    """For probes (seq unique, ts, user_id, plus payload): all-time count, streaks, this month's
    count and rank, all as of the probe. Each lookup runs on the narrow probes and the results
    join back by ``seq``; ``extra`` adds more (facts, values) looked up by user in the same pass."""
    cfg = r.config
    day = calendar.day_of(F.col("ts"), cfg.zone)
    base = probes.select("seq", "ts", "user_id").withColumn("year", F.year(day)).withColumn("month", F.month(day))
    narrow = base.select("user_id", "ts", "seq")
    per_user = asof_lookup_many(
        [
            (r.user_history.select("user_id", "ts", "seq", F.col("running_count").alias("all_time_count")),
             ["all_time_count"]),
            (streaks.streak_history(r.counted_ledger, cfg), ["current_streak", "longest_streak"]),
            *(extra or []),
        ],
        narrow, ["user_id"], cfg,
    ).select("seq", "all_time_count", "current_streak", "longest_streak",
             *[v for _, values in (extra or []) for v in values])
    month_hist = _monthly_history(r)
    monthly = asof_lookup(
        month_hist.select("user_id", "year", "month", "ts", "seq", F.col("running_count").alias("monthly_count")),
        base.select("user_id", "year", "month", "ts", "seq"), ["user_id", "year", "month"], ["monthly_count"], cfg,
    )
    zero = F.lit(0).cast("long")
    monthly = monthly.select("year", "month", "ts", "seq", F.coalesce("monthly_count", zero).alias("monthly_count"))
    above = asof_lookup(
        level_counts(month_hist, cfg),
        monthly.select("year", "month", F.col("monthly_count").alias("level"), "ts", "seq"),
        ["year", "month", "level"], ["above"], cfg,
    ).select("seq", "above")
    extra_cols = [v for _, values in (extra or []) for v in values]
    out = (
        probes.join(per_user, "seq", "left")
        .join(monthly.select("seq", "monthly_count"), "seq", "left").join(above, "seq", "left")
    )
    count = F.coalesce("all_time_count", zero)
    return out.select(
        *probes.columns,
        *extra_cols,
        count.alias("all_time_count"),
        F.coalesce("current_streak", zero).alias("current_streak"),
        F.coalesce("longest_streak", zero).alias("longest_streak"),
        F.coalesce("monthly_count", zero).alias("monthly_count"),
        F.when(F.col("monthly_count") > 0, (F.lit(1) + F.coalesce(F.col("above"), zero)).cast("long")).alias("monthly_rank"),
        labels.title_of(count, cfg).alias("title"),
    )


def user_summary_at_request(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Each /mystats command answered with the requester's stats as they stood at that command."""
    r = Recognition.from_folder(spark, folder, config)
    requests = distinct_events(
        r.commands.select("seq", "ts", "command", "user_id"), F.col("command") == "/mystats"
    ).select("seq", "ts", "user_id")
    out = stats_at(r, requests)
    return out.select(
        "seq", "ts", "user_id", "title", "all_time_count", "monthly_count", "monthly_rank",
        "current_streak", "longest_streak",
    )


def recent_kudos_history(kudos: DataFrame, k: int, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """After each kudos, the recipient's k newest kudos so far, newest first.

    Sliced like the counters: each slice keeps its own last k kudos, and the last k before a
    slice come from at most the k previous slices that hold kudos, so no task sees all kudos of
    one recipient."""
    item = F.struct("ts", "seq", "sender_id", "note")
    rows = kudos.select(
        F.col("recipient_id").alias("user_id"), "ts", "seq", item.alias("_item"),
        calendar.time_slice(F.col("ts"), config.slice_seconds).alias("_slice"),
    )
    local = Window.partitionBy("user_id", "_slice").orderBy("ts", "seq").rowsBetween(-(k - 1), 0)
    rows = rows.withColumn("_local", F.collect_list("_item").over(local))
    tails = rows.groupBy("user_id", "_slice").agg(F.max_by("_local", F.struct("ts", "seq")).alias("_tail"))
    before = Window.partitionBy("user_id").orderBy("_slice").rowsBetween(-k, -1)
    carried = tails.select("user_id", "_slice", F.flatten(F.collect_list("_tail").over(before)).alias("_carry"))

    def last_k(arr: F.Column) -> F.Column:
        return F.slice(arr, F.greatest(F.size(arr) - F.lit(k - 1), F.lit(1)), k)

    joined = rows.join(carried, ["user_id", "_slice"])
    return joined.select(
        "user_id", "ts", "seq", F.reverse(last_k(F.concat(F.col("_carry"), F.col("_local")))).alias("recent")
    )


def user_home_at_open(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Each home-tab opening rendered with the opener's stats and newest kudos at that moment."""
    r = Recognition.from_folder(spark, folder, config)
    opens = distinct_events(
        read_log(spark, folder, "home_opens").select("seq", "ts", "user_id", "tab"), F.col("tab") == "home"
    ).select("seq", "ts", "user_id")
    with_recent = stats_at(r, opens, extra=[(recent_kudos_history(r.kudos, config.recent_kudos_size, config), ["recent"])])
    empty = F.array().cast("array<struct<sender_id:string,note:string,created_at:timestamp>>")
    recent = F.transform("recent", lambda x: F.struct(
        x["sender_id"].alias("sender_id"), x["note"].alias("note"), x["ts"].alias("created_at")
    ))
    return with_recent.select(
        "seq", "ts", "user_id", "title", "all_time_count", "monthly_count", "monthly_rank",
        "current_streak", "longest_streak", F.coalesce(recent, empty).alias("recent"),
    )


def leaderboard_answers_at_request(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """Each /leaderboard request answered with the counts as they stood when it was typed.

    A request for a month that ended before it sees that month's final counts; a request for a
    later month sees nothing yet; a request for its own month ranks the users' counts at that
    moment. Titles always use the all-time count at the moment of the request.
    """
    return answers_at_request_of(Recognition.from_folder(spark, folder, config))


def answers_at_request_of(r: Recognition) -> DataFrame:
    cfg = r.config
    req = r.leaderboard_requests
    day = calendar.day_of(F.col("ts"), cfg.zone)
    own_month = (F.col("year") == F.year(day)) & (F.col("month") == F.month(day))
    later = (F.col("year") > F.year(day)) | ((F.col("year") == F.year(day)) & (F.col("month") > F.month(day)))
    ok = req.filter(F.col("status") == "ok")
    k = cfg.leaderboard_size

    settled_top = rankings.top_k(r.monthly_counts, ["year", "month"], "helpful_count", k)
    settled = ok.filter(~own_month & ~later).alias("q").join(
        settled_top.alias("t"), ["year", "month"]
    ).select(
        F.col("q.seq").alias("seq"), F.col("q.ts").alias("ts"), F.col("q.user_id").alias("requester"),
        F.col("q.channel_id").alias("channel_id"), "year", "month", F.col("t.position").alias("position"),
        F.col("t.user_id").alias("ranked_user_id"), F.col("t.helpful_count").alias("helpful_count"),
    )

    # A request for its own month meets only counts that reach the board at that moment. Days
    # with requests come first: each takes the counts that reach its lowest cutoff.
    # What several steps read is written once.
    month_history = land(_monthly_history(r), "month-history")
    current = asof_lookup(board_cutoffs(month_history, k, cfg), ok.filter(own_month), ["year", "month"], ["cutoff"], cfg)
    current = land(current.withColumn("day", day).withColumn("cutoff", F.greatest("cutoff", F.lit(1))), "board-requests")
    days = current.groupBy("year", "month", "day").agg(F.min("cutoff").alias("lowest"))
    # Each (user, month) count holds from its event until the user's next event in that month.
    spans = count_spans(month_history, ["user_id", "year", "month"], cfg).select(
        F.col("user_id").alias("ranked_user_id"), "year", "month", F.struct("ts", "seq").alias("_from"), "_until",
        F.col("running_count").alias("helpful_count"),
    )
    until_day = calendar.day_of(F.col("_until.ts"), cfg.zone)
    reaching = spans.join(days, ["year", "month"]).filter(
        (F.col("helpful_count") >= F.col("lowest")) & (calendar.day_of(F.col("_from.ts"), cfg.zone) <= F.col("day"))
        & (F.col("_until").isNull() | (F.col("day") <= until_day))
    )
    asked = F.struct("ts", "seq")
    live = current.join(reaching, ["year", "month", "day"]).filter(
        (F.col("helpful_count") >= F.col("cutoff")) & (F.col("_from") < asked)
        & (F.col("_until").isNull() | (asked < F.col("_until")))
    ).withColumnRenamed("user_id", "requester")
    order = Window.partitionBy("seq").orderBy(F.col("helpful_count").desc(), F.col("ranked_user_id").asc())
    live_top = live.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") <= k).select(
        "seq", "ts", "requester", "channel_id", "year", "month", (F.col("_rn") - 1).cast("int").alias("position"),
        "ranked_user_id", "helpful_count",
    )
    ranked = settled.unionByName(live_top)
    titled = asof_lookup(
        r.user_history.select("user_id", "ts", "seq", F.col("running_count").alias("all_time_count")),
        ranked.withColumnRenamed("ranked_user_id", "user_id"), ["user_id"], ["all_time_count"], cfg,
    ).select(
        "seq", F.col("requester").alias("user_id"), "channel_id", "year", "month", F.lit("rows").alias("answer"),
        "position", F.col("user_id").alias("ranked_user_id"), "helpful_count",
        labels.title_of(F.coalesce(F.col("all_time_count"), F.lit(0)), cfg).alias("title"),
    )
    answered = titled.select("seq").distinct()
    empty = ok.join(answered, "seq", "left_anti").select(
        "seq", "user_id", "channel_id", "year", "month", F.lit("no_data").alias("answer"),
        F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("ranked_user_id"),
        F.lit(None).cast("long").alias("helpful_count"), F.lit(None).cast("string").alias("title"),
    )
    other = req.filter(F.col("status") != "ok").select(
        "seq", "user_id", "channel_id", "year", "month", F.col("status").alias("answer"),
        F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("ranked_user_id"),
        F.lit(None).cast("long").alias("helpful_count"), F.lit(None).cast("string").alias("title"),
    )
    return titled.unionByName(empty).unionByName(other)


def count_spans(history: DataFrame, keys: list[str], config: RecognitionConfig) -> DataFrame:
    """History rows with ``_until``, the (ts, seq) of the key's next row (null for the last):
    the state after a row holds until then. The next row is found inside the row's time slice,
    or else is the first row of the key's next slice that has rows."""
    order = F.struct("ts", "seq")
    sliced = history.withColumn("_slice", calendar.time_slice(F.col("ts"), config.slice_seconds))
    local = Window.partitionBy(*keys, "_slice").orderBy("ts", "seq")
    sliced = sliced.withColumn("_next", F.lead(order).over(local))
    firsts = sliced.groupBy(*keys, "_slice").agg(F.min(order).alias("_first"))
    following = Window.partitionBy(*keys).orderBy("_slice")
    nexts = firsts.select(*keys, "_slice", F.lead("_first").over(following).alias("_next_slice"))
    return sliced.join(nexts, [*keys, "_slice"]).withColumn(
        "_until", F.coalesce(F.col("_next"), F.col("_next_slice"))
    ).drop("_slice", "_next", "_next_slice")


# -- backfills -------------------------------------------------------------------------------

def _log_days(r: Recognition) -> DataFrame:
    times = r.reactions.select("ts").unionByName(r.commands.select("ts"))
    day = calendar.day_of(F.col("ts"), r.config.zone)
    return times.agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))


def _at_moment(day: F.Column, hour: int, zone: str) -> F.Column:
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), F.lit(hour), F.lit(0), F.lit(0), F.lit(zone))


def monthly_report_backfill(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """The monthly report as it would have run at 09:00 on the 1st of every month after the log
    began, through the month after it ends."""
    r = Recognition.from_folder(spark, folder, config)
    runs = _log_days(r).select(F.explode(F.sequence(
        F.add_months(F.trunc("first_day", "month"), 1), F.add_months(F.trunc("last_day", "month"), 1),
        F.expr("interval 1 month"),
    )).alias("run_day")).select(
        _at_moment(F.col("run_day"), 9, config.zone).alias("as_of"),
        F.year(calendar.previous_month_start(F.col("run_day"))).alias("year"),
        F.month(calendar.previous_month_start(F.col("run_day"))).alias("month"),
    )
    # The reported month ended before its run, so its counts are final.
    top = rankings.top_k(r.monthly_counts, ["year", "month"], "helpful_count", config.leaderboard_size)
    rows = runs.join(top, ["year", "month"]).select(
        "as_of", "year", "month", "position", "user_id", "helpful_count",
        F.col("as_of").alias("ts"), F.lit(_LAST).cast("long").alias("seq"),
    )
    totals = asof_lookup(
        r.user_history.select("user_id", "ts", "seq", F.col("running_count").alias("all_time_count")),
        rows, ["user_id"], ["all_time_count"], config,
    )
    count = F.coalesce(F.col("all_time_count"), F.lit(0).cast("long"))
    return totals.select(
        "as_of", "year", "month", "position", "user_id", "helpful_count", count.alias("all_time_count"),
        labels.title_of(count, config).alias("title"),
    )


def weekly_digest_backfill(spark: SparkSession, folder: str, config: RecognitionConfig = DEFAULT) -> DataFrame:
    """The weekly digest as it would have run every Monday at 09:00 over the log."""
    r = Recognition.from_folder(spark, folder, config)
    runs = _log_days(r).select(F.explode(F.sequence(
        F.date_add(calendar.week_start(F.col("first_day")), 7), calendar.week_start(F.col("last_day")),
        F.expr("interval 7 days"),
    )).alias("run_day")).filter(F.col("run_day").isNotNull()).select(
        _at_moment(F.col("run_day"), 9, config.zone).alias("as_of"),
        F.date_sub(F.col("run_day"), 7).alias("week_start"),
    )
    weekly = r.weekly_counts
    ranks = rankings.rank_positive(weekly, ["week_start"], "weekly_count").select(
        "user_id", "week_start", "weekly_count", F.col("rank").alias("weekly_rank")
    )
    # The digested week ended before its run, so its counts and ranks are final.
    rows = runs.join(ranks, "week_start").select(
        "as_of", "user_id", "week_start", "weekly_count", "weekly_rank",
        F.col("as_of").alias("ts"), F.lit(_LAST).cast("long").alias("seq"),
    )
    narrow = rows.select("user_id", "ts", "seq")
    at_run = asof_lookup_many(
        [
            (r.settings_history, ["dm_enabled"]),
            (r.user_history.select("user_id", "ts", "seq", F.col("running_count").alias("all_time_count")),
             ["all_time_count"]),
            (streaks.streak_history(r.counted_ledger, config), ["current_streak"]),
        ],
        narrow, ["user_id"], config,
    ).select("user_id", "ts", "dm_enabled", "all_time_count", "current_streak")
    streak = rows.join(at_run, ["user_id", "ts"], "left").filter(F.coalesce(F.col("dm_enabled"), F.lit(True)))
    zero = F.lit(0).cast("long")
    count = F.coalesce(F.col("all_time_count"), zero)
    return streak.select(
        "as_of", "user_id", "week_start", "weekly_count", "weekly_rank",
        F.coalesce(F.col("current_streak"), zero).alias("current_streak"), count.alias("all_time_count"),
        labels.title_of(count, config).alias("title"),
    )
