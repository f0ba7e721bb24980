"""Jobs over large logs shuffle them no more often than they need to, and deal them evenly."""

from plaudit.config import DEFAULT
from plaudit.operators import counters, filters, network
from plaudit.plans import network as jobs
from plaudit.plans import refresh, signals
from plaudit.plans.inputs import Recognition
from plaudit.sources import logs
from plaudit.sources.workspace import land
from plaudit.streaming import arrivals
from synthetic import frames, make_logs


def _kept(monkeypatch, module):
    """What the module lands from now on, by name."""
    found = {}
    monkeypatch.setattr(module, "land", lambda df, name: found.setdefault(name, land(df, name)))
    return found


def test_stretches_of_a_log_hold_many_rows_though_its_numbers_lie_far_apart(spark, scratch, monkeypatch):
    # Rows made up for this test.
    ids = spark.range(400).selectExpr("id * 100000000000 AS seq", "concat('E', id) AS event_id", "timestamp_seconds(1700000000 + id * 60) AS ts")
    for name in ("reaction_events", "slash_commands", "home_opens"):
        ids.write.parquet(f"{scratch}/{name}.parquet")
    landed = _kept(monkeypatch, signals)
    assert {r.log_name: r.n for r in signals.log_health(spark, scratch).groupBy("log_name").agg({"deliveries": "sum"}).toDF("log_name", "n").collect()} == {
        "reaction_events": 400, "slash_commands": 400, "home_opens": 400}
    assert landed["deliveries"].select("log_name", "stretch").distinct().count() <= 3 * 4


def test_first_landing_of_a_log_is_compared_with_nothing(spark, scratch, monkeypatch):
    reactions, commands = frames(spark, *make_logs(3, n_reactions=50, n_commands=20))
    count = reactions.select("seq").distinct().count()

    def join(*_, **__):
        raise AssertionError("the log was shuffled for a join")

    with monkeypatch.context() as patched:
        patched.setattr(type(reactions), "join", join)
        assert logs.land_reaction_log(reactions, scratch).count() == count
        logs.land_command_log(commands, scratch)
    logs.land_reaction_log(reactions, scratch)
    assert spark.read.parquet(f"{scratch}/reaction_log").count() == count


def test_history_shuffles_its_events_once(spark, scratch):
    r = Recognition(*frames(spark, *make_logs(3, n_reactions=50, n_commands=20)))
    counters.message_events(r.counted_adds, r.counted_removals).write.parquet(f"{scratch}/events")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        history = counters.floored_history(spark.read.parquet(f"{scratch}/events"), ["message_id"])
        assert "ReusedExchange" in history._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_refresh_computes_once_what_tables_and_outbox_share(spark, data_dir, scratch, monkeypatch):
    landed = _kept(monkeypatch, refresh)
    refresh.recognition_refresh(spark, f"{data_dir}/sf0.001", out_dir=scratch)
    assert {"threshold_crossings", "milestone_crossings", "all_time_counts"} <= set(landed)


def test_redeliveries_are_known_to_be_few_before_the_log_meets_them(spark, monkeypatch):
    landed = _kept(monkeypatch, network)
    jobs.credits_of(Recognition(*frames(spark, *make_logs(3, n_reactions=50, n_commands=20))))
    assert "redelivered" in landed


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_streamed_reactions_are_read_once(spark):
    reactions, _ = frames(spark, *make_logs(3, n_reactions=50, n_commands=20))
    facts = arrivals.reaction_facts(reactions, DEFAULT)
    assert "Union" not in _plan(facts)
    assert {(r.kind, r.delta) for r in facts.collect()} == {("add", 1), ("removal", -1)}


def test_kudos_note_is_cut_out_without_capturing_it(spark):
    # Commands made up for this test.
    texts = ["  <@U2|ann> many\nthanks <@U3> ", "<@U2>", "thanks <@U2>", "<@-2> thanks", None]
    commands = spark.createDataFrame([(i, "/appreciate", "U1", "C1", text) for i, text in enumerate(texts)],
                                     "seq long, command string, user_id string, channel_id string, text string").selectExpr("*", "timestamp_seconds(seq) AS ts")
    found = filters.kudos(commands, distinct=False)
    assert [(r.seq, r.recipient_id, r.note) for r in found.orderBy("seq").collect()] == [(0, "U2", "many\nthanks <@U3>"), (1, "U2", "")]
    assert r"\S]*" not in _plan(found)
