"""Writers: landed logs keep valid rows apart from quarantined ones, a rerun adds no outbox
rows, and the incremental run writes every state table."""

from pyspark.sql import functions as F

from plaudit.config import utc
from plaudit.plans import  refresh, reports
from plaudit.sources import logs


def test_landed_logs_quarantine_invalid_rows(spark, data_dir, scratch):
    reactions = logs.read_log(spark, f"{data_dir}/sf0.001", "reaction_events")
    logs.land_reaction_log(reactions, scratch)
    valid = spark.read.parquet(f"{scratch}/reaction_log").count()
    bad = spark.read.parquet(f"{scratch}/reaction_quarantine").count()
    assert valid + bad == reactions.select("seq").distinct().count()
    logs.land_command_log(logs.read_log(spark, f"{data_dir}/sf0.001", "slash_commands"), scratch)
    kinds = {r.kind for r in spark.read.parquet(f"{scratch}/command_log").select("kind").distinct().collect()}
    assert kinds <= {"kudos", "settings", "leaderboard", "stats", "unknown"}


def test_landing_again_adds_only_new_rows(spark, scratch):
    import synthetic

    reactions, commands = synthetic.make_logs(seed=21)
    broken = [{**reactions[0], "seq": None}, {**reactions[1], "seq": 5, "user_id": None}, {**reactions[2], "seq": 6, "type": "other"}]  # deliberately invalid
    schema = synthetic.schemas.REACTION_EVENTS
    size = lambda table: spark.read.parquet(f"{scratch}/{table}").count()
    for part in (reactions[:300] + broken[:2], reactions[:300] + broken[:2], reactions + broken):
        logs.land_reaction_log(spark.createDataFrame(part, schema), scratch)
        assert size("reaction_log") == len({r["seq"] for r in part} - {None, 5, 6})
        assert size("reaction_quarantine") == len([r for r in part if r in broken])
    for _ in range(2):
        logs.land_command_log(synthetic.frames(spark, reactions, commands)[1], scratch)
        assert size("command_log") == len(commands)


def test_incremental_run_writes_every_table(spark, data_dir, scratch):
    out = refresh.state_tables(spark, f"{data_dir}/sf0.001", out_dir=f"{scratch}/state")
    tables = {r.table: r.rows for r in out.collect()}
    assert set(tables) == {"messages", "monthly_stats", "user_stats", "user_settings", "appreciations",
                           "daily_activity", "weekly_stats"}
    assert all(n > 0 for n in tables.values())


def test_chained_runs_equal_one_run(spark, data_dir, scratch):
    from dataclasses import replace

    from plaudit.config import DEFAULT

    folder = f"{data_dir}/sf0.001"
    cut = utc(2024, 1, 1)
    refresh.state_tables(spark, folder, out_dir=f"{scratch}/first", until=cut)
    refresh.state_tables(spark, folder, out_dir=f"{scratch}/second", state_dir=f"{scratch}/first",
                         config=replace(DEFAULT, state_as_of=cut))
    refresh.state_tables(spark, folder, out_dir=f"{scratch}/whole")
    for table in ("messages", "monthly_stats", "user_stats", "user_settings", "daily_activity", "weekly_stats"):
        chained = spark.read.parquet(f"{scratch}/second/{table}")
        whole = spark.read.parquet(f"{scratch}/whole/{table}").select(*chained.columns)
        assert sorted(chained.collect()) == sorted(whole.collect()), table


def test_runs_cut_by_arrival_lose_no_late_row(spark, data_dir, scratch):
    from plaudit.plans.seeded import Seeded

    folder = f"{data_dir}/sf0.001"
    rows = sorted((r.seq, r.ts) for r in logs.read_log(spark, folder, "slash_commands").select("seq", "ts").collect())
    # Cut just before a command that arrives after later ones.
    cut = next(seq for k, (seq, ts) in enumerate(rows) if k and ts < max(t for _, t in rows[:k])) - 1
    kudos = lambda **bounds: [r.seq for r in Seeded(spark, folder, **bounds).r.kudos.select("seq").collect()]
    assert sorted(kudos(until_seq=cut) + kudos(state_dir=f"{scratch}/first", after_seq=cut)) == sorted(kudos())


def test_positions_of_many_equal_counts(spark):
    from pyspark.sql import functions as F

    rows = spark.range(5_000).select(F.concat(F.lit("U"), F.col("id") * 7919 % 5_000).alias("user_id"), (F.col("id") % 2).alias("week"),
                                     F.when(F.col("id") % 50 == 0, 2).otherwise(1).alias("n"))
    found = {r.user_id: r.position for r in reports.ordered_positions(rows, ["week"], "n").collect()}
    for week in (0, 1):
        order = sorted((-r.n, r.user_id) for r in rows.where(F.col("week") == week).collect())
        assert [found[user] for _, user in order] == list(range(2_500))
