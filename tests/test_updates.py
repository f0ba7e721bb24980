"""Updates of the operational database: each call gives what changed since the last, its state
equals one run over the whole log, and only days, weeks and months that changed are written."""

import datetime

import pytest
from pyspark.sql import functions as F

import synthetic
from plaudit.plans import updates
from plaudit.sources import schemas


@pytest.fixture()
def workspace(spark, scratch):
    for name, schema in schemas.STORED.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/data/{name}.parquet")
    return f"{scratch}/data"


def add_rows(spark, folder, reactions, commands):
    for name, frame in zip(("reaction_events", "slash_commands"), synthetic.frames(spark, reactions, commands)):
        frame.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def values(changes, known=None):
    known = dict(known or {})
    for r in changes.collect():
        key = r.table_name, r.row_key, r.column_name
        assert r.old_value == known.get(key)
        known[key] = r.new_value
    return known


def test_changes_add_up_over_calls(spark, workspace, scratch):
    reactions, commands = synthetic.make_logs(seed=31)
    for row in reactions + commands:  # in order, as late rows count from their arrival
        row["ts"] = synthetic.START + datetime.timedelta(minutes=5 * (row["seq"] - 1000))
    early = lambda rows: [r for r in rows if r["seq"] <= 1900]
    late = lambda rows: [r for r in rows if r["seq"] > 1900]
    store = f"{scratch}/store"
    add_rows(spark, workspace, early(reactions), early(commands))
    known = values(updates.store_updates(spark, workspace, store))
    assert updates.store_updates(spark, workspace, store).count() == 0
    add_rows(spark, workspace, late(reactions), late(commands))
    last = updates.store_updates(spark, workspace, store)
    known = values(last, known)
    assert known == values(updates.store_updates(spark, workspace))

    changed = {r.day for r in last.where("table_name = 'stored_daily_activity'").select(F.substring_index("row_key", "|", -1).alias("day")).collect()}
    days = spark.read.parquet(f"{store}/stored_daily_activity")
    newest = days.agg(F.max("run")).first()[0]
    assert {str(r.activity_date) for r in days.where(F.col("run") == newest).select("activity_date").distinct().collect()} == changed
    assert changed < {str(r.activity_date) for r in days.select("activity_date").distinct().collect()}


def test_an_unfinished_call_leaves_the_state(spark, workspace, scratch, monkeypatch):
    reactions, commands = synthetic.make_logs(seed=32, n_reactions=80, n_commands=20)
    add_rows(spark, workspace, reactions, commands)
    store = f"{scratch}/store"
    with monkeypatch.context() as broken:
        broken.setattr(updates, "changes", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            updates.store_updates(spark, workspace, store)
    first = values(updates.store_updates(spark, workspace, store))
    assert first and first == values(updates.store_updates(spark, workspace))
