"""The facts of one workspace, derived lazily from its logs.

``Recognition`` wraps the raw logs (optionally cut at ``as_of``) and exposes every derived
fact as a cached DataFrame property, so one job builds each fact once and Spark can reuse
its shuffles. Nothing here triggers an action.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import cached_property
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.config import DEFAULT, RecognitionConfig
from plaudit.functions.calendar import ts_literal
from plaudit.operators import counters, crossings, filters, ledger, settings, streaks
from plaudit.sources.logs import read_log


@dataclass
class Recognition:
    reactions: DataFrame
    commands: DataFrame
    home_opens: DataFrame | None = None
    config: RecognitionConfig = DEFAULT
    as_of: datetime | None = None

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        config: RecognitionConfig = DEFAULT,
        as_of: datetime | None = None,
        with_home_opens: bool = False,
    ) -> "Recognition":
        return cls(
            reactions=read_log(spark, folder, "reaction_events"),
            commands=read_log(spark, folder, "slash_commands"),
            home_opens=read_log(spark, folder, "home_opens") if with_home_opens else None,
            config=config,
            as_of=as_of,
        )

    def at(self, as_of: datetime | None) -> "Recognition":
        """The same logs seen at another moment."""
        return Recognition(self.reactions, self.commands, self.home_opens, self.config, as_of)

    def _cut(self, df: DataFrame) -> DataFrame:
        if self.as_of is None:
            return df
        return df.filter(F.col("ts") <= ts_literal(self.as_of))

    # -- facts -----------------------------------------------------------------------------

    @cached_property
    def tracked(self) -> DataFrame:
        return filters.tracked_reactions(self._cut(self.reactions), self.config)

    @cached_property
    def adds(self) -> DataFrame:
        return filters.accepted_adds(self.tracked)

    @cached_property
    def removals(self) -> DataFrame:
        return filters.accepted_removals(self.tracked)

    @cached_property
    def kudos(self) -> DataFrame:
        return filters.kudos(self._cut(self.commands))

    @cached_property
    def settings_actions(self) -> DataFrame:
        return filters.settings_actions(self._cut(self.commands))

    @cached_property
    def leaderboard_requests(self) -> DataFrame:
        return filters.leaderboard_requests(self._cut(self.commands), self.config)

    @cached_property
    def ledger(self) -> DataFrame:
        return ledger.ledger(self.adds, self.removals, self.kudos)

    # Counters drop copies of a reaction inside their own (key, slice) partitions, so they
    # read the reaction log without the separate de-duplicating shuffle.

    @cached_property
    def counted_tracked(self) -> DataFrame:
        return filters.tracked_reactions(self._cut(self.reactions), self.config, distinct=False)

    @cached_property
    def counted_adds(self) -> DataFrame:
        return filters.accepted_adds(self.counted_tracked)

    @cached_property
    def counted_removals(self) -> DataFrame:
        return filters.accepted_removals(self.counted_tracked)

    @cached_property
    def counted_ledger(self) -> DataFrame:
        return ledger.ledger(self.counted_adds, self.counted_removals, self.kudos)

    # -- counters ----------------------------------------------------------------------------

    @cached_property
    def message_counts(self) -> DataFrame:
        return counters.message_counts(self.counted_adds, self.counted_removals, self.config)

    @cached_property
    def message_history(self) -> DataFrame:
        return counters.message_count_history(self.counted_adds, self.counted_removals, self.config)

    @cached_property
    def message_owners(self) -> DataFrame:
        return crossings.message_owners(self.counted_adds)

    def user_counts(self, grain: str) -> DataFrame:
        return counters.user_counts(self.counted_ledger, grain, config=self.config)

    def _counts_between(self, grain: str, start: date, end: date) -> DataFrame:
        """Period counts from the days ``start`` to ``end`` (exclusive) alone. Every period is
        counted on its own, so only these days are read: the range reaches the scans."""
        low, high = (ts_literal(datetime.combine(day, time(), ZoneInfo(self.config.zone))) for day in (start, end))
        rows = self.counted_ledger.filter((F.col("ts") >= low) & (F.col("ts") < high))
        return counters.user_counts(rows, grain, config=self.config)

    def counts_of_month(self, year: int, month: int) -> DataFrame:
        return self._counts_between("month", date(year, month, 1), date(year + month // 12, month % 12 + 1, 1))

    def counts_of_week(self, monday: date) -> DataFrame:
        return self._counts_between("week", monday, monday + timedelta(days=7))

    @cached_property
    def all_time_counts(self) -> DataFrame:
        return self.user_counts("all")

    @cached_property
    def monthly_counts(self) -> DataFrame:
        return self.user_counts("month")

    @cached_property
    def weekly_counts(self) -> DataFrame:
        return self.user_counts("week")

    @cached_property
    def user_history(self) -> DataFrame:
        return counters.user_count_history(self.counted_ledger, self.config)

    @cached_property
    def streaks(self) -> DataFrame:
        return streaks.streaks(self.counted_ledger, self.config)

    # -- ordered state -----------------------------------------------------------------------

    @cached_property
    def settings_history(self) -> DataFrame:
        return settings.settings_history(self.settings_actions, config=self.config)

    @cached_property
    def current_settings(self) -> DataFrame:
        return settings.current_settings(self.settings_history)

    @cached_property
    def threshold_crossings(self) -> DataFrame:
        return crossings.threshold_crossings(self.message_history, self.message_owners, self.config)

    @cached_property
    def milestone_crossings(self) -> DataFrame:
        return crossings.milestone_crossings(self.user_history, self.config)

    @cached_property
    def dm_gate(self) -> DataFrame:
        return settings.dm_gate(self.threshold_crossings, self.settings_history, self.config)


_FACTS = ("adds", "removals", "kudos", "settings_actions")


def land_facts(r: Recognition, out_dir: str) -> Recognition:
    """Write the shared facts once and return a Recognition that reads them back."""
    spark = r.reactions.sparkSession
    for name in _FACTS:
        getattr(r, name).write.mode("overwrite").parquet(f"{out_dir}/facts/{name}")
    landed = Recognition(r.reactions, r.commands, r.home_opens, r.config, r.as_of)
    for name in _FACTS:
        landed.__dict__[name] = spark.read.parquet(f"{out_dir}/facts/{name}")
    landed.__dict__["counted_adds"] = landed.adds
    landed.__dict__["counted_removals"] = landed.removals
    return landed
