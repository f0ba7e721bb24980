"""Comparing the members of groups with each other when a group may be too large for a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.sources.workspace import land

KEYS = ["group", "lo", "hi"]


def block_pairs(members: DataFrame, size: int) -> DataFrame:
    """Deal (group, id) rows out so that any two members of a group meet once in a task.

    A group is cut into parts of about ``size`` members, and every two parts meet as block
    (lo, hi); ``upper`` marks rows of part hi where the two differ. Groups of one are left out.
    """
    counts = land(members.groupBy("group").agg(F.count("*").alias("n")).where("n > 1"), "groups")
    dealt = members.join(counts, "group").withColumn("parts", F.ceil(F.col("n") / size).cast("int"))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.select("group", "id", F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi"),
                        (F.col("part") > F.col("other")).alias("upper"))


def compare_blocks(rows: DataFrame, compare: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Call ``compare`` with the rows of each block."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _runs(batches):
            if len(block) > 1 and (found := compare(block)) is not None:
                yield found

    return rows.repartition(*KEYS).sortWithinPartitions(*KEYS).mapInArrow(run, schema)


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The runs of consecutive rows that are equal in KEYS."""
    held: list[pa.RecordBatch] = []
    key = None
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in KEYS])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if held and key != (key := tuple(keys[:, a])):
                yield pa.Table.from_batches(held)
                held = []
            key = tuple(keys[:, a])
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what is connected among n members. ``linked(i, others)`` tells which
    of the others are linked with i; no member is asked about others it is connected with."""
    links, free = [], np.arange(n)
    while len(free):
        queue, free = [int(free[0])], free[1:]
        while queue and len(free):
            i = queue.pop()
            hit = linked(i, free)
            links += [(i, int(j)) for j in free[hit]]
            queue += free[hit].tolist()
            free = free[~hit]
    return links


def within_reach(block: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
    """Whether the block's task is to compare row i with the others: all in a block of one
    part, only those of the other part in a block of two."""
    upper = block.column("upper").to_numpy()
    if not upper.any():
        return lambda i, others: np.ones(len(others), bool)
    return lambda i, others: upper[others] != upper[i]
