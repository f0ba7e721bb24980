"""As-of lookup: for each probe row, the latest fact row of the same key ordered before it.

Order is (ts, seq); ``seq`` is unique across logs, so no fact and probe tie. Like the floored
counter, the lookup is split into time slices so that one hot key never lands in one task:

1. facts and probes shuffle together by (key, slice); an ordered window carries the last
   fact forward inside each slice;
2. each (key, slice) keeps only its last fact; a window over these few rows per key carries
   the last fact of all earlier slices;
3. probes that saw no fact in their own slice take the carried value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.config import DEFAULT, RecognitionConfig
from plaudit.functions import calendar


def asof_lookup(
    facts: DataFrame,
    probes: DataFrame,
    keys: list[str],
    values: list[str],
    config: RecognitionConfig = DEFAULT,
) -> DataFrame:
    """``probes`` with ``values`` taken from the last fact of the same key before each probe.

    ``facts`` needs the key columns, ``ts``, ``seq`` and ``values``; ``probes`` needs the key
    columns, ``ts`` and ``seq`` and keeps all its other columns. A probe with no earlier fact
    gets nulls. Keep probes narrow and join wide payloads back afterwards: each lookup reads
    its probes twice, so feeding one lookup's output into the next grows the plan quickly.
    """
    return asof_lookup_many([(facts, values)], probes, keys, config)


def asof_lookup_many(
    fact_sets: list[tuple[DataFrame, list[str]]],
    probes: DataFrame,
    keys: list[str],
    config: RecognitionConfig = DEFAULT,
) -> DataFrame:
    """Several as-of lookups on the same keys in one pass: each fact set carries its own
    values forward independently, sharing one shuffle, window and join."""
    payload = [c for c in probes.columns if c not in (*keys, "ts", "seq")]
    slice_of = calendar.time_slice(F.col("ts"), config.slice_seconds)
    structs = [F.struct(*values) for _, values in fact_sets]
    names = [f"_v{i}" for i in range(len(fact_sets))]
    empty = [F.lit(None).cast(facts.select(st).schema[0].dataType) for (facts, _), st in zip(fact_sets, structs)]
    rows = []
    for i, (facts, values) in enumerate(fact_sets):
        rows.append(facts.select(
            *keys, "ts", "seq",
            *[(F.struct(*values) if j == i else empty[j]).alias(names[j]) for j in range(len(names))],
            *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in payload],
            F.lit(False).alias("_probe"),
        ))
    rows.append(probes.select(*keys, "ts", "seq", *[e.alias(n) for e, n in zip(empty, names)],
                              *payload, F.lit(True).alias("_probe")))
    both = rows[0]
    for more in rows[1:]:
        both = both.unionByName(more)
    both = both.withColumn("_slice", slice_of)
    local = (
        Window.partitionBy(*keys, "_slice").orderBy("ts", "seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = both.select(
        *keys, "ts", "seq", "_slice", "_probe", *payload,
        *[F.last(n, ignorenulls=True).over(local).alias(f"_l{n}") for n in names],
    ).filter(F.col("_probe"))

    # One row per (key, slice) holding facts or probes: each fact set's last fact there, if any.
    slices = both.groupBy(*keys, "_slice").agg(
        *[F.max_by(n, F.when(F.col(n).isNotNull(), F.struct("ts", "seq"))).alias(f"_s{n}") for n in names]
    )
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(
        *keys, "_slice", *[F.last(f"_s{n}", ignorenulls=True).over(earlier).alias(f"_c{n}") for n in names]
    )
    resolved = found.join(carried, [*keys, "_slice"], "left")
    out = [F.coalesce(F.col(f"_l{n}"), F.col(f"_c{n}")).alias(n) for n in names]
    resolved = resolved.select(*keys, "ts", "seq", *payload, *out)
    return resolved.select(
        *keys, "ts", "seq", *payload,
        *[F.col(n)[v].alias(v) for n, (_, values) in zip(names, fact_sets) for v in values],
    )
