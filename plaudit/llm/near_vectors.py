"""Near-duplicate embeddings: sign hashing proposes, exact cosines decide.

The signs of a vector's products with random hyperplanes are its hash. Similar vectors share
all signs of a table with a known chance, so several tables find nearly all similar pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm.blocks import block_pairs, compare_blocks, spanning_links, within_reach
from plaudit.llm.components import connected_components
from plaudit.sources.workspace import land

#: Chance to find a pair that is just similar enough; closer pairs are found more often.
RECALL = 0.998
#: Vectors that share a hash by chance, on average.
CROWD = 12
PART = 512


def tables_for(rows: int, threshold: float) -> tuple[int, int]:
    """Signs in a hash and number of tables: hashes grow with the number of vectors, so that
    they stay selective, and tables are added to keep RECALL."""
    signs = max(4, round(math.log2(max(rows, 1) / CROWD + 1)))
    both = (1 - math.acos(threshold) / math.pi) ** signs
    return signs, math.ceil(math.log(1 - RECALL) / math.log(1 - both))


def _hashes(signs: int, tables: int):
    weights = 1 << np.arange(signs, dtype=np.int64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            sizes = np.diff(column.offsets.to_numpy())
            flat = column.flatten().to_numpy(zero_copy_only=False)
            starts = np.concatenate([[0], np.cumsum(sizes)])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                vectors = flat[starts[rows][:, None] + np.arange(size)]
                vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                planes = np.random.default_rng(int(size)).standard_normal((size, signs * tables))
                codes = ((vectors @ planes) > 0).reshape(len(rows), tables, signs) @ weights
                offsets = pa.array(np.arange(0, codes.size + 1, tables, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows)), batch.column("copies").take(pa.array(rows)), pa.array(np.full(len(rows), size, np.int32)),
                     pa.array([v.tobytes() for v in vectors], pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(codes.ravel()))],
                    ["id", "copies", "size", "unit", "codes"])

    return run


def _compare(threshold: float):
    """Of a block: for each member the number of vectors linked with it, and links that
    connect what is connected. A pair counts in the first table that proposes it."""

    def compare(block: pa.Table) -> pa.RecordBatch | None:
        unit = np.frombuffer(b"".join(block.column("unit").to_pylist())).reshape(len(block), -1)
        codes = np.stack(block.column("codes").to_pylist())
        table, upper = block.column("table")[0].as_py(), block.column("upper").to_numpy()
        linked = unit @ unit.T >= threshold
        np.fill_diagonal(linked, False)
        if upper.any():
            linked &= upper[:, None] != upper
        a, b = np.nonzero(linked)
        if not len(a):
            return None
        fresh = (codes[a, :table] != codes[b, :table]).all(axis=1)
        ids, copies = block.column("id").to_numpy(), block.column("copies").to_numpy()
        counts = np.bincount(a[fresh], weights=copies[b[fresh]], minlength=len(block)).astype(np.int64)
        some = np.flatnonzero(counts)
        pairs = np.array(spanning_links(len(block), lambda i, others: linked[i, others])).reshape(-1, 2)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([ids[some], ids[pairs[:, 0]]])), pa.array([None] * len(some) + ids[pairs[:, 1]].tolist(), pa.int64()),
             pa.array(np.concatenate([counts[some], np.zeros(len(pairs), np.int64)]))], ["a", "b", "links"])

    return compare


def near_duplicate_vectors(rows: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``rows``.

    Two vectors of one length are linked if their cosine in double precision is at least
    ``threshold``. ``n_links`` counts the others linked directly, ``component_id`` is the
    smallest id reachable, and ``kept`` marks the row with this id. No pair below the threshold
    is linked; one just above it is missed with a chance of 1 - RECALL.

    Vectors that are null, empty, zero or hold null or non-finite components link with nothing.
    A repeated row counts as another vector; a row with a null id has no component, is kept,
    and links with nothing. Other columns are not read.
    """
    vectors = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(sound, F.lit(False)) & F.col("id").isNotNull()
    keyed = land(vectors.select("id", F.when(usable, F.sha2(F.to_json("vector").cast("binary"), 256)).alias("key"), F.when(usable, F.col("vector")).alias("vector")), "vectors")

    # Equal vectors are one class, so copies never meet each other.
    classes = land(keyed.where("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "classes")
    signs, tables = tables_for(classes.count(), threshold)
    one_each = keyed.join(classes.select("key", F.col("first").alias("id"), "copies"), ["key", "id"]).dropDuplicates(["key", "id"])
    hashed = land(one_each.select("id", "copies", "vector").mapInArrow(
        _hashes(signs, tables), "id long, copies long, size int, unit binary, codes array<long>"), "hashes")

    buckets = hashed.select("id", "size", F.posexplode("codes").alias("table", "code"))
    # The table's number stays readable in the group's key.
    group = F.shiftleft(F.xxhash64("size", "code"), 12).bitwiseOR(F.col("table"))
    dealt = block_pairs(buckets.select("id", group.alias("group")), PART)
    dealt = dealt.withColumn("table", F.col("group").bitwiseAND((1 << 12) - 1).cast("int")).join(hashed, "id")
    found = land(compare_blocks(dealt, _compare(threshold), "a long, b long, links long"), "vector-links")

    links = found.where("b IS NULL").groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    components = connected_components(found.where("b IS NOT NULL")).withColumnRenamed("node", "first")
    known = classes.join(links, "first", "left").join(components, "first", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "id")
    return keyed.select("id", "key").join(known, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
