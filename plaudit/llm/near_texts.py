"""Near-duplicate texts by MinHash, with odd sketches to verify banded candidates.

Each document's distinct word shingles are sampled by MinHash. Bands of samples propose
candidates. The samples are also folded into a bitmap that keeps the parity of what falls on
each bit: the XOR of two bitmaps holds about one bit for each sample in which they differ, so
its population count estimates high similarities closely. Candidates that pass this estimate
are confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm import words
from plaudit.llm.blocks import block_pairs, compare_blocks, spanning_links, within_reach
from plaudit.llm.components import connected_components
from plaudit.sources.workspace import land

#: 24 bands of 5 samples miss a pair of similarity 0.8 once in 14,000 times, one of 0.85 once in a million.
BANDS, BAND_ROWS = 24, 5
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512
#: How far an estimate may fall below the asked similarity: over four standard deviations.
SLACK = 0.15
#: Members of a part when a group is cut for comparison, by sketches and by full sets.
SKETCH_PART, SET_PART = 256, 128

_FACTORS = np.random.default_rng(8).integers(1, 1 << 63, SAMPLES, dtype=np.uint64) | np.uint64(1)
_SALTS = np.random.default_rng(9).integers(1, 1 << 63, SAMPLES, dtype=np.uint64)

SKETCH_SCHEMA = "id long, n_shingles long, key_1 long, key_2 long, bands array<long>, sketch binary"


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of SAMPLES hash functions over a set."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, np.multiply.outer(shingles[i : i + 4096], _FACTORS).min(axis=0), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The samples folded into SKETCH_BITS bits, each the parity of the samples on it."""
    bits = np.bincount((words.mix(samples ^ _SALTS) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((bits & 1).astype(np.uint8))


def most_odd_bits(similarity: float) -> int:
    """The expected number of bits in which the sketches of two sets of this similarity differ."""
    differing = 2 * SAMPLES * (1 - similarity)
    return math.ceil(SKETCH_BITS * (1 - (1 - 2 / SKETCH_BITS) ** differing) / 2)


def _sketch(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, key_1, key_2, bands, sketches = [], [], [], [], []
            for _, hashes, cuts in words.documents(batch.column("text")):
                for a, b in zip(cuts[:-1], cuts[1:]):
                    found = words.shingles(hashes[a:b], width)
                    samples = min_hashes(found)
                    rows = samples.reshape(BANDS, BAND_ROWS) * words._PLACE[:BAND_ROWS]
                    sizes.append(len(found))
                    key_1.append(found.sum(dtype=np.uint64))
                    key_2.append(words.mix(found).sum(dtype=np.uint64))
                    bands.append(words.mix(rows.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)))
                    sketches.append(odd_sketch(samples).tobytes())
            signed = lambda values: pa.array(np.array(values, np.uint64).view(np.int64))
            offsets = np.arange(0, BANDS * len(sizes) + 1, BANDS, dtype=np.int32)
            flat = signed(np.concatenate(bands) if bands else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), signed(key_1), signed(key_2),
                 pa.ListArray.from_arrays(pa.array(offsets), flat), pa.array(sketches, pa.binary())],
                ["id", "n_shingles", "key_1", "key_2", "bands", "sketch"])

    return run


def _sets(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, cuts in words.documents(batch.column("text")):
                sets = [words.shingles(hashes[a:b], width).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                part = batch.slice(first, len(sets)).drop_columns("text")
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(sets, pa.binary())], [*part.schema.names, "shingles"])

    return run


def _links(block: pa.Table, links: list[tuple[int, int]]) -> pa.RecordBatch | None:
    if not links:
        return None
    ids, (a, b) = block.column("id").to_numpy(), np.array(links).T
    return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])


def _by_sketch(most: int):
    """Connect members whose sketches differ in at most so many bits."""

    def compare(block: pa.Table) -> pa.RecordBatch | None:
        bits, reach = _sketches(block), within_reach(block)
        close = lambda i, others: reach(i, others) & (np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1) <= most)
        return _links(block, spanning_links(len(block), close))

    return compare


def _sketches(block: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(block.column("sketch").to_pylist()), np.uint64).reshape(len(block), -1)


def _by_set(percent: int, most: int):
    """Connect members whose shingle sets have the asked similarity."""

    def compare(block: pa.Table) -> pa.RecordBatch | None:
        bits, reach = _sketches(block), within_reach(block)
        sets = [np.frombuffer(x, np.uint64) for x in block.column("shingles").to_pylist()]
        sizes = np.array([len(x) for x in sets])

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            hit = reach(i, others) & (np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1) <= most)
            hit &= 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
            for k in np.flatnonzero(hit):
                other = sets[others[k]]
                at = np.searchsorted(sets[i], other)
                common = int((sets[i][np.minimum(at, sizes[i] - 1)] == other).sum())
                hit[k] = 100 * common >= percent * (len(other) + sizes[i] - common)
            return hit

        return _links(block, spanning_links(len(block), linked))

    return compare


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Two texts are linked if their sets of ``width``-word shingles have at least ``percent`` per
    cent of their union in common. Words are separated by ASCII white space and A-Z count as
    a-z; a text with fewer words is one shingle. ``component_id`` is the smallest id reachable
    by links, and ``kept`` marks the row that has this id.

    Null, empty and blank texts have no shingles and link with nothing. Rows that share an id
    count as one document, linked if any of them is. A row with a null id is kept and has a
    null component. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    most = most_odd_bits(percent / 100 - SLACK)
    sketched = land(texts.mapInArrow(_sketch(width), SKETCH_SCHEMA), "sketches")

    # Equal sets are one class, so copies never meet each other.
    key = ["key_1", "key_2", "n_shingles"]
    classes = land(sketched.where("n_shingles > 0 AND id IS NOT NULL").groupBy(key).agg(F.min("id").alias("first")), "classes")
    one_each = sketched.join(classes.select(F.col("first").alias("id"), *key), ["id", *key], "left_semi")
    one_each = land(one_each.dropDuplicates(["id", *key]).select("id", "bands", "sketch"), "distinct-sketches")

    banded = one_each.select("id", F.explode("bands").alias("group"))
    dealt = block_pairs(banded, SKETCH_PART).join(one_each.select("id", "sketch"), "id")
    proposed = connected_components(compare_blocks(dealt, _by_sketch(most), "a long, b long"))

    dealt = land(block_pairs(proposed.select(F.col("component").alias("group"), F.col("node").alias("id")), SET_PART), "blocks")
    with_text = dealt.join(one_each.select("id", "sketch"), "id").join(texts.hint("merge"), "id")
    with_sets = with_text.mapInArrow(_sets(width), "id long, group long, lo int, hi int, upper boolean, sketch binary, shingles binary")
    components = connected_components(compare_blocks(with_sets, _by_set(percent, most), "a long, b long"))

    found = classes.join(components.withColumnRenamed("node", "first"), "first", "left")
    found = found.select(*key, F.coalesce("component", "first").alias("component"))
    rows = sketched.select("id", *key).join(found, key, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return rows.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                       F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
