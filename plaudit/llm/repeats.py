"""Remove passages that stand more than once in a corpus, by sorting suffixes.

Suffix sorting brings equal passages next to each other. To spread it over a cluster, every
window of the asked length is keyed by the smallest hash of the shorter strings inside it: equal
windows have equal keys, so only windows under a key that recurs can repeat, and each key can be
sorted apart. Equal stretches of text are counted first and sorted once. Suffixes are sorted by
the difference-cover method: those starting at two of every three places by their first three
letters, recursively, then the rest by one letter and the rank of what follows, then merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm import words
from plaudit.sources.workspace import land

#: Bytes of a passage that counts as repeated.
LENGTH = 400
#: Bytes sorted in one go. Keys with more are settled by fingerprints of single windows.
SORTED_BYTES = 500_000

_LETTERS = np.random.default_rng(41).integers(1, 1 << 63, (2, 256), dtype=np.uint64)

_STRETCHES = "id long, version int, key long, content long, start int, size int, times int"


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order. Letters are integers of 1 or more, under 2**20."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.concatenate([text.astype(np.int64), [0, 0, 0]])
    # A place past the end closes the first third where it would be cut short.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    triples = (s[sample] << 40) | (s[sample + 1] << 20) | s[sample + 2]
    order = np.argsort(triples, kind="stable")
    names = np.empty(len(sample), np.int64)
    names[order] = np.cumsum(np.concatenate([[1], np.diff(triples[order]) != 0]))
    if names.max() < len(sample):
        order = suffix_array(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)

    order = sample[order]
    order = order[order < n]
    zeros = np.arange(0, n, 3)
    zeros = zeros[np.argsort((s[zeros] << 20) | rank[zeros + 1], kind="stable")]
    one, two = order[order % 3 == 1], order[order % 3 == 2]
    before = np.searchsorted((s[one] << 20) | rank[one + 1], (s[zeros] << 20) | rank[zeros + 1])
    pair = lambda at: (s[at] << 40) | (s[at + 1] << 20) | rank[at + 2]
    before += np.searchsorted(pair(two), pair(zeros))
    merged = np.empty(n, np.int64)
    places = before + np.arange(len(zeros))
    merged[places] = zeros
    rest = np.ones(n, bool)
    rest[places] = False
    merged[rest] = order
    return merged


def _slide(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbouring values."""
    rows = np.full(-(-len(values) // width) * width, fill, np.uint64)
    rows[: len(values)] = values
    rows = rows.reshape(-1, width)
    ahead, behind = pick.accumulate(rows, axis=1).ravel(), pick.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def _sums(data: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = words._power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * up[: len(data)], out=sums[1:])
    return sums, down


def _hashes(data: np.ndarray, length: int, letters: np.ndarray) -> np.ndarray:
    """Hashes of all strings of one length."""
    sums, down = _sums(data, letters)
    return words.mix((sums[length:] - sums[:-length]) * down[: len(sums) - length])


def _stretches_of(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same key: (key, content, start, size, times). ``times`` is how
    often the key's string stands in the text, told once for each key."""
    short = length // 2
    inside = length - short + 1
    strings = _hashes(data, short, _LETTERS[0])
    keys = _slide(strings, inside, np.minimum, np.iinfo(np.uint64).max)
    starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    ends = np.concatenate([starts[1:], [len(keys)]])
    around = np.zeros(inside - 1, np.uint64)
    smallest = strings[_slide(np.concatenate([around, keys, around]), inside, np.maximum, 0) == strings]
    named, counts = np.unique(smallest, return_counts=True)
    key, first = np.unique(keys[starts], return_index=True)
    times = np.zeros(len(starts), np.int32)
    times[first] = counts[np.searchsorted(named, key)]
    sums, down = _sums(data, _LETTERS[1])
    content = words.mix((sums[ends + length - 1] - sums[starts]) * down[starts])
    return keys[starts].view(np.int64), content.view(np.int64), starts, ends - starts, times


def _stretches(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, row, version in zip(batch.column("text"), batch.column("id"), batch.column("version")):
                data = np.frombuffer(text.as_py() or b"", np.uint8)
                if len(data) >= length:
                    key, content, start, size, times = _stretches_of(data, length)
                    ids = pa.array([row.as_py()] * len(key), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(np.full(len(key), version.as_py(), np.int32)), pa.array(key), pa.array(content),
                         *(pa.array(x.astype(np.int32)) for x in (start, size, times))],
                        ["id", "version", "key", "content", "start", "size", "times"])

    return run


def _intervals(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _repeated(stretches: list[bytes], length: int) -> list[np.ndarray]:
    """Which windows of each stretch stand anywhere else in the stretches."""
    ends = np.cumsum([len(s) + 1 for s in stretches])
    text = np.frombuffer(b"\0".join(stretches) + b"\0", np.uint8).astype(np.int64) + 2
    text[ends - 1] = 1
    order = suffix_array(text)
    room = np.repeat(ends, np.diff(ends, prepend=0)) - 1 - np.arange(len(text))
    order = order[room[order] >= length]
    marked = np.zeros(len(text), bool)
    if len(order) > 1:
        windows = np.lib.stride_tricks.sliding_window_view(text.astype(np.uint16), length)
        for i in range(0, len(order) - 1, 4096):
            a, b = order[i : i + 4097][:-1], order[i : i + 4097][1:]
            equal = (windows[a] == windows[b]).all(axis=1)
            marked[a[equal]] = marked[b[equal]] = True
    return [marked[end - len(s) - 1 : end - length] for s, end in zip(stretches, ends)]


def _sort(length: int):
    """Sort the suffixes of whole keys, as many at once as fit."""

    def flush(held: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        rows = [(k, c, z, a, b) for (k, c, z, _), marked in zip(held, _repeated([h[3] for h in held], length)) for a, b in zip(*_intervals(marked))]
        columns = np.array(rows, np.int64).reshape(-1, 5).T
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0]), pa.array(columns[1]), *(pa.array(x.astype(np.int32)) for x in columns[2:])], ["key", "content", "size", "a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total, last = [], 0, None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "content", "size", "bytes"))):
                if row[0] != last and total > SORTED_BYTES:
                    yield flush(held)
                    held, total = [], 0
                held.append(row)
                total, last = total + len(row[3]) + 1, row[0]
        if held:
            yield flush(held)

    return run


def _windows(length: int):
    """Two hashes of every window of a stretch, for keys too large to sort."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, content, size, text in zip(*(batch.column(c).to_pylist() for c in ("key", "content", "size", "bytes"))):
                data = np.frombuffer(text, np.uint8)
                one, two = (_hashes(data, length, letters).view(np.int64) for letters in _LETTERS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(size, key)), pa.array(np.full(size, content)), pa.array(np.full(size, size, np.int32)),
                     pa.array(np.arange(size, dtype=np.int32)), pa.array(one), pa.array(two)], ["key", "content", "size", "a", "one", "two"])

    return run


def _cut(length: int):
    """Remove what the windows of a text's intervals cover."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, intervals in zip(batch.column("text"), batch.column("intervals")):
                data = text.as_py() or b""
                edge = np.zeros(len(data) + 1, np.int64)
                for interval in intervals.as_py() or ():
                    edge[interval["a"]] += 1
                    edge[interval["b"] + length - 1] -= 1
                covered = np.cumsum(edge)[:-1] > 0
                kept.append(np.frombuffer(data, np.uint8)[~covered].tobytes())
                removed.append(int(covered.sum()))
                spans.append(len(_intervals(covered)[0]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(kept, pa.binary()), pa.array([len(k) + r for k, r in zip(kept, removed)], pa.int64()),
                                              pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["id", "kept", "n_bytes", "n_removed", "n_spans"])

    return run


def without_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, kept, n_bytes, n_removed, n_spans) for every row of ``docs``.

    Texts are compared as UTF-8 bytes. Every byte covered by a string of ``length`` bytes that
    also starts anywhere else, in the same text or another, is removed, all occurrences alike;
    ``kept`` holds the other bytes and n_spans counts the runs removed. Null counts as empty.
    Repeated rows are texts of their own, so each repeats the other. Other columns are not read.
    """
    binary = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.hash(text_col).alias("version"), binary.alias("text"))
    stretches = land(texts.mapInArrow(_stretches(length), _STRETCHES), "stretches")

    # A key whose string stands once in the corpus has nothing that repeats.
    keys = land(stretches.groupBy("key").agg(F.sum("times").alias("n")).where("n > 1").select("key"), "keys")
    recurring = land(stretches.drop("times").join(keys, "key"), "recurring-stretches")
    distinct = land(recurring.groupBy("key", "content", "size").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "version", "start")).alias("at")), "distinct-stretches")

    # Where a key has one stretch and that has copies, its windows all repeat: nothing to sort.
    weight = distinct.groupBy("key").agg(F.sum(F.col("size") + length).alias("bytes_of_key"), F.count("*").alias("kinds"), F.max("copies").alias("most"))
    open_ = distinct.join(land(weight.where("kinds > 1 OR most = 1").drop("kinds", "most"), "open-keys"), "key")
    open_ = open_.select("key", "content", "size", "bytes_of_key", F.col("at.id").alias("id"), F.col("at.version").alias("version"), F.col("at.start").alias("start"))
    same = open_["id"].eqNullSafe(texts["id"]) & (open_["version"] == texts["version"])
    cut = F.substring("text", F.col("start") + 1, F.col("size") + length - 1)
    shown = land(open_.join(texts.hint("merge"), same).select("key", "content", "size", "bytes_of_key", cut.alias("bytes")).dropDuplicates(["key", "content", "size"]), "stretch-texts")

    sortable = shown.where(F.col("bytes_of_key") <= SORTED_BYTES).repartition("key").sortWithinPartitions("key")
    by_sort = sortable.mapInArrow(_sort(length), "key long, content long, size int, a int, b int")
    large = shown.where(F.col("bytes_of_key") > SORTED_BYTES).mapInArrow(
        _windows(length), "key long, content long, size int, a int, one long, two long")
    twice = land(large.groupBy("one", "two").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-windows")
    by_window = large.join(twice, ["one", "two"]).select("key", "content", "size", "a", (F.col("a") + 1).alias("b"))
    copied = distinct.where("copies > 1").select("key", "content", "size", F.lit(0).alias("a"), F.col("size").alias("b"))
    repeated = by_sort.union(by_window).union(copied)

    # One row for each stretch, so that copies of it don't multiply its intervals.
    within = repeated.groupBy("key", "content", "size").agg(F.collect_list(F.struct("a", "b")).alias("within"))
    moved = F.transform("within", lambda w: F.struct((F.col("start") + w["a"]).alias("a"), (F.col("start") + w["b"]).alias("b")))
    places = recurring.join(land(within, "repeats"), ["key", "content", "size"]).groupBy("id", "version").agg(
        F.array_distinct(F.flatten(F.collect_list(moved))).alias("intervals"))
    same = texts["id"].eqNullSafe(places["id"]) & (texts["version"] == places["version"])
    marked = texts.join(places.hint("merge"), same, "left").select(texts["id"], texts["text"], "intervals")
    return marked.mapInArrow(_cut(length), "id long, kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("id", id_col)
