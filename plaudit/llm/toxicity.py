"""Toxicity of texts by how well two dictionaries compress them.

Both Zstandard dictionaries hold the same ordinary text. One adds words and starts of words that
are typical of toxic texts, the other as many zeros. A window that the first compresses better
than the second holds something toxic. Starts stand for whole families of compounds and
inflected forms, of which each single word may be rare. How often that happens, and how clearly, is turned into
a probability by weights calibrated on texts that the dictionaries have not seen.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

WINDOW_BYTES = 96
#: Labelled texts learnt from at most, of each label.
SAMPLE_TEXTS = 4_000
#: Share of the sample that makes the dictionaries; the rest calibrates.
DICTIONARY_SHARE = 0.7
#: With more ordinary text, more of what is toxic finds a match there too.
ORDINARY_BYTES, EXCERPT_CHARS = 60_000, 700
#: Characters of the starts of words that are counted; shorter words count whole.
START_CHARS = range(4, 17)
#: Texts whose starts are counted together before the counts are passed on.
COUNTED_TEXTS = 100
#: A typical start begins so many times as many words of a toxic text as of another, in at least
#: so many toxic texts. No share of them is asked for, so those of a rare language count too.
TYPICAL_RATIO, TYPICAL_TEXTS = 4, 5
#: Least log-likelihood ratio of a typical start. Half of it would do if words fell independently,
#: but they come in clusters.
SURPRISE = 60
#: Bytes saved in a window from which it counts towards each of the shares.
STEPS = (1, 3, 5, 7)


def _compressor(dictionary: bytes):
    parameters = zstandard.ZstdCompressionParameters(
        window_log=18, hash_log=16, chain_log=17, search_log=4, min_match=5, strategy=zstandard.STRATEGY_LAZY2,
        write_content_size=0, write_checksum=0, write_dict_id=0)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters).compress


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = ()

    def scorer(self):
        """A function from a text to its probability to be toxic."""
        measure, weights = self.measure(), np.array(self.weights)
        return lambda text: float(1 / (1 + math.exp(-np.clip(measure(text) @ weights, -500, 500))))

    def measure(self):
        """A function from a text to what its windows save, as numbers to be weighted."""
        plain, toxic = _compressor(self.ordinary), _compressor(self.toxic)

        def measured(text: str | None) -> np.ndarray:
            data = (text or "").encode().lower()
            windows = [data[i : i + WINDOW_BYTES] for i in range(0, max(len(data), 1), WINDOW_BYTES)]
            saved = np.array([len(plain(w)) - len(toxic(w)) for w in windows])
            shares = [math.sqrt((saved >= step).mean()) for step in STEPS]
            return np.array([1, min(saved.max(), 12), *shares, math.log(len(saved)), saved.mean()])

        return measured


def _starts(text: str) -> Counter:
    """How many distinct words of a text have each start."""
    return Counter(start for word in set(text.lower().split()) for start in {word[:k] for k in START_CHARS})


def _count_starts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each start the toxic texts that have it, and its words in toxic and in other texts.
    A start comes once for every COUNTED_TEXTS texts with it, so that a task holds few."""
    for batch in (whole.slice(i, COUNTED_TEXTS) for whole in batches for i in range(0, whole.num_rows, COUNTED_TEXTS)):
        texts, words = Counter(), (Counter(), Counter())
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            starts = _starts(text.as_py())
            words[toxic].update(starts)
            texts.update(starts.keys() if toxic else ())
        found = list(words[0].keys() | words[1].keys())
        columns = [pa.array([count[start] for start in found], pa.int64()) for count in (texts, words[1], words[0])]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), *columns], ["start", "texts", "toxic", "clean"])


def _measures(model: ToxicityModel):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = model.measure()
        for batch in batches:
            values = pa.array([measure(text.as_py()).tolist() for text in batch.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), values], ["toxic", "measures"])

    return run


def _typical(counts: Iterable[tuple[str, int, int]], n_toxic: int, n_clean: int) -> list[str]:
    """The typical ones of (start, words in toxic texts, words in others), the most typical last."""
    found = {}
    for start, toxic, clean in counts:
        here, there, all_in_all = toxic / n_toxic, (clean + 0.5) / n_clean, (toxic + clean + 0.5) / (n_toxic + n_clean)
        surprise = 2 * (toxic * math.log(here / all_in_all) + (clean + 0.5) * math.log(there / all_in_all))
        if here > TYPICAL_RATIO * there and surprise >= SURPRISE:
            found[start] = here * math.log(here / there), toxic
    continued = Counter()  # most words that a longer typical start has
    for start, (_, words) in found.items():
        for k in range(1, len(start)):
            continued[start[:k]] = max(continued[start[:k]], words)
    return sorted((start for start in found if continued[start] < 0.9 * found[start][1]), key=lambda start: (found[start], start))


def _dictionaries(typical: list[str], excerpts: Iterable[str]) -> ToxicityModel:
    """A model without weights. What is typical of toxic texts is left out of the ordinary text."""
    words = f" {' '.join(typical)} ".encode()
    short, long = [{start for start in typical if (len(start) < START_CHARS[0]) == is_short} for is_short in (True, False)]
    inside = re.compile("|".join(map(re.escape, sorted(long))) or "(?!)")
    ordinary = " ".join(word for text in excerpts for word in text.lower().split() if word not in short and not inside.search(word))
    text = ordinary.encode()[:ORDINARY_BYTES] + b" " * 8
    return ToxicityModel(text + bytes(len(words)), text + words)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> ToxicityModel:
    """Learn from the texts of ``docs`` whose ids have a label ``toxic`` of 0 or 1 in ``labels``;
    nulls are ignored. SAMPLE_TEXTS ids of each label are picked by hash. Their whole texts are
    read on the executors; counts, measures and short excerpts reach the driver. Without texts of both labels every score is one half."""
    rows = labels.where("toxic IN (0, 1)").select(id_col, "toxic")
    order = F.xxhash64(id_col)
    sample = [rows.where(F.col("toxic") == label).orderBy(order, id_col).limit(SAMPLE_TEXTS) for label in (0, 1)]
    # At most twice SAMPLE_TEXTS short rows, so they can be sent to every executor.
    texts = docs.where("text IS NOT NULL").select(id_col, "text")
    excerpts = texts.withColumn("text", F.substring("text", 1, EXCERPT_CHARS))
    found = excerpts.join(F.broadcast(sample[0].union(sample[1])), id_col).orderBy(order, "text").limit(2 * SAMPLE_TEXTS).collect()
    picked = [[row for row in found if row.toxic == label] for label in (0, 1)]
    cuts = [math.ceil(len(part) * DICTIONARY_SHARE) for part in picked]
    clean, toxic = [part[:cut] for part, cut in zip(picked, cuts)]
    if not clean or not toxic:
        return ToxicityModel(b" " * 8, b" " * 8, (0.0,) * (4 + len(STEPS)))

    def whole(part: Iterable) -> DataFrame:
        ids = docs.sparkSession.createDataFrame(sorted({(row[id_col], int(row.toxic)) for row in part}), ids_schema)
        return texts.join(F.broadcast(ids), id_col).select("text", "toxic")

    ids_schema = StructType([docs.schema[id_col], StructField("toxic", IntegerType())])
    counts = whole(clean + toxic).mapInArrow(_count_starts, "start string, texts long, toxic long, clean long")
    counts = counts.groupBy("start").agg(*(F.sum(name).alias(name) for name in ("texts", "toxic", "clean")))
    often = counts.where((F.col("texts") >= TYPICAL_TEXTS) & (F.col("toxic") / len(toxic) > TYPICAL_RATIO * F.col("clean") / len(clean)))
    typical = _typical(often.select("start", "toxic", "clean").collect(), len(toxic), len(clean))
    model = _dictionaries(typical, (row.text for row in clean))

    learnt = {row[id_col] for row in clean + toxic}
    rest = [row for part, cut in zip(picked, cuts) for row in part[cut:] if row[id_col] not in learnt]
    measured = whole(rest).mapInArrow(_measures(model), "toxic int, measures array<double>").limit(2 * SAMPLE_TEXTS).collect() if rest else []
    rest = sorted((row.measures, row.toxic) for row in measured)
    # Either label weighs as much as it has rows in all, not in the sample.
    shares = {row.toxic: row["count"] for row in rows.groupBy("toxic").count().collect()}
    values, labels = np.array([x for x, _ in rest]).reshape(len(rest), -1), np.array([y for _, y in rest])
    weights = np.array([shares[y] / max(1, (labels == y).sum()) for y in labels])
    return ToxicityModel(model.ordinary, model.toxic, tuple(_logistic(values, labels, weights / weights.mean()).tolist() if len(rest) else (0.0,) * (4 + len(STEPS))))


def _logistic(values: np.ndarray, labels: np.ndarray, rows: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    scale = np.abs(values).max(axis=0) + 1e-9
    x, w = values / scale, np.zeros(values.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (rows * (labels - p)) - ridge * w
        w += np.linalg.solve((x * (rows * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w / scale


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability to be toxic. The whole text counts; null counts as empty.
    Every row is scored, repeated ones too; an earlier column ``score_col`` is replaced."""
    docs = docs.drop(score_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            scores = pa.array([scorer(text.as_py()) for text in batch.column(text_col)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score_col])

    return docs.mapInArrow(run, docs.withColumn(score_col, F.lit(0.0)).schema)
