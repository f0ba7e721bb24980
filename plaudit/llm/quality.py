"""Text quality by a sparse ensemble of rules over statistics.

Small trees are grown on statistics of labelled texts. Every path in them is a rule, a
conjunction of comparisons. A lasso logistic regression keeps the few rules that matter, and
these become one Spark column expression that scores any table with the same statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm import words
from plaudit.sources.workspace import land

#: Labelled rows learnt from, about, picked by hash.
SAMPLE_ROWS = 50_000
TREES, DEPTH, LASSO = 12, 3, 0.001

_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".!?", "commas": b",;:", "lines": b"\n",
            "symbols": b"#$%&*+/<=>@[\\]^_`{|}~", "marks": b"!?"}
STATISTICS = ["bytes", "words", "word_bytes", "distinct_share", "repeat_share", *(f"{name}_share" for name in _CLASSES)]
_MEMBERS = np.zeros((256, len(_CLASSES)))
for _k, _letters in enumerate(_CLASSES.values()):
    _MEMBERS[list(_letters), _k] = 1


def _statistics(hashes: np.ndarray, text: bytes) -> list[float]:
    n, size = max(len(hashes), 1), max(len(text), 1)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _MEMBERS / size
    repeats = (hashes[1:] == hashes[:-1]).sum()
    return [len(text), len(hashes), len(text) / n, len(np.unique(hashes)) / n, repeats / n, *shares]


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the text replaced by STATISTICS of all of it. Null counts as empty. Repeated
    rows stay, and so do other columns, unless they are named like a statistic."""
    others = [c for c in docs.columns if c != text_col and c not in STATISTICS]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows = batch.column(text_col), []
            for first, hashes, cuts in words.documents(texts):
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    rows.append(_statistics(hashes[a:b], (texts[first + k].as_py() or "").encode()))
            columns = np.array(rows, float).reshape(-1, len(STATISTICS)).T
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *map(pa.array, columns)], [*others, *STATISTICS])

    return docs.mapInArrow(run, docs.select(*others, *[F.lit(0.0).alias(s) for s in STATISTICS]).schema)


#: A comparison: (statistic, whether it is to be above the value, value).
Comparison = tuple[str, bool, float]


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules, each a conjunction of comparisons, with their weights."""

    rules: tuple[tuple[Comparison, ...], ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self) -> Column:
        """The probability of label 1 as an expression over STATISTICS."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights):
            total = total + F.when(_holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _holds(rule: tuple[Comparison, ...]) -> Column:
    every = F.lit(True)
    for name, above, value in rule:
        every = every & ((F.col(name) > value) if above else (F.col(name) <= value))
    return every


def tree_rules(description: str) -> list[tuple[Comparison, ...]]:
    """All paths from a root to a node, out of a forest's printed trees."""
    path, found = [], {}
    for line in description.splitlines():
        if step := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            # A tree's first comparison is indented by four spaces, each further one by one more.
            path = path[: len(step[1]) - 4] + [(STATISTICS[int(step[2])], step[3] == ">", float(step[4]))]
            found[tuple(sorted(set(path)))] = None
    return list(found)


def fit(labelled: DataFrame) -> RuleEnsemble:
    """Learn from rows of STATISTICS and ``label`` (0 or 1; others are ignored). Without rows of
    both labels every score is one half."""
    rows = labelled.where("label IN (0, 1)").withColumn("label", F.col("label").cast("double"))
    counts = {row.label: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleEnsemble((), (), 0.0)
    share = min(1.0, SAMPLE_ROWS / sum(counts.values()))
    sample = land(rows.where(F.pmod(F.xxhash64(*STATISTICS), F.lit(1_000_000)) < share * 1_000_000), "labelled-statistics")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featuresCol="values").fit(
        sample.select("label", array_to_vector(F.array(*STATISTICS)).alias("values")))
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleEnsemble((), (), float(np.log(counts[1.0] / counts[0.0])))
    held = sample.select("label", array_to_vector(F.array(*[_holds(rule).cast("double") for rule in rules])).alias("held"))
    model = LogisticRegression(featuresCol="held", elasticNetParam=1.0, regParam=LASSO, maxIter=60, standardization=False).fit(held)
    kept = [(rule, float(w)) for rule, w in zip(rules, model.coefficients) if w]
    return RuleEnsemble(tuple(r for r, _ in kept), tuple(w for _, w in kept), float(model.intercept))
