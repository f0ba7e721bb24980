"""Cleaning a text corpus for training, from raw documents to tokens.

Each stage takes (spark, documents, folder) and returns the documents that it leaves, with the
same columns; the last one returns tokens. ``folder`` holds the tables ``labels`` and
``benchmark``. The variable TOKENIZER_DIR names the folder of the tokenizer.

In every stage a null text counts as empty and is kept, rows are judged one by one even if they
share an id, and any further columns pass through, whatever their names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.llm import bpe, near_texts, passages, secrets, toxicity
from plaudit.sources.workspace import land


def _apart(docs: DataFrame) -> DataFrame:
    """Id and text, with all other columns in one, so that no stage's own columns replace them."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", (F.struct(*others) if others else F.lit(0)).alias("others"))


def _together(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*(c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in columns))


def without_toxic_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit(docs, labels)
    return _together(toxicity.score(_apart(docs), model).where("score < 0.5"), docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles, the first in
    the order of the files. Of identical rows one stays, if their text has a word."""
    # Rows are numbered, as different texts may share an id.
    numbered = land(_apart(docs).withColumn("number", F.monotonically_increasing_id()), "numbered")
    dropped = near_texts.near_duplicates(numbered, id_col="number").where("NOT kept").select("number")
    return _together(numbered.join(dropped.hint("merge"), "number", "left_anti"), docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item. Shorter items remove
    nothing, as their few words may stand anywhere."""
    found = passages.find_passages(_apart(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    long = F.exists("passages", lambda p: p["exact"] & (p["end"] - p["start"] >= passages.WINDOW))
    return _together(found.where(~long), docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark; ``n_chars`` then counts the new text."""
    found = secrets.find_secrets(_apart(docs))
    changed = F.size("spans") > 0
    clean = found.withColumn("text", secrets.redacted(F.col("text"), F.col("spans")))
    if "n_chars" in docs.columns:
        length = F.when(changed, F.length("text").cast("long")).otherwise(F.col("others.n_chars"))
        clean = clean.withColumn("others", F.col("others").withField("n_chars", length))
    return _together(clean, docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, their number, and the text that they decode to."""
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    # Written in between, as a task that does both at once has two Python workers.
    encoded = land(bpe.encode_texts(docs, definition).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long")), "encoded")
    return bpe.decode_ids(encoded, definition, keep=True)


STAGES = [
    ("toxicity", without_toxic_texts),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("secrets", without_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
