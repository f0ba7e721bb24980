"""The corpus operators applied to whole tables of a folder, one function for each job."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.llm import bpe, near_texts, near_vectors, passages, quality, repeats, secrets, sentence_pieces, toxicity, warc, whitening
from plaudit.sources.workspace import land, work_folder


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page once per payload, and list the records as the archives hold them."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    path = work_folder(spark, "archives")
    warc.write_archives(pages, path, id_col="page_id", url_col="url", payload_col="html")
    records = warc.read_archives(spark, path)
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenize every document, decode it again, and list digests of both. ``tokenizer`` is a
    file, by default word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    definition = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text()
    encoded = bpe.encode_texts(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), definition)
    digests = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return bpe.decode_ids(digests, definition).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def piece_digests(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Encode every document as pieces, decode it again, and list digests of both. ``model`` is a
    file, by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    pieces = Path(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()
    encoded = sentence_pieces.encode_texts(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), pieces)
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                             F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "ids")
    return sentence_pieces.decode_ids(digests, pieces).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that stand elsewhere too."""
    found = repeats.without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _fold(folds: int) -> Column:
    """The fold of a document, fixed by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def _scored(frame: DataFrame, held_out: Column, score: Column) -> DataFrame:
    return frame.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document to be toxic; a fifth of the labels is held out."""
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit(docs, labels.where(_fold(5) != 0))
    return _scored(toxicity.score(docs, model), _fold(5) == 0, F.col("score"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document to be of good quality; a third of the labels is held out."""
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), spark.read.parquet(f"{folder}/labels.parquet")
    measured = land(quality.text_statistics(docs), "statistics")
    model = quality.fit(measured.join(labels.where(_fold(3) != 1).select("doc_id", F.col("quality").alias("label")), "doc_id"))
    return _scored(measured, _fold(3) == 1, model.score())


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_texts.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=85)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = secrets.find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    places = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    counted = found.select("doc_id", *[count(rule.kind).alias(f"n_{rule.kind}") for rule in secrets.RULES], places.alias("spans"))
    return counted.withColumn("base_sha256", F.sha2("spans", 256))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items in windows of ten words."""
    found = passages.find_passages(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    exact = F.filter("passages", lambda p: p["exact"])
    items = F.sort_array(F.array_distinct(F.transform(exact, lambda p: p["item_id"].cast("string"))))
    near = F.array_distinct(F.transform("passages", lambda p: p["item_id"]))
    rows = found.select("doc_id", "n_words", passages.words_covered(exact).alias("n_hit"), items.alias("items"), F.size(near).alias("n_near"))
    return rows.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                       (F.col("n_near") - F.size("items")).cast("long").alias("n_near_items"))


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 16) -> DataFrame:
    """Whiten all embeddings; a row for every component of a vector. Entries count in steps of a
    64th, moved up to be positive, so that sums are exact."""
    points = whitening.fixed_point(spark.read.parquet(f"{folder}/embeddings.parquet"), "embedding", steps=64, zero=1_000_000)
    rows = whitening.whiten(points, "vec_id", "embedding", components)
    return rows.select("vec_id", F.posexplode("whitened").alias("place", "whitened"), "explained", "n", "deviation", "identity_error").select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), "n", F.col("deviation").cast("long").alias("deviation"), "whitened",
        F.col("explained")[F.col("place")].alias("explained"), "identity_error")
