"""Benchmark passages in training texts, found through a positional inverted index.

The index stores where the rarest words of each benchmark window stand in the corpus. Shifting
each place by the word's offset in the window gives the window's start, so intersecting the
shifted lists leaves few places. Those are compared with the text word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.sources.workspace import land

#: Consecutive words that count as a passage.
WINDOW = 10
#: Words of a window that are looked up, rarest first.
ANCHORS = 2
#: A proximity match holds this share of a window's words, each at most SLOP words out of place.
NEAR_SHARE, SLOP = 0.8, 3
#: Benchmark text up to this size is sent to every executor; more is joined by shuffling.
BROADCAST_BYTES = 32 << 20

_PASSAGES = "array<struct<start:int,end:int,item_id:bigint,exact:boolean>>"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of any other non-ASCII characters, A-Z as a-z."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0))


def item_words(items: DataFrame, width: int) -> DataFrame:
    """(item_id, terms, size): the words of every item that has any, and how many make a window;
    an item of fewer words than ``width`` is one window."""
    split = items.select("item_id", words(F.col("text")).alias("terms")).where(F.size("terms") > 0)
    return split.withColumn("size", F.least(F.size("terms"), F.lit(width)))


def item_windows(split: DataFrame) -> DataFrame:
    """(item_id, window, terms) for every window of an item, with its own words only."""
    starts = F.sequence(F.lit(0), F.size("terms") - F.col("size"))
    cut = F.transform(starts, lambda at: F.struct(at.alias("window"), F.slice("terms", at + 1, F.col("size")).alias("terms")))
    return split.select("item_id", F.explode(cut).alias("cut")).select("item_id", "cut.window", "cut.terms")


def find_passages(docs: DataFrame, items: DataFrame, width: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``n_words`` and ``passages``: an array of (start, end, item_id,
    exact) in words, the end exclusive.

    ``items`` has item_id and text. An exact passage is a window of an item, word for word. A
    proximity match has the window's rarest words in place and NEAR_SHARE of its words within
    SLOP words of it. Null and empty texts have no words; items without words match nothing.
    Rows that share an id, or have none, are each compared on their own. Other columns stay, but
    ones named like the new ones are replaced.
    """
    items, docs = items.select("item_id", "text"), docs.drop("n_words", "passages")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    small = F.broadcast if size <= BROADCAST_BYTES else lambda frame: frame
    split = land(item_words(items, width), "items")
    windows = land(item_windows(split), "windows")
    # Texts are split once; two texts under one id are told apart by their hash.
    version = F.xxhash64(text_col)
    texts = land(docs.select(F.col(id_col).alias("id"), version.alias("version"), words(F.col(text_col)).alias("words")), "words")

    # How often each benchmark word stands in the corpus.
    terms = split.select(F.explode("terms").alias("word")).distinct()
    seen = texts.select(F.explode("words").alias("word")).join(small(terms), "word").groupBy("word").count()

    # The rarest words of every window that the corpus has at all, with their offset in it.
    placed = windows.select("item_id", "window", F.posexplode("terms").alias("offset", "word"))
    first = placed.groupBy("item_id", "window", "word").agg(F.min("offset").alias("offset"))
    rare = first.join(land(seen, "frequencies"), "word").groupBy("item_id", "window").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("count", "word", "offset"))), 1, ANCHORS).alias("rarest"))
    anchors = land(rare.select("item_id", "window", F.size("rarest").alias("asked"), F.posexplode("rarest").alias("rank", "term"))
                   .select("item_id", "window", "asked", "rank", "term.word", "term.offset"), "anchors")

    postings = texts.select("id", F.posexplode("words").alias("place", "word"))
    index = land(postings.join(small(anchors.select("word").distinct()), "word"), "postings")

    starts = index.join(small(anchors), "word").withColumn("start", F.col("place") - F.col("offset")).where("start >= 0")
    hits = starts.groupBy("id", "item_id", "window", "start", "asked").agg(F.bit_or(F.expr("shiftleft(1, rank)")).alias("met"))
    aligned = hits.where("met = shiftleft(1, asked) - 1").groupBy("id", "item_id", (F.col("start") - F.col("window")).alias("shift"))
    aligned = aligned.agg(F.collect_set("window").alias("windows"))
    # Of an item, a text gets the words from the first to the last window proposed for it.
    base = F.array_min("windows")
    needed = F.slice("terms", base + 1, F.array_max("windows") - base + F.col("size"))
    proposed = aligned.join(small(split.distinct()), "item_id").groupBy("id").agg(
        F.collect_list(F.struct("item_id", needed.alias("terms"), "size", base.alias("base"), "shift", "windows")).alias("proposed"))

    # Merged whatever the size, so that a plan tried on a little data is the one for much.
    proposed = land(proposed, "proposed").withColumnRenamed("id", "found_id").hint("merge")
    counted = texts.select("id", "version", F.coalesce(F.size("words"), F.lit(0)).cast("long").alias("n_words")).distinct()
    counted = counted.join(proposed, F.col("id").eqNullSafe(F.col("found_id")), "left").select(
        F.col("id").alias("found_id"), F.col("version").alias("found_version"), "n_words", "proposed")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col(id_col).alias("id"), version.alias("version"), F.col(text_col).alias("text"))
    rows = rows.join(counted.hint("merge"), F.col("id").eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version")))
    # Only texts with something proposed are split again.
    rows = rows.select("row", "n_words", "proposed", F.when(F.col("proposed").isNotNull(), words(F.col("text"))).alias("words"))
    return rows.select("row.*", "n_words", F.coalesce(_verified(F.col("words"), F.col("proposed")), F.array().cast(_PASSAGES)).alias("passages"))


def _verified(text: Column, proposed: Column) -> Column:
    """Compare the proposed windows with the words of the text."""

    def windows_of(item: Column) -> Column:
        def passage(window: Column) -> Column:
            start = item["shift"] + window
            asked = F.slice(item["terms"], window - item["base"] + 1, item["size"])
            around = F.slice(text, F.greatest(start + 1 - SLOP, F.lit(1)), item["size"] + 2 * SLOP)
            near = F.size(F.array_intersect(asked, around)) >= NEAR_SHARE * F.size(F.array_distinct(asked))
            exact = F.slice(text, start + 1, item["size"]) == asked
            return F.struct(start.alias("start"), (start + item["size"]).alias("end"), item["item_id"].alias("item_id"),
                            exact.alias("exact"), near.alias("near"))

        return F.transform(item["windows"], passage)

    found = F.filter(F.flatten(F.transform(proposed, windows_of)), lambda p: p["exact"] | p["near"])
    return F.sort_array(F.transform(found, lambda p: F.struct(*[p[c].alias(c) for c in ("start", "end", "item_id", "exact")])))


def words_covered(passages: Column) -> Column:
    """The number of words inside any of the passages, which are in order of their start."""

    def add(seen: Column, passage: Column) -> Column:
        fresh = F.greatest(F.lit(0), passage["end"] - F.greatest(passage["start"], seen["until"]))
        return F.struct((seen["words"] + fresh).alias("words"), F.greatest(seen["until"], passage["end"]).alias("until"))

    none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("until"))
    return F.aggregate(passages, none, add, lambda seen: seen["words"]).cast("long")
