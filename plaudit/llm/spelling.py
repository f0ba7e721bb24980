"""Groups of words that are spelling variants of each other.

Two words are near if one inserted, deleted or replaced character leads from one to the other.
As sets of letters they then differ in at most two elements. Such pairs are found by partition
and enumeration: the letters of the alphabet are dealt into PARTS parts, a difference touches at
most two of them, so for some choice of the other parts both words agree in all letters of these.
Every choice gives a word one signature, and near words share at least one. A signature keeps its
letters in the order of the word, as the change moves none of them; that tells anagrams apart.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.sources.workspace import land

#: More parts give longer signatures, so fewer words meet in vain, but more of them.
PARTS, DIFFERENCES = 6, 2

# Letters by how common they are in European languages, so that parts get about equal shares.
_LETTERS = "etaoinshrdlcumwfgypbvkjxqz" + "".join(map(chr, range(0xC0, 0x100)))


def words_of(texts: DataFrame, text_col: str = "text", min_letters: int = 7) -> DataFrame:
    """One row with column ``word`` for every run of at least ``min_letters`` Latin letters in the
    texts, with A-Z in lower case. A null or empty text has none. The text is left out, other
    columns stay, and one named ``word`` is replaced."""
    lowered = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lowered, F.lit(f"[a-z\\u00C0-\\u00FF]{{{min_letters},}}+"), F.lit(0))
    return texts.select(*(c for c in texts.columns if c not in (text_col, "word")), F.explode(runs).alias("word"))


def group_spellings(words: DataFrame, word_col: str = "word", min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Lead every word to the spelling that it most likely stands for.

    ``words`` has a row for each time that a word occurs; those of at least ``min_letters``
    characters that occur ``min_count`` times give one row each: ``word``, its count ``n``,
    ``n_near`` near words, ``form``, the most frequent of them (the first in code-point order
    among equals) if it is at least ``ratio`` times as frequent, its count ``form_n``, and
    ``root``, where following the forms ends, the word itself without one. Null words and other
    columns are left out; no words give an empty table.
    """
    word = F.col(word_col)
    counts = land(words.where(F.length(word) >= min_letters).groupBy(word.alias("word")).agg(F.count("*").alias("n"))
                  .where(F.col("n") >= min_count), "words")
    pairs = near_words(counts)
    sides = pairs.select("word", "other", "other_n").union(pairs.select("other", "word", "n"))
    best = sides.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    led = F.coalesce(-F.col("best.less") >= ratio * F.col("n"), F.lit(False))
    forms = land(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(led, F.col("best.other")).alias("form"), F.when(led, -F.col("best.less")).alias("form_n")), "forms")
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_words(counts: DataFrame) -> DataFrame:
    """Every pair of near words once, with their counts: word < other, n, other_n. ``counts`` has
    each ``word`` once, with its ``n``."""
    signed = counts.select(F.explode(F.array(*_signatures())).alias("signature"), "word", "n")
    others = signed.select("signature", F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = (F.col("word") < F.col("other")) & (F.abs(F.length("word") - F.length("other")) <= 1) & (F.levenshtein("word", "other", 1) == 1)
    return signed.join(others, (signed.signature == others.signature) & near).select("word", "other", "n", "other_n").distinct()


def _signatures() -> list:
    """A hash for every choice of parts. Characters outside the alphabet belong to the first."""
    found = []
    for number, kept in enumerate(combinations(range(PARTS), PARTS - DIFFERENCES)):
        letters = {inside: "".join(c for k, c in enumerate(_LETTERS) if (k % PARTS in kept) == inside) for inside in (True, False)}
        removed = f"[{letters[False]}]" if 0 in kept else f"[^{letters[True]}]"
        found.append(F.xxhash64(F.lit(number), F.regexp_replace("word", removed, "")))
    return found


def _roots(forms: DataFrame) -> DataFrame:
    """Where each word with a form ends. Every round doubles the steps taken at once; a form is
    more frequent than its word, so the steps run in no circle."""
    steps = land(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not steps.where("moved").isEmpty():
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = land(steps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return steps.select("word", "root")
