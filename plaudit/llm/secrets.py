"""Secrets in texts, found through an inverted index of trigrams.

Each rule's pattern is turned into a Boolean query over trigrams that every match must hold.
The index stores which documents hold the trigrams asked for. Intersecting its postings leaves
few documents to verify with the pattern itself; a rule without mandatory trigrams reads all.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.sources.workspace import land

#: More alternatives than this end a literal run.
MOST_ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What every match of ``pattern`` holds, in lower case: of each entry at least one set of
    trigrams as a whole. Empty if no trigram is mandatory."""
    return _needs(re._parser.parse(pattern))


def _needs(nodes) -> list[list[frozenset[str]]]:
    needs, run = [], {""}

    def close() -> None:
        if all(len(text) >= 3 for text in run):
            sets = {frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in run}
            needs.append(sorted((a for a in sets if not any(b < a for b in sets)), key=sorted))

    for node in nodes:
        choices = _choices(*node)
        if choices is not None and len(run) * len(choices) <= MOST_ALTERNATIVES:
            run = {a + b for a, b in product(run, choices)}
            continue
        close()
        run = {""}
        name, value = str(node[0]), node[1]
        if name == "SUBPATTERN":
            needs += _needs(value[-1])
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT") and value[0]:
            needs += _needs(value[2])
    close()
    return needs


def _choices(op, value) -> set[str] | None:
    """All texts that a part of a pattern can match, if they are few."""
    name = str(op)
    if name == "LITERAL":
        return {chr(value).lower()}
    if name == "AT":
        return {""}
    if name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
        return {chr(code).lower() for _, code in value}
    if name == "SUBPATTERN":
        return _joined(value[-1])
    if name == "BRANCH":
        parts = [_joined(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if name == "MAX_REPEAT" and value[:2] == (0, 1):
        once = _joined(value[2])
        return None if once is None else once | {""}
    return None


def _joined(nodes) -> set[str] | None:
    texts = {""}
    for node in nodes:
        choices = _choices(*node)
        if choices is None or len(texts) * len(choices) > MOST_ALTERNATIVES:
            return None
        texts = {a + b for a, b in product(texts, choices)}
    return texts


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, id) for each of the trigrams that a text holds in any case."""
    lowered = texts.select("id", F.lower("text").alias("lowered"))
    held = F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams])
    return lowered.select(F.explode(F.array_compact(held)).alias("trigram"), "id")


def candidates(index: DataFrame, queries: dict[str, list[list[frozenset[str]]]]) -> DataFrame:
    """(id, kinds): documents whose trigrams satisfy the queries of these kinds."""
    held = index.groupBy("id").agg(F.collect_set("trigram").alias("held"))

    def holds(query: list[list[frozenset[str]]]) -> Column:
        every = F.lit(True)
        for choices in query:
            some = F.lit(False)
            for trigrams in choices:
                wanted = F.array(*map(F.lit, sorted(trigrams)))
                some = some | (F.size(F.array_except(wanted, "held")) == 0)
            every = every & some
        return every

    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(kind)) for kind, q in queries.items()]))
    return held.select("id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """The matches of a rule: the texts between matches give their places."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def add(found: Column, part: Column) -> Column:
        start = found["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        spans = F.when(F.length(part["value"]) >= rule.least, F.concat(found["spans"], F.array(span))).otherwise(found["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda found: found["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``spans``: an array of (start, rank, end, kind) by start, then
    by the order of the rules.

    Places count code points, the end is exclusive. Matches of one rule are the leftmost ones
    that don't overlap; those that fail its length are dropped, not tried again. A null or
    empty text has no spans. Rows that share an id, or have none, are each searched on their own.
    Other columns stay, but one named ``spans`` is replaced.
    """
    docs = docs.drop("spans")
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    asked = sorted({t for query in queries.values() for choices in query for trigrams in choices for t in trigrams})
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if asked:
        index = land(trigram_index(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), asked), "trigrams")
        found = land(candidates(index, queries), "candidates").withColumnRenamed("id", "found_id")
        # Merged whatever the size, so that a plan tried on a little data is the one for much.
        rows = rows.join(found.hint("merge"), F.col("id").eqNullSafe(F.col("found_id")), "left")
    else:
        rows = rows.withColumn("kinds", F.lit(None).cast("array<string>"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    each = []
    for order, rule in enumerate(rules):
        worth = F.array_contains("kinds", rule.kind) if rule.kind in queries else F.col("text").rlike(rule.pattern)
        each.append(F.when(worth, _spans(F.col("text"), rule, order)).otherwise(none))
    return rows.select("row.*", F.sort_array(F.concat(*each)).alias("spans"))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``mark``."""

    def add(done: Column, span: Column) -> Column:
        gap = F.substr(text, done["at"] + 1, span["start"] - done["at"])
        fresh = F.struct(F.concat(done["text"], gap, F.lit(mark)).alias("text"), span["end"].alias("at"))
        inside = F.struct(done["text"].alias("text"), F.greatest(done["at"], span["end"]).alias("at"))
        return F.when(span["start"] >= done["at"], fresh).otherwise(inside)

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, add, lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1))))
