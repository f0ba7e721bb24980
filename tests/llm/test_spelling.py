"""Spelling variants against comparing all words with each other."""

import random
from collections import Counter

from plaudit.llm.spelling import group_spellings, words_of


def near(a, b):
    """Whether one inserted, deleted or replaced character makes a into b."""
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def expected(words):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= 7 and n >= 2}
    forms, rows = {}, {}
    for w, n in counts.items():
        others = sorted((v for v in counts if near(w, v)), key=lambda v: (-counts[v], v))
        if others and counts[others[0]] >= 10 * n:
            forms[w] = others[0]
        rows[w] = (forms.get(w), n, len(others), counts.get(forms.get(w)))
    for w, row in rows.items():
        root = w
        while root in forms:
            root = forms[root]
        rows[w] = (row[0], root, *row[1:])
    return rows


def found(frame):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in frame.collect()}


def test_equals_comparing_all_words(spark):
    rng = random.Random(4)
    words = []
    for _ in range(60):
        # Few letters, so that many words are anagrams; some accents and letters of other alphabets.
        base = "".join(rng.choices("etsaéßжн", k=rng.randint(7, 10)))
        words += [base] * rng.choice([2, 30, 400])
        for _ in range(rng.randrange(12)):
            at, kind = rng.randrange(len(base)), rng.randrange(3)
            base = base[:at] + ("" if kind == 0 else rng.choice("etsaéж")) + base[at + (kind < 2):]
            words += [base] * rng.choice([1, 2, 3, 45])
    words += ["abcdefg"] * 300 + ["abcdefgh"] * 30 + ["abcdefghi"] * 3 + ["zzzzzzz"] * 30 + ["xzzzzzz"] * 30 + ["zzzzzzzz"] * 3
    words += [None, None, "", "short"]
    frame = spark.createDataFrame([(w, 5) for w in words], "word string, n long")
    want = expected(words)
    assert want["abcdefghi"][:2] == ("abcdefgh", "abcdefg") and len(want) > 200
    assert found(group_spellings(frame)) == want


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Straßen-Überbau, ÜBERBAU überbau2 abcdef abcdefG", None, "", "x" * 50_000, "d'accord accorder_accorder"]
    rows = words_of(spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id long, text string, word string"))
    assert sorted((r.id, r.word) for r in rows.collect()) == sorted([
        (0, "straßen"), (0, "Überbau"), (0, "Überbau"), (0, "überbau"), (0, "abcdefg"), (3, "x" * 50_000), (4, "accorder"), (4, "accorder")])


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).collect() == []
