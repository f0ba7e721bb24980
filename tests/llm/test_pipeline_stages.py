"""The stages of the corpus pipeline on small documents made up for the test. Two texts share an
id, one row is repeated, and extra columns are named like those that the stages work with."""

import hashlib
import random

import pytest

import corpus_pipeline
from plaudit.llm import bpe, passages, queries

EXTRA = {"spans": "a", "score": "b", "passages": "c", "others": "d", "number": "e", "ids": "f", "n_words": "g"}
COLUMNS = "doc_id long, text string, n_chars long, " + ", ".join(f"{name} string" for name in EXTRA)


def sentence(seed, n=60):
    return " ".join(random.Random(seed).choices([f"word{k}" for k in range(2_000)], k=n))


@pytest.fixture(scope="module")
def docs_of(spark):
    def make(rows):
        return spark.createDataFrame([(i, text, len(text or ""), *EXTRA.values()) for i, text in rows], COLUMNS)

    return make


def test_near_duplicates_are_told_apart_by_text(spark, docs_of):
    copied, other = sentence(1), sentence(2)
    docs = docs_of([(1, copied), (2, copied), (2, other), (3, other + " end"), (4, sentence(3)), (4, sentence(3)), (5, None), (6, ""), (6, "")])
    left = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    texts = sorted(r.text or "" for r in left.collect())
    assert len(texts) == 6 and texts[:3] == ["", "", ""]
    assert copied in texts and sentence(3) in texts and (other in texts) != (other + " end" in texts)
    assert {tuple(r[3:]) for r in left.collect()} == {tuple(EXTRA.values())}


def test_only_long_benchmark_passages_remove_documents(spark, docs_of, scratch):
    item = sentence(4, 30)
    spark.createDataFrame([(1, item), (2, "word7"), (3, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    inside = " ".join(item.split()[5:15])
    docs = docs_of([(1, f"word7 {inside.upper()} word7"), (1, "word7 alone"), (2, " ".join(item.split()[5:14])), (3, None)])
    left = corpus_pipeline.without_benchmark_passages(spark, docs, scratch)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in left.collect()) == sorted([(1, "word7 alone"), (2, " ".join(item.split()[5:14])), (3, "")])


def test_secrets_are_masked(spark, docs_of):
    # The key is made up for the test.
    docs = docs_of([(1, "my password = hunter2hunter2 ok"), (1, "nothing"), (2, None)])
    left = corpus_pipeline.without_secrets(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text or "", r.n_chars) for r in left.collect()) == [
        (1, "my [secret] ok", 14), (1, "nothing", 7), (2, "", 0)]


def test_toxic_texts_go_and_others_stay(spark, docs_of, scratch):
    rng = random.Random(7)
    mild, rude = [f"calm{k}" for k in range(300)], ["grobnak", "zurkled", "vexpood"]  # rude words made up for the test
    rows, labels = [], []
    for i in range(600):
        words = rng.choices(mild, k=60)
        if i % 4 == 0:
            words[5::6] = rng.choices(rude, k=len(words[5::6]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = docs_of([*rows, (1_000, None)])
    left = corpus_pipeline.without_toxic_texts(spark, docs, scratch)
    kept = {r.doc_id for r in left.collect()}
    assert left.columns == docs.columns
    assert len(kept & {i for i, toxic in labels if not toxic}) >= 445 and len(kept & {i for i, toxic in labels if toxic}) <= 8


def test_a_very_long_item_equals_brute_force(spark, scratch):
    item = sentence(8, 100_000).split()
    items = {1: item, 2: sentence(9, 12).split(), 3: ["word1", "word2"], 4: []}
    texts = {1: item[50_000:50_040] + ["x"] + item[10:25], 2: item[:9], 3: ["word1", "word2", *items[2], "word1"], 4: sentence(10, 3_000).split(), 5: []}
    spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in queries.benchmark_passages(spark, scratch).collect()}
    windows = {i: {tuple(w[k:k + 10]) for k in range(max(1, len(w) - 9))} for i, w in items.items() if w}
    for doc, words in texts.items():
        hit, seen = set(), set()
        for i, wanted in windows.items():
            size = min(10, len(items[i]))
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in wanted:
                    hit.update(range(k, k + size))
                    seen.add(str(i))
        assert found[doc] == (len(words), len(hit), len(seen), hashlib.sha256(",".join(sorted(seen)).encode()).hexdigest())


def test_ids_go_to_the_decoder_once(spark, scratch, monkeypatch):
    given = []
    decode = bpe.decode_ids
    monkeypatch.setattr(bpe, "decode_ids", lambda encoded, *rest, **more: given.append(encoded.columns) or decode(encoded, *rest, **more))
    found = corpus_pipeline.tokens(spark, spark.createDataFrame([(1, "Two words"), (2, None)], "doc_id long, text string"), scratch)
    assert given == [["doc_id", "ids", "n_tokens"]]
    assert [(r.doc_id, len(r.ids) // 4 == r.n_tokens, r.text) for r in found.orderBy("doc_id").collect()] == [(1, True, "two</w> words</w>"), (2, True, "")]
