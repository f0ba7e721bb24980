"""Pieces of texts against the sentencepiece library, on whole documents and on texts made up to
be awkward: runs of spaces, unknown characters, very long words, pieces written out."""

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from plaudit.llm import queries, sentence_pieces

ODD = [None, "", " ", "   ", "one", "one", "▁▁ a▁b", "<s> <unk> </s> <0x0A>", "\n\n\tx\r\n", "日本語 é é 😀", "a\x00b",
       "w" * 5_000, "no spaces,just;marks." * 300, "x " * 3_000, " leading and trailing  "]


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


def test_odd_texts_equal_the_library(spark, model, library):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices("  ▁aeth\n.,é日", k=rng.randrange(50))) for _ in range(500)]
    # Extra columns, one of them named like the result.
    rows = spark.createDataFrame([(i, text, "old", 1) for i, text in enumerate(texts)], "id long, text string, ids string, n long")
    encoded = sentence_pieces.encode_texts(rows, model)
    assert encoded.columns == ["id", "n", "ids"]
    found = {r.id: list(r.ids) for r in encoded.collect()}
    assert found == {i: library.encode(text or "") for i, text in enumerate(texts)}
    decoded = {r.id: r.text for r in sentence_pieces.decode_ids(encoded, model).collect()}
    assert decoded == {i: library.decode(ids) for i, ids in found.items()}


def test_any_ids_decode_like_the_library(model, library):
    rng, own = random.Random(6), sentence_pieces.PieceBpe(model)
    for _ in range(3_000):  # bytes that form no character, control pieces, spaces at the start
        ids = [rng.choice([rng.randrange(270), rng.randrange(32_000)]) for _ in range(rng.randrange(9))]
        assert own.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_differences_finds_only_wrong_rows(spark, model, library):
    rows = [(1, "good text", library.encode("good text")), (2, "good text", [5]), (3, None, None), (4, "", [7])]
    found = sentence_pieces.differences(spark.createDataFrame(rows, "id long, text string, ids array<int>"), model)
    assert sorted(r.id for r in found.collect()) == [2, 4]


def test_whole_documents(spark, data_dir, library):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in queries.piece_digests(spark, folder).collect()}
    ids = {i: library.encode(text) for i, text in texts.items()}
    assert found == {i: (len(x), digest(",".join(map(str, x))), digest(library.decode(x))) for i, x in ids.items()}


def test_no_texts(spark, model):
    none = spark.createDataFrame([], "id long, text string")
    assert sentence_pieces.decode_ids(sentence_pieces.encode_texts(none, model), model).collect() == []
