"""Encoding and decoding against the SentencePiece library itself."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from metrolens.llm import pieces, queries


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def test_all_documents(spark, data_root, library):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        expected = []
        for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect():
            ids = library.encode(r["text"] or "", add_eos=True)
            digests = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids))]
            expected.append((r["doc_id"], len(ids), *digests))
        assert sorted(map(tuple, queries.piece_tokens(spark, data_dir).collect())) == sorted(expected)


def test_mixed_characters_and_pieces(model, library):
    own, rng = pieces.Pieces(model), random.Random(4)
    letters = "aaabcdeehlnorst  \t\n0123ééñß漢字한글😀\x00▁.,<>/"
    texts = ["".join(rng.choices(letters, k=rng.randrange(30))) for _ in range(5000)]
    texts += ["".join(rng.choices(own.texts, k=rng.randrange(1, 6))) for _ in range(5000)]
    texts += [" " * n for n in range(70)] + ["", "▁", "<0x41></s>", "a" * 5000 + " " * 3000 + "ab" * 5000]
    for text in texts:
        ids = library.encode(text, add_eos=True)
        assert own.encode(text).tolist() == ids and own.decode(np.array(ids)) == library.decode(ids), text


def test_any_ids_decode_alike(model, library):
    own, rng = pieces.Pieces(model), random.Random(5)
    for _ in range(5000):
        ids = rng.choices([0, 1, 2, 35, 229, 264, 28705, rng.randrange(3, 259), rng.randrange(32000)], k=rng.randrange(8))
        assert own.decode(np.array(ids, int)) == library.decode(ids), ids


def test_odd_rows(spark, model):
    rows = [(1, None, "x"), (1, "", "x"), (None, "a b", None), (3, "a b", "x"), (3, "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    back = pieces.decode(pieces.encode(docs, model), model)
    assert back.columns == ["doc_id", "tokens", "text"]
    assert sorted(((r["doc_id"], r["text"]) for r in back.collect()), key=str) == [
        (1, ""), (1, ""), (3, "a b"), (3, "a b"), (None, "a b")]
    assert pieces.encode(docs.limit(0), model).count() == 0
    assert pieces.decode(spark.createDataFrame([(1, None)], "doc_id long, tokens array<int>"), model).first()[2] is None


def test_other_models_are_refused(model):
    from sentencepiece import sentencepiece_model_pb2

    spec = sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(model)
    spec.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError):
        pieces.Pieces(spec.SerializeToString())
