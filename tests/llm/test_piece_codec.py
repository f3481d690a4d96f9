"""The codec against the library that defines the encoding, and round trips."""

import hashlib
import os
import random
import time

import pytest
import sentencepiece

from wahlstrom.llm import piece_codec
from wahlstrom.llm.piece_codec import MODEL_FILE, PieceCodec, encode_texts, token_digests

PARTS = ["a", "the", " ", "  ", "\n", "é", "日", "\t", "▁", "\x00", "😀", "ing", "0", "\r", "==", "ﬁ", "　", ".", "tion,", " " * 15, " " * 31, "It's"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def test_same_ids_and_text_as_the_library(model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    with open(model_file, "rb") as file:
        codec = PieceCodec(file.read(), cached_words=50)
    source = random.Random(4)
    for _ in range(3000):
        text = "".join(source.choices(PARTS, k=source.randint(0, 15)))
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text), repr(text)
        assert codec.decode(ids) == library.decode(ids.tolist()), repr(text)


def test_odd_rows(spark, model_file):
    texts = [None, "", "word", "word", "x" * 200_000, "a b " * 50_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, decoded int")
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    found = {r.doc_id: r for r in token_digests(encode_texts(docs, model_file)).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode_texts(docs.limit(0), model_file).count() == 0


def test_long_runs_of_blanks_take_linear_time(model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    with open(model_file, "rb") as file:
        codec = PieceCodec(file.read())
    for count in [*range(200), 8_001, 100_000]:
        for text in (" " * count + "word", "a" + " " * count, " " * count + "\n" + " " * count + "日"):
            assert codec.encode(text).tolist() == library.encode(text), (count, text[-5:])
    start = time.process_time()
    codec.encode(" " * 1_000_000)
    assert time.process_time() - start < 5


def test_many_new_words_take_little_more_time_than_in_the_library(model_file, monkeypatch):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    with open(model_file, "rb") as file:
        codec = PieceCodec(file.read())
    monkeypatch.setattr(piece_codec, "WORDS_AT_ONCE", 50_000)
    source = random.Random(6)
    syllables = ["".join(source.choices("aeiounrstlhd", k=source.randint(1, 3))) for _ in range(60)] + ["7", "é", "日", "😀"]
    texts = [" ".join("".join(source.choices(syllables, weights=[50] * 60 + [1] * 4, k=source.randint(3, 6))) for _ in range(400)) for _ in range(500)]
    texts[3:3] = ["", "  two\n \n", "x" * 100 + " y"]
    codec.encode_all(texts[:250])
    start = time.process_time()
    ids = codec.encode_all(texts[250:])
    middle = time.process_time()
    expected = library.encode(texts[250:])
    end = time.process_time()
    assert ids.to_pylist() == expected
    assert codec.decode_all(ids).to_pylist() == texts[250:]
    ids = codec.encode_all(texts[:250])
    assert ids.to_pylist() == library.encode(texts[:250])
    assert codec.decode_all(ids).to_pylist() == [library.decode(x) for x in ids.to_pylist()]
    assert middle - start < 5 * (end - middle)
