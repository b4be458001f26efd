"""Pieces against SentencePiece's own unigram search, and exact round trips."""

import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as formats

from relform.llm import pieces


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary(pieces.default_vocabulary())


TEXTS = [
    "Hello  world", " leading and trailing ", "", "\n\n a\tb\r\n", "ünïcödé été", "日本語 テキスト 𝔘𝔫𝔦 😀😀",
    "x" * 500, "    ", "The quick brown fox jumps over the lazy dog.", "\x00\x01 control",
]


def random_texts(count):
    rng = random.Random(8)
    letters = "etaoin shrdlu  ETAOIN.,\n éñß漢😀0123"
    return ["".join(rng.choices(letters, k=rng.randint(0, 80))) for _ in range(count)]


def test_equals_sentencepiece_unigram(vocabulary):
    """The same pieces and scores in a file of the unigram kind, read by the library itself."""
    model = formats.ModelProto()
    with open(pieces.default_vocabulary(), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = formats.TrainerSpec.UNIGRAM
    for piece, score in zip(model.pieces, vocabulary.scores):
        piece.score = float(score)
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = TEXTS + random_texts(400)
    own = vocabulary.encode([t.encode() for t in texts]).to_pylist()
    total = lambda ids: sum(vocabulary.scores[k] for k in ids)
    for text, ids in zip(texts, own):
        expected = library.encode(text)
        # Equal scores may be reached by different pieces.
        assert ids == expected or abs(total(ids) - total(expected)) < 1e-3, text


def test_trie_finds_exactly_its_pieces():
    words = {w.encode(): k for k, w in enumerate(["a", "ab", "abc", "b", "bcd", "é", "zz"])}
    trie = pieces.build_trie(words)

    def find(key):
        node = 0
        for byte in key:
            below = trie.base[node] + byte
            if trie.check[below] != node:
                return None
            node = below
        return trie.piece[node]

    assert {w: find(w) for w in words} == words
    assert [find(w) for w in (b"c", b"abcd", b"zzz")] == [None] * 3
    assert [find(w) for w in (b"bc", b"z")] == [-1, -1]


def test_round_trip(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(pieces, "BLOCK_BYTES", 1000)
    texts = [None, *TEXTS, *random_texts(200), "word " * 100_000]
    texts.append(texts[5])
    df = spark.createDataFrame(list(enumerate(texts)), "piece_ids int, text string")
    got = df.withColumn("ids", pieces.encode("text", vocabulary)).withColumn("back", pieces.decode("ids", vocabulary))
    for row in got.collect():
        assert row.back == row.text
        assert (row.ids is None) == (row.text is None)
    assert got.limit(0).collect() == []


def test_small_search_tables_give_the_same_pieces(vocabulary, monkeypatch):
    texts = [t.encode() for t in TEXTS]
    whole = vocabulary.encode(texts)
    monkeypatch.setattr(pieces, "BLOCK_CELLS", 50)
    assert vocabulary.encode(texts) == whole
