"""Index search against a plain scan of every document for every benchmark run."""

import hashlib
import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from relform.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_scan(docs, items, window=10):
    result = []
    for doc_id, text in docs:
        doc, hit, found = words(text), set(), set()
        for item_id, item_text in items:
            item = words(item_text)
            width = min(window, len(item))
            runs = {tuple(item[k : k + width]) for k in range(len(item) - width + 1)} if item else ()
            for k in range(len(doc) - width + 1 if runs else 0):
                if tuple(doc[k : k + width]) in runs:
                    hit.update(range(k, k + width))
                    found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        result.append((doc_id, len(doc), len(hit), len(found), digest, bool(hit)))
    return result


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(4)
    vocabulary = ["The", "of", "à", "x1", "a", "b", *(f"w{k}" for k in range(60))]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(k, text(rng.randint(1, 40))) for k in range(25)]
    items += [(30, None), (31, "..."), (32, "the of a, the OF a the of a the of a"), (2, items[2][1])]
    docs = [(0, None), (1, ""), (2, "the of a " * 30), (3, "?!")]
    for k in range(4, 120):
        passage = words(rng.choice(items[:25])[1])
        cut = rng.randint(0, len(passage) // 2)
        docs.append((k, text(rng.randint(0, 30)) + " " + ", ".join(passage[cut:]) + "\n" + text(rng.randint(0, 30))))
    docs.append(docs[-1])
    return docs, items


def frames(spark, tables):
    docs, items = tables
    return (
        spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item_id string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )


@pytest.mark.parametrize("block_words, pass_words", [(1_000_000, 1_000_000), (150, 100)])
def test_equals_plain_scan(spark, tables, monkeypatch, block_words, pass_words):
    monkeypatch.setattr(decontamination, "PASS_WORDS", pass_words)
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    docs, benchmark = frames(spark, tables)
    got = decontamination.contamination(docs, benchmark).collect()
    assert sorted(map(tuple, got)) == sorted(plain_scan(*tables))
    assert 20 < sum(row.contaminated for row in got) < len(got)


def test_blocks_split_at_their_word_limit():
    ids = decontamination.words_of("Ünï-code's 12\tA_b".encode())
    assert [w.decode() for w in ids] == ["Ünï", "code", "s", "12", "a", "b"]


def test_a_block_takes_little_memory():
    tracemalloc.start()
    text = decontamination.words_of(b" ".join(b"w%d" % (k % 5000) for k in range(decontamination.BLOCK_WORDS)))
    decontamination.index_block(0, [pa.array([1])], [text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6


def test_slack_finds_shifted_words(spark):
    item = "one two three four five six seven eight nine ten"
    texts = [item, item.replace("five", "five extra"), item.replace("three four", "four three"), "one two three", item[4:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    index = decontamination.build_index(docs.coalesce(1))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    exact = decontamination.search(index, benchmark).collect()
    near = decontamination.search(index, benchmark, slack=1).collect()
    assert {r.place for r in exact} == {0}
    assert {r.place for r in near} == {0, 1, 2}


def test_empty_tables(spark, tables):
    docs, benchmark = frames(spark, tables)
    assert decontamination.contamination(docs.limit(0), benchmark).count() == 0
    clean = decontamination.contamination(docs, benchmark.limit(0)).collect()
    assert len(clean) == len(tables[0]) and not any(row.contaminated for row in clean)
