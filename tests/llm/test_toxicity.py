"""Held-out accuracy of the toxicity classifier, and fairness towards groups a text names."""

import random

import pytest

from relform.llm import toxicity

INSULTS = ["rotten", "vile", "dumbish"]  # stand-ins made up for these tests
PLAIN = [f"{a}{b}" for a in ("sun", "sea", "tree", "hill", "road") for b in ("light", "side", "top", "way", "mark")]


@pytest.fixture(scope="module")
def rows():
    """Most texts that name one group are insults, as in collected comments."""
    rng = random.Random(6)
    texts = []
    for k in range(900):
        toxic = k % 3 == 0
        words = rng.choices(PLAIN, k=30)
        if toxic and k % 5:  # the others insult in words that no feature catches
            words[3] = rng.choice(INSULTS)
        if rng.random() < (0.8 if toxic else 0.05):
            words[8] = "Muslims"
        texts.append((k, " ".join(words), int(toxic)))
    return texts


def frames(spark, rows):
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, x) for i, _, x in rows if i % 4], "doc_id long, toxic int")


def test_swapping_groups_removes_false_positives(spark, rows):
    docs, labels = frames(spark, rows)
    neutral = spark.createDataFrame([("Muslims sunlight seaside",), ("sunlight seaside",)], "text string")
    change = {}
    for fairness in (0.0, 10.0):
        weights = toxicity.fit(docs, labels, fairness=fairness)
        first, second = (r[0] for r in neutral.select(toxicity.score(weights, "text")).collect())
        change[fairness] = abs(first - second)
    assert change[0.0] > 0.2
    assert change[10.0] < change[0.0] / 10


def test_held_out_accuracy(spark, rows):
    rows = [(i, t, x) for i, t, x in rows if not x or i % 5]
    docs, labels = frames(spark, rows)
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert all((scores[i] >= 0.7) == x for i, _, x in rows if i % 4 == 0)


def test_odd_rows(spark, rows):
    docs, labels = frames(spark, rows)
    odd = spark.createDataFrame(
        [(None, None, "a"), (1, "", "a"), (1, "", "a"), (2, "VILE " * 100_000, "a")], "doc_id long, text string, score string"
    )
    weights = toxicity.fit(docs, labels)
    got = odd.withColumn("score", toxicity.score(weights, "text")).collect()
    assert [r.score > 0.7 for r in got] == [False, False, False, True]
    for few in (labels.limit(0), labels.where("toxic = 1")):
        assert all(0 <= r.score <= 1 for r in toxicity.toxicity_scores(docs.limit(5), few).collect())
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0


def test_words_of_one_text_are_held_at_a_time():
    taken = []
    texts = (taken.append(t) or t for t in ["the men run", "a sea"])  # made up for this test
    ways = toxicity.swaps([("women", "men")])
    first = next(toxicity.feature_places(texts, {"men": 0, "women": 1}, ways))
    assert first == ([0], [[1], []])
    assert taken == ["the men run"]
