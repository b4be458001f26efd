"""Held-out accuracy of the quality discriminant and its behaviour on odd input."""

import random

import numpy as np
import pytest

from relform.llm import quality


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: plain sentences are good; symbols, shouting and repetition are not."""
    rng = random.Random(2)
    words = ["the", "river", "and", "house", "of", "green", "walked", "slowly", "über", "évite", "under", "morning"]
    rows = []
    for k in range(600):
        chosen = rng.choices(words, k=rng.randint(20, 300))
        if k % 3:
            text = " ".join(w + "." * (rng.random() < 0.1) for w in chosen).capitalize()
        else:
            spoil = (str.upper, lambda w: w + rng.choice(["$$$", "###"]), lambda w: f"{w} {w} {w} {w}")[k % 9 // 3]
            text = " ".join(map(spoil, chosen))
        rows.append((k, text, int(k % 3 > 0)))
    return rows


def test_held_out_accuracy(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in texts if i % 5], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, labels).collect()}
    held_out = [(scores[i] >= 0.5) == q for i, _, q in texts if i % 5 == 0]
    assert np.mean(held_out) > 0.97


def test_scores_equal_the_density_formula(spark, texts):
    rows = np.array([quality.statistics_of(t.encode()) for _, t, _ in texts])
    label = np.array([q for *_, q in texts])
    measured = spark.createDataFrame(
        [(r.tolist(), int(q)) for r, q in zip(rows, label)], "statistics array<double>, quality int"
    )
    model = quality.fit(measured, "quality")
    cov = [np.cov(rows[label == c].T, bias=True) for c in (0, 1)]
    within = np.average(cov, axis=0, weights=np.bincount(label))
    logs = []
    for c in (0, 1):
        s = 0.9 * cov[c] + 0.1 * within
        s = 0.99 * s + 0.01 * np.trace(s) / len(s) * np.eye(len(s))
        d = rows - rows[label == c].mean(axis=0)
        far = np.einsum("ij,jk,ik->i", d, np.linalg.inv(s), d)
        logs.append(np.log(((label == c).sum() + 1) / (len(label) + 2)) - np.linalg.slogdet(s)[1] / 2 - far / 2)
    expected = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))
    assert np.allclose(model.scores(rows), expected)


def test_odd_rows(spark, texts):
    docs = spark.createDataFrame(
        [(1, None, 9.0), (2, "", 9.0), (2, "", 9.0), (None, "word " * 200_000, 9.0)], "doc_id long, text string, score double"
    )
    one_class = spark.createDataFrame([(1, 1), (2, None), (2, 7)], "doc_id long, quality int")
    for labels in (one_class, one_class.limit(0)):
        got = quality.quality_scores(docs, labels).collect()
        assert len(got) == 4 and all(0 <= r.score <= 1 for r in got)
    assert quality.quality_scores(docs.limit(0), one_class).count() == 0
