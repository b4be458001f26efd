"""Toxic documents: a word classifier that ignores which group a text mentions.

A classifier learns that insults are toxic, but also that texts naming certain groups are,
because these are insulted often; then it rejects harmless texts about them. To prevent
that, training also swaps the group in each labelled text (identity terms are replaced by
each other one of their set, and left out) and penalises every change this makes to the score.

Features are the words of a text and their beginnings, which catches inflected and
compounded forms. The vocabulary holds those most related to the label.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

THRESHOLD = 0.7
#: The classifier is fitted on at most so many labelled documents, with so many features.
SAMPLE_ROWS, FEATURES = 20_000, 600
MIN_DOCUMENTS = 5
STEM_LENGTHS = (4, 5, 6)
#: Sets of identity terms that may stand for one another.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("she", "he"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "indigenous"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("immigrants", "refugees", "citizens", "natives"),
    ("disabled", "deaf", "blind", "elderly", "young"),
)
WORD = re.compile(r"[^\W\d_]+")


def words_in(text: str | None) -> set[str]:
    """Distinct lower-cased words of letters."""
    return set(WORD.findall((text or "").lower()))


def features_in(words: set[str]) -> set[str]:
    """The words and, marked by a star, the beginnings of longer words."""
    return words.union(*({f"{w[:n]}*" for w in words if len(w) > n} for n in STEM_LENGTHS))


def swaps(identity_terms: Iterable[tuple[str, ...]]) -> list[dict[str, str]]:
    """Ways to replace every identity term: by the next of its set, the one after, and so on, or by nothing."""
    sets = list(identity_terms)
    turned = [
        {term: terms[(k + turn) % len(terms)] for terms in sets for k, term in enumerate(terms)}
        for turn in range(1, max(map(len, sets), default=0))
    ]
    return [*turned, {term: "" for terms in sets for term in terms}]


def feature_places(
    texts: Iterable[str | None], place: Mapping[str, int], ways: list[dict[str, str]]
) -> Iterator[tuple[list[int], list[list[int]]]]:
    """Places of the features of each text, and of those it has after each way to swap identity terms.

    Only one text's words are held at a time; those of a whole batch take hundreds of megabytes.
    """

    def places(words: set[str]) -> list[int]:
        return [place[f] for f in features_in(words) & place.keys()]

    for text in texts:
        words = words_in(text)
        has_term = not words.isdisjoint(ways[-1])
        yield places(words), [places({way.get(w, w) for w in words}) for way in ways] if has_term else []


def related_features(sample: DataFrame, features: int = FEATURES) -> list[str]:
    """The features whose share of toxic documents is furthest from the usual one."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(), Counter()
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                seen[label].update(features_in(words_in(text.as_py())))
            for label in (0, 1):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(seen[label]), pa.string()), pa.array(list(seen[label].values()), pa.int64()),
                     pa.array([label] * len(seen[label]), pa.int64())],
                    ["feature", "n", "label"],
                )

    rows, toxic = sample.agg(F.count(F.lit(1)), F.sum("label")).first()
    expected = F.col("n") * ((toxic or 0) / max(rows, 1))
    return [
        row.feature
        for row in sample.mapInArrow(count, "feature string, n long, label long")
        .groupBy("feature").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("toxic"))
        .where(F.col("n") >= MIN_DOCUMENTS)
        .orderBy(F.desc(F.abs(F.col("toxic") - expected) / F.sqrt(expected + 1)), "feature")
        .limit(features).collect()
    ]


def fit_weights(
    present: np.ndarray, labels: np.ndarray, changes: np.ndarray, ridge: float = 1e-5, fairness: float = 10.0
) -> np.ndarray:
    """Logistic weights (intercept last) by Newton's method.

    ``changes`` is the mean outer product of the feature differences that swapping identity
    terms makes; ``fairness`` weighs the mean square of the score changes these cause.
    """
    rows = np.hstack([present, np.ones((len(present), 1), np.float32)])
    penalty = ridge * np.eye(rows.shape[1])
    penalty[-1, -1] = 1e-9
    penalty[:-1, :-1] += fairness * changes
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - labels) / len(rows) + penalty @ weights
        curve = (rows * (chance * (1 - chance))[:, None].astype(np.float32)).T @ rows / len(rows) + penalty
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / np.abs(step).max(initial=1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    identity_terms: Iterable[tuple[str, ...]] = IDENTITY_TERMS, fairness: float = 10.0, sample_rows: int = SAMPLE_ROWS,
) -> dict[str, float]:
    """Feature weights learnt from at most ``sample_rows`` labelled documents.

    The sample is the first rows in the order of a hash of their ids. The intercept stands
    under the empty string. Without labelled documents of both kinds all scores are the
    share of toxic ones.
    """
    chosen = (
        labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("long").alias("label"))
        .orderBy(F.xxhash64(id_col), id_col, "label").limit(sample_rows)
    )
    sample = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col).select("text", "label")
    ways = swaps(identity_terms)
    names = sorted({*related_features(sample), *features_in(set(ways[-1]))})
    place = {name: k for k, name in enumerate(names)}

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() for t in batch.column("text"))
            own, swapped = zip(*feature_places(texts, place, ways)) if len(batch) else ((), ())
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, kind), pa.array(swapped, pa.list_(kind)), batch.column("label")],
                ["own", "swapped", "label"],
            )

    rows = sample.mapInArrow(encode, "own array<int>, swapped array<array<int>>, label long").collect()
    if not rows:
        return {"": 0.0}
    present = np.zeros((len(rows), len(names)), np.float32)
    changes, swapped = np.zeros((len(names), len(names))), 0
    for k, row in enumerate(rows):
        present[k, row.own] = 1
        for other in row.swapped:
            gone, new = sorted({*row.own} - {*other}), sorted({*other} - {*row.own})
            changes[np.ix_(gone + new, gone + new)] += np.outer(*[[-1] * len(gone) + [1] * len(new)] * 2)
            swapped += 1
    changes /= max(swapped, 1)
    weights = fit_weights(present, np.array([row.label for row in rows]), changes, fairness=fairness)
    return dict(zip([*names, ""], weights.tolist()))


def score(weights: dict[str, float], text: str) -> Column:
    """Toxicity of a whole text column from 0 to 1; null counts as empty."""
    stems = {n: {f for f in weights if f.endswith("*") and len(f) == n + 1} for n in STEM_LENGTHS}

    def total(text: str | None) -> float:
        words = words_in(text)
        found = [words & weights.keys(), *({f"{w[:n]}*" for w in words if len(w) > n} & known for n, known in stems.items())]
        return weights[""] + sum(weights[f] for part in found for f in part)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        totals = np.array([total(t.as_py()) for t in texts], np.float64)
        return pa.array(1 / (1 + np.exp(-np.clip(totals, -700, 700))))

    return toxicity(F.col(text))


def held_out(id_col: str = "doc_id") -> Column:
    """The third of the ids whose labels are kept for measuring."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a ``score`` column (replacing one of that name), learnt from ``labels``."""
    return docs.withColumn("score", score(fit(docs, labels), "text"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one third of the ids is held out from learning."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return toxicity_scores(docs, labels).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
