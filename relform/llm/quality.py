"""Document quality: a regularised quadratic discriminant over text statistics.

Each text becomes a short vector of statistics (length, word length, repetition, shares of
capitals, digits, punctuation and symbols), transformed so that usual texts form a compact
cloud. Each class gets a normal density with a covariance of its own, shrunk towards the
pooled one, which keeps it well-conditioned when a class is small. The score is the
logistic function of the difference between the two log densities.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.session import materialize

THRESHOLD = 0.3
#: Weight of the pooled covariance in each class, and of a multiple of the identity in both.
POOLED, SPHERICAL = 0.1, 0.01

STATISTICS = ("words", "distinct", "length", "repeated", "capitals", "digits", "stops", "shouts", "symbols")


def _bytes(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(chars, np.uint8))


UPPER, DIGIT = _bytes(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes(b"0123456789")
LETTER = UPPER | _bytes(b"abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 0x80)
STOP, SHOUT = _bytes(b".,;:'\"()-"), _bytes(b"!?")
SPACE = np.arange(256) <= 0x20
SYMBOL = ~(LETTER | DIGIT | STOP | SHOUT | SPACE)


def statistics_of(text: bytes | None) -> list[float]:
    """The transformed statistics of one UTF-8 text, in the order of ``STATISTICS``."""
    text = text or b""
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    solid = int(count[~SPACE].sum())

    def odds(part: int, whole: int) -> float:
        """Log odds of a share, held near a small usual value while there is little text."""
        return float(np.log((part + 1) / (whole - part + 30)))

    return [
        float(np.log1p(len(words))),
        float(np.log1p(len(set(words)))),
        float(np.log((solid + 1) / (len(words) + 1))),
        odds(sum(map(eq, words, words[1:])), len(words)),
        odds(int(count[UPPER].sum()), int(count[LETTER].sum())),
        *(odds(int(count[kind].sum()), solid) for kind in (DIGIT, STOP, SHOUT, SYMBOL)),
    ]


def statistics(text: str) -> Column:
    """Statistics of a text column as array<double>; null counts as empty."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([statistics_of(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return measure(F.col(text).cast("binary"))


@dataclass
class Discriminant:
    """Per class the log prior with the density's constant, the mean and the whitening factor."""

    constants: list[float]
    means: list[np.ndarray]
    factors: list[np.ndarray]  # inverse Cholesky factors of the covariances

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of statistics."""
        low, high = (
            constant - ((rows - mean) @ factor.T) ** 2 @ np.full(rows.shape[1], 0.5)
            for constant, mean, factor in zip(self.constants, self.means, self.factors)
        )
        return 1 / (1 + np.exp(np.clip(low - high, -700, 700)))


def fit(measured: DataFrame, label_col: str, pooled: float = POOLED, spherical: float = SPHERICAL) -> Discriminant:
    """Fit both class densities on every row of (``statistics``, ``label_col``).

    Spark computes counts, means and covariances; only these reach the driver. A class
    without rows takes the other's density, so the scores fall back to the prior.
    """
    size = len(STATISTICS)
    column = [F.col("statistics")[k] for k in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    found = (
        measured.where(F.col(label_col).isin(0, 1))
        .groupBy(F.col(label_col).alias("label"))
        .agg(F.count(F.lit(1)), *(F.avg(c) for c in column), *(F.covar_pop(column[i], column[j]) for i, j in pairs))
        .collect()
    )
    count, means, spread = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for label, rows, *values in found:
        count[label], means[label] = rows, values[:size]
        for (i, j), value in zip(pairs, values[size:]):
            spread[label, i, j] = spread[label, j, i] = value
    for label in (0, 1):
        if not count[label]:
            means[label], spread[label] = means[1 - label], spread[1 - label]
    within = np.average(spread, axis=0, weights=count + 1e-9)
    constants, factors = [], []
    for label in (0, 1):
        shared = (1 - pooled) * spread[label] + pooled * within
        level = np.trace(shared) / size or 1.0
        factor = np.linalg.cholesky((1 - spherical) * shared + spherical * level * np.eye(size))
        constants.append(float(np.log((count[label] + 1) / (count.sum() + 2)) - np.log(np.diag(factor)).sum()))
        factors.append(np.linalg.inv(factor))
    return Discriminant(constants, list(means), factors)


def quality_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """(``id_col``, score) for every document: how likely its label is 1.

    Learns from all rows of ``labels`` whose id occurs in ``docs`` and whose label is 0 or 1.
    Null and empty texts are scored like any other, from statistics of no words. Repeated
    documents are scored each time; other columns are not read.
    """
    measured = materialize(docs.select(id_col, statistics(text_col).alias("statistics")))
    model = fit(measured.join(labels.select(id_col, label_col), id_col), label_col)

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.scores(rows.flatten().to_numpy().reshape(len(rows), -1)))

    return measured.select(id_col, score("statistics").alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; one fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    scored = quality_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"), labels)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
