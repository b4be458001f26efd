"""Secrets in texts: candidates by shape, false positives removed by a random forest.

Long runs of letters and digits may be access keys, but also card numbers, hashes or file
names, and what follows ``password:`` may be a password or an ordinary word. The forest
tells them apart by the length of a candidate, by how its characters follow one another
compared with all texts, by the share that common words of the texts cover, and by the path
and the neighbouring words. It learns from findings that people have labelled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relform.session import materialize

#: Whole runs with a digit. An equals sign before a run assigns it; one or two after it are
#: padding and belong to it, unless something is assigned there.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*\d)[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![A-Za-z0-9+/=_-]))?")
#: Values that are assigned to a telling name, also short ones and those without digits.
ASSIGNED = re.compile(
    r"""(?i:token|key|secret|passwo?r?d|pwd|passphrase|credentials?)["']?\s*[=:]{1,2}\s*["']?"""
    r"""([^\s"'<>&,;=:][^\s"'<>&,;]{4,}[^\s"'<>&,;.:!?)\]}])"""
)
#: Common words are those of at least so many letters that make up at least this share of all
#: such words, so there are never more than its inverse.
WORD_LETTERS, WORD_SHARE = 4, 1 / 50_000
#: Neighbouring words, and parts of paths, that the forest can ask for.
NEIGHBOURS = ("token", "key", "secret", "password", "auth", "credential", "sha", "hash", "checksum", "id", "card", "phone")
PATH_PARTS = ("test", "example", "doc", "fixture", "config", "env", "lock", "vendor")
#: Words on either side that count as neighbours, and how far to look for them.
NEAR_WORDS, NEAR_CHARS = 3, 60
#: Classes of characters whose transitions are counted: the letters, upper case, digits, others.
CLASSES = np.full(256, 28)
CLASSES[ord("a") : ord("z") + 1] = np.arange(26)
CLASSES[ord("A") : ord("Z") + 1] = 26
CLASSES[ord("0") : ord("9") + 1] = 27
KINDS = 29

FINDING = T.ArrayType(
    T.StructType([
        T.StructField("start", T.IntegerType()), T.StructField("candidate", T.StringType()),
        T.StructField("before", T.StringType()), T.StructField("after", T.StringType()),
    ])
)


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of each candidate; a run within an assigned value is part of that value."""
    assigned = [m.span(1) for m in ASSIGNED.finditer(text)]
    found, later = [], iter([*assigned, (len(text) + 1, len(text) + 1)])
    start, end = next(later)
    for run in CANDIDATE.finditer(text):
        while end <= run.start():
            start, end = next(later)
        if run.end() <= start:
            found.append(run.span())
    return sorted(assigned + found)


@F.arrow_udf(FINDING)
def candidates(texts: pa.Array) -> pa.Array:
    """Possible secrets of each text with the characters around them; none for null."""

    def of(text: str | None) -> list[tuple]:
        text = text or ""
        return [
            (start, text[start:end], text[max(start - NEAR_CHARS, 0) : start], text[end : end + NEAR_CHARS])
            for start, end in candidate_spans(text)
        ]

    names = FINDING.elementType.names
    kind = pa.struct(list(zip(names, (pa.int32(), pa.string(), pa.string(), pa.string()))))
    return pa.array([[dict(zip(names, f)) for f in of(t.as_py())] for t in texts], pa.list_(kind))


def find_candidates(docs: DataFrame, text_col: str = "text", path_col: str = "source") -> DataFrame:
    """One row per candidate: ``docs`` without its text, plus path, start, candidate, before, after.

    Columns of these names are replaced. Documents without candidates have no rows.
    """
    new = ("path", *FINDING.elementType.names)
    others = [c for c in docs.columns if c not in (*new, text_col)]
    return docs.select(*others, F.col(path_col).alias("path"), F.explode(candidates(text_col)).alias("_found")).select(
        *others, "path", "_found.*"
    )


def character_transitions(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log probability that one class of characters follows another, over all texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(KINDS * KINDS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                kind = CLASSES[np.frombuffer(text.as_py() or b"", np.uint8)]
                total += np.bincount(kind[:-1] * KINDS + kind[1:], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["pair", "n"])

    pairs = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "pair long, n long")
    counts = np.ones((KINDS, KINDS))
    for pair, n in pairs.groupBy("pair").agg(F.sum("n")).collect():
        counts[divmod(pair, KINDS)] += n
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def common_words(docs: DataFrame, text_col: str = "text") -> frozenset[str]:
    """The common words of all texts, in lower case."""
    words = docs.select(F.explode(F.split(F.lower(text_col), "[^a-z]+")).alias("word"))
    counts = materialize(words.where(F.length("word") >= WORD_LETTERS).groupBy("word").agg(F.count("*").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return frozenset(r.word for r in counts.where(F.col("n") >= total * WORD_SHARE).collect())


@dataclass(frozen=True)
class Language:
    """What candidates are compared with: character transitions and common words of all texts."""

    transitions: np.ndarray
    words: frozenset[str]

    @classmethod
    def of(cls, docs: DataFrame, text_col: str = "text") -> Language:
        return cls(character_transitions(docs, text_col), common_words(docs, text_col))

    def covered(self, candidate: str) -> float:
        """Share of a candidate's characters that lie within common words."""
        lower, covered = candidate.lower(), np.zeros(len(candidate), bool)
        longest = max(map(len, self.words), default=0)
        for letters in re.finditer(r"[a-z]+", lower):
            for start in range(letters.start(), letters.end() - WORD_LETTERS + 1):
                for end in range(min(start + longest, letters.end()), start + WORD_LETTERS - 1, -1):
                    if lower[start:end] in self.words:
                        covered[start:end] = True
                        break
        return float(covered.mean())


def features_of(candidate: str, path: str | None, before: str, after: str, language: Language) -> list[float]:
    """What the forest sees of a candidate."""
    kind = CLASSES[np.frombuffer(candidate.encode(), np.uint8)]
    path = (path or "").lower()
    words = re.findall(r"[a-z]+", before.lower())[-NEAR_WORDS:] + re.findall(r"[a-z]+", after.lower())[:NEAR_WORDS]
    return [
        float(len(candidate)),
        float(language.transitions[kind[:-1], kind[1:]].mean()),
        float((kind[:-1] != kind[1:]).mean()),
        float((kind == 27).mean()),
        float((kind == 26).mean()),
        len(set(candidate)) / len(candidate),
        language.covered(candidate),
        float(before.rstrip("\"' ").endswith(("=", ":"))),
        float(path.count("/")),
        *(float(part in path) for part in PATH_PARTS),
        *(float(word in words) for word in NEIGHBOURS),
    ]


def features(language: Language) -> Column:
    """Feature vector of the columns candidate, path, before and after."""

    @F.arrow_udf("array<double>")
    def measure(*columns: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in columns))
        return pa.array([features_of(*row, language) for row in rows], pa.list_(pa.float64()))

    return array_to_vector(measure("candidate", "path", "before", "after"))


def train(labelled: DataFrame, language: Language, seed: int = 5) -> RandomForestClassificationModel | None:
    """Forest over labelled findings: the columns of :func:`find_candidates` and ``is_secret`` (0 or 1).

    Without labelled findings there is no forest.
    """
    rows = labelled.where(F.col("is_secret").isin(0, 1))
    if rows.isEmpty():
        return None
    rows = rows.select(features(language).alias("features"), F.col("is_secret").cast("double").alias("label"))
    return RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed).fit(rows)


def score(found: DataFrame, model: RandomForestClassificationModel | None, language: Language) -> DataFrame:
    """``found`` with ``score``, the forest's probability that a candidate is a secret; null without a forest."""
    if model is None:
        return found.withColumn("score", F.lit(None).cast("double"))
    made = ("features", "rawPrediction", "probability", "prediction")
    scored = model.transform(found.drop(*made).withColumn("features", features(language)))
    return scored.withColumn("score", F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))).drop(*made)


def scan(docs: DataFrame, is_secret: Column, text_col: str = "text", path_col: str = "source") -> DataFrame:
    """All candidates of ``docs`` with their scores, by a forest trained on the labelled ones.

    ``is_secret`` gives the label of a candidate from its columns: 1, 0, or null where nobody
    has judged it. Findings are checkpointed, so that texts are searched once.
    """
    found = materialize(find_candidates(docs, text_col, path_col))
    language = Language.of(docs, text_col)
    return score(found, train(found.withColumn("is_secret", is_secret), language), language)
