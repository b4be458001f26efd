"""Near-duplicate shows: the prefix-filtered join against all pairs computed in Python."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from relform.functions.text import words_of
from relform.plans import media


def _words(text):
    return {w for w in re.split(r"[^\w]+|_", text.casefold()) if w}


def _brute_pairs(spark, tables_dir, t=0.8):
    shows = media.shows(spark, tables_dir).where("show_id IS NOT NULL").collect()
    sets = {r.show_id: _words(r.description) for r in shows if r.description and _words(r.description)}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = sets[a], sets[b]
        j = len(sa & sb) / len(sa | sb)
        if j >= t:
            out[(a, b)] = j
    return out


def test_words_are_case_folded(spark):
    df = spark.createDataFrame([("Große STRASSE, groSSe straße",), (None,)], "t string")
    assert [r.w for r in df.select(words_of("t").alias("w")).collect()] == [["grosse", "strasse"], None]


def _made_up_sets(count: int, sizes: tuple[int, int], vocabulary: int):
    """Random word sets, made up for the test; every fourth is a near copy of the one before."""
    draw = random.Random(5)
    sets = []
    for k in range(count):
        words = draw.sample(range(vocabulary), draw.randint(*sizes))
        if k % 4 == 3:
            words = sets[-1][1][draw.randint(0, len(sets[-1][1]) // 9):] + [vocabulary + k]
        sets.append((k, words))
    return sets
