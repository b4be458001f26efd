"""SimHash groups against all-pairs comparison of fingerprints."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from relform.llm import simhash


def plain_fingerprint(text):
    words = (text or "").lower().split() if (text or "").isascii() else text.split()
    runs = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_close_pairs_equal_all_pairs_comparison():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**64, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2000, 2), dtype=np.uint64)
    codes = np.unique(np.concatenate([base, np.bitwise_xor.reduce(flips, axis=1) ^ rng.choice(base, 2000)]))
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    codes = codes[np.argsort(rank)]
    found = {(int(a), int(b)) for left, right in simhash.close_pairs(codes, 2) for a, b in zip(left, right)}
    a, b = np.triu_indices(len(codes), 1)
    near = np.bitwise_count(codes[a] ^ codes[b]) <= 2
    assert found == set(zip(a[near].tolist(), b[near].tolist()))
    assert len(found) > 100


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_every_close_pair_agrees_under_a_mask(max_bits):
    rng = random.Random(3)
    for _ in range(300):
        differ = sum(1 << b for b in rng.sample(range(64), max_bits))
        assert any(differ & mask == 0 for mask in simhash.band_masks(max_bits))


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{k}" for k in range(500)]
    texts = [None, "", "  \n", "Solo", "two words", "solo", "é É"]
    for _ in range(25):
        base = rng.choices(words, k=400)
        texts += [" ".join(base)] * rng.randint(1, 3)
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(400)] = "changed"
            texts.append(" ".join(copy))
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    rows.append(rows[10])  # a repeated row
    docs = spark.createDataFrame(rows, "doc_id long, text string, code string")
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in prints:
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{p:016x}", root(i)) for i, p in prints.items()
    }
    assert len({root(i) for i in prints}) < len(prints) - 40


def test_single_shingle_is_sparks_own_hash(spark):
    df = spark.createDataFrame([("one two three",)], "t string")
    row = df.select(simhash.fingerprint("t").alias("a"), F.xxhash64("t").alias("b")).first()
    assert row.a == row.b


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (None, "x")], "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {(None, 7), (7, 7), (None, None)}
