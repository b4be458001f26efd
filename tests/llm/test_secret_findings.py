"""Held-out accuracy of the forest. All keys here are random and made up for the test."""

import random
import string

from pyspark.sql import functions as F

from relform.llm import secret_findings as secrets


def test_forest_removes_false_positives(spark):
    rng = random.Random(9)
    word = lambda n: "".join(rng.choices(string.ascii_lowercase, k=n))
    rows = []
    for k in range(400):
        secret = k % 2
        value = (
            "".join(rng.choices(string.ascii_letters + string.digits, k=31)) + "7" if secret
            else rng.choice([f"release-build-{k}-final-version", f"{rng.randrange(10**15, 10**16)}", f"test_data_table_{k}_x"])
        )
        near = rng.choice(['api_key = "', "secret: ", "see "]) if secret else rng.choice(["card ", "file ", "see "])
        rows.append((k, f"{word(5)} {word(7)} {near}{value} {word(6)}", rng.choice(["src/config/a.py", "docs/b.md"]), secret))
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, is_secret int")
    language = secrets.Language.of(docs)
    found = secrets.find_candidates(docs)
    assert found.count() == len(rows)
    model = secrets.train(found.where("doc_id % 4 < 2"), language)
    got = secrets.score(found.where("doc_id % 4 >= 2"), model, language).collect()
    assert sum((r.score > 0.5) == r.is_secret for r in got) / len(got) > 0.97


def test_odd_rows(spark):
    key = "a1" * 10
    rows = [(None, None, None), ("", "p", "x"), (f"{key} {key}", None, "x"), ("w " * 100_000 + key, "p", "x"), ("a" * 50, "p", "x")]
    docs = spark.createDataFrame(rows, "text string, source string, candidate string")
    found = secrets.find_candidates(docs).collect()
    assert sorted((r.start, r.candidate) for r in found) == [(0, key), (21, key), (200_000, key)]
    assert secrets.find_candidates(docs.limit(0)).count() == 0
    assert secrets.character_transitions(docs.limit(0)).shape == (29, 29)


def test_assigned_values_are_candidates():
    """Keys made up for the test, as settings, environment files and addresses hold them."""
    key, padded = "04dbeb9233a8ec51aa70", "wJalr9/K7MDENG+bPxRfiCY0=="
    for text, expected in (
        (f"token={key}", [key]),
        (f"AWS_SECRET_ACCESS_KEY={padded}\nNEXT=1", [padded]),
        (f"https://example.com/a?token={key}&page=2", [key]),
        (f'token = "{key}"', [key]),
        (f"{key}={padded}", [key, padded]),
        (f"{padded}=", [padded[:-2]]),
        (f"key=={key}", [key]),
        ("a_long_setting_name=2", []),
    ):
        assert [m[0] for m in secrets.CANDIDATE.finditer(text)] == expected, text


def test_short_values_and_plain_words_are_candidates_when_assigned():
    """Passwords and keys made up for the test."""
    long = "04dbeb9233a8ec51aa70"
    for text, expected in (
        ("token: abc123def456", ["abc123def456"]),
        ('password = "correcthorsebatterystaple"', ["correcthorsebatterystaple"]),
        ("Password: summer!9x.", ["summer!9x"]),
        (f"{long} passwd={long}.{long} {long}", [long, f"{long}.{long}", long]),
        (f"api_key=='{long}' secret: {long}", [long, long]),
        ("the key to it: a", []), ("password:", []), ("", []),
    ):
        assert [text[a:b] for a, b in secrets.candidate_spans(text)] == expected, text


def test_common_words_come_from_the_texts(spark):
    docs = spark.createDataFrame([("Garden garden tree",), (None,), ("TREE-house a1garden",)], "text string")
    words = secrets.common_words(docs)
    assert words == {"garden", "tree", "house"}
    language = secrets.Language(secrets.character_transitions(docs), words)
    assert language.covered("my_GardenTree1") == 10 / 14
    assert language.covered("12345678") == 0


def test_scan(spark):
    """Made-up passwords and ordinary words after the same names; a third has no label."""
    rng = random.Random(2)
    plain = ["required", "forgotten", "changed yesterday", "necessary"]
    rows = []
    for k in range(300):
        value = "".join(rng.choices(string.ascii_letters + string.digits, k=12)) if k % 2 else rng.choice(plain)
        rows.append((k, f"the changed password: {value} was forgotten, as required and necessary", "a/b", "x"))
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, score string")
    label = F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 2)
    got = secrets.scan(docs, label).collect()
    assert len(got) == 300
    held_out = [r for r in got if r.doc_id % 3 == 0]
    assert sum((r.score > 0.5) == r.doc_id % 2 for r in held_out) / len(held_out) > 0.95
    assert {r.score for r in secrets.scan(docs, F.lit(None).cast("int")).collect()} == {None}
    assert {r.score for r in secrets.scan(docs, F.lit(0)).collect()} == {0.0}
    assert secrets.scan(docs.limit(0), label).count() == 0
