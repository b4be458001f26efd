"""Phrases against plain counting of everything. All texts are made up."""

import random
import re
from collections import Counter

from relform.llm import collocations as module


def plainly(docs, limit, least=30, absorbed=80):
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        dropped = set()
        for longer, a in frequent.items():
            for size in range(2, len(longer)):
                for k in range(len(longer) - size + 1):
                    if 100 * a >= absorbed * f[longer[k : k + size]]:
                        dropped.add(longer[k : k + size])
        rows = []
        for p, a in frequent.items():
            if p not in dropped:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [
            (lang, rank, p.decode(), -a, l, r, totals[lang], -score)
            for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:limit], 1)
        ]
    return sorted(out)


def made_up_docs():
    rng = random.Random(6)
    common = [f"w{k}" for k in range(12)]
    names = [" ".join(rng.choices([f"n{k}" for k in range(60)], k=rng.randint(2, 6))) for _ in range(60)]
    docs = []
    for k in range(700):
        parts = [rng.choice(names) if rng.random() < 0.3 else rng.choice(common) for _ in range(40)]
        docs.append((rng.choice(["xa", "xb", None]), "".join(p.upper() + rng.choice([" ", " ", "\t", "  ", ", ", ".\n"]) for p in parts)))
    docs += [("xa", None), ("xa", ""), ("xc", "few words"), ("xd", "é à " * 50), ("xb", "same same " * 3000)]
    return docs + docs[:40]


def run(spark, docs, **options):
    frame = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n long")
    return sorted(map(tuple, module.collocations(frame, **options).collect()))


def test_everything_is_grown(spark):
    docs = made_up_docs()
    want = plainly(docs, 2000)
    assert len(want) > 300 and run(spark, docs) == want


def test_threshold_is_lowered_until_settled(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_WORDS", 2000)
    docs = made_up_docs()
    assert run(spark, docs, phrases=25, first_wave=1) == plainly(docs, 25)


def test_no_phrases(spark):
    assert run(spark, []) == run(spark, [("xa", "one two"), (None, None)]) == []
