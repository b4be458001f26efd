"""Each stage takes effect, and clean documents reach the end. All texts are made up."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(11)
    words = [a + b for a in ("sun", "sea", "tree", "hill", "road", "lake") for b in ("light", "side", "top", "way", "mark")]
    text = lambda n=60: " ".join(rng.choices(words, k=n))
    item = text(14)
    rows = [(k, text() + (" vile rotten" if k % 4 == 0 else "")) for k in range(1, 160)]
    labels = [(k, int(k % 4 == 0)) for k in range(1, 160)]
    copy = text()
    rows += [(200, copy), (201, copy), (202, f"{text(20)} {item} {text(20)}"), (203, f"{text()} a.b@mail.example.com")]
    rows += [(204, None), (205, ""), (None, text()), (206, "sealight " * 100_000)]
    docs = [(i, t, "en", "src", len(t or "")) for i, t in rows]
    docs.append(docs[0])
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    table, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, table, str(tmp_path))
        if name != "pieces":
            assert sorted(result.columns) == sorted(table.columns)
        result.write.parquet(f"{tmp_path}/{name}")
        table = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r.doc_id: r.text if "text" in r else r.piece_ids for r in table.collect()}
    clean = {k for k in range(1, 160) if k % 4} | {None, 206}
    assert kept["toxicity"].keys() == clean | {200, 201, 202, 203, 204, 205}
    assert kept["near_duplicates"].keys() == clean | {200, 202, 203, 204}
    assert kept["decontamination"].keys() == clean | {200, 203, 204}
    assert kept["personal_data"].keys() == kept["pieces"].keys() == kept["decontamination"].keys()
    assert "a.b@mail" not in kept["personal_data"][203] and kept["personal_data"][200] == copy


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_rows_are_dropped_one_by_one(spark, tmp_path):
    """Ids that repeat or are missing neither save a copy nor cost a clean text."""
    rng = random.Random(12)
    words = [a + b for a in ("sun", "sea", "tree", "hill", "road", "lake") for b in ("light", "side", "top", "way", "mark")]
    twice, nameless, copied, clean, item, other = (" ".join(rng.choices(words, k=60)) for _ in range(6))
    rows = [(1, twice), (1, twice), (None, nameless), (None, nameless), (2, copied), (3, copied), (None, copied), (3, clean)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, twice), (None, nameless), (2, copied), (3, clean)], key=str)

    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, item), (1, clean), (None, item), (None, other)], "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, clean), (None, other)], key=str)
