"""Media job: tables against reference SQL, laws of catalogs and bridges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relform.plans import media
from tests.conftest import assert_same_rows

CASES = [
    (media.shows, media.SHOWS_SQL),
    (media.actors, media.ACTORS_SQL),
    (media.directors, media.DIRECTORS_SQL),
    (media.countries, media.COUNTRIES_SQL),
    (media.genres, media.GENRES_SQL),
    (media.shows_actors, media.SHOWS_ACTORS_SQL),
    (media.shows_directors, media.SHOWS_DIRECTORS_SQL),
    (media.shows_countries, media.SHOWS_COUNTRIES_SQL),
    (media.shows_genres, media.SHOWS_GENRES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_media_tables_match_reference(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_media_tables_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), sql, odd)


def test_fixture_sample(spark):
    # Invented sample rows covering a repeated item, an empty item, a trailing
    # comma, code-point order and a duplicate record that still adds links.
    rows = [
        (1, "s1", "Movie", "Night's End", "Ana Ruiz", "Zoe Park, abe Lin, Zoe Park", "Spain, Mexico",
         "May 1, 2020", 2019, "PG", "90 min", "Dramas, Comedies", 'A "quiet" story'),
        (2, "s2", "TV Show", "Harbor", None, "Émile Roy,  Zoe Park", ", France", None, None, None,
         "2 Seasons", "Dramas", None),
        (3, "s3", "Movie", "Dust", "Ana Ruiz, Bo Chen", "N/A", "Peru,", "June 2, 2021", 2021, "R",
         "101 min", None, "Desert trip"),
        (4, "s1", "Movie", "Night's End (recut)", "Cy Diaz", None, "Spain", "May 9, 2020", 2020, "PG",
         "95 min", "Dramas", "Second copy"),
    ]
    schema = ("line_no long, show_id string, type string, title string, director string, cast string, "
              "country string, date_added string, release_year long, rating string, duration string, "
              "listed_in string, description string")
    titles = spark.createDataFrame(rows, schema)
    t = media.media_tables(titles)
    got = {k: sorted(tuple(r) for r in v.collect()) for k, v in t.items()}
    assert got["actors"] == [(1, "Zoe Park"), (2, "abe Lin"), (3, "Émile Roy")]
    assert got["directors"] == [(1, "Ana Ruiz"), (2, "Bo Chen"), (3, "Cy Diaz")]
    assert got["countries"] == [(1, ""), (2, "France"), (3, "Mexico"), (4, "Peru,"), (5, "Spain")]
    assert got["genres"] == [(1, "Comedies"), (2, "Dramas")]
    assert got["shows_actors"] == [("s1", 1), ("s1", 2), ("s2", 1), ("s2", 3)]
    assert got["shows_directors"] == [("s1", 1), ("s1", 3), ("s3", 1), ("s3", 2)]
    assert got["shows_countries"] == [("s1", 3), ("s1", 5), ("s2", 1), ("s2", 2), ("s3", 4)]
    assert got["shows_genres"] == [("s1", 1), ("s1", 2), ("s2", 2)]
    assert got["shows"] == [
        ("s1", "Movie", "Night's End", "May 1, 2020", 2019, "PG", "90 min", 'A "quiet" story'),
        ("s2", "TV Show", "Harbor", "N/A", 0, "N/A", "2 Seasons", None),
        ("s3", "Movie", "Dust", "June 2, 2021", 2021, "R", "101 min", "Desert trip"),
    ]


def test_ids_independent_of_partition_count(spark, sf001):
    from relform.operators.catalog import list_catalog

    items = media.items_of(spark.read.parquet(f"{sf001}/titles.parquet"), "actors")
    a = {tuple(r) for r in list_catalog(items, "id", num_partitions=1).collect()}
    b = {tuple(r) for r in list_catalog(items, "id", num_partitions=13).collect()}
    assert a == b
    ids = sorted(i for i, _ in a)
    assert ids == list(range(1, len(ids) + 1))
    names = [n for _, n in sorted(a)]
    assert names == sorted(names, key=lambda s: [ord(ch) for ch in s])


def test_bridge_restores_items(spark, odd):
    titles = spark.read.parquet(f"{odd}/titles.parquet")
    cat, bridge = media.catalog_and_bridge(titles, "countries")
    items = media.items_of(titles, "countries").distinct()
    back = bridge.join(cat, "country_id").select("show_id", "name")
    assert items.exceptAll(back).count() == 0 and back.exceptAll(items).count() == 0
    assert bridge.where(F.col("country_id").isNull()).count() == 0
