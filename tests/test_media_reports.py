"""Media reports: reference SQL where it states the result, brute force otherwise."""

from __future__ import annotations

import re
import unicodedata

import pytest

from relform.plans import media
from relform.plans import media_reports as r
from tests.conftest import assert_same_rows

CASES = [
    (r.actor_title_counts, r.ACTOR_TITLE_COUNTS_SQL),
    (r.genre_title_counts, r.GENRE_TITLE_COUNTS_SQL),
    (r.country_genre_counts, r.COUNTRY_GENRE_COUNTS_SQL),
    (r.titles_added_per_month, r.TITLES_ADDED_PER_MONTH_SQL),
    (r.movie_duration_by_rating, r.MOVIE_DURATION_BY_RATING_SQL),
    (r.co_actor_pairs, r.CO_ACTOR_PAIRS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), sql, odd)


def _union_find_components(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for v, g in links:
        by_group.setdefault(g, []).append(v)
        find(v)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for v in parent:
        comps.setdefault(find(v), []).append(v)
    return {v: (min(c), len(c)) for c in comps.values() for v in c}


def test_actor_components_match_union_find(spark, sf001):
    got = {row.actor_id: (row.component_id, row.size) for row in r.actor_components(spark, sf001).collect()}
    links = [
        (row.actor_id, row.show_id)
        for row in media.shows_actors(spark, sf001).where("show_id IS NOT NULL").collect()
    ]
    assert got == _union_find_components(links)


def test_catalog_case_variants_brute_force(spark, odd):
    got = {
        (row.catalog, row.folded): (list(row.names), list(row.ids))
        for row in r.catalog_case_variants(spark, odd).collect()
    }
    want = {}
    titles = spark.read.parquet(f"{odd}/titles.parquet")
    for name, spec in media.LIST_COLUMNS.items():
        groups = {}
        for row in media.catalog_table(titles, name).collect():
            n = row["name"]
            f = re.sub(r"\s+", " ", unicodedata.normalize("NFKC", n).casefold()).strip(" ")
            groups.setdefault(f, []).append((n, row[spec.id_col]))
        for f, members in groups.items():
            if len(members) > 1:
                members.sort()
                want[(name, f)] = ([m[0] for m in members], [m[1] for m in members])
    assert got == want
