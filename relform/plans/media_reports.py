"""Reports over the normalized media tables: genres, actors, countries, dates, durations.

All reports start from the job's own tables (``shows``, catalogs, bridges), so they
count exactly what a loaded database would hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relform.functions.dates import parse_added_date
from relform.functions.text import fold_name
from relform.operators.graph import connected_components
from relform.operators.misspelling import similar_names
from relform.operators.pairs import pair_counts
from relform.plans import media
from relform.session import materialize
from relform.sources.tables import read_table


def _titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "titles")


def actor_title_counts(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` actors by number of distinct shows (ties by name in code-point order)."""
    titles = _titles(spark, tables_dir)
    cat, bridge = media.catalog_and_bridge(titles, "actors")
    per_actor = (
        bridge.where(F.col("show_id").isNotNull())
        .groupBy("actor_id").agg(F.count(F.lit(1)).alias("shows"))
        .join(cat, "actor_id")
    )
    order = [F.col("shows").desc(), F.col("name").asc()]
    best = per_actor.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "actor_id", "name", "shows",
    )


def genre_title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: linked shows, and how many of them are movies and TV shows."""
    titles = _titles(spark, tables_dir)
    cat, bridge = media.catalog_and_bridge(titles, "genres")
    kinds = media.shows_table(titles).select("show_id", "type")
    linked = bridge.where(F.col("show_id").isNotNull()).join(kinds, "show_id", "left")
    counts = linked.groupBy("genre_id").agg(
        F.count(F.lit(1)).alias("shows"),
        F.count(F.when(F.col("type") == "Movie", 1)).alias("movies"),
        F.count(F.when(F.col("type") == "TV Show", 1)).alias("tv_shows"),
    )
    return cat.join(counts, "genre_id", "left").select(
        "genre_id", "name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("shows", "movies", "tv_shows")],
    )


def country_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shows per (country, genre) pair, from the two bridge tables."""
    titles = _titles(spark, tables_dir)
    ccat, cbridge = media.catalog_and_bridge(titles, "countries")
    gcat, gbridge = media.catalog_and_bridge(titles, "genres")
    pairs = (
        cbridge.where(F.col("show_id").isNotNull())
        .join(gbridge.where(F.col("show_id").isNotNull()), "show_id")
        .groupBy("country_id", "genre_id").agg(F.count(F.lit(1)).alias("shows"))
    )
    return (
        pairs.join(ccat.withColumnRenamed("name", "country"), "country_id")
        .join(gcat.withColumnRenamed("name", "genre"), "genre_id")
        .select("country", "genre", "shows")
    )


def titles_added_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shows added per year, month and type, read from the free-text ``date_added``."""
    shows = media.shows(spark, tables_dir).where(F.col("show_id").isNotNull())
    d = parse_added_date("date_added")
    return shows.groupBy(
        F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month"), "type"
    ).agg(F.count(F.lit(1)).alias("shows"))


def movie_duration_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie length statistics per rating, from durations written ``<digits> min``."""
    shows = media.shows(spark, tables_dir)
    minutes = F.regexp_extract("duration", r"^(\d+) min\z", 1).cast("long")
    movies = shows.where(
        (F.col("type") == "Movie") & F.col("duration").rlike(r"^\d+ min\z")
    ).select("rating", minutes.alias("minutes"))
    return movies.groupBy("rating").agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg("minutes").alias("avg_minutes"),
        F.min("minutes").alias("min_minutes"),
        F.max("minutes").alias("max_minutes"),
    )


def co_actor_pairs(spark: SparkSession, tables_dir: str, min_shows: int = 2) -> DataFrame:
    """Pairs of actors sharing at least ``min_shows`` distinct shows.

    Counted by :func:`relform.operators.pairs.pair_counts`: actors in fewer shows
    are pruned first, and a show with a very large cast is spread over many tasks.
    """
    titles = _titles(spark, tables_dir)
    links = media.catalog_and_bridge(titles, "actors")[1]
    pairs = pair_counts(links, "show_id", "actor_id", min_shows)
    return pairs.select(F.col("a").alias("actor_a"), F.col("b").alias("actor_b"),
                        F.col("groups").alias("shows"))


def actor_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of actors linked through shared shows.

    The graph is kept bipartite (actor - show edges) instead of expanding every
    show into all actor pairs; components restricted to actors are the same.
    """
    titles = _titles(spark, tables_dir)
    links = media.catalog_and_bridge(titles, "actors")[1].where(F.col("show_id").isNotNull())
    return connected_components(links, "actor_id", "show_id").select(
        "actor_id", "component_id", "size"
    )


def catalog_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog names that differ only by case, white space or Unicode form."""
    titles = _titles(spark, tables_dir)
    parts = []
    for name, spec in media.LIST_COLUMNS.items():
        cat = media.catalog_table(titles, name)
        parts.append(cat.select(
            F.lit(name).alias("catalog"), fold_name("name").alias("folded"), "name",
            F.col(spec.id_col).alias("id"),
        ))
    allcats = parts[0]
    for p in parts[1:]:
        allcats = allcats.unionByName(p)
    grouped = allcats.groupBy("catalog", "folded").agg(
        F.array_sort(F.collect_list(F.struct("name", "id"))).alias("_members")
    ).where(F.size("_members") > 1)
    return grouped.select(
        "catalog", "folded",
        F.transform("_members", lambda m: m["name"]).alias("names"),
        F.transform("_members", lambda m: m["id"]).alias("ids"),
    )


def misspelt_catalog_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog names one or two typing errors apart, with the shows that each of them has.

    Names are folded first, so spellings that differ only by case, white space or Unicode
    form are one name here.
    """
    titles = _titles(spark, tables_dir)
    items = None
    for name in media.LIST_COLUMNS:
        linked = media.items_of(titles, name).select(F.lit(name).alias("catalog"), fold_name("name").alias("name"), "show_id")
        items = linked if items is None else items.unionByName(linked)
    forms = materialize(items.groupBy("catalog", "name").agg(F.count_distinct("show_id").alias("shows")))
    pairs = similar_names(forms, "catalog", "name")
    for side in "ab":
        pairs = pairs.join(
            forms.select("catalog", F.col("name").alias(f"name_{side}"), F.col("shows").alias(f"shows_{side}")),
            ["catalog", f"name_{side}"])
    return pairs.select("catalog", "name_a", "name_b", "edits", "shows_a", "shows_b")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------

ACTOR_TITLE_COUNTS_SQL = f"""
WITH b AS ({media.SHOWS_ACTORS_SQL}), c AS ({media.ACTORS_SQL}),
per AS (SELECT actor_id, name, count(*) AS shows FROM b JOIN c USING (actor_id)
        WHERE show_id IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY shows DESC, name) AS INTEGER) AS rank,
                      actor_id, name, shows FROM per) WHERE rank <= 100
"""

GENRE_TITLE_COUNTS_SQL = f"""
WITH b AS ({media.SHOWS_GENRES_SQL}), c AS ({media.GENRES_SQL}), s AS ({media.SHOWS_SQL}),
per AS (SELECT genre_id, count(*) AS shows, count(CASE WHEN type = 'Movie' THEN 1 END) AS movies,
               count(CASE WHEN type = 'TV Show' THEN 1 END) AS tv
        FROM b LEFT JOIN s USING (show_id) WHERE show_id IS NOT NULL GROUP BY genre_id)
SELECT genre_id, name, coalesce(shows, 0) AS shows, coalesce(movies, 0) AS movies,
       coalesce(tv, 0) AS tv_shows
FROM c LEFT JOIN per USING (genre_id)
"""

COUNTRY_GENRE_COUNTS_SQL = f"""
WITH cb AS ({media.SHOWS_COUNTRIES_SQL}), gb AS ({media.SHOWS_GENRES_SQL}),
cc AS ({media.COUNTRIES_SQL}), gc AS ({media.GENRES_SQL})
SELECT cc.name AS country, gc.name AS genre, count(DISTINCT cb.show_id) AS shows
FROM cb JOIN gb ON cb.show_id = gb.show_id
JOIN cc ON cc.country_id = cb.country_id JOIN gc ON gc.genre_id = gb.genre_id
GROUP BY ALL
"""

_MONTHS = "['January','February','March','April','May','June','July','August','September'," \
          "'October','November','December']"

TITLES_ADDED_PER_MONTH_SQL = f"""
WITH s AS ({media.SHOWS_SQL}),
t AS (SELECT type, regexp_replace(date_added, '^{media._WS}+|{media._WS}+$', '', 'g') AS d
      FROM s WHERE show_id IS NOT NULL),
p AS (SELECT type,
        CASE WHEN regexp_full_match(d, '(January|February|March|April|May|June|July|August|September|October|November|December) ([1-9]|[12][0-9]|3[01]), [0-9]{{4}}')
             THEN try_strptime(d, '%B %-d, %Y') END AS dt FROM t)
SELECT CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month, type, count(*) AS shows
FROM p GROUP BY ALL
"""

MOVIE_DURATION_BY_RATING_SQL = f"""
WITH s AS ({media.SHOWS_SQL}),
m AS (SELECT rating, CAST(regexp_extract(duration, '^([0-9]+) min$', 1) AS BIGINT) AS minutes
      FROM s WHERE type = 'Movie' AND regexp_full_match(duration, '[0-9]+ min'))
SELECT rating, count(*) AS movies, avg(minutes) AS avg_minutes, min(minutes) AS min_minutes,
       max(minutes) AS max_minutes
FROM m GROUP BY rating
"""

CO_ACTOR_PAIRS_SQL = f"""
WITH b AS ({media.SHOWS_ACTORS_SQL})
SELECT x.actor_id AS actor_a, y.actor_id AS actor_b, count(*) AS shows
FROM b x JOIN b y ON x.show_id = y.show_id
WHERE x.actor_id < y.actor_id GROUP BY ALL HAVING count(*) >= 2
"""
