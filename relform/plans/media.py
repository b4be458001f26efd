"""Media job: title records to shows, four catalogs and four bridge tables.

Input ``titles`` has one row per delivered title record, ``line_no`` giving the
delivery order. Output tables:

* ``shows``      one row per ``show_id`` (null is a value), the first record's
  values with missing ``date_added``/``rating``/``duration`` as ``'N/A'`` and a
  missing ``release_year`` as 0.
* ``actors``, ``directors``, ``countries``, ``genres``: catalogs of the items of
  ``cast``, ``director``, ``country``, ``listed_in`` with ids 1..N in code-point order.
* ``shows_actors``, ``shows_directors``, ``shows_countries``, ``shows_genres``:
  distinct (show_id, item id) pairs from every record, repeated records included,
  so a discarded duplicate record still adds its links.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from relform.operators.catalog import list_bridge, list_catalog, list_items
from relform.operators.dedup import first_per_key
from relform.operators.fill import fill_text, fill_zero_int
from relform.sources.tables import read_table

ORDER_COL = "line_no"
SHOW_KEY = "show_id"

# Text columns the job fills with 'N/A' (the list columns then yield no items).
FILLED_TEXT = ["director", "cast", "country", "rating", "date_added", "duration"]

SHOW_COLUMNS = [
    "show_id", "type", "title", "date_added", "release_year", "rating", "duration", "description",
]


@dataclass(frozen=True)
class ListColumn:
    """A list column and the catalog/bridge tables made from it."""

    source: str
    catalog: str
    bridge: str
    id_col: str


LIST_COLUMNS = {
    "actors": ListColumn("cast", "actors", "shows_actors", "actor_id"),
    "directors": ListColumn("director", "directors", "shows_directors", "director_id"),
    "countries": ListColumn("country", "countries", "shows_countries", "country_id"),
    "genres": ListColumn("listed_in", "genres", "shows_genres", "genre_id"),
}

# Table order of a load: parents before bridges.
TABLE_ORDER = [
    "shows", "actors", "directors", "countries", "genres",
    "shows_actors", "shows_directors", "shows_countries", "shows_genres",
]


def clean_titles(titles: DataFrame) -> DataFrame:
    """The job's fill rules: listed text columns to 'N/A', missing year to 0."""
    return fill_zero_int(fill_text(titles, FILLED_TEXT), ["release_year"])


def shows_table(titles: DataFrame) -> DataFrame:
    """One row per show_id from its first delivered record, fills applied."""
    cleaned = clean_titles(titles.select(ORDER_COL, *SHOW_COLUMNS))
    return first_per_key(cleaned, [SHOW_KEY], SHOW_COLUMNS, ORDER_COL)


def items_of(titles: DataFrame, catalog: str) -> DataFrame:
    """(show_id, name) for every item of one list column, repeats included."""
    spec = LIST_COLUMNS[catalog]
    return list_items(titles.select(SHOW_KEY, spec.source), SHOW_KEY, spec.source)


def catalog_table(titles: DataFrame, catalog: str) -> DataFrame:
    """Catalog (id, name) of one list column."""
    return list_catalog(items_of(titles, catalog), LIST_COLUMNS[catalog].id_col)


def catalog_and_bridge(titles: DataFrame, catalog: str) -> tuple[DataFrame, DataFrame]:
    """Catalog and bridge of one list column, sharing one checkpointed id assignment."""
    spec = LIST_COLUMNS[catalog]
    items = items_of(titles, catalog)
    cat = list_catalog(items, spec.id_col)
    return cat, list_bridge(items, cat, SHOW_KEY, spec.id_col)


def media_tables(titles: DataFrame) -> dict[str, DataFrame]:
    """All nine media tables, parents first."""
    tables: dict[str, DataFrame] = {"shows": shows_table(titles)}
    bridges = {}
    for name, spec in LIST_COLUMNS.items():
        tables[name], bridges[spec.bridge] = catalog_and_bridge(titles, name)
    tables.update(bridges)
    return {name: tables[name] for name in TABLE_ORDER}


def _titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "titles")


def shows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Media ``shows`` table from ``titles`` under ``tables_dir``."""
    return shows_table(_titles(spark, tables_dir))


def actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actor catalog (actor_id, name)."""
    return catalog_table(_titles(spark, tables_dir), "actors")


def directors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Director catalog (director_id, name)."""
    return catalog_table(_titles(spark, tables_dir), "directors")


def countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country catalog (country_id, name)."""
    return catalog_table(_titles(spark, tables_dir), "countries")


def genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre catalog (genre_id, name)."""
    return catalog_table(_titles(spark, tables_dir), "genres")


def shows_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bridge (show_id, actor_id)."""
    return catalog_and_bridge(_titles(spark, tables_dir), "actors")[1]


def shows_directors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bridge (show_id, director_id)."""
    return catalog_and_bridge(_titles(spark, tables_dir), "directors")[1]


def shows_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bridge (show_id, country_id)."""
    return catalog_and_bridge(_titles(spark, tables_dir), "countries")[1]


def shows_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bridge (show_id, genre_id)."""
    return catalog_and_bridge(_titles(spark, tables_dir), "genres")[1]


def run_media_job(spark: SparkSession, titles_path: str, out_dir: str) -> str:
    """Run the whole media job: read titles, build the nine tables, write them as one set.

    Returns the folder of the committed table set (see :mod:`relform.operators.tableset`).
    """
    from relform.operators.tableset import write_table_set

    titles = spark.read.parquet(titles_path)
    return write_table_set(media_tables(titles), out_dir)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each table holds, used by the tests.
# ---------------------------------------------------------------------------

# Python's str.strip() set as an RE2 class: separators plus the ASCII and C1 controls.
_WS = r"[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x{85}]"


def _items_sql(col: str) -> str:
    return (
        f"SELECT show_id, regexp_replace(item, '^{_WS}+|{_WS}+$', '', 'g') AS name "
        f"FROM (SELECT show_id, unnest(string_split(\"{col}\", ', ')) AS item FROM titles "
        f"WHERE \"{col}\" IS NOT NULL AND \"{col}\" <> 'N/A')"
    )


def _catalog_sql(col: str, id_col: str) -> str:
    return (
        f"SELECT row_number() OVER (ORDER BY name) AS {id_col}, name "
        f"FROM (SELECT DISTINCT name FROM ({_items_sql(col)}))"
    )


def _bridge_sql(col: str, id_col: str) -> str:
    return (
        f"SELECT DISTINCT i.show_id, c.{id_col} FROM ({_items_sql(col)}) i "
        f"JOIN ({_catalog_sql(col, id_col)}) c USING (name)"
    )


SHOWS_SQL = """
SELECT show_id, type, title, coalesce(date_added, 'N/A') AS date_added,
       coalesce(release_year, 0) AS release_year, coalesce(rating, 'N/A') AS rating,
       coalesce(duration, 'N/A') AS duration, description
FROM (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY line_no) AS rn FROM titles)
WHERE rn = 1
"""

ACTORS_SQL = _catalog_sql("cast", "actor_id")
DIRECTORS_SQL = _catalog_sql("director", "director_id")
COUNTRIES_SQL = _catalog_sql("country", "country_id")
GENRES_SQL = _catalog_sql("listed_in", "genre_id")
SHOWS_ACTORS_SQL = _bridge_sql("cast", "actor_id")
SHOWS_DIRECTORS_SQL = _bridge_sql("director", "director_id")
SHOWS_COUNTRIES_SQL = _bridge_sql("country", "country_id")
SHOWS_GENRES_SQL = _bridge_sql("listed_in", "genre_id")
