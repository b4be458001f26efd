"""Names that a few typing errors turn into each other, without comparing all pairs.

Two names at most two edits apart become equal once up to two characters are deleted from
each of them. Every name is therefore listed under all of its shortened forms, and only names
that meet under one are compared. Long names would have too many of these. They are cut into
three pieces instead, one of which two edits must leave intact, at most two places away.

Both ways find every pair; the edit distance of each pair found is then computed exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relform.operators.pairs import pairs_in_groups
from relform.session import materialize

MAX_EDITS = 2
#: Names of up to so many characters are listed under their shortened forms.
SHORT_NAME = 40


def _one_deleted(name: Column) -> Column:
    """The forms of ``name`` with one character deleted; none for an empty name."""
    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(
        places, lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1))))


def _shortened(name: Column) -> Column:
    once = _one_deleted(name)
    return F.concat(F.array(name), once, F.flatten(F.transform(once, _one_deleted)))


def _pieces(name: Column) -> Column:
    """Pieces of ``name`` where the three pieces of a name of similar length can have moved to."""
    moves = range(-MAX_EDITS, MAX_EDITS + 1)
    places = F.array(*[
        F.struct(F.lit(longer).alias("longer"), F.lit(number).alias("number"), F.lit(move).alias("move"))
        for longer in moves for number in range(3) for move in moves
    ])

    def piece(place: Column) -> Column:
        """The piece with the length and number it has in the other name; null before the start."""
        total = F.length(name) + place["longer"]
        size = F.floor(total / 3).cast("int")
        start = size * place["number"] + place["move"] + 1
        return F.when(start > 0, F.concat(total, F.lit(" "), place["number"], F.lit(" "), F.substr(name, start, size)))

    return F.filter(F.transform(places, piece), F.isnotnull)


def similar_names(names: DataFrame, group_col: str, name_col: str) -> DataFrame:
    """(``group_col``, name_a, name_b, edits) for different names of a group 1 or 2 edits apart.

    An edit inserts, deletes or replaces one character. ``name_a`` comes first in code-point
    order. Null groups and names take no part, and repeated rows count once.
    """
    item = F.struct(F.col(group_col).alias("group"), F.col(name_col).alias("name"))
    distinct = names.where(F.col(group_col).isNotNull() & F.col(name_col).isNotNull()).select(item.alias("i")).distinct()
    name, length = F.col("i.name"), F.length("i.name")
    # A name at the limit may meet names on either side of it.
    keys = distinct.where(length <= SHORT_NAME).select("i", F.explode(_shortened(name)).alias("key")).unionByName(
        distinct.where(length > SHORT_NAME - MAX_EDITS).select("i", F.explode(_pieces(name)).alias("key")))
    members = materialize(keys.select(F.struct("i.group", F.xxhash64("key").alias("key")).alias("g"), "i").distinct())
    shared = members.groupBy("g").count().where(F.col("count") > 1)
    candidates = pairs_in_groups(members.join(shared, "g", "left_semi")).distinct()
    return candidates.select(
        F.col("a.group").alias(group_col), F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"),
        F.levenshtein("a.name", "b.name", MAX_EDITS).alias("edits"),
    ).where(F.col("edits") > 0)
