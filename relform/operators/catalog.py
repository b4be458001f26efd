"""List columns to catalog and bridge tables, with gap-free ids in code-point order.

A list column holds several values joined by ``", "``. Normalizing it gives a
catalog ``(id, name)`` with ids 1..N in name order and a bridge ``(owner key, id)``.

Ids at scale: a global ``row_number()`` window moves every name into one task.
Instead the distinct names are range-partitioned and sorted within partitions;
``monotonically_increasing_id()`` then encodes (partition index, position in the
partition). The only data collected into one place is one count per partition,
a table whose size is bounded by the partition count, never by the data.
The numbered names are checkpointed, because range bounds are sampled and the
catalog and its bridge must see the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relform.functions.text import LIST_SEPARATOR, MISSING_TEXT, is_present, split_items, strip_ws
from relform.session import materialize

# monotonically_increasing_id() keeps the partition index above bit 33.
_PARTITION_SHIFT = 33


def list_items(
    df: DataFrame,
    key: str,
    col: str,
    name_col: str = "name",
    sep: str = LIST_SEPARATOR,
    missing: str = MISSING_TEXT,
) -> DataFrame:
    """One row per (owner key, item) of a list column, repeats included.

    Cells that are null or exactly ``missing`` give no items. Items are split at
    each exact ``sep`` (empty pieces kept) and stripped of Unicode white space.
    """
    return (
        df.where(is_present(col, missing))
        .select(F.col(key), F.explode(split_items(col, sep)).alias("_item"))
        .select(F.col(key), strip_ws("_item").alias(name_col))
    )


def dense_ids(
    names: DataFrame,
    name_col: str = "name",
    id_col: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the distinct values of ``name_col`` 1..N in ascending code-point order.

    Spark compares strings by their UTF-8 bytes, which orders them by code point.
    Returns ``(id_col, name_col)``; the result is checkpointed.
    """
    spark = names.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = names.select(name_col).distinct()
    numbered = materialize(
        distinct.repartitionByRange(num_partitions, F.col(name_col).asc_nulls_first())
        .sortWithinPartitions(F.col(name_col).asc_nulls_first())
        .withColumn("_mid", F.monotonically_increasing_id())
        .select(
            name_col,
            F.shiftright("_mid", _PARTITION_SHIFT).alias("_pid"),
            (F.col("_mid") - F.shiftleft(F.shiftright("_mid", _PARTITION_SHIFT), _PARTITION_SHIFT))
            .alias("_pos"),
        )
    )
    # One row per non-empty partition: how many names precede it. The window runs
    # over at most num_partitions rows.
    offsets = (
        numbered.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    )
    return numbered.join(F.broadcast(offsets), "_pid").select(
        (F.col("_offset") + F.col("_pos") + 1).cast("long").alias(id_col), F.col(name_col)
    )


def list_catalog(
    items: DataFrame, id_col: str, name_col: str = "name", num_partitions: int | None = None
) -> DataFrame:
    """Catalog ``(id_col, name)`` of the distinct items produced by :func:`list_items`."""
    return dense_ids(items, name_col, id_col, num_partitions)


def list_bridge(items: DataFrame, catalog: DataFrame, key: str, id_col: str,
                name_col: str = "name") -> DataFrame:
    """Bridge ``(key, id_col)``: distinct owner/item pairs with items swapped for ids.

    The join is a many-to-one equi-join; adaptive execution broadcasts the catalog
    when its measured size allows and splits skewed (popular) names otherwise.
    """
    return (
        items.join(catalog, name_col, "inner")
        .select(key, id_col)
        .distinct()
    )
