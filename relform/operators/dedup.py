"""De-duplication and entity extraction with an explicit row order.

"First" and "last" always refer to an order column (the delivery order), never
to whatever order Spark happens to produce. Every operator here is an
aggregation, so Spark combines map-side before the shuffle: a key that holds a
third of all rows is reduced inside each task instead of landing in one task,
which a ``row_number()`` window would do. Only where nearly every row is a group of
its own does combining save nothing; :func:`dealt_by` is for these.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that a task groups where nearly each is a group of its own: some 250 MB of invoice lines.
TASK_ROWS = 500_000


def _struct_of(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def dealt_by(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Deal rows out by their values in ``cols``, to be grouped by them where copies are few.

    A task that reads rows would otherwise keep nearly all of them in memory to combine them,
    however many it reads. Dealt out first, they are grouped in tasks of ``TASK_ROWS`` or fewer
    on average.
    """
    tasks = math.ceil(df.count() / TASK_ROWS)
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*cols)
    # With a stated number, Spark doesn't join partitions. It would join them by their compressed
    # size, which says little of the memory that their rows need.
    return df.repartition(tasks, *cols)


def first_per_key(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], order_col: str
) -> DataFrame:
    """Per value of ``keys`` (null is a value), the row with the smallest ``order_col``.

    Returns ``keys`` followed by ``cols`` (columns already in ``keys`` are not repeated).
    """
    keys = list(keys)
    rest = [c for c in cols if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.min_by(_struct_of(rest), F.col(order_col)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def last_distinct_per_key(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], order_col: str
) -> DataFrame:
    """Drop repeated rows (keeping each at its first position), then keep per key
    the distinct row whose first position is latest.

    For a key whose rows read A, B, A this gives B: the second A is a repeat of the
    first and keeps the first A's position.
    """
    keys = list(keys)
    rest = [c for c in cols if c not in keys]
    firsts = df.groupBy(*keys, *rest).agg(F.min(order_col).alias("_first"))
    picked = firsts.groupBy(*keys).agg(F.max_by(_struct_of(rest), F.col("_first")).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact duplicate removal over ``cols`` (all columns by default); nulls compare equal."""
    cols = list(cols) if cols is not None else df.columns
    return df.select(*cols).distinct()


def nan_to_null(c: str | Column) -> Column:
    """Treat a floating NaN as a missing value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def consolidate_lines(
    df: DataFrame, keys: Sequence[str], sum_col: str, mean_col: str
) -> DataFrame:
    """Group lines with non-null keys: sum of ``sum_col`` (0 when all null) and the
    plain, unweighted mean of non-null, non-NaN ``mean_col`` (null when none)."""
    keys = list(keys)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (
        df.where(present)
        .groupBy(*keys)
        .agg(
            F.coalesce(F.sum(sum_col), F.lit(0)).cast("long").alias(sum_col),
            F.avg(nan_to_null(mean_col)).alias(mean_col),
        )
    )
