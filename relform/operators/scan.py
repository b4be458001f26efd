"""Prefix scans (running max / running sum) over a global row order.

A window ``ORDER BY`` without ``PARTITION BY`` puts every row into one task. This
operator keeps the work spread out:

1. range-partition the rows on (segment, order) and number them within each
   partition (``monotonically_increasing_id`` encodes the partition index);
   the result is checkpointed so the sampled range bounds cannot change;
2. aggregate each (partition, segment) — a table of at most
   ``partitions + segments`` rows — and scan *that* per segment to get the
   carry into every partition;
3. scan inside each partition with a window partitioned by the partition index,
   and combine with the carry.

Segments (for example one scan per file) restart the scan; a segment that holds
a third of all rows is still split across many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relform.session import materialize

_SHIFT = 33


def prefix_scan(
    df: DataFrame,
    order_cols: Sequence[str],
    value_col: str,
    out_col: str,
    how: str = "max",
    inclusive: bool = False,
    segment_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the running ``how`` ('max' or 'sum') of ``value_col`` over rows
    ordered by ``order_cols`` within each segment. With ``inclusive=False`` the row
    itself is left out (null, or 0 for sums, when nothing precedes it).
    ``order_cols`` must be unique within a segment.
    """
    if how not in ("max", "sum"):
        raise ValueError("how must be 'max' or 'sum'")
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    seg = list(segment_cols)
    keys = seg + list(order_cols)
    agg = F.max if how == "max" else F.sum

    numbered = materialize(
        df.repartitionByRange(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.shiftright(F.monotonically_increasing_id(), _SHIFT))
    )

    # Carry into each (partition, segment): the aggregate over earlier partitions.
    per_part = numbered.groupBy("_pid", *seg).agg(agg(value_col).alias("_part"))
    carry_w = (Window.partitionBy(*seg) if seg else Window.partitionBy(F.lit(0))).orderBy("_pid")
    carry = per_part.select(
        "_pid", *seg,
        agg("_part").over(carry_w.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )

    frame_end = Window.currentRow if inclusive else -1
    inner_w = (
        Window.partitionBy("_pid", *seg).orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    scanned = numbered.withColumn("_inner", agg(value_col).over(inner_w)).join(carry, ["_pid", *seg])
    if how == "max":
        combined = F.greatest("_carry", "_inner")
    else:
        combined = F.coalesce("_carry", F.lit(0)) + F.coalesce("_inner", F.lit(0))
    return scanned.withColumn(out_col, combined).drop("_pid", "_carry", "_inner")
