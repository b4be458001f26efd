"""Repeating groups: wide metric columns to a long table and back."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Metric columns of the clinical job: names starting with d1_ or h1_ (case-sensitive).
METRIC_PATTERN = r"^(d1|h1)_"


def metric_columns(df: DataFrame, pattern: str = METRIC_PATTERN) -> list[str]:
    """Names of the columns matching ``pattern``, in table order."""
    rx = re.compile(pattern)
    return [c for c in df.columns if rx.match(c)]


def unpivot_metrics(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    name_col: str = "metric_name",
    value_col: str = "metric_value",
    fill: float | None = None,
) -> DataFrame:
    """One row per input row and metric column: ``(*id_cols, name_col, value_col)``.

    Values are cast to double first so mixed numeric types unpivot together;
    ``fill`` replaces missing values when given. No rows are dropped.
    """
    id_cols = list(id_cols)
    if not value_cols:
        schema = df.select(*id_cols).schema.add(name_col, "string").add(value_col, "double")
        return df.sparkSession.createDataFrame([], schema)
    values = {c: F.col(c).cast("double") for c in value_cols}
    if fill is not None:
        values = {c: F.coalesce(v, F.lit(float(fill))) for c, v in values.items()}
    wide = df.select(*id_cols, *[v.alias(c) for c, v in values.items()])
    return wide.unpivot(id_cols, list(value_cols), name_col, value_col)


def pivot_metrics(
    long: DataFrame, id_col: str, metric_names: Sequence[str],
    name_col: str = "metric_name", value_col: str = "metric_value",
) -> DataFrame:
    """Inverse of :func:`unpivot_metrics` for one value per (id, metric).

    The metric list is passed in, so Spark does not run a job to discover it, and
    each metric becomes a conditional aggregate evaluated map-side.
    """
    aggs = [
        F.max(F.when(F.col(name_col) == F.lit(m), F.col(value_col))).alias(m) for m in metric_names
    ]
    return long.groupBy(id_col).agg(*aggs)
