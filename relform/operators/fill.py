"""Missing-value handling of the jobs, and dropping stray columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, NumericType, StringType

from relform.functions.text import MISSING_TEXT


def fill_text(df: DataFrame, cols: Sequence[str], value: str = MISSING_TEXT) -> DataFrame:
    """Fill nulls in the listed columns with ``value``; absent columns are skipped."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(value)) for c in present})


def fill_zero_int(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls (and NaN) with 0 and truncate to a 64-bit integer (``-1.9`` gives ``-1``)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for c in cols:
        if c in types:
            whole = F.col(c)
            if not isinstance(types[c], IntegralType):  # whole numbers stay exact, whatever their size
                as_double = whole.cast("double")
                whole = F.when(~F.isnan(as_double), as_double).try_cast("long")
            out[c] = F.coalesce(whole.cast("long"), F.lit(0).cast("long"))
    return df.withColumns(out)


def fill_by_type(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Fill every numeric column with 0 and every text column with ``'N/A'``.

    A floating NaN counts as missing, like a null.
    """
    fills = {}
    for field in df.schema.fields:
        if field.name in exclude:
            continue
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.col(field.name)
            fills[field.name] = F.when(c.isNull() | F.isnan(c), F.lit(0).cast(field.dataType)).otherwise(c)
        elif isinstance(field.dataType, NumericType):
            fills[field.name] = F.coalesce(F.col(field.name), F.lit(0).cast(field.dataType))
        elif isinstance(field.dataType, StringType):
            fills[field.name] = F.coalesce(F.col(field.name), F.lit(MISSING_TEXT))
    return df.withColumns(fills)


def drop_named_like(df: DataFrame, fragment: str, case_sensitive: bool = False) -> DataFrame:
    """Drop every column whose name contains ``fragment``, whatever it holds."""
    if case_sensitive:
        junk = [c for c in df.columns if fragment in c]
    else:
        junk = [c for c in df.columns if fragment.lower() in c.lower()]
    return df.drop(*junk)
