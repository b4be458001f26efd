"""Which columns of a set of tables refer to which others, found from their values.

All values of all columns are counted once and then grouped by value. A group lists the columns
that hold the value, so it is never larger than the number of columns, and every pair of
columns meets only on values that they share.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, FloatType, NumericType, StringType

from relform.plans.exports import normalized_tables
from relform.session import materialize

#: Longer texts are compared by their SHA-256, so that descriptions are not shuffled whole.
LONG_TEXT_BYTES = 64


def value_text(name: str, dtype: DataType) -> Column | None:
    """A value with its kind, so that equal texts are equal values; null for null and NaN.

    Numbers compare by value whatever their type: 5 equals 5.0. Other types have no text.
    """
    value = F.col(f"`{name}`")
    text = value.cast("string")
    if isinstance(dtype, StringType):
        long_text = F.octet_length(text) >= LONG_TEXT_BYTES
        return F.when(long_text, F.concat(F.lit("sha256:"), F.sha2(text, 256))).otherwise(F.concat(F.lit("text:"), text))
    if isinstance(dtype, (DoubleType, FloatType)):
        whole = F.when((F.floor(value) == value) & (F.abs(value) < 2.0**63), value.cast("long")).cast("string")
        return F.when(~F.isnan(value), F.concat(F.lit("number:"), F.coalesce(whole, text)))
    if isinstance(dtype, NumericType):
        digits = F.when(F.contains(text, F.lit(".")), F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)
        return F.concat(F.lit("number:"), digits)
    return F.concat(F.lit("date:"), text) if isinstance(dtype, DateType) else None


def column_values(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """(table, column, value, n): how often each column holds each value."""
    out = None
    for name, df in tables:
        cells = [(f.name, value_text(f.name, f.dataType)) for f in df.schema.fields]
        held = F.array(*[F.struct(F.lit(c).alias("column"), v.alias("value")) for c, v in cells if v is not None])
        counts = (
            df.select(F.inline(held)).where(F.col("value").isNotNull()).groupBy("column", "value")
            .agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table"), "*")
        )
        out = counts if out is None else out.unionByName(counts)
    return out


def foreign_keys(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Pairs of columns of different tables of which one could refer to the other.

    A parent column holds no value twice. One row per child and parent column that share a
    value: (child_table, child_column, parent_table, parent_column, rows, orphans,
    orphan_share), with the child's rows that have a value and those whose value the parent
    lacks. A share of 0 supports the foreign key.
    """
    values = materialize(column_values(tables))
    columns = values.groupBy("table", "column").agg(F.sum("n").alias("rows"), (F.max("n") == 1).alias("is_unique"))
    # One row per column: small however large the tables are.
    known = values.join(columns, ["table", "column"])
    holders = known.groupBy("value").agg(F.collect_list(F.struct("table", "column", "n", "rows", "is_unique")).alias("held"))
    pairs = holders.select("held", F.explode(F.filter("held", lambda h: h["is_unique"])).alias("parent")).select(
        "parent", F.explode("held").alias("child")).where(F.col("child.table") != F.col("parent.table"))
    shared = pairs.groupBy(
        F.col("child.table").alias("child_table"), F.col("child.column").alias("child_column"),
        F.col("parent.table").alias("parent_table"), F.col("parent.column").alias("parent_column"),
    ).agg(F.first("child.rows").alias("rows"), F.sum("child.n").alias("found"))
    orphans = F.col("rows") - F.col("found")
    return shared.select(
        "child_table", "child_column", "parent_table", "parent_column", "rows", orphans.alias("orphans"),
        (orphans / F.col("rows")).alias("orphan_share"))


def discovered_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign keys that the eighteen normalized tables support, and how well."""
    return foreign_keys((name, df) for _, name, df in normalized_tables(spark, tables_dir))
