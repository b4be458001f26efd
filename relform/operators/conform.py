"""What the target database would accept: declared types, keys and foreign keys.

A relational target refuses a row whose text is too long for its column, whose
number overflows the column type, or whose key is null or repeated. Rather than
abort a whole load, these operators return the offending rows with a reason so
the caller can quarantine them and load the rest.

* :func:`type_rejects`      one row per (table row, failing column) with a reason.
* :func:`accepted_rows`     the rows that pass every rule.
* :func:`key_violations`    key values that are null in a part or repeated.
* :func:`foreign_key_orphans` non-null child values without a parent row.
* :func:`insert_if_absent`  append only batch rows whose key the target lacks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

INT32_MIN, INT32_MAX = -2147483648, 2147483647

# Written for a null key part in key texts.
NULL_PART = "\\N"


@dataclass(frozen=True)
class Rule:
    """A constraint on one column.

    kind: 'not_null'; 'max_len' (arg: characters); 'int32' (32-bit range);
    'money' (arg: (precision, scale), value rounded half away from zero).
    """

    column: str
    kind: str
    arg: object = None


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A table as the target declares it.

    ``types`` names the SQL types of columns that neither a rule nor the Spark type tells.
    """

    name: str
    key: tuple[str, ...]
    rules: tuple[Rule, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    types: Mapping[str, str] = field(default_factory=dict)


def plain_text(c: Column, dtype) -> Column:
    """Value as text, numbers in plain decimal form (no exponent, no trailing zeros)."""
    if isinstance(dtype, (DoubleType, FloatType)):
        as_dec = F.regexp_replace(
            F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ""
        )
        return F.when(F.isnan(c), F.lit("NaN")).otherwise(F.coalesce(as_dec, c.cast("string")))
    if isinstance(dtype, DecimalType):
        return F.regexp_replace(F.regexp_replace(c.cast("string"), r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return c.cast("string")


def key_text(df: DataFrame, key: Sequence[str]) -> Column:
    """Key parts as text joined by '|', a null part written as ``\\N``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [F.coalesce(plain_text(F.col(k), types[k]), F.lit(NULL_PART)) for k in key]
    return F.concat_ws("|", *parts)


def money(c: str | Column, scale: int = 2) -> Column:
    """A double as the decimal a money column stores.

    The value is first taken to 15 significant digits (so 2.6749999999999998
    reads as 2.675), then rounded half away from zero to ``scale`` decimals.
    """
    c = (F.col(c) if isinstance(c, str) else c).cast("double")
    fifteen = F.format_string("%.14e", c).try_cast("decimal(38,18)")
    # Writing out the digits is slow. For amounts that are clearly nearer to one decimal than to
    # the next, they can't change the result: below 1e11 units, 15 digits are exact to 0.001 units.
    units = F.abs(c) * 10.0**scale
    clear = (units < 1e11) & (F.abs(units - F.floor(units) - 0.5) > 0.001)
    nearest = (F.signum(c) * F.floor(units + 0.5)).cast("long").cast("decimal(12,0)")
    stored = f"decimal({21 + scale},{scale})"
    quick = (nearest * F.lit(Decimal(1).scaleb(-scale))).cast(stored)
    return F.when(c.isNotNull() & ~F.isnan(c), F.when(clear, quick).otherwise(F.round(fifteen, scale).cast(stored)))


def _failure(rule: Rule) -> tuple[Column, str]:
    c = F.col(rule.column)
    if rule.kind == "not_null":
        return c.isNull(), "null"
    if rule.kind == "max_len":
        return F.char_length(c) > F.lit(rule.arg), "too_long"
    if rule.kind == "int32":
        return (c < F.lit(INT32_MIN)) | (c > F.lit(INT32_MAX)), "out_of_range"
    if rule.kind == "money":
        precision, scale = rule.arg
        limit = 10 ** (precision - scale)
        rounded = money(c, scale)
        # Rounding changes an amount by less than 1.
        bad = (F.abs(c) >= F.lit(limit - 1)) & ~F.isnan(c) & (rounded.isNull() | (F.abs(rounded) >= F.lit(limit)))
        return bad, "out_of_range"
    raise ValueError(f"unknown rule kind {rule.kind}")


def row_faults(spec: TableSpec) -> Column:
    """Array of (column_name, reason) for the rules of ``spec`` that a row breaks."""
    checks = []
    for rule in spec.rules:
        failed, reason = _failure(rule)
        checks.append(F.when(F.coalesce(failed, F.lit(False)),
                             F.struct(F.lit(rule.column).alias("column_name"),
                                      F.lit(reason).alias("reason"))))
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull()) if checks else F.array()
    return broken.cast("array<struct<column_name:string,reason:string>>")


def type_rejects(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, key_text, column_name, reason) per table row and failing column."""
    return (
        df.select(key_text(df, spec.key).alias("key_text"), F.explode(row_faults(spec)).alias("_f"))
        .select(F.lit(spec.name).alias("table_name"), "key_text", "_f.column_name", "_f.reason")
        .distinct()
    )


def accepted_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows that break no rule of ``spec``."""
    ok = F.lit(True)
    for rule in spec.rules:
        failed, _ = _failure(rule)
        ok = ok & ~F.coalesce(failed, F.lit(False))
    return df.where(ok)


def key_violations(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """(table_name, key_text, problem, rows) for keys with a null part or more than one row."""
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    bad = counts.where(any_null | (F.col("rows") > 1))
    return bad.select(
        F.lit(table_name).alias("table_name"),
        key_text(bad, key).alias("key_text"),
        F.when(any_null, F.lit("null")).otherwise(F.lit("duplicate")).alias("problem"),
        "rows",
    )


def foreign_key_orphans(
    child: DataFrame, child_table: str, fk: ForeignKey, parent: DataFrame
) -> DataFrame:
    """(child_table, fk_column, key_text, rows): non-null child values with no parent row."""
    values = child.where(F.col(fk.column).isNotNull()).groupBy(fk.column).agg(
        F.count(F.lit(1)).alias("rows")
    )
    parents = parent.select(F.col(fk.parent_column).alias(fk.column)).where(
        F.col(fk.column).isNotNull()
    ).distinct()
    orphans = values.join(parents, fk.column, "left_anti")
    return orphans.select(
        F.lit(child_table).alias("child_table"), F.lit(fk.column).alias("fk_column"),
        key_text(orphans, [fk.column]).alias("key_text"), "rows",
    )


def insert_if_absent(
    target: DataFrame, batch: DataFrame, key: Sequence[str], stamp_col: str | None = None,
    order_col: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Target rows unchanged plus batch rows whose key the target lacks.

    When the batch may repeat a key, ``order_col`` names its row order and only
    the first row per key is a candidate (a later one would conflict with it).
    Batch rows with a null key part are returned separately as rejects (reason
    'null_key'). ``stamp_col``, if given, is set to one load time for the batch.
    Applying the same batch again changes nothing.
    """
    key = list(key)
    if order_col is not None:
        from relform.operators.dedup import first_per_key

        batch = first_per_key(batch, key, [c for c in batch.columns if c != order_col], order_col)
    has_null = F.lit(False)
    for k in key:
        has_null = has_null | F.col(k).isNull()
    rejects = batch.where(has_null).withColumn("reason", F.lit("null_key"))
    fresh = batch.where(~has_null).join(target.select(*key), key, "left_anti")
    if stamp_col is not None:
        stamp_type = dict(target.dtypes).get(stamp_col, "timestamp")
        fresh = fresh.withColumn(stamp_col, F.current_timestamp().cast(stamp_type))
    return target.unionByName(fresh.select(*target.columns)), rejects
