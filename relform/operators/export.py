"""Exports: PostgreSQL insert scripts and clean CSV folders, written by Spark tasks.

SQL rendering is a column expression, so statements are built inside the
executors and written as text part files; no row passes through the driver.
Literals follow PostgreSQL: text in single quotes with quotes doubled (backslash
is not an escape), dates and times quoted, numbers bare (a double in any form
that reads back as the same double), NaN and infinities quoted, null as NULL.
"""

from __future__ import annotations

import os
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, FloatType, IntegerType, IntegralType, LongType,
    TimestampNTZType, TimestampType,
)

from relform.functions.text import sql_safe_name
from relform.operators.conform import TableSpec
from relform.operators.tableset import write_counted


# PostgreSQL reserved key words (they cannot be bare column or table names).
RESERVED_WORDS = frozenset("""
all analyse analyze and any array as asc asymmetric both case cast check collate column
constraint create current_catalog current_date current_role current_time current_timestamp
current_user default deferrable desc distinct do else end except false fetch for foreign from
grant group having in initially intersect into lateral leading limit localtime localtimestamp
not null offset on only or order placing primary references returning select session_user
some symmetric system_user table then to trailing true union unique user using variadic when
where window with
""".split())

_BARE = re.compile(r"^[a-z_][a-z0-9_]*$")


def sql_identifier(name: str) -> str:
    """A name as PostgreSQL reads it: bare when safe, else double-quoted."""
    if _BARE.match(name) and name not in RESERVED_WORDS:
        return name
    return '"' + name.replace('"', '""') + '"'


def sql_column_names(columns: Sequence[str]) -> list[str]:
    """SQL-safe, quoted-if-needed names of ``columns``; raises on an empty or clashing name."""
    safe = [sql_safe_name(c) for c in columns]
    seen: dict[str, str] = {}
    for original, name in zip(columns, safe, strict=True):
        if not name:
            raise ValueError(f"column {original!r} has no SQL-safe name")
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {original!r} both become {name!r}")
        seen[name] = original
    return [sql_identifier(n) for n in safe]


def sql_literal(c: Column, dtype) -> Column:
    """Render one column as PostgreSQL literals."""
    if isinstance(dtype, (DoubleType, FloatType)):
        special = (
            F.when(F.isnan(c), F.lit("'NaN'"))
            .when(c == float("inf"), F.lit("'Infinity'"))
            .when(c == float("-inf"), F.lit("'-Infinity'"))
        )
        body = F.coalesce(special, c.cast("string"))
    elif isinstance(dtype, (IntegralType, DecimalType)):
        body = c.cast("string")
    elif isinstance(dtype, BooleanType):
        body = F.when(c, F.lit("TRUE")).otherwise(F.lit("FALSE"))
    elif isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        body = F.concat(F.lit("'"), c.cast("string"), F.lit("'"))
    else:
        body = F.concat(F.lit("'"), F.replace(c.cast("string"), F.lit("'"), F.lit("''")), F.lit("'"))
    return F.coalesce(body, F.lit("NULL"))


def insert_statements(df: DataFrame, table: str, named: bool = True) -> Column:
    """``INSERT INTO t [(cols)] VALUES (...) ON CONFLICT DO NOTHING;`` for each row.

    Column names are made SQL-safe; the constant prefix is one literal.
    """
    names = sql_column_names(df.columns)
    cols = f" ({', '.join(names)})" if named else ""
    values = F.concat_ws(", ", *[sql_literal(F.col(f.name), f.dataType) for f in df.schema.fields])
    return F.concat(F.lit(f"INSERT INTO {table}{cols} VALUES ("), values,
                    F.lit(") ON CONFLICT DO NOTHING;"))


def inferred_sql_type(dtype) -> str:
    """SQL column type from a Spark type: integers INTEGER/BIGINT, doubles FLOAT, else text."""
    if isinstance(dtype, LongType):
        return "BIGINT"
    if isinstance(dtype, (IntegerType, IntegralType)):
        return "INTEGER"
    if isinstance(dtype, (DoubleType, FloatType)):
        return "FLOAT"
    return "VARCHAR(255)"


def create_table_sql(
    df: DataFrame, table: str, primary_key: str | None,
    foreign_keys: Sequence[tuple[str, str, str]] = (),
) -> str:
    """``CREATE TABLE IF NOT EXISTS`` with types from the schema, an inline primary key
    and ``FOREIGN KEY (col) REFERENCES parent(col)`` clauses."""
    parts = []
    names = sql_column_names(df.columns)
    for f, name in zip(df.schema.fields, names, strict=True):
        line = f"    {name} {inferred_sql_type(f.dataType)}"
        if f.name == primary_key:
            line += " PRIMARY KEY"
        parts.append(line)
    for col, parent, parent_col in foreign_keys:
        parts.append(f"    FOREIGN KEY ({sql_column_names([col])[0]}) "
                     f"REFERENCES {parent}({sql_column_names([parent_col])[0]})")
    return f"CREATE TABLE IF NOT EXISTS {table} (\n" + ",\n".join(parts) + "\n);"


def declared_table_sql(df: DataFrame, spec: TableSpec) -> str:
    """``CREATE TABLE IF NOT EXISTS`` for the columns of ``df`` under the rules and keys of ``spec``."""
    ruled = {
        "max_len": lambda arg: f"VARCHAR({arg})", "int32": lambda _: "INT",
        "money": lambda arg: f"DECIMAL({arg[0]},{arg[1]})",
    }
    types = {r.column: ruled[r.kind](r.arg) for r in spec.rules if r.kind in ruled} | dict(spec.types)
    required = {r.column for r in spec.rules if r.kind == "not_null"} - set(spec.key)
    parents = {fk.column: f" REFERENCES {fk.parent}({fk.parent_column})" for fk in spec.foreign_keys}
    by_spark_type = {"bigint": "INT", "int": "INT", "date": "DATE"}
    columns = [
        f"{name} {types.get(name) or by_spark_type.get(dtype, 'TEXT')}"
        + " NOT NULL" * (name in required) + parents.get(name, "")
        for name, dtype in df.dtypes
    ]
    return f"CREATE TABLE IF NOT EXISTS {spec.name} ({', '.join(columns)}, PRIMARY KEY ({', '.join(spec.key)}));"


def script_rows(
    tables: Mapping[str, DataFrame],
    ddl: Mapping[str, str] | None = None,
    named: bool = True,
    order_cols: Sequence[str] = (),
) -> DataFrame:
    """All statements of a script as rows ``(section, kind, table_name, position, statement)``.

    Section 0 is ``BEGIN``, sections 1..n the tables in order (kind 0 the DDL,
    kind 1 the inserts), section n+1 ``COMMIT``. Whole numbers in ``order_cols`` are not
    stored: they give the ``position`` of a table's inserts, if the table has them.
    """
    spark = next(iter(tables.values())).sparkSession
    head = [(0, 0, "", "BEGIN;")]
    frames = []
    unordered = F.array().cast("array<long>").alias("position")
    for section, (name, df) in enumerate(tables.items(), start=1):
        places = [F.col(c).cast("long") for c in order_cols if c in df.columns]
        if ddl and name in ddl:
            head.append((section, 0, name, ddl[name]))
        frames.append(df.select(
            F.lit(section).alias("section"), F.lit(1).alias("kind"), F.lit(name).alias("table_name"),
            F.array(*places).alias("position") if places else unordered,
            insert_statements(df.drop(*order_cols), name, named).alias("statement"),
        ))
    head.append((len(tables) + 1, 0, "", "COMMIT;"))
    out = spark.createDataFrame(head, "section int, kind int, table_name string, statement string").select(
        "section", "kind", "table_name", unordered, "statement")
    for f in frames:
        out = out.unionByName(f)
    return out


def write_script(rows: DataFrame, path: str) -> int:
    """Write statements as UTF-8 text in script order; return the statements written.

    A global sort range-partitions the statements, so part files hold consecutive
    pieces of the script: concatenated in name order they form one transaction.
    """
    ordered = rows.orderBy("section", "kind", "position", "statement").select("statement")
    return write_counted(ordered, path, "text")


# CSV layout of exported tables: header line, RFC 4180 quoting, null as an empty
# field, an empty string as "", leading and trailing spaces kept.
CSV_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "nullValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n", "dateFormat": "yyyy-MM-dd",
}

# Reading an export back: only an unquoted empty field is null ("" stays empty text).
CSV_READ_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "nullValue": "\u0000", "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "dateFormat": "yyyy-MM-dd",
}


def write_csv_tables(tables: Mapping[str, DataFrame], out_dir: str) -> list[tuple[str, int, str]]:
    """Write one CSV folder per table; return (table_name, rows, header) per table."""
    report = []
    for name, df in tables.items():
        rows = write_counted(df, os.path.join(out_dir, name), "csv", **CSV_OPTIONS)
        report.append((name, rows, ",".join(df.columns)))
    return report


def read_csv_table(spark, path: str, schema) -> DataFrame:
    """Read back an exported CSV folder with its schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
