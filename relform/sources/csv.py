"""Reading headed CSV files of any layout with Spark's own CSV source.

* Each file is read with its own encoding: UTF-8 if all its lines are valid UTF-8, else
  ISO-8859-1. Files whose quoted fields hold line breaks are read whole by one task each,
  all others in splits by many. So there is one read for each kind of file.
* The header is taken from the first file; files with another one go to quarantine. A blank
  name becomes ``Unnamed: <position>`` and a repeated name ``name.1``, ``name.2``, ...
  (position counts from 0).
* Types are inferred in one aggregation over all values: a column whose non-missing values
  all are plain integers is ``bigint`` (gaps stay integral), else as numbers ``double``, else
  ``True``/``False`` ``boolean``, else text; a column with no value at all is ``double``.
* ``line_no`` numbers records in delivery order (files in name order, records in file order),
  so "first" and "last" keep meaning.
"""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relform.session import materialize
from relform.sources.delimited import (
    BAD_HEADER, FIELD_COUNT, NA_TOKENS, decode_lines, ends_open, read_delivered_lines, typed_records,
)

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_BOOLEAN_TEXT = ["True", "False", "TRUE", "FALSE", "true", "false"]
#: Holds the text of records that don't have the header's number of fields.
_UNREAD = "_unread_record"
_CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _UNREAD,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "recursiveFileLookup": "true",
    # Missing values are told by their text afterwards, so the parser itself maps nothing to null.
    "nullValue": "\u0000", "emptyValue": "",
}


def header_names(header_text: str) -> list[str]:
    """Column names from a header line, with blank and repeated names made unique."""
    raw = next(csv.reader(io.StringIO(header_text)))
    names, seen = [], {}
    for i, name in enumerate(raw):
        name = name if name.strip() else f"Unnamed: {i}"
        base, n = name, seen.get(name, 0)
        while name in seen:
            n += 1
            name = f"{base}.{n}"
        seen[base] = n
        seen[name] = 0
        names.append(name)
    return names


def column_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, inferred_type, missing, present) per text column, in one pass.

    The type is bigint, double, boolean or string, whichever all present values fit
    first; a column without values is double.
    """
    profiles = []
    for c in columns:
        v = F.col(f"`{c}`")
        present = F.count(v)
        fits = {
            "bigint": F.when(v.rlike(INTEGER_PATTERN), v).try_cast("bigint"),
            "double": F.when(v.rlike(DECIMAL_PATTERN), v),
            "boolean": F.when(v.isin(*_BOOLEAN_TEXT), v),
        }
        inferred = F.when(present == 0, F.lit("double"))
        for dtype, fitting in fits.items():
            inferred = inferred.when(F.count(fitting) == present, F.lit(dtype))
        profiles.append(F.struct(
            F.lit(c).alias("column_name"), inferred.otherwise("string").alias("inferred_type"),
            (F.count(F.lit(1)) - present).alias("missing"), present.alias("present"),
        ))
    return df.agg(F.array(*profiles).alias("_columns")).select(F.inline("_columns"))


def infer_types(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """Spark type per text column (one row per column reaches the driver)."""
    return {r["column_name"]: r["inferred_type"] for r in column_types(df, columns).collect()}


def delivered_text(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """Records of files delivered line by line as text columns, and the columns' names.

    The shared header is taken from the first file. Without any file there are no columns.
    """
    heads = decode_lines(lines).where(F.col("file_line") == 1)
    first = heads.orderBy("file_name").select(F.regexp_replace("text", "^\ufeff", "").alias("text")).first()
    if first is None:
        return lines.select("file_name"), []
    names = header_names(first["text"])
    return read_delivered_lines(lines, [(n, "string") for n in names], first["text"])[0], names


def _typed(c: str, dtype: str):
    v = F.col(f"`{c}`")
    if dtype == "bigint":
        return v.try_cast("bigint").alias(c)
    if dtype == "boolean":
        return F.when(F.lower(v) == "true", F.lit(True)).when(F.lower(v) == "false", F.lit(False)).alias(c)
    if dtype == "double":
        return v.try_cast("double").alias(c)
    return v.alias(c)


def text_lines(lines: DataFrame) -> DataFrame:
    """Lines of Spark's text source with the file, and the part of it, that they come from."""
    place = lines.metadataColumn("_metadata")
    return lines.select("value", place["file_path"].alias("path"), place["file_block_start"].alias("start"))


def file_kinds(lines: DataFrame) -> DataFrame:
    """(path, encoding, multi_line, header) per file, from its :func:`text_lines`."""
    return lines.withColumn("at", F.monotonically_increasing_id()).groupBy("path").agg(
        F.when(F.bool_and(F.is_valid_utf8("value")), "UTF-8").otherwise("ISO-8859-1").alias("encoding"),
        F.bool_or(ends_open(F.regexp_replace("value", "\r$", ""), False)).alias("multi_line"),
        F.min_by(F.col("value").cast("binary"), F.struct("start", "at")).alias("header"),
    )


def csv_records(lines: DataFrame, header: str | None = None) -> tuple[DataFrame, list[str]]:
    """Records of the files whose :func:`text_lines` are given, and the header's names.

    Returns ``(file_name, record_no, fields, text, reason)`` rows, checkpointed, with
    ``record_no`` counted from 1 in each file. ``text`` and ``reason`` are null for records
    that have as many fields as the header, which by default is that of the first file.
    One row per file reaches the driver, which lists the files in any case.
    """
    spark = lines.sparkSession
    kinds, unread, names = defaultdict(list), [], []
    for file in file_kinds(lines).orderBy("path").collect():
        own = bytes(file.header).decode("utf-8" if file.encoding == "UTF-8" else "latin-1").removeprefix("\ufeff").removesuffix("\r")
        header = own if header is None else header
        if own == header:
            # Characters that have a meaning in path patterns stand for themselves here.
            path = re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(file.path))
            kinds[file.encoding, file.multi_line].append(path)
        else:
            unread.append((file.path, None, None, own, BAD_HEADER))
    schema = "file_name string, record_no long, fields array<string>, text string, reason string"
    records = spark.createDataFrame(unread, schema)
    if header is not None:
        names = header_names(header)
    cells = [f"c{k}" for k in range(len(names))]
    found = None
    for (encoding, multi_line), paths in kinds.items():
        rows = spark.read.options(**_CSV_OPTIONS, encoding=encoding, multiLine=multi_line).schema(
            ", ".join(f"{c} string" for c in [*cells, _UNREAD])).csv(paths)
        place = rows.metadataColumn("_metadata")
        part = rows.select(place["file_path"].alias("file_name"), place["file_block_start"].alias("start"),
                           F.monotonically_increasing_id().alias("at"), F.array(*cells).alias("fields"), F.col(_UNREAD).alias("text"))
        found = part if found is None else found.unionByName(part)
    if found is None:
        return records, names
    found = materialize(found)
    # One row for each part of a file that a task reads: where it begins, and the records before it.
    parts = found.groupBy("file_name", "start").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("records"))
    earlier = Window.partitionBy("file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("records").over(earlier), F.lit(0))).drop("records")
    reason = F.when(F.col("text").isNotNull(), F.lit(FIELD_COUNT))
    return found.join(parts, ["file_name", "start"]).select(
        "file_name", (F.col("before") + F.col("at") - F.col("first") + 1).alias("record_no"), "fields", "text", reason.alias("reason"),
    ).unionByName(records), names


def read_csv(spark: SparkSession, path: str, infer: bool = True) -> tuple[DataFrame, DataFrame]:
    """Read headed CSV files under ``path``; return (rows with ``line_no``, quarantine)."""
    lines = text_lines(spark.read.option("recursiveFileLookup", "true").text(path))
    records, names = csv_records(lines)
    if not names:
        raise ValueError(f"no CSV file with a header under {path}")
    rows, quarantine = typed_records(records, [(n, "string") for n in names])
    # Files in name order: one row for each gives the records before it.
    counts = records.groupBy("file_name").agg(F.coalesce(F.max("record_no"), F.lit(0)).alias("_n"))
    earlier = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file_name", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = rows.join(offsets, "file_name").withColumn("line_no", F.col("_offset") + F.col("record_no"))
    types = infer_types(numbered, names) if infer else dict.fromkeys(names, "string")
    return numbered.select("line_no", *[_typed(c, types[c]) for c in names]), quarantine


__all__ = ["NA_TOKENS", "csv_records", "header_names", "infer_types", "read_csv", "text_lines"]
