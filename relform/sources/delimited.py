"""Reading CSV files that are delivered line by line, into typed records and a quarantine.

The reader works on physical lines ``(file_name, file_line, payload bytes)``. Steps:

1. **Encoding per file.** A file is UTF-8 when every line is valid UTF-8, else it
   is read as ISO-8859-1 (one bad byte decides for the whole file).
2. **Records.** A quote only opens a field at the field's start, so an inch mark in a
   description changes nothing. A line therefore either leaves the state "inside a quoted
   field" as it is, flips it, or ends in one state whatever came before. Such changes combine
   in any grouping: blocks of lines are summed up first, one row per block tells in which
   state the next one begins, and then each block finds its records on its own.
3. **Fields.** Lines of one record are joined with line feeds and cut at commas outside
   quotes; ``""`` stands for one quote. Empty fields and the usual missing-value tokens
   become null.
4. **Types.** Integer columns accept whole numbers written as decimals (``31850.0``); text
   that is no number, or one that the type can't hold, sends the record to quarantine, as
   does a wrong field count, a bad header or an unterminated quote.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relform.session import materialize

# Cells read as missing: the empty field and pandas' default missing-value tokens.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Header and column types of delivered invoice files.
INVOICE_COLUMNS = [
    ("InvoiceNo", "string"), ("StockCode", "string"), ("Description", "string"),
    ("Quantity", "bigint"), ("InvoiceDate", "string"), ("UnitPrice", "double"),
    ("CustomerID", "bigint"), ("Country", "string"),
]

# Decimal numbers with an optional exponent; casts alone would also take "5f" or "12d".
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"

#: Lines of a file that one task splits into records.
BLOCK_LINES = 100_000
#: A record of more lines is not put together; its lines go to quarantine one by one.
MAX_RECORD_LINES = 100_000
UNTERMINATED, BAD_HEADER, FIELD_COUNT = "unterminated_quote", "bad_header", "field_count"


def file_encodings(lines: DataFrame) -> DataFrame:
    """(file_name, encoding, lines) from physical lines with a binary ``payload``."""
    valid = F.is_valid_utf8(F.col("payload").cast("string"))
    return lines.groupBy("file_name").agg(
        F.when(F.bool_and(valid), F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1")).alias("encoding"),
        F.count(F.lit(1)).alias("lines"),
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode binary physical lines with their file's encoding.

    Returns ``file_name, file_line, text, encoding``. The per-file table joined
    back has one row per file.
    """
    enc = file_encodings(lines).select("file_name", "encoding")
    p = F.col("payload")
    text = F.when(F.col("encoding") == "UTF-8", p.cast("string")).otherwise(F.decode(p, "ISO-8859-1"))
    return lines.join(enc, "file_name").select(
        "file_name", "file_line", F.regexp_replace(text, "\r$", "").alias("text"), "encoding"
    )


def _quoted_part(chunk: Column, is_open: Column) -> Column:
    """What of the text between two commas may hold a closing quote; null in an unquoted field."""
    return F.when(is_open, chunk).when(F.startswith(chunk, F.lit('"')), F.substring(chunk, 2, 2**31 - 1))


def ends_open(text: Column, is_open: bool) -> Column:
    """Whether a line ends inside a quoted field, if it begins outside or inside one."""

    def after(state: Column, chunk: Column) -> Column:
        quoted = F.replace(_quoted_part(chunk, state), F.lit('""'), F.lit(""))
        return F.coalesce(~F.contains(quoted, F.lit('"')), F.lit(False))

    folded = F.aggregate(F.split(text, ",", -1), F.lit(is_open), after)
    return F.when(F.contains(text, F.lit('"')), folded).otherwise(F.lit(is_open))


def fields_of(text: Column) -> Column:
    """The fields of one record's text. Text after a closing quote belongs to the field."""

    def add(state: Column, chunk: Column) -> Column:
        quoted = _quoted_part(chunk, state["open"])
        # Doubled quotes are masked by as many other characters to find the first single one.
        closing = F.instr(F.replace(quoted, F.lit('""'), F.lit("  ")), F.lit('"'))
        plain = lambda c: F.replace(c, F.lit('""'), F.lit('"'))
        piece = (
            F.when(quoted.isNull(), chunk).when(closing == 0, plain(quoted))
            .otherwise(F.concat(plain(F.substring(quoted, F.lit(1), closing - 1)), F.substring(quoted, closing + 1, F.length(quoted))))
        )
        value = F.when(state["open"], F.concat(state["value"], F.lit(","), piece)).otherwise(piece)
        is_open = F.coalesce(closing == 0, F.lit(False))
        fields = F.when(is_open, state["fields"]).otherwise(F.array_append(state["fields"], value))
        return F.struct(fields.alias("fields"), is_open.alias("open"), value.alias("value"))

    empty = F.struct(F.array().cast("array<string>").alias("fields"), F.lit(False).alias("open"), F.lit("").alias("value"))
    folded = F.aggregate(F.split(text, ",", -1), empty, add, lambda s: F.when(
        s["open"], F.array_append(s["fields"], s["value"])).otherwise(s["fields"]))
    return F.when(F.contains(text, F.lit('"')), folded).otherwise(F.split(text, ",", -1))


def _begins_open(rows: DataFrame, keys: list[str], order: str, first: Column, name: str) -> DataFrame:
    """Add ``name``: whether a row begins inside a quoted field, if the first row of its keys
    begins as ``first`` says. ``outside`` and ``inside`` tell how a row ends, depending on that."""
    window = Window.partitionBy(*keys).orderBy(order)
    flips = (F.col("outside") & ~F.col("inside")).cast("int")
    fixed = F.when(F.col("outside") == F.col("inside"), F.struct(F.col("outside").cast("int").alias("open"), "_flips"))
    # The last row that ends in one state whatever came before, and the flips since then.
    state = F.coalesce("_fixed.open", first.cast("int")) + F.col("_flips") - flips - F.coalesce("_fixed._flips", F.lit(0))
    return (
        rows.withColumn("_flips", F.sum(flips).over(window))
        .withColumn("_fixed", F.last(fixed, True).over(window.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn(name, state % 2 == 1).drop("_flips", "_fixed")
    )


def number_records(text_lines: DataFrame) -> DataFrame:
    """Physical lines ``(file_name, file_line, text)`` with the number of their CSV record.

    Record 1 is the header. ``begins_open`` and ``ends_open`` tell whether the line begins and
    ends inside a quoted field. Blank lines between records belong to none and are dropped.
    """
    text, block = F.col("text"), ["file_name", "_block"]
    lines = text_lines.withColumns({
        "_block": F.floor((F.col("file_line") - 1) / BLOCK_LINES), "_blank": text == "",
        "outside": ends_open(text, False), "inside": ends_open(text, True),
    })
    either = _begins_open(lines.drop("text"), block, "file_line", F.lit(False), "_after_closed")
    either = _begins_open(either, block, "file_line", F.lit(True), "_after_open")
    after = lambda state: F.when(F.col(state), F.col("inside")).otherwise(F.col("outside"))
    begun = lambda state: F.count_if(~F.col(state) & ~F.col("_blank"))
    blocks = either.groupBy(*block).agg(
        F.max_by(after("_after_closed"), "file_line").alias("outside"), F.max_by(after("_after_open"), "file_line").alias("inside"),
        begun("_after_closed").alias("_if_closed"), begun("_after_open").alias("_if_open"),
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    entered = _begins_open(blocks, ["file_name"], "_block", F.lit(False), "_entered_open").select(
        *block, "_entered_open",
        F.coalesce(F.sum(F.when(F.col("_entered_open"), F.col("_if_open")).otherwise(F.col("_if_closed"))).over(earlier), F.lit(0))
        .alias("_records"),
    )
    placed = _begins_open(lines.join(entered, block), block, "file_line", F.col("_entered_open"), "begins_open")
    starts = (~F.col("begins_open") & ~F.col("_blank")).cast("long")
    number = F.col("_records") + F.sum(starts).over(Window.partitionBy(*block).orderBy("file_line"))
    return placed.select(
        *text_lines.columns, number.alias("record"), "begins_open", after("begins_open").alias("ends_open"), "_blank"
    ).where(F.col("begins_open") | ~F.col("_blank")).drop("_blank")


def assemble_records(numbered: DataFrame) -> DataFrame:
    """(file_name, record, text, reason): the text of each record, its lines joined by line feeds.

    Only records of several lines are put together. A record whose last quote is never closed,
    or that has too many lines, keeps a row for each line, with the reason.
    """
    key = ["file_name", "record"]
    several = F.col("begins_open") | F.col("ends_open")
    no_reason = F.lit(None).cast("string").alias("reason")
    sizes = numbered.where(several).groupBy(*key).agg(
        (F.max_by("ends_open", "file_line") | (F.count(F.lit(1)) > MAX_RECORD_LINES)).alias("broken"))
    parts = numbered.where(several).join(sizes, key)
    in_order = F.array_sort(F.collect_list(F.struct("file_line", "text")))
    whole = parts.where("not broken").groupBy(*key).agg(F.array_join(F.transform(in_order, lambda s: s["text"]), "\n").alias("text"))
    return (
        numbered.where(~several).select(*key, "text", no_reason)
        .unionByName(whole.select(*key, "text", no_reason))
        .unionByName(parts.where("broken").select(*key, "text", F.lit(UNTERMINATED).alias("reason")))
    )


def typed_records(records: DataFrame, columns: Sequence[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantine from ``(file_name, record_no, fields, text, reason)``.

    Rows have ``file_name, record_no`` and ``columns``; the quarantine has ``file_name,
    record_no, reason, text``. A reason that is given already is kept.
    """
    typed, faults = [], [F.col("reason"), F.when(F.size("fields") != len(columns), F.lit(FIELD_COUNT))]
    for place, (name, dtype) in enumerate(columns):
        field = F.get("fields", F.lit(place))
        raw = F.when(~field.isin(*NA_TOKENS), field)
        if dtype == "string":
            typed.append(raw.alias(name))
            continue
        number = F.when(raw.rlike(NUMBER_PATTERN), F.trim(raw))
        if dtype != "double":
            exact = number.try_cast("decimal(38,18)")
            number = F.when(F.floor(exact) == exact, exact)
        value = number.try_cast(dtype)
        typed.append(value.alias(name))
        kind = "numeric" if dtype == "double" else "integer"
        faults.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"non_{kind}_{name}")))
    checked = records.select("file_name", "record_no", F.col("text").alias("_text"), *typed, F.coalesce(*faults).alias("_reason"))
    rows = checked.where(F.col("_reason").isNull()).select("file_name", "record_no", *[F.col(f"`{c}`") for c, _ in columns])
    return rows, checked.where(F.col("_reason").isNotNull()).select(
        "file_name", "record_no", F.col("_reason").alias("reason"), F.col("_text").alias("text"))


def read_delivered_lines(
    lines: DataFrame, columns: Sequence[tuple[str, str]] = INVOICE_COLUMNS, header: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Typed records (invoices by default) and quarantine from binary physical lines.

    ``record_no`` counts from 1 after the header, which must hold the names of ``columns``
    or the fields of ``header``. Records of a file with another header go to quarantine.
    """
    expected = next(csv.reader([header])) if header else [name for name, _ in columns]
    # Numbered once: records are put together in several steps, which all read these lines.
    records = assemble_records(materialize(number_records(decode_lines(lines).drop("encoding"))))
    text = F.regexp_replace("text", "^\ufeff", "")
    headers = records.where((F.col("record") == 1) & (fields_of(text) == F.array(*map(F.lit, expected)))).select(
        "file_name", F.lit(True).alias("_known"))
    body = records.where(F.col("record") > 1).join(headers, "file_name", "left").select(
        "file_name", (F.col("record") - 1).alias("record_no"), "text",
        # Exploded from an array of one, so that the fields are cut once for all columns and checks.
        F.explode(F.array(fields_of(F.col("text")))).alias("fields"),
        F.coalesce("reason", F.when(F.col("_known").isNull(), F.lit(BAD_HEADER))).alias("reason"),
    )
    return typed_records(body, columns)


def record_counts(lines: DataFrame) -> DataFrame:
    """Per file: encoding, physical lines and data records after the header."""
    records = number_records(decode_lines(lines)).groupBy("file_name").agg((F.max("record") - 1).alias("records"))
    return file_encodings(lines).join(records, "file_name", "left").select(
        "file_name", "encoding", "lines", F.coalesce("records", F.lit(0)).cast("long").alias("records")
    )
