"""Strict, time-zone-free parsing of the free-text dates the jobs receive."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from relform.functions.text import strip_ws

# How invoice dates are written, unless a delivery says otherwise.
INVOICE_FORMAT = "M/d/yyyy H:mm"

# Formats that deliveries of invoices use. Where two read a delivery equally well, the first counts.
INVOICE_FORMATS = [
    INVOICE_FORMAT, "d/M/yyyy H:mm", "yyyy-MM-dd HH:mm", "M/d/yy H:mm", "d/M/yy H:mm", "yy/M/d H:mm",
]

# English month names, January first; their position is the month number.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Shape of a catalogue date: full month name, day without leading zero, comma, year.
ADDED_DATE_PATTERN = r"^(" + "|".join(MONTH_NAMES) + r") ([1-9]|[12][0-9]|3[01]), (\d{4})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).cast("int")


def parse_ts(c: str | Column, fmt: str) -> Column:
    """Parse text of exactly the format ``fmt`` to a timestamp without time zone.

    A format has the parts y, M, d, H and m, with other characters between them. ``yyyy`` is a
    year, ``yy`` its last two digits, read as 20yy; other doubled letters are two digits and
    single ones one or two. Dates that don't exist, hour 24 and minute 60 give null rather
    than an error, and no session time zone is involved.
    """
    parts = re.findall(r"y+|M+|d+|H+|m+", fmt)
    between = re.split(r"y+|M+|d+|H+|m+", fmt)
    digits = [r"(\d{1,2})" if len(part) == 1 else rf"(\d{{{len(part)}}})" for part in parts]
    # Dates are rewritten as ISO text, which Spark reads quickly. The mark before them stays in
    # text of another shape, even in ISO text, and makes it unreadable.
    shape = "^@" + "".join(re.escape(sep) + d for sep, d in zip(between, digits)) + re.escape(between[-1]) + r"\z"
    place = {part[0]: f"${k}" for k, part in enumerate(parts, start=1)}
    century = "" if "yyyy" in parts else "20"
    iso = f"{century}{place['y']}-{place['M']}-{place['d']} {place['H']}:{place['m']}:00"
    return F.regexp_replace(F.concat(F.lit("@"), _col(c)), shape, iso).try_cast("timestamp_ntz")


def parse_invoice_ts(c: str | Column) -> Column:
    """Parse ``M/d/yyyy H:mm``, the agreed format of invoice dates."""
    return parse_ts(c, INVOICE_FORMAT)


def date_of(ts: str | Column) -> Column:
    """Calendar date of a timestamp; null stays null."""
    return F.to_date(_col(ts))


def time_of(ts: str | Column) -> Column:
    """Time of day as ``HH:mm:ss``, read from the timestamp's text (no time zone)."""
    return F.substring(F.substring_index(_col(ts).cast("string"), " ", -1), 1, 8)


def month_number(name: Column) -> Column:
    """1..12 for an English month name, null otherwise."""
    return F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), name).cast("int")


def parse_added_date(c: str | Column) -> Column:
    """Parse a catalogue date such as ``May 1, 2020`` (after stripping white space).

    Returns a date, or null when the text is not a real date in exactly that form.
    """
    s = strip_ws(_col(c))
    p = ADDED_DATE_PATTERN
    month = month_number(F.regexp_extract(s, p, 1))
    ts = F.try_make_timestamp_ntz(
        _part(s, p, 3), month, _part(s, p, 2), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when(s.rlike(p), F.to_date(ts))
