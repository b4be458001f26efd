"""Text column expressions: list splitting, Unicode stripping, name folding."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Every character Python's str.isspace() accepts (tab, no-break space, the
# U+2000 block, ideographic space, ...). Spark's trim() removes only ' '.
UNICODE_WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

# Separator of multi-valued cells: comma followed by exactly one space.
LIST_SEPARATOR = ", "

# Whole-cell marker of "no value" in list columns.
MISSING_TEXT = "N/A"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space, as ``str.strip()`` does."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def split_items(c: str | Column, sep: str = LIST_SEPARATOR) -> Column:
    """Split text at each exact ``sep``; empty pieces, trailing ones included, stay."""
    return F.split(_col(c).cast("string"), re.escape(sep), -1)


def is_present(c: str | Column, missing: str = MISSING_TEXT) -> Column:
    """True when a cell is neither null nor exactly the missing-value marker."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(missing))


def collapse_ws(c: str | Column) -> Column:
    """Make every run of Unicode white space one space and strip both ends."""
    ws_class = "[" + re.escape(UNICODE_WHITESPACE) + "]+"
    return F.btrim(F.regexp_replace(_col(c), ws_class, " "), F.lit(" "))


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).casefold()


@pandas_udf(StringType())
def nfkc_casefold(s: pd.Series) -> pd.Series:
    """Unicode NFKC normalization followed by full case folding (vectorized by Arrow)."""
    return s.map(_fold)


@pandas_udf(StringType())
def casefold(s: pd.Series) -> pd.Series:
    """Full Unicode case folding, which also maps letters such as the German sharp s."""
    return s.str.casefold()


def fold_name(c: str | Column) -> Column:
    """Folded form of a name: NFKC, full case folding, white space collapsed."""
    return collapse_ws(nfkc_casefold(_col(c)))


def words_of(c: str | Column) -> Column:
    """Array of distinct case-folded words: maximal runs of Unicode letters and digits."""
    return F.array_distinct(
        F.filter(F.split(casefold(_col(c)), r"[^\p{L}\p{N}]+", -1), lambda w: F.length(w) > 0)
    )


def sql_safe_name(name: str) -> str:
    """SQL-safe column name: runs of non-word characters become '_', lower case,
    outer underscores removed. Word characters are Unicode, so accents survive."""
    return re.sub(r"\W+", "_", name).lower().strip("_")
