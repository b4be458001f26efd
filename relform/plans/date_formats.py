"""Which format a delivery writes its dates in, found from the dates themselves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relform.functions.dates import INVOICE_FORMATS, parse_ts
from relform.operators.tableset import write_table_set
from relform.plans import sales
from relform.session import materialize


def date_formats(
    lines: DataFrame, delivery_col: str, date_col: str = "InvoiceDate", formats: Sequence[str] = INVOICE_FORMATS,
) -> DataFrame:
    """How many dates of each delivery every format reads, and the format to read it with.

    One row per delivery and format: (``delivery_col``, format, present, readable, chosen). Lines
    are counted per date first, as many share theirs, so each date is tried once. The format that reads most is chosen, the earlier one on
    a tie, so a single 13/2 settles day against month for a delivery; none is chosen where
    none reads anything.
    """
    dates = lines.groupBy(delivery_col, date_col).agg(F.count(F.lit(1)).alias("_lines"))

    def lines_with(value):
        return F.coalesce(F.sum(F.when(value.isNotNull(), F.col("_lines"))), F.lit(0))

    counts = dates.groupBy(delivery_col).agg(
        lines_with(F.col(date_col)).alias("present"),
        F.array(*[
            F.struct(F.lit(k).alias("place"), F.lit(fmt).alias("format"), lines_with(parse_ts(date_col, fmt)).alias("readable"))
            for k, fmt in enumerate(formats)
        ]).alias("formats"),
    )
    best = F.array_max(F.transform("formats", lambda f: F.struct(f["readable"].alias("readable"), (-f["place"]).alias("early"))))
    return counts.withColumn("best", -best["early"]).select(delivery_col, "present", "best", F.inline("formats")).select(
        delivery_col, "format", "present", "readable", ((F.col("place") == F.col("best")) & (F.col("readable") > 0)).alias("chosen"))


def with_dates(lines: DataFrame, formats: DataFrame, delivery_col: str, date_col: str = "InvoiceDate") -> DataFrame:
    """``lines`` with ``date_col`` as a timestamp, read in the format chosen for the delivery."""
    chosen = formats.where("chosen").select(F.col(delivery_col).alias("_chosen_for"), F.col("format").alias("_format"))
    read = F.coalesce(*[F.when(F.col("_format") == fmt, parse_ts(date_col, fmt)) for fmt in INVOICE_FORMATS])
    # One row per delivery: sent to all tasks, so that lines need not meet by delivery.
    return lines.join(F.broadcast(chosen), F.col(delivery_col).eqNullSafe(F.col("_chosen_for")), "left").withColumn(date_col, read).drop(
        "_chosen_for", "_format")


def load_dated_deliveries(lines: DataFrame, delivery_col: str, out_dir: str) -> DataFrame:
    """Load the sales tables from deliveries that each write dates in their own format.

    The tables form one set under ``out_dir``; returns the counts of :func:`date_formats`.
    """
    formats = materialize(date_formats(lines, delivery_col))
    dated = materialize(with_dates(lines, formats, delivery_col))
    write_table_set(sales.sales_tables(dated), out_dir)
    return formats
