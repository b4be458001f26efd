"""What became of every delivered invoice line, and every country a customer had."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.operators.conform import row_faults
from relform.operators.dedup import dealt_by
from relform.operators.scan import prefix_scan
from relform.plans.checks import SALES_SPECS
from relform.plans.sales import CLEAN_LINES_SQL, LINE_COLUMNS, ORDER_COL, clean_lines
from relform.session import materialize
from relform.sources.tables import read_table

OUTCOMES = ("copy", "no_key", "refused", "loaded")


def line_outcomes(lines: DataFrame) -> DataFrame:
    """(outcome, lines, units) for the four ends a line can meet in the sales job.

    A line is a 'copy' of an earlier one, has 'no_key', belongs to an order line that the
    target 'refused', or is 'loaded'. Lines are counted per distinct line, then per order
    line, so no group of copies is ever gathered.
    """
    clean = dealt_by(clean_lines(lines, order_col=None).drop("InvoiceDate"), LINE_COLUMNS)
    distinct = clean.groupBy(*LINE_COLUMNS).agg((F.count(F.lit(1)) - 1).alias("copies"))
    orders = distinct.groupBy("InvoiceNo", "StockCode").agg(
        F.count(F.lit(1)).alias("kept"),
        F.coalesce(F.sum("Quantity"), F.lit(0)).alias("Quantity"),
        F.avg("UnitPrice").alias("UnitPrice"),
        F.sum("copies").alias("copies"),
        F.coalesce(F.sum(F.col("copies") * F.col("Quantity")), F.lit(0)).alias("copied_units"),
    )
    end = (
        F.when(F.col("InvoiceNo").isNull() | F.col("StockCode").isNull(), "no_key")
        .when(F.size(row_faults(SALES_SPECS["Order_Details"])) > 0, "refused").otherwise("loaded")
    )
    ends = orders.select(F.inline(F.array(
        F.struct(end.alias("outcome"), F.col("kept").alias("lines"), F.col("Quantity").alias("units")),
        F.struct(F.lit("copy").alias("outcome"), F.col("copies").alias("lines"), F.col("copied_units").alias("units")),
    )))
    sums = [
        F.struct(
            F.lit(outcome).alias("outcome"),
            *[F.coalesce(F.sum(F.when(F.col("outcome") == outcome, F.col(c))), F.lit(0)).alias(c)
              for c in ("lines", "units")],
        )
        for outcome in OUTCOMES
    ]
    return ends.agg(F.array(*sums).alias("_all")).select(F.inline("_all"))


def sales_line_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and units per outcome over all invoice lines."""
    return line_outcomes(read_table(spark, tables_dir, "invoice_lines"))


def country_periods(lines: DataFrame) -> DataFrame:
    """(CustomerID, period, Country, valid_from, valid_to) of known customers.

    A line that differs from the customer's previous one in Country starts a period. The
    previous line comes from a scan over all lines, so a customer with a large share of
    them does not land in one task.
    """
    known = dealt_by(clean_lines(lines).drop("InvoiceDate"), LINE_COLUMNS).where(
        (F.col("CustomerID") != 0) & (F.col("Country") != "Unknown") & F.col("Date").isNotNull())
    # The scan reads its rows twice, first to find how to share them out.
    visits = materialize(known.groupBy(*LINE_COLUMNS).agg(F.min(ORDER_COL).alias(ORDER_COL)).select(
        "CustomerID", F.concat_ws(" ", "Date", "Time").cast("timestamp_ntz").alias("valid_from"), ORDER_COL, "Country"))
    order = ["valid_from", ORDER_COL, "Country"]
    previous = prefix_scan(visits.withColumn("_visit", F.struct(*order)), order, "_visit", "_previous",
                           segment_cols=["CustomerID"])
    starts = previous.where(~F.col("_previous.Country").eqNullSafe(F.col("Country"))).select(
        "CustomerID", *order, F.lit(1).alias("_one"))
    periods = materialize(prefix_scan(starts, order, "_one", "period", how="sum", inclusive=True,
                                      segment_cols=["CustomerID"]))
    following = periods.select("CustomerID", (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["CustomerID", "period"], "left").select(
        "CustomerID", "period", "Country", "valid_from", "valid_to")


def customer_country_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country of every known customer, with the time it held."""
    return country_periods(read_table(spark, tables_dir, "invoice_lines"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------

_COPIES_SQL = """numbered AS (
  SELECT *, row_number() OVER (PARTITION BY InvoiceNo, StockCode, Description, Quantity, UnitPrice, CustomerID,
                               Country, Date, Time ORDER BY line_no) AS copy FROM clean)"""

SALES_LINE_ACCOUNTING_SQL = f"""
WITH {CLEAN_LINES_SQL}, {_COPIES_SQL},
orders AS (SELECT InvoiceNo, StockCode, coalesce(sum(Quantity), 0) AS q, avg(UnitPrice) AS p
           FROM numbered WHERE copy = 1 GROUP BY ALL),
ends AS (
  SELECT n.Quantity, CASE WHEN copy > 1 THEN 'copy'
    WHEN n.InvoiceNo IS NULL OR n.StockCode IS NULL THEN 'no_key'
    WHEN length(n.InvoiceNo) > 50 OR length(n.StockCode) > 50 OR abs(q + 0.5) > 2147483648
         OR abs(round(p, 2)) >= 100000000 THEN 'refused' ELSE 'loaded' END AS outcome
  FROM numbered n LEFT JOIN orders o ON n.InvoiceNo = o.InvoiceNo AND n.StockCode = o.StockCode)
SELECT o.outcome, count(e.outcome) AS lines, CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS units
FROM (VALUES ('copy'), ('no_key'), ('refused'), ('loaded')) o(outcome) LEFT JOIN ends e USING (outcome)
GROUP BY o.outcome
"""

CUSTOMER_COUNTRY_HISTORY_SQL = f"""
WITH {CLEAN_LINES_SQL}, {_COPIES_SQL},
visits AS (SELECT CustomerID, Country, line_no, Date + CAST(Time AS TIME) AS ts FROM numbered
           WHERE copy = 1 AND CustomerID <> 0 AND Country <> 'Unknown' AND Date IS NOT NULL),
marked AS (SELECT *, lag(Country) OVER (PARTITION BY CustomerID ORDER BY ts, line_no) AS before FROM visits)
SELECT CustomerID, row_number() OVER w AS period, Country, ts AS valid_from, lead(ts) OVER w AS valid_to
FROM marked WHERE before IS DISTINCT FROM Country WINDOW w AS (PARTITION BY CustomerID ORDER BY ts, line_no)
"""
