"""Sales job: invoice lines to Customers, Products, Invoices and Order_Details.

Cleaning (in this order, as the job defines it):

1. a missing ``CustomerID`` becomes customer 0 (all anonymous buyers merge),
   ``Description`` becomes ``'N/A'`` and ``Country`` ``'Unknown'``;
2. ``InvoiceDate`` is parsed strictly with ``M/d/yyyy H:mm`` into ``Date`` and
   ``Time`` (``HH:mm:ss``); unreadable text gives nulls;
3. a line equal to an earlier line in every cleaned column (NaN prices as null,
   nulls equal) is a copy and is dropped.

Entities keep the first line (smallest ``line_no``) per key. Dropping copies
cannot change which line is first for a key — every dropped line has an equal,
earlier line with the same key — so the entity tables skip that shuffle and only
``Order_Details`` de-duplicates before summing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.functions.dates import date_of, parse_invoice_ts, time_of
from relform.operators.dedup import consolidate_lines, dealt_by, distinct_rows, first_per_key, nan_to_null
from relform.sources.tables import read_table

ORDER_COL = "line_no"

# Columns that identify a copy of a line once it is cleaned.
LINE_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity", "UnitPrice",
    "CustomerID", "Country", "Date", "Time",
]

TABLE_ORDER = ["Customers", "Products", "Invoices", "Order_Details"]


def clean_lines(lines: DataFrame, order_col: str | None = ORDER_COL) -> DataFrame:
    """Fill, parse dates and normalise NaN prices; keeps ``order_col`` and ``InvoiceDate``.

    Dates that are timestamps already, from a delivery with another format, are taken as they are.
    """
    is_text = dict(lines.dtypes)["InvoiceDate"] == "string"
    ts = parse_invoice_ts("InvoiceDate") if is_text else F.col("InvoiceDate")
    return lines.select(
        *([order_col] if order_col else []),
        "InvoiceNo",
        "StockCode",
        F.coalesce(F.col("Description"), F.lit("N/A")).alias("Description"),
        F.col("Quantity").cast("long").alias("Quantity"),
        nan_to_null(F.col("UnitPrice").cast("double")).alias("UnitPrice"),
        F.coalesce(F.col("CustomerID").cast("long"), F.lit(0).cast("long")).alias("CustomerID"),
        F.coalesce(F.col("Country"), F.lit("Unknown")).alias("Country"),
        "InvoiceDate",
        ts.alias("ts"),
    ).withColumns({"Date": date_of("ts"), "Time": time_of("ts")}).drop("ts")


def unique_lines(clean: DataFrame, deal_by: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Cleaned lines without copies (one row per distinct cleaned line).

    Lines are dealt out by ``deal_by``. Grouping them by these columns afterwards needs no shuffle.
    """
    return distinct_rows(dealt_by(clean.select(*LINE_COLUMNS), deal_by))


def customers_table(clean: DataFrame) -> DataFrame:
    return first_per_key(clean, ["CustomerID"], ["Country"], ORDER_COL)


def products_table(clean: DataFrame) -> DataFrame:
    return first_per_key(clean, ["StockCode"], ["Description"], ORDER_COL)


def invoices_table(clean: DataFrame) -> DataFrame:
    return first_per_key(clean, ["InvoiceNo"], ["CustomerID", "Date", "Time"], ORDER_COL)


def order_details_table(clean: DataFrame) -> DataFrame:
    """Per (InvoiceNo, StockCode): summed quantity and unweighted mean price."""
    keys = ["InvoiceNo", "StockCode"]
    return consolidate_lines(unique_lines(clean, keys), keys, "Quantity", "UnitPrice")


def sales_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """The four sales tables from raw invoice lines.

    Each table reads and cleans only the columns it needs, which takes less time and disk than
    storing all cleaned lines. Lines that are slow to make should be stored before.
    """
    clean = clean_lines(lines).drop("InvoiceDate")
    return {
        "Customers": customers_table(clean),
        "Products": products_table(clean),
        "Invoices": invoices_table(clean),
        "Order_Details": order_details_table(clean),
    }


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_lines(read_table(spark, tables_dir, "invoice_lines"))


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers (CustomerID, Country)."""
    return customers_table(_clean(spark, tables_dir))


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products (StockCode, Description)."""
    return products_table(_clean(spark, tables_dir))


def invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices (InvoiceNo, CustomerID, Date, Time)."""
    return invoices_table(_clean(spark, tables_dir))


def order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order_Details (InvoiceNo, StockCode, Quantity, UnitPrice)."""
    return order_details_table(_clean(spark, tables_dir))


def bad_date_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine list: every delivered line whose InvoiceDate is missing or unreadable.

    The lines stay in the sales tables (with null Date and Time); this table tells
    the sender which ones to fix.
    """
    lines = read_table(spark, tables_dir, "invoice_lines")
    return lines.where(parse_invoice_ts("InvoiceDate").isNull()).select(
        ORDER_COL, "InvoiceNo", "StockCode", "InvoiceDate"
    )


def run_sales_job(spark: SparkSession, lines_path: str, out_dir: str) -> str:
    """Run the whole sales job and write the four tables as one committed set."""
    from relform.operators.tableset import write_table_set

    return write_table_set(sales_tables(spark.read.parquet(lines_path)), out_dir)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each table holds, used by the tests.
# ---------------------------------------------------------------------------

CLEAN_LINES_SQL = r"""
clean AS (
  SELECT line_no, InvoiceNo, StockCode, coalesce(Description, 'N/A') AS Description, Quantity,
         CASE WHEN isnan(UnitPrice) THEN NULL ELSE UnitPrice END AS UnitPrice,
         coalesce(CustomerID, 0) AS CustomerID, coalesce(Country, 'Unknown') AS Country,
         CAST(ts AS DATE) AS Date, strftime(ts, '%H:%M:%S') AS Time, InvoiceDate
  FROM (SELECT *, CASE WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                       THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS ts
        FROM invoice_lines))
"""

CUSTOMERS_SQL = f"""
WITH {CLEAN_LINES_SQL}
SELECT CustomerID, first(Country ORDER BY line_no) AS Country FROM clean GROUP BY CustomerID
"""

PRODUCTS_SQL = f"""
WITH {CLEAN_LINES_SQL}
SELECT StockCode, first(Description ORDER BY line_no) AS Description FROM clean GROUP BY StockCode
"""

INVOICES_SQL = f"""
WITH {CLEAN_LINES_SQL}
SELECT InvoiceNo, first(CustomerID ORDER BY line_no) AS CustomerID, first(Date ORDER BY line_no) AS Date,
       first(Time ORDER BY line_no) AS Time
FROM clean GROUP BY InvoiceNo
"""

ORDER_DETAILS_SQL = f"""
WITH {CLEAN_LINES_SQL}
SELECT InvoiceNo, StockCode, CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS Quantity,
       avg(UnitPrice) AS UnitPrice
FROM (SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, UnitPrice, CustomerID, Country,
                      Date, Time FROM clean)
WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL
GROUP BY InvoiceNo, StockCode
"""

BAD_DATE_LINES_SQL = f"""
WITH {CLEAN_LINES_SQL}
SELECT line_no, InvoiceNo, StockCode, InvoiceDate FROM clean WHERE Date IS NULL
"""
