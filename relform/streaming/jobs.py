"""Incremental jobs on Structured Streaming.

Every job reads its input as a file stream and keeps its progress in a checkpoint
folder, so a restart resumes after the last committed micro-batch. Outputs are
written so that replaying a batch cannot double anything:

* stateless jobs use the file sink, whose commit log makes them exactly-once;
* ``foreachBatch`` jobs write each batch to its own ``batch_id=<n>`` folder with
  overwrite, and read earlier state only from folders of smaller batch ids, so a
  replayed batch recomputes and replaces exactly its own output.

Stateful work Spark does natively (``dropDuplicates`` over all seen lines, a
running aggregation per key) runs in the state store; rules that depend on the
delivery order of single lines (first appearance, lateness relative to earlier
lines) are evaluated per batch with the same operators as the batch jobs.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from relform.functions.dates import parse_invoice_ts
from relform.operators.dedup import first_per_key
from relform.operators.fill import drop_named_like, fill_by_type
from relform.operators.reshape import metric_columns, unpivot_metrics
from relform.operators.scan import prefix_scan
from relform.plans import sales
from relform.session import materialize
from relform.sources.csv import csv_records, text_lines
from relform.sources.delimited import INVOICE_COLUMNS, typed_records

ORDER_COL = "line_no"

# Lines whose event time is more than this before the newest earlier event time are dropped.
LATENESS_ALLOWANCE = "4 days"


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet table ``name`` of ``tables_dir`` (new files are picked up in order)."""
    # A stream takes a single file only where the path is a pattern, as this one is.
    path = os.path.join(tables_dir, f"{name}[.]parquet")
    schema: StructType = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


# State of every line seen is kept on the executors' disks, with so much memory for each executor;
# by default Spark would hold it all in memory.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]):
    """Session settings for the queries started inside; the earlier ones return afterwards."""
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _batch_path(out_dir: str, batch_id: int) -> str:
    return os.path.join(out_dir, f"batch_id={batch_id}")


def _earlier(spark: SparkSession, out_dir: str, batch_id: int, schema: str) -> DataFrame:
    """Rows written by batches before ``batch_id`` (empty before the first write)."""
    empty = spark.createDataFrame([], schema)
    if batch_id == 0:
        return empty
    stored = _stored(spark, out_dir, schema + ", batch_id long")
    if stored is None:
        return empty
    return stored.where(F.col("batch_id") < batch_id).drop("batch_id")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path`` read with ``schema``, or None when nothing is there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.inputFiles()
        return df
    except AnalysisException:
        return None


# --- measurements: a stateless unpivot with an exactly-once file sink ---------

def stream_measurements(
    spark: SparkSession, tables_dir: str, out_dir: str, table: str = "encounters",
    max_files: int | None = None,
) -> DataFrame:
    """Append the long measurement rows of each arriving encounter row; return the table."""
    rows = table_stream(spark, tables_dir, table, max_files)
    clean = fill_by_type(drop_named_like(rows, "unnamed"), exclude=[ORDER_COL])
    long = unpivot_metrics(clean, ["encounter_id"], metric_columns(clean), fill=0.0)
    data = os.path.join(out_dir, "data")
    _run(long.writeStream.format("parquet").option("path", data), os.path.join(out_dir, "_checkpoint"))
    return spark.read.parquet(data)


# --- first customers: append each customer once, at its first line ----------

_CUSTOMER_SCHEMA = "CustomerID long, Country string, line_no long"


def stream_first_customers(
    spark: SparkSession, tables_dir: str, out_dir: str, table: str = "invoice_lines",
    max_files: int | None = None,
) -> DataFrame:
    """Append-only customer table: a customer is added when its first line arrives."""
    lines = table_stream(spark, tables_dir, table, max_files)
    data = os.path.join(out_dir, "data")

    def add_new(batch: DataFrame, batch_id: int) -> None:
        cleaned = batch.select(
            ORDER_COL,
            F.coalesce("CustomerID", F.lit(0).cast("long")).alias("CustomerID"),
            F.coalesce("Country", F.lit("Unknown")).alias("Country"),
        )
        firsts = first_per_key(cleaned, ["CustomerID"], ["Country", ORDER_COL], ORDER_COL)
        known = _earlier(spark, data, batch_id, _CUSTOMER_SCHEMA).select("CustomerID")
        fresh = firsts.join(known, "CustomerID", "left_anti")
        fresh.select("CustomerID", "Country", ORDER_COL).write.mode("overwrite").parquet(
            _batch_path(data, batch_id))

    _run(lines.writeStream.foreachBatch(add_new), os.path.join(out_dir, "_checkpoint"))
    return spark.read.parquet(data).select("CustomerID", "Country")


# --- order details: state-store dedup and running aggregates, upsert log -----

_DETAIL_SCHEMA = "InvoiceNo string, StockCode string, Quantity long, UnitPrice double"


def stream_order_details(
    spark: SparkSession, tables_dir: str, out_dir: str, table: str = "invoice_lines",
    max_files: int | None = None,
) -> DataFrame:
    """Keep consolidated order lines current as lines stream in; return the current table.

    Copies are dropped by ``dropDuplicates`` over every line seen so far (a state
    store on disk), then a running sum and mean per (InvoiceNo, StockCode) emits the pairs
    changed in each batch. Each batch's changed rows are written to its own folder;
    the current table is the latest row per pair.
    """
    lines = sales.clean_lines(table_stream(spark, tables_dir, table, max_files))
    unique = lines.dropDuplicates(sales.LINE_COLUMNS).where(
        F.col("InvoiceNo").isNotNull() & F.col("StockCode").isNotNull()
    )
    running = unique.groupBy("InvoiceNo", "StockCode").agg(
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("long").alias("Quantity"),
        F.avg("UnitPrice").alias("UnitPrice"),
    )
    changes = os.path.join(out_dir, "changes")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(changes, batch_id))

    with _settings(spark, DISK_STATE):
        _run(running.writeStream.outputMode("update").foreachBatch(upsert),
             os.path.join(out_dir, "_checkpoint"))
    return current_order_details(spark, changes)


def current_order_details(spark: SparkSession, changes: str) -> DataFrame:
    """Latest row per (InvoiceNo, StockCode) from the change folders."""
    log = spark.read.schema(_DETAIL_SCHEMA + ", batch_id long").parquet(changes)
    latest = log.groupBy("InvoiceNo", "StockCode").agg(
        F.max_by(F.struct("Quantity", "UnitPrice"), F.col("batch_id")).alias("_v")
    )
    return latest.select("InvoiceNo", "StockCode", "_v.Quantity", "_v.UnitPrice")


# --- hourly revenue with a lateness allowance --------------------------------

_SEEN_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity long, UnitPrice double, "
    "CustomerID long, Country string, Date date, Time string"
)
_DELTA_SCHEMA = "window_start timestamp_ntz, lines long, revenue double"
_PROGRESS_SCHEMA = "max_event timestamp_ntz"


def late_flags(lines: DataFrame, prev_max) -> DataFrame:
    """Add ``too_late``: the event time is more than the allowance before the newest
    event time of any earlier line (earlier batches give ``prev_max``)."""
    scanned = prefix_scan(lines, [ORDER_COL], "event_time", "_before", how="max")
    newest = F.greatest(F.col("_before"), prev_max)
    late = F.col("event_time") < newest - F.expr(f"INTERVAL {LATENESS_ALLOWANCE}")
    return scanned.withColumn("too_late", F.coalesce(late, F.lit(False))).drop("_before")


def stream_hourly_revenue(
    spark: SparkSession, tables_dir: str, out_dir: str, table: str = "invoice_lines",
    max_files: int | None = None,
) -> DataFrame:
    """Revenue per hour of invoice time; copies count once, very late lines are dropped.

    Per batch: lateness against the newest earlier event time (carried between
    batches as one value), copies removed against the lines kept before, and the
    hour totals of the batch appended as deltas. A window is final once the
    newest event time is the allowance past its end: any later line for it is
    too late by construction, so it receives no more deltas.

    Only kept lines within the allowance of the newest event time can match a
    line that is not too late, so earlier kept lines are stored by event month
    and each batch reads just the months inside that horizon.
    """
    stream = table_stream(spark, tables_dir, table, max_files)
    seen_dir, delta_dir, progress_dir = (os.path.join(out_dir, d) for d in ("seen", "deltas", "progress"))

    def process(batch: DataFrame, batch_id: int) -> None:
        # The newest event time is kept as text: a Python datetime would take on the machine's time zone.
        dated = batch.withColumn("InvoiceDate", parse_invoice_ts("InvoiceDate"))
        # Cleaned once for the several passes over the batch.
        clean = materialize(sales.clean_lines(dated).withColumnRenamed("InvoiceDate", "event_time")).where(
            F.col("event_time").isNotNull())
        prev = _earlier(spark, progress_dir, batch_id, _PROGRESS_SCHEMA).agg(F.max("max_event").cast("string")).first()[0]
        prev_max = F.lit(prev).cast("timestamp_ntz")
        flagged = late_flags(clean, prev_max)
        kept = flagged.where(~F.col("too_late")).select(*sales.LINE_COLUMNS, "event_time")
        seen = _recent_seen(spark, seen_dir, batch_id, prev)
        cond = [kept[c].eqNullSafe(seen[c]) for c in sales.LINE_COLUMNS]
        fresh = kept.join(seen, cond, "left_anti").dropDuplicates(sales.LINE_COLUMNS)
        month = F.trunc(F.to_date("event_time"), "month")
        (fresh.withColumn("event_month", month).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_month", "batch_id").parquet(seen_dir))
        written = spark.read.schema(_SEEN_SCHEMA + ", event_time timestamp_ntz, event_month date, batch_id long") \
            .parquet(seen_dir).where(F.col("batch_id") == batch_id)
        et = F.col("event_time")
        hour_start = F.make_timestamp_ntz(F.year(et), F.month(et), F.dayofmonth(et), F.hour(et),
                                          F.lit(0), F.lit(0))
        deltas = written.groupBy(hour_start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum(F.col("Quantity") * F.col("UnitPrice")), F.lit(0.0)).alias("revenue"),
        )
        deltas.write.mode("overwrite").parquet(_batch_path(delta_dir, batch_id))
        newest = clean.agg(F.max("event_time").alias("m")).select(
            F.greatest(F.col("m"), prev_max).alias("max_event"))
        newest.write.mode("overwrite").parquet(_batch_path(progress_dir, batch_id))

    _run(stream.writeStream.foreachBatch(process), os.path.join(out_dir, "_checkpoint"))
    return hourly_totals(spark, delta_dir)


def _recent_seen(spark: SparkSession, seen_dir: str, batch_id: int, prev_max) -> DataFrame:
    """Kept lines of earlier batches whose event time lies inside the allowance of
    ``prev_max`` (the only ones a line that is not too late can equal)."""
    schema = _SEEN_SCHEMA + ", event_time timestamp_ntz"
    stored = None
    if batch_id > 0 and prev_max is not None:
        stored = _stored(spark, seen_dir, schema + ", event_month date, batch_id long")
    if stored is None:
        return spark.createDataFrame([], schema)
    horizon = F.lit(prev_max).cast("timestamp_ntz") - F.expr(f"INTERVAL {LATENESS_ALLOWANCE}")
    return stored.where(
        (F.col("batch_id") < batch_id) & (F.col("event_month") >= F.trunc(F.to_date(horizon), "month"))
        & (F.col("event_time") >= horizon)
    ).select(*sales.LINE_COLUMNS, "event_time")


def finalized_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Hour windows that can no longer change: the newest event time seen is at least
    the lateness allowance past the window's end."""
    progress = spark.read.schema(_PROGRESS_SCHEMA + ", batch_id long").parquet(
        os.path.join(out_dir, "progress"))
    newest = progress.select(F.max("max_event")).scalar()
    totals = hourly_totals(spark, os.path.join(out_dir, "deltas"))
    done = F.col("window_start") + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {LATENESS_ALLOWANCE}")
    return totals.where(done <= newest)


def hourly_totals(spark: SparkSession, delta_dir: str) -> DataFrame:
    """Current totals per hour window from the appended deltas."""
    deltas = spark.read.schema(_DELTA_SCHEMA + ", batch_id long").parquet(delta_dir)
    return deltas.groupBy("window_start").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("revenue").alias("revenue")
    )


# --- delivered files landing in a folder --------------------------------------

_RECORD_SCHEMA = (
    "file_name string, record_no long, InvoiceNo string, StockCode string, Description string, "
    "Quantity long, InvoiceDate string, UnitPrice double, CustomerID long, Country string"
)


def ingest_landing_folder(
    spark: SparkSession, in_dir: str, out_dir: str, name_of=None, max_files: int | None = None,
) -> DataFrame:
    """Read CSV files as they land in ``in_dir`` (each whole, once) into typed records.

    ``name_of`` maps the file path column to the delivered file name (default: the full path,
    as folders may hold files of the same name). Unreadable records go to ``<out_dir>/quarantine``.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = text_lines(reader.text(in_dir))
    records_dir, quarantine_dir = os.path.join(out_dir, "records"), os.path.join(out_dir, "quarantine")
    name = name_of(F.col("file_name")) if name_of else F.col("file_name")
    header = ",".join(column for column, _ in INVOICE_COLUMNS)

    def parse(batch: DataFrame, batch_id: int) -> None:
        records, _ = csv_records(batch, header)
        rows, bad = typed_records(records.withColumn("file_name", name), INVOICE_COLUMNS)
        rows.write.mode("overwrite").parquet(_batch_path(records_dir, batch_id))
        bad.write.mode("overwrite").parquet(_batch_path(quarantine_dir, batch_id))

    _run(files.writeStream.foreachBatch(parse), os.path.join(out_dir, "_checkpoint"))
    return spark.read.schema(_RECORD_SCHEMA + ", batch_id long").parquet(records_dir).drop("batch_id")


# --- entry points over a tables folder -----------------------------------------

def _stream_dir(spark: SparkSession, label: str) -> str:
    from relform.plans.exports import export_dir

    return export_dir(spark, f"stream-{label}")


def measurements_as_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming unpivot of ``encounters``; final table equals the batch measurement table."""
    return stream_measurements(spark, tables_dir, _stream_dir(spark, "measurements"))


def first_customers_as_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming customer table of ``invoice_lines``; final table equals Customers."""
    return stream_first_customers(spark, tables_dir, _stream_dir(spark, "customers"))


def order_details_as_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming upsert of consolidated order lines; final table equals Order_Details."""
    return stream_order_details(spark, tables_dir, _stream_dir(spark, "order-details"))


def hourly_revenue_as_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming hourly revenue with a four-day lateness allowance."""
    return stream_hourly_revenue(spark, tables_dir, _stream_dir(spark, "hourly-revenue"))


# Reference SQL (DuckDB) for the final hourly table, used by the tests.
HOURLY_REVENUE_SQL = r"""
WITH ev AS (
  SELECT *, CASE WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                 THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS event_time
  FROM invoice_lines),
timed AS (
  SELECT *, max(event_time) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM ev WHERE event_time IS NOT NULL),
kept AS (
  SELECT DISTINCT InvoiceNo, StockCode, coalesce(Description, 'N/A') AS Description, Quantity,
         CASE WHEN isnan(UnitPrice) THEN NULL ELSE UnitPrice END AS UnitPrice,
         coalesce(CustomerID, 0) AS CustomerID, coalesce(Country, 'Unknown') AS Country,
         event_time
  FROM timed WHERE prev IS NULL OR event_time >= prev - INTERVAL 4 DAY)
SELECT date_trunc('hour', event_time) AS window_start, count(*) AS lines,
       coalesce(sum(Quantity * UnitPrice), 0.0) AS revenue
FROM kept GROUP BY 1
"""
