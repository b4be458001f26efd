"""Streaming jobs: final tables equal the batch jobs, also across a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from relform.plans import clinical, sales
from relform.streaming import jobs
from tests.conftest import assert_same_rows, rows_of_spark


def test_measurements_stream(spark, sf0001, tmp_path):
    got = jobs.stream_measurements(spark, sf0001, str(tmp_path / "m"))
    assert rows_of_spark(got) == rows_of_spark(clinical.measurements(spark, sf0001))


def test_first_customers_stream(spark, odd, tmp_path):
    got = jobs.stream_first_customers(spark, odd, str(tmp_path / "c"))
    assert rows_of_spark(got) == rows_of_spark(sales.customers(spark, odd))


def test_order_details_stream(spark, odd, tmp_path):
    got = jobs.stream_order_details(spark, odd, str(tmp_path / "o"))
    assert rows_of_spark(got) == rows_of_spark(sales.order_details(spark, odd))


def test_seen_lines_are_kept_on_disk(spark, odd, tmp_path):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    jobs.stream_order_details(spark, odd, str(tmp_path / "o"))
    assert spark.conf.get(provider) == before
    # Spark names the kind of its state store beside the progress of the stream.
    offsets = (tmp_path / "o" / "_checkpoint" / "offsets" / "0").read_text()
    assert "RocksDBStateStoreProvider" in offsets


def test_hourly_revenue_stream(spark, odd, tmp_path):
    got = jobs.stream_hourly_revenue(spark, odd, str(tmp_path / "h"))
    assert_same_rows(got, jobs.HOURLY_REVENUE_SQL, odd)


def _split_lines(src: str, dst, parts: int):
    """Write invoice_lines as several files in line_no order (made-up delivery waves)."""
    table = pq.read_table(os.path.join(src, "invoice_lines.parquet")).sort_by("line_no")
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), dst / f"invoice_lines.part{i:03d}.parquet")


def test_restart_between_deliveries(spark, odd, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    _split_lines(odd, src, 4)
    files = sorted(src.iterdir())
    later = tmp_path / "later"
    later.mkdir()
    for f in files[2:]:
        f.rename(later / f.name)
    out = str(tmp_path / "out")
    jobs.stream_order_details(spark, str(src), out, table="invoice_lines.part*", max_files=1)
    for f in sorted(later.iterdir()):
        f.rename(src / f.name)
    got = jobs.stream_order_details(spark, str(src), out, table="invoice_lines.part*", max_files=1)
    assert rows_of_spark(got) == rows_of_spark(sales.order_details(spark, odd))


def test_hourly_revenue_across_batches_and_restart(spark, odd, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    _split_lines(odd, src, 5)
    later = tmp_path / "later"
    later.mkdir()
    files = sorted(src.iterdir())
    for f in files[3:]:
        f.rename(later / f.name)
    out = str(tmp_path / "out")
    jobs.stream_hourly_revenue(spark, str(src), out, table="invoice_lines.part*", max_files=1)
    for f in sorted(later.iterdir()):
        f.rename(src / f.name)
    got = jobs.stream_hourly_revenue(spark, str(src), out, table="invoice_lines.part*", max_files=1)
    assert_same_rows(got, jobs.HOURLY_REVENUE_SQL, odd)
    final = jobs.finalized_windows(spark, out)
    newest = max(r.window_start for r in got.collect())
    assert 0 < final.count() < got.count()
    assert all(r.window_start < newest for r in final.collect())


def test_first_customers_across_batches_and_restart(spark, odd, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    _split_lines(odd, src, 4)
    later = tmp_path / "later"
    later.mkdir()
    for f in sorted(src.iterdir())[2:]:
        f.rename(later / f.name)
    out = str(tmp_path / "out")
    jobs.stream_first_customers(spark, str(src), out, table="invoice_lines.part*", max_files=1)
    for f in sorted(later.iterdir()):
        f.rename(src / f.name)
    got = jobs.stream_first_customers(spark, str(src), out, table="invoice_lines.part*", max_files=1)
    assert rows_of_spark(got) == rows_of_spark(sales.customers(spark, odd))


def test_hourly_revenue_cleans_a_batch_once(spark, tmp_path, monkeypatch):
    # Two made-up lines of one hour, the second delivered twice, and one without a readable date.
    lines = [(1, "1", "A", "a", 2, "1/2/2020 8:26", 1.5, 7, "France"), (2, "1", "B", "b", 1, "1/2/2020 8:27", 4.0, 7, "France"),
             (3, "1", "B", "b", 1, "1/2/2020 8:27", 4.0, 7, "France"), (4, "2", "B", "b", 1, "lost", 4.0, 7, "France")]
    spark.createDataFrame(lines, "line_no long, InvoiceNo string, StockCode string, Description string, Quantity long, "
                          "InvoiceDate string, UnitPrice double, CustomerID long, Country string").write.parquet(
        str(tmp_path / "invoice_lines.parquet"))
    cleaned, clean_lines = [], sales.clean_lines
    kept, materialize = [], jobs.materialize
    monkeypatch.setattr(sales, "clean_lines", lambda lines: cleaned.append(1) or clean_lines(lines))
    monkeypatch.setattr(jobs, "materialize", lambda df: kept.append(df.columns) or materialize(df))
    got = jobs.stream_hourly_revenue(spark, str(tmp_path), str(tmp_path / "h"))
    assert [(r.lines, r.revenue) for r in got.collect()] == [(2, 7.0)]
    assert cleaned == [1] and len(kept) == 1 and "event_time" in kept[0]
