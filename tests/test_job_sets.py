"""Job outputs as stored tables: committed sets, idempotent appends, keyed reloads."""

from __future__ import annotations

import os

from relform.operators.tableset import committed_tables, read_committed_table
from relform.plans import checks, clinical, media, sales
from tests.conftest import rows_of_spark


def test_media_set_commit_and_rerun(spark, sf0001, tmp_path):
    out = str(tmp_path / "media")
    first = media.run_media_job(spark, f"{sf0001}/titles.parquet", out)
    # A stopped run: tables written into a set folder that was never committed.
    stray = os.path.join(out, "set-99999999T999999999999-stopped0", "shows")
    media.shows(spark, sf0001).write.parquet(stray)
    log = committed_tables(spark, out).collect()
    assert {r.set_name for r in log} == {os.path.basename(first)}
    second = media.run_media_job(spark, f"{sf0001}/titles.parquet", out)
    log = committed_tables(spark, out).orderBy("position").collect()
    assert {r.set_name for r in log} == {os.path.basename(second)}
    assert [r.table_name for r in log] == media.TABLE_ORDER
    for r in log:
        table = read_committed_table(spark, out, r.set_name, r.table_name)
        assert table.count() == r.rows
    want = rows_of_spark(media.shows(spark, sf0001))
    assert rows_of_spark(read_committed_table(spark, out, log[0].set_name, "shows")) == want


def test_sales_and_clinical_sets(spark, sf0001, tmp_path):
    s = sales.run_sales_job(spark, f"{sf0001}/invoice_lines.parquet", str(tmp_path / "s"))
    c = clinical.run_clinical_job(spark, f"{sf0001}/encounters.parquet", str(tmp_path / "c"))
    assert sorted(os.listdir(s)) == sorted(sales.TABLE_ORDER)
    assert sorted(os.listdir(c)) == sorted(clinical.TABLE_ORDER)


def test_products_append_is_idempotent(spark, sf001, tmp_path):
    target = str(tmp_path / "products")
    spark.read.parquet(f"{sf001}/loaded_products.parquet").write.parquet(target)
    before = spark.read.parquet(target)
    kept = rows_of_spark(before)
    added = checks.load_products_if_absent(spark, target, sf001)
    assert added > 0
    after = spark.read.parquet(target)
    assert after.count() == before.count() + added == len(set(r.StockCode for r in after.collect()))
    assert checks.load_products_if_absent(spark, target, sf001) == 0
    final = rows_of_spark(spark.read.parquet(target))
    assert not (kept - final)
    want = checks.products_insert_if_absent(spark, sf001).select("StockCode", "Description")
    assert rows_of_spark(spark.read.parquet(target).select("StockCode", "Description")) == rows_of_spark(want)


def test_keyed_measurements_reload_replaces(spark, sf0001, tmp_path):
    out = str(tmp_path / "keyed")
    clinical.write_keyed_measurements(spark, f"{sf0001}/encounters.parquet", out)
    clinical.write_keyed_measurements(spark, f"{sf0001}/encounters.parquet", out)
    got = spark.read.parquet(out).select("encounter_id", "metric_name", "metric_value")
    assert rows_of_spark(got) == rows_of_spark(clinical.keyed_measurements(spark, sf0001))
