"""Approximate answers that stay cheap over all deliveries.

Each estimate comes from a mergeable sketch, so every task reduces its rows to a
fixed-size summary before the shuffle and no group is ever gathered whole:

* distinct counts: HyperLogLog++ (``approx_count_distinct``), error set by ``rsd``;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``), rank error at
  most ``1/accuracy`` of the count;
* heavy hitters: frequent-item candidates (``freqItems``, at most ``1/support``
  items, which bounds what is broadcast) confirmed by an exact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.operators.dedup import nan_to_null
from relform.plans import media
from relform.sources.tables import read_table


def approx_distinct_customers_by_country(
    spark: SparkSession, tables_dir: str, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct known customers per country (null country counts as 'Unknown')."""
    lines = read_table(spark, tables_dir, "invoice_lines")
    return lines.groupBy(F.coalesce("Country", F.lit("Unknown")).alias("country")).agg(
        F.approx_count_distinct("CustomerID", rsd).cast("double").alias("customers")
    )


def approx_unit_price_quantiles(
    spark: SparkSession, tables_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Per product: count of real prices and approximate median and 90th percentile."""
    lines = read_table(spark, tables_dir, "invoice_lines")
    priced = lines.select("StockCode", nan_to_null("UnitPrice").alias("p")).where(
        F.col("StockCode").isNotNull() & F.col("p").isNotNull()
    )
    q = priced.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("prices"),
        F.percentile_approx("p", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("StockCode", "prices", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_heavy_products(
    spark: SparkSession, tables_dir: str, share: float = 0.01, support: float = 0.009
) -> DataFrame:
    """Product codes holding at least ``share`` of all invoice lines, with their line counts.

    ``freqItems`` returns every code above ``support`` (plus false positives) and
    never more than ``1/support`` codes; those candidates are broadcast and
    counted exactly, and the share test is applied to the exact counts.
    """
    lines = read_table(spark, tables_dir, "invoice_lines").select("StockCode")
    candidates = lines.stat.freqItems(["StockCode"], support).select(
        F.explode("StockCode_freqItems").alias("StockCode")
    ).where(F.col("StockCode").isNotNull())
    total = lines.select(F.count(F.lit(1))).scalar()
    counts = (
        lines.join(F.broadcast(candidates), "StockCode")
        .groupBy("StockCode").agg(F.count(F.lit(1)).cast("double").alias("lines"))
    )
    return counts.where(F.col("lines") >= F.lit(share) * total)


def approx_catalog_cardinality(spark: SparkSession, tables_dir: str, precision: int = 16) -> DataFrame:
    """Estimated size of each media catalog, computed without building the catalogs.

    A sketch of ``2**precision`` registers per catalog estimates within about 0.4 percent.
    """
    titles = read_table(spark, tables_dir, "titles")
    parts = [
        media.items_of(titles, name).select(F.lit(name).alias("catalog"), "name")
        for name in media.LIST_COLUMNS
    ]
    items = parts[0]
    for p in parts[1:]:
        items = items.unionByName(p)
    return items.groupBy("catalog").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("name", precision)).cast("double").alias("names")
    )
