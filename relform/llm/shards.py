"""Uniform random shuffle of rows into shards of exact sizes, with DataFrame functions only.

In a uniform shuffle, the numbers of rows that a source partition sends to each shard
follow a multivariate hypergeometric distribution. Drawing these counts first makes the
rest local: every partition puts its rows in random order and deals them out by its
counts, the rows are exchanged, and every shard puts what it received in random order
again. Shard sizes are exact, and no row needs to know about rows elsewhere.

The driver holds one row count for each partition and shard, never rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relform.session import materialize

SHARDS = 24
#: Rows of a shard that one task puts in order.
SLICE_ROWS = 2_000_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, rows: int) -> int:
    """How many of ``rows`` drawn without replacement are good; for populations of any size."""
    if good + bad < 1_000_000_000:  # the generator's own limit
        return int(rng.hypergeometric(good, bad, rows))
    mean = rows * good / (good + bad)
    reach = 12 * math.sqrt(mean * bad / (good + bad)) + 12  # what lies beyond has no weight in a double
    low = max(0, rows - bad, math.floor(mean - reach))
    high = min(rows, good, math.ceil(mean + reach))
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) / (k + 1)) + np.log((rows - k) / (bad - rows + k + 1))
    weight = np.r_[0, np.cumsum(steps)]
    share = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(share, rng.random() * share[-1], side="right"))


def communication_matrix(sources: list[int], shards: int, seed: int) -> np.ndarray:
    """How many rows each source partition sends to each shard (sources x shards).

    ``sources`` has the partitions' row counts. Shard sizes differ by one row at most.
    """
    rng = np.random.default_rng(seed)
    total = sum(sources)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    sent = np.zeros((len(sources), shards), np.int64)
    for source, rows in enumerate(sources):
        others = sum(room)
        for shard in range(shards):
            others -= room[shard]
            sent[source, shard] = took = hypergeometric(rng, room[shard], others, rows)
            room[shard] -= took
            rows -= took
    return sent


def shuffle_into_shards(df: DataFrame, shards: int = SHARDS, seed: int = 7) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long), a uniformly random place for every row.

    Shards hold equally many rows, give or take one, and slots count from 0 without gaps.
    Rows are kept as they are: repeated rows and nulls get places of their own, and columns
    already named ``shard`` or ``slot`` are replaced. The rows are written to the checkpoint
    folder once, so that a lost task finds the same order again; pass only what is needed.
    """
    spark = df.sparkSession
    rows = materialize(df.select(F.struct("*").alias("row"), F.rand(seed).alias("deal"), F.rand(seed + 1).alias("place")))
    # The ids of Spark's own numbering hold the partition above 33 bits for the row's place in it.
    source, nth = F.shiftrightunsigned("id", 33), F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    counts = dict(rows.groupBy(F.spark_partition_id().cast("long")).count().collect())
    sent = communication_matrix(list(counts.values()), shards, seed).cumsum(axis=1)
    bounds = spark.createDataFrame(
        [(source, ends) for source, ends in zip(counts, sent.tolist())], "source long, ends array<long>"
    )
    dealt = (
        rows.sortWithinPartitions("deal")
        .withColumn("id", F.monotonically_increasing_id())
        .select("row", "place", source.alias("source"), nth.alias("nth"))
        .join(F.broadcast(bounds), "source")
        .withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("nth"))))
    )
    slices = 1 + sum(counts.values()) // (shards * SLICE_ROWS)
    dealt = dealt.select("row", "place", "shard", F.floor(F.col("place") * slices).alias("slice"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "slice").count().select(
        "shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")
    )
    in_slice = Window.partitionBy("shard", "slice").orderBy("place")
    return (
        dealt.withColumn("nth", F.row_number().over(in_slice) - 1)
        .join(F.broadcast(offsets), ["shard", "slice"])
        .select("row.*", F.col("shard").alias("_shard"), (F.col("offset") + F.col("nth")).alias("_slot"))
        .drop("shard", "slot")
        .withColumnsRenamed({"_shard": "shard", "_slot": "slot"})
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + F.lit(8).cast("long")).alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_into_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
