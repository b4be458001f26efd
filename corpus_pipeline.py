"""Clean a document table for model training, stage by stage.

Each stage gets what its predecessor kept; the result of each is written as Parquet to the
shared checkpoint folder and read again, so a lost executor never repeats earlier stages.
Null and empty texts pass the filters like other clean documents (of all texts without words,
one stays), and an empty table gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.llm import decontamination, pieces, simhash, surrogates, toxicity
from relform.session import checkpoint_dir, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, learnt from ``labels``, doesn't reject."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~toxicity.held_out())
    weights = toxicity.fit(docs, labels)
    return docs.where(toxicity.score(weights, "text") < toxicity.THRESHOLD)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with an identity for each row, and the name of its column.

    Rows read from Parquet files are known by their file and place in it, so no copy of the
    texts is written. Others are numbered and checkpointed, to stay the same when read again.
    """
    name = "_row"
    while name in docs.columns:
        name += "_"
    try:
        place = docs.metadataColumn("_metadata")
        return docs.withColumn(name, F.struct(place["file_name"].alias("file"), place["row_index"].alias("row"))), name
    except AnalysisException:
        return materialize(docs.withColumn(name, F.monotonically_increasing_id())), name


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id, or any if none has one."""
    rows, row = numbered(docs)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row"))
    groups = simhash.near_duplicate_groups(rows.select(order.alias("order"), "text"), "order")
    others = groups.where(F.col("order.row") != F.col("component_id.row")).select(F.col("order.row").alias(row))
    return rows.join(others, row, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The rows whose text shares no run of ten words with ``benchmark``."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    rows, row = numbered(docs)
    found = decontamination.contamination(rows, benchmark, row).where("contaminated").select(row)
    return rows.join(found, row, "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and ``n_chars`` counted again."""
    return surrogates.replace_personal_data(docs, b"corpus").withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as subword piece ids."""
    vocabulary = pieces.Vocabulary(pieces.default_vocabulary())
    return docs.select("doc_id", "lang", "source", pieces.encode("text", vocabulary).alias("piece_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
