"""Readers for the corpus input tables, and the split into training and held-out documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of the annotated documents: ``doc_id``, plus ``quality`` and ``toxic``, each 0 or 1."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def held_out() -> Column:
    """Return a predicate for rows excluded from training: a hash-based third of the ids, plus null ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))


def with_membership(
    docs: DataFrame, members: DataFrame, column: str, broadcast_rows: int = 2_000_000
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``column`` indicating whether the id is in ``members``.

    Up to ``broadcast_rows`` ids are broadcast to avoid shuffling the text. Above that, both sides are shuffled.
    """
    ids = members.select("doc_id").distinct().withColumn(column, F.lit(True))
    ids = F.broadcast(ids) if members.count() <= broadcast_rows else ids
    return (
        docs.select("doc_id", "text").join(ids, "doc_id", "left").fillna(False, column)
    )
