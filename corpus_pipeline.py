"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage's output is checkpointed to Parquet, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import bpe
from kerbside.llm.mixing import mix_corpus
from kerbside.llm.phases import checkpoint_to_table
from kerbside.llm.quality import filter_documents
from kerbside.llm.simhash import drop_near_duplicates
from kerbside.llm.substring_dedup import remove_duplicate_spans
from kerbside.llm.tables import read_documents


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text."""
    return filter_documents(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per group. Null IDs are dropped."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that also occur in a document with a lower ID, and drop documents left with no words."""
    return remove_duplicate_spans(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, with one row per sampled copy. Empty documents are dropped."""
    return mix_corpus(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``source``, ``ids`` and ``n_tokens``. Null text has no token IDs."""
    return bpe.encode(docs).select(
        "doc_id", "source", "ids", F.size("ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_table(stage(spark, docs, sf_dir))
    return docs
