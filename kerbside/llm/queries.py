"""Jobs that run the corpus operators on a directory of tables. Long outputs are reported as digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import bpe, token_store
from kerbside.llm.cross_entropy import cross_entropy_difference
from kerbside.llm.language_id import fit_language_model, identify_languages
from kerbside.llm.mixing import plan_mix
from kerbside.llm.neighbours import find_nearest_neighbours
from kerbside.llm.quality import BASE_POLICY, apply_policy, write_quality_report
from kerbside.llm.simhash import find_near_duplicate_groups
from kerbside.llm.substring_dedup import build_dedup_report
from kerbside.llm.tables import (
    held_out,
    read_documents,
    read_embeddings,
    read_labels,
    with_membership,
)
from kerbside.llm.text import split_words
from kerbside.llm.toxicity import fit_toxicity_model, score_toxicity
from kerbside.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.7
QUERY_SAMPLE_INTERVAL = 20


def quality_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the quality report for all documents to `output` and apply the current policy to it."""
    report = write_quality_report(
        read_documents(spark, data_dir), output or new_scratch_path(spark, "ledger")
    )
    base_failed = ~BASE_POLICY.keeps(F.col("failure_bits"))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return apply_policy(report).select(
        "doc_id",
        *metric_cols,
        base_failed.alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def likeness_to_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference against high-quality training data. Lower is more similar."""
    positive_labels = read_labels(spark, data_dir).filter(
        (F.col("quality") == 1) & ~held_out()
    )
    docs = with_membership(read_documents(spark, data_dir), positive_labels, "good")
    return cross_entropy_difference(docs, F.col("good")).withColumn(
        "held_out", held_out()
    )


def stored_token_checksums(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Huffman-coded token store to `output`, read it back and return per-document checksums."""
    path = output or new_scratch_path(spark, "tokens")
    token_store.write_documents(read_documents(spark, data_dir), path)
    n_tokens = f"length(ids) DIV {token_store.ID_TYPE.itemsize} AS n_tokens"
    return token_store.read_store(spark, path).selectExpr(
        "doc_id", "start", n_tokens, "crc32(ids) AS ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled training documents and score every document."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity_model(docs, read_labels(spark, data_dir).filter(~held_out()))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    scores = score_toxicity(docs, model)
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language identification model on the training split and predict every document's language."""
    docs = read_documents(spark, data_dir)
    model = fit_language_model(docs.filter(~held_out()))
    return identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the top 20 neighbours by inner product, using every 20th embedding as a query."""
    vectors = read_embeddings(spark, data_dir)
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed by substring deduplication and a digest of the rest."""
    report = build_dedup_report(read_documents(spark, data_dir)).withColumn(
        "kept", split_words("kept_text")
    )
    return report.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded text."""
    return bpe.round_trip(read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a data mix whose source weights cycle through 1, 2 and 3."""
    return plan_mix(read_documents(spark, data_dir))
