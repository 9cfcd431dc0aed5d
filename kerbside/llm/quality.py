"""Rule-based quality filtering, with failures stored as a bitmask per document.

Scanning the text is the expensive part of filtering, while the choice of rules changes often. Metrics and rules are
therefore evaluated once per document. Policies and what-if analyses then only need the stored bitmask.
"""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.text import WHITESPACE_BYTES, to_utf8
from kerbside.llm.workers import batch_udf

_SYMBOLS = b"#*$%&|<>"
_BULLETS = tuple(marker.encode() for marker in ("- ", "* ", "•", "‣", "◦", "▪"))
_ELLIPSES = (b"...", "…".encode())
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_ASCII_NON_LETTERS = bytes(
    code
    for code in range(128)
    if not chr(code).isalpha() and code not in WHITESPACE_BYTES
)
# In UTF-8, every character has exactly one non-continuation byte.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class TextMetrics(NamedTuple):
    """Metrics used by the quality rules. Characters are code points, and all non-ASCII ones count as letters."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_bullet_lines: int
    n_ellipsis_lines: int
    n_letter_words: int
    n_capitals: int


class QualityRule(NamedTuple):
    """A named failure condition, expressed as a SQL predicate over ``TextMetrics`` fields."""

    name: str
    fails_when: str


# A rule's index is its bit position in stored reports, so new rules must be appended.
RULES = (
    QualityRule("too_short", "n_words < 50"),
    QualityRule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    QualityRule("symbols", "100 * n_symbols > 25 * n_words"),
    QualityRule("few_real_words", "100 * n_letter_words < 60 * n_words"),
    QualityRule("shouting", "100 * n_capitals > 40 * word_chars"),
    QualityRule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    QualityRule(
        "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    QualityRule("bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    QualityRule("teasers", "100 * n_ellipsis_lines > 30 * n_lines"),
)
_RULE_BITS = {rule.name: 1 << index for index, rule in enumerate(RULES)}


def get_rule_mask(names: Iterable[str]) -> int:
    """Return the combined bitmask of the named rules."""
    return sum({_RULE_BITS[name] for name in names})


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any ``hard`` rule, or more than ``soft_allowed`` of the ``soft`` ones."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    soft_allowed: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        soft_failures = F.bit_count(failure_bits.bitwiseAND(get_rule_mask(self.soft)))
        return (failure_bits.bitwiseAND(get_rule_mask(self.hard)) == 0) & (
            soft_failures <= self.soft_allowed
        )


BASE_POLICY = QualityPolicy(version=1, hard=("too_short", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    version=2,
    hard=(*BASE_POLICY.hard, "symbols", "few_real_words", "shouting"),
    soft=("repeated_lines", "odd_word_length", "bullet_list", "teasers"),
    soft_allowed=1,
)


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by trigrams that occur more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, [True] * 3))


def compute_text_metrics(text: bytes) -> TextMetrics:
    """Compute metrics for one UTF-8 text. Lines are split on line feeds, and blank lines are ignored."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return TextMetrics(
        n_words=len(words),
        word_chars=len(
            text.translate(None, WHITESPACE_BYTES + _UTF8_CONTINUATION_BYTES)
        ),
        n_symbols=len(text) - len(text.translate(None, _SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_bullet_lines=sum(line.lstrip().startswith(_BULLETS) for line in lines),
        n_ellipsis_lines=sum(line.rstrip().endswith(_ELLIPSES) for line in lines),
        n_letter_words=len(text.translate(None, _ASCII_NON_LETTERS).split()),
        n_capitals=len(text) - len(text.translate(None, _CAPITALS)),
    )


def _compute_batch_metrics(texts: pa.Array) -> pa.Array:
    columns = np.array(
        [compute_text_metrics(text) for text in texts.to_pylist()], np.int64
    ).T
    return pa.StructArray.from_arrays(list(columns), TextMetrics._fields)


def _evaluate_rules(docs: DataFrame, passthrough: Column) -> DataFrame:
    schema = ", ".join(f"{name} long" for name in TextMetrics._fields)
    metrics = batch_udf(docs.sparkSession, _compute_batch_metrics, schema)(
        to_utf8("text")
    )
    failure_bits = sum(
        F.when(F.expr(rule.fails_when), _RULE_BITS[rule.name]).otherwise(0)
        for rule in RULES
    )
    return (
        docs.select(passthrough.alias("carried"), metrics.alias("measured"))
        .select("carried", "measured.*")
        .withColumn("failure_bits", failure_bits.cast("long"))
    )


def build_quality_report(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``TextMetrics`` fields and ``failure_bits`` for each input row.

    Rows are evaluated independently, so duplicates and null ids are preserved. Null text is treated as empty.
    """
    return _evaluate_rules(docs, F.col("doc_id")).withColumnRenamed("carried", "doc_id")


def write_quality_report(docs: DataFrame, path: str) -> DataFrame:
    """Write the quality report to a new Parquet directory and return a DataFrame that reads from it."""
    report = build_quality_report(docs)
    report.write.parquet(path)
    return docs.sparkSession.read.schema(report.schema).parquet(path)


def apply_policy(
    report: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, the ``policy_version`` and the names of the ``failed_rules`` to a quality report."""
    bits = F.col("failure_bits")
    failed = F.array_compact(
        F.array(
            *(
                F.when(bits.bitwiseAND(bit) != 0, name)
                for name, bit in _RULE_BITS.items()
            )
        )
    )
    return report.withColumns(
        {
            "kept": policy.keeps(bits),
            "policy_version": F.lit(policy.version),
            "failed_rules": failed,
        }
    )


def filter_documents(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, with all their columns. Runs in one pass without a shuffle."""
    return (
        _evaluate_rules(docs, F.struct("*"))
        .filter(policy.keeps(F.col("failure_bits")))
        .select("carried.*")
    )


def _aggregate_failure_patterns(report: DataFrame) -> DataFrame:
    """Count documents and words for each combination of failed rules."""
    return report.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )


def compute_rule_ablations(
    report: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Measure the effect of disabling each ``rule`` that at least one document fails.

    ``rescued_docs`` and ``rescued_words`` count the rejected data that would pass without the rule.
    ``implied_bits`` is the mask of other rules that all its ``failed_docs`` also fail, any of which could replace it.
    """
    bits, bit = F.col("failure_bits"), F.col("bit")
    rules = F.array(
        *(
            F.struct(F.lit(name).alias("rule"), F.lit(value).alias("bit"))
            for name, value in _RULE_BITS.items()
        )
    )
    other_bits = bits.bitwiseXOR(bit)
    newly_accepted = (policy.keeps(other_bits) & ~policy.keeps(bits)).cast("long")
    return (
        _aggregate_failure_patterns(report)
        .select("*", F.inline(rules))
        .filter(bits.bitwiseAND(bit) != 0)
        .groupBy("rule")
        .agg(
            F.sum("docs").alias("failed_docs"),
            F.sum(newly_accepted * F.col("docs")).alias("rescued_docs"),
            F.sum(newly_accepted * F.col("words")).alias("rescued_words"),
            F.bit_and(other_bits).alias("implied_bits"),
        )
    )


def compare_policies(
    report: DataFrame, before: QualityPolicy, after: QualityPolicy
) -> DataFrame:
    """Return ``docs`` and ``words`` counts and the union of failure bits for each pair of policy outcomes."""
    bits = F.col("failure_bits")
    return (
        _aggregate_failure_patterns(report)
        .groupBy(
            before.keeps(bits).alias("kept_before"),
            after.keeps(bits).alias("kept_after"),
        )
        .agg(
            F.sum("docs").alias("docs"),
            F.sum("words").alias("words"),
            F.bit_or(bits).alias("failure_bits"),
        )
    )
