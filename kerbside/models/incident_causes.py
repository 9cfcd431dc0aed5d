"""Extract incident causes from free-text reasons without a predefined list of causes.

A reason consists of template text, place names and a cause, so clustering whole texts would group them by template.
Two signals identify a cause. First, it fills a slot between two tokens that other reasons fill with different words.
Second, it appears as a unit in varied contexts, whereas a fragment of a template or cause nearly always has the same
neighbour on one side; this is accessor variety (Feng, Chen, Deng and Zheng, 2004). Both signals use only a phrase's
boundary tokens, so a cause may have any length.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.cleaning.notices import get_nonempty_incidents
from kerbside.operators.intervals import find_coverage_transitions
from kerbside.operators.skew import salted_join
from kerbside.sources.feeds import STATUS
from kerbside.sources.tables import read_feed

UNEXPLAINED = "(unexplained)"

# A phrase is part of a collocation if one neighbour accounts for more than this fraction of its occurrences.
COLLOCATION_THRESHOLD = 0.85

# A token is a word, a number, a punctuation mark or symbol, or a line break.
_TOKEN_PATTERN = r"[\p{L}\p{N}][\p{L}\p{N}'’-]*|[^\s\p{L}\p{N}]|\n"
_SENTENCE_BOUNDARY_PATTERN = r"^[.!?:^–—\n-]"
_CAPITALISED_PATTERN = r"^\p{Lu}"
# A sequence of unmasked words, plus one token of context on each side.
_CLAUSE_PATTERN = r"(?<!\S)(?=([^\s\p{L}](?: \p{L}\S*+)++ \S))"
_CONTEXT_COLUMNS = ["before", "after"]


def _tokenize_reasons(reasons: DataFrame) -> DataFrame:
    """Tokenize and lowercase each reason, masking proper nouns and numbers with #.

    A capitalised word is a proper noun if it is mid-sentence or precedes another capitalised word. Elsewhere it is
    masked if it occurs more often as a proper noun than in lower case. If it occurs as neither, it stays capitalised
    to flag it as ambiguous.
    """
    token = F.col("token")
    prev_token, next_token = (
        F.coalesce(F.get("tokens", F.col("position") + offset), F.lit("."))
        for offset in (-1, 1)
    )
    tokens = scratch.materialize(
        reasons.withColumn(
            "tokens", F.regexp_extract_all("reason", F.lit(_TOKEN_PATTERN), 0)
        )
        .select(
            "reason_id", "tokens", F.posexplode("tokens").alias("position", "token")
        )
        .select(
            "reason_id",
            "position",
            F.when(token.rlike(r"^\p{N}"), "#")
            .when(token == "\n", ".")
            .otherwise(F.lower(token))
            .alias("word"),
            token.rlike(_CAPITALISED_PATTERN).alias("is_capital"),
            (
                token.rlike(_CAPITALISED_PATTERN)
                & (
                    next_token.rlike(_CAPITALISED_PATTERN)
                    | ~prev_token.rlike(_SENTENCE_BOUNDARY_PATTERN)
                )
            ).alias("is_name"),
        )
    )
    count_exprs = F.count_if("is_name").alias("named"), F.count_if(
        ~F.col("is_capital")
    ).alias("plain")
    word_counts = tokens.groupBy("word").agg(*count_exprs)
    masked_word = F.expr(
        "CASE WHEN is_name OR is_capital AND named > plain THEN '#' WHEN plain = 0 THEN initcap(word) ELSE word END"
    ).alias("word")
    ordered_words = F.sort_array(F.collect_list(F.struct("position", masked_word)))[
        "word"
    ]
    masked_text = F.concat_ws(" ", F.lit("^"), ordered_words, F.lit("$"))
    return (
        salted_join(tokens, scratch.materialize(word_counts), ["word"])
        .groupBy("reason_id")
        .agg(masked_text.alias("wording"))
    )


def _phrase_tokens() -> Column:
    return F.slice("tokens", F.col("first") + 1, F.col("last") - F.col("first") + 1)


def _extract_phrases(clauses: DataFrame) -> DataFrame:
    """Return every word n-gram in each distinct clause, represented by its hash and boundary tokens."""
    last_word_index = F.size("tokens") - 2
    boundary_indices = {
        "before": "first - 1",
        "opening": "first",
        "closing": "last",
        "after": "last + 1",
    }
    return (
        clauses.withColumn("first", F.explode(F.sequence(F.lit(1), last_word_index)))
        .withColumn("last", F.explode(F.sequence("first", last_word_index)))
        .withColumns(
            {
                name: F.get("tokens", F.expr(index))
                for name, index in boundary_indices.items()
            }
        )
        .withColumn("phrase", F.xxhash64(_phrase_tokens()))
        .drop("tokens")
    )


def _has_diverse_context(neighbour_frequency: Column) -> Column:
    """Check that no neighbour exceeds the collocation threshold. Occurrences are counted once for each side."""
    return 2 * F.max(neighbour_frequency) <= COLLOCATION_THRESHOLD * F.sum("uses")


def find_causes(reasons: DataFrame) -> DataFrame:
    """Return the ``cause`` of each distinct ``reason`` by ``reason_id``: its top-ranked phrase on the two signals."""
    text = F.explode(
        F.array_distinct(F.regexp_extract_all("wording", F.lit(_CLAUSE_PATTERN)))
    ).alias("text")
    reason_clauses = scratch.materialize(
        _tokenize_reasons(reasons)
        .select("reason_id", text)
        .withColumn("clause", F.xxhash64("text"))
    )
    clauses = reason_clauses.groupBy(
        "clause", F.split("text", " ").alias("tokens")
    ).agg(F.count("*").alias("uses"))
    phrases = scratch.materialize(_extract_phrases(clauses))

    # A phrase that only ever starts a sentence, or that may be a proper noun, scores at most 1 out of 2.
    starts_sentence = (F.col("side") == "before") & F.col("neighbour").rlike(
        _SENTENCE_BOUNDARY_PATTERN
    )
    context_scores = (
        phrases.unpivot(
            ["phrase", "opening", "uses"], _CONTEXT_COLUMNS, "side", "neighbour"
        )
        .groupBy("phrase", "opening", "side", "neighbour")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("phrase", "opening")
        .agg(
            F.when(
                _has_diverse_context(F.col("uses"))
                & ~F.col("opening").rlike(_CAPITALISED_PATTERN),
                2,
            )
            .when(_has_diverse_context(F.when(~starts_sentence, F.col("uses"))), 1)
            .otherwise(0)
            .alias("freedom")
        )
        .drop("opening")
    )
    slot_variety = F.least(F.count_distinct("opening"), F.count_distinct("closing"))
    slots = phrases.groupBy(_CONTEXT_COLUMNS).agg(slot_variety.alias("variety"))
    has_varied_slot = F.col("variety") > 1
    length = F.col("last") - F.col("first")
    best_phrases = (
        salted_join(
            scratch.materialize(salted_join(phrases, context_scores, ["phrase"])),
            slots,
            _CONTEXT_COLUMNS,
        )
        .filter(has_varied_slot | (F.col("freedom") == 2))
        .groupBy("clause")
        .agg(
            F.max(
                F.struct(
                    has_varied_slot,
                    "freedom",
                    "variety",
                    length,
                    "phrase",
                    "first",
                    "last",
                )
            ).alias("merit")
        )
    )
    candidates = best_phrases.join(clauses, "clause").withColumns(
        {"first": F.col("merit.first"), "last": F.col("merit.last")}
    )
    cause = F.lower(F.array_join(_phrase_tokens(), " "))
    causes = scratch.materialize(
        candidates.select("clause", "merit", cause.alias("cause"))
    )
    return (
        salted_join(reason_clauses, causes, ["clause"])
        .groupBy("reason_id")
        .agg(F.max_by("cause", "merit").alias("cause"))
    )


def with_causes(incidents: DataFrame) -> DataFrame:
    """Add each incident's ``cause``, extracted from its latest reason, or from its first if the latest is null."""
    reason = F.coalesce("reason", "first_reason")
    keyed_incidents = scratch.materialize(
        incidents.withColumns({"reason": reason, "reason_id": F.sha2(reason, 256)})
    )
    causes = scratch.materialize(
        find_causes(keyed_incidents.select("reason_id", "reason").dropna().distinct())
    )
    return (
        salted_join(keyed_incidents, causes, ["reason_id"], "left")
        .fillna({"cause": UNEXPLAINED})
        .drop("reason_id")
    )


def summarize_disruption_by_cause(incidents: DataFrame) -> DataFrame:
    """Aggregate incidents and disrupted time per cause. Overlapping time for the same cause and line counts once."""
    disrupted_time = (
        find_coverage_transitions(incidents, ["cause", "line_id"])
        .groupBy("cause")
        .agg((-F.sum(F.col("step") * F.col("second"))).alias("disrupted_seconds"))
    )
    cause_stats = incidents.groupBy("cause").agg(
        F.count("*").alias("incidents"),
        F.count_distinct("line_id").alias("line_count"),
        F.avg(F.col("end") - F.col("start")).alias("mean_duration_seconds"),
        F.min(
            F.when(F.col("reason").isNotNull(), F.struct(F.length("reason"), "reason"))
        )["reason"].alias("example"),
    )
    return cause_stats.join(disrupted_time, "cause").select(
        "cause",
        "incidents",
        "line_count",
        "disrupted_seconds",
        "mean_duration_seconds",
        "example",
    )


def disruption_cause_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cause found in the notices, with its disrupted line time and an example reason."""
    return summarize_disruption_by_cause(
        with_causes(get_nonempty_incidents(read_feed(spark, data_dir, STATUS)))
    )
