import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from kerbside.llm.mixing import Mixture, mix_corpus, plan_mix, prose_quality
from kerbside.llm.queries import source_mix
from tests.llm import brute_force
from tests.llm.corpus import create_documents_df, prose
from tests.support.compare import get_executed_plan, rows_of


def assert_mixture_matches_plan(mixture, plan):
    rows, sizes = plan.collect(), Counter()
    for row in rows:
        sizes[row.source] += row.size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    has_named_weights = isinstance(mixture.weights, dict)
    weights = Counter(
        mixture.weights
        if has_named_weights
        else dict(zip(sorted_sources, cycle(mixture.weights)))
    )
    targets = brute_force.mixing_targets(
        sizes, weights, mixture.share * sizes.total(), mixture.max_epochs
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        copy_counts = {row.taken / row.size for row in source_rows if row.size} or {0}
        assert max(copy_counts) <= min(min(copy_counts) + 1, mixture.max_epochs)


@pytest.mark.parametrize(
    "mixture",
    [
        Mixture(),
        Mixture(share=0.2),
        Mixture(share=9, max_epochs=2),
        Mixture({"big": 1, None: 2.5, "absent": 4}),
    ],
    ids=["default", "a fifth", "all capped", "named"],
)
def test_sources_reach_targets_with_full_epochs_first(spark, mixture):
    counts = {"big": 300, "Small": 4, "é": 1, "": 25, None: 40, "tiny": 2}
    rows = [
        (n, prose(n, 5 + n % 30), "en", source)
        for source, count in counts.items()
        for n in range(count)
    ]
    assert_mixture_matches_plan(
        mixture,
        plan_mix(
            create_documents_df(spark, [*rows, (1, None, None, "wordless")]), mixture
        ),
    )


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'web' AS source"
    )
    quality = (
        F.when(F.col("doc_id") % 4 == 0, 3)
        .when(F.col("doc_id") % 4 == 1, 1)
        .when(F.col("doc_id") % 4 == 2, -1)
    )
    plan = plan_mix(docs, Mixture(share=0.025), quality)
    sampled_counts = dict(rows_of(plan.groupBy(F.col("doc_id") % 4).sum("taken")))
    assert (
        sum(sampled_counts.values()) == 1000
        and 700 < sampled_counts[0] < 790
        and sampled_counts[2] + sampled_counts[3] < 5
    )


def test_prose_quality_penalizes_symbols_and_uppercase(spark):
    docs = create_documents_df(
        spark, enumerate([prose(1), prose(1).replace(" ", "### "), prose(1).upper()])
    )
    prose_weight, symbols_weight, uppercase_weight = (
        weight for _, weight in rows_of(docs.select("doc_id", prose_quality()))
    )
    assert prose_weight > 3 * symbols_weight > 9 * uppercase_weight


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    rows = [(n, prose(n, n % 20), "en", f"s{n % 5}") for n in range(400)]
    plan = plan_mix(create_documents_df(spark, rows))
    assert rows_of(plan) == rows_of(
        plan_mix(create_documents_df(other_session, rows[::-1]).repartition(5))
    )
    assert rows_of(plan) != rows_of(
        plan_mix(create_documents_df(spark, rows), Mixture(seed=1))
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(plan))


def test_mix_corpus_replicates_full_rows_as_planned(odd_docs, no_docs):
    mixture = Mixture(share=2.5)
    mixed_df = mix_corpus(odd_docs, mixture)
    plan = plan_mix(odd_docs, mixture)
    assert_mixture_matches_plan(mixture, plan)
    assert set(rows_of(mixed_df)) < set(rows_of(odd_docs))
    assert rows_of(mixed_df.groupBy("doc_id").count()) == rows_of(
        plan.where("copies > 0").groupBy("doc_id").sum("copies")
    )
    assert mix_corpus(no_docs).isEmpty()


def test_sample_mix_matches_targets(spark, sample_dir, sample_docs):
    plan = source_mix(spark, sample_dir)
    sizes = [
        (doc["doc_id"], len(brute_force.split_words(doc["text"])))
        for doc in sample_docs
    ]
    assert rows_of(plan, "doc_id", "size") == sizes
    assert_mixture_matches_plan(Mixture(), plan)
