from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import quality
from kerbside.llm.queries import quality_verdicts
from tests.llm import brute_force
from tests.llm.corpus import create_documents_df, edge_case_rows, prose
from tests.support.compare import get_executed_plan, rows_of

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic texts with deliberate defects, keyed by the quality rules they fail.
TEXTS_BY_FAILED_RULES = {
    (): prose(0),
    ("too_short",): prose(1, 49),
    ("repeated_phrases",): f"{prose(2, 40)} {prose(2, 40)}",
    ("symbols",): prose(3).replace(" ", "## "),
    ("few_real_words",): prose(4).replace(" ", " 2024 "),
    ("shouting",): prose(5).upper(),
    ("teasers",): "\n".join(f"{prose(n, 10)}..." for n in range(10, 20)),
    ("bullet_list", "teasers"): "\n".join(f"• {prose(n, 10)}…" for n in range(20, 30)),
    ("too_short", "shouting"): prose(6, 10).upper(),
}


@settings(deadline=None)
@given(st.text("ab é|\n\r\t\x1c\u00a0", max_size=60))
def test_text_metrics_match_brute_force(text):
    assert quality.compute_text_metrics(text.encode())[
        :5
    ] == brute_force.compute_base_metrics(text)


def test_computes_metrics_for_all_edge_case_rows(odd_docs):
    expected = [
        (doc_id, *brute_force.compute_base_metrics(text))
        for doc_id, text in edge_case_rows()
    ]
    assert Counter(
        rows_of(quality.build_quality_report(odd_docs), "doc_id", *BASE_METRICS)
    ) == Counter(expected)


def test_policies_and_ablations_use_only_stored_report(spark, tmp_path):
    report_df = quality.write_quality_report(
        create_documents_df(spark, enumerate(TEXTS_BY_FAILED_RULES.values())),
        f"{tmp_path}/ledger",
    )
    results_df = quality.apply_policy(report_df)
    assert "Python" not in get_executed_plan(results_df)
    assert [
        (tuple(failed_rules), is_kept)
        for _, failed_rules, is_kept in rows_of(
            results_df, "doc_id", "failed_rules", "kept"
        )
    ] == [
        (expected_failures, expected_failures in [(), ("teasers",)])
        for expected_failures in TEXTS_BY_FAILED_RULES
    ]
    assert rows_of(quality.compute_rule_ablations(report_df)) == [
        ("bullet_list", 1, 1, 110, quality.get_rule_mask(["teasers"])),
        ("few_real_words", 1, 1, 159, 0),
        ("repeated_phrases", 1, 1, 80, 0),
        ("shouting", 2, 1, 80, 0),
        ("symbols", 1, 1, 80, 0),
        ("teasers", 2, 1, 110, 0),
        ("too_short", 2, 1, 49, 0),
    ]
    comparison_df = quality.compare_policies(
        report_df, quality.BASE_POLICY, quality.CURRENT_POLICY
    )
    assert [row[:3] for row in rows_of(comparison_df)] == [
        (False, False, 3),
        (True, False, 4),
        (True, True, 2),
    ]


def test_filter_preserves_full_rows_and_computes_metrics_once(odd_docs):
    filtered_df = quality.filter_documents(odd_docs)
    assert rows_of(filtered_df) == rows_of(
        odd_docs.filter("doc_id IS NULL OR doc_id NOT BETWEEN 0 AND 49")
    )
    assert get_executed_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(filtered_df)


def test_empty_input_produces_empty_report(no_docs, tmp_path):
    report_df = quality.write_quality_report(no_docs, f"{tmp_path}/ledger")
    assert report_df.isEmpty() and quality.compute_rule_ablations(report_df).isEmpty()


def test_sample_quality_results_match_labels(
    spark, sample_dir, sample_docs, sample_labels
):
    results_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()
    }
    for doc in sample_docs:
        row = results_by_id[doc["doc_id"]]
        assert tuple(
            row[name] for name in BASE_METRICS
        ) == brute_force.compute_base_metrics(doc["text"])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
    for doc_id, label in sample_labels.items():
        assert results_by_id[doc_id].kept == (
            label["quality"] == 1 and not results_by_id[doc_id].base_failed
        )
