from collections import Counter

import corpus_pipeline
from kerbside.llm.phases import checkpoint_to_table
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import rows_of


def test_each_stage_processes_previous_stage_output(spark, library_ids):
    original = prose("original", 3000)
    passage = prose("passage", 60)
    injected_rows = [
        (100, f"{original} {passage}", None, None),
        (101, f"{original} {passage} indeed", None, None),
        (102, f"{prose('before')}\n{passage} {prose('after')}", "en", "rare"),
        (103, prose("junk").replace(" ", " | "), "en", "rare"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*edge_case_rows(), *injected_rows])
    ).coalesce(2)
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint_to_table(stage(spark, results[-1], "")))
    _, filtered_df, deduplicated_df, trimmed_df, mixed_df, encoded_df = results

    def get_injected_ids(df):
        return [
            doc_id
            for (doc_id,) in rows_of(df.filter("doc_id BETWEEN 100 AND 103"), "doc_id")
        ]

    assert all(df.dtypes == docs.dtypes for df in results[:-1])
    assert [
        get_injected_ids(df) for df in (filtered_df, deduplicated_df, trimmed_df)
    ] == [[100, 101, 102], [100, 102], [100, 102]]
    changed_rows = set(rows_of(trimmed_df, "doc_id", "text")) - set(
        rows_of(deduplicated_df, "doc_id", "text")
    )
    assert changed_rows == {(102, f"{prose('before')}\n{prose('after')}")}
    assert Counter(get_injected_ids(mixed_df)) == {100: 3, 102: 3}
    assert rows_of(encoded_df, "doc_id", "ids") == [
        (n, library_ids(text)) for n, text in rows_of(mixed_df, "doc_id", "text")
    ]


def test_empty_corpus_produces_empty_output(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and result.columns == [
        "doc_id",
        "source",
        "ids",
        "n_tokens",
    ]
