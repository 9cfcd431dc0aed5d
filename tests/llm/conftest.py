import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from kerbside.llm.chunks import read_tokenizer
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(
        create_documents_df(spark, edge_case_rows())
    ).coalesce(2)


@pytest.fixture
def no_docs(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="session")
def sample_labels(sample_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
