from datetime import date
from hashlib import sha256

import pytest

from kerbside.frames import create_local_df
from kerbside.functions.hashing import content_hash
from kerbside.sinks.hashed_table import HashedTable
from tests.support.compare import get_data_file_mtimes, rows_of

SCHEMA = "a string, b string, id string, date date"
MONDAY = date(2026, 3, 23)
X, Y = (sha256(text).hexdigest() for text in (b"x", b"y"))


@pytest.fixture
def table(spark, tmp_path):
    return HashedTable(
        spark, f"{tmp_path}/table", SCHEMA, "date", content_hash("a", "b")
    )


def test_append_deduplicates_by_id_even_if_id_is_not_content_hash(
    spark, table, tmp_path
):
    custom_id_rows = [
        ("z", None, row_id, MONDAY)
        for row_id in ("", "0a", "a", "0A", "\n", "no hex", X.upper(), Y)
    ]
    first_batch = [(None, "x", X, None), ("x", None, X, None), *custom_id_rows]
    assert table.append_new(create_local_df(spark, SCHEMA)) == (0, 0)
    assert table.append_new(create_local_df(spark, SCHEMA, first_batch)) == (9, 9)
    assert rows_of(table.read()) == rows_of(
        create_local_df(spark, SCHEMA, first_batch[1:])
    )

    mtimes_before = get_data_file_mtimes(tmp_path)
    assert table.append_new(
        create_local_df(spark, SCHEMA, [*first_batch[:-1], ("y", None, Y, MONDAY)])
    ) == (9, 0)
    assert table.append_new(create_local_df(spark, SCHEMA)) == (0, 0)
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_append_fails_if_stored_rows_have_no_id(spark, table):
    df = create_local_df(spark, SCHEMA, [("x", None, X, MONDAY)])
    df.drop("id").write.parquet(table.path, partitionBy="date")
    with pytest.raises(Exception, match="stored rows without id"):
        table.append_new(df)
