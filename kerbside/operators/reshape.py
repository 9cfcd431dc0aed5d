"""Reshape DataFrames without a shuffle."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns that are computed once per row, even if they are filtered on afterwards.

    Predicate pushdown inlines a projected expression into every filter, so a timestamp or document would be parsed
    again for each condition. The optimizer does not inline the output of a generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def pivot_attributes(
    df: DataFrame, attributes_col: str, key_to_column: Mapping[str, str], per: str
) -> DataFrame:
    """Pivot each row's array of ``key``/``value`` attributes into columns.

    Each input row produces one output row for each distinct value of the attribute field named by ``per``.
    ``key_to_column`` maps the keys to extract to column names. A duplicate key takes its greatest value; a missing
    key is null. Null elements, empty arrays and null arrays produce no rows.
    """
    other_cols = [name for name in df.columns if name != attributes_col]
    # Fast path: nearly every array has a single ``per`` value and unique keys, so it can be searched by key alone.
    is_simple = f"""
        array_size(array_remove({attributes_col}.{per}, get({attributes_col}, 0).{per})) = 0
        AND array_size(array_distinct({attributes_col}.key)) = array_size({attributes_col})
    """
    # Sort all other arrays in descending order, so the first match has the greatest value.
    ranked = f"if(_plain, {attributes_col}, sort_array(array_except({attributes_col}, array(NULL)), false))"

    def build_value_expr(key: str) -> str:
        fallback_position = f"array_position(_labels, struct('{key}' AS key, {per}))"
        return f"get(_ranked, int(if(_plain, array_position(_keys, '{key}'), {fallback_position})) - 1).value"

    return (
        df.selectExpr("*", f"{is_simple} AS _plain")
        .selectExpr(*other_cols, "_plain", f"{ranked} AS _ranked")
        .selectExpr(
            "*",
            f"explode(if(_plain, array(_ranked[0].{per}), array_distinct(_ranked.{per}))) AS {per}",
            "_ranked.key AS _keys",
            f"if(_plain, NULL, arrays_zip(_ranked.key, _ranked.{per})) AS _labels",
        )
        .selectExpr(
            *other_cols,
            per,
            *(
                f"{build_value_expr(key)} AS {name}"
                for key, name in key_to_column.items()
            ),
        )
    )
