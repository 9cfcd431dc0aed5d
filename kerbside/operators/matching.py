"""Comparing two sets of rows by key, with null as a key like any other."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """An inner, left, left semi or left anti equi-join in which null equals null."""
    renamed = {key: f"_other_{key}" for key in keys}
    same_key = [F.col(key).eqNullSafe(F.col(other)) for key, other in renamed.items()]
    return left.join(right.withColumnsRenamed(renamed), same_key, how).drop(
        *renamed.values()
    )


def having_keys(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key occurs in ``wanted``."""
    return join_null_safe(rows, wanted.select(*keys).distinct(), keys, "left_semi")


def differences(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys whose row differs between two tables that each have at most one row per key.

    ``old`` and ``new`` are structs of the other columns, null on the side that lacks the key.
    """
    values = F.struct(*(name for name in old.columns if name not in keys))
    return (
        old.select(*keys, values.alias("old"))
        .unionByName(new.select(*keys, values.alias("new")), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.first("old", ignorenulls=True).alias("old"),
            F.first("new", ignorenulls=True).alias("new"),
        )
        .filter(~F.col("old").eqNullSafe(F.col("new")))
    )


def change_type() -> Column:
    """'insert', 'delete' or 'update' for a row of ``differences``."""
    return (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
