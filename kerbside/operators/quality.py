"""Data quality checks for assigning rejection reasons to rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_null(columns: Iterable[str]) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))


def any_negative(columns: Iterable[str]) -> Column:
    return F.expr(" OR ".join(f"{name} < 0" for name in columns))


def has_sum_mismatch(columns: Iterable[str], total_col: str) -> Column:
    """Check whether the sum of 32-bit ``columns`` differs from ``total_col``. Sums in 64 bits to avoid overflow."""
    return F.expr(" + ".join(f"bigint({name})" for name in columns)) != F.col(total_col)


def first_matching_case(cases: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return F.coalesce(*(F.when(condition, name) for name, condition in cases.items()))
