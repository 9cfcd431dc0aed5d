"""String validation and parsing helpers that never raise on malformed feed data."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_int(col_name: str) -> Column:
    """Parse digits with an optional sign and surrounding spaces as a 32-bit integer. Return null if invalid."""
    return F.expr(
        rf"CASE WHEN {col_name} RLIKE r'^ *[+-]?\d+ *\z' THEN try_cast({col_name} AS INT) END"
    )


def all_non_empty(*col_names: str) -> Column:
    """Return a filter condition for rows in which none of the string columns is null or empty."""
    return reduce(and_, (F.col(col_name) != "" for col_name in col_names))


def extract_words(col_name: str, min_letters: int = 1) -> Column:
    """Extract sequences of at least ``min_letters`` Unicode letters, lowercased and in their original order."""
    words = F.regexp_extract_all(col_name, F.lit(rf"\p{{L}}{{{min_letters},}}"), 0)
    return F.transform(words, lambda word: F.lower(word))
