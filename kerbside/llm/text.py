"""Word tokenization helpers.

A word is a run of characters other than the six ASCII whitespace characters. Null text is treated as empty.
``bytes.split()`` splits UTF-8 on exactly these characters, so Python tasks and SQL expressions tokenize identically.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

IS_WHITESPACE = np.isin(np.arange(256), list(WHITESPACE_BYTES))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def to_utf8(text: Column | str) -> Column:
    return null_to_empty(text).cast("binary")


def split_words(text: Column | str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a signed 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def chained(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine each word-sequence hash in ``earlier`` with the hash of the next word in ``later``."""
    mixed = earlier.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(29))).view(np.int64) + later
