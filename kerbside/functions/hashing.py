"""Hash functions for generating row IDs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "||"

# A hash function that takes column names, such as ``content_hash`` or ``strict_hash``.
RowHash = Callable[..., Column]


def joined_text(*names: str) -> Column:
    """Concatenate the columns as strings delimited by ``SEPARATOR``, skipping nulls."""
    return F.concat_ws(SEPARATOR, *names)


def content_hash(*names: str) -> Column:
    """Return the SHA-256 of ``joined_text``, used as the ``id`` of the star schema tables.

    Nulls are skipped and the separator is not escaped, so ``('a', null, 'b')``, ``('a', 'b', null)`` and
    ``('a||b', null, null)`` collide.
    """
    return F.sha2(joined_text(*names), 256)


def strict_hash(*names: str) -> Column:
    """Return the SHA-256 of the values serialized as a JSON array, so distinct rows get distinct hashes."""
    return F.sha2(
        F.to_json(F.array(*(F.col(name).cast("string") for name in names))), 256
    )
