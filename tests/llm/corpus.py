"""Small test corpora. All texts, including the toxic and low-quality ones, are synthetic."""

import random

from kerbside.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "it's   we'll\n\n\nI'M done.  ",
    "naïve ÉCOLE Straße 東京 🙂\u200d🙂 \u00a0 x\u2003 \ny\x85 z\x1c \x00 w",
    "a <|endoftext|>b\n\n<|endoftext|> <|endoftext|>.<|endo",
    "line\nline\n \n \nline \r\nline",
    "1234567 ... ,,, #1 $2 a.b, c!? \u0558\u088f a\u0c5c1",
    "x" * 5000,
    "again " * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    carried measured n_words failure_bits kept row fingerprint label component_id place spans kept_text text_hash
    size key band copies target source_key weight ids score prediction count draw col in_target shard
""".split()


def prose(seed, length=80, vocabulary=3000):
    """Generate deterministic text from random words of three to seven letters."""
    rng = random.Random(seed)
    word_rngs = (random.Random(rng.randrange(vocabulary)) for _ in range(length))
    return " ".join(
        "".join(word_rng.choices("etaoinshrdlu", k=word_rng.randint(3, 7)))
        for word_rng in word_rngs
    )


def create_documents_df(spark, rows):
    """Create a documents DataFrame from tuples of id, text and optionally language and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return create_local_df(spark, DOCUMENT_SCHEMA, full_rows)


def edge_case_rows():
    """Return rows with the edge-case texts, a very long text, a duplicate row, and duplicate, null and extreme ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (50, prose("long", 30_000)),
        (51, prose("twice")),
        (51, prose("twice")),
        (52, prose("first under this id")),
        (52, prose("second under this id")),
        (None, prose("no id")),
        (-(2**63) + 1, prose("least")),
        (2**63 - 1, prose("greatest")),
    ]


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )
