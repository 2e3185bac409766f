"""Helpers for building small synthetic corpora."""

import random

from pyspark.sql.functions import create_map, lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMNS = "fingerprint document count node shard slot size weight origin their_id a.b _key_hash"


def generate_text(seed: int, length: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def documents(spark, texts):
    """Create one document per text, with IDs from 0; a tuple supplies a row's leading columns."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df):
    extra_columns = [lit("kept").alias(name) for name in CONFLICTING_COLUMNS.split()]
    return df.select("*", *extra_columns, create_map(lit("a"), lit(1)).alias("tags"))


# Covers nulls in every column, blank and very long texts, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", "web"),
    (9003, " \t\n\r\n", "en", None),
    (None, generate_text(1, 30), None, "web"),
    (None, None, None, None),
    (9004, generate_text(2, 30), "en", "web"),
    (9004, generate_text(2, 30), "en", "web"),
    (9004, generate_text(3, 30), "de", None),
    (9005, "ÉCOLE 🌿 naïve\0 " + "z" * 50_000, "fr", "books"),
    (-(2**63), generate_text(4, 60_000), "en", "books"),
    (2**63 - 1, "word", "en", "books"),
]
