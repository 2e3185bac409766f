"""Helpers for fingerprinting documents and joining operator results back to them.

Operators work on narrow rows to avoid shuffling the text. Since ids may be null or duplicated,
the join key is ``doc_id`` plus a ``fingerprint`` of the evaluated columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull, struct, xxhash64

# Broadcast threshold: this many ids and fingerprints fit in a hash table under 100 MB.
BROADCAST_ROWS = 1_000_000

# Matches a whitespace-delimited word, in Spark's regex syntax.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def fingerprint(*columns: str | Column) -> Column:
    """Hash ``doc_id``, ``text`` and any extra columns, taking null positions into account."""
    values = ["doc_id", "text", *columns]
    return xxhash64(*values, *map(isnull, values)).alias("fingerprint")


def select_with_fingerprint(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id`` and ``fingerprint``, then ``columns`` and ``text`` cast to strings."""
    text_columns = [col(name).cast("string") for name in (*columns, "text")]
    return docs.select(
        col("doc_id").cast("bigint"), fingerprint(*columns), *text_columns
    )


def broadcast_if_small(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Count a narrow, materialised DataFrame and broadcast it if within ``BROADCAST_ROWS``.

    For rows that contain arrays, pass ``weight`` to count each as that many rows.
    """
    row_count = df.count() if weight is None else df.agg(F.sum(weight)).first()[0] or 0
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def join_documents(
    left_df: DataFrame, right_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``doc_id`` (null-safe) and ``fingerprint``."""
    renamed = right_df.withColumnsRenamed(
        {"doc_id": "their_id", "fingerprint": "their_print"}
    )
    join_condition = (col("fingerprint") == col("their_print")) & expr(
        "doc_id <=> their_id"
    )
    return left_df.join(renamed, join_condition, how).drop("their_id", "their_print")


def nest_documents(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the join keys and nest each row in a ``document`` struct to avoid name collisions."""
    return docs.select("doc_id", fingerprint(*columns), struct("*").alias("document"))


def exclude_documents(docs: DataFrame, rejected: DataFrame, *columns: str) -> DataFrame:
    """Anti-join ``docs`` with ``rejected``, whose fingerprints must also cover ``columns``."""
    keys = broadcast_if_small(rejected.select("doc_id", "fingerprint"))
    return join_documents(nest_documents(docs, *columns), keys, "left_anti").select(
        "document.*"
    )


def unnest_documents(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten ``document`` and append ``extra_columns``, replacing any fields of the same name."""
    names = [
        name
        for name in df.schema["document"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *[col("document")[name].alias(name) for name in names], *extra_columns
    )


def all_columns_as_text(docs: DataFrame) -> list[Column]:
    """Cast every column to a string for hashing and comparison, regardless of name or type."""
    quoted_names = ["`" + name.replace("`", "``") + "`" for name in docs.columns]
    return [col(name).cast("string") for name in quoted_names]
