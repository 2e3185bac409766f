"""Fuzzy string matching by edit distance, using equi-joins instead of a cross join."""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    bit_xor,
    coalesce,
    col,
    explode,
    floor,
    from_json,
    greatest,
    inline,
    lead,
    least,
    length,
    levenshtein,
    lit,
    posexplode_outer,
    sequence,
    sha2,
    split,
    struct,
    when,
    xxhash64,
)

from orderlens.operators.components import connected_components

# Strings at least as long as a SHA-256 hex digest are hashed to bound the shuffle key size.
_MIN_LENGTH_TO_HASH = 64


def with_nearest_match(
    df: DataFrame, text_col: str, targets: DataFrame, max_distance: int
) -> DataFrame:
    """Add ``nearest`` and ``distance`` for the closest target within ``max_distance`` edits.

    ``df`` has one row per string and ``targets`` has one column. Ties go to the smallest target.

    Each target is split into ``max_distance + 1`` segments. At least one segment must be unedited
    and near its original position, so a join on segments finds every candidate (Li, Deng, Wang
    and Feng, "Pass-Join", 2011). The number of join keys per string is bounded regardless of length.
    """
    num_segments = max_distance + 1
    target_length = col("_size")
    segment_index = col("_number")
    start = floor(target_length * segment_index / num_segments)
    end = floor(target_length * (segment_index + 1) / num_segments)
    target = col("nearest")
    target_segments = (
        targets.toDF("nearest")
        .select(target, length(target).alias("_size"))
        .withColumn("_number", explode(sequence(lit(0), lit(max_distance))))
        .withColumn("_piece", target.substr(start + 1, end - start))
    )
    probe_start = start + col("_shift")
    probes = (
        df.select(text_col, inline(_probe_offsets(max_distance)))
        .withColumn("_size", length(text_col) - col("_growth"))
        .filter((target_length >= 0) & (probe_start >= 0))
        .withColumn("_piece", col(text_col).substr(probe_start + 1, end - start))
    )
    best_matches = (
        probes.join(target_segments, ["_size", "_number", "_piece"])
        .withColumn("distance", levenshtein(text_col, target, max_distance))
        .filter(col("distance") >= 0)
        .groupBy(text_col)
        .agg(F.min(struct("distance", "nearest")).alias("best"))
        .select(text_col, "best.nearest", "best.distance")
    )
    return df.join(best_matches, text_col, "left")


def _probe_offsets(max_distance: int) -> Column:
    """Return the (length difference, segment index, shift) combinations to probe.

    Some unedited segment is preceded by exactly as many edits as segments, which bounds both the
    length difference and the shift.
    """
    offsets = [
        {"_growth": shift + suffix_delta, "_number": segment_index, "_shift": shift}
        for segment_index in range(max_distance + 1)
        for shift in range(-segment_index, segment_index + 1)
        for suffix_delta in range(
            segment_index - max_distance, max_distance - segment_index + 1
        )
    ]
    return from_json(
        lit(json.dumps(offsets)), "array<struct<_growth:int,_number:int,_shift:int>>"
    )


def with_typo_cluster(df: DataFrame, text_col: str) -> DataFrame:
    """Add a ``cluster`` id shared by strings that are transitively linked by single typos.

    ``df`` has one row per non-null string. A typo is an insertion, deletion, substitution or
    adjacent transposition. Strings that share a blocking key are all one typo apart, so an edge
    from each to the smallest connects them without enumerating pairs. They vary by at most one
    character, so the alphabet size bounds each window partition.
    """
    nodes = df.select(
        _compact_text_key(col(text_col)).alias("a"), col(text_col).alias("text")
    )
    blocking_keys = _build_blocking_keys(
        nodes.repartition(df.sparkSession.sparkContext.defaultParallelism, "a")
    )
    edges = blocking_keys.select(
        "a", F.min("a").over(Window.partitionBy("head", "tail")).alias("b")
    )
    return (
        df.withColumn("node", _compact_text_key(col(text_col)))
        .join(connected_components(edges), "node", "left")
        .select(*df.columns, coalesce("component", "node").alias("cluster"))
    )


def _build_blocking_keys(nodes: DataFrame) -> DataFrame:
    """Generate blocking keys such that strings one typo apart share a key.

    A key pairs a hash of the prefix before the typo (``head``) with a hash of the suffix after it
    (``tail``). Skipping zero or one character matches insertions and substitutions. For a
    transposition, two characters are skipped and hashed into ``head`` in sorted order.

    Both hashes XOR one term per character, so a running aggregate computes them for every
    position in time linear in the string length.
    """
    characters = array_append(array_remove(split("text", ""), ""), lit(""))
    char_rows = nodes.select(
        "a", length("text").alias("length"), characters.alias("characters")
    )
    char_rows = char_rows.select(
        "a", "length", posexplode_outer("characters").alias("place", "letter")
    )
    char = col("letter")
    prefix_term = xxhash64("place", char)
    suffix_term = xxhash64(col("length") - col("place"), char)

    text_window = Window.partitionBy("a")
    ordered_window = text_window.orderBy("place")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    remaining_hash = (
        bit_xor(suffix_term)
        .over(text_window)
        .bitwiseXOR(bit_xor(suffix_term).over(running_window))
    )
    hashed = char_rows.withColumns(
        {
            "head": bit_xor(prefix_term).over(running_window).bitwiseXOR(prefix_term),
            "tail": remaining_hash.bitwiseXOR(suffix_term),
        }
    )
    next_char = lead(char).over(ordered_window)
    transposition_hash = xxhash64(
        "head", least(char, next_char), greatest(char, next_char)
    )
    keys = [
        struct(
            prefix_hash.alias("head"),
            lead("tail", num_skipped).over(ordered_window).alias("tail"),
        )
        for num_skipped, prefix_hash in enumerate(
            [col("head"), col("head"), transposition_hash]
        )
    ]
    return (
        hashed.select("a", array(*keys).alias("keys"))
        .select("a", inline("keys"))
        .dropna()
    )


def _compact_text_key(text: Column) -> Column:
    return when(length(text) < _MIN_LENGTH_TO_HASH, text).otherwise(sha2(text, 256))
