"""Candidate filters for the line similarity join, and a first pass that prunes its input.

An entry is a word set paired with one ``word`` of its prefix and that word's position, ``at``.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, greatest, least, posexplode

SET_COLUMNS = ["digest", "size", "low_bits", "high_bits"]
ENTRY_COLUMNS = ["word", "at", *SET_COLUMNS]


def may_match(threshold: Fraction) -> Column:
    """Build the join condition for entries ``a`` and ``b`` at the first word two sets share.

    The bitmap filter comes first because it is the most selective. Sizes are cast to doubles, which
    are exact for numbers this small and, unlike integers, need no overflow check for every pair.
    """
    a, b = ({name: col(f"{side}.{name}") for name in ENTRY_COLUMNS} for side in "ab")
    numerator = threshold.numerator
    denominator = threshold.denominator
    size_a, size_b = (entry["size"].cast("double") for entry in (a, b))
    total_size = size_a + size_b
    low_diff, high_diff = (
        bit_count(a[half].bitwiseXOR(b[half])) for half in ("low_bits", "high_bits")
    )
    max_overlap = least(size_a - a["at"], size_b - b["at"])
    return (
        (a["word"] == b["word"])
        & (
            (low_diff.cast("double") + high_diff) * (denominator + numerator)
            <= total_size * (denominator - numerator)
        )
        & (least(size_a, size_b) * denominator >= greatest(size_a, size_b) * numerator)
        & (max_overlap * (denominator + numerator) >= total_size * numerator)
        & (a["digest"] != b["digest"])
    )


def hopeful_entries(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the entries of the distinct ``word_sets`` that pass the filters with another entry.

    A semi join stops at the first match, so a cluster of similar lines takes linear time, and
    Spark can split the skewed partition of a frequent word.
    """
    entries = word_sets.select(*SET_COLUMNS, posexplode("prefix").alias("at", "word"))
    entries = entries.withColumn("word", F.hash("word"))
    return entries.alias("a").join(
        entries.alias("b"), may_match(threshold), "left_semi"
    )
