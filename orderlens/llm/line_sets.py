"""Word-level steps of line deduplication: counting words and ranking them within each line."""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_remove,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    explode,
    expr,
    flatten,
    floor,
    lit,
    log2,
    ltrim,
    pmod,
    posexplode,
    replace,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

LINE_KEY = ["doc_id", "fingerprint", "line_no"]

# A word's rank packs its log-scaled count (2 * log2) above this many bits of its hash.
_HASH_BITS = 56

# Adjacent hash buckets are counted in one row. This keeps each task's hash table small, which
# speeds up lookups, and cuts the number of shuffled rows by this factor.
_CELLS_PER_ROW = 16


def explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its line key."""
    numbered = posexplode(split("text", "\n")).alias("line_no", "line")
    lines = texts.select("doc_id", "fingerprint", numbered)
    return lines.filter(ltrim("line", lit(" \t\r")) != "")


def line_words(line: str | Column) -> Column:
    """Split a line into words on spaces, tabs and carriage returns."""
    return array_remove(_split_line(line), "")


def _split_line(line: str | Column) -> Column:
    """Split a line, keeping empty tokens. A ``contains`` check guards the much slower ``replace``."""
    tab = lit("\t")
    carriage_return = lit("\r")
    space = lit(" ")
    normalized = replace(replace(line, tab, space), carriage_return, space)
    needs_normalizing = contains(line, tab) | contains(line, carriage_return)
    return split(coalesce(when(needs_normalizing, normalized), line), " ")


def count_words(texts: DataFrame, num_buckets: int) -> DataFrame:
    """Return corpus word frequencies as a single row, with one log-scaled byte per hash bucket."""
    lines = texts.select(explode(split("text", "\n")).alias("line"))
    words = lines.select(explode(_split_line("line")).alias("word")).filter(
        col("word") != ""
    )
    occurrences = words.select(pmod(xxhash64("word"), num_buckets).alias("cell"))
    row = expr(f"cell div {_CELLS_PER_ROW}")
    slot = col("cell") % _CELLS_PER_ROW
    positions = occurrences.select(row.alias("row"), slot.alias("slot"))
    slot_counts = array(
        *[F.count(when(col("slot") == n, 1)) for n in range(_CELLS_PER_ROW)]
    )
    counts_by_row = positions.groupBy("row").agg(slot_counts.alias("slots"))

    # Unused rows are filled in afterwards: a union before the count would buffer every word.
    all_rows = texts.sparkSession.range(ceil(num_buckets / _CELLS_PER_ROW)).toDF("row")
    counts = coalesce("slots", array_repeat(lit(0), _CELLS_PER_ROW))
    log_counts = transform(
        counts, lambda count: floor(2 * log2(count + 1)).cast("tinyint")
    )
    rows = all_rows.join(counts_by_row, "row", "left").select(
        "row", log_counts.alias("levels")
    )
    sorted_rows = sort_array(collect_list(struct("row", "levels")))
    return rows.agg(
        F.slice(flatten(sorted_rows["levels"]), 1, num_buckets).alias("counts")
    )


def sketch_lines(
    texts: DataFrame, word_counts: DataFrame, num_buckets: int, threshold: Fraction
) -> DataFrame:
    """Return each non-blank line's key, word set sketch and ``prefix`` of rarest words.

    A sketch is the set's ``digest``, its ``size`` and a 128-bit bitmap in which each word flips one
    bit. The prefix is long enough that any set meeting ``threshold`` must share one of its words.
    """

    def rank_word(word_hash: Column) -> Column:
        # Referenced only once, the counts are read in place; a second use would copy them per row.
        log_count = col("counts")[pmod(word_hash, num_buckets)].cast("bigint")
        tie_break = shiftrightunsigned(word_hash, 64 - _HASH_BITS)
        # Non-nullable values are sorted without boxing.
        return coalesce(shiftleft(log_count, _HASH_BITS).bitwiseOR(tie_break), lit(0))

    def build_bitmap(hashes_col: str) -> Column:
        def flip_bit(bitmap: Column, word_hash: Column) -> Column:
            bit_idx = word_hash.bitwiseAND(63).cast("int")
            return bitmap.bitwiseXOR(call_function("shiftleft", zero + 1, bit_idx))

        return aggregate(hashes_col, zero, flip_bit)

    zero = lit(0).cast("bigint")
    zero_position = array_position("by_sign", 0).cast("int")
    token_hashes = transform(_split_line("line"), lambda token: xxhash64(token))
    hashes = array_remove(array_distinct(token_hashes), xxhash64(lit("")))
    ranks = sort_array(transform("hashes", rank_word))
    # The sign of a hash selects the bitmap half, so each half aggregates only its own words.
    by_sign = sort_array(concat("hashes", array(zero)))
    negative = F.slice("by_sign", 1, zero_position - 1).alias("negative")
    positive = F.slice("by_sign", zero_position + 1, size("by_sign")).alias("positive")
    max_unmatched = expr(
        f"size(ranks) * {threshold.denominator - threshold.numerator}L div {threshold.denominator}"
    )
    # Spark compiles array functions only when they are projected as their own column; inside an
    # explode or an aggregate they box every number. Exploding a single-element array keeps those
    # columns in their own projections, separate from the counts.
    return (
        explode_lines(texts)
        .select(*LINE_KEY, hashes.alias("hashes"))
        .select(*LINE_KEY, "hashes", by_sign.alias("by_sign"))
        .select(*LINE_KEY, "hashes", negative, positive)
        .withColumn("hashes", explode(array("hashes")))
        .withColumn("counts", word_counts.scalar())
        .select(*LINE_KEY, ranks.alias("ranks"), "negative", "positive")
        .select(
            *LINE_KEY,
            xxhash64("ranks").alias("digest"),
            size("ranks").cast("bigint").alias("size"),
            build_bitmap("negative").alias("high_bits"),
            build_bitmap("positive").alias("low_bits"),
            F.slice("ranks", 1, max_unmatched.cast("int") + 1).alias("prefix"),
        )
    )
