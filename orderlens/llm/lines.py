"""Remove near-duplicates of earlier lines across the corpus, using an exact similarity join.

The join is PPJoin (Xiao, Wang, Lin and Yu, 2008). Each line is a set of words, sorted rarest first.
Two lines can be similar only if they share one of their first few words (prefix filter), have
similar sizes (length filter), have enough words after the shared one (positional filter), and
differ in few bits of a small word bitmap (Sandes, Teodoro and Melo, 2020). The filters produce no
false negatives, and the remaining candidate pairs are verified against the actual words.

One earlier match is enough to remove a line, so clusters are not expanded into all pairs: identical
sets are joined once, and a line is compared with all its candidates only if the earliest ones fail.

Only built-in expressions are used, and only candidate lines are shuffled for verification.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from orderlens.llm.documents import (
    broadcast_if_small,
    select_with_fingerprint,
    join_documents,
)
from orderlens.llm.line_filters import (
    ENTRY_COLUMNS,
    SET_COLUMNS,
    hopeful_entries,
    may_match,
)
from orderlens.llm.line_sets import (
    LINE_KEY,
    count_words,
    explode_lines,
    sketch_lines,
    line_words,
)
from orderlens.operators.joins import join_lookup
from orderlens.sources.scratch import Materializer, materialize_to_parquet, workspace

# Lines that share a word are hashed into this many buckets, each represented by its earliest line,
# so one early outlier cannot fail a whole cluster. A line that does not match its representative is
# compared with all those of a finer bucketing, since edits of a line may match it but not each other.
_PARALLELISM_FACTOR = 4


def drop_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, rarity_cells: int = 1 << 20
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines`` and ``removed`` per row of ``docs``.

    A line is removed if the Jaccard similarity of its words with those of any earlier line, removed
    or not, is at least ``threshold``. Lines are ordered by ``doc_id``, nulls first, then by line
    number. ``removed`` lists each removed ``line_no`` (zero-based) with the ``match_doc_id`` and
    ``match_line_no`` of an earlier matching line.

    Lines end at a line feed. Words are case-sensitive and separated by spaces, tabs and carriage
    returns. Blank lines are always kept, and a null text stays null, with 0 lines. Rows with the
    same id and text count as one document; different texts that share an id are ordered by hash.

    Word counts are stored in ``rarity_cells`` one-byte hash buckets. More buckets make the join
    cheaper and never change which lines are removed.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    texts = select_with_fingerprint(docs)
    with workspace(docs.sparkSession) as materialize:
        word_counts = materialize(count_words(texts, rarity_cells))
        sketches = materialize(
            sketch_lines(texts, word_counts, rarity_cells, threshold_ratio)
        )
        unique_sets, duplicate_sets = _deduplicate_sets(sketches, materialize)
        near_matches = _find_earlier_matches(
            texts, unique_sets.unionByName(duplicate_sets), threshold_ratio, materialize
        )

        duplicate_sets = broadcast_if_small(duplicate_sets.drop("prefix"))
        exact_matches = join_lookup(
            sketches, duplicate_sets, SET_COLUMNS, "inner"
        ).select(struct(*LINE_KEY), "first")
        duplicate_lines = (
            exact_matches.union(near_matches)
            .toDF("line", "match")
            .filter("line > match")
        )
        removal = struct(
            "line.line_no",
            col("match.doc_id").alias("match_doc_id"),
            col("match.line_no").alias("match_line_no"),
        )
        removals_agg = sort_array(collect_set(removal)).alias("removed")
        removals = materialize_to_parquet(
            duplicate_lines.groupBy("line.doc_id", "line.fingerprint").agg(removals_agg)
        )
    removals = broadcast_if_small(removals, weight=size("removed"))
    return _drop_removed_lines(join_documents(texts, removals, "left"))


def _deduplicate_sets(
    sketches: DataFrame, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the unique and duplicated word sets, each with its ``prefix`` and ``first`` line key.

    Duplicates are detected from digests alone, so only their lines are sorted and grouped.
    """
    duplicate_digests = (
        sketches.groupBy("digest").count().filter("count > 1").select("digest")
    )
    duplicate_digests = broadcast_if_small(materialize(duplicate_digests))
    lines = sketches.select(*SET_COLUMNS, "prefix", struct(*LINE_KEY).alias("first"))
    duplicate_groups = join_lookup(
        lines, duplicate_digests, ["digest"], "left_semi"
    ).groupBy(*SET_COLUMNS, "prefix")
    duplicate_sets = materialize(duplicate_groups.agg(F.min("first").alias("first")))
    return lines.join(duplicate_digests, "digest", "left_anti"), duplicate_sets


def _find_earlier_matches(
    texts: DataFrame,
    word_sets: DataFrame,
    threshold: Fraction,
    materialize: Materializer,
) -> DataFrame:
    """Return the ``first`` line key and one ``match`` for each set with an earlier similar set."""
    entries = materialize(hopeful_entries(word_sets, threshold))
    digests = broadcast_if_small(materialize(entries.select("digest").distinct()))
    candidate_sets = materialize(
        word_sets.join(digests, "digest", "left_semi").drop("prefix")
    )
    candidates = materialize(
        entries.join(broadcast_if_small(candidate_sets), SET_COLUMNS)
    )
    line_texts = materialize(_lookup_lines(texts, candidate_sets.select("first.*")))

    def find_matches(
        later: DataFrame, earlier: DataFrame, *conditions: Column
    ) -> DataFrame:
        join_conditions = [
            may_match(threshold),
            col("b.first") < col("a.first"),
            *conditions,
        ]
        joined = later.alias("a").join(earlier.alias("b"), join_conditions)
        pairs = joined.select("a.first", col("b.first").alias("match")).distinct()
        matches = _similar(pairs, line_texts, threshold).groupBy("first")
        return materialize(matches.agg(F.min("match").alias("match")))

    def assign_buckets(num_buckets: int) -> DataFrame:
        return candidates.withColumn(
            "hand", pmod(xxhash64("word", "digest"), num_buckets)
        )

    def select_representatives(num_buckets: int) -> DataFrame:
        earliest = F.min(struct("first", *ENTRY_COLUMNS)).alias("entry")
        return (
            assign_buckets(num_buckets)
            .groupBy("word", "hand")
            .agg(earliest)
            .select("hand", "entry.*")
        )

    matched = find_matches(
        assign_buckets(_PARALLELISM_FACTOR),
        select_representatives(_PARALLELISM_FACTOR),
        col("a.hand") == col("b.hand"),
    )
    for earlier in (select_representatives(_PARALLELISM_FACTOR**2), candidates):
        matched_keys = broadcast_if_small(matched.select("first"))
        matched = matched.union(
            find_matches(candidates.join(matched_keys, "first", "left_anti"), earlier)
        )
    return matched


def _lookup_lines(texts: DataFrame, places: DataFrame) -> DataFrame:
    lookup_keys = broadcast_if_small(places)
    line_key = struct(*LINE_KEY).alias("place")
    lines = explode_lines(join_documents(texts, lookup_keys, "left_semi"))
    matched_lines = (
        lines.select(line_key, "line")
        .join(lookup_keys.select(line_key), "place", "left_semi")
        .distinct()
    )
    return matched_lines.withColumn(
        "size", size(array_distinct(line_words("line"))).cast("bigint")
    )


def _similar(pairs: DataFrame, line_texts: DataFrame, threshold: Fraction) -> DataFrame:
    sides = ("first", "match")
    for side in sides:
        pairs = join_lookup(
            pairs,
            line_texts.toDF(side, f"{side}_line", f"{side}_size"),
            [side],
            "inner",
        )
    overlap = size(
        array_intersect(*[line_words(f"{side}_line") for side in sides])
    ).cast("bigint")
    total_size = col("first_size") + col("match_size")
    return pairs.filter(
        overlap * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )


def _drop_removed_lines(docs: DataFrame) -> DataFrame:
    lines = col("lines")
    retained_line_nos = array_except(
        sequence(lit(0), array_size(lines) - 1), "removed.line_no"
    )
    deduplicated_text = array_join(
        transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
    )
    return docs.withColumn("lines", split("text", "\n")).select(
        "doc_id",
        coalesce(deduplicated_text, "text").alias("text"),
        coalesce(array_size(lines), lit(0)).alias("n_lines"),
        coalesce("removed", array()).alias("removed"),
    )
