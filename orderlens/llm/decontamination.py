"""Detect benchmark contamination in a corpus with suffix arrays and drop the affected documents.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
suffix of every benchmark item is then looked up in each shard by binary search. Words are compared
as strings, not by hash, so the result is exact. The corpus is scanned without a shuffle.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil
from string import ascii_lowercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from orderlens.llm.arrays import (
    lengths_to_offsets,
    expand_runs,
    is_run_start,
    slices_by_weight,
)
from orderlens.llm.documents import (
    select_with_fingerprint,
    join_documents,
    exclude_documents,
)
from orderlens.llm.texts import (
    Words,
    byte_set,
    map_texts,
    vocabulary_indices,
    split_words,
)
from orderlens.sources.scratch import materialize_to_parquet

_LETTERS = byte_set([*(digits + ascii_lowercase).encode(), *range(0x80, 0x100)])


class _ItemBlock(NamedTuple):
    """A block of benchmark items as one array of 1-based token ids, with -1 around each item."""

    ids: pa.Array
    vocabulary: pa.Array
    tokens: np.ndarray
    firsts: np.ndarray
    # Start offsets of the suffixes to look up, and the number of words each must match.
    suffixes: np.ndarray
    windows: np.ndarray


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 4 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find all maximal exact matches between documents and benchmark items (``item_id``, ``text``).

    A match spans at least ``window`` words, or all of a shorter item, and cannot be extended in
    either direction. Returns one row per row of ``docs``: ``doc_id``, ``fingerprint``, ``n_words``
    and the sorted ``matches``, each with its ``start`` in the document, ``length``, ``item_id``
    and ``item_start``. Lengths and zero-based offsets are measured in words.

    Null and empty texts on either side have no words and never match. Duplicate documents each
    get a row, duplicate items count once, and an item with a null id still matches. The benchmark
    is sent to tasks in blocks of about ``block_bytes``, with one corpus scan per block.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    match_type = (
        f"struct<start: bigint, length: bigint, item_id: {id_type}, item_start: bigint>"
    )
    output_schema = f"n_words bigint, matches array<{match_type}>"
    block_results = [
        materialize_to_parquet(
            map_texts(
                select_with_fingerprint(docs),
                partial(_search_shard, items),
                output_schema,
                shard_bytes,
            )
        )
        for items in _iter_item_blocks(benchmark, window, block_bytes)
    ]
    merged_matches = array_sort(array_distinct(flatten(collect_set("matches"))))
    matched_docs = (
        reduce(DataFrame.union, block_results)
        .filter(F.size("matches") > 0)
        .groupBy("doc_id", "fingerprint")
        .agg(merged_matches.alias("matches"))
    )
    all_docs = join_documents(block_results[0].drop("matches"), matched_docs, "left")
    return all_docs.withColumn("matches", coalesce("matches", array()))


def count_covered_words(matches: Column) -> Column:
    """Count the document words covered by at least one match. ``matches`` must be sorted."""

    def make_accumulator(covered: Column, end: Column) -> Column:
        return struct(
            covered.cast("bigint").alias("covered"), end.cast("bigint").alias("to")
        )

    def add_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["to"], match["start"] + match["length"])
        return make_accumulator(
            acc["covered"] + end - greatest(acc["to"], match["start"]), end
        )

    return aggregate(matches, make_accumulator(lit(0), lit(0)), add_match)["covered"]


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents for which :func:`find_matches` finds any benchmark match."""
    return exclude_documents(
        docs, find_matches(docs, benchmark, window).filter(F.size("matches") > 0)
    )


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``tokens`` by prefix doubling.

    Zero is a sentinel that terminates a suffix and never starts one. The last token must be zero.
    Each iteration doubles the prefix length and sorts only the suffixes that are still tied.
    """
    size = len(tokens)
    rank = np.where(tokens > 0, size + tokens, np.arange(size))
    rank_upper_bound = size + max(size, int(tokens.max())) + 1
    suffix_array = np.flatnonzero(tokens)
    tied, prefix_len = np.arange(len(suffix_array)), 1
    while len(tied):
        starts = suffix_array[tied]
        keys = rank[starts] * rank_upper_bound + rank[starts + prefix_len]
        sort_order = np.argsort(keys)
        suffix_array[tied] = starts = starts[sort_order]
        is_group_start = is_run_start(keys[sort_order])
        rank[starts] = size + np.maximum.accumulate(np.where(is_group_start, tied, 0))
        is_unique = is_group_start & np.append(is_group_start[1:], True)
        tied = tied[~is_unique]
        prefix_len = 2 * prefix_len
    return suffix_array


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), _LETTERS)


def _insert_separators(
    token_ids: np.ndarray, bounds: np.ndarray, separator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert ``separator`` around each text and return the tokens and each text's start offset."""
    tokens = np.insert(token_ids.astype(np.int64), bounds, separator)
    return tokens, bounds[:-1] + np.arange(1, len(bounds))


def _iter_item_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_ItemBlock]:
    items = benchmark.select("item_id", col("text").cast("string")).dropna(
        subset="text"
    )
    items = items.distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    n_blocks = ceil(total_bytes / block_bytes)
    for block in range(n_blocks):
        table = items.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block
        ).toArrow()
        words = _words(table["text"].combine_chunks())
        vocabulary = words.strings.unique()
        tokens, starts = _insert_separators(
            vocabulary_indices(words.strings, vocabulary) + 1, words.bounds, -1
        )
        lengths = np.diff(words.bounds)
        windows = np.clip(lengths, 1, window)
        item_idx, offset = expand_runs(lengths - windows + 1)
        ids = table["item_id"].combine_chunks()
        yield _ItemBlock(
            ids,
            vocabulary,
            tokens,
            starts,
            starts[item_idx] + offset,
            windows[item_idx],
        )


def _search_shard(items: _ItemBlock, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    words = _words(texts)
    # Out-of-vocabulary words map to 0, like document separators, since no match can span either.
    tokens, doc_starts = _insert_separators(
        vocabulary_indices(words.strings, items.vocabulary) + 1, words.bounds, 0
    )
    start, length, item_start = _find_longest_matches(
        items, tokens, build_suffix_array(tokens)
    )

    doc_idx = np.searchsorted(doc_starts, start, "right") - 1
    item_idx = np.searchsorted(items.firsts, item_start, "right") - 1
    matches = pa.StructArray.from_arrays(
        [
            start - doc_starts[doc_idx],
            length,
            items.ids.take(item_idx),
            item_start - items.firsts[item_idx],
        ],
        ["start", "length", "item_id", "item_start"],
    )
    bounds = lengths_to_offsets(np.bincount(doc_idx, minlength=len(texts)))
    return np.diff(words.bounds), pa.ListArray.from_arrays(
        bounds, matches.take(np.argsort(doc_idx))
    )


def _find_longest_matches(
    items: _ItemBlock, tokens: np.ndarray, suffix_array: np.ndarray
) -> list[np.ndarray]:
    """Return each maximal match's shard offset, length and item block offset.

    For a given alignment of shard and items, windows that cannot be extended to the left alternate
    with those that cannot be extended to the right, so sorting pairs each start with its end.
    """
    low, high = _find_window_ranges(items, tokens, suffix_array)
    starts = [np.empty((2, 0), np.int64)]
    ends = [np.empty((2, 0), np.int64)]
    for batch in slices_by_weight(high - low, len(tokens)):
        suffix_idx, offset = expand_runs((high - low)[batch])
        shard_pos = suffix_array[low[batch][suffix_idx] + offset]
        item_pos = items.suffixes[batch][suffix_idx]
        window = items.windows[batch][suffix_idx]
        differs_before = tokens[shard_pos - 1] != items.tokens[item_pos - 1]
        differs_after = tokens[shard_pos + window] != items.tokens[item_pos + window]
        starts.append(np.stack([shard_pos, shard_pos - item_pos])[:, differs_before])
        ends.append(
            np.stack([shard_pos + window, shard_pos - item_pos])[:, differs_after]
        )
    starts, ends = np.hstack(starts), np.hstack(ends)
    (start, shift), (end, _) = starts[:, np.lexsort(starts)], ends[:, np.lexsort(ends)]
    return [start, end - start, start - shift]


def _find_window_ranges(
    items: _ItemBlock, tokens: np.ndarray, suffix_array: np.ndarray
) -> list[np.ndarray]:
    """Find the suffix array range matching each item window, using vectorised binary search."""

    def find_lower_bound(
        targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ):
        while len(pending := np.flatnonzero(low < high)):
            middle = (low[pending] + high[pending]) // 2
            is_below = tokens[suffix_array[middle] + depth] < targets[pending]
            low[pending[is_below]] = middle[is_below] + 1
            high[pending[~is_below]] = middle[~is_below]
        return low

    low = np.zeros_like(items.suffixes)
    high = np.full_like(items.suffixes, len(suffix_array))
    for depth in range(items.windows.max(initial=0)):
        active = np.flatnonzero((low < high) & (depth < items.windows))
        token_ids = items.tokens[items.suffixes[active] + depth]
        low[active] = find_lower_bound(token_ids, low[active], high[active], depth)
        high[active] = find_lower_bound(token_ids + 1, low[active], high[active], depth)
    return [low, high]
