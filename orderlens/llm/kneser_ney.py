"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) as a Spark table.

Each n-gram in the training corpus is keyed by a 64-bit hash of its tokens. It has a ``count`` and,
as a context, the ``total`` count of its successors and the mass ``freed`` by discounting them:

    P(w | h) = (count(h w) - discount + freed(h) * P(w | shorter h)) / total(h).

The empty context backs off to a uniform distribution over the vocabulary plus a large number of
unseen words. An out-of-vocabulary word gets only this uniform share, so it is far less likely than
any known word.

Neither the counts nor the model are ever collected or broadcast. They are hash-partitioned into
shards, whose number grows with the corpus, and stay in the buckets they were written to. Each block
of documents requests the statistics of its distinct n-grams from their shards and computes the rest
locally. A shard receives each n-gram at most once per block, however frequent it is.

Training uses the same exchange, from the highest order down. Each shard sums the blocks' partial
counts and returns each n-gram's global count to one block. That block has the n-gram's tokens, so
it can update the lower-order counts. Only keys and counts are shuffled to the shards, never words.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderlens.llm import parcels
from orderlens.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    slices_by_weight,
    sort_hashes,
)
from orderlens.llm.documents import select_with_fingerprint
from orderlens.llm.token_blocks import STRIDE, Block, stored_blocks
from orderlens.llm.word_tokens import START, is_repeat
from orderlens.sources.scratch import (
    bucketed,
    shuffle_cleanup,
    new_scratch_path,
    materialize_to_parquet,
    workspace,
)

# Tokens per block. A task holds the statistics of all n-grams in a block in memory.
BLOCK_TOKENS = 2_000_000
# Bytes of training text per model shard. There is at least one shard per core.
SHARD_BYTES = 8 << 20
# Bytes of scored text that a shard serves per task. A model with too few shards is replicated.
ANSWERED_BYTES = 32 << 20
# Larger inputs are scored in multiple passes, so only one pass's requests are on disk at a time.
# Each pass scans the whole model, so the number of passes is capped and their size grows instead.
TURN_BYTES = 48 << 20
MAX_PASSES = 4
# Assumed number of out-of-vocabulary words that share the probability mass reserved for them.
UNSEEN_WORDS = 2**24

_DOCUMENT_SCHEMA = (
    "doc_id bigint, fingerprint bigint, lang string, digest bigint, n_words bigint"
)
# Spark's limit on the number of buckets per table.
_MAX_BUCKETS = 100_000
# Sorted keys per lookup chunk. Each chunk searches only the narrow range of the shard it spans.
_SEARCH_SIZE = 2_048

# Below the highest order, an n-gram's statistics are its count, its context total, and the number
# of successors seen once, twice, and three or more times. Other keys have only a count.
_NUM_STATS = 5
_ROUTING_FIELDS = [("shard", pa.int64()), ("order", pa.int64()), ("block", pa.int64())]
_REQUEST_SCHEMA = pa.schema([*_ROUTING_FIELDS, ("keys", parcels.PARCEL_TYPE)])
_RESPONSE_SCHEMA = pa.schema([*_ROUTING_FIELDS, ("figures", parcels.PARCEL_TYPE)])
_PARTIAL_COUNTS_SCHEMA = pa.schema([*_REQUEST_SCHEMA, ("figures", parcels.PARCEL_TYPE)])
# A row is either a response, or a shard's entries with their count histogram (capped at 5) and sum.
_MERGED_SCHEMA = pa.schema(
    [
        *_RESPONSE_SCHEMA,
        ("parcel", pa.list_(pa.binary())),
        ("classes", pa.list_(pa.int64())),
        ("total", pa.int64()),
    ]
)


class Smoothing(NamedTuple):
    """Smoothing parameters: the highest ``order``, per-order ``discounts`` and vocabulary size.

    ``empty`` holds the statistics of the empty context.
    """

    order: int
    discounts: dict[int, list[float]]
    known_tokens: int
    empty: list[int]

    def discount(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount for each count at the given order."""
        return np.array([0, *self.discounts[order]]).take(counts, mode="clip")


class Model(NamedTuple):
    """Smoothing parameters and a materialized table of packed entries per order and shard.

    Order 0 holds the digests of the training texts.
    """

    smoothing: Smoothing
    counts: DataFrame
    shards: int


class _OrderStats(NamedTuple):
    """Statistics of a block's distinct n-grams of one order, and each token's index into them."""

    places: np.ndarray
    counts: np.ndarray
    totals: np.ndarray | None = None
    freed: np.ndarray | None = None


def train(training_docs: DataFrame, order: int = 3) -> Model:
    """Train the model on all word n-grams in ``training_docs``.

    Texts are deduplicated and nulls are treated as empty. An empty corpus gives a uniform model.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = training_docs.sparkSession
    texts = select_with_fingerprint(training_docs).select("text").fillna("")
    text_bytes = _count_text_bytes(texts)
    shards = max(ceil(text_bytes / SHARD_BYTES), spark.sparkContext.defaultParallelism)
    num_buckets = min(shards, _MAX_BUCKETS)
    distinct_texts = texts.distinct().withColumn("digest", _text_digest())
    with (
        stored_blocks(
            distinct_texts,
            order - 1,
            BLOCK_TOKENS,
            _num_block_buckets(spark, text_bytes),
        ) as blocks,
        bucketed(
            spark, new_scratch_path(spark, "model"), "shard", num_buckets
        ) as append,
    ):
        partial_counts = blocks.mapInArrow(
            partial(_count_ngrams, order, shards),
            from_arrow_schema(_PARTIAL_COUNTS_SCHEMA),
        )
        for n in range(order, 0, -1):
            # Intermediate orders have large partial counts, which share the disk with most of the model.
            num_passes = 2 if 1 < n < order and text_bytes > TURN_BYTES else 1
            for pass_index in range(num_passes):
                partitioned = partial_counts.where(
                    col("shard") % num_passes == pass_index
                ).repartition(num_buckets, "shard")
                aggregated = partitioned.groupBy("shard").applyInArrow(
                    _merge_counts, from_arrow_schema(_MERGED_SCHEMA)
                )
                merged = append(aggregated)
            if n > 1:
                partial_counts = _continuation_counts(blocks, merged, n, shards)
    entries = merged.where(isnull("block"))
    return Model(
        _estimate_smoothing(entries, order),
        entries.select("shard", "order", "parcel"),
        shards,
    )


def compute_perplexities(docs: DataFrame, model: Model) -> DataFrame:
    """Compute ``perplexity`` and ``repetition`` for each document.

    The result also has ``doc_id``, ``fingerprint``, ``lang``, ``digest`` and ``n_words``. Identical
    texts share a digest. ``perplexity`` covers all words plus the end-of-text token, and is null if
    the text is null or has no words. To avoid leakage, training texts are scored leave-one-out,
    with their own counts excluded. ``repetition`` is the fraction of words that repeat the previous
    word or an n-gram in the same text.
    """
    texts = select_with_fingerprint(docs, "lang").withColumn("digest", _text_digest())
    text_bytes = _count_text_bytes(texts)
    num_passes = min(text_bytes // TURN_BYTES + 1, MAX_PASSES)
    orders = [*range(model.smoothing.order, -1, -1)]
    # To further limit disk usage, look up the numerous higher-order n-grams one order at a time.
    order_groups = (
        [orders] if num_passes == 1 else [*([n] for n in orders[:-2]), orders[-2:]]
    )
    splits = [
        texts.where(pmod("fingerprint", lit(num_passes)) == n)
        for n in range(num_passes)
    ]
    return reduce(
        DataFrame.union,
        [
            _score_texts(split, text_bytes // num_passes, model, order_groups)
            for split in splits
        ],
    )


def discounts(count_of_counts: Mapping[int, int]) -> list[float]:
    """Estimate discounts for counts of 1, 2 and 3+, falling back to half of each on sparse data."""
    n = [count_of_counts.get(count, 0) for count in range(5)]
    if all(n[1:]):
        estimates = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return estimates
    return [0.5, 1.0, 1.5]


def _text_digest() -> Column:
    return xxhash64(coalesce("text", lit("")))


def _count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def _num_block_buckets(spark: SparkSession, text_bytes: int) -> int:
    """Allocate about two buckets per block to limit collisions. A block is roughly shard-sized."""
    num_cores = spark.sparkContext.defaultParallelism
    return min(max(ceil(2 * text_bytes / SHARD_BYTES), num_cores), _MAX_BUCKETS)


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    return (Block(batch.slice(n, 1)) for batch in batches for n in range(len(batch)))


def _group_by_order(table: pa.Table) -> dict[int, pa.Table]:
    orders = pc.unique(table["order"]).to_pylist()
    if len(orders) == 1:
        return {orders[0]: table}
    return {n: table.filter(pc.equal(table["order"], n)) for n in orders}


def _route_to_shards(
    block: Block,
    order: int,
    shards: int,
    keys: np.ndarray,
    stats: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Partition a block's sorted keys by shard into requests or, with ``stats``, partial counts."""
    shard_ids, offsets = parcels.partition_by_shard(keys, shards)
    routing = [
        shard_ids,
        np.full(len(shard_ids), order),
        np.full(len(shard_ids), block.number),
    ]
    requests = pa.record_batch(
        [*routing, parcels.encode_keys(keys, offsets)], schema=_REQUEST_SCHEMA
    )
    if stats is None:
        return requests
    return requests.append_column("figures", parcels.encode_counts(stats, offsets))


def _build_responses(
    requests: pa.Table, stats: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    routing = requests.select([name for name, _ in _ROUTING_FIELDS])
    return pa.table(
        [*routing.columns, parcels.encode_counts(stats, offsets)],
        schema=_RESPONSE_SCHEMA,
    )


def _decode_stats(responses: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Decode the responses from all shards into one row of statistics per key in the block."""
    return parcels.decode_counts(responses.sort_by("shard")["figures"], len(keys))


def _count_ngrams(
    order: int, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts for each block's highest-order n-grams and text digests."""
    for block in _iter_blocks(batches):
        keys, indices = block.grams(order)
        counts = np.bincount(indices[block.tokens != START], minlength=len(keys))
        yield _route_to_shards(block, order, shards, keys, counts[:, None])
        digests = block.distinct(0)
        yield _route_to_shards(
            block, 0, shards, digests, np.ones((len(digests), 1), np.int64)
        )


def _merge_counts(partial_counts: pa.Table) -> pa.Table:
    """Sum a shard's partial counts, and return each key's count to one contributing block."""
    merged = []
    for order, order_counts in _group_by_order(partial_counts).items():
        keys, offsets = parcels.decode_keys(order_counts["keys"])
        stats = parcels.decode_counts(order_counts["figures"], len(keys))
        keys, sort_indices = sort_hashes(keys)
        run_starts = is_run_start(keys)
        first_indices = sort_indices.compress(run_starts)
        duplicates = np.flatnonzero(~run_starts)
        sums = stats.take(first_indices, axis=0)
        group_ids = duplicates - np.arange(1, len(duplicates) + 1)
        for column_sums, values in zip(
            sums.T, stats.take(sort_indices[duplicates], axis=0).T
        ):
            np.add.at(column_sums, group_ids, values)
        counts = sums[:, 0]
        response_counts = np.zeros(len(keys), np.int64)
        response_counts[first_indices] = counts
        entries = {
            "shard": order_counts["shard"][0].as_py(),
            "order": order,
            "parcel": parcels.pack([keys.compress(run_starts), sums.ravel()]),
            "classes": np.bincount(np.minimum(counts, 5)),
            "total": counts.sum(),
        }
        merged.append(pa.Table.from_pylist([entries], _MERGED_SCHEMA))
        if order > 1:
            merged.append(
                _build_responses(order_counts, response_counts[:, None], offsets)
            )
    return pa.concat_tables(merged, promote_options="default")


def _continuation_counts(
    blocks: DataFrame, merged: DataFrame, order: int, shards: int
) -> DataFrame:
    """Derive partial counts for the next lower order from the merged n-grams of ``order``."""

    def count_continuations(row: pa.Table, responses: pa.Table) -> pa.Table:
        block = Block(row)
        higher_ngrams, (keys, indices) = block.grams(order), block.grams(order - 1)
        end_positions = np.empty(len(higher_ngrams.keys), np.int32)
        end_positions[higher_ngrams.places] = np.arange(len(indices), dtype=np.int32)
        counts = _decode_stats(responses, higher_ngrams.keys)[:, 0]
        end_positions = end_positions.compress(counts > 0)
        counts = counts.compress(counts > 0)
        contexts = indices.take(end_positions - 1).astype(np.int64)
        flat_indices = contexts * _NUM_STATS + 1 + np.minimum(counts, 3)
        stats = np.bincount(flat_indices, minlength=len(keys) * _NUM_STATS).reshape(
            -1, _NUM_STATS
        )
        # Below the highest order, an n-gram's count is its number of distinct preceding tokens.
        stats[:, 0] = np.bincount(indices.take(end_positions), minlength=len(keys))
        stats[:, 1] = np.bincount(contexts, counts, minlength=len(keys))
        return pa.Table.from_batches(
            [_route_to_shards(block, order - 1, shards, keys, stats)]
        )

    responses_df = merged.where((col("order") == order) & isnotnull("block")).select(
        _RESPONSE_SCHEMA.names
    )
    cogrouped = blocks.groupBy("block").cogroup(responses_df.groupBy("block"))
    return cogrouped.applyInArrow(
        count_continuations, from_arrow_schema(_PARTIAL_COUNTS_SCHEMA)
    )


def _estimate_smoothing(entries: DataFrame, order: int) -> Smoothing:
    histogram_aggs = [F.sum(get("classes", count)) for count in range(1, 6)]
    rows = entries.groupBy("order").agg(F.sum("total"), *histogram_aggs).collect()
    sums = {n: [0] * 6 for n in range(1, order + 1)}
    sums |= {n: [value or 0 for value in values] for n, *values in rows if n}
    discounts_by_order = {
        n: discounts(dict(enumerate(histogram, 1)))
        for n, (_, *histogram) in sums.items()
    }
    total, n1, n2, *n3_plus = sums[1]
    return Smoothing(
        order,
        discounts_by_order,
        n1 + n2 + sum(n3_plus),
        [0, total, n1, n2, sum(n3_plus)],
    )


def _score_texts(
    texts: DataFrame,
    text_bytes: int,
    model: Model,
    order_groups: Iterable[Sequence[int]],
) -> DataFrame:
    spark = texts.sparkSession
    smoothing = model.smoothing
    padding = smoothing.order - 1
    num_buckets = _num_block_buckets(spark, text_bytes)
    copies = ceil(text_bytes / (model.shards * ANSWERED_BYTES))

    def score(row: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(smoothing, Block(row), responses)

    with (
        shuffle_cleanup(spark),
        workspace(spark) as materialize,
        stored_blocks(texts, padding, BLOCK_TOKENS, num_buckets) as blocks,
    ):
        responses = [
            materialize(_lookup_ngram_stats(blocks, model, orders, copies))
            for orders in order_groups
        ]
        cogrouped = blocks.groupBy("block").cogroup(
            reduce(DataFrame.union, responses).groupBy("block")
        )
        output_schema = f"{_DOCUMENT_SCHEMA}, perplexity double, repetition double"
        return materialize_to_parquet(cogrouped.applyInArrow(score, output_schema))


def _lookup_ngram_stats(
    blocks: DataFrame, model: Model, orders: Sequence[int], copies: int
) -> DataFrame:
    """Look up the blocks' n-gram statistics for ``orders`` across ``copies`` model replicas."""
    highest = model.smoothing.order

    def lookup(requests: pa.Table, entries: pa.Table) -> pa.Table:
        return _lookup_in_shard(highest, requests, entries)

    requests = blocks.mapInArrow(
        partial(_build_requests, orders, model.shards),
        from_arrow_schema(_REQUEST_SCHEMA),
    )
    entries, group_keys = model.counts.where(col("order").isin(orders)), ["shard"]
    if copies > 1:
        requests = requests.withColumn("copy", pmod(F.hash("block"), lit(copies)))
        entries = entries.withColumn("copy", explode(sequence(lit(0), lit(copies - 1))))
        group_keys.append("copy")
    cogrouped = requests.groupBy(group_keys).cogroup(entries.groupBy(group_keys))
    return cogrouped.applyInArrow(lookup, from_arrow_schema(_RESPONSE_SCHEMA))


def _build_requests(
    orders: Sequence[int], shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        yield from (
            _route_to_shards(block, n, shards, block.distinct(n)) for n in orders
        )


def _lookup_in_shard(highest: int, requests: pa.Table, entries: pa.Table) -> pa.Table:
    """Return the statistics each block requested from a shard, with zeros for unknown n-grams."""
    entries_by_order = dict(zip(entries["order"].to_pylist(), entries["parcel"]))
    responses = [_RESPONSE_SCHEMA.empty_table()]
    for order, order_requests in _group_by_order(requests).items():
        query_keys, offsets = parcels.decode_keys(order_requests["keys"])
        stats = np.zeros(
            (len(query_keys), _NUM_STATS if 0 < order < highest else 1), np.int64
        )
        if order in entries_by_order:
            shard_keys, shard_stats = parcels.unpack(entries_by_order[order].as_py())
            matches, positions = _search_sorted_keys(query_keys, shard_keys)
            stats[matches] = shard_stats.reshape(len(shard_keys), -1).take(
                positions, axis=0
            )
        responses.append(_build_responses(order_requests, stats, offsets))
    return pa.concat_tables(responses).combine_chunks()


def _search_sorted_keys(
    query_keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching keys in both arrays. Queries are sorted first for speed."""
    query_keys, sort_indices = sort_hashes(query_keys)
    positions = np.empty(len(query_keys), np.int64)
    for start in range(0, len(query_keys), _SEARCH_SIZE):
        chunk = query_keys[start : start + _SEARCH_SIZE]
        low, high = np.searchsorted(sorted_keys, chunk[[0, -1]])
        positions[start : start + _SEARCH_SIZE] = low + np.searchsorted(
            sorted_keys[low:high], chunk
        )
    matches = np.flatnonzero(sorted_keys.take(positions, mode="clip") == query_keys)
    return sort_indices[matches], positions[matches]


def _build_order_stats(
    smoothing: Smoothing, block: Block, responses: Mapping[int, pa.Table]
) -> list[_OrderStats]:
    """Build the model statistics for a block's n-grams at each order, starting from order 0."""

    def build_stats(n: int, places: np.ndarray, stats: np.ndarray) -> _OrderStats:
        if n == smoothing.order:
            return _OrderStats(places, stats[:, 0])
        counts, totals, *successor_counts = stats.T
        discount_mass = sum(
            discount * count
            for discount, count in zip(smoothing.discounts[n + 1], successor_counts)
        )
        return _OrderStats(places, counts.copy(), totals.copy(), discount_mass)

    order_stats = [
        build_stats(
            0, np.zeros(len(block.tokens), np.int8), np.array([smoothing.empty])
        )
    ]
    for n in range(1, smoothing.order + 1):
        keys, places = block.grams(n)
        order_stats.append(build_stats(n, places, _decode_stats(responses[n], keys)))
    return order_stats


def _score_block(smoothing: Smoothing, block: Block, responses: pa.Table) -> pa.Table:
    responses_by_order = _group_by_order(responses)
    digests = block.grams(0)
    in_training = (
        _decode_stats(responses_by_order[0], digests.keys)[digests.places, 0] > 0
    )
    order_stats = _build_order_stats(smoothing, block, responses_by_order)
    n_words = block.documents["n_words"].to_numpy()
    lengths = n_words + smoothing.order
    offsets = lengths_to_offsets(lengths)
    log_likelihood, repeat_counts = np.zeros((2, len(n_words)))
    for text_slice in slices_by_weight(lengths, STRIDE):
        token_slice = slice(offsets[text_slice.start], offsets[text_slice.stop])
        tokens = block.tokens[token_slice]
        text_ids = np.repeat(
            np.arange(text_slice.stop - text_slice.start), lengths[text_slice]
        )
        slice_stats = [
            stats._replace(places=stats.places[token_slice].astype(np.int64))
            for stats in order_stats
        ]
        is_scored = tokens != START
        training_indices = np.flatnonzero(in_training[text_slice][text_ids])
        probabilities = _token_probabilities(
            smoothing, slice_stats, is_scored, text_ids, training_indices
        )
        log_likelihood[text_slice] = np.bincount(
            text_ids, np.log(np.where(is_scored, probabilities, 1))
        )
        _, is_first = _group_ngrams_by_text(slice_stats[-1].places, text_ids)
        repeat_counts[text_slice] = np.bincount(
            text_ids, is_scored & (is_repeat(tokens) | ~is_first)
        )
    perplexity = pa.array(np.exp(-log_likelihood / (n_words + 1)), mask=n_words == 0)
    scored_docs = block.documents.append_column("perplexity", perplexity)
    repetition = pa.array(repeat_counts / np.maximum(n_words, 1))
    return pa.Table.from_batches([scored_docs.append_column("repetition", repetition)])


def _token_probabilities(
    smoothing: Smoothing,
    order_stats: Sequence[_OrderStats],
    is_scored: np.ndarray,
    text: np.ndarray,
    training_indices: np.ndarray,
) -> np.ndarray:
    """Compute the probability of each token selected by ``is_scored``.

    Tokens at ``training_indices`` belong to training texts and are scored leave-one-out.
    """
    training_text_ids = text[training_indices]
    contributions = is_scored[training_indices].astype(float)
    groups = [
        (training_text_ids, None),
        *(
            _group_ngrams_by_text(stats.places[training_indices], training_text_ids)
            for stats in order_stats[1:]
        ),
    ]
    probabilities = np.zeros(len(text))
    backoff = np.ones(len(text))
    for n in range(smoothing.order, 0, -1):
        count = order_stats[n].counts[order_stats[n].places]
        lower_order = order_stats[n - 1]
        context_indices = np.roll(lower_order.places, 1)
        total = lower_order.totals[context_indices]
        discount_mass = lower_order.freed[context_indices]

        # Leave-one-out: subtract each training text's own contribution.
        (ngram_ids, is_first), context_ids = groups[n], np.roll(groups[n - 1][0], 1)
        original = count[training_indices]
        remaining = original - np.bincount(ngram_ids, contributions)[ngram_ids].astype(
            np.int64
        )
        discount_delta = smoothing.discount(n, original) - smoothing.discount(
            n, remaining
        )
        count[training_indices] = remaining
        total[training_indices] -= np.bincount(context_ids, contributions)[
            context_ids
        ].astype(np.int64)
        discount_mass[training_indices] -= np.bincount(
            context_ids, is_first * discount_delta
        )[context_ids]
        # Removing an n-gram unique to this text reduces its suffix's continuation count by one.
        contributions = (is_first & (remaining == 0) & (original > 0)).astype(float)

        context_seen = total > 0
        total = np.maximum(total, 1.0)
        probabilities += backoff * (count - smoothing.discount(n, count)) / total
        backoff *= np.where(context_seen, discount_mass / total, 1)
    return probabilities + backoff / (smoothing.known_tokens + UNSEEN_WORDS)


def _group_ngrams_by_text(
    places: np.ndarray, text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a group ID to each (n-gram, text) pair and flag each group's first occurrence."""
    sorted_keys = np.sort(places << 32 | np.arange(len(places)))
    positions = sorted_keys & 0xFFFFFFFF
    run_starts = is_run_start(sorted_keys >> 32) | is_run_start(text[positions])
    group_ids = np.empty_like(positions)
    is_first = np.empty_like(run_starts)
    group_ids[positions], is_first[positions] = np.cumsum(run_starts), run_starts
    return group_ids, is_first
