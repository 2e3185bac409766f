"""Tokenize texts once and store them in blocks of many texts, one block per row."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftleft, spark_partition_id

from orderlens.llm import parcels
from orderlens.llm.arrays import is_run_start, splitmix64, sort_hashes, sorted_distinct
from orderlens.llm.texts import bounded_batches
from orderlens.llm.word_tokens import tokenize
from orderlens.sources.folders import Folder
from orderlens.sources.scratch import bucketed, get_checkpoint_dir

# Process this many tokens at a time so that the working set fits in the CPU cache.
STRIDE = 1 << 15

# Odd multiplier that distinguishes an n-gram's hash from the next token when combining them.
_HASH_MULTIPLIER = 0x9E3779B185EBCA87


class KeyIndex(NamedTuple):
    """Sorted distinct ``keys``, with each occurrence's index into them in ``places``."""

    keys: np.ndarray
    places: np.ndarray


def factorise_keys(keys: np.ndarray) -> KeyIndex:
    """Dictionary-encode hashed keys, so that equal keys share an index."""
    keys, sort_order = sort_hashes(keys)
    is_new_key = is_run_start(keys)
    codes = np.empty(len(keys), np.int32)
    codes[sort_order] = np.cumsum(is_new_key, dtype=np.int32) - 1
    return KeyIndex(keys.compress(is_new_key), codes)


class Block:
    """The decoded ``documents`` and ``tokens`` of one stored row, and its n-gram keys.

    A key is a 64-bit hash of an n-gram's tokens. Order 0 uses the text digests as keys.
    """

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.number = row["block"][0].as_py()
        self.documents = pa.RecordBatch.from_struct_array(row["documents"][0].values)
        vocabulary, counts, ranks = parcels.unpack(row["tokens"][0].as_py())
        self._words = KeyIndex(vocabulary, _argsort_by_frequency(counts)[ranks])
        self.tokens = vocabulary[self._words.places]

    def distinct(self, order: int) -> np.ndarray:
        """Return the sorted distinct keys for the given n-gram order."""
        return self._words.keys if order == 1 else sorted_distinct(self._keys(order))

    def grams(self, order: int) -> KeyIndex:
        """Return the key index for the n-gram ending at each token, or for each text at order 0."""
        return self._words if order == 1 else factorise_keys(self._keys(order))

    def _keys(self, order: int) -> np.ndarray:
        if order == 0:
            return self.documents["digest"].to_numpy()
        tokens = self.tokens.view(np.uint64)
        keys = np.zeros(len(tokens), np.uint64)
        for start in range(order - 1, len(tokens), STRIDE):
            chunk = keys[start : start + STRIDE]
            for lag in reversed(range(order)):
                chunk[:] = splitmix64(
                    chunk * _HASH_MULTIPLIER + tokens[start - lag :][: len(chunk)]
                )
        return keys.view(np.int64)


@contextmanager
def stored_blocks(
    texts: DataFrame, lead: int, tokens: int, buckets: int
) -> Iterator[DataFrame]:
    """Yield a temporary table of blocks of about ``tokens`` tokens, bucketed by ``block`` id.

    Each text is prefixed with ``lead`` start tokens. Other columns, including ``digest``, are kept.
    """
    spark = texts.sparkSession
    metadata = texts.drop("text")
    document_type = metadata.withColumn(
        "n_words", lit(0).cast("bigint")
    ).schema.simpleString()
    schema = f"number int, documents array<{document_type}>, tokens array<binary>"
    # Sort so that a retried task assigns the same texts to the same blocks.
    sorted_texts = texts.sortWithinPartitions("digest", *metadata.columns)
    packed = sorted_texts.mapInArrow(partial(_build_blocks, lead, tokens), schema)
    block_id = shiftleft(spark_partition_id().cast("bigint"), 32) + col("number")
    blocks = packed.select(block_id.alias("block"), "documents", "tokens")
    with (
        Folder(spark, get_checkpoint_dir(spark)).private_child() as temp_dir,
        bucketed(spark, temp_dir.path, "block", buckets) as append,
    ):
        yield append(blocks.repartition(buckets, "block"))


def _build_blocks(
    lead: int, limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_idx, size, documents, tokens = 0, 0, [], []
    for batch in bounded_batches(batches):
        batch_tokens, n_words = tokenize(batch["text"], lead)
        metadata = batch.drop_columns("text").append_column(
            "n_words", pa.array(n_words)
        )
        documents.append(metadata.to_struct_array())
        tokens.append(batch_tokens)
        if (size := size + len(batch_tokens)) >= limit:
            yield _encode_block(
                block_idx, pa.concat_arrays(documents), np.concatenate(tokens)
            )
            block_idx = block_idx + 1
            size = 0
            documents = []
            tokens = []
    if documents:
        yield _encode_block(
            block_idx, pa.concat_arrays(documents), np.concatenate(tokens)
        )


def _encode_block(
    block_idx: int, documents: pa.Array, tokens: np.ndarray
) -> pa.RecordBatch:
    """Encode a block, storing tokens as frequency ranks because small integers compress best."""
    vocabulary, codes = factorise_keys(tokens)
    counts = np.bincount(codes)
    ranks = np.empty(len(vocabulary), np.int64)
    ranks[_argsort_by_frequency(counts)] = np.arange(len(vocabulary))
    return pa.record_batch(
        {
            "number": pa.array([block_idx], pa.int32()),
            "documents": pa.ListArray.from_arrays([0, len(documents)], documents),
            "tokens": [parcels.pack([vocabulary, counts, ranks.take(codes)])],
        }
    )


def _argsort_by_frequency(counts: np.ndarray) -> np.ndarray:
    return np.argsort(-np.minimum(counts, 2**15 - 1).astype(np.int16), kind="stable")
