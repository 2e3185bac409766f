"""Byte- and word-level text processing inside a task, on size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens.llm.arrays import (
    lengths_to_offsets,
    expand_runs,
    splitmix64,
    slices_by_weight,
)

# Limit the text per batch so that intermediate arrays stay within a few dozen megabytes.
BATCH_BYTES = 2 << 20


def byte_set(members: Iterable[int]) -> np.ndarray:
    """Build a boolean membership lookup table for the 256 byte values."""
    return np.isin(np.arange(256), list(members))


NOT_WHITESPACE = ~byte_set(b" \t\n\v\f\r")


class Words(NamedTuple):
    """Flattened words of a batch. Text ``i`` spans ``strings[bounds[i] : bounds[i + 1]]``."""

    strings: pa.Array
    bounds: np.ndarray


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of texts, replacing ``text`` with the columns in ``output_ddl``."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, batch_bytes):
            arrays = [
                *batch.drop_columns("text").columns,
                *map(pa.array, func(batch["text"])),
            ]
            yield pa.record_batch(arrays, arrow_schema.names).cast(arrow_schema)

    return df.mapInArrow(process_batches, schema)


def bounded_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row so that their ``text`` exceeds ``batch_bytes`` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in slices_by_weight(sizes, batch_bytes)
        )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the text offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(
    texts: pa.Array, word_bytes: np.ndarray, punctuation: np.ndarray | None = None
) -> Words:
    """Split texts into tokens: runs of ``word_bytes`` and single ``punctuation`` bytes."""
    data, text_offsets = utf8_bytes(texts)
    is_word_byte = word_bytes.take(data)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_continuation[text_offsets] = False
    is_token_byte = (
        is_word_byte if punctuation is None else is_word_byte | punctuation.take(data)
    )
    is_token_start = is_token_byte & ~is_continuation[:-1]

    token_bytes = data[is_token_byte]
    offsets = np.append(np.flatnonzero(is_token_start[is_token_byte]), len(token_bytes))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_bytes)]
    strings = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
    return Words(strings, np.searchsorted(np.flatnonzero(is_token_start), text_offsets))


def vocabulary_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in the vocabulary, or -1 if it is missing."""
    return pc.index_in(words, vocabulary.cast(words.type)).fill_null(-1).to_numpy()


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each word, in eight-byte chunks."""
    data, offsets = utf8_bytes(words)
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    chunk_counts = np.maximum(np.diff(offsets) + 7, 8) >> 3
    word_idx, chunk_idx = expand_runs(chunk_counts)
    starts = offsets[word_idx] + 8 * chunk_idx
    bytes_left = (offsets[word_idx + 1] - starts).astype(np.uint64)
    chunks = uint64_windows[starts] << (64 - 8 * np.minimum(bytes_left, 8))
    chunk_hashes = splitmix64(chunks + bytes_left * np.uint64(0x9E3779B97F4A7C15))
    return np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1])
