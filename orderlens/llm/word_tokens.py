"""Word tokenizer for the language model. Every word, however rare, maps to its own 64-bit hash."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlens.llm.arrays import expand_runs, is_run_start
from orderlens.llm.texts import hash_words

# Start, end and repeat tokens use small ids, which are unlikely to collide with a word hash.
START, END = 1, 2
_MAX_REPEAT = 6


def tokenize(texts: pa.Array, num_start_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the word count of each text.

    Each text gets ``num_start_tokens`` start tokens and one end token. A word equal to the previous
    word is replaced with a token that encodes its repeat count so far.
    """
    splits = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = splits.values.dictionary_encode()
    # Leading or trailing whitespace produces an empty string when splitting.
    non_empty_idx = np.flatnonzero(pc.binary_length(splits.values).to_numpy() > 0)
    word_ids = encoded.indices.to_numpy()[non_empty_idx]
    offsets = np.searchsorted(non_empty_idx, splits.offsets.to_numpy())
    tokens = hash_words(encoded.dictionary).view(np.int64).take(word_ids)
    repeat_idx, repeat_counts = _repeats(word_ids, offsets)
    tokens[repeat_idx] = END + np.minimum(repeat_counts, _MAX_REPEAT)
    insert_idx = np.stack(
        [*[offsets[:-1]] * num_start_tokens, offsets[1:]], axis=1
    ).ravel()
    boundary_tokens = np.tile([*[START] * num_start_tokens, END], len(texts))
    return np.insert(tokens, insert_idx, boundary_tokens), np.diff(offsets)


def is_repeat(tokens: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that encode a repeat of the previous word."""
    return (tokens > END) & (tokens <= END + _MAX_REPEAT)


def _repeats(
    word_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and running counts of consecutive word repeats within each text."""
    equals_previous = np.append(~is_run_start(word_ids), False)
    equals_previous[offsets] = False
    repeat_idx = np.flatnonzero(equals_previous)
    run_starts = np.flatnonzero(~equals_previous[repeat_idx - 1])
    return repeat_idx, expand_runs(np.diff(run_starts, append=len(repeat_idx)))[1] + 1
