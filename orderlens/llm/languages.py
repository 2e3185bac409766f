"""Identify each document's language with a byte-level bidirectional recurrent network.

The network is trained on a bounded sample and then applied to every byte of every text, without
a shuffle. A document's probabilities are the mean of its per-byte probabilities, so for a
multilingual text they estimate the proportion of each language.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    greatest,
    length,
    lit,
    pmod,
    substring,
    try_element_at,
    xxhash64,
)

from orderlens.llm.arrays import lengths_to_offsets, expand_runs
from orderlens.llm.documents import select_with_fingerprint
from orderlens.llm.gru import PADDING, Weights, fit, init_weights, label_probabilities
from orderlens.llm.texts import map_texts, vocabulary_indices, utf8_bytes

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_EXCERPT_CHARACTERS = 1_000
# Backpropagation is truncated to the training window. Inference splits texts into consecutive
# windows and batches them, so time and memory do not depend on the longest text.
_TRAINING_WINDOW, _TRAINING_BATCH = 64, 96
_READING_WINDOW, _READING_BATCH = 128, 512


class LanguageModel(NamedTuple):
    """The network weights and the supported languages, in label order."""

    languages: list[str]
    weights: Weights


def train(
    docs: DataFrame,
    sample_per_language: int = 1_000,
    max_languages: int = 50,
    units: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, skipping rows with no language or no letters.

    The ``max_languages`` most frequent languages are used, with equal weight. About
    ``sample_per_language`` documents of each are sampled by hash, taking 1,000 characters at a
    pseudorandom offset from each. Eight hidden ``units`` per direction are enough for a few
    languages; increase ``units`` and ``steps`` for more.
    """
    sample = _sample_excerpts(
        select_with_fingerprint(docs, "lang"), sample_per_language, max_languages, seed
    )
    languages = sample["lang"].unique()
    rng = np.random.default_rng(seed)
    weights = init_weights(units, len(languages), rng)
    if len(languages) > 1:
        labels = vocabulary_indices(sample["lang"].combine_chunks(), languages)
        fit(
            weights,
            _iter_training_batches(sample["text"].combine_chunks(), labels, steps, rng),
        )
    return LanguageModel(languages.to_pylist(), weights)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``probabilities`` for each row of ``docs``.

    ``probabilities`` maps every supported language to its pooled probability, and ``score`` is the
    maximum; ties go to the language that sorts first. A text that is null or has no letters gets
    ``und``, 0 and an empty map, as does every text if the model has no languages.
    """
    output_schema = "lang_pred string, score double, probabilities map<string, double>"
    return map_texts(
        select_with_fingerprint(docs).drop("fingerprint"),
        partial(_predict_batch, model),
        output_schema,
    )


def _sample_excerpts(
    docs: DataFrame, sample_per_language: int, max_languages: int, seed: int
) -> pa.Table:
    """Sample excerpts, sorted by ``lang``. Sampling is map-side, so only excerpts are shuffled."""
    valid_docs = docs.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    lang_counts = (
        valid_docs.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_languages)
    )
    count_by_lang = create_map(*[lit(value) for row in lang_counts for value in row])
    sample_hash = xxhash64(lit(seed), "fingerprint")
    sample_key = pmod(
        sample_hash, try_element_at(count_by_lang.cast("map<string, bigint>"), "lang")
    )
    start = pmod(
        F.hash(sample_hash), greatest(length("text") - _EXCERPT_CHARACTERS, lit(0)) + 1
    )
    excerpt = substring("text", start + 1, _EXCERPT_CHARACTERS).alias("text")
    sampled = valid_docs.filter(sample_key < sample_per_language).select(
        sample_key.alias("ticket"), "lang", excerpt
    )
    capped = (
        sampled.distinct()
        .orderBy(*sampled.columns)
        .limit(sample_per_language * len(lang_counts))
    )
    return capped.toArrow().sort_by("lang")


def _iter_training_batches(
    texts: pa.Array, labels: np.ndarray, steps: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield batches of random windows from texts sorted by label, with a decaying learning rate."""
    data, offsets = utf8_bytes(texts)
    label_offsets = lengths_to_offsets(np.bincount(labels))
    for step in range(steps):
        batch_labels = rng.integers(len(label_offsets) - 1, size=_TRAINING_BATCH)
        text_ids = rng.integers(
            label_offsets[batch_labels], label_offsets[batch_labels + 1]
        )
        starts = rng.integers(offsets[text_ids], offsets[text_ids + 1])
        # Truncate some windows to simulate short documents.
        ends = starts + rng.integers(2, 4 * _TRAINING_WINDOW, _TRAINING_BATCH)
        windows = _extract_windows(
            data, starts, np.minimum(ends, offsets[text_ids + 1]), _TRAINING_WINDOW
        )
        yield windows, batch_labels, 0.05 * (1 - step / steps)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    positions = starts + np.arange(width)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )


def _predict_batch(
    model: LanguageModel, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, pa.Array]:
    num_languages = len(model.languages)
    has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
    is_scorable = has_letter.to_numpy(zero_copy_only=False) & (num_languages > 0)
    pooled = _mean_pool_probabilities(model.weights, texts.filter(is_scorable))

    predictions = np.full(len(texts), num_languages)
    scores = np.zeros(len(texts))
    if is_scorable.any():
        predictions[is_scorable], scores[is_scorable] = pooled.argmax(
            axis=1
        ), pooled.max(axis=1)
    label_names = pa.array([*model.languages, UNDETERMINED])
    keys = label_names.take(np.tile(np.arange(num_languages), len(pooled)))
    probabilities = pa.MapArray.from_arrays(
        lengths_to_offsets(is_scorable * num_languages), keys, pooled.ravel()
    )
    return label_names.take(predictions), scores, probabilities


def _mean_pool_probabilities(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Average the label probabilities over all bytes of each text."""
    data, offsets = utf8_bytes(texts)
    text_ids, window_idx = expand_runs(-(-np.diff(offsets) // _READING_WINDOW))
    sums = np.zeros((len(texts), len(weights.bias)))
    for batch_start in range(0, len(text_ids), _READING_BATCH):
        batch_text_ids, batch_window_idx = (
            array[batch_start : batch_start + _READING_BATCH]
            for array in (text_ids, window_idx)
        )
        starts = offsets[batch_text_ids] + batch_window_idx * _READING_WINDOW
        windows = _extract_windows(
            data, starts, offsets[batch_text_ids + 1], _READING_WINDOW
        )
        byte_probabilities = label_probabilities(weights, windows) * (
            windows != PADDING
        )
        np.add.at(sums, batch_text_ids, byte_probabilities.sum(axis=1).T)
    return sums / sums.sum(axis=1, keepdims=True)
