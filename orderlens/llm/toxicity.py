"""Score texts for toxicity by matching clauses against a weighted finite-state grammar.

The grammar is fixed (:mod:`orderlens.llm.abuse_grammar`). Training learns two things: additional
slur words and stems, and a calibration from a text's clause weights to a probability.
Both are learned from all labelled rows. Scoring reads each text once and needs no shuffle.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from string import ascii_lowercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    concat,
    count,
    count_if,
    exp,
    expr,
    left,
    lit,
    log,
    log1p,
    max_by,
    posexplode,
    when,
    xxhash64,
)

from orderlens.llm.abuse_grammar import (
    ABUSE,
    ALPHABET,
    CLAUSE_ENDS,
    WORD_CLASSES,
    build_abuse_table,
)
from orderlens.llm.arrays import expand_runs, sorted_distinct
from orderlens.llm.documents import broadcast_if_small, select_with_fingerprint
from orderlens.llm.texts import (
    Words,
    bounded_batches,
    byte_set,
    hash_words,
    map_texts,
    vocabulary_indices,
    split_words,
)
from orderlens.llm.transducers import TransitionTable
from orderlens.sources.scratch import Materializer, workspace

_LETTERS = byte_set([*(digits + ascii_lowercase + "'").encode(), *range(0x80, 0x100)])
_MARKS = byte_set(b'\n!",.:;?')
_PUNCTUATION_REPLACEMENTS = {"[«»“”„]": '"', "’": "'", "[ ¡¿–—‘…]": " "}
_STEM_LENGTHS = range(4, 9)

# Minimum lift (toxic-to-clean frequency ratio) and log-likelihood ratio for a term to be a slur.
_LEAST_LIFT, _LEAST_SUPPORT = 10.0, 12.0
# Strength of L2 regularisation towards the default coefficients, relative to per-document loss.
_PRIOR_STRENGTH = 0.3


class ToxicityModel(NamedTuple):
    """Learned model parameters. The defaults score plain English without training.

    ``slurs`` maps words, and stems that end in ``*``, to a strength up to 1. ``coefficients`` holds
    the log-odds intercept and the slopes for total clause weight and clause weight density.
    """

    slurs: Mapping[str, float] = {}
    coefficients: tuple[float, ...] = (-4.0, 2.0, 2.0)


def train(docs: DataFrame, labels: DataFrame, max_slurs: int = 20_000) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a non-null ``toxic`` label.

    A document is toxic if any of its labels is 1. Keeps the ``max_slurs`` best-supported slurs.
    """
    doc_labels = labels.dropna(subset="toxic").groupBy("doc_id")
    with workspace(docs.sparkSession) as materialize:
        doc_labels = materialize(
            doc_labels.agg(bool_or(col("toxic") == 1).alias("toxic"))
        )
        labelled = select_with_fingerprint(docs).join(
            broadcast_if_small(doc_labels), "doc_id"
        )
        examples = labelled.select("toxic", xxhash64("text").alias("source"), "text")
        slurs = _learn_slurs(examples, max_slurs, materialize)
        # Rounded log features have low cardinality, regardless of the number of documents.
        bins = [F.round(feature, 1) for feature in _features()]
        count_aggs = count_if("toxic"), count("*")
        histogram = (
            _match_abuse(examples.drop("source"), slurs)
            .groupBy(bins)
            .agg(*count_aggs)
            .collect()
        )
    return ToxicityModel(slurs, _calibrate(np.array(histogram, float).reshape(-1, 4)))


def score(docs: DataFrame, model: ToxicityModel = ToxicityModel()) -> DataFrame:
    """Compute ``score``, the probability that the text is toxic, for each row of ``docs``.

    Also returns ``doc_id``, ``fingerprint``, ``n_tokens``, and the count ``n_clauses`` and total
    ``weight`` of the matched clauses. Null and empty texts score the same as texts with no matches.
    """
    intercept, *slopes = model.coefficients
    log_odds = intercept + sum(
        slope * feature for slope, feature in zip(slopes, _features())
    )
    return _match_abuse(select_with_fingerprint(docs), model.slurs).withColumn(
        "score", 1 / (1 + exp(-log_odds))
    )


def _features() -> list[Column]:
    return [log1p("weight"), log1p(100 * col("weight") / (col("n_tokens") + 100))]


def _calibrate(histogram: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression with non-negative slopes, regularised towards the defaults."""
    features = np.column_stack([np.ones(len(histogram)), histogram[:, :2]])
    toxic, total = histogram[:, 2:].T
    prior = np.array(ToxicityModel().coefficients)

    def loss(candidate: np.ndarray) -> float:
        log_loss = total @ np.logaddexp(0, features @ candidate) - toxic @ (
            features @ candidate
        )
        return log_loss + _PRIOR_STRENGTH / 2 * np.sum((candidate - prior) ** 2)

    coefs = prior
    for _ in range(50):
        prob = 0.5 + 0.5 * np.tanh(features @ coefs / 2)
        gradient = features.T @ (total * prob - toxic) + _PRIOR_STRENGTH * (
            coefs - prior
        )
        hessian = features.T * (
            total * prob * (1 - prob)
        ) @ features + _PRIOR_STRENGTH * np.eye(3)
        newton_step = np.linalg.solve(hessian, gradient)
        candidates = [
            np.maximum(coefs - newton_step / 2**n, [-np.inf, 0, 0]) for n in range(12)
        ]
        coefs = min([coefs, *candidates], key=loss)
    return tuple(coefs.tolist())


def _learn_slurs(
    examples: DataFrame, max_slurs: int, materialize: Materializer
) -> dict[str, float]:
    """Find the words and stems that are far more frequent in toxic text.

    Toxic occurrences are deduplicated by their two neighbouring words; otherwise every word of a
    heavily duplicated toxic document would look like a slur. A stem is rescored on any words that
    no more specific candidate covers.
    """
    schema = "word string, context bigint, source bigint, clean bigint"
    source_range = F.min("source").alias("first"), F.max("source").alias("last")
    sum_aggs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    merge_aggs = (*sum_aggs, F.min("first").alias("first"), F.max("last").alias("last"))
    occurrences = (
        examples.mapInArrow(_extract_word_occurrences, schema)
        .groupBy("word", "context")
        .agg(sum_aggs[1], *source_range)
    )
    occurrences = occurrences.withColumn(
        "toxic", col("context").isNotNull().cast("int")
    )
    word_counts = materialize(occurrences.groupBy("word").agg(*merge_aggs))
    total_toxic, total_clean = word_counts.agg(*sum_aggs).first()
    if not (total_toxic and total_clean):
        return {}

    toxic = col("toxic")
    clean = col("clean") + 0.5
    base_rate = total_toxic / (total_toxic + total_clean)
    lift = toxic / total_toxic / (clean / total_clean)
    toxic_rate = toxic / (toxic + clean)
    support = toxic * log(toxic_rate / base_rate) + clean * log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    stems = [
        when(F.length("word") >= length, concat(left("word", lit(length)), lit("*")))
        for length in _STEM_LENGTHS
    ]
    forms = word_counts.select(
        "*", posexplode(array(*stems, "word")).alias("precedence", "form")
    )
    candidates = materialize(
        forms.dropna(subset="form")
        .groupBy("form")
        .agg(*merge_aggs)
        .filter(
            (lift >= _LEAST_LIFT) & (support >= _LEAST_SUPPORT) & expr("first < last")
        )
        .orderBy(support.desc(), "form")
        .limit(max_slurs)
    )
    matches = forms.join(broadcast(candidates.select("form")), "form")
    best_matches = matches.groupBy("word", "toxic", "clean").agg(
        max_by("form", "precedence")
    )
    form_counts = (
        best_matches.toDF("word", "toxic", "clean", "form")
        .groupBy("form")
        .agg(*sum_aggs)
    )
    lifts = dict(
        candidates.select("form", lift).collect()
        + form_counts.select("form", lift).collect()
    )
    return {
        form: x / (x + _LEAST_LIFT)
        for form, x in sorted(lifts.items())
        if x >= _LEAST_LIFT
    }


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words and punctuation, ending each text with a newline token."""
    texts = pc.utf8_lower(texts.fill_null("").cast(pa.string()))
    for pattern, replacement in _PUNCTUATION_REPLACEMENTS.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    words = split_words(pc.binary_join_element_wise(texts, "\n", ""), _LETTERS, _MARKS)
    return Words(pc.ascii_trim(words.strings, "'"), words.bounds)


def _extract_word_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per word occurrence in toxic texts, and per-word counts for clean texts."""
    column_names = ["word", "context", "source", "clean"]
    for batch in bounded_batches(batches):
        toxic_rows = batch.filter(batch["toxic"])
        words = _tokenize(toxic_rows["text"])
        hashes = hash_words(words.strings)
        contexts = (np.roll(hashes, 1) * np.uint64(31) + np.roll(hashes, -1)).view(
            np.int64
        )
        sources = np.repeat(toxic_rows["source"].to_numpy(), np.diff(words.bounds))
        strings = words.strings.cast(pa.string())
        yield pa.record_batch(
            [strings, contexts, sources, np.zeros_like(sources)], column_names
        )

        clean_words = _tokenize(batch["text"].filter(pc.invert(batch["toxic"]))).strings
        strings, counts = clean_words.cast(pa.string()).value_counts().flatten()
        nulls = pa.nulls(len(counts), pa.int64())
        yield pa.record_batch([strings, nulls, nulls, counts], column_names)


def _match_abuse(df: DataFrame, slurs: Mapping[str, float]) -> DataFrame:
    lexicon = {form: ("slur", strength) for form, strength in slurs.items()}
    lexicon |= {
        word: (name, 1.0)
        for name, words in WORD_CLASSES.items()
        for word in words.split()
    }
    match = partial(
        _match_clauses, build_abuse_table(), lexicon | {"\n": ("break", 1.0)}
    )
    return map_texts(df, match, "n_tokens bigint, n_clauses bigint, weight double")


def _classify_words(
    words: pa.Array, lexicon: Mapping[str, tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each word's symbol and strength, falling back to its longest matching stem."""
    forms = pa.array(list(lexicon))
    stems = pa.array(
        [form[:-1] if form.endswith("*") else None for form in lexicon], pa.string()
    )
    entry_idx = vocabulary_indices(words, forms).copy()
    prefixes = (
        pc.utf8_slice_codeunits(strings, 0, _STEM_LENGTHS[0])
        for strings in (words, stems)
    )
    unmatched = np.flatnonzero((entry_idx < 0) & (vocabulary_indices(*prefixes) >= 0))
    for length in reversed(_STEM_LENGTHS):
        entry_idx[unmatched] = vocabulary_indices(
            pc.utf8_slice_codeunits(words.take(unmatched), 0, length), stems
        )
        unmatched = unmatched[entry_idx[unmatched] < 0]
    names, strengths = zip(*lexicon.values(), ("word", 1.0))
    return (
        np.array([*map(ALPHABET.index, names)], np.uint8)[entry_idx],
        np.array(strengths)[entry_idx],
    )


def _match_clauses(
    grammar: TransitionTable, lexicon: Mapping[str, tuple], texts: pa.Array
) -> tuple:
    def is_in(symbols: np.ndarray, names: Iterable[str]) -> np.ndarray:
        return np.isin(ALPHABET, list(names)).take(symbols)

    words = _tokenize(texts)
    symbols, strengths = _classify_words(words.strings, lexicon)
    # Lines are independent, so skip those without a slur or violence term: they cannot match.
    line_offsets = np.append(0, np.flatnonzero(is_in(symbols, ["break"])) + 1)
    triggers = np.flatnonzero(is_in(symbols, ["slur", "violence"]))
    candidate_lines = sorted_distinct(
        np.searchsorted(line_offsets, triggers, "right") - 1
    )
    line_idx, pos_in_line = expand_runs(np.diff(line_offsets)[candidate_lines])
    token_idx = line_offsets[candidate_lines][line_idx] + pos_in_line

    outputs, weights = grammar.run(symbols[token_idx])
    end_idx, abuse_idx = (
        np.flatnonzero(is_in(outputs, names)) for names in (CLAUSE_ENDS, ABUSE)
    )
    clause_end = end_idx[np.searchsorted(end_idx, abuse_idx)]
    match_weights = (
        strengths[token_idx[abuse_idx]] * weights[abuse_idx] * weights[clause_end]
    )
    text_idx = np.searchsorted(words.bounds, token_idx, "right") - 1
    return (
        np.diff(words.bounds) - 1,
        np.bincount(text_idx[sorted_distinct(clause_end)], minlength=len(texts)),
        np.bincount(text_idx[abuse_idx], match_weights, minlength=len(texts)),
    )
