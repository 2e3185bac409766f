"""Filter low-quality documents by perplexity under a language model trained on trusted text."""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from orderlens.llm.documents import broadcast_if_small, exclude_documents
from orderlens.llm.kneser_ney import Model, compute_perplexities
from orderlens.operators.joins import join_lookup
from orderlens.operators.quantiles import build_cumulative_histogram, quantile_columns
from orderlens.sources.scratch import materialize_to_parquet

# Quantiles are read from a histogram with this many bins per unit of natural log perplexity.
_NUM_STEPS = 1_000
# A mean over few words is noisy, so at this word count the upper leeway is applied twice.
_SHORT_TEXT_WORDS = 9


class PerplexityBand(NamedTuple):
    """Accepted perplexity range: two per-language quantiles, widened by a factor of ``leeway``.

    Noise falls above the range, and repetitive boilerplate below it. Near duplicates of trusted
    text score just as low, so the lower bound applies only to texts whose repetition ratio is at
    least ``repetition``; 0 applies it to all. Repeated content adds no information, however high
    its perplexity, so the lower bound rises with the ratio, capped at the upper bound.

    The leeway lets a clean corpus pass in full; with a leeway of 1, the bounds are the quantiles.
    Short texts get a higher upper bound, since one rare word can dominate their perplexity.
    """

    low_quantile: float = 0.25
    high_quantile: float = 0.6
    leeway: float = 5.0
    repetition: float = 1 / 3


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` has a label with ``quality`` 1."""
    trusted_ids = labels.filter(col("quality") == 1).select("doc_id")
    return docs.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi")


def classify(
    docs: DataFrame, model: Model, band: PerplexityBand = PerplexityBand()
) -> DataFrame:
    """Score with :func:`~orderlens.llm.kneser_ney.compute_perplexities` and flag ``accepted`` rows.

    ``lowest`` and ``highest`` are the bounds applied. They are computed from all documents with the
    same ``lang``, treating null as a separate language; duplicate texts count once. Ties in
    perplexity are treated alike. Null texts and texts without words are rejected.
    """
    scored = compute_perplexities(docs, model).withColumns(
        {"language": struct("lang"), "step": floor(log("perplexity") * _NUM_STEPS)}
    )
    quantiles = {
        "low": Fraction(str(band.low_quantile)),
        "high": Fraction(str(band.high_quantile)),
    }
    distinct_texts = scored.select("language", "digest", "step").distinct()
    bounds = (
        build_cumulative_histogram(
            distinct_texts, ["language"], "step", block_width=_NUM_STEPS // 10
        )
        .groupBy("language")
        .agg(*quantile_columns("step", quantiles))
        .select(
            "language",
            (exp(col("low") / _NUM_STEPS) / band.leeway).alias("lowest"),
            (exp((col("high") + 1) / _NUM_STEPS) * band.leeway).alias("highest"),
        )
    )
    is_within_bounds = col("perplexity").between(col("lowest"), col("highest"))
    scored_with_bounds = join_lookup(scored, bounds, ["language"]).drop(
        "language", "step", "digest"
    )
    short_text_factor = F.pow(
        band.leeway, sqrt(_SHORT_TEXT_WORDS / greatest("n_words", lit(1)))
    )
    upper_bound = col("highest") * short_text_factor
    repetition_bound = least(F.pow("lowest", 1 / (1 - col("repetition"))), upper_bound)
    lower_bound = when(
        col("repetition") >= band.repetition, repetition_bound
    ).otherwise(0.0)
    adjusted = scored_with_bounds.withColumns(
        {"lowest": lower_bound, "highest": upper_bound}
    )
    return adjusted.drop("repetition").withColumn(
        "accepted", is_within_bounds.eqNullSafe(True)
    )


def drop_rejected(
    docs: DataFrame, model: Model, band: PerplexityBand = PerplexityBand()
) -> DataFrame:
    """Return the documents that :func:`classify` accepts."""
    return exclude_documents(
        docs,
        materialize_to_parquet(classify(docs, model, band).filter(~col("accepted"))),
        "lang",
    )
