"""Mix sources by temperature sampling: weight each by its token share raised to an exponent.

An exponent of 1 keeps the natural proportions and 0 gives uniform weights. It is found by
bisection. Each source then fills its share of a token budget from shuffled blocks of documents,
completing a full epoch before repeating any document. Tokens are whitespace-separated words.
"""

from collections.abc import Callable, Mapping, Sequence
from math import fsum, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from orderlens.llm.documents import (
    WORD_PATTERN,
    nest_documents,
    select_with_fingerprint,
    join_documents,
    unnest_documents,
)
from orderlens.operators.joins import join_lookup
from orderlens.sources.scratch import materialize_to_parquet, workspace


class MixtureConfig(NamedTuple):
    """Target entropy, epoch limit and token budget for a source mixture.

    ``entropy`` is the minimum entropy of the weights, relative to uniform weights. No source is
    sampled for more than ``max_epochs`` epochs, even if the entropy target is then missed. The
    budget is ``tokens``, which defaults to the corpus size and is capped at ``max_epochs`` times it.
    """

    entropy: float = 0.999
    max_epochs: float = 1.3
    tokens: int | None = None


def choose_exponent(
    sources_by_size: Mapping[int, int], budget: float, config: MixtureConfig
) -> float:
    """Return the largest exponent meeting the entropy target, raised if the epoch limit requires.

    ``sources_by_size`` maps each positive token count to the number of sources of that size. Both
    the entropy and the smallest source's epoch count decrease as the exponent increases.
    """
    if len(sources_by_size) < 2:
        return 1.0

    def meets_entropy_target(exponent: float) -> bool:
        total = _power_sum(sources_by_size, exponent)
        weights = [
            (size**exponent / total, count) for size, count in sources_by_size.items()
        ]
        entropy = -fsum(count * weight * log(weight) for weight, count in weights)
        return entropy >= config.entropy * log(sum(sources_by_size.values()))

    def is_within_epoch_limit(exponent: float) -> bool:
        weight_per_token = min(sources_by_size) ** (exponent - 1) / _power_sum(
            sources_by_size, exponent
        )
        return budget * weight_per_token <= config.max_epochs

    return max(
        _bisect(meets_entropy_target, 0.0, 1.0),
        _bisect(is_within_epoch_limit, 1.0, 0.0),
    )


def build_schedule(
    docs: DataFrame, config: MixtureConfig = MixtureConfig(), seed: int = 0
) -> DataFrame:
    """Build the sampling schedule, with one row for each time a document is sampled.

    The columns are ``doc_id``, ``fingerprint``, ``source``, ``n_tokens``, zero-based ``epoch``,
    ``position``, the source's ``weight`` and the ``exponent``. The position runs from 0 to 1
    through each source's budget, so sorting by it interleaves the sources by weight. Each budget
    is met to within half a document.

    Null is treated as a separate source. Null texts and texts without tokens are never sampled.
    Rows with the same id, source and text are sampled together, and ``n_tokens`` is their total.
    """
    word_count = regexp_count("text", lit(WORD_PATTERN))
    with workspace(docs.sparkSession) as materialize:
        grouped = select_with_fingerprint(docs, "source").groupBy(
            "doc_id", "fingerprint", "source"
        )
        token_counts = materialize(grouped.agg(F.sum(word_count).alias("n_tokens")))
        # Wrap the source in a struct to make the join key null-safe.
        doc_tokens = token_counts.filter(col("n_tokens") > 0).withColumn(
            "origin", struct("source")
        )
        source_aggs = [
            F.sum("n_tokens").alias("size"),
            ceil(sqrt(F.count("*"))).alias("blocks"),
        ]
        sources = materialize(doc_tokens.groupBy("origin").agg(*source_aggs))
        return materialize_to_parquet(
            _sample_to_budget(doc_tokens, _with_budgets(sources, config), seed)
        )


def mix(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    seed: int = 0,
    details: Sequence[str] = (),
) -> DataFrame:
    """Sample documents according to :func:`build_schedule`, adding its ``details`` columns."""
    return unnest_documents(
        join_documents(
            nest_documents(docs, "source"), build_schedule(docs, config, seed)
        ),
        *details
    )


def _power_sum(sources_by_size: Mapping[int, int], exponent: float) -> float:
    return fsum(count * size**exponent for size, count in sources_by_size.items())


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Bisect from ``feasible`` to find the point nearest ``target`` that satisfies ``predicate``."""
    if predicate(target):
        return target
    while abs(target - feasible) > 1e-9:
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def _with_budgets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    # Safe to collect: sources totalling n tokens have fewer than sqrt(2n) distinct sizes.
    sources_by_size = dict(sources.groupBy("size").count().collect())
    corpus_tokens = _power_sum(sources_by_size, 1)
    budget = min(
        corpus_tokens if config.tokens is None else config.tokens,
        corpus_tokens * config.max_epochs,
    )
    exponent = choose_exponent(sources_by_size, budget, config)
    weight = try_divide(
        F.pow("size", exponent), lit(_power_sum(sources_by_size, exponent))
    )
    source_budget = least(
        F.round(weight * budget), col("size") * config.max_epochs
    ).cast("bigint")
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "budget": source_budget}
    )


def _sample_to_budget(
    doc_tokens: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Concatenate each source's blocks, in a new order every epoch, and truncate at the budget.

    A source of n documents has sqrt(n) blocks of about sqrt(n) documents. This bounds the partition
    size of both windows, so even a source that dominates the corpus causes no oversized task.
    """

    def sum_preceding_tokens(window: WindowSpec) -> Column:
        running_total = F.sum("n_tokens").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total - col("n_tokens")

    block = pmod(xxhash64(lit(seed), "fingerprint"), "blocks")
    docs_with_block = join_lookup(
        doc_tokens, sources.select("origin", "blocks"), ["origin"], "inner"
    )
    docs_with_block = docs_with_block.withColumn("block", block).drop("blocks")

    epoch_window = Window.partitionBy("origin", "epoch").orderBy(
        xxhash64(lit(seed), "origin", "epoch", "block"), "block"
    )
    last_epoch = expr("greatest(budget - 1, 0) div size").cast("int")
    block_tokens = docs_with_block.groupBy("origin", "block").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    block_schedule = (
        block_tokens.join(sources, "origin")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn(
            "spent", col("epoch") * col("size") + sum_preceding_tokens(epoch_window)
        )
        .filter(col("spent") < col("budget"))
        .drop("n_tokens")
    )

    block_window = Window.partitionBy("origin", "block").orderBy(
        "fingerprint", "doc_id"
    )
    position = (col("spent") + col("offset") + col("n_tokens") / 2) / col("budget")
    return (
        docs_with_block.withColumn("offset", sum_preceding_tokens(block_window))
        .join(block_schedule, ["origin", "block"])
        .withColumn("position", position)
        .filter(col("position") < 1)
        .select(
            *doc_tokens.drop("origin").columns,
            "epoch",
            "position",
            "weight",
            "exponent"
        )
    )
