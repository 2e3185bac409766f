"""Allow or block pages by URL, applying manual rules first and then rules mined from labels.

A mined rule is an itemset of URL tokens associated with being blocked. FP-growth generates the
candidate itemsets that are frequent among blocked URLs; for long URLs, itemsets are extended one
token at a time. Candidates with enough support and confidence over all labelled URLs are kept.
Matching uses an inverted index, so a URL is only compared with rules indexed by one of its tokens.
Everything runs in the JVM.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_except,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from orderlens.operators.joins import join_lookup
from orderlens.sources.scratch import materialize_to_parquet, workspace

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Maximum number of rules to broadcast. Each rule holds only a few short tokens.
BROADCAST_RULES = 200_000


class SiteRule(NamedTuple):
    """A ``verdict`` for a ``host`` and its subdomains, applied to paths starting with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url_col: str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return translate(_part(url_col, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url_col: str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _part(url_col, 2)


def extract_tokens(url_col: str) -> Column:
    """Extract distinct host, path and query tokens of up to 32 letters, e.g. ``host:bets``."""

    def tokenize_part(prefix: str, group: int) -> Column:
        tokens = regexp_extract_all(
            lower(_part(url_col, group)), lit(r"\p{L}{1,32}"), 0
        )
        return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

    parts = (
        tokenize_part("host", 1),
        tokenize_part("path", 2),
        tokenize_part("query", 3),
    )
    return sort_array(array_distinct(concat(*parts)))


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.9,
    min_urls: int = 3,
    max_length: int = 3,
    basket_tokens: int = 12,
) -> DataFrame:
    """Mine blocking rules from rows with a ``url`` and a boolean ``blocked``.

    Each rule has up to ``max_length`` ``tokens``, the rarest being its ``key``. Its ``support`` is
    the number of blocked URLs containing all its tokens, and must reach both ``min_urls`` and the
    ``min_support`` fraction of blocked URLs. Its ``confidence`` is the fraction of matching
    labelled URLs that are blocked.

    Rows with nulls and duplicate rows are dropped. FP-growth enumerates every subset of a frequent
    basket, so itemsets from URLs with more than ``basket_tokens`` frequent tokens are counted
    level-wise instead. This threshold only affects performance, never the resulting rules.
    """
    deduped = labelled.select("url", "blocked").dropna().distinct()
    count_aggs = count_if("blocked").alias("support"), count("*").alias("urls")
    sum_aggs = F.sum("support").alias("support"), F.sum("urls").alias("urls")
    confidence = col("support") / col("urls")
    with workspace(labelled.sparkSession) as materialize:
        baskets = materialize(
            deduped.groupBy(extract_tokens("url").alias("basket")).agg(*count_aggs)
        )
        blocked_count = baskets.agg(F.sum("support")).first()[0] or 0
        min_count = max(min_urls, min_support * blocked_count)
        items = baskets.withColumn("token", explode("basket"))
        frequent = materialize(
            items.groupBy("token").agg(*sum_aggs).filter(col("support") >= min_count)
        )

        def filter_by_support(itemsets: DataFrame) -> DataFrame:
            exploded = itemsets.select("tokens", explode("tokens").alias("token"))
            rarest_token = F.min(struct("urls", "token"))["token"].alias("key")
            keyed = materialize(
                join_lookup(exploded, frequent, ["token"])
                .groupBy("tokens")
                .agg(rarest_token)
            )
            itemset_counts = (
                _match_rules(baskets, keyed).groupBy("tokens", "key").agg(*sum_aggs)
            )
            return itemset_counts.filter(col("support") >= min_count)

        blocked_tokens = deduped.filter("blocked").withColumn(
            "token", explode(extract_tokens("url"))
        )
        by_url = join_lookup(
            blocked_tokens, frequent.select("token"), ["token"], "inner"
        ).groupBy("url")
        basket = sort_array(collect_list("token")).alias("basket")
        transactions = materialize(by_url.agg(basket).drop("url"))
        is_short = size("basket") <= basket_tokens
        short_baskets = transactions.filter(is_short)
        long_baskets = transactions.filter(~is_short)

        # A frequent itemset either occurs in a long basket or is frequent in short baskets alone.
        short_min_support = min(1.0, (min_count - 0.5) / max(short_baskets.count(), 1))
        itemsets = (
            FPGrowth(itemsCol="basket", minSupport=short_min_support)
            .fit(short_baskets)
            .freqItemsets
        )
        candidates = itemsets.select(sort_array("items").alias("tokens"))
        frequent_itemsets = filter_by_support(
            candidates.filter(size("tokens") <= max_length)
        )
        if not long_baskets.isEmpty():
            level = frequent.selectExpr(
                "array(token) AS tokens", "token AS key", "support", "urls"
            )
            frequent_itemsets = frequent_itemsets.union(level)
            for _ in range(1, max_length):
                level = materialize(
                    filter_by_support(_extend_itemsets(long_baskets.distinct(), level))
                )
                frequent_itemsets = frequent_itemsets.union(level)
            frequent_itemsets = frequent_itemsets.distinct()
        rules = frequent_itemsets.filter(confidence >= min_confidence)
        return materialize_to_parquet(
            rules.select("tokens", "key", "support", confidence.alias("confidence"))
        )


def apply_rules(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    ``rule`` is the host and path of the longest matching site rule, which takes precedence. Without
    one, the verdict is ``block`` if any mined rule matches and ``allow`` otherwise.
    ``mined_tokens`` and ``confidence`` describe the best mined match, ranked by highest confidence,
    highest support, then fewest tokens. A URL that is null or has no ``://`` has an empty host and
    path, and is allowed.
    """
    basket = extract_tokens("url").alias("basket")
    parts = extract_host("url").alias("host"), extract_path("url").alias("path")
    parsed = pages.select("page_id", *parts, basket).withColumn(
        "listed", _longest_matching_rule(site_rules)
    )
    best_rule = F.max(struct("confidence", "support", -size("tokens"), "tokens")).alias(
        "mined"
    )
    matched = (
        _match_rules(pages.select(basket).distinct(), mined_rules)
        .groupBy("basket")
        .agg(best_rule)
    )
    mined_verdict = when(col("mined").isNull(), "allow").otherwise("block")
    return join_lookup(parsed, matched, ["basket"]).select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        coalesce("listed.verdict", mined_verdict).alias("verdict"),
        col("mined.tokens").alias("mined_tokens"),
        "mined.confidence",
    )


def _part(url_col: str, group: int) -> Column:
    return coalesce(regexp_extract(url_col, _HOST_AND_PATH, group), lit(""))


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join baskets to rules on ``key``, keeping pairs where ``basket`` has all the rule's tokens."""
    index = broadcast(rules) if rules.count() <= BROADCAST_RULES else rules
    probes = baskets.withColumn("key", explode_outer("basket"))
    return probes.join(index, "key").filter(size(array_except("tokens", "basket")) == 0)


def _extend_itemsets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Extend each itemset with each co-occurring token that sorts after its existing ``tokens``."""
    cooccurrences = _match_rules(baskets, itemsets).select(
        "tokens", explode("basket").alias("token")
    )
    extensions = cooccurrences.filter(col("token") > array_max("tokens"))
    return extensions.select(
        array_append("tokens", col("token")).alias("tokens")
    ).distinct()


def _longest_matching_rule(site_rules: Sequence[SiteRule]) -> Column:
    cases = [
        when(
            concat(lit("."), "host").endswith(f".{host}")
            & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            site_rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))
