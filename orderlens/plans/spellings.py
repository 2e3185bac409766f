"""Detect city spellings that need a correction rule, without reviewing them all manually."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnull,
    left,
    length,
    lit,
    sequence,
    struct,
    substr,
    substring,
    trim,
    when,
)

from orderlens.functions.text import all_not_null, is_missing, normalise
from orderlens.operators.joins import join_lookup
from orderlens.operators.numbering import add_sequential_id
from orderlens.operators.patterns import join_matching_rules
from orderlens.operators.ranking import first_row_per_key
from orderlens.operators.typos import with_nearest_match, with_typo_cluster
from orderlens.plans.cities import build_city_lookup, count_spellings, unknown_cities
from orderlens.sources.scratch import checkpoint_rows

# Misspellings shorter than this occur inside unrelated names, so they only match as the first word.
MIN_DISTINCTIVE_LENGTH = 6


def suggest_fixes(
    staged: DataFrame, city_zips: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each unknown spelling with the nearest known city within ``max_distance``, if any."""
    known_cities = (
        city_zips.filter(~is_missing("city")).select(normalise("city")).distinct()
    )
    matches = with_nearest_match(
        checkpoint_rows(count_spellings(staged)), "spelling", known_cities, max_distance
    )
    return matches.filter(~col("distance").eqNullSafe(0)).select(
        "spelling", "row_count", col("nearest").alias("suggested_city"), "distance"
    )


def cluster_spellings(staged: DataFrame) -> DataFrame:
    """Cluster spellings connected by single typos, naming each cluster by its most frequent member.

    This needs no rules or city lookup table, so it also finds cities that are not yet known.
    """
    members = with_typo_cluster(
        checkpoint_rows(count_spellings(staged).drop("original")), "spelling"
    )
    most_frequent = F.min(struct(-col("row_count"), "spelling"))["spelling"]
    clusters = members.groupBy("cluster").agg(
        most_frequent.alias("cluster_name"), count("*").alias("cluster_size")
    )
    return join_lookup(members, clusters, ["cluster"], "inner").drop("cluster")


def generate_typo_rules(city_zips: DataFrame) -> DataFrame:
    """Generate city rules from the city lookup table, for shops without rules of their own.

    Each city gets a rule for its name and for every adjacent transposition and single-character
    deletion. Correct names take priority over misspellings, then longer variants over shorter
    ones. Misspellings that are ambiguous between cities get no rule.

    A short misspelling may be followed by a separator and any suffix, as in ``Prais, FR``. The
    rule's range enforces this, since spaces, digits and punctuation sort before ``a``. A short name
    missing its last letter must match exactly, or Port Talbot would become Porto.
    """
    name = trim("city_key")
    position = col("place")
    prefix = left(name, position - 1)
    suffix = substr(name, position + 2)
    char = substring(name, position, 1)
    next_char = substring(name, position + 1, 1)
    transposition = concat(prefix, next_char, char, suffix)
    deletion = concat(prefix, next_char, suffix)
    variant, city = col("text"), col("known_city")
    variants = (
        build_city_lookup(city_zips)
        .filter(name != "")
        .withColumn("place", explode(sequence(lit(1), length(name))))
        .withColumn("text", explode(array(name, transposition, deletion)))
        .groupBy(variant)
        .agg(
            F.min(when(variant == name, city)).alias("named"),
            when(F.min(city) == F.max(city), F.min(city)).alias("only_source"),
        )
        .withColumn("city", coalesce("named", "only_source"))
        .filter(all_not_null("city"))
    )
    is_typo = isnull("named")
    is_short = length(variant) < MIN_DISTINCTIVE_LENGTH
    is_first_word_rule = is_short & is_typo & ~normalise("city").startswith(variant)
    pattern = (
        when(~is_short, concat(lit("%"), variant, lit("%")))
        .when(~is_typo | is_first_word_rule, concat(variant, lit("%")))
        .otherwise(variant)
    )
    numbered = add_sequential_id(
        variants, "rule_id", order_by=[is_typo, -length(variant), variant]
    ).rows
    return numbered.select(
        "rule_id",
        when(is_typo, "typos").otherwise("names").alias("batch"),
        when(is_first_word_rule, variant).otherwise("").alias("range_from"),
        when(is_first_word_rule, concat(variant, lit("a"))).alias("range_to"),
        pattern.alias("pattern"),
        "city",
    )


def propose_rules(
    staged: DataFrame, city_rules: DataFrame, city_zips: DataFrame
) -> DataFrame:
    """Return the generated rules that would fix spellings the existing rules leave unresolved."""
    unresolved = unknown_cities(staged, city_rules, city_zips).withColumnRenamed(
        "city", "spelling"
    )
    matches = join_matching_rules(
        checkpoint_rows(unresolved), "spelling", generate_typo_rules(city_zips)
    )
    return (
        first_row_per_key(matches, ["spelling"], ["rule.rule_id"])
        .groupBy("rule.pattern", "rule.range_from", "rule.range_to", "rule.city")
        .agg(
            count("*").alias("spellings"),
            F.sum("row_count").alias("row_count"),
            F.min("spelling").alias("example"),
        )
    )
