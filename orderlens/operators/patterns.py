"""Matching text against a table of ordered wildcard rules.

A rule has ``rule_id``, ``range_from``, ``range_to`` and ``pattern``; any other columns are its
payload. It matches lower-case text that falls within its range and fully matches its pattern,
where ``%`` is the only wildcard and matches any sequence of characters. The lowest ``rule_id``
takes precedence, with nulls last.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    length,
    like,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
)
from pyspark.sql.types import ArrayType

from orderlens.functions.text import character_ngrams, all_not_null, in_range
from orderlens.operators.joins import join_lookup
from orderlens.operators.ranking import first_row_per_key

# Up to this many rules are inlined as an expression. Larger rule sets are matched with a join.
MAX_INLINE_RULES = 1_000

_ANCHOR_LENGTH = 3


def with_first_matching_rule(
    df: DataFrame,
    text_col: str,
    rules: DataFrame,
    max_inline_rules: int = MAX_INLINE_RULES,
    usual: str | None = None,
) -> DataFrame:
    """Add a ``rule`` struct with the first rule that matches ``text_col``, or null if none does.

    A hand-maintained rule set is small enough to inline as one expression, which avoids a shuffle
    and supports streaming. Larger sets are matched against the distinct texts and joined back.

    ``usual`` names a column of ``rules`` with the most common input values, such as the correct
    spellings. Their matches are precomputed, which saves time without changing the result.
    """
    prepared_rules = _prepare_rules(rules)
    precedence = asc_nulls_last("rule.rule_id")
    collected_rules = (
        prepared_rules.orderBy(precedence)
        .limit(max_inline_rules + 1)
        .select("_start", "_end", "_like", "rule", to_json("rule").alias("json"))
        .collect()
    )
    if len(collected_rules) > max_inline_rules:
        matches_df = join_matching_rules(
            df.select(text_col).distinct(), text_col, rules
        )
        return join_lookup(
            df, first_row_per_key(matches_df, [text_col], [precedence]), [text_col]
        )

    rules_json = f"[{','.join(rule.json for rule in collected_rules)}]"
    payloads = from_json(lit(rules_json), ArrayType(rules.schema))
    match_index = _first_match_index(text_col, collected_rules)
    if common_texts := {
        rule.rule[usual].lower()
        for rule in collected_rules
        if usual and rule.rule[usual]
    }:
        match_index = _with_precomputed_lookup(
            df.sparkSession, match_index, text_col, common_texts
        )
    return df.withColumn("rule", get(payloads, match_index))


def join_matching_rules(df: DataFrame, text_col: str, rules: DataFrame) -> DataFrame:
    """Return one row per input row and matching rule, with the rule in a ``rule`` struct.

    A text can only match a pattern if it contains the pattern's anchor, a short prefix of its
    longest literal. Using the anchor as the join key finds every match without a cross join.
    """
    prepared_rules = _prepare_rules(rules)
    # Short anchors are hot keys, so generate short n-grams only if a rule has no longer anchor.
    anchor_sizes = {
        size
        for (size,) in prepared_rules.select(length("_anchor")).distinct().collect()
    }
    ngrams = [
        character_ngrams(text_col, size) if size else lit([""])
        for size in sorted(anchor_sizes or [0])
    ]
    anchors = array_distinct(concat(*ngrams))
    is_match = in_range(col(text_col), col("_start"), col("_end")) & like(
        text_col, "_like"
    )
    return (
        df.withColumn("_anchor", explode(anchors))
        .join(prepared_rules, "_anchor")
        .filter(is_match)
        .select(*df.columns, "rule")
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    pattern = lower("pattern")
    literals = transform(
        split(pattern, "%"),
        lambda literal: struct(length(literal), literal.alias("text")),
    )
    return rules.filter(all_not_null("pattern", "range_from")).select(
        struct(*rules.columns).alias("rule"),
        lower("range_from").alias("_start"),
        lower("range_to").alias("_end"),
        regexp_replace(pattern, r"[\\_]", r"\\$0").alias("_like"),
        substring(array_max(literals)["text"], 1, _ANCHOR_LENGTH).alias("_anchor"),
    )


def _first_match_index(text_col: str, rules: Sequence[Row]) -> Column:
    """Return the index in ``rules`` of the first match, checking each range only once.

    The branches are wrapped in a lambda to exclude them from whole-stage codegen, where they
    would push the generated method past the JVM's size limit for JIT compilation.
    """
    branches = defaultdict(list)
    for index, rule in enumerate(rules):
        guard = f"value >= {_sql_string_literal(rule['_start'])}"
        if rule["_end"] is not None:
            guard += f" AND value < {_sql_string_literal(rule['_end'])}"
        branches[guard].append(
            f"WHEN value LIKE {_sql_string_literal(rule['_like'])} THEN {index}"
        )
    if not branches:
        return lit(None).cast("int")
    cases = [
        f"IF({guard}, CASE {' '.join(clauses)} END, NULL)"
        for guard, clauses in branches.items()
    ]
    return expr(
        f"transform(array(`{text_col}`), value -> least({', '.join(cases)}, NULL))[0]"
    )


def _with_precomputed_lookup(
    spark: SparkSession, match_index: Column, text_col: str, common_texts: set[str]
) -> Column:
    values_sql = ", ".join(
        f"({_sql_string_literal(value)})" for value in sorted(common_texts)
    )
    index_by_text = dict(
        spark.sql(f"VALUES {values_sql}")
        .toDF(text_col)
        .select(text_col, match_index)
        .collect()
    )
    lookup_map = from_json(lit(json.dumps(index_by_text)), "map<string,int>")
    return coalesce(try_element_at(lookup_map, text_col), match_index)


def _sql_string_literal(value: str) -> str:
    """Return a SQL string literal, safely encoding any quotes, backslashes or ``${...}``."""
    if value.replace("%", "").isalnum():
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"
