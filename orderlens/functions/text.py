"""String trimming, comparison and tokenisation. Only U+0020 counts as a space; tabs etc. do not."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    trim,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null, in a form that supports predicate pushdown."""
    return reduce(and_, map(isnotnull, columns))


def fold_case(text: ColumnOrName) -> Column:
    """Lowercase text and trim trailing spaces, for comparisons in reports."""
    return lower(rtrim(text))


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def normalise(text: ColumnOrName) -> Column:
    """Lowercase and trim text for matching during cleaning, returning null if it is blank."""
    return lower(blank_to_null(text))


def is_missing(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces. The result is never null."""
    return isnull(text) | (trim(text) == "")


def remove_tokens(text: ColumnOrName, tokens: Iterable[str]) -> Column:
    """Remove all occurrences of each token, in the order given."""
    result = as_column(text)
    for token in tokens:
        result = replace(result, lit(token))
    return result


def in_range(text: Column, start: Column, end: Column) -> Column:
    """Check ``start <= text < end`` by code point. A null ``end`` means no upper bound."""
    return (text >= start) & (end.isNull() | (text < end))


def shape(text: ColumnOrName) -> Column:
    """Return a value's format mask, e.g. ``A 99, 9999`` for ``Mar 05, 2024``."""
    return regexp_replace(regexp_replace(text, "[A-Za-z]+", "A"), "[0-8]", "9")


def character_ngrams(text: ColumnOrName, size: int) -> Column:
    """Extract all overlapping character n-grams of length ``size`` in a single pass."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}}))."), 1)


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
