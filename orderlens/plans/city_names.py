"""City name standardisation using only the city reference table, without pattern rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    lower,
    nullif,
    overlay,
    regexp_replace,
    sequence,
    split,
    struct,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
)

from orderlens.operators.joins import join_lookup


def normalize_city_name(column: str) -> Column:
    """Lower-case a city and strip punctuation and any trailing country code; null if empty."""
    normalised = trim(regexp_replace(lower(column), "[ ,.()-]+", " "))
    return nullif(regexp_replace(normalised, r" [a-z]{2}\z", ""), lit(""))


def with_standard_city(orders: DataFrame, city_zips: DataFrame) -> DataFrame:
    """Standardise ``city`` and ``zip_code``, and record the match type in ``outcome``.

    A ``known`` name is in ``city_zips``. A ``repaired`` name is one transposed, deleted or doubled
    character away from exactly one known name. Both get the canonical spelling and zip code. An
    ``unknown`` name is only capitalised, and a ``missing`` one stays null.
    """
    name = col("_name")
    lookup_entry = col("_listed")
    keyed = orders.withColumn("_name", normalize_city_name("city"))
    capitalised = transform(
        split(name, " "), lambda word: overlay(word, upper(left(word, lit(1))), 1, 1)
    )
    outcome = (
        when(name.isNull(), "missing")
        .when(lookup_entry.isNull(), "unknown")
        .when(lookup_entry["name"] == name, "known")
        .otherwise("repaired")
    )
    city = coalesce(lookup_entry["city"], array_join(capitalised, " "))
    return (
        join_lookup(
            keyed, _build_variant_lookup(city_zips).toDF("_name", "_listed"), ["_name"]
        )
        .withColumns(
            {"city": city, "zip_code": lookup_entry["zip_code"], "outcome": outcome}
        )
        .drop("_name", "_listed")
    )


def _build_variant_lookup(city_zips: DataFrame) -> DataFrame:
    """Map each known name and its unambiguous typo variants to the canonical entry."""
    name, position = col("name"), col("place")
    prefix = left(name, position - 1)
    char = substring(name, position, 1)
    next_char = substring(name, position + 1, 1)
    suffix = substr(name, position + 2)
    edits = [next_char, char], [next_char], [char, char, next_char]
    variants = array(name, *[concat(prefix, *edit, suffix) for edit in edits])
    entry = struct("name", "city", "zip_code")
    exact_match = F.min(when(col("spelling") == name, entry))
    return (
        city_zips.groupBy(normalize_city_name("city").alias("name"))
        .agg(F.max("city").alias("city"), F.min("zip_code").alias("zip_code"))
        .withColumn("place", explode(sequence(lit(1), length(name))))
        .withColumn("spelling", explode(variants))
        .groupBy("spelling")
        .agg(coalesce(exact_match, when(F.min(name) == F.max(name), F.min(entry))))
    )
