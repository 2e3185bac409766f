"""Rule-based city cleaning, zip code lookup, and reports for maintaining both reference tables.

The reports aggregate to distinct spellings before matching rules, so the cost of a rule does not
grow with the number of orders from a city.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    first,
    isnull,
    lit,
    lower,
    trim,
    when,
)

from orderlens.functions.measures import row_count, total
from orderlens.functions.text import (
    blank_to_null,
    all_not_null,
    fold_case,
    is_missing,
    normalise,
)
from orderlens.operators.grouping import distinct_spellings
from orderlens.operators.joins import join_lookup
from orderlens.operators.patterns import join_matching_rules, with_first_matching_rule


def with_clean_city(orders: DataFrame, city_rules: DataFrame) -> DataFrame:
    """Replace ``city`` using the first matching rule, or trim it if no rule matches."""
    normalised = orders.withColumn("_spelling", normalise("city"))
    matched = with_first_matching_rule(
        normalised, "_spelling", city_rules, usual="city"
    )
    city = coalesce("rule.city", blank_to_null("city"))
    return matched.withColumn("city", city).select(*orders.columns)


def with_zip_from_lookup(orders: DataFrame, city_zips: DataFrame) -> DataFrame:
    """Set ``zip_code`` by looking up the row's city, or to null if there is no match."""
    keyed = orders.drop("zip_code").withColumn("city_key", fold_case("city"))
    return join_lookup(keyed, build_zip_lookup(city_zips), ["city_key"]).select(
        *orders.columns
    )


def with_known_city(orders: DataFrame, city_zips: DataFrame) -> DataFrame:
    """Add ``known_city``: the canonical spelling from ``city_zips``, or null if unmatched."""
    keyed = orders.withColumn("city_key", fold_case("city"))
    return join_lookup(keyed, build_city_lookup(city_zips), ["city_key"]).drop(
        "city_key"
    )


def build_zip_lookup(city_zips: DataFrame) -> DataFrame:
    """Return the smallest ``zip_code`` per ``city_key``, as ``city_zips`` has no unique key."""
    return (
        city_zips.filter(all_not_null("city", "zip_code"))
        .groupBy(fold_case("city").alias("city_key"))
        .agg(F.min("zip_code").alias("zip_code"))
    )


def build_city_lookup(city_zips: DataFrame) -> DataFrame:
    """Return one canonical spelling, ``known_city``, per ``city_key``."""
    known_cities = distinct_spellings(city_zips.filter(all_not_null("city")), ["city"])
    return known_cities.select(
        fold_case("city").alias("city_key"), col("city").alias("known_city")
    )


def zip_conflicts(city_zips: DataFrame) -> DataFrame:
    """Return cities with multiple zip codes, along with the code the lookup uses."""
    return (
        city_zips.filter(all_not_null("city", "zip_code"))
        .groupBy(fold_case("city").alias("city"))
        .agg(
            count_distinct("zip_code").alias("code_count"),
            F.min("zip_code").alias("code_used"),
        )
        .filter(col("code_count") > 1)
    )


def count_spellings(staged: DataFrame) -> DataFrame:
    """Count rows per normalised, non-blank city ``spelling``, keeping the smallest ``original``."""
    return (
        staged.groupBy("city")
        .count()
        .groupBy(normalise("city").alias("spelling"))
        .agg(F.min(trim("city")).alias("original"), F.sum("count").alias("row_count"))
        .filter(all_not_null("spelling"))
    )


def preview_rules(
    staged: DataFrame, city_rules: DataFrame, batch: str | None = None
) -> DataFrame:
    """Return each spelling with its cleaned value and the rule applied.

    With ``batch``, only the spellings in that batch's alphabetical range are shown. They are
    still matched against all rules, as in a real run.
    """
    spellings = count_spellings(staged)
    if batch is not None:
        batch_ranges = city_rules.filter(col("batch") == batch).withColumn(
            "pattern", lit("%")
        )
        in_range = with_first_matching_rule(spellings, "spelling", batch_ranges).filter(
            all_not_null("rule")
        )
        spellings = in_range.drop("rule")
    return with_first_matching_rule(spellings, "spelling", city_rules).select(
        "original",
        coalesce("rule.city", "original").alias("cleaned"),
        "rule.batch",
        "rule.rule_id",
        "row_count",
    )


def compute_rule_usage(staged: DataFrame, city_rules: DataFrame) -> DataFrame:
    """Count rows where each rule matches, is applied, or is overridden by another city's rule."""
    matches = join_matching_rules(count_spellings(staged), "spelling", city_rules)
    applied_rule = first("rule").over(
        Window.partitionBy("spelling").orderBy("rule.rule_id")
    )
    num_rows = col("row_count")
    is_applied = col("winner.rule_id") == col("rule.rule_id")
    is_overridden = lower("winner.city") != lower("rule.city")
    usage = (
        matches.withColumn("winner", applied_rule)
        .groupBy("rule.rule_id")
        .agg(
            F.sum(num_rows).alias("matched_rows"),
            F.sum(when(is_applied, num_rows)).alias("won_rows"),
            F.sum(when(is_overridden, num_rows)).alias("overruled_rows"),
        )
    )
    return (
        city_rules.select("rule_id", "pattern", "city")
        .join(usage, "rule_id", "left")
        .fillna(0)
    )


def cities_after_cleaning(
    staged: DataFrame, city_rules: DataFrame, city_zips: DataFrame
) -> DataFrame:
    """Count rows and raw spellings per cleaned city, and flag whether it is in ``city_zips``."""
    raw_city_counts = (
        staged.groupBy("city").agg(row_count()).withColumn("raw_city", col("city"))
    )
    cities = (
        with_clean_city(raw_city_counts, city_rules)
        .groupBy(lower("city"))
        .agg(
            F.min("city").alias("city"),
            F.sum("row_count").alias("row_count"),
            count("raw_city").alias("raw_spellings"),
        )
    )
    return with_known_city(cities, city_zips).select(
        "city",
        "row_count",
        "raw_spellings",
        col("known_city").isNotNull().alias("is_known"),
    )


def unknown_cities(
    staged: DataFrame, city_rules: DataFrame, city_zips: DataFrame
) -> DataFrame:
    """Return cleaned cities missing from ``city_zips``, with their first and last load times."""
    rows_with_city = staged.filter(~is_missing("city"))
    raw_city_stats = rows_with_city.groupBy("city").agg(
        row_count(),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    cleaned = with_known_city(with_clean_city(raw_city_stats, city_rules), city_zips)
    return merge_unknown_cities(cleaned.filter(isnull("known_city")))


def merge_unknown_cities(city_stats: DataFrame) -> DataFrame:
    """Aggregate :func:`unknown_cities` results into one row per lower-case city."""
    return city_stats.groupBy(lower("city").alias("city")).agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def zip_agreement(
    staged: DataFrame, city_rules: DataFrame, city_zips: DataFrame
) -> DataFrame:
    """Count source zip codes per known city that are missing, match the lookup, or differ."""
    city_zip_counts = staged.groupBy("city", "zip_code").agg(row_count())
    city_zip_counts = city_zip_counts.withColumn("exported", normalise("zip_code"))
    cleaned = with_zip_from_lookup(
        with_clean_city(city_zip_counts, city_rules), city_zips
    )
    source_zip = col("exported")
    num_rows = col("row_count")
    matches_lookup = source_zip == lower(trim("zip_code"))
    per_city = cleaned.groupBy(fold_case("city").alias("city")).agg(
        F.min("zip_code").alias("zip_code"),
        total(when(source_zip.isNull(), num_rows)).alias("missing_rows"),
        total(when(matches_lookup, num_rows)).alias("agreeing_rows"),
        total(when(~matches_lookup, num_rows)).alias("differing_rows"),
        count_distinct(source_zip).alias("distinct_zips"),
    )
    # Filter after aggregating so predicate pushdown does not move rule matching into the scan.
    return per_city.filter(all_not_null("zip_code"))
