"""Data quality checks for incomplete, unparseable, duplicate and changed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    signum,
    split,
    struct,
    when,
)

from orderlens.functions.keys import (
    MATCH_KEY,
    is_missing_key,
    match_key,
    missing_key_flag,
    order_dedup_key,
)
from orderlens.functions.labels import ORDER_STATUSES, PAYMENT_METHODS, is_one_of
from orderlens.functions.measures import row_count, total
from orderlens.functions.text import all_not_null, fold_case, join_matching_names
from orderlens.operators.joins import (
    is_broadcastable,
    join_salted,
    add_exists_flags,
    prefilter_by_key_hash,
)
from orderlens.plans.cities import with_known_city
from orderlens.plans.cleaning import PARSERS, clean_columns, is_unparseable
from orderlens.schemas import DATE_COLUMNS, DETAIL_COLUMNS, KEY_COLUMNS, ORDER_COLUMNS


def flag_missing_key_rows(staged: DataFrame) -> DataFrame:
    """Return each row's trimmed ids and load time, with a flag naming the first missing id."""
    keys = clean_columns(staged.select(*KEY_COLUMNS, "loaded_at"), KEY_COLUMNS)
    return keys.withColumn("data_quality_flags", missing_key_flag())


def compute_daily_load_quality(staged: DataFrame) -> DataFrame:
    """Count all rows per load day, and those lacking a key, a valid order date or a valid total."""
    return (
        clean_columns(staged, ["order_date", "total_price"])
        .groupBy(col("loaded_at").cast("date").alias("load_day"))
        .agg(
            row_count(),
            count_if(is_missing_key()).alias("missing_key_rows"),
            count_if(isnull("order_date")).alias("no_date_rows"),
            count_if(isnull("total_price")).alias("no_total_rows"),
        )
    )


def with_failing_columns(staged: DataFrame) -> DataFrame:
    """Add ``failing_columns``, listing the date, quantity and price columns that fail to parse."""
    failing_columns = join_matching_names(
        {name: is_unparseable(name) for name in PARSERS}
    )
    return staged.withColumn("failing_columns", failing_columns)


def explode_invalid_values(rejected: DataFrame) -> DataFrame:
    """Explode ``failing_columns`` into one row per unparseable value."""
    column_name = col("column_name")
    raw_value = coalesce(
        *[when(column_name == column, col(column)) for column in PARSERS]
    )
    return (
        rejected.withColumn("column_name", explode(split("failing_columns", ",")))
        .filter(column_name != "")
        .select(*KEY_COLUMNS, "loaded_at", column_name, raw_value.alias("bad_value"))
    )


def find_key_conflicts(staged: DataFrame) -> DataFrame:
    """Find duplicate order keys in staging and the columns in which their rows conflict.

    Duplicate keys are found on a narrow projection first, so only their rows are compared. A
    column conflicts if its min and max differ or it is null in only some versions. This avoids
    collecting an order's versions into an unbounded list.
    """
    keyed = staged.withColumns(match_key()).filter(all_not_null(*MATCH_KEY))
    duplicate_keys = (
        keyed.groupBy(*MATCH_KEY)
        .agg(row_count(), count_distinct("loaded_at").alias("load_count"))
        .filter(col("row_count") > 1)
    )

    def has_conflict(column: str) -> Column:
        return (F.min(column) != F.max(column)) | count(column).between(
            1, count("*") - 1
        )

    return (
        join_salted(
            keyed.select(*MATCH_KEY, *DETAIL_COLUMNS),
            duplicate_keys,
            MATCH_KEY,
            "inner",
        )
        .distinct()
        .groupBy(*duplicate_keys.columns)
        .agg(
            count("*").alias("version_count"),
            join_matching_names({c: has_conflict(c) for c in DETAIL_COLUMNS}).alias(
                "conflicting_columns"
            ),
        )
        .withColumnsRenamed(dict(zip(MATCH_KEY, KEY_COLUMNS)))
    )


def landing_verdicts(landing: DataFrame, staged: DataFrame) -> DataFrame:
    """Classify each landing row with a ``verdict``: ``repeat``, ``no key``, ``changed`` or ``new``.

    An incoming batch is usually much smaller than staging. If it can be broadcast, staging is
    prefiltered so that only rows for the batch's orders are shuffled.
    """
    if is_broadcastable(landing):
        staged = prefilter_by_key_hash(staged, landing, order_dedup_key())
    comparison_columns = (
        struct(*ORDER_COLUMNS).alias("texts"),
        when(~is_missing_key(), array(*match_key().values())).alias("key"),
    )
    incoming = landing.select(*comparison_columns)
    existing = staged.select(*comparison_columns)
    flagged = add_exists_flags(
        incoming, existing, {"texts": "same_texts", "key": "same_key"}
    )
    verdict = (
        when(col("same_texts"), "repeat")
        .when(isnull("key"), "no key")
        .when(col("same_key"), "changed")
        .otherwise("new")
    )
    return flagged.select("texts.*", verdict.alias("verdict"))


def diff_against_backup(orders: DataFrame, backup: DataFrame) -> DataFrame:
    """Return the ids ``added``, ``removed`` or ``changed`` since a backup, with changed columns.

    The backup may use the older, wider types, so dates are compared by day and numbers by value.
    """

    def prepare_for_diff(df: DataFrame, alias: str) -> DataFrame:
        truncated = df.withColumns(
            {column: col(column).cast("date") for column in DATE_COLUMNS}
        )
        return truncated.select("id", struct(*ORDER_COLUMNS).alias(alias))

    current, previous = col("now"), col("then")
    changed_columns = join_matching_names(
        {c: ~current[c].eqNullSafe(previous[c]) for c in ORDER_COLUMNS}
    )
    change_kind = (
        when(previous.isNull(), "added")
        .when(current.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        prepare_for_diff(orders, "now")
        .join(prepare_for_diff(backup, "then"), "id", "full")
        .withColumn("change_kind", change_kind)
        .withColumn(
            "changed_columns", when(col("change_kind") == "changed", changed_columns)
        )
        .filter(~col("changed_columns").eqNullSafe(""))
        .select("id", "change_kind", "changed_columns")
    )


def run_acceptance_checks(orders: DataFrame, city_zips: DataFrame) -> DataFrame:
    """Run nine checks on the production table, returning a failed row count and pass flag for each."""
    row_checks = {
        "missing_key": is_missing_key(),
        "missing_order_date": isnull("order_date"),
        "missing_total_price": isnull("total_price"),
        "ships_before_order": col("ship_date") < col("order_date"),
        "sign_mismatch": signum("quantity") * signum("total_price") < 0,
        "unknown_status": ~is_one_of("order_status", ORDER_STATUSES),
        "unknown_payment_method": ~is_one_of("payment_method", PAYMENT_METHODS),
    }
    city_counts = orders.groupBy("city").agg(
        row_count(),
        *[count_if(condition).alias(name) for name, condition in row_checks.items()],
    )
    num_rows = col("row_count")
    is_unknown_city = isnotnull("city") & isnull("known_city")
    failure_counts = with_known_city(city_counts, city_zips).agg(
        *[total(name).alias(name) for name in row_checks],
        total(when(is_unknown_city, num_rows)).alias("unknown_city"),
    )
    duplicate_key_check = (
        orders.filter(~is_missing_key())
        .groupBy(*[fold_case(name) for name in KEY_COLUMNS])
        .agg(row_count())
        .agg(lit("repeated_key"), total(when(num_rows > 1, num_rows)))
    )
    return (
        failure_counts.unpivot([], failure_counts.columns, "check_name", "failed_rows")
        .union(duplicate_key_check)
        .withColumn("passed", col("failed_rows") == 0)
    )
