"""Updates to the production table, each expressed as the full updated table."""

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    greatest,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from orderlens.functions.dates import utc_timestamp_literal
from orderlens.functions.keys import MATCH_KEY, match_key
from orderlens.functions.text import all_not_null, fold_case, join_matching_names
from orderlens.operators.joins import (
    find_skewed_key_hashes,
    join_lookup,
    join_salted,
    update_from,
    update_where,
)
from orderlens.operators.numbering import NumberedRows
from orderlens.operators.ranking import first_row_per_key
from orderlens.operators.repeats import (
    build_duplicate_bloom_filter,
    split_by_bloom_filter,
)
from orderlens.plans.cities import build_zip_lookup
from orderlens.plans.cleaning import to_production_rows, clean_columns
from orderlens.schemas import (
    DETAIL_COLUMNS,
    PRICE_TYPE,
    PRICE_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCTION_SCHEMA,
)

REPAIRS = ("order-dates", "products", "prices", "zip-codes")


def with_staged_values(
    orders: DataFrame, staged: DataFrame, columns: Sequence[str] = PRODUCT_COLUMNS
) -> DataFrame:
    """Update ``columns`` from each order's latest staged row and add a ``was_matched`` flag."""
    latest_first = [desc("loaded_at"), *[asc_nulls_last(name) for name in columns]]
    latest_rows = first_row_per_key(
        _filter_keyed_rows(staged), MATCH_KEY, latest_first
    ).select(*MATCH_KEY, *columns)
    return update_from(
        orders, clean_columns(latest_rows, columns), match_key(), "was_matched"
    )


def backfill_column(
    orders: DataFrame, staged: DataFrame, column: str = "order_date"
) -> DataFrame:
    """Fill nulls in ``column`` from the latest valid staged value and add a ``backfilled`` flag."""
    valid_first = [isnull(column), desc("loaded_at"), column]
    latest_rows = first_row_per_key(
        clean_columns(_filter_keyed_rows(staged), [column]), MATCH_KEY, valid_first
    )
    fill_values = latest_rows.select(*MATCH_KEY, column).filter(all_not_null(column))
    return update_from(
        orders, fill_values, match_key(), "backfilled", where=isnull(column)
    )


def with_mapped_zips(orders: DataFrame, city_zips: DataFrame) -> DataFrame:
    """Overwrite zip codes for cities in the lookup table and add a ``mapped`` flag."""
    join_keys = {"city_key": fold_case("city")}
    return update_from(
        orders, build_zip_lookup(city_zips), join_keys, "mapped", join=join_lookup
    )


def nullify_prices(orders: DataFrame, since: datetime | None = None) -> DataFrame:
    """Set both prices to null in rows created at or after ``since`` (all rows if None)."""
    is_affected = (
        None if since is None else col("created_at") >= utc_timestamp_literal(since)
    )
    return update_where(orders, dict.fromkeys(PRICE_COLUMNS, lit(None)), is_affected)


def apply_repairs(
    orders: DataFrame,
    staged: DataFrame,
    city_zips: DataFrame,
    repairs: Collection[str] = REPAIRS,
    since: datetime | None = None,
) -> DataFrame:
    """Apply the named ``repairs`` and list each row's modified columns in ``changed_columns``.

    Products and prices come from the same staged row. Prices are refreshed only in rows created
    at or after ``since`` (all rows if None), and become null if such a row has no staged match.
    """
    staged_columns = [*PRODUCT_COLUMNS, *PRICE_COLUMNS]
    before = col("before")
    repairable_columns = ["order_date", *staged_columns, "zip_code"]
    df = orders.withColumn("before", struct(*repairable_columns))
    if "products" in repairs or "prices" in repairs:
        df = with_staged_values(nullify_prices(df), staged, staged_columns)
        is_affected = (
            lit(True)
            if since is None
            else col("created_at") >= utc_timestamp_literal(since)
        )
        should_restore_prices = ~(is_affected & ("prices" in repairs)).eqNullSafe(True)
        df = update_where(
            df, {c: before[c] for c in PRICE_COLUMNS}, should_restore_prices
        )
    if "products" not in repairs:
        df = update_where(df, {c: before[c] for c in PRODUCT_COLUMNS})
    if "order-dates" in repairs:
        df = backfill_column(df, staged)
    if "zip-codes" in repairs:
        df = with_mapped_zips(df, city_zips)
    changed_columns = join_matching_names(
        {c: ~before[c].eqNullSafe(col(c)) for c in repairable_columns}
    )
    return df.select(*orders.columns, changed_columns.alias("changed_columns"))


def compute_key_counts(orders: DataFrame) -> DataFrame:
    """Return the row ``count`` and maximum id (``last_id``) per key, as input to a merge."""
    grouped = orders.withColumns(match_key()).groupBy(*MATCH_KEY)
    return grouped.agg(count("*").alias("count"), F.max("id").alias("last_id"))


def build_shared_key_filter(key_counts: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Build a Bloom filter of keys on both sides of a merge, so other rows can skip the joins."""
    all_keys = key_counts.select(*MATCH_KEY).union(
        _filter_keyed_rows(cleaned).select(*MATCH_KEY)
    )
    return build_duplicate_bloom_filter(all_keys, xxhash64(*MATCH_KEY))


def update_matched_orders(
    orders: DataFrame,
    key_counts: DataFrame,
    cleaned: DataFrame,
    bloom_filter: DataFrame,
) -> DataFrame:
    """Update each order's detail columns from its matching cleaned row (a merge's update step).

    ``key_counts`` is the result of :func:`compute_key_counts` for ``orders``, and ``bloom_filter``
    is the materialised result of :func:`build_shared_key_filter`. Ids, keys and creation times are
    preserved. ``merge_action`` is ``updated`` or ``kept``.
    """
    candidates, unmatched = _split_by_shared_keys(orders, bloom_filter)
    updates = _filter_keyed_rows(
        _split_by_shared_keys(cleaned, bloom_filter)[0]
    ).select(*MATCH_KEY, *DETAIL_COLUMNS)
    join = partial(
        join_salted, hot=find_skewed_key_hashes(key_counts, xxhash64(*MATCH_KEY))
    )
    joined = update_from(candidates, updates, match_key(), "matched", join=join)
    return joined.unionByName(unmatched.withColumn("matched", lit(False))).select(
        *orders.columns,
        when(col("matched"), "updated").otherwise("kept").alias("merge_action")
    )


def build_order_inserts(
    key_counts: DataFrame,
    cleaned: DataFrame,
    bloom_filter: DataFrame,
    first_id: int,
    created_at: datetime | None = None,
) -> NumberedRows:
    """Assign ids to cleaned rows whose non-null key is not in the table (a merge's insert step)."""
    candidates, new_rows = map(
        _filter_keyed_rows, _split_by_shared_keys(cleaned, bloom_filter)
    )
    unmatched = candidates.join(key_counts, list(MATCH_KEY), "left_anti").unionByName(
        new_rows
    )
    inserts, insert_count = to_production_rows(unmatched, created_at, first_id)
    return NumberedRows(
        inserts.withColumn("merge_action", lit("inserted")), insert_count
    )


def fits_production_schema() -> Column:
    """Check whether both prices of a row with wider types fit the production decimal type."""
    upper_bound = 10 ** (PRICE_TYPE.precision - PRICE_TYPE.scale)
    return greatest(*[F.abs(name) for name in PRICE_COLUMNS], lit(0)) < upper_bound


def narrow_to_production_schema(df: DataFrame) -> DataFrame:
    """Cast to the production schema, dropping overflowing rows, times of day and audit columns."""
    columns = [col(field.name).cast(field.dataType) for field in PRODUCTION_SCHEMA]
    return df.filter(fits_production_schema()).select(*columns)


def _filter_keyed_rows(rows: DataFrame) -> DataFrame:
    return rows.withColumns(match_key()).filter(all_not_null(*MATCH_KEY))


def _split_by_shared_keys(
    rows: DataFrame, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return split_by_bloom_filter(rows, xxhash64(*match_key().values()), bloom_filter)
