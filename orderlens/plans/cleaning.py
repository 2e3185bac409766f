"""Transform raw staged strings into clean, typed orders.

Whole rows are deduplicated once, and every column is then cleaned in the same pass. The table is
shuffled only once, and no output row mixes values from different staged rows.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    lit,
    lower,
    raise_error,
    struct,
    trim,
    when,
    xxhash64,
)

from orderlens.functions.dates import parse_date, utc_timestamp_literal
from orderlens.functions.keys import (
    MATCH_KEY,
    match_key,
    missing_key_flag,
    order_dedup_key,
)
from orderlens.functions.labels import (
    clean_discount_code,
    clean_order_status,
    clean_payment_method,
)
from orderlens.functions.numbers import parse_money, parse_quantity
from orderlens.functions.text import blank_to_null, all_not_null, is_missing, normalise
from orderlens.operators.joins import join_salted
from orderlens.operators.numbering import NumberedRows, add_sequential_id
from orderlens.operators.ranking import first_row_per_key
from orderlens.operators.repeats import (
    build_duplicate_bloom_filter,
    split_by_bloom_filter,
)
from orderlens.plans.cities import with_clean_city, with_zip_from_lookup
from orderlens.schemas import (
    DATE_COLUMNS,
    KEY_COLUMNS,
    ORDER_COLUMNS,
    PRICE_COLUMNS,
    PRODUCT_COLUMNS,
)

# Maps each column to a function that takes the column name and returns its cleaning expression.
Cleaners = Mapping[str, Callable[[str], Column]]

# Columns that are converted to another type, so parsing can fail.
PARSERS = {
    **dict.fromkeys(DATE_COLUMNS, parse_date),
    "quantity": parse_quantity,
    **dict.fromkeys(PRICE_COLUMNS, parse_money),
}

# Columns cleaned using only their own value. City and zip code need lookup tables.
CLEANERS = {
    **dict.fromkeys((*KEY_COLUMNS, *PRODUCT_COLUMNS), blank_to_null),
    **PARSERS,
    "discount_code": clean_discount_code,
    "payment_method": clean_payment_method,
    "order_status": clean_order_status,
}


def clean_orders(
    staged: DataFrame,
    city_rules: DataFrame,
    city_zips: DataFrame,
    *,
    extra_keys: Sequence[str] = (),
    cleaners: Cleaners = CLEANERS,
    repeats: DataFrame | None = None,
) -> DataFrame:
    """Return one clean row per order, with audit columns ``loaded_at`` and ``data_quality_flags``.

    Unparseable values become null and their rows are kept. Pass custom ``cleaners`` to change how
    columns are parsed, such as :func:`get_strict_cleaners` or a date parser with more formats. For
    exports with one row per line item, pass the item's column in ``extra_keys``.

    If ``repeats`` is a materialised Bloom filter from :func:`build_duplicate_order_filter`, orders
    staged only once skip the shuffle, at the cost of an extra scan.
    """
    extra_key_exprs = {f"_{name}": normalise(name) for name in extra_keys}
    keyed = staged.withColumns(extra_key_exprs)
    if repeats is None:
        deduplicated = latest_versions(keyed, within=list(extra_key_exprs))
    else:
        possible_duplicates, unique_rows = split_by_bloom_filter(
            keyed, xxhash64(order_dedup_key()), repeats
        )
        deduplicated = latest_versions(
            possible_duplicates, within=list(extra_key_exprs)
        ).unionByName(unique_rows)
    cleaned = clean_values(
        deduplicated.drop(*extra_key_exprs), city_rules, city_zips, cleaners
    )
    return cleaned.withColumn("data_quality_flags", missing_key_flag())


def build_duplicate_order_filter(staged: DataFrame) -> DataFrame:
    """Build a Bloom filter of the orders that were staged more than once."""
    return build_duplicate_bloom_filter(staged, xxhash64(order_dedup_key()))


def clean_order_lines(
    staged: DataFrame, city_rules: DataFrame, city_zips: DataFrame
) -> DataFrame:
    """Return one clean row per order and product, with its ``loaded_at``.

    Only orders with multiple distinct non-null products are split by product, with null forming
    its own line. Otherwise, a row without a product is another version of the order's only line.
    """
    product = normalise("product_id")
    keyed = staged.withColumns(match_key())
    product_counts = keyed.groupBy(*MATCH_KEY).agg(
        count_distinct(product).alias("_products")
    )
    joined = join_salted(keyed, product_counts.filter(col("_products") > 1), MATCH_KEY)
    lines = joined.select(
        *staged.columns, when(all_not_null("_products"), product).alias("_line")
    )
    deduplicated = latest_versions(lines, within=["_line"]).drop("_line")
    return clean_values(deduplicated, city_rules, city_zips)


def latest_versions(
    staged: DataFrame, texts: Sequence[str] = ORDER_COLUMNS, within: Sequence[str] = ()
) -> DataFrame:
    """Return the most recently loaded row for each order, unchanged.

    ``texts`` names the 15 staged columns. Ties are broken by sorting on them in ascending order,
    so the result is independent of row order and batching. Columns in ``within`` extend the
    deduplication key.
    """
    newest_first = [desc("loaded_at"), *[asc_nulls_last(name) for name in texts]]
    # Explode a one-element array to block constraint propagation from the key's 15 source columns.
    # Otherwise the optimiser infers 2^15 constraints once a later step copies or renames them.
    keyed = staged.withColumn("_identity", explode(array(order_dedup_key(texts))))
    return first_row_per_key(keyed, ["_identity", *within], newest_first).drop(
        "_identity"
    )


def clean_values(
    staged: DataFrame,
    city_rules: DataFrame,
    city_zips: DataFrame,
    cleaners: Cleaners = CLEANERS,
) -> DataFrame:
    """Clean the 15 order columns of every row, looking up the zip code from the cleaned city."""
    cleaned = clean_columns(staged, list(cleaners), cleaners)
    return with_zip_from_lookup(with_clean_city(cleaned, city_rules), city_zips)


def clean_columns(
    staged: DataFrame, columns: Sequence[str], cleaners: Cleaners = CLEANERS
) -> DataFrame:
    """Replace the given columns with their cleaned values."""
    return staged.withColumns({name: cleaners[name](name) for name in columns})


def get_strict_cleaners() -> Cleaners:
    """Return the default cleaners, but fail the job on an unparseable date, quantity or price."""

    def parse_or_fail(column: str) -> Column:
        parse_error = raise_error(concat(lit(f"unreadable {column}: "), col(column)))
        return coalesce(PARSERS[column](column), when(~is_missing(column), parse_error))

    return CLEANERS | dict.fromkeys(PARSERS, parse_or_fail)


def select_with_raw_copies(staged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the keys and ``columns``, with a ``raw_NAME`` copy of each column to be cleaned."""
    raw_copies = [col(name).alias(f"raw_{name}") for name in columns]
    return staged.select(*KEY_COLUMNS, *raw_copies, *columns)


def is_unparseable(column: str) -> Column:
    """Return whether a date, quantity or price is present but cannot be parsed."""
    return ~is_missing(column) & PARSERS[column](column).isNull()


def aggregate_key_pairs(staged: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by trimmed, case-insensitive id pair, keeping the smallest spelling of each pair.

    Blank and null ids stay distinct. The lower-case pair is included as the ``MATCH_KEY`` columns.
    """
    trimmed_keys = [trim(name).alias(name) for name in KEY_COLUMNS]
    return (
        staged.withColumns(
            {key: lower(value) for key, value in zip(MATCH_KEY, trimmed_keys)}
        )
        .groupBy(xxhash64(*MATCH_KEY).alias("_hash"), *MATCH_KEY)
        .agg(F.min(struct(*trimmed_keys)).alias("_pair"), *aggregates)
        .select("_pair.*", "*")
        .drop("_hash", "_pair")
    )


def count_expected_lines(staged: DataFrame) -> int:
    """Return the expected row count of :func:`clean_order_lines` using only aggregation."""
    product = normalise("product_id")
    product_count = count_distinct(product)
    has_null_product = F.max(product.isNull().cast("int"))
    line_count = (
        when(product_count > 1, product_count + has_null_product)
        .otherwise(1)
        .alias("lines")
    )
    return (
        staged.groupBy(order_dedup_key()).agg(line_count).agg(F.sum("lines")).first()[0]
        or 0
    )


def number_key_pairs(staged: DataFrame) -> DataFrame:
    """Assign each key pair a deterministic, gapless ``id`` in key order."""
    return add_sequential_id(
        aggregate_key_pairs(staged), "id", order_by=MATCH_KEY
    ).rows.drop(*MATCH_KEY)


def to_production_rows(
    cleaned: DataFrame, created_at: datetime | None = None, first_id: int = 1
) -> NumberedRows:
    """Apply the production schema: add a gapless ``id`` and ``created_at``, drop audit columns."""
    rows, count = add_sequential_id(
        cleaned.select(*ORDER_COLUMNS), "id", start=first_id
    )
    return NumberedRows(
        rows.withColumn("created_at", utc_timestamp_literal(created_at)), count
    )
