"""Build the production table from staging, by full refresh or upsert."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from orderlens.errors import DataQualityError, reconcile
from orderlens.functions.keys import is_missing_key
from orderlens.plans import cleaning, legacy, quality, updates
from orderlens.schemas import PRODUCTION_SCHEMA, STAGING_SCHEMA, require_schema
from orderlens.session import limit_task_size
from orderlens.sources.scratch import workspace
from orderlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish_orders(
    warehouse: Warehouse,
    staged: DataFrame,
    city_rules: DataFrame,
    city_zips: DataFrame,
    *,
    cleaners: cleaning.Cleaners = cleaning.CLEANERS,
    created_at: datetime | None = None,
) -> DataFrame:
    """Replace the production table with the cleaned staging data; return the stored table."""
    require_schema(staged, STAGING_SCHEMA, "staging")
    cleaned_df = cleaning.clean_orders(staged, city_rules, city_zips, cleaners=cleaners)
    production_df, expected_count = cleaning.to_production_rows(cleaned_df, created_at)
    return _replace_production(warehouse, production_df, expected_count)


def publish_orders_as_written(
    warehouse: Warehouse,
    staged: DataFrame,
    city_rules: DataFrame,
    city_zips: DataFrame,
    *,
    created_at: datetime | None = None,
) -> DataFrame:
    """Like :func:`publish_orders`, but using the legacy rules, which keep one row per key pair."""
    require_schema(staged, STAGING_SCHEMA, "staging")
    cleaned_df = legacy.clean_orders_as_written(staged, city_rules, city_zips)
    production_df, _ = cleaning.to_production_rows(cleaned_df, created_at)
    return _replace_production(
        warehouse, production_df, cleaning.aggregate_key_pairs(staged).count()
    )


def publish_order_lines(
    warehouse: Warehouse, staged: DataFrame, city_rules: DataFrame, city_zips: DataFrame
) -> DataFrame:
    """Replace ``production.clean_order_lines``, which keeps every line item of an order."""
    require_schema(staged, STAGING_SCHEMA, "staging")
    return warehouse.save(
        "production.clean_order_lines",
        cleaning.clean_order_lines(staged, city_rules, city_zips),
        lambda stored_df: reconcile(
            "order lines", stored_df.count(), cleaning.count_expected_lines(staged)
        ),
    )


def merge_orders(
    warehouse: Warehouse,
    staged: DataFrame,
    city_rules: DataFrame,
    city_zips: DataFrame,
    *,
    created_at: datetime | None = None,
) -> DataFrame:
    """Upsert cleaned staged orders into the production table, preserving existing ids.

    Cleaned rows with an incomplete merge key can never be matched and are written to
    ``quarantine.keyless_orders``. Returns the merged rows with their pre-merge ``published_id``
    and a ``merge_action`` of ``kept``, ``updated`` or ``inserted``.
    """
    version = warehouse.production.version()
    target_df = warehouse.production.read(version)
    require_schema(staged, STAGING_SCHEMA, "staging")
    require_schema(target_df, PRODUCTION_SCHEMA, "production")

    def check_ids_and_row_count(stored_df: DataFrame) -> None:
        reconcile(
            "merged rows", require_unique_ids(stored_df), existing_count + insert_count
        )

    spark = warehouse.spark
    production = warehouse.production
    with workspace(spark) as materialize, limit_task_size(spark, staged.count()):
        duplicate_filter = materialize(cleaning.build_duplicate_order_filter(staged))
        cleaned_df = materialize(
            cleaning.clean_orders(
                staged, city_rules, city_zips, repeats=duplicate_filter
            )
        )
        warehouse.save("quarantine.keyless_orders", cleaned_df.filter(is_missing_key()))
        key_counts = materialize(updates.compute_key_counts(target_df))
        existing_count, max_id = (
            key_counts.agg(F.sum("count"), F.max("last_id")).fillna(0).first()
        )
        with limit_task_size(spark, existing_count):
            shared_key_filter = materialize(
                updates.build_shared_key_filter(key_counts, cleaned_df)
            )
            inserts_df, insert_count = updates.build_order_inserts(
                key_counts, cleaned_df, shared_key_filter, max_id + 1, created_at
            )
            upserted_df = updates.update_matched_orders(
                target_df, key_counts, cleaned_df, shared_key_filter
            ).unionByName(inserts_df)
            merged_df = production.replace_flagged(
                upserted_df, "merge_action", check_ids_and_row_count, version
            )
    log.info(
        "merged into %d published rows and inserted %d", existing_count, insert_count
    )
    published_id = when(col("merge_action") != "inserted", col("id")).alias(
        "published_id"
    )
    return merged_df.select(*PRODUCTION_SCHEMA.names, published_id, "merge_action")


def validate_production(orders: DataFrame, city_zips: DataFrame) -> DataFrame:
    """Enforce the schema and primary key constraint, then return the acceptance check results."""
    require_schema(orders, PRODUCTION_SCHEMA, "production")
    require_unique_ids(orders)
    return quality.run_acceptance_checks(orders, city_zips)


def require_unique_ids(orders: DataFrame) -> int:
    """Raise unless every ``id`` is non-null and unique; return the row count."""
    row_count, id_count = orders.agg(count("*"), count_distinct("id")).first()
    if row_count != id_count:
        raise DataQualityError(
            f"id must be filled and unique, but {row_count} rows have {id_count} ids"
        )
    return row_count


def _replace_production(
    warehouse: Warehouse, df: DataFrame, expected_count: int
) -> DataFrame:
    """Create the namespace and table if missing, and publish after validating the row count."""

    def check_row_count(stored_df: DataFrame) -> None:
        row_count, date_count = stored_df.agg(count("*"), count("order_date")).first()
        reconcile("production rows", row_count, expected_count)
        log.info(
            "publishing %d orders, %d without an order date",
            row_count,
            row_count - date_count,
        )

    warehouse.production.create()
    return warehouse.production.replace(df, check_row_count)
