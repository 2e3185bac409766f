"""Repairs and migrations of the production table.

Each job writes the table once, as a new version. The version is committed only if no rows were
lost or duplicated and no other job has modified the table since it was read.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnull

from orderlens.errors import reconcile
from orderlens.plans import cities, updates
from orderlens.schemas import (
    CITY_ZIPS_SCHEMA,
    DATE_COLUMNS,
    PRICE_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCTION_SCHEMA,
    require_schema,
)
from orderlens.sources.tables import Check
from orderlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh_columns(
    warehouse: Warehouse, staged: DataFrame, columns: Sequence[str] = PRODUCT_COLUMNS
) -> DataFrame:
    """Overwrite ``columns`` from staging; return the updated table with ``was_matched``."""
    version, orders = _read_production(warehouse)
    updated_df = updates.with_staged_values(orders, staged, columns)
    return warehouse.production.replace_flagged(
        updated_df, "was_matched", _row_count_check(orders), version
    )


def backfill_order_dates(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Backfill null order dates from staging; return the updated table with ``backfilled``."""
    version, orders = _read_production(warehouse)
    updated_df = updates.backfill_column(orders, staged, "order_date")
    count_exprs = count("*"), count_if(isnull("order_date"))

    def check_backfill_counts(stored_df: DataFrame) -> None:
        rows_before, nulls_before = orders.agg(*count_exprs).first()
        rows_after, nulls_after, backfilled_count = stored_df.agg(
            *count_exprs, count_if("backfilled")
        ).first()
        reconcile("production rows", rows_after, rows_before)
        reconcile("filled dates", nulls_before - nulls_after, backfilled_count)
        log.info(
            "orders without a date: %d before, %d after", nulls_before, nulls_after
        )

    production = warehouse.production
    return production.replace_flagged(
        updated_df, "backfilled", check_backfill_counts, version
    )


def fill_zip_codes(warehouse: Warehouse, city_zips: DataFrame) -> DataFrame:
    """Assign one zip code per city in the lookup; return the updated table with ``mapped``.

    The applied lookup table is saved to ``lookup.city_zips``, and cities with multiple zip codes
    are reported in ``reports.zip_conflicts``.
    """
    version, orders = _read_production(warehouse)
    lookup = warehouse.snapshots("lookup.city_zips", CITY_ZIPS_SCHEMA).replace(
        city_zips
    )
    if conflict_count := warehouse.save(
        "reports.zip_conflicts", cities.zip_conflicts(lookup)
    ).count():
        log.warning(
            "%d cities are listed with several zip codes; the smallest is used",
            conflict_count,
        )
    updated_df = updates.with_mapped_zips(orders, lookup)
    return warehouse.production.replace_flagged(
        updated_df, "mapped", _row_count_check(orders), version
    )


def reset_prices(warehouse: Warehouse, since: datetime | None = None) -> DataFrame:
    """Null both prices in rows created at or after ``since`` (default: all); return the table."""
    version, orders = _read_production(warehouse)
    updated_df = updates.nullify_prices(orders, since)
    return warehouse.production.replace(updated_df, _row_count_check(orders), version)


def back_up_production(warehouse: Warehouse, name: str) -> DataFrame:
    """Copy the production table's schema and rows to ``backup.NAME``, which must not exist.

    The backup keeps the version number of its source.
    """
    version = warehouse.production.version()
    orders = warehouse.production.read(version)
    backup_table = warehouse.snapshots(f"backup.{name}", orders.schema)
    return backup_table.write_once(orders, _row_count_check(orders), version)


def narrow_column_types(warehouse: Warehouse, backup_name: str) -> DataFrame:
    """Migrate a legacy table (timestamps, wide price types, audit columns) to the current schema.

    The production table is backed up first, and the migration runs against that backup. Rows whose
    prices overflow are written in full to ``quarantine.oversized_prices``. The result replaces the
    table only if row counts and non-null date and price counts reconcile. Returns the new table.

    Backups are never overwritten. An interrupted job reuses its backup if that still holds the
    current version.
    """
    version = warehouse.production.version()
    backup_df = _get_or_create_backup(warehouse, version, backup_name)
    fits_schema = updates.fits_production_schema()
    rejected_count = _quarantine_oversized_prices(warehouse, backup_df)
    count_exprs = [count(name) for name in (*DATE_COLUMNS, *PRICE_COLUMNS)]

    def check_migration_counts(migrated_df: DataFrame) -> None:
        migrated_count, *non_null_counts = migrated_df.agg(
            count("*"), *count_exprs
        ).first()
        reconcile(
            "converted and rejected rows",
            migrated_count + rejected_count,
            backup_df.count(),
        )
        reconcile(
            "dates and prices",
            non_null_counts,
            list(backup_df.filter(fits_schema).agg(*count_exprs).first()),
        )

    return warehouse.production.replace(
        updates.narrow_to_production_schema(backup_df), check_migration_counts, version
    )


def repair_production(
    warehouse: Warehouse,
    staged: DataFrame,
    city_zips: DataFrame,
    repairs: Collection[str] = updates.REPAIRS,
    since: datetime | None = None,
) -> DataFrame:
    """Back up the production table and apply all ``repairs`` in a single new version.

    The backup is ``backup.before_repair_N``, where N is the source version, and is reused after an
    interrupted run. A table with the legacy schema is also migrated. Null counts for dates and
    prices are logged before and after. Returns the updated table with ``changed_columns``.
    """
    if unknown_repairs := set(repairs) - set(updates.REPAIRS):
        raise ValueError(f"no such repair: {', '.join(sorted(unknown_repairs))}")
    production = warehouse.production
    version, rejected_count = production.version(), 0
    orders = backup_df = _get_or_create_backup(
        warehouse, version, f"before_repair_{version}"
    )
    if backup_df.schema.simpleString() != PRODUCTION_SCHEMA.simpleString():
        orders, rejected_count = updates.narrow_to_production_schema(
            backup_df
        ), _quarantine_oversized_prices(warehouse, backup_df)
    monitored_columns = ("order_date", *PRICE_COLUMNS)
    count_exprs = [count("*"), *[count_if(isnull(name)) for name in monitored_columns]]

    def check_row_count(stored_df: DataFrame) -> None:
        (rows_before, *nulls_before), (rows_after, *nulls_after) = (
            df.agg(*count_exprs).first() for df in (backup_df, stored_df)
        )
        reconcile(
            "repaired and rejected rows", rows_after + rejected_count, rows_before
        )
        for null_stats in zip(monitored_columns, nulls_before, nulls_after):
            log.info("rows without %s: %d before, %d after", *null_stats)

    flag_col = "changed_columns"
    # An empty string cannot be used as a partition value.
    repaired_df = updates.apply_repairs(
        orders, staged, city_zips, repairs, since
    ).replace("", "none", flag_col)
    return production.replace_flagged(
        repaired_df, flag_col, check_row_count, version
    ).replace("none", "", flag_col)


def _get_or_create_backup(warehouse: Warehouse, version: int, name: str) -> DataFrame:
    """Return the backup of this version, creating it unless an interrupted run already did."""
    if warehouse.snapshots(f"backup.{name}", PRODUCTION_SCHEMA).has(version):
        return warehouse.read(f"backup.{name}")
    return back_up_production(warehouse, name)


def _quarantine_oversized_prices(warehouse: Warehouse, legacy_df: DataFrame) -> int:
    oversized_df = legacy_df.filter(~updates.fits_production_schema())
    return warehouse.save("quarantine.oversized_prices", oversized_df).count()


def _read_production(warehouse: Warehouse) -> tuple[int, DataFrame]:
    version = warehouse.production.version()
    orders = warehouse.production.read(version)
    require_schema(orders, PRODUCTION_SCHEMA, "production")
    return version, orders


def _row_count_check(orders: DataFrame) -> Check:
    return lambda stored_df: reconcile("stored rows", stored_df.count(), orders.count())
