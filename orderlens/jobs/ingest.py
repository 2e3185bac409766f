"""Ingest exports into staging without data loss or duplicate loads."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlens.errors import DataQualityError, reconcile
from orderlens.functions.dates import utc_timestamp_literal
from orderlens.plans.quality import with_failing_columns
from orderlens.schemas import (
    LANDING_SCHEMA,
    ORDER_COLUMNS,
    STAGING_SCHEMA,
    require_schema,
)
from orderlens.sources import exports
from orderlens.sources.tables import AppendTable
from orderlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def import_exports(
    warehouse: Warehouse,
    export_dir: str,
    load_id: str,
    delivered_lines: int | None = None,
) -> None:
    """Load a batch of CSV exports into the landing table, quarantining malformed lines.

    ``delivered_lines`` is an optional line count from the source system to reconcile against.
    """
    lines = exports.read_lines(warehouse.spark, export_dir)
    import_lines(
        lines, warehouse.landing, warehouse.bad_lines, load_id, delivered_lines
    )


def import_lines(
    lines: DataFrame,
    target: AppendTable,
    quarantine: AppendTable,
    load_id: str,
    delivered_lines: int | None = None,
) -> None:
    """Append valid lines to ``target`` after reconciling the valid, malformed and skipped counts.

    Each line is classified and written once. The quarantine table is committed first, so any load
    present in ``target`` is complete.
    """
    if target.has(load_id):
        log.info("load %s is imported already", load_id)
        return
    with target.draft(exports.classify_lines(lines), split_by="verdict") as draft:
        line_statuses = target.spark.read.schema("verdict string").parquet(draft.path)
        status_counts = dict(line_statuses.groupBy("verdict").count().collect())
        expected_count = lines.count() if delivered_lines is None else delivered_lines
        reconcile("lines delivered", sum(status_counts.values()), expected_count)
        malformed_lines = target.read_folder(draft.child("verdict=bad"))
        quarantine.append(load_id, exports.bad_lines(malformed_lines))
        target.append(load_id, draft.child("verdict=good"))
    log.info("load %s: %s", load_id, status_counts)


def stage_exports(warehouse: Warehouse, export_dir: str, load_id: str) -> DataFrame:
    """Import and stage a batch of exports in one run; return the stored staging table.

    Uses a temporary landing table, which is deleted once the row counts reconcile so the batch is
    stored only once. If reconciliation fails, it is retained for inspection.
    """
    staging = warehouse.staging
    if staging.has(load_id):
        log.info("load %s is staged already", load_id)
        return staging.read()
    lines = exports.read_lines(warehouse.spark, export_dir)
    with _temporary_landing_table(staging) as landing:
        import_lines(lines, landing, warehouse.bad_lines, load_id)
        return _append_and_reconcile(staging, landing.read(), load_id, loaded_at=None)


def stage_delivery(
    warehouse: Warehouse, load_id: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Move a batch from the landing table to staging; return the stored staging table.

    The batch is dropped from the landing table only after all its rows are staged. The job is
    idempotent: rerunning after an interruption does not append duplicates.
    """
    staging = warehouse.staging
    staging.create()
    if not staging.has(load_id):
        _append_and_reconcile(
            staging, warehouse.landing.read(load_id), load_id, loaded_at
        )
    warehouse.landing.drop(load_id)
    return staging.read()


def load_staging(
    warehouse: Warehouse,
    landing_df: DataFrame,
    load_id: str,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Append raw landing rows to staging with a load timestamp; return the stored staging table.

    Rows are counted and loaded from a temporary snapshot, so concurrent source changes cannot
    bypass reconciliation. The snapshot is dropped if the counts match and retained for inspection
    otherwise. A ``load_id`` that is already staged is skipped.
    """
    staging = warehouse.staging
    staging.create()
    if staging.has(load_id):
        log.info("load %s is staged already", load_id)
        return staging.read()

    landing_df = landing_df.select(*ORDER_COLUMNS)
    require_schema(landing_df, LANDING_SCHEMA, "landing")
    with _temporary_landing_table(staging) as landing:
        return _append_and_reconcile(
            staging, landing.append(load_id, landing_df), load_id, loaded_at
        )


def quarantine_bad_values(
    warehouse: Warehouse, staged: DataFrame, strict: bool = False
) -> DataFrame:
    """Quarantine staged rows with unparseable dates or numbers; return the rejected rows.

    Valid rows are written to ``staging.accepted_orders``. Rejected rows are written in full, with
    their ``failing_columns``, to ``quarantine.unreadable_orders``. With ``strict``, any
    unparseable value fails the job before any table is written.
    """
    require_schema(staged, STAGING_SCHEMA, "staging")
    accepted_table = warehouse.snapshots("staging.accepted_orders", STAGING_SCHEMA)
    failing_columns = col("failing_columns")
    flagged_df = with_failing_columns(staged).replace("", "none", "failing_columns")

    def check_row_count(stored_df: DataFrame) -> None:
        reconcile(
            "accepted and rejected rows",
            stored_df.count() + rejected_df.count(),
            staged.count(),
        )

    with accepted_table.draft(flagged_df, split_by="failing_columns") as draft:
        invalid_df = warehouse.spark.read.schema(flagged_df.schema).parquet(draft.path)
        invalid_df = invalid_df.filter(failing_columns != "none")
        if strict and (invalid_count := invalid_df.count()):
            raise DataQualityError(
                f"{invalid_count} staged rows have an unreadable date or number"
            )
        rejected_df = warehouse.save("quarantine.unreadable_orders", invalid_df)
        accepted_table.replace(draft.child("failing_columns=none"), check_row_count)
    return rejected_df


@contextmanager
def _temporary_landing_table(staging: AppendTable) -> Iterator[AppendTable]:
    with staging.folder.child("_landing").private_child(keep_on_error=True) as temp_dir:
        yield AppendTable(staging.spark, temp_dir.path, LANDING_SCHEMA)


def _append_and_reconcile(
    staging: AppendTable, batch_df: DataFrame, load_id: str, loaded_at: datetime | None
) -> DataFrame:
    existing_count = staging.read().count()
    batch_count = batch_df.count()
    staging.append(
        load_id,
        batch_df.withColumn("loaded_at", utc_timestamp_literal(loaded_at)),
        lambda stored_df: reconcile("rows of the load", stored_df.count(), batch_count),
    )
    staged = staging.read()
    reconcile("staged rows", staged.count(), existing_count + batch_count)
    log.info(
        "load %s added %d rows to the %d in staging",
        load_id,
        batch_count,
        existing_count,
    )
    return staged
