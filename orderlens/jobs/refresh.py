"""Restartable end-to-end jobs, from order ingestion to dashboard metrics."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from orderlens.errors import reconcile
from orderlens.functions.keys import order_dedup_key
from orderlens.jobs.ingest import stage_delivery
from orderlens.jobs.publish import merge_orders, publish_orders
from orderlens.jobs.reporting import refresh_dashboard
from orderlens.plans.dashboard import dashboard_figures, with_previous_revenue
from orderlens.sources.warehouse import Warehouse
from orderlens.streaming.imports import start_import


def refresh_from_exports(
    spark: SparkSession,
    exports_dir: str,
    warehouse_dir: str,
    city_rules: DataFrame,
    city_zips: DataFrame,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Stage new exports, rebuild the production table and return the dashboard metrics.

    Ingestion is incremental: the warehouse tracks processed files, so a rerun or restart loads
    only new files, all with the same load timestamp. Each stage reconciles its counts against
    the previous stage, and the dashboard is updated last.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    loaded_at = loaded_at or datetime.now(timezone.utc)
    start_import(
        warehouse, exports_dir, warehouse.staging, loaded_at=loaded_at
    ).awaitTermination()

    staged = warehouse.staging.read()
    orders = publish_orders(warehouse, staged, city_rules, city_zips)
    staged_order_keys = staged.select(order_dedup_key()).distinct()
    reconcile("published orders", orders.count(), staged_order_keys.count())
    return refresh_dashboard(warehouse, orders)


def apply_delivery(
    warehouse: Warehouse,
    load_id: str,
    city_rules: DataFrame,
    city_zips: DataFrame,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Stage a landed delivery, merge staging into production and refresh the dashboard.

    Returns the dashboard metrics with the ``previous_revenue`` of each label. The pre-merge
    metrics are first snapshotted under ``load_id``, so a restarted run uses the same baseline.
    """
    warehouse.production.create()
    baseline = dashboard_figures(warehouse.production.read())
    baseline = warehouse.loads("dashboard.before_delivery", baseline.schema).append(
        load_id, baseline
    )
    merge_orders(
        warehouse, stage_delivery(warehouse, load_id, loaded_at), city_rules, city_zips
    )
    return with_previous_revenue(
        refresh_dashboard(warehouse, warehouse.production.read()), baseline
    )
