"""Jobs that publish the tables used by the sales dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from orderlens.errors import reconcile
from orderlens.functions.measures import revenue
from orderlens.plans import dashboard, sketches, star_schema
from orderlens.schemas import PRODUCTION_SCHEMA, require_schema
from orderlens.session import limit_task_size
from orderlens.sources.warehouse import Warehouse


def refresh_dashboard(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Replace ``dashboard.figures`` once every panel adds up to the table's revenue."""
    require_schema(orders, PRODUCTION_SCHEMA, "production")
    row_count, total_revenue = orders.agg(count("*"), revenue()).first()

    def validate_panel_revenue(figures: DataFrame) -> None:
        panels = ["kpi", *dashboard.PANELS] if row_count else ["kpi"]
        revenue_by_panel = dict(figures.groupBy("panel").sum("revenue").collect())
        reconcile(
            "revenue per panel", revenue_by_panel, dict.fromkeys(panels, total_revenue)
        )

    figures = dashboard.dashboard_figures(orders)
    with limit_task_size(orders.sparkSession, row_count):
        return warehouse.save("dashboard.figures", figures, validate_panel_revenue)


def refresh_slices(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Overwrite ``dashboard.sales_slices``, which pre-aggregates every filter combination."""
    require_schema(orders, PRODUCTION_SCHEMA, "production")
    with limit_task_size(orders.sparkSession, orders.count()):
        return warehouse.save("dashboard.sales_slices", dashboard.sales_slices(orders))


def refresh_id_sketches(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Overwrite ``dashboard.monthly_id_sketches``, used for distinct counts over month ranges."""
    return warehouse.save(
        "dashboard.monthly_id_sketches", sketches.build_monthly_id_sketches(orders)
    )


def refresh_data_model(
    warehouse: Warehouse, orders: DataFrame, city_zips: DataFrame
) -> dict[str, DataFrame]:
    """Overwrite the star schema tables in the ``model`` namespace and return them by name.

    Dimensions are written first, so readers never see a new fact before the rows it references.
    The fact table is published only if its row count and revenue match the production table.
    """
    require_schema(orders, PRODUCTION_SCHEMA, "production")
    dimensions = {
        "dim_date": star_schema.build_date_dimension(orders),
        "dim_customer": star_schema.build_customer_dimension(orders),
        "dim_product": star_schema.build_product_dimension(orders),
        "dim_city": star_schema.build_city_dimension(orders, city_zips),
    }
    saved_dims = {
        name: warehouse.save(f"model.{name}", df) for name, df in dimensions.items()
    }

    def validate_facts(facts: DataFrame) -> None:
        actual, expected = (
            df.agg(count("*"), revenue()).first() for df in (facts, orders)
        )
        reconcile("rows and revenue of the facts", actual, expected)

    facts = star_schema.build_order_facts(orders)
    return {
        **saved_dims,
        "fact_orders": warehouse.save("model.fact_orders", facts, validate_facts),
    }
