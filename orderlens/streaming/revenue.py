"""Monthly revenue, updated incrementally from staging, including order corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructType

from orderlens.functions.dates import month_start, parse_date
from orderlens.functions.keys import order_dedup_key
from orderlens.functions.measures import money_total
from orderlens.functions.numbers import parse_money
from orderlens.plans.cleaning import latest_versions
from orderlens.schemas import PRICE_TYPE, REVENUE_TYPE, STAGING_SCHEMA, build_schema
from orderlens.sources.warehouse import Warehouse
from orderlens.streaming.sinks import UpsertTable, start_stream

_MONTHLY_REVENUE_SCHEMA = build_schema(
    order_month=DateType(), row_count=LongType(), revenue=REVENUE_TYPE
)
_COUNTED_ORDERS_SCHEMA = StructType(
    [*STAGING_SCHEMA, *build_schema(order_month=DateType(), amount=PRICE_TYPE)]
)


class LiveRevenue:
    """Maintains ``live.monthly_revenue``: row count and revenue per month.

    Only the latest version of each order counts. It is stored in ``live.counted_orders`` with its
    month and amount. Each batch subtracts the rows it replaces there from the totals and adds the
    rows it writes, without reading other orders, then publishes one new version of the totals.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.snapshots(
            "live.monthly_revenue", _MONTHLY_REVENUE_SCHEMA
        )
        self.winners = UpsertTable(
            warehouse,
            "live.counted_orders",
            _COUNTED_ORDERS_SCHEMA,
            order_dedup_key(),
            latest_versions,
        )

    def start(
        self, staging_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over staging rows."""
        return start_stream(staging_df, self.table, self._book, interval)

    def read(self) -> DataFrame:
        """Return the totals for months that currently have orders."""
        return self.table.read()

    def _book(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id + 1):
            return
        month = month_start(parse_date("order_date"))
        amount = parse_money("total_price")
        latest_df = latest_versions(batch_df).withColumns(
            {"order_month": month, "amount": amount}
        )
        self.winners.upsert(latest_df, batch_id)
        combined_df = self.table.read(batch_id)
        for sign, changes_df in zip((-1, 1), self.winners.changes(batch_id)):
            combined_df = combined_df.union(
                changes_df.select("order_month", lit(sign), sign * col("amount"))
            )
        totals_df = combined_df.groupBy("order_month").agg(
            F.sum("row_count").alias("row_count"),
            money_total("revenue").alias("revenue"),
        )
        self.table.replace(totals_df.filter(col("row_count") > 0), based_on=batch_id)
