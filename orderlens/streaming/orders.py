"""A cleaned orders table, updated incrementally from staging."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, TimestampNTZType

from orderlens.functions.keys import order_dedup_key
from orderlens.plans.cleaning import clean_values, latest_versions
from orderlens.schemas import ORDER_COLUMNS, CLEAN_ORDER_TYPES, build_schema
from orderlens.sources.warehouse import Warehouse
from orderlens.streaming.sinks import UpsertTable, start_stream

_RAW_COLUMNS = [f"raw_{name}" for name in ORDER_COLUMNS]
_SCHEMA = build_schema(
    **CLEAN_ORDER_TYPES,
    loaded_at=TimestampNTZType(),
    **dict.fromkeys(_RAW_COLUMNS, StringType()),
)


class LiveOrders:
    """Maintains ``live.clean_orders``: the latest version of each order, with cleaned values.

    Each row retains its raw string values. Versions are ranked by load timestamp and those values,
    exactly as in a batch run, so a late-arriving older version never overwrites a newer one.
    """

    def __init__(
        self, warehouse: Warehouse, city_rules: DataFrame, city_zips: DataFrame
    ):
        self.city_rules = city_rules
        self.city_zips = city_zips
        dedup_key = order_dedup_key(_RAW_COLUMNS)
        self.table = UpsertTable(
            warehouse, "live.clean_orders", _SCHEMA, dedup_key, _get_latest_orders
        )

    def start(
        self, staging_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over staging rows."""
        return start_stream(staging_df, self.table, self._upsert, interval)

    def read(self) -> DataFrame:
        """Return the 15 cleaned columns and the load timestamp of each order's latest version."""
        return self.table.read().drop(*_RAW_COLUMNS)

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = latest_versions(batch_df).withColumns(
            dict(zip(_RAW_COLUMNS, map(col, ORDER_COLUMNS)))
        )
        self.table.upsert(
            clean_values(latest_df, self.city_rules, self.city_zips), batch_id
        )


def _get_latest_orders(versions: DataFrame) -> DataFrame:
    return latest_versions(versions, _RAW_COLUMNS)
