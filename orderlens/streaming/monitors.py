"""Streaming data quality monitors for incoming loads."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, TimestampNTZType

from orderlens.plans.cities import merge_unknown_cities, unknown_cities
from orderlens.plans.quality import compute_daily_load_quality
from orderlens.schemas import build_schema
from orderlens.session import temporary_settings
from orderlens.sources.warehouse import Warehouse
from orderlens.streaming.sinks import UpsertTable, start_stream

_LOAD_QUALITY_SCHEMA = build_schema(
    load_day=DateType(),
    row_count=LongType(),
    missing_key_rows=LongType(),
    no_date_rows=LongType(),
    no_total_rows=LongType(),
)
_UNKNOWN_CITIES_SCHEMA = build_schema(
    city=StringType(),
    row_count=LongType(),
    first_loaded_at=TimestampNTZType(),
    last_loaded_at=TimestampNTZType(),
)


class LiveLoadQuality:
    """Maintain ``live.load_quality``: row, missing-key and unparseable-value counts per load day.

    With one row per day, the metrics fit in Spark's aggregation state and are written in complete
    output mode.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.snapshots("live.load_quality", _LOAD_QUALITY_SCHEMA)

    def start(self, staged: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query over staged rows.

        A query keeps its initial shuffle partition count and writes one state file per partition
        in every micro-batch, so the session setting is temporarily lowered while it starts.
        """
        daily_metrics = compute_daily_load_quality(staged)
        with temporary_settings(
            staged.sparkSession, {"spark.sql.shuffle.partitions": "4"}
        ):
            return start_stream(
                daily_metrics,
                self.table,
                self._replace,
                interval,
                output_mode="complete",
            )

    def read(self) -> DataFrame:
        """Return the metrics for all load days processed so far."""
        return self.table.read()

    def _replace(self, days: DataFrame, _batch_id: int) -> None:
        self.table.replace(days)


class LiveUnknownCities:
    """Maintain ``live.unknown_cities``: a review list of cities no rule maps to a known city."""

    def __init__(
        self, warehouse: Warehouse, city_rules: DataFrame, city_zips: DataFrame
    ):
        self.city_rules = city_rules
        self.city_zips = city_zips
        self.table = UpsertTable(
            warehouse,
            "live.unknown_cities",
            _UNKNOWN_CITIES_SCHEMA,
            "city",
            merge_unknown_cities,
        )

    def start(self, staged: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query over staged rows."""
        return start_stream(staged, self.table, self._upsert, interval)

    def read(self) -> DataFrame:
        """Return each unknown city with its row count and first and last load timestamps."""
        return self.table.read()

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            unknown_cities(batch_df, self.city_rules, self.city_zips), batch_id
        )
