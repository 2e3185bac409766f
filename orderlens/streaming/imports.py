"""Streaming ingestion of CSV exports from a directory."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.dates import utc_timestamp_literal
from orderlens.jobs.ingest import import_lines
from orderlens.sources.exports import stream_lines
from orderlens.sources.tables import AppendTable
from orderlens.sources.warehouse import Warehouse
from orderlens.streaming.sinks import start_stream


def start_import(
    warehouse: Warehouse,
    exports_dir: str,
    staging_table: AppendTable,
    *,
    files_per_batch: int | None = None,
    loaded_at: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each new export to ``staging_table`` exactly once and quarantine malformed lines.

    Each micro-batch is one load, timestamped with ``loaded_at`` (default: processing time). If the
    staging table has a ``file_name`` column, it also records each row's source file.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        timestamped_df = batch_df.withColumn(
            "loaded_at", utc_timestamp_literal(loaded_at)
        )
        import_lines(
            timestamped_df,
            staging_table,
            warehouse.bad_lines,
            f"arrival-{batch_id:010d}",
        )

    warehouse.bad_lines.create()
    lines_df = stream_lines(warehouse.spark, exports_dir, files_per_batch)
    return start_stream(lines_df, staging_table, ingest_batch, interval)
