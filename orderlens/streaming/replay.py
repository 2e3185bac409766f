"""Replay an existing table as a stream, for example to run a backfill."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from orderlens.schemas import STAGING_SCHEMA, require_schema
from orderlens.sources.folders import create_file_stream_reader
from orderlens.sources.scratch import new_scratch_path


def replay_staging(spark: SparkSession, path: str, batches: int = 3) -> DataFrame:
    """Stream all rows of a staging table, unchanged, in roughly ``batches`` micro-batches.

    A table with enough files is streamed in place. Micro-batches read whole files, so a table with
    too few is first rewritten as smaller files under the checkpoint directory.
    """
    staging_df = spark.read.parquet(path)
    require_schema(staging_df, STAGING_SCHEMA, "staging")
    if len(staging_df.inputFiles()) <= batches:
        path = new_scratch_path(spark, "replay")
        rows_per_file = ceil(
            staging_df.count() / (batches * spark.sparkContext.defaultParallelism)
        )
        # The temporary copy is read only once, so dictionary encoding is not worth the cost.
        writer = staging_df.write.option("parquet.enable.dictionary", False)
        writer.option("maxRecordsPerFile", rows_per_file).parquet(path)
        staging_df = spark.read.schema(STAGING_SCHEMA).parquet(path)
    reader = create_file_stream_reader(
        spark, compute_files_per_batch(len(staging_df.inputFiles()), batches)
    )
    return reader.schema(STAGING_SCHEMA).parquet(path)


def compute_files_per_batch(num_files: int, batches: int) -> int:
    """Return the files per micro-batch needed to process ``num_files`` within ``batches``."""
    return max(1, ceil(num_files / batches))
