"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir``.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderlens.errors import OrderlensError
from orderlens.session import temporary_settings
from orderlens.sources.folders import Folder

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, which falls back to a temporary directory that is
    deleted when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is not None:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise OrderlensError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` by writing it to Parquet and reading it back.

    This truncates the lineage and prevents recomputation from changing values. Downstream steps
    benefit from column pruning, and the optimizer gets accurate size statistics.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession, "stash"))


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so its values, partitioning and row order stay stable."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each query in the context finishes. Use for queries that run once."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return temporary_settings(spark, {config_key: "true"})


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize_to_parquet` whose output is deleted on exit.

    This limits a multi-step job's peak disk usage to that of its largest step. Any result used
    outside the context must first go through :func:`materialize_to_parquet`.
    """
    with Folder(spark, get_checkpoint_dir(spark)).private_child() as temp_dir:

        def materialize(df: DataFrame) -> DataFrame:
            with shuffle_cleanup(spark):
                return _write_and_read(df, temp_dir.child(uuid4().hex).path)

        yield materialize


@contextmanager
def bucketed(
    spark: SparkSession, path: str, bucket_col: str, num_buckets: int
) -> Iterator[Materializer]:
    """Yield a function that appends to a new bucketed table at ``path`` and returns the full table.

    Grouping the result by ``bucket_col`` needs no shuffle. To minimize the file count, partition
    the input into ``num_buckets`` partitions on that column. The table is dropped from the catalog
    on exit, but its files and the returned DataFrames remain usable.
    """
    table_name = f"orderlens_{uuid4().hex}"

    def append(df: DataFrame) -> DataFrame:
        with shuffle_cleanup(spark):
            writer = df.write.bucketBy(num_buckets, bucket_col)
            writer.saveAsTable(
                table_name, "parquet", "append", path=path, compression="zstd"
            )
        spark.catalog.refreshTable(table_name)
        return spark.table(table_name)

    try:
        yield append
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="orderlens-", ignore_cleanup_errors=True)
