"""Spark session setup and tuning for these jobs.

Results do not depend on these settings, so every function also works with your own session.
"""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from math import ceil
from threading import RLock

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job generates more classes than the default 100, so each micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Sorting this many orders takes about 100 MB of memory per task.
ROWS_PER_TASK = 200_000
_SHUFFLED_BYTES_PER_ROW = 100

_SETTINGS_LOCK = RLock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding the defaults."""
    config = {"spark.app.name": "orderlens", **DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.config(map=config).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block, holding a lock until they are restored."""
    with _SETTINGS_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def limit_task_size(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily increase partition counts to limit task size for queries over ``row_count`` rows.

    Spark sizes scan partitions by compressed bytes and uses a fixed number of shuffle partitions,
    so a task sorting highly compressed rows could hold gigabytes and spill to disk. Neither
    partition count is ever reduced. Scans cannot be split below row group granularity.
    """
    default_partitions = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions"),
    }
    num_tasks = ceil(row_count / ROWS_PER_TASK)
    keys_to_raise = [
        key
        for key, value in default_partitions.items()
        if int(spark.conf.get(key, str(value))) < num_tasks
    ]
    if not keys_to_raise:
        return nullcontext()
    # Cap the advisory size, or AQE would coalesce the extra shuffle partitions again.
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    advisory_bytes = min(
        parse_bytes(spark.conf.get(advisory_key)),
        _SHUFFLED_BYTES_PER_ROW * ROWS_PER_TASK,
    )
    return temporary_settings(
        spark,
        dict.fromkeys(keys_to_raise, str(num_tasks))
        | {advisory_key: str(advisory_bytes)},
    )
