"""Dataset readers. A dataset is a directory with one ``NAME.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.exports import write_lines
from orderlens.sources.scratch import new_scratch_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the dataset."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema so that jobs can detect schema drift."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def restore_exports(lines_df: DataFrame) -> str:
    """Restore archived export lines as CSV files in a new scratch directory and return its path."""
    exports_dir = new_scratch_path(lines_df.sparkSession, "exports")
    write_lines(lines_df, exports_dir)
    return exports_dir
