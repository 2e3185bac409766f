"""Case-insensitive grouping by text, and reshaping for per-column statistics.

Each group is labelled with its lexicographically smallest spelling. ``min`` on a string makes Spark
sort the aggregation's entire input, so these operators apply it only after pre-aggregating.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from orderlens.functions.measures import row_count
from orderlens.functions.text import fold_case


def sum_by_text(df: DataFrame, column: str, *measures: Column) -> DataFrame:
    """Compute sums and counts per value of a text column, ignoring case and trailing spaces."""
    partial_df = df.groupBy(column).agg(*measures)
    totals = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in partial_df.schema[1:]
    ]
    grouped = partial_df.groupBy(fold_case(column).alias("_group"))
    return grouped.agg(F.min(column).alias(column), *totals).drop("_group")


def aggregate_by_text(df: DataFrame, column: str, *measures: Column) -> DataFrame:
    """Like :func:`sum_by_text`, but for non-additive measures such as distinct counts.

    To scan the input only once, each row is exploded into one copy with its values and one with
    only its spelling. Partial aggregation deduplicates the spellings before the shuffle.
    """
    is_spelling_row = col("_spells")
    masked_columns = {
        name: when(is_spelling_row == (name == column), col(name))
        for name in df.columns
    }
    keyed_df = df.withColumn("_group", fold_case(column))
    exploded_df = keyed_df.withColumn("_spells", explode(lit([False, True])))
    partial_df = (
        exploded_df.withColumns(masked_columns)
        .groupBy("_group", "_spells", column)
        .agg(*measures)
    )
    final_measures = [
        F.max(when(~is_spelling_row, col(name))).alias(name)
        for name in partial_df.columns[3:]
    ]
    return (
        partial_df.groupBy("_group")
        .agg(F.min(column).alias(column), *final_measures)
        .drop("_group")
    )


def distinct_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of text columns, ignoring case and trailing spaces."""
    return (
        df.groupBy(*columns)
        .agg(row_count())
        .groupBy(*[fold_case(name) for name in columns])
        .agg(min_counted_combination(*columns).alias("smallest"))
        .select(*[f"smallest.{name}" for name in columns])
    )


def min_counted_combination(*columns: str) -> Column:
    """Return the minimum struct of ``columns`` over rows pre-aggregated with a ``row_count``.

    The struct includes the count because the optimiser would otherwise remove the pre-aggregation
    as redundant and sort all the original rows.
    """
    return F.min(struct(*columns, "row_count"))


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, so one scan covers them all."""
    return df.unpivot(list(keep), list(columns), "column_name", "value")


def cell_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``row_count`` for each ``column_name`` and exact ``value`` in a single scan.

    Values repeat often, so evaluating expressions on these counts is far cheaper than per cell.
    """
    column_name = lit(list(columns))[col("place")].alias("column_name")
    return (
        df.select(posexplode(array(*columns)).alias("place", "value"))
        .groupBy("place", "value")
        .agg(row_count())
        .select(column_name, "value", "row_count")
    )


def column_names_df(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return one ``column_name`` row per name, so reports list every column of an empty table."""
    names = explode(lit(list(columns))).alias("column_name")
    return spark.range(0, 1, numPartitions=1).select(names)


def fill_gaps(series_df: DataFrame, period_col: str) -> DataFrame:
    """Add a row of zeros for each missing period in the integer column ``period_col``.

    The window is unpartitioned, so this is meant for small series with one row per day or month.
    """
    current_period = col(period_col)
    periods_to_next = coalesce(
        lead(period_col).over(Window.orderBy(period_col)) - current_period, lit(1)
    )
    offset = col("_step")
    value_columns = [
        when(offset == 0, col(name)).otherwise(0).alias(name)
        for name in series_df.columns
        if name != period_col
    ]
    return (
        series_df.withColumn("_span", periods_to_next)
        .withColumn("_step", explode(sequence(lit(0), col("_span") - 1)))
        .select((current_period + offset).alias(period_col), *value_columns)
    )
