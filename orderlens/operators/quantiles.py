"""Exact quantiles per group, for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, struct, when


def build_cumulative_histogram(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    block_width: int | None = None,
) -> DataFrame:
    """Build a cumulative histogram with one row per group and distinct non-null value.

    ``value_rows`` counts the rows with that value, ``rows_through`` those at or below it, and
    ``group_rows`` all rows in the group. The window runs over distinct values only, which is
    enough for low-cardinality columns such as days. For high-cardinality columns, pass
    ``block_width``: counts are then accumulated within blocks of that width and across blocks,
    so each window partition is bounded by the block size or the number of blocks.
    """
    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("value_rows"))
    )
    if block_width is None:
        return _add_cumulative_counts(histogram, group_cols, value_col)

    block_key = struct(
        *group_cols, floor(col(value_col) / block_width).alias("_number")
    )
    keyed_df = histogram.withColumn("_block", block_key)
    block_sizes = keyed_df.groupBy("_block").agg(
        F.sum("value_rows").alias("value_rows")
    )
    block_offsets = _add_cumulative_counts(
        block_sizes, [f"_block.{name}" for name in group_cols], "_block._number"
    ).select(
        "_block",
        (col("rows_through") - col("value_rows")).alias("_before"),
        "group_rows",
    )
    block_running_count = F.sum("value_rows").over(
        Window.partitionBy("_block").orderBy(value_col)
    )
    cumulative_count = (col("_before") + block_running_count).alias("rows_through")
    return keyed_df.join(block_offsets, "_block").select(
        *histogram.columns, cumulative_count, "group_rows"
    )


def quantile_columns(value_col: str, fractions: Mapping[str, Fraction]) -> list[Column]:
    """Return cumulative histogram aggregates for the value at each rank ``ceil(fraction * n)``."""

    def quantile(fraction: Fraction) -> Column:
        reaches_rank = (
            col("rows_through") * fraction.denominator
            >= col("group_rows") * fraction.numerator
        )
        return F.min(when(reaches_rank, col(value_col)))

    return [quantile(fraction).alias(name) for name, fraction in fractions.items()]


def _add_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(*group_cols)
    row_count = F.sum("value_rows")
    return histogram.withColumns(
        {
            "rows_through": row_count.over(window.orderBy(value_col)),
            "group_rows": row_count.over(window),
        }
    )
