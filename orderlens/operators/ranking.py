"""Ranking and top-N selection, overall or per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    xxhash64,
)

from orderlens.functions.text import ColumnOrName


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in a new column ``place``.

    Spark applies the row-number limit before and after the shuffle, so each map task emits at
    most ``n`` rows per key regardless of skew. The key hash is sorted first because ids often
    share a prefix, which defeats the sorter's prefix comparison.
    """
    window = Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order_by)
    return df.withColumn("place", row_number().over(window)).filter(col("place") <= n)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``. Ties are broken arbitrarily."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def top_n_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top ``n`` rows, numbered in ``place``. The limit is applied before the window."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("place", row_number().over(Window.orderBy(*order_by)))


def rank_by_count(groups_df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Rank groups by descending row count, with ties sharing a rank.

    Ranks are computed on the histogram of counts. Groups with n rows in total have fewer than
    sqrt(2n) distinct counts (1.4 million for a trillion rows), which bounds the size of both the
    window and the broadcast.
    """
    preceding_window = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks_df = (
        groups_df.groupBy(count_col)
        .agg(count("*").alias("ties"))
        .select(
            count_col,
            (coalesce(F.sum("ties").over(preceding_window), lit(0)) + 1).alias(
                rank_col
            ),
        )
    )
    return groups_df.join(broadcast(ranks_df), count_col).select(
        *groups_df.columns, rank_col
    )
