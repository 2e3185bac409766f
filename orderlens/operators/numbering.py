"""Gapless row numbering without moving all rows to a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from orderlens.functions.text import ColumnOrName
from orderlens.sources.scratch import materialize_to_parquet

# monotonically_increasing_id stores the row offset within the partition in this many low bits.
_ROW_OFFSET_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with sequential ids, and its row count."""

    rows: DataFrame
    row_count: int


def add_sequential_id(
    df: DataFrame, id_col: str, order_by: Sequence[ColumnOrName] = (), start: int = 1
) -> NumberedRows:
    """Prepend a column ``id_col`` of consecutive ids beginning at ``start``.

    Each id is the row's offset within its partition plus the sizes of the preceding partitions.
    Rows are materialized first so that task retries cannot change the ids. Only one count per
    partition is collected to the driver. With ``order_by``, which should be unique, the ids
    follow that order at the cost of a sort; without it the rows are not shuffled.
    """
    ordered_df = df.orderBy(*order_by) if order_by else df
    materialized_df = materialize_to_parquet(
        ordered_df.withColumn("_slot", monotonically_increasing_id())
    )
    partition_id = shiftright("_slot", _ROW_OFFSET_BITS).cast("int")
    row_offset = col("_slot").bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)

    counts_by_partition = dict(materialized_df.groupBy(partition_id).count().collect())
    partition_sizes = [
        counts_by_partition.get(index, 0)
        for index in range(max(counts_by_partition, default=0) + 1)
    ]
    start_ids = from_json(
        lit(json.dumps([*accumulate(partition_sizes, initial=start)])), "array<bigint>"
    )
    numbered_df = materialized_df.select(
        (start_ids[partition_id] + row_offset).alias(id_col), "*"
    ).drop("_slot")
    return NumberedRows(numbered_df, sum(partition_sizes))
