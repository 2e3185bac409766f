"""Sums and exact distinct counts for many grouping sets at once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def aggregate_grouping_sets(
    df: DataFrame,
    dimensions: Sequence[str],
    masks: Sequence[int],
    sum_cols: Sequence[str],
    distinct_cols: Sequence[str],
) -> DataFrame:
    """Compute sums of ``sum_cols`` and distinct counts of ``distinct_cols`` per grouping set.

    Each mask defines one grouping set. A set bit rolls up a dimension, with the first dimension
    in the highest bit as in ``grouping_id``. The mask is returned in ``rolled_up``.
    Dimensions should have low cardinality, like dashboard filters.

    ``cube`` with ``count_distinct`` would shuffle one copy of the rows per grouping set and
    counted column. Here each id is shuffled once with its distinct finest-grain cube cells, so
    shuffle volume is the same for 16 sets as for one, and even a hot id has each cell at most once.
    Ids in a single cell are additive and are rolled up with that cell. Only the remaining ids are
    exploded across the grouping sets, one id and set at a time, so no task buffers the expansion.
    """
    group_keys = ["rolled_up", *dimensions]
    all_masks = lit(list(masks))
    mask = col("rolled_up")
    cells_by_id = (
        df.select(
            *dimensions, posexplode(array(*distinct_cols)).alias("_column", "_id")
        )
        .filter(isnotnull("_id"))
        # Put the hash first to speed up the sort, since ids often share a prefix.
        .groupBy(F.hash("_id"), "_column", "_id")
        .agg(collect_set(struct(*dimensions)).alias("_cells"))
    )

    def roll_up_cell(cell: Column) -> Column:
        masked_columns = _mask_dimensions({name: cell[name] for name in dimensions})
        return struct(*[masked_columns[name].alias(name) for name in dimensions])

    def is_first_occurrence(cell: Column, index: Column) -> Column:
        return ~cell.eqNullSafe(get("_cells", index - 1))

    # A null mask marks partial aggregates that still need to be rolled up.
    id_masks = when(size("_cells") > 1, all_masks).otherwise(array(lit(None)))
    rolled_up_cells = sort_array(transform("_cells", roll_up_cell))
    partial_df = (
        cells_by_id.withColumn("rolled_up", explode(id_masks))
        .withColumn(
            "_cells", when(mask.isNull(), col("_cells")).otherwise(rolled_up_cells)
        )
        .select("rolled_up", "_column", inline(F.filter("_cells", is_first_occurrence)))
        .groupBy(*group_keys)
        .agg(
            *[
                count_if(col("_column") == index).alias(name)
                for index, name in enumerate(distinct_cols)
            ]
        )
    )
    if sum_cols:
        sums_df = df.groupBy(*dimensions).agg(
            *[F.sum(name).alias(name) for name in sum_cols]
        )
        partial_df = sums_df.unionByName(partial_df, allowMissingColumns=True)
    return (
        _expand_grouping_sets(
            partial_df,
            dimensions,
            when(mask.isNull(), all_masks).otherwise(array(mask)),
        )
        .groupBy(*group_keys)
        .agg(
            *[
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in (*sum_cols, *distinct_cols)
            ]
        )
    )


def get_grouping_mask(dimensions: Sequence[str], *group_cols: str) -> int:
    """Return the mask that groups by ``group_cols`` and rolls up the other dimensions."""
    return sum(
        bit
        for name, bit in _dimension_bits(dimensions).items()
        if name not in group_cols
    )


def _dimension_bits(dimensions: Sequence[str]) -> dict[str, int]:
    return {name: 1 << position for position, name in enumerate(reversed(dimensions))}


def _mask_dimensions(values: Mapping[str, Column]) -> dict[str, Column]:
    """Return each dimension's value, or null if its bit is set in the ``rolled_up`` mask."""
    return {
        name: when(col("rolled_up").bitwiseAND(bit) != 0, None).otherwise(values[name])
        for name, bit in _dimension_bits(list(values)).items()
    }


def _expand_grouping_sets(
    df: DataFrame, dimensions: Sequence[str], masks: Column
) -> DataFrame:
    """Explode each row into one copy per mask, setting the rolled-up dimensions to null."""
    masked_columns = _mask_dimensions({name: col(name) for name in dimensions})
    return df.withColumn("rolled_up", explode(masks)).withColumns(masked_columns)
