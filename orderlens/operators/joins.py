"""Lookup joins, updates and existence checks that never duplicate input rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from orderlens.functions.text import ColumnOrName

# Maximum number of rows whose 8-byte key hashes may be broadcast.
BROADCAST_HASHES = 5_000_000

# The top MAX_HOT_KEYS keys with at least HOT_KEY_ROWS rows are each spread over NUM_SALTS salts.
MAX_HOT_KEYS = 100
HOT_KEY_ROWS = 10_000
NUM_SALTS = 1_024


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a lookup with one row per key.

    Spark broadcasts the lookup if it is small enough, and otherwise shuffles both sides and
    splits skewed partitions. Skew join optimisation requires both sides to come directly from a
    shuffle, which a lookup just aggregated on its key does not. Adding the key hash to the join
    keys forces a separate shuffle of the lookup, and also makes the sort cheaper.
    """
    key_hash = xxhash64(lit("lookup"), *keys)
    output_columns = [
        *rows.columns,
        *[name for name in lookup.columns if name not in keys],
    ]
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(lookup.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .select(*output_columns)
    )


def find_skewed_key_hashes(key_counts: DataFrame, key_hash: ColumnOrName) -> list[int]:
    """Return the hashes of the keys that need salting, given each key's row ``count``."""
    hot_keys_df = (
        key_counts.filter(col("count") >= HOT_KEY_ROWS)
        .orderBy(desc("count"))
        .select(key_hash)
    )
    return [value for (value,) in hot_keys_df.take(MAX_HOT_KEYS)]


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: list[int] | None = None,
) -> DataFrame:
    """Run :func:`join_lookup` with salting, for full-width rows and a lookup of similar row count.

    Spark only splits partitions over five times the median size, but such a join slows down with
    far less skew. Hot keys are found by counting, unless their hashes are passed in ``hot``.
    Their rows are salted and the matching lookup row is replicated for each salt. A retried task
    assigns each row the same salt.
    """
    key_hash = xxhash64(*keys)
    if hot is None:
        hot = find_skewed_key_hashes(
            rows.groupBy(key_hash.alias("hash")).count(), "hash"
        )
    if not hot:
        return join_lookup(rows, lookup, keys, how)

    salt = pmod(xxhash64(spark_partition_id(), *rows.columns), NUM_SALTS)
    salted_df = rows.withColumn("_salt", when(key_hash.isin(hot), salt).otherwise(0))
    max_salt = when(key_hash.isin(hot), NUM_SALTS - 1).otherwise(0).cast("bigint")
    replicated_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return join_lookup(salted_df, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def update_where(
    rows: DataFrame, assignments: Mapping[str, Column], condition: Column | None = None
) -> DataFrame:
    """Update columns in the rows where ``condition`` is true, or in all rows if it is omitted.

    As in a SQL ``UPDATE``, every expression reads the old values and columns keep their type.
    """
    should_update = lit(True) if condition is None else condition
    return rows.withColumns(
        {
            name: when(should_update, value.cast(rows.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in assignments.items()
        }
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    keys: Mapping[str, Column],
    flag_col: str,
    where: Column | None = None,
    join: Callable[..., DataFrame] = join_salted,
) -> DataFrame:
    """Overwrite columns of ``target`` from the ``source`` row with the same join key.

    ``source`` has one row per key, with the key columns and the columns to update. ``keys`` maps
    each key column to the expression that computes it from a target row. Nulls in the source
    overwrite target values, and null keys never match. The new column ``flag_col`` marks matched
    rows. Target rows that do not satisfy ``where`` are unchanged and bypass the join's shuffle.
    For a small ``source``, pass :func:`join_lookup` as ``join`` to skip skew detection.
    """
    if where is not None:
        unchanged_df = target.filter(~where.eqNullSafe(True)).withColumn(
            flag_col, lit(False)
        )
        return update_from(
            target.filter(where), source, keys, flag_col, join=join
        ).unionByName(unchanged_df)

    update_columns = [name for name in source.columns if name not in keys]
    changes_df = source.select(*keys, struct(*update_columns).alias("_new"))
    new_values = col("_new")
    joined_df = join(target.withColumns(dict(keys)), changes_df, list(keys))
    updated_df = update_where(
        joined_df,
        {name: new_values[name] for name in update_columns},
        new_values.isNotNull(),
    )
    return updated_df.select(*target.columns, new_values.isNotNull().alias(flag_col))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether one hash per row is small enough to broadcast. Triggers a count."""
    return rows.count() <= BROADCAST_HASHES


def prefilter_by_key_hash(
    rows: DataFrame, other: DataFrame, key: ColumnOrName
) -> DataFrame:
    """Keep the rows whose ``key`` may occur in ``other``, which must pass :func:`is_broadcastable`.

    Key hashes are broadcast to avoid shuffling ``rows``. Collisions can cause rare false positives.
    """
    key_hashes = broadcast(other.select(xxhash64(key).alias("_wanted")))
    return rows.join(key_hashes, xxhash64(key) == col("_wanted"), "left_semi")


def add_exists_flags(
    rows: DataFrame, other: DataFrame, flags: Mapping[str, str]
) -> DataFrame:
    """For each column in ``flags``, add the named flag, true if the value exists in ``other``.

    Both sides may contain duplicates. They are first reduced to their distinct shared values,
    so the larger side is deduplicated before its one shuffle per column.
    """
    combined_df = rows.withColumn("_side", lit(0)).unionByName(
        other.withColumn("_side", lit(1))
    )
    flagged_df = rows
    for column, flag_col in flags.items():
        in_both = (F.min("_side") < F.max("_side")).alias(flag_col)
        shared_values = combined_df.groupBy(column).agg(in_both).filter(flag_col)
        flagged_df = join_lookup(flagged_df, shared_values, [column])
    return flagged_df.fillna(False, list(flags.values()))
