"""Data profiling for tables before and after cleaning. Each profile scans its table once."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count,
    count_if,
    desc,
    length,
    lit,
    posexplode,
    trim,
)

from orderlens.functions.measures import total
from orderlens.functions.text import all_not_null, fold_case, shape
from orderlens.operators.grouping import (
    cell_counts,
    column_names_df,
    min_counted_combination,
    sum_by_text,
)
from orderlens.operators.numbering import add_sequential_id
from orderlens.operators.ranking import rank_by_count, top_n_rows
from orderlens.schemas import TEXT_WIDTH


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``table_name`` and ``total_rows``."""
    counts = [
        df.agg(lit(name).alias("table_name"), count("*").alias("total_rows"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, counts)


def profile_text_columns(
    df: DataFrame, columns: Sequence[str], max_width: int = TEXT_WIDTH
) -> DataFrame:
    """Return each string column's position and null, blank, padded, distinct and over-width counts."""
    value, trimmed = col("value"), trim("value")
    checks = {
        "null_rows": value.isNull(),
        "blank_rows": trimmed == "",
        "padded_rows": (trimmed != "") & (trimmed != value),
        "over_width_rows": length(value) > max_width,
    }
    value_stats = (
        df.select(posexplode(array(*columns)).alias("place", "value"))
        .groupBy("place", fold_case(value).alias("folded"))
        .agg(
            count("*").alias("total_rows"),
            F.max(length(value)).alias("max_length"),
            *[count_if(condition).alias(name) for name, condition in checks.items()],
        )
        .withColumn("column_name", lit(list(columns))[col("place")])
    )
    ordinal_position = array_position(lit(df.columns), col("column_name"))
    return (
        value_stats.unionByName(
            column_names_df(df.sparkSession, columns), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(
            ordinal_position.cast("int").alias("ordinal_position"),
            lit("string").alias("data_type"),
            total("total_rows").alias("total_rows"),
            total("null_rows").alias("null_rows"),
            total("blank_rows").alias("blank_rows"),
            total("padded_rows").alias("padded_rows"),
            count("folded").alias("distinct_values"),
            F.max("max_length").alias("max_length"),
            total("over_width_rows").alias("over_width_rows"),
        )
    )


def profile_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the total, non-null and null record counts for each column."""
    return (
        df.agg(count("*").alias("total_records"), *[count(c).alias(c) for c in columns])
        .unpivot("total_records", list(columns), "column_name", "filled_records")
        .select("column_name", "total_records", "filled_records")
        .withColumn("null_records", col("total_records") - col("filled_records"))
    )


def compute_column_domains(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values with their ``sort_position``, nulls first.

    A column's cardinality can be as high as the table's row count, so all values are numbered in
    one distributed sort and each column's starting offset is subtracted afterwards.
    """
    distinct_values = (
        cell_counts(df, columns)
        .groupBy("column_name", fold_case("value").alias("folded"))
        .agg(min_counted_combination("value")["value"].alias("raw_value"))
    )
    numbered = add_sequential_id(
        distinct_values, "number", order_by=["column_name", "folded"]
    ).rows
    column_offsets = numbered.groupBy("column_name").agg(F.min("number").alias("first"))
    return numbered.join(broadcast(column_offsets), "column_name").select(
        "column_name",
        (col("number") - col("first") + 1).alias("sort_position"),
        "raw_value",
    )


def compute_value_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value of a string column with its ``frequency``."""
    return sum_by_text(df, column, count("*").alias("frequency"))


def rank_value_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct values with their ``frequency_rank``, most frequent first."""
    ranked = rank_by_count(
        compute_value_frequencies(df, column), "frequency", "frequency_rank"
    )
    return ranked.orderBy("frequency_rank", fold_case(column))


def get_most_frequent_values(df: DataFrame, column: str, n: int = 20) -> DataFrame:
    """Return the ``n`` most frequent values, breaking ties by ascending value with nulls first."""
    top_values = top_n_rows(
        compute_value_frequencies(df, column), [desc("frequency"), fold_case(column)], n
    )
    return top_values.select("place", column, "frequency")


def profile_value_formats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's format patterns with a row count, distinct count and example."""
    return (
        cell_counts(df, columns)
        .filter(all_not_null("value"))
        .groupBy("column_name", shape("value").alias("shape"))
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("distinct_values"),
            F.min("value").alias("example"),
        )
    )
