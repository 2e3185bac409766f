"""Query plan properties that matter at scale: few shuffles, pruned scans and no data skew."""

import re

import pytest
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

from orderlens.operators.grouping import distinct_spellings
from orderlens.operators.joins import update_where
from orderlens.plans import (
    amounts,
    cities,
    cleaning,
    customers,
    dashboard,
    history,
    quality,
    updates,
)
from orderlens.queries import get_all_queries
from orderlens.session import temporary_settings
from orderlens.sources.datasets import read_table, read_tables
from orderlens.sources.scratch import checkpoint_rows
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    recorded_plans,
    run_sql,
    make_staged_df,
)

# Simulate a cluster on small data: disable auto-broadcast and treat a few KB as a large partition.
SMALL_SCALE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture(scope="module")
def skewed(spark, shop_dir):
    """Staging and production data where a third of rows share one order, customer and product."""
    hot_key_values = dict.fromkeys(["order_id", "customer_id", "product_id"], lit("0"))

    def add_skew(df):
        is_hot = pmod(xxhash64(*df.columns), 3) == 0
        return checkpoint_rows(update_where(df, hot_key_values, is_hot).repartition(4))

    return [
        add_skew(df)
        for df in read_tables(spark, shop_dir, "raw_orders", "published_orders")
    ]


def get_shuffle_partition_sizes(df):
    """Run the query and return the partition sizes in bytes for each shuffle in its final plan."""

    def iter_shuffle_sizes(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleQueryStageExec":
            yield list(node.mapStats().get().bytesByPartitionId())
        if node_type.endswith("QueryStageExec"):
            yield from iter_shuffle_sizes(node.plan())
        for index in range(node.children().size()):
            yield from iter_shuffle_sizes(node.children().apply(index))

    df.collect()
    return list(
        iter_shuffle_sizes(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def get_max_partition_share(df):
    """Return the largest fraction of any shuffle's bytes held by one of its eight partitions."""
    return max(max(sizes) / sum(sizes) for sizes in get_shuffle_partition_sizes(df))


def test_cleaning_shuffles_orders_once(spark, shop_dir):
    plan = get_executed_plan(
        get_all_queries()["clean_orders_with_audit"](spark, shop_dir)
    )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert len([key for key in shuffle_keys if "_identity" in key]) == 1
    assert len(shuffle_keys) == 2
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize(
    "name", ["clean_cities", "clean_dates", "clean_prices", "unparseable_prices"]
)
def test_narrow_transformations_do_not_shuffle(spark, shop_dir, name):
    plan = get_executed_plan(get_all_queries()[name](spark, shop_dir))
    assert "Exchange" not in plan
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "build",
    [
        pytest.param(
            lambda staged, *_: distinct_spellings(staged, ["city"]), id="spellings"
        ),
        cities.cities_after_cleaning,
        cities.unknown_cities,
        cities.zip_agreement,
    ],
)
def test_strings_are_aggregated_before_sorting_or_matching(awkward_inputs, build):
    stages = get_executed_plan(build(*awkward_inputs)).split("Exchange")
    scan_stages = [
        stage.split("FileScan")[0] for stage in stages if "raw_orders.parquet" in stage
    ]
    assert scan_stages
    assert not [
        stage for stage in scan_stages if "Sort" in stage or "lambdafunction" in stage
    ]


@pytest.mark.parametrize(
    "name", ["status_distribution", "payment_method_analysis", "discount_code_usage"]
)
def test_categorical_report_scans_once(spark, shop_dir, name):
    assert (
        get_executed_plan(get_all_queries()[name](spark, shop_dir)).count("FileScan")
        == 1
    )


def test_dashboard_scans_once_for_ids_and_once_for_sums_and_spellings(spark, shop_dir):
    orders = read_table(spark, shop_dir, "published_orders")
    assert get_executed_plan(dashboard.dashboard_figures(orders)).count("FileScan") == 2


def test_profile_shuffles_column_values_once(spark, shop_dir):
    assert (
        len(
            get_shuffle_partition_sizes(
                get_all_queries()["profile_staging"](spark, shop_dir)
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    ("name", "marker", "passes"),
    [
        ("merge_clean_orders", "published_orders.parquet", 2),
        ("link_customer_ids", "raw_orders.parquet", 1),
        ("publish_clean_orders", "raw_orders.parquet", 1),
        ("import_order_files", "Scan text", 1),
    ],
)
def test_job_avoids_redundant_input_scans(spark, awkward_dir, name, marker, passes):
    with recorded_plans(spark) as plans:
        get_all_queries()[name](spark, awkward_dir).collect()
    assert len([plan for plan in plans if marker in plan]) == passes


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("update_products_from_staging", "published_orders"),
        ("backfill_order_dates", "published_orders"),
        ("quarantine_bad_values", "raw_orders"),
    ],
)
def test_job_with_row_level_flags_writes_table_once(spark, awkward_dir, name, table):
    with recorded_plans(spark) as plans:
        get_all_queries()[name](spark, awkward_dir).collect()
    writes = [
        plan for plan in plans if "WriteFiles" in plan and f"{table}.parquet" in plan
    ]
    assert len(writes) == 1
    assert not [plan for plan in plans if "ExistingRDD" in plan]


def test_landing_classification_is_unchanged_when_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("orderlens.operators.joins.BROADCAST_HASHES", 0)
    classified = get_all_queries()["classify_landing_rows"](spark, awkward_dir)
    assert_same_rows(classified, run_sql(awkward_dir, "classify_landing_rows"))


def test_reports_use_column_pruning_and_predicate_pushdown(spark, shop_dir):
    plan = get_executed_plan(
        customers.compute_cohort_retention(
            read_table(spark, shop_dir, "published_orders")
        )
    )
    assert (
        "struct<customer_id:string,order_date:date,total_price:decimal(10,2)>" in plan
    )
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(order_date)]" in plan


@pytest.mark.parametrize(
    "build",
    [
        pytest.param(
            lambda staged, _: cleaning.latest_versions(staged), id="duplicates"
        ),
        pytest.param(
            lambda staged, _: cleaning.aggregate_key_pairs(staged), id="key pairs"
        ),
        pytest.param(
            lambda staged, _: history.build_status_history(staged), id="status history"
        ),
        pytest.param(
            lambda _, orders: customers.compute_customer_activity(orders), id="activity"
        ),
    ],
)
def test_hot_key_is_reduced_before_shuffle(skewed, build):
    assert get_max_partition_share(build(*skewed)) < 0.3


@pytest.mark.parametrize(
    "build",
    [
        pytest.param(
            lambda staged, orders: updates.with_staged_values(orders, staged),
            id="update",
        ),
        pytest.param(
            lambda staged, _: quality.find_key_conflicts(staged), id="conflicts"
        ),
    ],
)
def test_salting_reduces_join_skew_and_preserves_result(
    spark, skewed, monkeypatch, build
):
    unsalted = build(*skewed)
    monkeypatch.setattr("orderlens.operators.joins.HOT_KEY_ROWS", 5)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted = build(*skewed)
        assert get_max_partition_share(salted) < 0.2 < get_max_partition_share(unsalted)
    assert_same_rows(salted, unsalted)


def test_sales_slices_shuffle_size_does_not_grow_with_hot_key_row_count(skewed):
    orders = skewed[1]

    def get_max_partition_size(hot_copies):
        copies = when(col("customer_id") == "0", hot_copies).otherwise(1)
        df = orders.withColumn("copy", explode(sequence(lit(1), copies)))
        return max(map(max, get_shuffle_partition_sizes(dashboard.sales_slices(df))))

    assert get_max_partition_size(hot_copies=50) < 1.2 * get_max_partition_size(
        hot_copies=1
    )


@pytest.mark.parametrize(
    "build",
    [
        pytest.param(
            lambda staged, orders: updates.with_staged_values(orders, staged),
            id="update",
        ),
        pytest.param(
            lambda staged, _: quality.find_key_conflicts(staged), id="conflicts"
        ),
        pytest.param(
            lambda staged, _: quality.landing_verdicts(staged, staged), id="verdicts"
        ),
        pytest.param(
            lambda _, orders: amounts.find_price_outliers(orders), id="outliers"
        ),
    ],
)
def test_aqe_splits_skewed_partitions_in_row_level_joins(spark, skewed, build):
    expected = build(*skewed).count()
    with temporary_settings(spark, SMALL_SCALE_SPARK_CONF):
        result = build(*skewed)
        assert "skew=true" in get_executed_plan(result)
        assert len(result.collect()) == expected


def assert_ids_shuffled_once_not_per_grouping_set(report):
    plan = get_executed_plan(report)
    assert len(re.findall(r"Exchange hashpartitioning\(.*\b(?:_id|_hash)#", plan)) == 1
    grouping_keys = re.findall(r"Aggregate\(keys?=\[(.*?)\]", plan)
    assert [key for key in grouping_keys if "_id#" in key]
    assert not [key for key in grouping_keys if "_id#" in key and "rolled_up#" in key]


def test_sales_slices_do_not_aggregate_ids_per_grouping_set(skewed):
    assert_ids_shuffled_once_not_per_grouping_set(dashboard.sales_slices(skewed[1]))


def test_merge_does_not_shuffle_unmatched_rows(spark, shop_dir):
    orders = read_table(spark, shop_dir, "published_orders")
    key_counts = checkpoint_rows(updates.compute_key_counts(orders))
    sampled_ids = (
        key_counts.dropna()
        .filter("count = 1 AND last_id % 500 = 0")
        .selectExpr("last_id AS id")
    )
    cleaned = checkpoint_rows(orders.join(sampled_ids, "id"))
    key_filter = checkpoint_rows(updates.build_shared_key_filter(key_counts, cleaned))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged = updates.update_matched_orders(orders, key_counts, cleaned, key_filter)
        assert 10 * sum(map(sum, get_shuffle_partition_sizes(merged))) < sum(
            *get_shuffle_partition_sizes(orders.repartition("id"))
        )
    assert merged.count() == orders.count()
    assert merged.filter("merge_action = 'updated'").count() == cleaned.count() > 0


def test_dashboard_does_not_aggregate_ids_per_panel(skewed):
    assert_ids_shuffled_once_not_per_grouping_set(
        dashboard.dashboard_figures(skewed[1])
    )


def test_merge_result_is_unchanged_when_key_filter_is_saturated(
    spark, shop_dir, monkeypatch
):
    def run_merge():
        return get_all_queries()["merge_clean_orders"](spark, shop_dir).drop(
            "id", "created_at"
        )

    expected = run_merge()
    monkeypatch.setattr("orderlens.operators.repeats.FILTER_WORDS", 1)
    assert_same_rows(run_merge(), expected)


@pytest.mark.parametrize("name", ["refresh_dashboard", "sales_slices"])
def test_report_shuffle_partition_count_scales_with_row_count(
    spark, awkward_dir, monkeypatch, name
):
    row_count = read_table(spark, awkward_dir, "published_orders").count()
    monkeypatch.setattr("orderlens.session.ROWS_PER_TASK", row_count // 20)
    original_conf = spark.conf.getAll
    with recorded_plans(spark) as plans:
        report = get_all_queries()[name](spark, awkward_dir)
    partition_counts = re.findall(
        r"hashpartitioning\(.*\b_id#\d+, (\d+)\)", "\n".join(plans)
    )
    assert min(map(int, partition_counts)) >= 20
    assert spark.conf.getAll == original_conf
    assert_same_rows(report, run_sql(awkward_dir, name))


def test_orders_without_duplicates_are_cleaned_without_shuffle(spark, lookups):
    unique_orders = [
        {"order_id": f"O{n}", "customer_id": f"C{n}"} for n in range(3_000)
    ]
    duplicates = [
        {"order_id": " o1", "customer_id": "c1", "city": "Oslo"},
        *[{"order_id": None}] * 2,
    ]
    staged = checkpoint_rows(make_staged_df(spark, *unique_orders, *duplicates))
    duplicate_filter = checkpoint_rows(cleaning.build_duplicate_order_filter(staged))
    baseline = cleaning.clean_orders(staged, *lookups)
    optimized = cleaning.clean_orders(staged, *lookups, repeats=duplicate_filter)
    assert 10 * sum(map(sum, get_shuffle_partition_sizes(optimized))) < sum(
        map(sum, get_shuffle_partition_sizes(baseline))
    )
    assert_same_rows(optimized, baseline)
