"""Tests comparing queries with their DuckDB SQL equivalents on realistic, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

import pytest

from orderlens.queries import get_all_queries, get_equivalent_sql, jobs, live, quality
from orderlens.schemas import ORDER_COLUMNS, PRODUCTION_SCHEMA
from orderlens.sources.datasets import read_table
from tests.support import assert_same_rows, collect_multiset, run_sql, collect_tuples

QUERIES_WITH_SQL_EQUIVALENT = [
    name for name in get_all_queries() if get_equivalent_sql(name)
]


@pytest.fixture(scope="module", params=QUERIES_WITH_SQL_EQUIVALENT)
def runs(request, spark, shop_dir, awkward_dir, empty_dir):
    """Run a query and its SQL on all datasets concurrently, as no single run saturates the cores."""

    def run_query(data_dir):
        result_df = get_all_queries()[request.param](spark, data_dir)
        return result_df, result_df.toArrow(), run_sql(data_dir, request.param)

    with ThreadPoolExecutor() as pool:
        yield {
            path: pool.submit(run_query, path)
            for path in (shop_dir, awkward_dir, empty_dir)
        }


def test_query_matches_equivalent_sql(runs, data_dir):
    result_df, actual, expected = runs[data_dir].result()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)

    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node for node in ("Cartesian", "NestedLoop", "EvalPython") if node in plan
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (jobs.publish_clean_orders, "clean_orders_with_audit"),
        (jobs.publish_clean_orders_as_written, "legacy_clean_orders"),
    ],
)
def test_published_rows_are_clean_with_sequential_ids_and_timestamps(
    spark, data_dir, query, statement
):
    published = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, statement)
    assert published.schema.names == PRODUCTION_SCHEMA.names
    assert_same_rows(published.select(ORDER_COLUMNS), expected.select(ORDER_COLUMNS))
    assert sorted(published["id"].to_pylist()) == list(range(1, len(published) + 1))

    timestamps = set(published["created_at"].to_pylist())
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    assert len(timestamps) <= 1
    assert all(
        timedelta(0) <= now - timestamp < timedelta(minutes=10)
        for timestamp in timestamps
    )


def test_merge_preserves_existing_ids_and_continues_sequence_for_inserts(
    spark, data_dir
):
    merged = jobs.merge_clean_orders(spark, data_dir).toArrow()
    expected = run_sql(data_dir, "merged_orders")
    assert_same_rows(merged.drop(["id", "created_at"]), expected)

    created_at_by_id = dict(
        collect_tuples(
            read_table(spark, data_dir, "published_orders"), "id", "created_at"
        )
    )
    rows = collect_tuples(merged, "id", "created_at", "published_id")
    assert {
        new_id: created_at for new_id, created_at, old_id in rows if new_id == old_id
    } == created_at_by_id
    inserted_ids = sorted(new_id for new_id, _, old_id in rows if old_id is None)
    next_id = max(created_at_by_id, default=0) + 1
    assert inserted_ids == list(range(next_id, next_id + len(inserted_ids)))


def test_price_preview_returns_up_to_twenty_staged_rows(spark, data_dir):
    preview = collect_multiset(quality.preview_price_cleaning(spark, data_dir))
    all_rows = collect_multiset(run_sql(data_dir, "stripped_prices"))
    assert preview.total() == min(20, all_rows.total())
    assert preview <= all_rows


def test_streaming_import_stages_all_valid_records_with_source_file_name(
    spark, data_dir
):
    staged = live.stream_import_files(spark, data_dir).toArrow()
    records = run_sql(data_dir, "export_records")
    valid_records = records.filter(records["bad_line"].is_null())
    assert_same_rows(staged.drop(["loaded_at"]), valid_records.drop(["bad_line"]))
    assert staged["loaded_at"].null_count == 0
