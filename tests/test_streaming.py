"""Streaming tests for late data, varying batch boundaries and restarts. All data is synthetic."""

import os
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, month

from orderlens.sources.datasets import read_table, table_path
from orderlens.sources.tables import StoredTable
from orderlens.streaming.imports import start_import
from orderlens.streaming.monitors import LiveLoadQuality, LiveUnknownCities
from orderlens.streaming.orders import LiveOrders
from orderlens.streaming.replay import replay_staging
from orderlens.streaming.revenue import LiveRevenue
from orderlens.streaming.sinks import UpsertTable
from tests.support import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    Stop,
    assert_same_rows,
    get_executed_plan,
    make_df,
    run_sql,
    make_staged_df,
    collect_tuples,
    write_export,
)

STREAM_CONSUMERS = {
    "stream_clean_upsert": LiveOrders,
    "stream_monthly_revenue": lambda warehouse, *_: LiveRevenue(warehouse),
    "stream_load_quality": lambda warehouse, *_: LiveLoadQuality(warehouse),
    "stream_unknown_cities": LiveUnknownCities,
}


def crash_after_first_write(monkeypatch, start_query):
    """Fail a stream after a batch is written to a table but before the checkpoint commit."""
    original_publish = StoredTable._publish

    def publish_and_fail(*args):
        original_publish(*args)
        raise Stop

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patched.setattr(StoredTable, "_publish", publish_and_fail)
        start_query().awaitTermination()


@pytest.mark.parametrize("name", STREAM_CONSUMERS)
def test_out_of_order_loads_and_crash_do_not_change_result(
    warehouse, awkward_dir, awkward_inputs, monkeypatch, name
):
    staged, *lookups = awkward_inputs
    is_recent = month("loaded_at") > 10

    def start_query():
        return STREAM_CONSUMERS[name](warehouse, *lookups).start(
            warehouse.staging.read_stream()
        )

    warehouse.staging.append("recent", staged.filter(is_recent))
    start_query().awaitTermination()
    warehouse.staging.append("late", staged.filter(~is_recent))
    crash_after_first_write(monkeypatch, start_query)
    start_query().awaitTermination()

    result = STREAM_CONSUMERS[name](warehouse, *lookups).read()
    assert_same_rows(result, run_sql(awkward_dir, name))


def test_correction_moves_revenue_to_new_month_and_stale_version_is_ignored(
    spark, warehouse
):
    revenue = LiveRevenue(warehouse)
    events = [
        (MONDAY, "1/15/2024", "10", (date(2024, 1, 1), 1, 10)),
        (WEDNESDAY, "2/15/2024", "12", (date(2024, 2, 1), 1, 12)),
        (TUESDAY, "3/15/2024", "99", (date(2024, 2, 1), 1, 12)),
    ]
    for loaded_at, order_date, amount, expected in events:
        version = {
            "order_date": order_date,
            "total_price": amount,
            "loaded_at": loaded_at,
        }
        warehouse.staging.append(amount, make_staged_df(spark, version))
        revenue.start(warehouse.staging.read_stream()).awaitTermination()
        assert collect_tuples(revenue.read()) == [expected]


def test_import_resumes_after_crash_and_ingests_files_with_old_mtime(
    warehouse, tmp_path, monkeypatch
):
    for name in "ab":
        input_dir = write_export(
            tmp_path / "in" / f"{name}.csv", {"order_id": name}, f"cut {name}"
        )

    def start_query(**options):
        return start_import(
            warehouse, input_dir, warehouse.staging, files_per_batch=1, **options
        )

    crash_after_first_write(monkeypatch, start_query)
    query = start_query(interval="100 milliseconds")
    try:
        query.processAllAvailable()
        write_export(tmp_path / "c.csv", {"order_id": "c"})
        os.utime(tmp_path / "c.csv", (0, 0))
        (tmp_path / "in" / "c.csv").hardlink_to(tmp_path / "c.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        warehouse.staging.read().select("order_id"), [("a",), ("b",), ("c",)]
    )
    assert_same_rows(
        warehouse.bad_lines.read(), [("a.csv", "cut a"), ("b.csv", "cut b")]
    )


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_upsert_skips_replayed_batches_and_accepts_empty_batches(spark, warehouse):
    batch = make_df(spark, "key string, n long", [("a", 1), (None, 1)])
    table = UpsertTable(
        warehouse, "demo.sums", batch.schema, "key", add_up, rows_per_file=1
    )
    for batch_id in (0, 1, 1, 2, 2, 0):
        table.upsert(batch, batch_id)
    assert_same_rows(table.read(), [("a", 3), (None, 3)])
    table.upsert(batch.limit(0), 3)
    table.upsert(batch.filter("key IS NULL"), 4)
    assert_same_rows(table.read(), [("a", 3), (None, 4)])
    assert "Exchange" not in get_executed_plan(table.read())


def test_small_batch_does_not_read_or_rewrite_unaffected_files(spark, warehouse):
    def ingest_orders(load_id, order_numbers, **overrides):
        orders = [
            {"order_id": f"ORD-{number:03d}", **overrides} for number in order_numbers
        ]
        warehouse.staging.append(load_id, make_staged_df(spark, *orders))
        revenue.start(warehouse.staging.read_stream()).awaitTermination()

    revenue = LiveRevenue(warehouse)
    revenue.winners.rows_per_file = 20
    ingest_orders("history", range(200), total_price="1")
    order_files = revenue.winners.read().select(
        input_file_name().alias("file"), "order_id"
    )
    unaffected_files = (
        order_files.groupBy("file")
        .agg(F.max("order_id").alias("last"))
        .filter("last < 'ORD-150'")
    )
    # Deliberately corrupt these files so the next batch fails if it reads any of them.
    for row in unaffected_files.collect():
        Path(urlparse(row.file).path).write_text("not Parquet")

    ingest_orders("correction", [150], total_price="11", loaded_at=TUESDAY)
    assert collect_tuples(revenue.read()) == [(None, 200, 210)]
    assert [df.count() for df in revenue.winners.changes(1)] == [20, 20]


@pytest.mark.parametrize(
    "name", ["stream_clean_upsert", "stream_monthly_revenue", "stream_unknown_cities"]
)
def test_many_small_files_do_not_change_result(
    spark, warehouse, awkward_dir, awkward_inputs, name
):
    consumer = STREAM_CONSUMERS[name](warehouse, *awkward_inputs[1:])
    getattr(consumer, "winners", consumer.table).rows_per_file = 25
    consumer.start(
        replay_staging(spark, table_path(awkward_dir, "raw_orders"), 4)
    ).awaitTermination()
    assert_same_rows(consumer.read(), run_sql(awkward_dir, name))


@pytest.mark.parametrize("files", [1, 8])
def test_replay_splits_input_into_micro_batches(
    spark, warehouse, awkward_dir, tmp_path, files
):
    staged = read_table(spark, awkward_dir, "raw_orders")
    path = str(tmp_path / "staged")
    staged.repartition(files).write.parquet(path)
    query = LiveLoadQuality(warehouse).start(replay_staging(spark, path, batches=4))
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert (len(batch_sizes), sum(batch_sizes)) == (4, staged.count())
    assert (path in query.lastProgress.sources[0].description) == (files == 8)


def test_upsert_merges_only_duplicate_keys(spark, warehouse):
    def merge_spy(rows):
        merged_counts.append(rows.count())
        return add_up(rows)

    merged_counts = []
    history = spark.range(200).selectExpr("string(id) AS key", "1L AS n")
    table = UpsertTable(
        warehouse, "demo.sums", history.schema, "key", merge_spy, rows_per_file=50
    )
    table.upsert(history, 0)
    table.upsert(history.filter("int(key) % 20 = 0"), 1)
    assert merged_counts == [0, 20]
    assert_same_rows(table.read(), [(str(n), 1 if n % 20 else 2) for n in range(200)])


def test_revenue_upserts_only_latest_version_in_batch(spark, warehouse, monkeypatch):
    def upsert_spy(table, rows, batch_id):
        upserted_counts.append(rows.count())
        original_upsert(table, rows, batch_id)

    upserted_counts = []
    original_upsert = UpsertTable.upsert
    monkeypatch.setattr(UpsertTable, "upsert", upsert_spy)
    versions = [{"total_price": "1"}] * 9 + [{"total_price": "5", "loaded_at": TUESDAY}]
    warehouse.staging.append("versions", make_staged_df(spark, *versions))
    revenue = LiveRevenue(warehouse)
    revenue.start(warehouse.staging.read_stream()).awaitTermination()
    assert (upserted_counts, collect_tuples(revenue.read())) == ([1], [(None, 1, 5)])
