"""Tests for read consistency of stored tables after successful, failed and repeated writes."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType

from orderlens.errors import (
    OrderlensError,
    ReconciliationError,
    SchemaError,
    TableError,
    reconcile,
)
from orderlens.schemas import STAGING_SCHEMA, build_schema, require_schema
from orderlens.sources.folders import Folder
from orderlens.sources.scratch import (
    new_scratch_path,
    get_checkpoint_dir,
    materialize_to_parquet,
    workspace,
)
from orderlens.sources.warehouse import Warehouse
from tests.support import Stop, make_production_df, make_staged_df, stopping_before

ID_SCHEMA = build_schema(id=LongType())


def test_replace_creates_new_version_and_preserves_reader_snapshots(spark, warehouse):
    table = warehouse.snapshots("demo.numbers", ID_SCHEMA)
    first_snapshot = table.replace(spark.range(3))
    table.replace(table.read().union(table.read()))
    assert table.versions() == [1, 2]
    assert (first_snapshot.count(), table.read(1).count(), table.read().count()) == (
        3,
        3,
        6,
    )


def test_failed_validation_or_crash_preserves_previous_version(
    spark, warehouse, monkeypatch
):
    table = warehouse.snapshots("demo.numbers", ID_SCHEMA)
    table.replace(spark.range(3))
    with pytest.raises(ReconciliationError, match="found 5, expected 4"):
        table.replace(spark.range(5), lambda df: reconcile("rows", df.count(), 4))
    with stopping_before(monkeypatch, "version-"), pytest.raises(Stop):
        table.replace(spark.range(5))
    assert table.read().count() == 3
    assert table.folder.child("_drafts").names("") == []


def test_concurrent_writer_that_commits_second_fails(spark, warehouse):
    table = warehouse.snapshots("demo.numbers", ID_SCHEMA)
    with pytest.raises(TableError, match="another writer"):
        table.replace(spark.range(5), check=lambda _: table.replace(spark.range(2)))
    assert table.read().count() == 2


def test_write_once_rejects_overwrite(spark, warehouse):
    table = warehouse.snapshots("demo.numbers", ID_SCHEMA)
    table.write_once(spark.range(3))
    with pytest.raises(TableError, match="exists already"):
        table.write_once(spark.range(1))


def test_append_is_idempotent_and_uncommitted_files_are_ignored(spark, warehouse):
    table = warehouse.loads("demo.numbers", ID_SCHEMA)
    spark.range(100).write.parquet(f"{table.folder.path}/_drafts/left-by-a-killed-job")
    for load_id in ("2024-04-01 06:00", "a/b*", "2024-04-01 06:00"):
        assert table.append(load_id, spark.range(2)).count() == 2
    assert table.read().count() == 4


def test_missing_table_raises_and_new_table_is_empty(warehouse):
    with pytest.raises(TableError, match="no table"):
        warehouse.staging.read()
    warehouse.staging.create()
    assert warehouse.staging.read().isEmpty()
    assert warehouse.staging.read().schema == STAGING_SCHEMA


def test_schema_drift_raises_descriptive_error(spark, warehouse):
    staged = make_staged_df(spark, {})
    with pytest.raises(
        SchemaError, match="missing zip_code string; unexpected zip_code int"
    ):
        warehouse.staging.append("first", staged.withColumn("zip_code", lit(100)))
    with pytest.raises(SchemaError, match="out of order"):
        require_schema(
            staged.select(*reversed(staged.columns)), STAGING_SCHEMA, "staging"
        )


def test_existing_data_is_read_in_place_and_never_modified(spark, tmp_path):
    make_production_df(spark, {}, {}).write.parquet(str(tmp_path / "old"))
    warehouse = Warehouse(
        spark, tmp_path / "new", production_from=str(tmp_path / "old")
    )
    warehouse.production.replace(warehouse.production.read().filter("id = 1"))
    assert warehouse.production.read().count() == 1
    assert spark.read.parquet(str(tmp_path / "old")).count() == 2


def test_registered_catalog_view_reads_latest_production_version(spark, warehouse):
    for row_count in (1, 2):
        warehouse.production.replace(make_production_df(spark, *[{}] * row_count))
        warehouse.register_production("shop.orders")
        assert spark.table("shop.orders").count() == row_count


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "demo").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(OrderlensError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_without_checkpoint_dir_uses_stable_temp_dir(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    first, second = (
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={})) for _ in "12"
    )
    assert first == second
    assert first.startswith(str(tmp_path))


def test_workspace_cleanup_keeps_only_materialized_result(spark):
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    entries_before = checkpoint_dir.names("")
    with workspace(spark) as store:
        result = materialize_to_parquet(store(spark.range(5)).filter("id > 1"))
    assert result.count() == 3
    assert len(checkpoint_dir.names("")) == len(entries_before) + 1
