"""Tests for the named corpus queries on the test datasets, against SQL or held-out labels."""

import os
import subprocess
import sys
from functools import partial

import duckdb
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import avg, expr

from orderlens.llm import near_duplicates, queries
from orderlens.llm.__main__ import main
from orderlens.sources.datasets import read_table, table_path
from tests.support import assert_same_rows


def fraction_matching(df, condition):
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_neighbours,
        queries.benchmark_contamination,
        queries.near_duplicate_groups,
    ],
)
def test_query_matches_equivalent_sql(spark, shop_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(shop_dir, table)}'"
            )
        expected = connection.sql(
            queries.equivalent_sql(query.__name__)
        ).to_arrow_table()
    actual = query(spark, shop_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def test_language_accuracy_on_held_out_documents(spark, shop_dir):
    predictions_df = queries.document_languages(spark, shop_dir)
    eval_df = predictions_df.filter("held_out").join(
        read_table(spark, shop_dir, "documents"), "doc_id"
    )
    assert fraction_matching(eval_df, "lang = lang_pred") >= 0.98


def test_toxicity_recall_and_precision_on_held_out_documents(spark, large_shop_dir):
    predictions_df = queries.document_toxicity(spark, large_shop_dir)
    eval_df = predictions_df.filter("held_out").join(
        read_table(spark, large_shop_dir, "labels"), "doc_id"
    )
    assert fraction_matching(eval_df.filter("toxic = 1"), "predicted") >= 0.9
    assert fraction_matching(eval_df.filter("predicted = 1"), "toxic") >= 0.9


def test_quality_predictions_match_labels(spark, large_shop_dir):
    predictions_df = queries.document_quality(spark, large_shop_dir)
    eval_df = predictions_df.join(read_table(spark, large_shop_dir, "labels"), "doc_id")
    assert fraction_matching(eval_df.filter("quality = 1"), "accepted") >= 0.99
    assert fraction_matching(eval_df.filter("quality = 0"), "accepted") <= 0.05


def test_cli_writes_full_result(spark, shop_dir, tmp_path):
    main(
        [
            "benchmark_contamination",
            "--data",
            shop_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "result")).select("doc_id")
    assert_same_rows(
        output_df, read_table(spark, shop_dir, "documents").select("doc_id")
    )


def test_pickled_task_runs_without_library_installed(tmp_path):
    task = cloudpickle.dumps(
        partial(near_duplicates._sketch, near_duplicates.Likeness())
    )
    script = "import pickle, sys, pyarrow; pickle.load(sys.stdin.buffer)(pyarrow.array(['a b']))"
    worker_env = os.environ | {
        "PYTHONPATH": os.path.dirname(os.path.dirname(cloudpickle.__path__[0]))
    }
    subprocess.run(
        [sys.executable, "-c", script],
        input=task,
        cwd=tmp_path,
        env=worker_env,
        check=True,
    )
