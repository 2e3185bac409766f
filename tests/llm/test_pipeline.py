"""End-to-end pipeline tests on the sample corpus with injected bad records and edge cases."""

import shutil
from itertools import starmap

import pytest

import corpus_pipeline
from orderlens.sources.datasets import read_table, table_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    mutate_text,
    documents,
    with_conflicting_columns,
)
from tests.support import get_dataset_dir, collect_tuples


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Run the pipeline and return its input directory, inputs by stage name and final result."""
    source_dir = get_dataset_dir("sf0.001")
    input_dir = tmp_path_factory.mktemp("corpus")
    for table in ("labels", "benchmark"):
        shutil.copy(table_path(source_dir, table), input_dir)
    docs = read_table(spark, source_dir, "documents").drop("n_chars")
    high_quality = docs.join(
        read_table(spark, source_dir, "labels").filter("quality = 1"),
        "doc_id",
        "left_semi",
    )
    first_doc, second_doc = (
        high_quality.filter("length(text) > 3000").orderBy("doc_id").take(2)
    )
    benchmark_text = read_table(spark, source_dir, "benchmark").first().text
    injected_rows = [
        (1001, *first_doc[1:]),
        (1002, mutate_text(first_doc.text, 1, 2), *first_doc[2:]),
        (1003, f"{second_doc.text[:2000]} {benchmark_text}", *second_doc[2:]),
        (1004, "$$$ ".join(first_doc.text.split()), *first_doc[2:]),
    ]
    all_docs = with_conflicting_columns(
        docs.union(documents(spark, injected_rows + EDGE_CASE_ROWS))
    )
    all_docs.write.parquet(table_path(input_dir, "documents"))

    stage_inputs = {}

    def wrap_stage(name, stage):
        def run(session, df, sf_dir):
            stage_inputs[name] = df.toArrow()
            return stage(session, df, sf_dir)

        return name, run

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline, "STAGES", list(starmap(wrap_stage, corpus_pipeline.STAGES))
        )
        result = corpus_pipeline.run(spark, str(input_dir))
    return str(input_dir), stage_inputs, result.toArrow()


def ids(table):
    return set(table["doc_id"].to_pylist())


def test_each_filter_drops_its_injected_rows(history):
    tables = list(history[1].values())
    dropped = [ids(before) - ids(after) for before, after in zip(tables, tables[1:4])]
    assert [doc_ids & {1001, 1002, 1003, 1004} for doc_ids in dropped] == [
        {1004},
        {1001, 1002},
        {1003},
    ]


def test_quality_stage_keeps_documents_labelled_high_quality(spark, history):
    input_dir, stage_inputs, _ = history
    high_quality_ids = ids(
        read_table(spark, input_dir, "labels").filter("quality = 1").toArrow()
    )
    assert high_quality_ids <= ids(stage_inputs["near_duplicates"])


def test_stages_preserve_columns_and_shard_the_mixed_output(history):
    _, stage_inputs, result = history
    assert len({tuple(table.column_names) for table in stage_inputs.values()}) == 1
    mixture = stage_inputs["sharding"]
    assert ids(mixture) < ids(stage_inputs["mixing"]) and len(mixture) > len(
        ids(mixture)
    )
    assert (
        len(set(collect_tuples(result, "shard", "slot"))) == len(result) == len(mixture)
    )
    assert ids(result) == ids(mixture)
