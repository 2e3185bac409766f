"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``. ``docs`` is the output of the previous stage, and
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.
Every stage preserves the columns of ``docs``; the last adds two. The underlying operators define
how nulls, empty strings, ties and duplicate rows are handled. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import (
    decontamination,
    kneser_ney,
    mixing,
    near_duplicates,
    quality,
    sharding,
)
from orderlens.sources.datasets import read_table
from orderlens.sources.scratch import materialize_to_parquet, workspace

SHARDS = 24


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or score poorly under a model trained on trusted ones."""
    trusted_docs = quality.select_trusted_documents(
        docs, read_table(spark, sf_dir, "labels")
    )
    return quality.drop_rejected(docs, kneser_ney.train(trusted_docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count."""
    return mixing.mix(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard."""
    return sharding.with_shards(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_to_parquet(final_stage(spark, docs, sf_dir))
