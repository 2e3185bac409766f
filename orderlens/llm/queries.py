"""Queries that take ``(spark, data_dir)`` and run one corpus operator over its full input table."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from orderlens.llm import (
    decontamination,
    kneser_ney,
    languages,
    lines,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    sharding,
    toxicity,
)
from orderlens.sources.datasets import read_table, read_tables
from orderlens.sources.scratch import materialize_to_parquet


def held_out() -> Column:
    """Flag the 25% of documents held out from model training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each document by perplexity, training on those labelled high quality."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    model = kneser_ney.train(quality.select_trusted_documents(docs, labels))
    return quality.classify(docs, model).drop("fingerprint")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = materialize_to_parquet(neighbours.build_index(embeddings))
    return neighbours.search(index, embeddings.filter(col("vec_id") % 50 == 0), k=5)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines from each document and report their positions."""
    cleaned = lines.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn("n_removed", size("removed"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = languages.identify(docs, languages.train(docs.filter(~held_out())))
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without held-out labels."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    scored = toxicity.score(docs, toxicity.train(docs, labels.filter(~held_out())))
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(), "score", predicted, "n_clauses")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture of documents that upweights small sources."""
    details = ("n_tokens", "epoch", "position", "weight", "exponent")
    return mixing.mix(read_table(spark, data_dir, "documents"), details=details)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and which items it matches."""
    doc_matches = decontamination.find_matches(
        *read_tables(spark, data_dir, "documents", "benchmark")
    )
    item_ids = array_distinct(
        array_compact(col("matches.item_id").cast("array<string>"))
    )
    return doc_matches.select(
        "doc_id",
        "n_words",
        decontamination.count_covered_words(col("matches")).alias("n_hit"),
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(array_sort(item_ids), ","), 256).alias("items_sha256"),
        (size("matches") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    config = near_duplicates.Likeness(shingle_words=3, threshold=0.85)
    groups = near_duplicates.find_duplicate_groups(
        read_table(spark, data_dir, "documents"), config
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return groups.select("doc_id", "n_shingles", "component_id", is_canonical)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 24 shards balanced by byte size, co-locating identical texts."""
    assignments = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), shards=24
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


QUERIES = (
    document_quality,
    nearest_neighbours,
    deduplicated_lines,
    document_languages,
    document_toxicity,
    source_mixture,
    benchmark_contamination,
    near_duplicate_groups,
    balanced_shards,
)


def equivalent_sql(query_name: str) -> str:
    """Return the brute-force DuckDB SQL that produces the same result as the named query."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
