"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output, and the directory containing the labels
and the benchmark. All but the last return the five columns of ``documents``; any extra input
columns are ignored, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendreach.llm import decontamination, mixing, quality, sharding, simhash
from spendreach.llm.jobs import NUM_SHARDS, SOURCE_WEIGHTS
from spendreach.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from spendreach.sources.scratch import materialize
from spendreach.sources.tables import read_table

DOCUMENT_COLUMNS = DOCUMENTS.schema.names


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank ones."""
    labels = read_table(spark, sf_dir, LABELS)
    model = quality.fit_quality_model(quality.build_document_views(docs), labels)
    return quality.score_quality(docs, model).filter("keep").select(DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and recompute ``n_chars`` for the modified texts only."""
    sized_docs = docs.select(
        *DOCUMENT_COLUMNS, F.octet_length("text").alias("bytes_before")
    )
    cleaned = decontamination.decontaminate(
        sized_docs, read_table(spark, sf_dir, BENCHMARK)
    )
    is_modified = F.octet_length("text") != F.col("bytes_before")
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights, emitting zero to three copies of each document."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    n_words = mixing.word_count("text")
    doc_hash = F.xxhash64("doc_id", "text")
    return mixing.explode_copies(
        mixing.mix_sources(docs, weights, n_words, doc_hash)
    ).select(DOCUMENT_COLUMNS)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including repeated ones, a ``shard`` and a ``slot`` within it."""
    return sharding.assign_shards(docs.select(DOCUMENT_COLUMNS), NUM_SHARDS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("mixing", mix_to_target_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``; empty input gives an empty result.

    Each stage's output is materialized as Parquet in the shared scratch directory for the next stage.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
