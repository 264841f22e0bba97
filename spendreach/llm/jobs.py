"""Jobs that apply one corpus operator to a whole table and return per-row results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendreach.llm import (
    decontamination,
    extraction,
    hamming_search,
    language,
    licenses,
    mixing,
    quality,
    sharding,
    simhash,
    toxicity,
)
from spendreach.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from spendreach.sources.scratch import materialize
from spendreach.sources.tables import read_table

NUM_SHARDS = 16
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)


def license_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = licenses.SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Detect each document's licence, if any, and return the matching passage."""
    scanned = licenses.scan_licenses(
        read_table(spark, data_dir, DOCUMENTS), threshold=threshold
    )
    return scanned.select(
        "doc_id",
        "license",
        "dice",
        F.get("matches", 0)["passage"].alias("passage"),
        F.array_join("matches.license", ",").alias("all_licenses"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the language labels."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = _is_held_out(folds=4, fold=2)
    model = language.fit_language_model(docs.filter(~held_out))
    return language.identify_language(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, *, shards: int = NUM_SHARDS
) -> DataFrame:
    """Build a manifest of each document's shard and slot, plus its shard if one more is added."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    manifest = read_table(spark, data_dir, DOCUMENTS).select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assignments = sharding.assign_shards(
        materialize(manifest), shards, content="text_crc32"
    )
    return assignments.withColumn(
        "grown_shard", sharding.rendezvous_shard("doc_id", shards + 1)
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = _is_held_out(folds=3, fold=1)
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, LABELS).filter(~held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out, "score", predicted
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    max_epochs: float = mixing.MAX_EPOCHS,
) -> DataFrame:
    """Compute how many words each document contributes to a mix the size of the corpus.

    ``weights`` are assigned cyclically to the sources in name order.
    """
    doc_sizes = materialize(
        read_table(spark, data_dir, DOCUMENTS).select(
            "doc_id",
            "source",
            mixing.word_count("text").alias("size"),
            F.xxhash64("doc_id", "text").alias("identity"),
        )
    )
    source_weights = mixing.assign_cyclic_weights(doc_sizes, weights)
    mixed = mixing.mix_sources(
        doc_sizes, source_weights, "size", "identity", max_epochs=max_epochs
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = quality.QUALITY_THRESHOLD
) -> DataFrame:
    """Score every document for quality and flag whether to keep it."""
    doc_views = quality.build_document_views(read_table(spark, data_dir, DOCUMENTS))
    model = quality.fit_quality_model(doc_views, read_table(spark, data_dir, LABELS))
    scored = quality.score_views(doc_views, model, threshold)
    return scored.select("doc_id", "score", "keep", "content_score", "metadata_score")


def benchmark_contamination(
    spark: SparkSession,
    data_dir: str,
    *,
    window_words: int = decontamination.WINDOW_WORDS,
) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which items match."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in (DOCUMENTS, BENCHMARK)
    )
    return decontamination.find_contamination(docs, benchmark, window_words).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extraction.extract_main_text(read_table(spark, data_dir, PAGES))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find each query's ``k`` nearest embeddings by Hamming distance over their sign bits.

    The queries are the embeddings whose id is divisible by ``query_every``.
    """
    embeddings = read_table(spark, data_dir, EMBEDDINGS)
    code = hamming_search.binarize_vector("embedding").alias("code")
    codes = materialize(embeddings.select(F.col("vec_id").alias("id"), code))
    return hamming_search.find_nearest_neighbors(
        codes.filter(F.col("id") % query_every == 0), codes, k
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = simhash.SHINGLE_WORDS,
    radius: int = simhash.HAMMING_RADIUS,
) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    groups = simhash.find_near_duplicate_groups(docs, shingle_words, radius)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether a document is in the fold held out from training; never null."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold).alias("held_out")
