"""Tests that job results are independent of row order, file layout and join strategy.

A task retried after executor loss receives its rows in a different order, and lookup tables for
a large corpus are too big to broadcast. Neither should affect the result.
"""

import pytest
from pyspark.sql import functions as F

from spendreach.llm import jobs
from spendreach.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from spendreach.operators.joins import BROADCAST_SETTING
from spendreach.sources.tables import table_path
from tests.support import assert_rows_equal, settings, read_output_table

LARGE_INPUT_CONF = {
    BROADCAST_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 5,
}


@pytest.fixture(scope="module")
def shuffled_dir(spark, sample_dir, tmp_path_factory):
    """The sample corpus with its rows in another order and in several files."""
    output_dir = str(tmp_path_factory.mktemp("shuffled"))
    for table in (DOCUMENTS, LABELS, BENCHMARK, PAGES, EMBEDDINGS):
        df = read_output_table(spark, sample_dir, table.name)
        shuffled_df = df.repartition(3).sortWithinPartitions(F.xxhash64(*df.columns))
        shuffled_df.write.parquet(table_path(output_dir, table.name))
    return output_dir


@pytest.mark.parametrize(
    "job",
    [
        jobs.language_id,
        jobs.shard_assignment,
        jobs.toxicity_scores,
        jobs.source_mix,
        jobs.quality_scores,
        jobs.benchmark_contamination,
        jobs.page_text,
        jobs.nearest_embeddings,
        jobs.near_duplicates,
    ],
)
def test_results_are_independent_of_data_layout_and_join_strategy(
    spark, sample_dir, shuffled_dir, job
):
    expected = job(spark, sample_dir).collect()
    with settings(spark, LARGE_INPUT_CONF):
        assert_rows_equal(job(spark, shuffled_dir), expected)
    assert expected
