"""Tests for mixing sources according to target weights."""

import re
from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from spendreach.llm import jobs
from spendreach.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    explode_copies,
    word_count,
)
from spendreach.operators.joins import BROADCAST_SETTING
from spendreach.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, connect_duckdb, get_physical_plan, settings


def run_mix_sources(docs_df, weights, **options):
    weights_df = create_local_dataframe(
        docs_df.sparkSession, list(weights.items()), "source string, weight double"
    )
    return mix_sources(docs_df, weights_df, word_count("text"), **options)


def reference_targets(sizes, weights, budget, max_epochs):
    targets, uncapped = dict.fromkeys(sizes, 0), {
        source for source in sizes if weights.get(source)
    }
    while uncapped:
        level = Fraction(budget) / sum(weights[source] for source in uncapped)
        targets |= {
            s: min(level * weights[s], Fraction(max_epochs) * sizes[s])
            for s in uncapped
        }
        capped = {
            source for source in uncapped if targets[source] < level * weights[source]
        }
        if not capped:
            break
        budget -= sum(targets[source] for source in capped)
        uncapped -= capped
    return targets


def assert_valid_mixture(rows, size_fn, weights, share=1, max_epochs=3):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += size_fn(row)
        sampled_sizes[row.source] += size_fn(row) * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], size_fn(row))
    targets = reference_targets(
        source_sizes, weights, Fraction(share) * sum(source_sizes.values()), max_epochs
    )
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        assert abs(row.copies - row.target / (row.source_size or 1)) < 1 + 1e-9
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2 + 1e-6
        )


def words(row):
    return len((row.text or "").split())


@pytest.fixture
def skewed(spark):
    """Build a skewed corpus where capping the smallest source pushes others over the epoch cap."""
    rng = Random(0)
    sources = (
        ["hot"] * 600 + ["mid"] * 75 + [None] * 50 + ["tiny"] * 2 + ["unlisted", ""] * 5
    )
    rows = [
        (doc_id, "w " * rng.randrange(40), None, source)
        for doc_id, source in enumerate(sources)
    ]
    return create_documents_df(spark, rows)


WEIGHTS = {"hot": 1, "mid": 2, None: 2, "tiny": 5, "": 0, "absent": 9}


@pytest.mark.parametrize(("share", "epochs"), [(1, 3), (0.25, 1.5), (5, 2)])
def test_targets_and_samples_match_reference_water_filling(skewed, share, epochs):
    mixed_df = run_mix_sources(skewed, WEIGHTS, share=share, max_epochs=epochs)
    assert not re.search("Python|Arrow|hashpartitioning", get_physical_plan(mixed_df))
    assert_valid_mixture(mixed_df.collect(), words, WEIGHTS, share, epochs)


def test_sample_depends_on_seed_but_not_partitioning_or_join_strategy(spark, skewed):
    baseline_rows = sorted(run_mix_sources(skewed, WEIGHTS).collect())
    with settings(spark, {BROADCAST_SETTING: 0}):
        assert_rows_equal(
            run_mix_sources(skewed.repartition(5), WEIGHTS), baseline_rows
        )
    assert sorted(run_mix_sources(skewed, WEIGHTS, seed=1).collect()) != baseline_rows


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "a10", "a9", "é", "Ｚ", "𝒜", None]
    docs_df = create_documents_df(
        spark, [(0, "", None, source) for source in sources[::-1] * 2]
    )
    assert_rows_equal(
        assign_cyclic_weights(docs_df, [1, 2, 3]), zip(sources, [1.0, 2.0, 3.0] * 3)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *edge_case_rows(),
        (1, "a\xa0b\vc", None, "short"),
        (2, " ", None, "wordless"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "target", "copies"
    )
    mixed_df = run_mix_sources(docs_df, {None: 1, "short": 1, "wordless": 1})
    results = mixed_df.collect()
    assert_columns_preserved(results)
    assert len(results) == len(rows) and results[5].copies == results[6].copies
    assert [row[-3:] for row in results[-2:]] == [(2, 6, 3), (0, 0, 0)]
    exploded_df = explode_copies(mixed_df).filter("doc_id IN (1, 2)")
    assert_rows_equal(exploded_df.select("doc_id", "epoch"), [(1, 0), (1, 1), (1, 2)])
    assert run_mix_sources(create_documents_df(spark, []), {}).isEmpty()


def test_job_produces_valid_mixture_on_sample_corpus(spark, sample_dir):
    texts = dict(
        connect_duckdb(sample_dir)
        .execute("SELECT doc_id, encode(text) FROM documents")
        .fetchall()
    )
    results = jobs.source_mix(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:2] for row in results],
        [(doc_id, len(text.split())) for doc_id, text in texts.items()],
    )
    assert all(row.taken == row.copies * row.size for row in results)
    weights = {
        source: 1 + i % 3
        for i, source in enumerate(sorted({row.source for row in results}))
    }
    assert_valid_mixture(results, lambda row: row.size, weights)
