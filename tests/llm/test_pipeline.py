"""End-to-end tests for the corpus pipeline, using a synthetic corpus with known defects."""

from collections import Counter

import pytest

import corpus_pipeline
from spendreach.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from spendreach.sources.scratch import materialize
from spendreach.sources.tables import create_local_dataframe, table_path
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_output_table

QUESTION = generate_text(-1, 18)
CLEAN_DOCS = {doc_id: generate_text(doc_id + 2, 100) for doc_id in range(120)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 100).replace(" ", "$$$ ")
    for doc_id in range(200, 240)
}
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[0],
    301: CLEAN_DOCS[0].replace(" ", "  "),
    302: CLEAN_DOCS[1],
}
CONTAMINATED_DOCS = {
    400: f"{generate_text(400, 90)} {QUESTION} {generate_text(401, 90)}",
    401: QUESTION,
}


def write_corpus(spark, output_dir, doc_rows, label_rows, benchmark_rows):
    tables = {
        DOCUMENTS.name: with_conflicting_columns(
            create_documents_df(spark, doc_rows), "keep", "shard"
        ),
        LABELS.name: create_local_dataframe(spark, label_rows, LABELS.schema),
        BENCHMARK.name: create_local_dataframe(spark, benchmark_rows, BENCHMARK.schema),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(table_path(str(output_dir), name))
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    doc_rows = [
        (doc_id, text, "en", "common" if doc_id % 10 else "rare")
        for doc_id, text in texts.items()
    ]
    label_rows = [
        (doc_id, int(doc_id in CLEAN_DOCS), 0)
        for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
        if doc_id % 3
    ]
    output_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        spark, output_dir, doc_rows + edge_case_rows(), label_rows, [("1", QUESTION)]
    )


@pytest.fixture(scope="module")
def after(spark, corpus_dir):
    """Run the stages in order and return their output rows, keyed by stage name."""
    docs_df = read_output_table(spark, corpus_dir, DOCUMENTS.name)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        results[name] = docs_df.collect()
    return results


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_quality_stage_drops_low_quality_and_blank_documents(after):
    assert ids(after["quality"]) == Counter(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, 9003, 9004, 9004, None]
    )


def test_near_dedup_keeps_one_document_per_duplicate_group(after):
    assert ids(after["near_dedup"]) == Counter(
        [*CLEAN_DOCS, *CONTAMINATED_DOCS, 9003, 9004, None]
    )


def test_decontamination_removes_benchmark_passages(after):
    cleaned_text = f"{generate_text(400, 90)} . {generate_text(401, 90)}"
    unchanged_rows = [
        row for row in after["near_dedup"] if row.doc_id not in CONTAMINATED_DOCS
    ]
    assert_rows_equal(
        after["decontamination"],
        [*unchanged_rows, (400, cleaned_text, "en", "rare", len(cleaned_text))],
    )


def test_mixing_upsamples_small_sources(after):
    assert set(after["mixing"]) <= set(after["decontamination"])
    # One very long document dominates the word count, so both named sources hit the three-epoch cap.
    assert set(ids(row for row in after["mixing"] if row.source).values()) == {3}
    assert ids(after["mixing"])[9003] == 1


def test_sharding_assigns_unique_slot_to_each_copy(after):
    assert_rows_equal([row[:-2] for row in after["sharding"]], after["mixing"])
    assert len({(row.shard, row.slot) for row in after["sharding"]}) == len(
        after["mixing"]
    )


def test_run_chains_all_stages(spark, corpus_dir, after):
    assert_rows_equal(corpus_pipeline.run(spark, corpus_dir), after["sharding"])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_edge_case_rows(spark, corpus_dir, name, stage):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows()), "bytes_before", "copies", "slot"
    )
    result_df = stage(spark, docs_df, corpus_dir)
    assert result_df.drop("shard", "slot").columns == DOCUMENTS.schema.names
    assert result_df.count() == (4 if name == "near_dedup" else len(edge_case_rows()))


def test_empty_input_returns_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert (
        result_df.columns == [*DOCUMENTS.schema.names, "shard", "slot"]
        and result_df.isEmpty()
    )
