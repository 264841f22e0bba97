"""Tests for the co-trained quality classifier. The low-quality documents are synthetic."""

import numpy as np
import pytest

from spendreach.llm import jobs
from spendreach.llm.quality import (
    build_document_views,
    fit_quality_model,
    score_quality,
)
from spendreach.llm.tables import DOCUMENTS, LABELS
from spendreach.sources.tables import create_local_dataframe, read_table
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def labels(spark, rows):
    return create_local_dataframe(spark, list(rows), "doc_id long, quality int")


def page(number):
    """Build a document row, with low-quality text for odd IDs.

    The "archive" and "mill" sources never appear in the labeled set (IDs below 200).
    """
    text = generate_text(number, 30 + number % 50)
    if number % 2:
        text = text.replace(" ", "### ")[: len(text)]
    sources = ["library", "farm"] if number < 200 else ["archive", "mill"]
    return number, text, "en", sources[number % 2]


@pytest.fixture(scope="module")
def corpus(spark):
    label_rows = [(doc_id, 1 - doc_id % 2) for doc_id in range(200)]
    edge_case_labels = [
        (9000, None),
        (None, 1),
        (9004, 1),
        (9004, 1),
        (9003, 0),
        (9003, 1),
    ]
    docs_df = create_documents_df(spark, [*map(page, range(600)), *edge_case_rows()])
    return build_document_views(docs_df), labels(spark, label_rows + edge_case_labels)


@pytest.fixture(scope="module")
def model(corpus):
    return fit_quality_model(*corpus, per_round=100)


def test_co_training_generalizes_to_unlabeled_sources(spark, corpus, model):
    def compute_accuracy(fitted_model, score_col):
        results = score_quality(
            create_documents_df(spark, map(page, range(600, 700))), fitted_model
        ).collect()
        return np.mean(
            [abs(row[score_col] - (1 - row.doc_id % 2)) < 0.1 for row in results]
        )

    assert model.pseudo_labels["metadata"] == pytest.approx(300, abs=2)
    assert model.pseudo_labels["content"] > 0
    assert (
        compute_accuracy(model, "score")
        == compute_accuracy(model, "metadata_score")
        == 1
    )
    assert (
        compute_accuracy(fit_quality_model(*corpus, rounds=0), "metadata_score") < 0.1
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = [*edge_case_rows(), (1, generate_text(1, 1000) + " buy###" * 100_000)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "keep"
    )
    results = score_quality(docs_df, model).collect()
    assert_columns_preserved(results)
    assert [row.score for row in results[:4]] == [0] * 4 and results[
        5
    ].score == results[6].score
    assert [row.keep for row in results] == [False] * 4 + [True] * 4 + [False]
    assert score_quality(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("marks", "kept"),
    [([], "1111"), ([1, 1], "1111"), ([0], "0000"), ([1, 0, 1, 0], "1010")],
)
def test_fits_with_few_or_no_labels(spark, marks, kept):
    docs_df = create_documents_df(spark, map(page, range(4)))
    fitted_model = fit_quality_model(
        build_document_views(docs_df), labels(spark, enumerate(marks)), rounds=1
    )
    assert (
        "".join(
            f"{row.keep:d}" for row in score_quality(docs_df, fitted_model).collect()
        )
        == kept
    )


def test_held_out_accuracy_on_sample_corpus(spark, large_sample_dir):
    docs_df, labels_df = (
        read_table(spark, large_sample_dir, table) for table in (DOCUMENTS, LABELS)
    )
    fitted_model = fit_quality_model(
        build_document_views(docs_df), labels_df.filter("doc_id % 2 = 0"), 300
    )
    held_out_df = score_quality(docs_df, fitted_model).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    y_true, y_pred = np.array(held_out_df.select("quality", "keep").collect()).T
    assert y_pred[y_true == 1].mean() > 0.995 and y_pred[y_true == 0].mean() < 0.03


def test_job_scores_every_document(spark, sample_dir):
    results = jobs.quality_scores(spark, sample_dir).collect()
    assert (
        len({row.doc_id for row in results})
        == read_table(spark, sample_dir, DOCUMENTS).count()
    )
    assert 0.8 < np.mean([row.keep for row in results]) < 0.9
