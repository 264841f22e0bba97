"""Tests for toxicity scoring. The insults are synthetic test data using real and invented words."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spendreach.llm import jobs
from spendreach.llm.labels import sample_labelled_rows
from spendreach.llm.toxicity import fit_toxicity_model, score_toxicity
from spendreach.llm.toxicity_features import distinct_words, compute_toxicity_features
from spendreach.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, connect_duckdb


def labels(spark, rows):
    return create_local_dataframe(spark, list(rows), "doc_id long, toxic int")


def make_comment(seed):
    """Generate a comment. Every fourth seed is toxic; half of those use a stem absent from the lexicons."""
    rng = Random(seed)
    words = generate_text(seed, 20 + seed % 100).split()
    insults = (
        ["idiot", "loser", "scum"]
        if seed % 8
        else [f"grux{suffix}" for suffix in "abcdefghij"]
    )
    for insult in rng.choices(insults, k=0 if seed % 4 else 3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    duplicate_text = f"{make_comment(4)} zebra"
    rows = [(n, make_comment(n)) for n in range(400)] + [
        (n, duplicate_text) for n in range(400, 800, 4)
    ]
    labels_df = labels(
        spark, [(n, int(n % 4 == 0)) for n, _ in rows] + [(9000, 0), (9004, None)]
    )
    return fit_toxicity_model(
        create_documents_df(spark, rows + edge_case_rows()), labels_df, trees=5
    )


def test_normalizes_obfuscated_spellings():
    texts = pa.array(["Id10t! ST*UPID, “looooser” in 2015 idiot", ""])
    normalized = ["".join(words) for words in distinct_words(texts).to_pylist()]
    assert normalized == ["idiot stupid loser in 2015 ", ""]


def test_features_match_hand_computed_values():
    texts = ["YOU are a m0ron!! gruxa", "moron b c d e f g you", "idiot", ""]
    features = compute_toxicity_features(
        {"grux": 4.0, "gru": 2.0, "are ": 1.5}, pa.array(texts)
    )
    expected = {
        "insult_rate": [1 / 5, 1 / 8, 1, 0],
        "abusive_count": [2, 1, 1, 0],
        "suspect_count": [3, 1, 1, 0],
        "stem_weight_count": [5.5, 0, 0, 0],
        "aimed_abuse_rate": [2 / 5, 0, 0, 0],
        "second_person_rate": [1 / 5, 1 / 8, 0, 0],
        "capitals_rate": [1 / 5, 0, 0, 0],
        "disguised_abuse_rate": [1 / 5, 0, 0, 0],
        "exclamation_rate": [2 / 5, 0, 0, 0],
    }
    assert {name: features[name].tolist() for name in expected} == expected


def test_abusive_peak_is_not_diluted_by_document_length():
    filler = "la " * 99
    toxic_text = "idiot loser scum "
    texts = [
        filler * 50 + toxic_text,
        toxic_text,
        f"idiot {filler}" * 3,
        f"idiot {filler[3:]}idiot",
        "",
    ]
    assert compute_toxicity_features({}, pa.array(texts))["abusive_peak"].tolist() == [
        3,
        3,
        1,
        2,
        0,
    ]


def test_learns_stems_from_labels_and_ignores_duplicates(model):
    assert "grux" in model.stems and "zebra" not in model.stems


def test_classifies_unseen_comments(spark, model):
    rows = [(n, make_comment(n)) for n in range(1000, 1200)]
    rows.append((1200, f"{generate_text(1, 40)} 1d10t, l0ser, scuuuum"))
    scored_rows = score_toxicity(create_documents_df(spark, rows), model).collect()
    assert all(
        row.score > 0.7 if row.doc_id % 4 == 0 else row.score < 0.1
        for row in scored_rows
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = [*edge_case_rows(), (1, generate_text(1, 50_000) + " idiot" * 3000)]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows), "score")
    *non_toxic_rows, toxic_row = score_toxicity(docs_df, model).collect()
    assert_columns_preserved(non_toxic_rows)
    assert len(non_toxic_rows) == len(edge_case_rows()) and all(
        0 <= row.score < 0.1 for row in non_toxic_rows
    )
    assert 0.7 < toxic_row.score <= 1
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("marks", "toxic"), [([], []), ([1, 1], [0, 1]), ([0, 1], [1])]
)
def test_fits_on_empty_or_minimal_training_data(spark, marks, toxic):
    docs_df = create_documents_df(spark, [(0, None), (1, "You idiot")])
    fitted_model = fit_toxicity_model(docs_df, labels(spark, enumerate(marks)), trees=1)
    scored_rows = score_toxicity(docs_df, fitted_model).collect()
    assert [row.doc_id for row in scored_rows if row.score > 0.7] == toxic


def test_sample_respects_limit_and_excludes_invalid_labels(spark):
    docs_df = create_documents_df(
        spark, [(n, "a") for n in (1, 1, 2, 3, 4, 5, None)]
    ).select("doc_id", "text")
    labels_df = labels(
        spark, [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (6, 0), (None, 1)]
    )
    assert_rows_equal(
        sample_labelled_rows(docs_df, labels_df, "toxic", 9), [(1, "a", 1), (4, "a", 0)]
    )
    assert sample_labelled_rows(docs_df, labels_df, "toxic", 1).count() == 1


def test_held_out_metrics_on_sample_corpus(spark, large_sample_dir):
    ground_truth = dict(
        connect_duckdb(large_sample_dir)
        .execute("SELECT doc_id, toxic FROM labels")
        .fetchall()
    )
    scored_rows = jobs.toxicity_scores(spark, large_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    eval_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in ground_truth
    ]
    y_true, y_pred, y_score = np.array(
        [(ground_truth[r.doc_id], r.predicted, r.score) for r in eval_rows]
    ).T
    assert y_true[y_pred == 1].mean() > 0.95 and y_pred[y_true == 1].mean() > 0.85
    assert y_score.mean() == pytest.approx(y_true.mean(), abs=0.02)
