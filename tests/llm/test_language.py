"""Tests for language identification, using synthetic languages."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from spendreach.llm import jobs, language
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import connect_duckdb

SYLLABLES = {
    "aa": "ba do ki lu me no pa ri so tu ve za",
    "bb": "ach ein ber ung sch keit lich ver öl zu",
    "cc": "да не при сто ко ва ли мы",
    "dd": "山 川 田 中 日 本 𠮷",
}


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on an imbalanced corpus where one language is 40x as common as each other one."""
    langs = ["aa"] * 400 + ["bb", "cc", "dd"] * 10
    rows = [
        (n, generate_text(n, 5 + n % 60, SYLLABLES[lang]), lang)
        for n, lang in enumerate(langs)
    ]
    invalid_rows = [
        (None, None, "ee"),
        (1, "12 + 3", "ee"),
        (2, generate_text(2, 9), None),
    ]
    return language.fit_language_model(
        create_documents_df(spark, rows + invalid_rows), 200, landmarks=32
    )


def test_kernel_counts_shared_ngrams_of_all_lengths(monkeypatch):
    monkeypatch.setattr(language, "_GRAMS_PER_PRODUCT", 16)
    texts = ["Abab, ab!", "BAB", "", "größer 𠮷", "ab" * 500]

    def extract_ngrams(text):
        normalized = re.sub(r"[\x00-`{-\x7f]", " ", text.lower()) + " "
        return {
            normalized[pos : pos + n]
            for n in (1, 2, 3, 4)
            for pos in range(len(normalized) - n + 1)
        }

    text_indices, buckets = language.hash_ngrams(pa.array(texts))
    landmarks = language.Landmarks(
        [buckets[text_indices == i] for i in range(len(texts))]
    )
    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    np.testing.assert_allclose(landmarks.kernel(pa.array(texts)), expected)


def test_identifies_rare_languages_in_unseen_texts(spark, model):
    langs = list(SYLLABLES) * 20
    rows = [
        (n, generate_text(1000 + n, 4 + n, SYLLABLES[lang]), "aa")
        for n, lang in enumerate(langs)
    ]
    results = sorted(
        language.identify_language(create_documents_df(spark, rows), model).collect()
    )
    assert model.languages == list(SYLLABLES)
    assert [row.lang_pred for row in results] == langs
    assert all(0.5 < row.score <= 1 for row in results)


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = [
        *edge_case_rows(),
        (1, "12 + 3 = 15 …"),
        (2, "1 " * 100_000 + generate_text(2, 30, SYLLABLES["cc"])),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows), "score")
    results = language.identify_language(docs_df, model).collect()
    assert_columns_preserved(results)
    assert [row.lang_pred for row in results] == ["und"] * 4 + ["aa"] * 4 + [
        "und",
        "cc",
    ]
    assert {row.score for row in results if row.lang_pred == "und"} == {0}
    assert language.identify_language(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(None, "x", "aa")] * 3, "aa")]
)
def test_fits_on_empty_or_minimal_training_data(spark, rows, expected):
    fitted_model = language.fit_language_model(create_documents_df(spark, rows))
    docs_df = create_documents_df(spark, [(1, "Some text")])
    assert (
        language.identify_language(docs_df, fitted_model).first().lang_pred == expected
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    lang_by_id = dict(
        connect_duckdb(sample_dir)
        .execute("SELECT doc_id, lang FROM documents")
        .fetchall()
    )
    results = jobs.language_id(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(lang_by_id)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in results
    )
    assert (
        np.mean(
            [row.lang_pred == lang_by_id[row.doc_id] for row in results if row.held_out]
        )
        > 0.98
    )
