"""Tests for license detection. The documents and their license notices are synthetic."""

import re
from random import Random

import pytest

from spendreach.llm import jobs
from spendreach.llm.license_templates import TEMPLATES, Template
from spendreach.llm.licenses import scan_licenses
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, connect_duckdb, get_physical_plan

FULL_LICENSE_TEXTS = {
    template.license: template.text
    for template in TEMPLATES
    if len(template.text) > 180
}


def to_block_comment(text):
    return "/*\n" + "".join(f" * {line}\r\n" for line in text.splitlines()) + " */\n\n"


CASES = [
    ("Released under the MIT License.", ["MIT"]),
    (
        f"{generate_text(1, 90)} LICENSED UNDER THE APACHE LICENCE V2! {generate_text(2, 90)}",
        ["Apache-2.0"],
    ),
    (
        f"{generate_text(3, 45)}\nLicensed under CC BY-NC 4.0\n{generate_text(4, 45)}",
        ["CC-BY-NC-4.0"],
    ),
    ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
    (
        "So. This work is licensed under the\nGNU General Public License, version 2.",
        ["GPL-2.0"],
    ),
    ("Released under the GPLv3.", ["GPL-3.0"]),
    (f"// SPDX-License-Identifier: LGPL-2.1\n{generate_text(5, 50)}", ["LGPL-2.1"]),
    (
        "All rights reserved. Released under the MIT License.",
        ["MIT", "All-Rights-Reserved"],
    ),
    (
        "Released under the MIT License.\nReleased under the ISC License.",
        ["ISC", "MIT"],
    ),
    ("Released under the MIT License.\n" * 3, ["MIT"]),
    ("This work is licensed under the Acme License.", []),
    ("Licensed under the Apache License, Version 1.1.", []),
    (
        "She studied at MIT, and later lost her driving license. Rights were reserved.",
        [],
    ),
    *(
        (to_block_comment(text) + generate_text(6, 900), [name])
        for name, text in FULL_LICENSE_TEXTS.items()
    ),
    (
        FULL_LICENSE_TEXTS["MIT"].replace(
            "AUTHORS OR COPYRIGHT HOLDERS", "ACME COMPANY"
        ),
        ["MIT"],
    ),
]


def test_identifies_licenses_in_notices_headers_and_full_texts(spark):
    scanned_df = scan_licenses(
        create_documents_df(spark, enumerate(text for text, _ in CASES))
    )
    assert not re.search("Python|Arrow|Exchange|Join", get_physical_plan(scanned_df))
    results = sorted(scanned_df.collect())
    assert [[match.license for match in row.matches] for row in results] == [
        expected for _, expected in CASES
    ]
    assert results[2].matches == [("CC-BY-NC-4.0", 1.0, "Licensed under CC BY-NC 4.0")]
    assert 0.9 < results[-1].dice < 1


def test_detects_full_texts_in_prose_without_blank_lines(spark):
    texts, expected = [], []
    for name, text in FULL_LICENSE_TEXTS.items():
        paragraphs = [" ".join(paragraph.split()) for paragraph in text.split("\n\n")]
        lines = list(filter(None, text.splitlines()))
        for separator, parts in (("\n", paragraphs), ("\n", lines), (" ", paragraphs)):
            texts.append(
                separator.join([generate_text(1, 300), *parts, generate_text(2, 300)])
            )
            expected.append([(name, 1.0)])
    results = sorted(
        scan_licenses(create_documents_df(spark, enumerate(texts))).collect()
    )
    assert [
        [(match.license, match.dice) for match in row.matches] for row in results
    ] == expected
    assert all(
        row.matches[0].passage in " ".join(FULL_LICENSE_TEXTS[row.license].split())
        for row in results
    )


def test_matches_passage_spanning_many_lines(spark):
    words = FULL_LICENSE_TEXTS["MIT"].split()
    text = "\n".join(
        [
            generate_text(1, 300),
            *words[:80],
            *["so"] * 3000,
            *words[80:],
            generate_text(2, 300),
        ]
    )
    result = scan_licenses(create_documents_df(spark, [(1, text)])).first()
    assert result.license == "MIT" and result.dice > 0.95


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_line_range_search_matches_brute_force(spark, threshold):
    rng = Random(0)
    vocabulary = [letter * n for letter in "bcdefghijk" for n in (2, 3)]
    template_words = rng.sample(vocabulary, 12)
    template_bigrams = set(zip(template_words, template_words[1:]))
    texts = []
    for _ in range(200):
        words = template_words[rng.randrange(5) :] * rng.randint(1, 2)
        for word in rng.choices(vocabulary, k=rng.randrange(6)):
            pos = rng.randrange(len(words) + 1)
            words[pos:pos] = [word] * rng.randint(1, 4)
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", "\n-\n"]) for word in words)
        )

    def compute_expected_dice(lines):
        passages = (
            " ".join(lines[i:j]) for j in range(len(lines) + 1) for i in range(j)
        )
        tokenized_passages = (re.findall("[a-z]+", passage) for passage in passages)
        bigram_sets = (set(zip(words, words[1:])) for words in tokenized_passages)
        sizes = (
            (len(bigrams & template_bigrams), len(bigrams) + len(template_bigrams))
            for bigrams in bigram_sets
        )
        scores = ((overlap, 2 * overlap / total) for overlap, total in sizes)
        return max(
            (score for score in scores if score[1] >= threshold), default=(0, None)
        )[1]

    docs_df = create_documents_df(spark, enumerate(texts))
    templates = [Template("x", " ".join(template_words))]
    assert_rows_equal(
        scan_licenses(docs_df, templates, threshold).select("doc_id", "dice"),
        [
            (doc_id, compute_expected_dice(text.splitlines()))
            for doc_id, text in enumerate(texts)
        ],
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_does_not_drop_matches(spark, threshold):
    rng = Random(0)
    vocabulary = [letter * n for letter in "bcdefghijk" for n in (2, 3, 4)]
    tokenized_templates = [
        rng.sample(vocabulary, size) for size in (2, 3, 5, 7, 7, 10, 16, 25)
    ]
    tokenized_docs = []
    for template_words in rng.choices(tokenized_templates, k=300):
        start = rng.randrange(len(template_words) // 2 + 1)
        tokenized_docs.append(
            template_words[start:] + rng.choices(vocabulary, k=rng.randrange(6))
        )

    def find_best_match(words):
        doc_bigrams = set(zip(words, words[1:]))
        template_bigram_sets = [
            set(zip(tokens, tokens[1:])) for tokens in tokenized_templates
        ]
        scores = [
            2 * len(doc_bigrams & bigrams) / (len(doc_bigrams) + len(bigrams))
            for bigrams in template_bigram_sets
        ]
        dice = max(scores)
        return (str(scores.index(dice)), dice) if dice >= threshold else (None, None)

    templates = [
        Template(str(i), " ".join(tokens))
        for i, tokens in enumerate(tokenized_templates)
    ]
    docs_df = create_documents_df(spark, enumerate(map(" ".join, tokenized_docs)))
    assert_rows_equal(
        scan_licenses(docs_df, templates, threshold).select(
            "doc_id", "license", "dice"
        ),
        [
            (doc_id, *find_best_match(words))
            for doc_id, words in enumerate(tokenized_docs)
        ],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*edge_case_rows(), (1, f"{generate_text(1, 100_000)} All rights reserved.")]
    scanned_df = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, rows), "License", "matches")
    )
    results = scanned_df.collect()
    assert_columns_preserved(results)
    assert [row.license for row in results] == [None] * len(edge_case_rows()) + [
        "All-Rights-Reserved"
    ]
    assert results[0].matches == [] and results[0].dice is None
    assert scan_licenses(create_documents_df(spark, []), templates=[]).isEmpty()


def test_detects_all_notices_in_sample_corpus(spark, sample_dir):
    reference_sql = """SELECT doc_id, nullif(regexp_extract(text, '.*(Licens|rights reserved).*'), '')
        FROM documents"""
    result_df = jobs.license_scan(spark, sample_dir).select("doc_id", "passage")
    assert_rows_equal(
        result_df, connect_duckdb(sample_dir).execute(reference_sql).fetchall()
    )
