"""Tests for the FM-index and for detecting and removing benchmark contamination."""

import re
from random import Random

import numpy as np
import pytest

from spendreach.llm import decontamination, jobs, jobs_sql
from spendreach.llm.batches import ranges
from spendreach.llm.decontamination import decontaminate, find_contamination
from spendreach.llm.fm_index import PADDING, FMIndex, suffix_array
from spendreach.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, get_physical_plan

QUESTION = "Which of the nine rivers of Uqbar runs north past the old mill"


def create_benchmark_df(spark, items):
    return create_local_dataframe(
        spark, list(items), "item_id long, text string"
    ).coalesce(1)


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


@pytest.mark.parametrize(
    ("length", "symbols"), [(1, 1), (63, 1), (64, 2), (500, 3), (2000, 300)]
)
def test_fm_index_matches_linear_scan(length, symbols):
    rng = Random(length)
    text = [rng.randint(1, symbols) for _ in range(length)]
    terminated = [*text, 0]
    assert list(suffix_array(np.array(terminated))) == sorted(
        range(length + 1), key=lambda i: terminated[i:]
    )

    phrases = [rng.choices(text, k=rng.randint(1, 3)) for _ in range(30)]
    phrases += [text[:6], text[-6:]]
    padded = np.array([phrase + [PADDING] * (6 - len(phrase)) for phrase in phrases])
    index = FMIndex(np.array(text))
    rows, counts = index.search(padded)
    phrase_ids = np.repeat(np.arange(len(phrases)), counts)
    assert sorted(zip(phrase_ids, index.locate(ranges(rows, counts)))) == [
        (phrase_id, pos)
        for phrase_id, phrase in enumerate(phrases)
        for pos in range(length)
        if text[pos : pos + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 5000, "block_bytes": 120}])
def test_hits_items_and_spans_match_brute_force(spark, sizes):
    rng = Random(0)

    def random_text(num_words):
        sampled_words = rng.choices(["a", "A", "b", "é", "É", "𝒜7"], k=num_words)
        return "".join(
            word + rng.choice([" ", ", ", "_", "\n", "\0"]) for word in sampled_words
        )

    items = [(item_id, random_text(rng.randint(4, 7))) for item_id in range(7, 14)]
    items += [
        (2, "É-b-é"),
        (100, items[0][1]),
        items[1],
        (None, random_text(5)),
        (3, "?!"),
        (4, None),
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, random_text(rng.randrange(120))) for doc_id in range(200)]
    )
    results = find_contamination(
        docs_df, create_benchmark_df(spark, items), 4, **sizes
    ).collect()

    for row in results:
        words, hit_positions, matched_ids = tokenize(row.text), set(), set()
        for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in items):
            for window in (
                tokens[pos : pos + 4]
                for pos in range(max(len(tokens) - 3, bool(tokens)))
            ):
                for pos in range(len(words)):
                    if words[pos : pos + len(window)] == window:
                        hit_positions.update(range(pos, pos + len(window)))
                        matched_ids.add(item_id)
        assert (row.n_words, row.n_hit) == (len(words), len(hit_positions))
        assert row.item_ids == sorted(map(str, matched_ids - {None}))
        assert [span.first_word for span in row.spans] == sorted(
            hit_positions - {pos + 1 for pos in hit_positions}
        )
        for first_word, count, start, end in row.spans:
            assert (
                tokenize(row.text[start:end]) == words[first_word : first_word + count]
            )
            assert row.text[start].isalnum() and row.text[end - 1].isalnum()
    assert len(results) == 200 and 50 < sum(row.n_hit > 0 for row in results) < 200


@pytest.mark.parametrize("block_bytes", [1000, 10])
def test_removes_contaminated_passages_and_preserves_other_text(spark, block_bytes):
    prefix, suffix = QUESTION[:27], QUESTION[27:]
    rows = [
        (1, f"Größe: {QUESTION.upper()}? Yes. {QUESTION}. End"),
        (2, f"{QUESTION}?"),
        (3, prefix),
        (4, suffix),
        (5, f"{prefix} ({QUESTION}) {suffix}"),
        (6, f"{prefix} (see Tlön) {suffix}"),
    ]
    benchmark_df = create_benchmark_df(spark, [(1, QUESTION), (2, "See Tlön.")])
    cleaned_df = decontaminate(
        create_documents_df(spark, rows), benchmark_df, block_bytes=block_bytes
    )
    assert "Exchange" not in get_physical_plan(cleaned_df)
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"), [(1, "Größe: ? Yes. . End"), *rows[2:4]]
    )


@pytest.mark.parametrize("can_open", [True, False])
def test_materializes_documents_only_when_tasks_cannot_open_blocks(
    spark, monkeypatch, can_open
):
    materialized_dfs = []
    original_materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    benchmark_df = create_benchmark_df(
        spark, [(1, QUESTION), (2, "See Tlön."), (3, "Ask in Uqbar.")]
    )
    docs_df = create_documents_df(
        spark, [(1, f"So: {QUESTION}? No, see Tlön"), (2, "Ask in (see Tlön) Uqbar")]
    )
    if not can_open:
        monkeypatch.setattr(
            type(docs_df), "inputFiles", lambda _: ["unknown://blocks/0.parquet"]
        )

    result_df = find_contamination(docs_df, benchmark_df, block_bytes=10)
    assert_rows_equal(
        result_df.select("n_hit", "item_ids"), [(15, ["1", "2"]), (2, ["2"])]
    )
    assert_rows_equal(
        decontaminate(docs_df, benchmark_df, block_bytes=10).select("text"),
        [("So: ? No, ",)],
    )
    assert len(materialized_dfs) == (0 if can_open else 6)


def test_searches_every_window_of_long_item(spark):
    words = [f"w{i}" for i in range(70_000)]
    starts = [
        0,
        *range(2**15 - 11, 2**15 + 2),
        2**16 - 1,
        len(words) - 10,
        len(words) - 9,
    ]
    docs_df = create_documents_df(
        spark, [(start, " ".join(words[start : start + 10])) for start in starts]
    )
    result_df = find_contamination(
        docs_df, create_benchmark_df(spark, [(1, " ".join(words))])
    )
    expected = [*((start, 10) for start in starts[:-1]), (starts[-1], 0)]
    assert_rows_equal(result_df.select("doc_id", "n_hit"), expected)


def test_shared_prefix_matches_all_items(spark):
    items = [(item_id, f"{QUESTION} number {item_id}") for item_id in range(2000)]
    docs_df = create_documents_df(spark, [(1, f"{QUESTION}. " * 5000), (2, "number 7")])
    results = find_contamination(docs_df, create_benchmark_df(spark, items)).collect()
    assert [(row.n_hit, len(row.item_ids)) for row in results] == [
        (65_000, 2000),
        (0, 0),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (1, f"{generate_text(1, 100_000)} {QUESTION}"),
        (2, "la " * 100_000 + "end"),
    ]
    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_benchmark_df(spark, [(1, QUESTION), (2, "La la")])
    results = find_contamination(
        with_conflicting_columns(docs_df, "spans"), benchmark_df
    ).collect()
    assert_columns_preserved(results)
    assert [row.n_hit for row in results] == [0] * len(edge_case_rows()) + [13, 100_000]
    assert [row.n_words for row in results[:5]] == [0, 0, 0, 0, 150_000]

    cleaned_rows = decontaminate(
        with_conflicting_columns(docs_df), benchmark_df
    ).collect()
    assert_columns_preserved(cleaned_rows)
    assert [row[:2] for row in cleaned_rows] == [
        *edge_case_rows(),
        (1, f"{generate_text(1, 100_000)} "),
        (2, " end"),
    ]


def test_handles_empty_input(spark):
    docs_df = create_documents_df(spark, [(1, QUESTION), (2, None)])
    result_df = find_contamination(docs_df, create_benchmark_df(spark, []))
    assert_rows_equal(
        result_df.select("n_words", "n_hit", "item_ids"), [(13, 0, []), (0, 0, [])]
    )
    assert decontaminate(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, QUESTION)])
    ).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    result_df = jobs.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, jobs_sql.BENCHMARK_CONTAMINATION)
