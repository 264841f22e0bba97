"""The two feature views used to train the document quality classifiers.

A view is a struct of ``values`` (numeric features) and ``codes`` (hashed categorical features). The
content view uses only word-level statistics, and the metadata view uses none of them.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from spendreach.llm import batches
from spendreach.llm.batches import TokenizedTexts

# Bucket counts for source, language, size and line length.
_CODES_PER_CATEGORY = [256, 64, 32, 64]
NUM_CODES = sum(_CODES_PER_CATEGORY)

# Word classes whose frequency separates prose from junk: words with a symbol or repeated
# punctuation, with a digit, without letters or digits, and at the end of a sentence.
_WORD_CLASS_PATTERNS = [
    r"[#$%&*<>\\^_{|}~]|[!?]{2}",
    r"\d",
    r"^[^\pL\pN]+$",
    r"\pL[.!?]$",
]

# Added to the word count when computing ratios, so that one word cannot dominate a short text.
_SMOOTHING_WORDS = 3

# Repetition is counted within windows of this many words, or any long text would look repetitive.
_REPETITION_WINDOW_WORDS = 100


def content_view() -> Column:
    """Build features for the rates of symbols, all-caps, fragments and repetition in ``text``."""
    values = batches.map_texts(_compute_content_features, "array<float>", "text")
    return F.struct(values.alias("values"), F.array().cast("array<int>").alias("codes"))


def metadata_view() -> Column:
    """Build categorical features from ``source``, ``lang``, ``n_chars`` and mean line length."""
    log_size = F.log1p(F.greatest("n_chars", F.lit(0)))
    num_newlines = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    log_lines = F.log1p(F.coalesce(num_newlines, F.lit(0)))
    # Sizes are bucketed too, so a size far outside the training range does not affect the score.
    categories = [
        F.hash("source"),
        F.hash("lang"),
        F.floor(log_size),
        F.floor(2 * (log_size - log_lines)),
    ]
    offsets = accumulate(_CODES_PER_CATEGORY, initial=0)
    codes = [
        F.pmod(x, n) + offset
        for x, n, offset in zip(categories, _CODES_PER_CATEGORY, offsets)
    ]
    values = F.array().cast("array<float>")
    return F.struct(
        values.alias("values"), F.array(*codes).cast("array<int>").alias("codes")
    )


def _compute_content_features(texts: pa.Array) -> pa.ListArray:
    words = TokenizedTexts.split(texts, batches.WHITESPACE)
    lengths = words.each(pc.utf8_length(words.vocabulary))
    repeats_previous = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    word_masks = [
        *(
            words.each(pc.match_substring_regex(words.vocabulary, pattern))
            for pattern in _WORD_CLASS_PATTERNS
        ),
        words.each(pc.utf8_is_upper(words.vocabulary)) & (lengths > 1),
        lengths <= 3,
        lengths > 20,
        repeats_previous,
    ]
    counts = np.column_stack(
        [
            *map(words.total, word_masks),
            _count_repeated_ngrams(words, 1),
            _count_repeated_ngrams(words, 3),
        ]
    )
    return batches.matrix_to_list_array(
        counts / (words.counts + _SMOOTHING_WORDS)[:, None]
    )


def _count_repeated_ngrams(words: TokenizedTexts, n: int) -> np.ndarray:
    """Count each text's word n-grams that already occurred in the same window."""
    is_window_start = (
        batches.ranges(np.zeros_like(words.counts), words.counts)
        % _REPETITION_WINDOW_WORDS
        == 0
    )
    window_ids = np.cumsum(is_window_start) - 1
    starts = np.flatnonzero(window_ids[n - 1 :] == window_ids[: -(n - 1) or None])
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(n):
        hashes = (hashes + words.ids[starts + i].astype(np.uint64)) * np.uint64(
            0x9E3779B97F4A7C15
        )
    keys = np.sort(window_ids[starts] << 32 | (hashes >> 32).astype(np.int64))
    repeat_window_ids = keys[1:][keys[1:] == keys[:-1]] >> 32
    return np.bincount(
        words.owners[is_window_start][repeat_window_ids], minlength=len(words.counts)
    )
