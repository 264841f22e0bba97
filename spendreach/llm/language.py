"""Language identification by kernel ridge regression on a string kernel.

The kernel counts the distinct character n-grams of length 1 to 4 that two texts share, normalised
so that self-similarity is 1. The Nystroem approximation restricts the regression to a few landmark
texts, so scoring a batch takes two matrix products: n-gram presence times the landmark matrix, and
the resulting kernel times a weight matrix with one column per language.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendreach.llm import batches
from spendreach.llm.rows import pack, unpack
from spendreach.operators.ranking import top_per_group
from spendreach.sources.scratch import materialize

UNDETERMINED = "und"
MAX_EXAMPLES = 12_000
NUM_LANDMARKS = 256

# Each n-gram length is hashed into a separate range of buckets.
_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
_NUM_BUCKETS = _MAX_NGRAM_LENGTH << _BUCKET_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)

_GRAMS_PER_PRODUCT = 4096

_LETTER_PATTERN = r"\p{L}"
_NON_LETTERS = batches.ascii_except(string.ascii_letters)
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))


def hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each text's distinct n-grams, sorted by both.

    Texts are lowercased, ASCII non-letters are replaced with spaces, and a trailing space is added.
    """
    lowered = pc.utf8_lower(texts)
    normalised = (
        batches.concat_utf8(lowered)[0].translate(_NON_LETTERS_TO_SPACES).decode()
    )
    code_points = np.frombuffer(normalised.encode("utf-32-le"), "<u4")
    text_ids = np.arange(
        len(texts), dtype=np.min_scalar_type(len(texts) * _NUM_BUCKETS)
    )
    offsets = np.repeat(text_ids * _NUM_BUCKETS, pc.utf8_length(lowered).to_numpy() + 1)

    ngram_keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for last in range(min(_MAX_NGRAM_LENGTH, len(code_points))):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[last:]) * _HASH_FACTOR
        keys = offsets[last:] + (last << _BUCKET_BITS) + (hashes >> 32 - _BUCKET_BITS)
        ngram_keys.append(
            batches.distinct(keys[offsets[last:] == offsets[: len(keys)]])
        )
    return np.divmod(np.sort(np.concatenate(ngram_keys)).astype(np.int64), _NUM_BUCKETS)


class Landmarks:
    """Reference texts for the kernel approximation, represented by their n-gram buckets."""

    def __init__(self, ngrams: list[np.ndarray]) -> None:
        self._sizes = np.array([len(buckets) for buckets in ngrams])
        self._buckets = batches.distinct(np.concatenate(ngrams))
        columns = [np.packbits(np.isin(self._buckets, buckets)) for buckets in ngrams]
        self._presence = np.column_stack(columns)

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix, with one row per text and one column per landmark."""
        text_ids, buckets = hash_ngrams(texts)
        bucket_index = np.full(_NUM_BUCKETS, -1, np.int32)
        bucket_index[self._buckets] = np.arange(len(self._buckets))
        blocks, columns = np.divmod(bucket_index[buckets], _GRAMS_PER_PRODUCT)

        shared_counts = np.zeros((len(texts), len(self._sizes)), np.float32)
        for block, start in enumerate(
            range(0, len(self._presence), _GRAMS_PER_PRODUCT // 8)
        ):
            landmark_bits = np.unpackbits(
                self._presence[start : start + _GRAMS_PER_PRODUCT // 8], axis=0
            )
            text_bits = np.zeros((len(texts), len(landmark_bits)), np.float32)
            in_block = blocks == block
            text_bits[text_ids[in_block], columns[in_block]] = 1
            shared_counts += text_bits @ landmark_bits.astype(np.float32)
        return shared_counts / np.sqrt(np.outer(np.bincount(text_ids), self._sizes))


@dataclass
class LanguageModel:
    """A language classifier made up of landmarks and one-vs-rest weights for each language."""

    languages: list[str]
    landmarks: Landmarks | None = None
    weights: np.ndarray | None = None

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language and its share of the positive scores."""
        raw_scores = self.landmarks.kernel(texts) @ self.weights
        clipped_scores = np.maximum(raw_scores, 1e-9)
        predictions = pa.array(self.languages).take(raw_scores.argmax(axis=1))
        confidence = clipped_scores.max(axis=1) / clipped_scores.sum(axis=1)
        return pa.StructArray.from_arrays([predictions, confidence], ["lang", "score"])


def fit_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    landmarks: int = NUM_LANDMARKS,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on documents with a non-null ``lang`` and at least one letter in ``text``.

    Samples at most ``max_examples`` distinct, untruncated texts by a hash of id and text. Their
    kernel values against at most ``landmarks`` of them are collected to the driver. Both limits are
    split equally across languages so that rare ones are learned too; allow a few dozen landmarks
    per language.
    """
    counts = dict(docs.groupBy("lang").count().dropna().limit(landmarks + 1).collect())
    if len(counts) > min(landmarks, max_examples):
        raise ValueError("there are more languages than landmarks or examples")
    if (
        not counts
        or (
            examples := _sample_per_language(docs, counts, max_examples // len(counts))
        ).isEmpty()
    ):
        return LanguageModel([])
    is_landmark = F.col("place") <= landmarks // len(counts)

    ngrams = batches.map_texts(_build_ngram_lists, "array<int>", "text")
    landmark_rows = _collect_sorted(
        examples.filter(is_landmark).select("lang", "place", ngrams.alias("grams"))
    )
    basis = Landmarks([buckets.values.to_numpy() for buckets in landmark_rows["grams"]])

    def compute_kernel_rows(texts: pa.Array) -> pa.Array:
        return batches.matrix_to_list_array(basis.kernel(texts))

    kernel_col = batches.map_texts(compute_kernel_rows, "array<float>", "text")
    table = _collect_sorted(
        examples.withColumns({"kernel": kernel_col, "chosen": is_landmark}).drop("text")
    )
    kernel = batches.list_array_to_matrix(table["kernel"]).astype(float)
    languages = table["lang"].unique().to_pylist()
    one_hot_labels = table["lang"].to_numpy()[:, None] == np.array(languages, object)
    normal_matrix = kernel.T @ kernel + ridge * kernel[table["chosen"].to_numpy()]
    return LanguageModel(
        languages, basis, np.linalg.lstsq(normal_matrix, kernel.T @ one_hot_labels)[0]
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on the full ``text``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model had
    no training data. Ties go to the language that sorts first. Rows are scored independently,
    without a shuffle, so duplicates are preserved.
    """
    if not model.languages:
        return unpack(pack(docs), lang_pred=F.lit(UNDETERMINED), score=F.lit(0.0))
    result_schema = "struct<lang: string, score: double>"
    prediction = batches.map_texts(model.classify, result_schema, "text")
    has_letter = F.col("row.text").rlike(_LETTER_PATTERN)
    return unpack(
        pack(docs, best=prediction),
        lang_pred=F.when(has_letter, F.col("best.lang")).otherwise(UNDETERMINED),
        score=F.when(has_letter, F.col("best.score")).otherwise(0.0),
    )


def _sample_per_language(
    docs: DataFrame, counts: dict[str, int], quota: int
) -> DataFrame:
    """Sample up to ``quota`` texts per language, ranked in ``place``, shuffling only the sample."""
    rates = F.map_from_arrays(
        F.lit(list(counts)), F.lit([quota / n for n in counts.values()])
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1) / 2.0**63
    sampled = docs.filter(
        (uniform_hash <= rates[F.col("lang")]) & F.col("text").rlike(_LETTER_PATTERN)
    )
    texts = sampled.select("lang", "text").distinct()
    return materialize(top_per_group(texts, ["lang"], [F.xxhash64("text")], quota))


def _build_ngram_lists(texts: pa.Array) -> pa.ListArray:
    text_ids, buckets = hash_ngrams(texts)
    return batches.group_into_lists(pa.array(buckets, pa.int32()), text_ids, len(texts))


def _collect_sorted(examples: DataFrame) -> pa.Table:
    return examples.toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])
