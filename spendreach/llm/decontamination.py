"""Detect and remove benchmark passages in training documents.

Each task splits its documents into shards of a few megabytes and builds a word-level FM-index per
shard. Benchmark phrases are located by backward search, and overlapping or adjacent matches are
merged into spans. Documents are never shuffled, so neither duplicates nor very common passages
cause task skew.

Spark tokenizes the benchmark once and writes it in blocks to the shared scratch directory.
Tasks read one block at a time, so each shard is indexed once regardless of benchmark size.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendreach.llm import batches
from spendreach.llm.batches import TokenizedTexts
from spendreach.llm.fm_index import PADDING, FMIndex
from spendreach.llm.rows import pack, unpack
from spendreach.sources.scratch import materialize, new_scratch_dir

WINDOW_WORDS = 10
SHARD_BYTES = 2 * 2**20
BLOCK_BYTES = 16 * 2**20

_WINDOW_BATCH_SIZE = 2**15

_SEPARATORS = batches.ascii_except(string.ascii_letters + string.digits)

# Terminates each document in a shard's index. Word symbols start at the next value.
_BOUNDARY_SYMBOL = 1

_BLOCK_SCHEMA = "item_ids array<string>, counts array<long>, vocabulary array<string>, words array<int>"

_SPAN_FIELDS = ["first_word", "n_words", "start", "end"]
_SEARCH_RESULT_SCHEMA = f"""struct<
    n_words: long,
    spans: array<struct<{", ".join(f"{name}: long" for name in _SPAN_FIELDS)}>>,
    item_ids: array<string>,
    cut: struct<text: string, is_sound: boolean>>"""
_CLEANED_TEXT_TYPE = pa.struct({"text": pa.string(), "is_sound": pa.bool_()})


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with the overlap between its ``text`` and an ``item_id, text`` benchmark.

    Words are sequences of ASCII alphanumeric and non-ASCII characters, with A to Z lowercased. A
    window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A
    word inside any occurrence of a window counts as a hit. Adds:

    - ``n_words`` and ``n_hit``, both 0 for a null or empty text;
    - ``item_ids``, the distinct ids of matching items, as sorted strings. Items with a null id
      produce hits but are not listed, and items without words match nothing;
    - ``spans``, the contiguous ranges of hits: ``first_word`` and ``n_words``, and the character
      offsets ``start`` and ``end`` (exclusive). All positions are zero-based.

    Rows are processed independently, so duplicates are preserved. Tasks read the benchmark in blocks
    of ``block_bytes`` during a single pass over the documents. If Arrow cannot open the scratch
    directory's file system, this falls back to one pass per block, with the same result.
    """
    spans = F.col("found.spans")
    stored = _write_benchmark_blocks(benchmark, window_words, block_bytes)
    return unpack(
        _search_documents(
            docs, _iter_search_passes(stored, window_words), shard_bytes, cut=False
        ),
        n_words=F.col("found.n_words"),
        n_hit=F.aggregate(
            spans["n_words"], F.lit(0).cast("long"), lambda acc, x: acc + x
        ),
        item_ids=F.array_sort("item_ids"),
        spans=spans,
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans detected by :func:`find_contamination` from each document's ``text``.

    Texts without spans, including null and empty ones, are unchanged. A modified document is dropped
    if it has no words left, or if joining the text around a removed span creates a new match.
    """
    iter_passes = partial(
        _iter_search_passes,
        _write_benchmark_blocks(benchmark, window_words, block_bytes),
        window_words,
    )
    is_valid = F.coalesce("found.cut.is_sound", F.lit(True))
    results = _search_documents(docs, iter_passes(), shard_bytes, cut=True).filter(
        is_valid
    )
    # The cleaned text is final only after the last pass, so recheck it against the earlier blocks.
    for blocks, _ in pairwise(iter_passes()):
        results = _search_blocks(
            materialize(results), blocks, shard_bytes, True
        ).filter(is_valid)
    cleaned_row = F.col("row").withField(
        "text", F.coalesce("found.cut.text", "row.text")
    )
    return unpack(results.withColumn("row", cleaned_row))


def _search_documents(
    docs: DataFrame, passes: Iterator[_Blocks], shard_bytes: int, cut: bool
) -> DataFrame:
    """Return the packed documents with ``found`` and ``item_ids`` accumulated over all passes."""
    initial_columns = {
        "found": F.lit(None).cast(_SEARCH_RESULT_SCHEMA),
        "item_ids": F.array().cast("array<string>"),
    }
    results = _search_blocks(
        pack(docs, **initial_columns), next(passes, []), shard_bytes, cut
    )
    for blocks in passes:
        results = _search_blocks(materialize(results), blocks, shard_bytes, cut)
    return results


def _search_blocks(
    packed_docs: DataFrame, blocks: _Blocks, shard_bytes: int, cut: bool
) -> DataFrame:
    search = partial(_search_shard, blocks, cut)
    result = batches.map_texts(
        search, _SEARCH_RESULT_SCHEMA, "row.text", "found.spans", run_bytes=shard_bytes
    )
    item_ids = F.array_union("item_ids", "found.item_ids")
    return packed_docs.withColumn("found", result).withColumn("item_ids", item_ids)


def _write_benchmark_blocks(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    """Write the tokenized items to a scratch table, one row and file per block, and return it."""
    if window_words < 1:
        raise ValueError("a window must have at least one word")
    columns = (
        F.make_valid_utf8(F.col(x).cast("string")).alias(x) for x in ("item_id", "text")
    )
    items = benchmark.select(*columns).filter(F.col("text") != "")
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    repartitioned = items.repartition(ceil(total_bytes / block_bytes))
    scratch_dir = new_scratch_dir(items.sparkSession)
    blocks = repartitioned.mapInArrow(partial(_split_items, block_bytes), _BLOCK_SCHEMA)
    blocks.write.option("maxRecordsPerFile", 1).parquet(scratch_dir)
    return items.sparkSession.read.schema(_BLOCK_SCHEMA).parquet(scratch_dir)


def _split_items(
    block_bytes: int, items: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize items in blocks of up to ``block_bytes``. An oversized item gets its own block."""

    def tokenize_block(block: list[dict]) -> pa.RecordBatch:
        item_ids, texts = (
            pa.array([x[name] for x in block], pa.string()) for name in block[0]
        )
        words = TokenizedTexts.split(texts, _SEPARATORS, lower=True)
        columns = [item_ids, words.counts, words.vocabulary, words.ids]
        lists = [
            pa.ListArray.from_arrays([0, len(column)], column) for column in columns
        ]
        return pa.record_batch(lists, ["item_ids", "counts", "vocabulary", "words"])

    block, remaining_bytes = [], block_bytes
    for batch in items:
        for item, size in zip(
            batch.to_pylist(), pc.binary_length(batch["text"]).to_pylist()
        ):
            if block and size > remaining_bytes:
                yield tokenize_block(block)
                block, remaining_bytes = [], block_bytes
            block.append(item)
            remaining_bytes -= size
    if block:
        yield tokenize_block(block)


def _iter_search_passes(stored: DataFrame, width: int) -> Iterator[_Blocks]:
    """Yield the blocks for each pass: all at once if executors can read them, else one per pass."""
    paths = stored.inputFiles()
    if not paths or _executors_can_read(stored.sparkSession, paths[0]):
        yield _BlockFiles(paths, width)
    else:
        for row in stored.toLocalIterator():
            types = (pa.string(), pa.int64(), pa.string(), pa.int32())
            yield [_BenchmarkWindows(*map(pa.array, row, types), width)]


def _open(path: str) -> pa.NativeFile:
    file_system, fs_path = FileSystem.from_uri(path)
    return file_system.open_input_file(fs_path)


def _executors_can_read(spark: SparkSession, path: str) -> bool:
    def try_open(_: pa.Array) -> pa.Array:
        try:
            _open(path).close()
        except (OSError, pa.ArrowException):
            return pa.array([False])
        return pa.array([True])

    is_readable = batches.map_texts(try_open, "boolean", F.lit(path))
    return spark.range(1, numPartitions=1).select(is_readable).collect()[0][0]


class _BlockFiles:
    """A lazy iterable that reads stored blocks one at a time on every iteration."""

    def __init__(self, paths: list[str], width: int) -> None:
        self._paths, self._width = paths, width

    def __iter__(self) -> Iterator[_BenchmarkWindows]:
        for path in self._paths:
            with _open(path) as file:
                table = pq.ParquetFile(file).read(use_threads=False)
            for row in zip(*table.columns):
                yield _BenchmarkWindows(*(cell.values for cell in row), self._width)


class _BenchmarkWindows:
    """Sliding windows over a block of benchmark items, identified by their first word's index.

    Windows are expanded only during a search, so memory use is about the size of the items' text.
    """

    def __init__(
        self,
        item_ids: pa.Array,
        word_counts: pa.Array,
        vocabulary: pa.Array,
        words: pa.Array,
        width: int,
    ) -> None:
        self._vocabulary = vocabulary
        self._words = words.to_numpy()
        self._width = width
        self.item_ids = item_ids
        counts = word_counts.to_numpy()
        self._first_words = batches.lengths_to_offsets(counts)

        windows_per_item = np.maximum(counts - width + 1, counts > 0)
        starts = batches.ranges(self._first_words[:-1], windows_per_item)
        # The length is 0 at positions where no window starts.
        self.lengths = np.zeros(len(words), np.min_scalar_type(width))
        self.lengths[starts] = np.repeat(np.minimum(counts, width), windows_per_item)

    def spelled_in(
        self, vocabulary: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of window ids and shard symbols, skipping windows with out-of-vocabulary words."""
        vocab_ids = pc.index_in(self._vocabulary, value_set=vocabulary)
        symbols = (
            pc.add(vocab_ids, _BOUNDARY_SYMBOL + 1)
            .fill_null(0)
            .to_numpy()
            .astype(np.int32)
        )
        offsets = np.arange(self._width)
        for batch_start in range(0, len(self._words), _WINDOW_BATCH_SIZE):
            lengths = self.lengths[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            encoded = symbols[
                self._words[batch_start : batch_start + len(lengths) + self._width]
            ]
            oov_prefix_sum = batches.lengths_to_offsets(encoded == 0)
            starts = np.flatnonzero(lengths)
            starts = starts[
                oov_prefix_sum[starts + lengths[starts]] == oov_prefix_sum[starts]
            ]
            phrases = encoded.take(starts[:, None] + offsets, mode="clip")
            phrases[offsets >= lengths[starts, None]] = PADDING
            yield batch_start + starts, phrases

    def items_of(self, window_ids: np.ndarray) -> np.ndarray:
        """Return the index of the item containing each window."""
        return np.searchsorted(self._first_words, window_ids, side="right") - 1


_Blocks = Iterable[_BenchmarkWindows]


class _WindowMatches(NamedTuple):
    """Window matches in a shard. Identical windows, within or across items, share a phrase id."""

    positions: np.ndarray
    lengths: np.ndarray
    phrases: np.ndarray
    sources: tuple[
        np.ndarray, np.ndarray
    ]  # (phrase id, item index) pairs, sorted by phrase id.

    def items(
        self, text_indices: np.ndarray, item_ids: pa.Array
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the matched (text index, item id) pairs, given the text index of each match."""
        source_phrases, source_items = self.sources
        text_indices, phrase_ids = _distinct_pairs(text_indices, self.phrases)
        starts = np.searchsorted(source_phrases, phrase_ids)
        item_counts = np.searchsorted(source_phrases, phrase_ids, side="right") - starts
        item_indices = source_items[batches.ranges(starts, item_counts)]
        text_indices, item_indices = _distinct_pairs(
            np.repeat(text_indices, item_counts), item_indices
        )
        ids = item_ids.take(item_indices)
        return text_indices[np.asarray(ids.is_valid())], ids.drop_null()


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(batches.distinct(left * 2**32 + right), 2**32)


def _build_fm_index(words: TokenizedTexts) -> FMIndex:
    """Build an FM-index over the words, with a boundary symbol after each text."""
    return FMIndex(
        np.insert(
            words.ids + _BOUNDARY_SYMBOL + 1, np.cumsum(words.counts), _BOUNDARY_SYMBOL
        )
    )


def _find_window_matches(
    windows: _BenchmarkWindows, words: TokenizedTexts, index: FMIndex
) -> _WindowMatches:
    """Find all occurrences of the benchmark windows in the indexed words."""
    match_batches = [np.empty((3, 0), np.int64)]
    for window_ids, patterns in windows.spelled_in(words.vocabulary):
        rows, counts = index.search(patterns)
        match_batches.append(np.stack([window_ids, rows, counts])[:, counts > 0])
    matched_windows, rows, counts = np.concatenate(match_batches, axis=1)

    # Windows with the same length and suffix array row are identical, so locate only one of them.
    lengths = windows.lengths[matched_windows].astype(np.int64)
    _, unique_indices, window_to_phrase = np.unique(
        rows * 2**32 + lengths, return_index=True, return_inverse=True
    )
    positions = index.locate(
        batches.ranges(rows[unique_indices], counts[unique_indices])
    )
    phrase_ids = np.repeat(np.arange(len(unique_indices)), counts[unique_indices])
    sources = _distinct_pairs(window_to_phrase, windows.items_of(matched_windows))
    return _WindowMatches(
        positions, lengths[unique_indices][phrase_ids], phrase_ids, sources
    )


def _search_shard(
    blocks: _Blocks, cut: bool, texts: pa.Array, earlier: pa.Array
) -> pa.Array:
    """Find window matches in one shard and merge them with the spans from earlier passes."""
    words = TokenizedTexts.split(texts, _SEPARATORS, lower=True)
    word_offsets = batches.lengths_to_offsets(words.counts)
    symbol_offsets = word_offsets + np.arange(len(word_offsets))

    previous_spans = earlier.flatten()
    index = _build_fm_index(words)
    starts = symbol_offsets[earlier.value_parent_indices()] + previous_spans.field(
        "first_word"
    )
    lengths = previous_spans.field("n_words").to_numpy()
    item_matches = [(np.empty(0, np.int64), pa.array([], pa.string()))]
    for windows in blocks:
        matches = _find_window_matches(windows, words, index)
        starts, lengths = _merge_intervals(
            np.concatenate([matches.positions, starts]),
            np.concatenate([matches.lengths, lengths]),
        )
        match_to_text = (
            np.searchsorted(symbol_offsets, matches.positions, side="right") - 1
        )
        item_matches.append(matches.items(match_to_text, windows.item_ids))

    span_to_text = np.searchsorted(symbol_offsets, starts, side="right") - 1
    first_words = starts - span_to_text
    extents = np.stack(
        [words.extents[first_words, 0], words.extents[first_words + lengths - 1, 1]]
    )
    fields = [
        first_words - word_offsets[span_to_text],
        lengths,
        *_byte_to_char_offsets(texts, span_to_text, extents),
    ]
    spans = batches.group_into_lists(
        pa.StructArray.from_arrays(fields, _SPAN_FIELDS), span_to_text, len(texts)
    )

    match_to_text = np.concatenate([text_indices for text_indices, _ in item_matches])
    ids = pa.concat_arrays([matched_ids for _, matched_ids in item_matches]).take(
        np.argsort(match_to_text, kind="stable")
    )
    item_ids = batches.group_into_lists(ids, match_to_text, len(texts))
    cleaned = (
        _clean_texts(blocks, texts, spans)
        if cut and len(starts)
        else pa.nulls(len(texts), _CLEANED_TEXT_TYPE)
    )
    result_columns = [words.counts, spans, item_ids, cleaned]
    return pa.StructArray.from_arrays(
        result_columns, ["n_words", "spans", "item_ids", "cut"]
    )


def _clean_texts(
    blocks: _Blocks, texts: pa.Array, spans: pa.ListArray
) -> pa.StructArray:
    """Remove the spans from each affected text and flag whether it still has words and no matches."""
    text_indices = batches.distinct(spans.value_parent_indices().to_numpy())
    cleaned_texts = [
        _remove_spans(texts[i].as_py(), spans[i].values) for i in text_indices
    ]
    words = TokenizedTexts.split(pa.array(cleaned_texts), _SEPARATORS, lower=True)
    is_valid = words.counts > 0
    boundaries = np.cumsum(words.counts + 1) - 1
    index = _build_fm_index(words)
    for windows in blocks:
        is_valid[
            np.searchsorted(
                boundaries, _find_window_matches(windows, words, index).positions
            )
        ] = False
    results_by_index = dict(
        zip(text_indices.tolist(), zip(cleaned_texts, is_valid.tolist()))
    )
    return pa.array(map(results_by_index.get, range(len(texts))), _CLEANED_TEXT_TYPE)


def _merge_intervals(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return the resulting starts and lengths."""
    end_counts = np.bincount(starts + lengths)
    covered = np.cumsum(np.bincount(starts, minlength=len(end_counts)) - end_counts) > 0
    merged_starts, merged_ends = (
        np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).T
    )
    return merged_starts, merged_ends - merged_starts


def _byte_to_char_offsets(
    texts: pa.Array, text_indices: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in the concatenated texts to character offsets within each text."""
    data, text_offsets = batches.concat_utf8(texts)
    continuations = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    text_char_starts = text_offsets[text_indices] - np.searchsorted(
        continuations, text_offsets[text_indices]
    )
    return (
        byte_offsets - np.searchsorted(continuations, byte_offsets) - text_char_starts
    )


def _remove_spans(text: str, spans: pa.StructArray) -> str:
    starts = spans.field("start").to_pylist()
    ends = spans.field("end").to_pylist()
    return "".join(
        text[start:stop] for start, stop in zip([0, *ends], [*starts, len(text)])
    )
