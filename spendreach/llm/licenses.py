"""Licence detection by the Dice coefficient over word bigrams, using only built-in functions.

A notice is usually a small part of a document, so templates are compared with passages: every span
of consecutive segments (lines and sentences), from a single segment to the whole text. Templates
are embedded in the query plan as literals, so the scan needs no join or shuffle.

Exact bounds prune nearly all comparisons. A passage and a template can reach a Dice coefficient of
``t`` only if they share at least ``t / (2 - t)`` of the bigrams of each. The document must
therefore contain at least one of a few *anchor* words, and that fraction of the template's bigrams.
A span is no longer extended once it has too many bigrams that appear in no template.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendreach.llm.license_templates import TEMPLATES, Template
from spendreach.llm.rows import pack, unpack

SIMILARITY_THRESHOLD = 0.8

_WORD_PATTERN = r"\p{L}++|\d++(?:\.\d++)?"
_STOP_WORDS = ["a", "an", "the", "v", "version"]

_LINE_BREAK_PATTERN = r"[\r\n]+"
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s+"

_CATALOGUE_SCHEMA = (
    "array<struct<license: string, bigrams: array<string>, key: array<string>>>"
)

# Scan accumulator: the last word read, the spans ending there (``runs``, longest first) and the
# matches so far. A span's ``known`` bigrams appear in some template; its ``other`` bigrams do not.
_SCAN_STATE_SCHEMA = """struct<
    last: array<string>,
    runs: array<struct<first: int, known: array<string>, other: array<string>, size_before: int>>,
    found: array<struct<
        rank: double, license: string, shared: int, dice: double, passage: string>>>"""

# Prevents rounding errors from pruning a template that lies exactly on a bound.
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Detect licences whose templates match a passage of ``text`` with Dice >= ``threshold``.

    Case, punctuation, articles and version formatting are ignored. A passage matches only its
    closest template, and is dropped if a stronger match contains it. Adds:

    - ``matches``: one ``license``, ``dice`` and ``passage`` struct per licence, ordered by most
      shared bigrams, then highest coefficient, then licence name;
    - ``license`` and ``dice`` of the top match. If nothing matches, as for null and empty texts,
      both are null and ``matches`` is empty.

    Rows are scanned independently, so duplicates are preserved. All templates are serialised with
    every task, so limit them to a few megabytes.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    catalogue = _TemplateCatalogue(docs.sparkSession, templates, threshold)
    text = F.col("text")
    raw_matches = catalogue.search(text)
    matches = F.when(
        catalogue.has_anchor(text), _deduplicate_matches(raw_matches)
    ).otherwise(F.array())
    # A generator's output is computed once, however many columns and filters use it.
    scanned = pack(docs, matches=F.explode(F.array(matches)))
    top_match = F.get("matches", 0)
    return unpack(
        scanned,
        license=top_match["license"],
        dice=top_match["dice"],
        matches=F.col("matches"),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of at every lambda reference."""
    return F.transform(F.array(value), func)[0]


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _normalise_words(text: Column) -> Column:
    def normalise(word: Column) -> Column:
        return F.when(word == "licence", "license").otherwise(
            F.regexp_replace(word, r"\.0$|(?<=gpl)v$", "")
        )

    return F.transform(
        F.filter(_words(text), lambda word: ~word.isin(_STOP_WORDS)), normalise
    )


def _distinct_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.zip_with(
        words, next_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    return F.array_distinct(F.array_compact(bigrams))


def _bigrams(text: Column) -> Column:
    """Return the distinct word bigrams of the normalised text."""
    return _evaluate_once(_normalise_words(text), _distinct_bigrams)


def _get_spelling_variants(word: str) -> list[str]:
    """Return every spelling that :func:`_bigrams` may normalise to ``word``."""
    return [word, f"{word}.0", f"{word}v", word.replace("license", "licence")]


def _size(span: Column) -> Column:
    return F.size(span["known"]) + F.size(span["other"])


def _extend_passages(segment: Column, state: Column, known_bigrams: Column) -> Column:
    """Extend the active spans with ``segment`` and append a new span that starts at it."""

    def split_bigrams(bigrams: Column) -> Column:
        unknown_bigrams = F.array_except(bigrams, known_bigrams)
        return _named_struct(
            known=F.array_intersect(bigrams, known_bigrams), other=unknown_bigrams
        )

    def extend_spans(bigrams: Column) -> Column:
        def extend_span(span: Column) -> Column:
            fields = {
                name: F.array_union(span[name], bigrams[name])
                for name in ("known", "other")
            }
            return _named_struct(first=span["first"], **fields, size_before=_size(span))

        return F.transform(state["runs"], extend_span)

    def start_span(bigrams: Column) -> Column:
        fields = {name: bigrams[name] for name in ("known", "other")}
        return F.array(
            _named_struct(first=segment["at"], **fields, size_before=F.lit(-1))
        )

    def deduplicate_spans(spans: Column) -> Column:
        # Each span contains the next, so spans of equal size have the same bigrams however far
        # they are extended. Keep only the shortest.
        return F.filter(
            spans, lambda span, i: ~_size(span).eqNullSafe(_size(F.get(spans, i + 1)))
        )

    extension_bigrams = _evaluate_once(
        _evaluate_once(F.concat(state["last"], segment["words"]), _distinct_bigrams),
        split_bigrams,
    )
    segment_bigrams = _evaluate_once(_distinct_bigrams(segment["words"]), split_bigrams)
    return _evaluate_once(
        F.concat(
            _evaluate_once(extension_bigrams, extend_spans),
            _evaluate_once(segment_bigrams, start_span),
        ),
        deduplicate_spans,
    )


def _has_required_bigrams(bigrams: Column, template: Column) -> Column:
    return F.forall(template["key"], lambda bigram: F.array_contains(bigrams, bigram))


class _TemplateCatalogue:
    """Normalised licence templates, embedded in the query plan as literals."""

    def __init__(
        self, spark: SparkSession, templates: Sequence[Template], threshold: float
    ) -> None:
        self._threshold = threshold
        self._least_ratio = threshold / (2 - threshold) - _EPSILON

        normalised = _normalise_templates(spark, templates)
        self._anchors = set()
        for template in normalised:
            if not template["bigrams"]:
                raise ValueError(
                    f"a template of {template['license']} has fewer than two words"
                )
            self._add_anchors(template["bigrams"], template["key"])
        self._templates = _typed_literal(normalised, _CATALOGUE_SCHEMA)
        bigrams = {bigram for template in normalised for bigram in template["bigrams"]}
        self._bigrams = _typed_literal(sorted(bigrams), "array<string>")

    def _add_anchors(self, bigrams: list[str], key: list[str]) -> None:
        """Add the template's longest words as anchors until any match must contain one."""
        pairs, required = (
            [set(bigram.split()) for bigram in group] for group in (bigrams, key)
        )
        while not any(pair & self._anchors for pair in required):
            unanchored = [pair for pair in pairs if not pair & self._anchors]
            if len(unanchored) < self._least_ratio * len(pairs):
                break
            self._anchors.add(
                max(set().union(*unanchored), key=lambda word: (len(word), word))
            )

    def has_anchor(self, text: Column) -> Column:
        """Check whether the text contains an anchor word, which every match requires."""
        anchors = sorted(
            {
                spelling
                for word in self._anchors
                for spelling in _get_spelling_variants(word)
            }
        )
        return F.exists(_words(text), lambda word: word.isin(anchors))

    def search(self, text: Column) -> Column:
        """Return the best template match for each passage that has one."""

        def find_matches(known_bigrams: Column) -> Column:
            def is_candidate(template: Column) -> Column:
                overlap = F.size(F.array_intersect(known_bigrams, template["bigrams"]))
                has_min_overlap = overlap >= self._least_ratio * F.size(
                    template["bigrams"]
                )
                return _has_required_bigrams(known_bigrams, template) & has_min_overlap

            def match_candidates(templates: Column) -> Column:
                split_text = F.split(
                    text, f"{_SENTENCE_BREAK_PATTERN}|{_LINE_BREAK_PATTERN}"
                )
                matches = _evaluate_once(
                    split_text,
                    lambda segments: self._scan(segments, known_bigrams, templates),
                )
                return F.when(F.size(templates) > 0, matches).otherwise(F.array())

            return _evaluate_once(
                F.filter(self._templates, is_candidate), match_candidates
            )

        return _evaluate_once(
            F.array_intersect(_bigrams(text), self._bigrams), find_matches
        )

    def _scan(
        self, segments: Column, known_bigrams: Column, templates: Column
    ) -> Column:
        """Scan the segments in order, scoring each span whenever it gains a bigram."""
        max_size = F.array_max(
            F.transform(templates, lambda template: F.size(template["bigrams"]))
        )

        def may_match(span: Column) -> Column:
            return max_size >= self._least_ratio * (max_size + F.size(span["other"]))

        def process_segment(state: Column, segment: Column) -> Column:
            def should_score(span: Column) -> Column:
                has_min_overlap = F.size(span["known"]) >= self._least_ratio * _size(
                    span
                )
                return (_size(span) > span["size_before"]) & has_min_overlap

            def match_span(span: Column) -> Column:
                span_segments = F.slice(
                    segments, span["first"] + 1, segment["at"] - span["first"] + 1
                )
                return self._closest(span, templates, F.array_join(span_segments, " "))

            def update_state(spans: Column) -> Column:
                new_matches = F.flatten(
                    F.transform(F.filter(spans, should_score), match_span)
                )
                matches = F.when(
                    F.exists(spans, should_score), F.concat(state["found"], new_matches)
                )
                last_word = F.slice(segment["words"], -1, 1)
                return _named_struct(
                    last=last_word, runs=spans, found=matches.otherwise(state["found"])
                )

            return _evaluate_once(
                F.filter(_extend_passages(segment, state, known_bigrams), may_match),
                update_state,
            )

        indexed = F.transform(
            segments,
            lambda segment, i: _named_struct(at=i, words=_normalise_words(segment)),
        )
        non_empty = F.filter(indexed, lambda segment: F.size(segment["words"]) > 0)
        initial_state = _typed_literal(
            {"last": [], "runs": [], "found": []}, _SCAN_STATE_SCHEMA
        )
        return F.aggregate(non_empty, initial_state, process_segment)["found"]

    def _closest(self, span: Column, templates: Column, passage: Column) -> Column:
        """Return an array holding the span's best match, or an empty array if there is none."""

        def score_template(template: Column) -> Column:
            def build_match(overlap: Column) -> Column:
                dice = 2 * overlap / (_size(span) + F.size(template["bigrams"]))
                return _named_struct(
                    rank=-dice, license=template["license"], shared=overlap, dice=dice
                )

            return _evaluate_once(
                F.size(F.array_intersect(span["known"], template["bigrams"])),
                build_match,
            )

        candidates = F.filter(
            templates, lambda template: _has_required_bigrams(span["known"], template)
        )
        top_match = F.slice(F.sort_array(F.transform(candidates, score_template)), 1, 1)
        accepted = F.filter(top_match, lambda match: match["dice"] >= self._threshold)
        return F.transform(accepted, lambda match: match.withField("passage", passage))


def _normalise_templates(
    spark: SparkSession, templates: Sequence[Template]
) -> list[dict]:
    """Normalise the templates with the same expression that is applied to documents."""
    records = [template._asdict() for template in templates]
    rows = F.inline(
        _typed_literal(
            records, "array<struct<license: string, text: string, key: string>>"
        )
    )
    bigrams = [
        _bigrams(F.col("text")).alias("bigrams"),
        _bigrams(F.col("key")).alias("key"),
    ]
    normalised = (
        spark.range(1, numPartitions=1).select(rows).select("license", *bigrams)
    )
    return [row.asDict() for row in normalised.collect()]


def _deduplicate_matches(raw_matches: Column) -> Column:
    """Sort matches strongest first, dropping any that repeat a licence or lie in a stronger one."""

    def add_sort_keys(match: Column) -> Column:
        passage = F.trim(F.regexp_replace(match["passage"], r"\s+", " "))
        return _named_struct(
            lacking=-match["shared"],
            rank=match["rank"],
            shown=_named_struct(
                license=match["license"], dice=match["dice"], passage=passage
            ),
            words=F.array_join(_words(match["passage"]), " "),
        )

    def append_if_new(acc: Column, match: Column) -> Column:
        def supersedes_match(stronger: Column) -> Column:
            same_license = stronger["shown"]["license"] == match["shown"]["license"]
            return same_license | stronger["words"].contains(match["words"])

        return F.when(F.exists(acc, supersedes_match), acc).otherwise(
            F.concat(acc, F.array(match))
        )

    sorted_matches = F.sort_array(F.transform(raw_matches, add_sort_keys))
    deduplicated = _evaluate_once(
        sorted_matches,
        lambda matches: F.aggregate(matches, F.slice(matches, 1, 0), append_if_new),
    )
    return deduplicated["shown"]


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _typed_literal(value: list | dict, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)
