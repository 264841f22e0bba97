"""Dense toxicity features: insults, second-person targeting, all-caps and obfuscated spelling."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendreach.llm import batches
from spendreach.llm.batches import TokenizedTexts

# Common insults in English, German, French and Spanish. Learned stems cover corpus-specific ones.
INSULTS = """
    asshole bastard bitch clown coward creep disgusting dumb dumbass fool freak idiot idiotic
    imbecile jerk liar loser moron pathetic scum scumbag stupid trash ugly useless vile worthless
    abschaum arschloch depp dumm dummkopf trottel versager vollidiot
    abruti connard crétin débile imbécile minable ordure salaud
    asqueroso basura cabrón estúpido gilipollas idiota imbécil payaso
""".split()

# Second-person words in the same four languages.
SECOND_PERSON = """
    you your yours yourself yourselves u ur
    du dich dir dein deine euch
    tu toi te vous votre
    tú tus usted ustedes vosotros eres
""".split()

# Stems are word prefixes of these lengths. Each word gets a trailing space as an end-of-word marker.
STEM_LENGTHS = range(3, 9)

# Minimum weight for a learned stem to count as strong: 20 times the corpus baseline odds.
_STRONG_STEM_WEIGHT = np.log(20)
_PROXIMITY_WORDS = 4

# Sliding window size for the peak abuse count, which, unlike a rate, is not diluted in long texts.
_PASSAGE_WORDS = 100

# Maps leetspeak characters back to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "*")
_OBFUSCATION_PATTERN = "|".join(
    [r"[013457@$!*]\pL", *(letter * 3 for letter in string.ascii_lowercase)]
)
_SEPARATORS = batches.ascii_except(string.ascii_letters + string.digits + "@$!*")
_TRIM_CHARS = "!*¡¿«»‘’“”…"
_PUNCTUATION_MARKS = {"exclamation": "!", "question": "?", "asterisk": "*"}


def distinct_words(texts: pa.Array) -> pa.ListArray:
    """Return the distinct words of each text, in the normalised form used for stems."""
    words = TokenizedTexts.split(texts, _SEPARATORS)
    normalised = _normalise_spelling(words.vocabulary)[0].dictionary_encode()
    pairs = batches.distinct(words.owners * 2**32 + words.each(normalised.indices))
    text_ids, word_ids = np.divmod(pairs, 2**32)
    return batches.group_into_lists(
        normalised.dictionary.take(word_ids), text_ids, len(texts)
    )


def compute_toxicity_features(
    stems: Mapping[str, float], texts: pa.Array
) -> dict[str, np.ndarray]:
    """Compute each feature for every text using the learned stem weights. Empty texts get 0."""
    words = TokenizedTexts.split(texts, _SEPARATORS)
    normalised, is_obfuscated = _normalise_spelling(words.vocabulary)
    weight = words.each(_lookup_stem_weights(normalised, stems))
    obfuscated = words.each(is_obfuscated)
    insult = words.each(
        _is_one_of(normalised, [*INSULTS, *(f"{word}s" for word in INSULTS)])
    )
    abusive = insult | (weight >= _STRONG_STEM_WEIGHT)
    second_person = words.each(_is_one_of(normalised, SECOND_PERSON))
    lengths = words.each(pc.utf8_length(words.vocabulary))

    lexicon_signals = {
        "insult": insult,
        "abusive": abusive,
        "suspect": insult | (weight > 0),
        "stem_weight": weight,
    }
    style_signals = {
        "aimed_abuse": abusive & _is_near(second_person, words.owners),
        "second_person": second_person,
        "capitals": words.each(pc.utf8_is_upper(words.vocabulary)) & (lengths > 1),
        "disguise": obfuscated,
        "disguised_abuse": obfuscated & abusive,
        "single_letter": lengths == 1,
    }
    counts = {
        name: words.total(values)
        for name, values in (lexicon_signals | style_signals).items()
    }
    counts |= {
        name: pc.count_substring(texts, mark).to_numpy()
        for name, mark in _PUNCTUATION_MARKS.items()
    }
    rates = {
        f"{name}_rate": count / np.maximum(words.counts, 1)
        for name, count in counts.items()
    }
    peaks = {"abusive_peak": _max_count_per_passage(abusive, words)}
    return rates | peaks | {f"{name}_count": counts[name] for name in lexicon_signals}


def feature_matrix(stems: Mapping[str, float], texts: pa.Array) -> np.ndarray:
    """Return the output of :func:`compute_toxicity_features` as a matrix with one row per text."""
    return np.column_stack(list(compute_toxicity_features(stems, texts).values()))


def _normalise_spelling(vocabulary: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return lowercased, deobfuscated words with a trailing space, and a mask of obfuscated words."""
    trimmed = pc.utf8_rtrim(
        pc.utf8_ltrim(pc.utf8_lower(vocabulary), _TRIM_CHARS), _TRIM_CHARS + "@$"
    )
    is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
    decoded = (
        word.translate(_LEETSPEAK_TABLE)
        for word in trimmed.filter(is_obfuscated).to_pylist()
    )
    deobfuscated = pa.array(
        [re.sub(r"(.)\1{2,}", r"\1", word) for word in decoded], pa.string()
    )
    normalised = pc.replace_with_mask(trimmed, is_obfuscated, deobfuscated)
    return pc.binary_join_element_wise(normalised, "", " "), is_obfuscated


def _is_one_of(normalised: pa.Array, words: list[str]) -> pa.Array:
    return pc.is_in(normalised, value_set=pa.array(f"{word} " for word in words))


def _lookup_stem_weights(
    normalised: pa.Array, stems: Mapping[str, float]
) -> np.ndarray:
    """Return each word's maximum stem weight, or 0 if none of its stems is in the lexicon."""
    known_stems = pa.array(list(stems), pa.string())
    weights = np.array([*stems.values(), 0.0])
    prefixes = (
        pc.utf8_slice_codeunits(normalised, 0, length) for length in STEM_LENGTHS
    )
    stem_indices = (
        pc.index_in(prefix, value_set=known_stems).fill_null(len(stems))
        for prefix in prefixes
    )
    return np.max([weights[indices.to_numpy()] for indices in stem_indices], axis=0)


def _is_near(mask: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return whether each word is within ``_PROXIMITY_WORDS`` of a flagged word in the same text."""
    is_near = np.zeros(len(mask), bool)
    positions = np.flatnonzero(mask)[:, None]
    windows = (positions + np.arange(-_PROXIMITY_WORDS, _PROXIMITY_WORDS + 1)).clip(
        0, len(mask) - 1
    )
    is_near[windows[text_ids[windows] == text_ids[positions]]] = True
    return is_near


def _max_count_per_passage(mask: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    """Return each text's maximum count of flagged words in any window of ``_PASSAGE_WORDS``."""
    text_ids = words.owners[mask]
    # Leave a one-window gap between texts so that no window spans two of them.
    positions = np.flatnonzero(mask) + text_ids * _PASSAGE_WORDS
    window_counts = np.searchsorted(positions, positions + _PASSAGE_WORDS) - np.arange(
        len(positions)
    )
    max_counts = np.zeros(len(words.counts))
    np.maximum.at(max_counts, text_ids, window_counts)
    return max_counts
