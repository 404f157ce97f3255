"""Weakly label the toxic spans of a text, using phrase frequencies in the toxic and clean classes.

Labels apply to whole sentences or documents, most of whose content is harmless. These weak labels
are used to label a document's sentences and to seed the classifier with its first positive windows.
They are never used for scoring.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np

from clickloom.llm.arrays import argmax_per_group, run_start_mask
from clickloom.llm.spelling import BOUNDARY, EncodedTexts
from clickloom.llm.string_kernel import WIDTH

_SENTENCE_END = re.compile(rb"(?<=[.!?])\s|\n")
# Phrase lengths in symbols. A phrase begins at a word start and may end in that or a later word.
_PHRASE_LENGTHS = (3, 4, 5, 6, 7, 8, 10, 12, 16, 20, 24)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXT_INDEX_BITS = 22
_WORDS_PER_CHUNK = 1 << 17
_PURITY = 0.97
# About one in a million phrases reaches these log odds by chance.
_CONFIDENT_LOG_ODDS = 12.0


class ScoredPhrases(NamedTuple):
    """The location, hash and log odds of the most discriminative phrase starting at each word."""

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    odds: np.ndarray


def _find_word_starts(texts: EncodedTexts) -> np.ndarray:
    """Return the index of the boundary symbol before each word."""
    is_boundary = texts.symbols == BOUNDARY
    return np.flatnonzero(is_boundary[:-1] > is_boundary[1:]).astype(np.uint32)


def _iter_phrase_hashes(
    texts: EncodedTexts, starts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the phrase hashes at `starts` for each phrase length. The yielded array is reused."""
    last_indices = (texts.bounds[1:] - 1).astype(np.uint32)[texts.text_of(starts)]
    hashes = np.zeros(len(starts), np.uint64)
    for length in range(1, _PHRASE_LENGTHS[-1] + 1):
        hashes += texts.symbols[np.minimum(starts + length, last_indices)]
        hashes *= _HASH_MULTIPLIER
        if length in _PHRASE_LENGTHS:
            yield hashes.view(np.int64)


class _DocumentFrequencies:
    """Counts the texts that contain each hash. The text index replaces the hash's low bits."""

    def __init__(self, hashes: np.ndarray, text_ids: np.ndarray):
        keys = hashes & -1 << _TEXT_INDEX_BITS
        keys |= text_ids % (1 << _TEXT_INDEX_BITS)
        keys.sort()
        self._held = keys[run_start_mask(keys)]
        self._held >>= _TEXT_INDEX_BITS

    def of(self, hashes: np.ndarray) -> np.ndarray:
        unique_hashes, inverse = np.unique(
            hashes >> _TEXT_INDEX_BITS, return_inverse=True
        )
        starts, ends = np.searchsorted(self._held, [unique_hashes, unique_hashes + 1])
        return (ends - starts)[inverse]


def find_discriminative_phrases(
    toxic: EncodedTexts, clean: EncodedTexts
) -> ScoredPhrases:
    """Find the phrase with the highest log odds of being toxic at each word of the toxic texts.

    Assumes that toxic phrases occur almost only in toxic texts, and other phrases in proportion to
    class size. The final score counts a toxic occurrence only where the phrase outscores all others
    at that word, so a prefix of an insult does not flag harmless words with the same prefix.
    """
    toxic_fraction = min(
        (1 + len(toxic.symbols)) / (1 + len(toxic.symbols) + len(clean.symbols)), 0.9
    )
    toxic_weight = np.log(_PURITY / toxic_fraction)
    clean_weight = np.log((1 - _PURITY) / (1 - toxic_fraction))
    starts = _find_word_starts(toxic)
    clean_starts = _find_word_starts(clean)
    text_ids = toxic.text_of(starts)
    clean_text_ids = clean.text_of(clean_starts)
    best_odds = np.full(len(starts), -np.inf, np.float32)
    best_hashes = np.zeros(len(starts), np.int64)
    best_lengths = np.zeros(len(starts), np.uint8)
    best_clean_counts = np.zeros(len(starts), np.int32)
    chunks = [
        slice(offset, offset + _WORDS_PER_CHUNK)
        for offset in range(0, len(starts), _WORDS_PER_CHUNK)
    ]
    hashes_by_length = zip(
        _iter_phrase_hashes(toxic, starts), _iter_phrase_hashes(clean, clean_starts)
    )
    for length, (hashes, clean_hashes) in zip(_PHRASE_LENGTHS, hashes_by_length):
        toxic_freqs = _DocumentFrequencies(hashes, text_ids)
        clean_freqs = _DocumentFrequencies(clean_hashes, clean_text_ids)
        for chunk in chunks:
            clean_counts = clean_freqs.of(hashes[chunk])
            odds = (
                toxic_weight * toxic_freqs.of(hashes[chunk])
                + clean_weight * clean_counts
            ).astype(np.float32)
            improved = odds > best_odds[chunk]
            best_odds[chunk][improved], best_hashes[chunk][improved] = (
                odds[improved],
                hashes[chunk][improved],
            )
            best_lengths[chunk][improved], best_clean_counts[chunk][improved] = (
                length,
                clean_counts[improved],
            )
    toxic_freqs = _DocumentFrequencies(best_hashes, text_ids)
    for chunk in chunks:
        best_odds[chunk] = (
            toxic_weight * toxic_freqs.of(best_hashes[chunk])
            + clean_weight * best_clean_counts[chunk]
        )
    return ScoredPhrases(text_ids, starts, best_lengths, best_hashes, best_odds)


def extract_top_phrases(toxic: EncodedTexts, clean: EncodedTexts) -> list[bytes]:
    """Return each toxic text's top phrase, extended to whole words. Skips texts with no words."""
    phrases = find_discriminative_phrases(toxic, clean)
    top_indices = argmax_per_group(phrases.texts, phrases.odds)
    starts = phrases.starts[top_indices]
    boundaries = np.flatnonzero(toxic.symbols == BOUNDARY)
    last_indices = np.minimum(
        starts + phrases.lengths[top_indices],
        toxic.bounds[phrases.texts[top_indices] + 1] - 1,
    )
    ends = boundaries[np.searchsorted(boundaries, last_indices)] + 1
    return toxic.cut(starts, np.minimum(ends, starts + WIDTH))


def _find_confounded_phrases(phrases: ScoredPhrases) -> list[int]:
    """Find phrases that only score highly because they usually co-occur with one stronger phrase."""
    is_confident = phrases.odds > _CONFIDENT_LOG_ODDS
    top_indices = argmax_per_group(phrases.texts, phrases.odds)
    top_by_text = dict(
        zip(phrases.texts[top_indices].tolist(), phrases.hashes[top_indices].tolist())
    )
    occurrences = set(
        zip(phrases.texts[is_confident].tolist(), phrases.hashes[is_confident].tolist())
    )
    phrase_counts = Counter(phrase for _, phrase in occurrences)
    pair_counts = Counter(
        (phrase, top_by_text[text_id])
        for text_id, phrase in occurrences
        if phrase != top_by_text[text_id]
    )
    return [
        phrase
        for (phrase, _), n in pair_counts.items()
        if n > max(0.8 * phrase_counts[phrase], 4)
    ]


def _encode_sentence_groups(
    groups: list[list[bytes]],
) -> tuple[EncodedTexts, EncodedTexts]:
    """Encode the sentences and return two views of the symbols: by sentence and by group."""
    sentences = EncodedTexts.of(list(chain.from_iterable(groups)))
    group_offsets = np.cumsum([0, *map(len, groups)])
    return sentences, sentences._replace(bounds=sentences.bounds[group_offsets])


def label_sentences(
    examples: Iterable[tuple[bytes, bool]],
) -> tuple[list[bytes], list[bytes]]:
    """Return the distinct toxic and clean sentences of the labelled texts.

    All sentences of a clean text are clean, and a single-sentence toxic text keeps its label. In
    longer toxic texts, sentences with a high-confidence phrase are toxic; if the whole sample has
    no such phrase, each text's top-scoring phrase is used instead. The rest stay unlabelled.
    Near-duplicates of an earlier text are skipped, as they would inflate all their phrases' scores.
    """
    seen = {False: {}, True: {}}
    groups = {False: [], True: []}
    for text, is_toxic in examples:
        new_sentences = [
            sentence
            for sentence in _SENTENCE_END.split(text)
            if sentence not in seen[is_toxic]
        ]
        if 2 * sum(map(len, new_sentences)) > len(text):
            groups[is_toxic].append(list(filter(None, new_sentences)))
        seen[is_toxic].update(dict.fromkeys(new_sentences))
    sentences, texts = _encode_sentence_groups(groups[True])
    phrases = find_discriminative_phrases(
        texts, _encode_sentence_groups(groups[False])[1]
    )
    selected = np.flatnonzero(phrases.odds > _CONFIDENT_LOG_ODDS)
    selected = selected[
        ~np.isin(phrases.hashes[selected], _find_confounded_phrases(phrases))
    ]
    if len(selected) == 0:
        selected = argmax_per_group(phrases.texts, phrases.odds)
    candidates = list(chain.from_iterable(groups[True]))
    toxic_sentences = [
        candidates[i] for i in sentences.text_of(phrases.starts[selected])
    ]
    toxic_sentences += [group[0] for group in groups[True] if len(group) == 1]
    return [s for s in dict.fromkeys(toxic_sentences) if s not in seen[False]], list(
        seen[False]
    )
