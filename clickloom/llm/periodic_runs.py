"""Detect and collapse periodic runs in text, such as generation loops or broken template output.

A run is a maximal periodic word sequence: no adjacent word extends its smallest period. By Bannai
et al., "The 'runs' theorem", 2017, under either the word ordering or its reverse, one period of
every run is the longest Lyndon word starting at its position. Each position therefore has only two
candidate periods, which are extended using suffix trees of the text and of the reversed text.

Documents are independent, so no shuffle is needed. Each task processes one block at a time.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickloom.llm import arrays
from clickloom.llm.corpus import Batches, map_batches, texts
from clickloom.llm.suffix_trees import SuffixForest

_BLOCK_BYTES = 1 << 17
_END_OF_TEXT = 0
_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = """doc_id long, n_words long,
    runs array<struct<start: long, length: long, period: long>>, collapsed string"""


def _split_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat word array with per-text offsets."""
    data, offsets = arrays.get_binary_buffers(column)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_boundary = np.append(True, is_space)
    follows_boundary[offsets] = True
    is_word_start = follows_boundary[:-1] & ~is_space
    word_bytes = data[~is_space]
    words = arrays.to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[~is_space]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def _find_next_smaller(ranks: np.ndarray) -> np.ndarray:
    """Return the index of the next smaller rank for each position, or `len(ranks)` if none."""
    ranks = np.append(ranks, ranks.min() - 1)
    values = ranks.tolist()
    next_smaller = list(range(1, len(ranks)))
    for i in np.flatnonzero(ranks[:-1] < ranks[1:])[::-1].tolist():
        rank, j = values[i], next_smaller[i + 1]
        while values[j] > rank:
            j = next_smaller[j]
        next_smaller[i] = j
    return np.array(next_smaller, np.int64)


def _compute_runs(
    symbols: np.ndarray, offsets: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return (start, length, period) rows sorted by start and period.

    `symbols` and `offsets` must be in the format expected by `SuffixForest`.
    """
    size = len(symbols)
    forward = SuffixForest(symbols, offsets)
    # In the reversed input, each text is terminated by the preceding text's end-of-text marker.
    backward = SuffixForest(np.roll(symbols[::-1], -1), size - offsets[::-1])
    runs = []
    text_end = np.repeat(offsets[1:], np.diff(offsets))
    for ranks in (forward.rank, -forward.rank):
        # The longest Lyndon word at a position ends where the next smaller suffix starts.
        root_end = _find_next_smaller(ranks)
        root_start = np.flatnonzero(root_end < text_end)
        root_end = root_end[root_start]
        period = root_end - root_start
        left_extension = backward.extension(size - 1 - root_start, size - 1 - root_end)
        length = left_extension + period + forward.extension(root_start, root_end)
        is_run = length >= np.maximum(min_length, min_repeats * period)
        runs.append(
            np.column_stack(
                [
                    column[is_run]
                    for column in (root_start - left_extension, period, length)
                ]
            )
        )
    return np.unique(np.concatenate(runs), axis=0)[:, [0, 2, 1]]


def _collapse_runs(words: pa.Array, offsets: np.ndarray, runs: np.ndarray) -> pa.Array:
    start, length, period = runs.T
    span_starts, span_ends = (
        np.bincount(start + delta, minlength=len(words) + 1)
        for delta in (period, length)
    )
    keep_mask = np.cumsum(span_starts - span_ends)[:-1] == 0
    words_per_text = arrays.to_list_array(
        words.filter(keep_mask), arrays.lengths_to_offsets(keep_mask)[offsets]
    )
    return pc.binary_join(words_per_text, b" ").view(pa.string())


def _find_runs_in_batches(
    min_words: int, min_repeats: int, batches: Batches
) -> Batches:
    for block in arrays.rebatch_by_size(batches, "text", _BLOCK_BYTES):
        words, word_offsets = _split_words(block["text"])
        word_ids = words.dictionary_encode().indices.to_numpy() + 1
        symbol_offsets = word_offsets + np.arange(len(word_offsets))
        symbols = np.insert(word_ids, word_offsets[1:], _END_OF_TEXT)
        runs = _compute_runs(symbols, symbol_offsets, min_words, min_repeats)
        run_offsets = np.searchsorted(runs[:, 0], symbol_offsets)
        doc_indices = np.repeat(np.arange(block.num_rows), np.diff(run_offsets))
        runs[:, 0] -= doc_indices
        collapsed = _collapse_runs(words, word_offsets, runs)
        runs[:, 0] -= word_offsets[doc_indices]
        run_structs = pa.StructArray.from_arrays(list(runs.T), _RUN_FIELDS)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": np.diff(word_offsets),
                "runs": arrays.to_list_array(run_structs, run_offsets),
                "collapsed": collapsed,
            }
        )


def find_runs(docs: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """Find periodic runs and return `doc_id`, `n_words`, `runs` and `collapsed` per document.

    Words are split on ASCII whitespace, indexed from 0 and compared verbatim. A run must span at
    least `min_words` words and `min_repeats` periods. Each run has a `start`, `length` and `period`
    measured in words. Runs may overlap or nest, and are sorted by start and period. `collapsed`
    drops every word past the first period of any run and joins the rest with single spaces.

    Null, empty and blank texts have no runs and collapse to an empty string. Long texts are not
    split and need about 500 bytes of memory per word. See `corpus` for how null ids, duplicate ids
    and extra columns are handled. Empty input produces an empty result.
    """
    if min_repeats < 2:
        raise ValueError("a run has at least two periods")
    return map_batches(
        texts(docs),
        partial(_find_runs_in_batches, min_words, min_repeats),
        _RESULT_SCHEMA,
    )
