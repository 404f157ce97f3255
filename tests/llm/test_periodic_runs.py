"""Tests for periodic run detection. All texts defined here are synthetic."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import arrays, periodic_runs
from clickloom.llm.corpus import read_table
from clickloom.llm.suffix_trees import RangeMinimumQuery, SuffixForest
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    resolve_texts_by_id,
    generate_text,
    sample_texts,
)

TEXTS = st.lists(st.lists(st.integers(1, 3), max_size=30), min_size=1, max_size=4)


def reference_runs(
    words: list[bytes], min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Find periodic runs by brute force, reporting each span with its smallest period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = word_ids[period:] == word_ids[:-period]
        edges = np.flatnonzero(np.diff(matches, prepend=False, append=False))
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_long_enough = lengths >= max(min_words, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            periods.setdefault(span, period)
    return sorted(
        ((*run, period) for run, period in periods.items()), key=lambda r: (r[0], r[2])
    )


def reference_collapse(words: list[bytes], runs: list[tuple]) -> bytes:
    removed_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return b" ".join(word for i, word in enumerate(words) if i not in removed_indices)


def _expected_rows(texts: dict[int, str], *limits: int) -> list[tuple]:
    rows = []
    for doc_id, text in texts.items():
        words = text.encode().split()
        runs = reference_runs(words, *limits)
        rows.append(
            (doc_id, len(words), runs, reference_collapse(words, runs).decode())
        )
    return rows


def _found(docs_df, *limits: int) -> list[tuple]:
    rows = periodic_runs.find_runs(docs_df, *limits).collect()
    return sorted(
        (r.doc_id, r.n_words, list(map(tuple, r.runs)), r.collapsed) for r in rows
    )


@settings(deadline=None, database=None, max_examples=200)
@given(TEXTS)
def test_suffix_forest_ranks_suffixes_and_computes_common_prefix_lengths(texts):
    texts = [[*text, 0] for text in texts]
    offsets = arrays.lengths_to_offsets(list(map(len, texts)))
    forest = SuffixForest(np.concatenate(texts), offsets)
    for start, text in zip(offsets, texts):
        positions = range(len(text))
        ranks = forest.rank[start : start + len(text)]
        assert np.argsort(ranks).tolist() == sorted(positions, key=lambda i: text[i:])
        left, right = np.divmod(np.arange(len(text) ** 2), len(text))
        assert forest.extension(start + left, start + right).tolist() == [
            len(os.path.commonprefix([text[i:], text[j:]]))
            for i in positions
            for j in positions
        ]


@pytest.mark.parametrize("size", [1, 16, 33, 300])
def test_range_minimum_query_matches_brute_force(size):
    values = np.random.default_rng(size).integers(0, 1000, size)
    starts, ends = np.triu_indices(size + 1, 1)
    expected = [values[start:end].min() for start, end in zip(starts, ends)]
    assert RangeMinimumQuery(values).between(starts, ends).tolist() == expected


def test_finds_nested_runs_and_applies_minimum_thresholds(spark):
    rows = [
        (1, "so " + "ha " * 5 + "well"),
        (2, "so\t" + "ha\r\n " * 6 + "Ha"),
        (3, "a b " * 3 + "a"),
        (4, "x " + ("no " * 6 + "yes ") * 4 + "no"),
    ]
    inner_runs = [(start, 6, 1) for start in (8, 15, 22)]
    assert _found(create_documents_df(spark, rows)) == [
        (1, 7, [], "so ha ha ha ha ha well"),
        (2, 8, [(1, 6, 1)], "so ha Ha"),
        (3, 7, [], "a b a b a b a"),
        (4, 30, [(1, 6, 1), (1, 29, 7), *inner_runs], "x no yes"),
    ]


@pytest.mark.parametrize("limits", [(2, 2), (6, 4)])
def test_find_runs_matches_reference_on_highly_repetitive_texts(spark, limits):
    rng, fibonacci = random.Random(0), ["a", "a b"]
    for _ in range(14):
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")

    def generate_run() -> str:
        pattern = rng.choices(["a ", "b ", "c "], k=rng.randint(1, 5))
        return "".join(pattern) * rng.randint(1, 6)

    texts = fibonacci + [
        "".join(generate_run() for _ in range(n % 7)) * (1 + n % 5) for n in range(600)
    ]
    rows = list(enumerate(texts))
    assert _found(create_documents_df(spark, rows), *limits) == _expected_rows(
        resolve_texts_by_id(rows), *limits
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], EDGE_CASE_ROWS])
def test_find_runs_handles_edge_cases(spark, rows):
    assert _found(create_documents_df(spark, rows), 2, 2) == _expected_rows(
        resolve_texts_by_id(rows), 2, 2
    )


def test_collapses_very_long_runs(spark):
    passage = f"{generate_text(4, 4999)} end"
    rows = [(1, "first " + "again " * 100_000), (2, f"{passage} " * 20)]
    assert _found(create_documents_df(spark, rows)) == [
        (1, 100_001, [(1, 100_000, 1)], "first again"),
        (2, 100_000, [(0, 100_000, 5000)], passage),
    ]


def test_find_runs_matches_reference_on_sample_data(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    assert _found(docs_df) == _expected_rows(sample_texts(sample_dir))
