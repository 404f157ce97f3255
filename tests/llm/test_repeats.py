import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import queries, repeats, suffix_arrays
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    resolve_texts_by_id,
    generate_text,
    sample_texts,
)

SMALL_ALPHABET_TEXTS = st.lists(
    st.sampled_from([b"a", b"b", b"\xff", b"abababab"]), max_size=60
).map(b"".join)


@settings(deadline=None, database=None, max_examples=300)
@given(SMALL_ALPHABET_TEXTS, st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_reference_up_to_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = suffix_arrays.build_suffix_array(data, depth)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda i: text[i : i + depth]
    )
    prefixes = [text[i : i + depth] for i in suffix_array]
    assert suffix_arrays.build_lcp_array(data, suffix_array, depth).tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.sets(st.tuples(*[st.sampled_from([0, 1, 255])] * 3), min_size=1), min_size=1
    )
)
def test_merge_runs_sorts_suffixes_and_keeps_earliest_duplicate(runs):
    prefixes = [prefix for run in runs for prefix in sorted(run)]
    occurrence_ranks = np.random.default_rng(len(prefixes)).permutation(len(prefixes))
    run_ids = np.repeat(np.arange(len(runs)), list(map(len, runs)))
    earliest_rows = {prefixes[row]: row for row in np.argsort(-occurrence_ranks)}
    merged = suffix_arrays.merge_runs(
        np.array(prefixes, np.uint8), run_ids, occurrence_ranks
    )
    assert merged.tolist() == [
        earliest_rows[prefix] for prefix in sorted(earliest_rows)
    ]


def _reference_repeats(texts: dict[int, str], length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in texts.items():
        raw = text.encode()
        is_duplicate = np.zeros(len(raw), bool)
        for i in range(len(raw) - length + 1):
            if raw[i : i + length] in seen:
                is_duplicate[i : i + length] = True
            seen.add(raw[i : i + length])
        edges = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(raw, np.uint8)[~is_duplicate].tobytes()
        results.append(
            (doc_id, len(raw), list(zip(edges[::2], edges[1::2])), retained_bytes)
        )
    return results


def _found(spark, rows: list[tuple], length: int, **limits: int) -> list[tuple]:
    result = repeats.remove_repeats(
        create_documents_df(spark, rows), length, **limits
    ).collect()
    return sorted(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), r.kept) for r in result
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short")], EDGE_CASE_ROWS])
def test_remove_repeats_handles_edge_cases(spark, rows):
    assert _found(spark, rows, 100) == _reference_repeats(
        resolve_texts_by_id(rows), 100
    )


def test_repeats_require_min_length_and_never_span_document_boundaries(spark):
    first = generate_text(5, 60)
    second = generate_text(6, 60)
    rows = [
        (1, first),
        (2, second),
        (3, first[-30:] + second[:30]),
        (4, "#" + "x" * 61),
        (0, "x" * 59),
    ]
    actual = _found(spark, rows, 60)
    assert actual == _reference_repeats(resolve_texts_by_id(rows), 60)
    assert [spans for _, _, spans, _ in actual] == [[], [], [], [], [(2, 62)]]


@pytest.mark.parametrize(
    ("length", "pool_size"), [(7, 5), (100, 5), (150, 5), (9, 10**5)]
)
def test_small_shards_and_skewed_anchors_do_not_affect_results(
    spark, as_if_large, length, pool_size
):
    rng = random.Random(length)
    shared_passages = [generate_text(seed, rng.randint(5, 60)) for seed in range(6)] + [
        "ab" * 120
    ]
    doc_passages = (
        [rng.choice([*shared_passages, generate_text(10 * n + k, 9)]) for k in range(5)]
        for n in range(120)
    )
    rows = [
        (rng.getrandbits(63) - 2**62, " ".join(passages)) for passages in doc_passages
    ]
    assert _found(
        spark, rows, length, shard_bytes=700, pool_size=pool_size
    ) == _reference_repeats(resolve_texts_by_id(rows), length)


def test_strip_repeats_preserves_valid_utf8_and_extra_columns(spark):
    passage = generate_text(7, 40)
    docs_df = create_documents_df(
        spark, [(1, f"é{passage}é"), (2, f"a ©{passage}è b"), (3, None), (4, passage)]
    )
    stripped_df = repeats.strip_repeats(
        docs_df.selectExpr("*", "length(text) AS n_chars")
    )
    assert stripped_df.columns == [*docs_df.columns, "n_chars"]
    _, *remaining_rows = stripped_df.orderBy("doc_id").collect()
    assert [(row.text, row.n_chars, row["a.b"]) for row in remaining_rows] == [
        ("a  b", 4, 7),
        (None, None, 7),
        ("", 0, 7),
    ]


def test_repeated_passages_matches_reference_on_sample_data(spark, sample_dir):
    assert sorted(
        map(tuple, queries.repeated_passages(spark, sample_dir).collect())
    ) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in _reference_repeats(
            sample_texts(sample_dir), 100
        )
    ]
