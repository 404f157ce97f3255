import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest

from clickloom.llm import pack_plan, packing, queries
from clickloom.llm.queries import BYTE_TOKENIZER
from tests.compare import create_df
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    resolve_texts_by_id,
    get_reference_token_ids,
    generate_text,
    sample_texts,
)


def test_enumerates_each_full_pattern_once_up_to_max_depth():
    lengths = [1, 2, 3, 5, 6, 9, 11]
    candidates = (
        c for n in (1, 2, 3) for c in combinations_with_replacement(lengths[::-1], n)
    )
    patterns = pack_plan.enumerate_full_patterns(np.array(lengths), 12, 3)
    assert sorted(tuple(row[row > 0]) for row in patterns) == sorted(
        c for c in candidates if sum(c) == 12
    )


@pytest.mark.parametrize("seed", range(5))
def test_repeat_counts_satisfy_least_squares_optimality_conditions(seed):
    histogram = np.append(0, np.random.default_rng(seed).integers(1, 10_000, 40))
    patterns = pack_plan.enumerate_full_patterns(np.arange(1, 41), 40, 3)
    repeats = pack_plan.solve_repeats(patterns, histogram)
    matrix = np.array([np.bincount(pattern, minlength=41) for pattern in patterns]).T
    negative_gradient = matrix.T @ (np.arange(41) / 41 * (histogram - matrix @ repeats))
    assert repeats.min() >= 0
    assert negative_gradient.max() <= 0.05
    assert np.abs(negative_gradient[repeats > 0]).max() < 1e-4


def test_least_squares_outperforms_greedy_packing():
    """Best-fit packing pairs the 4s and needs one sixth more sequences than 4 + 3 + 3."""
    histogram = np.zeros(11, np.int64)
    histogram[[3, 4]] = 2000, 1000
    assert pack_plan.plan_packing(histogram) == [((4, 3, 3), 1000)]


@pytest.mark.parametrize("scale", [1, 30, 10**10])
def test_plan_uses_each_piece_once_and_has_bounded_size(scale):
    histogram = np.random.default_rng(scale).integers(0, 3, 129) * scale
    histogram[0], histogram[1] = 0, 40 * scale
    planned_counts = Counter()
    plan = pack_plan.plan_packing(histogram)
    for pattern, repeats in plan:
        assert sum(pattern) <= 128
        for length in pattern:
            planned_counts[length] += repeats
    assert planned_counts == Counter(dict(enumerate(histogram.tolist())))
    assert len(plan) < 4 * 128


def _assert_packed(
    rows: list, texts: dict[int, str], sequence_length: int, max_padding_ratio: float
) -> None:
    ids_by_doc = {
        doc_id: [*get_reference_token_ids(BYTE_TOKENIZER, text), 0]
        for doc_id, text in texts.items()
    }
    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.start):
        assert (row.start, row.doc_tokens) == (
            doc_offsets[row.doc_id],
            len(ids_by_doc[row.doc_id]),
        )
        doc_offsets[row.doc_id] += row.length
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[row.doc_id][row.start :][: row.length], "<u4")
        )
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_offsets[row.sequence_id]
        sequence_offsets[row.sequence_id] += row.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert sorted(sequence_offsets) == list(range(len(sequence_offsets)))
    assert max(sequence_offsets.values(), default=0) <= sequence_length
    assert sum(sequence_offsets.values()) >= (
        1 - max_padding_ratio
    ) * sequence_length * len(sequence_offsets)


@pytest.mark.parametrize(
    "rows",
    [[], EDGE_CASE_ROWS + [(100 + n, generate_text(n, n % 9)) for n in range(300)]],
)
def test_pack_and_assemble_handle_edge_cases(spark, byte_vocabulary, rows):
    pieces_df = packing.split_into_pieces(
        create_documents_df(spark, rows), byte_vocabulary, 32, 0
    )
    packed_df = packing.pack(
        pieces_df.selectExpr("*", "crc32(ids) AS ids_crc32", "1 AS offset", "2 AS idx"),
        32,
    )
    packed_rows = packed_df.orderBy("offset").collect()
    _assert_packed(packed_rows, resolve_texts_by_id(rows), 32, 0.01)
    expected = defaultdict(bytes)
    for row in packed_rows:
        expected[row.sequence_id] += row.ids
    sequences = packing.assemble_sequences(packed_df, 32, 9).collect()
    assert {row.sequence_id: row.ids for row in sequences} == {
        sequence_id: ids
        + b"\t\0\0\0" * (32 - len(ids) // 4) * (len(ids).bit_count() > 1)
        for sequence_id, ids in expected.items()
    }


@pytest.mark.parametrize(("length", "padded"), [(3, 16), (4, 8)])
def test_keeps_duplicate_pieces_and_skips_padding_for_power_of_two_lengths(
    spark, length, padded
):
    schema = "doc_id long, start long, length long, ids binary, row long, block long"
    packed_df = packing.pack(
        create_df(spark, [(1, 0, length, b"abcd" * length, 5, 6)] * 2, schema), 16
    )
    assert sorted(row[-4:] for row in packed_df.collect()) == [
        (5, 6, 0, 0),
        (5, 6, 0, length),
    ]
    assert len(packing.assemble_sequences(packed_df, 16, 0).first().ids) == 4 * padded


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        packing.pack(
            create_df(spark, [(1, 0, length)], "doc_id long, start long, length long"),
            8,
        )


def test_packs_sample_documents(spark, sample_dir):
    rows = queries.packed_pieces(spark, sample_dir).collect()
    _assert_packed(rows, sample_texts(sample_dir), 1024, 0.01)
