import zlib

import numpy as np
import pytest

from clickloom.llm import queries, range_coder, token_files
from clickloom.llm.queries import WORD_TOKENIZER
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    resolve_texts_by_id,
    get_reference_token_ids,
    generate_text,
    sample_texts,
)

RNG = np.random.default_rng(0)


@pytest.mark.parametrize(
    "ids",
    [
        [7],
        [0] * 5000,
        range(70_000),
        RNG.integers(0, 50_000, 513),
        RNG.integers(0, 2, 200_000),
        RNG.zipf(1.3, 300_000) % 300_000,
    ],
)
def test_range_coder_round_trip(ids):
    ids = np.array(ids, "<u4")
    assert np.array_equal(range_coder.decompress(range_coder.compress(ids)), ids)


def _bits_per_id(ids: np.ndarray) -> float:
    return 8 * len(range_coder.compress(ids.astype("<u4"))) / len(ids)


def test_compression_uses_each_context_order():
    """Each stream has an alphabet of about 64 IDs, so the unmodeled baseline is 6 bits per ID."""
    order0_ids = np.minimum(RNG.geometric(0.5, 200_000), 64)
    order1_ids = np.tile(RNG.permutation(63), 3000)
    order2_ids = np.tile(RNG.integers(0, 64, 401), 500)
    assert _bits_per_id(order0_ids) < 2.5
    assert _bits_per_id(order1_ids) < 0.5
    assert _bits_per_id(order2_ids) < 2


def test_corrupt_block_raises_after_preceding_blocks_are_decoded():
    ids = RNG.integers(0, 99, 900).astype("<u4")
    block = (
        token_files.encode_block(np.array([4, 5]), ids, np.array([0, 100, 900])) + b"\n"
    )
    # Deliberately corrupted copies: flipped bit, bad checksum, truncated block, missing header.
    for corrupt_block in (
        block[:80] + bytes([block[80] ^ 1]) + block[81:],
        block[:20] + bytes([block[20] ^ 1]) + block[21:],
        block[:-9],
        block[3:],
    ):
        blocks = token_files.decode_blocks(block + corrupt_block)
        assert np.array_equal(next(blocks)[1], ids)
        with pytest.raises(token_files.CorruptBlockError):
            next(blocks)


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS + [(100 + n, generate_text(n, 30)) for n in range(200)]]
)
def test_documents_are_stored_in_doc_id_order(spark, word_vocabulary, tmp_path, rows):
    output_dir = str(tmp_path / "tokens")
    token_files.write_token_files(
        create_documents_df(spark, rows),
        output_dir,
        word_vocabulary,
        2,
        block_bytes=400,
    )
    stored_rows = (
        token_files.read_token_files(spark, output_dir)
        .orderBy("file", "position")
        .collect()
    )
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ] == [
        (doc_id, [*get_reference_token_ids(WORD_TOKENIZER, text), 2])
        for doc_id, text in resolve_texts_by_id(rows).items()
    ]


def test_stored_tokens_match_reference_on_sample_data(spark, small_dir):
    expected, offset = [], 0
    for doc_id, text in sample_texts(small_dir).items():
        ids = np.array([*get_reference_token_ids(WORD_TOKENIZER, text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        sorted(map(tuple, queries.stored_tokens(spark, small_dir).collect()))
        == expected
    )
