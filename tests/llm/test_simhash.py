import re

import numpy as np
import pytest
import xxhash

from clickloom.llm import golay, queries, simhash
from tests.compare import create_df
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    resolve_texts_by_id,
    sample_texts,
)

RNG = np.random.default_rng(0)


def _reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        words[i : i + 4] for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(
        64, dtype=np.uint64
    ) & np.uint64(1)
    return sum(
        1 << int(bit) for bit in np.flatnonzero(2 * bits.sum(axis=0) > len(hashes))
    )


def _reference_groups(fingerprints: dict[int, int]) -> list[tuple]:
    labels = {doc_id: doc_id for doc_id in fingerprints}
    for doc_id, bits in fingerprints.items():
        neighbour_labels = {
            labels[d]
            for d, other_bits in fingerprints.items()
            if (bits ^ other_bits).bit_count() <= 4
        }
        if len(neighbour_labels) > 1:
            labels = {
                d: min(neighbour_labels) if label in neighbour_labels else label
                for d, label in labels.items()
            }
    return sorted(
        (doc_id, f"{bits:016x}", labels[doc_id])
        for doc_id, bits in fingerprints.items()
    )


def _random_bit_mask(num_set_bits: int, width: int = 64) -> int:
    return sum(1 << int(bit) for bit in RNG.choice(width, num_set_bits, replace=False))


def test_golay_code_is_perfect():
    words = RNG.integers(0, 1 << 23, 200_000)
    bucket_sizes = np.bincount(golay.decode(words, np.zeros(1, np.int64))[:, 0])
    assert len(bucket_sizes) == 4096 and bucket_sizes.min() > 15
    errors = np.array([_random_bit_mask(3, 23) for _ in range(99)])
    assert set(golay.decode(np.zeros(1, np.int64), errors)[0]) == {0}


@pytest.mark.parametrize("distance", range(7))
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    left = RNG.integers(-(2**63), 2**63, 1000)
    right = left ^ np.array([_random_bit_mask(distance) for _ in left], np.uint64).view(
        np.int64
    )
    fuzzy_keys = [golay.compute_fuzzy_keys(side, distance) for side in (left, right)]
    shared_keys = np.intersect1d(*(rows << 32 | keys for rows, keys in fuzzy_keys))
    assert len(np.unique(shared_keys >> 32)) == len(left)
    assert distance > 4 or len(fuzzy_keys[0][0]) <= 33 * len(left)


def test_grouping_handles_skewed_keys_and_long_chains(spark):
    centre = _random_bit_mask(30)
    chain = [_random_bit_mask(30)]
    for _ in range(60):
        chain.append(chain[-1] ^ _random_bit_mask(4))
    dense_cluster = [centre ^ _random_bit_mask(RNG.integers(0, 7)) for _ in range(400)]
    fingerprints = dict(
        enumerate([*dense_cluster, *chain, *(_random_bit_mask(30) for _ in range(50))])
    )
    rows = [
        (doc_id, bits - (bits >> 63 << 64)) for doc_id, bits in fingerprints.items()
    ]
    result_df = simhash.group_fingerprints(
        create_df(spark, rows, "doc_id long, node long"), 4, tile_size=8
    )
    assert sorted(map(tuple, result_df.collect())) == _reference_groups(fingerprints)


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_ROWS, (20, f"{LONG_TEXT} more"), (21, "ONE"), (22, "ÖNE")]]
)
def test_find_near_duplicates_handles_edge_cases(spark, rows):
    expected = _reference_groups(
        {
            doc_id: _reference_fingerprint(text)
            for doc_id, text in resolve_texts_by_id(rows).items()
        }
    )
    assert (
        sorted(
            map(
                tuple,
                simhash.find_near_duplicates(
                    create_documents_df(spark, rows)
                ).collect(),
            )
        )
        == expected
    )


def test_near_duplicate_documents_matches_reference_on_sample_data(spark, sample_dir):
    expected = _reference_groups(
        {
            doc_id: _reference_fingerprint(text)
            for doc_id, text in sample_texts(sample_dir).items()
        }
    )
    actual = queries.near_duplicate_documents(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == expected
