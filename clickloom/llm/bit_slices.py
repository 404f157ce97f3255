"""Exact sums of products of integer columns, using bit slicing and popcount.

After subtracting its minimum, each column is decomposed into bit planes weighted by powers of two.
Planes are packed 64 rows per word, so the dot product of two planes is a bitwise AND followed by a
popcount. There is no rounding error, and the cost depends on the range of the values rather than
their magnitude.
"""

import numpy as np


def _to_bit_planes(shifted: np.ndarray) -> list[np.ndarray]:
    """Return bit planes, least significant first, each with one row of packed words per column."""
    columns = np.pad(shifted.T, ((0, 0), (0, -len(shifted) % 64)))
    bits = (
        columns >> np.uint64(bit) & 1 for bit in range(int(shifted.max()).bit_length())
    )
    return [
        np.packbits(bit.astype(bool, order="C"), axis=1).view(np.uint64) for bit in bits
    ]


def _count_common_bits(left_plane: np.ndarray, right_plane: np.ndarray) -> np.ndarray:
    """Count the rows with both bits set, for every pair of columns across two bit planes."""
    return np.array(
        [
            np.bitwise_count(words & right_plane).sum(axis=1, dtype=int)
            for words in left_plane
        ]
    )


def scatter_matrix(values: np.ndarray) -> np.ndarray:
    """Compute the uncentered scatter matrix (`X.T @ X`) exactly, as Python integers.

    `X` is `values` with a column of ones appended, so the last row of the result contains the
    column sums followed by the row count.
    """
    column_mins = np.append(values.min(axis=0), 0)
    # The int64 subtraction may overflow, but the result is correct when viewed as unsigned.
    planes = _to_bit_planes(
        (np.pad(values, ((0, 0), (0, 1)), constant_values=1) - column_mins).view(
            np.uint64
        )
    )
    shifted_scatter = 0
    for exponent in range(2 * len(planes) - 1):
        counts = 0
        for low_bit in range(max(0, exponent - len(planes) + 1), exponent // 2 + 1):
            common_bits = _count_common_bits(
                planes[low_bit], planes[exponent - low_bit]
            )
            counts = counts + (
                common_bits if 2 * low_bit == exponent else common_bits + common_bits.T
            )
        shifted_scatter = shifted_scatter + (counts.astype(object) << exponent)
    shift = column_mins.astype(object)
    cross_terms = np.outer(shift, shifted_scatter[-1])
    return (
        shifted_scatter
        + cross_terms
        + cross_terms.T
        + len(values) * np.outer(shift, shift)
    )
