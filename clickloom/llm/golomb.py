"""Vectorized Golomb-Rice coding for many short lists of integers.

Each value is split into a remainder (its low `remainder_bits` bits) and a quotient. An encoded list
stores all remainders followed by all quotients in unary, padded to a byte boundary.
"""

import numpy as np

from clickloom.llm.arrays import lengths_to_offsets, spans

MAX_BITS = 56


def encode(
    values: np.ndarray, counts: np.ndarray, remainder_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode consecutive lists of `values` and return the encoded bytes and their byte offsets.

    `counts` gives the length of each list. Lists must not be empty.
    """
    list_offsets = lengths_to_offsets(counts)
    unary_offsets = lengths_to_offsets((values >> remainder_bits) + 1)
    byte_offsets = lengths_to_offsets(
        (counts * remainder_bits + np.diff(unary_offsets[list_offsets]) + 7) // 8
    )
    bit_starts = 8 * byte_offsets[:-1]
    bitstream = np.zeros(8 * byte_offsets[-1], np.uint8)
    bitstream[
        np.repeat(
            bit_starts + counts * remainder_bits - unary_offsets[list_offsets[:-1]],
            counts,
        )
        + unary_offsets[1:]
        - 1
    ] = 1
    value_bits = np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)
    bitstream[spans(bit_starts, counts * remainder_bits)] = value_bits[
        :, :remainder_bits
    ].ravel()
    return np.packbits(bitstream, bitorder="little"), byte_offsets


def decode(
    data: np.ndarray,
    byte_offsets: np.ndarray,
    counts: np.ndarray,
    remainder_bits: np.ndarray,
) -> np.ndarray:
    """Decode all lists into a flat array. `counts` and `remainder_bits` have one entry per list."""
    bit_starts = 8 * byte_offsets[:-1]
    widths = np.repeat(remainder_bits, counts)
    positions = (
        np.repeat(bit_starts, counts) + spans(np.zeros_like(counts), counts) * widths
    )
    words = np.ndarray(
        len(data), "<i8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    remainders = words[positions >> 3] >> (positions & 7) & ((1 << widths) - 1)

    unary_starts = bit_starts + counts * remainder_bits
    section_lengths = np.column_stack(
        (counts * remainder_bits, 8 * byte_offsets[1:] - unary_starts)
    ).ravel()
    is_unary = np.repeat(np.tile([False, True], len(counts)), section_lengths)
    stop_bits = np.flatnonzero(
        np.unpackbits(data, bitorder="little").view(bool) & is_unary
    )
    prev_stop_bits = np.roll(stop_bits, 1)
    prev_stop_bits[lengths_to_offsets(counts)[:-1]] = unary_starts - 1
    return (stop_bits - prev_stop_bits - 1) << widths | remainders
