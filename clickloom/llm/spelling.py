"""Encode texts in a small alphabet so that obfuscated spellings differ from a word only by gaps.

Letters are lowercased and all digits map to one symbol. Each run of separators becomes a single
`BOUNDARY`, which also marks the start and end of a text. Combining marks are dropped, and runs of
the same letter are truncated to two.
"""

import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from clickloom.llm import arrays

SYMBOL_BITS = 6
# `FILLER` is a placeholder for any inserted character. It never occurs in a text and never matches.
FILLER, BOUNDARY, _DIGIT, _FIRST_LETTER = range(4)

# Each of these letters has its own symbol. Other letters are hashed to these symbols by code point.
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿœšž"
_DROPPED_SYMBOL = 255


@cache
def _code_point_to_symbol(code_point: int) -> int:
    character = chr(min(code_point, 0x10FFFF)).lower()[0]
    category = unicodedata.category(character)[0]
    if category != "L":
        return {"N": _DIGIT, "M": _DROPPED_SYMBOL}.get(category, BOUNDARY)
    letter_index = _LETTERS.find(character)
    return _FIRST_LETTER + (
        letter_index if letter_index >= 0 else ord(character) % len(_LETTERS)
    )


_SYMBOL_BY_BYTE = np.array(
    [*map(_code_point_to_symbol, range(128)), *[_DROPPED_SYMBOL] * 128], np.uint8
)


def _decode_code_points(data: np.ndarray, lead_positions: np.ndarray) -> np.ndarray:
    """Decode the multi-byte UTF-8 sequences that start at `lead_positions` into code points."""
    lead_bytes = data[lead_positions].astype(np.int32)
    continuation_counts = 1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x3F >> continuation_counts)
    for offset in (1, 2, 3):
        extended = (
            code_points << 6 | data.take(lead_positions + offset, mode="clip") & 0x3F
        )
        code_points = np.where(continuation_counts >= offset, extended, code_points)
    return code_points


class EncodedTexts(NamedTuple):
    """A batch of texts, stored as concatenated `symbols` with the text offsets in `bounds`."""

    symbols: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Sequence[bytes]) -> Self:
        data, bounds = (
            arrays.get_binary_buffers(texts)
            if isinstance(texts, pa.Array)
            else cls.joined(texts)
        )
        symbols = _SYMBOL_BY_BYTE[data]
        lead_positions = np.flatnonzero(data >= 0xC0)
        code_points, inverse = np.unique(
            _decode_code_points(data, lead_positions), return_inverse=True
        )
        symbols[lead_positions] = np.array(
            list(map(_code_point_to_symbol, code_points.tolist())), np.uint8
        )[inverse]
        padded = np.insert(symbols, np.repeat(bounds, 2)[1:-1], BOUNDARY)
        raw = cls(padded, bounds + 2 * np.arange(len(bounds)))
        symbols, bounds = encoded = raw._without(padded == _DROPPED_SYMBOL)
        is_repeat = ~arrays.run_start_mask(symbols)
        is_repeat[bounds[:-1]] = False
        return encoded._without(
            is_repeat & ((symbols == BOUNDARY) | np.roll(is_repeat, 1))
        )

    @classmethod
    def joined(cls, encoded_strings: Sequence[bytes]) -> Self:
        """Concatenate strings that are already encoded as symbols."""
        bounds = arrays.lengths_to_offsets(list(map(len, encoded_strings)))
        return cls(np.frombuffer(b"".join(encoded_strings), np.uint8), bounds)

    def _without(self, drop_mask: np.ndarray) -> Self:
        num_dropped_before = np.searchsorted(np.flatnonzero(drop_mask), self.bounds)
        return type(self)(self.symbols[~drop_mask], self.bounds - num_dropped_before)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.bounds[1:], positions, "right").astype(np.int32)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return [self.symbols[start:end].tobytes() for start, end in zip(starts, ends)]
