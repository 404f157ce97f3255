"""Range coder for token ids, using an adaptive mix of order-0, order-1 and order-2 context models.

Each block of ids is split into lanes that advance in lockstep, one id per step. Every lane has its
own coder state but all share one model, so a step takes a few dozen vectorized operations. Blocks
are coded independently, using integer arithmetic.
"""

import struct

import numpy as np

from clickloom.llm.arrays import lengths_to_offsets, compress_ints, decompress_ints

_LANE_LENGTH = 512
_STEPS_PER_REFRESH = 32
_WEIGHT_BITS = 7
_CONTEXT_BITS = 17
_MAX_ALPHABET = 1 << 20
_CONTEXT_MULTIPLIER = np.uint32(0x9E3779B1)

# Each context slot packs the predicted id in its high bits and a confidence level in its low bits.
_LEVEL_BITS = 3
_LEVELS = 1 << _LEVEL_BITS
_NUM_MIXER_CONTEXTS = 2 * _LEVELS * _LEVELS

_DIGIT_BITS = np.uint64(32)
_DIGIT_MASK = np.uint64(0xFFFFFFFF)
_HEADER = struct.Struct("<QII")


def _take_clipped(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return table.take(indices, mode="clip")


class _ContextMixingModel:
    """Model each lane's next-id distribution as a weighted sum of three predictions.

    Order 0 uses the id frequencies observed so far. Orders 1 and 2, stored as the two rows of the
    state arrays, each predict the id that has recently been dominant after the previous one or two
    ids. They are weighted by their hit rates in the current mixer context, which consists of both
    confidence levels and whether the two predictions agree.
    """

    def __init__(self, alphabet_size: int, n_lanes: int):
        self._frequency_bits = max(16, alphabet_size.bit_length() + 2)
        self.total_bits = np.uint64(self._frequency_bits + _WEIGHT_BITS)
        self._seen = np.ones(alphabet_size, np.int64)
        # Hit counts per mixer context: neither prediction, order 1 only, order 2 only, and both.
        self._outcomes = np.tile([2, 0, 0, 0], (_NUM_MIXER_CONTEXTS, 1))
        self._slots = np.zeros((1 << _CONTEXT_BITS) + alphabet_size, np.int32)
        self._contexts = np.repeat([[1 << _CONTEXT_BITS], [0]], n_lanes, axis=1)
        self._last_hash = np.zeros(n_lanes, np.uint32)
        self._steps = 0
        self._refresh()

    def _refresh(self) -> None:
        remaining_mass = (1 << self._frequency_bits) - len(self._seen)
        self._frequency = (1 + self._seen * remaining_mass // self._seen.sum()).astype(
            np.int32
        )
        self._below = lengths_to_offsets(self._frequency).astype(np.int32)
        self._id_at = None
        hits = self._outcomes[:, 1], self._outcomes[:, 2] + self._outcomes[:, 3]
        order1_weight, order2_weight = (
            h * ((1 << _WEIGHT_BITS) - 1) // self._outcomes.sum(axis=1) for h in hits
        )
        self._weights = (order2_weight << _WEIGHT_BITS | order1_weight).astype(np.int32)

    def predict(self) -> None:
        self._found = _take_clipped(self._slots, self._contexts)
        self._guesses, self._levels = self._found >> _LEVEL_BITS, self._found & (
            _LEVELS - 1
        )
        predictions_agree = self._guesses[0] == self._guesses[1]
        self._situation = (
            self._levels[0] << _LEVEL_BITS | self._levels[1]
        ) << 1 | predictions_agree
        packed_weights = _take_clipped(self._weights, self._situation)
        weights = np.stack(
            (packed_weights & ((1 << _WEIGHT_BITS) - 1), packed_weights >> _WEIGHT_BITS)
        )
        self._scale = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._masses = weights << self._frequency_bits

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's cumulative frequency interval."""
        self._hits, indices = self._guesses == ids, ids.astype(np.intp)
        mass_below = self._masses * (self._guesses < ids)
        hit_mass = self._masses * self._hits
        start = (
            self._scale * _take_clipped(self._below, indices)
            + mass_below[0]
            + mass_below[1]
        )
        width = (
            self._scale * _take_clipped(self._frequency, indices)
            + hit_mass[0]
            + hit_mass[1]
        )
        return start.astype(np.uint64), width.astype(np.uint64)

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose cumulative frequency intervals contain `targets`."""
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._seen), dtype=np.int32), self._frequency
            )
        # A prediction's mass sits at the start of its id's interval, order 1 before order 2.
        # Subtracting both masses maps the target onto the order-0 scale.
        offsets = targets - self._scale * _take_clipped(self._below, self._guesses)
        order2_precedes = self._guesses[1] < self._guesses[0]
        offsets[0] -= self._masses[1] * order2_precedes
        offsets[1] -= self._masses[0] * ~order2_precedes
        mass_below = np.minimum(offsets, self._masses) & ~(offsets >> 31)
        return _take_clipped(
            self._id_at,
            ((targets - mass_below[0] - mass_below[1]) / self._scale).astype(np.intp),
        )

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with the observed `ids`.

        A hit raises a slot's confidence and a miss lowers it. If the confidence drops below 0, the
        observed id replaces the slot's prediction.
        """
        hits = self._hits.astype(np.int32)
        levels = self._levels + (hits << 2) - 1
        levels -= (levels - (_LEVELS - 1)) & ((_LEVELS - 1 - levels) >> 31)
        updated_slots = self._found - self._levels + levels
        self._slots[self._contexts] = updated_slots ^ (
            (updated_slots ^ ids << _LEVEL_BITS) & (levels >> 31)
        )
        outcome = self._situation << 2 | hits[1] << 1 | hits[0]
        self._outcomes += np.bincount(
            outcome, minlength=4 * _NUM_MIXER_CONTEXTS
        ).reshape(-1, 4)
        np.add.at(self._seen, ids, 1)

        current_hash = ids.view(np.uint32) * _CONTEXT_MULTIPLIER
        self._contexts[0] = ids + (1 << _CONTEXT_BITS)
        self._contexts[1] = (current_hash + self._last_hash) >> (32 - _CONTEXT_BITS)
        self._last_hash = current_hash * _CONTEXT_MULTIPLIER
        self._steps += 1
        if self._steps % _STEPS_PER_REFRESH == 0 or self._steps.bit_count() == 1:
            self._refresh()


def _compute_lane_shape(n_tokens: int) -> tuple[int, int]:
    n_lanes = -(-n_tokens // _LANE_LENGTH)
    return n_lanes, -(-n_tokens // n_lanes)


def compress(ids: np.ndarray) -> bytes:
    """Range-encode a non-empty array of token ids."""
    is_used = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_used)
    if len(alphabet) > _MAX_ALPHABET:
        raise ValueError(f"a block may hold at most {_MAX_ALPHABET} distinct ids")
    n_lanes, n_steps = _compute_lane_shape(len(ids))
    symbols = np.zeros(n_lanes * n_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_used, dtype=np.int32) - 1).take(ids)

    model = _ContextMixingModel(len(alphabet), n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    width = np.full(n_lanes, 2**64 - 1, np.uint64)
    digits = np.empty((n_steps + 2, n_lanes), np.uint32)
    is_emitted = np.ones((n_steps + 2, n_lanes), bool)
    carries = np.zeros_like(is_emitted)
    carry = np.zeros(n_lanes, bool)
    for step, symbol in enumerate(
        np.ascontiguousarray(symbols.reshape(n_lanes, n_steps).T)
    ):
        model.predict()
        start, size = model.interval(symbol)
        unit = width >> model.total_bits
        start *= unit
        low += start
        carry |= low < start
        width = unit * size
        needs_renorm = np.less_equal(width, _DIGIT_MASK, out=is_emitted[step])
        digits[step], carries[step] = low >> _DIGIT_BITS, carry
        carry &= ~needs_renorm
        shift = needs_renorm * _DIGIT_BITS
        low <<= shift
        width <<= shift
        model.learn(symbol)
    digits[-2], carries[-2], digits[-1] = low >> _DIGIT_BITS, carry, low & _DIGIT_MASK

    # Each carry propagates into the digit preceding the one it was recorded with.
    lane_lengths = is_emitted.sum(axis=0)
    emitted_indices = np.flatnonzero(is_emitted.T)
    emitted_indices = emitted_indices % (n_steps + 2) * n_lanes + emitted_indices // (
        n_steps + 2
    )
    code = digits.take(emitted_indices).astype(np.uint64)
    code[:-1] += carries.take(emitted_indices[1:])
    while len(overflow_indices := np.flatnonzero(code > _DIGIT_MASK)):
        code[overflow_indices] &= _DIGIT_MASK
        code[overflow_indices - 1] += np.uint64(1)
    tables = compress_ints(np.concatenate((np.diff(alphabet, prepend=0), lane_lengths)))
    header = _HEADER.pack(len(ids), len(alphabet), len(tables))
    return header + tables + code.astype("<u4").tobytes()


def decompress(compressed: bytes) -> np.ndarray:
    n_tokens, alphabet_size, table_bytes = _HEADER.unpack_from(compressed)
    tables = decompress_ints(compressed[_HEADER.size : _HEADER.size + table_bytes])
    alphabet = np.cumsum(tables[:alphabet_size]).astype("<u4")
    code = np.frombuffer(compressed, "<u4", offset=_HEADER.size + table_bytes).astype(
        np.uint64
    )
    n_lanes, n_steps = _compute_lane_shape(n_tokens)

    model = _ContextMixingModel(alphabet_size, n_lanes)
    read_pos = lengths_to_offsets(tables[alphabet_size:])[:-1] + 2
    range_offset = code[read_pos - 2] << _DIGIT_BITS | code[read_pos - 1]
    width = np.full(n_lanes, 2**64 - 1, np.uint64)
    ids = np.empty((n_steps, n_lanes), "<u4")
    for step in range(n_steps):
        model.predict()
        unit = width >> model.total_bits
        symbol = model.find((range_offset // unit).astype(np.int32))
        start, size = model.interval(symbol)
        range_offset -= start * unit
        width = unit * size
        shift = (width <= _DIGIT_MASK) * _DIGIT_BITS
        range_offset = range_offset << shift | _take_clipped(code, read_pos) >> (
            _DIGIT_BITS - shift
        )
        read_pos += shift.view(np.int64) >> 5
        width <<= shift
        model.learn(symbol)
        ids[step] = _take_clipped(alphabet, symbol)
    return ids.T.ravel()[:n_tokens]
