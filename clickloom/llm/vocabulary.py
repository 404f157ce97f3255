"""Tokenize text with a `tokenizers` file, encoding each distinct word instead of each text.

Byte-level and word-level BPE never merge across a word boundary, so a text's token ids are the
concatenation of its words' ids. Most words are duplicates, which makes this many times faster than
calling the library directly.
"""

import codecs
import hashlib
import json
import os
import re
from collections.abc import Sequence
from itertools import chain, compress
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from clickloom.llm.arrays import (
    to_object_array,
    to_binary_array,
    lengths_to_offsets,
    get_binary_buffers,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 500_000
_WORD_BATCH_SIZE = 1024
_PROBE_TEXT = "It's a  test, of\nWords.\n\n 12.5 l'été, \tΣΑΣ end. "
# A "plain" word is a run of Latin-1 letters (matched here as UTF-8) with an optional leading
# whitespace character. Most words are plain.
_LETTER_RUN = rb"(?:[A-Za-z]+|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++"
_LETTERS = "".join(chr(code) for code in range(256) if chr(code).isupper()) + "ßÿ"
_PLAIN_PROBE_WORDS = (_LETTERS, _LETTERS.lower(), "the", "The", "THE", "iPhone", "a")

_encoder_cache: dict[str, "WordEncoder"] = {}


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class SplitTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts.

    Text `i` consists of the `distinct` words at indices `slots[bounds[i]:bounds[i + 1]]`.
    """

    distinct: pa.Array
    slots: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> SplitTexts:
    """Split texts into words that concatenate back to the original text.

    Splits before whitespace that follows a visible character, and between a letter and "." or ",".
    If a cheap check of the preceding bytes cannot confirm that a split is safe, it is skipped,
    which only results in a longer word.
    """
    data, bounds = get_binary_buffers(texts)
    candidates = np.flatnonzero((data == 32) | (data == 10) | (data | 2 == 46))
    candidates = candidates[candidates >= 3]
    prev1 = data[candidates - 1]
    prev2 = data[candidates - 2]
    prev3 = data[candidates - 3]
    after_latin1 = (prev2 == 0xC3) & (prev1 | 32 != 0xB7)
    after_letter = ((prev1 | 32) - 97 < 26) | after_latin1
    after_visible = (prev1 - 33 < 94) | (prev2 - 0xC3 < 29) | (prev3 - 0xE4 < 12)
    splits = np.zeros(len(data) + 1, bool)
    splits[
        candidates[np.where(data[candidates] <= 32, after_visible, after_letter)]
    ] = True
    splits[bounds] = True
    splits = np.flatnonzero(splits)
    words = to_binary_array(data, splits).dictionary_encode()
    return SplitTexts(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(splits, bounds)
    )


def join_words(
    word_token_ids: pa.Array, word_indices: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated token ids and offsets, given the ids of each distinct word."""
    data, word_bounds = get_binary_buffers(word_token_ids.take(word_indices))
    return data.view(TOKEN_ID_DTYPE), word_bounds[bounds] // TOKEN_ID_DTYPE.itemsize


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level BPE.

    Visible Latin-1 bytes represent themselves; the rest use code points from U+0100 onwards.
    """
    visible = [
        byte for byte in range(33, 256) if not 127 <= byte <= 160 and byte != 173
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


class _WordNormalization(NamedTuple):
    """How plain words are normalized before being passed to the tokenizer model.

    `blanks` holds the allowed leading whitespace, and `letters` maps each byte to its model input.
    """

    blanks: bytes
    letters: dict[int, str]

    @property
    def plain_word(self) -> re.Pattern:
        return re.compile(b"[" + self.blanks + b"]?" + _LETTER_RUN)


def _build_normalizations() -> tuple[_WordNormalization, _WordNormalization]:
    """Return the supported normalizations: verbatim, and lowercased with whitespace stripped."""
    verbatim = {byte: char for char, byte in _byte_alphabet().items()}
    # The uppercase and lowercase forms of these letters differ only in their last UTF-8 byte.
    last_bytes = (
        (letter.encode()[-1], letter.lower().encode()[-1]) for letter in _LETTERS
    )
    lowercased = verbatim | {upper: verbatim[lower] for upper, lower in last_bytes}
    return _WordNormalization(b" ", verbatim), _WordNormalization(
        b" \n", lowercased | dict.fromkeys(b" \n", "")
    )


class WordEncoder:
    """Tokenizer wrapper that runs inside Spark tasks and caches token ids per word."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder().items()
        self._divider = next(
            (
                (token_id, token.content)
                for token_id, token in added_tokens
                if token.special
            ),
            None,
        )
        self._known: dict[bytes, bytes] = {}
        # A non-special added token could occur inside any word, so it disables the fast path.
        normalizations = (
            _build_normalizations()
            if all(token.special for _, token in added_tokens)
            else ()
        )
        self._spelling = next(filter(self._agrees_with, normalizations), None)

    def _agrees_with(self, normalization: _WordNormalization) -> bool:
        prefixes = ["", *normalization.blanks.decode()]
        probes = [
            (prefix + word).encode()
            for prefix in prefixes
            for word in _PLAIN_PROBE_WORDS
        ]
        return self._encode_plain(probes, normalization) == self._encode_together(
            probes
        )

    def _encode_plain(
        self, words: Sequence[bytes], normalization: _WordNormalization
    ) -> list[bytes]:
        """Encode plain words by calling the tokenizer model directly.

        Running the normalizer and pre-tokenizer would add twice as much time again.
        """
        normalized = codecs.charmap_decode(
            b"\0".join(words), "strict", normalization.letters
        )[0]
        tokens = list(
            map(
                self.tokenizer.model.tokenize,
                normalized.split(normalization.letters[0]),
            )
        )
        ids = np.array(
            [token.id for token in chain.from_iterable(tokens)], TOKEN_ID_DTYPE
        )
        return to_object_array(
            to_binary_array(ids, lengths_to_offsets(list(map(len, tokens))))
        ).tolist()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_together(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode words as a single string, using a special token as the separator.

        Falls back to encoding words separately if there is no special token or a word contains it.
        """
        if self._divider:
            separator_id, separator = self._divider
            text = separator.encode().join(words).decode(errors="replace")
            ids = np.array(self._ids([text])[0], TOKEN_ID_DTYPE)
            ends = (
                np.flatnonzero(ids == separator_id) * TOKEN_ID_DTYPE.itemsize
            ).tolist()
            if len(ends) == len(words) - 1:
                id_bytes = ids.tobytes()
                starts = [0, *(end + TOKEN_ID_DTYPE.itemsize for end in ends)]
                return [
                    id_bytes[start:end] for start, end in zip(starts, [*ends, None])
                ]
        ids_per_word = self._ids([word.decode(errors="replace") for word in words])
        return [np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in ids_per_word]

    def _encode_mixed(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode plain words via the fast path and the rest via the full tokenizer pipeline."""
        is_plain = list(map(self._spelling.plain_word.fullmatch, words))
        plain_words = list(compress(words, is_plain))
        other_words = [word for word, match in zip(words, is_plain) if not match]
        plain_ids = iter(
            self._encode_plain(plain_words, self._spelling) if plain_words else ()
        )
        other_ids = iter(self._encode_together(other_words) if other_words else ())
        return [next(plain_ids if match else other_ids) for match in is_plain]

    def encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each word, packed as little-endian 32-bit integers."""
        encode_fn = self._encode_mixed if self._spelling else self._encode_together
        starts = range(0, len(words), _WORD_BATCH_SIZE)
        return list(
            chain.from_iterable(
                encode_fn(words[i : i + _WORD_BATCH_SIZE]) for i in starts
            )
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and text offsets, appending `end_id` to each text if given."""
        words = split_words(texts)
        distinct_words = to_object_array(words.distinct)
        word_token_ids = list(map(self._known.get, distinct_words))
        cache_misses = [i for i, ids in enumerate(word_token_ids) if ids is None]
        for i, ids in zip(
            cache_misses, self.encode_words(distinct_words[cache_misses])
        ):
            word_token_ids[i] = ids
        if len(self._known) < _WORD_CACHE_SIZE:
            self._known.update(
                (distinct_words[i], word_token_ids[i]) for i in cache_misses
            )
        ids, bounds = join_words(
            pa.array(word_token_ids, pa.binary()), words.slots, words.bounds
        )
        if end_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end_id), lengths_to_offsets(
            np.diff(bounds) + 1
        )


class Vocabulary:
    """A tokenizer file loaded on the driver and broadcast to the tasks that use this object.

    The file's truncation and padding settings are ignored. Tokenizers whose ids depend on
    neighbouring words are rejected.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(tokenizer_json)
        self._decoder = (config["decoder"] or {}).get("type")
        self._digest = hashlib.sha256(tokenizer_json.encode()).hexdigest()
        self._definition = spark.sparkContext.broadcast(tokenizer_json)
        self.special_tokens = [token["content"] for token in config["added_tokens"]]
        encoder = self.encoder()
        self.size = encoder.tokenizer.get_vocab_size()
        expected_ids = encoder.tokenizer.encode(
            _PROBE_TEXT, add_special_tokens=False
        ).ids
        if encoder.encode(pa.array([_PROBE_TEXT]))[0].tolist() != expected_ids:
            raise ValueError(f"{path} does not encode each word on its own")

    def encoder(self) -> WordEncoder:
        """Return the per-process encoder, whose word cache is reused across tasks."""
        if self._digest not in _encoder_cache:
            _encoder_cache.clear()
            _encoder_cache[self._digest] = WordEncoder(self._definition.value)
        return _encoder_cache[self._digest]

    @property
    def lossless(self) -> bool:
        return self._decoder == "ByteLevel"

    @property
    def piece_separator(self) -> bytes:
        """The separator inserted between tokens when decoding."""
        return b"" if self.lossless else b" "

    def pieces(self) -> dict[int, bytes]:
        """Return a mapping from each token id to its decoded bytes."""
        if self._decoder not in (None, "ByteLevel"):
            raise ValueError(f"the {self._decoder} decoder is not supported")
        alphabet = _byte_alphabet() if self.lossless else {}

        def decode_token(token: str) -> bytes:
            in_alphabet = all(char in alphabet for char in token)
            return bytes(map(alphabet.get, token)) if in_alphabet else token.encode()

        return {
            token_id: decode_token(token)
            for token, token_id in self.encoder().tokenizer.get_vocab().items()
        }
