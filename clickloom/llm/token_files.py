"""Read and write files of range-coded token ids, sorted by document id.

A file is a sequence of blocks, each of which can be validated and decoded independently:

    header: "TOK1", document count (4 bytes), body length (8), CRC-32 of the body (4) and CRC-32 of
        the decoded token ids (4), all little-endian;
    body: document ids (8 bytes each), token counts (4 each), range-coded token ids;
    terminator: a line feed.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickloom.llm import arrays, range_coder
from clickloom.llm.corpus import Batches, map_batches, texts
from clickloom.llm.staging import read_binary_files, write_binary_files
from clickloom.llm.vocabulary import Vocabulary

EXTENSION = ".tok"
BLOCK_BYTES = 6 << 20

_MAGIC = b"TOK1"
_END_MARKER = "\n"
_BLOCK_HEADER = struct.Struct("<4sIQII")
_BLOCKS_PER_FILE = 8


class CorruptBlockError(ValueError):
    pass


def encode_block(
    doc_ids: np.ndarray, token_ids: np.ndarray, bounds: np.ndarray
) -> bytes:
    doc_index = (
        doc_ids.astype("<i8").tobytes() + np.diff(bounds).astype("<u4").tobytes()
    )
    body = doc_index + range_coder.compress(token_ids)
    return (
        _BLOCK_HEADER.pack(
            _MAGIC, len(doc_ids), len(body), zlib.crc32(body), zlib.crc32(token_ids)
        )
        + body
    )


def decode_blocks(
    content: bytes,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the document ids, token ids and document offsets of each block in a file."""
    offset = 0
    while offset < len(content):
        if (
            len(content) - offset < _BLOCK_HEADER.size
            or content[offset : offset + len(_MAGIC)] != _MAGIC
        ):
            raise CorruptBlockError(f"no block starts at byte {offset}")
        _, num_docs, body_length, body_crc, ids_crc = _BLOCK_HEADER.unpack_from(
            content, offset
        )
        body = content[
            offset + _BLOCK_HEADER.size : offset + _BLOCK_HEADER.size + body_length
        ]
        if len(body) != body_length or zlib.crc32(body) != body_crc:
            raise CorruptBlockError(
                f"the block at byte {offset} is damaged or cut short"
            )
        token_ids = range_coder.decompress(body[12 * num_docs :])
        bounds = arrays.lengths_to_offsets(
            np.frombuffer(body, "<u4", num_docs, 8 * num_docs)
        )
        if zlib.crc32(token_ids) != ids_crc or bounds[-1] != len(token_ids):
            raise CorruptBlockError(
                f"the block at byte {offset} does not decode to the ids written"
            )
        yield np.frombuffer(body, "<i8", num_docs), token_ids, bounds
        offset += _BLOCK_HEADER.size + body_length + len(_END_MARKER)


def _encode_batches(
    vocabulary: Vocabulary, end_id: int, block_bytes: int, batches: Batches
) -> Batches:
    for batch in arrays.rebatch_by_size(batches, "text", block_bytes):
        token_ids, bounds = vocabulary.encoder().encode(batch["text"], end_id)
        yield pa.record_batch(
            {"chunk": [encode_block(batch["doc_id"].to_numpy(), token_ids, bounds)]}
        )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    end_id: int,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Tokenize documents and write them to a new directory in ascending `doc_id` order.

    `end_id` is appended to each document, so a null or empty text is encoded as just `end_id`. A
    block holds about `block_bytes` of text, or a single larger document. See `corpus` for how null
    ids, duplicate ids and extra columns are handled. Empty input yields a directory with no blocks.
    """
    partitioned_df = texts(docs).repartitionByRange("doc_id")
    encode_fn = partial(_encode_batches, vocabulary, end_id, block_bytes)
    blocks_df = map_batches(
        partitioned_df.sortWithinPartitions("doc_id"), encode_fn, "chunk binary"
    )
    write_binary_files(blocks_df, output_dir, EXTENSION, _END_MARKER, _BLOCKS_PER_FILE)


def _decode_batches(batches: Batches) -> Batches:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            docs_read = 0
            try:
                for doc_ids, token_ids, bounds in decode_blocks(content.as_py()):
                    yield pa.record_batch(
                        {
                            "file": [path] * len(doc_ids),
                            "position": docs_read + np.arange(len(doc_ids)),
                            "doc_id": doc_ids,
                            "ids": arrays.to_binary_array(token_ids, bounds),
                        }
                    )
                    docs_read += len(doc_ids)
            except CorruptBlockError as error:
                raise CorruptBlockError(f"{path}: {error}") from None


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files into a DataFrame with one row per document.

    The columns are `file`, `position` (within the file), `doc_id` and `ids` (little-endian 32-bit).
    Sorting by file and position restores the write order. A corrupt block fails the job.
    """
    files_df = read_binary_files(spark, input_dir, EXTENSION)
    return map_batches(
        files_df, _decode_batches, "file string, position long, doc_id long, ids binary"
    )
