"""BPE encoding via a distinct-word table, and decoding via a broadcast join.

Encoding takes three steps:

1. Each block of documents is pre-tokenized and dictionary-encoded: it is stored as a list of
   distinct words and, for each word position in the texts, an index (slot) into that list.
2. The word lists are hash-partitioned into shards, keyed by `owner`. Together the shards form the
   distinct-word table: every word in the corpus belongs to one shard and is encoded once.
3. The token ids are shuffled back to their block and joined to the word positions by slot.

A word is sent once per block regardless of its frequency, and each shard processes its requests as
a stream, so frequent words cause no skew. Words and ids are shuffled as compressed arrays; one row
per word would shuffle several times the size of the corpus.
"""

import hashlib
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from clickloom.llm import arrays
from clickloom.llm.corpus import Batches, quoted_columns, map_batches, texts
from clickloom.llm.staging import StagingArea, make_block_id
from clickloom.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary, join_words, split_words
from clickloom.session import get_shuffle_partitions

BLOCK_BYTES = 8 << 20
_WORDS_PER_SHARD = 400_000
_IDS_PER_BATCH = 1 << 19
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_BLOCK_SCHEMA = "block long, n_words long, words binary, doc_ids array<long>, bounds binary, slots binary"
_REQUEST_SCHEMA = "owner long, block long, places binary, words binary"
_RESPONSE_SCHEMA = "block long, places binary, lengths binary, ids binary"


def _pretokenize_blocks(block_bytes: int, batches: Batches) -> Batches:
    for block_index, block in enumerate(
        arrays.rebatch_by_size(batches, "text", block_bytes)
    ):
        words = split_words(block["text"])
        yield pa.record_batch(
            {
                "block": [make_block_id(block_index)],
                "n_words": [len(words.distinct)],
                "words": [arrays.compress_strings(words.distinct)],
                "doc_ids": [block["doc_id"].to_numpy()],
                "bounds": [arrays.compress_ints(words.bounds)],
                "slots": [arrays.compress_ints(words.slots)],
            }
        )


def _build_encode_requests(owners: int, batches: Batches) -> Batches:
    for batch in batches:
        for block_id, compressed in zip(batch["block"].to_pylist(), batch["words"]):
            words = arrays.decompress_strings(compressed.as_py())
            shard_ids = (
                np.fromiter(map(zlib.crc32, arrays.to_object_array(words)), np.int64)
                % owners
            )
            order = np.argsort(shard_ids, kind="stable")
            shard_starts = np.flatnonzero(arrays.run_start_mask(shard_ids[order]))
            shard_slots = np.split(order, shard_starts[1:])
            yield pa.record_batch(
                {
                    "owner": shard_ids[order[shard_starts]],
                    "block": [block_id] * len(shard_slots),
                    "places": [
                        arrays.compress_ints(np.diff(slots, prepend=0))
                        for slots in shard_slots
                    ],
                    "words": [
                        arrays.compress_strings(words.take(slots))
                        for slots in shard_slots
                    ],
                }
            )


def _encode_shard(vocabulary: Vocabulary, request_batches: Batches) -> Batches:
    """Encode one shard's requests batch by batch, caching only that shard's words and their ids."""
    cached_words = cached_ids = pa.array([], pa.binary())
    for requests in request_batches:
        word_lists = [
            arrays.decompress_strings(compressed)
            for compressed in requests["words"].to_pylist()
        ]
        word_table = pa.concat_arrays([cached_words, *word_lists]).dictionary_encode()
        new_words = arrays.to_object_array(word_table.dictionary[len(cached_words) :])
        cached_ids = pa.concat_arrays(
            [
                cached_ids,
                pa.array(vocabulary.encoder().encode_words(new_words), pa.binary()),
            ]
        )
        word_ids, cached_words = (
            cached_ids.take(word_table.indices[len(cached_words) :]),
            word_table.dictionary,
        )
        starts = arrays.lengths_to_offsets([len(words) for words in word_lists])
        responses = [
            arrays.get_binary_buffers(word_ids[start:end])
            for start, end in zip(starts, starts[1:])
        ]
        yield pa.record_batch(
            {
                "block": requests["block"],
                "places": requests["places"],
                "lengths": [
                    arrays.compress_ints(np.diff(offsets) // TOKEN_ID_DTYPE.itemsize)
                    for _, offsets in responses
                ],
                "ids": [
                    arrays.compress_ints(data.view(TOKEN_ID_DTYPE))
                    for data, _ in responses
                ],
            }
        )


def _encode_shards(vocabulary: Vocabulary, lot_bytes: int, batches: Batches) -> Batches:
    for _, requests in arrays.iter_groups(batches, "owner"):
        yield from _encode_shard(
            vocabulary, arrays.rebatch_by_size(requests, "words", lot_bytes)
        )


def _order_ids_by_slot(responses: list[dict]) -> pa.Array:
    if not responses:
        return pa.array([], pa.binary())
    slots = np.concatenate(
        [np.cumsum(arrays.decompress_ints(r["places"])) for r in responses]
    )
    lengths = np.concatenate([arrays.decompress_ints(r["lengths"]) for r in responses])
    ids = np.concatenate(
        [arrays.decompress_ints(r["ids"]).astype(TOKEN_ID_DTYPE) for r in responses]
    )
    return arrays.to_binary_array(ids, arrays.lengths_to_offsets(lengths)).take(
        np.argsort(slots)
    )


def _assemble_documents(batches: Batches) -> Batches:
    for batch in batches:
        for row_index in range(batch.num_rows):
            (block,) = batch.slice(row_index, 1).to_pylist()
            word_ids = _order_ids_by_slot(block["answers"])
            slots, bounds = (
                arrays.decompress_ints(block[name]) for name in ("slots", "bounds")
            )
            for doc_start, doc_end in arrays.iter_chunk_ranges(bounds, _IDS_PER_BATCH):
                chunk_slots = slots[bounds[doc_start] : bounds[doc_end]]
                ids, offsets = join_words(
                    word_ids,
                    chunk_slots,
                    bounds[doc_start : doc_end + 1] - bounds[doc_start],
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            block["doc_ids"][doc_start:doc_end], pa.int64()
                        ),
                        "ids": arrays.to_list_array(ids.view(np.int32), offsets),
                        "ids_sha256": [
                            hashlib.sha256(ids[start:end]).hexdigest()
                            for start, end in zip(offsets, offsets[1:])
                        ],
                    }
                )


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `ids` and `ids_sha256`.

    The token ids match those of the `tokenizers` library without added special tokens, and are
    hashed as little-endian 32-bit integers. A null or empty text has no tokens; a text longer than
    `block_bytes` gets its own block. Null and duplicate document ids and extra columns are handled
    as described in `corpus`. Empty input returns no rows.
    """
    spark = docs_df.sparkSession
    pretokenized_df = map_batches(
        texts(docs_df), partial(_pretokenize_blocks, block_bytes), _BLOCK_SCHEMA
    )
    blocks_df = StagingArea(spark, "bpe").store_bucketed(pretokenized_df, "block")
    num_words = blocks_df.agg(F.sum("n_words")).first()[0] or 0
    num_shards = max(get_shuffle_partitions(spark), num_words // _WORDS_PER_SHARD)
    word_lists_df = blocks_df.filter("n_words > 0").select("block", "words")
    requests_df = map_batches(
        word_lists_df, partial(_build_encode_requests, num_shards), _REQUEST_SCHEMA
    )
    sharded_df = requests_df.repartition("owner").sortWithinPartitions("owner")
    responses_df = (
        map_batches(
            sharded_df,
            partial(_encode_shards, vocabulary, block_bytes // 4),
            _RESPONSE_SCHEMA,
        )
        .repartition(get_shuffle_partitions(spark), "block")
        .groupBy("block")
        .agg(F.collect_list(F.struct("places", "lengths", "ids")).alias("answers"))
    )
    joined_df = blocks_df.drop("words").join(
        responses_df.hint("merge"), "block", "left"
    )
    return map_batches(
        joined_df, _assemble_documents, "doc_id long, ids array<int>, ids_sha256 string"
    )


def _concat_pieces(separator: bytes, batches: Batches) -> Batches:
    """Concatenate consecutive pieces into texts. A row with a non-null `head` starts a new text."""
    pending_head, pending_parts = None, []

    def build_batch(heads: pa.Array, raw_texts: list[bytes]) -> pa.RecordBatch:
        decoded = [
            text.removesuffix(separator).decode(errors="replace") for text in raw_texts
        ]
        return pa.record_batch({"head": heads, "text": decoded})

    for batch in batches:
        data, offsets = arrays.get_binary_buffers(batch["piece"])
        start_rows = np.flatnonzero(arrays.to_object_array(batch["head"].is_valid()))
        continuation, *new_texts = (
            part.tobytes() for part in np.split(data, offsets[start_rows])
        )
        pending_parts.append(continuation)
        if new_texts:
            heads, raw_texts = batch["head"].take(start_rows), new_texts[:-1]
            if pending_head is not None:
                heads, raw_texts = pa.concat_arrays([pending_head, heads]), [
                    b"".join(pending_parts),
                    *raw_texts,
                ]
            if raw_texts:
                yield build_batch(heads[:-1], raw_texts)
            pending_head = heads[-1:]
            pending_parts = new_texts[-1:]
    if pending_head is not None:
        yield build_batch(pending_head, [b"".join(pending_parts)])


def _stringify_map_keys(data_type: DataType) -> DataType:
    """Return `data_type` with every map key type recursively replaced by `StringType`."""
    if isinstance(data_type, MapType):
        return MapType(StringType(), _stringify_map_keys(data_type.valueType))
    if isinstance(data_type, ArrayType):
        return ArrayType(_stringify_map_keys(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _stringify_map_keys(field.dataType))
                for field in data_type
            ]
        )
    return data_type


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the `ids` column with the decoded `text`, matching the `tokenizers` library.

    Special tokens are kept; null and unknown ids are skipped, and null `ids` decode to an empty
    text. All other columns pass through, except an existing `text`; at least one is required. The
    piece lookup table is only as large as the vocabulary and is broadcast, so the ids are not
    shuffled and keep their order.
    """
    separator = vocabulary.piece_separator
    pieces_by_id = vocabulary.pieces()
    pieces_table = pa.table(
        {
            "id": pa.array(pieces_by_id, pa.int64()),
            "piece": [p + separator for p in pieces_by_id.values()],
        }
    )
    passthrough_df = encoded_df.drop("ids", "text")
    # Attach the pass-through columns to each text's first piece only. Serializing them as one JSON
    # string greatly reduces the overhead on the remaining rows.
    json_schema = _stringify_map_keys(passthrough_df.schema)
    head_col = F.to_json(
        F.struct(*quoted_columns(passthrough_df)).cast(json_schema),
        _LOSSLESS_JSON_OPTIONS,
    ).alias("head")
    tokens_df = encoded_df.select(head_col, "ids").select(
        "head", F.posexplode_outer("ids").alias("position", "id")
    )
    pieces_df = tokens_df.join(
        F.broadcast(encoded_df.sparkSession.createDataFrame(pieces_table)), "id", "left"
    )
    head_if_first = F.when(F.coalesce("position", F.lit(0)) == 0, F.col("head")).alias(
        "head"
    )
    concat_func = partial(_concat_pieces, separator)
    decoded_df = map_batches(
        pieces_df.select(head_if_first, "piece"),
        concat_func,
        "head string, text string",
    )
    parsed_head = F.from_json("head", json_schema, _LOSSLESS_JSON_OPTIONS).cast(
        passthrough_df.schema.toNullable()
    )
    return decoded_df.select(parsed_head.alias("head"), "text").select("head.*", "text")
