"""Pack tokenized documents into fixed-length sequences with little padding.

Documents are split only at multiples of the window size, so one that fits is never split. Only the
histogram of piece lengths is collected to the driver, where `pack_plan` turns it into a plan. Each
piece's placement follows from its rank among pieces of the same length. Ranking sorts only the
piece keys; the placements are then joined back to the staged blocks that hold the token ids.
"""

from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays, pack_plan
from clickloom.llm.corpus import Batches, quoted_columns, map_batches, texts
from clickloom.llm.staging import StagingArea
from clickloom.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary
from clickloom.operators.ranking import with_row_index

_BLOCK_BYTES = 4 << 20
_PIECE_BITS = 16
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_SCHEMA = (
    "length long, first long, end long, side_by_side long, sequence long, place long"
)


def _tokenize_and_split(
    vocabulary: Vocabulary, window: int, end_id: int, batches: Batches
) -> Batches:
    for batch in arrays.rebatch_by_size(batches, "text", _BLOCK_BYTES):
        token_ids, doc_offsets = vocabulary.encoder().encode(batch["text"], end_id)
        doc_lengths = np.diff(doc_offsets)
        piece_counts = -(-doc_lengths // window)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        starts = arrays.spans(np.zeros_like(piece_counts), piece_counts) * window
        piece_offsets = np.append(doc_offsets[doc_idx] + starts, len(token_ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": starts,
                "length": np.diff(piece_offsets),
                "doc_tokens": doc_lengths[doc_idx],
                "ids": arrays.to_binary_array(token_ids, piece_offsets),
            }
        )


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, window: int, end_id: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `window` tokens.

    The output columns are `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian
    32-bit). `end_id` is appended to each document, so a null or empty text yields one piece of
    length 1, and a long text yields multiple pieces. Null ids, duplicate ids and extra columns are
    handled as described in `corpus`. Empty input yields no pieces.
    """
    return map_batches(
        texts(docs),
        partial(_tokenize_and_split, vocabulary, window, end_id),
        _PIECE_SCHEMA,
    )


def _slots(histogram: np.ndarray, max_depth: int) -> list[tuple[int, ...]]:
    """Return the packing plan as ranges of piece indices, numbered by ascending piece length."""
    next_piece_idx = arrays.lengths_to_offsets(histogram).tolist()
    slots, sequence_id = [], 0
    for pattern, repeats in pack_plan.plan_packing(histogram, max_depth):
        offset = 0
        for length, group in groupby(pattern):
            pieces_per_sequence = len(list(group))
            first_idx = next_piece_idx[length]
            next_piece_idx[length] += pieces_per_sequence * repeats
            slots.append(
                (
                    length,
                    first_idx,
                    next_piece_idx[length],
                    pieces_per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += pieces_per_sequence * length
        sequence_id += repeats
    return slots


def pack(pieces_df: DataFrame, window: int, max_depth: int = 3) -> DataFrame:
    """Assign each piece a 0-based `sequence_id` and an `offset` within that sequence.

    Pieces are keyed by `doc_id` and `start` and must have a `length` from 1 to `window`. Existing
    `sequence_id` and `offset` columns are replaced; other columns pass through. Pieces of equal
    length are placed in key order, and duplicate rows count as separate pieces. `max_depth` is the
    maximum number of pieces per pattern in the least-squares step. Empty input yields no sequences.
    """
    spark = pieces_df.sparkSession
    pieces_df = pieces_df.drop("sequence_id", "offset")
    indexed_df = pieces_df.select(
        F.struct(*quoted_columns(pieces_df)).alias("piece"),
        F.monotonically_increasing_id().alias("row"),
    )
    blocks_df = indexed_df.withColumn("block", F.shiftright("row", _PIECE_BITS))
    staged_df = StagingArea(spark, "pack").store_bucketed(blocks_df, "block")
    keys_df = staged_df.select(
        "piece.length", "piece.doc_id", "piece.start", "block", "row"
    )
    if not keys_df.filter(
        ~F.coalesce(F.col("length").between(1, window), F.lit(False))
    ).isEmpty():
        raise ValueError(f"every piece needs a length from 1 to {window}")
    histogram = np.zeros(window + 1, np.int64)
    for length, count in keys_df.groupBy("length").count().collect():
        histogram[length] = count

    slots_df = F.broadcast(
        spark.createDataFrame(_slots(histogram, max_depth), _SLOT_SCHEMA)
    )
    ranked_df = with_row_index(keys_df, "length", "doc_id", "start", "row")
    placements_df = (
        ranked_df.join(slots_df, "length")
        .filter("first <= idx AND idx < end")
        .selectExpr(
            "block",
            "row",
            "sequence + (idx - first) div side_by_side AS sequence_id",
            "place + (idx - first) % side_by_side * length AS offset",
        )
    )
    sorted_placements = F.sort_array(
        F.collect_list(F.struct("row", "sequence_id", "offset"))
    )
    block_placements_df = placements_df.groupBy("block").agg(
        sorted_placements.alias("places")
    )
    placement = F.get("places", (F.col("row") % (1 << _PIECE_BITS)).cast("int"))
    return staged_df.join(block_placements_df.hint("merge"), "block").select(
        "piece.*",
        placement["sequence_id"].alias("sequence_id"),
        placement["offset"].alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per `sequence_id` with its token `ids` and its pieces' `doc_ids` and `lengths`.

    The ids are padded to `window` unless the token count is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    padded_length = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens"))
        .otherwise(window)
        .cast("int")
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            F.rpad(
                concatenated_ids, padded_length * TOKEN_ID_DTYPE.itemsize, padding
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
