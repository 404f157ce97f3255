"""Exact substring deduplication: remove every fixed-length substring that also occurs earlier.

1. Documents are stored in blocks and split into `passages`. Exchanging the passages' anchors
   identifies candidate passages, which may share a substring with another block.
2. A suffix array is built for each shard of a block, and its common prefixes identify repeats
   within the shard. The remaining suffixes in candidate passages are forwarded in sorted order.
3. `suffix_merge` merges the sorted runs from all shards using binary search and reports each later
   occurrence of a substring to its block.
4. Each block removes the repeats from its own documents, so full texts are never shuffled.

Hashes are used only for partitioning. Equality is always checked by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.llm import arrays, passages, suffix_arrays, suffix_merge
from clickloom.llm.corpus import (
    Batches,
    quoted_columns,
    map_batches,
    deduplicate_by_id,
    texts,
)
from clickloom.llm.fingerprint_exchange import Exchange
from clickloom.llm.staging import StagingArea, make_block_id, temporary_staging
from clickloom.llm.suffix_merge import SuffixMerger
from clickloom.session import get_shuffle_partitions

SHARD_BYTES = 1 << 19
POOL_SIZE = 1 << 17

_SHARDS_PER_BLOCK = 16
_SAMPLES_PER_POOL = 512
_HOT_ANCHOR_POOL_FRACTION = 1 / 16
# Caps the broadcast size. Hot anchors beyond this limit still merge correctly, but with more skew.
_MAX_HOT_ANCHORS = 1 << 20

_BLOCK_SCHEMA = """block long, documents binary, gaps binary, counts binary, fingerprints array<long>,
             sampled array<long>, contents array<long>"""
_REMOVAL_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)


def _shards(
    text: pa.Array, length: int, step: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard's offset in the block, its bytes, and a mask of valid substring starts.

    A start is valid if the substring stays within one document. Shards overlap so that each
    substring is fully contained in exactly one shard.
    """
    data, doc_offsets = arrays.get_binary_buffers(text)
    tail_lengths = np.minimum(np.diff(doc_offsets), length - 1)
    start_mask = ~arrays.positions_to_mask(
        len(data), arrays.spans(doc_offsets[1:] - tail_lengths, tail_lengths)
    )
    for shard_offset in range(0, len(data), step):
        shard = data[shard_offset : shard_offset + step + length - 1]
        shard_mask = start_mask[shard_offset : shard_offset + step]
        yield shard_offset, shard, np.pad(shard_mask, (0, len(shard) - len(shard_mask)))


def _build_blocks(length: int, step: int, one_in: int, batches: Batches) -> Batches:
    for block_index, block in enumerate(
        arrays.rebatch_by_size(batches, "text", _SHARDS_PER_BLOCK * step)
    ):
        block = block.sort_by("doc_id")
        passage_arrays = [np.empty((4, 0), np.int64)]
        for shard_offset, data, start_mask in _shards(block["text"], length, step):
            shard_passages = passages.cut(data, start_mask, length)
            passage_arrays.append(
                np.array(
                    shard_passages._replace(starts=shard_offset + shard_passages.starts)
                )
            )
        starts, counts, anchors, content_hashes = np.hstack(passage_arrays)
        sample_indices = np.flatnonzero((content_hashes >> 32) % one_in == 0)
        yield pa.record_batch(
            {
                "block": [make_block_id(block_index)],
                "documents": [arrays.serialize_batch(block)],
                "gaps": [
                    arrays.compress_ints(np.diff(starts + counts, prepend=0) - counts)
                ],
                "counts": [arrays.compress_ints(counts)],
                "fingerprints": [anchors],
                "sampled": [sample_indices],
                "contents": [content_hashes[sample_indices]],
            }
        )


def _find_candidates(block: dict, exchange: Exchange) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's passage anchors and a mask of those that another passage may share."""
    anchors = block["fingerprints"].values.to_numpy()
    return anchors, exchange.repeated(anchors, block["replies"])


def _sample_candidates(exchange: Exchange, batches: Batches) -> Batches:
    for block in arrays.iter_rows(batches):
        anchors, is_candidate = _find_candidates(block, exchange)
        sample_indices = block["sampled"].values.to_numpy()
        sample = pa.record_batch(
            {"anchor": anchors[sample_indices], "content": block["contents"].values}
        )
        yield sample.filter(is_candidate[sample_indices])


def _plan_ranges(
    sample: DataFrame, one_in: int, pool_size: int
) -> tuple[int, np.ndarray]:
    """Return the range count giving about `pool_size` distinct passages each, and the hot anchors.

    To limit skew, each substring of a hot anchor is partitioned individually by its own hash.
    """
    anchor_counts = sample.groupBy("anchor").agg(
        (F.count("*") * one_in).alias("passages")
    )
    is_hot = F.col("passages") > max(_HOT_ANCHOR_POOL_FRACTION * pool_size, 2)
    estimated_rows = F.col("passages") * F.when(
        is_hot, passages.MAX_STRINGS_PER_PASSAGE // 2
    ).otherwise(1)
    total_rows = anchor_counts.agg(F.sum(estimated_rows)).first()[0] or 1
    n_partitions = get_shuffle_partitions(sample.sparkSession)
    hot_anchors = (
        anchor_counts.filter(is_hot).orderBy(F.desc("passages")).limit(_MAX_HOT_ANCHORS)
    )
    return (
        n_partitions * ceil(total_rows / pool_size / n_partitions),
        hot_anchors.toArrow()["anchor"].to_numpy(),
    )


def _build_sorted_run(
    data: np.ndarray, suffix_order: np.ndarray, candidates: np.ndarray, length: int
) -> dict[str, pa.Array | np.ndarray]:
    """Build `suffix_merge` columns from the suffixes in `suffix_order` within candidate passages.

    `candidates` has four rows: passage starts, counts, anchors and hot-anchor flags. Passages are
    split wherever a suffix is missing, and are sorted by their first suffix.
    """
    starts, counts, anchors, hot_flags = candidates
    passage_by_position = np.full(len(data), -1, np.int32)
    passage_by_position[arrays.spans(starts, counts)] = np.repeat(
        np.arange(len(starts)), counts
    )
    suffix_order = suffix_order[passage_by_position.take(suffix_order) >= 0]
    rank = np.full(len(data), -1, np.int32)
    rank[suffix_order] = np.arange(len(suffix_order))
    positions = np.flatnonzero(rank >= 0)
    passage_ids = passage_by_position[positions]
    is_start = arrays.run_start_mask(
        positions - np.arange(len(positions)) + passage_ids
    ) | (hot_flags[passage_ids] > 0)
    start_indices = np.flatnonzero(is_start)
    sort_order = np.argsort(rank[positions[start_indices]])
    counts = np.diff(start_indices, append=len(positions))[sort_order]
    start_indices = start_indices[sort_order]
    starts = positions[start_indices]
    anchors = anchors[passage_ids[start_indices]]
    is_hot = hot_flags[passage_ids[start_indices]] > 0
    if is_hot.any():
        anchors[is_hot] = passages.rolling_hashes(data, length)[starts[is_hot]].view(
            np.int64
        )
    sizes = counts + length - 1
    return {
        "text": arrays.to_binary_array(
            data[arrays.spans(starts, sizes)], arrays.lengths_to_offsets(sizes)
        ),
        "ranks": arrays.to_list_array(
            rank[arrays.spans(starts, counts)], arrays.lengths_to_offsets(counts)
        ),
        "anchor": anchors,
        "at": starts,
    }


def _sort_block(
    block: dict, merge: SuffixMerger, exchange: Exchange, crowded: np.ndarray
) -> Batches:
    """Yield packets containing the local repeats and the sorted run of each shard in a block."""
    block_id = block["block"].as_py()
    documents = arrays.deserialize_batch(block["documents"].as_buffer())
    gaps, counts = (
        arrays.decompress_ints(block[name].as_py()) for name in ("gaps", "counts")
    )
    anchors, is_candidate = _find_candidates(block, exchange)
    candidates = np.array([np.cumsum(gaps + counts) - counts, counts, anchors])[
        :, is_candidate
    ]
    candidates = np.vstack((candidates, np.isin(candidates[2], crowded)))
    doc_offsets = arrays.get_binary_buffers(documents["text"])[1]
    runs = []
    for shard_offset, data, start_mask in _shards(
        documents["text"], merge.length, merge.step
    ):
        suffix_order = suffix_arrays.find_first_occurrences(
            data, start_mask, merge.length
        )
        starts, ends = arrays.find_true_runs(
            start_mask & ~arrays.positions_to_mask(len(data), suffix_order)
        )
        block_ids = np.full(len(starts), block_id)
        yield merge.forward(
            suffix_merge.report(block_ids, shard_offset + starts, ends - starts)
        )

        shard_candidates = candidates[
            :,
            slice(
                *np.searchsorted(
                    candidates[0], [shard_offset, shard_offset + merge.step]
                )
            ),
        ]
        run = _build_sorted_run(
            data,
            suffix_order,
            shard_candidates - [[shard_offset], [0], [0], [0]],
            merge.length,
        )
        run["at"] += shard_offset
        run["doc_id"] = documents["doc_id"].take(
            np.searchsorted(doc_offsets, run["at"], "right") - 1
        )
        if len(run["at"]):
            runs.append(
                pa.record_batch({**run, "block": np.full(len(run["at"]), block_id)})
            )
        if sum(map(len, runs)) > merge.pool_size:
            yield from merge.send(runs)
            runs = []
    if runs:
        yield from merge.send(runs)


def _sort_blocks(
    merge: SuffixMerger, exchange: Exchange, crowded: Broadcast, batches: Batches
) -> Batches:
    for block in arrays.iter_rows(batches):
        yield from _sort_block(block, merge, exchange, crowded.value)


def _find_block_repeats(
    rows: DataFrame,
    length: int,
    shard_bytes: int = SHARD_BYTES,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Return each block's serialized `documents`, left-joined with its encoded `repeats`."""
    if not 2 <= length <= shard_bytes <= suffix_arrays.MAX_BYTES:
        raise ValueError(
            f"need 2 <= length <= shard_bytes <= {suffix_arrays.MAX_BYTES}"
        )
    spark = rows.sparkSession
    result_staging = StagingArea(rows.sparkSession, "repeats")
    step = shard_bytes - length + 1
    one_in = ceil(pool_size / _SAMPLES_PER_POOL)
    unstaged_blocks = map_batches(
        rows, partial(_build_blocks, length, step, one_in), _BLOCK_SCHEMA
    )
    blocks = result_staging.store_bucketed(unstaged_blocks, "block")
    exchange = Exchange.sized_for(
        blocks, blocks.agg(F.sum(F.size("fingerprints"))).first()[0] or 0
    )
    with temporary_staging(spark, "anchors") as staging:
        blocks_with_replies = blocks.join(
            staging.store(exchange.run(blocks)).hint("merge"), "block", "left"
        )
        candidate_sample = map_batches(
            blocks_with_replies.drop("documents", "gaps", "counts"),
            partial(_sample_candidates, exchange),
            "anchor long, content long",
        )
        n_ranges, hot_anchors = _plan_ranges(
            staging.store(candidate_sample.distinct()), one_in, pool_size
        )
        merger = SuffixMerger(length, step, n_ranges, pool_size)
        sort_fn = partial(
            _sort_blocks, merger, exchange, spark.sparkContext.broadcast(hot_anchors)
        )
        packets = map_batches(
            blocks_with_replies.drop("sampled", "contents"),
            sort_fn,
            suffix_merge.PACKET_SCHEMA,
        )
        repeats = result_staging.store(merger.run(packets))
    return blocks.select("block", "documents").join(
        repeats.hint("merge"), "block", "left"
    )


def _build_repeat_mask(
    data: np.ndarray, repeats: pa.ListScalar, length: int, characters: bool
) -> np.ndarray:
    """Return a byte mask of the repeats, expanded to UTF-8 boundaries if `characters` is set."""
    starts, counts = suffix_merge.decode_repeats(
        repeats.values or pa.array([], pa.binary())
    )
    ends = starts + counts + length - 1
    if characters:
        is_continuation = np.append(data >> 6 == 0b10, False)
        for _ in range(3):
            starts = np.maximum(starts - is_continuation[starts], 0)
            ends = ends + is_continuation[ends]
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    np.add.at(coverage_deltas, starts, np.int32(1))
    np.subtract.at(coverage_deltas, ends, np.int32(1))
    return np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0


def _remove_repeated_spans(length: int, characters: bool, batches: Batches) -> Batches:
    """Yield the stored documents with `text` replaced by the `_REMOVAL_SCHEMA` columns."""
    for block in arrays.iter_rows(batches):
        documents = arrays.deserialize_batch(block["documents"].as_buffer())
        data, doc_offsets = arrays.get_binary_buffers(documents["text"])
        repeat_mask = _build_repeat_mask(data, block["repeats"], length, characters)
        starts, ends = arrays.find_true_runs(repeat_mask, doc_offsets)
        span_offsets = np.searchsorted(starts, doc_offsets)
        doc_starts = np.repeat(doc_offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        kept_offsets = (
            doc_offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
        )
        yield (
            documents.drop_columns("text")
            .append_column("n_bytes", pa.array(np.diff(doc_offsets)))
            .append_column("spans", arrays.to_list_array(spans, span_offsets))
            .append_column(
                "kept", arrays.to_binary_array(data[~repeat_mask], kept_offsets)
            )
        )


def _apply_repeat_removal(
    rows: DataFrame, length: int, characters: bool, **limits: int
) -> DataFrame:
    schema = StructType(
        [*rows.drop("text").schema, *StructType.fromDDL(_REMOVAL_SCHEMA)]
    )
    blocks = _find_block_repeats(rows, length, **limits)
    return map_batches(
        blocks, partial(_remove_repeated_spans, length, characters), schema
    )


def remove_repeats(docs: DataFrame, length: int = 100, **limits: int) -> DataFrame:
    """Remove repeated substrings and return `doc_id`, `n_bytes`, `spans` and `kept` per document.

    `spans` lists the maximal removed byte ranges and `kept` holds the remaining bytes. The spans
    cover every substring of `length` UTF-8 bytes that also occurs in a document with a smaller id,
    or starts earlier in the same document. Substrings never cross document boundaries and are
    matched against the original input, not the remaining text. The limits `shard_bytes` and
    `pool_size` (passages merged at once) bound task memory without affecting the result.

    Null text is treated as empty, text shorter than `length` is unchanged, and very long text spans
    multiple shards. See `corpus` for how null ids, duplicate ids and extra columns are handled.
    Empty input produces an empty result.
    """
    return _apply_repeat_removal(texts(docs), length, characters=False, **limits)


def strip_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove the spans found by `remove_repeats` from `text`, preserving all input columns.

    A character that partly overlaps a span is removed entirely. Text may become empty, and null
    text stays null. If an `n_chars` column exists, it is recomputed for every non-null text.
    """
    passthrough_columns = dict(zip(docs.columns, quoted_columns(docs))) | {
        "text": F.isnotnull("text")
    }
    aliases = {name: f"carried_{i}" for i, name in enumerate(passthrough_columns)}
    rows = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string").cast("binary"),
        *(column.alias(aliases[name]) for name, column in passthrough_columns.items()),
    )
    columns = {name: F.col(alias) for name, alias in aliases.items()}
    columns["text"] = F.when(columns["text"], F.col("kept").cast("string"))
    if "n_chars" in columns:
        char_count = F.length(columns["text"]).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.coalesce(char_count, columns["n_chars"])
    stripped = _apply_repeat_removal(rows, length, characters=True)
    return stripped.select(*columns.values()).toDF(*columns)
