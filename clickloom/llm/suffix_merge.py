"""Merge the suffix arrays of all shards, one range at a time, to find duplicate substrings.

Each shard's suffix array is partitioned into ranges by the anchors of its suffixes. Each part stays
sorted and equal substrings fall into the same range, so every range can be merged independently.
A part is shuffled as a table of passages:

    text    the bytes of a run of consecutive substrings
    ranks   the rank of each of these substrings within the part
    anchor  their partitioning key
    block, at, doc_id   their source location

Two binary-search merges find all duplicates. The first uses only the suffixes that start a passage;
if two match to the end of the passage, every suffix in the later passage is also a duplicate. The
second uses all suffixes of the remaining passages that share an anchor with another passage.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays
from clickloom.llm.corpus import Batches, map_batches
from clickloom.llm.suffix_arrays import merge_runs
from clickloom.session import get_shuffle_partitions

PACKET_SCHEMA = (
    "range long, block long, repeats binary, text binary, ranks binary, places binary"
)

_LOCATION_COLUMNS = ("anchor", "at", "doc_id")
_STRING_BATCH_SIZE = 1 << 17


def report(
    blocks: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Build a duplicate report: per block, the (start, count) runs of previously seen substrings."""
    order = np.argsort(blocks)
    block_starts = np.flatnonzero(arrays.run_start_mask(blocks[order]))
    runs = np.column_stack((starts, counts))[order].astype("<u4").ravel()
    repeats = arrays.to_binary_array(runs, 2 * np.append(block_starts, len(order)))
    return pa.record_batch({"block": blocks[order[block_starts]], "repeats": repeats})


def decode_repeats(repeats: pa.Array) -> np.ndarray:
    """Decode a block's duplicate reports into starts and counts."""
    return (
        arrays.get_binary_buffers(repeats)[0]
        .view("<u4")
        .reshape(-1, 2)
        .T.astype(np.int64)
    )


def _corpus_order(passages: pa.RecordBatch) -> np.ndarray:
    """Rank passages in corpus order. Documents never span blocks, so `doc_id` and `at` suffice."""
    return np.argsort(
        np.lexsort((passages["at"].to_numpy(), passages["doc_id"].to_numpy()))
    )


def _counts(passages: pa.RecordBatch) -> np.ndarray:
    return passages["ranks"].value_lengths().to_numpy().astype(np.int64)


@dataclass(frozen=True)
class SuffixMerger:
    """Finds duplicate substrings of `length` bytes in shards starting every `step` bytes of a block.

    A reducer merges whenever it has buffered `pool_size` passages, so duplicates do not accumulate
    in memory.
    """

    length: int
    step: int
    ranges: int
    pool_size: int

    def _shards(self, passages: pa.RecordBatch) -> np.ndarray:
        """Return a dense, zero-based shard id for each passage."""
        block_ids = np.unique(passages["block"].to_numpy(), return_inverse=True)[1]
        shard_keys = block_ids << 32 | passages["at"].to_numpy() // self.step
        return np.unique(shard_keys, return_inverse=True)[1]

    def _merge_starts(
        self, runs: list[pa.RecordBatch]
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Merge sorted runs of passages, returning the deduplicated run and a duplicate report."""
        passages = pa.concat_batches(runs)
        data, bounds = arrays.get_binary_buffers(passages["text"])
        sizes, counts = np.diff(bounds), _counts(passages)
        width = sizes.max() + 1
        prefixes = sliding_window_view(np.pad(data, (0, width)), width)[bounds[:-1]]
        prefixes *= np.arange(width, dtype=np.int32) < sizes.astype(np.int32)[:, None]
        prefixes[:, -1] = counts
        run_ids = np.repeat(np.arange(len(runs)), list(map(len, runs)))
        unique_rows = merge_runs(prefixes, run_ids, _corpus_order(passages))
        is_duplicate = ~arrays.positions_to_mask(len(passages), unique_rows)
        blocks, starts = (
            passages[name].to_numpy()[is_duplicate] for name in ("block", "at")
        )
        return passages.take(unique_rows), report(blocks, starts, counts[is_duplicate])

    def _merge_strings(self, passages: pa.RecordBatch) -> pa.RecordBatch:
        """Return a report of the substrings that also occur in an earlier one of `passages`."""
        (data, bounds), counts = arrays.get_binary_buffers(passages["text"]), _counts(
            passages
        )
        passage_ids = np.repeat(np.arange(len(passages)), counts)
        offsets = arrays.spans(np.zeros_like(counts), counts)
        shard_ids = self._shards(passages)[passage_ids]
        order = np.argsort(shard_ids << 32 | passages["ranks"].flatten().to_numpy())
        prefixes = sliding_window_view(data, self.length)[
            (bounds[passage_ids] + offsets)[order]
        ]
        unique_rows = order[
            merge_runs(
                prefixes, shard_ids[order], _corpus_order(passages)[passage_ids[order]]
            )
        ]
        is_duplicate = ~arrays.positions_to_mask(len(order), unique_rows)
        run_starts = np.flatnonzero(
            arrays.run_start_mask(is_duplicate) | (offsets == 0)
        )
        duplicate_starts = run_starts[is_duplicate[run_starts]]
        sizes = np.diff(run_starts, append=len(is_duplicate))[is_duplicate[run_starts]]
        blocks, starts = (
            passages[name].to_numpy()[passage_ids[duplicate_starts]]
            for name in ("block", "at")
        )
        return report(blocks, starts + offsets[duplicate_starts], sizes)

    def _ranks_in_parts(
        self, passages: pa.RecordBatch, range_ids: np.ndarray
    ) -> np.ndarray:
        """Rank each substring within its shard and range, so that ranks need few bits."""
        passage_part_ids = np.unique(
            range_ids << 32 | self._shards(passages), return_inverse=True
        )[1]
        part_ids = np.repeat(passage_part_ids, _counts(passages))
        order = np.argsort(part_ids << 32 | passages["ranks"].flatten().to_numpy())
        ranks = np.empty(len(order), np.int32)
        sizes = np.bincount(part_ids)
        ranks[order] = arrays.spans(np.zeros_like(sizes), sizes)
        return ranks

    def forward(self, duplicates: pa.RecordBatch) -> pa.RecordBatch:
        """Wrap a duplicate report in packets that reducers pass through unchanged."""
        null_columns = dict.fromkeys(
            ("text", "ranks", "places"), pa.nulls(len(duplicates), pa.binary())
        )
        blocks = duplicates["block"].to_numpy()
        range_ids = (blocks + (blocks >> 32)) % self.ranges
        return pa.record_batch(
            {
                "range": range_ids,
                "block": blocks,
                "repeats": duplicates[1],
                **null_columns,
            }
        )

    def send(self, runs: list[pa.RecordBatch]) -> Batches:
        """Deduplicate the sorted runs of one block's passages, then serialize them as packets."""
        passages, duplicates = self._merge_starts(runs)
        yield self.forward(duplicates)
        range_ids = (passages["anchor"].to_numpy() >> 24) % self.ranges
        order = np.argsort(range_ids, kind="stable")
        passages, range_ids = passages.take(order), range_ids[order]
        range_bounds = np.append(
            np.flatnonzero(arrays.run_start_mask(range_ids)), len(range_ids)
        )
        substring_bounds = arrays.lengths_to_offsets(_counts(passages))[range_bounds]
        text = passages["text"]
        ranks = self._ranks_in_parts(passages, range_ids)
        locations = np.column_stack(
            [passages[name].to_numpy() for name in _LOCATION_COLUMNS]
        )
        yield pa.record_batch(
            {
                "range": range_ids[range_bounds[:-1]],
                "block": passages["block"].take(range_bounds[:-1]),
                "repeats": pa.nulls(len(range_bounds) - 1, pa.binary()),
                "text": [
                    arrays.compress_strings(text[start:end])
                    for start, end in pairwise(range_bounds)
                ],
                "ranks": [
                    arrays.compress_ints(ranks[start:end])
                    for start, end in pairwise(substring_bounds)
                ],
                "places": arrays.to_binary_array(
                    locations.ravel(), len(_LOCATION_COLUMNS) * range_bounds
                ),
            }
        )

    def _unpack(self, packet: dict) -> pa.RecordBatch:
        text = arrays.decompress_strings(packet["text"])
        bounds = arrays.get_binary_buffers(text)[1] - (self.length - 1) * np.arange(
            len(text) + 1
        )
        ranks = arrays.decompress_ints(packet["ranks"]).astype(np.int32)
        locations = np.frombuffer(packet["places"], np.int64).reshape(
            -1, len(_LOCATION_COLUMNS)
        )
        return pa.record_batch(
            {
                "text": text,
                "ranks": arrays.to_list_array(ranks, bounds),
                "block": np.full(len(text), packet["block"]),
                **dict(zip(_LOCATION_COLUMNS, locations.T)),
            }
        )

    def _own_range(self, packets: Iterable[dict]) -> Batches:
        runs = []
        num_buffered = 0
        capacity = self.pool_size
        for packet in packets:
            if packet["text"] is None:
                yield pa.record_batch(
                    {"block": [packet["block"]], "repeats": [packet["repeats"]]}
                )
                continue
            runs.append(self._unpack(packet))
            if (num_buffered := num_buffered + len(runs[-1])) > capacity:
                merged, duplicates = self._merge_starts(runs)
                yield duplicates
                runs = [merged]
                num_buffered = len(merged)
                capacity = max(capacity, 2 * len(merged))
        if runs:
            merged, duplicates = self._merge_starts(runs)
            yield duplicates
            yield from map(self._merge_strings, _iter_anchor_collisions(merged))

    def _own(self, batches: Batches) -> Batches:
        packets = (packet for batch in batches for packet in batch.to_pylist())
        for _, range_packets in groupby(packets, lambda packet: packet["range"]):
            yield from self._own_range(range_packets)

    def run(self, packets: DataFrame) -> DataFrame:
        """Merge all blocks' packets (`PACKET_SCHEMA`) and collect the `repeats` reports per `block`."""
        num_partitions = get_shuffle_partitions(packets.sparkSession)
        partitioned = packets.repartitionById(
            num_partitions, (F.col("range") % num_partitions).cast("int")
        )
        sorted_packets = partitioned.sortWithinPartitions("range")
        reports = map_batches(sorted_packets, self._own, "block long, repeats binary")
        return reports.groupBy("block").agg(F.collect_list("repeats").alias("repeats"))


def _iter_anchor_collisions(passages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield batches of passages with a shared anchor, never splitting an anchor across batches."""
    anchors = passages["anchor"].to_numpy()
    _, anchor_ids, anchor_counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    collisions = np.flatnonzero(anchor_counts[anchor_ids] > 1)
    collisions = collisions[np.argsort(anchors[collisions])]
    anchor_bounds = np.append(
        np.flatnonzero(arrays.run_start_mask(anchors[collisions])), len(collisions)
    )
    substring_bounds = arrays.lengths_to_offsets(_counts(passages)[collisions])[
        anchor_bounds
    ]
    for start, end in arrays.iter_chunk_ranges(substring_bounds, _STRING_BATCH_SIZE):
        yield passages.take(collisions[anchor_bounds[start] : anchor_bounds[end]])
