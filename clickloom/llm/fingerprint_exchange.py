"""Detect duplicate fingerprints across blocks, shuffling only a few bytes per fingerprint.

Based on Sanders, Schlag and Müller, "Communication efficient algorithms for fundamental big data
problems", 2013. Each block sorts its fingerprints, range-partitions them by owner, and sends them
as Golomb-coded deltas. Each owner replies with a bitmap marking the values that it also received
from another block.

Fingerprints are truncated to give a false positive rate of about one in a thousand, with no false
negatives. Blocks deduplicate their values before sending, and an owner releases a packet once all
its values are known to be shared. Duplicates therefore cause neither skew nor memory growth.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays, golomb
from clickloom.llm.corpus import Batches, map_batches
from clickloom.session import get_shuffle_partitions

_SPARE_BITS = 10
_FINGERPRINTS_PER_SHARD = 500_000
_PACKET_SCHEMA = "owner long, block long, count long, bits long, code binary"
_REPLY_SCHEMA = "block long, owner long, count long, bitmap binary"


@dataclass(frozen=True)
class Exchange:
    bits: int
    owners: int
    room: int = 2 * _FINGERPRINTS_PER_SHARD

    @classmethod
    def sized_for(cls, blocks_df: DataFrame, n_fingerprints: int) -> Self:
        bits = min(n_fingerprints.bit_length() + _SPARE_BITS, golomb.MAX_BITS)
        min_owners = n_fingerprints // _FINGERPRINTS_PER_SHARD
        return cls(
            bits, max(min_owners, get_shuffle_partitions(blocks_df.sparkSession))
        )

    def shorten(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints.view(np.uint64) >> np.uint64(64 - self.bits)).view(
            np.int64
        )

    def _send(self, batches: Batches) -> Batches:
        range_size = -(-(1 << self.bits) // self.owners)
        for batch in batches:
            for block, fingerprints in zip(
                batch["block"].to_pylist(), batch["fingerprints"]
            ):
                values = np.sort(self.shorten(fingerprints.values.to_numpy()))
                if len(values) == 0:
                    continue
                values = values[arrays.run_start_mask(values)]
                packet_starts = np.flatnonzero(
                    arrays.run_start_mask(values // range_size)
                )
                deltas = np.diff(values, prepend=0)
                deltas[packet_starts] = values[packet_starts] % range_size
                counts = np.diff(packet_starts, append=len(values))
                remainder_bits = max(int(deltas.mean()).bit_length() - 1, 0)
                yield pa.record_batch(
                    {
                        "owner": values[packet_starts] // range_size,
                        "block": np.full(len(counts), block),
                        "count": counts,
                        "bits": np.full(len(counts), remainder_bits),
                        "code": arrays.to_binary_array(
                            *golomb.encode(deltas, counts, remainder_bits)
                        ),
                    }
                )

    def run(self, blocks_df: DataFrame) -> DataFrame:
        """Exchange each block's array of 64-bit `fingerprints` and return `block` and `replies`."""
        packets_df = map_batches(
            blocks_df.select("block", "fingerprints"), self._send, _PACKET_SCHEMA
        )
        by_owner_df = packets_df.repartition(self.owners, "owner").sortWithinPartitions(
            "owner"
        )
        replies = F.sort_array(F.collect_list(F.struct("owner", "count", "bitmap")))
        return (
            map_batches(
                by_owner_df, partial(_reply_to_packets, self.room), _REPLY_SCHEMA
            )
            .repartition(get_shuffle_partitions(blocks_df.sparkSession), "block")
            .groupBy("block")
            .agg(replies.alias("replies"))
        )

    def repeated(self, fingerprints: np.ndarray, replies: pa.ListScalar) -> np.ndarray:
        """Return a mask of the fingerprints that may have a duplicate in this or another block."""
        if len(fingerprints) == 0:
            return np.zeros(0, bool)
        data, offsets = arrays.get_binary_buffers(replies.values.field("bitmap"))
        counts = replies.values.field("count").to_numpy()
        is_shared = np.unpackbits(data).view(bool)[
            arrays.spans(8 * offsets[:-1], counts)
        ]
        values = self.shorten(fingerprints)
        _, inverse, local_counts = np.unique(
            values, return_inverse=True, return_counts=True
        )
        return (is_shared | (local_counts > 1))[inverse]


def _reply_to_packets(room: int, batches: Batches) -> Batches:
    """Yield a reply for each packet.

    When an owner buffers more than `room` values, it flushes the packets whose values are all known
    to be shared.
    """
    for _, owner_batches in arrays.iter_groups(batches, "owner"):
        pending = []
        n_buffered = 0
        flush_threshold = room
        shared_values = np.empty(0, np.int64)
        for batch in owner_batches:
            pending.append(batch)
            if (
                n_buffered := n_buffered + batch["count"].sum().as_py()
            ) > flush_threshold:
                packets = pa.concat_batches(pending)
                replies, is_resolved, shared_values = _build_reply_bitmaps(
                    packets, shared_values
                )
                yield replies.filter(is_resolved)
                pending = [packets.filter(~is_resolved)]
                n_buffered = pending[0]["count"].sum().as_py() or 0
                flush_threshold = max(flush_threshold, 2 * n_buffered)
        if n_buffered:
            yield _build_reply_bitmaps(pa.concat_batches(pending), shared_values)[0]


def _build_reply_bitmaps(packets: pa.RecordBatch, shared_values: np.ndarray) -> tuple:
    """Return an owner's replies, a mask of fully shared packets, and the updated shared values."""
    counts = packets["count"].to_numpy()
    deltas = golomb.decode(
        *arrays.get_binary_buffers(packets["code"]), counts, packets["bits"].to_numpy()
    )
    prefix_sums = arrays.lengths_to_offsets(deltas)
    packet_starts = arrays.lengths_to_offsets(counts)[:-1]
    values = np.append(
        prefix_sums[1:] - np.repeat(prefix_sums[packet_starts], counts), shared_values
    )
    unique_values, inverse, value_counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    is_shared = value_counts[inverse[: len(deltas)]] > 1
    offsets = arrays.lengths_to_offsets((counts + 7) // 8)
    flags = np.zeros(8 * offsets[-1], bool)
    flags[arrays.spans(8 * offsets[:-1], counts)] = is_shared
    bitmaps = arrays.to_binary_array(np.packbits(flags), offsets)
    replies = packets.select(["block", "owner", "count"]).append_column(
        "bitmap", bitmaps
    )
    return (
        replies,
        np.logical_and.reduceat(is_shared, packet_starts),
        unique_values[value_counts > 1],
    )
