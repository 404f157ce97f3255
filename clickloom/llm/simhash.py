"""Near-duplicate detection using SimHash, Golay blocking keys and Hamming distance verification.

Documents with the same fingerprint collapse into one graph node. Fingerprints that share a blocking
key are compared within a task, which emits only enough edges to connect them. Skewed keys are split
into tiles, and each pair of tiles is compared in a separate task, so no edge is missed.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays, golay
from clickloom.llm.corpus import Batches, map_batches, texts, without
from clickloom.llm.staging import StagingArea, temporary_staging
from clickloom.operators.graphs import connected_components
from clickloom.operators.skew import join_lookup
from clickloom.session import materialize

TILE_SIZE = 1024

_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 15
_PROBES_PER_CHUNK = 1 << 19
_EDGES_PER_CHUNK = 1 << 19


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer.

    The text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the
    XXH64 hash of more than half the shingles. A text with fewer than `shingle_words` words forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    majority_bits = np.packbits(2 * bit_counts > len(hashes), bitorder="little")
    return int.from_bytes(majority_bits, "little", signed=True)


def _fingerprint_documents(shingle_words: int, batches: Batches) -> Batches:
    for batch in batches:
        fingerprints = [
            compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "node": pa.array(fingerprints, pa.int64())}
        )


def _generate_blocking_keys(max_distance: int, batches: Batches) -> Batches:
    chunk_size = max(1, _PROBES_PER_CHUNK // golay.count_probes(max_distance))
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            nodes = batch["node"].to_numpy()[start : start + chunk_size]
            row_indices, keys = golay.compute_fuzzy_keys(nodes, max_distance)
            yield pa.record_batch({"key": keys, "node": nodes[row_indices]})


def _union_components(roots: np.ndarray, edge_chunks: list[np.ndarray]) -> np.ndarray:
    """Apply edges (2 x N arrays of endpoints) to the union-find `roots` and return the new roots.

    On both input and output, each node's root is the smallest node in its component.
    """
    edges = np.concatenate([np.empty((2, 0), np.int64), *edge_chunks], axis=1)
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _verify_candidates(max_distance: int, batches: Batches) -> Batches:
    """Compare all fingerprint pairs in each cell and emit an edge from each match to its root."""
    for batch in arrays.rebatch_by_key(batches, "cell"):
        cells = batch["cell"].to_numpy()
        fingerprints = batch["node"].to_numpy()
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        edge_chunks = []
        num_buffered = 0
        left = np.flatnonzero(cells[:-1] == cells[1:])
        offset = 1
        cells = np.append(cells, ~cells[-1])
        while len(left):
            distances = np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
            )
            matches = left[distances <= max_distance]
            edge_chunks.append(node_indices[np.stack((matches, matches + offset))])
            if (num_buffered := num_buffered + len(matches)) > _EDGES_PER_CHUNK:
                roots = _union_components(roots, edge_chunks)
                edge_chunks = []
                num_buffered = 0
            offset += 1
            left = left[cells[left] == cells[left + offset]]
        roots = _union_components(roots, edge_chunks)
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"source": nodes[non_roots], "target": nodes[roots[non_roots]]}
        )


def _build_edges(
    nodes: DataFrame, max_distance: int, tile_size: int, staging: StagingArea
) -> DataFrame:
    keys = staging.store(
        map_batches(
            nodes, partial(_generate_blocking_keys, max_distance), "key long, node long"
        )
    )
    skewed_keys = keys.groupBy("key").count().filter(F.col("count") > tile_size)
    num_tiles = F.coalesce(F.ceil(F.col("count") / tile_size), F.lit(1))
    cells = (
        join_lookup(keys, skewed_keys, ["key"], "left")
        .select(
            "key",
            "node",
            F.pmod(F.xxhash64("node"), num_tiles).alias("own"),
            F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("other"),
        )
        .select(
            F.xxhash64(
                "key", F.least("own", "other"), F.greatest("own", "other")
            ).alias("cell"),
            "node",
        )
    )
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell")
    return map_batches(
        sorted_cells,
        partial(_verify_candidates, max_distance),
        "source long, target long",
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Group documents into connected components of similar fingerprints.

    Takes `doc_id` and the 64-bit fingerprint `node`. Returns `doc_id`, `fingerprint` and
    `component_id`.
    """
    hex_fingerprint = F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint")
    with temporary_staging(fingerprints.sparkSession, "simhash") as staging:
        documents = staging.store(fingerprints)
        nodes = staging.store(
            documents.groupBy("node").agg(F.min("doc_id").alias("first"))
        )
        edges = staging.store(
            _build_edges(nodes.select("node"), max_distance, tile_size, staging)
        )
        members = staging.store(nodes.join(connected_components(nodes, edges), "node"))
        component_ids = members.groupBy("component").agg(
            F.min("first").alias("component_id")
        )
        node_labels = join_lookup(members, component_ids, ["component"]).select(
            "node", "component_id"
        )
        labelled_docs = join_lookup(documents, node_labels, ["node"])
        return materialize(
            labelled_docs.select("doc_id", hex_fingerprint, "component_id")
        )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, the hex `fingerprint` and `component_id` for each document.

    Fingerprints within a Hamming distance of `max_distance` are connected, and `component_id` is
    the smallest `doc_id` in the connected component. Texts are not truncated. Null, empty and blank
    texts have fingerprint 0 and are matched like any other. See `corpus` for how null ids,
    duplicate ids and extra columns are handled. Empty input returns no rows.

    Each fingerprint generates about 33 blocking keys up to a distance of 4, and several times as
    many for every 3 additional bits.
    """
    fingerprint_fn = partial(_fingerprint_documents, shingle_words)
    fingerprints = map_batches(texts(docs), fingerprint_fn, "doc_id long, node long")
    return group_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    return without(docs, groups.filter("doc_id != component_id"))
