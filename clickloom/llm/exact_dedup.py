"""Exact deduplication: find candidates by fingerprint, then verify them by comparing bytes.

Most texts are unique, and `fingerprint_exchange` proves that without shuffling them. A second scan
selects the duplicate candidates with bitmaps, and only those are shuffled, however many there are.
Candidates are grouped by their full text, so hash collisions cannot cause false matches.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays
from clickloom.llm.corpus import Batches, map_batches, texts, without
from clickloom.llm.fingerprint_exchange import Exchange
from clickloom.llm.staging import StagingArea, make_block_id
from clickloom.operators.selection import RowSelection
from clickloom.operators.skew import LookupTable, join_lookup
from clickloom.session import materialize_and_cleanup

_DOCUMENTS_PER_BLOCK = 100_000
_BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, digests array<string>, fingerprints array<long>"
)
_CANDIDATE_SCHEMA = "doc_id long, text_sha256 string, suspect boolean"


def _fingerprint_documents(batches: Batches) -> Batches:
    doc_ids, digests, block_index = [], [], 0

    def build_block() -> pa.RecordBatch:
        return pa.record_batch(
            {
                "block": [make_block_id(block_index)],
                "doc_ids": [doc_ids],
                "digests": [[digest.hex() for digest in digests]],
                "fingerprints": [np.frombuffer(b"".join(digests), "<i8")[::4].copy()],
            }
        )

    for batch in batches:
        data, offsets = arrays.get_binary_buffers(batch["text"])
        doc_ids += batch["doc_id"].to_numpy().tolist()
        digests += [
            hashlib.sha256(data[start:end]).digest()
            for start, end in zip(offsets, offsets[1:])
        ]
        if len(doc_ids) >= _DOCUMENTS_PER_BLOCK:
            yield build_block()
            doc_ids, digests, block_index = [], [], block_index + 1
    if doc_ids:
        yield build_block()


def _flag_candidates(exchange: Exchange, batches: Batches) -> Batches:
    for block in arrays.iter_rows(batches):
        fingerprints = block["fingerprints"].values.to_numpy()
        yield pa.record_batch(
            {
                "doc_id": block["doc_ids"].values,
                "text_sha256": block["digests"].values,
                "suspect": exchange.repeated(fingerprints, block["replies"]),
            }
        )


def _exchange_fingerprints(corpus_df: DataFrame, staging: StagingArea) -> DataFrame:
    """Return each document's `doc_id`, `text_sha256` and duplicate-candidate flag, `suspect`."""
    blocks_df = staging.store_bucketed(
        map_batches(corpus_df, _fingerprint_documents, _BLOCK_SCHEMA), "block"
    )
    exchange = Exchange.sized_for(
        blocks_df, blocks_df.agg(F.sum(F.size("doc_ids"))).first()[0] or 0
    )
    joined_df = blocks_df.join(exchange.run(blocks_df).hint("merge"), "block")
    return staging.store(
        map_batches(joined_df, partial(_flag_candidates, exchange), _CANDIDATE_SCHEMA)
    )


def _verify_candidates(
    corpus_df: DataFrame, flagged_df: DataFrame, staging: StagingArea
) -> DataFrame:
    candidate_ids = LookupTable.of(flagged_df.filter("suspect").select("doc_id"))
    candidates_df = staging.store(RowSelection.of(corpus_df, candidate_ids).marked())
    groups_df = candidates_df.groupBy("text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicates_df = join_lookup(
        candidates_df, groups_df.filter("group_size > 1"), ["text"]
    ).drop("text")
    keep_id = F.coalesce("keep_id", "doc_id")
    return flagged_df.join(duplicates_df, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def find_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Texts are compared byte for byte, regardless of length; a null text equals an empty one. In each
    duplicate group, the document with the largest `doc_id` is kept. Null and duplicate ids and
    extra columns are handled as described in `corpus`. Empty input returns no rows.
    """

    def build_result() -> DataFrame:
        corpus_df = texts(docs_df)
        staging = StagingArea(docs_df.sparkSession, "exact-dedup")
        return _verify_candidates(
            corpus_df, _exchange_fingerprints(corpus_df, staging), staging
        )

    return materialize_and_cleanup(docs_df.sparkSession, build_result)


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return the documents that `find_exact_duplicates` keeps, with all their columns."""
    return without(docs_df, find_exact_duplicates(docs_df).filter("NOT kept"))
