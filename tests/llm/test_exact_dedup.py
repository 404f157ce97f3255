import hashlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import exact_dedup, golomb, queries
from clickloom.llm.fingerprint_exchange import Exchange
from clickloom.session import configured, new_scratch_path
from clickloom.sources.filesystem import HadoopPath
from tests.compare import get_shuffle_write_bytes
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_matches_table_sql,
    create_documents_df,
    resolve_texts_by_id,
    generate_text,
)

ROWS_WITH_DUPLICATES = EDGE_CASE_ROWS + [
    (100 + n, generate_text(n % 170 if n % 3 else 0, 12)) for n in range(400)
]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2**59), min_size=1, max_size=9), min_size=1),
    st.integers(0, 56),
)
def test_golomb_encoding_round_trips(groups, bits):
    values = np.concatenate(groups) >> (56 - bits)
    counts = np.array([len(group) for group in groups])
    data, offsets = golomb.encode(values, counts, bits)
    assert np.array_equal(
        golomb.decode(data, offsets, counts, np.full(len(counts), bits)), values
    )


def test_golomb_encoded_size_is_close_to_gap_entropy():
    gaps = np.diff(np.sort(np.random.default_rng(0).integers(0, 2**30, 2**14)))
    assert 8 * len(golomb.encode(gaps, np.array([len(gaps)]), 15)[0]) < 17.7 * len(gaps)


def _expected_rows(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in resolve_texts_by_id(rows).items():
        ids_by_text[text].append(doc_id)
    return sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def _found(spark, rows: list[tuple]) -> list[tuple]:
    return sorted(
        map(
            tuple,
            exact_dedup.find_exact_duplicates(
                create_documents_df(spark, rows, 5)
            ).collect(),
        )
    )


@pytest.mark.parametrize("rows", [[], [(1, "alone")], ROWS_WITH_DUPLICATES])
def test_groups_documents_by_identical_text(spark, rows):
    assert _found(spark, rows) == _expected_rows(rows)


def test_cleans_up_candidate_scratch_files(spark):
    result_df = exact_dedup.find_exact_duplicates(
        create_documents_df(spark, [(1, "same"), (2, "same")])
    )
    scratch_dir = HadoopPath(spark, new_scratch_path(spark, "any").rpartition("/")[0])
    assert not [
        name for name in scratch_dir.children() if name.startswith("exact-dedup")
    ]
    assert [row.keep_id for row in result_df.collect()] == [2, 2]


def test_fingerprint_collisions_and_shuffle_joins_do_not_affect_results(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        Exchange, "sized_for", lambda blocks, fingerprints: Exchange(bits=6, owners=5)
    )
    assert _found(spark, ROWS_WITH_DUPLICATES) == _expected_rows(ROWS_WITH_DUPLICATES)


@pytest.mark.parametrize("room", [10, 10**6])
def test_exchange_flags_all_duplicate_fingerprints_with_few_false_positives(
    spark, room
):
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63, (4, 5000))
    fingerprints[1, :100], fingerprints[3, 50:70] = (
        fingerprints[0, :100],
        fingerprints[2, 0],
    )
    blocks_df = spark.createDataFrame(
        list(enumerate(fingerprints.tolist())), "block long, fingerprints array<long>"
    )
    exchange = replace(Exchange.sized_for(blocks_df, fingerprints.size), room=room)
    replies = exchange.run(blocks_df).orderBy("block").toArrow()["replies"]
    flagged = np.array(
        [exchange.repeated(block, reply) for block, reply in zip(fingerprints, replies)]
    )
    assert flagged[:2, :100].all() and flagged[2, 0] and flagged[3, 50:70].all()
    assert flagged.sum() < 221 + 40


def test_owner_streams_replies_for_fingerprint_shared_by_all_blocks(spark):
    fingerprints = [
        np.array([7 << 56, *([n << 56] if n % 10 == 0 else [])]) for n in range(20, 100)
    ]
    blocks_df = spark.createDataFrame(
        [(n, block.tolist()) for n, block in enumerate(fingerprints)],
        "block long, fingerprints array<long>",
    )
    exchange = Exchange(bits=20, owners=1, room=5)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        replies = exchange.run(blocks_df).orderBy("block").toArrow()["replies"]
    assert [
        exchange.repeated(block, reply).tolist()
        for block, reply in zip(fingerprints, replies)
    ] == [[True, False][: len(block)] for block in fingerprints]


def test_shuffle_size_scales_with_candidate_count_not_corpus_size(
    spark, as_if_large, tmp_path
):
    def measure_shuffle_bytes(num_rows: int, num_duplicates: int) -> int:
        """Return the bytes shuffled to deduplicate poorly compressible 6,400-character texts."""
        path = str(tmp_path / f"{num_rows}-{num_duplicates}")
        seed_expr = f"id % {num_rows - num_duplicates}"
        text_expr = f"array_join(transform(sequence(1, 50), n -> sha2(n || ' ' || {seed_expr}, 512)), '')"
        spark.range(num_rows).selectExpr(
            "id AS doc_id", f"{text_expr} AS text"
        ).write.parquet(path)
        bytes_before = get_shuffle_write_bytes(spark)
        deduplicated_df = exact_dedup.drop_exact_duplicates(spark.read.parquet(path))
        assert deduplicated_df.selectExpr("sum(length(text))").first()[0] == 6400 * (
            num_rows - num_duplicates
        )
        return get_shuffle_write_bytes(spark) - bytes_before

    baseline_bytes = measure_shuffle_bytes(1000, 50)
    assert measure_shuffle_bytes(6000, 50) - baseline_bytes < 0.03 * 5000 * 6400
    assert measure_shuffle_bytes(1000, 250) - baseline_bytes > 200 * 6400


def test_duplicate_documents_matches_sql_on_sample_data(spark, sample_dir):
    result_df = queries.duplicate_documents(spark, sample_dir)
    assert_matches_table_sql(
        result_df, queries.DUPLICATE_DOCUMENTS_SQL, sample_dir, "documents"
    )
