"""Tests for the corpus pipeline. All documents, including the toxic examples, are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from clickloom.llm.queries import BYTE_TOKENIZER
from clickloom.session import materialize
from tests.compare import create_df, list_scratch_files, get_shuffle_write_bytes
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    resolve_texts_by_id,
    get_reference_token_ids,
    generate_text,
)

PASSAGE = generate_text(900, 60)
INJECTED_DOCS = {
    "toxic": (50, f"{generate_text(901, 50)} idiot {generate_text(902, 50)}"),
    "original": (51, generate_text(903, 3000)),
    "near copy": (52, f"{generate_text(903, 3000)} more"),
    "quoted": (53, f"{generate_text(904, 99)}: {PASSAGE}"),
    "quoting": (54, f"{generate_text(905, 99)};\n{PASSAGE}"),
}
LABELLED_DOCS = [
    (100 + n, generate_text(n + 10, 8) + " idiot" * (n < 30)) for n in range(150)
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [*EDGE_CASE_ROWS, *INJECTED_DOCS.values(), *LABELLED_DOCS]
    create_documents_df(spark, rows).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels = [(doc_id, int("idiot" in text)) for doc_id, text in LABELLED_DOCS]
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_each_stage_removes_expected_content(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, texts_before = docs_df.columns, resolve_texts_by_id(
        docs_df.select("doc_id", "text").collect()
    )
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        texts_after = resolve_texts_by_id(docs_df.select("doc_id", "text").collect())
        assert docs_df.columns == columns and docs_df.count() == len(texts_after)
        dropped_ids[name] = texts_before.keys() - texts_after.keys()
        changed_ids = {
            doc_id
            for doc_id in texts_after
            if texts_after[doc_id] != texts_before[doc_id]
        }
        texts_before = texts_after
    assert dropped_ids == {
        "toxicity": {50, *range(100, 130)},
        "exact_dedup": {1, 6},
        "near_dedup": {3, 52},
        "suffix_dedup": set(),
    }
    assert (
        changed_ids == {54, 2**63 - 1}
        and texts_after[54] == f"{generate_text(905, 99)};\n"
    )

    scratch_files_before = list_scratch_files(spark)
    tokens_by_doc = {doc_id: [] for doc_id in texts_after}
    result_df = corpus_pipeline.run(spark, data_dir)
    new_scratch_files = list_scratch_files(spark) - scratch_files_before
    assert {path.as_uri() for path in new_scratch_files} == set(result_df.inputFiles())
    for piece in result_df.orderBy("start").collect():
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*get_reference_token_ids(BYTE_TOKENIZER, text), 0]
        for doc_id, text in texts_after.items()
    }


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
@pytest.mark.parametrize("rows", [[], [(1, None), (1, None), (None, "x")]])
def test_each_stage_handles_empty_input_and_duplicate_rows(
    spark, data_dir, stage, rows
):
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, create_documents_df(spark, rows), data_dir
    )
    assert [row.doc_id for row in result_df.collect()] == list(
        resolve_texts_by_id(rows)
    )


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, [], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_no_stage_shuffles_text_when_broadcast_is_disabled(
    spark, as_if_large, data_dir
):
    rows = [
        (n, generate_text(5000 + n % 200, 2000) + " idiot" * (n == 7))
        for n in range(202)
    ]
    docs_df = materialize(create_documents_df(spark, rows))
    corpus_size = sum(len(text) for _, text in rows)
    for name, stage in corpus_pipeline.STAGES:
        bytes_before = get_shuffle_write_bytes(spark)
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert get_shuffle_write_bytes(spark) - bytes_before < 0.2 * corpus_size, name
    assert docs_df.select("doc_id").distinct().count() == 199
