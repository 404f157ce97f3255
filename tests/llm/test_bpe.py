import hashlib
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import bpe, queries
from clickloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from clickloom.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.compare import create_df
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    resolve_texts_by_id,
    get_reference_token_ids,
    library_tokenizer,
    sample_texts,
)

FRAGMENTS = [
    *" \n\t\r.,'sA1éÉÞÿ×÷ßİΣ漢🙂\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000\u0301",
    "  ",
    "'ll",
    "word",
    "Word",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
]


@pytest.fixture(
    params=[(BYTE_TOKENIZER, "byte_vocabulary"), (WORD_TOKENIZER, "word_vocabulary")]
)
def named(request) -> tuple[str, Vocabulary]:
    return request.param[0], request.getfixturevalue(request.param[1])


def test_latin_letter_encoding_matches_reference_with_leading_whitespace(named):
    name, vocabulary = named
    templates = ("{0}", "{0}{0}", "{0}bout", "In{0}")
    words = [
        template.format(chr(code)) for code in range(65, 256) for template in templates
    ]
    texts = [prefix + word for prefix in ("", " ", "\n") for word in words]
    actual = vocabulary.encoder().encode_words([text.encode() for text in texts])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == [
        get_reference_token_ids(name, text) for text in texts
    ]


def test_per_word_encoding_matches_full_text_encoding(named):
    name, vocabulary = named

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = vocabulary.encoder().encode(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == [get_reference_token_ids(name, text) for text in texts]

    assert_matches_reference()


def test_encode_and_decode_match_reference_on_edge_cases(spark, named):
    name, vocabulary = named
    encoded_df = bpe.encode(
        create_documents_df(spark, EDGE_CASE_ROWS), vocabulary, block_bytes=500
    )
    expected = {
        doc_id: get_reference_token_ids(name, text)
        for doc_id, text in resolve_texts_by_id(EDGE_CASE_ROWS).items()
    }
    assert sorted((row.doc_id, row.ids) for row in encoded_df.collect()) == list(
        expected.items()
    )
    assert {
        row.doc_id: row.text for row in bpe.decode(encoded_df, vocabulary).collect()
    } == {
        doc_id: library_tokenizer(name).decode(ids, skip_special_tokens=False)
        for doc_id, ids in expected.items()
    }


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, byte_vocabulary):
    truncated_ids = get_reference_token_ids(BYTE_TOKENIZER, "🙂")[:1]
    rows = [
        (1, None, 0),
        (2, [64, None, 10**8, 65], 0),
        (3, truncated_ids, 0),
        (3, truncated_ids, 0),
    ]
    decoded_df = bpe.decode(
        create_df(spark, rows, "head long, ids array<int>, id long"), byte_vocabulary
    )
    expected = [(1, 0, ""), (2, 0, "ab"), (3, 0, "\ufffd"), (3, 0, "\ufffd")]
    assert sorted(map(tuple, decoded_df.collect())) == expected


def test_decode_preserves_extra_columns_of_any_type(spark, byte_vocabulary):
    extra_columns = [
        "map(1, 'a') AS m",
        "array(struct(map(DATE '2024-02-29', x'ff'))) AS nested",
        "id",
    ]
    df = spark.range(1).selectExpr(*extra_columns, "array(64) AS ids")
    assert tuple(bpe.decode(df, byte_vocabulary).first()) == (*df.first()[:-1], "a")


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_handles_empty_input_and_empty_texts(spark, word_vocabulary, rows):
    decoded_df = bpe.decode(
        bpe.encode(create_documents_df(spark, rows), word_vocabulary), word_vocabulary
    )
    actual = sorted((row.doc_id, row.text) for row in decoded_df.collect())
    assert actual == list(resolve_texts_by_id(rows).items())


def test_rejects_tokenizer_that_depends_on_cross_word_context(spark, tmp_path):
    definition = json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="each word"):
        Vocabulary(spark, str(tmp_path / "prefixed.json"))


def test_tokenized_documents_matches_reference_on_sample_data(spark, small_dir):
    def compute_expected_summary(text: str) -> tuple:
        ids = get_reference_token_ids(WORD_TOKENIZER, text)
        decoded = library_tokenizer(WORD_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        digests = (
            hashlib.sha256(raw).hexdigest()
            for raw in (np.array(ids, "<u4"), decoded.encode())
        )
        return len(ids), *digests

    actual = sorted(map(tuple, queries.tokenized_documents(spark, small_dir).collect()))
    assert actual == [
        (doc_id, *compute_expected_summary(text))
        for doc_id, text in sample_texts(small_dir).items()
    ]
