"""Small test inputs. All text defined here is synthetic."""

import random
from collections.abc import Iterable
from functools import cache

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from clickloom.llm.vocabulary import get_tokenizer_path
from tests.compare import assert_same_table, create_df

# Extra columns whose names deliberately collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "count",
    "place",
    "spans",
    "block",
    "node",
    "score",
    "start",
    "a.b",
)
SCHEMA = "doc_id long, text string, " + ", ".join(
    f"`{name}` long" for name in CONFLICTING_COLUMNS
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ré sa ti vö wu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


LONG_TEXT = generate_text(1, 30_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, LONG_TEXT),
    (6, generate_text(2, 80)),
    (6, generate_text(2, 80)),
    (7, generate_text(2, 80)),
    (8, "a lesser text under a repeated id"),
    (8, "the greater text under a repeated id"),
    (8, None),
    (None, generate_text(3, 40)),
    (
        -9,
        "It's <|endoftext|>  twice\u00a0 spaced,\u2003 e\u0301 ΣΑΣ İ 12.5×. 漢字 \x00 🙂 \r\n end ",
    ),
    (2**63 - 1, "\x00" * 250),
]
INVALID_VECTORS = [None, [1.0, None], [1.0, float("nan")], [float("-inf"), 1.0]]


def create_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "double"
) -> DataFrame:
    conflicting_columns = ("cell", "block", "list", "score", "whitened")
    schema = f"vec_id long, embedding array<{element_type}>, " + ", ".join(
        f"{c} long" for c in conflicting_columns
    )
    return create_df(
        spark, [(*row, *range(len(conflicting_columns))) for row in rows], schema
    ).repartition(3)


def create_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    padded_rows = [(*row, *range(len(CONFLICTING_COLUMNS))) for row in rows]
    return create_df(spark, padded_rows, SCHEMA).repartition(num_partitions)


def resolve_texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null id to its lexicographically greatest text, in ascending id order."""
    sorted_rows = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    return dict(sorted_rows)


def sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return resolve_texts_by_id(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def get_reference_token_ids(name: str, text: str) -> list[int]:
    return library_tokenizer(name).encode(text, add_special_tokens=False).ids


def assert_matches_table_sql(
    actual_df: DataFrame, sql: str, data_dir: str, table_name: str
) -> None:
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        assert_same_table(actual_df.toArrow(), conn.sql(sql).to_arrow_table())
