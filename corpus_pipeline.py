"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Outputs are materialized in the shared directory, so losing an executor recomputes at most part of
one stage. Each output is released once the next is written. No stage shuffles the full corpus text:
documents are filtered with bitmaps on read, then split and packed within their own blocks.

Every stage treats null text as empty and processes very long texts without truncation. Rows with a
null id are dropped, rows with duplicate ids count once, extra columns pass through regardless of
name, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickloom.llm import exact_dedup, packing, queries, repeats, simhash, toxicity
from clickloom.llm.corpus import read_table
from clickloom.session import IterationState


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id in each connected component."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def strip_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 100 bytes, keeping the first occurrence."""
    return repeats.strip_repeats(docs, queries.MIN_REPEAT_BYTES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence."""
    return packing.pack(queries.build_checksummed_pieces(docs), queries.WINDOW)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("suffix_dedup", strip_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, retaining only the final output."""
    docs = read_table(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES:
        docs = state.advance_alone(spark, partial(stage, spark, docs, sf_dir))
    return docs
