"""Queries that run each operator on a full table and return one comparable row per result.

The data directory contains `documents` (doc_id, text), `labels` (doc_id, toxic), `pages` (page_id,
url, html) and `embeddings` (vec_id, embedding). Tokenizer files are loaded from TOKENIZER_DIR.
"""

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import (
    bpe,
    exact_dedup,
    exact_search,
    neighbours,
    packing,
    repeats,
    simhash,
    token_files,
    toxicity,
    warc,
    whitening,
)
from clickloom.llm.corpus import read_table
from clickloom.llm.string_kernel import KernelSVM
from clickloom.llm.vectors import quantize
from clickloom.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary, get_tokenizer_path
from clickloom.operators.ranking import with_running_total
from clickloom.session import (
    configured,
    materialize,
    materialize_and_cleanup,
    new_scratch_path,
)

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
WINDOW, PACKED_END_ID, STORED_END_ID = 1024, 0, 2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIN_REPEAT_BYTES = 100
WHITENING_SCALE = 64
WHITENING_OFFSET = 1_000_000
COMPONENTS = 32
SEARCH_SCALE = 256

Query = Callable[[SparkSession, str], DataFrame]


def _with_staging_cleanup(query: Query) -> Query:
    """Wrap a query to materialize its result and clean up its staging tables.

    Intended for queries whose result is much smaller than the tables it is computed from.
    """

    @wraps(query)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        # Zstandard halves the storage size of hex digests.
        with configured(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
            return materialize_and_cleanup(spark, partial(query, spark, data_dir))

    return wrapper


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS html,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest
    FROM pages
), marked AS (
    SELECT *, strlen(html) >= 1000 AND page_id < largest AS revisit FROM payloads
)
SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
       CASE WHEN revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisit THEN largest END AS refers_to
FROM marked
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to .warc.zst archives, read them back and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir).select(
        F.col("headers")["page-id"].cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to",
    )
    return warc.resolve_revisits(
        materialize(records), "page_id", "payload_bytes"
    ).select(
        "page_id",
        F.coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


@_with_staging_cleanup
def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each one with an id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.build_index(vectors).search(
        vectors.filter(F.col("vec_id") % 50 == 0), 5
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> KernelSVM:
    """Train the toxicity SVM on the labelled documents, holding out 20% of them."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_texts(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split byte-level token ids into pieces of at most `WINDOW` tokens and add `ids_crc32`."""
    vocabulary = Vocabulary(docs.sparkSession, get_tokenizer_path(BYTE_TOKENIZER))
    pieces = packing.split_into_pieces(docs, vocabulary, WINDOW, PACKED_END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


@_with_staging_cleanup
def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1024-token training sequences and return each piece's position."""
    pieces = build_checksummed_pieces(read_table(spark, data_dir, "documents")).drop(
        "ids"
    )
    return packing.pack(pieces, WINDOW).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip token ids through range-coded files and return a summary row per document."""
    docs = read_table(spark, data_dir, "documents")
    token_dir = new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary(spark, get_tokenizer_path(WORD_TOKENIZER))
    token_files.write_token_files(docs, token_dir, vocabulary, STORED_END_ID)
    token_stats = token_files.read_token_files(spark, token_dir).select(
        "file",
        "position",
        "doc_id",
        (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
    return with_running_total(
        materialize(token_stats), ["file", "position"], "n_tokens"
    ).select(
        "doc_id",
        (F.col("total") - F.col("n_tokens")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )


DUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


@_with_staging_cleanup
def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    vocabulary = Vocabulary(spark, get_tokenizer_path(WORD_TOKENIZER))
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    with_token_counts = encoded.withColumn("n_tokens", F.size("ids").cast("long"))
    return bpe.decode(with_token_counts, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    return simhash.find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


@_with_staging_cleanup
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of removed repeats and a digest of the remaining bytes."""
    return repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project quantized vectors onto the top 32 principal components, scaled to unit variance."""
    vectors = quantize(
        read_table(spark, data_dir, "embeddings"), WHITENING_SCALE, WHITENING_OFFSET
    )
    model = whitening.fit(vectors, COMPONENTS)
    whitened = materialize(model.apply(vectors))
    explained_variance = F.lit(model.explained.tolist()).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("col").alias("whitened"),
        F.get(explained_variance, "pos").alias("explained"),
        F.lit(whitening.identity_error(whitened)).alias("identity_error"),
    )


BEST_SCORING_EMBEDDINGS_SQL = """
WITH whole AS (
    SELECT vec_id, [floor(256 * entry::DOUBLE) FOR entry IN embedding] AS entries
    FROM embeddings
    WHERE len(embedding) = len([entry FOR entry IN embedding IF isfinite(entry)])
), scored AS (
    SELECT asked.vec_id AS query_id, found.vec_id,
           list_inner_product(asked.entries, found.entries)::BIGINT AS score
    FROM whole AS asked JOIN whole AS found ON asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""


def best_scoring_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner products for each quantized vector with an id divisible by 50."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), SEARCH_SCALE)
    return exact_search.search_top_k(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), 5
    )
