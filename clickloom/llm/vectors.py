"""Tables of `vec_id` and `embedding`: turning them into whole numbers, and into matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from clickloom.llm.corpus import Batches, deduplicate_by_id

_MAX_MAGNITUDE = float(2**62)


def quantize(vectors: DataFrame, scale: float, offset: int = 0) -> DataFrame:
    """Return `vec_id` and `embedding`, with each element x quantized to floor(scale * x) + offset.

    A vector is dropped if it is null, or if any element is null, non-finite, or greater than 2**62
    in magnitude after scaling. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Spark orders NaN above every number, and a null element makes the predicate null, so this
    # filter drops both.
    valid_df = vectors.filter(F.forall(scaled, lambda x: F.abs(x) <= _MAX_MAGNITUDE))
    quantized = F.transform(scaled, lambda x: F.floor(x) + offset)
    return valid_df.select("vec_id", quantized.alias("embedding"))


def to_integer_vectors(vectors: DataFrame) -> DataFrame:
    """Cast `vec_id` and `embedding` to longs and deduplicate by id.

    Vectors that are null or contain a null are dropped.
    """
    if not isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType):
        raise TypeError("the vectors must hold whole numbers; see `quantize`")
    non_null_df = vectors.filter(F.forall("embedding", lambda x: x.isNotNull()))
    typed_df = non_null_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<long>")
    )
    return deduplicate_by_id(typed_df, "vec_id", "embedding")


def to_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Convert embeddings to a matrix with one row per vector, zero-padding shorter vectors."""
    values = embeddings.flatten().to_numpy()
    if len(values) == len(embeddings) * dimensions:
        return values.reshape(len(embeddings), dimensions)
    padded = np.zeros((len(embeddings), dimensions), values.dtype)
    padded[np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]] = (
        values
    )
    return padded


def iter_matrices(
    batches: Batches, dimensions: int, max_rows: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (ids, embedding matrix) pairs for chunks of up to `max_rows` vectors."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            chunk = batch.slice(start, max_rows)
            yield chunk["vec_id"].to_numpy(), to_matrix(chunk["embedding"], dimensions)
