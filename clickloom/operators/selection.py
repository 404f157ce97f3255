"""Filter wide rows by key at scan time, so that only the key columns are shuffled.

The keys are joined with the rows' positions in their Parquet files, and the matches are encoded as
one bitmap per 32,768-row chunk of a file. The scan then tests one bit per row, regardless of the
number of keys. Bitmaps are broadcast in bounded batches, each reading only the files it covers.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clickloom.operators.ranking import with_row_index
from clickloom.operators.skew import LookupTable
from clickloom.session import materialize, materialize_with_metrics, new_scratch_path

# Spark config key and default. A bitmap is 4 KB, so a batch is 32 MB and covers 268 million rows.
BITMAPS_PER_BATCH_CONF = ("spark.clickloom.bitmapsPerLot", "8192")

_CHUNK_BITS = 15
_CHUNK_KEY = ["file", "chunk"]


def _is_parquet_scan(df: DataFrame) -> bool:
    """Return whether `df` is a deterministic Parquet scan with only projections and filters."""
    node = plan = df._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    is_parquet = (
        node.nodeName() == "LogicalRelation" and node.relation().toString() == "parquet"
    )
    return is_parquet and plan.deterministic()


def _batch_predicate(start: Row | None, end: Row | None) -> Column:
    """Match chunks in [`start`, `end`). The `file`-only conditions let Spark prune other batches' files."""
    file = F.col("file")
    chunk = F.col("chunk")
    predicate = F.lit(True)
    if start:
        predicate &= (file >= start.file) & (
            (file > start.file) | (chunk >= start.chunk)
        )
    if end:
        predicate &= (file <= end.file) & ((file < end.file) | (chunk < end.chunk))
    return predicate


@dataclass(frozen=True)
class RowSelection:
    """A table's rows with their file positions, and bitmaps marking the selected rows."""

    located: DataFrame
    bitmaps: DataFrame
    lots: list[Column]

    @classmethod
    def of(cls, df: DataFrame, keys: LookupTable) -> Self:
        """Mark the rows of `df` that match a row of `keys` on all key columns.

        `df` is materialized first unless it is a direct Parquet scan.
        """
        df = df if _is_parquet_scan(df) else materialize(df)
        metadata = df.metadataColumn("_metadata")
        key_columns = keys.table.columns
        rows_with_position = df.select(
            F.struct("*").alias("row"),
            metadata["file_path"].alias("file"),
            F.shiftright(metadata["row_index"], _CHUNK_BITS).alias("chunk"),
            (metadata["row_index"] % (1 << _CHUNK_BITS)).alias("bit"),
        )
        key_aliases = [f"key_{i}" for i in range(len(key_columns))]
        key_positions = rows_with_position.select(
            *(F.col("row")[name] for name in key_columns), *_CHUNK_KEY, "bit"
        )
        matches = keys.renamed(*key_aliases).join(
            key_positions.toDF(*key_aliases, *_CHUNK_KEY, "bit"), key_aliases, "semi"
        )
        bitmaps, metrics = materialize_with_metrics(
            matches.groupBy(*_CHUNK_KEY).agg(
                F.bitmap_construct_agg("bit").alias("bitmap")
            ),
            bitmaps=F.count("*"),
        )
        batch_size, boundaries = (
            int(df.sparkSession.conf.get(*BITMAPS_PER_BATCH_CONF)),
            [],
        )
        if metrics["bitmaps"] > batch_size:
            batch_starts = with_row_index(
                bitmaps.select(*_CHUNK_KEY), *_CHUNK_KEY
            ).filter(F.col("idx") % batch_size == 0)
            boundaries = batch_starts.orderBy("idx").collect()[1:]
        return cls(
            rows_with_position,
            bitmaps,
            [
                _batch_predicate(*bounds)
                for bounds in pairwise([None, *boundaries, None])
            ],
        )

    def marked(self) -> DataFrame:
        return self._scan(1)

    def unmarked(self) -> DataFrame:
        return self._scan(0)

    def _scan(self, bit_value: int) -> DataFrame:
        """Scan all batches, writing out all but the last in sequence so only one is broadcast at a time."""
        *earlier_batches, last_batch = (
            self._scan_lot(predicate, bit_value) for predicate in self.lots
        )
        if not earlier_batches:
            return last_batch
        scratch_path = new_scratch_path(last_batch.sparkSession, "selection")
        for batch in earlier_batches:
            batch.write.mode("append").parquet(scratch_path)
        return (
            last_batch.sparkSession.read.schema(last_batch.schema)
            .parquet(scratch_path)
            .union(last_batch)
        )

    def _scan_lot(self, predicate: Column, bit_value: int) -> DataFrame:
        byte = F.substring("bitmap", (F.shiftright("bit", 3) + 1).cast("int"), 1)
        bit = F.bit_get(
            F.conv(F.hex(byte), 16, 10).cast("int"), (F.col("bit") % 8).cast("int")
        )
        joined = self.located.filter(predicate).join(
            F.broadcast(self.bitmaps.filter(predicate)), _CHUNK_KEY, "left"
        )
        return joined.filter(F.coalesce(bit, F.lit(0)) == bit_value).select("row.*")
