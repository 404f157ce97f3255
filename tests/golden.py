"""Golden dataset: a synthetic eight-line log with results that are easy to verify by hand."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clickloom import schemas

SOAP, GUM = "Acme,Soap", 'Kühl,"Gum, Mint"'
HOUR_0, HOUR_1 = 1704067200000, 1704070800000

LINES = [
    f"1704067200000\tSearch\tpage_view\t \tPage-1\tVisitor-1\t{SOAP}",
    f"1704067260000\tInternal\tadd_to_cart\tPage-1\tPage-2\tVisitor-1\t{SOAP}",
    f"1704070799999\tDirect\tpurchase\t \tPage-3\tVisitor-2\t{SOAP}",
    f"1704070800000\tMail\tpage_view\t \tPage-1\tVisitor-1\t{SOAP}",
    f"1704070860000\tFeed\tpageview\t \tPage-4\tVisitor-3\t{GUM}",
    "1704070920000\tSearch\tpurchase",
    f"1704067320000\tOther\tpurchase\t \tPage-3\tVisitor-2\t{SOAP}",
    f"1704067320000\tOther\tpurchase\t \tPage-3\tVisitor-2\t{SOAP}",
]
BAD_TIME_LINE = f"noon\tSearch\tpurchase\t \tPage-1\tVisitor-9\t{SOAP}"

# (product, hour, purchases, add-to-carts, page views); HOURLY_SUMMARY also has unique visitors.
HOURLY_SUMMARY = Counter(
    [(SOAP, HOUR_0, 3, 1, 1, 2), (SOAP, HOUR_1, 0, 0, 1, 1), (GUM, HOUR_1, 0, 0, 0, 1)]
)
HOURLY_COUNTS = Counter(row[:5] for row in HOURLY_SUMMARY)

# Messages alternate between two Kafka partitions; the last two arrive in a second batch.
BATCHES = [range(6), range(6, 8)]
BATCH_COUNTS = Counter(
    [
        (0, SOAP, HOUR_0, 1, 1, 1),
        (0, SOAP, HOUR_1, 0, 0, 1),
        (0, GUM, HOUR_1, 0, 0, 0),
        (1, SOAP, HOUR_0, 2, 0, 0),
    ]
)


def write_log(path: Path, lines: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def deliver(directory: Path, line_numbers: range) -> None:
    """Write the given lines as messages to a new Parquet file. Line numbers wrap around `LINES`."""
    rows = [
        {
            "topic": "weblogs-text",
            "kafka_partition": n % 2,
            "kafka_offset": n // 2,
            "payload": f"{LINES[n % len(LINES)]}\n".encode(),
        }
        for n in line_numbers
    ]
    directory.mkdir(exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(schemas.MESSAGES))
    pq.write_table(table, directory / f"from-{line_numbers.start}.parquet")
