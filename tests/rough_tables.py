"""Generate small edge-case tables. All values, including corrupted text, are synthetic test data.

The data is skewed: one visitor and one product each account for a third of the events. Timestamps
are aligned so that gaps of exactly 30 minutes, one hour, one day and one week all occur.
"""

import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clickloom import schemas
from clickloom.functions.time import DAY_MS, HOUR_MS, MINUTE_MS, epoch_ms

SCHEMAS = {
    "activity_events": schemas.EVENTS,
    "weblog_lines": schemas.LOG_LINES,
    "weblog_messages": schemas.RECORDED_MESSAGES,
    "activity_archive": schemas.ARCHIVE,
    "product_lines": schemas.LIST_LINES,
    "referrer_lines": schemas.LIST_LINES,
}

START_MS = epoch_ms(date(2024, 1, 29))
BUSY_VISITOR = "Visitor-busy"
HOT_PRODUCT = "Acme,Soap"

# U+FF5E sorts before U+1F600 as UTF-8 bytes, but after it as UTF-16.
PRODUCTS = [
    *(f"Brand{n % 4},Item {n}" for n in range(14)),
    *("", "no comma", ",", 'Kühl,"Gum, Mint"', "acme,soap ", "～", "\U0001f600"),
]
VISITORS = [*(f"Visitor-{n}" for n in range(40)), "", "-"]
REFERRERS = [
    *["Internal"] * 5,
    "Search",
    "Search",
    "Mail",
    "Feed",
    "internal",
    "",
    "a\tb\r\nc",
]
ACTIONS = [
    *["page_view"] * 6,
    *["add_to_cart", "purchase"] * 2,
    "pageview",
    "PURCHASE",
    "",
]
PAGES = ["Page-0", "Page-1", "Page-2", "Page-3", "", " "]
EDGE_CASE_TIMESTAMPS = [
    *(0, -1, -HOUR_MS - 1, 2**63 - 1, -(2**63), START_MS * 1000, START_MS // 1000),
    *(
        epoch_ms(date(year, 1, 1)) + d
        for year in (1900, 2000, 2100, 9999)
        for d in (-1, 0)
    ),
    epoch_ms(date(1582, 10, 10)),
    epoch_ms(date(1969, 12, 31)) + 5 * HOUR_MS,
]
MALFORMED_TIMESTAMPS = [
    "",
    "x",
    "1.5",
    " 12 ",
    "+",
    "9223372036854775808",
    "１２",
    "1e3",
    "12\r",
]


def write_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all tables as Parquet and return the directory path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _random_text_fields(rng: random.Random) -> list[str]:
    visitor = BUSY_VISITOR if rng.random() < 1 / 3 else rng.choice(VISITORS)
    product_index = (
        VISITORS.index(visitor) // 2 + rng.randrange(2) if visitor in VISITORS else None
    )
    product = (
        rng.choice(PRODUCTS)
        if product_index is None
        else PRODUCTS[product_index % len(PRODUCTS)]
    )
    return [
        rng.choice(REFERRERS),
        rng.choice(ACTIONS),
        rng.choice(PAGES),
        rng.choice(PAGES),
        visitor,
        HOT_PRODUCT if rng.random() < 1 / 3 else product,
    ]


def _random_timestamp(rng: random.Random, start_ms: int, num_steps: int) -> int:
    return (
        start_ms
        + rng.randrange(num_steps) * 30 * MINUTE_MS
        + rng.choice([0, 0, 0, 1, -1, 70_000])
    )


def events(rng: random.Random) -> list[tuple]:
    rows = []
    for event_id in rng.sample(range(-50, 10_000), 2400):
        day = rng.choice([0, 1, 2, 7, 8, 14, 20, 30, 31, 31, 31, 32, 36, 62])
        is_edge_case = rng.random() < 0.03
        ts_ms = (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if is_edge_case
            else _random_timestamp(rng, START_MS + day * DAY_MS, 6)
        )
        values = [
            None if rng.random() < 0.03 else v
            for v in (ts_ms, *_random_text_fields(rng))
        ]
        rows += [(event_id, *values)] * (2 if rng.random() < 0.05 else 1)
    for visitor, count, step_ms in (("just-fast", 30, 2068), ("just-slow", 31, 2069)):
        for n in range(count):
            fields = ("Feed", "page_view", " ", "Page-0", visitor, HOT_PRODUCT)
            rows.append((len(rows) + 10_000, START_MS + 45_000 + n * step_ms, *fields))
    rows += [
        (
            20_000,
            START_MS,
            "Mail",
            "add_to_cart",
            " ",
            "Page-1",
            "Visitor-1",
            HOT_PRODUCT,
        )
    ] * 300
    rng.shuffle(rows)
    return rows


def _random_log_line(
    rng: random.Random, ts_ms: int, visitor_first: bool = False
) -> str:
    fields = [field.replace("\t", " ") for field in _random_text_fields(rng)]
    if visitor_first:
        fields[3], fields[4] = fields[4], fields[3]
    raw_ts = str(ts_ms)
    if rng.random() < 0.08:
        raw_ts = rng.choice(
            [
                *MALFORMED_TIMESTAMPS,
                f"+{raw_ts}",
                f"000000000{raw_ts}",
                *map(str, EDGE_CASE_TIMESTAMPS[:7]),
            ]
        )
    line = "\t".join([raw_ts, *fields])
    if rng.random() < 0.08:
        malformed_lines = [
            "",
            "\t",
            "\t" * 6,
            line[:30],
            f"{line}\tmore",
            f"{line}\t\t",
            f"\t{line}",
        ]
        return rng.choice(malformed_lines)
    return line


def generate_log_lines(rng: random.Random) -> list[tuple]:
    line_counts = {"web-0": 300, "web 1/ü=%": 150, "old": 150, "": 30, "_retry": 30}
    rows = []
    for file_name, num_lines in line_counts.items():
        for n in range(num_lines):
            ts_ms = _random_timestamp(
                rng, START_MS + rng.choice([0, 1, 2, 31]) * DAY_MS, 4
            )
            rows.append(
                (file_name, 3 * n, _random_log_line(rng, ts_ms, file_name == "old"))
            )
    rows += [("web-0 again", *row[1:]) for row in rows[:120]]
    mixed_layout_lines = [
        "1\tr\tpageview\t \tVisitor-1\tPage-1\tp",
        "1\tr\tpurchase\t \tPage-1\tVisitor-2\tp",
    ]
    return [
        *rows,
        *(("tie", n, line) for n, line in enumerate(mixed_layout_lines)),
        ("junk", 0, "junk"),
    ]


def messages(rng: random.Random) -> list[tuple]:
    next_offset = {
        ("weblogs-text", 0): 95,
        ("weblogs-text", 10): 2**40,
        ("", 0): 0,
        ("~a/b=c", 1): 7,
    }
    invalid_utf8 = [b"\xe9\n", b"\xe2\x82\n", b"\xed\xa0\x80"]
    line_endings = [*[b"\n"] * 8, b"", b"\r\n", b"\n\n", b"\r", *invalid_utf8]
    rows, lines = [], []
    for hours, batch_no in ((0, -3), (4, 0), (5, 9), (9, 10)):
        for _ in range(220):
            topic, partition = rng.choice(
                list(next_offset)[: 2 if batch_no == 9 else 4]
            )
            lateness_ms = rng.choice([0, 0, 0, 0, 1, 3, 4]) * HOUR_MS
            new_line = _random_log_line(
                rng, _random_timestamp(rng, START_MS + hours * HOUR_MS - lateness_ms, 4)
            )
            lines.append(
                rng.choice(lines) if lines and rng.random() < 0.1 else new_line
            )
            payload = (
                None
                if rng.random() < 0.02
                else lines[-1].encode() + rng.choice(line_endings)
            )
            append_ms = rng.choice([None, START_MS + len(rows)])
            key = rng.choice([None, b"\x00"])
            offset = next_offset[topic, partition]
            rows.append((topic, partition, offset, append_ms, key, payload, batch_no))
            next_offset[topic, partition] += rng.choice([1, 1, 1, 3])
    offset_regression_row = (
        "weblogs-text",
        0,
        3,
        None,
        None,
        f"{START_MS}\tr\tpurchase\t \tp\tv\tx".encode(),
        10,
    )
    return [*rows, offset_regression_row, ("idle", 0, 5, None, None, None, 0)]


def archive(rng: random.Random) -> list[tuple]:
    edge_case_sources = [("weblogs-text", "00"), ("", ""), (None, "0"), ("t", None)]
    sources = [*[("weblogs-text", "0")] * 4, *edge_case_sources]
    rows = []
    for write_id in range(90):
        from_offset = rng.choice([8, 16, 31, 32, 64, 95, 100, 128])
        until_offset = max(
            from_offset + rng.choice([-9, -1, 0, 1, 5, 16, 32, 33, 70]), 0
        )
        offset_range = [str(from_offset), str(until_offset)]
        if rng.random() < 0.2:
            i = rng.randrange(2)
            malformed_offsets = [
                None,
                "",
                "-1",
                "1" * 19,
                f"00{offset_range[i]}",
                f"{offset_range[i]}\n",
            ]
            offset_range[i] = rng.choice(malformed_offsets)
        source = rng.choice(sources)
        for _ in range(rng.choice([1, 3, 12])):
            hour_ms = (
                START_MS
                + rng.choice([-49, -48, -47, -1, 0] if write_id < 88 else [-47])
                * HOUR_MS
            )
            row = (
                write_id // 2,
                hour_ms,
                *_random_text_fields(rng),
                *source,
                *offset_range,
            )
            rows += [row] * rng.choice([1, 2])
    full_range_lineage = ("wide", "0", "0", "9" * 18)
    rows.append((20, -HOUR_MS, *_random_text_fields(rng), *full_range_lineage))
    for write_id in (19, 20, 21):
        offset_range = [str(write_id), str(write_id + 1)]
        rows.append(
            (write_id, 0, *_random_text_fields(rng), "wide", "0", *offset_range)
        )
    return rows


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    products = [
        *PRODUCTS[3:],
        HOT_PRODUCT,
        HOT_PRODUCT,
        "Unseen,Thing",
        "two\rlines",
        "ends\r",
        "",
    ]
    referrers = ["Search", "Mail", "Search", "", "Internal"]
    return write_tables(
        data_dir,
        activity_events=events(rng),
        weblog_lines=generate_log_lines(rng),
        weblog_messages=messages(rng),
        activity_archive=archive(rng),
        product_lines=rng.sample(
            [(7 * n - 9, line) for n, line in enumerate(products)], len(products)
        ),
        referrer_lines=list(enumerate(referrers)),
    )
