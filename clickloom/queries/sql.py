"""SQL expressions and CTEs (WITH clauses) shared by the reference queries."""

COUNTS_SQL = """
    count(*) FILTER (action = 'purchase') AS purchase_count,
    count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
    count(*) FILTER (action = 'page_view') AS page_view_count"""

UNIQUE_VISITORS = "count(DISTINCT visitor) AS unique_visitors"
TEXT_FIELDS = "referrer, action, prev_page, page, visitor, product"
HOUR = "ts_ms // 3600000 * 3600000"
VALID_TIME_RANGE = (
    "ts_ms >= epoch_ms(DATE '2000-01-01') AND ts_ms < epoch_ms(DATE '2100-01-01')"
)


def ms_to_date(ms: str) -> str:
    return f"""CASE WHEN {ms} >= epoch_ms(DATE '1900-01-01') AND {ms} < epoch_ms(DATE '9999-01-01')
                    THEN epoch_ms({ms})::DATE END"""


def add_month(day: str) -> str:
    shifted_date = f"({day} + INTERVAL 1 MONTH)::DATE"
    return f"CASE WHEN {day} = last_day({day}) THEN last_day({shifted_date}) ELSE {shifted_date} END"


def build_decode_ctes(source: str) -> str:
    """Build the `parsed` (all rows) and `activity` (valid rows) CTEs.

    `source` must have a `line` column.
    """
    return f"""
    fields AS (
        SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []
                       ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
        FROM {source}
    ), parsed AS (
        SELECT *, len(f) AS field_count,
               CASE WHEN len(f) = 7 AND regexp_full_match(f[1], '[+-]?[0-9]+')
                    THEN try_cast(f[1] AS BIGINT) END AS ts_ms,
               f[2] AS referrer, f[3] AS action, f[4] AS prev_page,
               f[5] AS page, f[6] AS visitor, f[7] AS product
        FROM fields
    ), activity AS (
        SELECT *, {HOUR} AS timestamp_hour FROM parsed WHERE ts_ms IS NOT NULL
    )"""


DECODED_LINES = build_decode_ctes("weblog_lines")

# Split on embedded CR or LF to match how a text reader parses the lines once written to files.
DECODED_FILE_LINES = build_decode_ctes(
    r"(SELECT unnest(regexp_split_to_array(line, '\r\n|\r|\n')) AS line FROM weblog_lines)"
)

# Regex patterns for hex-encoded bytes: a valid UTF-8 character and a truncated or invalid sequence.
_CONTINUATION_BYTE = "[89AB]."
_THREE_BYTE_START = f"(?:E0[AB].|E[1-9ABCEF]{_CONTINUATION_BYTE}|ED[89].)"
_FOUR_BYTE_START = f"(?:F0[9AB].|F[1-3]{_CONTINUATION_BYTE}|F48.)"
_VALID_UTF8_CHAR = f"[0-7].|(?:C[2-9A-F]|D.){_CONTINUATION_BYTE}|{_THREE_BYTE_START}{_CONTINUATION_BYTE}|{_FOUR_BYTE_START}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
_INVALID_UTF8_SEQUENCE = (
    f"{_THREE_BYTE_START}|{_FOUR_BYTE_START}(?:{_CONTINUATION_BYTE})?|.."
)

DECODED_MESSAGES = rf"""
    message_lines AS (
        SELECT *, regexp_replace(
            coalesce(try(decode(payload)), decode(unhex(array_to_string(
                [CASE WHEN regexp_full_match(piece, '{_VALID_UTF8_CHAR}') THEN piece ELSE 'EFBFBD' END
                 FOR piece IN regexp_extract_all(hex(payload), '{_VALID_UTF8_CHAR}|{_INVALID_UTF8_SEQUENCE}')], '')))),
            '\r?\n\z', '') AS line
        FROM weblog_messages
    ), {build_decode_ctes("message_lines")}"""

DATED_EVENTS = f"""
    dated AS (
        SELECT *, {ms_to_date("ts_ms")} AS day, {HOUR} AS timestamp_hour
        FROM activity_events WHERE {VALID_TIME_RANGE}
    )"""

# `events` CTE: deduplicated events with a valid timestamp and a non-null visitor.
VISITOR_EVENTS = f"""
    {DATED_EVENTS}, events AS (SELECT DISTINCT * FROM dated WHERE visitor IS NOT NULL)"""

VISITOR_WINDOW = "PARTITION BY visitor ORDER BY ts_ms, event_id"


def build_session_ctes(source: str, order: str = "ts_ms, event_id") -> str:
    """Build the `in_session` CTE, which sessionizes `source` with a per-visitor `session_no`."""
    return f"""
    gaps AS (
        SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY visitor ORDER BY {order}) AS gap_ms
        FROM {source}
    ), in_session AS (
        SELECT *, count(*) FILTER (gap_ms > 1800000)
                      OVER (PARTITION BY visitor ORDER BY ts_ms) AS session_no
        FROM gaps
    )"""


def offset(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '[0-9]{{1,18}}') THEN {column}::BIGINT END"


# `archive` CTE: archived rows with numeric offset bounds and a `superseded` flag.
ARCHIVE = f"""
    bounded AS (
        SELECT *, {offset("fromoffset")} AS from_offset, {offset("untiloffset")} AS until_offset
        FROM activity_archive
    ), writes AS (
        SELECT DISTINCT topic, kafkapartition, from_offset, until_offset, write_id FROM bounded
    ), archive AS (
        SELECT *, EXISTS (
            SELECT 1 FROM writes w
            WHERE w.topic = b.topic AND w.kafkapartition = b.kafkapartition
              AND w.write_id > b.write_id
              AND w.from_offset <= b.from_offset AND w.until_offset >= b.until_offset
        ) AS superseded
        FROM bounded b
    )"""

RESUME_OFFSETS = f"""
    resume AS (
        SELECT topic, kafkapartition, max({offset("untiloffset")}) AS resume_offset
        FROM activity_archive
        WHERE topic IS NOT NULL AND kafkapartition IS NOT NULL
        GROUP BY ALL HAVING resume_offset IS NOT NULL
    )"""
