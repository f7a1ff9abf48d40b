"""DuckDB SQL equivalents of the queries in `queries.ingestion`."""

from cardsieve.queries.shared_sql import (
    EXPORT_LINES_CTE,
    RECORD_FIELDS_SQL,
    MESSAGES_CTE,
    WIRE_FIELDS_SQL,
    content_hash,
    utc_date,
    parse_integer,
    number,
    trimmed,
)
from cardsieve.schemas import WIRE_TO_STORAGE_NAMES

CSV_HEADER_CHECK = f"""
WITH {EXPORT_LINES_CTE}, files AS (
    SELECT file_id, count(*) FILTER (line_no > 1 AND line <> '') AS data_lines FROM csv_lines GROUP BY file_id
)
SELECT file_id,
    coalesce(array_to_string(list_filter({WIRE_FIELDS_SQL}, lambda name: name NOT IN coalesce(names, [])), ','),
        '') AS missing_columns,
    coalesce(array_to_string(list_sort(list_distinct(list_filter(names, lambda name: name NOT IN {WIRE_FIELDS_SQL}))), ','),
        '')
        AS unexpected_columns,
    coalesce(accepted, false) AS accepted, coalesce(readable, false) AS accepted_after_trim, data_lines
FROM files LEFT JOIN headers USING (file_id)
"""


def _cell(name: str, header_column: str = "names") -> str:
    return f"(CASE WHEN NOT malformed THEN cells[list_position({header_column}, '{name}')] END)"


_TYPED_CELLS = ", ".join(
    f"{number(_cell(wire_name, 'trimmed_names'))} AS {storage_name}"
    for wire_name, storage_name in WIRE_TO_STORAGE_NAMES.items()
)

CSV_TYPED_SCAN = f"""
WITH {EXPORT_LINES_CTE}
SELECT file_id, line_no, malformed, {_TYPED_CELLS}, {parse_integer(_cell("user_id", "trimmed_names"))} AS user_id,
    nullif({_cell("created_at", "trimmed_names")}, '') AS created_at
FROM data_lines WHERE readable
"""


def _is_missing_or_non_negative(name: str) -> str:
    return f"(coalesce({trimmed(_cell(name))}, '') IN ('', 'NaN') OR {number(_cell(name))} >= 0)"


PUBLISH_CSV_TO_TOPIC = f"""
WITH {EXPORT_LINES_CTE}, checked AS (
    SELECT *, CASE WHEN accepted IS NOT TRUE THEN 'file_refused'
        WHEN {_is_missing_or_non_negative("Time")} AND {_is_missing_or_non_negative("Amount")} AND trunc({number(_cell("Class"))}) IN (0, 1) THEN 'sent'
        ELSE 'skipped' END AS status
    FROM data_lines
)
SELECT file_id, line_no, status,
    CASE WHEN status = 'sent' THEN {number(_cell("Time"))} END AS time,
    CASE WHEN status = 'sent' THEN {number(_cell("Amount"))} END AS amount,
    CASE WHEN status = 'sent' THEN {number(_cell("Class"))} END AS label,
    CASE WHEN status = 'sent' THEN list_unique(names) END::INT AS key_count
FROM checked
"""

DECODE_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT partition_id, msg_offset, body IS NOT NULL AS is_object, {RECORD_FIELDS_SQL}, user_id,
    CASE WHEN is_object THEN coalesce(array_to_string(missing, ','), '') END AS missing_keys,
    CASE WHEN is_object THEN coalesce(array_to_string(list_sort(list_distinct(
        list_filter(json_keys(body), lambda name: name NOT IN {WIRE_FIELDS_SQL} AND name <> 'user_id'))), ','),
        '') END AS extra_keys
FROM messages
"""

VALIDATE_MESSAGES = f"""
WITH {MESSAGES_CTE}, checked AS (
    SELECT partition_id, msg_offset, CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN len(missing) > 0 THEN 'missing_fields'
        WHEN time IS NULL AND (body ->> 'Time') IS DISTINCT FROM 'NaN' THEN 'type_error'
        WHEN time < 0 THEN 'negative_time'
        WHEN amount IS NULL AND (body ->> 'Amount') IS DISTINCT FROM 'NaN' THEN 'type_error'
        WHEN amount < 0 THEN 'negative_amount'
        WHEN is_fraud IS NULL THEN 'type_error'
        WHEN trunc(is_fraud) NOT IN (0, 1) THEN 'bad_class' END AS reason
    FROM messages
)
SELECT partition_id, msg_offset, reason IS NULL AS valid, reason FROM checked
"""

TOPIC_OFFSET_AUDIT = """
WITH messages AS (
    SELECT partition_id, msg_offset, epoch_us(published_at) AS published, count(*) AS copies FROM topic_messages
        GROUP BY ALL
), compared AS (
    SELECT *, lag(msg_offset) OVER by_offset AS previous, (max(published) OVER by_offset - published) / 1e6 AS lateness
    FROM messages WINDOW by_offset AS (PARTITION BY partition_id ORDER BY msg_offset)
)
SELECT partition_id, sum(copies)::BIGINT AS deliveries, count(*) AS messages, sum(copies - 1)::BIGINT AS redeliveries,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
    count(*) FILTER (msg_offset > previous + 1) AS gaps,
    count(*) FILTER (lateness > 0) AS late_messages, max(lateness) AS max_lateness_seconds
FROM compared GROUP BY partition_id
"""

INGEST_TOPIC_TO_RAW = f"WITH {MESSAGES_CTE} SELECT * FROM first_copies ANTI JOIN raw_transactions USING ({RECORD_FIELDS_SQL})"

INGEST_RESUME_AFTER_STOP = f"""
WITH {MESSAGES_CTE}
SELECT partition_id, count(*) AS messages, count(*) FILTER (storable) AS accepted,
    count(*) FILTER (NOT storable) AS rejected,
    max(msg_offset) + 1 AS next_offset, (SELECT count(*) FROM first_copies) AS table_rows
FROM judged GROUP BY partition_id
"""

STREAM_DEDUP_RECORDS = f"""
WITH {MESSAGES_CTE}
SELECT DISTINCT {content_hash()} AS transaction_hash, time, amount, is_fraud::SMALLINT AS is_fraud FROM judged
    WHERE usable
"""

STREAM_REJECT_RATES = f"""
WITH {MESSAGES_CTE}
SELECT {utc_date("published_at")} AS day, partition_id, count(*) AS messages, count(*) FILTER (body IS NULL) AS malformed,
    count(*) FILTER (len(missing) > 0) AS incomplete,
    count(*) FILTER (NOT usable) - malformed - incomplete AS bad_values,
    count(*) FILTER (NOT usable) / count(*) AS reject_rate
FROM judged GROUP BY 1, 2
"""
