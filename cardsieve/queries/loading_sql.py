"""DuckDB SQL equivalents of the queries in `queries.loading`."""

from cardsieve.queries import shared_sql as sql
from cardsieve.queries.ingestion_sql import PUBLISH_CSV_TO_TOPIC
from cardsieve.queries.shared_sql import (
    RECORD_FIELDS_SQL,
    PCA_FIELDS_SQL,
    expand_template,
    number,
)
from cardsieve.schemas import NUMERIC_FIELDS, RECORD_FIELDS, WIRE_TO_STORAGE_NAMES

_HAS_NAN = expand_template(sql.is_nan("@"), NUMERIC_FIELDS[:-1], " OR ")
_ZERO_FILLED_COLUMNS = expand_template(
    f"if({sql.is_nan('@')}, 0, @)::DOUBLE AS @", NUMERIC_FIELDS
)
_RECORD_MATCH_CONDITION = expand_template(
    "other.@::DOUBLE = own.@::DOUBLE", RECORD_FIELDS, " AND "
)

APPEND_STAGED_TO_RAW = f"""
WITH {sql.STAGED_CTE}, candidates AS (
    SELECT row_id, time, {PCA_FIELDS_SQL}, cents AS amount, is_fraud FROM landed l
    WHERE list_count([{expand_template("l.@", RECORD_FIELDS)}]) = 31 AND is_fraud IN (0, 1) AND l.amount >= 0 AND cents IS NOT NULL
), decided AS (
    SELECT row_id, amount, CASE
        WHEN EXISTS (FROM raw_transactions other WHERE {_RECORD_MATCH_CONDITION}) THEN 'already_present'
        WHEN row_id > min(row_id) OVER (PARTITION BY {RECORD_FIELDS_SQL}) THEN 'duplicate' ELSE 'inserted' END AS status
    FROM candidates own
)
SELECT row_id, coalesce(status, 'rejected') AS status,
    CASE WHEN status = 'inserted' THEN decided.amount END AS stored_amount
FROM staged_transactions LEFT JOIN decided USING (row_id)
"""

_COLUMNS_IF_INSERTED = expand_template(
    "CASE WHEN status = 'inserted' THEN @ END AS @",
    ("transaction_hash", "time", "amount", "is_fraud", "user_id", "created_at"),
)

PROCESS_RAW_STRICT = f"""
WITH checked AS (
    SELECT * REPLACE (amount::DOUBLE AS amount), {sql.content_hash()} AS transaction_hash,
        CASE WHEN {_HAS_NAN} THEN 'not_a_number' WHEN time < 0 THEN 'negative_time' END AS reason
    FROM raw_transactions
), decided AS (
    SELECT *, CASE WHEN reason IS NOT NULL THEN 'rejected'
        WHEN transaction_hash IN (SELECT transaction_hash FROM processed_transactions) THEN 'already_present'
        ELSE 'inserted' END AS status
    FROM checked
)
SELECT id AS raw_id, status, reason, {_COLUMNS_IF_INSERTED} FROM decided
"""

PROCESS_RAW_LENIENT = f"""
WITH filled AS (
    SELECT * REPLACE ({_ZERO_FILLED_COLUMNS}) FROM raw_transactions
), kept AS (
    SELECT * FROM filled QUALIFY row_number() OVER (PARTITION BY {RECORD_FIELDS_SQL} ORDER BY created_at, id) = 1
)
SELECT id, {sql.FINGERPRINT} AS transaction_hash, time, amount, is_fraud,
    {sql.row_features(weekday=f"dayofweek({sql.to_utc('created_at')})")}, {sql.history_features(applies="true")}
FROM kept
"""


def _cell(name: str) -> str:
    return f"cells[list_position(names, '{name}')]"


_STORABLE_LINES_CTES = f"""{sql.EXPORT_LINES_CTE}, typed AS (
    SELECT file_id, line_no, {", ".join(f"{number(_cell(wire_name))} AS {storage_name}" for wire_name, storage_name in WIRE_TO_STORAGE_NAMES.items())},
        {sql.parse_amount(_cell("Amount"))} AS cents, {sql.parse_integer(_cell("user_id"))} AS user_id,
        coalesce({sql.parse_timestamp(_cell("created_at"))}, TIMESTAMPTZ '2024-02-05 00:00:00+00') AS created_at
    FROM data_lines WHERE accepted AND NOT malformed
), storable AS (
    SELECT * FROM typed
    WHERE list_count([{RECORD_FIELDS_SQL}]) = 31 AND time >= 0 AND amount >= 0 AND is_fraud IN (0, 1) AND cents IS NOT NULL
)"""

CSV_TO_FEATURE_STORE = f"""
WITH {_STORABLE_LINES_CTES}, arrived AS (
    SELECT * FROM storable
    QUALIFY row_number() OVER (PARTITION BY time, {PCA_FIELDS_SQL}, cents, is_fraud ORDER BY file_id, line_no) = 1
)
SELECT file_id, line_no, {sql.content_hash()} AS transaction_hash, time, amount, is_fraud, user_id, created_at,
    {sql.row_features()}, {sql.history_features("created_at, file_id, line_no")}
FROM (SELECT * REPLACE (cents::DOUBLE AS amount, is_fraud::SMALLINT AS is_fraud) FROM arrived)
"""

CHAIN_STAGE_COUNTS = f"""
WITH {_STORABLE_LINES_CTES}, totals AS (
    SELECT count(*) AS lines, count(*) FILTER (status = 'sent') AS sent, (SELECT count(*) FROM storable) AS fit,
        (SELECT count(DISTINCT (time, {PCA_FIELDS_SQL}, cents, is_fraud)) FROM storable) AS records
    FROM ({PUBLISH_CSV_TO_TOPIC})
)
SELECT unnest(['publish', 'ingest', 'process', 'features']) AS stage,
    unnest([lines, sent, records, records]) AS rows_read, unnest([sent, records, records, records]) AS rows_written,
    unnest([0, fit - records, 0, 0]) AS rows_skipped, unnest([lines - sent, sent - fit, 0, 0]) AS rows_rejected
FROM totals
"""

DATABASE_EXPORT_AND_SCAN = f"SELECT *, hour({sql.to_utc('created_at')})::SMALLINT AS transaction_hour FROM processed_transactions"

LAYER_RECONCILIATION = f"""
WITH placed AS (
    SELECT *, CASE WHEN {_HAS_NAN} OR time < 0 THEN 'invalid'
        WHEN EXISTS (FROM processed_transactions other WHERE {_RECORD_MATCH_CONDITION}) THEN 'processed'
            ELSE 'pending' END AS state
    FROM raw_transactions own
)
SELECT {sql.utc_date("created_at")} AS day, count(*) AS raw_rows,
    {expand_template("count(*) FILTER (state = '@') AS @_rows", ("invalid", "processed", "pending"))},
    coalesce(sum(amount) FILTER (state = 'pending'), 0)::DECIMAL(22, 2) AS pending_amount,
    min(created_at) FILTER (state = 'pending') AS oldest_pending_at
FROM placed GROUP BY 1
"""

TABLE_ROW_COUNTS = expand_template(
    """SELECT '@' AS table_name, count(*) AS row_count, count(*) FILTER (created_at IS NULL) AS undated_rows,
        min(created_at) AS first_created_at, max(created_at) AS last_created_at FROM @""",
    ("raw_transactions", "processed_transactions", "model_registry", "inference_logs"),
    " UNION ALL ",
)

ORDERED_PREVIEW = " UNION ALL ".join(
    f"""SELECT '{name}' AS ordering, (row_number() OVER (ORDER BY {order_by}))::INT AS row_no,
        id, user_id, created_at, transaction_hash, amount, is_fraud FROM processed_transactions QUALIFY row_no <= 10"""
    for name, order_by in (
        ("by_id", "id"),
        ("by_user_time", "user_id NULLS LAST, created_at NULLS LAST, id"),
    )
)
