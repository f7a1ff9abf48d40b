"""DuckDB reference SQL for `queries.quality`."""

from cardsieve.queries.shared_sql import (
    RECORD_FIELDS_SQL,
    FINGERPRINT,
    STAGED_CTE,
    PCA_FIELDS_SQL,
    content_hash,
    expand_template,
    trimmed,
)
from cardsieve.schemas import NUMERIC_FIELDS

_NON_NULL_NUMERIC_COUNT = f"list_count([{expand_template('@', NUMERIC_FIELDS)}])"

VALIDATION_SPLIT = f"""
WITH {STAGED_CTE}, flagged AS (
    SELECT row_id, row_id > min(row_id) OVER (PARTITION BY cells) AS is_duplicate,
        {_NON_NULL_NUMERIC_COUNT} < 30 AS not_numeric,
        is_fraud IN (0, 1) IS NOT TRUE AS bad_label, (time < 0) IS TRUE AS negative_time,
        (amount < 0) IS TRUE AS negative_amount
    FROM landed
)
SELECT *, NOT (is_duplicate OR not_numeric OR bad_label OR negative_time OR negative_amount) AS valid FROM flagged
"""

VALIDATION_SUMMARY = f"""
SELECT count(*) AS total_rows, count(*) FILTER (valid) AS valid_rows, count(*) FILTER (NOT valid) AS invalid_rows,
    count(*) FILTER (is_duplicate) AS duplicates, count(*) FILTER (not_numeric) AS type_errors,
    count(*) FILTER (bad_label) AS bad_labels, count(*) FILTER (negative_time OR negative_amount) AS negative_values,
    '' AS missing_columns, 'created_at,memo,row_id,user_id' AS unexpected_columns
FROM ({VALIDATION_SPLIT})
"""

CONSTRAINT_VIOLATIONS = f"""
WITH {STAGED_CTE}, checked AS (
    SELECT *, list_filter([
        CASE WHEN list_count(if(target = 'raw', cells, [cells[1], cells[30], cells[31]])) < if(target = 'raw', 31, 3)
            THEN 'not_null' END,
        CASE WHEN list_count([{RECORD_FIELDS_SQL}]) < list_count(cells) THEN 'not_numeric' END,
        CASE WHEN amount < 0 THEN 'amount_check' END,
        CASE WHEN is_fraud NOT IN (0, 1) THEN 'label_check' END,
        CASE WHEN target = 'processed' AND time < 0 THEN 'time_check' END,
        CASE WHEN target = 'raw' AND amount IS NOT NULL AND cents IS NULL THEN 'amount_precision' END
    ], lambda rule: rule IS NOT NULL) AS broken
    FROM (SELECT *, unnest(['raw', 'processed']) AS target FROM landed)
)
SELECT row_id, target, unnest(broken) AS violation FROM checked
UNION ALL
SELECT row_id, target, 'unique_record' FROM checked WHERE len(broken) = 0
QUALIFY row_id > min(row_id)
    OVER (PARTITION BY target, time, {PCA_FIELDS_SQL}, if(target = 'raw', cents::DOUBLE, amount), is_fraud)
"""

CLEAN_TABLE = f"""
WITH {STAGED_CTE}
SELECT min(row_id) AS row_id, {RECORD_FIELDS_SQL}, user_id, {trimmed("created_at")} AS created_at, {trimmed("memo")} AS memo
FROM landed WHERE list_count([{RECORD_FIELDS_SQL}]) = 31 GROUP BY ALL
"""

FILL_AND_FILTER_LABELS = f"""
WITH {STAGED_CTE}
SELECT row_id, {expand_template("coalesce(@, 0) AS @", NUMERIC_FIELDS)}, is_fraud::SMALLINT AS is_fraud, user_id,
    coalesce(created_at, '') AS created_at, coalesce(memo, '') AS memo, (30 - {_NON_NULL_NUMERIC_COUNT})::INT AS filled_cells
FROM landed WHERE landed.is_fraud IN (0, 1)
"""

TRANSACTION_HASHES = f"WITH {STAGED_CTE} SELECT row_id, {content_hash()} AS transaction_hash, {FINGERPRINT} AS fingerprint FROM landed"
