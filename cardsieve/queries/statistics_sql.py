"""DuckDB reference SQL that computes exact results for `queries.statistics`."""

from cardsieve.queries.shared_sql import (
    AMOUNT_CATEGORY,
    RECORD_FIELDS_SQL,
    STAGED_CTE,
    utc_date,
    expand_template,
    is_nan,
    to_utc,
)
from cardsieve.schemas import MODEL_INPUTS, NUMERIC_FIELDS, RECORD_FIELDS

_FRAUD_AGGREGATES = """count(*) AS total_transactions, count(*) FILTER (is_fraud = 1) AS total_fraud,
    coalesce(100 * total_fraud / nullif(total_transactions, 0), 0) AS fraud_percentage"""
_AMOUNT_AGGREGATES = "avg(amount) AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount, stddev_samp(amount) AS std_amount"

DESCRIPTIVE_STATISTICS = f"""
WITH {STAGED_CTE}
SELECT {_FRAUD_AGGREGATES}, {_AMOUNT_AGGREGATES}, coalesce(sum(31 - list_count([{RECORD_FIELDS_SQL}])), 0)::BIGINT AS missing_values,
    count(*) - count(DISTINCT [{RECORD_FIELDS_SQL}]) AS duplicate_count
FROM landed
"""

COLUMN_PROFILE = f"WITH {STAGED_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count(cells[{position}]) AS nulls,
        count(cells[{position}]) - count({name}) AS unreadable, count({name}) AS numbers,
        count(*) FILTER ({name} < 0) AS negatives,
        count(DISTINCT {name}) AS distinct_numbers, min({name}) AS min_value, max({name}) AS max_value,
        avg({name}) AS mean_value, stddev_samp({name}) AS std_value FROM landed"""
    for position, name in enumerate(RECORD_FIELDS, start=1)
)

DAILY_STATISTICS = f"""
SELECT {utc_date("created_at")} AS day, {_FRAUD_AGGREGATES}, {_AMOUNT_AGGREGATES},
    {expand_template(f"count(*) FILTER ({is_nan('@')} IS NOT FALSE)", NUMERIC_FIELDS, " + ")}
        + {expand_template("count(*) - count(@)", ("transaction_hash", "created_at", "user_id"), " + ")} AS missing_values,
    count(DISTINCT user_id) AS users
FROM processed_transactions GROUP BY 1
"""

FRAUD_RATE_BY_SEGMENT = f"""
WITH segmented AS (
    SELECT amount, is_fraud, {AMOUNT_CATEGORY} AS category,
        coalesce(strftime({to_utc("created_at")}, '%H'), 'unknown') AS clock,
        CASE WHEN created_at IS NULL THEN 'unknown' WHEN isodow({to_utc("created_at")}) > 5 THEN 'weekend'
            ELSE 'weekday' END AS kind
    FROM processed_transactions
)
SELECT coalesce(category, 'all') AS amount_category, coalesce(kind, 'all') AS day_type,
    coalesce(clock, 'all') AS hour_of_day,
    {_FRAUD_AGGREGATES}, avg(amount) AS avg_amount, sum(amount * is_fraud) AS fraud_amount
FROM segmented GROUP BY CUBE (category, kind, clock) HAVING count(*) > 0
"""

_CORRELATION_COLUMNS = [*MODEL_INPUTS, "is_fraud"]

FEATURE_CORRELATIONS = f"""
WITH cells AS (
    SELECT id, unnest({_CORRELATION_COLUMNS}) AS feature, unnest(range({len(_CORRELATION_COLUMNS)})) AS place,
        unnest([{expand_template("@::DOUBLE", _CORRELATION_COLUMNS)}]) AS value
    FROM processed_transactions
), pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, isfinite(a.value) AND isfinite(b.value) AS shared,
        CASE WHEN shared THEN a.value END AS x, CASE WHEN shared THEN b.value END AS y
    FROM cells a JOIN cells b ON a.id = b.id AND a.place < b.place
)
SELECT feature_a, feature_b, count(x) AS n_rows, CASE WHEN min(x) < max(x) AND min(y) < max(y)
    THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ALL
"""

APPROX_HEAVY_USERS = """
SELECT user_id, count(*) AS transactions_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM processed_transactions WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY 200 * transactions_estimate >= total_rows
"""

STREAM_RUNNING_STATISTICS = f"""
WITH placed AS (
    SELECT amount, is_fraud, to_timestamp((floor(epoch(created_at) / 21600) - unnest(range(4))) * 21600) AS window_start
    FROM processed_transactions WHERE created_at IS NOT NULL
)
SELECT window_start, {_FRAUD_AGGREGATES}, {_AMOUNT_AGGREGATES} FROM placed GROUP BY window_start
"""
