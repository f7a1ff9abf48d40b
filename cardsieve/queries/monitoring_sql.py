"""DuckDB reference SQL that computes exact results for `queries.monitoring`."""

from cardsieve.queries.shared_sql import (
    DEDUPED_BY_HASH_CTE,
    utc_date,
    expand_template,
    finite_or_null,
)
from cardsieve.schemas import NUMERIC_FIELDS

_REQUESTS_CTE = f"requests AS (SELECT DISTINCT *, {finite_or_null('latency_seconds')} AS latency FROM inference_requests)"
_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT')"

INFERENCE_METRICS = f"""
WITH {_REQUESTS_CTE}
SELECT model_name, model_version, count(*) AS requests_total, count(*) FILTER (failed) AS errors_total,
    errors_total / requests_total AS error_rate, coalesce(sum(n_rows) FILTER (NOT failed), 0)::BIGINT AS rows_scored,
    count(latency) AS latency_count, coalesce(sum(latency), 0) AS latency_sum
FROM requests GROUP BY 1, 2
"""

LATENCY_HISTOGRAM = f"""
WITH {_REQUESTS_CTE}, bucketed AS (
    SELECT *, unnest(range(1, 16))::INT AS bucket_no,
        unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10, NULL])::DOUBLE AS upper_bound
    FROM requests
)
SELECT model_name, bucket_no, upper_bound,
    count(latency) FILTER (upper_bound IS NULL OR latency <= upper_bound) AS cumulative_count,
    coalesce(sum(latency), 0) AS latency_sum
FROM bucketed GROUP BY ALL
"""

STREAM_INFERENCE_HEALTH = f"""
WITH {_REQUESTS_CTE}
SELECT model_name, to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, count(*) AS requests,
    count(*) FILTER (failed) AS errors, avg(failed::INT) AS error_rate, avg(latency) AS mean_latency,
    max(latency) AS max_latency
FROM requests GROUP BY 1, 2
"""

LATEST_PREDICTION_PER_TRANSACTION = """
SELECT transaction_hash, model_name, id, model_version, prediction, score, predicted_at,
    count(*) OVER same AS entries, count(DISTINCT prediction) OVER same > 1 AS disagreed
FROM inference_logs WHERE transaction_hash IS NOT NULL WINDOW same AS (PARTITION BY transaction_hash, model_name)
QUALIFY row_number() OVER (same ORDER BY predicted_at DESC, id DESC) = 1
"""

INFERENCE_LOG_AUDIT = f"""
WITH entries AS (
    SELECT *, transaction_hash IN (SELECT transaction_hash FROM processed_transactions) AS known,
        list_transform(json_extract(probability, '$[*]'),
            lambda share: CASE WHEN json_type(share) IN {_NUMBER_TYPES} THEN share::DOUBLE ELSE -1 END) AS shares
    FROM inference_logs
)
SELECT model_name, model_version, count(*) AS entries, count(*) - count(transaction_hash) AS null_hash,
    count(transaction_hash) FILTER (known IS NOT TRUE) AS unknown_hash,
    count(transaction_hash) - count(DISTINCT transaction_hash) AS repeated,
    count(*) FILTER (prediction IN (0, 1) IS NOT TRUE) AS bad_prediction,
    count(*) FILTER (isfinite(score) IS NOT TRUE) AS bad_score,
    count(probability) FILTER ((list_min(shares) >= 0 AND list_max(shares) <= 1
        AND abs(list_sum(shares) - 1) <= 1e-6) IS NOT TRUE)
        AS bad_probability,
    count(*) FILTER ((len(json_keys(features)) > 0) IS NOT TRUE) AS no_features
FROM entries GROUP BY 1, 2
"""

LOGGED_INPUT_MISMATCHES = f"""
WITH {DEDUPED_BY_HASH_CTE}, cells AS (
    SELECT l.id AS log_id, unnest({list(NUMERIC_FIELDS)}) AS feature, transaction_hash, model_name, features,
        unnest([{expand_template(finite_or_null("@"), NUMERIC_FIELDS)}]) AS stored_value
    FROM inference_logs l JOIN by_hash USING (transaction_hash)
)
SELECT log_id, feature, transaction_hash, model_name,
    CASE WHEN json_type(features, feature) IN {_NUMBER_TYPES}
        THEN {finite_or_null("try_cast(features ->> feature AS DOUBLE)")} END
        AS logged_value,
    stored_value
FROM cells WHERE list_contains(json_keys(features), feature)
    AND ((logged_value IS NULL) <> (stored_value IS NULL) OR abs(logged_value - stored_value) > 1e-6)
"""

DAILY_REVIEW_QUEUE = f"""
WITH {DEDUPED_BY_HASH_CTE}, latest AS (
    SELECT *, {utc_date("predicted_at")} AS day FROM inference_logs
    WHERE model_name = 'fraud_detector' AND transaction_hash IS NOT NULL AND isfinite(score)
    QUALIFY row_number() OVER (PARTITION BY day, transaction_hash ORDER BY predicted_at DESC, id DESC) = 1
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY score DESC, latest.id))::INT AS queue_no,
    transaction_hash, model_version, score, user_id, amount
FROM latest LEFT JOIN by_hash USING (transaction_hash) QUALIFY queue_no <= 20
"""
