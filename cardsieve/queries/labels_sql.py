"""DuckDB SQL equivalents of the queries in `queries.labels`."""

from cardsieve.queries.shared_sql import (
    DEDUPED_BY_HASH_CTE,
    PCA_FIELDS_SQL,
    LATEST_LABELS_CTE,
)

LABEL_CONFLICTS = f"""
SELECT fraud.id AS fraud_id, legit.id AS legit_id, amount,
    CASE WHEN fraud.created_at < legit.created_at THEN 1 WHEN fraud.created_at > legit.created_at THEN 0 END::SMALLINT
        AS first_label,
    (fraud.user_id = legit.user_id) IS TRUE AS same_user
FROM raw_transactions fraud JOIN raw_transactions legit USING (time, {PCA_FIELDS_SQL}, amount)
WHERE fraud.is_fraud = 1 AND legit.is_fraud = 0
"""

UPSERT_REPORTED_LABELS = f"""
WITH {DEDUPED_BY_HASH_CTE}, {LATEST_LABELS_CTE}
SELECT transaction_hash, coalesce(v.is_fraud, p.is_fraud) AS is_fraud, p.is_fraud AS previous_label,
    if(p.id IS NULL, first_reported_at, p.created_at) AS created_at, reported_at AS updated_at,
    CASE WHEN p.id IS NULL THEN 'inserted' WHEN v.is_fraud <> p.is_fraud THEN 'changed'
        WHEN v.is_fraud = p.is_fraud THEN 'confirmed' ELSE 'untouched' END AS outcome
FROM by_hash p FULL JOIN verdicts v USING (transaction_hash)
"""

STREAM_LATEST_LABELS = f"""
WITH {LATEST_LABELS_CTE}
SELECT transaction_hash, report_id, is_fraud, first_reported_at AS created_at, reported_at AS updated_at FROM verdicts
"""

STREAM_PREDICTION_OUTCOMES = """
SELECT id AS log_id, report_id, transaction_hash, model_name, model_version, prediction, is_fraud,
    prediction = is_fraud AS correct, (epoch_us(reported_at) - epoch_us(predicted_at)) / 1e6 AS delay_seconds
FROM inference_logs JOIN (SELECT DISTINCT * FROM label_reports) USING (transaction_hash)
WHERE prediction IN (0, 1) AND is_fraud IN (0, 1) AND delay_seconds BETWEEN 0 AND 168 * 3600
"""
