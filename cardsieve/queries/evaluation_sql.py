"""DuckDB reference SQL for the queries in `queries.evaluation` that require no model fitting."""

from cardsieve.queries.shared_sql import DEDUPED_BY_HASH_CTE


def _labelled_ctes(predicate: str = "isfinite(score)") -> str:
    return f"""{DEDUPED_BY_HASH_CTE}, labelled AS (
        SELECT l.*, is_fraud, amount FROM inference_logs l JOIN by_hash USING (transaction_hash) WHERE {predicate}
        QUALIFY row_number() OVER (
            PARTITION BY model_name, model_version, transaction_hash ORDER BY predicted_at DESC, l.id DESC) = 1
    )"""


_WINDOWS = """WINDOW whole AS (PARTITION BY model_name, model_version),
    at_least AS (PARTITION BY model_name, model_version ORDER BY score DESC),
    at_most AS (PARTITION BY model_name, model_version ORDER BY score),
    tied AS (PARTITION BY model_name, model_version, score)"""

CONFUSION_BY_VERSION = f"""
WITH {_labelled_ctes("prediction IN (0, 1)")}
SELECT model_name, model_version,
    count(*) FILTER (prediction = 1 AND is_fraud = 1) AS tp, count(*) FILTER (prediction = 1 AND is_fraud = 0) AS fp,
    count(*) FILTER (prediction = 0 AND is_fraud = 1) AS fn, count(*) FILTER (prediction = 0 AND is_fraud = 0) AS tn,
    tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
    sum(amount * is_fraud * prediction) AS caught_amount, sum(amount * is_fraud * (1 - prediction)) AS missed_amount
FROM labelled GROUP BY 1, 2
"""

RANKING_QUALITY_BY_VERSION = f"""
WITH {_labelled_ctes()}, placed AS (
    SELECT *, sum(1 - is_fraud) OVER at_most - sum(1 - is_fraud) OVER tied / 2 AS beaten,
        avg(is_fraud) OVER at_least AS hit_rate
    FROM labelled {_WINDOWS}
)
SELECT model_name, model_version, count(*) FILTER (is_fraud = 1) AS positives,
    count(*) FILTER (is_fraud = 0) AS negatives,
    avg(beaten) FILTER (is_fraud = 1) / nullif(negatives, 0) AS roc_auc,
    avg(hit_rate) FILTER (is_fraud = 1) AS average_precision
FROM placed GROUP BY 1, 2
"""

THRESHOLD_SWEEP = f"""
WITH {_labelled_ctes()}
SELECT DISTINCT model_name, model_version, score AS threshold, count(*) OVER at_least AS alerts,
    (sum(is_fraud) OVER at_least)::BIGINT AS caught, caught / alerts AS "precision",
    caught / nullif(sum(is_fraud) OVER whole, 0) AS recall,
    (alerts - caught) / nullif(sum(1 - is_fraud) OVER whole, 0) AS false_positive_rate
FROM labelled {_WINDOWS}
"""

SCORE_CALIBRATION = f"""
WITH {_labelled_ctes()}
SELECT model_name, model_version, len(list_filter(range(1, 10), lambda step: step / 10 <= score))::INT AS bin_no,
    count(*) AS n_rows, avg(score) AS mean_score, avg(is_fraud) AS fraud_rate,
    avg((score - is_fraud) ** 2) AS brier_score
FROM labelled WHERE probability IS NOT NULL AND score BETWEEN 0 AND 1 GROUP BY 1, 2, 3
"""
