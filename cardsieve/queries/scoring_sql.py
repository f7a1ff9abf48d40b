"""DuckDB reference SQL for the `queries.scoring` queries that use registered models."""

from collections.abc import Sequence

from cardsieve.queries import shared_sql as sql
from cardsieve.queries.shared_sql import expand_template, finite_or_null
from cardsieve.schemas import HISTORY_FEATURES, NUMERIC_FIELDS

_FEATURE_COLUMNS = (
    *NUMERIC_FIELDS,
    "amount_log1p",
    "transaction_hour",
    "day_of_week",
    *HISTORY_FEATURES,
)

_MODELS_CTE = """models AS (
    SELECT model_name, version AS model_version, age, model_artifacts.*
    FROM (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version DESC) AS age FROM model_registry)
    JOIN model_artifacts USING (model_path)
)"""


def _feature_value_sql(feature: str, columns: Sequence[str]) -> str:
    return f"[{expand_template('@::DOUBLE', columns)}][list_position({list(columns)}, {feature})]"


def _linear_scores_sql(
    table_name: str, model_filter: str, columns: Sequence[str] = NUMERIC_FIELDS
) -> str:
    """Build a subquery that scores each row of `table_name` with every linear model matching `model_filter`."""
    term = f"term.weight * coalesce({finite_or_null(_feature_value_sql('term.feature', columns))}, 0)"
    return f"""(
        SELECT *, intercept + coalesce(list_sum(list_transform(terms, lambda term: {term})), 0) AS margin,
            1 / (1 + exp(-margin)) AS score, (margin > 0)::SMALLINT AS prediction
        FROM {table_name} JOIN models ON {model_filter}
    )"""


_MAIN_MODEL_FILTER = "model_name = 'fraud_detector' AND age = 1"
_HISTORY_MODEL_FILTER = "model_name = 'history_scorer' AND age = 1"

SCORE_AND_LOG = f"""
WITH {_MODELS_CTE}
SELECT id, transaction_hash, model_name, model_version, prediction, score, 1 - score AS probability_0,
    score AS probability_1,
    len(terms)::INT AS feature_count
FROM {_linear_scores_sql("processed_transactions", _MAIN_MODEL_FILTER)}
"""

_RAW_INPUT_MODEL_FILTER = f"age = 1 AND kind <> 'forest' AND list_has_all({list(NUMERIC_FIELDS)}, list_transform(terms, lambda t: t.feature))"

SCORE_BY_MODEL_KIND = f"""
WITH {_MODELS_CTE}
SELECT model_name, id, model_version, if(kind = 'one_class', 0, s.prediction)::SMALLINT AS prediction,
    CASE kind WHEN 'logistic' THEN s.score WHEN 'one_class' THEN 1 WHEN 'margin' THEN margin
        ELSE s.prediction END AS score,
    CASE kind WHEN 'logistic' THEN 1 - s.score WHEN 'one_class' THEN 1 END AS probability_0,
    CASE kind WHEN 'logistic' THEN s.score END AS probability_1
FROM {_linear_scores_sql("processed_transactions", _RAW_INPUT_MODEL_FILTER)} s
"""

SCORE_TREE_ENSEMBLE = f"""
WITH RECURSIVE {_MODELS_CTE}, forest AS (
    SELECT model_version, unnest(nodes, recursive := true) FROM models WHERE model_name = 'forest_scorer' AND age = 1
), walks AS (
    SELECT id, tree, node FROM processed_transactions JOIN forest ON node = 0
    UNION ALL
    SELECT id, tree, if(coalesce(nullif({_feature_value_sql("feature", NUMERIC_FIELDS)}, 'nan'::DOUBLE), 0) <= threshold, low,
        high)
    FROM walks JOIN forest USING (tree, node) JOIN processed_transactions USING (id) WHERE feature IS NOT NULL
)
SELECT id, transaction_hash, model_version, avg(leaf) AS score, (score > 0.5)::SMALLINT AS prediction
FROM walks JOIN forest USING (tree, node) JOIN processed_transactions USING (id) WHERE feature IS NULL GROUP BY 1, 2, 3
"""

SCORE_ENGINEERED_FEATURES = f"""
WITH {_MODELS_CTE}, {sql.FEATURES_CTE}
SELECT id, model_version, score, prediction FROM {_linear_scores_sql("featured", _HISTORY_MODEL_FILTER, _FEATURE_COLUMNS)}
"""

BACKFILL_MISSING_PREDICTIONS = f"""
WITH {_MODELS_CTE}, {sql.DEDUPED_BY_HASH_CTE}
SELECT transaction_hash, model_version, score, prediction FROM {_linear_scores_sql("by_hash", _MAIN_MODEL_FILTER)}
ANTI JOIN (FROM inference_logs WHERE model_name = 'fraud_detector' AND prediction IS NOT NULL) USING (transaction_hash)
"""

COMPARE_MODEL_VERSIONS = f"""
WITH {_MODELS_CTE}
SELECT new.is_fraud, old.prediction AS old_prediction, new.prediction AS new_prediction,
    old.model_version AS old_version, new.model_version AS new_version, count(*) AS transactions,
    sum(new.amount) AS total_amount, avg(old.score) AS mean_old_score, avg(new.score) AS mean_new_score
FROM {_linear_scores_sql("processed_transactions", _MAIN_MODEL_FILTER)} new
JOIN {_linear_scores_sql("processed_transactions", "model_name = 'fraud_detector' AND age = 2")} old USING (id) GROUP BY ALL
"""

STREAM_SCORE_MESSAGES = f"""
WITH {_MODELS_CTE}, {sql.MESSAGES_CTE}
SELECT partition_id, msg_offset, model_version, score, prediction FROM {_linear_scores_sql("judged", _MAIN_MODEL_FILTER)} WHERE usable
"""

STREAM_TOPIC_TO_SCORES = f"""
WITH {_MODELS_CTE}, {sql.MESSAGES_CTE}, featured AS (
    SELECT *, {sql.row_features()}, {sql.history_features("created_at, msg_offset, partition_id")} FROM first_copies
)
SELECT {sql.content_hash()} AS transaction_hash, partition_id, msg_offset, model_version, score, prediction
FROM {_linear_scores_sql("featured", _HISTORY_MODEL_FILTER, _FEATURE_COLUMNS)}
"""

EXPLAIN_FLAGGED_TRANSACTIONS = f"""
WITH {_MODELS_CTE}, inputs AS (
    SELECT *, term.feature, coalesce({finite_or_null(_feature_value_sql("term.feature", NUMERIC_FIELDS))}, 0) AS value
    FROM (SELECT *, unnest(terms) AS term FROM {_linear_scores_sql("processed_transactions", _MAIN_MODEL_FILTER)})
), weighed AS (SELECT *, term.weight * (value - avg(value) OVER (PARTITION BY feature)) AS contribution FROM inputs)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY contribution DESC, feature))::INT AS reason_no,
    transaction_hash, model_version, score, feature, value, contribution
FROM weighed WHERE margin > 0 AND contribution > 0 QUALIFY reason_no <= 3
"""
