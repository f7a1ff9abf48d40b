"""DuckDB SQL equivalents of the queries in `queries.features`."""

from cardsieve.queries import shared_sql as sql
from cardsieve.queries.shared_sql import (
    FEATURES_CTE,
    expand_template,
    history_features,
    to_utc,
)
from cardsieve.schemas import (
    ENGINEERED_FEATURES,
    HISTORY_FEATURES,
    SERVING_COLUMN_TYPES,
)

_HISTORY_COLUMNS = expand_template("@", HISTORY_FEATURES)
_DEDUP_BY_HASH = "QUALIFY transaction_hash IS NULL OR id = min(id) OVER (PARTITION BY transaction_hash)"
_IS_LATE = "user_id IS NOT NULL AND created_at < max(created_at) OVER (PARTITION BY user_id ORDER BY id)"
_HISTORY_ORDER_BY = "ORDER BY created_at NULLS LAST, id"

BUILD_FEATURE_STORE = f"""
WITH {FEATURES_CTE}
SELECT id, transaction_hash, time, amount, is_fraud, created_at,
    {expand_template("@", ENGINEERED_FEATURES)} FROM featured {_DEDUP_BY_HASH}
"""

CALENDAR_FEATURES = f"""
SELECT row_id, {sql.parse_timestamp("created_at")} AS parsed_at, hour({to_utc("parsed_at")})::SMALLINT AS transaction_hour,
    (isodow({to_utc("parsed_at")}) - 1)::SMALLINT AS day_of_week, coalesce(day_of_week >= 5, false) AS is_weekend,
    dayofweek({to_utc("parsed_at")})::SMALLINT AS sunday_first_day, sunday_first_day >= 5 AS sunday_first_weekend
FROM staged_transactions
"""

AMOUNT_FEATURES = f"""
SELECT *, CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log1p, {sql.AMOUNT_CATEGORY} AS amount_category
FROM (SELECT row_id, {sql.number("amount")} AS amount FROM staged_transactions)
"""

GLOBAL_ROLLING_AMOUNTS = f"""
SELECT id, avg(amount) OVER recent AS rolling_amount_mean, (count(*) OVER recent)::INT AS rolling_tx_count
FROM processed_transactions WINDOW recent AS ({_HISTORY_ORDER_BY} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""

GLOBAL_FRAUD_RATE = f"""
SELECT id, count(*) OVER earlier AS earlier_rows, coalesce(sum(is_fraud) OVER earlier, 0)::BIGINT AS earlier_frauds,
    avg(is_fraud) OVER earlier AS historical_fraud_rate
FROM processed_transactions WINDOW earlier AS ({_HISTORY_ORDER_BY} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

FEATURE_STORE_INCREMENTAL_LOAD = f"""
WITH runs AS (
    SELECT *, if(id >= min(id) FILTER (created_at >= {sql.CUTOFF}) OVER (), 2, 1) AS load_run
        FROM processed_transactions
), computed AS (
    SELECT *, {history_features()} FROM runs WHERE load_run = 1
    UNION ALL
    SELECT *, {history_features()} FROM runs QUALIFY load_run = 2
)
SELECT id, transaction_hash, load_run, {_HISTORY_COLUMNS} FROM computed {_DEDUP_BY_HASH}
"""

REPAIR_FEATURES_AFTER_LATE_ROWS = f"""
WITH {FEATURES_CTE}, marked AS (SELECT *, {_IS_LATE} AS late FROM featured)
SELECT id, user_id, if(late, 'inserted', 'rebuilt') AS action, {_HISTORY_COLUMNS}
FROM marked QUALIFY bool_or(late) OVER (PARTITION BY user_id {_HISTORY_ORDER_BY})
"""

REPAIR_FEATURES_AFTER_LABELS = f"""
WITH {sql.LATEST_LABELS_CTE}, labelled AS (
    SELECT id, user_id, created_at, p.is_fraud AS old_label, coalesce(v.is_fraud, p.is_fraud) AS new_label
    FROM processed_transactions p LEFT JOIN verdicts v USING (transaction_hash)
)
SELECT id, user_id, old_label, new_label,
    {expand_template("CASE WHEN user_id IS NOT NULL THEN avg(@_label) OVER earlier END AS @_fraud_rate", ("old", "new"))}
FROM labelled WINDOW earlier AS (PARTITION BY user_id {_HISTORY_ORDER_BY} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY old_label <> new_label OR old_fraud_rate <> new_fraud_rate
"""

POINT_IN_TIME_FRAUD_RATE = """
WITH standing AS (
    SELECT *, lead(reported_at) OVER (PARTITION BY transaction_hash ORDER BY reported_at, report_id) AS replaced_at
    FROM label_reports WHERE is_fraud IN (0, 1)
), frauds AS (
    SELECT user_id, created_at, reported_at, replaced_at
    FROM processed_transactions JOIN standing USING (transaction_hash) WHERE standing.is_fraud = 1
), counted AS (
    SELECT id,
        if(user_id IS NULL OR created_at IS NULL, 0,
            rank() OVER (PARTITION BY user_id ORDER BY created_at NULLS LAST) - 1)
            AS prior_rows,
        (SELECT count(*) FROM frauds f WHERE f.user_id = p.user_id AND f.created_at < p.created_at
            AND f.reported_at <= p.created_at AND (f.replaced_at IS NULL OR f.replaced_at > p.created_at))
                AS known_frauds
    FROM processed_transactions p
)
SELECT *, known_frauds / nullif(prior_rows, 0) AS known_fraud_rate FROM counted
"""

USER_FEATURE_SNAPSHOT = """
WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS FIRST, id DESC) AS age
    FROM processed_transactions WHERE user_id IS NOT NULL
)
SELECT user_id, count(*) AS transactions, arg_min(id, age) AS last_id, max(created_at) AS last_seen_at,
    avg(amount) FILTER (age <= 5) AS rolling_amount_mean, least(count(*), 5)::INT AS rolling_tx_count,
    avg(is_fraud) AS historical_fraud_rate
FROM aged GROUP BY user_id
"""

USER_VELOCITY_FEATURES = """
WITH measured AS (
    SELECT id, count(*) OVER last_hour AS count_1h, count(*) OVER last_day AS count_24h,
        sum(amount) OVER last_day AS amount_24h,
        (micros - max(micros) OVER ever) / 1e6 AS seconds_since_previous
    FROM (SELECT *, epoch_us(created_at) AS micros FROM processed_transactions) WHERE user_id IS NOT NULL
        AND micros IS NOT NULL
    WINDOW last_hour AS (PARTITION BY user_id ORDER BY micros RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING),
        last_day AS (PARTITION BY user_id ORDER BY micros RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
        ever AS (PARTITION BY user_id ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT id, coalesce(count_1h, 0) AS count_1h, coalesce(count_24h, 0) AS count_24h,
    coalesce(amount_24h, 0) AS amount_24h,
    seconds_since_previous
FROM processed_transactions LEFT JOIN measured USING (id)
"""

AMOUNT_SPIKE_ALERTS = f"""
SELECT id, user_id, amount, is_fraud, avg(amount) OVER recent AS rolling_amount_mean,
    amount / nullif(rolling_amount_mean, 0) AS ratio
FROM processed_transactions WHERE user_id IS NOT NULL
WINDOW recent AS (PARTITION BY user_id {_HISTORY_ORDER_BY} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 5 AND round(amount * 100) > sum(round(amount * 100)) OVER recent
"""

STREAM_USER_FEATURES = f"""
WITH judged AS (
    SELECT *, CASE WHEN user_id IS NULL THEN 'no_user' WHEN created_at IS NULL THEN 'no_time'
        WHEN {_IS_LATE} THEN 'late' ELSE 'ok' END AS status
    FROM processed_transactions
)
SELECT id, user_id, status, {history_features("id", "status = 'ok'")} FROM judged
"""

STREAM_SHARED_HISTORY = f"""
SELECT id, transaction_hash, created_at, {history_features()}
FROM (SELECT * REPLACE (0 AS user_id) FROM processed_transactions) {_DEDUP_BY_HASH}
"""


def _name_if_different(name: str) -> str:
    within_tolerance = f"abs(s.{name} - e.{name}) <= 1e-9 * greatest(1, e.{name})"
    match_condition = (
        within_tolerance
        if SERVING_COLUMN_TYPES[name] == "double"
        else f"s.{name} = e.{name}"
    )
    return f"if({match_condition} OR s.{name} IS NULL AND e.{name} IS NULL, NULL, '{name}')"


_MISMATCHED_COLUMNS = ", ".join(
    map(_name_if_different, sorted(SERVING_COLUMN_TYPES.keys() - {"processing_ts"}))
)

FEATURE_STORE_AUDIT = f"""
WITH expected AS (SELECT *, {sql.row_features()}, {history_features()} FROM branch_transactions {_DEDUP_BY_HASH}),
stored AS (SELECT DISTINCT ON (id) *, count(*) OVER (PARTITION BY id) AS copies FROM branch_features),
compared AS (
    SELECT id, coalesce(copies, 0) AS stored_copies, user_id,
        concat_ws(',', {_MISMATCHED_COLUMNS}) AS names,
        CASE WHEN s.id IS NULL THEN 'missing' WHEN e.id IS NULL THEN 'orphan' WHEN names <> '' THEN 'differs'
            WHEN copies > 1 THEN 'repeated' END AS status,
        e.rolling_amount_mean AS expected_mean, e.rolling_tx_count AS expected_count,
        e.historical_fraud_rate AS expected_rate
    FROM expected e FULL JOIN stored s USING (id)
)
SELECT id, status, stored_copies, if(status = 'differs', names, '') AS differing_columns, user_id,
    expected_mean, expected_count, expected_rate
FROM compared WHERE status IS NOT NULL
"""
