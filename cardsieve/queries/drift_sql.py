"""DuckDB reference SQL for the exact (non-approximate) queries in `queries.drift`."""

from collections.abc import Sequence

from cardsieve.queries.shared_sql import (
    CUTOFF,
    FEATURES_CTE,
    utc_date,
    expand_template,
    finite_or_null,
)
from cardsieve.schemas import ENGINEERED_FEATURES, MODEL_INPUTS, RECORD_FIELDS


def _unpivot_cte(
    features: Sequence[str] = MODEL_INPUTS, table: str = "processed_transactions"
) -> str:
    return f"""cells AS (
        SELECT created_at, unnest({list(features)}) AS feature, unnest([{expand_template(finite_or_null("@::DOUBLE"), features)}]) AS value
        FROM {table} WHERE created_at IS NOT NULL
    )"""


def _psi_ctes(baseline_sql: str, current_sql: str) -> str:
    """Build the `shares` and `scores` CTEs that compute PSI.

    `baseline_sql` must select (`subject`, `value`), and `current_sql` must select (`subject`, `part`, `value`).
    """
    return f"""baseline (subject, value) AS ({baseline_sql}), current (subject, part, value) AS ({current_sql}),
    quantiles AS (
        SELECT subject, count(value) AS n_baseline,
            unnest(quantile_cont(value, {[step / 10 for step in range(11)]})) AS edge
        FROM baseline GROUP BY subject
    ), edges AS (
        SELECT * FROM quantiles QUALIFY coalesce(edge - lag(edge) OVER (PARTITION BY subject ORDER BY edge), 1) > 1e-9
    ), bins AS (
        SELECT subject, n_baseline, row_number() OVER up AS bin_no, edge AS low_edge, lead(edge) OVER up AS high_edge,
            high_edge + if(lead(edge, 2) OVER up IS NULL, 1e-9, -1e-9) AS ceiling
        FROM edges WINDOW up AS (PARTITION BY subject ORDER BY edge) QUALIFY high_edge IS NOT NULL
    ), parts AS (
        SELECT subject, part, count(*) AS n_rows, count(value) AS n_current FROM current GROUP BY ALL
    ), counts AS (
        SELECT *,
            (SELECT count(*) FROM baseline v WHERE v.subject = bins.subject AND value >= low_edge - 1e-9
                AND value < ceiling)
                AS baseline_count,
            (SELECT count(*) FROM current v WHERE v.subject = bins.subject AND v.part = parts.part
                AND value >= low_edge - 1e-9 AND value < ceiling) AS current_count
        FROM bins JOIN parts USING (subject)
    ), shares AS (
        SELECT *, {expand_template("if(@_count = 0, 1e-8, @_count / n_@) AS @_share", ("baseline", "current"))} FROM counts
    ), scores AS (
        SELECT subject, part, parts.n_rows, parts.n_current, count(bin_no)::INT AS bins,
            (SELECT count(value) FROM baseline WHERE baseline.subject = parts.subject) AS n_baseline,
            coalesce(sum((current_share - baseline_share) * ln(current_share / baseline_share))
                FILTER (parts.n_current > 0), 0)
                AS psi,
            psi >= 0.1 AS drifted
        FROM parts LEFT JOIN shares USING (subject, part) GROUP BY parts.subject, parts.part, parts.n_rows,
        parts.n_current
    )"""


_BASELINE_VALUES = f"SELECT feature, value FROM cells WHERE created_at < {CUTOFF}"
_DAILY_VALUES = f"SELECT feature, {utc_date('created_at')}, value FROM cells"
_PSI_SINCE_CUTOFF_CTES = _psi_ctes(
    _BASELINE_VALUES,
    f"SELECT feature, 0, CASE WHEN created_at >= {CUTOFF} THEN value END FROM cells",
)

DETECT_FEATURE_DRIFT = f"""
WITH {_unpivot_cte(RECORD_FIELDS)}, {_PSI_SINCE_CUTOFF_CTES}
SELECT subject AS feature, n_baseline, n_current, psi, 0 - psi AS psi_negated, drifted,
    bool_or(drifted) OVER () AS has_drift
FROM scores
"""

DRIFT_BIN_SHARES = f"""
WITH {_unpivot_cte()}, {_PSI_SINCE_CUTOFF_CTES}
SELECT subject AS feature, bin_no::INT AS bin_no, low_edge, high_edge, baseline_count, current_count, baseline_share,
    current_share
FROM shares
"""

DAILY_DRIFT_VERDICT = f"""
WITH {_unpivot_cte()}, {_psi_ctes(_BASELINE_VALUES, _DAILY_VALUES)}
SELECT part AS day, n_rows, max(psi) AS max_psi, (count(*) FILTER (drifted))::INT AS drifted_features,
    bool_or(drifted) AS has_drift
FROM scores GROUP BY ALL
"""

_WEEK_START = f"date_trunc('week', {utc_date('created_at')})::DATE"
_WEEKLY_PSI_CTES = _psi_ctes(
    f"SELECT {{'week': {_WEEK_START} + 7, 'feature': feature}}, value FROM cells",
    f"SELECT {{'week': {_WEEK_START}, 'feature': feature}}, 0, value FROM cells",
)

WEEK_OVER_WEEK_DRIFT = f"""
WITH {_unpivot_cte()}, {_WEEKLY_PSI_CTES}
SELECT subject.week AS week_start, subject.feature AS feature, n_baseline, n_current, psi, drifted
FROM scores SEMI JOIN baseline USING (subject)
"""

ENGINEERED_FEATURE_DRIFT = f"""
WITH {FEATURES_CTE}, {_unpivot_cte([name for name in ENGINEERED_FEATURES if name != "amount_category"], "featured")},
    {_PSI_SINCE_CUTOFF_CTES}
SELECT subject AS feature, n_baseline, n_current, bins, psi, drifted FROM scores
"""

SCORE_DRIFT = f"""
WITH cells AS (SELECT predicted_at AS created_at, model_name AS feature,
    {finite_or_null("score")} AS value FROM inference_logs),
    {_PSI_SINCE_CUTOFF_CTES}
SELECT subject AS model_name, n_baseline, n_current, psi, drifted FROM scores
"""

_LOGGED_INPUT_VALUES = f"""
    SELECT feature, [model_name, model_version], try_cast(features ->> feature AS DOUBLE) AS value
    FROM (SELECT *, unnest({list(MODEL_INPUTS)}) AS feature FROM inference_logs)
    WHERE json_type(features, feature) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(value)
"""

LOGGED_INPUT_DRIFT = f"""
WITH {_unpivot_cte()}, {_psi_ctes(_BASELINE_VALUES, _LOGGED_INPUT_VALUES)}
SELECT part[1] AS model_name, part[2] AS model_version, subject AS feature, n_current, psi, drifted FROM scores
"""

STREAM_DRIFT_MONITOR = f"""
WITH {_unpivot_cte()}, {_psi_ctes(_BASELINE_VALUES, f"{_DAILY_VALUES} WHERE created_at >= {CUTOFF}")}
SELECT part AS day, subject AS feature, n_current, psi, drifted FROM scores
"""
