"""DuckDB reference SQL for `queries.registry`."""

REGISTER_MODEL_VERSIONS = """
WITH last_requests AS (
    SELECT *, min(registered_at) OVER (PARTITION BY model_name, version) AS first_registered_at
    FROM model_registrations WHERE version IS NOT NULL AND model_path IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name, version ORDER BY registered_at DESC, registration_id DESC) = 1
)
SELECT model_name, version, r.model_path, r.metadata, coalesce(r.deployed, false) AS deployed,
    coalesce(created_at, first_registered_at) AS created_at, registered_at AS updated_at,
    if(id IS NULL, 'inserted', 'updated') AS outcome
FROM last_requests r LEFT JOIN model_registry USING (model_name, version)
UNION ALL
SELECT * EXCLUDE (id), 'unchanged' FROM model_registry ANTI JOIN last_requests USING (model_name, version)
"""

LATEST_MODEL_VERSIONS = """
SELECT model_name, version, model_path, metadata, deployed, created_at,
    count(*) OVER (PARTITION BY model_name) AS versions
FROM model_registry QUALIFY version = max(version) OVER (PARTITION BY model_name)
"""

MODEL_VERSION_HISTORY = """
SELECT model_name, version, (row_number() OVER ascending)::INT AS version_no,
    CASE WHEN metadata IS NOT NULL THEN count(metadata) OVER ascending END::INT AS listing_no, model_path, metadata,
    created_at
FROM model_registry WINDOW ascending AS (PARTITION BY model_name ORDER BY version)
"""

STALE_VERSION_USAGE = """
WITH judged AS (
    SELECT *,
        (SELECT max(version) FROM model_registry r WHERE r.model_name = l.model_name AND r.created_at <= l.predicted_at)
            AS expected_version,
        EXISTS (FROM model_registry r WHERE r.model_name = l.model_name AND r.version = l.model_version) AS registered
    FROM inference_logs l
)
SELECT model_name, model_version, expected_version,
    CASE WHEN NOT registered THEN 'unregistered' WHEN model_version = expected_version THEN 'latest'
        ELSE 'not_latest' END
        AS status,
    count(*) AS predictions, min(predicted_at) AS first_at, max(predicted_at) AS last_at
FROM judged GROUP BY ALL
"""
