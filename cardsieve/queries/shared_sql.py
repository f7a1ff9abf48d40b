"""SQL fragments shared by the DuckDB reference queries.

The reference queries define the expected results using plain windows and joins, favoring clarity over
scalability. They share no logic with the Spark implementations that are tested against them.
"""

from __future__ import annotations

from collections.abc import Iterable

from cardsieve.schemas import PCA_FIELDS, NUMERIC_FIELDS, RECORD_FIELDS, WIRE_FIELDS

CUTOFF = "TIMESTAMPTZ '2024-01-22 00:00:00+00'"
RECORD_FIELDS_SQL = ", ".join(RECORD_FIELDS)
PCA_FIELDS_SQL = ", ".join(PCA_FIELDS)
WIRE_FIELDS_SQL = str(list(WIRE_FIELDS))

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_DECIMAL_PATTERN = r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for `@` in `template`, and join the results with `separator`."""
    return separator.join(template.replace("@", name) for name in names)


def trimmed(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def is_nan(value: str) -> str:
    """Check for NaN via a string cast, since DuckDB evaluates `isnan` from Parquet statistics, which exclude NaN."""
    return f"({value}::VARCHAR LIKE '%nan')"


def number(text: str) -> str:
    parsed = f"try_cast(regexp_extract({text}, '^{_WHITESPACE_PATTERN}*({_DECIMAL_PATTERN}){_WHITESPACE_PATTERN}*$', 1) AS DOUBLE)"
    return f"nullif(nullif({parsed}, 'inf'::DOUBLE), '-inf'::DOUBLE)"


def parse_integer(text: str) -> str:
    return f"try_cast(regexp_extract({trimmed(text)}, '^[-+]?[0-9]+$') AS BIGINT)"


def parse_amount(text: str) -> str:
    return f"try_cast(round(try_cast({trimmed(text)} AS DECIMAL(38, 24)), 2) AS DECIMAL(12, 2))"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def utc_date(timestamp: str) -> str:
    return f"CAST({to_utc(timestamp)} AS DATE)"


def parse_timestamp(text: str) -> str:
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    text = trimmed(text)
    return rf"""try_cast(CASE
        WHEN regexp_full_match({text}, '{date_pattern}') THEN {text} || ' 00:00:00Z'
        WHEN regexp_full_match({text}, '{date_pattern}{time_pattern}') THEN {text} || 'Z'
        WHEN regexp_full_match({text}, '{date_pattern}{time_pattern}(Z|[-+]\d\d:\d\d)') THEN {text}
    END AS TIMESTAMPTZ)"""


def content_hash(fields: Iterable[str] = NUMERIC_FIELDS) -> str:
    candidate_strings = (
        "list_transform(range(1, 17), lambda digits: printf('%.' || digits || 'e', x))"
    )
    scientific_notation = rf"regexp_replace(list_filter({candidate_strings}, lambda s: try_cast(s AS DOUBLE) = x)[1], 'e\+?(-?)0*', 'E\1')"
    canonical_string = f"""CASE WHEN x IS NULL THEN ''
        WHEN isinf(x) THEN replace(x::VARCHAR, 'inf', 'Infinity')
        WHEN x = 0 OR abs(x) >= 0.001 AND abs(x) < 1e7 THEN x::VARCHAR
        ELSE {scientific_notation} END"""
    label = "CASE is_fraud WHEN 0 THEN '0' WHEN 1 THEN '1' ELSE '' END"
    return f"md5(array_to_string(list_transform([{expand_template('@::DOUBLE', fields)}], lambda x: {canonical_string}), ',') || ',' || {label})"


FINGERPRINT = content_hash(("time", *PCA_FIELDS, "time", "amount", "amount"))

AMOUNT_CATEGORY = "CASE WHEN amount < 10 THEN 'Low' WHEN amount < 100 THEN 'Medium' WHEN amount >= 100 THEN 'High' ELSE 'Unknown' END"


def history_features(
    order_by: str = "created_at NULLS LAST, id", applies: str = "user_id IS NOT NULL"
) -> str:
    """Build SQL for the three history features over each user's preceding rows that match the predicate `applies`."""
    window_template = f"PARTITION BY user_id, ({applies})::INT ORDER BY {order_by} ROWS BETWEEN {{}} PRECEDING AND 1 PRECEDING"
    return f"""
        CASE WHEN {applies} THEN avg(amount::DOUBLE) OVER ({window_template.format(5)}) END AS rolling_amount_mean,
        CASE WHEN {applies} THEN count(amount) OVER ({window_template.format(5)}) ELSE 0 END::INT AS rolling_tx_count,
        CASE WHEN {applies} THEN avg(is_fraud) OVER ({window_template.format("UNBOUNDED")}) END AS historical_fraud_rate"""


def row_features(weekday: str = f"isodow({to_utc('created_at')}) - 1") -> str:
    return f"""
        ln(1 + amount::DOUBLE) AS amount_log1p, {AMOUNT_CATEGORY} AS amount_category,
        hour({to_utc("created_at")})::SMALLINT AS transaction_hour, ({weekday})::SMALLINT AS day_of_week,
        coalesce({weekday} >= 5, false) AS is_weekend"""


FEATURES_CTE = f"featured AS (SELECT *, {row_features()}, {history_features()} FROM processed_transactions)"

STAGED_CTE = f"""landed AS MATERIALIZED (
    SELECT row_id, {expand_template(number("s.@") + " AS @", RECORD_FIELDS)}, user_id, created_at, memo,
        [{expand_template("s.@", RECORD_FIELDS)}] AS cells, {parse_amount("s.amount")} AS cents
    FROM staged_transactions s
)"""

DEDUPED_BY_HASH_CTE = """by_hash AS (
    SELECT * FROM processed_transactions WHERE transaction_hash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY id) = 1
)"""

LATEST_LABELS_CTE = """verdicts AS (
    SELECT *, min(reported_at) OVER (PARTITION BY transaction_hash) AS first_reported_at
    FROM label_reports WHERE transaction_hash IS NOT NULL AND is_fraud IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY reported_at DESC, report_id DESC) = 1
)"""

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

EXPORT_LINES_CTE = f"""split AS MATERIALIZED (
    SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1),
        lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE coalesce(cell, '') END
    ) END AS cells FROM csv_lines
), headers AS (
    SELECT file_id, cells AS names, list_transform(cells, lambda name: {trimmed("name")}) AS trimmed_names,
        list_has_all(cells, {WIRE_FIELDS_SQL}) AS accepted,
        list_sort(list_filter(trimmed_names, lambda name: name IN {WIRE_FIELDS_SQL})) = list_sort({WIRE_FIELDS_SQL}) AS readable
    FROM split WHERE line_no = 1
), data_lines AS (
    SELECT *, coalesce(len(cells) > len(names), true) AS malformed
    FROM split LEFT JOIN headers USING (file_id) WHERE line_no > 1 AND line <> ''
)"""

_MESSAGE_VALUES = ", ".join(
    number(f"json_extract_string(body, '{key}')") + f" AS {name}"
    for key, name in zip(WIRE_FIELDS, RECORD_FIELDS)
)

MESSAGES_CTE = f"""bodies AS MATERIALIZED (
    SELECT DISTINCT partition_id, msg_offset, published_at,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]') THEN payload END AS body
    FROM topic_messages
), messages AS MATERIALIZED (
    SELECT *, {_MESSAGE_VALUES}, {parse_amount("json_extract_string(body, 'Amount')")} AS cents,
        CASE WHEN json_type(body, 'user_id') LIKE '%BIGINT' THEN try_cast(body ->> 'user_id' AS BIGINT) END AS user_id,
        list_filter({WIRE_FIELDS_SQL}, lambda name: NOT list_contains(json_keys(body), name)) AS missing
    FROM bodies
), judged AS (
    SELECT *, coalesce(list_count([{RECORD_FIELDS_SQL}]) = 31 AND time >= 0 AND amount >= 0 AND is_fraud IN (0, 1),
        false) AS usable,
        usable AND cents IS NOT NULL AS storable
    FROM messages
), first_copies AS (
    SELECT time, {PCA_FIELDS_SQL}, cents AS amount, is_fraud::SMALLINT AS is_fraud,
        partition_id, msg_offset, published_at AS created_at, user_id
    FROM judged WHERE storable
    QUALIFY row_number() OVER (
        PARTITION BY time, {PCA_FIELDS_SQL}, cents, is_fraud ORDER BY msg_offset, partition_id) = 1
)"""
