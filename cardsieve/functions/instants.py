"""Timestamp parsing and UTC date and time helpers.

Spark's calendar functions use the session time zone, so these use epoch arithmetic instead.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.columns import evaluate_once
from cardsieve.functions.text import trim_space

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400
_MAX_TIMESTAMP_MICROS = 2**63 - 1
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"
_TIMEZONE_PATTERN = r"(?:Z|[-+][0-9]{2}:[0-9]{2})"


def timestamp_or_now(moment: datetime | None) -> Column:
    """Return `moment` as a timestamp literal, or the current timestamp if None. Naive datetimes are treated as UTC."""
    if moment is None:
        return F.current_timestamp()
    aware = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit((aware - _EPOCH) // timedelta(microseconds=1)))


def parse_instant(text: Column) -> Column:
    """Parse an ISO date with optional time, fractional seconds and offset. Malformed or invalid values yield null.

    The time defaults to midnight and the time zone to UTC.
    """

    def ensure_timezone(trimmed: Column) -> Column:
        return (
            F.when(
                trimmed.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"),
                F.concat(trimmed, F.lit("Z")),
            )
            .when(
                trimmed.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"),
                trimmed,
            )
            .when(
                trimmed.rlike(rf"{_DATE_PATTERN}\z"),
                F.concat(trimmed, F.lit("T00:00:00Z")),
            )
        )

    return evaluate_once(trim_space(text), ensure_timezone).try_cast("timestamp")


def utc_date(moment: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(moment: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (F.pmod(F.unix_seconds(moment), _SECONDS_PER_DAY) / _SECONDS_PER_HOUR).cast(
        "smallint"
    )


def utc_weekday(moment: Column | str, *, sunday_first: bool = False) -> Column:
    """Return the UTC day of the week from 0 to 6, where 0 is Monday, or Sunday if `sunday_first` is set."""
    day = utc_date(moment)
    return (F.dayofweek(day) - 1 if sunday_first else F.weekday(day)).cast("smallint")


def hour_start(moment: Column | str) -> Column:
    seconds = F.unix_seconds(moment)
    return F.timestamp_seconds(seconds - F.pmod(seconds, _SECONDS_PER_HOUR))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def nulls_last_sort_key(moment: Column | str) -> Column:
    """Return a sort key that orders timestamps ascending with nulls last."""
    return F.coalesce(F.unix_micros(moment), F.lit(_MAX_TIMESTAMP_MICROS))
