"""Parse publication timestamps, estimate them from age labels and bucket them into posting slots.

Timestamps are local and timezone-naive. Spark's formatting and truncation functions are avoided
because they use the session time zone and would shift timestamps in a daylight-saving gap.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lower,
    regexp_extract,
    substring_index,
    timestamp_add,
    timestamp_diff,
    weekday,
    when,
)

from feedgauge.functions.text import first_token
from feedgauge.settings import UNKNOWN

# Inclusive hour range of each time-of-day bucket. All other hours map to EVENING.
TIMES_OF_DAY = {
    "Tôt le matin": (6, 8),
    "Milieu de matinée": (9, 11),
    "Après-midi": (12, 16),
    "Fin de journée": (17, 19),
}
EVENING = "Soir"

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR

# Seconds per age label unit. Order matters: the first key contained in the label is used.
AGE_UNIT_SECONDS = {
    "min": 60,
    "h": _SECONDS_PER_HOUR,
    "d": _SECONDS_PER_DAY,
    "w": 7 * _SECONDS_PER_DAY,
    "mois": 30 * _SECONDS_PER_DAY,
}

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)
_AGE_PATTERN = r"\A[+-]?0*[0-9]{1,11}\z"
_MIN_TIMESTAMP_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MAX_AGE_SECONDS = datetime.max.toordinal() * _SECONDS_PER_DAY


def to_timestamp(value: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits; return null if invalid."""
    return when(value.rlike(_TIMESTAMP_PATTERN), value.try_cast("timestamp_ntz"))


def format_timestamp(moment: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(moment.cast("string"), ".", 1)


def day_of_week(moment: Column) -> Column:
    """Return the ISO day of the week (Monday is 1, Sunday is 7)."""
    return weekday(moment) + 1


def time_of_day(hour: Column) -> Column:
    """Map an hour to its time-of-day label, preserving nulls."""
    bucket_exprs = [
        when(hour.between(*hour_range), label)
        for label, hour_range in TIMES_OF_DAY.items()
    ]
    return coalesce(*bucket_exprs, when(hour.isNotNull(), EVENING))


def has_known_hour(moment: Column) -> Column:
    """Return whether the time differs from noon, the placeholder for ages in days or longer."""
    return ~moment.cast("string").endswith(" 12:00:00")


def estimate_publication_time(age_label: Column, captured_at: Column) -> Column:
    """Subtract an age label such as ``3 h`` from the page's capture timestamp.

    Ages in days or longer units carry no hour, so the time defaults to noon. Returns null if the
    label has no unit, does not start with an integer or gives a year outside 1 to 9999.
    """
    lower_label = lower(age_label)
    unit_seconds = coalesce(
        *(
            when(lower_label.contains(unit), seconds)
            for unit, seconds in AGE_UNIT_SECONDS.items()
        )
    )
    age = regexp_extract(first_token(age_label), _AGE_PATTERN, 0).try_cast("bigint")

    epoch = expr(_MIN_TIMESTAMP_SQL)
    captured_seconds = timestamp_diff("SECOND", epoch, captured_at)
    noon_seconds = (
        captured_seconds - captured_seconds % _SECONDS_PER_DAY + 12 * _SECONDS_PER_HOUR
    )
    published_seconds = (
        when(unit_seconds >= _SECONDS_PER_DAY, noon_seconds).otherwise(captured_seconds)
        - age * unit_seconds
    )
    is_valid = ~age_label.contains(UNKNOWN) & published_seconds.between(
        0, _MAX_AGE_SECONDS - 1
    )
    return when(is_valid, timestamp_add("SECOND", published_seconds, epoch))
