"""Collection date parsing and UTC time bucketing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    month,
    pmod,
    regexp_extract,
    timestamp_micros,
    trim,
    unix_micros,
    unix_seconds,
    year,
)

_DAY_MICROS = 86_400 * 10**6
_FIRST_MONDAY_MICROS = 4 * _DAY_MICROS


def extract_event_date(text: Column) -> Column:
    """Extract the leading ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD`` from a date, timestamp or interval string.

    Returns an empty string if there is no match.
    """
    return regexp_extract(trim(text), r"\A([0-9]{4}(?:-[0-9]{2}){0,2})(?:[/T]|\z)", 1)


def utc_week_start(moment: Column) -> Column:
    """Truncate a timestamp to the start of its week (Monday 00:00 UTC)."""
    micros = unix_micros(moment)
    return timestamp_micros(
        micros - pmod(micros - _FIRST_MONDAY_MICROS, lit(7 * _DAY_MICROS))
    )


def utc_month(moment: Column) -> Column:
    """Return the UTC calendar month of a timestamp as a ``YYYYMM`` integer."""
    utc_date = date_from_unix_date(floor(unix_seconds(moment) / 86_400).cast("int"))
    return year(utc_date) * 100 + month(utc_date)
