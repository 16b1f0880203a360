"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def valid_iso_date(text: Column) -> Column:
    """The date named by exact ``YYYY-MM-DD`` text, or null when the text is not a real day."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def iso_text(d: Column) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    return F.date_format(d, "yyyy-MM-dd")


def year_month(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def resolve_today(requested_date: Column, submitted_at: Column) -> Column:
    """The literal ``today`` (exact text) becomes the UTC date of submission; other text passes through."""
    return F.when(requested_date == F.lit("today"), iso_text(utc_date(submitted_at))).otherwise(requested_date)
