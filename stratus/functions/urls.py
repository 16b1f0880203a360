"""Forecast request URLs, built with built-in string expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The daily variables requested, and the fixed unit parameters, in query order.
DAILY_VARIABLES = "temperature_2m_max,temperature_2m_min,precipitation_sum,weather_code"
UNIT_PARAMS = [("temperature_unit", "fahrenheit"), ("wind_speed_unit", "mph"), ("precipitation_unit", "inch")]


def form_encode(text: Column) -> Column:
    """Form-encode UTF-8 text: letters, digits and ``_ . - ~`` kept, space as ``+``, other bytes ``%XX``."""
    return F.replace(F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def coordinate_text(x: Column) -> Column:
    """Shortest decimal text of a double (``32.7767``, ``-96.797``), without exponent notation."""
    plain = x.cast("string")
    fixed = F.regexp_replace(F.regexp_replace(x.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
    return F.when(plain.contains("E"), fixed).otherwise(plain)


def forecast_url(base_url: str, latitude: Column, longitude: Column, timezone: Column, day_text: Column) -> Column:
    """``base_url?latitude=..&longitude=..&daily=..&<units>&timezone=..&start_date=D&end_date=D``."""
    pairs = [
        ("latitude", coordinate_text(latitude)),
        ("longitude", coordinate_text(longitude)),
        ("daily", F.lit(DAILY_VARIABLES)),
        *[(k, F.lit(v)) for k, v in UNIT_PARAMS],
        ("timezone", timezone),
        ("start_date", day_text),
        ("end_date", day_text),
    ]
    encoded = [F.concat(F.lit(k + "="), form_encode(v)) for k, v in pairs]
    return F.concat(F.lit(base_url + "?"), F.concat_ws("&", *encoded))
