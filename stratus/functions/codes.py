"""Weather code labels (WMO weather interpretation codes used by the forecast API)."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 21 known codes and their labels, in code order.
WEATHER_CODE_LABELS = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Depositing rime fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    71: "Slight snow",
    73: "Moderate snow",
    75: "Heavy snow",
    80: "Slight rain showers",
    81: "Moderate rain showers",
    82: "Violent rain showers",
    95: "Thunderstorm",
    96: "Thunderstorm with slight hail",
    99: "Thunderstorm with heavy hail",
}
UNKNOWN_PREFIX = "Unknown weather code: "


def code_label_map() -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(WEATHER_CODE_LABELS.items())])


def describe_weather_code(code: Column) -> Column:
    """The label of a code; other codes give ``Unknown weather code: <code>``, null gives ``... None``."""
    known = F.try_element_at(code_label_map(), code.cast("int"))
    return F.coalesce(
        known, F.concat(F.lit(UNKNOWN_PREFIX), F.coalesce(code.cast("string"), F.lit("None")))
    )
