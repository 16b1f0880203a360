"""Small DuckDB SQL fragments shared by the reference queries that test the DataFrame jobs."""

from __future__ import annotations

from stratus.functions.codes import UNKNOWN_PREFIX, WEATHER_CODE_LABELS


def valid_date(x: str) -> str:
    """The date named by exact YYYY-MM-DD text, else NULL."""
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)")


def utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def resolved(requested: str = "requested_date", submitted: str = "submitted_at") -> str:
    return (f"(CASE WHEN {requested} = 'today' THEN strftime({utc_date(submitted)}, '%Y-%m-%d') "
            f"ELSE {requested} END)")


def dec6(x: str) -> str:
    return f"CAST({x} AS DECIMAL(18,6))"


def rounded_ratio(sum_dec6: str, den: str, scale: int) -> str:
    """sum/den rounded half away from zero to ``scale`` places, in exact integer arithmetic."""
    u = f"CAST(({sum_dec6}) * 1000000 AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT) * 1000000"
    mag = f"((2 * abs({u}) * {10**scale} + {d}) // (2 * {d}))"
    return f"(CASE WHEN ({den}) > 0 THEN CAST(sign({u}) * {mag} AS DOUBLE) / {10**scale} END)"


def mean_midpoint(high: str = "high_temperature_f", low: str = "low_temperature_f") -> str:
    s = f"sum(CASE WHEN {high} IS NOT NULL AND {low} IS NOT NULL THEN {dec6(high)} + {dec6(low)} END)"
    n = f"count(*) FILTER (WHERE {high} IS NOT NULL AND {low} IS NOT NULL)"
    return rounded_ratio(s, f"2 * {n}", 1)


def round_dec(x: str, scale: int) -> str:
    return f"CAST(round({x}, {scale}) AS DOUBLE)"


def code_label(code: str = "weather_code") -> str:
    cases = " ".join(f"WHEN {k} THEN '{v}'" for k, v in WEATHER_CODE_LABELS.items())
    return (f"COALESCE(CASE {code} {cases} END, "
            f"'{UNKNOWN_PREFIX}' || COALESCE(CAST({code} AS VARCHAR), 'None'))")


RULE_FILTERS = {
    "high_temperature_not_null": "high_temperature_f IS NULL",
    "low_temperature_not_null": "low_temperature_f IS NULL",
    "low_temp_below_high_temp": "low_temperature_f >= high_temperature_f",
    "precipitation_not_negative": "precipitation_inches < 0",
}
