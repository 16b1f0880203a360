"""Parsing forecast responses with Spark's variant type.

Only element 0 of the five daily arrays counts. Defects are classified the way the loader
treats them: a *transport* fault (no usable JSON object), an *early* fault (the date or a
temperature array is missing, empty, or holds a non-number), or a *late* fault (precipitation
or weather code missing, empty or non-numeric, a fractional code, or a date that is not a
real ``YYYY-MM-DD`` day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.dates import valid_iso_date

TRANSPORT, EARLY, LATE = "transport", "early", "late"
DAILY_ARRAYS = ["time", "temperature_2m_max", "temperature_2m_min", "precipitation_sum", "weather_code"]
_NUMERIC_TYPE = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"


def _kind_is_number(kind: Column) -> Column:
    return kind.rlike(_NUMERIC_TYPE)


def parse_payload_columns(df: DataFrame, payload: str = "payload", usable: str = "usable") -> DataFrame:
    """Add the fault class and first-day measures of a parsed payload column.

    ``payload`` is the response object as a variant, ``usable`` whether it was a usable
    response at all. Adds ``fault``, ``time_text``, ``observation_date``,
    ``high_temperature_f``, ``low_temperature_f``, ``precipitation_inches``, ``weather_code``.

    The work runs in stages of narrow projections: each stage's columns are used several times
    by the next, so the optimizer keeps them as separate projections and every variant lookup
    runs once per row instead of once per column reference.
    """
    names = {"time": "t", "temperature_2m_max": "hi", "temperature_2m_min": "lo",
             "precipitation_sum": "pr", "weather_code": "wc"}
    base = list(df.columns)
    ok = F.coalesce(F.col(usable), F.lit(False))
    # Stage 1: each daily array, once.
    arrays = df.select("*", *[F.try_variant_get(F.col(payload), f"$.daily.{k}", "array<variant>").alias(f"_a_{v}")
                              for k, v in names.items()])
    # Stage 2: presence and element 0 of each array.
    firsts = arrays.select(
        *base,
        *[(F.col(f"_a_{v}").isNotNull() & (F.size(f"_a_{v}") > 0)).alias(f"_p_{v}") for v in names.values()],
        *[F.get(F.col(f"_a_{v}"), 0).alias(f"_e_{v}") for v in names.values()],
    )
    # Stage 3: the JSON kind of each element 0, and the date text.
    kinds = firsts.select(
        *base, *[f"_p_{v}" for v in names.values()], *[f"_e_{v}" for v in names.values()],
        *[F.schema_of_variant(F.col(f"_e_{v}")).alias(f"_k_{v}") for v in ("hi", "lo", "pr", "wc")],
        F.when(F.col("_p_t"), F.try_variant_get(F.col("_e_t"), "$", "string")).alias("_time_text"),
    )

    def number(v: str) -> Column:
        return F.when(_kind_is_number(F.col(f"_k_{v}")), F.variant_get(F.col(f"_e_{v}"), "$", "double"))

    def acceptable(v: str) -> Column:
        return _kind_is_number(F.col(f"_k_{v}")) | (F.col(f"_k_{v}") == F.lit("VOID"))

    # Stage 4: values.
    values = kinds.select(
        *base, *[f"_p_{v}" for v in names.values()],
        *[acceptable(v).alias(f"_ok_{v}") for v in ("hi", "lo", "pr", "wc")],
        number("hi").alias("_hi"), number("lo").alias("_lo"), number("pr").alias("_pr"), number("wc").alias("_wc"),
        "_time_text", valid_iso_date(F.col("_time_text")).alias("_date"),
    )
    code = F.col("_wc")
    code_whole = code.isNull() | (
        (code == F.floor(code)) & (code >= F.lit(-2147483648)) & (code <= F.lit(2147483647)))
    early = ~(F.col("_p_t") & F.col("_p_hi") & F.col("_p_lo")
              & F.coalesce(F.col("_ok_hi"), F.lit(False)) & F.coalesce(F.col("_ok_lo"), F.lit(False)))
    late = ~(F.col("_p_pr") & F.col("_p_wc") & F.coalesce(F.col("_ok_pr"), F.lit(False))
             & F.coalesce(F.col("_ok_wc"), F.lit(False)) & code_whole) | F.col("_date").isNull()
    fault = F.when(~ok, F.lit(TRANSPORT)).when(early, F.lit(EARLY)).when(late, F.lit(LATE))
    # Stage 5: fault class and output columns.
    return values.select(
        *base,
        fault.alias("fault"),
        F.when(ok, F.col("_time_text")).alias("time_text"),
        F.when(ok, F.col("_date")).alias("observation_date"),
        F.when(ok, F.col("_hi")).alias("high_temperature_f"),
        F.when(ok, F.col("_lo")).alias("low_temperature_f"),
        F.when(ok, F.col("_pr")).alias("precipitation_inches"),
        F.when(ok & code_whole, code.cast("int")).alias("weather_code"),
    )


def raw_envelope(body: Column, request_url: Column) -> Column:
    """``{"payload": <body verbatim>, "request_url": "<url>"}`` as JSON text."""
    url_json = F.to_json(F.struct(request_url.alias("request_url")))  # {"request_url":"..."}
    return F.concat(F.lit('{"payload": '), body, F.lit(", "), F.substring(url_json, 2, 1 << 30))
