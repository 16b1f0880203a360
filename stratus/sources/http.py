"""The live fetch: one HTTP GET per request URL, run on executors with ``mapInPandas``.

This is the only place where Python does per-row work, and the work is network I/O. The
transport is a plain function ``url -> (status_code, body, error)`` so tests and offline runs
inject their own; requests are spread over ``partitions`` tasks, which also caps how many
calls run at once against the API.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Transport = Callable[[str], tuple]
FETCH_SCHEMA = "fetch_key bigint, status_code int, body string, error string, fetched_at timestamp"


def urllib_transport(url: str, timeout: float = 30.0) -> tuple:
    """GET ``url`` once (no retry); UTF-8 body, or the error text on failure."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8"), None
    except urllib.error.HTTPError as exc:
        return exc.code, None, str(exc)
    except Exception as exc:
        return None, None, str(exc)


def fetch_payloads(requests: DataFrame, transport: Transport = urllib_transport, partitions: int = 64,
                   key: str = "load_seq", url: str = "request_url") -> DataFrame:
    """Fetch each request's URL; returns ``key`` with status_code, body, error and fetched_at.

    Rows without a URL (unknown cities) are not fetched. Fetches are not repeatable, so the
    result should be written once (staged) before any reuse.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [transport(u) for u in pdf["u"]]
            yield pd.DataFrame({
                "fetch_key": pdf["k"].astype("int64"),
                "status_code": pd.array([o[0] for o in out], dtype="Int32"),
                "body": [o[1] for o in out],
                "error": [o[2] for o in out],
                "fetched_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
            })

    todo = requests.filter(F.col(url).isNotNull()).select(F.col(key).alias("k"), F.col(url).alias("u"))
    fetched = todo.repartition(partitions).mapInPandas(run, FETCH_SCHEMA)
    return fetched.withColumnRenamed("fetch_key", key)
