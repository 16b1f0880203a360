"""Declared table rules: defaults filled, NOT NULL and primary-key breakers rejected."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stratus.operators.curate import enforce_constraints


def test_enforce_constraints_on_quality_rows(spark):
    # Made-up check rows: a clean row, a repeat of its key, and one missing its check name.
    rows = [(1, "b1", "high_temperature_not_null", "PASS", None), (1, "b1", "high_temperature_not_null", "PASS", 0),
            (2, "b1", None, "PASS", 0)]
    df = spark.createDataFrame(rows, "check_id bigint, batch_id string, check_name string, status string, "
                                     "failed_count bigint")
    df = df.withColumn("_rid", F.monotonically_increasing_id())
    now = F.lit(dt.datetime(2026, 6, 10)).cast("timestamp")
    out = enforce_constraints(df, "data_quality_results", now).collect()
    reasons = sorted((r.check_id, r.rejected_reason or "") for r in out)
    assert reasons == [(1, ""), (1, "duplicate_key"), (2, "null_required")]
    assert all(r.failed_count == 0 for r in out)
    assert all(r.checked_at == dt.datetime(2026, 6, 10) for r in out)
    assert all(r.details is None for r in out)
