"""Shared plan fragments: size-checked lookups, distributed running sums, stable ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A lookup side is broadcast only when its row count is at most this; otherwise a shuffle join.
BROADCAST_MAX_ROWS = 1_000_000
# Running sums cut the rows into this many key ranges of about equal row count. The starts of the
# ranges and their offsets are small tables of at most this many rows, whatever the data size.
RUNNING_SUM_RANGES = 4096


def lookup_join(left: DataFrame, right: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join to a lookup table, broadcasting it only after checking it has at most ``max_rows`` rows."""
    small = right.limit(max_rows + 1).count() <= max_rows
    return left.join(F.broadcast(right) if small else right, on, how)


def _constants(values: list, kind: str) -> Column:
    """An array of constants as one small expression; thousands of literals would slow planning."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def range_starts(order_col: str, ranges: int = RUNNING_SUM_RANGES) -> Column:
    """Aggregate: the keys that start the second and later of ``ranges`` key ranges of about equal row count."""
    if ranges == 1:
        return F.lit(None)
    return F.percentile_approx(order_col, _constants([k / ranges for k in range(1, ranges)], "double"), 10 * ranges)


def key_range(order_col: str, starts: list[int]) -> Column:
    """The range a key lies in: how many of the ascending ``starts`` are at most the key, by binary search."""
    if not starts:
        return F.lit(0)
    known = _constants(starts, "bigint")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(starts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= len(starts)) & (F.get(known, at + step - 1) <= F.col(order_col)), at + step).otherwise(at))


def running_sums(df: DataFrame, order_col: str, value_cols: list[str],
                 ranges: int = RUNNING_SUM_RANGES, prefix: str = "cum_",
                 starts: list[int] | None = None) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows whose ``order_col`` is at most this row's.

    ``order_col`` must be a unique long. Rows are split into contiguous key ranges of about equal
    row count, however unevenly the keys are spread: a window runs inside each range in parallel,
    and each range's offset comes from the totals of the ranges before it (a bounded table,
    broadcast). No step puts all rows in one partition.

    ``starts`` (the result of :func:`range_starts`) saves the pass that would otherwise find them.
    """
    if starts is None:
        starts = df.agg(range_starts(order_col, ranges)).first()[0]
    tagged = df.withColumn("_bucket", key_range(order_col, starts or []))
    inside = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    for c in value_cols:
        tagged = tagged.withColumn("_in_" + c, F.sum(F.col(c).cast("long")).over(inside))
    totals = tagged.groupBy("_bucket").agg(*[F.sum(F.col(c).cast("long")).alias("_t_" + c) for c in value_cols])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", *[F.coalesce(F.sum("_t_" + c).over(before), F.lit(0)).alias("_o_" + c) for c in value_cols]
    )
    out = tagged.join(F.broadcast(offsets), "_bucket", "left")
    for c in value_cols:
        out = out.withColumn(prefix + c, F.col("_o_" + c) + F.coalesce(F.col("_in_" + c), F.lit(0)))
    return out.drop("_bucket", *["_in_" + c for c in value_cols], *["_o_" + c for c in value_cols])


def stable_uuid(*parts: Column) -> Column:
    """A UUID-shaped id derived from the given key columns: the same key always gives the same id."""
    h = F.sha2(F.concat_ws("\u0001", F.lit("stratus"), *[p.cast("string") for p in parts]), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over the cluster before heavy per-row work (such as JSON parsing).

    Large inputs already arrive in many partitions and pass through untouched; an input read
    as fewer partitions than the default parallelism (one small file, say) is redistributed
    round-robin, a cheap shuffle at that size, so the work does not run in a single task.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
