"""Compaction: the stored tables rewritten by month into few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus import schemas
from stratus.functions.dates import utc_date, year_month
from stratus.sources.tables import Store

#: The column whose month a row belongs to, by table.
PERIOD = {
    "raw_weather_events": "ingestion_timestamp",
    "weather_observations": "observation_date",
    "pipeline_runs": "started_at",
    "data_quality_results": "checked_at",
}
#: Months above this size get several files. Sizes are estimated from the table's bytes a row, which are higher
#: in the small files before compaction than after it.
FILE_BYTES = 256 << 20


def _with_month(rows: DataFrame, name: str) -> DataFrame:
    period = schemas.TABLES[name][PERIOD[name]]
    day = F.col(period.name) if isinstance(period.dataType, T.DateType) else utc_date(F.col(period.name))
    return rows.withColumn("year_month", year_month(day))


def _contents(rows: DataFrame) -> list[Column]:
    """Aggregates that tell whether two sets of rows are equal, in whatever order they are: a count and a sum of hashes."""
    values = [c for name in rows.columns if name not in ("year_month", "file") for c in (F.isnull(name), F.col(name))]
    return [F.count("*").alias("row_count"), F.sum(F.xxhash64(*values).cast("decimal(38,0)")).alias("hashes")]


def _by_month(rows: DataFrame, pieces: dict[str | None, int], period: str) -> DataFrame:
    """Rows laid out so that each month, or piece of a large one, is in one task, in the order of its days."""
    large = {month or "": n for month, n in pieces.items() if n > 1}
    piece = F.lit(0).cast("long")
    if large:
        known = F.create_map(*[F.lit(x) for item in large.items() for x in item])
        piece = F.pmod(F.monotonically_increasing_id(), F.coalesce(F.try_element_at(known, F.coalesce("year_month", F.lit(""))), F.lit(1)))
    return rows.withColumn("piece", piece).repartition("year_month", "piece").sortWithinPartitions("year_month", period)


def compact_stored_tables(store: Store, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite all stored tables by month, and report the rows and files of each month.

    Every row stays as it is, repeats included; rows without a time are a month of their own. The new tables replace
    the old ones only after all of them hold the same rows, and only if nothing was appended meanwhile.
    """
    ready, report = {}, []
    for name, period in PERIOD.items():
        stamp = store.stamp(name)
        rows = _with_month(store.read_log(name), name)
        before = {r.year_month: r for r in rows.groupBy("year_month").agg(*_contents(rows)).collect()}
        row_bytes = store.size_in_bytes(name) / max(1, sum(r.row_count for r in before.values()))
        pieces = {month: -int(-r.row_count * row_bytes // file_bytes) for month, r in before.items()}
        version = store.prepare(name, _by_month(rows, pieces, period), folders="year_month")
        new = _with_month(store.read_version(name, version), name).withColumn("file", F.input_file_name())
        files = new.groupBy("year_month", "file").agg(*_contents(new))
        after = files.groupBy("year_month").agg(
            F.sum("row_count").alias("row_count"), F.sum("hashes").alias("hashes"), F.count("*").alias("files")).collect()
        if {r.year_month: (r.row_count, r.hashes) for r in after} != {m: (r.row_count, r.hashes) for m, r in before.items()}:
            raise RuntimeError(f"the compacted {name} does not hold the rows of the old one; nothing was replaced")
        ready[name] = stamp, version
        report += [(name, r.year_month, r.row_count, r.files) for r in after]
    changed = [name for name, (stamp, _) in ready.items() if store.stamp(name) != stamp]
    if changed:
        raise RuntimeError(f"{', '.join(changed)} changed during compaction; nothing was replaced")
    for name, (_, version) in ready.items():
        store.adopt(name, version)
    return store.spark.createDataFrame(report, "table_name string, year_month string, row_count long, files long")
