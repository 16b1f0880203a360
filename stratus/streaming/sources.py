"""Streaming reads of tables and an idempotent sink for updated aggregate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas
from stratus.sources.tables import _fs, write_owned


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of part files) as a stream of new files."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath) and fs.isFile(jpath):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def epoch_sink(path: str):
    """A ``foreachBatch`` function writing each micro-batch to ``<path>/epoch=<id>``.

    A replayed epoch overwrites its own folder, so a restart never doubles a row.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        write_owned(batch.sparkSession, batch, f"{path.rstrip('/')}/epoch={epoch_id}")
    return write


def latest_by_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """The newest written version of each key from an :func:`epoch_sink` folder."""
    if not has_parquet_tree(spark, path):
        return None
    versions = spark.read.parquet(path)
    cols = [c for c in versions.columns if c not in keys]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("epoch")).alias("v"))
    return latest.select(*keys, *[F.col("v." + c).alias(c) for c in cols if c != "epoch"])


def has_parquet_tree(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))

