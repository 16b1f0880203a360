"""Reading tables under their declared schemas, and the store that loads append to.

A store is a folder of Parquet tables, one sub-folder per table. It may sit on top of a
read-only *seed*: a folder of earlier tables (``<seed>/<name>.parquet``) that the store reads
as if they were its own first rows. Loads only ever append new part files. A rewrite puts the whole
new table into a folder of its own and then names it current by creating one empty file, so readers
find either the old table or the new one, whenever it is interrupted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus import schemas


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def has_parquet(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a Parquet file or a folder holding Parquet part files."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return False
    if fs.isFile(jpath):
        return True
    return any(st.getPath().getName().endswith(".parquet") for st in fs.listStatus(jpath))


def touch(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


OWNER_MARKER = "_stratus_owned"


def write_owned(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Write ``df`` to ``path``, replacing an earlier output there only if this library wrote it.

    Each output folder gets a marker file after the write (Spark readers skip names starting
    with ``_``). A folder without the marker is never replaced: the write fails instead.
    """
    if path_exists(spark, path) and not path_exists(spark, f"{path.rstrip('/')}/{OWNER_MARKER}"):
        raise FileExistsError(f"{path} exists and was not written by this library; not replacing it")
    df.write.mode("overwrite").options(**options).format(fmt).save(path)
    touch(spark, f"{path.rstrip('/')}/{OWNER_MARKER}")


def rename_parts(spark: SparkSession, path: str, ending: str, to: str) -> None:
    """Give the files just written to ``path`` another ending."""
    fs, folder = _fs(spark, path)
    for st in fs.listStatus(folder):
        name = st.getPath().getName()
        if name.endswith(ending):
            fs.rename(st.getPath(), spark._jvm.org.apache.hadoop.fs.Path(folder, name.removesuffix(ending) + to))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.TABLES[name])


# File schemas already read, by path: reading a footer is a Spark job, and tables are re-read
# many times by one load. Only the physical schema is kept; rows are always read afresh.
_FILE_SCHEMAS: dict[str, object] = {}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` under the table's declared schema; a missing table is empty."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = schemas.TABLES[name]
    if path in _FILE_SCHEMAS:
        df = spark.read.schema(_FILE_SCHEMAS[path]).parquet(path)
    elif not has_parquet(spark, path):
        return empty_table(spark, name)
    else:
        df = spark.read.parquet(path)
        _FILE_SCHEMAS[path] = df.schema
    # Select declared columns in declared order; extra columns in the file are ignored.
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Register every table of ``folder`` and the three curated views as temporary views."""
    from stratus.operators.views import city_weather_dimension, daily_weather_summary, monthly_weather_summary

    for name in schemas.TABLES:
        read_table(spark, folder, name).createOrReplaceTempView(name)
    obs = read_table(spark, folder, "weather_observations")
    daily_weather_summary(obs).createOrReplaceTempView("daily_weather_summary")
    monthly_weather_summary(obs).createOrReplaceTempView("monthly_weather_summary")
    city_weather_dimension(obs).createOrReplaceTempView("city_weather_dimension")
    return [*schemas.TABLES, "daily_weather_summary", "monthly_weather_summary", "city_weather_dimension"]


class Store:
    """The four stored tables of the loader, kept as Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None
        self._staged: dict[str, list[str]] = {}

    def _version(self, name: str) -> int:
        """How often the table has been rewritten in full."""
        fs, jpath = _fs(self.spark, f"{self.root}/_{name}_versions")
        return max((int(st.getPath().getName()) for st in fs.listStatus(jpath)), default=0) if fs.exists(jpath) else 0

    def location(self, name: str, version: int | None = None) -> str:
        version = self._version(name) if version is None else version
        return f"{self.root}/{name}" + (f"-v{version}" if version else "")

    def _holds_rows(self, name: str, version: int) -> bool:
        return bool(version) or has_parquet(self.spark, self.location(name, version))

    def read_log(self, name: str) -> DataFrame:
        """All rows as appended, with load_seq: the request within its load, null for rows of the seed."""
        schema = T.StructType([*schemas.TABLES[name].fields, T.StructField("load_seq", T.LongType())])
        version = self._version(name)
        parts = []
        if self.seed and not version:
            parts.append(read_table(self.spark, self.seed, name).withColumn("load_seq", F.lit(None).cast("long")))
        if self._holds_rows(name, version):
            parts.append(self.read_version(name, version))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read(self, name: str) -> DataFrame:
        """Current rows of a stored table: seed rows (unless rewritten) and appended parts.

        A run is appended when it opens and again when it closes; only its latest record counts. Runs are
        told apart by batch id and request, since callers may give several requests one batch id.
        """
        log = self.read_log(name)
        columns = [f.name for f in schemas.TABLES[name].fields]
        if name != "pipeline_runs" or not self._holds_rows(name, self._version(name)):
            return log.select(columns)
        rank = F.struct(F.col("finished_at").isNotNull(), F.col("finished_at"))
        own = log.filter(F.col("load_seq").isNotNull()).groupBy("batch_id", "load_seq").agg(
            F.max_by(F.struct(*columns), rank).alias("r"))
        return log.filter(F.col("load_seq").isNull()).select(columns).unionByName(own.select("r.*"))

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows; a column load_seq, which tells a load's requests apart, is kept beside the declared ones."""
        self._as_stored(name, df).write.mode("append").parquet(self.location(name))

    @staticmethod
    def _as_stored(name: str, df: DataFrame, *more: str) -> DataFrame:
        seq = F.col("load_seq") if "load_seq" in df.columns else F.lit(None)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TABLES[name].fields], seq.cast("long").alias("load_seq"), *more)

    def size_in_bytes(self, name: str) -> int:
        """Bytes of the files that hold the table now, those of the seed included."""
        version = self._version(name)
        paths = [self.location(name, version)] + ([f"{self.seed}/{name}.parquet"] if self.seed and not version else [])
        found = [_fs(self.spark, path) for path in paths]
        return sum(fs.getContentSummary(jpath).getLength() for fs, jpath in found if fs.exists(jpath))

    # -- totals: what a load needs to know of a whole table, kept so that the next load need not read it -------
    def stamp(self, name: str) -> str:
        """Text that changes whenever the table does. It comes from the file listing, not from the rows."""
        version = self._version(name)
        fs, jpath = _fs(self.spark, self.location(name, version))
        found = fs.getContentSummary(jpath) if fs.exists(jpath) else None
        return f"{version}:{found.getFileCount()}:{found.getLength()}" if found else f"{version}"

    def note_totals(self, name: str, totals: dict[str, int]) -> None:
        """Keep totals of the table as it stands now."""
        fs, jpath = _fs(self.spark, f"{self.root}/_totals/{name}")
        out = fs.create(jpath, True)
        out.write(bytearray(json.dumps({"stamp": self.stamp(name), "totals": totals}).encode()))
        out.close()

    def totals(self, name: str) -> dict[str, int] | None:
        """The totals last noted, or None if the table has changed since then."""
        fs, jpath = _fs(self.spark, f"{self.root}/_totals/{name}")
        if not fs.exists(jpath):
            return None
        stream = fs.open(jpath)
        text = bytes(self.spark._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)).decode()
        stream.close()
        try:
            kept = json.loads(text)
        except ValueError:  # an interrupted write
            return None
        return kept["totals"] if kept["stamp"] == self.stamp(name) else None

    def last_id(self, name: str, column: str) -> int:
        """The highest id in use; 0 for an empty table."""
        return (self.totals(name) or {}).get(column) or self.read_log(name).agg(F.coalesce(F.max(column), F.lit(0))).first()[0]

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` once to a staging folder of this store and read it back.

        Later steps derive from the written copy, so appending to a table that ``df`` reads
        cannot change it, and a lost executor does not recompute non-repeatable columns.
        """
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        write_owned(self.spark, df, path)
        self._staged.setdefault(label, []).append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self, *labels: str) -> None:
        """Delete staging folders this store object wrote under ``labels`` (and nothing else).

        Call only once no DataFrame still in use reads them.
        """
        for label in labels:
            for path in self._staged.pop(label, []):
                fs, jpath = _fs(self.spark, path)
                fs.delete(jpath, True)

    def rewrite(self, name: str, df: DataFrame) -> None:
        """Replace a stored table with ``df`` (which may read the table itself) in one step.

        The new version is complete before it is named current; what an interrupted attempt left behind
        is never read, and the next attempt replaces it. Pass the rows of ``read_log`` on with their load_seq,
        or a retried load no longer knows which of them are its own.
        """
        self.adopt(name, self.prepare(name, df))

    def prepare(self, name: str, df: DataFrame, folders: str | None = None) -> int:
        """Write the next version of a table, which nobody reads before ``adopt``; returns its number.

        With ``folders``, a column of df, the files lie in one folder for each of its values.
        """
        version = self._version(name) + 1
        by = [folders] if folders else []
        self._as_stored(name, df, *by).write.mode("overwrite").partitionBy(*by).parquet(self.location(name, version))
        return version

    def read_version(self, name: str, version: int) -> DataFrame:
        """The rows of one version, with load_seq. Files may lie in folders below it."""
        schema = T.StructType([*schemas.TABLES[name].fields, T.StructField("load_seq", T.LongType())])
        return self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(self.location(name, version))

    def adopt(self, name: str, version: int) -> None:
        """Make a prepared version the current one."""
        touch(self.spark, f"{self.root}/_{name}_versions/{version}")
