"""CSV export of the curated table and its monthly and per-city summaries.

Output follows the common CSV dialect: UTF-8, a header row, comma separated, CRLF line
ends, fields quoted only when they hold a comma, quote or line break (quotes doubled),
null as an empty field, blanks kept, dates as ``YYYY-MM-DD``. Each relation is written as a
folder of part files by many tasks in parallel; every part starts with the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators.views import city_weather_dimension, monthly_weather_summary
from stratus.sources.tables import rename_parts, write_owned

LINE_END = "\r\n"
_ROW_IN_PARTITION = (1 << 33) - 1  # the bits of monotonically_increasing_id that count a partition's rows


def _quoted(text: Column) -> Column:
    return F.when(text.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def _field(field: T.StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        value = F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.coalesce(_quoted(value.cast("string")), F.lit(""))


def csv_records(df: DataFrame) -> DataFrame:
    """Each row as one CSV record, in column ``value``; a partition's first record has the header before it.

    Spark's own CSV writer would change line breaks inside fields, so records are written as text.
    """
    record = F.concat_ws(",", *[_field(f) for f in df.schema.fields])
    header = F.concat_ws(",", *[_quoted(F.lit(c)) for c in df.columns])
    first = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PARTITION)) == 0
    return df.select(F.when(first, F.concat(header, F.lit(LINE_END), record)).otherwise(record).alias("value"))


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV at ``path`` and return its number of rows.

    An earlier export there is replaced if this library wrote it. Without rows, the header is written alone.
    """
    spark, written = df.sparkSession, Observation()
    write_owned(spark, csv_records(df.observe(written, F.count(F.lit(1)).alias("rows"))), path, fmt="text", lineSep=LINE_END)
    rows = written.get["rows"]
    if not rows:
        header = spark.range(1).select(F.concat_ws(",", *[_quoted(F.lit(c)) for c in df.columns]).alias("value"))
        write_owned(spark, header, path, fmt="text", lineSep=LINE_END)
    rename_parts(spark, path, ".txt", ".csv")
    return rows


def export_curated(spark: SparkSession, obs: DataFrame, out_dir: str) -> DataFrame:
    """Export weather_observations, monthly_weather_summary and city_weather_dimension as CSV.

    Returns one row per relation with the number of data rows written.
    """
    relations = {
        "weather_observations": obs,
        "monthly_weather_summary": monthly_weather_summary(obs, ordered=True),
        "city_weather_dimension": city_weather_dimension(obs),
    }
    rows = [(name, write_csv(df, f"{out_dir.rstrip('/')}/{name}")) for name, df in relations.items()]
    return spark.createDataFrame(rows, "relation string, row_count bigint")
