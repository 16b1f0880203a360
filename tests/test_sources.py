"""Table scans under declared schemas, empty missing tables, and temp-view registration."""

from __future__ import annotations

from stratus import schemas
from stratus.sources.tables import read_table, register_views
from tests.conftest import sf


def test_missing_table_reads_empty_with_schema(spark, workdir):
    df = read_table(spark, workdir, "weather_observations")
    assert df.count() == 0
    assert df.schema == schemas.WEATHER_OBSERVATIONS


def test_tables_read_under_declared_schema(spark):
    for name, schema in schemas.TABLES.items():
        df = read_table(spark, sf("odd"), name)
        assert [f.name for f in df.schema.fields] == [f.name for f in schema.fields]
        assert [f.dataType for f in df.schema.fields] == [f.dataType for f in schema.fields]


def test_registered_views_answer_sql(spark):
    names = register_views(spark, sf("odd"))
    assert "monthly_weather_summary" in names
    n = spark.sql("SELECT count(*) FROM weather_observations").first()[0]
    assert n == read_table(spark, sf("odd"), "weather_observations").count()
    months = spark.sql("SELECT count(*) FROM monthly_weather_summary").first()[0]
    assert months == spark.sql(
        "SELECT count(DISTINCT city, date_format(observation_date, 'yyyy-MM')) FROM weather_observations").first()[0]
