"""Table setup, the feed-folder reader and the command lines."""

from __future__ import annotations

import os

import pytest

from gustline import cli
from gustline.plans import catalog
from gustline.session import fresh_dir
from tests.compare import assert_same_rows, duckdb_result


def test_create_and_reset_tables(spark):
    location = fresh_dir(spark, "catalog-test")
    names = catalog.create_tables(spark, "weather_test", location)
    assert len(names) == 3
    cols = [f.name for f in spark.table("weather_test.monthly_aggregate_temperature").schema]
    assert {"wsid", "year", "month", "stdev", "update_time"} <= set(cols)
    catalog.create_tables(spark, "weather_test", location)  # idempotent
    catalog.reset_tables(spark, "weather_test")
    assert not spark.catalog.tableExists("weather_test.raw_weather_data")


def test_rebuilt_tables_match_sql(spark, small_dir):
    expected = duckdb_result(small_dir, catalog.STATION_EXTREMES_SQL)
    for _ in range(2):  # a second run leaves nothing of the first
        got = catalog.tables_rebuild(spark, small_dir, "weather_rebuilt")
        assert_same_rows(got, expected, ["table_name", "wsid"])
    assert spark.table("weather_rebuilt.moving_average_temperature").count() > 0
    catalog.reset_tables(spark, "weather_rebuilt")


def test_aggregate_command_validates_arguments():
    with pytest.raises(ValueError):
        cli.main(["aggregate", "2025", "--tables", "/nonexistent", "--table", "/nonexistent"])
    with pytest.raises(ValueError):
        cli.main(["aggregate", "2025", "March", "--tables", "/nonexistent", "--table", "/nonexistent"])
