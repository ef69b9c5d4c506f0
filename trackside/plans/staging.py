"""Staging models built on the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from trackside.files import Folder
from trackside.operators import staging
from trackside.sources.tables import read_table, read_tables, table_path

_MODEL_SIZES_SQL = """
    SELECT 'stg_trips' AS model, count(*) AS n_rows, count(DISTINCT location) AS n_stops
    FROM stg_trips
    UNION ALL
    SELECT 'stg_stops', count(*), count(DISTINCT stop_id) FROM stg_stops
    UNION ALL
    SELECT 'stg_stop_time_updates', count(*), count(DISTINCT stop_id) FROM stg_stop_time_updates
    UNION ALL
    SELECT 'stg_route_stops', count(*), count(DISTINCT stop_id) FROM stg_route_stops
"""


def staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw tables and four models as views; return row and stop counts per model."""
    paths = {name: table_path(data_dir, name) for name in staging.REQUIRED_COLUMNS}
    # Infer schemas from the files: an explicit schema would fill a missing column with nulls.
    staging.staging_views(
        {
            name: spark.read.parquet(path)
            for name, path in paths.items()
            if Folder(spark, path).exists()
        }
    )
    return spark.sql(_MODEL_SIZES_SQL)


def underway_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter trip observations to trains that are underway."""
    return staging.underway_trips(read_table(spark, data_dir, "raw_trips"))


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations with their human-readable names."""
    return staging.stations(read_table(spark, data_dir, "raw_stops"))


def named_stop_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored stop time update with its stop name."""
    tables = read_tables(spark, data_dir, "raw_stop_time_updates", "raw_stops")
    return staging.named_stop_updates(*tables)


def route_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops served by each route."""
    return staging.route_stops(read_table(spark, data_dir, "raw_stop_times"))
