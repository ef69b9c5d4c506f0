"""Plans for inspecting timetable archives without loading them into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackside.functions import all_not_null
from trackside.jobs.timetable_load import extract_members, report_archives
from trackside.operators import editions
from trackside.operators.geometry import shape_stations
from trackside.primitives.ordered import get_first_rows
from trackside.schemas import GTFS_MEMBERS
from trackside.sinks.warehouse import Warehouse
from trackside.sources import archives
from trackside.sources.archive_folder import land_archives, scan_archives
from trackside.sources.tables import read_table
from trackside.workspace import materialize, new_checkpoint_path


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write archives to a landing directory and scan it to identify downloads with new content."""
    landing_dir = new_checkpoint_path(spark, "landing")
    land_archives(read_table(spark, data_dir, "timetable_archives"), landing_dir)
    return editions.archive_inventory(scan_archives(spark, landing_dir))


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in each archive and report archives that cannot be opened."""
    archives_df = read_table(spark, data_dir, "timetable_archives")
    entries = materialize(archives.archive_members(archives_df), "members")
    report_archives(
        entries.filter(all_not_null("reason")), archives_df, Warehouse.scratch(spark)
    )
    return entries.filter(F.isnull("reason")).drop("reason")


def archive_table(
    spark: SparkSession,
    data_dir: str,
    member: str = "trips.txt",
    schema: StructType | None = None,
) -> DataFrame:
    """Read one CSV member from every archive as a typed table and report archives missing it."""
    archives_df = read_table(spark, data_dir, "timetable_archives")
    member_schemas = {member: schema or archives.member_schema(archives_df, member)}
    return extract_members(archives_df, member_schemas, Warehouse.scratch(spark)).table(
        member
    )


def first_timetable_trips(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Preview the first ``n`` scheduled trips in the archives, in file order."""
    trips = archives.archive_table(
        read_table(spark, data_dir, "timetable_archives"), "trips.txt"
    )
    return get_first_rows(trips, ["archive_id", "row_index"], n)


def archive_shape_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations along each track shape for archives that contain all five GTFS tables."""
    archives_df = read_table(spark, data_dir, "timetable_archives")
    tables = extract_members(
        archives_df, GTFS_MEMBERS, Warehouse.scratch(spark)
    ).tables()
    return shape_stations(
        tables["shapes.txt"], tables["stops.txt"], within=["archive_id"]
    )


def timetable_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips added, removed or changed in each timetable edition."""
    return editions.timetable_changes(read_table(spark, data_dir, "timetable_archives"))
