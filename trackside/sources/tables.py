"""Read input tables from a data directory. Table ``name`` is the file or directory ``name.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from trackside.schemas import INPUT_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a streaming file source.

    A backlog is processed in micro-batches of up to ``max_files_per_batch`` files; none is skipped.
    """
    # A glob pattern can match a single file, whereas Spark requires a plain path to be a directory.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(INPUT_TABLES[name])
    return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(pattern)
