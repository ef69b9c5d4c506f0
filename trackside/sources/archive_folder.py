"""A landing folder with one ZIP file per timetable download, under any file names and subfolders.

A downloader that tracks versions names a file ``<source_id>_<archive_id>_<microseconds>.zip``, with
the download time in epoch microseconds. Any other file is treated as a separate source and dated by
its modification time.
"""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.files import Folder
from trackside.functions.times import epoch_micros, from_epoch_micros

_ARCHIVE_NAME_PATTERN = r"/(-?[0-9]+)_(-?[0-9]+)_(-?[0-9]+)\.zip\z"


def land_archives(
    archives_df: DataFrame, path: str, name: Column | None = None
) -> None:
    """Write each archive atomically as a file under ``path``.

    ``name`` may include subfolders. By default it encodes the source id, archive id and fetch time.
    """
    uri = Folder(archives_df.sparkSession, path).uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, output_dir = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for file_name, content in zip(batch["name"].to_pylist(), batch["content"]):
                target_path = f"{output_dir}/{file_name}"
                temp_path = f"{output_dir}/.{uuid.uuid4().hex}"
                filesystem.create_dir(target_path.rpartition("/")[0])
                with filesystem.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                filesystem.move(temp_path, target_path)
            yield batch.select(["name"])

    if name is None:
        name_parts = ("source_id", "archive_id", epoch_micros("fetched_at"))
        name = F.format_string("%d_%d_%d.zip", *name_parts)
    written_df = archives_df.select(name.alias("name"), "content").mapInArrow(
        write_files, "name string"
    )
    written_df.write.format("noop").mode("append").save()


def scan_zip_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``path``, ``modified`` time and ``content`` of each ``*.zip`` under a folder.

    Raises ``FileNotFoundError`` if the folder is missing or contains no archives.
    """
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"archive folder {path} does not exist")
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.zip", recursiveFileLookup=True
    )

    # Spark lists zero-byte files but never reads them, so they are added back from the scan's file
    # listing. That listing stays in the JVM.
    jvm = spark._jvm
    paths = jvm.scala.Predef.genericWrapArray(files_df._jdf.inputFiles()).toVector()
    if paths.isEmpty():
        raise FileNotFoundError(f"archive folder {path} holds no *.zip file")
    paths_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )

    def normalize_path(uri_column: str) -> Column:
        return F.regexp_replace(uri_column, r"\A(\w+):///", "$1:/").alias("path")

    modified = F.col("modificationTime").alias("modified")
    non_empty_files_df = files_df.select(
        normalize_path("_metadata.file_path"), modified, "content"
    )
    all_paths_df = DataFrame(paths_dataset.toDF(), spark).select(
        normalize_path("value")
    )
    empty_files_df = all_paths_df.join(
        non_empty_files_df.select("path"), "path", "left_anti"
    )
    return non_empty_files_df.unionByName(
        empty_files_df.withColumn("content", F.lit(b"")), allowMissingColumns=True
    )


def scan_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing folder as rows of ``archive_id``, ``source_id``, ``fetched_at``, ``content``.

    If the file name does not encode these, the ids are hashes of the file's path and modification
    time, and ``fetched_at`` is the modification time in UTC, or the epoch for a zero-byte file.
    """

    def parse_name_part(group: int) -> Column:
        return F.regexp_extract("path", _ARCHIVE_NAME_PATTERN, group).try_cast("long")

    modified_micros = F.coalesce(F.unix_micros("modified"), F.lit(0))
    return scan_zip_files(spark, path).select(
        F.coalesce(parse_name_part(2), F.xxhash64("path", modified_micros)).alias(
            "archive_id"
        ),
        F.coalesce(parse_name_part(1), F.xxhash64("path")).alias("source_id"),
        from_epoch_micros(F.coalesce(parse_name_part(3), modified_micros)).alias(
            "fetched_at"
        ),
        "content",
    )
