"""Write DataFrames as the CSV members of ZIP files."""

import itertools
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.files import Folder
from trackside.primitives.unions import union_all


def write_zip_files(members: Mapping[str, DataFrame], path: str) -> None:
    """Write each DataFrame as a CSV member with a header, into the ZIP named by ``file_name``.

    A member's records are sorted lexicographically. A single task streams each ZIP to a hidden
    temporary file and then moves it into place, so files are replaced atomically.
    """
    columns_by_member = {
        member: df.drop("file_name").columns for member, df in members.items()
    }
    lines_df = union_all(
        [
            df.select(
                "file_name",
                F.lit(member).alias("member"),
                _format_csv_line(columns_by_member[member]),
            )
            for member, df in members.items()
        ]
    )
    uri = Folder(lines_df.sparkSession, path).uri

    def iter_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[str, str, pa.Buffer]]:
        """Yield the concatenated text of each run of lines with the same file and member."""
        for batch in batches:
            run_ends = [
                pc.run_end_encode(batch[name]).run_ends
                for name in ("file_name", "member")
            ]
            offsets = np.append(0, np.union1d(*run_ends)).astype(np.int32)
            chunks = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["line"]), ""
            )
            for first_row, chunk in zip(batch.take(offsets[:-1]).to_pylist(), chunks):
                yield first_row["file_name"], first_row["member"], chunk.as_buffer()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, output_dir = fs.FileSystem.from_uri(uri)
        filesystem.create_dir(output_dir)
        for file_name, file_chunks in itertools.groupby(
            iter_chunks(batches), itemgetter(0)
        ):
            temp_path = f"{output_dir}/.{uuid.uuid4().hex}"
            with (
                filesystem.open_output_stream(temp_path) as file,
                zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive,
            ):
                for member, member_chunks in itertools.groupby(
                    file_chunks, itemgetter(1)
                ):
                    with archive.open(member, "w", force_zip64=True) as stream:
                        stream.write(
                            f"{','.join(columns_by_member[member])}\n".encode()
                        )
                        stream.writelines(chunk for *_, chunk in member_chunks)
            filesystem.move(temp_path, f"{output_dir}/{file_name}")
            yield pa.record_batch({"file_name": [file_name]})

    sorted_df = lines_df.repartition("file_name").sortWithinPartitions(
        *lines_df.columns
    )
    sorted_df.mapInArrow(write_files, "file_name string").write.format("noop").mode(
        "append"
    ).save()


def _format_csv_line(columns: Iterable[str]) -> Column:
    def format_field(name: str) -> Column:
        text = F.coalesce(F.col(name).cast("string"), F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike('[",\r\n]'), quoted).otherwise(text)

    return F.concat(F.concat_ws(",", *map(format_field, columns)), F.lit("\n")).alias(
        "line"
    )
