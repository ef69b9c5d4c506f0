"""Import published timetable ZIPs as raw data, accepting any file name, member or schema."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from trackside.functions import all_not_null
from trackside.primitives.joins import skew_safe_join
from trackside.schemas import LONG, STRING, build_schema
from trackside.sinks.loads import WriteOnceTable
from trackside.sinks.tables import Partitioning, Table
from trackside.sinks.warehouse import Warehouse
from trackside.sources.archive_folder import scan_zip_files
from trackside.sources.archives import text_members
from trackside.workspace import materialize

log = logging.getLogger(__name__)

_IMPORTED_RECORDS_SCHEMA = build_schema(
    sha256=STRING,
    reason=STRING,
    member=STRING,
    row_index=LONG,
    fields=ArrayType(STRING),
)
_IMPORT_PROBLEMS_SCHEMA = build_schema(
    path=STRING, sha256=STRING, member=STRING, reason=STRING
)

# Matches an integer that fits in a long and round-trips to the same string.
_INTEGER_PATTERN = "-?(0|[1-9][0-9]{0,17})"


def import_problems_table(warehouse: Warehouse) -> Table:
    """Return the table of invalid archives and members in the most recently imported folder."""
    return warehouse.table("import_problems", _IMPORT_PROBLEMS_SCHEMA)


def import_archives(folder: str, warehouse: Warehouse) -> None:
    """Import every valid top-level ``*.txt`` member of the ZIP files under ``folder``.

    Archives are deduplicated by the SHA-256 of their content. Identical files are extracted once,
    and archives imported by an earlier run are skipped.
    """
    store = _imported_records_store(warehouse)
    files = scan_zip_files(warehouse.spark, folder)
    digests = materialize(
        files.select("path", F.sha2("content", 256).alias("sha256")), "digests"
    )
    new_archives = store.unseen(
        digests.groupBy("sha256").agg(F.min("path").alias("path"))
    )
    new_archives = materialize(new_archives, "new-archives")
    if not new_archives.isEmpty():
        store.add(
            text_members(files.join(new_archives, "path"), "sha256"), new_archives
        )

    problems = import_problems_table(warehouse)
    problems.replace(
        skew_safe_join(digests, store.rows().filter(all_not_null("reason")), "sha256")
    )
    if count := problems.rows().count():
        log.warning("%d unusable archives or members; see %s", count, problems.path)


def read_imported_member(warehouse: Warehouse, sha256: str, member: str) -> DataFrame:
    """Read an imported member with a zero-based ``row_index`` and a string column per header field."""
    is_valid_member = (
        (F.col("sha256") == sha256) & (F.col("member") == member) & F.isnull("reason")
    )
    records = (
        _imported_records_store(warehouse).rows([sha256[:1]]).filter(is_valid_member)
    )
    header = records.filter(F.isnull("row_index")).first()
    if header is None:
        raise KeyError(f"no member {member} was imported from archive {sha256}")
    columns = (
        F.col("fields")[index].alias(name) for index, name in enumerate(header.fields)
    )
    return records.filter(all_not_null("row_index")).select("row_index", *columns)


def describe_imports(warehouse: Warehouse) -> DataFrame:
    """Profile each imported column: inferred type, row count, null count and distinct count."""
    is_header = F.col("is_header")
    text = F.col("text")
    frequency = F.col("count")
    value = F.when(~is_header, text)

    def all_match(pattern: str) -> Column:
        return F.bool_and(value.rlike(rf"\A{pattern}\z"))

    inferred_type = (
        F.when(all_match(_INTEGER_PATTERN), "bigint")
        .when(all_match(rf"{_INTEGER_PATTERN}(\.[0-9]+)?"), "double")
        .otherwise("string")
    )
    fields = F.posexplode("fields").alias("column_index", "text")
    return (
        _imported_records_store(warehouse)
        .rows()
        .select("sha256", "member", F.isnull("row_index").alias("is_header"), fields)
        .groupBy("sha256", "member", "column_index", is_header, text)
        .count()
        .groupBy("sha256", "member", "column_index")
        .agg(
            F.max(F.when(is_header, text)).alias("column_name"),
            inferred_type.alias("inferred_type"),
            F.sum(F.when(is_header, 0).otherwise(frequency)).alias("n_rows"),
            F.sum(F.when(text.isNull(), frequency).otherwise(0)).alias("n_null"),
            F.count(value).alias("n_distinct"),
        )
    )


def _imported_records_store(warehouse: Warehouse) -> WriteOnceTable:
    partitioning = Partitioning("first_digit", F.substring("sha256", 1, 1))
    return WriteOnceTable(
        warehouse.table("imported_records", _IMPORTED_RECORDS_SCHEMA, partitioning),
        "sha256",
    )
