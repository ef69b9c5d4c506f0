"""Read corpus tables from a data directory and locate tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from trackside.sources.tables import table_path

TOKENIZER_DIR_SETTING = "TOKENIZER_DIR"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    The file is only read on the machine that submits the job.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_SETTING)
    if not tokenizer_dir:
        raise ValueError(
            f"pass the folder of the tokenizer files, or set {TOKENIZER_DIR_SETTING}"
        )
    return Path(tokenizer_dir, name)
