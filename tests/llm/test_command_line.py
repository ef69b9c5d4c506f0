"""Test the command-line interface for the corpus plans."""

import pyarrow.parquet as pq

from trackside.llm.__main__ import main


def test_writes_plan_output(spark, small_dir, sample_documents, tmp_path):
    main(
        [
            "stratified_shards",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "manifest"),
        ]
    )
    assert pq.read_table(tmp_path / "manifest").num_rows == len(sample_documents)
