"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. Every stage
except the last preserves its input columns. Results are materialized between stages, so losing an
executor never recomputes an earlier stage. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm.inputs import read_corpus, resolve_tokenizer_path
from trackside.llm.language_id import fit_language_models, filter_identified_documents
from trackside.llm.line_dedup import dedup_lines
from trackside.llm.packing import pack_documents
from trackside.llm.quality import fit_references, filter_by_quality
from trackside.llm.simhash import drop_near_duplicates
from trackside.llm.vocabulary import Vocabulary
from trackside.workspace import materialize


def filter_quality(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or unlike any language in the corpus.

    Duplicate rows are kept or dropped together. Nulls in other columns do not affect the result.
    """
    return filter_by_quality(docs_df, fit_references(docs_df))


def filter_language(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or do not confidently match any labelled language.

    Rows are classified by text only and returned unchanged, even if ``lang`` is null or wrong.
    """
    return filter_identified_documents(docs_df, fit_language_models(docs_df))


def remove_repeated_lines(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line, and recompute ``n_chars``.

    No rows are dropped. Text becomes empty if all its lines are removed, and null text stays null.
    """
    nested_df = docs_df.select("doc_id", "text", F.struct("*").alias("original"))
    updated_row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs_df.columns:
        updated_row = updated_row.withField("n_chars", F.length("text").cast("long"))
    return (
        dedup_lines(nested_df)
        .select(updated_row.alias("original"))
        .select("original.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Documents with no words form a single cluster."""
    return drop_near_duplicates(docs_df, shingle_words=3, max_distance=2)


def pack(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids into 1,024-token sequences, treating null text as empty."""
    segments_df = pack_documents(
        docs_df, Vocabulary.from_json(resolve_tokenizer_path("byte_bpe_50k.json"))
    )
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs_df = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, sf_dir), name)
    return docs_df
