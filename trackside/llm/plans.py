"""Query plans that run each operator with its production parameters on a table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm import bpe, class_lm, language_id, quality, vector_search
from trackside.llm.html_extraction import extract_main_text
from trackside.llm.inputs import read_corpus, resolve_tokenizer_path
from trackside.llm.line_dedup import dedup_lines
from trackside.llm.packing import pack_documents
from trackside.llm.sharding import assign_shards
from trackside.llm.simhash import find_near_duplicate_groups
from trackside.llm.text import is_held_out, null_to_empty
from trackside.llm.vocabulary import Vocabulary


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest for 16 shards with equal row counts, stratified by source."""
    text_bytes = null_to_empty("text").cast("binary")
    manifest = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(manifest, n_shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with a similarity of at least 0.8 to an earlier line from each document."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(documents).withColumn("n_removed", F.size("removed_lines"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    vocabulary = Vocabulary.from_rank_file(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    documents = read_corpus(spark, data_dir, "documents")
    encoded_df = documents.select(
        "doc_id", bpe.encode("text", vocabulary).alias("tokens")
    )
    ids_string = F.concat_ws(" ", F.col("tokens.ids").cast("array<string>"))
    return encoded_df.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(ids_string, 256).alias("ids_sha256"),
        F.sha2(bpe.decode("tokens.ids", vocabulary), 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = is_held_out("doc_id", folds=3)
    models = language_id.fit_language_models(documents.filter(~held_out))
    prediction = language_id.predict_language("text", models)
    predictions_df = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return predictions_df.select("doc_id", "held_out", "found.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    documents = read_corpus(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    return quality.assess_quality(documents, quality.fit_references(documents)).drop(
        "lang", "text"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for each ``vec_id`` divisible by 100."""
    vector = vector_search.to_fixed_point("embedding").alias("vector")
    vectors = read_corpus(spark, data_dir, "embeddings").select("vec_id", vector)
    index = vector_search.build_approximation_file(vectors)
    return vector_search.search_top_k(
        index, vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    vocabulary = Vocabulary.from_json(resolve_tokenizer_path("byte_bpe_50k.json"))
    pieces = pack_documents(read_corpus(spark, data_dir, "documents"), vocabulary)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id",
        "url",
        "text",
        n_chars,
        "n_blocks",
        "n_repeated_blocks",
        "n_kept_blocks",
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log probability, holding out a fifth of the documents from training."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = is_held_out("doc_id", folds=5)
    model = class_lm.fit_class_model(documents.filter(~held_out))
    return class_lm.score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
