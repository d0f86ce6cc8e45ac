"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    col,
    crc32,
    length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from cohortloom.llm import (
    basic_filters,
    contamination,
    licenses,
    near_duplicates,
    packing,
    passages,
    quality,
    repeats,
    token_counts,
    token_files,
    toxicity,
    web_archive,
)
from cohortloom.llm.labels import is_held_out
from cohortloom.llm.subwords import SubwordClassifier
from cohortloom.llm.tasks import stored
from cohortloom.llm.text_statistics import STATISTICS
from cohortloom.llm.tokenizing import get_tokenizer_path
from cohortloom.workspace import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_END_ID, FILE_END_ID = 2, 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts = token_counts.with_token_counts(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(BYTE_VOCABULARY)
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and return per-document removal counts and a digest of the kept text."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using Jaccard similarity >= 0.9 on three-word shingles."""
    grouped = near_duplicates.with_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=3, percent=90
    )
    return grouped.select("doc_id", "n_shingles", "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the rules and the calibrated isolation forest."""
    docs_with_stats = quality.with_rule_statistics(
        read_table(spark, data_dir, "documents")
    )
    statistics = stored(
        docs_with_stats.select("doc_id", *STATISTICS, "base_failed"), "statistics"
    )
    scored = quality.QualityModel.fit(
        statistics, read_table(spark, data_dir, "labels")
    ).judge(statistics)
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "anomaly_score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the WARC records back, and return their header fields, payload size and digest."""
    path = new_scratch_path(spark, "web-archive")
    web_archive.archive_pages(read_table(spark, data_dir, "pages"), path)
    record = col("record")
    return web_archive.restore_records(spark, path).select(
        web_archive.header_field(record, web_archive.PAGE_ID_FIELD)
        .cast("long")
        .alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        web_archive.header_field(record, "WARC-Type").alias("record_type"),
        web_archive.header_field(record, web_archive.REFERS_TO_PAGE_FIELD)
        .cast("long")
        .alias("refers_to"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and the minimum word edit distance among the matches."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination.with_benchmark_matches(documents, benchmark).select(
        "doc_id",
        "contaminated",
        array_distinct("matches.item_id").alias("item_ids"),
        array_min("matches.distance").alias("min_distance"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences and notices detected in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the sequence id and offset of each piece."""
    pieces = packing.tokenize_and_split(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(BYTE_VOCABULARY),
        SEQUENCE_END_ID,
    )
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def toxicity_model(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    """Train a toxicity classifier on the labelled documents, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train_toxicity_classifier(
        read_table(spark, data_dir, "documents"), labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it was held out from training."""
    scored = toxicity.with_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's location and token id checksum."""
    path = new_scratch_path(spark, "token-files")
    documents = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        documents, path, get_tokenizer_path(WORD_VOCABULARY), FILE_END_ID
    )
    return (
        token_files.read_token_files(spark, path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of the five filters removes per source at each step of all 120 filter permutations."""
    return basic_filters.audit_basic_filters(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50+ words across documents and return removal counts and a digest of the kept words."""
    deduplicated = passages.remove_shared_passages(
        read_table(spark, data_dir, "documents")
    )
    normalized_text = trim(regexp_replace("kept", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
