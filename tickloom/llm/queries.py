"""Predefined corpus jobs, each applying one operator to a full table in a corpus folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import bpe, pii_patterns, secret_scan, toxicity, warc
from tickloom.llm.decontamination import find_overlaps
from tickloom.llm.embedding_dedup import embedding_groups
from tickloom.llm.license_templates import BASE_PHRASES
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.pii import find_pii, train_tagger
from tickloom.llm.pii_examples import generate_synthetic_examples, sample_passages
from tickloom.llm.secret_samples import build_labelled_samples
from tickloom.llm.simhash import cluster_by_simhash
from tickloom.llm.spans import summarize_spans
from tickloom.llm.token_counts import count_tokens
from tickloom.llm.vocabulary import load_vocabulary
from tickloom.moments import BUILD_TIME
from tickloom.runtime import new_temp_path

CONTEXT_TOKENS = 512


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the one-third holdout split used to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the holdout split."""
    train_labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return toxicity.train_toxicity(read_table(spark, folder, "documents"), train_labels)


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages that match a benchmark item, allowing two mismatched words per 13-gram."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(docs, benchmark)


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    return bpe.round_trip(
        read_table(spark, folder, "documents"), load_vocabulary()
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    model = toxicity_model(spark, folder)
    scored = toxicity.score_toxicity(read_table(spark, folder, "documents"), model)
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with a count for each pattern-based kind."""
    docs = read_table(spark, folder, "documents")
    findings = find_pii(
        docs, train_tagger(generate_synthetic_examples(sample_passages(docs)))
    )
    return findings.select(
        "doc_id", *summarize_spans(F.col("spans"), pii_patterns.PATTERN_KINDS)
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document and flag those exceeding a 512-token context window."""
    counts = count_tokens(read_table(spark, folder, "documents"), load_vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licenses each document names or quotes; ``score`` is the highest template coverage.

    The ``base`` columns and the word positions cover only the three ``BASE_PHRASES``.
    """

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    base_spans = F.filter("spans", lambda span: span["template"] < len(BASE_PHRASES))
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("bigint").alias("n_base"),
        F.array_min(base_spans["first_word"]).alias("first_word"),
        F.array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential spans, with a count for each pattern-based kind."""
    docs = read_table(spark, folder, "documents")
    model = secret_scan.train_randomness_model(build_labelled_samples(docs))
    findings = secret_scan.find_secrets(docs, model)
    return findings.select(
        "doc_id", *summarize_spans(F.col("spans"), secret_scan.PATTERN_KINDS)
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings within each label at a cosine similarity threshold of 0.98.

    Returns each vector's links, its cluster and whether deduplication retains it.
    """
    return embedding_groups(read_table(spark, folder, "embeddings"))


def archive_pages(
    spark: SparkSession, folder: str, captured_at: datetime = BUILD_TIME
) -> DataFrame:
    """Write all pages to temporary WARC archives and read back each record's metadata."""
    pages = read_table(spark, folder, "pages")
    archive_path = new_temp_path(spark)
    warc.write_archives(warc.pages_to_captures(pages, captured_at), archive_path)
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_path, payloads=False)
    )
    refers_to = F.col("original.page_id").alias("refers_to")
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest ID in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of two.
    """
    clusters = cluster_by_simhash(read_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
