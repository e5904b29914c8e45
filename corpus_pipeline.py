"""Pipeline that cleans raw documents and tokenizes them for training.

Every stage takes a SparkSession, the output of the previous stage, and the corpus directory, which
also contains the ``labels`` and ``benchmark`` tables. All stages except the last preserve the input
schema. Intermediate results are written to the shared checkpoint directory and read back, so losing
an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import bpe
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.frames import checkpoint, clean_text_column
from tickloom.llm.queries import read_table, toxicity_model
from tickloom.llm.secret_samples import build_labelled_samples
from tickloom.llm.secret_scan import PLACEHOLDER, redact_secrets, train_randomness_model
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.toxicity import drop_toxic
from tickloom.llm.vocabulary import load_vocabulary


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. Null text is scored as empty."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID per SimHash cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. Other rows are unchanged."""
    redacted_df = redact_secrets(
        docs, train_randomness_model(build_labelled_samples(docs))
    )
    redacted_length = F.when(F.col("text").contains(PLACEHOLDER), F.length("text"))
    return redacted_df.withColumn("n_chars", F.coalesce(redacted_length, "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token IDs and a round-trip check. Null text yields no tokens."""
    texts_df = docs.select(
        "doc_id", "text", F.sha2(clean_text_column("text"), 256).alias("text_sha256")
    )
    decoded_df = bpe.round_trip(
        texts_df, load_vocabulary(), keep=("doc_id", "text_sha256")
    )
    return decoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "decoded_sha256",
        (F.col("decoded_sha256") == F.col("text_sha256")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every cleaning stage on the corpus in ``sf_dir`` and tokenize the remaining documents."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)
