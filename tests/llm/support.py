"""Helpers for building small test corpora. All texts, people and credentials are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tickloom.runtime import create_literal_df

# Output and intermediate column names used by the operators, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "spans score token_ids decoded n_tokens n_words fingerprint component_id salt leader node doc "
    "label count c0 id"
).split() + ["a.b", "it`s"]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_literal_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names could cause collisions or quoting errors in an operator."""
    extra_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.selectExpr("*", *["'extra'"] * len(extra_columns)).toDF(
        *df.columns, *extra_columns
    )


def make_edge_case_documents(spark: SparkSession, text: str) -> DataFrame:
    """Create documents with a null ID, a duplicate ID (1), and null (2), empty (3) and long (4) text."""
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, None),
        (3, ""),
        (4, FILLER_TEXT + text),
    ]
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id bigint, text string").coalesce(2)
    )


def random_text(rng: Random, num_words: int) -> str:
    """Generate text from random pseudo-words of two or three syllables."""
    syllables = "ba le mo ri tu an es on ith ur ka ne".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values ordered by ``doc_id``, nulls first."""
    rows = df.select("doc_id", column).collect()
    return [
        value
        for _, value in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
    ]


# Longer than any operator's chunk size.
FILLER_TEXT = random_text(Random(0), 60_000) + "\n"
