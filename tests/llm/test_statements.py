"""Test corpus queries that can be expressed in plain SQL against their reference SQL."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql
from tickloom.llm import queries
from tickloom.statements import load_sql


@pytest.mark.parametrize(
    ("query", "name", "table", "changes"),
    [
        (
            queries.embedding_duplicates,
            "embedding_groups",
            "embeddings",
            [
                "-1 - vec_id",
                "transform(embedding, x -> float(x + vec_id % 5 / 100))",
                "label",
            ],
        ),
        (
            queries.archive_pages,
            "archived_pages",
            "pages",
            ["-1 - page_id", "url", "IF(page_id % 3 = 0, NULL, html)"],
        ),
    ],
)
def test_query_matches_reference_sql_on_sample_with_modified_duplicates(
    spark, sample_folder, tmp_path, query, name, table, changes
):
    sample_df = queries.read_table(spark, sample_folder, table)
    sample_df.union(sample_df.selectExpr(*changes)).write.parquet(
        str(tmp_path / f"{table}.parquet")
    )
    assert_matches_sql(query(spark, str(tmp_path)), load_sql(name), tmp_path)
