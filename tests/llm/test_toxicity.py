"""Test the toxicity classifier on held-out texts. Toxic terms here are synthetic nonsense words."""

from __future__ import annotations

from random import Random
from zlib import crc32

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import values
from tickloom.llm import queries
from tickloom.llm.frames import bounded_sample
from tickloom.llm.toxicity import (
    NgramExtractor,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tickloom.runtime import create_literal_df

LABELS_SCHEMA = "doc_id bigint, toxic int"


def random_toxic_text(rng: Random, num_words: int) -> str:
    return " ".join(
        rng.choice(["grozz", "vlyxw"]) + random_text(rng, 1) for _ in range(num_words)
    )


def make_labelled_texts(rng: Random, count: int) -> tuple[list[str], list[int]]:
    labels = [int(i % 5 == 0) for i in range(count)]
    return [
        f"{random_text(rng, rng.randint(5, 200))} {random_toxic_text(rng, 3 * y)}"
        for y in labels
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_texts(Random(1), 300)
    edge_case_labels = [(None, 1), (300, 0), (301, None), (302, 7), (999, 1), (0, 1)]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, None, "grozz", "grozz"])
    )
    labels_df = with_conflicting_columns(
        create_literal_df(spark, [*enumerate(labels), *edge_case_labels], LABELS_SCHEMA)
    )
    return train_toxicity(docs, labels_df, TrainingConfig(max_examples=150))


def test_classifies_held_out_texts_case_insensitively(model):
    texts, labels = make_labelled_texts(Random(2), 200)
    scores = model.scores(pa.array(texts))
    assert (scores >= 0.7).tolist() == list(map(bool, labels))
    assert [
        model.scores(pa.array([text.upper()]))[0] for text in texts
    ] == scores.tolist()


def test_ngrams_do_not_cross_word_or_row_boundaries():
    hashes, row_indices, counts = NgramExtractor([4]).counts(
        pa.array(["Ab, ab c", "", "abcd ab"])
    )
    assert sorted(zip(row_indices, counts, strict=True)) == [
        (0, 2),
        (2, 1),
        (2, 1),
        (2, 1),
        (2, 1),
    ]
    assert len(set(hashes)) == 4


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    docs = make_edge_case_documents(spark, random_toxic_text(Random(3), 200))
    scores = collect_by_doc_id(score_toxicity(docs, model, keep=docs.columns), "score")
    assert [score >= 0.7 for score in scores] == [True, True, True, False, False, True]
    assert 0 < scores[3] == scores[4]
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id", "text", "score") == [
        (2, None, "extra"),
        (3, "", "extra"),
    ]


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_scores_are_neutral_when_training_data_lacks_a_class(spark, labels):
    docs = make_documents(spark, ["grozz grozz", "vlyxw"])
    untrained_model = train_toxicity(
        docs, create_literal_df(spark, labels, LABELS_SCHEMA)
    )
    assert collect_by_doc_id(score_toxicity(docs, untrained_model), "score") == [
        0.5,
        0.5,
    ]
    assert score_toxicity(make_documents(spark, []), untrained_model).isEmpty()


def test_bounded_sample_is_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5_000, 1, num_partitions), "id", 20)
        for num_partitions in (1, 7)
    ]
    expected_df = spark.range(5_000).orderBy(F.xxhash64("id")).limit(20)
    assert values(samples[0]) == values(samples[1]) == values(expected_df)


def test_query_predicts_held_out_labels_without_leakage(spark, sample_folder, tmp_path):
    labels_df = queries.read_table(spark, sample_folder, "labels")
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_folder}/documents.parquet")

    scored_rows = (
        queries.toxicity_scores(spark, str(tmp_path))
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    for label, min_recall in ((0, 0.98), (1, 0.7)):
        predictions = [
            row.predicted for row in scored_rows if row.held_out and row.toxic == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
