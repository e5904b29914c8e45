"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from __future__ import annotations

from pathlib import Path
from random import Random

import corpus_pipeline
from tests.llm.support import FILLER_TEXT, random_text, with_conflicting_columns
from tests.support import values
from tickloom.llm import bpe
from tickloom.llm.frames import checkpoint
from tickloom.llm.queries import read_table
from tickloom.llm.vocabulary import load_vocabulary
from tickloom.runtime import create_literal_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_corpus(spark, corpus_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        df = with_conflicting_columns(
            create_literal_df(spark, tables.get(name, []), schema)
        )
        df.coalesce(2).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rng = Random(1)
    question = random_text(rng, 20)
    toxic_ids = set(range(0, 100, 4))
    texts = {
        n: random_text(rng, 60) + " grozzle vlyxwit" * (n in toxic_ids)
        for n in range(100)
    }
    texts |= {
        100: texts[1].upper(),
        101: None,
        102: "",
        103: f"{random_text(rng, 50)} {question}",
    }
    texts[104] = f"{FILLER_TEXT}password=made-up-1"
    rows = [
        (n, text, None, "web", text and len(text) or None) for n, text in texts.items()
    ]
    labels = [(n, int(n in toxic_ids)) for n in range(80)]
    rows += rows[:3]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(0, question)]
    )

    docs = read_table(spark, corpus_dir, "documents")
    schema, removed_ids = docs.schema, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        input_ids = set(values(docs, "doc_id"))
        docs = checkpoint(stage(spark, docs, corpus_dir))
        removed_ids.append(input_ids - set(values(docs, "doc_id")))
        if "n_chars" in docs.columns:
            assert docs.filter("n_chars != length(text)").isEmpty()
    assert removed_ids == [toxic_ids, {100, 102}, {103}, set(), set()]

    texts |= {101: "", 104: f"{FILLER_TEXT}[REDACTED]"}
    expected = [
        (n, text, True)
        for n, text in texts.items()
        if n not in set().union(*removed_ids)
    ]
    decoded_df = bpe.decode(docs, load_vocabulary(), keep=["doc_id", "round_trip"])
    assert values(decoded_df, "doc_id", "decoded", "round_trip") == expected


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()
