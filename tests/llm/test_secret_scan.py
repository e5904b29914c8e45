"""Test secret scanning against reference regexes and held-out strings. All credentials are fake."""

from __future__ import annotations

import re
from base64 import b32encode, b64encode
from hashlib import sha256
from random import Random

import pytest

from tests.llm.support import (
    FILLER_TEXT,
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
)
from tests.support import values
from tickloom.llm import queries
from tickloom.llm.secret_samples import build_labelled_samples
from tickloom.llm.secret_scan import (
    find_secrets,
    redact_secrets,
    train_randomness_model,
)

FAKE_API_KEY = "q7Zx2LmV9pTk4RwB8nYc3HsD"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

# Secret kind -> (regex, capture group to check, minimum length of that group).
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}

IDENTIFIERS = [
    "AbstractSingletonProxyFactoryBean",
    "internationalization_and_localization",
    "MAXIMUM_RETRY_COUNT_EXCEEDED",
    "src/main/resources/templates/checkout",
    "quarterly-revenue-forecast-2024-03",
    "XMLHttpRequestEventTarget",
    "convertUtf8ToBase64String",
    "Donaudampfschifffahrtsgesellschaft",
    "-" * 40,
    "_" * 40,
    "x" * 40,
    "12345678901234567890123",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(build_labelled_samples(make_documents(spark, [])))


def test_base_columns_match_reference_regexes(spark, tmp_path):
    rng = Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "secret",
        "toKen",
        "=",
        ": ",
        " = '",
        '"',
        "abc",
    ]
    fragments += [
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
        "deadbeef",
        "😀",
        "é",
        " ",
        "\n",
        "=",
        "token=",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 60)) for n in range(400)] + [
        "AKIA" + "A" * 16
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        serialized_spans = ",".join(span[2] for span in spans)
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert [
        row[:5] for row in values(queries.secret_findings(spark, str(tmp_path)))
    ] == expected


def test_detects_held_out_keys_and_ignores_identifiers(spark, model):
    rng = Random(2)
    encoders = (b64encode, b32encode, lambda raw: raw.hex().upper().encode())
    keys = [
        encode(rng.randbytes(30)).decode() for encode in encoders for _ in range(100)
    ]
    kinds_by_doc = collect_by_doc_id(
        find_secrets(make_documents(spark, [*IDENTIFIERS, *keys]), model), "spans.kind"
    )
    assert dict(zip(IDENTIFIERS, kinds_by_doc)) == dict.fromkeys(IDENTIFIERS, [])
    assert sum("random" in kinds for kinds in kinds_by_doc) >= 0.98 * len(keys)


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(spark, model):
    cases = {
        f'😀 token = "{"a1" * 20}"﻿ é {FAKE_API_KEY}﻿.': '😀 #"﻿ é #﻿.',
        FAKE_API_KEY: "#",
        "token: short, passwd=hunter22;": "token: short, #;",
        "é token=abcdef " * 20_000: "é # " * 20_000,
        "nothing to hide": "nothing to hide",
    }
    assert collect_by_doc_id(
        redact_secrets(make_documents(spark, cases), model, "#"), "text"
    ) == [*cases.values()]


def test_edge_case_rows_are_fully_scanned_and_columns_preserved(spark):
    docs = make_edge_case_documents(spark, f"😀 {FAKE_API_KEY}")
    model = train_randomness_model(build_labelled_samples(docs))
    starts = collect_by_doc_id(
        find_secrets(docs, model, keep=docs.columns), "spans.start"
    )
    assert starts == [[2], [2], [2], [], [], [len(FILLER_TEXT) + 2]]
    redacted_df = redact_secrets(docs, model, "#")
    assert redacted_df.columns == docs.columns
    assert collect_by_doc_id(redacted_df, "text") == [
        "😀 #",
        "😀 #",
        "😀 #",
        None,
        "",
        f"{FILLER_TEXT}😀 #",
    ]
    assert find_secrets(make_documents(spark, []), model).isEmpty()


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, sample_folder, model, capsys):
    find_secrets(queries.read_table(spark, sample_folder, "documents"), model).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
