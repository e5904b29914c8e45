"""Synthetic PII training examples for unlabelled corpora.

Synthetic PII is inserted into passages from the corpus, so the tagger learns both typical PII
contexts and the corpus's ordinary text. Names and non-PII capitalised words are repeated in the
same neutral contexts, where only a skip edge can distinguish them.
"""

from __future__ import annotations

import itertools
import random
import re
from collections.abc import Sequence
from string import ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import bounded_sample, column, clean_text_column
from tickloom.llm.pii_patterns import Span

TAGGED_KINDS = ("name", "address", "birth_date", "id_number", "local_phone")

# Templates that introduce a person's name, and negative examples with other capitalised words.
_NAME_TEMPLATES = (
    "My name is {full_name}",
    "Name: {full_name}",
    "Dear {full_name},",
    "Mr. {surname}",
    "Mrs {surname}",
    "Ms. {full_name}",
    "Dr. {surname}",
    "please contact {full_name}",
    "signed: {full_name}",
    "the patient {full_name}",
    "Regards, {full_name}",
    "Herr {surname}",
    "Frau {full_name}",
    "Monsieur {full_name}",
    "Madame {surname}",
    "Señor {surname}",
    "Señora {full_name}",
)
_NEGATIVE_NAME_TEMPLATES = (
    "the city of {thing}",
    "the {thing} project",
    "{thing} Inc.",
    "a trip to {thing}",
)

# Number of times such a word is repeated without its introductory context.
_REPEAT_COUNTS = (0, 0, 0, 1, 1, 2, 3, 6)

# One in every _LONG_EVERY examples is a long, multi-passage document with many more repeats.
_LONG_EVERY = 100
_LONG_PASSAGES = 12
_LONG_REPEATS = (50, 60, 80)

# Templates for other PII kinds, and negative examples with non-PII numbers, headings and spam.
_DETAIL_TEMPLATES = (
    "lives at {address}",
    "Address: {address}",
    "send it to {address}",
    "born on {birth_date}",
    "date of birth: {birth_date}",
    "DOB {birth_date}",
    "geboren am {birth_date}",
    "SSN {id_number}",
    "SSN: {id_number}",
    "social security number {id_number}",
    "passport number {id_number}",
    "call {local_phone}",
    "Phone: {local_phone}",
    "Tel. {local_phone}",
    "mobile {local_phone}",
)
_NEGATIVE_NUMBER_TEMPLATES = (
    "published on {date}",
    "updated {date}",
    "{date}",
    "page {figure}",
    "version {figure}",
    "order number {figure}",
    "{figure}",
    "{figure}",
    "{heading}",
    "{stutter}",
)

# Synthetic value formats: # is a digit, @ an uppercase letter and * a capitalised word.
_DATE_FORMATS = ("19##-0#-1#", "0#/2#/19##", "1#.0#.20##")
_VALUE_FORMATS = {
    "address": (
        "### * Street",
        "## * Road",
        "#### * Avenue",
        "# * * Lane",
        "## * Drive",
    ),
    "birth_date": _DATE_FORMATS,
    "id_number": ("###-##-####", "#########", "@########", "@@#######"),
    "local_phone": ("###-###-####", "(###) ###-####", "0### #######", "###.###.####"),
    "date": _DATE_FORMATS,
    "figure": (
        "#",
        "##",
        "###",
        "####",
        "#.#",
        "#.##.#",
        "##-##",
        "#########",
        "#" * 16,
    ),
}

# Function words from the templates. Also inserted at random so that they alone do not signal PII.
_FUNCTION_WORDS = ("a", "am", "at", "is", "it", "my", "of", "on", "the", "to")


class LabelledExample(NamedTuple):
    """A text annotated with all of its PII spans."""

    text: str
    spans: Sequence[Span]


def sample_passages(
    docs: DataFrame,
    count: int = 1_000,
    length: int = 600,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> list[str]:
    """Sample up to ``count`` passages of at most ``length`` characters at pseudorandom offsets."""
    text = clean_text_column(text_col)
    id_hash = F.xxhash64(column(id_col))
    start = F.greatest(F.pmod(id_hash, F.length(text) + 1) - length // 2, F.lit(1))
    passages = docs.select(
        id_hash.alias("draw"), F.substr(text, start, F.lit(length)).alias("text")
    )
    return sorted(row.text for row in bounded_sample(passages, "draw", count).collect())


def generate_synthetic_examples(
    passages: Sequence[str], count: int = 2_000, seed: int = 0
) -> list[LabelledExample]:
    """Generate labelled examples by inserting synthetic names and numbers into the passages."""
    rng = random.Random(seed)
    examples = []
    for i in range(1, count + 1):
        n_passages, repeats = (
            (1, _REPEAT_COUNTS) if i % _LONG_EVERY else (_LONG_PASSAGES, _LONG_REPEATS)
        )
        passage = " ".join(rng.choice(passages or [""]) for _ in range(n_passages))
        examples.append(_generate_example(passage, repeats, rng))
    return examples


def _generate_example(
    passage: str, repeats: Sequence[int], rng: random.Random
) -> LabelledExample:
    templates = rng.sample(_DETAIL_TEMPLATES, rng.randrange(3)) + rng.sample(
        _NEGATIVE_NUMBER_TEMPLATES, rng.randrange(3)
    )
    if rng.random() < 0.6:
        templates += [rng.choice(_NAME_TEMPLATES), *["{surname}"] * rng.choice(repeats)]
    if rng.random() < 0.8:
        templates += [
            rng.choice([*_NEGATIVE_NAME_TEMPLATES, "{thing}"]),
            *["{thing}"] * rng.choice(repeats),
        ]
    surname = _generate_value("*", rng)
    slot_values = {
        "surname": surname,
        "full_name": _generate_value("* ", rng) + surname,
    }
    slot_values["thing"] = _generate_value(rng.choice(["*", "*", "* *"]), rng)
    passage_words = passage.split(" ")
    slot_values["heading"] = " ".join(
        rng.choices(passage_words, k=rng.randint(3, 20))
    ).title()
    slot_values["stutter"] = " ".join(
        [rng.choice(passage_words).title()] * rng.randint(2, 20)
    )

    parts = [[word] for word in passage_words]
    for word in _FUNCTION_WORDS:
        parts.insert(rng.randrange(len(parts) + 1), [word])
    rng.shuffle(templates)
    stride = len(parts) // max(len(templates), 1) + 1
    for position, template in zip(
        itertools.count(rng.randrange(stride), stride), templates
    ):
        parts.insert(position, re.split(r"\{(\w+)\}", template))
    text, spans = "", []
    for literal, *rest in parts:
        text += literal
        for slot, suffix in zip(rest[::2], rest[1::2], strict=True):
            value = slot_values.get(slot) or _generate_value(
                rng.choice(_VALUE_FORMATS[slot]), rng
            )
            kind = "name" if slot.endswith("name") else slot
            if kind in TAGGED_KINDS:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += (value.upper() if rng.random() < 0.1 else value) + suffix
        text += " "
    return LabelledExample(text, spans)


def _generate_value(value_format: str, rng: random.Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "*":
            letter_groups = ("bcdfghjklmnprstvwz", "aeiou") * rng.randint(2, 4)
            return "".join(map(rng.choice, letter_groups)).title()
        return rng.choice({"#": digits, "@": ascii_uppercase}.get(char, char))

    return "".join(map(expand_placeholder, value_format))
