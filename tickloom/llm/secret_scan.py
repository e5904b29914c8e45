"""Credential detection and redaction using only DataFrame functions.

Regexes match secrets that have a known format or are assigned to a name such as ``password``.
Other long runs of key characters are scored by two character-level Markov models, trained on random
strings and on ordinary identifiers, and are flagged if far more likely under the first. Unlike an
entropy threshold, this ignores ``AbstractSingletonProxyFactoryBean`` while still detecting keys
that use a small alphabet.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import carried, column, clean_text_column
from tickloom.llm.spans import let, find_matches, replace_spans

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
PLACEHOLDER = "[REDACTED]"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"
_KEY_CHARACTER = "[a-zA-Z0-9+/_-]"

# Access keys and hex strings can only occur in runs of at least this many key characters.
_MIN_KNOWN_KEY_LENGTH = 20

# Markov states are the ASCII codes from "*" (the start-of-string symbol) through "z".
_START_SYMBOL = "*"
_NUM_STATES = ord("z") - ord(_START_SYMBOL) + 1


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for each character transition.

    A run of at least ``min_length`` key characters is classified as random if its transition
    ratios sum to at least ``min_ratio``.
    """

    step_ratios: tuple[float, ...]
    min_length: int = 20
    min_ratio: float = 10.0

    def log_ratio(self, value: Column) -> Column:
        """Return the log-likelihood ratio of a string of key characters."""
        ratios_csv = ",".join(f"{ratio:.3g}" for ratio in self.step_ratios)
        ratios = F.split(F.lit(ratios_csv), ",").cast("array<double>")
        return F.aggregate(
            _transition_ids(value), F.lit(0.0), lambda acc, idx: acc + ratios[idx]
        )


def train_randomness_model(
    samples: DataFrame, smoothing: float = 0.5
) -> RandomnessModel:
    """Fit both Markov models to strings (``value``) labelled by ``is_random``.

    Transitions are counted in Spark, so the driver collects at most two counts per character pair.
    Rows with a null are ignored. With no samples every ratio is zero, leaving only regex detection.
    """
    runs = F.explode(
        F.regexp_extract_all("value", F.lit(f"{_KEY_CHARACTER}+"), 0)
    ).alias("run")
    transitions = samples.dropna(subset="is_random").select("is_random", runs)
    transitions = transitions.select(
        "is_random", F.explode(_transition_ids(F.col("run"))).alias("step")
    )
    counts, totals = Counter(), Counter()
    for is_random, transition_id, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random, transition_id] = count
        totals[is_random, transition_id // _NUM_STATES] += count

    def probability(is_random: bool, transition_id: int) -> float:
        total = totals[is_random, transition_id // _NUM_STATES]
        return (counts[is_random, transition_id] + smoothing) / (
            total + smoothing * _NUM_STATES
        )

    ratios = [
        math.log(probability(True, i) / probability(False, i))
        for i in range(_NUM_STATES**2)
    ]
    # Cap self-transitions at zero so that separators like "-----" don't score as keys.
    ratios[:: _NUM_STATES + 1] = [min(ratio, 0) for ratio in ratios[:: _NUM_STATES + 1]]
    return RandomnessModel(tuple(ratios))


def secret_spans(text: Column, model: RandomnessModel) -> Column:
    """Return each secret's ``kind``, ``start`` and ``end``, sorted by start, then ``KINDS`` order.

    Each kind is searched independently for leftmost, non-overlapping matches, so spans of different
    kinds may overlap. An assignment span covers both the name and the value, and the value must be
    at least six characters long.
    """
    run_pattern = (
        f"{_KEY_CHARACTER}{{{min(model.min_length, _MIN_KNOWN_KEY_LENGTH)},}}+"
    )

    def scan_text(value: Column) -> Column:
        return let(
            find_matches(value, run_pattern),
            lambda runs: _build_spans(value, runs, model),
        )

    return let(text, scan_text)


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the :func:`secret_spans` of each full text, with no shuffle.

    Null or empty text has no spans, and duplicate rows get identical spans. A ``keep`` column named
    ``spans`` is overwritten.
    """
    spans = secret_spans(clean_text_column(text_col), model)
    return docs.select(*carried(keep, ["spans"]), spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    placeholder: str = PLACEHOLDER,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Replace secrets with a placeholder, preserving all rows and columns, with no shuffle.

    Overlapping or adjacent secrets share one placeholder. Null text and text without secrets are
    left unchanged.
    """
    text = clean_text_column(text_col)
    redacted = replace_spans(text, secret_spans(text, model), placeholder)
    return docs.withColumn(text_col, F.when(column(text_col).isNotNull(), redacted))


def _build_spans(text: Column, long_runs: Column, model: RandomnessModel) -> Column:
    def match_if(pattern: str, condition: Column) -> Column:
        return F.when(condition, find_matches(text, pattern)).otherwise(F.array())

    def has_long_value(match: Column) -> Column:
        return F.length(F.regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2)) >= 6

    def is_random(run: Column) -> Column:
        is_long = F.length(run["value"]) >= model.min_length
        return is_long & (model.log_ratio(run["value"]) >= model.min_ratio)

    def to_sort_keys(matches: Column, kind_idx: int) -> Column:
        return F.transform(
            matches,
            lambda m: _named_struct(start=m["start"], order=kind_idx, end=m["end"]),
        )

    matches_by_kind = (
        F.filter(
            match_if(_ASSIGNMENT_PATTERN, text.contains("=") | text.contains(":")),
            has_long_value,
        ),
        match_if(_ACCESS_KEY_PATTERN, F.size(long_runs) > 0),
        match_if(_HEX_PATTERN, F.size(long_runs) > 0),
        F.filter(long_runs, is_random),
    )
    kinds = F.array(*map(F.lit, KINDS))
    sorted_spans = F.sort_array(
        F.concat(*map(to_sort_keys, matches_by_kind, range(len(KINDS))))
    )
    return F.transform(
        sorted_spans,
        lambda s: _named_struct(kind=kinds[s["order"]], start=s["start"], end=s["end"]),
    )


def _named_struct(**fields: Column | int) -> Column:
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _transition_ids(value: Column) -> Column:
    """Return the ID of each transition in a string of key characters, from the start state on."""

    def transition_id(states: Column, idx: Column) -> Column:
        return F.coalesce(F.get(states, idx - 1), F.lit(0)) * _NUM_STATES + states[idx]

    states = F.transform(
        F.split(value, ""), lambda char: F.ascii(char) - ord(_START_SYMBOL)
    )
    return let(states, lambda s: F.transform(s, lambda _, idx: transition_id(s, idx)))
