"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

A feature is the damped count of an n-gram, times the log of how much more often toxic texts hold it
than clean ones. Logistic regression on those values keeps the naive Bayes estimate where examples
are few and overrules it where they are many (Wang and Manning, 2012). Character n-grams need no
word list, so inflected and misspelled abuse in any language scores like the examples.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickloom.llm.batches import (
    chunk_bounds,
    iter_chunks,
    split_texts,
    limit_batch_size,
    to_list_array,
    map_values,
    lengths_to_offsets,
)
from tickloom.llm.frames import bounded_sample, column, checkpoint, clean_text_column
from tickloom.llm.words import GAP, JOINS, WordTokenizer, code_points
from tickloom.runtime import union_all

THRESHOLD = 0.7

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# An n-gram's hash and the row that holds it share one 64-bit value, so one sort counts repeats.
_ROW_BITS = 20
_PREFILTER_BITS = 20

# Beyond about this many characters, a count weighs less by the root of the text's length.
_SHORT_TEXT = 1_000

_EXAMPLES_PER_TASK = 5_000
_BYTES_AT_ONCE = 2 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """How a model is fitted.

    At most ``max_examples`` labelled texts of each class are used, chosen by the hash of their id.
    An n-gram becomes a feature if the G-test of its link with the label reaches ``min_evidence``,
    by default that of p = 0.001; the ``max_features`` strongest are kept. Without that test, the
    many n-grams that are frequent in toxic examples by chance would add up in long, clean texts.
    Both classes weigh the same in the regression, whose squared coefficients cost ``penalty``.
    """

    ngram_sizes: tuple[int, ...] = (4, 6, 8)
    max_examples: int = 10_000
    max_features: int = 100_000
    min_evidence: float = 10.83
    penalty: float = 10.0


class NgramExtractor:
    """The character n-grams of words, in lower case and with a blank on either side."""

    def __init__(self, sizes: Sequence[int]) -> None:
        if min(sizes) < 3:
            raise ValueError("an n-gram needs at least three characters")
        self._sizes = sizes
        self._alphabet = _alphabet()

    def counts(
        self, texts: pa.Array, sieve: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each n-gram's hash, row and count there, sorted; a ``sieve`` admits only some hashes."""
        pieces, rows = split_texts(texts)
        bounds = chunk_bounds(pieces, _BYTES_AT_ONCE)
        found = [self._pair_counts(pieces[i:j], rows[i:j], sieve) for i, j in bounds]
        pairs, counts = map(np.concatenate, zip(*found, strict=True))
        if len(found) > 1:
            pairs, places = np.unique(pairs, return_inverse=True)
            counts = np.bincount(places, counts).astype(np.int64)
        hashes, rows = np.divmod(pairs, 1 << _ROW_BITS)
        return hashes.view(np.int64), rows.view(np.int64), counts

    def _pair_counts(
        self, pieces: pa.Array, rows: np.ndarray, sieve: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        padded = [f" {piece} " for piece in pieces.to_pylist()]
        codes = self._alphabet.fold(code_points("".join(padded))).astype(np.uint64)
        row_at = np.repeat(rows.astype(np.uint32), list(map(len, padded)))
        word_at = np.cumsum(codes == 0, dtype=np.int32)
        hashes = np.full(len(codes) + 1, _HASH_MULTIPLIER)
        found = []
        for size in range(1, max(self._sizes) + 1):
            hashes = hashes[:-1]
            hashes ^= codes[size - 1 :]
            hashes *= _HASH_MULTIPLIER
            if size in self._sizes:
                places = (
                    np.arange(len(hashes))
                    if sieve is None
                    else _apply_prefilter(sieve, hashes)
                )
                places = places[word_at[places] == word_at[places + size - 2]]
                found.append(hashes[places] >> _ROW_BITS << _ROW_BITS | row_at[places])
        return np.unique(np.concatenate(found), return_counts=True)


class NgramFeatures:
    """The chosen n-grams, by ascending hash."""

    def __init__(self, ngrams: NgramExtractor, hashes: np.ndarray) -> None:
        self._ngrams, self._hashes = ngrams, hashes
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[hashes >> (64 - _ROW_BITS - _PREFILTER_BITS)] = True

    def values(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number, row and damped count of each feature that occurs, sorted."""
        hashes, rows, counts = self._ngrams.counts(texts, self._sieve)
        numbers = self._hashes.searchsorted(hashes)
        chosen = self._hashes.take(numbers, mode="clip") == hashes
        rows = rows[chosen]
        damping = np.sqrt(1 + pc.utf8_length(texts).to_numpy() / _SHORT_TEXT)
        return numbers[chosen], rows, np.log1p(counts[chosen] / damping[rows])


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` are the fitted coefficients times the log-count ratios."""

    features: NgramFeatures
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """For each text, from 0 to 1, how much it is like the toxic examples."""
        margins = [np.empty(0)]
        for chunk in iter_chunks(texts):
            numbers, rows, values = self.features.values(chunk)
            margins.append(
                np.bincount(rows, values * self.weights[numbers], len(chunk))
            )
        return np.exp(-np.logaddexp(0, -self.bias - np.concatenate(margins)))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model to the documents that ``labels`` marks 1 (toxic) or 0 by their id.

    Only the text is an input. Null ids and labels other than 0 and 1 are ignored. Copies of a text,
    and most near copies, count once per label. If a class has no example, or no n-gram tells the
    two apart, every text gets the smoothed share of toxic examples, but at most one half: nothing
    is rejected.
    """
    examples = _sample_examples(
        docs, labels, training.max_examples, id_col, text_col, label_col
    )
    toxic, clean = examples.agg(
        *(F.count_if(F.col("label") == n) for n in (1, 0))
    ).first()
    ngrams = NgramExtractor(training.ngram_sizes)
    hashes, ratios = _log_count_ratios(examples, ngrams, toxic, clean, training)
    features = NgramFeatures(ngrams, hashes)
    if not len(hashes):
        return ToxicityModel(
            features, ratios, min(math.log((toxic + 1) / (clean + 1)), 0)
        )
    regression = LogisticRegression(
        regParam=training.penalty / (toxic + clean),
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    class_size = F.when(F.col("label") == 1, toxic).otherwise(clean)
    # Each iteration is a job of its own, and a few tasks finish it in a single stage.
    tasks = math.ceil((toxic + clean) / _EXAMPLES_PER_TASK)
    vectors = _build_scaled_vectors(examples, features, ratios).coalesce(tasks)
    weighted = vectors.withColumn("weight", (toxic + clean) / (2 * class_size))
    fitted = regression.setWeightCol("weight").fit(weighted)
    return ToxicityModel(
        features, fitted.coefficients.toArray() * ratios, fitted.intercept
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """The ``keep`` columns and the ``score``, from 0 to 1, of each whole text; no shuffle.

    A null or empty text scores like one without any known n-gram. Repeated rows score alike, and a
    kept column called ``score`` is replaced.
    """
    return map_values(
        docs,
        clean_text_column(text_col),
        lambda t: [model.scores(t)],
        "score double",
        keep,
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    *,
    text_col: str = "text",
) -> DataFrame:
    """The rows, with all their columns, that score below the threshold; no shuffle."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    limit_batch_size(docs.sparkSession)
    return docs.where(score(clean_text_column(text_col)) < threshold)


def _apply_prefilter(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(sieve.take((hashes >> (64 - _PREFILTER_BITS)).view(np.int64)))


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    most: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """The distinct texts of a bounded sample of each class; only the sampled ids are broadcast."""
    labels = labels.select(column(id_col), column(label_col).cast("double")).toDF(
        "id", "label"
    )
    of_class = (labels.dropna().where(F.col("label") == n) for n in (0, 1))
    chosen = union_all(bounded_sample(rows, "id", most) for rows in of_class)
    texts = docs.select(column(id_col), clean_text_column(text_col)).toDF("id", "text")
    labelled = texts.join(F.broadcast(chosen), "id")
    alphabet = _alphabet()

    def sign(chunk: pa.Array) -> list[np.ndarray]:
        return [_min_hashes(alphabet, chunk)]

    signed = map_values(labelled, F.col("text"), sign, "sign bigint", ["label", "text"])
    return checkpoint(
        signed.groupBy("sign", "label").agg(F.max("text").alias("text")).drop("sign")
    )


def _min_hashes(alphabet: WordTokenizer, texts: pa.Array) -> np.ndarray:
    """The smallest hash of five consecutive words, which near copies mostly share.

    Counted as separate examples, they would make every word of their text look significant.
    """
    words = alphabet.split(texts.to_pylist())
    smallest = []
    for first, end in pairwise(words.offsets):
        shingles = sliding_window_view(words.hashes[first:end], min(5, end - first))
        smallest.append(shingles.sum(axis=1).min())
    return np.array(smallest, np.uint64).view(np.int64)


def _alphabet() -> WordTokenizer:
    return WordTokenizer(
        lambda c: JOINS if c.isalnum() else GAP, lambda c: c.lower()[0]
    )


def _log_count_ratios(
    examples: DataFrame,
    ngrams: NgramExtractor,
    toxic: int,
    clean: int,
    training: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the n-grams that become features, ascending, and their ratios."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in chunk_bounds(batch["text"], 1 << _ROW_BITS):
                hashes, rows, _ = ngrams.counts(batch["text"][first:end])
                starts = np.flatnonzero(np.diff(hashes, prepend=-1))
                in_toxic = np.add.reduceat(
                    batch["label"].to_numpy()[first + rows], starts
                )
                in_clean = np.diff(starts, append=len(hashes)) - in_toxic
                yield pa.record_batch(
                    [hashes[starts], in_toxic, in_clean], ["hash", "t", "c"]
                )

    partial = examples.mapInArrow(count, "hash bigint, t double, c double")
    counts = partial.groupBy("hash").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    in_toxic, in_clean = F.col("t"), F.col("c")
    apart = _log_likelihood(in_toxic, toxic) + _log_likelihood(in_clean, clean)
    evidence = 2 * (apart - _log_likelihood(in_toxic + in_clean, toxic + clean))
    # Both classes get the same share of a pseudo-text, so an n-gram is not toxic by being rare.
    smoothing = 1 / (toxic + clean + 1)
    ratio = F.log(
        (in_toxic / max(toxic, 1) + smoothing) / (in_clean / max(clean, 1) + smoothing)
    )
    strongest = counts.where(evidence >= training.min_evidence).orderBy(
        evidence.desc(), "hash"
    )
    chosen = strongest.limit(training.max_features).select("hash", ratio.alias("ratio"))
    table = chosen.toArrow().sort_by("hash")
    return table["hash"].to_numpy(), table["ratio"].to_numpy()


def _log_likelihood(hits: Column, texts: int) -> Column:
    """Of so many hits among the texts, at the rate that fits them best."""
    return sum(
        F.when(n > 0, n * F.log(n / texts)).otherwise(0) for n in (hits, texts - hits)
    )


def _build_scaled_vectors(
    examples: DataFrame, features: NgramFeatures, ratios: np.ndarray
) -> DataFrame:
    vector_fields = list(to_arrow_type(VectorUDT.sqlType()))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in chunk_bounds(batch["text"], 1 << _ROW_BITS):
                numbers, rows, values = features.values(batch["text"][first:end])
                by_row = rows.argsort(kind="stable")
                count = end - first
                numbers, values = numbers[by_row], (values * ratios[numbers])[by_row]
                offsets = lengths_to_offsets(np.bincount(rows, minlength=count))
                sparse = [
                    np.zeros(count, np.int8),
                    np.full(count, len(ratios), np.int32),
                    to_list_array(numbers.astype(np.int32), offsets).cast(
                        vector_fields[2].type
                    ),
                    to_list_array(values, offsets).cast(vector_fields[3].type),
                ]
                vector = pa.StructArray.from_arrays(sparse, fields=vector_fields)
                yield pa.record_batch(
                    {"label": batch["label"][first:end], "features": vector}
                )

    schema = StructType().add("label", "double").add("features", VectorUDT())
    return examples.mapInArrow(vectors, schema)
