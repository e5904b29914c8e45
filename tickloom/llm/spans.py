"""Column expressions for text spans, evaluated per row and entirely in the JVM.

Spans are arrays of structs with zero-based code point offsets ``start`` and ``end`` (exclusive).
All expressions run in subquadratic time in the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTF32_BOM = bytes.fromhex("0000FEFF")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping regex matches as ``start``, ``end`` and ``value``.

    The pattern must not match the empty string.
    """

    def to_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = _prefix_scan(lengths, lambda acc, x: acc + x)
        return F.when(F.size(values) > 0, F.zip_with(values, ends, to_span)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each run of overlapping or adjacent spans with a single placeholder.

    ``spans`` must be sorted by start offset.
    """

    def rebuild_text(matches: Column, utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_BOM), segment), "UTF-32")

        def render_segment(span: Column, idx: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, idx - 1), F.lit(0))
            starts_run = (idx == 0) | (span["start"] > prev_end)
            return F.when(
                starts_run,
                F.concat(slice_text(prev_end, span["start"]), F.lit(placeholder)),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(matches, render_segment), ""), suffix)

    def replace(matches: Column) -> Column:
        max_ends = _prefix_scan(matches["end"], F.greatest)
        # UTF-32 is fixed-width, so byte offsets can be computed; UTF-8 would require a scan.
        replaced = let(
            F.encode(text, "UTF-32"),
            lambda utf32: let(
                max_ends, lambda ends: rebuild_text(matches, utf32, ends)
            ),
        )
        return F.when(F.size(matches) > 0, replaced).otherwise(text)

    return let(spans, replace)


def summarize_spans(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return counts per base kind, a digest of base spans, and all spans as ``kind:start:end``."""

    def format_spans(selected: Column) -> Column:
        texts = F.transform(
            selected, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(texts, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return [
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride on each pass (Hillis-Steele).

    ``values`` must be a non-empty array of non-negative values.
    """

    def scan_pass(partials: Column, pass_idx: Column) -> Column:
        def get_lagged(idx: Column) -> Column:
            return F.coalesce(
                F.get(partials, idx - F.pow(2, pass_idx).cast("int")), F.lit(0)
            )

        return F.transform(partials, lambda acc, idx: combine(acc, get_lagged(idx)))

    return let(
        values,
        lambda v: F.aggregate(F.sequence(F.lit(0), _log2(F.size(v))), v, scan_pass),
    )


def _log2(count: Column) -> Column:
    return F.floor(F.log2(count))
