"""Parse JSON API responses that may be truncated, wrongly typed or not JSON at all."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HTTP_OK = 200

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}
# Matches a JSON string, or a JSON number that is not in an object key position.
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)'
_DECIMAL_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def with_json_body(responses: DataFrame, schema: str) -> DataFrame:
    """Add the parsed ``body`` and a ``fault`` code to rows with ``http_status`` and ``payload``.

    ``fault`` is ``http`` if the status is not 200, and ``malformed`` unless the entire payload is
    valid JSON. Fields that do not match ``schema`` become null, and the rest are preserved.
    Numbers read as strings keep their fractional part, so ``31.0`` stays distinct from ``31``.
    Invalid payloads never raise.
    """
    succeeded = F.col("http_status").eqNullSafe(HTTP_OK)
    # Spark's parsers stop after the first value and would accept trailing garbage. To detect it,
    # wrap the payload in an envelope: a single-element array in an object with exactly two keys.
    # Both keys contain the payload's digest, so a payload cannot close the envelope or forge another.
    digest, parsed = F.col("_seal"), F.col("_parsed")
    envelope_parts = (
        '{"sealed":{"',
        digest,
        '":[',
        F.col("payload"),
        '],"',
        digest,
        '.":null}}',
    )
    envelope = F.concat(*map(F.lit, envelope_parts))
    fields = f"sealed:map<string,array<{schema}>>"
    # from_json is several times faster, but stops at the first schema mismatch.
    fast_parse = F.from_json(envelope, f"struct<{fields},unread:string>", _STRICT_JSON)
    numbers_quoted = F.regexp_replace(envelope, _STRING_OR_NUMBER, '"$1$2"')
    fallback_parse = F.try_variant_get(
        F.try_parse_json(numbers_quoted), "$", f"struct<{fields}>"
    )
    items = F.try_element_at(parsed["sealed"], digest)
    has_expected_keys = F.map_keys(parsed["sealed"]).eqNullSafe(
        F.array(digest, F.concat(digest, F.lit(".")))
    )
    is_valid_json = has_expected_keys & F.size(items).eqNullSafe(1)
    return (
        responses.withColumn("_seal", F.when(succeeded, F.md5("payload")))
        .withColumn("_parsed", fast_parse)
        .withColumn(
            "_parsed",
            F.when(parsed["unread"].isNull(), parsed.dropFields("unread")).otherwise(
                fallback_parse
            ),
        )
        .withColumns(
            {
                "body": F.when(is_valid_json, items[0]),
                "fault": F.when(~succeeded, "http").when(~is_valid_json, "malformed"),
            }
        )
        .drop("_seal", "_parsed")
    )


def rejection_reason(entries: Column, is_valid: Column) -> Column:
    """Return the rejection reason for a :func:`with_json_body` response, or null if it is valid.

    In order of precedence: its ``fault``, ``empty`` for null or empty ``entries``, ``bad_value``.
    """
    is_empty = entries.isNull() | (F.size(entries) == 0)
    return F.coalesce("fault", F.when(is_empty, "empty").when(~is_valid, "bad_value"))


def to_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would accept ``NaN`` or ``1d``."""
    number = text.try_cast("double")
    return F.when(
        (F.abs(number) <= sys.float_info.max) & text.rlike(_DECIMAL_NUMBER), number
    )


def to_long(text: Column) -> Column:
    """Parse a number and truncate it to a long; return null if it is invalid or overflows."""
    digits = F.regexp_replace(text, r"(?<=\d)\.\d*$", "")
    return F.when(digits.rlike(r"^-?\d+$"), digits.try_cast("bigint")).otherwise(
        to_number(text).try_cast("bigint")
    )
