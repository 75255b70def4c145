"""Strict parsers for untrusted text. Invalid input returns null instead of raising."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from loamwatch.schemas import BIGINT, TEXT, fields

# Unlike Spark's casts, these patterns reject padding, time zones, partial dates, "nan" and "1d".
_DATE = r"\d{4}-\d{2}-\d{2}"
DATE_PATTERN = rf"\A(?!0000){_DATE}\z"
TIME_PATTERN = rf"\A(?!0000){_DATE}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?\z"
NUMBER_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"

# Matches the string form of a JSON array, object, boolean or number.
_NON_STRING_JSON_PATTERN = (
    r'\A(?:[\[{"]|(?:true|false|-?\d++(?:\.\d++)?+(?:[eE][+-]?\d++)?+)\z)'
)

# Matches a JSON string, capturing everything after its opening quote.
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_SENTINEL_FIELD = "_end"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(number) < math.inf, number)


def round_half_even(number: Column, decimals: int) -> Column:
    """Round a number's shortest decimal representation using half-even rounding."""
    # Most values already have the target precision and can skip the slow decimal arithmetic.
    scale = 10.0**decimals
    is_rounded = F.rint(number * scale) / scale == number
    return F.when(is_rounded, number).otherwise(F.bround(number, decimals))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number."""
    return F.when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_boolean(text: Column) -> Column:
    """Parse the case-sensitive ``True`` and ``False`` literals that loggers write."""
    return F.when(text == "True", True).when(text == "False", False)


def parse_date(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DDTHH:MM:SS`` timestamp with optional fractional seconds."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_json_envelope(text: Column, schema: StructType) -> Column:
    """Parse ``text`` as a single JSON object; extract it with :func:`unwrap_json_envelope`.

    ``from_json`` stops after the first value and can return partial results on a syntax error. To
    detect this, a sentinel is appended that the parser reaches only after exactly one complete
    value. The sentinel is a hash of the text, so the input cannot spoof it. This validates and
    decodes in a single pass.
    """
    document = F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        _sentinel_value(text),
        F.lit("}]"),
    )
    element_schema = StructType(schema.fields + fields(BIGINT, _SENTINEL_FIELD))
    return F.from_json(document, ArrayType(element_schema), _STRICT_JSON_OPTIONS)


def unwrap_json_envelope(envelope: Column, text: Column) -> Column:
    """Extract the :func:`parse_json_envelope` payload, or null if ``text`` is not one object."""
    is_valid = (F.size(envelope) == 2) & (
        F.get(envelope, 1)[_SENTINEL_FIELD] == F.xxhash64(text)
    )
    return F.when(is_valid, F.get(envelope, 0))


def parse_json_array(text: Column) -> Column:
    """Parse exactly one JSON array into elements with prefixed strings; otherwise return null."""
    document = F.concat(
        F.lit("["),
        _prefix_json_strings(text),
        F.lit(",["),
        _sentinel_value(text),
        F.lit("]]"),
    )
    parsed = F.from_json(document, ArrayType(ArrayType(TEXT)), _STRICT_JSON_OPTIONS)

    def unwrap(envelope: Column) -> Column:
        is_valid = (F.size(envelope) == 2) & (
            F.get(envelope, 1) == F.array(_sentinel_value(text))
        )
        return F.when(is_valid, F.get(envelope, 0))

    return F.transform(F.array(parsed), unwrap)[0]


def extract_json_fields(element: Column, names: Sequence[str]) -> Column:
    """Extract fields as text from a :func:`parse_json_array` element, or null for a non-object.

    Strings keep the prefix that distinguishes them from other types. See :func:`parse_json_string`.
    """
    parsed = F.from_json(
        element, StructType(fields(TEXT, *(f"s{name}" for name in names)))
    )
    return F.when(
        element.startswith("{"), parsed.cast(StructType(fields(TEXT, *names)))
    )


def parse_json_string(value: Column) -> Column:
    """Strip the prefix from an :func:`extract_json_fields` string; return null for other types."""
    return F.when(value.startswith("s"), F.substr(value, F.lit(2)))


def parse_json_boolean(value: Column) -> Column:
    """Parse an :func:`extract_json_fields` boolean; return null for other types."""
    return F.when(value == "true", True).when(value == "false", False)


def null_unless_json_string(text: Column, document: Column, field: str) -> Column:
    """Return a field's parsed ``text``, or null if the original JSON value was not a string.

    ``from_json`` coerces any value to a string. The document is reparsed with prefixed strings only
    in the rare case where the text could be the result of that coercion.
    """
    reparsed = F.from_json(
        _prefix_json_strings(document), StructType(fields(TEXT, f"s{field}"))
    )
    is_string = reparsed[f"s{field}"].startswith("s")
    return F.when(~text.rlike(_NON_STRING_JSON_PATTERN), text).when(is_string, text)


def _prefix_json_strings(document: Column) -> Column:
    """Prefix every JSON string and key with ``s``, which no other JSON value starts with.

    Spark's variant type would also preserve types, but it rejects objects with duplicate keys.
    """
    return F.regexp_replace(document, _JSON_STRING_PATTERN, '"s$1')


def _sentinel_value(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row.

    Predicate pushdown inlines a plain projection into every filter pushed through it, which would
    parse the same text repeatedly. A generator acts as an optimization barrier.
    """
    return F.explode(F.array(expr))
