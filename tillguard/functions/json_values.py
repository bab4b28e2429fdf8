"""Strict, field-by-field JSON parsing with built-in Spark functions.

A typed ``from_json`` accepts trailing text, keeps an earlier value when a duplicate key has the
wrong type, and cannot distinguish an invalid field from a malformed message. Parsing every field as
a string avoids the last two problems but makes ``7`` and ``"7"`` indistinguishable. The text is
therefore *marked* first by inserting a space after every double quote. This never changes whether
it is valid JSON, and afterwards only keys and string values start with a space. A value parsed this
way is called a *token*.
"""

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tillguard.schemas import record

_STRING_MARKER = " "
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_FLOAT_PATTERN = rf"(?=-?\d++[.eE]){_NUMBER_PATTERN}"
# Resume after the previous match, skip string literals and match the next field value with a decimal point or exponent.
_NEXT_FLOAT_PATTERN = rf'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+{_FLOAT_PATTERN}))*+:\s*+)({_FLOAT_PATTERN})'
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"(?!0000)\d{{4}}-\d\d-\d\d[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?"

# Layout placeholders and the regex that each one expands to.
INTEGER_SLOT, NUMBER_SLOT, TIME_SLOT = "%", "#", "@"
_SLOT_PATTERNS = {
    INTEGER_SLOT: r"(-?+[1-9]\d*+|0)",
    NUMBER_SLOT: f"({_NUMBER_PATTERN})",
    TIME_SLOT: r'"([-+:. TZ\d]++)"',
}


def extract_object_tokens(
    text: Column, field_names: Sequence[str], combine: Callable[..., Column] = F.array
) -> Column:
    """Extract the tokens of the given fields and pass them to ``combine``, which builds an array by default.

    Returns null unless the binary or string input is exactly one JSON object in valid UTF-8. A token is
    null if its field is missing or JSON null. For duplicate keys, the last value is used.
    """
    marked = F.replace(
        F.try_validate_utf8(text.cast("string")),
        F.lit('"'),
        F.lit('"' + _STRING_MARKER),
    )
    # The parser would round floats to doubles. Quote them, without the string marker, to preserve every digit.
    marked = F.regexp_replace(marked, _NEXT_FLOAT_PATTERN, '$1"$2"')
    # No input can forge the unmarked key "end", so this sentinel is second if and only if the text is a single value.
    wrapped = F.concat(F.lit('{"items":['), marked, F.lit(',{"end":""}]}'))
    schema = record(
        items=ArrayType(record(*_token_schema(field_names), end=StringType())),
        error=StringType(),
    )

    def unwrap(parsed: Column) -> Column:
        fields = F.get(parsed["items"], 0)
        sentinel = F.get(parsed["items"], 1)
        is_valid = (
            fields.isNotNull() & sentinel["end"].isNotNull() & parsed["error"].isNull()
        )
        return F.when(
            is_valid, combine(*(fields[_STRING_MARKER + name] for name in field_names))
        )

    # Bind the result to a lambda argument so the JSON is parsed once, however often it is referenced.
    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap
    )[0]


def extract_layout_tokens(text: Column, layout: str) -> Column:
    """Extract the token in each slot of a JSON ``layout``; null unless the text matches the layout exactly.

    A single regex takes a third of the JSON parser's time, so try the producer's usual layout first as a fast path.
    """
    slots = [character for character in layout if character in _SLOT_PATTERNS]
    pattern = "".join(
        _SLOT_PATTERNS.get(character) or re.escape(character) for character in layout
    )
    markers = [_STRING_MARKER if slot == TIME_SLOT else "" for slot in slots]
    replacement = ",".join(
        f"{marker}${group_index}" for group_index, marker in enumerate(markers, start=1)
    )
    joined_tokens = F.regexp_replace(
        text.cast("string"), rf"(?s)\A(?:{pattern}|.*)\z", replacement
    )
    return F.split(F.nullif(joined_tokens, F.lit(",".join(markers))), ",")


def extract_nested_array(token: Column, field_name: str) -> Column:
    """Extract the tokens of an array field from an object token; null if the field is missing or not an array."""
    field = F.when(
        token.startswith("{"),
        F.from_json(token, _token_schema([field_name]))[_STRING_MARKER + field_name],
    )
    return F.from_json(F.when(field.startswith("["), field), ArrayType(StringType()))


def as_integer(token: Column, data_type: DataType) -> Column:
    """Parse a JSON integer; null if it is invalid or overflows ``data_type``."""
    return _null_if_string(token).try_cast(data_type)


def as_number(token: Column) -> Column:
    """Parse a finite JSON number; null for any other token."""
    return _finite_or_null(_null_if_string(token).try_cast("double"))


def as_lenient_integer(token: Column, data_type: DataType) -> Column:
    """Parse an integral JSON number or optionally signed digit string; null if invalid or out of range."""
    digits = F.when(token.rlike(rf"\A{_STRING_MARKER}?[+-]?\d+\z"), token)
    return digits.when(
        token.rlike(rf"\A{_NUMBER_PATTERN}\z"), _to_integer_string(token)
    ).try_cast(data_type)


def as_lenient_number(token: Column) -> Column:
    """Parse a finite JSON number, quoted or unquoted; null for any other token."""
    return F.when(
        token.rlike(rf"\A{_STRING_MARKER}?{_NUMBER_PATTERN}\z"),
        _finite_or_null(token.try_cast("double")),
    )


def as_timestamp(token: Column) -> Column:
    """Parse a string token formatted as ``YYYY-MM-DD[T ]hh:mm:ss[.ffffff][Z|+hh:mm|-hh:mm]``, defaulting to UTC.

    Returns null for other formats, invalid dates and offsets beyond 18 hours.
    """
    return parse_timestamp(token, prefix=_STRING_MARKER)


def parse_timestamp(text: Column, prefix: str = "") -> Column:
    """Parse a plain string with the same rules as ``as_timestamp``."""
    has_timezone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    timestamp = (
        F.when(has_timezone, text)
        .otherwise(F.concat(text, F.lit("Z")))
        .try_cast("timestamp")
    )
    return F.when(text.rlike(rf"\A{prefix}{_TIMESTAMP_PATTERN}\z"), timestamp)


def _token_schema(field_names: Sequence[str]) -> StructType:
    return record(**{_STRING_MARKER + name: StringType() for name in field_names})


def _null_if_string(token: Column) -> Column:
    return F.when(~token.startswith(_STRING_MARKER), token)


def _finite_or_null(number: Column) -> Column:
    return F.when(F.abs(number) < math.inf, number)


def _to_integer_string(number: Column) -> Column:
    """Convert a JSON number to a plain integer string; null if it is fractional or has too many zeros for a long."""
    mantissa = F.substring_index(F.lower(number), "e", 1)
    exponent = F.coalesce(
        F.substr(number, F.length(mantissa) + 2).try_cast("double"), F.lit(0)
    )
    significant_digits = F.rtrim(F.replace(mantissa, F.lit(".")), F.lit("0"))
    n_zeros = (
        F.length(F.substring_index(mantissa, ".", 1))
        + exponent
        - F.length(significant_digits)
    )
    padding = F.repeat(F.lit("0"), F.when(n_zeros.between(0, 19), n_zeros).cast("int"))
    return F.when(significant_digits.isin("", "-"), "0").otherwise(
        F.concat(significant_digits, padding)
    )
