"""Strict JSON parsing for string columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gaugeworks.functions import ColumnOrName, as_column
from gaugeworks.functions.arrays import bind

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_END_SENTINEL = "end of text"
_NUMBER_PATTERN = r"(-?)([0-9]++)(?:\.([0-9]++))?+(?:[eE]([-+]?[0-9]++))?+"
_STRING_OR_NUMBER_PATTERN = rf'"((?:[^"\\]++|\\.)*+)"|({_NUMBER_PATTERN})'
_FORMATTED_DOUBLE_PATTERN = r'\A(?:-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?|"-?Infinity")\z'
# Limit the exponent so that a short input cannot expand into a huge string.
_MAX_EXPONENT = 9999


def parse_json_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse ``text`` into a struct, returning null unless it is exactly one complete JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is first
    wrapped in an array with a sentinel, which is the only other element if there is no trailing content.
    """
    items = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    is_complete = F.slice(items, 2, 2) == F.array(F.lit(_END_SENTINEL))
    return F.when(
        as_column(text).rlike(r"\A\s*\{") & is_complete,
        F.from_json(text, schema, STRICT_JSON_OPTIONS),
    )


def _to_plain_notation(number: Column) -> Column:
    """Losslessly convert a number such as ``1.250e7`` to plain decimal notation, trimming redundant zeros."""
    sign, integer_part, fraction_part, exponent_str = (
        F.regexp_extract(number, _NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    exponent = F.when(exponent_str == "", 0).otherwise(exponent_str.try_cast("int"))
    padding = F.repeat(F.lit("0"), F.abs(exponent) + 1)
    digits = F.concat(padding, integer_part, fraction_part, padding)
    point_pos = F.length(padding) + F.length(integer_part) + exponent
    integer_digits = F.ltrim(F.left(digits, point_pos), F.lit("0"))
    fraction_digits = F.rtrim(F.substr(digits, point_pos + 1), F.lit("0"))
    parts = [
        F.when(part == "", "0").otherwise(part)
        for part in (integer_digits, fraction_digits)
    ]
    plain_decimal = F.concat(sign, F.concat_ws(".", *parts))
    return F.when(
        exponent.between(-_MAX_EXPONENT, _MAX_EXPONENT), plain_decimal
    ).otherwise(number)


def extract_json_fields(text: ColumnOrName, keys: Sequence[str]) -> Column:
    """Return a single-row generator that extracts top-level JSON fields as string columns named after ``keys``.

    Strings are unquoted and unescaped, and numbers are in plain notation at full precision.
    Missing keys, JSON nulls and input that is not exactly one complete object all yield null.
    """
    # Spark parses fractional numbers as doubles, so read the exact digits from a copy with the numbers quoted.
    quoted_json = F.regexp_replace(text, _STRING_OR_NUMBER_PATTERN, '"$1$2"')

    def extract_field(record: Column, key: str) -> Column:
        value = record[key]
        is_number = F.from_json(
            text, StructType().add(key, "double"), STRICT_JSON_OPTIONS
        )[key].isNotNull()
        exact_value = bind(
            F.from_json(
                quoted_json, StructType().add(key, "string"), STRICT_JSON_OPTIONS
            )[key],
            _to_plain_notation,
        )
        return (
            F.when(value.rlike(_FORMATTED_DOUBLE_PATTERN) & is_number, exact_value)
            .otherwise(value)
            .alias(key)
        )

    parsed = parse_json_object(
        text, StructType([StructField(key, StringType()) for key in keys])
    )
    return F.inline(
        F.transform(
            F.array(parsed),
            lambda record: F.struct(*[extract_field(record, key) for key in keys]),
        )
    )
