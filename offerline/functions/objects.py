"""Parsers for JSON objects and Python dict literals stored in string columns.

These wrap Spark's JSON parser to reject trailing content while accepting the non-standard syntax
that producers emit in practice. Each parser tries a fast path first, so that only unusual rows
incur the cost of the slow path.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from offerline.functions.evaluation import bind_once
from offerline.schemas import FLAG, NUMBER, PACKAGE_KEYS, TEXT

# The field name is random so that input data cannot spoof it.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"

_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_VALID_STRINGS_PATTERN = rf'\A(?:[^"]+|"{_STRING_BODY_PATTERN}")*+\z'
# A quote after a word character can only close a string, so this NaN is outside any string.
_NAN_AFTER_KEY_PATTERN = r'": NaN(?<=\w": NaN)'
# Group 1 is everything up to the next bare NaN, skipping whole strings.
_BARE_NAN_PATTERN = rf'\G((?:[^"N]+|"{_STRING_BODY_PATTERN}")*+)NaN'
# Group 1 is a field name, groups 2 and 3 are the quotes around any other string, and group 4 starts a number.
_KEY_OR_VALUE_PATTERN = (
    rf'("{_STRING_BODY_PATTERN}"\s*+:)|("){_STRING_BODY_PATTERN}(")|([0-9])[0-9.eE+-]*+'
)

# Fast path: nearly every package string has exactly this format and can skip the JSON parser.
_STANDARD_PACKAGE_PATTERN = (
    r"\A\{"
    + ", ".join(rf"'{key}': (?:[0-9]+(?:\.[0-9]+)?|None)" for key in PACKAGE_KEYS)
    + r"\}\z"
)
# Python literal syntax that is invalid in JSON, mapped to its JSON replacement.
_PYTHON_TO_JSON_REPLACEMENTS = {
    r"None|True|False": "null",
    r"\(": "[",
    r"\)": "]",
    r",(?=\s*+[}\]])": "",  # trailing comma
    r"(?<![0-9.])\+(?=[0-9.])": "",  # +5
    r"(?<=[0-9])\.(?![0-9.])": "",  # 5.
    r"(?<![0-9])\.(?=[0-9])": "0.",  # .5
}


def _parse_single_object(
    text: Column, schema: StructType, options: Mapping[str, str], is_recoverable: Column
) -> Column:
    """Parse the text into a struct if it is exactly one JSON object, else return null.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array and followed by a sentinel, which must parse as the second element.
    The parser also continues after an error inside a value; ``is_recoverable`` decides whether to accept the result.
    """

    def unwrap(wrapper: Column) -> Column:
        elements = wrapper["wrapped_text"]
        is_complete = (F.size(elements) == 2) & F.get(elements, 1)[_END_SENTINEL]
        return F.when(
            is_complete & (wrapper["failed"].isNull() | is_recoverable),
            F.get(elements, 0),
        )

    element_schema = StructType([*schema, StructField(_END_SENTINEL, FLAG)])
    parsed = F.from_json(
        F.concat(
            F.lit('{"wrapped_text":['), text, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
        ),
        StructType(
            [
                StructField("wrapped_text", ArrayType(element_schema)),
                StructField("failed", TEXT),
            ]
        ),
        {
            "columnNameOfCorruptRecord": "failed",
            "allowNonNumericNumbers": "false",
            **options,
        },
    )
    return bind_once(parsed, unwrap)


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse one complete JSON object with the given schema. Return null for any other input.

    A bare NaN is parsed as null. A type mismatch nulls only the affected field.
    """

    def replace_remaining_nans(json_text: Column) -> Column:
        return F.when(
            json_text.contains("NaN"),
            F.regexp_replace(json_text, _BARE_NAN_PATTERN, "$1null"),
        ).otherwise(json_text)

    normalised = bind_once(
        F.regexp_replace(text, _NAN_AFTER_KEY_PATTERN, '": null'),
        replace_remaining_nans,
    )
    only_type_errors = text.rlike(_VALID_STRINGS_PATTERN)
    return _parse_single_object(
        normalised, schema, {"allowSingleQuotes": "false"}, only_type_errors
    )


def to_json_skeleton(text: Column) -> Column:
    """Reduce JSON text to its keys and types by emptying string values and truncating numbers to one digit."""
    return F.regexp_replace(text, _KEY_OR_VALUE_PATTERN, "$1$2$3$4")


def get_skeleton_entries(skeleton: Column) -> Column:
    """Return the top-level (key, value) entries of a JSON skeleton in order, including duplicate keys."""
    return F.map_entries(F.from_json(skeleton, "map<string,string>"))


def json_type(skeleton_value: Column) -> Column:
    """Return the JSON type of a value from :func:`get_skeleton_entries`, or 'nan' for a bare NaN."""
    return (
        F.when(skeleton_value.isNull(), "null")
        .when(skeleton_value == "", "string")
        .when(skeleton_value.startswith("{"), "object")
        .when(skeleton_value.startswith("["), "array")
        .when(skeleton_value.isin("true", "false"), "boolean")
        .when(skeleton_value.contains("NaN"), "nan")
        .otherwise("number")
    )


def package_dimensions(text: Column) -> Column:
    """Parse text such as ``{'weight': 0.2, 'length': None}`` into an array of weight, length, height and width.

    The text is parsed, never executed. A measurement is null unless it is an unquoted number, and
    all are null unless the text is a complete dict literal.
    """
    normalised = text
    for pattern, replacement in _PYTHON_TO_JSON_REPLACEMENTS.items():
        normalised = F.regexp_replace(normalised, pattern, replacement)
    options = {
        "allowBackslashEscapingAnyCharacter": "true",
        "allowUnquotedControlChars": "true",
    }
    package = _parse_single_object(
        normalised,
        StructType([StructField(key, NUMBER) for key in PACKAGE_KEYS]),
        options,
        F.lit(True),
    )

    regex_values = F.regexp_extract_all(text, F.lit(": ([^,}]+)")).try_cast(
        "array<double>"
    )
    json_values = bind_once(
        package,
        lambda measurements: F.array(*(measurements[key] for key in PACKAGE_KEYS)),
    )
    return F.when(text.rlike(_STANDARD_PACKAGE_PATTERN), regex_values).otherwise(
        json_values
    )
