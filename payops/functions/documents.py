"""Strict JSON parsing.

Fields are extracted as text: strings yield their content and other values their JSON text. JSON
nulls, missing keys and invalid documents yield null. For duplicate keys, the last value is used.
"""

import json
import re
from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

_STRING_CONTENT_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_EXPONENT_PATTERN = r"[eE][+-]?[0-9]++"

# Numeric literals whose formatting may change when parsed and reserialized.
_LOSSY_NUMBER_PATTERN = (
    rf"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:{_EXPONENT_PATTERN})?|{_EXPONENT_PATTERN})|-0"
)

# Randomized so that input documents cannot collide with or spoof this key.
_SENTINEL_KEY = f"seal_{uuid4().hex[:16]}"

# JSON value types by first character; any other character starts a number.
_JSON_TYPES_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def _parse_with_envelope(document: Column, body_type: str) -> Column:
    """Parse the document inside an envelope, because ``from_json`` alone ignores trailing text.

    Input that escapes the body either adds an envelope key or displaces the sentinel key.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":{{"body":['),
        document,
        F.lit(f'],"{_SENTINEL_KEY}":[]}}}}'),
    )
    return F.from_json(
        wrapped,
        f"{_SENTINEL_KEY} map<string, array<{body_type}>>, damage string",
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_envelope(envelope: Column) -> Column:
    fields = envelope[_SENTINEL_KEY]
    is_intact = (F.size(fields) == 2) & fields[_SENTINEL_KEY].isNotNull()
    return envelope["damage"].isNull() & is_intact & (F.size(fields["body"]) == 1)


def _replace_values(
    document: Column, keys: Sequence[str], value_pattern: str, replacement: str
) -> Column:
    """Substitute ``replacement`` wherever ``value_pattern`` matches after one of the keys."""
    colon = r'"\s*+:\s*+'
    key_patterns = [
        "".join(rf"(?:{re.escape(c)}|\\u(?i:{ord(c):04x}))" for c in key)
        for key in keys
    ]
    replaced = F.regexp_replace(
        document,
        f'("(?:{"|".join(key_patterns)}){colon}){value_pattern}',
        f"$1{replacement}",
    )
    # Prefilter on the literal keys: the search is fast and rules out nearly every document.
    prefilters = [
        document.rlike(f'"{re.escape(key)}{colon}{value_pattern}') for key in keys
    ]
    is_candidate = reduce(Column.__or__, prefilters, document.contains("\\u00"))
    return F.when(is_candidate, replaced).otherwise(document)


def build_string_schema(keys: Sequence[str]) -> str:
    """Build a DDL struct schema with one string field per key."""
    fields = ", ".join(f"{key}: string" for key in keys)
    return f"struct<{fields}>"


def with_parsed_json(
    df: DataFrame, output_col: str, document: Column, data_type: str
) -> DataFrame:
    """Parse the document as ``data_type`` into ``output_col``; null if it does not conform.

    The single-element ``explode`` stops Catalyst from inlining the parse into every filter on a
    parsed field, so each document is parsed once. Filters on other columns are still pushed down
    to the scan.
    """
    parsed_df = df.withColumn(
        output_col, F.explode(F.array(_parse_with_envelope(document, data_type)))
    )
    envelope = F.col(output_col)
    return parsed_df.withColumn(
        output_col,
        F.when(_is_valid_envelope(envelope), F.get(envelope[_SENTINEL_KEY]["body"], 0)),
    )


def is_valid_json(document: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type. Never returns null."""
    return F.coalesce(
        F.exists(F.array(_parse_with_envelope(document, "string")), _is_valid_envelope),
        F.lit(False),
    )


def quote_lossy_numbers(document: Column, keys: Sequence[str]) -> Column:
    """Quote the given keys' numeric values where parsing would lose their original formatting.

    Spark would otherwise round-trip these numbers through a double, reading 1e3 as '1000.0'.
    """
    return _replace_values(document, keys, f"({_LOSSY_NUMBER_PATTERN})", '"$2"')


def nullify_non_objects(document: Column, key: str) -> Column:
    """Replace each non-object value of ``key`` with null.

    Such a value would break parsing of a later occurrence of the same key. It is moved to an
    empty-string key, so the document's validity is unchanged.
    """
    return _replace_values(document, [key], r"(?!\{)", 'null,"":')


def may_contain(document: Column, text: str) -> Column:
    """Build a cheap prefilter that rules out most documents with no field equal to ``text``."""
    if not re.fullmatch(r"[\w@+-]*|[\w.+-]*@[\w.-]*", text):
        return F.lit(True)
    return document.contains(text) | document.contains("\\")


def outline(document: Column) -> Column:
    """Normalize a document by emptying string values and truncating numbers, preserving keys.

    Documents with the same structure share an outline. An outline is valid JSON only if its
    document is: tokens are matched sequentially, and text after a malformed string is unchanged.
    """
    key_pattern = rf'("{_STRING_CONTENT_PATTERN}"\s*+:)'
    string_pattern = f'("){_STRING_CONTENT_PATTERN}(")'
    digits_pattern = "([1-9])[0-9]*+"
    return F.regexp_replace(
        document,
        rf'\G([^"1-9]*+)(?:{key_pattern}|{string_pattern}|{digits_pattern})',
        "$1$2$3$4$5",
    )


def with_json_members(df: DataFrame, output_col: str, document: Column) -> DataFrame:
    """Add ``output_col`` with the object's ``key``/``value`` entries, or null for a non-object."""
    keys = F.map_keys(output_col)

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), member["key"]) == F.size(keys) - index

    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    entries = F.map_entries(output_col)
    members = F.when(
        has_duplicate_keys, F.filter(entries, is_last_occurrence)
    ).otherwise(entries)
    return with_parsed_json(df, output_col, document, "map<string, string>").withColumn(
        output_col, members
    )


def get_member_type(member: Column) -> Column:
    """Return the JSON type of a member of a document normalized by ``outline``."""
    value = member["value"]
    value_type = F.when(value.isNull(), "null").when(value == "", "string")
    for first_char, type_name in _JSON_TYPES_BY_FIRST_CHAR.items():
        value_type = value_type.when(value.startswith(first_char), type_name)
    return value_type.otherwise("number")


def drop_json_key(document: Column, key: str) -> Column:
    """Remove all top-level ``key`` members from a valid JSON object, keeping the rest verbatim.

    Uses a UDF because Spark can only rebuild JSON from parsed values, which would reformat numbers.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def drop_key(text: str) -> str:
        decoder = json.JSONDecoder(parse_int=str)
        separators = re.compile(r"[\s,:]*")
        retained_members = []
        end = text.index("{") + 1
        while text[start := separators.match(text, end).end()] != "}":
            member_key, end = decoder.raw_decode(text, start)
            _, end = decoder.raw_decode(text, separators.match(text, end).end())
            if member_key != key:
                retained_members.append(text[start:end])
        return "{" + ", ".join(retained_members) + "}"

    @F.pandas_udf("string")
    def drop_key_udf(texts: pd.Series) -> pd.Series:
        return texts.map(drop_key, na_action="ignore")

    return drop_key_udf(document)


def integer_of(text: Column) -> Column:
    """Parse a bigint, allowing a sign, leading zeros and surrounding spaces; null if invalid."""
    return F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("bigint"))


def plain_integer_of(text: Column) -> Column:
    """Parse a bigint in canonical form; null unless it round-trips to the same text."""
    number = text.try_cast("bigint")
    return F.when(number.cast("string") == text, number)
