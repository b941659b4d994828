"""Strict parsing and lossless serialization of JSON messages.

Spark's JSON reader can return any value as a string, but then `4` and `"4"` are indistinguishable.
The "marked" parsers first prefix every JSON string, including keys, with a marker character. This
does not affect well-formedness, and lets the first character of a value identify its JSON type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.schemas import MESSAGE_SCHEMA, MESSAGE_FIELDS

CORRUPT_RECORD_COLUMN = "_unparsed"
STRING_MARKER = "s"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    # Raise the size limits: the defaults reject valid JSON, such as numbers over 1,000 digits.
    **dict.fromkeys(("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)),
}
# Possessive quantifiers and an optional closing quote guarantee linear-time matching on any input.
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
_TYPE_BY_FIRST_CHARACTER = {
    STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def starts_with_object(text: Column) -> Column:
    """Check whether the first non-whitespace character is an opening brace."""
    return text.isNotNull() & text.rlike(r"\A[ \t\r\n]*+\{")


def may_have_field(text: Column, name: str) -> Column:
    """Return false only if the text cannot contain the field, even with a Unicode-escaped name."""
    return text.contains(f'"{name}"') | text.contains("\\u")


def parse_numeric_fields(text: Column) -> Column:
    """Parse the nine fields as doubles. Syntax and type errors set `CORRUPT_RECORD_COLUMN`."""
    return F.from_json(
        text, f"{MESSAGE_SCHEMA}, {CORRUPT_RECORD_COLUMN} STRING", _STRICT_JSON_OPTIONS
    )


def parse_marked_fields(text: Column) -> Column:
    """Parse the nine fields as marked strings, keeping the last value of a duplicate key.

    Only syntax errors set `CORRUPT_RECORD_COLUMN`.
    """
    fields_ddl = ", ".join(f"{STRING_MARKER}{name} STRING" for name in MESSAGE_FIELDS)
    return F.from_json(
        _mark_strings(text),
        f"{fields_ddl}, {CORRUPT_RECORD_COLUMN} STRING",
        _STRICT_JSON_OPTIONS,
    )


def parse_marked_members(text: Column) -> Column:
    """Parse all top-level members as marked (key, value) pairs, preserving order and duplicates.

    Returns null if the text is not a JSON object.
    """
    return F.map_entries(
        F.from_json(_mark_strings(text), "MAP<STRING, STRING>", _STRICT_JSON_OPTIONS)
    )


def marked_type(value: Column) -> Column:
    """Return the JSON type of a marked value."""
    json_type = F.when(value.isNull(), "null")
    for prefix, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(value.startswith(prefix), type_name)
    return json_type.otherwise("number")


def marked_numbers(column_name: str) -> Column:
    """Cast the nine fields of a `parse_marked_fields` column to doubles; non-numbers become null.

    Quotes are trimmed because Spark renders a number that overflows as a quoted Infinity.
    """
    cast_exprs = (
        f"""try_cast(btrim({column_name}.{STRING_MARKER}{name}, '"') AS DOUBLE) AS {name}"""
        for name in MESSAGE_FIELDS
    )
    return F.expr(f"struct({', '.join(cast_exprs)})")


def has_mistyped_field(column_name: str) -> Column:
    """Check whether a `parse_marked_fields` column contains a non-null, non-numeric value."""
    joined_values = F.concat_ws(
        ",", *(f"{column_name}.{STRING_MARKER}{name}" for name in MESSAGE_FIELDS)
    )
    return joined_values.rlike(rf"(?:\A|,)[\Q{''.join(_TYPE_BY_FIRST_CHARACTER)}\E]")


def get_last_member(members: Column, name: str) -> Column:
    """Return the last value for `name` in a `parse_marked_members` column, ignoring ASCII case."""
    matches = F.filter(
        members, lambda member: member["key"].rlike(rf"(?i)\A{STRING_MARKER}{name}\z")
    )
    return F.try_element_at(matches, F.lit(-1))["value"]


def number_or_quoted(value: Column) -> Column:
    """Cast a marked value to a double if it is a number or a strictly numeric string."""
    quoted_number = F.regexp_extract(value, rf"\A{STRING_MARKER}({_NUMBER})\z", 1)
    return F.coalesce(
        F.btrim(value, F.lit('"')).try_cast("double"), quoted_number.try_cast("double")
    )


def message_to_json() -> Column:
    """Serialize the message fields as compact JSON in schema order, omitting nulls.

    `to_json` writes infinity as a string, which is invalid in a message. It is replaced with a
    number that overflows to infinity, so every message round-trips exactly.
    """
    text = F.to_json(F.struct(*MESSAGE_FIELDS), {"ignoreNullFields": "true"})
    for sign in ("", "-"):
        text = F.replace(text, F.lit(f'"{sign}Infinity"'), F.lit(f"{sign}1e999"))
    return text


def _mark_strings(text: Column) -> Column:
    return F.regexp_replace(text, _STRING_TOKEN, f'"{STRING_MARKER}$1')
