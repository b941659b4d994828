"""Parsing and formatting of semicolon-delimited flat telemetry records and history lines.

Every semicolon is a delimiter, quoting is not supported, and spaces around fields are trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.schemas import FLAT_FIELDS, OPTIONAL_FIELDS

# Flat record formats for the six required numbers, an optional field, and a null optional field.
FLAT_REQUIRED_FORMAT = "%f;%f;%f;%f;%.1f;%f"
FLAT_OPTIONAL_FORMAT = "%f"
FLAT_NULL_VALUE = "None"

_NUMBER = r"-?[0-9]++(?:\.[0-9]++)?"
_REQUIRED = rf" *+{_NUMBER} *+"
_NUMBER_OR_NULL = rf" *+(?:{_NUMBER}|{FLAT_NULL_VALUE}) *+"
_NUMBER_OR_EMPTY = rf" *+(?:{_NUMBER})? *+"


def split_lines(content: Column) -> Column:
    """Split file content on LF, CRLF or CR. A trailing line ending does not add an empty line."""
    normalized = F.replace(
        F.replace(content, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    lines = F.split(F.regexp_replace(normalized, r"\n\z", ""), "\n")
    return F.when(content == "", F.array()).otherwise(lines)


def text_at(fields: Column, index: int) -> Column:
    """Return the trimmed field at `index`, or null if it is empty or missing."""
    return F.nullif(F.trim(F.get(fields, index)), F.lit(""))


def number_at(fields: Column, index: int) -> Column:
    """Return the field at `index` as a double, or null if it is not a plain decimal number."""
    field = F.get(fields, index)
    return F.when(field.rlike(rf"\A{_REQUIRED}\z"), field.try_cast("double"))


def is_flat_record(line: Column) -> Column:
    """Check for six required numbers followed by two nullable ones. Extra fields are ignored."""
    pattern = rf"\A(?:{_REQUIRED};){{6}}{_NUMBER_OR_NULL};{_NUMBER_OR_NULL}(?:;|\z)"
    return line.isNotNull() & line.rlike(pattern)


def is_history_record(line: Column) -> Column:
    """Check for exactly four fields: two numbers, an address, and a numeric or empty field."""
    return line.isNotNull() & line.rlike(
        rf"\A{_REQUIRED};{_REQUIRED};[^;]*+;{_NUMBER_OR_EMPTY}\z"
    )


def format_flat_record() -> Column:
    """Format the message as a flat record. Lossy: drops the status and rounds the numbers."""
    required_fields = [name for name in FLAT_FIELDS if name not in OPTIONAL_FIELDS]
    optional_values = [
        F.when(F.isnull(name), FLAT_NULL_VALUE).otherwise(
            F.format_string(FLAT_OPTIONAL_FORMAT, name)
        )
        for name in OPTIONAL_FIELDS
    ]
    return F.concat_ws(
        ";", F.format_string(FLAT_REQUIRED_FORMAT, *required_fields), *optional_values
    )


def normalize_address(address: Column) -> Column:
    """Lowercase an already trimmed address and collapse repeated spaces, preserving accents."""
    return F.lower(F.regexp_replace(address, " {2,}", " "))
