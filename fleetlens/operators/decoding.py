"""From text to typed columns: JSON messages, flat records and history lines.

All of it works on tables and streams alike, and no input makes it fail.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import json_text
from fleetlens.functions.delimited import (
    is_flat_record,
    is_history_record,
    number_at,
    text_at,
)
from fleetlens.functions.messages import is_valid
from fleetlens.schemas import FLAT_FIELDS, MESSAGE_FIELDS, REQUIRED_FIELDS

MALFORMED, WRONG_TYPE, MISSING_FIELD = REJECT_REASONS = (
    "malformed",
    "wrong_type",
    "missing_field",
)


def decode_messages(records: DataFrame) -> DataFrame:
    """Add the nine fields of the JSON `payload`, or else a `reject_reason`.

    A payload is a message if it starts with a strict JSON object whose seven required fields
    are numbers and whose two options are numbers, null or absent. Of a repeated name the last
    counts; other fields and text after the object are ignored.

    One parse settles nearly every record. Only those it stumbles over are parsed again, to tell
    bad syntax from a bad type, and a bad type from one that a repeated name puts right.
    """
    payload = F.col("payload")
    stumbled = F.isnotnull(f"_plain.{json_text.CORRUPT_RECORD_COLUMN}")
    plain = F.col("_plain").dropFields(json_text.CORRUPT_RECORD_COLUMN)
    numbers = F.when(stumbled, json_text.marked_numbers("_marked")).otherwise(plain)

    incomplete = F.expr(
        " OR ".join(f"_numbers.{name} IS NULL" for name in REQUIRED_FIELDS)
    )
    malformed = F.isnotnull(
        f"_marked.{json_text.CORRUPT_RECORD_COLUMN}"
    ) | ~json_text.starts_with_object(payload)
    reason = (
        F.when(malformed, MALFORMED)
        .when(json_text.has_mistyped_field("_marked"), WRONG_TYPE)
        .when(incomplete, MISSING_FIELD)
    )
    return (
        records.withColumn(
            "_plain", _evaluate_once(json_text.parse_numeric_fields(payload))
        )
        .withColumn(
            "_marked",
            _evaluate_once(F.when(stumbled, json_text.parse_marked_fields(payload))),
        )
        .withColumn("_numbers", _evaluate_once(numbers))
        .withColumn(
            "reject_reason", _evaluate_once(F.when(stumbled | incomplete, reason))
        )
        .withColumn("_message", F.when(is_valid(), F.col("_numbers")))
        .select(*records.columns, "_message.*", "reject_reason")
    )


def decode_valid_messages(records: DataFrame) -> DataFrame:
    """The records whose `payload` is a message, with its nine fields."""
    return decode_messages(records).filter(is_valid()).drop("reject_reason")


def decode_messages_with_field(records: DataFrame, option: str) -> DataFrame:
    """The valid messages that have an optional field. Most others are not even parsed."""
    candidates = records.filter(json_text.may_have_field(F.col("payload"), option))
    return decode_valid_messages(candidates).filter(F.isnotnull(option))


def get_rejected_records(records: DataFrame) -> DataFrame:
    """The records whose `payload` is not a message, with the `reject_reason`."""
    return decode_messages(records).filter(~is_valid()).drop(*MESSAGE_FIELDS)


def repair_messages(records: DataFrame) -> DataFrame:
    """The records that are messages if names may be in any case and numbers may be quoted."""
    payload = F.col("payload")
    members = records.filter(json_text.starts_with_object(payload)).withColumn(
        "_members", _evaluate_once(json_text.parse_marked_members(payload))
    )
    values = (
        json_text.get_last_member(F.col("_members"), name) for name in MESSAGE_FIELDS
    )
    numbers = {
        name: F.col("_numbers")[place] for place, name in enumerate(MESSAGE_FIELDS)
    }
    return (
        members.withColumn("_values", _evaluate_once(F.array(*values)))
        .withColumn(
            "_numbers",
            _evaluate_once(F.transform("_values", json_text.number_or_quoted)),
        )
        .filter(
            F.size(F.array_compact("_values")) == F.size(F.array_compact("_numbers"))
        )
        .withColumns(numbers)
        .dropna(subset=REQUIRED_FIELDS)
        .select(*records.columns, *MESSAGE_FIELDS)
    )


def decode_flat_records(records: DataFrame) -> DataFrame:
    """Replace `line` by its eight fields, null where not a number, and `well_formed`."""
    fields = F.col("_fields")
    return (
        records.withColumn("_fields", F.split("line", ";"))
        .withColumns(
            {name: number_at(fields, place) for place, name in enumerate(FLAT_FIELDS)}
        )
        .withColumn("well_formed", is_flat_record(F.col("line")))
        .drop("line", "_fields")
    )


def decode_history(records: DataFrame) -> DataFrame:
    """Add the four fields of a history `payload`, null where unusable, and `well_formed`."""
    fields = F.col("_fields")
    typed = {
        "drone_id": number_at(fields, 0),
        "stat_message": number_at(fields, 1),
        "address": text_at(fields, 2),
        "violation_code": number_at(fields, 3),
        "well_formed": is_history_record(F.col("payload")),
    }
    return (
        records.withColumn("_fields", F.split("payload", ";"))
        .withColumns(typed)
        .drop("_fields")
    )


def _evaluate_once(costly: Column) -> Column:
    """Behind a generator, an expression is not copied into each filter that mentions it."""
    return F.explode(F.array(costly))
