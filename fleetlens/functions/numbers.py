"""Small arithmetic and aggregate helpers shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return F.try_divide(F.try_multiply(part, F.lit(100.0)), total)


def sum_columns(*column_names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(name).alias(name) for name in column_names]


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    sort_key = F.struct((-count).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]
