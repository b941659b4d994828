"""Address analysis and source file audits for historical tickets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.delimited import (
    normalize_address,
    is_history_record,
    split_lines,
)
from fleetlens.functions.numbers import most_frequent
from fleetlens.functions.photos import content_hash
from fleetlens.operators.components import with_component
from fleetlens.operators.decoding import decode_history
from fleetlens.operators.joins import join_skewed
from fleetlens.sources.scratch import materialize

SEGMENT_LENGTH = 64


def get_records_with_address(history: DataFrame) -> DataFrame:
    """Decode history lines and return the well-formed records with a normalized, non-null address."""
    records = decode_history(history).filter(
        F.col("well_formed") & F.isnotnull("address")
    )
    return records.withColumn("address", normalize_address(F.col("address")))


def get_top_addresses(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` addresses by violation count for each violation code."""
    rank_window = Window.partitionBy("violation_code").orderBy(
        F.desc("violations"), "address"
    )
    return (
        get_records_with_address(history)
        .filter(F.isnotnull("violation_code"))
        .groupBy("violation_code", "address")
        .agg(
            F.count("*").alias("violations"),
            F.count_distinct("drone_id").alias("drones"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("violation_code", "address", "place", "violations", "drones")
    )


def group_address_variants(history: DataFrame) -> DataFrame:
    """Group address variants and map each to its group's most common spelling, `canonical`.

    Groups are the connected components of a graph linking addresses at edit distance 1.
    Edits involving a digit are excluded because they indicate a different building.
    """
    counts = (
        get_records_with_address(history)
        .groupBy("address")
        .agg(F.count("*").alias("records"))
    )
    addresses = materialize(counts.withColumn("node", F.monotonically_increasing_id()))
    members = with_component(addresses, build_one_edit_edges(addresses))
    groups = members.groupBy("component").agg(
        most_frequent(F.col("address"), F.col("records")).alias("canonical"),
        F.count("*").alias("variants"),
        F.sum("records").alias("group_records"),
    )
    return join_skewed(members, groups, "component", spread_by="node").drop(
        "component", "node"
    )


def build_one_edit_edges(
    addresses: DataFrame, segment_length: int = SEGMENT_LENGTH
) -> DataFrame:
    """Build enough edges (`a`, `b`) to connect all address nodes one non-digit edit apart.

    Each address is indexed by its full text and by its single-character deletion variants. Entries
    sharing a variant link to the address equal to it or, if there is none, to the lowest node with
    a deletion at the same position. This yields at most one edge per entry and avoids a self-join.

    Variants are identified by a 128-bit hash. Each segment's prefix and suffix are hashed once
    rather than once per character, which keeps very long addresses cheap to process.
    """
    start = F.col("start")
    deletion_pos = F.col("hole")
    segment = F.col("segment")

    def explode_segments(length: int) -> DataFrame:
        starts = F.sequence(F.lit(0), F.length("address"), F.lit(segment_length))
        prefix = F.left("address", start)
        suffix = F.substr("address", start + length + 1)
        return addresses.withColumn("start", F.explode(starts)).select(
            "node",
            F.substr("address", start + 1, F.lit(length)).alias("segment"),
            F.xxhash64(start, prefix, suffix).alias("around"),
            F.xxhash64(suffix, prefix, start).alias("around_again"),
        )

    def hash_variants(df: DataFrame, variant: Column) -> DataFrame:
        high = F.xxhash64("around", variant)
        low = F.xxhash64(variant, "around_again")
        return df.select("node", deletion_pos, high.alias("high"), low.alias("low"))

    chars_in_segment = F.least(F.length(segment), F.lit(segment_length))
    positions = F.posexplode(F.array_repeat(F.lit(0), chars_in_segment))
    deletions = (
        explode_segments(segment_length + 1)
        .select("*", positions.alias("hole", "_filler"))
        .filter(~F.substr(segment, deletion_pos + 1, F.lit(1)).between("0", "9"))
    )
    deletion_hashes = hash_variants(
        deletions,
        F.concat(F.left(segment, deletion_pos), F.substr(segment, deletion_pos + 2)),
    )
    original_hashes = hash_variants(
        explode_segments(segment_length).withColumn("hole", F.lit(-1)), segment
    )

    exact_match = F.max(F.when(deletion_pos < 0, F.col("node"))).over(
        Window.partitionBy("high", "low")
    )
    substitution_match = F.min("node").over(
        Window.partitionBy("high", "low", deletion_pos)
    )
    endpoints = F.col("node").alias("a"), F.coalesce(
        exact_match, substitution_match
    ).alias("b")
    return deletion_hashes.union(original_hashes).select(*endpoints).filter("a != b")


def audit_history_files(files: DataFrame) -> DataFrame:
    """Count well-formed, blank and damaged data lines per file, excluding the header.

    For duplicate files, `copy_of` is the first file by name with identical data lines.
    """
    lines = F.col("lines")
    data_lines = F.filter(split_lines(F.col("content")), lambda _, index: index > 0)
    counts = files.withColumn("lines", data_lines).select(
        "file_name",
        F.size(lines).cast("bigint").alias("data_lines"),
        F.size(F.filter(lines, is_history_record)).cast("bigint").alias("well_formed"),
        F.size(F.filter(lines, lambda line: F.trim(line) == ""))
        .cast("bigint")
        .alias("blank"),
        F.when(F.size(lines) > 0, content_hash(F.array_join(lines, "\n"))).alias(
            "content_id"
        ),
    )
    counts = materialize(counts)
    originals = counts.groupBy("content_id").agg(F.min("file_name").alias("original"))
    return join_skewed(
        counts, originals, "content_id", spread_by="file_name", how="left"
    ).select(
        "file_name",
        "data_lines",
        "well_formed",
        "blank",
        (F.col("data_lines") - F.col("well_formed") - F.col("blank")).alias("damaged"),
        F.nullif("original", "file_name").alias("copy_of"),
    )
