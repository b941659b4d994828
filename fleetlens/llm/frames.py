"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.components import with_component
from fleetlens.operators.joins import join_skewed
from fleetlens.sources.scratch import materialize

MAX_BROADCAST_ROWS = 500_000

# Number of 64-bit words per Bloom filter block. Gives a 1% false positive rate at ten million keys.
_FILTER_WORDS = 4
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 4 MB, unless the session already sets a limit.

    Each task holds several copies of a batch off-heap, and Spark's default is 64 MB.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def wide_hash(high: Column, low: Column) -> Column:
    """Concatenate two 64-bit hashes into a non-nullable 16-byte binary column."""
    hex_halves = (F.lpad(F.hex(half), 16, "0") for half in (high, low))
    return F.coalesce(F.unhex(F.concat(*hex_halves)), F.lit(b""))


def row_key() -> Column:
    """Build the key used to join results back to documents.

    Unlike `doc_id`, it distinguishes rows with null or duplicate ids. Unlike a hash of the text
    alone, it avoids skew on heavily duplicated texts. Only rows with equal id and text share a key.
    """
    return wide_hash(F.xxhash64("doc_id"), F.xxhash64("text"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def quoted(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters with backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def join_by_key(df: DataFrame, key: Column, lookup: DataFrame, how: str) -> DataFrame:
    """Inner, semi or anti join a wide DataFrame on `key`, shuffling as few rows as possible.

    `lookup` must be narrow and materialized, with the join key in its first column under a name not
    used in `df`. If it is too large to broadcast, a fixed-size Bloom filter is broadcast instead
    and only rows that pass are shuffled. False positives add shuffle but do not change the result.
    """
    lookup_key = F.col(lookup.columns[0])
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), key == lookup_key, how)
    block_col = unique_column_name(df, "block")
    words_col = unique_column_name(df, "words")
    block_idx, bits = _bloom_filter_bits(lookup_key)
    bitmasks = (
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
        for bit in bits
    )
    bloom_filter = lookup.groupBy(block_idx.alias(block_col)).agg(
        F.array(*bitmasks).alias(words_col)
    )
    bloom_filter = F.broadcast(materialize(bloom_filter))

    block_idx, bits = _bloom_filter_bits(key)
    might_match = block_idx == F.col(block_col)
    for word_idx, bit in enumerate(bits):
        might_match &= F.getbit(F.col(words_col)[word_idx], bit) == 1
    joined = df.join(bloom_filter, might_match, "left_semi").join(
        lookup, key == lookup_key, how
    )
    return (
        joined.union(df.join(bloom_filter, might_match, how))
        if how == "left_anti"
        else joined
    )


def _bloom_filter_bits(key: Column) -> tuple[Column, list[Column]]:
    """Return a key's Bloom filter block index and its bit position in each word of that block."""
    bits = [
        F.pmod(F.hash(F.lit(word_idx), key), F.lit(64))
        for word_idx in range(_FILTER_WORDS)
    ]
    return F.pmod(F.xxhash64(key), F.lit(MAX_BROADCAST_ROWS)), bits


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join a wide DataFrame to a narrow, materialized lookup: broadcast if small, else salted."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), on, how)
    return join_skewed(df, lookup, on, spread_by, how)


def with_component_leader(nodes: DataFrame, edges: DataFrame, by: str) -> DataFrame:
    """Add a `leader` column with the minimum value of `by` in each `node`'s connected component."""
    labelled = with_component(nodes, edges)
    leaders = labelled.groupBy("component").agg(F.min(by).alias("leader"))
    return join_skewed(labelled, leaders, "component", spread_by="node").drop(
        "component"
    )
