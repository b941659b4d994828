"""Salted many-to-one join for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Limits the broadcast size. Any key beyond this limit holds under 0.01% of the rows.
MAX_HOT_KEYS = 10_000
# Null keys never match, so they can be salted without replicating lookup rows.
NULL_KEY_SALT_BUCKETS = 1_000_000


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    spread_by: str,
    how: str = "inner",
    rows_per_task: int = 100_000,
    merge: bool = False,
) -> DataFrame:
    """Inner or left join `df` to `lookup`, which has few rows per key, salting the hot keys.

    Keys that are too large for one task are salted with the hash of `spread_by`, and only their
    lookup rows are replicated to each salt bucket. Adaptive query execution (AQE) is not enough
    here: its skew join optimization does not apply when either side of the join is an aggregate.

    Set `merge` to force a sort-merge join regardless of Spark's size estimates.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    hot_keys = F.broadcast(_find_hot_keys(df, on, spread_by, rows_per_task))
    num_buckets = F.coalesce("_shards", F.lit(1))
    salt = F.pmod(
        F.xxhash64(spread_by),
        F.when(F.isnull(on), NULL_KEY_SALT_BUCKETS).otherwise(num_buckets),
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    salted = df.join(hot_keys, on, "left").withColumn("_shard", salt)
    replicated = lookup.join(hot_keys, on, "left").withColumn("_shard", all_salts)
    salted = salted.hint("merge") if merge else salted
    return (
        salted.drop("_shards")
        .join(replicated.drop("_shards"), [on, "_shard"], how)
        .drop("_shard")
    )


def _find_hot_keys(
    df: DataFrame, on: str, spread_by: str, rows_per_task: int
) -> DataFrame:
    """Return the keys that need multiple salt buckets, with the bucket count as `_shards`.

    Counts are estimated from a sample because they do not affect the join result. Sampling is
    hash-based and deterministic, so both sides of the join always see the same bucket counts.
    """
    sample_stride = max(rows_per_task // 100, 1)
    return (
        df.filter(F.pmod(F.hash(spread_by), F.lit(sample_stride)) == 0)
        .groupBy(on)
        .agg(F.ceil(F.count("*") * sample_stride / rows_per_task).alias("_shards"))
        .filter(F.col("_shards") > 1)
        .orderBy(F.desc("_shards"), on)
        .limit(MAX_HOT_KEYS)
    )
