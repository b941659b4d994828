"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

A row maps to the first virtual node at or after its key's hash on the ring. If that node's shard
is full, the row overflows clockwise (Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with
bounded loads", 2018). All rows in an arc follow the same probe sequence, so overflow is planned
from per-arc row counts, and each row is then assigned using only its rank within its arc.
"""

import hashlib
import math
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.sources.scratch import materialize

# Limits the size of the counts collected to the driver and of the broadcast routing table.
MAX_RING_POINTS = 1_000_000

_ROUTE_SCHEMA = (
    "arc INT, lanes INT, crowded BOOLEAN, "
    "stops ARRAY<STRUCT<rank: BIGINT, shard: INT, slot: BIGINT>>"
)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
    rows_per_task: int = 1_000_000,
) -> DataFrame:
    """Add a zero-based `shard` id and `slot`, a contiguous zero-based row index within the shard.

    Each shard holds at most the mean shard size times 1 + `slack`, rounded up. With no slack, shard
    sizes differ by at most one. More slack moves fewer rows when a shard is added.

    Every row gets a unique slot, regardless of its text. Rows with equal keys, including null, hash
    to the same position and overflow like any others; their slots are assigned based on input
    order. Existing `shard` or `slot` columns are replaced, all others are preserved, and empty
    input produces empty output. The rows are checkpointed, so pass only the required columns.
    """
    if (
        num_shards < 1
        or slack < 0
        or not 1 <= num_shards * virtual_nodes <= MAX_RING_POINTS
    ):
        raise ValueError(
            f"need 1 to {MAX_RING_POINTS} virtual nodes in all, and no negative slack"
        )
    points, node_shards = build_hash_ring(num_shards, virtual_nodes)
    key_hash = F.xxhash64(key)
    hashed = materialize(
        df.select(
            F.struct("*").alias("row"),
            key_hash.alias("place"),
            _find_arc(points, key_hash).alias("arc"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    counts = dict(hashed.groupBy("arc").count().collect())
    total = sum(counts.values())
    allocations = _plan_overflow(
        counts, node_shards, _shard_capacities(total, num_shards, slack)
    )
    arc_fractions = (points - np.roll(points, 1)).view(np.uint64) / 2.0**64
    routes = [
        (
            arc,
            math.ceil(count / rows_per_task),
            bool(count > 2 * arc_fractions[arc] * total),
            allocations[arc],
        )
        for arc, count in counts.items()
    ]
    routed = hashed.join(
        F.broadcast(df.sparkSession.createDataFrame(routes, _ROUTE_SCHEMA)), "arc"
    )

    allocation = F.array_max(F.filter("stops", lambda x: x["rank"] <= F.col("rank")))
    row = F.col("row").withField("shard", allocation["shard"])
    row = row.withField("slot", allocation["slot"] + F.col("rank") - allocation["rank"])
    return _with_rank(routed).select(row.alias("row")).select("row.*")


def write_shards(df: DataFrame, path: str, num_shards: int, **kwargs) -> None:
    """Write `df` as Parquet under `path`/shard=N, sorted by slot."""
    assigned = assign_shards(df, num_shards, **kwargs)
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def build_hash_ring(
    num_shards: int, virtual_nodes: int
) -> tuple[np.ndarray, list[int]]:
    """Return sorted virtual node positions and their shards. Adding a shard moves no nodes."""
    names = (
        f"{shard}/{node}"
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )
    digests = b"".join(
        hashlib.blake2b(name.encode(), digest_size=8).digest() for name in names
    )
    points = np.frombuffer(digests, "<i8")
    order = np.argsort(points)
    return points[order], (order // virtual_nodes).tolist()


def _find_arc(points: np.ndarray, key_hash: Column) -> Column:
    @F.arrow_udf("int")
    def find_next_node(hashes: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(points, hashes.to_numpy()) % len(points), pa.int32()
        )

    return find_next_node(key_hash)


def _shard_capacities(total: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil(total * (1 + slack) / num_shards)] * num_shards
    return [
        total // num_shards + (shard < total % num_shards)
        for shard in range(num_shards)
    ]


def _plan_overflow(
    counts: dict[int, int], node_shards: list[int], capacities: list[int]
) -> dict[int, list[tuple[int, int, int]]]:
    """Return each arc's row allocations as (first rank, shard, first slot) tuples.

    Arcs advance in lockstep, so a shard accepts its own rows before overflow from other shards.
    """
    loads = [0] * len(capacities)
    allocations = {arc: [] for arc in counts}
    pending = deque((arc, arc, 0) for arc in sorted(counts))
    while pending:
        arc, node, num_assigned = pending.popleft()
        shard = node_shards[node]
        if num_accepted := min(
            counts[arc] - num_assigned, capacities[shard] - loads[shard]
        ):
            allocations[arc].append((num_assigned, shard, loads[shard]))
            loads[shard] += num_accepted
        if num_assigned + num_accepted < counts[arc]:
            pending.append(
                (arc, (node + 1) % len(node_shards), num_assigned + num_accepted)
            )
    return allocations


def _with_rank(routed: DataFrame) -> DataFrame:
    """Add each row's `rank` within its arc, salting by `lane` so each window partition fits a task.

    An arc with far more rows than expected for its length contains a hot key, which can only be
    split by salting on the rows' serial numbers.
    """
    salt_source = F.when(F.col("crowded"), F.col("serial")).otherwise(F.col("place"))
    salted = routed.withColumn("lane", F.pmod(F.xxhash64(salt_source), F.col("lanes")))
    running_total = F.sum("count").over(Window.partitionBy("arc").orderBy("lane"))
    offsets = (
        salted.groupBy("arc", "lane")
        .count()
        .withColumn("ahead", running_total - F.col("count"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("arc", "lane").orderBy("place", "serial")
    )
    return salted.join(offsets, ["arc", "lane"]).withColumn(
        "rank", F.col("ahead") + local_rank - 1
    )
