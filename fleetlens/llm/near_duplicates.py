"""MinHash near-duplicate detection: group documents with nearly identical word shingle sets.

Documents with identical sets are collapsed first, so a large group of duplicates costs one row. The
chosen-path join (`chosen_path.py`) uses sketches to group the distinct sets into candidate
clusters. Text is then fetched only for those clusters, to verify matches against the full sets
(`confirmation.py`).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm import chosen_path
from fleetlens.llm.arrays import bounded_batches, list_array
from fleetlens.llm.confirmation import CandidateVerifier
from fleetlens.llm.frames import (
    join_by_key,
    quoted,
    row_key,
    text_bytes,
    unique_column_name,
    limit_arrow_batch_size,
    with_component_leader,
)
from fleetlens.llm.shingle_sets import ShingleSets
from fleetlens.operators.components import find_connected_components
from fleetlens.operators.joins import join_skewed
from fleetlens.sources.scratch import materialize


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Match documents whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    Text is split on ASCII whitespace with A-Z lowercased. A shingle is `shingle_words` consecutive
    words; a shorter text forms one shingle. Every match is verified, and a pair exactly at the
    threshold is found with probability `recall`. `node_size` and `slice_size` bound task memory.

    Null or blank text has an empty shingle set and never matches. Rows with null or duplicate ids
    are matched on their own text, and null ids sort last. Other columns are ignored regardless of
    their names, and empty input returns an empty result.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.999
    node_size: int = 2_000
    slice_size: int = 400

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 20 <= self.percent <= 100
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                "need shingles of a word or more, 20 to 100 percent, a recall below 1"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its
        connected component) and `kept` (whether `doc_id` equals `component_id`)."""
        component_id = F.when(F.isnull("leader"), F.col("doc_id")).otherwise(
            F.col("leader.doc_id")
        )
        return self._with_leaders(docs).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one row per group, with all columns, even if that row has exact copies."""
        temp_col = unique_column_name(docs, "group")
        rows = self._with_leaders(docs).filter(F.isnotnull("leader"))
        is_leader = F.col("key") == F.col("leader.key")
        keys = rows.groupBy(
            F.col("key").alias(temp_col), is_leader.alias("stays")
        ).count()
        keys = materialize(keys.filter(~F.col("stays") | (F.col("count") > 1)))
        unique_docs = join_by_key(docs, row_key(), keys.select(temp_col), "left_anti")
        duplicate_leader_keys = keys.filter("stays").select(temp_col)
        if not duplicate_leader_keys.count():
            return unique_docs
        duplicates = join_by_key(docs, row_key(), duplicate_leader_keys, "left_semi")
        tiebreaker = F.struct(*map(quoted, docs.columns)).cast("string")
        window = Window.partitionBy(row_key()).orderBy(tiebreaker)
        duplicates = duplicates.withColumn(temp_col, F.row_number().over(window))
        return unique_docs.union(duplicates.filter(F.col(temp_col) == 1).drop(temp_col))

    def _with_leaders(self, docs: DataFrame) -> DataFrame:
        """Return each row's `key`, `doc_id`, `n_shingles` and group `leader` (null if no words)."""
        limit_arrow_batch_size(docs.sparkSession)
        texts = docs.select(
            row_key().alias("key"),
            F.col("doc_id").cast("long"),
            text_bytes().alias("text"),
        )
        sketches = self._sketched(texts).withColumn(
            "member", F.monotonically_increasing_id()
        )
        sketches = materialize(sketches)
        representative = F.min(
            F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key", "member")
        )
        digest_groups = (
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(representative.alias("first"))
        )
        digest_groups = materialize(
            digest_groups.withColumn("node", F.col("first.member"))
        )
        distinct_sets = sketches.join(
            digest_groups.selectExpr("node AS member"), "member", "left_semi"
        )

        candidates = chosen_path.candidate_edges(
            distinct_sets, self.percent / 100, self.node_size
        )
        clusters = find_connected_components(candidates).toDF("member", "cluster")
        member_keys = clusters.join(sketches, "member").selectExpr(
            "key AS wanted", "member", "cluster"
        )
        members = join_by_key(texts, F.col("key"), materialize(member_keys), "inner")
        members = members.select("member", "cluster", "text")
        verifier = CandidateVerifier(self.shingle_words, self.percent, self.slice_size)
        edges = verifier.edges(materialize(members.dropDuplicates(["member"])))

        leaders = with_component_leader(digest_groups, edges, by="first").select(
            "digest", "leader"
        )
        sketches = sketches.select("key", "doc_id", "n_shingles", "digest", "member")
        return join_skewed(sketches, leaders, "digest", spread_by="member", how="left")

    def _sketched(self, texts: DataFrame) -> DataFrame:
        n_trees = chosen_path.required_tree_count(self.percent / 100, self.recall)
        shingle_size = self.shingle_words

        def sketch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in bounded_batches(batches):
                shingle_sets = ShingleSets.of(batch["text"].to_pylist(), shingle_size)
                tokens = shingle_sets.minwise_tokens()
                roots = chosen_path.root_nodes(tokens, n_trees).ravel()
                columns = {
                    "n_shingles": shingle_sets.sizes,
                    "digest": [row.tobytes() for row in shingle_sets.digests()],
                    "roots": list_array(np.arange(len(batch) + 1) * n_trees, roots),
                    "sketch": [
                        row.tobytes() for row in chosen_path.build_sketches(tokens)
                    ],
                }
                yield pa.record_batch(
                    {"key": batch["key"], "doc_id": batch["doc_id"], **columns}
                )

        schema = "n_shingles BIGINT, digest BINARY, roots ARRAY<BIGINT>, sketch BINARY"
        return texts.mapInArrow(sketch_batches, f"key BINARY, doc_id BIGINT, {schema}")
