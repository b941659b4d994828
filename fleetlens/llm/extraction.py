"""Extract the main text of web pages by removing each host's template.

A host's pages are concatenated as token streams, and a suffix array finds the long token runs
shared by distinct pages. Blocks covered by these runs are boilerplate regardless of their markup.
Blocks marked up as page chrome are also removed, since an ad may differ on every page. Unique
content before the title or after the article body, such as reader comments, is dropped too.

Large hosts are split into partitions, each with its own suffix array. A run that appears in a given
fraction of all pages reaches that fraction in at least one partition (Savasere, Omiecinski and
Navathe, 1995), so no frequent run is missed. Candidates are then counted across the whole host,
making the result independent of the partitioning. Pages are parsed and shuffled once, and all three
passes reuse that shuffle.
"""

import struct
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    WHITESPACE_TABLE,
    bounded_batches,
    lengths_to_offsets,
    segment_ids,
    run_bounds,
    shingle_hashes,
    shingle_starts,
    split_words,
)
from fleetlens.llm.frames import text_bytes, limit_arrow_batch_size
from fleetlens.llm.markup import ARTICLE, CHROME, UNDECLARED, Container, extract_blocks
from fleetlens.sources.scratch import materialize

# Caps the broadcast size. Any remaining host has under 0.001% of the bytes and is read in chunks.
MAX_SPLIT_HOSTS = 100_000
# Keeps each partition large enough to be a representative sample of its host.
MIN_PAGES_PER_PART = 32
# Drop a block if repeated runs cover at least this fraction of its words.
COVERED_SHARE = 0.8

_CONTAINER_FORMAT = "<Ii?"
_PARTITION_KEYS = ["host", "part"]


class BoilerplateThreshold(NamedTuple):
    """Minimum count and fraction of a host's distinct pages that must contain a run."""

    pages: int
    share: float

    def needed(self, distinct_pages: Column) -> Column:
        """Return the minimum page count that satisfies both thresholds."""
        return F.greatest(
            F.lit(self.pages), F.ceil(F.round(distinct_pages * self.share, 9))
        )


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts the main text of pages (`page_id`, `url`, `html`).

    A token is a word or a block start marker, and a run is at least `run_tokens` tokens long. A run
    is boilerplate if it meets the `evidence` threshold. Inside elements marked up as the article,
    `article_evidence` applies instead, so articles that merely quote each other stay intact. A page
    that would end up empty is treated as a duplicate and keeps everything except its page chrome.

    Null HTML is treated as empty, and pages are never truncated. Pages with identical HTML count
    once toward the thresholds, and pages with no parsable host are grouped as one host. Rows with
    null or duplicate ids each get their own text, other columns are ignored, and empty input
    produces an empty result.
    """

    run_tokens: int = 8
    evidence: BoilerplateThreshold = BoilerplateThreshold(pages=2, share=0.4)
    article_evidence: BoilerplateThreshold = BoilerplateThreshold(pages=5, share=0.8)
    part_bytes: int = 1 << 18

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return one row per page with `page_id`, `url` and `text` (newline-separated blocks)."""
        limit_arrow_batch_size(pages.sparkSession)
        url = F.col("url").cast("string")
        pages = pages.select(
            F.col("page_id").cast("long"), url, text_bytes("html"), _extract_host(url)
        )
        pages = pages.toDF("page_id", "url", "html", "host").withColumn(
            "page", F.xxhash64("html")
        )
        hosts, split_hosts = self._hosts(pages)
        partition_id = F.coalesce(
            F.pmod(F.hash("page_id", "url", "page"), F.col("parts")), F.lit(0)
        )
        streams = (
            pages.join(F.broadcast(split_hosts), "host", "left")
            .withColumns({"part": partition_id, "parsed": _parse_html("html")})
            .select(*_PARTITION_KEYS, "page_id", "url", "page", "parsed.*")
            .repartition(*_PARTITION_KEYS)
        )
        hosts = hosts.filter(
            F.col("distinct") >= min(self.evidence[0], self.article_evidence[0])
        )
        candidates = self._repeated_runs(
            streams.join(_explode_parts(hosts), _PARTITION_KEYS)
        )
        candidates = candidates.groupBy("host").agg(
            F.sort_array(F.collect_set("run")).alias("runs")
        )
        page_counts = self._page_counts(
            streams.join(
                _explode_parts(hosts.join(candidates, "host")), _PARTITION_KEYS
            )
        )

        def collect_template_runs(threshold: BoilerplateThreshold) -> Column:
            meets_threshold = F.col("pages") >= threshold.needed(F.col("distinct"))
            return F.sort_array(F.collect_list(F.when(meets_threshold, F.col("run"))))

        templates = page_counts.groupBy("host", "parts").agg(
            collect_template_runs(self.evidence).alias(UNDECLARED),
            collect_template_runs(self.article_evidence).alias(ARTICLE),
        )
        return self._stripped(
            streams.join(_explode_parts(templates), _PARTITION_KEYS, "left")
        )

    def _hosts(self, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return per-host stats (`rows`, `distinct` pages, `parts`) and the hosts to split."""
        host_stats = pages.groupBy("host").agg(
            F.count("*").alias("rows"),
            F.count_distinct("page").alias("distinct"),
            F.sum(F.length("html")).alias("bytes"),
        )
        n_partitions = F.least(
            F.col("bytes") / self.part_bytes, F.col("rows") / MIN_PAGES_PER_PART
        )
        host_stats = materialize(
            host_stats.withColumn("parts", F.floor(n_partitions).cast("int"))
        )
        split_hosts = (
            host_stats.filter("parts > 1")
            .orderBy(F.desc("bytes"), "host")
            .limit(MAX_SPLIT_HOSTS)
        )
        split_hosts = materialize(split_hosts.select("host", "parts"))
        hosts = host_stats.drop("parts", "bytes").join(
            F.broadcast(split_hosts), "host", "left"
        )
        return hosts.fillna(1, "parts"), split_hosts

    def _repeated_runs(self, streams: DataFrame) -> DataFrame:
        """Return the `run` hashes per `host` that meet the prorated threshold in any chunk."""
        run_tokens = self.run_tokens
        chunk_bytes = 4 * self.part_bytes

        def find_candidates(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _coalesce_batches(
                bounded_batches(batches, "stream"), chunk_bytes
            ):
                _, distinct_idx = np.unique(chunk["page"].to_numpy(), return_index=True)
                min_pages = (
                    chunk["needed"][0].as_py() * len(chunk) / chunk["rows"][0].as_py()
                )
                runs = _find_shared_runs(
                    chunk["stream"].take(distinct_idx).to_pylist(),
                    run_tokens,
                    min_pages,
                )
                yield pa.record_batch(
                    {"host": pa.repeat(key[0], len(runs)), "run": runs}
                )

        required_pages = (
            threshold.needed(F.col("distinct"))
            for threshold in (self.evidence, self.article_evidence)
        )
        partitions = streams.withColumn("needed", F.least(*required_pages)).groupBy(
            *_PARTITION_KEYS
        )
        return partitions.applyInArrow(find_candidates, "host STRING, run BIGINT")

    def _page_counts(self, streams: DataFrame) -> DataFrame:
        """Count the distinct `pages` per host that contain each of the candidate `runs`."""
        run_tokens = self.run_tokens

        def match_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in bounded_batches(batches, "stream"):
                pages = zip(
                    _runs_by_page(batch["stream"].to_pylist(), run_tokens),
                    batch["runs"],
                )
                matched_runs = [
                    runs[_isin_sorted(runs, candidates)] for runs, candidates in pages
                ]
                metadata = batch.select(["host", "parts", "distinct", "page"])
                yield metadata.append_column(
                    "runs", pa.array(matched_runs, pa.list_(pa.int64()))
                )

        schema = (
            "host STRING, parts INT, distinct BIGINT, page BIGINT, runs ARRAY<BIGINT>"
        )
        matches = streams.mapInArrow(match_candidates, schema).withColumn(
            "run", F.explode("runs")
        )
        matches_by_run = matches.groupBy("host", "parts", "distinct", "run")
        return matches_by_run.agg(F.count_distinct("page").alias("pages"))

    def _stripped(self, streams: DataFrame) -> DataFrame:
        run_tokens = self.run_tokens

        def strip_boilerplate(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in bounded_batches(batches, "stream"):
                pages = zip(batch["stream"].to_pylist(), batch["homes"].to_pylist())
                texts = [
                    _extract_main_text(
                        *page, {UNDECLARED: undeclared, ARTICLE: article}, run_tokens
                    )
                    for page, undeclared, article in zip(
                        pages, batch[UNDECLARED], batch[ARTICLE]
                    )
                ]
                yield batch.select(["page_id", "url"]).append_column(
                    "text", pa.array(texts)
                )

        return streams.mapInArrow(
            strip_boilerplate, "page_id BIGINT, url STRING, text STRING"
        )


def _extract_host(url: Column) -> Column:
    hostname = F.regexp_extract(url, r"^\s*(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.coalesce(F.lower(hostname), F.lit(""))


def _parse_html(column: str) -> Column:
    """Parse HTML into a token `stream` and the packed container of each block (`homes`).
    The stream has one line per block: a zone and tag token followed by the block's words.
    """

    @F.arrow_udf("STRUCT<stream: BINARY, homes: BINARY>")
    def parse(pages: pa.Array) -> pa.Array:
        streams, containers = [], []
        for page in pages:
            blocks = extract_blocks(page.as_py().decode(errors="replace"))
            streams.append(
                "\n".join(f"{b.zone}<{b.tag}> {b.text}" for b in blocks).encode()
            )
            containers.append(
                b"".join(
                    struct.pack(_CONTAINER_FORMAT, *block.home) for block in blocks
                )
            )
        columns = [pa.array(values, pa.binary()) for values in (streams, containers)]
        return pa.StructArray.from_arrays(columns, ["stream", "homes"])

    return parse(column)


def _explode_parts(hosts: DataFrame) -> DataFrame:
    return hosts.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce batches into chunks of at least `min_bytes`, merging any remainder into the last."""
    ready, buffer = [], []
    for batch in batches:
        buffer.append(batch)
        if (
            sum(b.nbytes for b in buffer) >= min_bytes
            and sum(map(len, buffer)) >= MIN_PAGES_PER_PART
        ):
            if ready:
                yield pa.concat_batches(ready)
            ready, buffer = buffer, []
    if ready or buffer:
        yield pa.concat_batches(ready + buffer)


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` tokens using prefix doubling.
    Returns the suffix array and each suffix's rank; equal prefixes get equal ranks."""
    keys, prefix_len = tokens, 1
    while True:
        order = np.argsort(keys)
        ranks = np.empty(len(keys), np.int64)
        ranks[order] = segment_ids(np.diff(run_bounds(keys[order]))) + 1
        if prefix_len == depth:
            return order, ranks
        step = min(prefix_len, depth - prefix_len)
        keys, prefix_len = ranks << 32, prefix_len + step
        keys[:-step] |= ranks[step:]


def _find_shared_runs(
    streams: list[bytes], run_tokens: int, min_pages: float
) -> np.ndarray:
    """Return hashes of the runs of length `run_tokens` found in at least `min_pages` pages.

    Each run is a suffix array interval. Longer repeats appear as a chain of overlapping runs.
    """
    words = split_words(streams, WHITESPACE_TABLE)
    tokens = words.hashes()
    order, ranks = build_suffix_array(tokens, run_tokens)
    within_page = np.zeros(len(tokens), bool)
    within_page[shingle_starts(words, run_tokens)] = True
    order = order[within_page[order]]
    sizes = np.diff(run_bounds(ranks[order]))
    order = order[np.repeat(sizes >= min_pages, sizes)]
    sizes = sizes[sizes >= min_pages]
    run_page_pairs = np.unique(
        segment_ids(sizes) * len(streams) + segment_ids(words.counts)[order]
    )
    page_counts = np.bincount(run_page_pairs // len(streams), minlength=len(sizes))
    starts = order[lengths_to_offsets(sizes)[:-1][page_counts >= min_pages]]
    return shingle_hashes(tokens, run_tokens)[starts].view(np.int64)


def _runs_by_page(streams: list[bytes], run_tokens: int) -> list[np.ndarray]:
    words = split_words(streams, WHITESPACE_TABLE)
    runs = shingle_hashes(words.hashes(), run_tokens).view(np.int64)
    return [
        page_runs[: max(len(page_runs) - run_tokens + 1, 0)]
        for page_runs in np.split(runs, words.first[1:-1])
    ]


def _isin_sorted(runs: np.ndarray, sorted_runs: pa.ListScalar) -> np.ndarray:
    """Return a mask of the `runs` present in `sorted_runs`, which must be sorted and non-empty."""
    sorted_runs = sorted_runs.values.to_numpy()
    return sorted_runs.take(sorted_runs.searchsorted(runs), mode="clip") == runs


def _extract_main_text(
    stream: bytes,
    containers: bytes,
    templates: dict[str, pa.ListScalar],
    run_tokens: int,
) -> str:
    lines = stream.split(b"\n") if stream else []
    zones = np.array([chr(line[0]) for line in lines], "U1")
    is_content = zones != CHROME
    is_unique = is_content.copy()
    for zone, template in templates.items():
        if template.is_valid and len(template) and zone in zones:
            (runs,) = _runs_by_page([stream], run_tokens)
            word_counts = np.array([line.count(b" ") for line in lines])
            starts = lengths_to_offsets(word_counts + 1)
            covered = np.zeros(starts[-1], np.int64)
            covered[
                np.flatnonzero(_isin_sorted(runs, template))[:, None]
                + np.arange(run_tokens)
            ] = 1
            covered[starts[:-1]] = 0
            is_repeated = (
                np.add.reduceat(covered, starts[:-1]) >= COVERED_SHARE * word_counts
            )
            is_unique &= ~(is_repeated & (zones == zone))
    content_idx = np.flatnonzero(is_unique if is_unique.any() else is_content).tolist()
    if not content_idx:
        return ""
    article = _article_range(
        content_idx,
        lines,
        list(map(Container._make, struct.iter_unpack(_CONTAINER_FORMAT, containers))),
    )
    return b"\n".join(
        lines[i].partition(b" ")[2] for i in content_idx if i in article
    ).decode()


def _article_range(
    content_idx: list[int], lines: list[bytes], containers: list[Container]
) -> range:
    """Return the block range from the title to the end of the article body.

    The body is the container with the most text, plus all containers of the same kind.
    """
    titles = [i for i in content_idx[:-1] if lines[i].startswith(b"<h1>", 1)]
    eligible = [
        i
        for i in content_idx
        if not titles or i > titles[0] or containers[i].is_article
    ]
    container_sizes = Counter()
    for i in eligible:
        container_sizes[containers[i]] += len(lines[i])
    body_kind = max(container_sizes, key=container_sizes.get).kind
    body = [i for i in eligible if containers[i].kind == body_kind]
    return range(
        max((i for i in titles if i <= body[0]), default=body[0]), body[-1] + 1
    )
