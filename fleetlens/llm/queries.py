"""Named queries, each applying one operator to a full table in a corpus directory.

The directory contains `<table>.parquet` for `documents` (doc_id, text), `labels` (doc_id, quality,
toxic), `benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id,
embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import bpe
from fleetlens.llm.decontamination import find_contamination
from fleetlens.llm.embeddings import find_near_duplicate_vectors
from fleetlens.llm.extraction import MainTextExtractor
from fleetlens.llm.frames import text_bytes
from fleetlens.llm.licenses import scan_licenses
from fleetlens.llm.near_duplicates import NearDuplicateDetector
from fleetlens.llm.quality import fit_quality
from fleetlens.llm.repeats import find_repeats
from fleetlens.llm.sharding import assign_shards
from fleetlens.llm.toxicity import fit_toxicity
from fleetlens.llm.vocabulary import Vocabulary
from fleetlens.sources.dataset import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
SHARDS = 24
# Bytes used by a document's id in a shard, in addition to its text.
RECORD_OVERHEAD = 8


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the corpus directory with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    return Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected licenses and phrase match positions for each document."""
    return scan_licenses(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by 400-byte passages repeated in the corpus."""
    n_bytes = F.length(text_bytes()).cast("long")
    return find_repeats(_read_documents(spark, data_dir), length=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    texts = MainTextExtractor().extract(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items sharing a word 10-gram with each document, and count matched words."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids = F.array_sort(F.col("item_ids").cast("array<string>"))
    return find_contamination(
        _read_documents(spark, data_dir), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS line, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size, unnest(list_transform(
        range(1, greatest(len(words) - 8, 2)),
        lambda i: array_to_string(words[i:i + 9], ' '))) AS passage
    FROM texts WHERE is_item AND len(words) > 0),
passages AS (
    SELECT line, size, unnest(range(1, len(words) - size + 2)) AS start, unnest(list_transform(
        range(1, len(words) - size + 2),
        lambda i: array_to_string(words[i:i + size - 1], ' '))) AS passage
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words) WHERE NOT is_item),
hits AS (
    SELECT line, count(DISTINCT word) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT line, item_id, unnest(range(start, start + size)) AS word
          FROM passages JOIN windows USING (size, passage))
    GROUP BY line)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.line IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (line) WHERE NOT is_item
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out 20% of the labels."""
    return _classify_documents(
        spark, data_dir, fit_toxicity, held_out=_in_fold(0, of=5), threshold=0.5
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), cosine=0.95
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shard row counts differ by at most one."""
    records = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    return assign_shards(records, SHARDS).select(
        *records.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 80%."""
    return NearDuplicateDetector(shingle_words=4, percent=80).groups(
        _read_documents(spark, data_dir)
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 2)), lambda i: array_to_string(words[i:i + 3], ' '))) AS s
    FROM (SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words FROM documents)
    WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (s)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
reached AS (
    SELECT doc_id, doc_id AS via FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON via = one)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(via) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 25% of the labels."""
    return _classify_documents(
        spark, data_dir, fit_quality, held_out=_in_fold(2, of=4), threshold=0.7
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    return bpe.encode(
        _read_documents(spark, data_dir), default_vocabulary(), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, given `of` folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _classify_documents(
    spark: SparkSession, data_dir: str, fit_model, held_out: Column, threshold: float
) -> DataFrame:
    docs = _read_documents(spark, data_dir)
    model = fit_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
