"""Pipeline that cleans, deduplicates and tokenizes a text corpus for training.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT

CORPUS contains the `documents`, `labels` and `benchmark` tables described in
`fleetlens.llm.queries`. Each stage is materialized as Parquet in the shared directory, so losing
an executor only recomputes tasks of the current stage.

Every stage except the last preserves its input columns, regardless of their names. Null text is
treated as empty and kept unless the classifier rejects it. IDs may be null or duplicated, text is
never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import bpe
from fleetlens.llm.decontamination import drop_contaminated
from fleetlens.llm.near_duplicates import NearDuplicateDetector
from fleetlens.llm.queries import default_vocabulary, read_corpus_table
from fleetlens.llm.repeats import strip_repeats
from fleetlens.llm.toxicity import drop_toxic, fit_toxicity
from fleetlens.session import build_session
from fleetlens.sources.locations import Location
from fleetlens.sources.scratch import new_run_folder

MIN_REPEAT_WORDS = 50
# Assumes three letters and a separator per word. Shorter spans are rare and searched separately.
MIN_REPEAT_BYTES = 4 * MIN_REPEAT_WORDS


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% shingle similarity, keeping the smallest ID in each cluster."""
    return NearDuplicateDetector(shingle_words=5, percent=80).drop(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of at least 50 words and drop any documents this leaves empty."""
    return strip_repeats(
        docs, MIN_REPEAT_BYTES, length_column="n_chars", min_words=MIN_REPEAT_WORDS
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document into `n_tokens` and `ids`, with a checksum of the decoded text."""
    encoded_df = bpe.encode(docs, default_vocabulary(), with_decoded=True)
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("minhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each intermediate output is deleted as soon as the next stage completes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    run_dir = new_run_folder(spark, "corpus")
    previous_output = None
    for name, stage in STAGES:
        stage_output = Location(spark, run_dir) / name
        stage(spark, docs, sf_dir).write.parquet(stage_output.path)
        if previous_output:
            previous_output.remove()
        docs = spark.read.parquet(stage_output.path)
        previous_output = stage_output
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and tokenize a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
