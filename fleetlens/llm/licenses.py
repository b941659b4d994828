"""License detection using an exact set-similarity join between text blocks and license templates.

A token is a word bigram. A block matches a template if it contains a given fraction of the
template's tokens, so matching tolerates changes in line wrapping, punctuation and minor wording.
The join uses the prefix, length and positional filters of Xiao, Wang, Lin and Yu ("Efficient
similarity joins for near duplicate detection", 2008), none of which causes false negatives. Only
built-in Spark functions are used, and no text is shuffled.
"""

import json
import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.frames import row_key
from fleetlens.sources.scratch import materialize

LabelledTexts = Sequence[tuple[str, str]]

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Caps the size of every broadcast table in the join.
MAX_TEMPLATE_WORDS = 100_000

# (label, phrase) pairs. An exact phrase match anywhere in the text assigns the label.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# (label, template) pairs covering license names and their standard notices.
TEMPLATES = (
    *PHRASES,
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "You may not use this file except in compliance with the License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl", "GNU General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("lgpl", "GNU Lesser General Public License"),
    (
        "isc",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    ("mpl", "Mozilla Public License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    containment: float = 0.8,
) -> DataFrame:
    """Return the phrase match positions and detected licenses for each row of `docs`.

    Columns: `doc_id`; `n_words`; `n_base`, the number of exact phrase matches; `first_word` and
    `last_word`, their minimum and maximum zero-based start offsets, or null; `base_labels` from
    phrases and `labels` from phrases and templates, both sorted and comma-separated; and `score`,
    the highest containment of any match (1 for a phrase match, 0 if nothing matches).

    Null text is treated as empty. Rows with null or duplicate ids are each scanned using their own
    text. Other columns are ignored, and empty input returns an empty result.
    """
    matches = _match_templates(docs, templates, containment).groupBy("key")
    matches = matches.agg(
        F.collect_set("label").alias("matched"), F.max("containment").alias("best")
    )
    phrase_matches = F.flatten(
        F.array(*(_places(label, phrase) for label, phrase in phrases))
    )
    scanned = _with_words(docs).select(
        "key",
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        phrase_matches.alias("places"),
    )
    base_labels = F.col("places.label")
    all_labels = F.concat(base_labels, F.coalesce("matched", base_labels))
    return scanned.join(matches, "key", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        _join_labels(base_labels).alias("base_labels"),
        _join_labels(all_labels).alias("labels"),
        F.coalesce(F.when(F.size("places") > 0, 1.0), "best", F.lit(0.0)).alias(
            "score"
        ),
    )


def find_matching_blocks(
    docs: DataFrame, templates: LabelledTexts = TEMPLATES, containment: float = 0.8
) -> DataFrame:
    """Return every block that contains at least a `containment` fraction of a template's tokens.

    Blocks start every `block_stride(templates)` words and span two strides, so any template-length
    passage fits entirely within a block. Columns: `doc_id`, the block's `first_word`, the
    `template` index, its `label` and the `containment`. Duplicate rows are reported once.
    """
    return _match_templates(docs, templates, containment).drop("key")


def block_stride(templates: LabelledTexts) -> int:
    """Return the number of words between block starts, allowing room for inserted words."""
    return 2 * max(len(_tokenize(text)) for _, text in templates)


def _match_templates(
    docs: DataFrame, templates: LabelledTexts, containment: float
) -> DataFrame:
    template_tokens = _template_tokens(docs, templates, containment)
    stride = block_stride(templates)
    block_tokens = materialize(
        _block_tokens(docs, template_tokens.select("left", "right", "token"), stride)
    )

    # Use the same token order on both sides of the join: ascending corpus frequency.
    counts = F.broadcast(block_tokens.groupBy("token").count())
    rank = F.coalesce("count", F.lit(0)) * MAX_TEMPLATE_WORDS + F.col("token")
    sorted_ranks = F.sort_array(F.collect_list(rank))
    blocks = (
        block_tokens.join(counts, "token")
        .groupBy("key", "doc_id", "block")
        .agg(sorted_ranks.alias("has"))
    )
    template_sets = template_tokens.join(counts, "token", "left").groupBy(
        "template", "label", "needed"
    )
    template_sets = template_sets.agg(sorted_ranks.alias("wants"))

    min_overlap = F.col("needed")
    prefix = F.slice("wants", 1, F.size("wants") - min_overlap + 1)
    prefixes = template_sets.select(
        "template", "needed", F.explode(prefix).alias("rank")
    )
    probes = blocks.select("*", F.posexplode("has").alias("position", "rank"))
    length_filter = F.size("has") >= min_overlap
    positional_filter = F.size("has") - F.col("position") >= min_overlap
    candidates = probes.join(F.broadcast(prefixes), "rank").filter(
        length_filter & positional_filter
    )

    # A pair can join on several tokens. Deduplicate by keeping only its first shared token.
    overlap = F.array_intersect("wants", "has")
    return (
        candidates.join(F.broadcast(template_sets.drop("needed")), "template")
        .filter(
            (F.size(overlap) >= min_overlap) & (F.array_min(overlap) == F.col("rank"))
        )
        .select(
            "key",
            "doc_id",
            (F.col("block") * stride).alias("first_word"),
            "template",
            "label",
            (F.size(overlap) / F.size("wants")).alias("containment"),
        )
    )


def _template_tokens(
    docs: DataFrame, templates: LabelledTexts, containment: float
) -> DataFrame:
    """Return each template's distinct tokens with their ids and the minimum overlap (`needed`)."""
    tokenized = [_tokenize(text) for _, text in templates]
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    if (
        min(map(len, tokenized), default=0) < 2
        or sum(map(len, tokenized)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need two words each, and {MAX_TEMPLATE_WORDS} at most in all"
        )
    token_ids: dict[tuple[str, str], int] = {}
    rows = []
    for template_id, ((label, _), words) in enumerate(zip(templates, tokenized)):
        bigrams = sorted(set(zip(words, words[1:])))
        min_overlap = math.ceil(round(containment * len(bigrams), 9))
        for bigram in bigrams:
            rows.append(
                (
                    template_id,
                    label,
                    min_overlap,
                    *bigram,
                    token_ids.setdefault(bigram, len(token_ids)),
                )
            )
    fields = ("template", "label", "needed", "left", "right", "token")
    schema = (
        "template INT, label STRING, needed INT, left STRING, right STRING, token INT"
    )
    records = F.lit(json.dumps([dict(zip(fields, row)) for row in rows]))
    table = F.inline(F.from_json(records, f"ARRAY<STRUCT<{schema}>>"))
    return docs.sparkSession.range(1, numPartitions=1).select(table)


def _block_tokens(docs: DataFrame, vocabulary: DataFrame, stride: int) -> DataFrame:
    """Return each block's distinct tokens in `vocabulary`; other tokens cannot add to an overlap."""
    words = F.col("words")
    bigrams = F.arrays_zip(
        words.alias("left"), F.slice(words, 2, F.size(words)).alias("right")
    )
    block = F.floor(F.col("position") / stride)
    return (
        _with_words(docs)
        .select("key", "doc_id", F.posexplode(bigrams).alias("position", "pair"))
        .select("key", "doc_id", "position", "pair.*")
        .join(F.broadcast(vocabulary.distinct()), ["left", "right"])
        .select(
            "key",
            "doc_id",
            "token",
            F.explode(F.array(block - 1, block)).alias("block"),
        )
        .filter(F.col("block") >= 0)
        .distinct()
    )


def _with_words(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # `lower` is much faster but also changes non-ASCII letters, so use it only on ASCII text.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    words = F.regexp_extract_all(lowered, F.lit(WORD), 0)
    return docs.select(row_key().alias("key"), "doc_id", words.alias("words"))


def _places(label: str, phrase: str) -> Column:
    """Return the `start` offset and `label` of each occurrence of `phrase` in the `words` column."""
    words = F.col("words")
    phrase_words = _tokenize(phrase)
    has_all_words = F.forall(
        F.lit(phrase_words), lambda word: F.array_contains(words, word)
    )
    starts = F.when(has_all_words, F.sequence(F.lit(0), F.size(words) - 1)).otherwise(
        F.array()
    )
    starts = F.filter(
        starts,
        lambda i: F.slice(words, i + 1, len(phrase_words)) == F.lit(phrase_words),
    )
    return F.transform(
        starts, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label"))
    )


def _join_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD, text.encode().lower().decode())
