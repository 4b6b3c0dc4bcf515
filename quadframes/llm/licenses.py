"""Detect license notices with an exact set-similarity join between text blocks and templates.

A block matches a template when it contains at least a given fraction of the template's distinct
words. Words are sorted by block frequency across the corpus, rarest first. A matching pair must
share a word in the prefixes of both sorted sets, so only the prefixes are joined. Length and
positional filters prune most pairs before their overlap is computed (Xiao et al., "Efficient
similarity joins for near duplicate detection", 2008). The filters cause no false negatives.

The texts are read once and never shuffled. Only built-in Spark functions are used.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframes.llm.corpus import select_docs_with_id
from quadframes.llm.license_texts import PHRASES, TEMPLATES
from quadframes.plans.constants import constant
from quadframes.plans.lineage import materialize

# Matches runs of digits, a-z and non-ASCII characters. Expects lowercased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Split at lines that end a sentence or contain no words, so wrapped sentences stay in one block.
BLOCK_END_PATTERN = (
    r"""[.!?]["')\x20\t\r]*+\n|\n[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]*+\n"""
)

# Templates are broadcast to every task, so the sum of their distinct word counts is capped.
MAX_TEMPLATE_WORDS = 200_000

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class LicenseScan(NamedTuple):
    """Document-level and block-level results of ``scan_licenses``."""

    documents: DataFrame
    matches: DataFrame


def _words(text: str) -> list[str]:
    words = re.findall(WORD_PATTERN, text.translate(_LOWER_CASE))
    if not words:
        raise ValueError(f"a template or phrase needs a word, got {text!r}")
    return words


def _find_phrase_positions(phrase: str, label: str) -> Column:
    """Return a ``(start, label)`` struct for each occurrence of the phrase in column ``words``."""
    words = F.col("words")
    phrase_words = _words(phrase)

    def matches_at(start: Column) -> Column:
        return reduce(
            and_,
            (F.get(words, start + n) == word for n, word in enumerate(phrase_words)),
        )

    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), matches_at)
    matches = F.transform(
        starts, lambda pos: F.struct(pos.alias("start"), F.lit(label).alias("label"))
    )
    return F.when(F.array_contains(words, phrase_words[0]), matches).otherwise(
        F.array()
    )


def _extract_document_features(
    docs: DataFrame, vocabulary: set[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Extract each row's word count, phrase matches and distinct template words per block."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    blocks = F.transform(
        F.split(lowercased, BLOCK_END_PATTERN),
        lambda block: F.regexp_extract_all(block, F.lit(WORD_PATTERN), 0),
    )
    tokenized = select_docs_with_id(docs).select("doc_id", blocks.alias("blocks"))

    def filter_to_vocabulary(block: Column) -> Column:
        return F.array_distinct(
            F.filter(block, lambda word: word.isin(sorted(vocabulary)))
        )

    empty_matches = F.array().cast("array<struct<start: long, label: string>>")
    return tokenized.withColumn("words", F.flatten("blocks")).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.concat(
            empty_matches,
            *(_find_phrase_positions(*phrase) for phrase in phrases.items()),
        ).alias("places"),
        F.transform("blocks", filter_to_vocabulary).alias("blocks"),
    )


def _sort_by_frequency(blocks: DataFrame, vocabulary: set[str]) -> list[str]:
    counts = dict(
        blocks.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (-counts.get(word, 0), word))


def _explode_prefixes(
    sets: DataFrame, ranks_col: str, min_overlap: Column, position_col: str
) -> DataFrame:
    """Explode each set's prefix. Reaching ``min_overlap`` requires sharing a prefix word."""
    prefix = F.slice(ranks_col, 1, F.size(ranks_col) - min_overlap + 1)
    return sets.select("*", F.posexplode(prefix).alias(position_col, "rank"))


def _build_template_index(spark: SparkSession, templates: list[dict]) -> DataFrame:
    schema = "array<struct<template: int, label: string, needed: int, template_ranks: array<long>>>"
    templates_df = spark.range(1).select(F.inline(constant(templates, schema)))
    return _explode_prefixes(
        templates_df, "template_ranks", F.col("needed"), "template_place"
    )


def _containment_join(
    blocks: DataFrame,
    template_sets: Sequence[tuple[str, set[str]]],
    sorted_words: list[str],
    threshold: float,
) -> DataFrame:
    """Join each block to the templates it contains. Rarer words have lower ranks."""
    rank_by_word = {word: -position for position, word in enumerate(sorted_words, 1)}
    templates = [
        {
            "template": template_id,
            "label": label,
            "needed": math.ceil(Fraction(str(threshold)) * len(words)),
            "template_ranks": sorted(rank_by_word[word] for word in words),
        }
        for template_id, (label, words) in enumerate(template_sets)
    ]
    global_min_overlap = min(template["needed"] for template in templates)
    vocabulary = constant(sorted_words, "array<string>")
    ranks = F.sort_array(
        F.transform("words", lambda word: -F.array_position(vocabulary, word))
    )
    probes = blocks.filter(F.size("words") >= global_min_overlap).select(
        "doc_id", "block", ranks.alias("ranks")
    )
    index = F.broadcast(_build_template_index(blocks.sparkSession, templates))
    size = F.size("ranks")
    min_overlap = F.col("needed")
    max_overlap = F.least(
        size - F.col("place"), F.size("template_ranks") - F.col("template_place")
    )
    candidates = (
        _explode_prefixes(probes, "ranks", F.lit(global_min_overlap), "place")
        .join(index, "rank")
        .filter((size >= min_overlap) & (max_overlap >= min_overlap))
        .withColumn("shared", F.array_intersect("ranks", "template_ranks"))
    )
    # The join emits a pair once per shared prefix word; deduplicate by keeping only the first.
    is_first = F.array_min("shared") == F.col("rank")
    matches = candidates.filter(is_first & (F.size("shared") >= min_overlap))
    containment = (F.size("shared") / F.size("template_ranks")).alias("containment")
    return matches.select(
        "doc_id", "block", "template", "label", containment, "shared"
    ).distinct()


def _select_template_labels(matches: DataFrame) -> DataFrame:
    """Collect labels per document, excluding matches subsumed by another in the same block."""
    block_matches = F.collect_list(F.struct("label", "shared")).alias("found")
    blocks = matches.groupBy("doc_id", "block").agg(
        block_matches, F.max("containment").alias("score")
    )

    def is_strict_superset(left: Column, right: Column) -> Column:
        return (F.size(left) > F.size(right)) & (
            F.size(F.array_except(right, left)) == 0
        )

    maximal_matches = F.filter(
        "found",
        lambda match: ~F.exists(
            "found", lambda other: is_strict_superset(other.shared, match.shared)
        ),
    )
    labelled = blocks.select(
        "doc_id", "score", F.explode(maximal_matches["label"]).alias("label")
    )
    return labelled.groupBy("doc_id").agg(
        F.collect_set("label").alias("matched"), F.max("score").alias("score")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
) -> LicenseScan:
    """Label documents by the license phrases and ``(label, text)`` templates they contain.

    ``matches`` has ``doc_id, block, template, label, containment`` for every pair that meets the
    threshold. Block and template indices are zero-based.

    ``documents`` has ``doc_id, n_words``; ``n_base``, the number of phrase matches; ``first_word``
    and ``last_word``, the start positions of the first and last phrase match (null if none);
    ``base_labels``, the phrase labels; ``labels``, the phrase and template labels; and ``score``,
    the highest containment of any match (0 if none). A match contributes no label if another match
    in the same block covers a strict superset of its words, as CC BY-NC does for CC BY.

    Null text is treated as empty. Duplicate rows are deduplicated, rows with a null id are dropped,
    and other columns are ignored.
    """
    template_sets = [(label, set(_words(text))) for label, text in templates]
    if not 0 < sum(len(words) for _, words in template_sets) <= MAX_TEMPLATE_WORDS:
        raise ValueError(f"the templates must have 1 to {MAX_TEMPLATE_WORDS} words")
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, got {threshold}"
        )
    vocabulary = set().union(*(words for _, words in template_sets))
    features = materialize(_extract_document_features(docs, vocabulary, phrases))
    blocks = features.select("doc_id", F.posexplode("blocks").alias("block", "words"))
    matches = _containment_join(
        blocks, template_sets, _sort_by_frequency(blocks, vocabulary), threshold
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    phrase_labels = F.col("places.label")
    unique_docs = features.drop("blocks").dropDuplicates(["doc_id"])
    documents = unique_docs.join(
        _select_template_labels(matches), "doc_id", "left"
    ).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        format_labels(phrase_labels).alias("base_labels"),
        format_labels(F.concat(phrase_labels, F.coalesce("matched", F.array()))).alias(
            "labels"
        ),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
    return LicenseScan(documents, matches.drop("shared"))
