"""License detection with a positional inverted index of rare words, using only Spark SQL functions.

The index stores every template word with its offset, ranked by inverse document frequency (IDF) in the corpus. Each
document looks up its license words, rarest first. Each posting votes for a template start position, and positions
with at least two votes are verified: the first key phrase must match at its exact offset, and the others within a
tolerance for inserted and deleted words. The score is the IDF-weighted fraction of template words found within that
tolerance of their expected positions.

Lookup depth is set per document: just deep enough to cover two words of the first key phrase of every template whose
required words are present. Documents with many licenses therefore lose no matches, and most documents need no lookups.

The corpus is scanned once to count words, parse SPDX tags and retain the texts that may match a template.
A word is a run of digits, ASCII letters (case-insensitive) and non-ASCII characters. Word positions are zero-based.
"""

import math
import re
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.llm.corpus import large_literal, materialize, select_texts
from kickcast.llm.license_templates import (
    BASE_PHRASES,
    NAMES,
    NOTICES,
    SPDX_FAMILIES,
    Template,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
MIN_SCORE = 0.6
SLACK_WORDS = 12
# The index is broadcast, so the total word count across all templates is capped.
MAX_TEMPLATE_WORDS = 200_000

_MIN_MATCHING_POSTINGS = 2
_ROW_KEY = ["doc_id", "text_hash"]
_POSTING_SCHEMA = "word: string, rank: int, template: int, offset: int, n_words: int, is_anchor: boolean"
_TEMPLATE_SCHEMA = """template: int, label: string, least_votes: int, words: array<string>, shares: array<double>,
    phrases: array<struct<start: int, words: array<string>>>"""
_SPDX_ID = r"[a-z0-9](?:[.-]?[a-z0-9])*+"
_SPDX_TAG = rf"spdx-license-identifier:[ \t(]*+({_SPDX_ID}(?:\+?[ \t)]++(?:or|and|with)[ \t(]++{_SPDX_ID})*+)"


class _TokenizedTemplate(NamedTuple):
    """A template split into words, with the start offset and words of each key phrase."""

    label: str
    words: list[str]
    phrases: list[tuple[int, list[str]]]


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template],
    min_score: float = MIN_SCORE,
    slack_words: int = SLACK_WORDS,
) -> DataFrame:
    """Return one row per template match: ``doc_id``, ``text_hash``, ``template``, ``label``, ``word_no``, ``score``.

    ``template`` is an index into ``templates`` and ``word_no`` is the start of its first key phrase. ``n_votes`` counts
    the postings that voted for the position, and ``text_hash`` distinguishes rows with the same id.
    """
    tokenized_templates = _tokenize_templates(templates)
    return _match_templates(
        _prefilter_documents(docs, tokenized_templates),
        tokenized_templates,
        min_score,
        slack_words,
    )


def scan_licenses(
    docs: DataFrame,
    base: Sequence[Template] = BASE_PHRASES,
    others: Sequence[Template] = NAMES + NOTICES,
    **settings,
) -> DataFrame:
    """Aggregate the results of :func:`find_licenses` and :func:`declared_licenses` for each input row.

    ``n_base`` counts matches of the ``base`` templates, ``first_word`` and ``last_word`` are their first and last start
    positions, and ``base_labels`` lists their labels. ``labels`` and ``score`` (the maximum over matches) cover all
    templates and SPDX tags; a tag scores 1. Labels are deduplicated, sorted and comma-separated. Null text is treated
    as empty, and text length is unlimited. Rows with no license get null positions, empty labels and a score of 0. Rows
    with null or duplicate ids each get their own result. Other columns are ignored; empty input produces empty output.
    """

    def null_unless_base(col_name: str) -> Column:
        return F.when(F.col("template") < len(base), F.col(col_name))

    def format_labels(*col_names: str) -> Column:
        return F.array_join(
            F.sort_array(
                F.array_distinct(F.flatten(F.array_compact(F.array(*col_names))))
            ),
            ",",
        )

    templates = _tokenize_templates([*base, *others])
    prefiltered = _prefilter_documents(docs, templates)
    matches = _match_templates(prefiltered, templates, **settings)
    match_stats = matches.groupBy(F.struct(*_ROW_KEY).alias("row")).agg(
        F.count(null_unless_base("word_no")).alias("n_base"),
        F.min(null_unless_base("word_no")).alias("first_word"),
        F.max(null_unless_base("word_no")).alias("last_word"),
        F.collect_set(null_unless_base("label")).alias("base_labels"),
        F.collect_set("label").alias("labels"),
        F.max("score").alias("score"),
    )
    rows = prefiltered.select(
        F.struct(*_ROW_KEY).alias("row"), "doc_id", "n_words", "declared"
    )
    return rows.join(match_stats.hint("rebalance"), "row", "left").select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_base").alias("n_base"),
        "first_word",
        "last_word",
        format_labels("base_labels").alias("base_labels"),
        format_labels("labels", "declared").alias("labels"),
        F.when(F.array_size("declared") > 0, 1.0)
        .otherwise(F.zeroifnull("score"))
        .alias("score"),
    )


def declared_licenses(text: Column) -> Column:
    """Extract a lowercase, unversioned label for every id in a text's SPDX tags, including unrecognized ids.

    Both operands of ``OR`` and ``AND`` are included. Ids after ``WITH`` are license exceptions and are skipped.
    """
    expressions = F.array_join(
        F.regexp_extract_all(_ascii_lower(text), F.lit(_SPDX_TAG), 1), " or "
    )
    ids = F.regexp_replace(
        expressions, rf"[ \t)](?:or|and|with[ \t(]++{_SPDX_ID})(?![a-z0-9.-])", " "
    )
    families = F.regexp_extract_all(
        F.regexp_replace(ids, r"-[0-9][a-z0-9.-]*+", ""), F.lit(_SPDX_ID), 0
    )
    label_map = F.create_map(
        *(F.lit(name) for pair in SPDX_FAMILIES.items() for name in pair)
    )
    return F.array_distinct(
        F.transform(
            families,
            lambda family: F.coalesce(F.try_element_at(label_map, family), family),
        )
    )


def _tokenize_templates(templates: Sequence[Template]) -> list[_TokenizedTemplate]:
    def tokenize(text: str) -> list[str]:
        return re.findall(
            WORD_PATTERN,
            text.translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
        )

    tokenized_templates = []
    for label, text, key_phrases in templates:
        words, phrases = tokenize(text), []
        for phrase in map(tokenize, key_phrases or [text]):
            start = next(
                (
                    i
                    for i in range(len(words))
                    if phrase and words[i : i + len(phrase)] == phrase
                ),
                None,
            )
            if start is None:
                raise ValueError(f"a key phrase of {label!r} is not part of its text")
            phrases.append((start, phrase))
        tokenized_templates.append(_TokenizedTemplate(label, words, phrases))
    if (
        sum(len(template.words) for template in tokenized_templates)
        > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(f"the templates have more than {MAX_TEMPLATE_WORDS} words")
    return tokenized_templates


def _prefilter_documents(
    docs: DataFrame, templates: Sequence[_TokenizedTemplate]
) -> DataFrame:
    """Find each row's license words and the templates whose required words it contains; keep its text if any qualify."""
    # Check longer words first, since they are the most likely to be absent.
    required_words = [
        {
            "template": template_id,
            "words": sorted(
                (word for _, phrase in template.phrases for word in phrase), key=len
            )[::-1],
        }
        for template_id, template in enumerate(templates)
    ]
    candidate_templates = F.filter(
        large_literal(
            required_words, "array<struct<template: int, words: array<string>>>"
        ),
        lambda template: F.forall(
            template["words"], lambda word: F.array_contains("present", word)
        ),
    )
    vocabulary = sorted({word for template in templates for word in template.words})
    prefiltered = (
        select_texts(docs)
        .withColumn("words", _extract_words(F.col("text")))
        .withColumn(
            "present",
            F.array_distinct(F.filter("words", lambda word: word.isin(vocabulary))),
        )
        .withColumn("possible", candidate_templates["template"])
        .select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.size("words").cast("long").alias("n_words"),
            "present",
            "possible",
            F.when(
                F.array_contains("words", "spdx"), declared_licenses(F.col("text"))
            ).alias("declared"),
            F.when(F.size("possible") > 0, F.col("text")).alias("text"),
        )
    )
    return materialize(prefiltered, "licence-candidates")


def _match_templates(
    prefiltered: DataFrame,
    templates: Sequence[_TokenizedTemplate],
    min_score: float = MIN_SCORE,
    slack_words: int = SLACK_WORDS,
) -> DataFrame:
    spark = prefiltered.sparkSession
    idf = _inverse_document_frequencies(prefiltered, templates)
    postings, depths = _index(templates, idf)
    votes = _count_position_votes(
        prefiltered,
        _broadcast_table(spark, postings, _POSTING_SCHEMA),
        depths,
        slack_words,
    )
    template_rows = [
        _build_template_row(template_id, template, idf)
        for template_id, template in enumerate(templates)
    ]
    candidates = votes.join(
        _broadcast_table(spark, template_rows, _TEMPLATE_SCHEMA), "template"
    ).where("n_votes >= least_votes")

    def matches_phrase(phrase: Column, shift: Column | int) -> Column:
        return (
            F.slice(
                "passage",
                phrase["start"] + slack_words + shift + 1,
                F.size(phrase["words"]),
            )
            == phrase["words"]
        )

    def score_word(word: Column, offset: Column) -> Column:
        is_near = F.array_contains(
            F.slice("passage", offset + 1, 2 * slack_words + 1), word
        )
        return F.when(is_near, F.col("shares")[offset]).otherwise(0.0)

    shifts = F.sequence(F.lit(-slack_words), F.lit(slack_words))
    first_phrase = F.col("phrases")[0]
    has_all_phrases = F.forall(
        "phrases",
        lambda phrase: F.exists(shifts, lambda shift: matches_phrase(phrase, shift)),
    )
    score = F.aggregate(
        F.transform("words", score_word), F.lit(0.0), lambda acc, weight: acc + weight
    )
    word_no = (F.col("begin") + first_phrase["start"]).cast("long").alias("word_no")
    return (
        candidates.where(matches_phrase(first_phrase, 0) & has_all_phrases)
        .select(
            *_ROW_KEY,
            "template",
            "label",
            word_no,
            F.round(score, 9).alias("score"),
            "n_votes",
        )
        .where(F.col("score") >= min_score)
    )


def _count_position_votes(
    prefiltered: DataFrame, postings: DataFrame, depths: list[int], slack_words: int
) -> DataFrame:
    """Count each document's rare-word votes per ``template`` and ``begin`` position, and extract the ``passage`` there."""
    depth = F.array_max(
        F.transform(
            "possible",
            lambda template_id: large_literal(depths, "array<int>")[template_id],
        )
    )
    candidate_docs = prefiltered.where(F.col("text").isNotNull())
    tokenized = candidate_docs.select(
        *_ROW_KEY,
        "possible",
        depth.alias("depth"),
        _extract_words(F.col("text")).alias("words"),
    )
    # posexplode_outer stops the optimizer from tokenizing each text again just to filter out empty arrays.
    occurrences = tokenized.select(
        "*", F.posexplode_outer("words").alias("place", "word")
    )
    lookup_filter = (F.col("rank") <= F.col("depth")) & F.array_contains(
        "possible", F.col("template")
    )
    start = F.col("place") - F.col("offset")
    padding = F.array_repeat(F.lit(""), F.greatest(slack_words - start, F.lit(0)))
    context_words = F.slice(
        "words",
        F.greatest(start - slack_words, F.lit(0)) + 1,
        F.col("n_words") + 2 * slack_words,
    )
    passage = F.when(F.col("is_anchor"), F.concat(padding, context_words))
    return (
        occurrences.join(postings, "word")
        .where(lookup_filter)
        .select(
            *_ROW_KEY,
            "template",
            start.alias("begin"),
            "offset",
            passage.alias("passage"),
        )
        .groupBy(*_ROW_KEY, "template", "begin")
        .agg(
            F.size(F.collect_set("offset")).alias("n_votes"),
            F.first("passage", ignorenulls=True).alias("passage"),
        )
    )


def _index(
    templates: Sequence[_TokenizedTemplate], idf: Mapping[str, float]
) -> tuple[list[dict], list[int]]:
    """Build all postings and each template's lookup depth, the maximum word rank needed to find it.

    A template's anchor is the rarest word of its first key phrase. Its posting extracts the passage for verification.
    """
    ranks = {
        word: rank
        for rank, word in enumerate(sorted(idf, key=lambda word: (-idf[word], word)))
    }
    postings, depths = [], []
    for template_id, (_, words, phrases) in enumerate(templates):
        start, phrase = phrases[0]
        rarest = sorted(
            (ranks[word], offset) for offset, word in enumerate(phrase, start)
        )[:_MIN_MATCHING_POSTINGS]
        (_, anchor), (depth, _) = rarest[0], rarest[-1]
        depths.append(depth)
        for offset, word in enumerate(words):
            position = {
                "template": template_id,
                "offset": offset,
                "n_words": len(words),
                "is_anchor": offset == anchor,
            }
            postings.append({"word": word, "rank": ranks[word]} | position)
    return postings, depths


def _build_template_row(
    template_id: int, template: _TokenizedTemplate, idf: Mapping[str, float]
) -> dict:
    total_idf = sum(idf[word] for word in template.words)
    return {
        "template": template_id,
        "label": template.label,
        "least_votes": min(_MIN_MATCHING_POSTINGS, len(template.phrases[0][1])),
        "words": template.words,
        "shares": [idf[word] / total_idf for word in template.words],
        "phrases": [
            {"start": start, "words": words} for start, words in template.phrases
        ],
    }


def _inverse_document_frequencies(
    prefiltered: DataFrame, templates: Sequence[_TokenizedTemplate]
) -> dict[str, float]:
    vocabulary = {word for template in templates for word in template.words}
    # Append an empty-string sentinel to each document so that its count is the total number of documents.
    doc_words = prefiltered.select(
        F.explode(F.array_append("present", "")).alias("word")
    )
    counts = dict(doc_words.groupBy("word").count().collect())
    return {
        word: 1 + math.log((counts.get("", 0) + 1) / (counts.get(word, 0) + 1))
        for word in vocabulary
    }


def _broadcast_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return F.broadcast(
        spark.range(1, numPartitions=1).select(
            F.inline(large_literal(rows, f"array<struct<{schema}>>"))
        )
    )


def _ascii_lower(text: Column) -> Column:
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(_ascii_lower(text), F.lit(WORD_PATTERN), 0)
