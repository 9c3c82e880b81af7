"""Tests for the Jaccard similarity join and connected components against brute force."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from kickcast.llm import buckets, jaccard
from kickcast.llm.components import find_connected_components
from kickcast.llm.jaccard import JaccardJoin, deduplicate_by_component
from tests.llm import brute_force
from tests.llm.texts import (
    HASH_COLLISION_PAIR,
    apply_random_edits,
    generate_words,
    table,
)


@pytest.fixture(scope="module")
def texts():
    """Return texts by ID, covering near-threshold groups, chained edits, boilerplate, and short or empty texts."""
    groups = [
        apply_random_edits(generate_words(seed % 4, 70), seed, seed % 7)
        for seed in range(120)
    ]
    chain = [generate_words(9, 160)[shift : shift + 80] for shift in range(0, 80, 6)]
    boilerplate = [
        generate_words(10, 60) + generate_words(seed, seed - 199)
        for seed in range(200, 230)
    ]
    at_threshold = [generate_words(11, 44)[:length] for length in (44, 34, 26)]
    long = [
        generate_words(12, 50_000),
        apply_random_edits(generate_words(12, 50_000), 1, 300),
    ]
    short = [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "two one",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "x " * 9,
        "x " * 5,
    ]
    corpus = [
        " ".join(words)
        for words in (*groups, *chain, *boilerplate, *at_threshold, *long)
    ] + [*short, *HASH_COLLISION_PAIR]
    return dict(zip(random.Random(0).sample(range(-500, 500), len(corpus)), corpus))


def test_components_and_pairs_match_brute_force(spark, texts):
    join = JaccardJoin(table(spark, texts.items()), tile_rows=7)
    edges = brute_force.find_jaccard_pairs(texts)
    expected = brute_force.components(texts, edges)
    assert 0.75 in edges.values()
    assert sorted(join.components().collect()) == [
        (doc_id, len(brute_force.shingles(texts[doc_id])), expected[doc_id])
        for doc_id in sorted(texts)
    ]
    representatives = {row.representative for row in join.members.collect()}
    expected_pairs = [
        (*pair, similarity)
        for pair, similarity in edges.items()
        if representatives.issuperset(pair)
    ]
    assert sorted(join.pairs().collect()) == sorted(expected_pairs)


def test_link_counts_include_exact_and_near_duplicates(spark, texts):
    degrees = Counter(
        doc_id for pair in brute_force.find_jaccard_pairs(texts) for doc_id in pair
    )
    actual = JaccardJoin(table(spark, texts.items())).link_counts()
    assert sorted(actual.collect()) == [
        (doc_id, degrees[doc_id]) for doc_id in sorted(texts)
    ]


def test_shared_footer_does_not_skew_buckets(spark, monkeypatch):
    texts = {
        doc_id: " ".join(
            generate_words(doc_id // 2, 4)
            + generate_words(-1, 5)
            + generate_words(-doc_id, doc_id % 5 // 4)
        )
        for doc_id in range(2, 1000)
    }
    bucket_sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    rank_shared = jaccard._rank_shared

    def spy_rank_shared(hot_shingles, n_buckets, fields):
        bucket_sizes.add([len(fields["doc"])])
        return rank_shared(hot_shingles, n_buckets, fields)

    monkeypatch.setattr(jaccard, "_rank_shared", spy_rank_shared)
    monkeypatch.setattr(buckets, "RECORDS_PER_BUCKET", 150)
    actual = JaccardJoin(table(spark, texts.items()), hot_documents=32).components()
    expected = brute_force.components(texts, brute_force.find_jaccard_pairs(texts))
    assert {
        row.doc_id: row.component_id for row in actual.collect()
    } == expected and len(set(expected.values())) > 400
    assert max(bucket_sizes.value) < 1.5 * buckets.RECORDS_PER_BUCKET


def test_custom_shingle_width_and_threshold(spark):
    rng = random.Random(1)
    texts = {
        doc_id: " ".join(rng.choices("abcdefg", k=rng.randint(1, 14)))
        for doc_id in range(150)
    }
    expected = brute_force.components(
        texts, brute_force.find_jaccard_pairs(texts, 2, 40)
    )
    actual = JaccardJoin(table(spark, texts.items()), 2, 0.4).components()
    assert {row.doc_id: row.component_id for row in actual.collect()} == expected


def test_large_near_duplicate_group_needs_few_verifications(spark, monkeypatch):
    checked_pairs, verify = [], JaccardJoin._verified

    def spy_verify(self, candidates):
        checked_pairs.extend(map(frozenset, candidates.collect()))
        return verify(self, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verify)
    docs = table(
        spark,
        (
            (doc_id, " ".join(apply_random_edits(generate_words(0, 300), doc_id, 3)))
            for doc_id in range(600)
        ),
    )
    assert {row.component_id for row in JaccardJoin(docs).components().collect()} == {0}
    assert len(checked_pairs) == len(set(checked_pairs)) < 5 * 600


def test_deduplication_handles_duplicate_and_null_ids_and_preserves_columns(spark):
    docs = table(
        spark,
        [
            (1, "same"),
            (1, "same"),
            (2, "other"),
            (2, "same"),
            (None, "lost"),
            (3, None),
            (4, None),
        ],
    )
    deduped = deduplicate_by_component(docs)
    assert deduped.columns == docs.columns
    assert sorted(row[:3] for row in deduped.collect()) == [
        (1, "same", "extra"),
        (3, None, "extra"),
        (4, None, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(table(spark, []))
    assert join.components().collect() == join.link_counts().collect() == []


def test_suffix_filter_has_no_false_negatives():
    rng = np.random.default_rng(0)
    for _ in range(300):
        left, right = (
            np.flatnonzero(rng.random(200) < rng.uniform(0.1, 1)) for _ in range(2)
        )
        overlap = len(np.intersect1d(left, right))
        assert (
            jaccard._intersection_size(
                left, right, int(len(right) * Fraction(3, 4)), overlap
            )
            == overlap
        )


def test_components_of_long_shuffled_chains(spark):
    ids = random.Random(2).sample(range(1000), 60)
    edges = [pair for i, pair in enumerate(zip(ids, ids[1:])) if i != 40] + [
        (ids[0], ids[0])
    ]
    expected = {
        node: label
        for node, label in brute_force.components(ids, edges).items()
        if node != label
    }
    assert (
        dict(
            find_connected_components(
                spark.createDataFrame(edges, "a long, b long")
            ).collect()
        )
        == expected
    )
