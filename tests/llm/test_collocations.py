"""Tests for phrase mining against brute-force phrase counts."""

import random

import numpy as np
import pytest

from kickcast.llm import buckets, frequent_phrases, hash_filter
from kickcast.llm.collocations import mine_collocations, score_phrases
from kickcast.llm.frequent_phrases import MiningSettings, count_frequent_phrases
from tests.llm import brute_force
from tests.llm.texts import HASH_COLLISION_PAIR, generate_words, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
COLUMNS = [
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "n_total",
    "score",
]


def make_synthetic_rows():
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "C",
        "c",
        "É",
        "é",
        "😀",
        "\uffff",
        "x y",
        "new york",
        "in new york city at dusk",
        *".,\n\f\t",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    texts += [
        None,
        "",
        " ,\t",
        "echo " * 3000,
        f"{HASH_COLLISION_PAIR[0]} ends." * 7,
        f"{HASH_COLLISION_PAIR[1]} ends." * 5,
    ]
    rows = [
        (doc_id, text, rng.choice(["en", "en", "de", "und", None]))
        for doc_id, text in enumerate(texts[:-2])
    ]
    return [
        *rows,
        *((None, text, "en") for text in texts[-2:]),
        *rows[:5],
        *[(7, "one hot copy", "fr")] * 150,
    ]


def expected_frequent_phrases(rows, settings):
    counts = brute_force.count_phrases((row[1:] for row in rows), settings.max_words)
    ngrams = (
        (lang, ngram, count)
        for lang, lang_counts in counts.items()
        for ngram, count in lang_counts.items()
    )
    return sorted(
        (lang, " ".join(ngram), len(ngram), count)
        for lang, ngram, count in ngrams
        if count >= settings.min_count
    )


@pytest.mark.parametrize(
    ("settings", "limit", "percent"),
    [
        (MiningSettings(6), 2000, 100),
        (MiningSettings(9, 3, 100), 25, 60),
        (MiningSettings(8, 7, min_shards=1), 9, 100),
    ],
)
def test_collocations_match_brute_force(spark, settings, limit, percent):
    rows = make_synthetic_rows()
    actual = mine_collocations(
        table(spark, rows, DOCUMENTS_SCHEMA), limit, settings, percent
    ).select(*COLUMNS)
    expected = brute_force.find_collocations(
        [row[1:] for row in rows], *settings[:2], limit, percent
    )
    assert sorted(map(tuple, actual.collect())) == expected and len(expected) > 20


def test_counts_are_exact_with_saturated_filter_and_two_stage_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(hash_filter, "MAX_BITS", 64)
    monkeypatch.setattr(buckets, "FAN_OUT", 5)
    rows = make_synthetic_rows()
    settings = MiningSettings(5, 2, shard_windows=200)
    counts = count_frequent_phrases(table(spark, rows, DOCUMENTS_SCHEMA), settings)
    assert sorted(map(tuple, counts.collect())) == expected_frequent_phrases(
        rows, settings
    )


@pytest.mark.parametrize(
    "texts",
    [["a b"], ["a b. c d e, f g h i\nj k l m n", "o. p. q. r"]],
    ids=["text", "piece"],
)
def test_phrases_do_not_cross_boundaries_with_saturated_filter(
    spark, monkeypatch, texts
):
    saturated_filter = spark.sparkContext.broadcast(np.full(1, -1, np.int64))
    monkeypatch.setattr(
        hash_filter, "build", lambda hashes, bits_per_key: saturated_filter
    )
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(texts * 3)]
    settings = MiningSettings(2)
    counts = count_frequent_phrases(
        table(spark, rows, DOCUMENTS_SCHEMA).coalesce(1), settings
    )
    assert sorted(map(tuple, counts.collect())) == expected_frequent_phrases(
        rows, settings
    )


def test_hot_bigram_is_split_across_shards_with_few_false_positives(spark):
    texts = [
        " ".join(f"of the {word}" for word in generate_words(seed, 20))
        for seed in range(2000)
    ]
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    settings = MiningSettings(40, shard_windows=2000)
    prepared = frequent_phrases._prepare_texts(table(spark, rows, DOCUMENTS_SCHEMA))
    plan = frequent_phrases._plan_shards(prepared, 16, settings)
    assert np.diff(plan.value).max() >= 2000 * 20 / settings.shard_windows
    shard_batches = frequent_phrases._shard_windows(
        plan, settings, prepared.toArrow().combine_chunks().to_batches()
    )
    assert (
        max(len(packed.as_py()) // 8 for packed in next(shard_batches)["signature"])
        < 1.5 * settings.shard_windows
    )
    n_frequent = sum(
        n_words > 1 for _, _, n_words, _ in expected_frequent_phrases(rows, settings)
    )
    assert (
        n_frequent
        <= frequent_phrases._generate_candidates(prepared, plan, settings).count()
        < 4 * n_frequent
    )


def test_scores_are_exact_beyond_64_bits(spark):
    counts = {"": 2**53 + 1, "a": 3**29, "b": 7**16, "a b": 5**19 + 2}
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    (row,) = score_phrases(
        spark.createDataFrame(
            rows, "lang string, phrase string, n_words int, count long"
        )
    ).collect()
    assert row.score == 1000 * counts["a b"] * counts[""] // (counts["a"] * counts["b"])


@pytest.mark.parametrize(
    "rows", [[], [(None, None)], [(1, "too rare")]], ids=["no rows", "nulls", "rare"]
)
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert mine_collocations(table(spark, rows)).collect() == []
