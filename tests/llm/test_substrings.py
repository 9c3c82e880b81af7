"""Compare substring deduplication with a brute-force count of all sliding windows."""

import random

import pytest

from kickcast.llm import buckets
from kickcast.llm.substrings import remove_repeated_spans
from tests.llm import brute_force
from tests.llm.texts import HASH_COLLISION_PAIR, generate_words, table


def assert_matches_brute_force(spark, texts, width):
    expected = brute_force.words_outside_repeats(texts, width)
    rows = remove_repeated_spans(table(spark, texts.items()), width).collect()
    assert {row.doc_id: brute_force.split_words(row.text) for row in rows} == expected
    for row in rows:
        assert (
            row.n_words
            == len(brute_force.split_words(texts[row.doc_id]))
            == row.n_removed + len(expected[row.doc_id])
        )
        assert row.n_removed or row.text == texts[row.doc_id]
        assert all(
            span.stop < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )


def test_finds_repeated_spans_at_every_block_alignment(spark):
    shifted_repeats = [
        [
            *(f"own{copy}.{i}" for i in range(shift * copy + 1)),
            *generate_words(100 * shift + length, length),
            f"end{copy}",
        ]
        for shift in range(20)
        for length in (34, 35, 36, 71)
        for copy in (0, 1)
    ]
    hot_key_repeats = [
        generate_words(9000 + seed, seed % 50)
        + generate_words(7, 60)
        + generate_words(9500 + seed, 5)
        for seed in range(200)
    ]
    edge_cases = [
        generate_words(8, 40) * 2,
        ["x"] * 35,
        ["y"] * 36,
        generate_words(9, 100_000) + generate_words(7, 60),
    ]
    texts = [
        " ".join(words) for words in (*shifted_repeats, *hot_key_repeats, *edge_cases)
    ] + [None, "", " \n "]
    assert_matches_brute_force(
        spark, dict(enumerate(random.Random(0).sample(texts, len(texts)), -20)), 35
    )


@pytest.mark.parametrize(
    ("width", "fan_out"),
    [(1, buckets.FAN_OUT), (8, 5)],
    ids=["one word", "in two hops"],
)
def test_matches_brute_force_for_custom_window_widths(
    spark, monkeypatch, width, fan_out
):
    monkeypatch.setattr(buckets, "FAN_OUT", fan_out)
    rng = random.Random(width)
    texts = {
        doc_id: " ".join([*rng.choices("aAb", k=rng.randint(0, 60)), f"own{doc_id}"])
        for doc_id in range(60)
    }
    assert_matches_brute_force(spark, texts, width)


def test_preserves_whitespace_and_columns_and_drops_duplicate_or_null_ids(spark):
    rows = [
        (1, "keep\nthis  a b\tc\nand  that"),
        (2, " a b c"),
        (3, "x y z"),
        (3, "x y z"),
        (None, "x y z"),
    ]
    result_df = (
        remove_repeated_spans(table(spark, rows), 3)
        .where("bucket = 'extra'")
        .select("doc_id", "text", "n_removed")
    )
    assert sorted(result_df.collect()) == [
        (1, "keep\nthis  and  that", 3),
        (2, " ", 3),
        (3, "x y z", 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(table(spark, [])).collect() == []


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    texts = [
        " ".join([*generate_words(0, 17), word, *generate_words(1, 17)])
        for word in (*HASH_COLLISION_PAIR, "x" * 70 + "a", "x" * 70 + "b")
    ]
    assert_matches_brute_force(spark, dict(enumerate([*texts, texts[-1]])), 35)
