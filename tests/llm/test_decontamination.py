"""Tests for decontamination on injected benchmark items, and for alignment against a reference Smith-Waterman."""

import numpy as np
import pytest

from kickcast.llm import decontamination
from kickcast.llm.arrays import lengths_to_offsets
from kickcast.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tests.llm import brute_force
from tests.llm.texts import apply_random_edits, generate_words, table

ITEMS_SCHEMA = "item_id long, text string"


def test_smith_waterman_matches_reference_implementation():
    rng = np.random.default_rng(0)
    items, passages = (
        [rng.integers(0, 4, rng.integers(1, length_limit)) for _ in range(150)]
        for length_limit in (12, 30)
    )
    flattened = [
        (np.concatenate(side), lengths_to_offsets(np.array(list(map(len, side)))))
        for side in (items, passages)
    ]
    for item, passage, score, start, stop in zip(
        items, passages, *decontamination.smith_waterman(*flattened)
    ):
        for segment in (passage, passage[start:stop]):
            assert (
                brute_force.local_alignment_score(item, segment, MATCH, MISMATCH, GAP)
                == score
            )


def test_flags_exact_edited_and_heavily_duplicated_items_but_not_clean_documents(spark):
    items = [generate_words(seed, 14 + 3 * seed) for seed in range(20)] + [
        generate_words(20, 400)
    ]
    injected = [
        *enumerate(items),
        *(
            (item_id, apply_random_edits(item, item_id, len(item) // 5))
            for item_id, item in enumerate(items)
        ),
        (5, ["other" if i % 4 == 3 else word for i, word in enumerate(items[5])]),
        (6, [f"“{word.upper()}”," for word in items[6]]),
        (20, items[20][100:135]),
        *[(7, apply_random_edits(items[7], 0, 4))] * 100,
    ]
    texts = [
        " ".join(generate_words(100 + i, i) + words + generate_words(400 + i, 30))
        for i, (_, words) in enumerate(injected)
    ]
    texts[1] = " ".join(generate_words(99, 100_000) + items[1])
    clean_texts = [None, "", " ".join(items[15][:7]), " ".join(sorted(items[15]))]
    clean_texts += [" ".join(generate_words(seed, 500)) for seed in range(900, 950)]
    benchmark = [
        *enumerate(map(" ".join, items)),
        (0, " ".join(items[0])),
        (30, None),
        (31, "the"),
        (None, texts[-1]),
    ]
    report = contamination_report(
        table(spark, enumerate(texts + clean_texts)),
        table(spark, benchmark, ITEMS_SCHEMA),
    )
    rows = sorted(report.collect())

    assert [row.item_id for row in rows] == [item_id for item_id, _ in injected] + [
        None
    ] * len(clean_texts)
    assert [row.contaminated for row in rows] == [True] * len(injected) + [False] * len(
        clean_texts
    )
    assert (rows[1].similarity, rows[1].start, rows[1].stop) == (
        1.0,
        100_000,
        100_000 + len(items[1]),
    )


def test_seeding_recalls_all_exact_and_most_edited_copies_vs_all_pairs_alignment(spark):
    rng = np.random.default_rng(1)
    common_words = [f"w{i}" for i in range(12)]
    items = [
        generate_words(seed, 155) + rng.choice(common_words, 45).tolist()
        for seed in range(4)
    ]
    items += [generate_words(seed, seed) for seed in range(10, 70, 4)]
    exact = [
        item[start : start + 30] for item in items[:4] for start in range(0, 171, 17)
    ]
    sources = [*items, *(item[-60:] for item in items[:4])]
    edited = [
        apply_random_edits(words, seed, len(words) * seed // 10)
        for words in sources
        for seed in range(1, 6)
    ]
    filler = [rng.choice(common_words, 200).tolist() for _ in range(30)]
    docs = [
        generate_words(500 + i, 10) + words + generate_words(900 + i, 10)
        for i, words in enumerate(exact + edited)
    ] + filler

    pairs = [
        (doc_id, item_id)
        for doc_id in range(len(docs))
        for item_id in range(len(items))
    ]
    sides = [
        [texts[pair[side]] for pair in pairs] for side, texts in ((1, items), (0, docs))
    ]
    flattened = [
        (
            np.array([hash(w) for words in side for w in words]),
            lengths_to_offsets([*map(len, side)]),
        )
        for side in sides
    ]
    thresholds = [min(max(len(item) / 2, min(len(item), 8)), 30) for item in sides[0]]
    scores = decontamination.smith_waterman(*flattened)[0] / MATCH
    expected = {
        pair: score / len(items[pair[1]])
        for pair, score, threshold in zip(pairs, scores, thresholds)
        if score >= threshold
    }

    tables = table(spark, enumerate(map(" ".join, docs))), table(
        spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA
    )
    actual = {row[:2]: row.similarity for row in find_overlaps(*tables).collect()}
    assert actual.items() <= expected.items() and len(actual) >= 0.98 * len(
        expected
    ) > 2 * len(exact)
    for matched_pairs in (
        actual,
        {row[:2] for row in find_overlaps(*tables, seed_share=0.0).collect()},
    ):
        assert {doc_id for doc_id, _ in matched_pairs} >= set(range(len(exact)))


def test_shared_prefix_yields_few_candidates_and_first_occurrence_is_reported(
    spark, monkeypatch
):
    prefix = "which of the following statements is true".split()
    align_all = decontamination._align_all
    items = [
        " ".join(prefix + generate_words(seed, 8 + seed % 20)) for seed in range(200)
    ]
    docs = [
        " ".join(prefix + generate_words(seed, 30)) for seed in range(1000, 3000)
    ] + [f"{items[7]} or {items[7]}"]
    n_candidates = spark.sparkContext.accumulator(0)

    def spy_align_all(batches):
        return align_all(n_candidates.add(len(batch)) or batch for batch in batches)

    monkeypatch.setattr(decontamination, "_align_all", spy_align_all)
    tables = table(spark, enumerate(docs)), table(spark, enumerate(items), ITEMS_SCHEMA)
    assert find_overlaps(*tables, min_similarity=0.8).collect() == [
        (2000, 7, 1.0, 0, 22)
    ]
    assert n_candidates.value < len(docs)


def test_drops_contaminated_rows_and_preserves_columns(spark):
    item = " ".join(generate_words(0, 20))
    docs = table(
        spark,
        [(1, item), (1, item), (2, "clean"), (2, "clean"), (None, "lost"), (3, None)],
    )
    clean_docs = drop_contaminated(
        docs, table(spark, [(1, item), (2, item)], ITEMS_SCHEMA)
    )
    assert clean_docs.columns == docs.columns and sorted(
        row[:2] for row in clean_docs.collect()
    ) == [(2, "clean"), (3, None)]


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_returns_no_overlaps_when_either_input_is_empty(spark, docs, items):
    assert (
        decontamination.find_overlaps(
            table(spark, docs), table(spark, items, ITEMS_SCHEMA)
        ).collect()
        == []
    )
