"""Tests for license scanning against a brute-force phrase search and on edited notices."""

import math
import random
import re

import pytest

from kickcast.llm.license_templates import BASE_PHRASES, NAMES, NOTICES, Template
from kickcast.llm.licenses import find_licenses, scan_licenses
from tests.llm import brute_force
from tests.llm.texts import (
    apply_random_edits,
    generate_words,
    has_python_operator,
    table,
)

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def brute_force_scan(texts, templates, min_score, slack):
    """Return (votes, score) keyed by (document, template, position), trying every template at every word position."""

    def tokenize(text):
        return re.findall("[a-z0-9\x80-\uffff]+", text.lower())

    def find_positions(words, phrase):
        return [
            pos for pos in range(len(words)) if words[pos : pos + len(phrase)] == phrase
        ]

    docs = [tokenize(text) for text in texts]
    matches = {}
    tokenized_templates = [
        (tokenize(text), [tokenize(phrase) for phrase in phrases or [text]])
        for _, text, phrases in templates
    ]
    doc_freqs = {
        word: sum(word in doc for doc in docs)
        for words, _ in tokenized_templates
        for word in words
    }
    idf = {
        word: 1 + math.log((len(docs) + 1) / (count + 1))
        for word, count in doc_freqs.items()
    }
    for doc_id, doc in enumerate(docs):
        anchors = [
            phrases[0]
            for _, phrases in tokenized_templates
            if all(set(phrase) <= set(doc) for phrase in phrases)
        ]
        remaining_words, lookup_words = (
            sorted(set(doc) & set(idf), key=lambda word: (doc_freqs[word], word)),
            set(),
        )
        while any(
            sum(word in lookup_words for word in anchor) < min(2, len(anchor))
            for anchor in anchors
        ):
            lookup_words.add(remaining_words.pop(0))
        rare_occurrences = {
            (pos, word) for pos, word in enumerate(doc) if word in lookup_words
        }
        for template_id, (words, phrases) in enumerate(tokenized_templates):
            phrase_offsets = [
                [
                    pos - find_positions(words, phrase)[0]
                    for pos in find_positions(doc, phrase)
                ]
                for phrase in phrases
            ]
            for start, word_no in zip(
                phrase_offsets[0], find_positions(doc, phrases[0])
            ):
                aligned = list(enumerate(words, start))
                matched_words = [
                    word
                    for pos, word in aligned
                    if word in doc[max(pos - slack, 0) : max(pos + slack + 1, 0)]
                ]
                score = sum(map(idf.get, matched_words)) / sum(map(idf.get, words))
                if score >= min_score and all(
                    any(abs(offset - start) <= slack for offset in offsets)
                    for offsets in phrase_offsets
                ):
                    matches[doc_id, template_id, word_no] = (
                        len(rare_occurrences.intersection(aligned)),
                        pytest.approx(score),
                    )
    return matches


@pytest.mark.parametrize("slack", [2, 12])
def test_votes_and_scores_of_edited_notices_match_brute_force(spark, slack):
    rng = random.Random(slack)
    templates = [*BASE_PHRASES, *NAMES, *NOTICES]

    def make_edited_notice(seed):
        """Return the words of a notice with synthetic edits, sometimes preceded by filler text."""
        return generate_words(seed, rng.choice([0, 30])) + apply_random_edits(
            rng.choice(NOTICES).text.split(), seed, rng.randrange(25)
        )

    texts = [
        " ".join(
            word
            for i in range(1 + doc_id % 3)
            for word in make_edited_notice(3 * doc_id + i)
        )
        for doc_id in range(120)
    ]
    texts.append(" ".join(template.text for template in templates))
    rows = find_licenses(
        table(spark, enumerate(texts)), templates, 0.7, slack
    ).collect()
    expected = brute_force_scan(texts, templates, 0.7, slack)
    assert {
        (row.doc_id, row.template, row.word_no): (row.n_votes, row.score)
        for row in rows
    } == expected
    assert len(rows) == len(expected) and sum(row.score < 1 for row in rows) > 30
    assert {row.template for row in rows if row.doc_id == 120} == set(
        range(len(templates))
    )


def test_labels_short_names_and_arbitrary_spdx_expressions(spark):
    labels_by_text = {
        "Distributed under the terms of the GNU GPL, version 2.": "gpl",
        "License: LGPLv2.1+ or AGPL-3.0": "agpl,lgpl",
        "/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR BSD-2-Clause */": "bsd,gpl",
        "<!-- SPDX-License-Identifier: WTFPL-->\n# SPDX-License-Identifier: BSL-1.0 AND (0BSD)": "boost,bsd,wtfpl",
        "SPDX-License-Identifier: EUPL-1.2. Some more words or others": "eupl",
        "SPDX-License-Identifier: " + "NCSA OR " * 20_000 + "OFL-1.1": "ncsa,ofl",
        "SPDX-License-Identifier:\nis the name of a tag": "",
    }
    rows = sorted(scan_licenses(table(spark, enumerate(labels_by_text))).collect())
    assert [(row.labels, row.score, row.n_base) for row in rows] == [
        (labels, bool(labels), 0) for labels in labels_by_text.values()
    ]


def test_base_phrase_positions_match_brute_force(spark):
    rng = random.Random(0)
    fragments = (
        "MIT mit LICENSE license licenseé Apache general Public lİcense 2 x_y".split()
    )
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", "-\n", "_", " "])
            for _ in range(50)
        )
        for _ in range(150)
    ]
    texts += [None, "", "...", "license mit", "mit license " * 3000]
    texts += [" ".join(generate_words(0, 80_000)) + " General Public License"]
    rows = [
        *enumerate(texts),
        (None, "MIT License"),
        (0, "Apache License"),
        (0, "Apache License"),
    ]

    def build_expected_row(doc_id, text):
        n_words, matches = brute_force.find_phrase_positions(text, PHRASES)
        starts = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        return (
            doc_id,
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        )

    result = scan_licenses(table(spark, rows))
    actual = result.collect()
    assert sorted((row[:6] for row in actual), key=str) == sorted(
        (build_expected_row(*row) for row in rows), key=str
    )
    assert all(
        (row.labels, row.score) == (row.base_labels, float(row.n_base > 0))
        for row in actual
    )
    assert not has_python_operator(result)


def test_detects_edited_notices_unless_scrambled_or_missing_key_phrase(spark):
    mit_notice = NOTICES[0].text
    # These edits are synthetic test data.
    texts = [
        "# "
        + mit_notice.replace("any person", "ANY\n# natural or legal person").replace(
            "merge, ", ""
        ),
        mit_notice.replace("without restriction", "with restrictions"),
        " ".join(
            [
                "Permission is hereby granted",
                *generate_words(0, 200),
                "without restriction",
                *sorted(mit_notice.split()),
            ]
        ),
        "GNU Lesser General Public License; images CC BY-NC 4.0. SPDX-License-Identifier: BSD-3-Clause",
        *(notice.text for notice in NOTICES),
    ]
    rows = sorted(scan_licenses(table(spark, enumerate(texts))).collect())
    combined_labels = {"lgpl": "gpl,lgpl", "agpl": "agpl,gpl"}
    expected = [
        "mit",
        "",
        "",
        "bsd,cc-by-nc,gpl,lgpl",
        *(combined_labels.get(label, label) for label, _, _ in NOTICES),
    ]
    assert [row.labels for row in rows] == expected
    assert all(0 <= row.score <= 1 for row in rows) and rows[0].n_base == 0


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(table(spark, [])).collect() == []


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        find_licenses(
            table(spark, []), [Template("own", "some words", ("other words",))]
        )
