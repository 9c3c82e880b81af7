"""Brute-force reference implementations of the operators in plain Python."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words(lower_ascii(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_jaccard_pairs(
    texts: dict[int, str | None], width: int = 5, min_pct: int = 75
) -> dict[tuple[int, int], float]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    unions = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - count
        for (a, b), count in overlaps.items()
    }
    return {
        pair: overlaps[pair] / union
        for pair, union in unions.items()
        if 100 * overlaps[pair] >= min_pct * union
    }


def components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def words_outside_repeats(
    texts: dict[int, str | None], width: int = 35
) -> dict[int, list[str]]:
    def get_ngrams(words: list[str]) -> list[str]:
        return [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)]

    words_by_doc = {doc_id: split_words(text) for doc_id, text in texts.items()}
    counts = Counter(
        ngram for words in words_by_doc.values() for ngram in get_ngrams(words)
    )
    remaining_words = {}
    for doc_id, words in words_by_doc.items():
        duplicate_mask = np.zeros(len(words), bool)
        for i, ngram in enumerate(get_ngrams(words)):
            if counts[ngram] > 1:
                duplicate_mask[i : i + width] = True
        remaining_words[doc_id] = [
            word
            for word, is_duplicate in zip(words, duplicate_mask)
            if not is_duplicate
        ]
    return remaining_words


def find_phrase_positions(
    text: str | None, phrases: dict[str, str]
) -> tuple[int, list[tuple[int, str]]]:
    """Return the word count, and the starting word index and label of every phrase match."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    patterns = [(phrase.split(), label) for phrase, label in phrases.items()]
    return len(words), [
        (i, label)
        for i in range(len(words))
        for phrase, label in patterns
        if words[i : i + len(phrase)] == phrase
    ]


def find_nearest_neighbours(
    vectors: dict[int, list[float]], query_ids, k: int
) -> dict[int, list[tuple[int, float]]]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    neighbours = {}
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], np.float64)).sum(axis=1)
        order = np.lexsort((ids, -scores))[: k + 1]
        neighbours[query_id] = [
            (int(ids[row]), float(scores[row])) for row in order if ids[row] != query_id
        ][:k]
    return neighbours


def local_alignment_score(query, passage, match: int, mismatch: int, gap: int) -> int:
    scores = np.zeros((len(query) + 1, len(passage) + 1), int)
    for row, query_word in enumerate(query, 1):
        for column, passage_word in enumerate(passage, 1):
            diagonal = scores[row - 1, column - 1] + (
                match if query_word == passage_word else mismatch
            )
            scores[row, column] = max(
                0,
                diagonal,
                scores[row - 1, column] + gap,
                scores[row, column - 1] + gap,
            )
    return int(scores.max())


def count_phrases(rows, max_words: int = 5) -> dict[str, Counter]:
    """Count n-grams per language, not crossing punctuation or line breaks. The empty tuple holds the word count."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        lang_counts = counts["und" if lang is None else lang]
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for i in range(len(words)):
                lang_counts.update(
                    words[i : i + size]
                    for size in range(min(max_words, len(words) - i) + 1)
                )
    return counts


def find_collocations(
    rows, min_count: int, max_words: int, limit: int, subsumption_pct: int
) -> list[tuple]:
    """Return language, rank, phrase, count, both part counts at the lowest-scoring split, total words and score."""
    result = []
    for lang, freq in count_phrases(rows, max_words).items():
        candidates, scored = {
            " ".join(ngram): ngram
            for ngram in freq
            if len(ngram) > 1 and freq[ngram] >= min_count
        }, []
        for phrase, ngram in candidates.items():
            containing = (
                other
                for text, other in candidates.items()
                if other != ngram and f" {phrase} " in f" {text} "
            )
            if all(
                100 * freq[other] < subsumption_pct * freq[ngram]
                for other in containing
            ):
                score, k = min(
                    (
                        1000
                        * freq[ngram]
                        * freq[()]
                        // (freq[ngram[:k]] * freq[ngram[k:]]),
                        k,
                    )
                    for k in range(1, len(ngram))
                )
                scored.append(
                    (
                        phrase,
                        freq[ngram],
                        freq[ngram[:k]],
                        freq[ngram[k:]],
                        freq[()],
                        score,
                    )
                )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:limit], 1)]
    return sorted(result)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return the kind, start and end of every email address, IP address, card number and international phone number."""

    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
