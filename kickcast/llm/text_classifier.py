"""A document classifier for low quality and toxicity, trained on a bounded sample of labelled documents.

It uses two kinds of features: text statistics and marker terms. A term is a word or a word prefix. The markers for
a defect are a small set of terms that together cover its positive examples and very few negatives. Each marker is
weighted by the log ratio of its positive to negative document counts. One logistic regression per defect combines
the text statistics with the summed weights of a text's markers.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.llm import words
from kickcast.llm.arrays import (
    rebatch_by_size,
    flatten_bytes,
    flatten_values,
    to_list_array,
    lengths_to_offsets,
)
from kickcast.llm.corpus import materialize, select_texts
from kickcast.llm.sampling import sample_by_id
from kickcast.session import spread

DEFECT_LABELS = ("low_quality", "toxic")
MAX_TRAINING_ROWS = 20_000

_PREFIX_LENGTHS = (4, 5, 6, 7, 8)
# A marker must occur in at least this many positive documents for each negative one.
_FALSE_POSITIVE_COST = 6
_MIN_GAIN = 3
_MARKERS_PER_DOCUMENT = 3
_HINGE_QUANTILES = (0.02, 0.98)
_L2_PENALTY = 0.1
_NEWTON_STEPS = 50
# Uppercase letters, digits, punctuation, newlines and symbols.
_BYTE_CLASSES = (
    bytes(range(65, 91)),
    b"0123456789",
    b".,;:?",
    b"\n",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)


@dataclass(frozen=True)
class DefectClassifier:
    """A log-odds model for one defect. ``knots`` holds each text statistic's typical range among negative examples."""

    markers: np.ndarray
    marker_weights: np.ndarray
    knots: np.ndarray | None
    weights: np.ndarray
    base_rate: float

    @staticmethod
    def design(
        stats: np.ndarray, marker_scores: np.ndarray, knots: np.ndarray | None
    ) -> np.ndarray:
        """Build the design matrix: intercept, marker indicator, log marker score and hinge features at ``knots``."""
        columns = [
            np.ones(len(stats)),
            4.0 * (marker_scores > 0),
            np.log1p(marker_scores),
        ]
        if knots is not None:
            low, high = knots
            scale = np.maximum(high - low, 0.02)
            columns += [
                np.log1p(np.maximum(excess, 0) / scale)
                for excess in (low - stats, stats - high)
            ]
        return np.column_stack(columns)


def train(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> dict[str, DefectClassifier]:
    """Fit a model for each of ``DEFECT_LABELS`` on at most ``max_training_rows`` documents, sampled by id hash.

    ``labels`` has ``doc_id`` and the binary columns ``quality`` and ``toxic``. Null labels are ignored, and
    conflicting labels resolve to the worst one. A defect without examples is never predicted. ``doc_id`` must
    uniquely identify a document.
    """
    flags_df = labels.groupBy("doc_id").agg(
        (F.min("quality") == 0).cast("int").alias("low_quality"),
        (F.max("toxic") != 0).cast("int").alias("toxic"),
    )
    matched_df = flags_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample_df = sample_by_id(matched_df, "doc_id", max_training_rows)
    training_df = materialize(
        spread(select_texts(docs).join(sample_df, "doc_id"), "doc_id"),
        "training-sample",
    )
    candidates = _select_candidate_terms(training_df)
    schema = (
        "doc_id long, low_quality int, toxic int, shape array<double>, terms array<int>"
    )
    features = (
        training_df.mapInArrow(partial(_extract_features, candidates), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    return {
        defect: _fit(features.filter(features[defect].is_valid()), defect, candidates)
        for defect in DEFECT_LABELS
    }


def predict_log_odds(docs: DataFrame, models: dict[str, DefectClassifier]) -> DataFrame:
    """Replace the ``text`` column of ``docs`` with one column of predicted log-odds per defect."""
    markers = np.unique(np.concatenate([model.markers for model in models.values()]))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            stats, (marker_indices, offsets) = _compute_text_stats(
                batch["text"]
            ), _find_terms(batch["text"], markers)
            scored = batch.drop_columns("text")
            for defect, model in models.items():
                weights = np.bincount(
                    markers.searchsorted(model.markers),
                    model.marker_weights,
                    len(markers),
                )
                marker_scores = _sum_by_row(weights[marker_indices], offsets)
                scored = scored.append_column(
                    defect,
                    model.design(stats, marker_scores, model.knots) @ model.weights,
                )
            yield scored

    return docs.mapInArrow(
        score_batches,
        ", ".join(
            [docs.drop("text").schema.toDDL(), *(f"{name} double" for name in models)]
        ),
    )


def _compute_text_stats(texts: pa.Array) -> np.ndarray:
    """Compute byte class ratios, repetition and word length per text, smoothing short texts towards plain prose."""
    tokens, (data, byte_offsets) = words.split(texts), flatten_bytes(texts)
    n_bytes = np.diff(byte_offsets)
    n_words = np.diff(tokens.offsets)
    word_lengths = tokens.stops - tokens.starts

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[tokens.offsets])

    stats = []
    for byte_class in _BYTE_CLASSES:
        is_member = np.frombuffer(
            data.tobytes().translate(
                bytes(value in byte_class for value in range(256))
            ),
            bool,
        )
        stats.append(
            np.diff(np.flatnonzero(is_member).searchsorted(byte_offsets))
            / (n_bytes + 20)
        )
    hashes = words.hashes(tokens)
    for width in (1, 3):
        n_shingles = np.maximum(n_words - width + 1, 0)
        distinct_offsets = words.distinct_per_row(
            words.build_shingles(hashes, tokens.offsets, width).hashes,
            lengths_to_offsets(n_shingles),
        )[1]
        stats.append(
            np.log((n_shingles + 4) / (np.diff(distinct_offsets) + 4))
            / np.log(n_shingles + 4)
        )
    stats.append((sum_per_text(word_lengths <= 3) + 1.6) / (n_words + 4))
    stats.append(np.log((sum_per_text(word_lengths) + 20) / (n_words + 4)))
    return np.column_stack(stats)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's distinct (row, word id) pairs and each word's term hashes; 0 where a word is too short."""
    tokens = words.extract_normalized_words(texts)
    encoded = pa.array(words.hashes(tokens)).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    representatives = np.empty(len(encoded.dictionary), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))
    starts = tokens.starts[representatives]
    stops = tokens.stops[representatives]
    terms = [encoded.dictionary.to_numpy()]
    for prefix_length in _PREFIX_LENGTHS:
        prefix_hashes = words.hashes(
            tokens._replace(
                starts=starts, stops=np.minimum(stops, starts + prefix_length)
            )
        )
        terms.append(np.where(stops - starts >= prefix_length, ~prefix_hashes, 0))
    word_ids, offsets = words.distinct_per_row(word_ids, tokens.offsets)
    return (
        np.repeat(np.arange(len(texts)), np.diff(offsets)),
        word_ids,
        np.column_stack(terms).view(np.int64),
    )


def _find_terms(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``vocabulary`` indices of the terms in each text, and the per-text offsets."""
    rows, word_ids, terms = _extract_terms(texts)
    indices = (
        pc.index_in(terms.ravel(), pa.array(vocabulary, pa.int64()))
        .fill_null(-1)
        .to_numpy()
        .reshape(terms.shape)
    )
    has_match = (indices >= 0).any(axis=1)[word_ids]
    indices = indices[word_ids[has_match]]
    rows = rows[has_match][np.nonzero(indices >= 0)[0]]
    return words.distinct_per_row(
        indices[indices >= 0], rows.searchsorted(np.arange(len(texts) + 1))
    )


def _sum_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.bincount(
        np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)),
        values,
        len(offsets) - 1,
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        rows, word_ids, terms = _extract_terms(batch["text"])
        encoded = pa.array(terms.ravel()).dictionary_encode()
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1)) * terms.shape[1]
        term_ids, offsets = words.distinct_per_row(
            encoded.indices.to_numpy().reshape(terms.shape)[word_ids].ravel(), offsets
        )
        counts = {"term": encoded.dictionary}
        for defect in DEFECT_LABELS:
            labels = np.repeat(batch[defect].fill_null(-1).to_numpy(), np.diff(offsets))
            for name, label in ((defect, 1), (f"not_{defect}", 0)):
                counts[name] = np.bincount(
                    term_ids[labels == label], minlength=len(encoded.dictionary)
                )
        yield pa.record_batch(counts)


def _select_candidate_terms(training_df: DataFrame) -> np.ndarray:
    """Select terms significantly associated with a defect, using a G-test corrected for multiple comparisons."""
    count_columns = [
        name for defect in DEFECT_LABELS for name in (defect, f"not_{defect}")
    ]
    totals = training_df.agg(
        *(
            F.count_if(F.col(defect) == label)
            for defect in DEFECT_LABELS
            for label in (1, 0)
        )
    ).first()
    totals = dict(zip(count_columns, totals))

    def entropy(*counts: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(sum(counts) / count)).otherwise(0.0)
            for count in counts
        )

    def score_association(defect: str) -> Column:
        pos_count = F.col(defect)
        neg_count = F.col(f"not_{defect}")
        pos_total = F.lit(totals[defect])
        neg_total = F.lit(totals[f"not_{defect}"])
        gain = (
            entropy(pos_total, neg_total)
            - entropy(pos_count, neg_count)
            - entropy(pos_total - pos_count, neg_total - neg_count)
        )
        return F.when(
            (pos_count >= _FALSE_POSITIVE_COST * neg_count)
            & (pos_count * neg_total > neg_count * pos_total),
            gain,
        )

    term_counts_df = training_df.mapInArrow(
        _count_terms, ", ".join(f"{name} long" for name in ["term", *count_columns])
    )
    significant_df = (
        term_counts_df.where("term != 0")
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .select(
            "term", F.greatest(*map(score_association, DEFECT_LABELS)).alias("strength")
        )
        .where(F.col("strength") >= math.log(20 * sum(totals.values()) + 1))
    )
    return (
        significant_df.toArrow()
        .sort_by([("strength", "descending"), ("term", "ascending")])["term"]
        .to_numpy()
    )


def _extract_features(
    candidates: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        stats = _compute_text_stats(batch["text"])
        terms = to_list_array(*_find_terms(batch["text"], candidates))
        stats_column = to_list_array(
            stats.ravel(), np.arange(len(batch) + 1) * stats.shape[1]
        )
        yield batch.drop_columns("text").append_column(
            "shape", stats_column
        ).append_column("terms", terms)


def _fit(examples: pa.Table, defect: str, candidates: np.ndarray) -> DefectClassifier:
    is_positive = examples[defect].to_numpy() == 1
    base_rate = (is_positive.sum() + 0.1) / (len(is_positive) + 1)
    if is_positive.all() or not is_positive.any():
        intercept_only_weights = np.array([math.log(base_rate / (1 - base_rate)), 0, 0])
        return DefectClassifier(
            candidates[:0], np.zeros(0), None, intercept_only_weights, base_rate
        )
    stats = flatten_values(examples["shape"].combine_chunks())[0].reshape(
        len(is_positive), -1
    )
    terms, offsets = flatten_values(examples["terms"].combine_chunks())
    rows = np.repeat(np.arange(len(is_positive)), np.diff(offsets))
    term_weights = np.zeros(len(candidates))
    selected = _select_covering_terms(rows, terms, is_positive)
    pos_counts, neg_counts = (
        np.bincount(terms[mask[rows]], minlength=len(candidates))[selected]
        for mask in (is_positive, ~is_positive)
    )
    term_weights[selected] = np.log((pos_counts + 1) / (neg_counts + 1))
    knots = (
        np.quantile(stats[~is_positive], _HINGE_QUANTILES, axis=0)
        if defect == "low_quality"
        else None
    )
    weights = _fit_logistic_regression(
        DefectClassifier.design(
            stats, _sum_by_row(term_weights[terms], offsets), knots
        ),
        is_positive,
    )
    return DefectClassifier(
        candidates[selected], term_weights[selected], knots, weights, base_rate
    )


def _select_covering_terms(
    rows: np.ndarray, terms: np.ndarray, is_positive: np.ndarray
) -> list[int]:
    """Greedily select the terms that cover the most positive documents and the fewest negative ones.

    A positive document adds to the gain until it has ``_MARKERS_PER_DOCUMENT`` markers. This retains synonyms without
    selecting every word of a duplicated text, and bounds the number of markers by the number of positive documents.
    """
    selected = []
    n_markers = np.zeros(len(is_positive), int)
    row_weights = np.where(is_positive, 1, -_FALSE_POSITIVE_COST)
    while (gains := np.bincount(terms, row_weights[rows], 1)).max() >= _MIN_GAIN:
        selected.append(int(gains.argmax()))
        n_markers[rows[terms == selected[-1]]] += 1
        is_active = (terms != selected[-1]) & (
            ~is_positive | (n_markers < _MARKERS_PER_DOCUMENT)
        )[rows]
        terms, rows = terms[is_active], rows[is_active]
    return selected


def _fit_logistic_regression(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression using damped Newton steps."""
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        hessian = (
            design.T * probabilities * (1 - probabilities)
        ) @ design + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (labels - probabilities) - _L2_PENALTY * weights
        )
        weights += step / max(1, np.abs(step).max())
    return weights
