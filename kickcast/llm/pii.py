"""Weakly supervised PII detection in pure Spark SQL, without labelled examples.

Matches of the four base rules are always reported. Looser patterns generate further candidate spans of ten entity
types. Regex, gazetteer and context labelers vote on all spans; :mod:`kickcast.llm.weak_labels` estimates each
labeler's reliability from the votes across the corpus, and trains the classifier that accepts or rejects candidates.
Each text is processed within its own row, so only pattern counts are ever shuffled.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.llm import pii_rules, weak_labels
from kickcast.llm.corpus import materialize, select_texts
from kickcast.llm.pii_rules import (
    BASE_RULES,
    ENTITY_TYPES,
    LABELERS,
    CANDIDATE_PATTERN,
    PREFILTER_PATTERN,
)
from kickcast.llm.text_spans import (
    bind,
    find_spans_by_line,
    find_matches,
    replace_spans,
    prefix_scan,
)
from kickcast.llm.weak_labels import (
    MAX_TRAINING_ROWS,
    LabelModel,
    WeakClassifier,
    hash_feature,
)

THRESHOLD = 0.5

# Word-shape feature: each run of uppercase letters, lowercase letters or digits collapses to one symbol.
_SHAPES = {r"\p{Lu}+": "X", r"\p{Ll}+": "x", r"[0-9]+": "9"}
_SHAPE_CHARS = 8
_MODEL_DDL = """kinds array<string>, labelers array<string>, weights array<double>,
    label_models array<struct<kind: int, share: double, rates: array<array<array<double>>>>>"""


def train(
    docs: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> WeakClassifier:
    """Learn the labelers' reliabilities from every ``text``, and train the span classifier."""
    return _fit(
        docs.select(_extract_candidates(F.col("text")).alias("candidates")),
        max_training_rows,
    )


def find_pii_spans(
    docs: DataFrame,
    model: WeakClassifier | None = None,
    threshold: float = THRESHOLD,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``. If no ``model`` is given, one is trained on ``docs``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, ``is_base`` and the classifier's
    ``probability``. Spans are sorted by start, then in ``ENTITY_TYPES`` order. Only base spans of different entity
    types may overlap. Texts are never truncated, and null or empty ones have no spans. Rows are processed
    independently, even with null or duplicate ids. Other columns are ignored, and empty input gives an empty result.
    """
    candidates_df = select_texts(docs).select(
        "doc_id", _extract_candidates(F.col("text")).alias("candidates")
    )
    if model is None:
        candidates_df = materialize(candidates_df, "span-candidates")
        model = _fit(candidates_df, max_training_rows)
    return candidates_df.select(
        "doc_id",
        _filter_accepted_spans(F.col("candidates"), model, threshold).alias("spans"),
    )


def redact(
    docs: DataFrame, model: WeakClassifier | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Replace the spans that :func:`find_pii_spans` detects with tags such as ``[EMAIL]``, leaving the rest unchanged.

    Given a ``model``, this is a single row-level expression, so ``docs`` may also be a streaming DataFrame.
    """
    spans = _filter_accepted_spans(
        _extract_candidates(F.col("text")), model or train(docs), threshold
    )
    redacted = replace_spans(
        F.col("text"),
        spans,
        lambda span: F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")),
    )
    return docs.withColumn("text", redacted)


def reliabilities(spark: SparkSession, model: WeakClassifier) -> DataFrame:
    """Return the estimated accuracy of each ``labeler`` for each ``kind`` present in the corpus."""
    rows = [
        (list(ENTITY_TYPES)[type_index], labeler, float(reliability))
        for type_index, label_model in model.label_models.items()
        for labeler, reliability in zip(LABELERS, label_model.reliabilities())
    ]
    return spark.createDataFrame(
        rows, "kind string, labeler string, reliability double"
    )


def model_to_dataframe(spark: SparkSession, model: WeakClassifier) -> DataFrame:
    """Serialize the model to one row. Its features are hashed word shapes and context words, never a span's text."""
    label_models = [
        (type_index, float(lm.share), lm.rates.tolist())
        for type_index, lm in model.label_models.items()
    ]
    return spark.createDataFrame(
        [(list(ENTITY_TYPES), list(LABELERS), model.weights.tolist(), label_models)],
        _MODEL_DDL,
    )


def read_model(table: DataFrame) -> WeakClassifier:
    """Load a model saved by :func:`model_to_dataframe`. Raise ``ValueError`` if its entity types or labelers differ."""
    (row,) = table.take(2)
    if (row.kinds, row.labelers) != (list(ENTITY_TYPES), list(LABELERS)):
        raise ValueError(
            "the stored model numbers its kinds or labelers differently; train it again"
        )
    label_models = {
        lm.kind: LabelModel(lm.share, np.array(lm.rates)) for lm in row.label_models
    }
    return WeakClassifier(label_models, np.array(row.weights))


def _fit(candidates_df: DataFrame, max_training_rows: int) -> WeakClassifier:
    # With a plain inline, Spark would infer a filter on the array's size, which would search every text a second time.
    examples = candidates_df.select(F.inline_outer("candidates")).where(
        F.col("kind").isNotNull()
    )
    return weak_labels.fit(
        examples.withColumnRenamed("is_base", "is_certain"), max_training_rows
    )


def _extract_candidates(text: Column) -> Column:
    """Return a text's base spans and the candidates that overlap none of them, in order, with votes and features."""
    return find_spans_by_line(text, PREFILTER_PATTERN, _extract_line_candidates)


def _extract_line_candidates(line: Column) -> Column:
    def to_candidate(span: Column, type_index: Column, is_base: bool) -> Column:
        sort_keys = span["start"].alias("start"), type_index.alias("kind")
        return F.struct(*sort_keys, F.lit(is_base).alias("is_base"), span.alias("span"))

    def find_base_spans(name: str) -> Column:
        rule = BASE_RULES[name]
        type_index = F.lit(list(ENTITY_TYPES).index(name))
        valid_spans = F.filter(
            find_matches(line, rule.pattern), lambda span: rule.is_valid(span["value"])
        )
        return F.transform(
            valid_spans, lambda span: to_candidate(span, type_index, True)
        )

    candidates = F.transform(
        find_matches(line, CANDIDATE_PATTERN),
        lambda span: to_candidate(
            span, pii_rules.get_entity_type_index(span["value"]), False
        ),
    )
    return F.transform(
        bind(
            F.sort_array(F.concat(*map(find_base_spans, BASE_RULES), candidates)),
            _drop_overlapping_spans,
        ),
        _add_votes_and_features,
    )


def _drop_overlapping_spans(ordered: Column) -> Column:
    def filter_spans(max_base_ends: Column) -> Column:
        def should_keep(candidate: Column, i: Column) -> Column:
            next_start = F.coalesce(
                F.get(ordered, i + 1)["start"], candidate["span"]["end"]
            )
            return candidate["is_base"] | (
                (max_base_ends[i] <= candidate["start"])
                & (candidate["span"]["end"] <= next_start)
            )

        return F.filter(ordered, should_keep)

    base_ends = F.transform(
        ordered, lambda x: F.when(x["is_base"], x["span"]["end"]).otherwise(0)
    )
    return bind(prefix_scan(base_ends, F.greatest), filter_spans)


def _add_votes_and_features(candidate: Column) -> Column:
    type_index = candidate["kind"]
    span = candidate["span"]
    shape = span["value"]
    for pattern, symbol in _SHAPES.items():
        shape = F.regexp_replace(shape, pattern, symbol)
    span_features = {
        "kind": F.lit(""),
        "shape": F.left(shape, F.lit(_SHAPE_CHARS)),
        "size": F.round(2 * F.log2(span["end"] - span["start"])),
        "word_before": F.lower(
            F.regexp_extract(span["before"], r"(?<!\p{L})(\p{L}++)\P{L}*+\z", 1)
        ),
        "word_after": F.lower(F.regexp_extract(span["after"], r"\p{L}+", 0)),
    }

    def with_votes(votes: Column) -> Column:
        raw_features = span_features | {
            labeler: votes[i] for i, labeler in enumerate(LABELERS)
        }
        features = F.array(
            *(
                hash_feature(type_index, F.lit(name), value)
                for name, value in raw_features.items()
            )
        )
        offsets = (span[name].alias(name) for name in ("start", "end"))
        metadata = type_index.alias("kind"), candidate["is_base"].alias("is_base")
        return F.struct(
            *metadata, *offsets, votes.alias("votes"), features.alias("features")
        )

    return bind(pii_rules.apply_labelers(type_index, span), with_votes)


def _filter_accepted_spans(
    candidates: Column, model: WeakClassifier, threshold: float
) -> Column:
    def score_span(candidate: Column) -> Column:
        return F.struct(
            F.lit(list(ENTITY_TYPES))[candidate["kind"]].alias("kind"),
            *(candidate[name].alias(name) for name in ("start", "end", "is_base")),
            model.probability(candidate["features"]).alias("probability"),
        )

    return F.filter(
        F.transform(candidates, score_span),
        lambda span: span["is_base"] | (span["probability"] >= threshold),
    )
