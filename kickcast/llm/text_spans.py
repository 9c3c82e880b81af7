"""Spark SQL expressions that find and replace text spans within a row in near-linear time.

Spans are structs with a ``start`` and an exclusive ``end`` in code points. Spark must scan a string from the start
to locate a code point, so this module never slices the full text by code point position.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40

_MATCHES_TYPE = (
    "array<struct<start: int, end: int, value: string, before: string, after: string>>"
)
# Decoding strips a leading byte-order mark, so one is prepended to every slice to preserve its content.
_UTF32_BOM = b"\x00\x00\xfe\xff"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if it is used repeatedly or in nested lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative numbers, doubling the stride at each step."""

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), values, apply_step)

    return bind(numbers, scan)


def find_spans_by_line(
    text: Column, line_pattern: str, find_spans: Callable[[Column], Column]
) -> Column:
    """Apply ``find_spans`` to each line matching ``line_pattern``, returning spans relative to the full text."""

    def scan_lines(lines: Column, line_ends: Column) -> Column:
        def scan_line(line: Column, line_index: Column) -> Column:
            def shift_span(span: Column) -> Column:
                offset = F.coalesce(F.get(line_ends, line_index - 1), F.lit(0))
                return span.withField("start", span["start"] + offset).withField(
                    "end", span["end"] + offset
                )

            return F.when(
                line.rlike(line_pattern), F.transform(find_spans(line), shift_span)
            )

        return F.flatten(F.array_compact(F.transform(lines, scan_line)))

    def scan_with_offsets(lines: Column) -> Column:
        line_ends = prefix_scan(
            F.transform(lines, lambda line: F.length(line) + 1), operator.add
        )
        return bind(line_ends, lambda bound_ends: scan_lines(lines, bound_ends))

    return bind(F.split(text, "\n"), scan_with_offsets)


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost, non-overlapping matches of ``pattern``, which must not produce empty matches.

    Each match has its ``value`` and up to ``CONTEXT_CHARS`` characters of context ``before`` and ``after`` it,
    truncated at the neighbouring matches.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(lengths, operator.add), build_match)

    def locate_if_nonempty(values: Column) -> Column:
        matches = bind(
            F.split(text, pattern), lambda gaps: locate_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(
            F.array().cast(_MATCHES_TYPE)
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_if_nonempty)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace ``spans``, which must be sorted, with ``replacement(span)``. Overlapping spans share one replacement."""

    def rebuild_text(bound_spans: Column, utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(_UTF32_BOM), F.substr(utf32, 4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def build_segment(span: Column, i: Column) -> Column:
            gap_start = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span["start"] >= gap_start,
                F.concat(slice_text(gap_start, span["start"]), replacement(span)),
            )

        return F.concat_ws(
            "",
            F.transform(bound_spans, build_segment),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    def replace_if_nonempty(bound_spans: Column) -> Column:
        max_ends = prefix_scan(bound_spans["end"], F.greatest)
        replaced_text = bind(
            F.encode(text, "UTF-32"),
            lambda utf32: bind(
                max_ends,
                lambda bound_ends: rebuild_text(bound_spans, utf32, bound_ends),
            ),
        )
        return F.when(F.size(bound_spans) > 0, replaced_text).otherwise(text)

    return bind(spans, replace_if_nonempty)
