"""Detect benchmark contamination in training text using rare n-gram seeds and Smith-Waterman alignment.

Seeds are selected for every span of a benchmark item that has the minimum match length. One seed is the span's rarest
n-gram, by n-gram frequency in the corpus and the benchmark, so an exact copy of the span is never missed. To detect
edited copies, the n-grams with the rarest words are also used, since those words stay rare even if the item leaked a
million times. N-grams common to many items and many documents are excluded from this second group to avoid a join
explosion. Each seed hit in a document yields a candidate passage, which is locally aligned with the item to tolerate
word substitutions, insertions and deletions.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kickcast.llm import hash_filter, words
from kickcast.llm.arrays import (
    rebatch_by_size,
    flatten_values,
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    split_by_key_runs,
)
from kickcast.llm.corpus import deduplicate_by_key, materialize, select_texts
from kickcast.operators.joins import broadcast_if_small, join_group_aggregates
from kickcast.session import spread

SEED_WORDS = 3
# Fraction of each span's n-grams used as seeds for edited copies, rarest first.
SEED_FRACTION = 0.7
# An n-gram whose count exceeds this in both the benchmark and the corpus is treated as boilerplate.
SHARED_COUNT = 8
MIN_SIMILARITY = 0.5
# Lower and upper bounds on the match threshold, expressed as an equivalent number of exactly matching words.
LEAST_WORDS, ENOUGH_WORDS = 8, 30
MATCH, MISMATCH, GAP = 2, -1, -1

_ALIGNMENT_CELLS = 1 << 15
_POSITION_BITS = 32


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    seed_words: int = SEED_WORDS,
    seed_share: float = SEED_FRACTION,
) -> DataFrame:
    """Return matching ``(doc_id, item_id)`` pairs with their best alignment's ``similarity``, ``start`` and ``stop``.

    Similarity is the alignment score divided by the score of an exact copy; ties go to the earliest passage. Words are
    lowercased runs of letters and digits, indexed from 0, and texts are never truncated. Texts with fewer words than
    a seed, including null and empty texts, never match. Null and duplicate ids in either input are handled by
    :func:`deduplicate_by_key`. Other columns are ignored, and the result is empty if either input is empty.
    """
    texts = deduplicate_by_key(select_texts(docs))
    item_texts = deduplicate_by_key(
        select_texts(benchmark.select(F.col("item_id").alias("doc_id"), "text"))
    )
    schema = "item_id long, item array<long>, grams array<long>"
    items = materialize(
        item_texts.mapInArrow(partial(_hash_items, seed_words), schema),
        "benchmark-items",
    )
    n_words = F.col("n_words")
    min_words = F.least(
        F.greatest(n_words * min_similarity, F.least(n_words, F.lit(LEAST_WORDS))),
        F.lit(ENOUGH_WORDS),
    )
    span_length = F.greatest(F.ceil(min_words) - seed_words + 1, F.lit(1)).cast("int")
    seeds = materialize(
        _select_rare_seeds(
            _compute_ngram_stats(items, texts, seed_words), span_length, seed_share
        ),
        "seeds",
    )

    find_seeds = partial(
        _find_seeds, hash_filter.build(seeds.select("seed")), seed_words
    )
    hits = texts.mapInArrow(find_seeds, "doc_id long, place long, seed long").join(
        seeds, "seed"
    )
    # Bucket seed hits into diagonal bands half an item wide; hits in the same band share a candidate passage.
    band_width = F.ceil(F.col("n_words") / 2)
    band = F.floor((F.col("place") - F.col("offset")) / band_width) * band_width
    passage = F.struct(
        "item_id",
        (band - band_width).alias("start"),
        (band + 4 * band_width).alias("stop"),
    )
    candidates = materialize(
        hits.groupBy("doc_id").agg(F.collect_set(passage).alias("passages")), "passages"
    )
    candidate_docs = texts.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    passages = candidate_docs.join(candidates.hint("merge"), "doc_id").mapInArrow(
        _extract_passages, "doc_id long, item_id long, start long, passage array<long>"
    )
    pairs = passages.join(
        items.select("item_id", "item", F.size("item").alias("n_words")), "item_id"
    )
    aligned = spread(
        pairs.withColumn("needed", min_words), "doc_id", "start"
    ).mapInArrow(
        _align_all,
        "doc_id long, item_id long, n_words long, score long, start long, stop long",
    )
    match = F.struct(
        (F.col("score") / (MATCH * n_words)).alias("similarity"), "start", "stop"
    )
    return (
        aligned.where(F.col("score") >= MATCH * min_words)
        .groupBy("doc_id", "item_id")
        .agg(F.min_by(match, F.struct(-F.col("score"), "start", "stop")).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, **settings
) -> DataFrame:
    """Return one row per document with a ``contaminated`` flag, the number of matching items and the best overlap."""
    docs = deduplicate_by_key(select_texts(docs))
    best = F.min_by(
        F.struct("item_id", "similarity", "start", "stop"),
        F.struct(-F.col("similarity"), "item_id"),
    )
    overlaps = find_overlaps(docs, benchmark, **settings)
    overlap_stats = overlaps.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best.alias("best")
    )
    n_items = F.coalesce("n_items", F.lit(0))
    joined = docs.select("doc_id").join(overlap_stats, "doc_id", "left")
    return joined.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "best.*",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Return the rows of ``docs`` in which :func:`find_overlaps` finds no benchmark item."""
    docs = deduplicate_by_key(docs)
    contaminated_ids = (
        find_overlaps(docs, benchmark, **settings).select("doc_id").distinct()
    )
    return docs.join(broadcast_if_small(contaminated_ids), "doc_id", "left_anti")


def _compute_ngram_stats(
    items: DataFrame, texts: DataFrame, seed_words: int
) -> DataFrame:
    """Return each item n-gram with its word frequency score (``commonness``) and its benchmark and corpus counts."""
    tokens = items.select("*", F.posexplode("item").alias("offset", "word")).select(
        "item_id",
        "offset",
        "word",
        F.size("item").alias("n_words"),
        F.get("grams", F.col("offset")).alias("seed"),
    )
    item_filter = hash_filter.build(
        items.select(F.explode(F.concat("item", "grams"))), bits_per_key=256
    )
    batch_counts = texts.mapInArrow(
        partial(_count_words_and_ngrams, item_filter, seed_words),
        "hash long, count long",
    )
    counts = materialize(
        batch_counts.groupBy("hash").agg(F.sum("count").alias("count")), "corpus-counts"
    )
    # Add one to each word count for its occurrence in the item itself, which also avoids log(0).
    log_frequency = F.sum(F.log1p(F.zeroifnull("count"))).over(
        _lookahead_window(seed_words)
    )
    grams = tokens.join(counts.toDF("word", "count"), "word", "left").withColumn(
        "commonness", log_frequency
    )
    benchmark_counts = tokens.groupBy("seed").agg(F.count("*").alias("in_items"))
    return join_group_aggregates(grams, benchmark_counts, ["seed"]).join(
        counts.toDF("seed", "in_corpus"), "seed", "left"
    )


def _select_rare_seeds(
    grams: DataFrame, span_length: Column, seed_share: float
) -> DataFrame:
    """Select seeds from every span of ``span_length`` n-grams, with each seed's ``offset`` and item ``n_words``."""
    n_pairs = (F.zeroifnull("in_corpus").cast("double") * F.col("in_items")).alias(
        "n_pairs"
    )
    is_shared = (F.least("in_corpus", "in_items") > SHARED_COUNT).alias("is_shared")
    gram = F.struct("commonness", "seed", "offset", n_pairs, is_shared)
    lookahead = F.collect_list(gram).over(_lookahead_window(ENOUGH_WORDS))
    spans = grams.withColumn("grams", F.slice(lookahead, 1, span_length)).where(
        F.size("grams") == span_length
    )
    # If any n-gram of a span is absent from the corpus, it ranks as the rarest and no exact copy can exist.
    rarest = F.array_min(
        F.transform("grams", lambda x: F.struct(x.n_pairs, x.alias("gram")))
    )["gram"]
    rare_word_grams = F.slice(
        F.sort_array("grams"), 1, F.ceil(span_length * seed_share).cast("int")
    )
    selected_grams = F.concat(
        F.array(rarest), F.filter(rare_word_grams, lambda x: ~x.is_shared)
    )
    seeds = spans.select("item_id", "n_words", F.inline(selected_grams)).where(
        "n_pairs > 0"
    )
    return seeds.select("seed", "item_id", "offset", "n_words").distinct()


def _lookahead_window(count: int) -> WindowSpec:
    return Window.partitionBy("item_id").orderBy("offset").rowsBetween(0, count - 1)


def _hash_items(
    seed_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        tokens = words.extract_normalized_words(batch["text"])
        hashes = words.hashes(tokens)
        rows, _, grams = words.build_shingles(hashes, tokens.offsets, seed_words)
        yield pa.record_batch(
            {
                "item_id": batch["doc_id"],
                "item": to_list_array(hashes.view(np.int64), tokens.offsets),
                "grams": to_list_array(
                    grams.view(np.int64), rows.searchsorted(np.arange(len(batch) + 1))
                ),
            }
        )


def _count_words_and_ngrams(
    wanted: Broadcast, seed_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        tokens = words.extract_normalized_words(batch["text"])
        hashes = words.hashes(tokens)
        hashes = np.concatenate(
            [hashes, words.build_shingles(hashes, tokens.offsets, seed_words).hashes]
        ).view(np.int64)
        hash_counts = np.unique(
            hashes[hash_filter.probe_bitmap(wanted, hashes)], return_counts=True
        )
        yield pa.record_batch(list(hash_counts), ["hash", "count"])


def _find_seeds(
    wanted: Broadcast, seed_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        tokens = words.extract_normalized_words(batch["text"])
        grams = words.compute_rolling_hashes(words.hashes(tokens), seed_words).view(
            np.int64
        )
        starts = hash_filter.probe_bitmap(wanted, grams)
        rows = tokens.offsets.searchsorted(starts, "right") - 1
        is_within_doc = starts + seed_words <= tokens.offsets[rows + 1]
        hits = {
            "doc_id": batch["doc_id"].take(rows),
            "place": starts - tokens.offsets[rows],
            "seed": grams[starts],
        }
        yield pa.record_batch(hits).filter(is_within_doc)


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        tokens = words.extract_normalized_words(batch["text"])
        hashes = words.hashes(tokens).view(np.int64)
        candidates = pa.RecordBatch.from_struct_array(batch["passages"].flatten())
        candidates = candidates.append_column(
            "row", batch["passages"].value_parent_indices()
        )
        sizes = candidates["stop"].to_numpy() - candidates["start"].to_numpy()
        for chunk in split_by_key_runs(
            candidates, lengths_to_offsets(sizes)[:-1] // (16 * _ALIGNMENT_CELLS)
        ):
            rows = chunk["row"].to_numpy()
            starts = np.maximum(chunk["start"].to_numpy(), 0)
            lengths = (
                np.minimum(chunk["stop"].to_numpy(), np.diff(tokens.offsets)[rows])
                - starts
            )
            passages = to_list_array(
                hashes[expand_ranges(tokens.offsets[rows] + starts, lengths)],
                lengths_to_offsets(lengths),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "item_id": chunk["item_id"],
                    "start": starts,
                    "passage": passages,
                }
            )


def _count_shared_words(pairs: pa.RecordBatch) -> np.ndarray:
    """Count each item's words that occur in its passage, an upper bound on the matches in any alignment."""

    def key_words_by_row(column: str) -> tuple[np.ndarray, np.ndarray]:
        values, offsets = flatten_values(pairs[column])
        rows = np.repeat(np.arange(len(pairs)), np.diff(offsets))
        return rows, values ^ rows

    (rows, item_words), (_, passage_words) = key_words_by_row("item"), key_words_by_row(
        "passage"
    )
    return np.bincount(
        rows[np.asarray(pc.is_in(item_words, pa.array(passage_words)))],
        minlength=len(pairs),
    )


def _align_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align item-passage pairs, grouping by similar item length to minimize matrix padding."""
    for batch in batches:
        batch = batch.filter(_count_shared_words(batch) >= batch["needed"].to_numpy())
        lengths = np.diff(flatten_values(batch["item"])[1])
        order = np.argsort(lengths)
        lengths = lengths[order]
        for chunk in split_by_key_runs(
            batch.take(order),
            np.log2(lengths).astype(int),
            np.cumsum(3 * lengths) // _ALIGNMENT_CELLS,
        ):
            items = flatten_values(chunk["item"])
            scores, starts, stops = smith_waterman(
                items, flatten_values(chunk["passage"])
            )
            base = chunk["start"].to_numpy()
            alignments = {
                "n_words": np.diff(items[1]),
                "score": scores,
                "start": base + starts,
                "stop": base + stops,
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "item_id": chunk["item_id"], **alignments}
            )


def smith_waterman(
    items: tuple, passages: tuple
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the score and the passage start and stop positions of each item-passage pair's best local alignment.

    Both inputs are flattened ``(values, offsets)`` tuples. The computation is vectorized across pairs, one item word
    per step. Each cell packs the score into its high bits and the alignment start into its low bits, and gaps along
    a row are resolved with a cumulative maximum.
    """

    def pad_sequences(
        values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_word = np.arange(np.diff(offsets).max()) < np.diff(offsets)[:, None]
        matrix = np.zeros(is_word.shape, values.dtype)
        matrix[is_word] = values
        return matrix, is_word

    (item_words, item_mask), (passage_words, passage_mask) = pad_sequences(
        *items
    ), pad_sequences(*passages)
    match, mismatch, gap = (score << _POSITION_BITS for score in (MATCH, MISMATCH, GAP))
    pairs = np.arange(len(item_words))
    positions = np.arange(passage_words.shape[1] + 1)
    cells = np.tile(positions, (len(pairs), 1))
    best = np.zeros_like(pairs)
    stops = np.zeros_like(pairs)
    for word, is_word in zip(item_words.T[..., None], item_mask.T[..., None]):
        diagonal = cells[:, :-1] + np.where(
            (passage_words == word) & passage_mask & is_word, match, mismatch
        )
        cells = np.maximum(cells + gap, positions)
        np.maximum(cells[:, 1:], diagonal, out=cells[:, 1:])
        cells = np.maximum.accumulate(cells - gap * positions, axis=1) + gap * positions
        ends = (cells >> _POSITION_BITS).argmax(axis=1)
        improved = cells[pairs, ends] >> _POSITION_BITS > best >> _POSITION_BITS
        best[improved], stops[improved] = cells[pairs, ends][improved], ends[improved]
    return best >> _POSITION_BITS, best & (1 << _POSITION_BITS) - 1, stops
