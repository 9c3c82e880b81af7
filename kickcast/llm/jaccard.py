"""Exact Jaccard similarity self-join on word shingles, using prefix filtering (PPJoin+, Xiao et al. 2008).

Identical sets are first deduplicated to one representative. Shingles are then ordered by ascending document frequency
across the corpus. Two sets can only reach the threshold if their prefixes in that order overlap, so candidate pairs
come from a join on prefix shingles. The length and positional filters run inside that join, and the suffix filter runs
just before exact verification, which happens once per pair. Each shingle is encoded as its quantized frequency and 55
bits of a keyed hash. The key is regenerated for every join to prevent crafted collisions.

Very frequent (hot) shingles would skew the buckets that count them. Any shingle ordering yields the same matches, so
their frequencies are estimated from a sample instead, and their occurrences are never shuffled to a single task.
"""

import secrets
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.functions.hashing import mix64
from kickcast.llm import words
from kickcast.llm.arrays import (
    rebatch_by_size,
    flatten_values,
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
)
from kickcast.llm.buckets import (
    Fields,
    RecordLayout,
    choose_bucket_count,
    hash_to_bucket,
    id_to_bucket,
    visit,
)
from kickcast.llm.components import find_connected_components
from kickcast.llm.corpus import deduplicate_by_key, materialize, select_texts
from kickcast.operators.joins import broadcast_if_small, join_group_aggregates

SHINGLE_WORDS = 5
THRESHOLD = 0.75
# Posting lists are joined in tiles of roughly this many documents per side.
TILE_ROWS = 1000
# Shingles in roughly this many documents or more are treated as hot keys and skip exact per-bucket counting.
HOT_SHINGLE_MIN_DOCS = 20_000

# Maps a batch of texts to each text's sorted, distinct shingle hashes and the row offsets.
Shingler = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Expected number of sampled occurrences for a shingle at the hot-key threshold.
_HOT_SAMPLE_HITS = 16
# The hot-shingle table uses one byte per slot, so at most 32 MB. A shingle that collides with a hot one is also hot.
_SLOTS_PER_HOT_SHINGLE = 1024
_MAX_HOT_SLOTS = 1 << 25
_SUFFIX_PIVOTS = 31
_HASH_BITS = 55
_RARITY_STEPS_PER_DOUBLING = 8
_OCCURRENCE_LAYOUT = RecordLayout(shingle=np.uint64, doc=np.int64)
_SHARED_TOKEN_LAYOUT = RecordLayout(
    token=np.int64, doc=np.int64, representative=np.int64, size=np.int64
)


class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity greater than or equal to ``threshold``.

    Texts of any length are split in full on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle
    yields a single shingle of all its words; a null or empty text has no shingles and never matches. Null and duplicate
    ids are handled by :func:`deduplicate_by_key`. Other columns are ignored, and empty input produces empty output.

    ``members`` has ``doc_id``, ``n_shingles`` and ``representative``, the smallest id with an identical set.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        tile_rows: int = TILE_ROWS,
        hot_documents: int = HOT_SHINGLE_MIN_DOCS,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        self.tile_rows = tile_rows
        texts = deduplicate_by_key(select_texts(docs))
        shingler = partial(_shingle_sets, shingle_words, secrets.randbits(128))
        thinning = max(hot_documents // _HOT_SAMPLE_HITS, 1)
        schema = (
            "doc_id long, n_shingles long, fingerprint binary, witnesses array<long>"
        )
        fingerprints = materialize(
            texts.mapInArrow(partial(_fingerprint, shingler, thinning), schema),
            "fingerprints",
        )
        self.members = _members(fingerprints)
        self.n_buckets = choose_bucket_count(
            docs.sparkSession, self.members.agg(F.sum("n_shingles")).first()[0] or 0
        )
        self.sets = self._ordered_sets(
            texts, shingler, _broadcast_hot_rarities(fingerprints, thinning)
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives, with ``doc_id`` < ``other_id``, and their ``similarity``.

        Output is quadratic in the size of a near-duplicate cluster. Use :meth:`components` if only clusters are needed.
        """
        singletons = self.sets.withColumn("component", F.col("doc_id"))
        matches = self._verified(
            materialize(self._across_components(singletons), "candidates")
        )
        id_cols = ("doc_id", "other_id")
        return matches.select(
            F.least(*id_cols).alias("doc_id"),
            F.greatest(*id_cols).alias("other_id"),
            "similarity",
        )

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_links``, the number of other documents it matches.

        Identical sets are counted through their representative, so this costs no more than :meth:`pairs`.
        """
        group_sizes = self.members.groupBy("representative").agg(
            F.count("*").alias("n_links")
        )
        edges = self.pairs().selectExpr(
            "stack(2, doc_id, other_id, other_id, doc_id) as (partner, representative)"
        )
        near_counts = join_group_aggregates(
            edges, group_sizes, ["representative"]
        ).select("partner", "n_links")
        exact_counts = group_sizes.withColumn("n_links", F.col("n_links") - 1)
        totals = (
            exact_counts.union(near_counts)
            .groupBy("representative")
            .agg(F.sum("n_links").alias("n_links"))
        )
        return join_group_aggregates(self.members, totals, ["representative"]).select(
            "doc_id", "n_links"
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected component.

        Each document is first verified against the hub of each of its posting lists, which connects most of a
        near-duplicate cluster in linear time. Remaining candidates are then verified unless already connected.
        """
        hub_pairs = materialize(self._with_hubs(), "candidates")
        hub_components = find_connected_components(
            self._verified(hub_pairs).drop("similarity")
        )
        cross_pairs = self._across_components(
            _add_component_label(self.sets, "doc_id", hub_components, "component")
        )
        unverified = cross_pairs.join(
            hub_pairs.union(hub_pairs.select("other_id", "doc_id")),
            cross_pairs.columns,
            "left_anti",
        )
        cross_edges = materialize(
            self._verified(materialize(unverified, "candidates")).drop("similarity"),
            "links",
        )
        parents = (
            hub_components
            if cross_edges.isEmpty()
            else find_connected_components(hub_components.union(cross_edges))
        )
        labelled = _add_component_label(
            self.members, "representative", parents, "component_id"
        )
        return labelled.select("doc_id", "n_shingles", "component_id")

    def _ordered_sets(
        self, texts: DataFrame, shingler: Shingler, hot: Broadcast
    ) -> DataFrame:
        """Return each representative's set ``size`` and its shared shingles as ``tokens``, rarest first.

        Shingles unique to one document would sort before these, so only their count is needed. A set whose
        prefix contains only unique shingles cannot match anything and is dropped.
        """
        n_buckets = self.n_buckets
        occurrences = texts.mapInArrow(
            partial(_pack_shingles, shingler, hot, n_buckets), _OCCURRENCE_LAYOUT.schema
        )
        shared = _OCCURRENCE_LAYOUT.reduce(
            occurrences,
            n_buckets,
            partial(_rank_shared, hot, n_buckets),
            _SHARED_TOKEN_LAYOUT.schema,
        )
        representatives = self.members.where("doc_id = representative")
        sizes = representatives.mapInArrow(
            partial(_pack_sizes, n_buckets), _SHARED_TOKEN_LAYOUT.schema
        )
        build_sets = partial(_build_token_sets, self.threshold)
        schema = "doc_id long, size long, tokens array<long>"
        return materialize(
            _SHARED_TOKEN_LAYOUT.reduce(
                shared.union(sizes), n_buckets, build_sets, schema
            ),
            "shingle-sets",
        )

    def _postings(self, sets: DataFrame, *kept: str) -> DataFrame:
        """Return one row per prefix ``token``, with the ``previous`` token and the number ``left``, itself included."""
        n_tokens, size = F.size("tokens"), F.col("size")
        min_overlap = F.expr(
            f"(size * {self.threshold.numerator} - 1) div {self.threshold.denominator} + 1"
        )
        prefix = F.slice("tokens", 1, (n_tokens - min_overlap + 1).cast("int"))
        prefixes = sets.select(
            "doc_id", size, n_tokens.alias("n_tokens"), prefix.alias("prefix"), *kept
        )
        return prefixes.select(
            "*", F.posexplode("prefix").alias("place", "token")
        ).select(
            "token",
            "doc_id",
            size,
            (F.col("n_tokens") - F.col("place")).alias("left"),
            F.get("prefix", F.col("place") - 1).alias("previous"),
            *kept,
        )

    def _may_link(self) -> Column:
        """Build the length and positional filters for postings ``a`` and ``b`` of two sets' first shared token.

        If the previous tokens are equal, this is not the first shared token and an earlier posting list covers the pair.
        """
        num = self.threshold.numerator
        denom = self.threshold.denominator
        length_filter = (
            F.least("a.size", "b.size") * denom >= F.greatest("a.size", "b.size") * num
        )
        positional_filter = (
            F.least("a.left", "b.left").cast("long") * (num + denom)
            >= F.expr("a.size + b.size") * num
        )
        return (
            length_filter
            & positional_filter
            & F.expr("(a.previous = b.previous) is not true")
        )

    def _with_hubs(self) -> DataFrame:
        """Pair each posting with its list's hub: the document with the largest fraction of its set remaining."""
        postings = self._postings(self.sets)
        posting = F.struct("doc_id", "size", "left", "previous")
        hubs = postings.groupBy("token").agg(
            F.max_by(posting, F.expr("struct(`left` / size, ~doc_id)")).alias("b")
        )
        paired = join_group_aggregates(
            postings.select("token", posting.alias("a")), hubs, ["token"]
        )
        return _deduplicate_pairs(
            paired.where(F.expr("a.doc_id != b.doc_id") & self._may_link())
        )

    def _across_components(self, sets: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets differ in ``component``.

        Only documents outside a posting list's largest component probe that list. Both join sides are split into tiles.
        """
        postings = self._postings(sets, "component")
        token_stats = (
            postings.groupBy("token", "component")
            .count()
            .groupBy("token")
            .agg(
                F.sum("count").alias("n_all"),
                F.max(F.struct("count", "component")).alias("main"),
            )
            .where("n_all > main.count")
        )
        cross_postings = materialize(
            join_group_aggregates(postings, token_stats, ["token"]).select(
                "token",
                F.struct("doc_id", "size", "left", "previous", "component").alias(
                    "posting"
                ),
                F.expr("component = main.component").alias("is_main"),
                F.ceil(F.col("n_all") / self.tile_rows).alias("n_rows"),
                F.ceil(F.expr("n_all - main.count") / self.tile_rows).alias(
                    "n_columns"
                ),
            ),
            "postings",
        )

        def build_tile_keys(hashed_axis: str, replicated_axis: str) -> list[Column]:
            tile_id = F.pmod(F.xxhash64("posting.doc_id"), F.col(f"n_{hashed_axis}s"))
            return [
                tile_id.alias(hashed_axis),
                F.explode(
                    F.sequence(F.lit(0), F.col(f"n_{replicated_axis}s") - 1)
                ).alias(replicated_axis),
            ]

        index_side = cross_postings.select(
            "token",
            F.col("posting").alias("a"),
            "is_main",
            *build_tile_keys("row", "column"),
        )
        probe_side = cross_postings.where("not is_main").select(
            "token", F.col("posting").alias("b"), *build_tile_keys("column", "row")
        )
        is_canonical_order = F.col("is_main") | F.expr("a.component < b.component")
        return _deduplicate_pairs(
            index_side.join(probe_side, ["token", "row", "column"]).where(
                is_canonical_order & self._may_link()
            )
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return candidates that meet the threshold. Each set is shuffled once per partner bucket, not once per pair."""
        bucket = F.pmod(F.xxhash64("doc_id"), F.lit(self.n_buckets)).alias("bucket")
        build_side = self.sets.join(
            candidates.select("doc_id").distinct(), "doc_id"
        ).select("*", bucket)
        partners = candidates.groupBy(bucket, "other_id").agg(
            F.collect_list("doc_id").alias("partners")
        )
        probe_side = partners.withColumnRenamed("other_id", "doc_id").join(
            self.sets, "doc_id"
        )
        schema = "doc_id long, other_id long, similarity double"
        return visit(
            build_side,
            probe_side,
            self.n_buckets,
            partial(_verify_candidate_pairs, self.threshold),
            schema,
        )


def deduplicate_by_component(docs: DataFrame, **settings) -> DataFrame:
    """Keep the row of ``docs`` with the smallest id in each :class:`JaccardJoin` connected component."""
    docs = deduplicate_by_key(docs)
    duplicates = (
        JaccardJoin(docs, **settings).components().where("doc_id != component_id")
    )
    return docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )


def _deduplicate_pairs(paired: DataFrame) -> DataFrame:
    """Return each unordered pair once, even if different posting lists generated it in opposite orders."""
    pair_key = F.least("a.doc_id", "b.doc_id"), F.greatest("a.doc_id", "b.doc_id")
    pairs = paired.groupBy(*pair_key).agg(
        F.min("a.doc_id").alias("doc_id"), F.max("b.doc_id").alias("other_id")
    )
    return pairs.select("doc_id", "other_id")


def _add_component_label(
    rows: DataFrame, node_col: str, parents: DataFrame, label: str
) -> DataFrame:
    joined = rows.join(parents.toDF(node_col, label), node_col, "left")
    return joined.withColumn(label, F.coalesce(label, node_col))


def _members(fingerprints: DataFrame) -> DataFrame:
    min_ids = (
        fingerprints.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"))
    )
    representative = F.coalesce("first", "doc_id").alias("representative")
    joined = join_group_aggregates(fingerprints, min_ids, ["fingerprint"], "left")
    return materialize(joined.select("doc_id", "n_shingles", representative), "members")


def _broadcast_hot_rarities(fingerprints: DataFrame, thinning: int) -> Broadcast:
    """Broadcast the quantized frequencies of hot shingles, indexed by their low hash bits. Unused slots hold 0."""
    counts = (
        fingerprints.select(F.explode("witnesses").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    by_slot = counts.where(F.col("count") >= _HOT_SAMPLE_HITS).groupBy(
        F.col("shingle").bitwiseAND(_MAX_HOT_SLOTS - 1)
    )
    slots, counts = (
        column.to_numpy() for column in by_slot.agg(F.max("count")).toArrow().columns
    )
    rarities = np.zeros(
        min(1 << (len(slots) * _SLOTS_PER_HOT_SHINGLE).bit_length(), _MAX_HOT_SLOTS),
        np.uint8,
    )
    np.maximum.at(rarities, slots % len(rarities), _rarity(counts * thinning))
    return fingerprints.sparkSession.sparkContext.broadcast(rarities)


def _rarity(counts: np.ndarray) -> np.ndarray:
    return np.minimum(_RARITY_STEPS_PER_DOUBLING * np.log2(counts), 255).astype(
        np.uint8
    )


def _lookup_hot_rarity(hot: Broadcast, shingles: np.ndarray) -> np.ndarray:
    return hot.value[shingles.view(np.int64) & len(hot.value) - 1]


def _shingle_sets(
    width: int, secret: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    tokenized = words.split(pc.ascii_lower(texts))
    hashes = words.compute_keyed_hashes(tokenized, secret)
    n_words = np.diff(tokenized.offsets)
    n_windows = np.maximum(n_words - width + 1, 0)
    offsets = lengths_to_offsets(np.maximum(n_windows, n_words > 0))
    shingles = np.empty(offsets[-1], np.uint64)
    shingles[expand_ranges(offsets[:-1], n_windows)] = words.compute_rolling_hashes(
        hashes, width
    )[expand_ranges(tokenized.offsets[:-1], n_windows)]
    for length in range(1, width):
        rows = np.flatnonzero(n_words == length)
        shingles[offsets[rows]] = words.compute_rolling_hashes(
            hashes[expand_ranges(tokenized.offsets[rows], n_words[rows])], length
        )[::length]
    return words.distinct_per_row(shingles, offsets)


def _fingerprint(
    shingler: Shingler, thinning: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        shingles, offsets = shingler(batch["text"])
        sampling_hashes = mix64(
            shingles
            + np.repeat(batch["doc_id"].to_numpy().view(np.uint64), np.diff(offsets))
        )
        sample_indices = np.flatnonzero(sampling_hashes <= (2**64 - 1) // thinning)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(offsets)
                ],
                "witnesses": to_list_array(
                    shingles[sample_indices].view(np.int64),
                    sample_indices.searchsorted(offsets),
                ),
            }
        )


def _pack_shingles(
    shingler: Shingler,
    hot: Broadcast,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        shingles, offsets = shingler(batch["text"])
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
        buckets = hash_to_bucket(shingles, n_buckets)
        hot_indices = np.flatnonzero(_lookup_hot_rarity(hot, shingles))
        buckets[hot_indices] = id_to_bucket(doc_ids[hot_indices], n_buckets)
        yield _OCCURRENCE_LAYOUT.pack(buckets, shingle=shingles, doc=doc_ids)


def _rank_shared(hot: Broadcast, n_buckets: int, fields: Fields) -> pa.RecordBatch:
    """Encode shingles shared by multiple documents as tokens that sort rarest first, and bucket them by document id."""
    shingles = fields["shingle"]
    distinct, counts = np.unique(shingles, return_counts=True)
    count_indices = (
        pc.index_in(shingles, pa.array(distinct[counts > 1])).fill_null(-1).to_numpy()
    )
    rarities = _lookup_hot_rarity(hot, shingles)
    rarities = np.where(
        rarities, rarities, _rarity(np.append(counts[counts > 1], 1))[count_indices]
    )
    shared = np.flatnonzero(rarities)
    tokens = rarities[shared].astype(np.uint64) << _HASH_BITS | shingles[
        shared
    ] & np.uint64((1 << _HASH_BITS) - 1)
    doc_ids = fields["doc"][shared]
    return _SHARED_TOKEN_LAYOUT.pack(
        id_to_bucket(doc_ids, n_buckets), token=tokens, doc=doc_ids
    )


def _pack_sizes(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        yield _SHARED_TOKEN_LAYOUT.pack(
            id_to_bucket(doc_ids, n_buckets),
            representative=doc_ids,
            size=batch["n_shingles"].to_numpy(),
        )


def _build_token_sets(threshold: Fraction, fields: Fields) -> pa.RecordBatch:
    doc_order = np.argsort(fields["doc"], kind="stable")
    doc_ids = fields["representative"]
    sizes = fields["size"]
    starts, ends = (
        np.searchsorted(fields["doc"][doc_order], doc_ids, side)
        for side in ("left", "right")
    )
    can_match = (ends - starts) * threshold.denominator >= np.maximum(
        sizes, 1
    ) * threshold.numerator
    counts = (ends - starts)[can_match]
    tokens = words.distinct_per_row(
        fields["token"][doc_order[expand_ranges(starts[can_match], counts)]],
        lengths_to_offsets(counts),
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids[can_match],
            "size": sizes[can_match],
            "tokens": to_list_array(*tokens),
        }
    )


def _verify_candidate_pairs(
    threshold: Fraction, residents: pa.RecordBatch, visitors: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_token_sets(
        rows: pa.RecordBatch,
    ) -> Iterator[tuple[int, tuple[int, np.ndarray]]]:
        tokens, offsets = flatten_values(rows["tokens"])
        sets = zip(
            rows["size"].to_pylist(),
            (tokens[start:end] for start, end in pairwise(offsets)),
        )
        return zip(rows["doc_id"].to_pylist(), sets)

    num = threshold.numerator
    denom = threshold.denominator
    sets_by_id = dict(iter_token_sets(residents))
    for batch in visitors:
        matches = []
        for (other_id, (other_size, other_tokens)), partners in zip(
            iter_token_sets(batch), batch["partners"]
        ):
            n_suffix = -(-other_size * num // denom) - 1
            for doc_id in partners.as_py():
                size, tokens = sets_by_id[doc_id]
                min_overlap = -(-(size + other_size) * num // (num + denom))
                if (
                    overlap := _intersection_size(
                        tokens, other_tokens, n_suffix, min_overlap
                    )
                ) >= min_overlap:
                    matches.append(
                        (doc_id, other_id, overlap / (size + other_size - overlap))
                    )
        if matches:
            yield pa.record_batch(
                list(zip(*matches)), ["doc_id", "other_id", "similarity"]
            )


def _intersection_size(
    tokens: np.ndarray, other_tokens: np.ndarray, n_suffix: int, min_overlap: int
) -> int:
    """Return the intersection size of two sorted sets, or its upper bound if that bound is below ``min_overlap``.

    The suffix filter splits both suffixes at the same pivots; the overlap in each range is bounded by its smaller side.
    """

    def count_overlap(subset: np.ndarray) -> int:
        return int(
            np.count_nonzero(
                tokens.take(tokens.searchsorted(subset), mode="clip") == subset
            )
        )

    prefix = other_tokens[: len(other_tokens) - n_suffix]
    suffix = other_tokens[len(other_tokens) - n_suffix :]
    prefix_overlap = count_overlap(prefix)
    stride = n_suffix // _SUFFIX_PIVOTS + 1
    boundaries = np.append(tokens.searchsorted(suffix[::stride]), len(tokens))
    upper_bound = prefix_overlap + int(
        np.minimum(boundaries[1:] - boundaries[:-1], stride).sum()
    )
    return (
        upper_bound
        if upper_bound < min_overlap
        else prefix_overlap + count_overlap(suffix)
    )
