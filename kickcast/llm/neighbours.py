"""Approximate nearest neighbours by inner product: a random-projection forest, then exact reranking.

The trees share their upper levels (the trunk), which are fitted to a bounded sample and partition the table into
cells. Each cell builds the rest of every tree from all its rows, so leaves stay small at any scale. A row belongs to
one cell, where a query scores it at most once however many trees return it. An oversized trunk region is salted across
several cells, so no rows are dropped.

A query pops branches from its priority queue until their cost exceeds a multiple of the squared distance to its
current worst neighbour (after Arya and Mount 1993). It searches its own cell, then the few nearest and then all
others still within that limit. The multiple, or search radius, is tuned against brute force over the whole table.

Vectors are scaled into the unit ball and lifted onto a sphere by one extra coordinate, which is 0 for queries. The
nearest point then has the largest inner product (Neyshabur and Srebro 2015).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickcast.functions.hashing import mix64
from kickcast.llm.arrays import (
    flatten_values,
    lengths_to_offsets,
    expand_ranges,
    split_by_key_runs,
)
from kickcast.llm.buckets import choose_bucket_count, visit
from kickcast.llm.corpus import deduplicate_by_key, materialize
from kickcast.llm.forest import RandomProjectionForest, paired_products
from kickcast.llm.sampling import sample_by_id
from kickcast.operators.joins import join_group_aggregates
from kickcast.session import spread

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CANDIDATE_SCHEMA = "query long, vec_id long, score double"
_MIN_SAMPLE_ROWS_PER_REGION = 8
_TRUNK_TURNS = 10
# Probe this many cells first: a query that the trunk separates from its neighbours would otherwise probe nearly all.
_NEAREST_CELLS = 2
# Approximate limit on the query-row or query-cell pairs that a task holds in memory at once.
_PAIRS_PER_STEP = 1 << 20
# Trees compute in single precision, so squared distances and search radii below this are rounding noise.
_RESOLUTION = 1e-9
# Scoring one pair exactly takes as long as estimating about this many in a matrix multiplication.
_ESTIMATES_PER_SCORE = 32
# Budget for query replicas shuffled at once: an allowance per table row, and a minimum total allowance.
_COPIES_PER_ROW, _LEAST_COPIES = 1.5, 500_000


@dataclass(frozen=True)
class ForestSettings:
    """Settings for building and searching the index.

    At most ``sample_rows`` vectors are collected to the driver to fit the trunk, which can have an eighth as many
    regions. At most ``tuning_queries`` queries are answered by brute force, to choose a search radius that achieves
    ``target_recall``. ``leaf_rows`` is a hard limit on leaf size, and ``cell_rows`` an approximate limit on cell size.
    """

    n_trees: int = 16
    leaf_rows: int = 32
    cell_rows: int = 16_384
    sample_rows: int = 32_768
    tuning_queries: int = 200
    target_recall: float = 0.96
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
    scored_pairs: Accumulator | None = None,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id``, inner product ``score``.

    Both inputs need ``vec_id`` and ``embedding``; a query never matches its own id. Scores are computed in double
    precision and ties go to the smaller id. Vectors that are null, empty, zero, or contain a null or non-finite
    component are dropped; shorter ones are zero-padded. Null and duplicate ids are handled by
    :func:`deduplicate_by_key`. Other columns are ignored, and the result is empty if either input is.

    Identical queries are searched once. Identical vectors are reduced to their ``k + 1`` smallest ids, which win every
    tie with the others. ``scored_pairs`` counts the pairs that the search reranks.
    """
    if k < 1 or settings.leaf_rows < 2:
        raise ValueError("k must be at least 1, and a leaf must have room for two rows")
    spark = vectors.sparkSession
    queries = _prepare_vectors(queries)
    search_k = k + 1
    vectors = materialize(
        _top_n_per_key(_prepare_vectors(vectors), search_k, "embedding", "vec_id"),
        "vectors",
    )
    unique_queries = materialize(
        queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")), "queries"
    )
    n_vectors, vector_dim, radius = vectors.agg(
        F.count("*"), F.max(F.size("embedding")), F.max("norm")
    ).first()
    n_queries, query_dim = unique_queries.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    if not n_vectors or not query_dim:
        return spark.createDataFrame([], _RESULT_SCHEMA)

    vectors = vectors.drop("norm")
    trunk = _Trunk(
        vectors,
        n_vectors,
        _SphereProjection(max(vector_dim, query_dim), radius),
        settings,
    )
    indexed_vectors = _route_to_cells(
        vectors, partial(trunk.place, trunk.sphere.points)
    )
    search_radius = _tune_search_radius(
        trunk, vectors, indexed_vectors, unique_queries, search_k
    )
    search = partial(_search_cell, trunk, search_radius, search_k, scored_pairs)

    initial_probes = _route_to_cells(
        unique_queries.withColumn("worst", F.lit(-math.inf)),
        partial(trunk.place, trunk.sphere.directions),
    )
    top_k = trunk.visit(indexed_vectors, initial_probes, search, _CANDIDATE_SCHEMA)
    max_replicas = max(_COPIES_PER_ROW * n_vectors, _LEAST_COPIES)
    for start, stop in pairwise(
        sorted({0, min(_NEAREST_CELLS, trunk.n_cells - 1), trunk.n_cells - 1})
    ):
        top_k = materialize(top_k, "neighbours")
        route = partial(trunk.route, search_radius, start, stop)
        kth_score = F.when(F.count("*") == search_k, F.min("score")).alias("worst")
        bounded = unique_queries.join(
            top_k.groupBy(F.col("query").alias("vec_id")).agg(kth_score),
            "vec_id",
            "left",
        )
        batches = _route_query_batches(
            bounded.fillna(-math.inf, "worst"),
            route,
            n_queries * (stop - start),
            max_replicas,
        )
        results = [
            trunk.visit(indexed_vectors, batch, search, _CANDIDATE_SCHEMA)
            for batch in batches
        ]
        materialized = [
            materialize(_top_k_per_query(result, search_k), "neighbours")
            for result in results[:-1]
        ]
        top_k = _top_k_per_query(
            reduce(DataFrame.unionByName, [top_k, *materialized, results[-1]]), search_k
        )
    return _rank_neighbours(queries, unique_queries, top_k, k)


class _SearchRadius(NamedTuple):
    """The search cutoff as a ``multiple`` of a squared distance, with trunk costs scaled by ``trunk_weight``.

    A neighbour missed by one tree is soon returned by another, but one pruned in the trunk is missed by all of them.
    """

    multiple: float
    trunk_weight: float


@dataclass(frozen=True)
class _SphereProjection:
    """Projects vectors with at most ``width`` dimensions and a norm of at most ``radius`` onto the unit sphere."""

    width: int
    radius: float

    def matrix(self, rows: pa.RecordBatch) -> np.ndarray:
        values, offsets = flatten_values(rows["embedding"])
        matrix = np.zeros((len(rows), self.width))
        matrix[np.arange(self.width) < np.diff(offsets)[:, None]] = values
        return matrix

    def points(self, rows: pa.RecordBatch) -> np.ndarray:
        scaled = self.matrix(rows) / self.radius
        extra_coord = np.sqrt(np.maximum(1 - np.einsum("nd,nd->n", scaled, scaled), 0))
        return np.column_stack([scaled, extra_coord]).astype(np.float32)

    def directions(self, queries: pa.RecordBatch) -> np.ndarray:
        matrix = self.matrix(queries)
        return np.pad(
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True), [(0, 0), (0, 1)]
        ).astype(np.float32)

    def squared_distances(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.maximum(
            2 - 2 * scores / np.linalg.norm(queries, axis=1) / self.radius, _RESOLUTION
        )

    def least_estimates(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return a lower bound on the float32 direction-point product of pairs that score at least ``scores``."""
        tolerance = (self.width + 4) * np.finfo(np.float32).eps
        return (
            scores / np.linalg.norm(queries, axis=1) / self.radius - tolerance
        ).astype(np.float32)


class _Trunk:
    """The upper levels shared by all trees. Each leaf is a region, split into cells according to its row count."""

    def __init__(
        self,
        vectors: DataFrame,
        n_vectors: int,
        sphere: _SphereProjection,
        settings: ForestSettings,
    ):
        sample = sphere.points(_sample(vectors, settings.sample_rows, settings.seed))
        n_regions = min(
            2 * n_vectors / settings.cell_rows,
            len(sample) / _MIN_SAMPLE_ROWS_PER_REGION,
        )
        self.sphere, self.settings = sphere, settings
        self.tree = RandomProjectionForest(
            sample, 1, _tree_depth(n_regions), settings.seed, _TRUNK_TURNS
        )
        region_counts = (
            vectors.mapInArrow(self._regions, "region long")
            .groupBy("region")
            .count()
            .toArrow()
        )
        sizes = np.bincount(
            region_counts["region"], region_counts["count"], self.tree.n_leaves
        ).astype(np.int64)
        self.parts = np.maximum(-(-sizes // settings.cell_rows), 1)
        self.first_cells, self.n_cells = lengths_to_offsets(self.parts), int(
            self.parts.sum()
        )

    def place(
        self, project: Callable, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Assign each row to its cell."""
        for batch in batches:
            yield _append_routing_columns(
                batch, self._own_cells(batch, project(batch)), np.zeros(len(batch))
            )

    def route(
        self,
        reach: _SearchRadius,
        start: int,
        stop: int,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each query to the other cells within its ``worst`` bound that rank in ``[start, stop)`` by cost."""
        for block in _split_into_blocks(batches, self.n_cells * self.sphere.width):
            directions = self.sphere.directions(block)
            distances = self.sphere.squared_distances(
                self.sphere.matrix(block), block["worst"].to_numpy()
            )
            rounds = self.tree.search(
                directions,
                np.zeros(len(block)),
                reach.multiple / reach.trunk_weight * distances,
            )
            query_idx, regions, costs = map(np.concatenate, zip(*rounds))
            n_cells = self.parts[regions]
            query_idx = query_idx.repeat(n_cells)
            cells = expand_ranges(self.first_cells[regions], n_cells)
            costs = costs.repeat(n_cells)
            order = np.lexsort((cells, costs, query_idx))
            order = order[
                cells[order] != self._own_cells(block, directions)[query_idx[order]]
            ]
            ranks = np.arange(len(order)) - query_idx[order].searchsorted(
                query_idx[order]
            )
            selected = order[(start <= ranks) & (ranks < stop)]
            yield _append_routing_columns(
                block.take(query_idx[selected]),
                cells[selected],
                reach.trunk_weight * costs[selected],
            )

    def visit(
        self, residents: DataFrame, visitors: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        """Cogroup both inputs by cell and apply ``func``, using all cores even if there are few cells."""
        return visit(
            residents,
            visitors,
            max(self.n_cells, 4 * choose_bucket_count(residents.sparkSession, 0)),
            func,
            schema,
        )

    def _own_cells(self, batch: pa.RecordBatch, points: np.ndarray) -> np.ndarray:
        regions = self.tree.first_leaves(points)
        salts = mix64(batch["vec_id"].to_numpy().view(np.uint64))
        return self.first_cells[regions] + salts.view(np.int64) % self.parts[regions]

    def _regions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(
                {"region": self.tree.first_leaves(self.sphere.points(batch))}
            )
            for batch in batches
        )


class _Cell:
    """A cell's rows, sorted by id, and its forest. The build is deterministic, so every pass gets the same trees."""

    def __init__(
        self, rows: pa.RecordBatch, sphere: _SphereProjection, settings: ForestSettings
    ):
        rows = rows.sort_by("vec_id")
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = sphere.matrix(rows)
        self.points = sphere.points(rows)
        self.forest = RandomProjectionForest(
            self.points,
            settings.n_trees,
            _tree_depth(len(rows) / settings.leaf_rows),
            settings.seed,
        )


class _TopKAccumulator:
    """Tracks each query's top ``k`` candidates and ``worst``, the minimum score that a new candidate needs."""

    def __init__(self, k: int, min_scores: np.ndarray):
        self.k = k
        self.worst = min_scores.copy()
        self.held = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        eligible = scores >= self.worst[query_idx]
        query_idx, ids, scores = (
            np.append(old, new[eligible])
            for old, new in zip(self.held, (query_idx, ids, scores))
        )
        order = np.lexsort((ids, -scores, query_idx))
        counts = np.bincount(query_idx, minlength=len(self.worst))
        offsets = lengths_to_offsets(counts)[:-1]
        is_full = counts >= self.k
        self.worst[is_full] = scores[order[offsets[is_full] + self.k - 1]]
        top_k_idx = order[expand_ranges(offsets, np.minimum(counts, self.k))]
        self.held = query_idx[top_k_idx], ids[top_k_idx], scores[top_k_idx]

    def found(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        query_idx, ids, scores = self.held
        return pa.record_batch(
            {"query": queries["vec_id"].take(query_idx), "vec_id": ids, "score": scores}
        )


def _search_cell(
    trunk: _Trunk,
    reach: _SearchRadius,
    k: int,
    scored_pairs: Accumulator | None,
    residents: pa.RecordBatch,
    visitors: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` candidates in one cell, excluding any that score below its incoming ``worst``.

    When the trees return many candidates, their scores are first estimated in single precision, and only those that
    could still enter the top ``k`` are scored exactly.
    """
    sphere, cell = trunk.sphere, None
    for block in _split_into_blocks(visitors, len(residents)):
        cell = cell or _Cell(residents, sphere, trunk.settings)
        queries = sphere.matrix(block)
        top_k = _TopKAccumulator(k, block["worst"].to_numpy())
        limits = reach.multiple * sphere.squared_distances(queries, top_k.worst)
        directions = sphere.directions(block)
        estimates = None
        is_seen = np.zeros(len(block) * len(residents), bool)
        for query_idx, leaves, _ in cell.forest.search(
            directions, block["spent"].to_numpy(), limits
        ):
            was_seen = is_seen.copy()
            is_seen[
                cell.forest.padded_members.take(leaves, 0)
                + len(residents) * query_idx[:, None]
            ] = True
            needs_scoring = is_seen > was_seen
            n_new_pairs = int(np.count_nonzero(needs_scoring))
            if estimates is None and n_new_pairs * _ESTIMATES_PER_SCORE > len(
                needs_scoring
            ):
                estimates = directions @ cell.points.T
            if estimates is not None:
                needs_scoring &= (
                    estimates >= sphere.least_estimates(queries, top_k.worst)[:, None]
                ).ravel()
            query_idx, row_idx = np.divmod(
                np.flatnonzero(needs_scoring), len(residents)
            )
            top_k.offer(
                query_idx,
                cell.ids[row_idx],
                paired_products(queries, query_idx, cell.vectors, row_idx),
            )
            limits[:] = reach.multiple * sphere.squared_distances(queries, top_k.worst)
            if scored_pairs is not None:
                scored_pairs.add(n_new_pairs)
        yield top_k.found(block)


def _route_query_batches(
    queries: DataFrame, route: Callable, max_total: int, batch_size: float
) -> list[DataFrame]:
    """Replicate queries with ``route``, giving at most ``max_total`` replicas in batches of about ``batch_size``.

    On unclustered data a query probes most cells, so the replicas can far outnumber the rows of the table.
    """
    queries = spread(queries, "vec_id")
    replicas = _route_to_cells(queries, route)
    if (
        max_total <= batch_size
        or (n_batches := math.ceil(replicas.count() / batch_size)) <= 1
    ):
        return [replicas]
    batch_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_batches))
    return [
        _route_to_cells(queries.where(batch_id == i), route) for i in range(n_batches)
    ]


def _tune_search_radius(
    trunk: _Trunk, vectors: DataFrame, residents: DataFrame, queries: DataFrame, k: int
) -> _SearchRadius:
    """Return the search radius that achieves the target recall on a sample of the queries.

    It is relative to the distance of the true k-th neighbour. The current k-th neighbour in a search is never nearer
    than that, so the search achieves at least the same recall.
    """
    settings = trunk.settings
    sample = _sample(queries, settings.tuning_queries, settings.seed + 1)
    exact_top_k = _top_k_per_query(
        vectors.mapInArrow(
            partial(_brute_force_search, trunk.sphere, sample, k), _CANDIDATE_SCHEMA
        ),
        k,
    )
    exact_top_k = exact_top_k.withColumn(
        "worst", F.min("score").over(Window.partitionBy("query"))
    ).drop("score")
    ground_truth = _route_to_cells(
        vectors.join(F.broadcast(exact_top_k), "vec_id"),
        partial(trunk.place, trunk.sphere.points),
    )
    ground_truth = materialize(ground_truth, "true-neighbours")
    cell_vectors = residents.join(
        F.broadcast(ground_truth.select("bucket")), "bucket", "left_semi"
    )
    required_radii = trunk.visit(
        cell_vectors,
        ground_truth,
        partial(_compute_required_radius, trunk, sample),
        "in_trunk double, in_cell double",
    )
    trunk_radii, cell_radii = (
        column.to_numpy() for column in required_radii.toArrow().columns
    )

    def radius_for_recall(radii: np.ndarray, recall: float) -> float:
        return max(float(np.quantile(radii, recall, method="higher")), _RESOLUTION)

    # The weight splits the recall loss about equally between the trunk and the cells.
    stage_recall = (1 + settings.target_recall) / 2
    weight = radius_for_recall(cell_radii, stage_recall) / radius_for_recall(
        trunk_radii, stage_recall
    )
    return _SearchRadius(
        radius_for_recall(weight * trunk_radii + cell_radii, settings.target_recall),
        weight,
    )


def _brute_force_search(
    sphere: _SphereProjection,
    queries: pa.RecordBatch,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    query_matrix = sphere.matrix(queries)
    top_k = _TopKAccumulator(k, np.full(len(queries), -np.inf))
    for block in _split_into_blocks(batches, len(queries)):
        scores = query_matrix @ sphere.matrix(block).T
        kth = -min(k, len(block))
        query_idx, row_idx = np.nonzero(scores >= np.partition(scores, kth)[:, [kth]])
        top_k.offer(
            query_idx, block["vec_id"].to_numpy()[row_idx], scores[query_idx, row_idx]
        )
    yield top_k.found(queries)


def _compute_required_radius(
    trunk: _Trunk,
    tuning: pa.RecordBatch,
    residents: pa.RecordBatch,
    sought: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each ``query`` and true neighbour in one cell, yield the radius needed in the trunk and in the best tree."""
    sphere = trunk.sphere
    cell = _Cell(residents, trunk.sphere, trunk.settings)
    leaves = cell.forest.member_leaves()
    for batch in sought:
        queries = tuning.take(np.searchsorted(tuning["vec_id"], batch["query"]))
        row_idx, directions = cell.ids.searchsorted(batch["vec_id"]), sphere.directions(
            queries
        )
        trunk_costs = trunk.tree.costs(
            directions, trunk.tree.first_leaves(cell.points[row_idx])
        )
        cell_costs = np.min(
            [
                cell.forest.costs(directions, tree_leaves)
                for tree_leaves in leaves[row_idx].T
            ],
            axis=0,
        )
        distances = sphere.squared_distances(
            sphere.matrix(queries), batch["worst"].to_numpy()
        )
        yield pa.record_batch(
            {"in_trunk": trunk_costs / distances, "in_cell": cell_costs / distances}
        )


def _rank_neighbours(
    queries: DataFrame, unique_queries: DataFrame, top_k: DataFrame, k: int
) -> DataFrame:
    """Join ``top_k`` back to every query by embedding and rank the neighbours, excluding self-matches."""
    ranked = F.sort_array(
        F.collect_list(F.struct(-F.col("score"), "vec_id", "score"))
    ).alias("found")
    results = unique_queries.join(
        top_k.groupBy("query").agg(ranked).withColumnRenamed("query", "vec_id"),
        "vec_id",
    )
    all_queries = queries.select(F.col("vec_id").alias("query_id"), "embedding")
    neighbours = F.slice(
        F.filter("found", lambda neighbour: neighbour["vec_id"] != F.col("query_id")),
        1,
        k,
    )
    joined = join_group_aggregates(all_queries, results.drop("vec_id"), ["embedding"])
    exploded = joined.select(
        "query_id", F.posexplode(neighbours).alias("place", "other")
    )
    return exploded.select(
        "query_id", (F.col("place") + 1).alias("rank"), "other.vec_id", "other.score"
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    with_norm = rows.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        "embedding",
        F.sqrt(squared_norm).alias("norm"),
    )
    return deduplicate_by_key(
        with_norm.where((F.col("norm") > 0) & (F.col("norm") < math.inf)),
        "vec_id",
        "embedding",
    )


def _top_n_per_key(
    rows: DataFrame, count: int, key: str, *order: Column | str
) -> DataFrame:
    """Return the first ``count`` rows per key. Spark also applies the limit before the shuffle, which reduces skew."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return (
        rows.withColumn("place", row_number)
        .where(F.col("place") <= count)
        .drop("place")
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return _top_n_per_key(candidates, k, "query", F.desc("score"), "vec_id")


def _sample(rows: DataFrame, size: int, seed: int) -> pa.RecordBatch:
    """Collect a sample of at most ``size`` rows, sorted by id."""
    table = rows.join(
        sample_by_id(rows.select("vec_id"), "vec_id", size, seed), "vec_id"
    ).toArrow()
    return pa.concat_batches(table.sort_by("vec_id").to_batches())


def _tree_depth(n_leaves: float) -> int:
    return math.ceil(math.log2(max(n_leaves, 1)))


def _route_to_cells(rows: DataFrame, address: Callable) -> DataFrame:
    return rows.mapInArrow(address, f"{rows.schema.toDDL()}, bucket long, spent double")


def _append_routing_columns(
    rows: pa.RecordBatch, cells: np.ndarray, costs: np.ndarray
) -> pa.RecordBatch:
    return rows.append_column("bucket", pa.array(cells)).append_column(
        "spent", pa.array(costs)
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], pairs_per_row: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from split_by_key_runs(
            batch, np.arange(len(batch)) // (1 + _PAIRS_PER_STEP // pairs_per_row)
        )
