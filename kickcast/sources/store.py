"""Transactional Parquet tables with atomic multi-table commits, constraints, and concurrent readers and writers.

A job writes each table to a new segment folder and then creates the commit marker ``<store>/_commits/<number>``, whose
manifest lists the current segments of every table. Readers open only those, so a job that fails midway changes nothing
and is safe to rerun. Small segments are compacted into larger ones as they accumulate, so a table's segment count
grows only logarithmically with its commit count. Stored files are never modified or deleted.

Writers use optimistic concurrency control. Only one can create a given marker; the others check the commits made since
they started. If none touches a table that the writer read or wrote, it takes the next number. Otherwise it retries.
"""

import json
import random
import time
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import cached_property, partial, reduce
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kickcast.errors import ConflictError, ConstraintError
from kickcast.functions.matches import utc_timestamp_literal
from kickcast.functions.numeric import all_of, null_to_false
from kickcast.operators import integrity
from kickcast.operators.integrity import Constraints
from kickcast.operators.joins import join_group_aggregates
from kickcast.operators.ordering import range_partition, get_latest_per_group, near
from kickcast.session import Result, materialize, run_concurrently
from kickcast.sources import filesystem, key_index

# Number of segments, each covering the same number of commits, that are compacted into one.
MERGE_FAN_IN = 5
# Index entries point to whole files, so cap the rows per file of an indexed table.
INDEXED_FILE_ROWS = 250_000
# Below this size, scanning a segment is faster than reading its index.
MIN_INDEXED_BYTES = 128 << 10
MAX_ATTEMPTS = 10

# A manifest holds each table's segments, oldest first, plus metadata entries whose keys have this prefix.
_METADATA_PREFIX = "@"
_TIME = f"{_METADATA_PREFIX}committed_at"
_OLDEST = f"{_METADATA_PREFIX}oldest_version"
_FOLDER_PREFIX = "folder="


@dataclass(frozen=True)
class Table:
    """A stored table definition. Commits append to it, upsert by ``key``, or overwrite it if ``rebuilt`` is set.

    Files are sorted by ``cluster_by``. :meth:`Store.lookup` finds rows by the ``indexed_by`` columns, which must be
    identical across rows with the same key. A commit that violates the ``constraints`` is rejected.
    """

    name: str
    ddl: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    rebuilt: bool = False
    indexed_by: Sequence[str] = ()
    constraints: Constraints | None = field(default=None, compare=False)

    @cached_property
    def types(self) -> dict[str, str]:
        """Mapping of column name to data type, in schema order."""
        return {
            column.name: column.dataType.simpleString()
            for column in StructType.fromDDL(self.ddl)
        }

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the schema's columns from ``rows`` and cast them to their declared types."""
        return rows.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            )
        )

    def pad(self, rows: DataFrame) -> DataFrame:
        """Add any schema columns missing from ``rows`` as nulls."""
        missing = self.types.keys() - set(rows.columns)
        return rows.selectExpr(
            "*",
            *(
                f"CAST(NULL AS {self.types[name]}) AS {name}"
                for name in sorted(missing)
            ),
        )

    def index_key(self) -> Column:
        """Hash the indexed columns into the index key. The hash is collision-free for a single bigint column."""
        return F.xxhash64(
            *(F.col(name).cast(self.types[name]) for name in self.indexed_by)
        )


class Segment(NamedTuple):
    """One data folder of a table, with the number of commits it covers and its index layout, if any."""

    name: str
    n_commits: int
    index: Sequence[int] | None

    @property
    def last_commit(self) -> str:
        """The id of the commit that created the segment, parsed from its name prefix."""
        return "-".join(self.name.split("-")[:2])


class Store:
    """The tables under one root folder. Reads see the latest commit; use :meth:`snapshot` to pin a version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @cached_property
    def index_bytes_read(self) -> Accumulator:
        """Total index bytes read through this store, its snapshots and its commits."""
        return self.spark.sparkContext.accumulator(0)

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return a snapshot at ``version`` (default: latest). An expired or future version raises ``LookupError``."""
        count = self._commit_count()
        latest = Snapshot(self, count, self._manifest_of(count))
        if version is None:
            return latest
        if not latest.oldest_version <= version <= count:
            raise LookupError(
                f"{self.folder} keeps the versions {latest.oldest_version} to {count}, not {version}"
            )
        return Snapshot(self, version, self._manifest_of(version))

    def has(self, table: Table) -> bool:
        """Return whether the table has any segments."""
        return bool(self._folders(table))

    def note(self, name: str) -> Any:
        """Return the metadata value that :meth:`Commit.set_note` stored under ``name``, or None."""
        return self._entry(_METADATA_PREFIX + name)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows. The result is empty if the table was never written."""
        return self.read_with_commit(table).drop("commit")

    def read_with_commit(self, table: Table) -> DataFrame:
        """Read the current rows with the id of the ``commit`` that wrote each one. Later commits sort higher."""
        segments = self._folders(table)
        return _resolve_latest_rows(table, self._scan(table, segments), segments)

    def last_commit(self, table: Table) -> str:
        """Return the id of the last commit that wrote to the table, or an empty string."""
        return max(
            (segment.last_commit for segment in self._folders(table)), default=""
        )

    def read_since(self, table: Table, commit: str) -> DataFrame:
        """Read the current rows written after ``commit``, an id from :meth:`last_commit`. Skips older segments."""
        segments = [
            segment for segment in self._folders(table) if segment.last_commit > commit
        ]
        return _resolve_latest_rows(
            table, self._scan(table, segments).where(F.col("commit") > commit), segments
        ).drop("commit")

    def read_near(
        self, table: Table, rows: DataFrame, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Read a superset of the current rows that match ``rows`` on ``columns`` (default: the cluster columns)."""
        stored = self.read(table)
        return (
            stored.where(near(rows, columns or table.cluster_by))
            if self.has(table)
            else stored
        )

    def lookup(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the current rows that match ``rows`` on the indexed columns. Pruned files are never listed.

        ``rows`` is evaluated twice, so it should be cheap to compute or materialized.
        """
        keys = rows.select(*table.indexed_by)
        segments = self._folders(table)
        paths = [segment.name for segment in segments if not segment.index]
        if indexed := [segment for segment in segments if segment.index]:
            files_by_segment = (
                self._probe(table, indexed, keys)
                .groupBy("index")
                .agg(F.collect_set("file"))
            )
            for position, files in files_by_segment.collect():
                names = key_index.read_file_names(
                    *self._index(table, indexed[position]), files
                )
                paths += [f"{indexed[position].name}/{unquote(name)}" for name in names]
        matched = join_group_aggregates(
            self._scan(table, paths), keys.distinct(), table.indexed_by, "left_semi"
        )
        return _resolve_latest_rows(table, matched, segments).select(*table.types)

    def find(self, table: Table, **values: object) -> DataFrame:
        """Return the current rows with the given column values, using the index if possible, else the sort order."""
        predicate = all_of(F.col(name) == value for name, value in values.items())
        if table.indexed_by and values.keys() >= set(table.indexed_by):
            keys = self.spark.sql("SELECT 0").select(
                *(F.lit(value).alias(name) for name, value in values.items())
            )
            return self.lookup(table, keys).where(predicate)
        segments = self._folders(table)
        versions = self._scan(table, segments)
        if table.key and len(segments) > 1:
            versions = versions.where(near(versions.where(predicate), table.key))
        return (
            _resolve_latest_rows(table, versions, segments)
            .drop("commit")
            .where(predicate)
        )

    def unseen(self, table: Table, rows: DataFrame) -> DataFrame:
        """Anti-join ``rows`` against a table indexed by a single bigint id, without scanning its indexed segments."""
        segments = self._folders(table)
        keys = self._scan(
            table, [segment for segment in segments if not segment.index]
        ).select(table.index_key())
        if indexed := [segment for segment in segments if segment.index]:
            keys = keys.union(self._probe(table, indexed, rows).select("key"))
        return rows.join(
            keys.toDF("_held"), table.index_key() == F.col("_held"), "left_anti"
        )

    @contextmanager
    def commit(self, now: datetime | None = None) -> Iterator["Commit"]:
        """Open a transaction whose writes are committed atomically when the block exits without an error.

        ``now`` is the timestamp for column defaults. A constraint violation raises :class:`ConstraintError`, and a
        concurrent change to a table that was read or written raises :class:`ConflictError`. Both abort the commit.
        """
        commit = Commit(self.snapshot(), now or datetime.now(UTC))
        yield commit
        commit.land()

    def transact(
        self, work: Callable[["Commit"], Result], now: datetime | None = None
    ) -> Result:
        """Run ``work`` in a transaction, retrying on a fresh snapshot with exponential backoff after a conflict."""
        for attempt in range(MAX_ATTEMPTS):
            try:
                with self.commit(now) as commit:
                    return work(commit)
            except ConflictError:
                time.sleep(random.uniform(0, 0.1 * 2**attempt))
        raise ConflictError(
            f"other writers got ahead {MAX_ATTEMPTS} times in {self.folder}"
        )

    def expire(self, retention: timedelta) -> list[str]:
        """Expire versions superseded more than ``retention`` ago and return the paths of unreferenced segments.

        No retained version references these segments and no active writer can still commit them, so deleting them is
        safe for readers that started within ``retention``. Deletion is left to the owner of the storage.
        """

        def advance_oldest_version(commit: Commit) -> int:
            versions = range(commit.oldest_version + 1, commit.version + 1)
            cutoff = time.time() - retention.total_seconds()
            oldest = commit.oldest_version + bisect_right(
                versions, cutoff, key=lambda n: self._manifest_of(n)[_TIME]
            )
            if oldest > commit.oldest_version:
                commit.set_note(_OLDEST.removeprefix(_METADATA_PREFIX), oldest)
            return oldest

        oldest = self.transact(advance_oldest_version)
        referenced_paths = {
            self._path(name, Segment(*segment).name)
            for version in range(oldest, self._commit_count() + 1)
            for name, segments in self._manifest_of(version).items()
            if not name.startswith(_METADATA_PREFIX)
            for segment in segments
        }
        candidate_paths = {
            self._path(name, child.removeprefix(_FOLDER_PREFIX))
            for name in filesystem.list_subfolders(self.spark, self.folder)
            if not name.startswith("_")
            for child in filesystem.list_subfolders(self.spark, f"{self.folder}/{name}")
            if _FOLDER_PREFIX < child < f"{_FOLDER_PREFIX}{oldest:010d}"
        }
        return sorted(candidate_paths - referenced_paths)

    def _path(self, table_name: str, segment_name: str) -> str:
        return f"{self.folder}/{table_name}/{_FOLDER_PREFIX}{segment_name}"

    def _index_path(self, table: Table, segment_name: str) -> str:
        return filesystem.qualify_path(
            self.spark, f"{self._path(table.name, segment_name)}/_index"
        )

    def _marker(self, number: int) -> str:
        return f"{self.folder}/_commits/{number:010d}"

    def _commit_count(self) -> int:
        """Count the commits. Markers are numbered consecutively, so a binary search avoids listing them."""

        def is_unused(number: int) -> bool:
            return not filesystem.exists(self.spark, self._marker(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_unused)

    def _manifest_of(self, version: int) -> dict[str, Any]:
        return (
            json.loads(filesystem.read_marker(self.spark, self._marker(version - 1)))
            if version
            else {}
        )

    def _entry(self, name: str) -> Any:
        return self.snapshot().manifest.get(name)

    def _folders(self, table: Table) -> list[Segment]:
        return [Segment(*segment) for segment in self._entry(table.name) or ()]

    def _files(self, table: Table, relative_paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{table.ddl}, commit string, folder string")
        paths = (self._path(table.name, path) for path in relative_paths)
        return reader.option("basePath", f"{self.folder}/{table.name}").parquet(*paths)

    def _scan(self, table: Table, sources: Sequence[Segment | str]) -> DataFrame:
        """Read all row versions from the given segments, or from files given as ``<segment>/<file path>``."""
        if not sources:
            return (
                table.conform(table.pad(self.spark.range(0)))
                .withColumn("commit", F.lit(""))
                .limit(0)
            )
        paths = [
            source.name if isinstance(source, Segment) else source for source in sources
        ]
        return self._files(table, paths).select(*table.types, "commit")

    def _index(
        self, table: Table, folder: Segment
    ) -> tuple[str, key_index.IndexLayout]:
        return self._index_path(table, folder.name), key_index.IndexLayout(
            *folder.index
        )

    def _probe(
        self, table: Table, segments: Sequence[Segment], rows: DataFrame
    ) -> DataFrame:
        indexes = [self._index(table, segment) for segment in segments]
        return key_index.probe(
            rows.select(table.index_key().alias("key")), indexes, self.index_bytes_read
        )


class Snapshot(Store):
    """A consistent view of a store after ``version`` commits, unaffected by later commits."""

    def __init__(self, store: Store, version: int, manifest: Mapping[str, Any]):
        super().__init__(store.spark, store.folder)
        self.store = store
        self.version = version
        self.manifest = manifest

    @property
    def index_bytes_read(self) -> Accumulator:
        return self.store.index_bytes_read

    @property
    def oldest_version(self) -> int:
        """The earliest version that has not expired."""
        return self.manifest.get(_OLDEST, 0)

    def _entry(self, name: str) -> Any:
        return self.manifest.get(name)


class Commit(Snapshot):
    """An open transaction. Reads see its base snapshot plus its own uncommitted writes."""

    def __init__(self, base: Snapshot, now: datetime):
        super().__init__(base.store, base.version, base.manifest)
        self.base = base
        self.now = now
        self.id = f"{base.version:010d}-{uuid.uuid4().hex}"
        self._changes: dict[str, Any] = {}
        self._seen: set[str] = set()
        self._unchecked: list[tuple[Table, DataFrame]] = []

    def set_note(self, name: str, value: Any) -> None:
        """Set a small JSON metadata value that is committed atomically with the tables."""
        self._changes[_METADATA_PREFIX + name] = value

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._changes[table.name] = []

    def with_defaults(self, table: Table, rows: DataFrame) -> DataFrame:
        """Fill nulls in ``rows`` with the table's column defaults."""
        defaults = table.constraints.defaults if table.constraints else {}
        filled = {
            name: F.coalesce(name, default(utc_timestamp_literal(self.now)))
            for name, default in defaults.items()
        }
        return rows.withColumns(filled) if filled else rows

    def write(self, table: Table, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to ``table`` and return them read back from storage, which truncates their lineage."""
        written = self._append(table, self.with_defaults(table, rows))
        if table.constraints:
            self._unchecked.append((table, written))
        return written

    def write_all(self, tables: Mapping[Table, DataFrame]) -> None:
        """Write several independent tables concurrently."""
        run_concurrently(
            self.spark,
            [partial(self.write, table, rows) for table, rows in tables.items()],
        )

    def mirror(self, table: Table, rows: DataFrame) -> bool:
        """Overwrite the table with sorted ``rows`` unless the checksum is unchanged. Return True if it was written."""
        rows = materialize(table.conform(rows))
        row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)).cast(
            "decimal(38, 0)"
        )
        checksum = str(rows.agg(F.sum(row_hash)).first()[0])
        metadata_key = f"checksum of {table.name}"
        if self.note(metadata_key) == checksum:
            return False
        self.clear(table)
        self.write(table, range_partition(rows, table.cluster_by))
        self.set_note(metadata_key, checksum)
        return True

    def admit(self, inputs: Mapping[Table, DataFrame], unit_col: str) -> DataFrame:
        """Treat rows with the same ``unit_col`` value as one atomic unit, and write the units with no violations.

        Rows are deduplicated, and those already stored with the same values are skipped. Returns each row's
        ``table_name``, ``unit_id``, ``row_id`` (its first column) and ``faults`` (its constraint violations).
        """
        flagged = {
            table: materialize(self._with_novelty(table, rows))
            for table, rows in inputs.items()
        }
        new = {
            table.name: df.where("_is_new").withColumn("_unit", F.struct(unit_col))
            for table, df in flagged.items()
        }
        checked = {
            table: materialize(self._with_faults(table, new[table.name], new))
            for table in inputs
        }
        invalid_units = (
            rows.where(F.size("faults") > 0).select("_unit")
            for rows in checked.values()
        )
        rejected_units = materialize(reduce(DataFrame.union, invalid_units).distinct())

        def write_valid(table: Table) -> DataFrame:
            valid = checked[table].join(rejected_units, "_unit", "left_anti")
            if not valid.isEmpty():
                self._append(
                    table,
                    (
                        valid
                        if table.partition_by
                        else range_partition(valid, table.cluster_by)
                    ),
                )
            return (
                checked[table]
                .unionByName(
                    flagged[table].where("NOT _is_new"), allowMissingColumns=True
                )
                .select(
                    F.lit(table.name).alias("table_name"),
                    F.col(unit_col).alias("unit_id"),
                    F.col(next(iter(table.types))).alias("row_id"),
                    F.coalesce("faults", F.array()).alias("faults"),
                )
            )

        return reduce(
            DataFrame.union,
            run_concurrently(
                self.spark, [partial(write_valid, table) for table in inputs]
            ),
        )

    def land(self) -> None:
        """Validate constraints and publish the changes. Called by :meth:`Store.commit` when its block exits."""
        self._refuse_faults()
        latest = self.base
        while self._changes:
            try:
                manifest = {
                    **latest.manifest,
                    **self._changes,
                    _TIME: max(time.time(), latest.manifest.get(_TIME, 0)),
                }
                return filesystem.create_marker(
                    self.spark, self._marker(latest.version), json.dumps(manifest)
                )
            except FileExistsError:
                latest = self.store.snapshot()
            accessed = sorted(self._seen | self._changes.keys())
            if conflicts := [
                name
                for name in accessed
                if latest.manifest.get(name) != self.manifest.get(name)
            ]:
                raise ConflictError(
                    f"another writer has changed {', '.join(conflicts)} in {self.folder}"
                )
            if latest.oldest_version > self.version:
                raise ConflictError(
                    f"version {self.version} of {self.folder} expired while it was being written to"
                )

    def _entry(self, name: str) -> Any:
        self._seen.add(name)
        return self._changes.get(name, self.manifest.get(name))

    def _append(self, table: Table, rows: DataFrame) -> DataFrame:
        new_segment = self._write_folder(
            table, self.id, 1, table.conform(rows).withColumn("commit", F.lit(self.id))
        )
        segments = [*(() if table.rebuilt else self._folders(table)), new_segment]
        while (
            len(segments) >= MERGE_FAN_IN
            and segments[-MERGE_FAN_IN].n_commits == segments[-1].n_commits
        ):
            to_merge = segments[-MERGE_FAN_IN:]
            n_commits = MERGE_FAN_IN * segments[-1].n_commits
            merged = range_partition(
                _resolve_latest_rows(table, self._scan(table, to_merge), to_merge),
                table.cluster_by,
            )
            segments[-MERGE_FAN_IN:] = [
                self._write_folder(table, f"{self.id}-{n_commits}", n_commits, merged)
            ]
        self._changes[table.name] = segments
        return self._scan(table, [new_segment]).drop("commit")

    def _write_folder(
        self, table: Table, name: str, n_commits: int, rows: DataFrame
    ) -> Segment:
        if table.partition_by:
            rows = rows.hint("rebalance", *table.partition_by)
        if table.cluster_by:
            rows = rows.sortWithinPartitions(*table.partition_by, *table.cluster_by)
        write_options = (
            {"maxRecordsPerFile": INDEXED_FILE_ROWS} if table.indexed_by else {}
        )
        path = self._path(table.name, name)
        index_path = self._index_path(table, name)
        rows.write.options(**write_options).partitionBy(*table.partition_by).parquet(
            path
        )
        needs_index = (
            table.indexed_by and filesystem.size(self.spark, path) >= MIN_INDEXED_BYTES
        )
        if not (needs_index and filesystem.supports_task_filesystem(index_path)):
            return Segment(name, n_commits, None)
        relative_path = F.substring_index("_metadata.file_path", f"{name}/", -1).alias(
            "file"
        )
        entries = self._files(table, [name]).select(
            table.index_key().alias("key"), relative_path
        )
        return Segment(name, n_commits, key_index.build(entries, index_path))

    def _with_novelty(self, table: Table, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows``, flag ``_is_new`` and fill defaults. A null with a default matches any stored value."""
        rows, (id_col, *value_cols), is_new = (
            table.conform(table.pad(rows)).distinct(),
            table.types,
            F.lit(True),
        )
        if self.has(table):
            stored = self.read_near(table, rows, [id_col]).select(
                id_col, F.struct(*value_cols).alias("_stored")
            )
            uses_default = {
                name: F.isnull(name) & F.lit(name in table.constraints.defaults)
                for name in value_cols
            }
            is_same = all_of(
                uses_default[name] | F.col(name).eqNullSafe(F.col("_stored")[name])
                for name in value_cols
            )
            rows = rows.join(stored, id_col, "left")
            is_new = ~null_to_false(F.isnotnull("_stored") & is_same)
        return self.with_defaults(
            table, rows.select(*table.types, is_new.alias("_is_new"))
        )

    def _with_faults(
        self, table: Table, rows: DataFrame, inputs: Mapping[str, DataFrame]
    ) -> DataFrame:
        def read_table(name: str, types: Mapping[str, str]) -> DataFrame:
            return self.read(
                Table(
                    name, ", ".join(map(" ".join, types.items())), key=list(types)[:1]
                )
            )

        read_existing = partial(self.base.read_near, table, rows)
        return integrity.with_violations(
            rows, table.constraints, read_existing, read_table, inputs
        )

    def _refuse_faults(self) -> None:
        def summarize_violations(table: Table, rows: DataFrame) -> list[str]:
            violations = (
                self._with_faults(table, rows, {})
                .select(F.inline("faults"))
                .groupBy("column_name", "rule")
            )
            return [
                f"{n} rows break {rule} on {table.name}.{name}"
                for name, rule, n in violations.count().collect()
            ]

        errors = run_concurrently(
            self.spark,
            [partial(summarize_violations, *written) for written in self._unchecked],
        )
        if any(errors):
            raise ConstraintError(
                "; ".join(
                    sorted(message for messages in errors for message in messages)
                )
            )


def save(spark: SparkSession, folder: str, table: Table, rows: DataFrame) -> DataFrame:
    """Write one table in its own transaction and return the written rows."""
    return Store(spark, folder).transact(lambda commit: commit.write(table, rows))


def _resolve_latest_rows(
    table: Table, versions: DataFrame, segments: Sequence[Segment]
) -> DataFrame:
    return (
        get_latest_per_group(versions, table.key, ["commit"])
        if table.key and len(segments) > 1
        else versions
    )
