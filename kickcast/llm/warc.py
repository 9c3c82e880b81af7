"""Convert legacy ARC files to WARC with payload deduplication, and read WARC files.

The converter streams each file twice to avoid shuffling payloads. The first pass indexes the records and their
digests, Spark identifies duplicates (revisits) across all files, and the second pass writes one WARC per ARC file.
"""

import hashlib
import socket
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kickcast.llm import archive_records as records
from kickcast.llm.archive_records import Record
from kickcast.llm.corpus import choose_partition_count, materialize
from kickcast.operators.joins import join_group_aggregates
from kickcast.sources import filesystem

# Revisit records have their own overhead, so payloads below this size are not deduplicated.
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_URL_NAMESPACE = uuid.NAMESPACE_URL.bytes
_TASK_BYTES = 128 << 20
_BATCH_BYTES = 8 << 20
_BYTES_PER_ROW = 1000
_CAPTURE_DDL = """file string, record_no long, record_type string, record_id string, url string, date string,
    http_head string, payload_digest string, payload_bytes long"""


def index_arc(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record in all ``.arc`` and ``.arc.gz`` files, including its WARC record type and id.

    Unreadable records have a non-null ``fault``, as determined by :func:`archive_records.read_arc`.
    """
    return _flat_map_files(
        _list_files(spark, folder, "arc"),
        folder,
        _index_file,
        f"{_CAPTURE_DDL}, fault string",
    )


def convert_arc(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    priority: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Convert each ARC file to ``<file>.warc.gz`` and return its ``n_records``, ``n_revisits`` and ``n_faults``.

    The version block becomes ``warcinfo``, HTTP captures become ``response`` records and all others ``resource``
    records. Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the one with the
    highest ``priority`` is stored in full and the rest become ``revisit`` records. ``priority`` is an expression over
    the columns of :func:`index_arc`; nulls rank last and ties go to the earliest capture.

    Payloads may be empty or any size that fits in a task, and duplicate records are never dropped. Record ids are
    deterministic and writes are atomic, so task retries are idempotent. A folder with no archives returns no rows.
    """
    index = index_arc(spark, arc_folder).where(
        (F.col("record_type") == "response")
        & (F.col("payload_bytes") >= min_revisit_bytes)
        & F.col("fault").isNull()
    )
    negated_date = -F.regexp_replace("date", r"\D", "").cast("long")
    rank = F.struct(
        F.lit(0) if priority is None else priority, negated_date, "record_id"
    )
    original = F.struct("record_id", "url", "date").alias("original")
    captures = materialize(
        index.select(
            "file", "record_no", "payload_digest", original, rank.alias("rank")
        ),
        "captures",
    )
    originals = captures.groupBy("payload_digest").agg(
        F.max_by("original", "rank").alias("kept")
    )
    revisits = (
        join_group_aggregates(captures, originals, ["payload_digest"])
        .where("original.record_id != kept.record_id")
        .groupBy("file")
        .agg(F.collect_list(F.struct("record_no", "kept.*")).alias("revisits"))
    )
    files = _list_files(spark, arc_folder, "arc").join(revisits, "file", "left")
    convert = partial(
        _convert_file, filesystem.qualify_path(spark, warc_folder), compression_level
    )
    report_schema = (
        "file string, warc_file string, n_records long, n_revisits long, n_faults long"
    )
    return materialize(
        _flat_map_files(
            materialize(files, "revisits"), arc_folder, convert, report_schema
        ),
        "conversions",
    )


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Return one row per record in all ``.warc`` and ``.warc.gz`` files. A digest mismatch raises an error.

    ``payload_digest`` is read from the header; ``payload_sha1`` and ``payload_bytes`` describe the stored payload.
    """
    schema = f"{_CAPTURE_DDL}, payload_sha1 string, refers_to string" + (
        ", payload binary" if with_payload else ""
    )
    return _flat_map_files(
        _list_files(spark, folder, "warc"), folder, _read_file, schema
    )


def http_header(name: str) -> Column:
    """Extract a header value from the ``http_head`` column, or null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract("http_head", rf"(?im)^\Q{name}\E:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def _list_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """List each archive's ``file`` (its path relative to ``folder``) and ``length``."""
    if not filesystem.exists(spark, folder):
        return spark.createDataFrame([], "file string, length long")
    files = spark.read.load(
        folder,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=f"*.{{{extension},{extension}.gz}}",
    )
    relative_path = F.substr(
        F.col("path"),
        F.lit(len(filesystem.qualify_path(spark, folder).rstrip("/")) + 2),
    )
    return files.select(relative_path.alias("file"), "length")


def _flat_map_files(
    files: DataFrame,
    folder: str,
    process_file: Callable[..., Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Distribute ``files`` across partitions and return the rows that ``process_file`` yields for each file."""
    spark = files.sparkSession
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    root = filesystem.qualify_path(spark, folder)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        source = filesystem.get_task_filesystem(root)
        rows = []
        buffered_bytes = 0
        for row in (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in process_file(source, **file)
        ):
            rows.append(row)
            buffered_bytes += _BYTES_PER_ROW + len(row.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    n_partitions = choose_partition_count(
        spark, files.agg(F.sum("length")).first()[0] or 0, _TASK_BYTES
    )
    return (
        files.drop("length")
        .repartition(n_partitions)
        .mapInArrow(process_partition, schema)
    )


def _build_capture(file: str, record_no: int, record: Record) -> dict:
    """Build the WARC capture metadata for an ARC record."""
    base_fields = {"file": file, "record_no": record_no, "fault": record.fault}
    if not record.fields:
        return base_fields
    (head, payload), url, date = (
        records.split_http(record.block),
        record.fields["url"],
        record.fields["date"],
    )
    payload_digest = records.digest(payload)
    return base_fields | {
        "record_type": (
            "warcinfo" if record_no == 0 else "response" if head else "resource"
        ),
        "record_id": _make_record_id(
            f"{url} {date} {payload_digest} {file} {record_no}"
        ),
        "url": url,
        "date": date,
        "http_head": head.decode("latin-1"),
        "payload_digest": payload_digest,
        "payload_bytes": len(payload),
    }


def _make_record_id(name: str) -> str:
    """Return the UUIDv5 URN for ``name``, avoiding the overhead of creating a ``uuid.UUID`` per record."""
    digest = hashlib.sha1(_URL_NAMESPACE + name.encode()).hexdigest()
    variant = "89ab"[int(digest[16], 16) % 4]
    return f"<urn:uuid:{digest[:8]}-{digest[8:12]}-5{digest[13:16]}-{variant}{digest[17:20]}-{digest[20:32]}>"


def _index_file(source: pyarrow.fs.FileSystem, file: str) -> Iterator[dict]:
    with records.open_archive(source, file) as stream:
        for record_no, record in enumerate(records.read_arc(stream)):
            yield _build_capture(file, record_no, record)


def _convert_file(
    folder: str,
    compression_level: int,
    source: pyarrow.fs.FileSystem,
    file: str,
    revisits: list[dict] | None,
) -> Iterator[dict]:
    originals = {revisit["record_no"]: revisit for revisit in revisits or []}
    warc_file = f"{file}.warc.gz"
    report = {
        "file": file,
        "warc_file": warc_file,
        "n_records": 0,
        "n_revisits": len(originals),
        "n_faults": 0,
    }
    with (
        records.open_archive(source, file) as stream,
        filesystem.open_whole(
            filesystem.get_task_filesystem(folder), warc_file
        ) as target,
    ):
        for record_no, record in enumerate(records.read_arc(stream)):
            report["n_faults"] += record.fault is not None
            if record.fields:
                fields, block = _to_warc_record(
                    _build_capture(file, record_no, record),
                    record,
                    warc_file,
                    originals.get(record_no),
                )
                target.write(
                    records.encode_warc_record(fields, block, compression_level)
                )
                report["n_records"] += 1
    yield report


def _to_warc_record(
    capture: dict, record: Record, warc_file: str, original: dict | None
) -> tuple[dict, bytes]:
    """Convert an ARC record to WARC header fields and a content block."""
    fields = {
        "WARC-Type": capture["record_type"],
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": capture["date"],
    }
    if capture["record_type"] == "warcinfo":
        version, _, origin = [
            *record.block.partition(b"\n")[0].strip().split(b" ", 2),
            b"",
            b"",
        ][:3]
        warcinfo_block = (
            b"format: WARC File Format 1.1\r\narc-version: %b\r\narc-origin: %b\r\n"
            % (version, origin)
        )
        fields |= {
            "WARC-Filename": warc_file.rpartition("/")[2],
            "Content-Type": "application/warc-fields",
        }
        return fields, warcinfo_block
    content_type = (
        record.fields["content_type"]
        if "/" in record.fields["content_type"]
        else "application/octet-stream"
    )
    fields |= {
        "WARC-Target-URI": capture["url"],
        "WARC-IP-Address": _normalize_ip_address(record.fields["ip"]),
        "WARC-Payload-Digest": capture["payload_digest"],
        "WARC-Truncated": "unspecified" if record.fault else None,
        "Content-Type": (
            "application/http;msgtype=response"
            if capture["http_head"]
            else content_type
        ),
    }
    if original is None:
        return fields, record.block
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return fields, capture["http_head"].encode("latin-1")


def _normalize_ip_address(address: str) -> str | None:
    """Return the address, or None if invalid or unknown (ARC uses ``0.0.0.0`` or a dash; WARC omits the field)."""
    try:
        return (
            address
            if any(
                socket.inet_pton(
                    socket.AF_INET6 if ":" in address else socket.AF_INET, address
                )
            )
            else None
        )
    except (OSError, ValueError):
        return None


def _read_file(source: pyarrow.fs.FileSystem, file: str) -> Iterator[dict]:
    with records.open_archive(source, file) as stream:
        for record_no, (fields, block, _) in enumerate(records.read_warc(stream)):
            is_http = fields.get("content-type", "").startswith("application/http")
            head, payload = records.split_http(block) if is_http else (b"", block)
            yield {
                "file": file,
                "record_no": record_no,
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "http_head": head.decode("latin-1"),
                "payload_digest": fields.get("warc-payload-digest"),
                "payload_bytes": len(payload),
                "payload_sha1": hashlib.sha1(payload).hexdigest(),
                "refers_to": fields.get("warc-refers-to"),
                "payload": payload,
            }
