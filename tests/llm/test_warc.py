"""Test ARC-to-WARC conversion on handcrafted files. All captures, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import uuid

import pyarrow.fs
import pytest

from kickcast.llm import archive_records, warc

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n"
# The payload mimics ARC and WARC record headers, so parsers must use the declared length to find its end.
LARGE_PAYLOAD = b"\nhttp://x.example/ 1.2.3.4 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n\xff\x00".ljust(
    1000, b"."
)


def arc_record(
    version, url, block, date=b"19961104142103", kind=b"text/html", address=b"192.0.2.7"
):
    v2_fields = b" 200 - - 0 made-up.arc" if version == 2 else b""
    return b"%b %b %b %b%b %d\n%b\n" % (
        url,
        address,
        date,
        kind,
        v2_fields,
        len(block),
        block,
    )


def version_block(version):
    return arc_record(
        version,
        b"filedesc://made-up.arc",
        b"%d 0 Test Crawl\nURL ...\n" % version,
        address=b"0.0.0.0",
    )


def http_response(rank, payload):
    return HTTP_HEADERS + b"X-Rank: %d\r\n\r\n" % rank + payload


@pytest.fixture(scope="module")
def arc_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("old crawl")
    (folder / "sub").mkdir()
    v1_records = [
        version_block(1),
        arc_record(
            1,
            b"http://a.example/with space\xe9",
            http_response(1, LARGE_PAYLOAD),
            kind=b"text/html; charset=x",
        ),
        *[
            arc_record(
                1, b"http://a.example/small", http_response(2, LARGE_PAYLOAD[:999])
            )
        ]
        * 2,
        arc_record(
            1,
            b"dns:a.example",
            b"a.example. 60 IN A 192.0.2.7",
            b"199611041421",
            b"text/dns",
            b"-",
        ),
    ]
    v2_records = [
        version_block(2),
        arc_record(
            2,
            b"http://b.example/copy",
            http_response(3, LARGE_PAYLOAD),
            b"20010203040506",
        ),
        arc_record(2, b"http://b.example/empty", http_response(4, b"")),
        b"not a header\nnor this\n",
        arc_record(2, b"http://b.example/huge", http_response(5, b"x" * 5_000_000)),
    ]
    (folder / "one.arc").write_bytes(b"".join(v1_records))
    (folder / "sub" / "two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    (folder / "notes.txt").write_text("no archive")
    return str(folder)


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(spark, arc_folder, tmp_path):
    report = (
        warc.convert_arc(spark, arc_folder, str(tmp_path)).drop("warc_file").collect()
    )
    assert sorted(report) == [("one.arc", 5, 0, 0), ("sub/two.arc.gz", 4, 1, 1)]
    rows = sorted(warc.read_warc(spark, str(tmp_path)).collect())
    info, original, small, small_duplicate, dns, _, revisit, empty, huge = rows

    expected_types = "warcinfo response response response resource warcinfo revisit response response"
    assert [row.record_type for row in rows] == expected_types.split() and len(
        {row.record_id for row in rows}
    ) == len(rows)
    assert b"arc-origin: Test Crawl" in info.payload
    assert (original.url, original.date) == (
        "http://a.example/with%20space%E9",
        "1996-11-04T14:21:03Z",
    )
    assert (original.payload, original.payload_sha1) == (
        LARGE_PAYLOAD,
        hashlib.sha1(LARGE_PAYLOAD).hexdigest(),
    )
    assert (revisit.refers_to, revisit.payload_digest, revisit.payload) == (
        original.record_id,
        original.payload_digest,
        b"",
    )
    assert (
        small.payload == small_duplicate.payload == LARGE_PAYLOAD[:999]
        and dns.date == "1996-11-04T14:21:00Z"
    )
    assert (empty.payload_digest, huge.payload_bytes) == (
        "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ",
        5_000_000,
    )

    first_run_files = {path: path.read_bytes() for path in tmp_path.rglob("*.warc.gz")}
    warc.convert_arc(spark, arc_folder, str(tmp_path))
    assert {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    } == first_run_files


def test_priority_determines_which_duplicate_is_retained(spark, arc_folder, tmp_path):
    rank = warc.http_header("x-rank").cast("int")
    warc.convert_arc(spark, arc_folder, str(tmp_path), priority=rank)
    assert warc.read_warc(spark, str(tmp_path)).where("record_type = 'revisit'").select(
        rank
    ).collect() == [(1,)]


def test_directory_without_archives_returns_no_rows(spark, tmp_path):
    assert warc.convert_arc(spark, str(tmp_path), f"{tmp_path}/out").collect() == []
    assert warc.read_warc(spark, f"{tmp_path}/out").collect() == []


@pytest.mark.parametrize(
    ("content", "faults"),
    [
        (b"", ["no ARC version block"]),
        (
            version_block(1)
            + arc_record(1, b"http://a.example/", LARGE_PAYLOAD)[:-500],
            [None, "truncated"],
        ),
        (
            version_block(2) + arc_record(1, b"http://a.example/", b""),
            [None, "malformed header line"],
        ),
        (
            version_block(1) + arc_record(1, b"http://a.example/", b"", b"19961399"),
            [None, "malformed header line"],
        ),
    ],
    ids=["empty", "cut short", "line of the other version", "impossible date"],
)
def test_reports_corrupt_arc_files(content, faults):
    assert [
        record.fault for record in archive_records.read_arc(io.BytesIO(content))
    ] == faults


def test_modified_warc_block_fails_digest_validation():
    record = gzip.decompress(
        archive_records.encode_warc_record({"WARC-Type": "resource"}, b"payload", 1)
    )
    with pytest.raises(ValueError, match="digest"):
        list(
            archive_records.read_warc(
                io.BytesIO(record.replace(b"payload", b"pAyload"))
            )
        )


@pytest.mark.parametrize(
    ("ending", "last_fault"),
    [
        (b"", None),
        (bytes(20_000), None),
        (b"no gzip", "damaged compression"),
        (b"\x1f\x8b\x08", "damaged compression"),
    ],
    ids=["whole", "padded", "followed by other bytes", "cut short"],
)
def test_reads_gzip_members_until_first_corruption(tmp_path, ending, last_fault):
    blocks = [b"", random.Random(0).randbytes(100_000), b"x" * 3_000_000, LARGE_PAYLOAD]
    members = [
        version_block(1),
        b"",
        *(arc_record(1, b"http://a.example/", block) for block in blocks),
    ]
    (tmp_path / "a.arc.gz").write_bytes(b"".join(map(gzip.compress, members)) + ending)
    with archive_records.open_archive(
        pyarrow.fs.LocalFileSystem(), f"{tmp_path}/a.arc.gz"
    ) as stream:
        _, *records = archive_records.read_arc(stream)
    assert [record.block for record in records if record.fields] == blocks and records[
        -1
    ].fault == last_fault


def test_unfolds_multiline_warc_header():
    record = b"WARC/1.0\r\nNote: one\r\n\t two \r\nContent-Length:  2\r\n\r\nok\r\n\r\n"
    expected = {"note": "one two", "content-length": "2"}, b"ok", None
    assert list(archive_records.read_warc(io.BytesIO(record))) == [expected]


def test_digests_and_record_ids_match_standard_library():
    for name in map(str, range(200)):
        assert (
            warc._make_record_id(name)
            == f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
        )
        base32_digest = archive_records.digest(name.encode()).removeprefix("sha1:")
        assert base64.b32decode(base32_digest) == hashlib.sha1(name.encode()).digest()
